"""Duplicate and completeness checks for the daily table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from postledger.functions.times import utc_date
from postledger.operators.joins import materialize_with_size
from postledger.operators.payloads import event_copies, is_timely
from postledger.sources import inputs
from postledger.sources.schemas import EVENT_ID
from postledger.sources.workspace import materialize

_EVENT_KEY = ["event_date", EVENT_ID]


def find_cross_partition_duplicates(daily_events: DataFrame) -> DataFrame:
    """Return the event IDs that appear in more than one partition.

    A build deduplicates only the batches it scans, so an event redelivered with a timestamp on a
    different day is stored again and double-counted in reports.
    """
    return (
        daily_events.dropna(subset=EVENT_ID)
        .groupBy(EVENT_ID)
        .agg(
            count("*").alias("slices"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
        .filter(col("slices") > 1)
    )


def check_completeness_by_day(batches: DataFrame, daily_events: DataFrame) -> DataFrame:
    """Count the raw event IDs present in and missing from the daily table, per event date.

    ``missing_timely`` counts missing events that arrived on their event date or the next day. A
    high count suggests a missed build. The other missing events arrived too late for any build and
    need a merge.
    """
    raw_events = materialize(
        event_copies(batches, [EVENT_ID, "timestamp"])
        .dropna(subset=[EVENT_ID, "timestamp"])
        .groupBy(utc_date("timestamp").alias("event_date"), EVENT_ID)
        .agg(bool_or(is_timely()).alias("timely"))
    )
    days = materialize_with_size(raw_events.select("event_date").distinct())
    existing_events = daily_events.join(days.for_join, "event_date", "left_semi")
    is_missing = col("stored").isNull()
    return (
        raw_events.join(
            existing_events.select(*_EVENT_KEY, lit(True).alias("stored")),
            _EVENT_KEY,
            "left",
        )
        .groupBy("event_date")
        .agg(
            count("*").alias("raw_events"),
            count("stored").alias("stored"),
            count_if(is_missing).alias("missing"),
            count_if(is_missing & col("timely")).alias("missing_timely"),
        )
    )


def cross_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event IDs stored under more than one date, which reports double-count."""
    return find_cross_partition_duplicates(inputs.load_daily_events(spark, data_dir))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events missing from each daily partition to show which need a build or merge."""
    batches = inputs.load_batches_for_parsing(spark, data_dir)
    return check_completeness_by_day(batches, inputs.load_daily_events(spark, data_dir))
