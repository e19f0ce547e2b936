"""Monitor event arrival: late data, duplicate deliveries and ingestion gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    percentile_approx,
    sha2,
    struct,
    to_json,
    unhex,
)

from postledger.functions.times import (
    DAY,
    day_start,
    floor_to,
    add_duration,
    utc_date,
    whole_seconds_between,
)
from postledger.operators.joins import lookup_join
from postledger.operators.ordered import with_running_aggregates
from postledger.operators.payloads import event_copies, deduplicate_earliest
from postledger.plans.daily.build import MORNING_BUILD_TIME
from postledger.sources import inputs
from postledger.sources.schemas import EVENT_FIELDS, EVENT_ID
from postledger.sources.workspace import materialize

LAG_PERCENTILES = (50, 95, 99)
# Accuracy for percentile_approx: the relative rank error is at most 1 / LAG_ACCURACY.
LAG_ACCURACY = 10_000


def summarize_lateness_by_day(batches: DataFrame) -> DataFrame:
    """Count each day's events by first arrival time relative to the morning rebuild.

    ``early`` and ``late`` events are missed by all scheduled builds and need a backfill.
    """
    copies = event_copies(batches, [EVENT_ID, "timestamp"]).filter(
        col(EVENT_ID).isNotNull()
    )
    events = deduplicate_earliest(copies).filter(col("timestamp").isNotNull())
    publish_time = col("publish_time")
    start = day_start(utc_date("timestamp"))
    end = add_duration(start, DAY)
    rebuild_time = add_duration(start, DAY + MORNING_BUILD_TIME)
    return events.groupBy(utc_date("timestamp").alias("event_date")).agg(
        count("*").alias("events"),
        count_if(publish_time < start).alias("early"),
        count_if((publish_time >= start) & (publish_time < end)).alias("same_day"),
        count_if(publish_time.between(end, rebuild_time)).alias("next_morning"),
        count_if(publish_time > rebuild_time).alias("late"),
        F.max(whole_seconds_between("timestamp", publish_time)).alias(
            "max_lag_seconds"
        ),
    )


def find_duplicate_events(batches: DataFrame) -> DataFrame:
    """Return duplicated events with their publish time range and number of content ``variants``."""
    content_hash = unhex(sha2(to_json(struct(*EVENT_FIELDS)), 256))
    copies = materialize(
        event_copies(batches)
        .filter(col(EVENT_ID).isNotNull())
        .select(EVENT_ID, "message_id", "publish_time", content_hash.alias("variant"))
    )
    # Most events arrive only once. Filter them out before the distinct counts expand the rows.
    duplicate_ids = copies.groupBy(EVENT_ID).count().filter(col("count") > 1)
    return (
        lookup_join(copies, duplicate_ids, [EVENT_ID], "left_semi")
        .groupBy(EVENT_ID)
        .agg(
            count("*").alias("copies"),
            count_distinct("message_id").alias("batches"),
            count_distinct(utc_date("publish_time")).alias("publish_days"),
            F.min("publish_time").alias("first_publish_time"),
            F.max("publish_time").alias("last_publish_time"),
            count_distinct("variant").alias("variants"),
        )
    )


def find_publishing_gaps(
    batches: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=30),
    backlog_span: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` and count batches in the ``backlog_span`` after each.

    Such a gap cannot fit inside a time bucket of width ``gap_threshold``, so only the first and
    last publish time of each bucket need to be sorted.
    """
    bucket_bounds = batches.groupBy(
        floor_to("publish_time", gap_threshold).alias("step")
    ).agg(F.min("publish_time").alias("gap_end"), F.max("publish_time").alias("last"))
    gaps = with_running_aggregates(
        bucket_bounds, [], ["step"], maxima={"gap_start": "last"}, include_current=False
    ).filter(col("gap_end") > add_duration("gap_start", gap_threshold))

    first_bucket = floor_to("gap_end", backlog_span)
    backlog_buckets = explode(
        array(first_bucket, add_duration(first_bucket, backlog_span))
    )
    publish_time = col("publish_time")
    return (
        batches.select(
            "message_id",
            publish_time,
            floor_to(publish_time, backlog_span).alias("span"),
        )
        .join(
            gaps.select("gap_start", "gap_end", backlog_buckets.alias("span")), "span"
        )
        .filter(
            (publish_time >= col("gap_end"))
            & (publish_time < add_duration("gap_end", backlog_span))
        )
        .groupBy(
            "gap_start",
            "gap_end",
            whole_seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        )
        .agg(count_distinct("message_id").alias("backlog_batches"))
    )


def estimate_lag_quantiles(batches: DataFrame) -> DataFrame:
    """Estimate percentiles of the event-to-publish lag in seconds, per publish date."""
    copies = event_copies(batches, ["timestamp"]).filter(col("timestamp").isNotNull())
    lag_seconds = whole_seconds_between("timestamp", "publish_time")
    quantiles = [percentile / 100 for percentile in LAG_PERCENTILES]
    daily_stats = copies.groupBy(utc_date("publish_time").alias("publish_date")).agg(
        count("*").alias("copies"),
        percentile_approx(lag_seconds, quantiles, LAG_ACCURACY).alias("lags"),
    )
    return daily_stats.withColumns(
        {
            f"p{percentile}_seconds": col("lags")[i]
            for i, percentile in enumerate(LAG_PERCENTILES)
        }
    ).drop("lags")


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events made or missed the morning rebuild, per event date."""
    return summarize_lateness_by_day(inputs.load_batches_for_parsing(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events that arrived more than once."""
    return find_duplicate_events(inputs.load_batches_for_parsing(spark, data_dir))


def ingest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion gaps longer than 30 minutes and the backlog after each."""
    return find_publishing_gaps(inputs.batches(spark, data_dir))


def approx_ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate daily percentiles of the lag from event time to publish time."""
    return estimate_lag_quantiles(inputs.load_batches_for_parsing(spark, data_dir))
