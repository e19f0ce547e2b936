"""Detect clicks by link scanners, which follow several links in a message within seconds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    row_number,
    size,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from postledger.functions.events import is_event
from postledger.functions.links import url_path
from postledger.functions.times import floor_to, to_micros, add_duration
from postledger.operators.joins import lookup_join
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, MESSAGE_ID

BURST_RADIUS = timedelta(seconds=10)
MIN_BURST_PATHS = 3


def _collect_nearby_paths(
    clicks: DataFrame, radius: timedelta, min_paths: int
) -> DataFrame:
    """Collect the candidate URL paths for burst detection per message and time bucket.

    Buckets are one radius wide, so a click's window covers its own bucket, the end of the previous
    one and the start of the next. Only the nearest ``min_paths`` paths from each of the three are
    needed, regardless of how many were clicked.
    """
    visits = (
        clicks.dropna(subset=[MESSAGE_ID, "path"])
        .groupBy(MESSAGE_ID, "cell", "path")
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    offset = col("side")
    candidates = visits.withColumn("side", explode(lit([-1, 0, 1]))).withColumn(
        "cell", col("cell") + offset * to_micros(radius)
    )
    sort_key = when(offset > 0, -unix_micros("last")).otherwise(unix_micros("first"))
    proximity_window = Window.partitionBy(MESSAGE_ID, "cell", "side").orderBy(sort_key)
    return (
        candidates.withColumn("rank", row_number().over(proximity_window))
        .filter(col("rank") <= min_paths)
        .groupBy(MESSAGE_ID, "cell")
        .agg(collect_list(struct("path", "first", "last")).alias("nearby"))
        .filter(size("nearby") >= min_paths)
    )


def with_burst_flag(
    daily_events: DataFrame,
    radius: timedelta = BURST_RADIUS,
    min_paths: int = MIN_BURST_PATHS,
) -> DataFrame:
    """Return clicks with a ``suspect`` flag marking those that are part of a burst.

    A click is flagged if at least ``min_paths`` distinct URL paths in the same message were clicked
    within ``radius`` of it.
    """
    clicks = daily_events.filter(is_event("click")).withColumns(
        {"path": url_path(), "cell": unix_micros(floor_to("timestamp", radius))}
    )
    visits_in_radius = F.filter(
        "nearby",
        lambda visit: (visit["first"] <= add_duration("timestamp", radius))
        & (visit["last"] >= add_duration("timestamp", -radius)),
    )
    is_burst = (
        zeroifnull(array_size(array_distinct(visits_in_radius["path"]))) >= min_paths
    )
    joined = lookup_join(
        clicks,
        _collect_nearby_paths(clicks, radius, min_paths),
        [MESSAGE_ID, "cell"],
        "left",
    )
    return joined.select(*daily_events.columns, is_burst.alias("suspect"))


def count_scanner_clicks_by_campaign(daily_events: DataFrame) -> DataFrame:
    """Count total and suspect clicks, and total and human unique clickers, per campaign."""
    return (
        with_burst_flag(daily_events)
        .groupBy(CAMPAIGN_ID, "email")
        .agg(count("*").alias("clicks"), count_if("suspect").alias("suspects"))
        .groupBy(CAMPAIGN_ID)
        .agg(
            F.sum("clicks").alias("click_count"),
            F.sum("suspects").alias("suspect_count"),
            count("email").alias("click_uu"),
            count(when(col("clicks") > col("suspects"), col("email"))).alias(
                "human_uu"
            ),
        )
    )


def scanner_click_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each campaign's clicks come from link scanners."""
    return count_scanner_clicks_by_campaign(inputs.load_daily_events(spark, data_dir))
