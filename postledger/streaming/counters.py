"""Streaming counters per campaign and bounce rate alerts per recipient domain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, window

from postledger.functions.addresses import domain
from postledger.functions.events import is_event
from postledger.functions.times import REPORT_ZONE, local_date, utc_date
from postledger.operators.payloads import timely_copies
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, EVENT_ID
from postledger.sources.sliced_table import PartitionedTable
from postledger.sources.workspace import new_output_folder
from postledger.streaming.distinct_counts import count_distinct_into
from postledger.streaming.runner import StreamRunConfig

ALERT_WINDOW = "60 minutes"
ALERT_SLIDE = "15 minutes"
ALERT_MIN_BOUNCES = 3
ALERT_PERCENT = 20

_METADATA_SCHEMA = "last_event_at timestamp, batch_id bigint"


def _counter_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = f"{CAMPAIGN_ID} bigint, date date, event string, events bigint, uu bigint"
    return PartitionedTable(spark, path, f"{schema}, {_METADATA_SCHEMA}", "date")


def count_campaign_events(
    batches: DataFrame, table_path: str, run: StreamRunConfig, zone: str = REPORT_ZONE
) -> None:
    """Maintain distinct event and recipient counts per campaign, local date and event type."""
    events = (
        timely_copies(batches, [EVENT_ID, CAMPAIGN_ID, "event", "email"])
        .dropna(subset=[EVENT_ID, CAMPAIGN_ID, "event"])
        .withColumn("date", local_date("timestamp", zone))
    )
    writer = count_distinct_into(
        _counter_table(batches.sparkSession, table_path),
        events,
        keys=[CAMPAIGN_ID, "date", "event"],
        counted={"events": col(EVENT_ID), "uu": col("email")},
    )
    run.execute(writer)


def read_campaign_counters(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current campaign counters."""
    return _counter_table(spark, table_path).read().drop("batch_id")


def _window_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = (
        "domain string, window_start timestamp, attempts bigint, bounces bigint, "
        "bounce_rate double, alert boolean, day date"
    )
    return PartitionedTable(spark, path, f"{schema}, {_METADATA_SCHEMA}", "day")


def watch_bounces(batches: DataFrame, table_path: str, run: StreamRunConfig) -> None:
    """Count attempts and bounces per domain and one-hour sliding window, with an ``alert`` flag."""
    attempts = (
        timely_copies(batches, [EVENT_ID, "event", "email"])
        .filter(is_event("delivered", "bounce"))
        .withColumn("domain", domain())
        .dropna(subset=[EVENT_ID, "domain"])
        .withColumn(
            "window_start", window("timestamp", ALERT_WINDOW, ALERT_SLIDE)["start"]
        )
        .withColumn("day", utc_date("window_start"))
    )
    bounce_count = col("bounces")
    attempt_count = col("attempts")
    writer = count_distinct_into(
        _window_table(batches.sparkSession, table_path),
        attempts,
        keys=["domain", "window_start", "day"],
        counted={
            "attempts": col(EVENT_ID),
            "bounces": when(is_event("bounce"), col(EVENT_ID)),
        },
        derived={
            "bounce_rate": bounce_count / attempt_count,
            "alert": (bounce_count >= ALERT_MIN_BOUNCES)
            & (bounce_count * 100 >= attempt_count * ALERT_PERCENT),
        },
    )
    run.execute(writer)


def read_bounce_windows(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the windows that have at least one bounce."""
    windows = _window_table(spark, table_path).read().filter(col("bounces") > 0)
    return windows.drop("day", "last_event_at", "batch_id")


def stream_campaign_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into a new table of campaign counters."""
    path = new_output_folder(spark, "campaign-counters")
    count_campaign_events(
        inputs.load_batch_stream(spark, data_dir),
        path,
        StreamRunConfig(f"{path}-progress"),
    )
    return read_campaign_counters(spark, path)


def stream_bounce_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into a new table of bounce windows and alerts."""
    path = new_output_folder(spark, "bounce-windows")
    watch_bounces(
        inputs.load_batch_stream(spark, data_dir),
        path,
        StreamRunConfig(f"{path}-progress"),
    )
    return read_bounce_windows(spark, path)
