"""Match each click to the latest preceding delivery, regardless of arrival order.

A stream-stream outer join would delay unmatched clicks for over a week and pair every click of a
message with every delivery. Instead, a click is written immediately with its best match so far and
is rematched when another delivery of its message arrives. Only changed rows are written.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, sequence, when

from postledger.functions.events import is_event
from postledger.functions.times import (
    DAY,
    add_duration,
    utc_date,
    whole_seconds_between,
)
from postledger.operators.joins import semi_join
from postledger.operators.ordered import as_of_join
from postledger.operators.payloads import timely_copies
from postledger.operators.upserts import UpsertTable
from postledger.sources import inputs
from postledger.sources.schemas import EVENT_ID, MESSAGE_ID
from postledger.sources.sliced_table import PartitionedTable
from postledger.sources.workspace import materialize, new_output_folder
from postledger.streaming.runner import StreamRunConfig, for_each_batch

MATCH_WINDOW = 7 * DAY

_CLICK_KEY = [MESSAGE_ID, EVENT_ID, "clicked_at", "day"]


def _match_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = (
        f"{EVENT_ID} string, {MESSAGE_ID} string, clicked_at timestamp, delivered_at timestamp, "
        "seconds_to_click bigint, day date"
    )
    return UpsertTable(spark, path, schema, _CLICK_KEY, "day")


def _delivery_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = f"{MESSAGE_ID} string, delivered_at timestamp, day date"
    return PartitionedTable(
        spark, f"{path}/_state/deliveries", schema, "day", [MESSAGE_ID]
    )


def _days_within_span(rows: DataFrame, span: timedelta) -> DataFrame:
    """Expand each ``day`` to all dates from it through ``day + span``. ``span`` may be negative."""
    days = sequence("day", date_add("day", span.days))
    return rows.select("day").distinct().select(explode(days).alias("day"))


def match_new_events(events: DataFrame, table_path: str) -> None:
    """Idempotently update the match table from one micro-batch of clicks and deliveries."""
    match_table = _match_table(events.sparkSession, table_path)
    delivery_table = _delivery_table(events.sparkSession, table_path)
    events = events.withColumn("day", utc_date("timestamp"))

    new_deliveries = events.filter(is_event("delivered"))
    delivery_table.append(new_deliveries.withColumnRenamed("timestamp", "delivered_at"))
    affected_days = match_table.slices.slices_in(
        _days_within_span(new_deliveries, MATCH_WINDOW)
    )
    existing_matches = materialize(
        match_table.read(affected_days, among=new_deliveries.select(MESSAGE_ID))
    )

    new_clicks = events.filter(is_event("click") & col(EVENT_ID).isNotNull())
    new_clicks = new_clicks.withColumnRenamed("timestamp", "clicked_at")
    clicks = materialize(
        new_clicks.select(*_CLICK_KEY)
        .union(existing_matches.select(*_CLICK_KEY))
        .distinct()
    )
    recent_deliveries = delivery_table.read(
        delivery_table.slices_in(_days_within_span(clicks, -MATCH_WINDOW))
    )
    candidates = (
        semi_join(recent_deliveries, clicks.select(MESSAGE_ID)).drop("day").distinct()
    )

    in_window = col("clicked_at") <= add_duration("delivered_at", MATCH_WINDOW)
    updated_matches = (
        as_of_join(clicks, candidates, [MESSAGE_ID], "clicked_at", "delivered_at")
        .withColumn("delivered_at", when(in_window, col("delivered_at")))
        .withColumn(
            "seconds_to_click", whole_seconds_between("delivered_at", "clicked_at")
        )
    )
    match_table.supersede(existing_matches, updated_matches)


def match_clicks(batches: DataFrame, table_path: str, run: StreamRunConfig) -> None:
    """Maintain the click-to-delivery match table from a stream of batches."""
    fields = [EVENT_ID, MESSAGE_ID, "event", "timestamp"]
    events = (
        timely_copies(batches, fields)
        .filter(is_event("click", "delivered") & col(MESSAGE_ID).isNotNull())
        .select(*fields)
    )
    run.execute(
        for_each_batch(
            events, lambda batch_df, _: match_new_events(batch_df, table_path)
        )
    )


def read_click_matches(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all clicks, with null delivery columns if none was delivered in the preceding week."""
    return _match_table(spark, table_path).read().drop("day")


def stream_click_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into a new click-to-delivery match table."""
    path = new_output_folder(spark, "click-matches")
    match_clicks(
        inputs.load_batch_stream(spark, data_dir),
        path,
        StreamRunConfig(f"{path}-progress"),
    )
    return read_click_matches(spark, path)
