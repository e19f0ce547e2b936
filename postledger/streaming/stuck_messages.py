"""Detect messages with no delivery outcome within ``STUCK_TIMEOUT`` of being processed.

The state store keeps each message's earliest processed, deferred and outcome timestamps, plus the
latest publish time, which serves as stream time. A message without an on-time outcome stays in the
null partition until stream time passes its deadline, then moves to the deadline's day partition.
Day partitions are reread only for messages with new events, since late data can still resolve them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)

from postledger.functions.events import (
    OUTCOMES,
    min_event_timestamp,
    is_event,
    max_event_timestamp,
)
from postledger.functions.times import add_duration, utc_date
from postledger.operators.joins import (
    lookup_join,
    materialize_with_size,
    global_aggregate,
)
from postledger.operators.payloads import is_timely, payload_records, with_typed_fields
from postledger.operators.upserts import UpsertTable
from postledger.sources import inputs
from postledger.sources.schemas import MESSAGE_ID
from postledger.sources.sliced_table import PartitionedTable
from postledger.sources.workspace import new_output_folder
from postledger.streaming.runner import StreamRunConfig, for_each_batch

STUCK_TIMEOUT = timedelta(hours=6)


def _pending_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of unresolved messages. ``day`` is null until the deadline has passed."""
    schema = (
        f"{MESSAGE_ID} string, processed_at timestamp, deadline timestamp, deferrals bigint, "
        "day date"
    )
    return UpsertTable(spark, path, schema, [MESSAGE_ID, "day"], "day")


def _deferral_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = f"{MESSAGE_ID} string, deferred_at timestamp, day date"
    return PartitionedTable(
        spark, f"{path}/_state/deferrals", schema, "day", [MESSAGE_ID]
    )


def _extract_milestones(batches: DataFrame) -> DataFrame:
    """Roll up timestamps per deferral, per message and globally (null ID, for stream time)."""
    fields = [MESSAGE_ID, "event", "timestamp"]
    # Keep batches without a usable event, because they still advance stream time.
    events = with_typed_fields(payload_records(batches, fields), fields)
    is_relevant = (
        is_timely()
        & is_event("processed", "deferred", *OUTCOMES)
        & isnotnull(MESSAGE_ID)
    )
    max_level = when(is_relevant, 1 + is_event("deferred").cast("int")).otherwise(0)
    level = col("level")
    return (
        events.withColumn("level", explode(sequence(lit(0), max_level)))
        .groupBy(
            when(level > 0, col(MESSAGE_ID)).alias(MESSAGE_ID),
            when(level > 1, col("timestamp")).alias("deferred_at"),
        )
        .agg(
            min_event_timestamp("processed").alias("processed_at"),
            max_event_timestamp("processed").alias("last_processed_at"),
            min_event_timestamp("deferred").alias("first_deferred_at"),
            min_event_timestamp(*OUTCOMES).alias("resolved_at"),
            F.max("publish_time").alias("published_at"),
        )
    )


def _explode_date_ranges(df: DataFrame, start: Column, end: Column) -> DataFrame:
    date_ranges = (
        df.filter(start <= end).select(utc_date(start), utc_date(end)).distinct()
    )
    return date_ranges.toDF("first", "last").select(
        explode(sequence("first", "last")).alias("day")
    )


def update_pending(milestones: DataFrame, table_path: str) -> None:
    """Idempotently merge the milestones updated by one micro-batch into the pending table."""
    pending_table = _pending_table(milestones.sparkSession, table_path)
    deferral_table = _deferral_table(milestones.sparkSession, table_path)
    deferrals = milestones.filter(col("deferred_at").isNotNull())
    deferral_table.append(deferrals.withColumn("day", utc_date("deferred_at")))

    deadline = col("deadline")
    messages = (
        milestones.dropna(subset=[MESSAGE_ID, "processed_at"])
        .drop("deferred_at")
        .withColumn("deadline", add_duration("processed_at", STUCK_TIMEOUT))
    )
    unresolved = materialize_with_size(
        messages.filter(isnull("resolved_at") | (col("resolved_at") > deadline))
    )
    deferral_days = deferral_table.slices_in(
        _explode_date_ranges(unresolved.rows, col("first_deferred_at"), deadline)
    )
    deferral_counts = (
        lookup_join(
            deferral_table.read(deferral_days), unresolved.for_join, [MESSAGE_ID]
        )
        .filter(col("deferred_at") <= deadline)
        .groupBy(MESSAGE_ID)
        .agg(count_distinct("deferred_at").alias("deferrals"))
    )
    unresolved_with_counts = unresolved.rows.join(
        deferral_counts, MESSAGE_ID, "left"
    ).fillna(0, ["deferrals"])

    # A message may be stored in the deadline partition of any of its processed events.
    candidate_days = _explode_date_ranges(
        messages, deadline, add_duration("last_processed_at", STUCK_TIMEOUT)
    )
    stuck = pending_table.read(
        pending_table.slices.slices_in(candidate_days),
        among=messages.select(MESSAGE_ID),
    )
    not_yet_due = pending_table.read([None])
    unchanged = not_yet_due.join(messages, MESSAGE_ID, "left_anti").drop("day")
    day = when(
        deadline < global_aggregate(milestones, F.max("published_at")),
        utc_date(deadline),
    )
    updated = unchanged.union(
        unresolved_with_counts.select(*unchanged.columns)
    ).withColumn("day", day)
    pending_table.supersede(not_yet_due.union(stuck), updated)


def watch_stuck_messages(
    batches: DataFrame, table_path: str, run: StreamRunConfig
) -> None:
    """Maintain the table of messages without an on-time outcome from a stream of batches."""
    milestones = _extract_milestones(batches)
    run.execute(
        for_each_batch(
            milestones, lambda batch_df, _: update_pending(batch_df, table_path)
        )
    )


def read_stuck_messages(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the messages whose deadline has passed without an outcome."""
    return _pending_table(spark, table_path).read().dropna(subset="day").drop("day")


def stream_stuck_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches and return the stuck messages."""
    path = new_output_folder(spark, "stuck-messages")
    watch_stuck_messages(
        inputs.load_batch_stream(spark, data_dir),
        path,
        StreamRunConfig(f"{path}-progress"),
    )
    return read_stuck_messages(spark, path)
