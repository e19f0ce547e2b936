"""Backfill or merge events that missed their morning build into the daily table.

A backfill rebuilds partitions from the raw table, so all their batches must still be available. A
merge only inserts missing events, so it also works for days whose batches have expired.
"""

from datetime import date
from itertools import batched

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from postledger.functions.times import date_range_inclusive, utc_date
from postledger.operators.payloads import event_copies, deduplicate_earliest
from postledger.plans.daily.build import copy_daily_table
from postledger.sources import inputs
from postledger.sources.progress import ProgressStore
from postledger.sources.schemas import CAMPAIGN_ID, DAILY_EVENTS, EVENT_ID
from postledger.sources.sliced_table import PartitionedTable, daily_table
from postledger.sources.workspace import (
    materialize,
    new_scratch_folder,
    new_output_folder,
)

DAYS_PER_STEP = 31
DEFAULT_FIRST_DAY = date(2024, 6, 1)
DEFAULT_LAST_DAY = date(2024, 6, 10)

_EVENT_KEY = ["event_date", EVENT_ID]


def _copies_with_event_date(batches: DataFrame) -> DataFrame:
    return event_copies(batches).withColumn("event_date", utc_date("timestamp"))


def backfill(
    batches: DataFrame,
    table: PartitionedTable,
    progress: ProgressStore,
    first_day: date,
    last_day: date,
    days_per_step: int = DAYS_PER_STEP,
) -> list[date]:
    """Rebuild a date range from the earliest record of each event, however late it arrived.

    Skip the days already recorded in ``progress``, clear the partitions that have no events, and
    return the rebuilt days.
    """
    completed = progress.finished()
    pending_days = [
        day
        for day in date_range_inclusive(first_day, last_day)
        if str(day) not in completed
    ]
    events = deduplicate_earliest(_copies_with_event_date(batches)).filter(
        col("event_date").isin(pending_days)
    )
    if len(pending_days) > days_per_step:
        # Deduplicate the raw table once rather than in every step.
        staging_table = daily_table(
            table.spark, new_scratch_folder(table.spark, "backfill")
        )
        staging_table.overwrite(events)
        events = staging_table.read()
    for step_days in batched(pending_days, days_per_step):
        table.replace(events.filter(col("event_date").isin(*step_days)), step_days)
        for day in step_days:
            progress.record(day)
    return pending_days


def merge_new_events(batches: DataFrame, table: PartitionedTable) -> DataFrame:
    """Append the events missing from their date partition and return them.

    Existing files are never rewritten, and a rerun appends only what an interrupted run missed. The
    merge runs in ``spark.sql.shuffle.partitions`` tasks, so tune that to the number of batches.
    """
    raw_events = _copies_with_event_date(batches).dropna(subset=_EVENT_KEY)
    incoming_events = deduplicate_earliest(raw_events, _EVENT_KEY).select(
        *DAILY_EVENTS.names
    )
    # Unlike a checkpoint, persisting preserves partitioning and sort order, which the join reuses.
    incoming_events.persist(StorageLevel.DISK_ONLY)
    try:
        existing_events = table.read(table.slices_in(incoming_events)).dropna(
            subset=_EVENT_KEY
        )
        new_events = materialize(
            incoming_events.join(existing_events, _EVENT_KEY, "left_anti")
        )
    finally:
        incoming_events.unpersist()
    table.append(new_events)
    return new_events


def daily_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    last_day: date = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Rebuild a range of daily partitions from the full raw table."""
    output_dir = new_output_folder(spark, "backfill")
    table = daily_table(spark, f"{output_dir}/daily")
    progress = ProgressStore(spark, f"{output_dir}/progress")
    backfill(
        inputs.load_batches_for_parsing(spark, data_dir),
        table,
        progress,
        first_day,
        last_day,
    )
    return table.read()


def daily_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw events into a copy of the daily table and return the affected partitions' rows."""
    table = copy_daily_table(spark, data_dir)
    # This remains a pre-merge snapshot: its file listing is fixed, and the merge only adds files.
    snapshot = table.read()
    new_events = merge_new_events(
        inputs.load_batches_for_parsing(spark, data_dir), table
    )
    existing_events = snapshot.filter(
        col("event_date").isin(table.slices_in(new_events))
    )
    output_columns = [
        *_EVENT_KEY,
        "timestamp",
        "event",
        "email",
        CAMPAIGN_ID,
        "publish_time",
    ]
    return existing_events.select(*output_columns, lit("stored").alias("origin")).union(
        new_events.select(*output_columns, lit("inserted"))
    )
