"""Table maintenance jobs called by a scheduler. All paths and times are passed in explicitly."""

from collections.abc import Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from postledger.functions.addresses import TEST_ADDRESSES
from postledger.operators.upserts import DEFAULT_BUCKETS
from postledger.plans import chain
from postledger.plans.campaigns import reports
from postledger.plans.campaigns.rolling_totals import RollingTotals
from postledger.plans.campaigns.settings import DEFAULT_SETTINGS, ReportSettings
from postledger.plans.consent import erasure, export, suppression
from postledger.plans.daily import listing, repair, replay, retention, shards, widening
from postledger.plans.daily.build import Build, BuildReport, build_partition
from postledger.plans.deliverability import status
from postledger.plans.ingest import compaction, webhook
from postledger.sources import inputs, schemas
from postledger.sources.progress import ProgressStore
from postledger.sources.sliced_table import daily_table
from postledger.streaming import (
    click_matching,
    counters,
    daily_refresh,
    landing,
    sessions,
    stuck_messages,
)
from postledger.streaming.runner import StreamRunConfig

_STREAMS = {
    "raw": landing.land_batches,
    "feed": landing.feed_events,
    "daily": daily_refresh.refresh_daily,
    "campaign-counters": counters.count_campaign_events,
    "bounce-alerts": counters.watch_bounces,
    "click-matches": click_matching.match_clicks,
    "stuck-messages": stuck_messages.watch_stuck_messages,
    "sessions": sessions.track_sessions,
}


def _load_batches(spark: SparkSession, path: str) -> DataFrame:
    return inputs.repartition_for_parsing(inputs.read_batches(spark, path))


def _scan_batches(spark: SparkSession, path: str, build: Build) -> DataFrame:
    return inputs.repartition_for_parsing(
        build.scan(inputs.read_batches(spark, path, build.ingest_days))
    )


def _read_posts_and_keys(
    spark: SparkSession, deliveries: str, keys: str
) -> tuple[DataFrame, DataFrame]:
    posts_df = inputs.repartition_for_parsing(
        spark.read.schema(schemas.DELIVERIES).parquet(deliveries)
    )
    return posts_df, spark.read.schema(schemas.WEBHOOK_KEYS).parquet(keys)


def _read_due_requests(spark: SparkSession, path: str, before: datetime) -> DataFrame:
    return erasure.get_due_requests(
        spark.read.schema(schemas.ERASURE_REQUESTS).parquet(path), before
    )


def ingest(
    spark: SparkSession, deliveries: str, keys: str, raw: str, rejected: str
) -> None:
    """Verify logged webhook posts and append them to the raw or quarantine table."""
    webhook.ingest_deliveries(
        *_read_posts_and_keys(spark, deliveries, keys), raw, rejected
    )


def stream(
    spark: SparkSession,
    into: Literal[*_STREAMS],
    source: str,
    table: str,
    progress: str,
    every: str = "",
    files_per_batch: int = 0,
) -> None:
    """Stream batches from a directory into a table, once or at an interval like '1 minute'."""
    batches_df = inputs.read_batch_stream(spark, source, files_per_batch)
    _STREAMS[into](batches_df, table, StreamRunConfig(progress, every))


def build_daily(
    spark: SparkSession,
    job: Literal["today", "lastday"],
    run_time: datetime,
    raw: str,
    daily: str,
    strict: bool = False,
    versioned: bool = False,
) -> BuildReport:
    """Overwrite the daily table's partition for the run date or the previous day."""
    build = Build(job, run_time)
    table = daily_table(spark, daily, versioned=versioned)
    return build_partition(
        _scan_batches(spark, raw, build), table, build, strict=strict
    )


def replay_builds(
    spark: SparkSession, runs: str, raw: str, daily: str, progress: str
) -> list[int]:
    """Replay the pending builds in the run log."""
    runs_df = spark.read.schema(schemas.BUILD_RUNS).parquet(runs)
    table = daily_table(spark, daily)
    return replay.apply_runs(
        runs_df, _load_batches(spark, raw), table, ProgressStore(spark, progress)
    )


def backfill(
    spark: SparkSession,
    first_day: date,
    last_day: date,
    raw: str,
    daily: str,
    progress: str,
) -> None:
    """Rebuild the daily partitions in a date range from the full raw table."""
    table = daily_table(spark, daily)
    repair.backfill(
        _load_batches(spark, raw),
        table,
        ProgressStore(spark, progress),
        first_day,
        last_day,
    )


def merge(spark: SparkSession, raw: str, daily: str) -> DataFrame:
    """Insert raw events missing from the daily table and return their counts by date."""
    new_events_df = repair.merge_new_events(
        _load_batches(spark, raw), daily_table(spark, daily)
    )
    return new_events_df.groupBy("event_date").count().orderBy("event_date")


def add_columns(
    spark: SparkSession, columns: Sequence[str], raw: str, daily: str
) -> list[date]:
    """Add payload keys as daily table columns, each given as NAME:KEY or NAME:KEY:bigint."""
    new_columns = [widening.NewColumn(*column.split(":")) for column in columns]
    return widening.evolve_daily_schema(_load_batches(spark, raw), daily, new_columns)


def retire(
    spark: SparkSession, first_day: date, daily: str, archive: str
) -> list[date]:
    """Delete daily partitions older than a cutoff date, after archiving their counts."""
    table = daily_table(spark, daily)
    return retention.expire_partitions(
        table, retention.archive_table(spark, archive), first_day
    )


def compact(spark: SparkSession, raw: str, destination: str, live_from: date) -> None:
    """Compact the raw table into a live table and an archive in a new directory."""
    compaction.compact_raw(inputs.read_batches(spark, raw), destination, live_from)


def list_events(
    spark: SparkSession,
    run_time: datetime,
    raw: str,
    test_addresses: Sequence[str] = TEST_ADDRESSES,
) -> DataFrame:
    """List the events for the run date with hashed recipients."""
    batches_df = _scan_batches(spark, raw, Build("today", run_time))
    return listing.list_events(batches_df, run_time, test_addresses)


def write_reports(
    spark: SparkSession, settings: ReportSettings, daily: str, folder: str
) -> None:
    """Write the campaign summary, detail and click ranking reports."""
    reports.write_reports(
        inputs.read_daily(spark, daily, settings.days), settings, folder
    )


def write_shard_reports(
    spark: SparkSession, settings: ReportSettings, exported: str, folder: str
) -> None:
    """Write the three campaign reports from date-sharded JSON Lines directories."""
    shards.write_shard_reports(spark, exported, settings, folder)


def run_chain(
    spark: SparkSession,
    settings: ReportSettings,
    first_day: date,
    deliveries: str,
    keys: str,
    folder: str,
) -> None:
    """Run the pipeline from signed posts through the raw and daily tables to the three reports."""
    chain.run_chain(
        *_read_posts_and_keys(spark, deliveries, keys), folder, first_day, settings
    )


def advance_totals(
    spark: SparkSession,
    last_day: date,
    daily: str,
    totals: str,
    lookback_days: int = DEFAULT_SETTINGS.lookback_days,
) -> None:
    """Initialize the rolling campaign totals or advance them to the given date."""
    RollingTotals(spark, totals, lookback_days).advance_to(
        inputs.read_daily(spark, daily), last_day
    )


def load_statuses(
    spark: SparkSession, daily: str, table: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Build the message status table from the full daily table."""
    status.load_statuses(inputs.read_daily(spark, daily), table, buckets)


def update_statuses(spark: SparkSession, raw: str, table: str) -> DataFrame:
    """Upsert batches into the message status table and return counts by change type."""
    return (
        status.update_statuses(_load_batches(spark, raw), table)
        .groupBy("change_type")
        .count()
    )


def load_suppressions(
    spark: SparkSession, daily: str, table: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Build the suppression list from the full daily table."""
    suppression.load_suppressions(inputs.read_daily(spark, daily), table, buckets)


def update_suppressions(spark: SparkSession, raw: str, table: str) -> DataFrame:
    """Merge batches into the suppression list and return counts by change type."""
    changes_df = suppression.update_suppressions(_load_batches(spark, raw), table)
    return changes_df.groupBy("change_type").count()


def erase_daily(
    spark: SparkSession, before: datetime, requests: str, daily: str, receipts: str
) -> DataFrame:
    """Apply erasure requests made before a cutoff time to the daily table."""
    requests_df = _read_due_requests(spark, requests, before)
    return erasure.erase_from_daily(daily_table(spark, daily), requests_df, receipts)


def erase_raw(
    spark: SparkSession,
    before: datetime,
    requests: str,
    raw: str,
    unreadable: str,
    cleaned: str = "",
) -> DataFrame:
    """Apply erasure requests to the raw table, either in place or by writing a cleaned copy."""
    batches_df = _load_batches(spark, raw)
    requests_df = _read_due_requests(spark, requests, before)
    target = cleaned or raw
    return erasure.erase_from_payloads(
        batches_df, requests_df, target, unreadable, in_place=target == raw
    )


def export_shards(
    spark: SparkSession,
    daily: str,
    folder: str,
    first_day: date = date.min,
    last_day: date = date.max,
    compressed: bool = False,
) -> None:
    """Export the daily table, or a date range of it, as one JSON Lines directory per day."""
    events_df = inputs.read_daily(spark, daily)
    shards.export_shards(events_df, folder, first_day, last_day, compressed=compressed)


def export_pseudonymous(
    spark: SparkSession,
    daily: str,
    folder: str,
    test_addresses: Sequence[str] = TEST_ADDRESSES,
) -> None:
    """Export the pseudonymized event history with a manifest."""
    export.export_pseudonymous(inputs.read_daily(spark, daily), folder, test_addresses)


COMMANDS = (
    ingest,
    stream,
    build_daily,
    replay_builds,
    backfill,
    merge,
    add_columns,
    retire,
    compact,
    list_events,
    write_reports,
    write_shard_reports,
    run_chain,
    advance_totals,
    load_statuses,
    update_statuses,
    load_suppressions,
    update_suppressions,
    erase_daily,
    erase_raw,
    export_shards,
    export_pseudonymous,
)
