"""Replay a log of builds against the daily table."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    struct,
    unix_micros,
)

from postledger.functions.times import utc_date
from postledger.plans.daily.build import (
    DAYS_BACK,
    Build,
    copy_daily_table,
    extract_multi_build_events,
)
from postledger.sources import inputs
from postledger.sources.progress import ProgressStore
from postledger.sources.sliced_table import PartitionedTable
from postledger.sources.workspace import create_local_df, new_output_folder

DAYS_PER_STEP = 16

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each ``event_date``, which overwrites earlier runs' output."""
    jobs = create_local_df(
        runs.sparkSession, DAYS_BACK.items(), "job string, days_back int"
    )
    return (
        runs.join(jobs, "job")
        .groupBy(date_sub(utc_date("run_time"), "days_back").alias("event_date"))
        .agg(F.max(struct("run_time", "run_id", "job")).alias("run"))
        .select("event_date", "run.*")
    )


def get_logged_builds(runs: DataFrame) -> dict[int, Build]:
    """Return the builds in a scheduler log, keyed by run ID and ordered by start time."""
    build_runs = runs.filter(col("job").isin(*DAYS_BACK))
    run_rows = build_runs.select(unix_micros("run_time"), "run_id", "job").collect()
    return {
        run_id: Build(job, _EPOCH + timedelta(microseconds=run_time))
        for run_time, run_id, job in sorted(run_rows)
    }


def apply_builds(
    builds: Mapping[int, Build],
    batches: DataFrame,
    table: PartitionedTable,
    progress: ProgressStore,
    days_per_step: int = DAYS_PER_STEP,
) -> list[int]:
    """Replay ``builds`` against the table and return the run IDs that were executed.

    Only the last build for a date determines its partition, so earlier builds are recorded as
    superseded by it instead of being run. Builds already recorded in ``progress`` are skipped.
    """
    completed = progress.finished()
    latest_run_by_day = {build.day: run_id for run_id, build in builds.items()}
    pending_builds = {
        run_id: build
        for run_id, build in builds.items()
        if f"run-{run_id}" not in completed
    }
    executed_run_ids = []
    for step_days in batched(
        sorted({build.day for build in pending_builds.values()}), days_per_step
    ):
        if step_run_ids := [
            latest_run_by_day[day]
            for day in step_days
            if latest_run_by_day[day] in pending_builds
        ]:
            step_builds = [builds[run_id] for run_id in step_run_ids]
            table.replace(
                extract_multi_build_events(batches, step_builds),
                [build.day for build in step_builds],
            )
            executed_run_ids += step_run_ids
        for run_id, build in pending_builds.items():
            if build.day in step_days:
                superseded_by = (
                    None if run_id in step_run_ids else latest_run_by_day[build.day]
                )
                progress.record(
                    f"run-{run_id}",
                    **vars(build),
                    day=build.day,
                    superseded_by=superseded_by,
                )
    return executed_run_ids


def apply_runs(
    runs: DataFrame,
    batches: DataFrame,
    table: PartitionedTable,
    progress: ProgressStore,
    days_per_step: int = DAYS_PER_STEP,
) -> list[int]:
    """Replay all builds in a scheduler log with ``apply_builds``."""
    return apply_builds(
        get_logged_builds(runs), batches, table, progress, days_per_step
    )


def describe_partitions(daily_events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return partition statistics and the latest run ID for each date that has data or a build."""
    partition_stats = daily_events.groupBy("event_date").agg(
        count("*").alias("events"),
        count_distinct("email").alias("recipients"),
        F.max("publish_time").alias("last_publish_time"),
    )
    latest_runs = get_latest_runs(runs).select("event_date", "run_id")
    return latest_runs.join(partition_stats, "event_date", "full").fillna(
        0, ["events", "recipients"]
    )


def daily_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged builds against a copy of the daily table and summarize its partitions."""
    runs = inputs.build_runs(spark, data_dir)
    table = copy_daily_table(spark, data_dir, versioned=True)
    progress = ProgressStore(spark, new_output_folder(spark, "completed-runs"))
    apply_runs(runs, inputs.load_batches_for_parsing(spark, data_dir), table, progress)
    return describe_partitions(table.read(), runs)
