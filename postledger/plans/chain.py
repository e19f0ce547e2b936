"""End-to-end pipeline from signed webhook requests to campaign reports."""

from datetime import UTC, date, datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from postledger.functions.times import DAY, date_range_inclusive, utc_day
from postledger.plans.campaigns.reports import write_reports
from postledger.plans.campaigns.settings import ReportSettings
from postledger.plans.daily.build import (
    MORNING_BUILD_TIME,
    Build,
    extract_multi_build_events,
)
from postledger.plans.daily.replay import DAYS_PER_STEP
from postledger.plans.ingest.webhook import ingest_deliveries
from postledger.sources import inputs
from postledger.sources.progress import ProgressStore
from postledger.sources.sliced_table import daily_table, raw_table
from postledger.sources.workspace import new_output_folder

DEFAULT_FIRST_DAY = date(2024, 6, 7)
DEFAULT_CHAIN_SETTINGS = ReportSettings(as_of=datetime(2024, 6, 11, 9, tzinfo=UTC))


def run_chain(
    deliveries: DataFrame,
    keys: DataFrame,
    folder: str,
    first_day: date,
    settings: ReportSettings,
) -> None:
    """Update ``raw``, ``rejected``, ``daily`` and ``reports`` under ``folder`` to the as-of time.

    Each day from ``first_day`` whose morning build was due by then is built once. Rerunning after
    an interruption resumes at the unfinished stage; a later as-of time adds the new days.
    """
    spark = deliveries.sparkSession
    raw = raw_table(spark, f"{folder}/raw")
    daily = daily_table(spark, f"{folder}/daily")
    progress = ProgressStore(spark, f"{folder}/progress")
    finished = progress.finished()
    run_id = f"{settings.as_of.astimezone(UTC):%Y%m%dT%H%M%SZ}"

    if f"ingest-{run_id}" not in finished:
        ingest_deliveries(deliveries, keys, raw.path, f"{folder}/rejected")
        progress.record(f"ingest-{run_id}")

    last_day = utc_day(settings.as_of - MORNING_BUILD_TIME) - DAY
    pending_days = [
        day
        for day in date_range_inclusive(first_day, last_day)
        if f"daily-{day}" not in finished
    ]
    for days in batched(pending_days, DAYS_PER_STEP):
        builds = [Build.morning_after(day) for day in days]
        raw_df = raw.read({day for build in builds for day in build.ingest_days})
        daily.replace(
            extract_multi_build_events(inputs.repartition_for_parsing(raw_df), builds),
            days,
        )
        for day in days:
            progress.record(f"daily-{day}")

    write_reports(daily.read(settings.days), settings, f"{folder}/reports")


def webhook_to_reports(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    settings: ReportSettings = DEFAULT_CHAIN_SETTINGS,
) -> DataFrame:
    """Run the pipeline from the webhook request log alone and return the resulting summary."""
    folder = new_output_folder(spark, "chain")
    deliveries = inputs.repartition_for_parsing(
        inputs.load_webhook_deliveries(spark, data_dir)
    )
    run_chain(
        deliveries, inputs.webhook_keys(spark, data_dir), folder, first_day, settings
    )
    return spark.read.parquet(f"{folder}/reports/summary")
