"""Campaign metrics keyed by campaign id only, so renaming a campaign does not affect them."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    explode,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from postledger.functions.events import ENGAGEMENTS, count_events, is_event
from postledger.functions.times import local_date
from postledger.operators.joins import lookup_join, materialize_with_size
from postledger.plans.campaigns.reports import ENGAGEMENT_COLUMNS, SUMMARY_TYPES
from postledger.plans.campaigns.settings import DEFAULT_SETTINGS, ReportSettings
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, CAMPAIGN_NAME

COMPARED_ZONES = ("Asia/Tokyo", "UTC", "America/New_York")
COMPARED_PERIODS = (1, 7, 28)


def _with_engagement(
    campaigns: DataFrame, attributed: DataFrame, keys: list[str]
) -> DataFrame:
    """Add total and unique open and click counts to each campaign, defaulting to 0."""
    per_recipient = attributed.groupBy(*keys, "email").agg(
        *(count_events(event).alias(event) for event in ENGAGEMENTS)
    )
    totals = per_recipient.groupBy(*keys).agg(
        *(F.sum(event).alias(f"{event}_count") for event in ENGAGEMENTS),
        *(
            count(when(col(event) > 0, col("email"))).alias(f"{event}_uu")
            for event in ENGAGEMENTS
        ),
    )
    return campaigns.join(totals, keys, "left").fillna(0, ENGAGEMENT_COLUMNS)


def build_aligned_summary(daily: DataFrame, settings: ReportSettings) -> DataFrame:
    """Return one row per sent campaign id, with its latest name and earliest event date."""
    events = settings.window(daily).filter(col(CAMPAIGN_ID).isNotNull())
    per_name = events.groupBy(CAMPAIGN_ID, CAMPAIGN_NAME).agg(
        F.max("timestamp").alias("last_seen"),
        F.min("date").alias("issue_date"),
        *(count_events(name).alias(name) for name in SUMMARY_TYPES),
    )
    recency_key = struct(col(CAMPAIGN_NAME).isNotNull(), "last_seen", CAMPAIGN_NAME)
    campaigns = materialize_with_size(
        per_name.groupBy(CAMPAIGN_ID)
        .agg(
            max_by(CAMPAIGN_NAME, recency_key).alias(CAMPAIGN_NAME),
            F.min("issue_date").alias("issue_date"),
            *(F.sum(name).alias(name) for name in SUMMARY_TYPES),
        )
        .filter(col("processed") > 0)
    )
    issue_dates = campaigns.for_join.select(CAMPAIGN_ID, "issue_date")
    attributed = lookup_join(
        events.filter(is_event(*ENGAGEMENTS)), issue_dates, [CAMPAIGN_ID]
    ).filter(datediff("date", "issue_date") <= settings.period_days)
    return _with_engagement(campaigns.rows, attributed, [CAMPAIGN_ID]).withColumns(
        {
            f"{event}_rate": try_divide(f"{event}_uu", "delivered")
            for event in ENGAGEMENTS
        }
    )


def _zone_and_local_date(settings: ReportSettings) -> Column:
    """Return a struct of time zone and local date, or null for rows outside the report range."""
    date_col = local_date("timestamp", settings.zone).alias("date")
    return when(
        settings.covers_slice(), struct(lit(settings.zone).alias("time_zone"), date_col)
    )


def compare_settings(
    daily: DataFrame,
    settings: ReportSettings,
    zones: Sequence[str] = COMPARED_ZONES,
    periods: Sequence[int] = COMPARED_PERIODS,
) -> DataFrame:
    """Compute engagement per campaign id for each combination of time zone and attribution period."""
    variants = [replace(settings, zone=zone) for zone in zones]
    in_any_range = col("event_date").between(
        min(variant.first_day for variant in variants),
        max(variant.last_day for variant in variants),
    )
    events = (
        daily.filter(in_any_range & col(CAMPAIGN_ID).isNotNull())
        .select(
            CAMPAIGN_ID,
            "event",
            "email",
            inline(array(*map(_zone_and_local_date, variants))),
        )
        .filter(col("time_zone").isNotNull())
    )
    campaigns = materialize_with_size(
        events.filter(is_event("processed"))
        .groupBy("time_zone", CAMPAIGN_ID)
        .agg(F.min("date").alias("issue_date"))
        .withColumn("period_days", explode(lit(list(periods))))
    )
    attributed = lookup_join(
        events.filter(is_event(*ENGAGEMENTS)),
        campaigns.for_join,
        ["time_zone", CAMPAIGN_ID],
    ).filter(datediff("date", "issue_date") <= col("period_days"))
    return _with_engagement(
        campaigns.rows, attributed, ["time_zone", "period_days", CAMPAIGN_ID]
    )


def campaign_summary_aligned(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the campaign summary with one issue date per id, so that all bounces are counted."""
    return build_aligned_summary(inputs.load_daily_events(spark, data_dir), settings)


def report_settings_comparison(
    spark: SparkSession, data_dir: str, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare engagement across report time zones and attribution periods."""
    return compare_settings(inputs.load_daily_events(spark, data_dir), settings)
