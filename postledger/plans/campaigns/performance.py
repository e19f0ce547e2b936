"""Campaign performance: conversion funnels and A/B test results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, struct, try_divide, when

from postledger.functions.events import (
    min_event_timestamp,
    has,
    is_event,
    max_event_timestamp,
)
from postledger.operators.joins import lookup_join
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, MESSAGE_ID

CAMPAIGN_VERSION = "marketing_campaign_version"

# Critical z-value for a two-sided test at the 5% significance level.
CRITICAL_Z = 1.96


def build_funnel(daily: DataFrame) -> DataFrame:
    """Count messages per campaign that were processed, delivered, opened and clicked, in order.

    Matching the sequence from both ends needs one join instead of one per stage. A message
    completes the funnel if its first delivery after processing is no later than its last open
    before the last click.
    """
    message_key = [CAMPAIGN_ID, MESSAGE_ID]
    events = daily.dropna(subset=message_key)
    bounds = (
        events.filter(is_event("processed", "click"))
        .groupBy(*message_key)
        .agg(
            min_event_timestamp("processed").alias("start"),
            max_event_timestamp("click").alias("end"),
        )
        .filter(col("start").isNotNull())
    )
    event_ts = col("timestamp")
    delivery_ts = F.min(
        when(is_event("delivered") & (event_ts >= col("start")), event_ts)
    )
    open_before_click_ts = F.max(
        when(is_event("open") & (event_ts <= col("end")), event_ts)
    )
    stages = (
        lookup_join(
            events.filter(is_event("processed", "delivered", "open")),
            bounds,
            message_key,
        )
        .groupBy(*message_key)
        .agg(
            delivery_ts.isNotNull().alias("delivered"),
            (max_event_timestamp("open") >= delivery_ts).alias("opened"),
            (open_before_click_ts >= delivery_ts).alias("clicked"),
        )
    )
    return (
        stages.groupBy(CAMPAIGN_ID)
        .agg(
            count("*").alias("processed"),
            *(
                count_if(stage).alias(stage)
                for stage in ("delivered", "opened", "clicked")
            ),
        )
        .withColumn("open_rate", try_divide("opened", "delivered"))
        .withColumn("click_to_open_rate", try_divide("clicked", "opened"))
    )


def evaluate_split_tests(daily: DataFrame) -> DataFrame:
    """Compare each version's open rate with its campaign's control using a two-proportion z-test.

    The control is the version whose name sorts first.
    """
    recipient_key = [CAMPAIGN_ID, CAMPAIGN_VERSION, "email"]
    versions = (
        daily.filter(is_event("delivered", "open"))
        .dropna(subset=recipient_key)
        .groupBy(*recipient_key)
        .agg(has("delivered").alias("reached"), has("open").alias("opened"))
        .filter("reached")
        .groupBy(CAMPAIGN_ID, CAMPAIGN_VERSION)
        .agg(count("*").alias("recipients"), count_if("opened").alias("openers"))
        .withColumn("open_rate", col("openers") / col("recipients"))
    )
    controls = versions.groupBy(CAMPAIGN_ID).agg(
        F.min(struct(CAMPAIGN_VERSION, "recipients", "openers", "open_rate")).alias(
            "control"
        )
    )
    control = col("control")
    sample_size = col("recipients")
    pooled_rate = (col("openers") + control["openers"]) / (
        sample_size + control["recipients"]
    )
    std_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / sample_size + 1 / control["recipients"])
    )
    z_score = when(
        col(CAMPAIGN_VERSION) != control[CAMPAIGN_VERSION],
        try_divide(col("open_rate") - control["open_rate"], std_error),
    )
    return lookup_join(versions, controls, [CAMPAIGN_ID]).select(
        CAMPAIGN_ID,
        CAMPAIGN_VERSION,
        control[CAMPAIGN_VERSION].alias("control_version"),
        "recipients",
        "openers",
        "open_rate",
        z_score.alias("z_score"),
        (F.abs(z_score) > CRITICAL_Z).eqNullSafe(True).alias("significant"),
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that reach each funnel stage, per campaign."""
    return build_funnel(inputs.load_daily_events(spark, data_dir))


def ab_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return A/B test open rates and the statistical significance of their differences."""
    return evaluate_split_tests(inputs.load_daily_events(spark, data_dir))
