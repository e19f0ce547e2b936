"""Analysis of delivery failure reasons reported by receiving servers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    lower,
    max_by,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from postledger.functions.addresses import address, mask_addresses
from postledger.functions.events import is_event
from postledger.operators.joins import lookup_join
from postledger.sources import inputs
from postledger.sources.workspace import materialize


def normalize_reason(reason: Column | str = "reason") -> Column:
    """Lowercase a failure reason, collapse whitespace and mask addresses and numbers."""
    normalized = trim(regexp_replace(mask_addresses(lower(reason)), r"[ \t\r\n]+", " "))
    return regexp_replace(normalized, "[0-9]+", "#")


def count_failures_by_template(daily: DataFrame) -> DataFrame:
    """Count bounces and drops by reason template, with the most frequent status code for each."""
    group_keys = ["event", "template"]
    failures = materialize(
        daily.filter(is_event("bounce", "dropped"))
        .groupBy("event", normalize_reason().alias("template"), "status", "email")
        .count()
    )
    templates = failures.groupBy(*group_keys).agg(
        F.sum("count").alias("events"), count_distinct("email").alias("recipients")
    )
    top_statuses = (
        failures.filter(col("status").isNotNull())
        .groupBy(*group_keys, "status")
        .agg(F.sum("count").alias("count"))
        .groupBy(*group_keys)
        .agg(min_by("status", struct(-col("count"), "status")).alias("top_status"))
    )
    totals = failures.groupBy("event").agg(F.sum("count").alias("total"))
    return (
        lookup_join(
            lookup_join(templates, top_statuses, group_keys, "left"), totals, ["event"]
        )
        .withColumn("share", col("events") / col("total"))
        .drop("total")
    )


def find_soft_bouncing_addresses(daily: DataFrame) -> DataFrame:
    """Find addresses with soft bounces since their last delivery and count the days affected.

    Soft bounces do not trigger suppression, but a mailbox that stays full for weeks is effectively
    undeliverable, and sending to it harms sender reputation.
    """
    events = daily.withColumn("address", address()).dropna(subset="address")
    last_deliveries = (
        events.filter(is_event("delivered"))
        .groupBy("address")
        .agg(F.max("timestamp").alias("last_delivered_at"))
    )
    soft_bounces = events.filter(is_event("bounce") & col("status").startswith("4"))
    return (
        lookup_join(soft_bounces, last_deliveries, ["address"], "left")
        .filter(coalesce(col("timestamp") > col("last_delivered_at"), lit(True)))
        .groupBy("address", "last_delivered_at")
        .agg(
            count_distinct("event_date").alias("bounce_days"),
            F.min("timestamp").alias("bouncing_since"),
            max_by("status", struct("timestamp", "status")).alias("last_status"),
        )
    )


def soft_bounce_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with ongoing soft bounces as candidates for list cleaning."""
    return find_soft_bouncing_addresses(inputs.load_daily_events(spark, data_dir))


def bounce_reason_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounce and drop counts per normalized reason template."""
    return count_failures_by_template(inputs.load_daily_events(spark, data_dir))
