"""Deliverability per recipient domain. Expect skew: one domain may receive a third of all mail."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
)

from postledger.functions.addresses import domain
from postledger.functions.events import (
    count_events,
    min_event_timestamp,
    is_event,
    is_hard_bounce,
)
from postledger.functions.times import whole_seconds_between
from postledger.operators.near_strings import near_matches
from postledger.operators.percentiles import exact_percentiles
from postledger.sources import inputs
from postledger.sources.schemas import MESSAGE_ID
from postledger.sources.workspace import materialize

TRACKED_TYPES = ("delivered", "deferred", "bounce", "dropped", "spamreport")
LATENCY_PERCENTILES = {
    "p50_seconds": 50,
    "p90_seconds": 90,
    "p99_seconds": 99,
    "max_seconds": 100,
}


def compute_monthly_deliverability(daily: DataFrame) -> DataFrame:
    """Compute outcome counts, bounce rate and complaint rate per domain and month."""
    return (
        daily.filter(is_event(*TRACKED_TYPES))
        .groupBy(domain().alias("domain"), trunc("event_date", "month").alias("month"))
        .agg(
            *(
                count_events(event_type).alias(event_type)
                for event_type in TRACKED_TYPES
            ),
            count_if(is_hard_bounce()).alias("hard_bounce"),
        )
        .withColumn(
            "bounce_rate", try_divide("bounce", col("delivered") + col("bounce"))
        )
        .withColumn("complaint_rate", try_divide("spamreport", "delivered"))
    )


def compute_latency_percentiles(daily: DataFrame) -> DataFrame:
    """Compute exact percentiles of acceptance-to-delivery latency per domain, in seconds."""
    latency = whole_seconds_between(
        min_event_timestamp("processed"), min_event_timestamp("delivered")
    )
    messages = (
        daily.filter(col(MESSAGE_ID).isNotNull())
        .groupBy(MESSAGE_ID)
        .agg(domain(F.min("email")).alias("domain"), latency.alias("latency"))
        .filter(col("latency") >= 0)
    )
    percentiles = exact_percentiles(
        messages, ["domain"], "latency", LATENCY_PERCENTILES
    )
    return percentiles.withColumnRenamed("count", "messages")


def detect_bounce_anomalies(
    daily: DataFrame,
    baseline_days: int = 28,
    min_attempts: int = 5,
    min_bounces: int = 3,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Flag daily bounce spikes by z-score against each domain's trailing bounce rate.

    The baseline uses Laplace smoothing (one extra bounce and delivery), so it is never 0 or 1.
    """
    daily_counts = (
        daily.filter(is_event("delivered", "bounce"))
        .groupBy(domain().alias("domain"), "event_date")
        .agg(count("*").alias("attempts"), count_events("bounce").alias("bounces"))
        .filter(col("domain").isNotNull())
    )
    baseline_window = Window.partitionBy("domain").orderBy(unix_date("event_date"))
    baseline_window = baseline_window.rangeBetween(-baseline_days, -1)
    attempts = col("attempts")
    bounces = col("bounces")
    rate = col("baseline_rate")
    z_score = (bounces - attempts * rate) / sqrt(attempts * rate * (1 - rate))
    return (
        daily_counts.withColumn("known", F.sum(attempts).over(baseline_window))
        .withColumn(
            "baseline_rate",
            (F.sum(bounces).over(baseline_window) + 1) / (col("known") + 2),
        )
        .filter((attempts >= min_attempts) & (col("known") >= min_attempts))
        .withColumn("z_score", F.round(z_score, 6))
        .withColumn(
            "anomalous", (col("z_score") > min_z_score) & (bounces >= min_bounces)
        )
        .drop("known")
    )


def suggest_typo_corrections(daily: DataFrame, max_distance: int = 2) -> DataFrame:
    """Fuzzy-match each bounce-only domain to the closest domain with deliveries, if any."""
    domains = materialize(
        daily.filter(is_event("delivered", "bounce"))
        .groupBy(domain().alias("domain"))
        .agg(
            count_events("delivered").alias("delivered"),
            count_events("bounce").alias("bounces"),
        )
    ).filter(col("domain") != "")
    bounce_only_domains = domains.filter(col("delivered") == 0).drop("delivered")
    deliverable_domains = domains.filter(col("delivered") > 0).select(
        col("domain").alias("suggestion"), "delivered"
    )
    best_matches = (
        near_matches(
            bounce_only_domains.select("domain"),
            "domain",
            deliverable_domains,
            "suggestion",
            max_distance,
        )
        .groupBy("domain")
        .agg(F.min(struct("distance", -col("delivered"), "suggestion")).alias("best"))
    )
    return bounce_only_domains.join(best_matches, "domain", "left").select(
        "domain", "bounces", "best.suggestion", "best.distance"
    )


def domain_deliverability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcome counts and bounce and complaint rates per recipient domain and month."""
    return compute_monthly_deliverability(inputs.load_daily_events(spark, data_dir))


def delivery_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery latency percentiles per recipient domain."""
    return compute_latency_percentiles(inputs.load_daily_events(spark, data_dir))


def bounce_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a domain's bounce rate far exceeds its trailing four-week baseline."""
    return detect_bounce_anomalies(inputs.load_daily_events(spark, data_dir))


def domain_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely typo corrections for bounce-only domains."""
    return suggest_typo_corrections(inputs.load_daily_events(spark, data_dir))
