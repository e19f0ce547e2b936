"""Recipient engagement profiles, cohort retention and rolling active counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    months_between,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from postledger.functions.events import ENGAGEMENTS, has, is_event, max_event_timestamp
from postledger.functions.times import REPORT_ZONE, local_date
from postledger.operators.joins import lookup_join, global_aggregate
from postledger.operators.ordered import with_running_aggregates
from postledger.sources import inputs
from postledger.sources.schemas import MESSAGE_ID
from postledger.sources.workspace import materialize


def build_engagement_profiles(
    daily: DataFrame, inactivity_threshold: int = 5
) -> DataFrame:
    """Count each recipient's messages delivered, opened, clicked and ignored since last engagement.

    ``opened_percentile`` is the fraction of all recipients who opened at most as many messages.
    """
    messages = materialize(
        daily.filter(is_event("delivered", *ENGAGEMENTS) & col("email").isNotNull())
        .groupBy("email", MESSAGE_ID)
        .agg(
            max_event_timestamp("delivered").alias("delivered_at"),
            max_event_timestamp(*ENGAGEMENTS).alias("engaged_at"),
            has("open").alias("opened"),
            has("click").alias("clicked"),
        )
    )
    last_engagements = messages.groupBy("email").agg(
        F.max("engaged_at").alias("last_engaged_at")
    )
    has_id = col(MESSAGE_ID).isNotNull()
    is_delivered = col("delivered_at").isNotNull()
    is_ignored = coalesce(col("delivered_at") > col("last_engaged_at"), is_delivered)
    profiles = materialize(
        lookup_join(messages, last_engagements, ["email"])
        .groupBy("email")
        .agg(
            count_if(has_id & is_delivered).alias("delivered"),
            count_if(has_id & col("opened")).alias("opened"),
            count_if(has_id & col("clicked")).alias("clicked"),
            F.max("last_engaged_at").alias("last_engaged_at"),
            count_if(has_id & is_ignored).alias("ignored_streak"),
            bool_or(is_delivered).alias("reached"),
        )
        .filter("reached")
        .drop("reached")
    )
    cumulative_counts = with_running_aggregates(
        profiles.groupBy("opened").count(), [], ["opened"], sums={"rank": "count"}
    )
    percentiles = cumulative_counts.select(
        "opened",
        (col("rank") / global_aggregate(profiles, count("*"))).alias(
            "opened_percentile"
        ),
    )
    flagged = profiles.withColumn(
        "inactive", col("ignored_streak") >= inactivity_threshold
    )
    return lookup_join(flagged, percentiles, ["opened"])


def compute_cohort_retention(daily: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Compute monthly engagement retention, with cohorts defined by month of first delivery."""
    month = col("month")
    is_delivery = is_event("delivered") & col("email").isNotNull()
    recipients = (
        daily.withColumn("month", trunc(local_date("timestamp", zone), "month"))
        .groupBy("email")
        .agg(
            F.min(when(is_delivery, month)).alias("cohort"),
            collect_set(when(is_event(*ENGAGEMENTS), month)).alias("active_months"),
            F.max(month).alias("last_month"),
        )
    )
    # Append one null sentinel month per recipient, so the null group's count is the cohort size.
    months = explode(array_append("active_months", lit(None).cast("date")))
    counts = materialize(
        recipients.select(
            col("cohort").alias("cohort_month"), "last_month", months.alias("month")
        )
        .groupBy(
            "cohort_month",
            months_between(month, "cohort_month").cast("int").alias("since"),
        )
        .agg(count("*").alias("recipients"), F.max("last_month").alias("last_month"))
    )
    horizon = months_between(
        global_aggregate(counts, F.max("last_month")), "cohort_month"
    ).cast("int")
    month_spine = (
        counts.filter(col("cohort_month").isNotNull() & col("since").isNull())
        .select(
            "cohort_month",
            col("recipients").alias("cohort_size"),
            horizon.alias("horizon"),
        )
        .withColumn("since", explode(sequence(lit(0), "horizon")))
    )
    active_count = zeroifnull("recipients")
    return lookup_join(month_spine, counts, ["cohort_month", "since"], "left").select(
        "cohort_month",
        col("since").alias("months_since"),
        "cohort_size",
        active_count.alias("active"),
        (active_count / col("cohort_size")).alias("retention"),
    )


def count_rolling_active_recipients(
    daily: DataFrame, window_days: Sequence[int] = (1, 7, 28), zone: str = REPORT_ZONE
) -> DataFrame:
    """Compute exact distinct counts of engaged recipients per date over each trailing window.

    Each active day starts an interval that ends before the recipient's next active day, capped at
    the longest window. Every date therefore counts a recipient at most once, so sums over a small
    aggregate table give the distinct counts.
    """
    max_window_days = max(window_days)
    active_days = (
        daily.filter(is_event(*ENGAGEMENTS) & col("email").isNotNull())
        .select("email", local_date("timestamp", zone).alias("day"))
        .distinct()
    )
    recipient_window = Window.partitionBy("email").orderBy("day")
    intervals = materialize(
        active_days.select(
            "day",
            least(
                datediff(lead("day").over(recipient_window), "day"),
                lit(max_window_days),
            ).alias("lasts"),
            lag("day").over(recipient_window).isNull().alias("is_first"),
        )
        .groupBy("day", "lasts", "is_first")
        .count()
    )
    age = col("age")
    recipient_count = col("count")
    counts = (
        intervals.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("day", age).alias("date"))
        .agg(
            *(
                F.sum(when(age < days, recipient_count)).alias(f"active_{days}d")
                for days in window_days
            ),
            F.sum(when(col("is_first") & (age == 0), recipient_count)).alias(
                "first_time"
            ),
        )
    )
    dates = intervals.agg(sequence(F.min("day"), F.max("day")).alias("dates"))
    return (
        dates.select(explode("dates").alias("date"))
        .join(counts, "date", "left")
        .fillna(0)
    )


def recipient_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement metrics and an inactivity flag per recipient."""
    return build_engagement_profiles(inputs.load_daily_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly recipient retention by month of first delivery."""
    return compute_cohort_retention(inputs.load_daily_events(spark, data_dir))


def rolling_active_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 1-day, 7-day and 28-day active recipient counts for every date."""
    return count_rolling_active_recipients(inputs.load_daily_events(spark, data_dir))
