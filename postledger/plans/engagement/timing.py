"""Engagement by time of day, time to open, and the effect of send frequency."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    inline,
    lit,
    lower,
    product,
    struct,
    weekday,
    when,
)

from postledger.functions.events import ENGAGEMENTS, count_events, is_event
from postledger.functions.times import (
    HOUR,
    REPORT_ZONE,
    local_date,
    local_hour,
    add_duration,
    time_between,
)
from postledger.operators.messages import (
    first_deliveries,
    received_mail,
    with_first_open,
)
from postledger.operators.ordered import with_running_aggregates
from postledger.sources import inputs

DEFAULT_OBSERVATION_END = datetime(2024, 6, 1, tzinfo=UTC)

# Maps user agent keywords to device types. Order matters: the first matching entry is used.
DEVICE_KEYWORDS = {
    "bot": "robot",
    "scanner": "robot",
    "proxy": "proxy",
    "tablet": "tablet",
    "mobile": "mobile",
    "desktop": "desktop",
}

_REACTIONS = ("opened", "clicked", "opted_out")


def device(user_agent: Column | str = "useragent") -> Column:
    """Return the device type for a user agent, or ``unknown`` if no keyword matches."""
    text = lower(user_agent)
    matches = (
        when(text.contains(keyword), label)
        for keyword, label in DEVICE_KEYWORDS.items()
    )
    return coalesce(*matches, lit("unknown"))


def count_by_hour_and_device(
    daily_events: DataFrame, time_zone: str = REPORT_ZONE
) -> DataFrame:
    """Count opens, clicks and unique users per local weekday (1 is Monday), hour and device."""
    return (
        daily_events.filter(is_event(*ENGAGEMENTS))
        .groupBy(
            (weekday(local_date("timestamp", time_zone)) + 1).alias("weekday"),
            local_hour("timestamp", time_zone).alias("local_hour"),
            device().alias("device"),
        )
        .agg(
            count_events("open").alias("open_count"),
            count_events("click").alias("click_count"),
            count_distinct("email").alias("uu"),
        )
    )


def compute_open_survival_curve(daily_events: DataFrame, end: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the unopened share after each hour, by message type.

    Messages still unopened at ``end`` are right-censored.
    """
    events = daily_events.filter(col("timestamp") < end)
    elapsed_hours = time_between("delivered_at", coalesce("opened_at", lit(end)), HOUR)
    durations = (
        with_first_open(first_deliveries(events), events)
        .groupBy(
            when(col("in_campaign"), "campaign").otherwise("other").alias("kind"),
            floor(elapsed_hours).alias("hours"),
        )
        .agg(count("*").alias("messages"), count("opened_at").alias("opened"))
    )
    # Window partitions stay small: one row per hour of history, regardless of message volume.
    ascending_window = Window.partitionBy("kind").orderBy("hours")
    descending_window = Window.partitionBy("kind").orderBy(desc("hours"))
    unopened_share = product(1 - col("opened") / col("at_risk")).over(ascending_window)
    return (
        durations.withColumn("at_risk", F.sum("messages").over(descending_window))
        .filter(col("opened") > 0)
        .select(
            "kind", "hours", "at_risk", "opened", unopened_share.alias("unopened_share")
        )
    )


def count_reactions_by_send_frequency(
    daily_events: DataFrame, lookback: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Count opens, clicks and opt-outs by the recipient's message count in the prior ``lookback``.

    Each message contributes +1 at delivery and -1 one lookback period later, so the rolling count
    is a running sum and needs no self-join.
    """
    delivered_at = col("delivered_at")
    deltas = array(
        struct(delivered_at.alias("time"), lit(1).alias("step")),
        struct(
            add_duration(delivered_at, lookback).alias("time"), lit(-1).alias("step")
        ),
    )
    is_delivery = col("step") > 0
    deltas_by_time = (
        received_mail(daily_events)
        .select("email", *_REACTIONS, inline(deltas))
        .groupBy("email", "time")
        .agg(
            F.sum("step").alias("step"),
            count_if(is_delivery).alias("messages"),
            *(count_if(is_delivery & col(name)).alias(name) for name in _REACTIONS),
        )
    )
    return (
        with_running_aggregates(
            deltas_by_time,
            ["email"],
            ["time"],
            sums={"prior_messages": "step"},
            include_current=False,
        )
        .filter(col("messages") > 0)
        .groupBy("prior_messages")
        .agg(*(F.sum(name).alias(name) for name in ("messages", *_REACTIONS)))
        .withColumn("open_rate", col("opened") / col("messages"))
        .withColumn("opt_out_rate", col("opted_out") / col("messages"))
    )


def engagement_by_hour_and_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report opens and clicks by local time and device type."""
    return count_by_hour_and_device(inputs.load_daily_events(spark, data_dir))


def time_to_open_curve(
    spark: SparkSession, data_dir: str, end: datetime = DEFAULT_OBSERVATION_END
) -> DataFrame:
    """Report the share of delivered messages still unopened after each hour."""
    return compute_open_survival_curve(inputs.load_daily_events(spark, data_dir), end)


def frequency_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open and opt-out rates by the number of messages received in the preceding week."""
    return count_reactions_by_send_frequency(inputs.load_daily_events(spark, data_dir))
