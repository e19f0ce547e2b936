"""Aggregate email events by delivered message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from postledger.functions.events import OPT_OUTS, min_event_timestamp, has, is_event
from postledger.operators.joins import lookup_join
from postledger.sources.schemas import CAMPAIGN_ID, MESSAGE_ID


def first_deliveries(daily_events: DataFrame) -> DataFrame:
    """Return the ``delivered_at``, email and campaign of each message ID's first delivery.

    ``in_campaign`` is true if any event for the message has a campaign ID.
    """
    delivery = struct(col("timestamp").alias("delivered_at"), "email", CAMPAIGN_ID)
    return (
        daily_events.filter(col(MESSAGE_ID).isNotNull())
        .groupBy(MESSAGE_ID)
        .agg(
            F.min(when(is_event("delivered"), delivery)).alias("delivery"),
            (count(CAMPAIGN_ID) > 0).alias("in_campaign"),
        )
        .filter(col("delivery").isNotNull())
        .select(MESSAGE_ID, "delivery.*", "in_campaign")
    )


def with_first_open(deliveries: DataFrame, daily_events: DataFrame) -> DataFrame:
    """Add ``opened_at``, the earliest open at or after delivery, to ``first_deliveries`` output."""
    events = daily_events.filter(is_event("delivered", "open")).select(
        MESSAGE_ID, "event", "timestamp"
    )
    is_valid_open = is_event("open") & (col("timestamp") >= col("delivered_at"))
    return (
        lookup_join(events, deliveries, [MESSAGE_ID])
        .groupBy(*deliveries.columns)
        .agg(F.min(when(is_valid_open, col("timestamp"))).alias("opened_at"))
    )


def received_mail(daily_events: DataFrame) -> DataFrame:
    """Return ``delivered_at`` and engagement flags for each email and delivered message ID."""
    return (
        daily_events.filter(is_event("delivered", "open", "click", *OPT_OUTS))
        .dropna(subset=["email", MESSAGE_ID])
        .groupBy("email", MESSAGE_ID)
        .agg(
            min_event_timestamp("delivered").alias("delivered_at"),
            has("open").alias("opened"),
            has("click").alias("clicked"),
            has(*OPT_OUTS).alias("opted_out"),
        )
        .filter(col("delivered_at").isNotNull())
    )
