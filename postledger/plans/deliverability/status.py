"""Maintain a table of each message's current state and milestone timestamps.

Each column is a min or max over the message's events. Merging status rows is therefore
order-independent and idempotent, and incremental updates never need to rescan the history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, max_by, struct, when

from postledger.functions.events import is_event
from postledger.operators.payloads import event_copies
from postledger.operators.upserts import DEFAULT_BUCKETS, AggregatingTable
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, MESSAGE_ID
from postledger.sources.workspace import new_output_folder

# Delivery states. On a timestamp tie, the state listed later takes precedence.
STATES = ("processed", "deferred", "delivered", "dropped", "bounce")

MILESTONES = {
    "processed_at": "processed",
    "delivered_at": "delivered",
    "first_open_at": "open",
    "first_click_at": "click",
}


def status_table(spark: SparkSession, path: str) -> AggregatingTable:
    """Return the message status table at ``path``."""
    timestamp_fields = ", ".join(
        f"{name} timestamp" for name in ("state_at", *MILESTONES)
    )
    schema = f"{MESSAGE_ID} string, email string, {CAMPAIGN_ID} bigint, state string, {timestamp_fields}"
    return AggregatingTable(spark, path, schema, [MESSAGE_ID], _combine)


def _combine(statuses: DataFrame) -> DataFrame:
    state_order = struct("state_at", array_position(lit(list(STATES)), col("state")))
    return statuses.groupBy(MESSAGE_ID).agg(
        F.min("email").alias("email"),
        F.min(CAMPAIGN_ID).alias(CAMPAIGN_ID),
        max_by("state", state_order).alias("state"),
        F.max("state_at").alias("state_at"),
        *(F.min(name).alias(name) for name in MILESTONES),
    )


def derive_message_statuses(events: DataFrame) -> DataFrame:
    """Derive each message's status from the given events only."""
    event_time = col("timestamp")
    event_statuses = events.dropna(subset=[MESSAGE_ID, "timestamp"]).select(
        MESSAGE_ID,
        "email",
        CAMPAIGN_ID,
        when(is_event(*STATES), col("event")).alias("state"),
        when(is_event(*STATES), event_time).alias("state_at"),
        *(
            when(is_event(event), event_time).alias(name)
            for name, event in MILESTONES.items()
        ),
    )
    return _combine(event_statuses)


def load_statuses(daily: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Load the status table from the daily event history."""
    status_table(daily.sparkSession, path).load(derive_message_statuses(daily), buckets)


def update_statuses(batches: DataFrame, path: str) -> DataFrame:
    """Upsert statuses from raw batches into the status table and return the changed rows."""
    raw_events = event_copies(
        batches, [MESSAGE_ID, "timestamp", "event", "email", CAMPAIGN_ID]
    )
    return status_table(batches.sparkSession, path).merge(
        derive_message_statuses(raw_events)
    )


def message_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the status table from history, upsert from the raw table and return the result."""
    path = new_output_folder(spark, "message-status")
    load_statuses(inputs.load_daily_events(spark, data_dir), path)
    update_statuses(inputs.load_batches_for_parsing(spark, data_dir), path)
    return status_table(spark, path).read()
