"""Membership history of unsubscribe groups. The group ID is only available in raw payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, struct, when

from postledger.functions.addresses import address
from postledger.functions.events import has, is_event
from postledger.operators.ordered import with_running_aggregates
from postledger.operators.payloads import event_copies
from postledger.sources import inputs
from postledger.sources.workspace import new_output_folder, stored

_MEMBERSHIP_KEY = ["address", "asm_group_id"]


def build_subscription_periods(batches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the ``in`` or ``out`` state per address and group.

    The current period has a null ``valid_to``. An unsubscribe takes precedence over a resubscribe
    with the same timestamp.
    """
    states = (
        event_copies(batches, ["timestamp", "event", "email", "asm_group_id"])
        .filter(is_event("group_unsubscribe", "group_resubscribe"))
        .groupBy(
            address().alias("address"),
            "asm_group_id",
            col("timestamp").alias("valid_from"),
        )
        .agg(when(has("group_unsubscribe"), "out").otherwise("in").alias("state"))
        .dropna()
    )
    previous_state = {"previous": struct("valid_from", "state")}
    changes = with_running_aggregates(
        states,
        _MEMBERSHIP_KEY,
        ["valid_from"],
        maxima=previous_state,
        include_current=False,
    )
    changes = changes.filter(~col("state").eqNullSafe(col("previous.state"))).drop(
        "previous"
    )
    periods = with_running_aggregates(
        changes,
        _MEMBERSHIP_KEY,
        [desc("valid_from")],
        minima={"valid_to": "valid_from"},
        include_current=False,
    )
    return periods.select(*_MEMBERSHIP_KEY, "valid_from", "valid_to", "state")


def group_subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subscription periods of all addresses and groups to a table."""
    periods = build_subscription_periods(
        inputs.load_batches_for_parsing(spark, data_dir)
    )
    return stored(periods, new_output_folder(spark, "subscription-history"))
