"""Event types and the predicates and aggregates shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

# The provider's eleven event types, in message lifecycle order.
EVENT_TYPES = (
    "processed",
    "dropped",
    "deferred",
    "delivered",
    "bounce",
    "open",
    "click",
    "spamreport",
    "unsubscribe",
    "group_unsubscribe",
    "group_resubscribe",
)
OUTCOMES = ("delivered", "bounce", "dropped")
ENGAGEMENTS = ("open", "click")
OPT_OUTS = ("spamreport", "unsubscribe")


def is_event(*event_types: str) -> Column:
    """Check whether a row's ``event`` exactly matches one of ``event_types``."""
    return col("event").isin(*event_types)


def count_events(*event_types: str) -> Column:
    """Count the group's events of the given types; 0 if there are none."""
    return count_if(is_event(*event_types))


def has(*event_types: str) -> Column:
    """Check whether the group contains an event of the given types; never null."""
    return count_events(*event_types) > 0


def min_event_timestamp(*event_types: str) -> Column:
    """Return the earliest ``timestamp`` among the group's events of the given types."""
    return F.min(when(is_event(*event_types), col("timestamp")))


def max_event_timestamp(*event_types: str) -> Column:
    """Return the latest ``timestamp`` among the group's events of the given types."""
    return F.max(when(is_event(*event_types), col("timestamp")))


def is_hard_bounce() -> Column:
    """Check whether a row is a bounce with a permanent failure status code."""
    return is_event("bounce") & col("status").startswith("5")
