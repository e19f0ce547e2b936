"""List today's events with hashed recipient addresses."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postledger.functions.addresses import TEST_ADDRESSES
from postledger.operators.recipients import with_hashed_recipients
from postledger.plans.daily.build import DEFAULT_TODAY_RUN, Build, extract_build_events
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, CAMPAIGN_NAME, MESSAGE_ID

LISTING_COLUMNS = (
    "timestamp",
    "event",
    "mail_hashed",
    "email_domain",
    MESSAGE_ID,
    CAMPAIGN_ID,
    CAMPAIGN_NAME,
    "url",
    "useragent",
    "reason",
    "status",
)


def list_events(
    batches: DataFrame,
    run_time: datetime,
    test_addresses: Sequence[str] = TEST_ADDRESSES,
) -> DataFrame:
    """Return a ``today`` build's events with hashed recipients, sorted by type and timestamp."""
    events = extract_build_events(batches, Build("today", run_time))
    hashed_events = with_hashed_recipients(events, test_addresses)
    return hashed_events.select(*LISTING_COLUMNS).orderBy("event", "timestamp")


def event_listing(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_TODAY_RUN,
    test_addresses: Sequence[str] = TEST_ADDRESSES,
) -> DataFrame:
    """List today's events directly from the raw table, excluding test recipients."""
    return list_events(
        inputs.load_batches_for_parsing(spark, data_dir), run_time, test_addresses
    )
