"""Maintain the email suppression list and audit compliance with it.

A spam complaint, an unsubscribe or a hard bounce suppresses an address permanently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, max_by, min_by, struct

from postledger.functions.addresses import address
from postledger.functions.events import OPT_OUTS, count_events, is_event, is_hard_bounce
from postledger.operators.bloom import with_membership, write_filter
from postledger.operators.joins import lookup_join
from postledger.operators.ordered import as_of_join
from postledger.operators.payloads import event_copies
from postledger.operators.upserts import DEFAULT_BUCKETS, AggregatingTable
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, EVENT_ID, MESSAGE_ID
from postledger.sources.workspace import new_output_folder


def suppression_table(spark: SparkSession, path: str) -> AggregatingTable:
    """Return the suppression list table at ``path``."""
    schema = "address string, cause string, suppressed_since timestamp, last_event_at timestamp"
    return AggregatingTable(spark, path, schema, ["address"], _combine)


def _combine(entries: DataFrame) -> DataFrame:
    return entries.groupBy("address").agg(
        min_by("cause", struct("suppressed_since", "cause")).alias("cause"),
        F.min("suppressed_since").alias("suppressed_since"),
        F.max("last_event_at").alias("last_event_at"),
    )


def derive_suppressions(events: DataFrame) -> DataFrame:
    """Return one row per address suppressed by ``events``, with the earliest cause."""
    entries = events.filter(is_event(*OPT_OUTS) | is_hard_bounce()).select(
        address().alias("address"),
        col("event").alias("cause"),
        col("timestamp").alias("suppressed_since"),
        col("timestamp").alias("last_event_at"),
    )
    return _combine(entries.dropna())


def load_suppressions(
    daily_events: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS
) -> None:
    """Run a full load of the suppression list from the daily event history."""
    suppression_table(daily_events.sparkSession, path).load(
        derive_suppressions(daily_events), buckets
    )


def update_suppressions(batches: DataFrame, path: str) -> DataFrame:
    """Upsert suppressions from raw batches into the list and return the changed rows."""
    raw_events = event_copies(batches, ["timestamp", "event", "email", "status"])
    return suppression_table(batches.sparkSession, path).merge(
        derive_suppressions(raw_events)
    )


def write_suppression_filter(daily_events: DataFrame, path: str) -> None:
    """Write a Bloom filter of the suppressed addresses. It contains no plaintext addresses."""
    write_filter(derive_suppressions(daily_events), "address", path)


def screen_accepted_mail(batches: DataFrame, filter_path: str) -> DataFrame:
    """Count newly accepted messages per address and flag addresses that match the Bloom filter.

    There are no false negatives, and the false positive rate is about 0.2%.
    """
    recipients = (
        event_copies(batches, ["event", "email", MESSAGE_ID])
        .filter(is_event("processed"))
        .groupBy(address().alias("address"))
        .agg(count_distinct(MESSAGE_ID).alias("messages"))
        .filter(col("address").isNotNull())
    )
    return with_membership(recipients, "address", filter_path, "flagged")


def find_deliveries_after_opt_out(daily_events: DataFrame) -> DataFrame:
    """Return campaign deliveries to opted-out addresses, each with the latest prior opt-out."""
    events = daily_events.withColumn("address", address())
    opt_outs = (
        events.filter(is_event(*OPT_OUTS) & col("address").isNotNull())
        .groupBy("address", col("timestamp").alias("opted_out_at"))
        .agg(F.min("event").alias("opt_out_event"))
    )
    first_opt_outs = opt_outs.groupBy("address").agg(
        F.min("opted_out_at").alias("since")
    )
    campaign_deliveries = events.filter(
        is_event("delivered") & col(CAMPAIGN_ID).isNotNull()
    )
    # Pre-filter on the first opt-out so the as-of join sorts only the few violating deliveries.
    violations = (
        lookup_join(campaign_deliveries, first_opt_outs, ["address"])
        .filter(col("timestamp") > col("since"))
        .select(
            "event_date",
            EVENT_ID,
            "address",
            CAMPAIGN_ID,
            col("timestamp").alias("delivered_at"),
        )
    )
    return as_of_join(
        violations, opt_outs, ["address"], "delivered_at", "opted_out_at", strict=True
    )


def count_opt_outs_by_campaign(daily_events: DataFrame) -> DataFrame:
    """Count the addresses each campaign reached and the opt-outs attributed to it.

    An opt-out may have no campaign ID, so attribution is last-touch: an address's first opt-out is
    attributed to the last campaign delivered at or before it. Timestamp ties resolve to the highest
    campaign ID, and to a complaint over an unsubscribe.
    """
    events = daily_events.withColumn("address", address()).dropna(subset="address")
    campaign_deliveries = events.filter(is_event("delivered")).dropna(
        subset=CAMPAIGN_ID
    )
    first_opt_outs = (
        events.filter(is_event(*OPT_OUTS))
        .groupBy("address")
        .agg(F.min(struct("timestamp", "event")).alias("opt_out"))
    )
    opt_out_counts = (
        lookup_join(campaign_deliveries, first_opt_outs, ["address"])
        .filter(col("timestamp") <= col("opt_out.timestamp"))
        .groupBy("address", col("opt_out.event").alias("event"))
        .agg(max_by(CAMPAIGN_ID, struct("timestamp", CAMPAIGN_ID)).alias(CAMPAIGN_ID))
        .groupBy(CAMPAIGN_ID)
        .agg(count("*").alias("lost"), count_events("spamreport").alias("complained"))
    )
    return (
        campaign_deliveries.groupBy(CAMPAIGN_ID)
        .agg(count_distinct("address").alias("reached"))
        .join(opt_out_counts, CAMPAIGN_ID, "left")
        .fillna(0, ["lost", "complained"])
        .withColumn("loss_rate", col("lost") / col("reached"))
    )


def opt_out_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recipients each campaign lost to unsubscribes and complaints."""
    return count_opt_outs_by_campaign(inputs.load_daily_events(spark, data_dir))


def suppression_list_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the list from history, upsert from the raw table and return it with change types."""
    path = new_output_folder(spark, "suppression-list")
    load_suppressions(inputs.load_daily_events(spark, data_dir), path)
    changes = update_suppressions(
        inputs.load_batches_for_parsing(spark, data_dir), path
    )
    return (
        suppression_table(spark, path)
        .read()
        .join(changes.select("address", "change_type"), "address", "left")
        .fillna("unchanged", ["change_type"])
    )


def approx_suppression_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a suppression Bloom filter from history and screen the raw table's accepted mail."""
    path = new_output_folder(spark, "suppression-filter")
    write_suppression_filter(inputs.load_daily_events(spark, data_dir), path)
    return screen_accepted_mail(inputs.load_batches_for_parsing(spark, data_dir), path)


def sends_after_opt_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign deliveries made after the recipient unsubscribed or complained."""
    return find_deliveries_after_opt_out(inputs.load_daily_events(spark, data_dir))
