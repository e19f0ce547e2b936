"""Export a pseudonymized event history for external analysts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, date_format

from postledger.functions.addresses import TEST_ADDRESSES, mask_addresses
from postledger.functions.links import url_path
from postledger.operators.recipients import with_hashed_recipients
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, EVENT_ID
from postledger.sources.sliced_table import PartitionedTable
from postledger.sources.workspace import new_output_folder


def pseudonymize_events(
    daily_events: DataFrame, test_addresses: Sequence[str] = TEST_ADDRESSES
) -> DataFrame:
    """Hash recipients, mask addresses in bounce reasons and strip query strings from URLs."""
    return with_hashed_recipients(daily_events, test_addresses).select(
        *(
            "event_date",
            EVENT_ID,
            "timestamp",
            "event",
            "mail_hashed",
            "email_domain",
            CAMPAIGN_ID,
        ),
        url_path().alias("url_path"),
        mask_addresses("reason").alias("reason_masked"),
        "status",
    )


def export_pseudonymous(
    daily_events: DataFrame, folder: str, test_addresses: Sequence[str] = TEST_ADDRESSES
) -> DataFrame:
    """Write ``events`` partitioned by month, then a row count ``manifest``; return the export."""
    events = pseudonymize_events(daily_events, test_addresses)
    events = events.withColumn("month", date_format("event_date", "yyyy-MM"))
    table = PartitionedTable(
        daily_events.sparkSession, f"{folder}/events", events.schema, "month"
    )
    table.overwrite(events)
    exported = table.read()
    manifest = exported.groupBy("month").agg(count("*").alias("rows"))
    manifest.write.mode("overwrite").json(f"{folder}/manifest")
    return exported.drop("month")


def pseudonymous_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize and export the full event history."""
    return export_pseudonymous(
        inputs.load_daily_events(spark, data_dir), new_output_folder(spark, "export")
    )
