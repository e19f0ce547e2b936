"""Expire the daily partitions that reports no longer read, archiving only their counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    lit,
    trunc,
    xxhash64,
)

from postledger.plans.campaigns.settings import DEFAULT_SETTINGS
from postledger.plans.daily.build import copy_daily_table
from postledger.sources.schemas import ACCOUNT_ID, CAMPAIGN_ID, EVENT_ID
from postledger.sources.sliced_table import PartitionedTable
from postledger.sources.workspace import materialize, new_output_folder

DEFAULT_FIRST_DAY = date(2024, 4, 1)

_GROUP_KEY = ["event_date", ACCOUNT_ID, CAMPAIGN_ID, "event"]
_CHECKSUM_KEY = ["event_date", "checksum"]


def archive_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of archived counts, partitioned by month.

    ``checksum`` identifies the content of an entire expired daily partition.
    """
    schema = (
        f"event_date date, {ACCOUNT_ID} bigint, {CAMPAIGN_ID} bigint, event string, "
        "events bigint, uu bigint, checksum bigint, month date"
    )
    return PartitionedTable(spark, path, schema, "month")


def _aggregate_counts(daily_events: DataFrame) -> DataFrame:
    return daily_events.groupBy(*_GROUP_KEY).agg(
        count("*").alias("events"),
        count_distinct("email").alias("uu"),
        bit_xor(xxhash64(EVENT_ID, "timestamp")).alias("checksum"),
    )


def expire_partitions(
    table: PartitionedTable, archive: PartitionedTable, cutoff: date
) -> list[date]:
    """Archive the counts of the partitions before ``cutoff``, delete them and return their dates.

    Nothing is deleted unless the counts read back from the archive match the source row counts.
    Data already archived by an interrupted run is not duplicated. Events that arrive after their
    partition expired are archived alongside its earlier counts, so a recipient in both is
    double-counted.
    """
    expired = table.read().filter(col("event_date") < cutoff)
    row_counts_by_day = dict(expired.groupBy("event_date").count().collect())
    if row_counts_by_day:
        checksum = bit_xor("checksum").over(Window.partitionBy("event_date"))
        month = trunc("event_date", "month")
        new_counts = materialize(
            _aggregate_counts(expired).withColumns(
                {"checksum": checksum, "month": month}
            )
        )
        months = {day.replace(day=1) for day in row_counts_by_day}
        existing_counts = archive.read(months).join(
            new_counts, _CHECKSUM_KEY, "left_anti"
        )
        archive.replace(existing_counts.unionByName(new_counts), months)

        written_counts = archive.read(months).join(
            new_counts, _CHECKSUM_KEY, "left_semi"
        )
        if (
            dict(written_counts.groupBy("event_date").sum("events").collect())
            != row_counts_by_day
        ):
            raise RuntimeError(
                f"{archive.path} does not account for the rows of {table.path}"
            )
    table.replace(expired.limit(0), row_counts_by_day)
    table.forget_replaced()
    return sorted(row_counts_by_day)


def read_count_history(table: PartitionedTable, archive: PartitionedTable) -> DataFrame:
    """Return archived and live event and recipient counts per day, account, campaign and type."""
    aggregations = (F.sum(name).alias(name) for name in ("events", "uu"))
    tiers = {
        "archive": archive.read().groupBy(*_GROUP_KEY).agg(*aggregations),
        "live": _aggregate_counts(table.read()),
    }
    archived, live = (
        counts.select(*_GROUP_KEY, lit(tier).alias("tier"), "events", "uu")
        for tier, counts in tiers.items()
    )
    return archived.union(live)


def daily_retention(
    spark: SparkSession,
    data_dir: str,
    previous_cutoff: date = DEFAULT_SETTINGS.first_day,
    cutoff: date = DEFAULT_FIRST_DAY,
) -> DataFrame:
    """Run two retention passes on a copy of the daily table and return the full count history."""
    table = copy_daily_table(spark, data_dir)
    archive = archive_table(spark, new_output_folder(spark, "daily-archive"))
    for day in (previous_cutoff, cutoff):
        expire_partitions(table, archive, day)
    return read_count_history(table, archive)
