"""Compact the raw table into a live table and an archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    sha2,
    struct,
    when,
)

from postledger.functions.times import day_start
from postledger.operators.payloads import ingest_day
from postledger.sources import inputs, schemas
from postledger.sources.files import HadoopFiles
from postledger.sources.sliced_table import PartitionedTable, cluster_by_partition
from postledger.sources.workspace import new_output_folder

TIERS = ("live", "archive")
DEFAULT_LIVE_FROM = date(2024, 6, 4)


def deduplicate_batches(batches: DataFrame) -> DataFrame:
    """Drop queue redeliveries and assign each batch an ingest date; ``copies`` counts input rows.

    The row with the earliest ingest date (``pt``) is kept for each message, with nulls sorted last.
    """
    value_columns = [name for name in schemas.BATCHES.names if name != "message_id"]
    sort_key = struct(col("pt").isNull(), "pt")
    deduplicated = batches.groupBy("message_id").agg(
        min_by(struct(*value_columns), sort_key).alias("kept"),
        count("*").alias("copies"),
    )
    return deduplicated.select("message_id", "kept.*", "copies").withColumns(
        {"pt": coalesce("pt", day_start(ingest_day())), "ingest_date": ingest_day()}
    )


def read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the live and archive tables, with the source in a ``tier`` column."""
    schema_ddl = f"{schemas.RAW_TABLE.toDDL()}, copies bigint"
    live, archive = (
        PartitionedTable(spark, f"{folder}/tier={tier}", schema_ddl, "ingest_date")
        .read()
        .withColumn("tier", lit(tier))
        for tier in TIERS
    )
    return live.unionByName(archive)


def validate_compaction(batches: DataFrame, compacted: DataFrame) -> None:
    """Raise unless the compacted tables contain each input message exactly once, and no others."""
    tagged_ids = batches.select("message_id", lit(False).alias("written")).union(
        compacted.select("message_id", lit(True))
    )
    is_valid = (count_if("written") == 1) & (count("*") > 1)
    mismatch_count = (
        tagged_ids.groupBy("message_id")
        .agg(is_valid.alias("sound"))
        .filter(~col("sound"))
        .count()
    )
    if mismatch_count:
        raise RuntimeError(
            f"compaction lost, doubled or invented {mismatch_count} messages"
        )


def compact_raw(batches: DataFrame, destination: str, live_from: date) -> None:
    """Write the raw tables ``tier=live`` and ``tier=archive`` to the new folder ``destination``.

    Both are written and validated in a staging folder, then published with a single rename. An
    existing destination is therefore complete, and a rerun is a no-op. The input is not modified.
    """
    spark = batches.sparkSession
    fs = HadoopFiles(spark)
    if fs.exists(f"{destination}/_SUCCESS"):
        return
    tier = when(col("ingest_date") < live_from, "archive").otherwise("live")
    compacted = cluster_by_partition(
        deduplicate_batches(batches).withColumn("tier", tier), "ingest_date"
    )
    with fs.staging_folder(f"{destination.rstrip('/')}.staging") as staging_dir:
        staged_path = f"{staging_dir}/tables"
        compacted.write.partitionBy("tier", "ingest_date").parquet(staged_path)
        validate_compaction(batches, read_compacted(spark, staged_path))
        fs.publish(staged_path, destination)


def raw_compaction(
    spark: SparkSession, data_dir: str, live_from: date = DEFAULT_LIVE_FROM
) -> DataFrame:
    """Compact the raw table and return each message's tier and partition."""
    destination = new_output_folder(spark, "compacted")
    compact_raw(inputs.batches(spark, data_dir), destination, live_from)
    return read_compacted(spark, destination).select(
        "message_id",
        "ingest_date",
        "tier",
        "publish_time",
        "copies",
        sha2("data", 256).alias("data_sha256"),
    )
