"""Append-only streaming sinks with exactly-once semantics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2
from pyspark.sql.types import StructType

from postledger.functions.shipping import register_modules_by_value
from postledger.functions.times import utc_date
from postledger.operators.payloads import timely_copies
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, DAILY_EVENTS, EVENT_ID, MESSAGE_ID
from postledger.sources.sliced_table import PartitionedTable, raw_table
from postledger.sources.workspace import new_output_folder
from postledger.streaming.runner import StreamRunConfig

register_modules_by_value(__name__)

FEED_FIELDS = (EVENT_ID, MESSAGE_ID, "timestamp", "event", "email", "url", CAMPAIGN_ID)
FEED_SCHEMA = StructType(
    [DAILY_EVENTS[name] for name in (*FEED_FIELDS, "publish_time", "event_date")]
)


def land_batches(batches: DataFrame, table_path: str, run: StreamRunConfig) -> None:
    """Append every batch, unparsed, to the raw table; those without ``pt`` get a null ingest date.

    The output is a plain Parquet table, so it supports erasure and backfills between runs.
    """
    spark = batches.sparkSession
    table = raw_table(spark, table_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append_once(batch_df, f"{run.identity(spark)}/{batch_id}")

    run.execute(
        batches.withColumn("ingest_date", utc_date("pt")).writeStream.foreachBatch(
            write_batch
        )
    )


def _deduplicate_arrow_batches(
    slabs: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for record_batch in slabs:
        _, first_indices = np.unique(
            record_batch[EVENT_ID].dictionary_encode().indices, return_index=True
        )
        yield record_batch.take(first_indices)


def feed_events(batches: DataFrame, table_path: str, run: StreamRunConfig) -> None:
    """Append the first on-time copy of each event id to a feed table as soon as it arrives.

    Ids never expire from the state store, so late batches cause neither duplicates nor data loss.
    """
    events = timely_copies(batches, FEED_FIELDS).filter(col(EVENT_ID).isNotNull())
    events = events.withColumn("event_date", utc_date("timestamp")).select(
        *FEED_SCHEMA.names
    )
    # Deduplicate each Arrow batch first: streaming dropDuplicates has no map-side combine, so every
    # duplicate of a hot key would be shuffled to one task.
    deduplicated = events.mapInArrow(
        _deduplicate_arrow_batches, FEED_SCHEMA
    ).dropDuplicates([EVENT_ID])
    writer = deduplicated.writeStream.format("parquet").partitionBy("event_date")
    run.execute(writer.option("path", table_path))


def read_feed(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current event feed."""
    return (
        PartitionedTable(spark, table_path, FEED_SCHEMA, "event_date")
        .read()
        .drop("event_date")
    )


def describe_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the raw table, replacing each payload with its size and checksum."""
    return (
        raw_table(spark, table_path)
        .read()
        .select(
            *(
                "message_id",
                "subscription_name",
                "publish_time",
                "attributes",
                "ingest_date",
            ),
            octet_length("data").cast("bigint").alias("data_bytes"),
            sha2("data", 256).alias("data_sha256"),
        )
    )


def raw_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into a new raw table and return the metadata of each landed batch."""
    path = new_output_folder(spark, "raw")
    land_batches(
        inputs.load_batch_stream(spark, data_dir),
        path,
        StreamRunConfig(f"{path}-progress"),
    )
    return describe_landed(spark, path)


def stream_event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all batches into a new deduplicated event feed."""
    path = new_output_folder(spark, "feed")
    feed_events(
        inputs.load_batch_stream(spark, data_dir),
        path,
        StreamRunConfig(f"{path}-progress"),
    )
    return read_feed(spark, path)
