"""Read events directly from the raw table, bypassing the daily table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    explode_outer,
    when,
)

from postledger.functions import json_text
from postledger.operators.payloads import (
    event_copies,
    deduplicate_earliest,
    payload_elements,
    payload_records,
    with_typed_fields,
)
from postledger.sources import inputs
from postledger.sources.schemas import EVENT_FIELDS, EVENT_ID

COPY_COLUMNS = ("message_id", "position", *EVENT_FIELDS, "publish_time", "pt")


def count_events_by_category(batches: DataFrame) -> DataFrame:
    """Count events and recipients per category and event type.

    The daily table keeps a category only if it is a single string. Here an event with a category
    array is counted under each distinct string, and an event with no category under null.
    """
    fields = [EVENT_ID, "event", "email"]
    records = payload_records(batches, [*fields, "category"], keep_types=True)
    copies = with_typed_fields(
        records.withColumn("written", col("record.category")), fields
    )
    raw_category = col("written")
    categories = when(
        json_text.is_array(raw_category),
        array_distinct(json_text.string_elements(raw_category)),
    ).when(
        json_text.json_type(raw_category) == "string",
        array(json_text.scalar_text(raw_category)),
    )
    return (
        deduplicate_earliest(copies.filter(col(EVENT_ID).isNotNull()))
        .select(explode_outer(categories).alias("category"), "event", "email")
        .groupBy("category", "event")
        .agg(count("*").alias("events"), count_distinct("email").alias("uu"))
    )


def explode_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload element as JSON text with batch metadata, exposing unextracted keys."""
    elements = payload_elements(inputs.load_batches_for_parsing(spark, data_dir))
    return elements.select("message_id", "position", "element", "publish_time", "pt")


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payload element into a typed event with batch metadata, keeping duplicates."""
    return event_copies(inputs.load_batches_for_parsing(spark, data_dir)).select(
        *COPY_COLUMNS
    )


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record for each event id in the raw table, with its batch metadata."""
    return deduplicate_earliest(parse_events(spark, data_dir))


def category_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per category, including category arrays that the daily table stores as null."""
    return count_events_by_category(inputs.load_batches_for_parsing(spark, data_dir))
