"""Data quality checks on payloads: unreadable batches, invalid events and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from postledger.functions import json_text
from postledger.functions.events import EVENT_TYPES, is_event
from postledger.functions.rules import true_condition_names
from postledger.functions.times import HOUR, add_duration, utc_date
from postledger.operators.payloads import (
    UNREADABLE_CLASSES,
    classify_payloads,
    is_unconvertible,
    payload_elements,
    typed_field,
    with_element_record,
)
from postledger.sources import inputs
from postledger.sources.schemas import ACCOUNT_ID, CAMPAIGN_ID, EVENT_FIELDS, EVENT_ID
from postledger.sources.workspace import materialize, new_output_folder, stored

CLOCK_TOLERANCE = HOUR


def validate_payloads(batches: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine unreadable batches and count all batches by publish date and payload class."""
    is_unreadable = col("payload_class").isin(*UNREADABLE_CLASSES)
    # Materialize once for both outputs; only unreadable batches retain their payload.
    classified = materialize(
        classify_payloads(batches).select(
            utc_date("publish_time").alias("publish_date"),
            "payload_class",
            "elements",
            zeroifnull(octet_length("data")).alias("bytes"),
            is_valid_utf8(col("data").cast("string")).alias("valid_utf8"),
            when(is_unreadable, struct(*batches.columns)).alias("batch"),
        )
    )
    stored(
        classified.filter(is_unreadable).select("batch.*", "payload_class"),
        quarantine_path,
    )
    return classified.groupBy("publish_date", "payload_class").agg(
        count("*").alias("batches"),
        F.sum("bytes").alias("bytes"),
        F.sum("elements").alias("elements"),
        count_if(~col("valid_utf8")).alias("invalid_utf8"),
    )


def find_invalid_elements(batches: DataFrame) -> DataFrame:
    """Return payload elements a strict build would fail on or drop, with the violated ``rules``."""
    fields = [EVENT_ID, "timestamp", "event", "email", CAMPAIGN_ID, ACCOUNT_ID]
    elements = payload_elements(batches.select("message_id", "publish_time", "data"))
    record = col("record")
    parsed = with_element_record(elements, fields).select(
        "*", *(typed_field(record, name) for name in fields)
    )
    violations = {
        "missing_id": col(EVENT_ID).isNull(),
        "bad_timestamp": col("timestamp").isNull(),
        "future_timestamp": col("timestamp")
        > add_duration("publish_time", CLOCK_TOLERANCE),
        "bad_integer": is_unconvertible(record, CAMPAIGN_ID)
        | is_unconvertible(record, ACCOUNT_ID),
        "unknown_event": col("event").isNull() | ~is_event(*EVENT_TYPES),
        "bad_email": col("email").isNull() | ~col("email").contains("@"),
    }
    violated_rules = when(col("record").isNull(), lit(["not_object"])).otherwise(
        true_condition_names(**violations)
    )
    invalid = parsed.filter(greatest(*violations.values()))
    return invalid.select(
        "message_id", "position", "element", violated_rules.alias("rules")
    )


def profile_payload_keys(batches: DataFrame) -> DataFrame:
    """Profile top-level keys and JSON types per event type, with first and last seen times.

    ``extracted`` is false for keys that are not loaded into the daily table.
    """
    elements = payload_elements(batches.select("publish_time", "data"))
    element_schemas = with_element_record(elements, ["event"]).select(
        "publish_time",
        typed_field(col("record"), "event"),
        json_text.member_types(col("marked")).alias("shape"),
    )
    # Each event type has only a few distinct schemas, so aggregate before exploding the keys.
    schema_counts = element_schemas.groupBy("event", "shape").agg(
        count("*").alias("copies"),
        F.min("publish_time").alias("first_seen"),
        F.max("publish_time").alias("last_seen"),
    )
    first_member_per_key = F.filter(
        "shape",
        lambda member, index: array_position("shape.key", member["key"]) == index + 1,
    )
    return (
        schema_counts.select(
            "*", inline(first_member_per_key).alias("json_key", "json_type")
        )
        .groupBy("event", "json_key", "json_type")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("extracted", col("json_key").isin(*EVENT_FIELDS))
    )


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, empty and unreadable batches per day, and quarantine the unreadable ones."""
    batches = inputs.load_batches_for_parsing(spark, data_dir)
    return validate_payloads(batches, new_output_folder(spark, "unreadable-batches"))


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payload elements and return one row per element and violated rule."""
    invalid = find_invalid_elements(
        inputs.load_batches_for_parsing(spark, data_dir)
    ).distinct()
    quarantined = stored(invalid, new_output_folder(spark, "faulty-events"))
    return quarantined.select(
        "message_id", "position", explode("rules").alias("rule")
    ).distinct()


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys and JSON types per event type to detect schema drift."""
    return profile_payload_keys(inputs.load_batches_for_parsing(spark, data_dir))
