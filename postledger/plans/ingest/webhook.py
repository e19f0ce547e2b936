"""Verify the signatures of logged webhook posts and load accepted posts into the raw table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    get_json_object,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from postledger.functions.times import HOUR, day_start, floor_to, utc_date
from postledger.operators.joins import materialize_with_size
from postledger.operators.signatures import (
    ACCEPTED,
    BAD_SIGNATURE,
    MISSING_HEADER,
    with_signature_verdict,
)
from postledger.sources import inputs, schemas
from postledger.sources.sliced_table import PartitionedTable, raw_table
from postledger.sources.workspace import materialize, new_output_folder


def rejected_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the quarantine table for rejected posts, partitioned by the date received.

    Each row holds a post's headers, body and verdict.
    """
    schema_ddl = f"{schemas.DELIVERIES.toDDL()}, verdict string, ingest_date date"
    return PartitionedTable(spark, path, schema_ddl, "ingest_date")


def _message_id() -> Column:
    """Build a raw message id whose lexicographic order matches the numeric delivery id order."""
    delivery_id = col("delivery_id")
    return when(delivery_id >= 0, format_string("post:%019d", delivery_id)).otherwise(
        format_string("post:-%019d", delivery_id.bitwiseAND(2**63 - 1))
    )


def to_raw_rows(deliveries: DataFrame) -> DataFrame:
    """Map posts to the raw table schema, leaving their bodies unchanged."""
    ingest_date = utc_date("received_at")
    return deliveries.select(
        _message_id().alias("message_id"),
        col("endpoint").alias("subscription_name"),
        col("body").alias("data"),
        col("received_at").alias("publish_time"),
        to_json(struct("delivery_id", "signed_at")).alias("attributes"),
        day_start(ingest_date).alias("pt"),
        ingest_date.alias("ingest_date"),
    )


def ingest_deliveries(
    deliveries: DataFrame, public_keys: DataFrame, raw_path: str, rejected_path: str
) -> None:
    """Append accepted posts to the raw table and all others to the quarantine table.

    Posts already in either table are skipped before verification, so the job is idempotent and can
    be rerun after an interruption or when the log has new entries.
    """
    if public_keys.filter(col("public_key") != "").isEmpty():
        raise ValueError(
            "no verification key is configured, so every post would be rejected"
        )
    raw = raw_table(deliveries.sparkSession, raw_path)
    quarantine = rejected_table(deliveries.sparkSession, rejected_path)

    posts = deliveries.withColumns(
        {"ingest_date": utc_date("received_at"), "message_id": _message_id()}
    )
    partitions = {*raw.slices_in(posts), *quarantine.slices_in(posts)}
    processed_ids = (
        raw.read(partitions)
        .select("message_id")
        .union(quarantine.read(partitions).select(_message_id()))
    )
    new_posts = posts.join(processed_ids, "message_id", "left_anti")

    # Materialize only rejected posts. Accepted posts are written directly from the log.
    rejected = materialize(
        with_signature_verdict(new_posts, public_keys).filter(
            col("verdict") != ACCEPTED
        )
    )
    accepted = new_posts.join(
        materialize_with_size(rejected.select("delivery_id")).for_join,
        "delivery_id",
        "left_anti",
    )
    raw.append(to_raw_rows(accepted), gather=False)
    quarantine.append(rejected)


def read_ingest_outcomes(
    spark: SparkSession, raw_path: str, rejected_path: str
) -> DataFrame:
    """Return one row per ingested post from the raw and quarantine tables."""
    accepted = (
        raw_table(spark, raw_path)
        .read()
        .select(
            get_json_object("attributes", "$.delivery_id")
            .cast("bigint")
            .alias("delivery_id"),
            lit(ACCEPTED).alias("verdict"),
            "ingest_date",
            sha2("data", 256).alias("data_sha256"),
        )
    )
    rejected = (
        rejected_table(spark, rejected_path).read().select("delivery_id", "verdict")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def count_verdicts_by_hour(deliveries: DataFrame, public_keys: DataFrame) -> DataFrame:
    """Count posts by verdict per endpoint and UTC hour.

    Occasional rejections suggest forged requests; an hour with only rejections suggests a
    misconfigured key.
    """
    verdict = col("verdict")
    return (
        with_signature_verdict(deliveries, public_keys)
        .groupBy("endpoint", floor_to("received_at", HOUR).alias("hour_start"))
        .agg(
            *(
                count_if(verdict == v).alias(v)
                for v in (ACCEPTED, MISSING_HEADER, BAD_SIGNATURE)
            ),
            (count_if(verdict != ACCEPTED) / count("*")).alias("rejected_share"),
        )
    )


def webhook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the request log into a new raw table and return the outcome of each post."""
    output_dir = new_output_folder(spark, "ingest")
    paths = (f"{output_dir}/raw", f"{output_dir}/rejected")
    deliveries = inputs.repartition_for_parsing(
        inputs.load_webhook_deliveries(spark, data_dir)
    )
    ingest_deliveries(deliveries, inputs.webhook_keys(spark, data_dir), *paths)
    return read_ingest_outcomes(spark, *paths)


def delivery_triage_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected posts per endpoint and hour."""
    deliveries = inputs.repartition_for_parsing(
        inputs.load_webhook_deliveries(spark, data_dir)
    )
    return count_verdicts_by_hour(deliveries, inputs.webhook_keys(spark, data_dir))
