"""Audit the webhook request log for lost and replayed posts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from postledger.functions.times import floor_to, add_duration, whole_seconds_between
from postledger.operators.joins import lookup_join, materialize_with_size
from postledger.operators.ordered import with_running_aggregates
from postledger.operators.payloads import (
    event_copies,
    payload_records,
    with_typed_fields,
)
from postledger.operators.signatures import (
    ACCEPTED,
    is_complete_post,
    with_signature_verdict,
)
from postledger.plans.ingest.webhook import to_raw_rows
from postledger.sources import inputs
from postledger.sources.schemas import EVENT_ID
from postledger.sources.sliced_table import raw_table
from postledger.sources.workspace import materialize, new_output_folder

MAX_PUBLISH_DELAY = timedelta(seconds=60)


def find_unpublished_posts(
    deliveries: DataFrame, batches: DataFrame, max_delay: timedelta = MAX_PUBLISH_DELAY
) -> DataFrame:
    """Return posts whose body was not published within ``max_delay`` after receipt (inclusive).

    The range join uses time buckets of width ``max_delay``. Checking the last batch in a post's
    bucket and the first in the next is sufficient, so each post joins at most two rows regardless
    of how often its body was sent.
    """
    published = batches.groupBy(
        sha2("data", 256).alias("digest"),
        floor_to("publish_time", max_delay).alias("step"),
    ).agg(F.min("publish_time").alias("first"), F.max("publish_time").alias("last"))

    bucket_start = floor_to("received_at", max_delay)
    bucketed_posts = deliveries.select(
        "delivery_id", "received_at", sha2("body", 256).alias("digest")
    ).withColumn(
        "step", explode(array(bucket_start, add_duration(bucket_start, max_delay)))
    )

    bounds = (col("received_at"), add_duration("received_at", max_delay))
    is_in_range = col("first").between(*bounds) | col("last").between(*bounds)
    unmatched = materialize_with_size(
        lookup_join(bucketed_posts, published, ["digest", "step"], "left")
        .groupBy("delivery_id")
        .agg(count_if(is_in_range).alias("matches"))
        .filter(col("matches") == 0)
    )
    return deliveries.join(unmatched.for_join, "delivery_id", "left_semi")


def recover_lost_posts(
    deliveries: DataFrame,
    public_keys: DataFrame,
    batches: DataFrame,
    recovery_path: str,
) -> DataFrame:
    """Write the genuine posts that never reached the raw table as raw rows, and describe each.

    ``missing_events`` counts the event ids that no batch holds, which only this post can restore.
    """
    # Signature verification is expensive, so run it only on the few unpublished posts.
    unpublished = find_unpublished_posts(deliveries.filter(is_complete_post()), batches)
    lost_posts = materialize(with_signature_verdict(unpublished, public_keys)).filter(
        col("verdict") == ACCEPTED
    )
    raw_table(lost_posts.sparkSession, recovery_path).overwrite(to_raw_rows(lost_posts))

    payloads = lost_posts.select(
        "delivery_id", "received_at", col("body").alias("data")
    )
    elements = with_typed_fields(payload_records(payloads, [EVENT_ID]), [EVENT_ID])
    candidate_ids = materialize_with_size(
        elements.select(EVENT_ID).dropna().distinct()
    ).for_join
    ingested = event_copies(batches.select("data"), [EVENT_ID])
    existing_ids = (
        lookup_join(ingested, candidate_ids, [EVENT_ID], "left_semi")
        .groupBy(EVENT_ID)
        .count()
    )
    missing_id = when(col("count").isNull(), col(EVENT_ID))
    return (
        lookup_join(elements, existing_ids, [EVENT_ID], "left")
        .groupBy("delivery_id", "received_at")
        .agg(
            count("position").alias("elements"),
            count_distinct(missing_id).alias("missing_events"),
        )
    )


def find_replayed_posts(deliveries: DataFrame) -> DataFrame:
    """Return posts with the same endpoint, headers and body as an earlier one, numbered by arrival.

    A replay's signature is as valid as the original's. The same body with a new signature is a
    sender retry and is excluded.
    """
    content = struct(
        "endpoint", "signature", "signed_at", sha2("body", 256).alias("body")
    )
    posts = deliveries.filter(is_complete_post()).select(
        "delivery_id", "received_at", sha2(to_json(content), 256).alias("content")
    )
    numbered = with_running_aggregates(
        posts,
        ["content"],
        ["received_at", "delivery_id"],
        sums={"replay_number": lit(1)},
        minima={"original": struct("received_at", "delivery_id")},
        include_current=False,
    )
    return numbered.filter(col("replay_number") > 0).select(
        "delivery_id",
        col("original.delivery_id").alias("original_id"),
        "replay_number",
        whole_seconds_between("original.received_at", "received_at").alias(
            "seconds_after"
        ),
    )


def lost_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover verified posts that were acknowledged but not published, and count missing events."""
    return recover_lost_posts(
        inputs.load_webhook_deliveries(spark, data_dir),
        inputs.webhook_keys(spark, data_dir),
        inputs.load_batches_for_parsing(spark, data_dir),
        new_output_folder(spark, "recovered"),
    )


def replayed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replays of earlier signed posts."""
    return find_replayed_posts(inputs.load_webhook_deliveries(spark, data_dir))
