"""Delete the events of recipients who requested erasure.

Events are matched only on their ``email`` field, ignoring case and leading or trailing spaces.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    size,
    sort_array,
    struct,
    trunc,
)

from postledger.functions.addresses import address
from postledger.functions.json_editing import without_elements
from postledger.functions.times import utc_date
from postledger.operators.joins import lookup_join, materialize_with_size
from postledger.operators.payloads import payload_records, with_typed_fields
from postledger.plans.daily.build import copy_daily_table
from postledger.sources import inputs
from postledger.sources.files import HadoopFiles
from postledger.sources.schemas import EVENT_ID
from postledger.sources.sliced_table import (
    PartitionedTable,
    raw_table,
    get_partition_values,
)
from postledger.sources.workspace import materialize, new_output_folder

DEFAULT_CUT_OFF = datetime(2024, 6, 10, tzinfo=UTC)

_BATCH_KEY = ["message_id", "pt"]


def get_due_requests(requests: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the requests made before ``cutoff``, with their normalized ``address``, if any."""
    return requests.filter(col("requested_at") < cutoff).withColumn(
        "address", address()
    )


def _distinct_addresses(requests: DataFrame) -> DataFrame:
    return materialize_with_size(
        requests.select("address").dropna().distinct()
    ).for_join


def receipts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the erasure audit table of rows matched per request. It stores no addresses."""
    schema = "request_id bigint, requested_at timestamp, rows_matched bigint, request_month date"
    return PartitionedTable(spark, path, schema, "request_month")


def erase_from_daily(
    table: PartitionedTable, requests: DataFrame, receipts_path: str
) -> DataFrame:
    """Delete the rows matching ``requests`` and return erasure counts per rewritten partition.

    ``requests`` is the output of ``get_due_requests``.
    """
    if not HadoopFiles(table.spark).exists(table.path):
        raise FileNotFoundError(f"there is no table at {table.path} to erase from")
    addresses = _distinct_addresses(requests)
    events = table.read().withColumn("address", address())
    match_counts = materialize(
        lookup_join(events, addresses, ["address"], "left_semi")
        .groupBy("event_date", "address")
        .count()
    )

    # Write each receipt once, before deleting, because a rerun cannot count deleted rows.
    receipts = receipts_table(table.spark, receipts_path)
    address_counts = match_counts.groupBy("address").agg(
        F.sum("count").alias("rows_matched")
    )
    new_requests = requests.join(receipts.read(), "request_id", "left_anti")
    receipts.append(
        lookup_join(new_requests, address_counts, ["address"], "left")
        .fillna(0, ["rows_matched"])
        .withColumn("request_month", trunc(utc_date("requested_at"), "month"))
    )

    days = get_partition_values(match_counts, "event_date")
    partition_events = events.filter(col("event_date").isin(days))
    table.replace(
        lookup_join(partition_events, addresses, ["address"], "left_anti"), days
    )
    table.forget_replaced()
    return match_counts.groupBy("event_date").agg(
        F.sum("count").alias("rows_erased"), count("*").alias("addresses_erased")
    )


def erase_from_payloads(
    batches: DataFrame,
    requests: DataFrame,
    cleaned_path: str,
    unreadable_path: str,
    *,
    in_place: bool = False,
) -> DataFrame:
    """Write the batches without the elements matching ``requests``; return ``removed`` per batch.

    ``requests`` is the output of ``get_due_requests``. All other elements are preserved byte for
    byte. Unparseable payloads may still contain personal data; they are left unchanged and listed
    at ``unreadable_path`` for inspection. If the batches come from the table at ``cleaned_path``,
    ``in_place`` rewrites only the affected partitions.
    """
    records = payload_records(batches.select(*_BATCH_KEY, "data"), ["email"])
    elements = with_typed_fields(
        records.withColumn("unreadable", ~col("readable")), ["email"]
    )
    addresses = _distinct_addresses(requests).withColumn("requested", lit(True))
    flagged_batches = materialize(
        lookup_join(
            elements.withColumn("address", address()), addresses, ["address"], "left"
        )
        .filter(col("requested") | col("unreadable"))
        .groupBy(*_BATCH_KEY, "unreadable")
        .agg(collect_set("position").alias("positions"))
    )
    flagged_batches.filter("unreadable").select(*_BATCH_KEY).write.mode(
        "overwrite"
    ).parquet(unreadable_path)

    deletions = flagged_batches.filter(~col("unreadable"))
    ingest_date = {"ingest_date": utc_date("pt")}
    days = get_partition_values(
        (deletions if in_place else batches).withColumns(ingest_date), "ingest_date"
    )
    table = raw_table(batches.sparkSession, cleaned_path)
    source = table.read(days) if in_place else batches.withColumns(ingest_date)
    cleaned = lookup_join(source, deletions, _BATCH_KEY).withColumn(
        "data", without_elements("data", "positions")
    )
    table.replace(
        lookup_join(source, deletions, _BATCH_KEY, "left_anti").union(
            cleaned.select(source.columns)
        ),
        days,
    )
    return deletions.select(
        *_BATCH_KEY, size("positions").cast("bigint").alias("removed")
    )


def recipient_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Erase recipients from a copy of the daily table and reconcile the row counts per day."""
    table = copy_daily_table(spark, data_dir)
    requests = get_due_requests(inputs.erasure_requests(spark, data_dir), cutoff)
    erased_counts = erase_from_daily(
        table, requests, new_output_folder(spark, "erasure-receipts")
    )
    counts_before, counts_after = (
        df.groupBy("event_date").agg(count("*").alias(name))
        for df, name in (
            (inputs.load_daily_events(spark, data_dir), "rows_before"),
            (table.read(), "rows_after"),
        )
    )
    return (
        counts_before.join(counts_after, "event_date", "left")
        .join(erased_counts, "event_date", "left")
        .select(
            "event_date", "rows_before", "rows_erased", "rows_after", "addresses_erased"
        )
        .fillna(0)
    )


def raw_payload_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Erase recipients from the raw batches and list the events left in each modified payload."""
    output_dir = new_output_folder(spark, "raw-erasure")
    requests = get_due_requests(inputs.erasure_requests(spark, data_dir), cutoff)
    batches = inputs.load_batches_for_parsing(spark, data_dir)
    removed_counts = erase_from_payloads(
        batches, requests, f"{output_dir}/raw", f"{output_dir}/unreadable"
    )

    cleaned_batches = (
        raw_table(spark, f"{output_dir}/raw").read().select(*_BATCH_KEY, "data")
    )
    modified_batches = lookup_join(
        cleaned_batches, removed_counts, _BATCH_KEY
    ).distinct()
    remaining_events = with_typed_fields(
        payload_records(modified_batches, [EVENT_ID]), [EVENT_ID]
    )
    ordered_ids = sort_array(collect_list(struct("position", EVENT_ID)))[EVENT_ID]
    return remaining_events.groupBy(*_BATCH_KEY, "removed").agg(
        count("position").alias("kept"), array_join(ordered_ids, ",").alias("kept_ids")
    )
