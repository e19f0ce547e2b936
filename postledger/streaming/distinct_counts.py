"""Exact distinct counts over a stream, maintained in a table.

Structured Streaming does not support distinct aggregations. Instead, a hash of every (group, value)
pair seen is stored in a date-partitioned state table, and each micro-batch appends its new hashes.
No watermark is needed, so arbitrarily late data is counted, and unaffected dates are never scanned.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
)
from pyspark.sql.streaming import DataStreamWriter

from postledger.operators.joins import semi_join
from postledger.sources.sliced_table import PartitionedTable, get_partition_values
from postledger.sources.workspace import materialize
from postledger.streaming.runner import for_each_batch


def _with_is_new_flag(
    entries: DataFrame, state_table: PartitionedTable, batch_id: int
) -> DataFrame:
    """Add ``is_new`` and append new entries to the state. A replayed batch flags the same ones."""
    flagged = entries.withColumn("is_new", lit(True))
    if partitions := state_table.slices_in(entries):
        prior_state = state_table.read(partitions).filter(col("batch_id") < batch_id)
        seen_entries = (
            semi_join(prior_state, entries.select("entry"))
            .select("entry", "batch_id")
            .distinct()
        )
        joined = entries.join(seen_entries, "entry", "left")
        flagged = materialize(joined.withColumn("is_new", isnull("batch_id")))
    state_table.append(
        flagged.filter("is_new").withColumn("batch_id", lit(batch_id).cast("bigint"))
    )
    return flagged


def count_distinct_into(
    table: PartitionedTable,
    events: DataFrame,
    keys: Sequence[str],
    counted: Mapping[str, Column],
    derived: Mapping[str, Column] | None = None,
) -> DataStreamWriter:
    """Build a writer that counts distinct non-null values of each ``counted`` column by ``keys``.

    ``table`` must be partitioned by a date column in ``keys``. Besides the keys, it holds the
    counts, the columns ``derived`` from them, ``last_event_at`` and ``batch_id``.
    """
    state_schema = f"entry string, batch_id bigint, {table.column} date"
    state_table = PartitionedTable(
        table.spark, f"{table.path}/_state/seen", state_schema, table.column, ["entry"]
    )
    values = array(*(value.cast("string") for value in counted.values()))

    def get_distinct_entries(batch_df: DataFrame) -> DataFrame:
        entry_json = to_json(struct(*keys, "counter", "value"), {"timeZone": "UTC"})
        return (
            batch_df.select(
                *keys, "timestamp", posexplode(values).alias("counter", "value")
            )
            .dropna(subset="value")
            .groupBy(*keys, "counter", "value")
            .agg(F.max("timestamp").alias("last_event_at"))
            .select(
                *keys,
                "counter",
                "last_event_at",
                sha2(entry_json, 256).substr(1, 32).alias("entry"),
            )
        )

    def update_counts(entries: DataFrame, batch_id: int) -> None:
        partitions = get_partition_values(entries, table.column)
        current_counts = table.read(partitions)
        last_batch_ids = dict(
            current_counts.groupBy(table.column).max("batch_id").collect()
        )
        if any(last_id > batch_id for last_id in last_batch_ids.values()):
            raise RuntimeError(
                f"{table.path} is ahead of this stream's progress folder"
            )
        # Partitions are replaced atomically, so one with this batch id already has its increments.
        committed = [
            value for value, last_id in last_batch_ids.items() if last_id == batch_id
        ]
        is_new = col("is_new")
        counter = col("counter")
        increments = _with_is_new_flag(entries, state_table, batch_id).select(
            *keys,
            *(
                (is_new & (counter == i)).cast("bigint").alias(name)
                for i, name in enumerate(counted)
            ),
            "last_event_at",
        )
        updated_counts = (
            current_counts.select(*increments.columns)
            .union(increments)
            .filter(~col(table.column).isin(committed))
            .groupBy(*keys)
            .agg(
                *(F.sum(name).alias(name) for name in counted),
                F.max("last_event_at").alias("last_event_at"),
            )
            .withColumns({**(derived or {}), "batch_id": lit(batch_id).cast("bigint")})
        )
        table.replace(updated_counts, set(partitions) - set(committed))

    return for_each_batch(events, update_counts, condense=get_distinct_entries)
