"""Joins that handle skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from postledger.sources.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
TILE_ROWS = 256
_MAX_IN_LIST_VALUES = 256


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a dimension table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides come
    directly from a shuffle. A plain join to ``facts.groupBy(key)`` does not qualify, because it
    reuses the aggregate's partitioning. Null-safe equality gives each side its own shuffle, and
    lets a downstream aggregation on the same key partially aggregate before shuffling.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    joined = facts.join(dimension.withColumnsRenamed(key_aliases), conditions, how)
    return joined.drop(*key_aliases.values())


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join on keys that can have many rows on both sides.

    AQE detects skew from input size, so it misses keys that are only skewed in the join output.
    This splits each key's rows into tiles of about ``tile_rows`` by ``tile_rows`` and joins the
    tiles independently. Both inputs are read twice.
    """
    num_tiles = ceil(count("*") / tile_rows)
    heights = left.groupBy(*keys).agg(num_tiles.alias("_height"))
    grid = heights.join(right.groupBy(*keys).agg(num_tiles.alias("_width")), list(keys))

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            lookup_join(df, grid, keys)
            .withColumn(hashed_axis, pmod(xxhash64(*df.columns), col(hashed_axis)))
            .withColumn(
                replicated_axis, explode(sequence(lit(0), col(replicated_axis) - 1))
            )
        )

    tiled_left = assign_tiles(left, "_height", "_width")
    tiled_right = assign_tiles(right, "_width", "_height")
    return tiled_left.join(
        tiled_right.hint("merge"), [*keys, "_height", "_width"]
    ).drop("_height", "_width")


class SizedTable(NamedTuple):
    """A materialized DataFrame and its estimated size."""

    rows: DataFrame
    size_bytes: int

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast size limit."""
        return self.size_bytes <= BROADCAST_LIMIT_BYTES


def materialize_with_size(dimension: DataFrame) -> SizedTable:
    """Materialize a table and estimate its size, to choose how to join it to a much larger one.

    AQE would also detect a small side, but only after shuffling the large one.
    """
    observation = Observation()
    row_bytes = octet_length(to_json(struct(*dimension.columns)))
    rows = materialize(dimension.observe(observation, F.sum(row_bytes).alias("bytes")))
    return SizedTable(rows, observation.get["bytes"] or 0)


def salted_lookup_join(
    facts: DataFrame,
    dimension: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a ``lookup_join``, salting keys with more fact rows than an average shuffle partition.

    AQE detects skew from compressed size, so it misses hot keys whose rows compress well. Pass
    ``counts`` (the keys and their fact row ``count``), if available, to avoid an extra scan.
    """
    if isinstance(dimension, SizedTable):
        if dimension.is_small:
            return lookup_join(facts, dimension.for_join, keys, how)
        dimension = dimension.rows
    counts = facts.groupBy(*keys).count() if counts is None else counts
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = ceil(
        col("count") * num_partitions / global_aggregate(counts, F.sum("count"))
    ).alias("_salt")
    key_hash = xxhash64(*(col(key).cast("string") for key in keys)).alias("_hash")
    hot_keys = materialize_with_size(
        counts.select(key_hash, num_salts).filter("_salt > 1").dropDuplicates(["_hash"])
    )
    if not hot_keys.size_bytes:
        return lookup_join(facts, dimension, keys, how)

    # Safe to broadcast: there are fewer hot keys than partitions, and each row is two numbers.
    facts, dimension = (
        side.select("*", key_hash)
        .join(broadcast(hot_keys.rows), "_hash", "left")
        .drop("_hash")
        .fillna(1, ["_salt"])
        for side in (facts, dimension)
    )
    salted_facts = facts.withColumn("_salt", spark_partition_id() % col("_salt"))
    replicated_dim = dimension.withColumn(
        "_salt", explode(sequence(lit(0), col("_salt") - 1))
    )
    return lookup_join(salted_facts, replicated_dim, [*keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Return the ``rows`` that match a row of ``filter_keys`` on all of its columns.

    ``rows`` is not shuffled if the keys are small enough to broadcast. A predicate on the first key
    column enables file skipping: an IN list if it has few values, and a min/max range otherwise.
    """
    keys = materialize_with_size(filter_keys.distinct())
    first_key = col(filter_keys.columns[0])
    key_values = [
        value
        for (value,) in keys.rows.select(first_key)
        .distinct()
        .take(_MAX_IN_LIST_VALUES + 1)
    ]
    if len(key_values) <= _MAX_IN_LIST_VALUES:
        may_match = first_key.isin([value for value in key_values if value is not None])
    else:
        may_match = first_key.between(
            *keys.rows.agg(F.min(first_key), F.max(first_key)).first()
        )
    return lookup_join(
        rows.filter(first_key.isNull() | may_match),
        keys.for_join,
        filter_keys.columns,
        "semi",
    )


def global_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``rows`` as a scalar subquery, avoiding a join."""
    return rows.agg(aggregate).scalar()
