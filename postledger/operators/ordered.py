"""Running aggregates, previous values and as-of joins for groups of any size.

A window function processes a whole group in one task. These operators range-partition the rows by
key and then by sort order, so a large group spans many partitions of roughly equal size. Each
partition is aggregated independently and then combined with the same group's aggregates from the
preceding partitions.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from postledger.functions.times import floor_to, add_duration
from postledger.operators.joins import lookup_join
from postledger.sources.workspace import materialize

_RANGE_COLUMN = "_range"


class _RunningAggregate(NamedTuple):
    name: str
    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(here: Column, before: Column) -> Column:
    return zeroifnull(here) + zeroifnull(before)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column | str] | None = None,
    minima: Mapping[str, Column | str] | None = None,
    maxima: Mapping[str, Column | str] | None = None,
    include_current: bool = True,
) -> DataFrame:
    """Add running sums, minima and maxima, grouped by ``keys`` and ordered by ``order_by``.

    ``keys`` may be empty. Each mapping is from an output column name to the value to aggregate. If
    ``include_current`` is false, only preceding rows are included, so sums start at 0 and minima
    and maxima at null. The order of rows that tie on ``order_by`` is nondeterministic.
    """
    agg_specs = (
        (sums, F.sum, _null_safe_add),
        (minima, F.min, least),
        (maxima, F.max, greatest),
    )
    aggregates = [
        _RunningAggregate(name, value, aggregate, combine)
        for values, aggregate, combine in agg_specs
        for name, value in (values or {}).items()
    ]
    # Range boundaries are sampled, so materialize to give both branches the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        )
    )
    # Only a partition's first group can continue from an earlier one: at most one row per task.
    preceding_totals = broadcast(
        _preceding_range_totals(partitioned_df, keys, aggregates)
    )

    window = Window.partitionBy(_RANGE_COLUMN, *keys).orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    running_cols = {
        name: combine(aggregate(value).over(window), col("_carried")[name])
        for name, value, aggregate, combine in aggregates
    }
    joined_df = lookup_join(
        partitioned_df, preceding_totals, [_RANGE_COLUMN, *keys], "left"
    )
    return joined_df.withColumns(running_cols).drop(_RANGE_COLUMN, "_carried")


def _preceding_range_totals(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[_RunningAggregate],
) -> DataFrame:
    """Return the aggregates over preceding range partitions for groups that span several."""
    partial_aggs = partitioned_df.groupBy(_RANGE_COLUMN, *keys).agg(
        struct(*(agg.aggregate(agg.value).alias(agg.name) for agg in aggregates)).alias(
            "_part"
        )
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = struct(
        *(
            agg.aggregate(f"_part.{agg.name}").over(window).alias(agg.name)
            for agg in aggregates
        )
    )
    has_preceding = count("*").over(window) > 0
    return partial_aggs.select(
        _RANGE_COLUMN, *keys, when(has_preceding, totals).alias("_carried")
    ).filter(col("_carried").isNotNull())


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    If ``strict``, the right row must be strictly earlier. Unmatched rows get null right columns.
    Timestamp ties go to the right row with the greatest remaining columns. Both sides are unioned
    and sorted together, so no candidate pairs are generated.
    """
    value_cols = [
        right_time_col,
        *(name for name in right.columns if name not in (*keys, right_time_col)),
    ]
    tagged_right = right.select(
        *keys,
        col(right_time_col).alias("_time"),
        lit(strict).alias("_goes_last"),
        struct(*value_cols).alias("_mark"),
    )
    tagged_left = left.withColumns(
        {
            "_time": col(left_time_col),
            "_goes_last": lit(not strict),
            # Salt so that many left rows with the same key and timestamp can span partitions.
            "_scatter": xxhash64(*left.columns),
        }
    )
    timeline = with_running_aggregates(
        tagged_left.unionByName(tagged_right, allowMissingColumns=True),
        keys,
        ["_time", "_goes_last", "_scatter"],
        maxima={"_latest": "_mark"},
    )
    return timeline.filter(col("_mark").isNull()).select(*left.columns, "_latest.*")


def with_session_start(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start``, starting a new session per key after inactivity longer than ``gap``.

    Rows in a time bucket of length ``gap`` always share a session, so only each bucket's first and
    last timestamps need sorting, regardless of its row count.
    """
    bucketed_df = df.withColumn("_stretch", floor_to(time_col, gap))
    bucket_bounds = bucketed_df.groupBy(*keys, "_stretch").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    window = Window.partitionBy(*keys).orderBy("_stretch")
    is_same_session = col("_first") <= add_duration(lag("_last").over(window), gap)
    session_starts = bucket_bounds.withColumn(
        "_start", when(is_same_session, None).otherwise(col("_first"))
    )
    sessions = session_starts.select(
        *keys, "_stretch", F.max("_start").over(window).alias("session_start")
    )
    return lookup_join(bucketed_df, sessions, [*keys, "_stretch"]).drop("_stretch")
