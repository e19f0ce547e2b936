"""Exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from postledger.operators.joins import lookup_join
from postledger.operators.ordered import with_running_aggregates


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the row ``count`` and the nearest-rank percentiles for each key.

    Spark's built-in exact percentile collects a group's values in one task. This uses a cumulative
    histogram instead, and compares ranks with integer arithmetic.
    """
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    cumulative_df = with_running_aggregates(
        histogram, keys, [value_col], sums={"_rank": "_rows"}
    )
    group_sizes = cumulative_df.groupBy(*keys).agg(F.sum("_rows").alias("count"))
    rank, group_size = col("_rank"), col("count")
    return (
        lookup_join(cumulative_df, group_sizes, keys)
        .groupBy(*keys, "count")
        .agg(
            *(
                F.min(
                    when(rank * 100 >= group_size * percentile, col(value_col))
                ).alias(name)
                for name, percentile in percentiles.items()
            )
        )
    )
