"""Replicate rows any number of times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

_BLOCK_SIZE = 4096


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Replicate each row ``num_copies`` times, with a 1-based index in ``index_col``.

    Rows are exploded in blocks to avoid building one large array.
    """
    block_start = col(index_col)
    block_starts = sequence(lit(1), num_copies, lit(_BLOCK_SIZE))
    blocks = df.filter(num_copies > 0).withColumn(index_col, explode(block_starts))
    return blocks.withColumn(
        index_col,
        explode(
            sequence(block_start, least(block_start + _BLOCK_SIZE - 1, num_copies))
        ),
    )
