"""Helpers for joining results computed on a narrow projection back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_json

from postledger.llm.columns import digest
from postledger.operators.repeating import replicate_rows

# JSON serialisation truncates timestamps to milliseconds by default.
_FULL_PRECISION_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def row_key() -> Column:
    """Return a ``row_key`` column with a digest of all columns. It distinguishes rows even when
    IDs are null or duplicated, and is deterministic across task retries."""
    return digest(to_json(struct("*"), _FULL_PRECISION_TIME_FORMATS)).alias("row_key")


def repeat_rows(df: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Replicate each distinct row ``copies`` times, as given for its ``row_key`` in ``copy_counts``.

    Rows are shuffled once, with duplicates dropped before the shuffle.
    """
    distinct_rows = df.select(row_key(), struct("*").alias("row")).dropDuplicates(
        ["row_key"]
    )
    return replicate_rows(
        distinct_rows.join(copy_counts, "row_key"), col("copies"), "copy"
    ).select("row.*")
