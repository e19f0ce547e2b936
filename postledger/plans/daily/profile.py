"""Data profiling for the daily table's string columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from postledger.sources import inputs


def profile_text_columns(daily_events: DataFrame) -> DataFrame:
    """Compute row, null, empty and distinct counts and max length per event type and string column.

    Values are pre-aggregated before the shuffle, so the many low-cardinality columns are cheap.
    """
    string_columns = [
        name
        for name, dtype in daily_events.dtypes
        if dtype == "string" and name != "event"
    ]
    value_counts = (
        daily_events.unpivot("event", string_columns, "column_name", "value")
        .groupBy("event", "column_name", "value")
        .count()
    )
    value, row_count = col("value"), col("count")
    return value_counts.groupBy("event", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.sum(when(value == "", row_count).otherwise(0)).alias("empty_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).cast("bigint").alias("max_length"),
    )


def daily_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, empty and distinct values of each string column, per event type."""
    return profile_text_columns(
        inputs.repartition_for_parsing(inputs.load_daily_events(spark, data_dir))
    )
