"""Estimate distinct engaged recipients for any period from compact daily sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    trunc,
    xxhash64,
)

from postledger.functions.events import ENGAGEMENTS, is_event
from postledger.sources import inputs
from postledger.sources.schemas import ACCOUNT_ID
from postledger.sources.workspace import new_output_folder, stored

# 2^14 registers: at most 16 KB per sketch and a standard error below 1%.
SKETCH_PRECISION = 14


def build_daily_sketches(daily: DataFrame) -> DataFrame:
    """Count opens and clicks and build a HyperLogLog sketch of recipients per account and day."""
    # Hash the emails first because the sketch ignores empty strings.
    recipient_sketch = hll_sketch_agg(xxhash64("email"), SKETCH_PRECISION)
    return (
        daily.filter(is_event(*ENGAGEMENTS))
        .dropna(subset=["email", ACCOUNT_ID])
        .groupBy(ACCOUNT_ID, "event_date")
        .agg(count("*").alias("events"), recipient_sketch.alias("readers"))
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up event counts and estimated reach per account by day, week, month and all time."""
    period_starts = {
        "day": col("event_date"),
        "week": trunc("event_date", "week"),
        "month": trunc("event_date", "month"),
        "all": lit(None),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy(ACCOUNT_ID, "grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            hll_sketch_estimate(hll_union_agg("readers")).alias("reach"),
        )
    )


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily sketches and estimate reach for every period from the stored sketches."""
    sketches = build_daily_sketches(inputs.load_daily_events(spark, data_dir))
    return estimate_reach_by_period(
        stored(sketches, new_output_folder(spark, "reach-summaries"))
    )
