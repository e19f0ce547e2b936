"""Estimate the local hour at which each recipient is most likely to open email."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    pmod,
    transform,
    zip_with,
)

from postledger.functions.events import is_event
from postledger.functions.times import REPORT_ZONE, local_hour
from postledger.operators.joins import global_aggregate
from postledger.plans.models.fitting import DEFAULT_CUT_OFF
from postledger.sources import inputs
from postledger.sources.schemas import MESSAGE_ID
from postledger.sources.workspace import materialize, new_output_folder, stored

# Weight that an open contributes to its own and neighbouring hours, keyed by hour offset.
SMOOTHING_KERNEL = {-2: 0.25, -1: 0.75, 0: 1.0, 1: 0.75, 2: 0.25}
# Weight of the global hourly prior, as a pseudo-count of opens per recipient.
PRIOR_OPENS = 2

_HOURS = range(24)


def _best_hour(weights: Column) -> Column:
    def smooth(_: Column, hour: Column) -> Column:
        return sum(
            factor * weights[pmod(hour + offset, 24)]
            for offset, factor in SMOOTHING_KERNEL.items()
        )

    scores = transform(weights, smooth)
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def estimate_best_send_hours(
    daily_df: DataFrame, cut_off: datetime, time_zone: str = REPORT_ZONE
) -> DataFrame:
    """Return each recipient's peak first-open hour before the cut-off, with circular smoothing."""
    histograms_df = materialize(
        daily_df.filter(is_event("open") & (col("timestamp") < cut_off))
        .dropna(subset=["email", MESSAGE_ID])
        .groupBy("email", MESSAGE_ID)
        .agg(local_hour(F.min("timestamp"), time_zone).alias("hour"))
        .groupBy("email")
        .agg(
            F.count("*").alias("readings"),
            array(*(count_if(col("hour") == hour) for hour in _HOURS)).alias("own"),
        )
    )
    global_shares = array(
        *(F.sum(col("own")[hour]) / F.sum("readings") for hour in _HOURS)
    )
    weights = zip_with(
        "own", "everybody", lambda count, share: count + PRIOR_OPENS * share
    )
    return (
        histograms_df.withColumn(
            "everybody", global_aggregate(histograms_df, global_shares)
        )
        .withColumn("weights", weights)
        .select("email", "readings", _best_hour(col("weights")).alias("best_hour"))
    )


def send_hour_model(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Write the best send hour for each recipient."""
    send_hours_df = estimate_best_send_hours(
        inputs.load_daily_events(spark, data_dir), cut_off
    )
    return stored(send_hours_df, new_output_folder(spark, "send-hours"))
