"""Forecast a campaign's first-week unique openers from its first day.

The growth factor is stable across campaigns, except for those sent over many days. To be robust to
these outliers, the model uses the median factor, weighted by each campaign's first-day openers.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile,
    try_divide,
    when,
)

from postledger.functions.events import is_event
from postledger.functions.times import add_duration
from postledger.operators.joins import lookup_join, materialize_with_size
from postledger.plans.models.fitting import DEFAULT_CUT_OFF, DEFAULT_SCORING_END
from postledger.sources import inputs
from postledger.sources.files import HadoopFiles
from postledger.sources.schemas import CAMPAIGN_ID
from postledger.sources.workspace import materialize, new_output_folder

EARLY_WINDOW = timedelta(hours=24)
FINAL_WINDOW = timedelta(hours=168)


def count_campaign_openers(daily_df: DataFrame) -> DataFrame:
    """Return each campaign's launch time and its first-day and first-week unique opener counts."""
    events_df = daily_df.filter(col(CAMPAIGN_ID).isNotNull())
    launches = materialize_with_size(
        events_df.filter(is_event("processed"))
        .groupBy(CAMPAIGN_ID)
        .agg(F.min("timestamp").alias("launched_at"))
    )
    opened_at = col("timestamp")
    openers_df = (
        lookup_join(
            events_df.filter(is_event("open")), launches.for_join, [CAMPAIGN_ID]
        )
        .filter(
            (opened_at >= col("launched_at"))
            & (opened_at < add_duration("launched_at", FINAL_WINDOW))
        )
        .filter(col("email").isNotNull())
        .groupBy(CAMPAIGN_ID, "email")
        .agg(
            bool_or(opened_at < add_duration("launched_at", EARLY_WINDOW)).alias(
                "early"
            )
        )
        .groupBy(CAMPAIGN_ID)
        .agg(count_if("early").alias("early_uu"), count("*").alias("final_uu"))
    )
    return launches.rows.join(openers_df, CAMPAIGN_ID, "left").fillna(
        0, ["early_uu", "final_uu"]
    )


def fit_open_forecast(
    openers_df: DataFrame, cut_off: datetime, model_path: str
) -> None:
    """Fit on the ``count_campaign_openers`` rows whose first week ended by the cut-off."""
    early_uu = col("early_uu")
    final_uu = col("final_uu")
    # Round to three decimals to limit the distinct values the exact median holds in memory.
    growth_factor = percentile(
        F.round(try_divide(final_uu, early_uu), 3), 0.5, early_uu
    )
    model_df = openers_df.filter(col("launched_at") <= cut_off - FINAL_WINDOW).agg(
        coalesce(growth_factor, lit(1.0)).alias("growth"),
        coalesce(avg(when(early_uu == 0, final_uu)), lit(0.0)).alias(
            "after_silent_start"
        ),
    )
    HadoopFiles(openers_df.sparkSession).write_json(
        f"{model_path}/growth.json", model_df.first().asDict()
    )


def forecast_openers(openers_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``forecast_uu``, which depends only on ``early_uu`` and is never below it."""
    model = HadoopFiles(openers_df.sparkSession).read_json(f"{model_path}/growth.json")
    early_uu = col("early_uu")
    forecast = when(early_uu > 0, early_uu * model["growth"]).otherwise(
        model["after_silent_start"]
    )
    return openers_df.withColumn("forecast_uu", forecast)


def campaign_open_forecast(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = DEFAULT_CUT_OFF,
    end: datetime = DEFAULT_SCORING_END,
) -> DataFrame:
    """Fit on data before the cut-off, then forecast campaigns launched in ``[cut_off, end)``."""
    model_path = new_output_folder(spark, "open-forecast")
    openers_df = materialize(
        count_campaign_openers(inputs.load_daily_events(spark, data_dir))
    )
    fit_open_forecast(openers_df, cut_off, model_path)
    launched_at = col("launched_at")
    scoring_df = openers_df.filter((launched_at >= cut_off) & (launched_at < end))
    return forecast_openers(scoring_df, model_path)
