"""Churn model that predicts which recently engaged recipients will stop opening and clicking."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    log1p,
    when,
)

from postledger.functions.events import ENGAGEMENTS, OPT_OUTS, is_event
from postledger.functions.times import DAY, time_between
from postledger.plans.models.fitting import (
    DEFAULT_CUT_OFF,
    LogisticModel,
    fit_logistic,
    log_odds,
)
from postledger.sources import inputs
from postledger.sources.schemas import MESSAGE_ID
from postledger.sources.workspace import new_output_folder

RECENT_DAYS = 90
HORIZON_DAYS = 60
TRAINING_SNAPSHOTS = 4
SNAPSHOT_SPACING = 30 * DAY


def build_churn_snapshots(
    daily_events: DataFrame, snapshot_times: Sequence[datetime]
) -> DataFrame:
    """Build features and churn labels for recipients recently engaged as of each snapshot time."""
    age_days = col("age")

    def days_since_last(*event_types: str) -> Column:
        return F.min(when(is_event(*event_types) & (age_days > 0), age_days))

    messages = (
        daily_events.filter(
            is_event("delivered", *ENGAGEMENTS, *OPT_OUTS) & col("email").isNotNull()
        )
        .withColumn("instant", explode(lit(list(snapshot_times))))
        .withColumn("age", time_between("timestamp", "instant", DAY))
        .filter(age_days > -HORIZON_DAYS)
        .groupBy("email", "instant", MESSAGE_ID)
        .agg(
            days_since_last("delivered").alias("delivered"),
            days_since_last(*ENGAGEMENTS).alias("engaged"),
            days_since_last(*OPT_OUTS).alias("opted_out"),
            bool_or(is_event(*ENGAGEMENTS) & (age_days <= 0)).alias("stayed"),
        )
    )
    return (
        messages.groupBy("email", "instant")
        .agg(
            *(
                count(name).alias(name)
                for name in ("delivered", "engaged", "opted_out")
            ),
            count_if(col("delivered") <= RECENT_DAYS).alias("recently_delivered"),
            count_if(col("engaged") <= RECENT_DAYS).alias("recently_engaged"),
            F.min("engaged").alias("idle_days"),
            (~bool_or("stayed")).alias("churned"),
        )
        .filter(col("recently_engaged") > 0)
    )


def _feature_columns() -> list[Column]:
    return [
        log_odds(col("engaged"), col("delivered")),
        log_odds(col("recently_engaged"), col("recently_delivered")),
        *map(log1p, ("delivered", "recently_delivered", "idle_days")),
        (col("opted_out") > 0).cast("double"),
    ]


def fit_churn(daily_events: DataFrame, cut_off: datetime, model_path: str) -> None:
    """Fit the churn model on historical snapshots whose label horizon ends by the cut-off."""
    latest_time = cut_off - HORIZON_DAYS * DAY
    snapshot_times = [
        latest_time - i * SNAPSHOT_SPACING for i in range(TRAINING_SNAPSHOTS)
    ]
    training_data = build_churn_snapshots(
        daily_events.filter(col("timestamp") < cut_off), snapshot_times
    )
    fit_logistic(training_data, _feature_columns(), col("churned"), model_path)


def score_churn(daily_events: DataFrame, as_of: datetime, model_path: str) -> DataFrame:
    """Return the churn ``risk`` and observed label for recipients recently engaged at ``as_of``."""
    risk = LogisticModel(model_path).probability(_feature_columns())
    return build_churn_snapshots(daily_events, [as_of]).select(
        "email", "churned", risk.alias("risk")
    )


def recipient_churn_model(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Predict which recipients will not engage in the 60 days after the cut-off."""
    daily_events = inputs.load_daily_events(spark, data_dir)
    model_path = new_output_folder(spark, "churn")
    fit_churn(daily_events, cut_off, model_path)
    return score_churn(daily_events, cut_off, model_path)
