"""Predict a message's open probability from its recipient's history as of delivery."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, log1p, when, zeroifnull

from postledger.functions.events import is_event
from postledger.functions.times import DAY, add_duration, time_between
from postledger.operators.messages import first_deliveries, with_first_open
from postledger.operators.ordered import with_running_aggregates
from postledger.plans.models.fitting import (
    DEFAULT_CUT_OFF,
    DEFAULT_SCORING_END,
    LogisticModel,
    fit_logistic,
    log_odds,
)
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID, MESSAGE_ID
from postledger.sources.workspace import materialize, new_output_folder

OPEN_WINDOW = timedelta(hours=168)

_HISTORY_EVENT_TYPES = {
    "past_deliveries": "delivered",
    "past_opens": "open",
    "past_clicks": "click",
}


def build_message_features(daily_df: DataFrame) -> DataFrame:
    """Return delivered messages with point-in-time recipient features and an ``opened`` label.

    The label covers opens within ``OPEN_WINDOW``. To prevent leakage, messages sort before events
    with the same timestamp, so their features include only strictly earlier events.
    """
    history_df = (
        daily_df.filter(is_event(*_HISTORY_EVENT_TYPES.values()))
        .dropna(subset=["email", MESSAGE_ID])
        .groupBy("email", MESSAGE_ID, "event")
        .agg(F.min("timestamp").alias("time"))
    )
    messages_df = with_first_open(first_deliveries(daily_df), daily_df).select(
        "email",
        MESSAGE_ID,
        col("delivered_at").alias("time"),
        col(CAMPAIGN_ID).isNotNull().alias("is_campaign"),
        (col("opened_at") <= add_duration("delivered_at", OPEN_WINDOW))
        .eqNullSafe(True)
        .alias("opened"),
    )
    timeline_df = with_running_aggregates(
        messages_df.unionByName(history_df, allowMissingColumns=True),
        ["email"],
        ["time", asc_nulls_first("event"), MESSAGE_ID],
        sums={
            name: is_event(event).cast("int")
            for name, event in _HISTORY_EVENT_TYPES.items()
        },
        maxima={"last_open_at": when(is_event("open"), col("time"))},
    )
    features_df = timeline_df.filter(col("event").isNull()).drop("event")
    return features_df.withColumnRenamed("time", "delivered_at")


def _features() -> list[Column]:
    deliveries, opens, clicks = map(col, _HISTORY_EVENT_TYPES)
    return [
        log_odds(opens, deliveries),
        log1p(deliveries),
        log1p(clicks),
        (opens > 0).cast("double"),
        log1p(zeroifnull(time_between("last_open_at", "delivered_at", DAY))),
        col("is_campaign").cast("double"),
    ]


def fit_open_propensity(
    messages_df: DataFrame, cut_off: datetime, model_path: str
) -> None:
    """Fit on the ``build_message_features`` rows whose open window ended before the cut-off."""
    train_df = messages_df.filter(col("delivered_at") < cut_off - OPEN_WINDOW)
    fit_logistic(train_df, _features(), col("opened"), model_path)


def score_open_propensity(messages_df: DataFrame, model_path: str) -> DataFrame:
    """Predict the open probability for each row from ``build_message_features``."""
    score = LogisticModel(model_path).probability(_features())
    return messages_df.select(
        MESSAGE_ID, "delivered_at", "opened", score.alias("score")
    )


def open_propensity_model(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = DEFAULT_CUT_OFF,
    end: datetime = DEFAULT_SCORING_END,
) -> DataFrame:
    """Fit on data before the cut-off, then score messages delivered in ``[cut_off, end)``."""
    model_path = new_output_folder(spark, "open-propensity")
    messages_df = materialize(
        build_message_features(inputs.load_daily_events(spark, data_dir))
    )
    fit_open_propensity(messages_df, cut_off, model_path)
    delivered_at = col("delivered_at")
    scoring_df = messages_df.filter((delivered_at >= cut_off) & (delivered_at < end))
    return score_open_propensity(scoring_df, model_path)
