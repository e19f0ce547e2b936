"""Estimate the uplift of one extra weekly email per recipient and recommend frequency caps.

Per-email click and opt-out probabilities are each modelled from the week's email count and the
recipient's history before that week. The history controls for confounding: engaged recipients are
sent more email, so higher frequency would otherwise appear to cause engagement. The estimates are
still observational: confirm large changes with a hold-out group.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    log,
    log1p,
    sequence,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from postledger.functions.times import REPORT_ZONE, local_date
from postledger.operators.messages import received_mail
from postledger.plans.models.fitting import LogisticModel, fit_logistic, log_odds
from postledger.sources import inputs
from postledger.sources.workspace import materialize, new_output_folder

_REACTIONS = ("opened", "clicked", "opted_out")
_LABEL_COLUMNS = ("clicked", "opted_out")
_COUNT_COLUMNS = ("mails", *_REACTIONS)
_SEARCH_BLOCK_SIZE = 10_000


def aggregate_recipient_weeks(
    daily_df: DataFrame, time_zone: str = REPORT_ZONE
) -> DataFrame:
    """Count emails received, opened, clicked and opted out of, per recipient and delivery week."""
    week = trunc(local_date("delivered_at", time_zone), "week").alias("week")
    return (
        received_mail(daily_df)
        .groupBy("email", week)
        .agg(
            count("*").alias("mails"),
            *(count_if(name).alias(name) for name in _REACTIONS),
        )
    )


def _feature_columns(frequency: Column) -> list[Column]:
    past_mails = col("past_mails")
    open_log_odds = log_odds(col("past_opened"), past_mails)
    log_frequency = log(frequency)
    return [
        open_log_odds,
        log_odds(col("past_clicked"), past_mails),
        log1p(past_mails),
        (col("past_opted_out") > 0).cast("double"),
        log_frequency,
        log_frequency * open_log_odds,
    ]


def fit_send_frequency(weekly_df: DataFrame, model_path: str) -> None:
    """Fit per-email click and opt-out models on ``aggregate_recipient_weeks`` output."""
    history_window = (
        Window.partitionBy("email")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_columns = {
        f"past_{name}": zeroifnull(F.sum(name).over(history_window))
        for name in _COUNT_COLUMNS
    }
    features_df = materialize(weekly_df.withColumns(history_columns))
    label = col("reacted")
    for name in _LABEL_COLUMNS:
        class_count = when(label, col(name)).otherwise(col("mails") - col(name))
        train_df = features_df.withColumn(
            "reacted", explode(lit([True, False]))
        ).filter(class_count > 0)
        # Normalise weights per recipient-week so a high-volume recipient cannot dominate the fit.
        weight = class_count / col("mails")
        fit_logistic(
            train_df,
            _feature_columns(col("mails")),
            label,
            f"{model_path}/{name}",
            weight,
        )


def _argmax(upper_bound: Column, objective: Callable[[Column], Column]) -> Column:
    """Search ``[1, upper_bound]`` in blocks for the smallest integer maximising ``objective``."""

    def search_block(start: Column) -> Column:
        block = sequence(start, least(start + _SEARCH_BLOCK_SIZE - 1, upper_bound))
        return array_min(
            transform(block, lambda n: struct(-objective(n), n.alias("number")))
        )

    block_starts = sequence(lit(1), upper_bound, lit(_SEARCH_BLOCK_SIZE))
    return array_min(transform(block_starts, search_block))["number"]


def recommend_frequency_caps(
    weekly_df: DataFrame, model_path: str, opt_out_cost: float = 10.0
) -> DataFrame:
    """Return the marginal effect of one extra weekly email and the optimal cap per recipient.

    The cap maximises expected clicks minus ``opt_out_cost`` clicks per opt-out. It is 0 for
    recipients who have opted out. Otherwise it ranges from 1 to their rounded average frequency
    plus one, because the model cannot extrapolate reliably far beyond observed frequencies.
    """
    click_model, opt_out_model = (
        LogisticModel(f"{model_path}/{name}") for name in _LABEL_COLUMNS
    )

    def predict_weekly(model: LogisticModel, frequency: Column) -> Column:
        return frequency * model.probability(_feature_columns(frequency))

    baseline = col("weekly_mails")
    best_cap = _argmax(
        F.round(baseline).cast("int") + 1,
        lambda cap: predict_weekly(click_model, cap)
        - opt_out_cost * predict_weekly(opt_out_model, cap),
    )
    recipients_df = weekly_df.groupBy("email").agg(
        avg("mails").alias("weekly_mails"),
        *(F.sum(name).alias(f"past_{name}") for name in _COUNT_COLUMNS),
    )
    return recipients_df.select(
        "email",
        baseline,
        (
            predict_weekly(click_model, baseline + 1)
            - predict_weekly(click_model, baseline)
        ).alias("extra_clicks"),
        (
            predict_weekly(opt_out_model, baseline + 1)
            - predict_weekly(opt_out_model, baseline)
        ).alias("extra_opt_outs"),
        when(col("past_opted_out") > 0, 0).otherwise(best_cap).alias("weekly_cap"),
    )


def send_frequency_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uplift of one extra weekly email and a frequency cap for each recipient."""
    model_path = new_output_folder(spark, "send-frequency")
    weekly_df = materialize(
        aggregate_recipient_weeks(inputs.load_daily_events(spark, data_dir))
    )
    fit_send_frequency(weekly_df, model_path)
    return recommend_frequency_caps(weekly_df, model_path)
