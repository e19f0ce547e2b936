"""Estimate the causal effect of weekly send frequency from a randomized trial.

Recipients are segmented by their pre-trial open rate. That rate was fixed before randomization, so
comparisons between frequencies remain unbiased within each segment.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    sqrt,
    var_samp,
    when,
)

from postledger.functions.addresses import address
from postledger.functions.events import OPT_OUTS, has, is_event
from postledger.functions.times import DAY, add_duration
from postledger.operators.joins import lookup_join, global_aggregate
from postledger.operators.messages import received_mail
from postledger.sources import inputs

TRIAL_LENGTH = 28 * DAY


def with_enrolment_outcomes(
    enrolments: DataFrame, trial_events: DataFrame
) -> DataFrame:
    """Add each enrolment's distinct ``clicks`` and ``opt_outs`` flag (0 or 1) during the trial."""
    event_time = col("timestamp")
    started_at = col("started_at")
    outcomes = (
        lookup_join(
            trial_events,
            enrolments.select("enrolment_id", "started_at"),
            ["enrolment_id"],
        )
        .filter(
            (event_time >= started_at)
            & (event_time < add_duration(started_at, TRIAL_LENGTH))
        )
        .groupBy("enrolment_id")
        .agg(
            count_distinct(when(is_event("click"), col("event_id"))).alias("clicks"),
            has(*OPT_OUTS).cast("int").alias("opt_outs"),
        )
    )
    return enrolments.join(outcomes, "enrolment_id", "left").fillna(
        0, ["clicks", "opt_outs"]
    )


def _classify_readers(daily_events: DataFrame, cut_off: Column) -> DataFrame:
    opened, total = count_if("opened"), count("*")
    segment = when(3 * opened < total, "rare").when(
        3 * opened < 2 * total, "occasional"
    )
    history = daily_events.filter(col("timestamp") < cut_off).withColumn(
        "email", address()
    )
    return (
        received_mail(history)
        .groupBy("email")
        .agg(segment.otherwise("regular").alias("reader"))
    )


def estimate_trial_effects(
    enrolments: DataFrame, trial_events: DataFrame, daily_events: DataFrame
) -> DataFrame:
    """Estimate mean outcomes and marginal effects per reader segment and send frequency.

    The marginal effect is the change per additional weekly message relative to the next lower
    frequency, and is reported with its standard error.
    """
    segments = _classify_readers(
        daily_events, global_aggregate(enrolments, F.min("started_at"))
    )
    outcomes = with_enrolment_outcomes(enrolments, trial_events).withColumn(
        "email", address()
    )
    frequency_window = Window.partitionBy("reader").orderBy("weekly_mails")
    frequency_delta = col("weekly_mails") - lag("weekly_mails").over(frequency_window)

    def build_metric_columns(metric: str) -> list[Column]:
        mean = avg(metric)
        variance = var_samp(metric) / count("*")
        effect = mean - lag(mean).over(frequency_window)
        standard_error = sqrt(variance + lag(variance).over(frequency_window))
        return [
            mean.alias(metric),
            (effect / frequency_delta).alias(f"extra_{metric}"),
            (standard_error / frequency_delta).alias(f"extra_{metric}_error"),
        ]

    return (
        lookup_join(outcomes, segments, ["email"], "left")
        .fillna("unknown", ["reader"])
        .groupBy("reader", "weekly_mails")
        .agg(
            count("*").alias("enrolments"),
            *build_metric_columns("clicks"),
            *build_metric_columns("opt_outs"),
        )
    )


def frequency_trial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incremental clicks and opt-outs per additional weekly message, by reader segment."""
    return estimate_trial_effects(
        inputs.load_trial_enrolments(spark, data_dir),
        inputs.load_trial_events(spark, data_dir),
        inputs.load_daily_events(spark, data_dir),
    )
