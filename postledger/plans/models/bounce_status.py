"""Naive Bayes classifier that predicts a bounce's status code from its free-text reason.

The model is two tables derived from counts, so training takes two aggregations, scoring is a join,
and there is no limit on the vocabulary size or the number of status codes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    struct,
    to_json,
    when,
)

from postledger.functions.addresses import mask_addresses
from postledger.functions.events import is_event
from postledger.operators.joins import lookup_join, global_aggregate
from postledger.plans.models.fitting import DEFAULT_CUT_OFF
from postledger.sources import inputs
from postledger.sources.schemas import EVENT_ID
from postledger.sources.workspace import materialize, new_output_folder

SMOOTHING = 0.1

# Matches single characters in unspaced scripts, words, and SMTP codes such as 550 or 5.1.1.
_TOKEN_PATTERN = (
    r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|\p{L}++"
    r"|(?<![0-9.])[245](?:[0-9]{2}|\.[0-9]{1,3}\.[0-9]{1,3})(?![0-9.])"
)


def _tokenize_reason() -> Column:
    text = lower(mask_addresses("reason"))
    return array_distinct(regexp_extract_all(text, lit(_TOKEN_PATTERN), 0))


def get_bounces_with_reason(daily_events: DataFrame) -> DataFrame:
    """Return bounce events with a non-null reason."""
    return daily_events.filter(is_event("bounce") & col("reason").isNotNull())


def fit_bounce_status(bounces: DataFrame, model_path: str) -> None:
    """Fit the classifier and save the token weights and class prior for each status."""
    # Append one null sentinel token per bounce, so its count is the number of bounces per status.
    token = explode(array_append(_tokenize_reason(), lit(None).cast("string"))).alias(
        "token"
    )
    labelled = bounces.filter(col("status").isNotNull())
    counts = materialize(
        labelled.select("status", token).groupBy("status", "token").count()
    )

    has_token = col("token").isNotNull()
    weight = log1p(col("count") / SMOOTHING).alias("evidence")
    token_weights = counts.filter(has_token).select("token", "status", weight)
    token_weights.write.parquet(f"{model_path}/tokens")

    total_tokens = F.sum(when(has_token, col("count")).otherwise(0))
    vocabulary_size = global_aggregate(counts, count_distinct("token"))
    class_params = counts.groupBy("status").agg(
        log(F.sum(when(~has_token, col("count")))).alias("prior"),
        log(total_tokens / SMOOTHING + vocabulary_size).alias("token_cost"),
    )
    class_params.write.parquet(f"{model_path}/statuses")


def predict_bounce_status(bounces: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_status``, the most likely status seen with any of the reason's tokens.

    Reasons with no in-vocabulary tokens fall back to the most common status.
    """
    reader = bounces.sparkSession.read
    token_weights = reader.schema(
        "token string, status string, evidence double"
    ).parquet(f"{model_path}/tokens")
    class_params = reader.schema(
        "status string, prior double, token_cost double"
    ).parquet(f"{model_path}/statuses")
    # Reasons differ mostly in addresses and numbers, so there are few distinct token sets to score.
    tokenized = bounces.withColumn("tokens", _tokenize_reason()).withColumn(
        "wording", md5(to_json("tokens"))
    )
    score = col("prior") + col("evidence") - col("known") * col("token_cost")
    matched_tokens = lookup_join(
        tokenized.select("wording", explode("tokens").alias("token")).distinct(),
        token_weights,
        ["token"],
    )
    match_counts = matched_tokens.groupBy("wording").agg(
        count_distinct("token").alias("known")
    )
    predictions = (
        matched_tokens.groupBy("wording", "status")
        .agg(F.sum("evidence").alias("evidence"))
        .join(match_counts, "wording")
        .join(class_params, "status")
        .groupBy("wording")
        .agg(max_by("status", struct(F.round(score, 9), "status")).alias("best"))
    )
    majority_class = global_aggregate(
        class_params, max_by("status", struct("prior", "status"))
    )
    return lookup_join(tokenized, predictions, ["wording"], "left").select(
        *bounces.columns, coalesce("best", majority_class).alias("predicted_status")
    )


def bounce_status_classifier(
    spark: SparkSession, data_dir: str, cut_off: date = DEFAULT_CUT_OFF.date()
) -> DataFrame:
    """Train on bounces before the cut-off date and predict a status for those on or after it."""
    model_path = new_output_folder(spark, "bounce-status")
    bounces = get_bounces_with_reason(inputs.load_daily_events(spark, data_dir))
    fit_bounce_status(bounces.filter(col("event_date") < cut_off), model_path)
    predictions = predict_bounce_status(
        bounces.filter(col("event_date") >= cut_off), model_path
    )
    return predictions.select("event_date", EVENT_ID, "status", "predicted_status")
