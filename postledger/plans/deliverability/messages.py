"""Message lifecycle analysis: event sequences, retries and consistency checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from postledger.functions.events import (
    ENGAGEMENTS,
    EVENT_TYPES,
    OUTCOMES,
    min_event_timestamp,
    has,
    is_event,
)
from postledger.functions.rules import true_condition_names
from postledger.functions.times import time_between
from postledger.operators.joins import lookup_join, global_aggregate
from postledger.sources import inputs
from postledger.sources.schemas import MESSAGE_ID
from postledger.sources.workspace import materialize


def find_rule_violations(daily: DataFrame) -> DataFrame:
    """Return one row per message and violated rule. Many indicate lost batches or clock skew."""
    violated_rules = true_condition_names(
        no_processed=~has("processed"),
        no_outcome=has("processed") & ~has(*OUTCOMES),
        engaged_undelivered=has(*ENGAGEMENTS) & ~has("delivered"),
        delivered_before_processed=min_event_timestamp("delivered")
        < min_event_timestamp("processed"),
        conflicting_outcome=has("delivered") & has("bounce", "dropped"),
    )
    return (
        daily.filter(col(MESSAGE_ID).isNotNull())
        .groupBy(MESSAGE_ID)
        .agg(
            violated_rules.alias("rule"),
            count("*").alias("events"),
            F.min("timestamp").alias("first_event_at"),
        )
        .withColumn("rule", explode("rule"))
    )


def count_event_sequences(daily: DataFrame) -> DataFrame:
    """Count messages by their sequence of event types, ordered by first occurrence."""
    first_events = array(
        *(
            struct(
                min_event_timestamp(event_type).alias("at"),
                lit(rank),
                lit(event_type).alias("name"),
            )
            for rank, event_type in enumerate(EVENT_TYPES)
        )
    )
    event_sequence = sort_array(
        F.filter(first_events, lambda event: event["at"].isNotNull())
    )
    paths = materialize(
        daily.filter(col(MESSAGE_ID).isNotNull() & is_event(*EVENT_TYPES))
        .groupBy(MESSAGE_ID)
        .agg(
            array_join(event_sequence["name"], ">").alias("path"),
            time_between(F.min("timestamp"), F.max("timestamp")).alias("span"),
        )
        .groupBy("path")
        .agg(count("*").alias("messages"), avg("span").alias("mean_span_seconds"))
    )
    share = col("messages") / global_aggregate(paths, F.sum("messages"))
    return paths.select("path", "messages", share.alias("share"), "mean_span_seconds")


def summarize_retry_outcomes(daily: DataFrame) -> DataFrame:
    """Count deferred messages and average their wait time by highest attempt number and outcome."""
    events = daily.filter(col(MESSAGE_ID).isNotNull())
    attempt = when(
        col("attempt").rlike(r"\A[0-9]{1,9}\z"), col("attempt").try_cast("int")
    )
    deferred = (
        events.filter(is_event("deferred"))
        .groupBy(MESSAGE_ID)
        .agg(F.max(attempt).alias("attempts"), F.min("timestamp").alias("deferred_at"))
    )
    is_retry_outcome = is_event(*OUTCOMES) & (col("timestamp") >= col("deferred_at"))
    retry_outcomes = (
        lookup_join(
            events.filter(is_event("deferred", *OUTCOMES)), deferred, [MESSAGE_ID]
        )
        .groupBy(MESSAGE_ID, "attempts", "deferred_at")
        .agg(
            F.min(when(is_retry_outcome, struct("timestamp", "event"))).alias("ending")
        )
    )
    outcome = coalesce("ending.event", lit("unresolved")).alias("outcome")
    return retry_outcomes.groupBy("attempts", outcome).agg(
        count("*").alias("messages"),
        avg(time_between("deferred_at", "ending.timestamp")).alias("mean_wait_seconds"),
    )


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with missing or conflicting events."""
    return find_rule_violations(inputs.load_daily_events(spark, data_dir))


def message_path_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct message event sequences and their frequencies."""
    return count_event_sequences(inputs.load_daily_events(spark, data_dir))


def deferral_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outcomes of deferred messages by number of attempts."""
    return summarize_retry_outcomes(inputs.load_daily_events(spark, data_dir))
