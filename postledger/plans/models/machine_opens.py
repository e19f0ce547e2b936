"""Unsupervised detection of machine opens (image proxies and prefetchers).

Machine opens occur shortly after delivery, and some clients generate only machine opens. For each
client kind, the delivery-to-open delay is modelled as a two-component mixture: a narrow log-normal
distribution for machines and a non-parametric one for humans. Client kinds differ only in their
mixture weights, which makes the components identifiable. No user agents are hard-coded.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    nvl2,
    product,
    regexp_replace,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from postledger.functions.events import ENGAGEMENTS, count_events, has, is_event
from postledger.functions.times import time_between
from postledger.operators.joins import lookup_join, materialize_with_size
from postledger.operators.messages import first_deliveries
from postledger.sources import inputs
from postledger.sources.files import HadoopFiles
from postledger.sources.schemas import CAMPAIGN_ID, EVENT_ID, MESSAGE_ID
from postledger.sources.workspace import materialize, new_output_folder

# Delays are bucketed by log2(seconds); the last bucket has no upper bound.
NUM_DELAY_BUCKETS = 24
# Buckets up to and including this one (about two minutes) count as short delays.
SHORT_DELAY_BUCKET = 6
# Clients are grouped by their share of short-delay opens, in steps of 0.1.
NUM_CLIENT_KINDS = 11

_EM_ITERATIONS = 200
_EPSILON = 1e-12


def build_event_features(daily_df: DataFrame) -> DataFrame:
    """Return deliveries, opens and clicks with ``client_kind`` and their delivery's campaign.

    ``delay`` is the delay bucket of an open, or null if its message has no delivery event.
    """
    delay_seconds = greatest(time_between("delivered_at", "timestamp"), lit(1.0))
    delay_bucket = least(floor(log2(delay_seconds)), lit(NUM_DELAY_BUCKETS - 1)).cast(
        "int"
    )
    client_hash = xxhash64(regexp_replace("useragent", "[0-9]+", "#"))
    deliveries_df = first_deliveries(daily_df.filter(is_event("delivered")))
    base_columns = ["event_date", EVENT_ID, MESSAGE_ID, "event", "timestamp"]
    filtered_df = daily_df.filter(is_event("delivered", *ENGAGEMENTS)).select(
        *base_columns,
        col(CAMPAIGN_ID).alias("own_campaign"),
        client_hash.alias("client"),
    )
    events_df = materialize(
        lookup_join(filtered_df, deliveries_df, [MESSAGE_ID], "left").select(
            *base_columns,
            nvl2("delivered_at", CAMPAIGN_ID, "own_campaign").alias(CAMPAIGN_ID),
            isnotnull("delivered_at").alias("was_delivered"),
            when(is_event("open") & isnotnull("delivered_at"), delay_bucket).alias(
                "delay"
            ),
            "client",
        )
    )
    # Add 2 to the denominator so a client with a single fast open is not treated as a machine.
    short_delay_rate = count_if(col("delay") <= SHORT_DELAY_BUCKET) / (
        F.count("delay") + 2
    )
    clients_df = events_df.groupBy("client").agg(
        F.round(short_delay_rate * (NUM_CLIENT_KINDS - 1))
        .cast("int")
        .alias("client_kind")
    )
    return lookup_join(
        events_df, materialize_with_size(clients_df).for_join, ["client"]
    ).drop("client")


def _estimate_machine_probabilities(counts: np.ndarray) -> np.ndarray:
    """Fit the mixture to open counts by client kind and delay, using expectation-maximisation."""
    buckets = np.arange(NUM_DELAY_BUCKETS)
    posterior = np.outer(
        np.linspace(0.01, 0.99, NUM_CLIENT_KINDS), buckets <= SHORT_DELAY_BUCKET
    )
    for _ in range(_EM_ITERATIONS):
        machine_counts = counts * posterior
        prior = machine_counts.sum(axis=1, keepdims=True) / (
            counts.sum(axis=1, keepdims=True) + 1
        )
        weights = machine_counts.sum(axis=0) + _EPSILON
        mean = min(np.average(buckets, weights=weights), SHORT_DELAY_BUCKET)
        variance = np.clip(np.average((buckets - mean) ** 2, weights=weights), 0.25, 4)
        machine_density = np.exp(-((buckets - mean) ** 2) / (2 * variance))
        human_counts = (counts - machine_counts).sum(axis=0) + 1
        machine_joint = prior * machine_density / machine_density.sum()
        posterior = machine_joint / (
            machine_joint + (1 - prior) * human_counts / human_counts.sum()
        )
    return posterior


def fit_machine_opens(events_df: DataFrame, model_path: str) -> None:
    """Fit on ``build_event_features`` output and save P(machine) per client kind and delay."""
    open_counts = np.zeros((NUM_CLIENT_KINDS, NUM_DELAY_BUCKETS))
    counts_df = events_df.dropna(subset="delay").groupBy("client_kind", "delay").count()
    for client_kind, delay_bucket, count in counts_df.collect():
        open_counts[client_kind, delay_bucket] = count
    probabilities = _estimate_machine_probabilities(open_counts).tolist()
    HadoopFiles(events_df.sparkSession).write_json(
        f"{model_path}/probabilities.json", probabilities
    )


def with_machine_probability(events_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``machine_probability`` to the opens from ``build_event_features`` that have a delay."""
    probabilities = HadoopFiles(events_df.sparkSession).read_json(
        f"{model_path}/probabilities.json"
    )
    flat_index = col("client_kind") * NUM_DELAY_BUCKETS + col("delay")
    return events_df.withColumn(
        "machine_probability", lit(np.ravel(probabilities))[flat_index]
    )


def compute_corrected_open_rates(scored_df: DataFrame) -> DataFrame:
    """Compute the raw open rate and the expected human open rate for each campaign.

    A message with both an open and a click always counts as opened by a human. Opens without a
    delivery are excluded from all rates and counted in ``unscored_opens`` instead of ``opens``.
    """
    all_machine_prob = coalesce(product("machine_probability"), lit(1.0))
    messages_df = scored_df.groupBy(CAMPAIGN_ID, MESSAGE_ID, "was_delivered").agg(
        count_events("open").alias("opens"),
        zeroifnull(F.sum("machine_probability")).alias("machine_opens"),
        when(has("open") & has("click"), 1.0)
        .otherwise(1 - all_machine_prob)
        .alias("by_person"),
    )
    is_delivered = col("was_delivered")
    scored_opens = zeroifnull(F.sum(when(is_delivered, col("opens"))))
    return (
        messages_df.filter(is_delivered | (col("opens") > 0))
        .groupBy(CAMPAIGN_ID)
        .agg(
            count_if(is_delivered).alias("delivered"),
            scored_opens.alias("opens"),
            (F.sum("opens") - scored_opens).alias("unscored_opens"),
            F.sum("machine_opens").alias("machine_opens"),
            try_divide(F.sum("machine_opens"), scored_opens).alias("machine_share"),
            avg(when(is_delivered, col("opens") > 0).cast("int")).alias("open_rate"),
            avg(when(is_delivered, col("by_person"))).alias("human_open_rate"),
        )
    )


def score_opens(daily_df: DataFrame, folder: str) -> DataFrame:
    """Write the ``model`` and scored ``opens`` under ``folder`` and return campaign open rates."""
    events_df = build_event_features(daily_df)
    fit_machine_opens(events_df, f"{folder}/model")
    scored_df = with_machine_probability(events_df, f"{folder}/model")
    opens_df = scored_df.filter(is_event("open")).select(
        "event_date",
        EVENT_ID,
        MESSAGE_ID,
        CAMPAIGN_ID,
        "timestamp",
        "machine_probability",
    )
    opens_df.write.parquet(f"{folder}/opens")
    return compute_corrected_open_rates(scored_df)


def machine_open_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every open and return each campaign's open rate with and without machine opens."""
    return score_opens(
        inputs.load_daily_events(spark, data_dir),
        new_output_folder(spark, "machine-opens"),
    )
