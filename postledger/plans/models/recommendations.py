"""Recommend links that a recipient has not clicked yet.

The model assumes a recipient chooses a site section, then a link within it. Section affinity is
learned per recipient, with the global distribution as a prior. Link popularity is a time-decayed
count of unique clickers. Rankings within a section are the same for all recipients, so candidates
come from the top of a few shared lists, which avoids scoring recipients against the full catalogue.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    lit,
    nvl2,
    regexp_extract,
    row_number,
)

from postledger.functions.times import DAY, time_between
from postledger.operators.joins import lookup_join, global_aggregate
from postledger.operators.ordered import with_running_aggregates
from postledger.operators.repeating import replicate_rows
from postledger.plans.engagement.links import filter_link_clicks
from postledger.plans.models.fitting import DEFAULT_CUT_OFF
from postledger.sources import inputs
from postledger.sources.workspace import materialize, new_output_folder, stored

HALF_LIFE = 120 * DAY
# Weight of the global prior, as a pseudo-count of clicked links per recipient.
PRIOR_LINKS = 6

# Lower bound on the decayed weight, so links with only very old clicks can still be ranked.
_MIN_WEIGHT = 1e-6


def extract_site_section(url_path: Column | str) -> Column:
    """Extract the host and top-level directory from a URL."""
    return regexp_extract(url_path, r"\A(?:[^/#]*+//)?([^/#]*+(?:/[^/#]*+(?=/))?)", 1)


def recommend_links(
    daily_df: DataFrame, cut_off: datetime, top_k: int = 10
) -> DataFrame:
    """Return the top unclicked links by ``place`` for recipients who clicked before the cut-off."""
    decay_weight = F.pow(0.5, time_between(F.max("timestamp"), lit(cut_off), HALF_LIFE))
    clicks_df = materialize(
        filter_link_clicks(daily_df)
        .filter(col("email").isNotNull() & (col("timestamp") < cut_off))
        .groupBy("email", "url_path")
        .agg(
            greatest(decay_weight, lit(_MIN_WEIGHT))
            .cast("decimal(7, 6)")
            .alias("weight")
        )
    )
    # Each link appears in its section's list and in the global list, which has a null key.
    list_key = explode(array(extract_site_section("url_path"), lit(None))).alias("list")
    links_df = clicks_df.groupBy("url_path").agg(
        F.sum("weight").cast("double").alias("appeal")
    )
    ranked_df = with_running_aggregates(
        links_df.select("*", list_key),
        ["list"],
        [desc("appeal"), "url_path"],
        sums={"rank": lit(1)},
    )
    share = F.sum("appeal") / global_aggregate(
        clicks_df, F.sum("weight").cast("double")
    )
    shares_df = ranked_df.groupBy("list").agg(share.alias("share"))

    affinity_df = clicks_df.select("email", list_key).groupBy("email", "list").count()
    lift = nvl2("list", 1 + col("count") / (PRIOR_LINKS * col("share")), lit(1.0))
    # Over-fetch by the number of clicked links so enough candidates remain after the anti join.
    lift_df = lookup_join(affinity_df, shares_df, ["list"]).select(
        "email", "list", "count", lift.alias("lift")
    )
    candidates_df = replicate_rows(lift_df, col("count") + top_k, "rank").drop("count")
    rank_window = Window.partitionBy("email").orderBy(desc("score"), "url_path")
    return (
        lookup_join(candidates_df, ranked_df, ["list", "rank"])
        .groupBy("email", "url_path")
        .agg(F.max(col("lift") * col("appeal")).alias("score"))
        .join(clicks_df, ["email", "url_path"], "left_anti")
        .select("email", row_number().over(rank_window).alias("place"), "url_path")
        .filter(col("place") <= top_k)
    )


def link_recommendations(
    spark: SparkSession, data_dir: str, cut_off: datetime = DEFAULT_CUT_OFF
) -> DataFrame:
    """Write the top ten link recommendations for each recipient with click history."""
    recommendations_df = recommend_links(
        inputs.load_daily_events(spark, data_dir), cut_off
    )
    return stored(recommendations_df, new_output_folder(spark, "link-recommendations"))
