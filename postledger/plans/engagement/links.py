"""Link click analysis across all messages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    inline,
    lit,
    lower,
    spark_partition_id,
    struct,
    trunc,
    when,
    zeroifnull,
)

from postledger.functions.events import is_event
from postledger.functions.links import (
    safe_url_decode,
    query_parameter,
    query_string,
    url_path,
)
from postledger.functions.times import REPORT_ZONE, local_date, add_duration
from postledger.operators.ordered import with_running_aggregates
from postledger.operators.pagerank import pagerank
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID
from postledger.sources.workspace import materialize

TRACKING_TAGS = ("utm_source", "utm_medium", "utm_campaign")

# Pre-aggregate sketches into this many groups so no single task merges one per input split.
_SKETCH_GROUPS = 256


def filter_link_clicks(daily: DataFrame) -> DataFrame:
    """Return click events with a non-empty ``url_path``."""
    clicks = daily.filter(is_event("click")).withColumn("url_path", url_path())
    return clicks.filter(col("url_path") != "")


def count_clicks_by_tag(daily: DataFrame) -> DataFrame:
    """Count clicks by their URL-decoded, lowercased UTM parameters."""
    tagged_clicks = (
        daily.filter(is_event("click") & col("url").isNotNull())
        .withColumn("query", query_string())
        .withColumns({tag: query_parameter("query", tag) for tag in TRACKING_TAGS})
    )
    normalized_tags = [
        when(col(tag) != "", lower(safe_url_decode(col(tag)))).alias(tag)
        for tag in TRACKING_TAGS
    ]
    return (
        tagged_clicks.select(*normalized_tags, "email", CAMPAIGN_ID)
        .groupBy(*TRACKING_TAGS)
        .agg(
            count("*").alias("click_count"),
            count_distinct("email").alias("click_uu"),
            count_distinct(CAMPAIGN_ID).alias("campaigns"),
        )
    )


def rank_weekly_top_links(
    daily: DataFrame, top_n: int = 10, zone: str = REPORT_ZONE
) -> DataFrame:
    """Return each week's most clicked links and their prior-week rank, even if outside the top N."""
    week = trunc(local_date("timestamp", zone), "week").alias("week_start")
    links = (
        filter_link_clicks(daily)
        .groupBy(week, "url_path")
        .agg(count("*").alias("click_count"), count_distinct("email").alias("click_uu"))
    )
    order = [desc("click_count"), desc("click_uu"), "url_path"]
    ranked = with_running_aggregates(
        links, ["week_start"], order, sums={"place": lit(1)}
    )
    ranked = ranked.withColumn("place", col("place").cast("int"))
    totals = ranked.groupBy("week_start").agg(F.sum("click_count").alias("week_clicks"))
    previous_ranks = ranked.select(
        date_add("week_start", 7).alias("week_start"),
        "url_path",
        col("place").alias("previous_place"),
    )
    share = (col("click_count") / col("week_clicks")).alias("share")
    return (
        ranked.filter(col("place") <= top_n)
        .join(totals, "week_start")
        .join(previous_ranks, ["week_start", "url_path"], "left")
        .select(
            "week_start",
            "place",
            "url_path",
            "click_count",
            "click_uu",
            share,
            "previous_place",
        )
    )


def estimate_frequent_links(daily: DataFrame, error: float = 0.001) -> DataFrame:
    """Estimate clicks for heavy-hitter URLs using a bounded-size frequent-items sketch.

    Given N total clicks, every URL with at least ``2 * error * N`` clicks is returned, and none
    with fewer than ``error * N``. Each estimate is within ``error * N`` of the true count.
    """
    top_k = round(1 / error)
    # The sketch overestimates by at most 3.5 * N / capacity, about a third of the error bound.
    capacity = lit(10 * top_k)
    partial_sketches = (
        daily.filter(is_event("click") & col("url").isNotNull())
        .select("url", (spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", "url", capacity).alias("sketch"),
            count("*").alias("clicks"),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", capacity).alias("sketch"),
        F.sum("clicks").alias("total_clicks"),
    )
    estimates = inline(call_function("approx_top_k_estimate", "sketch", lit(top_k)))
    return merged_sketch.select(
        estimates.alias("url", "estimated_clicks"), "total_clicks"
    ).filter(col("estimated_clicks") >= 1.5 * error * col("total_clicks"))


def compute_link_pagerank(
    daily: DataFrame, session_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute link PageRank. Edges are a recipient's consecutive clicks within ``session_gap``."""
    clicks = (
        filter_link_clicks(daily)
        .select("email", "timestamp", "url_path")
        .dropna()
        .distinct()
    )
    clickstream = with_running_aggregates(
        clicks,
        ["email"],
        ["timestamp", "url_path"],
        maxima={"previous": struct("timestamp", "url_path")},
        include_current=False,
    )
    previous = col("previous")
    edges = materialize(
        clickstream.filter(
            col("timestamp") <= add_duration(previous["timestamp"], session_gap)
        )
        .filter(col("url_path") != previous["url_path"])
        .groupBy(previous["url_path"].alias("source"), col("url_path").alias("target"))
        .agg(count("*").alias("weight"))
    )
    scores = pagerank(
        clickstream.select(col("url_path").alias("node")).distinct(), edges
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    return scores.join(in_weights, "node", "left").select(
        col("node").alias("url_path"), zeroifnull("weight").alias("in_weight"), "score"
    )


def link_tag_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click counts per combination of UTM source, medium and campaign."""
    return count_clicks_by_tag(inputs.load_daily_events(spark, data_dir))


def top_links_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most clicked links of each week."""
    return rank_weekly_top_links(inputs.load_daily_events(spark, data_dir))


def approx_heavy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently clicked full URLs with approximate click counts."""
    return estimate_frequent_links(inputs.load_daily_events(spark, data_dir))


def link_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's PageRank score in the click transition graph."""
    return compute_link_pagerank(inputs.load_daily_events(spark, data_dir))
