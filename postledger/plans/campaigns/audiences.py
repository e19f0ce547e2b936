"""Audience overlap between campaigns and engagement similarity between recipients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postledger.functions.events import ENGAGEMENTS, is_event
from postledger.operators.overlap import most_similar_sets
from postledger.operators.similar_sets import find_similar_owners
from postledger.sources import inputs
from postledger.sources.schemas import CAMPAIGN_ID


def find_most_similar_audiences(daily: DataFrame, top_k: int = 5) -> DataFrame:
    """Find each campaign's most similar campaigns by the Jaccard index of delivered audiences."""
    audiences = daily.filter(is_event("delivered")).select(
        col(CAMPAIGN_ID).alias("set_id"), col("email").alias("member")
    )
    top_matches = most_similar_sets(audiences.dropna(), top_k)
    return top_matches.withColumnsRenamed(
        {"set_id": CAMPAIGN_ID, "other_id": "other_campaign_id"}
    )


def find_lookalike_recipients(
    daily: DataFrame, min_campaigns: int = 4, min_jaccard: float = 0.5
) -> DataFrame:
    """Find all pairs of recipients who opened or clicked similar sets of campaigns."""
    engagements = daily.filter(is_event(*ENGAGEMENTS)).select(
        col("email").alias("owner"), col(CAMPAIGN_ID).alias("item")
    )
    pairs = find_similar_owners(engagements.dropna(), min_campaigns, min_jaccard)
    return pairs.withColumnsRenamed({"owner_a": "email_a", "owner_b": "email_b"})


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each campaign, return the five other campaigns with the highest audience overlap."""
    return find_most_similar_audiences(inputs.load_daily_events(spark, data_dir))


def approx_lookalike_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients with similar engagement, for audience expansion."""
    return find_lookalike_recipients(inputs.load_daily_events(spark, data_dir))
