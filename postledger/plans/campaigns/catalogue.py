"""Sending volume by account, and conflicts between campaign ids and names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    lit,
    map_from_arrays,
    trunc,
    when,
)

from postledger.functions.events import count_events, has, is_event
from postledger.functions.times import REPORT_ZONE, local_date
from postledger.operators.joins import lookup_join
from postledger.sources import inputs
from postledger.sources.schemas import ACCOUNT_ID, CAMPAIGN_ID, CAMPAIGN_NAME
from postledger.sources.workspace import materialize

# Rollup level names keyed by Spark's grouping id, which sets a bit for each rolled-up column.
_ROLLUP_LEVELS = {0b000: "campaign", 0b001: "month", 0b011: "account", 0b111: "total"}
_VOLUME_TYPES = ("processed", "delivered", "bounce")


def find_name_conflicts(daily: DataFrame) -> DataFrame:
    """Find campaign ids with multiple names, and names with multiple ids.

    ``multiplies_reports`` flags ids that were sent under more than one name. The standard reports
    overcount opens and clicks for these ids.
    """
    pairs = materialize(
        daily.dropna(subset=[CAMPAIGN_ID, CAMPAIGN_NAME])
        .groupBy(CAMPAIGN_ID, CAMPAIGN_NAME)
        .agg(
            count("*").alias("events"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            has("processed").alias("sent"),
        )
    )
    per_id = pairs.groupBy(CAMPAIGN_ID).agg(
        count("*").alias("names_of_id"),
        (count_if("sent") > 1).alias("multiplies_reports"),
    )
    per_name = pairs.groupBy(CAMPAIGN_NAME).agg(count("*").alias("ids_of_name"))
    return (
        lookup_join(
            lookup_join(pairs, per_id, [CAMPAIGN_ID]), per_name, [CAMPAIGN_NAME]
        )
        .filter(greatest("names_of_id", "ids_of_name") > 1)
        .select(
            *(CAMPAIGN_ID, CAMPAIGN_NAME, "names_of_id", "ids_of_name"),
            *("events", "first_seen", "last_seen", "multiplies_reports"),
        )
    )


def build_volume_rollup(daily: DataFrame, zone: str = REPORT_ZONE) -> DataFrame:
    """Roll up event counts and exact reach by account, month and campaign, with a grand total."""
    per_recipient = daily.groupBy(
        ACCOUNT_ID,
        trunc(local_date("timestamp", zone), "month").alias("month"),
        CAMPAIGN_ID,
        when(is_event("delivered"), col("email")).alias("recipient"),
    ).agg(
        count("*").alias("events"),
        *(count_events(name).alias(name) for name in _VOLUME_TYPES),
    )
    level_names = map_from_arrays(
        lit(list(_ROLLUP_LEVELS)), lit(list(_ROLLUP_LEVELS.values()))
    )
    rollup = per_recipient.rollup(ACCOUNT_ID, "month", CAMPAIGN_ID).agg(
        *(F.sum(name).alias(name) for name in ("events", *_VOLUME_TYPES)),
        count_distinct("recipient").alias("reached"),
        level_names[grouping_id().cast("int")].alias("level"),
    )
    return rollup.select("level", *rollup.drop("level").columns)


def campaign_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign ids and names that do not map one-to-one."""
    return find_name_conflicts(inputs.load_daily_events(spark, data_dir))


def account_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sending volume and reach at every rollup level, from campaign to grand total."""
    return build_volume_rollup(inputs.load_daily_events(spark, data_dir))
