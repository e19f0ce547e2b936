"""Segment recipients by open rate, click rate and engagement recency."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    when,
)

from postledger.functions.events import ENGAGEMENTS, has, is_event
from postledger.sources import inputs
from postledger.sources.files import HadoopFiles
from postledger.sources.schemas import MESSAGE_ID
from postledger.sources.workspace import materialize, new_output_folder

DEFAULT_TODAY = date(2024, 6, 1)
FEATURES = ("open_share", "click_share", "idleness")
MAX_IDLE_DAYS = 365


def build_recipient_features(daily_df: DataFrame, as_of_date: date) -> DataFrame:
    """Compute ``FEATURES``, each in [0, 1], for every recipient with at least one delivery."""
    is_delivered = col("delivered")
    inactivity = datediff(lit(as_of_date), F.max("engaged_on")) / MAX_IDLE_DAYS
    return (
        daily_df.filter(is_event("delivered", *ENGAGEMENTS))
        .dropna(subset=["email", MESSAGE_ID])
        .groupBy("email", MESSAGE_ID)
        .agg(
            *(has(event).alias(event) for event in ("delivered", *ENGAGEMENTS)),
            F.max(when(is_event(*ENGAGEMENTS), col("event_date"))).alias("engaged_on"),
        )
        .groupBy("email")
        .agg(
            avg(when(is_delivered, col("open").cast("int"))).alias("open_share"),
            avg(when(is_delivered, col("click").cast("int"))).alias("click_share"),
            greatest(least(inactivity, lit(1.0)), lit(0.0)).alias("idleness"),
        )
        .filter(col("open_share").isNotNull())
    )


def fit_segments(
    features_df: DataFrame, model_path: str, num_segments: int = 5, num_runs: int = 3
) -> None:
    """Save the centroids of the lowest-cost k-means run, sorted by ascending ``idleness``.

    Recipients are pre-aggregated on a fine grid, so clustering cost does not grow with data size.
    """
    grid_df = materialize(
        features_df.groupBy(*(F.round(name, 2) for name in FEATURES))
        .agg(array(*map(avg, FEATURES)).alias("point"), count("*").alias("weight"))
        .select(array_to_vector("point").alias("features"), "weight")
    )
    centroids = [[0.0] * len(FEATURES)]
    if not grid_df.isEmpty():
        models = (
            KMeans(k=num_segments, seed=seed, weightCol="weight", tol=1e-3).fit(grid_df)
            for seed in range(num_runs)
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = sorted(
            (centroid.tolist() for centroid in best_model.clusterCenters()),
            key=lambda c: c[-1],
        )
    HadoopFiles(features_df.sparkSession).write_json(
        f"{model_path}/centres.json", centroids
    )


def assign_segments(features_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``segment``, the index of the nearest saved centroid."""
    centroids = HadoopFiles(features_df.sparkSession).read_json(
        f"{model_path}/centres.json"
    )
    distances = array(
        *(
            sum(
                (col(name) - value) ** 2
                for name, value in zip(FEATURES, centroid, strict=True)
            )
            for centroid in centroids
        )
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return features_df.withColumn("segment", nearest_index.cast("int"))


def recipient_segments(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Compute engagement features and assign each recipient to one of five segments."""
    model_path = new_output_folder(spark, "segments")
    features_df = materialize(
        build_recipient_features(inputs.load_daily_events(spark, data_dir), today)
    )
    fit_segments(features_df, model_path)
    return assign_segments(features_df, model_path)
