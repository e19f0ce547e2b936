"""Shared model utilities: default dates and logistic regression over column expressions.

Each fitted model is saved to a new directory to avoid overwriting earlier ones. Scoring always
loads a saved model.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, greatest, lit, log

from postledger.sources.workspace import create_local_df, materialize

DEFAULT_CUT_OFF = datetime(2024, 4, 1, tzinfo=UTC)
DEFAULT_SCORING_END = datetime(2024, 5, 25, tzinfo=UTC)


def log_odds(successes: Column, trials: Column) -> Column:
    """Return the log odds of a success rate, with Laplace smoothing for small samples."""
    return log((successes + 1) / (greatest(trials - successes, lit(0)) + 1))


def fit_logistic(
    examples_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    model_path: str,
    weight: Column | None = None,
) -> None:
    """Fit and save a lightly regularised logistic regression."""
    train_df = examples_df.select(
        array(*features).cast("array<double>").alias("features"),
        label.cast("double").alias("label"),
        (lit(1) if weight is None else weight).cast("double").alias("weight"),
    )
    # Add a low-weight row per class so the fit is defined on small or single-class datasets.
    prior_rows = [([0.0] * len(features), outcome, 0.01) for outcome in (0.0, 1.0)]
    schema = "features array<double>, label double, weight double"
    train_df = materialize(
        train_df.union(create_local_df(train_df.sparkSession, prior_rows, schema))
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=50, tol=1e-5
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("features")))
    model.save(model_path)


class LogisticModel:
    """A saved logistic regression model, evaluated as a native column expression."""

    def __init__(self, model_path: str) -> None:
        model = LogisticRegressionModel.load(model_path)
        # Round for reproducible scores: the trailing digits depend on task completion order.
        self._intercept = round(model.intercept, 6)
        self._weights = model.coefficients.toArray().round(6).tolist()

    def probability(self, features: Sequence[Column]) -> Column:
        """Return the predicted probability. ``features`` must be in the order used for training."""
        terms = (
            w * x.cast("double") for w, x in zip(self._weights, features, strict=True)
        )
        return 1 / (1 + exp(-sum(terms, lit(self._intercept))))
