"""Linear models trained with Spark ML, saved as weight tables and scored as column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.errors import ConvergenceError
from tarn.sources.files import create_dataframe
from tarn.tables import Table, Warehouse

# Maps feature names to column expressions, which must be finite and non-null on every row.
Features = Mapping[str, Column]

INTERCEPT = "(intercept)"
LEAST_SQUARES_PENALTY = 1e-4
LOGISTIC_PENALTY = 0.02
TOLERANCE = 1e-6
# Training raises ConvergenceError if it reaches this limit.
MAX_ITERATIONS = 10_000


@dataclass(frozen=True)
class LinearModel:
    """Per-feature weights. A model trained on empty input has no weights and scores zero."""

    weights: Mapping[str, float]

    def score(self, features: Features) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        terms = [
            value.cast("double") * self.weights[name]
            for name, value in features.items()
            if name in self.weights
        ]
        return sum(terms, F.lit(self.weights.get(INTERCEPT, 0.0)))

    def probability(self, features: Features) -> Column:
        """Convert the log-odds score to a probability with the sigmoid function."""
        return 1 / (1 + F.exp(-self.score(features)))

    def save(self, warehouse: Warehouse, name: str) -> Table:
        """Save the weights as a table, overwriting any existing model with this name."""
        weights_df = create_dataframe(
            warehouse.spark, self.weights.items(), "feature string, weight double"
        )
        return warehouse.save_table(name, weights_df.coalesce(1))

    @classmethod
    def load(cls, table: Table) -> LinearModel:
        """Load a model from a table with one row per feature."""
        return cls(dict(table.read().collect()))


def fit_least_squares(
    df: DataFrame, features: Features, label: Column, weight: Column
) -> LinearModel:
    """Fit a weighted linear regression with light L2 regularization using the normal equations."""
    estimator = LinearRegression(solver="normal", regParam=LEAST_SQUARES_PENALTY)
    return _fit(estimator, df, features, label, weight)


def fit_logistic(df: DataFrame, features: Features, label: Column) -> LinearModel:
    """Fit a logistic regression on a boolean label."""
    estimator = LogisticRegression(
        regParam=LOGISTIC_PENALTY, maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    return _fit(estimator, df, features, label, F.lit(1))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    features: Features,
    label: Column,
    weight: Column,
) -> LinearModel:
    if df.isEmpty():
        return LinearModel({})
    vector = array_to_vector(
        F.array([value.cast("double") for value in features.values()])
    )
    train_df = df.select(vector, label.cast("double"), weight).toDF(
        "features", "label", "weight"
    )
    model = estimator.setWeightCol("weight").fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"the fit did not converge in {MAX_ITERATIONS} iterations"
        )
    weights = zip(features, model.coefficients.toArray().tolist())
    return LinearModel({INTERCEPT: model.intercept, **dict(weights)})
