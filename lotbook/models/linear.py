"""Linear models: fitted by MLlib, stored as a small table, and applied as a plain column expression."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
)

from lotbook.sources.datasets import overwrite_parquet

log = logging.getLogger(__name__)

_INTERCEPT = "intercept"


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to the bounds so that a data entry error cannot dominate a fit. The value must not be null."""
    return greatest(least(value, lit(upper)), lit(lower))


def build_clipped_features(
    bounds: Mapping[str, tuple[float, float]],
) -> dict[str, Column]:
    """Impute nulls with 0, clip each column, and add a missing-value indicator so the model can learn from nulls."""
    features = {}
    for name, (lower, upper) in bounds.items():
        imputed = coalesce(col(name).cast("double"), lit(0.0))
        features[name] = clip(imputed, lower, upper)
        features[f"{name}_missing"] = isnull(name).cast("double")
    return features


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        estimator: Estimator,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
    ) -> "LinearModel":
        """Fit a model, raising if it reaches the iteration limit. Empty input gives a model that always scores 0."""
        if df.isEmpty():
            return cls(0.0, {})
        vectors = array_to_vector(array(*features.values())).alias("features")
        model = estimator.fit(df.select(vectors, label.cast("double").alias("label")))
        if model.summary.totalIterations >= estimator.getMaxIter():
            raise ArithmeticError(
                f"The fit did not converge in {estimator.getMaxIter()} iterations."
            )
        return cls(
            model.intercept,
            dict(zip(features, map(float, model.coefficients.toArray()))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        weights = dict(
            spark.read.schema("term string, weight double").parquet(path).collect()
        )
        return cls(weights.pop(_INTERCEPT), weights)

    def save(self, spark: SparkSession, path: str) -> None:
        terms = pa.table(
            {
                "term": [_INTERCEPT, *self.weights],
                "weight": [self.intercept, *self.weights.values()],
            }
        )
        overwrite_parquet(spark.createDataFrame(terms).coalesce(1), path)

    def score(self, features: Mapping[str, Column]) -> Column:
        return sum(
            (features[name] * weight for name, weight in sorted(self.weights.items())),
            lit(self.intercept),
        )


def report_losses(
    scored_df: DataFrame,
    metric: str,
    model_loss: Column,
    baseline_loss: Column,
    path: str,
) -> DataFrame:
    """Write and log the mean model and baseline losses on out-of-time trades."""
    losses = scored_df.select(
        lit(metric).alias("measure"),
        count(model_loss).alias("trades"),
        avg(model_loss).alias("model"),
        avg(baseline_loss).alias("baseline"),
    )
    report = overwrite_parquet(losses, path)
    log.info("%s on %d later trades: model %s, baseline %s.", *report.first())
    return report
