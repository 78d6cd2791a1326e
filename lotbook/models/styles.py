"""Cluster accounts into trading styles by holding time, risk per trade and use of partial sales."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
)

from lotbook.functions.trades import days_held, has_holding_period, is_closed
from lotbook.session import checkpointed
from lotbook.sources.datasets import read_trades

STYLE_FEATURES = ("log_days", "mean_risk", "partial_share")
FIT_ATTEMPTS = 20
MAX_ITERATIONS = 200

# Means of equal values can differ by floating-point error. Standardization must not amplify it into separate clusters.
_NOISE_TOLERANCE = 1e-12
_DECIMAL_PLACES = 9


def build_account_features(trades: DataFrame) -> DataFrame:
    return (
        trades.where(is_closed() & has_holding_period() & isnotnull("portfolio_risk"))
        .groupBy("account_id")
        .agg(
            avg(log1p(days_held())).alias("log_days"),
            (F.sum("portfolio_risk").cast("double") / count("*")).alias("mean_risk"),
            (count_if(col("sell_shares_amount_1") > 0) / count("*")).alias(
                "partial_share"
            ),
        )
    )


def account_style_clusters(
    trades: DataFrame, styles: int = 4, seed: int = 0
) -> DataFrame:
    """Return each account's features and style cluster, using k-means on the standardized features.

    Clusters are numbered in order of their lowest account id. There are fewer than ``styles`` clusters only if
    there are fewer distinct feature vectors.
    """
    accounts = checkpointed(build_account_features(trades))
    moments = accounts.agg(
        *(array(avg(name), stddev_pop(name)).alias(name) for name in STYLE_FEATURES)
    ).first()
    standardized = (
        (
            F.round((col(name) - mean) / stddev, _DECIMAL_PLACES)
            if (stddev or 0) > _NOISE_TOLERANCE
            else lit(0.0)
        )
        for name, (mean, stddev) in moments.asDict().items()
    )
    points = accounts.withColumn("point", array(*standardized))
    styles = points.select("point").distinct().limit(styles).count()
    if styles < 2:
        return accounts.withColumn("style", lit(1))

    vectors = points.withColumn("features", array_to_vector("point"))
    # K-means can leave a cluster empty or fail to converge, so retry with a different seed.
    for attempt in range(FIT_ATTEMPTS):
        model = KMeans(
            k=styles, seed=seed + attempt, maxIter=MAX_ITERATIONS, tol=1e-3
        ).fit(vectors)
        predictions = model.transform(vectors)
        clusters = sorted(
            predictions.groupBy("prediction").agg(F.min("account_id")).collect(),
            key=lambda row: row[1],
        )
        if len(clusters) == styles and model.summary.numIter < MAX_ITERATIONS:
            style = array_position(
                lit([row.prediction for row in clusters]), col("prediction")
            )
            return predictions.select(
                *accounts.columns, style.cast("int").alias("style")
            )
    raise ArithmeticError(
        f"K-means did not converge on {styles} styles from {FIT_ATTEMPTS} starts."
    )


def run_account_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into trading styles."""
    return account_style_clusters(read_trades(spark, data_dir))
