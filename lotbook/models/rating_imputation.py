"""Impute the setup rating of trades whose rating is missing or invalid."""

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, isnotnull, lit, ln, when

from lotbook.functions.dates import date_literal
from lotbook.functions.trades import is_closed, profit, rating
from lotbook.models.linear import (
    LinearModel,
    clip,
    build_clipped_features,
    report_losses,
)
from lotbook.operators.joins import join_lookup
from lotbook.session import staged, get_unique_work_path
from lotbook.sources.datasets import read_trades

MIDDLE_RATING = 3


def setup_rating_imputation(
    trades: DataFrame, split_day: dt.date | str, output_dir: str
) -> DataFrame:
    """Fit a linear regression on rated trades entered before ``split_day`` and predict all other trades' ratings.

    The features are relative risk and outcome, because traders risk more than usual on setups they rate highly,
    and those win more often. The model is saved to output_dir/model. Its mean squared error on later rated trades
    is written to output_dir/report, along with that of a baseline that always predicts the training mean.
    """
    trade_features = trades.select(
        "trade_id",
        "account_id",
        "entry_date",
        rating().alias("rating"),
        ln("portfolio_risk").alias("log_risk"),
        when(is_closed(), profit() > 0).alias("won"),
    )
    account_avg_risk = trade_features.groupBy("account_id").agg(
        avg("log_risk").alias("usual_log_risk")
    )
    dataset = staged(
        join_lookup(trade_features, account_avg_risk, ["account_id"], "inner")
    )
    dataset = dataset.withColumn(
        "risk_above_usual", col("log_risk") - col("usual_log_risk")
    )
    features = build_clipped_features({"risk_above_usual": (-1.5, 1.5), "won": (0, 1)})
    is_training = (
        isnotnull("rating") & (col("entry_date") < date_literal(split_day))
    ).eqNullSafe(True)
    training = dataset.where(is_training)
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    model = LinearModel.fit(
        estimator, training, features, col("rating") - MIDDLE_RATING
    )
    model.save(trades.sparkSession, f"{output_dir}/model")

    predicted = clip(model.score(features) + MIDDLE_RATING, 1.0, 5.0).alias(
        "predicted_rating"
    )
    scored = dataset.where(~is_training).select(
        "trade_id", "account_id", "entry_date", "rating", predicted
    )
    training_mean = training.agg(coalesce(avg("rating"), lit(MIDDLE_RATING))).first()[0]
    squared_errors = (
        (col("rating") - estimate) ** 2
        for estimate in (col("predicted_rating"), training_mean)
    )
    report_losses(scored, "Mean squared error", *squared_errors, f"{output_dir}/report")
    return scored


def run_setup_rating_imputation(
    spark: SparkSession,
    data_dir: str,
    split_day: str = "2022-01-01",
    store: str | None = None,
) -> DataFrame:
    """Impute missing setup ratings from earlier rated trades."""
    return setup_rating_imputation(
        read_trades(spark, data_dir),
        split_day,
        store or get_unique_work_path(spark, "rating-model"),
    )
