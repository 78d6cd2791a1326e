"""Predict a trade's win probability from features known at entry."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, exp, lit, ln, try_divide, when

from lotbook.functions.dates import date_literal
from lotbook.functions.trades import is_closed, profit, rating, stop_fraction
from lotbook.models.linear import (
    LinearModel,
    clip,
    build_clipped_features,
    report_losses,
)
from lotbook.session import get_unique_work_path
from lotbook.sources.datasets import read_trades

# Probabilities are clipped to [epsilon, 1 - epsilon].
PROBABILITY_EPSILON = 1e-6

MAX_ITERATIONS = 500

_FEATURE_BOUNDS = {
    "rating": (-2, 2),
    "log_stop_width": (-3, 3),
    "log_market_cap": (-5, 8),
    "log_daily_range": (-3, 3),
    "log_price": (-5, 5),
    "log_portfolio_risk": (-3, 3),
}


def _build_features(trades: DataFrame) -> DataFrame:
    """Return each trade's features and its label, which is null unless the trade is closed.

    Features use only values known at entry, to avoid leakage, and are roughly centred on their typical values.
    """
    return trades.select(
        "trade_id",
        "account_id",
        "entry_date",
        when(is_closed(), profit() > 0).alias("won"),
        (rating() - 3).alias("rating"),
        ln(try_divide(stop_fraction(), "adr_percent")).alias("log_stop_width"),
        ln("market_cap").alias("log_market_cap"),
        ln(col("adr_percent").cast("double") * 20).alias("log_daily_range"),
        ln(col("entry_price").cast("double") / 20).alias("log_price"),
        ln(col("portfolio_risk").cast("double") * 200).alias("log_portfolio_risk"),
    )


def _clip_probability(probability: Column) -> Column:
    return clip(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)


def score_trades(trades: DataFrame, model: LinearModel) -> DataFrame:
    """Return each trade's win probability from a fitted or loaded model, along with its outcome if known."""
    probability = _clip_probability(
        1 / (1 + exp(-model.score(build_clipped_features(_FEATURE_BOUNDS))))
    )
    return (
        _build_features(trades)
        .withColumn("win_probability", probability)
        .drop(*_FEATURE_BOUNDS)
    )


def win_probability_model(
    trades: DataFrame, split_day: dt.date | str, output_dir: str
) -> DataFrame:
    """Fit a logistic regression on trades closed before ``split_day`` and score those entered on or after it.

    The model is saved to output_dir/model. Its log loss on the later trades is written to output_dir/report,
    along with that of a baseline that always predicts the training win rate.
    """
    cutoff = date_literal(split_day)
    is_training = (
        is_closed()
        & (col("entry_date") < cutoff)
        & (col("sell_datetime").cast("date") < cutoff)
    )
    training = _build_features(trades.where(is_training))
    estimator = LogisticRegression(regParam=1e-3, maxIter=MAX_ITERATIONS, tol=1e-5)
    model = LinearModel.fit(
        estimator, training, build_clipped_features(_FEATURE_BOUNDS), col("won")
    )
    model.save(trades.sparkSession, f"{output_dir}/model")

    def log_loss(probability: Column) -> Column:
        return -ln(when(col("won"), probability).when(~col("won"), 1 - probability))

    scored = score_trades(trades.where(col("entry_date") >= cutoff), model)
    training_win_rate = training.agg(
        coalesce(avg(col("won").cast("int")), lit(0.5))
    ).first()[0]
    baseline_loss = log_loss(_clip_probability(lit(training_win_rate)))
    report_losses(
        scored,
        "Log loss",
        log_loss(col("win_probability")),
        baseline_loss,
        f"{output_dir}/report",
    )
    return scored


def run_win_probability_model(
    spark: SparkSession,
    data_dir: str,
    split_day: str = "2022-01-01",
    store: str | None = None,
) -> DataFrame:
    """Train a win probability model on earlier trades and score later ones."""
    return win_probability_model(
        read_trades(spark, data_dir),
        split_day,
        store or get_unique_work_path(spark, "win-probability"),
    )
