"""Detect trades that are anomalous for their account, such as data entry errors or lapses in trading discipline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    col,
    count,
    greatest,
    lit,
    ln,
    log1p,
    size,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from lotbook.functions.trades import (
    days_held,
    has_holding_period,
    is_closed,
    stop_fraction,
    symbol,
)
from lotbook.operators.joins import join_lookup
from lotbook.session import checkpointed, staged
from lotbook.sources.datasets import read_trades

ANOMALY_FEATURES = ("size", "stop", "stock", "holding_time")

# Each account's variance is shrunk towards the pooled variance, which has the weight of this many trades.
PRIOR_TRADES = 5

# On the log scale of the features. Keeps scores finite for an account with zero variance.
MIN_STDDEV = 0.05


def unusual_trade_scores(trades: DataFrame) -> DataFrame:
    """Compute z-scores for each trade relative to the account's other trades.

    The features are log-transformed cost (size), stop distance, days held, and the symbol's rarity within the
    account (stock). Each has its own z-score, null where it is undefined. ``unusual_score`` is their root mean
    square, about 1 for a typical trade, and ``main_reason`` names the feature with the largest absolute z-score.
    """
    base_features = trades.select(
        "trade_id",
        "account_id",
        symbol().alias("symbol"),
        "entry_date",
        ln(col("share_amount") * col("entry_price")).alias("size"),
        ln(stop_fraction()).alias("stop"),
        when(is_closed() & has_holding_period(), log1p(days_held())).alias(
            "holding_time"
        ),
    )
    symbol_rarity = base_features.groupBy("account_id", "symbol").agg(
        (-ln(count("*"))).alias("stock")
    )
    trade_features = staged(
        join_lookup(base_features, symbol_rarity, ["account_id", "symbol"])
    )
    account_moments = checkpointed(
        trade_features.groupBy("account_id").agg(*map(_moments, ANOMALY_FEATURES))
    )
    pooled_variances = account_moments.agg(
        *map(_pooled_variance, ANOMALY_FEATURES)
    ).first()

    scores = {
        f"{name}_score": _leave_one_out_z_score(name, pooled_variances[name] or 0.0)
        for name in ANOMALY_FEATURES
    }
    # A frequently traded symbol is not an anomaly, so clip negative rarity scores to zero.
    scores["stock_score"] = when(scores["stock_score"] < 0, 0.0).otherwise(
        scores["stock_score"]
    )
    scored = join_lookup(
        trade_features, account_moments, ["account_id"], "inner"
    ).withColumns(scores)

    squares = array_compact(array(*(col(name) ** 2 for name in scores)))
    mean_square = try_divide(
        aggregate(squares, lit(0.0), lambda acc, x: acc + x), size(squares)
    )
    abs_scores = (
        struct(F.abs(f"{name}_score").alias("by"), lit(name).alias("habit"))
        for name in ANOMALY_FEATURES
    )
    max_score = greatest(*abs_scores)
    return scored.select(
        "trade_id",
        "account_id",
        "symbol",
        "entry_date",
        *scores,
        sqrt(mean_square).alias("unusual_score"),
        when(max_score["by"] > 0, max_score["habit"]).alias("main_reason"),
    )


def _moments(habit: str) -> Column:
    sum_squares = var_pop(habit) * count(habit)
    moments = struct(
        count(habit).alias("n"), avg(habit).alias("mean"), sum_squares.alias("squares")
    )
    return moments.alias(f"{habit}_usual")


def _pooled_variance(habit: str) -> Column:
    moments = col(f"{habit}_usual")
    return try_divide(
        F.sum(moments["squares"]), F.sum(greatest(moments["n"] - 1, lit(0)))
    ).alias(habit)


def _leave_one_out_z_score(habit: str, pooled_variance: float) -> Column:
    """Return a z-score that excludes the trade from its account's mean and variance, to avoid outlier masking."""
    moments = col(f"{habit}_usual")
    n = moments["n"]
    deviation = col(habit) - moments["mean"]
    correction = n / (n - 1)
    other_sum_squares = moments["squares"] - deviation * deviation * correction
    variance = (other_sum_squares + PRIOR_TRADES * pooled_variance) / (
        n - 2 + PRIOR_TRADES
    )
    return when(
        n > 1, deviation * sqrt(correction / greatest(variance, lit(MIN_STDDEV**2)))
    )


def run_unusual_trade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each trade is for its account."""
    return unusual_trade_scores(read_trades(spark, data_dir))
