"""The growth-optimal (Kelly) fraction of an account to risk per trade, based on its historical results.

The mean of ln(1 + fraction * risk-reward) is concave in the fraction, so the optimum is the last grid point with a
positive slope or the one after it. A few aggregation passes find it without collecting any account's trades.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, exp, expr, least, lit, when

from lotbook.functions.trades import get_trades_with_risk_reward
from lotbook.operators.joins import join_lookup
from lotbook.session import staged
from lotbook.sources.datasets import read_trades

# A fraction is an integer number of grid steps. Each pass over the trades finds one base-22 digit of that number.
GRID_STEPS = 10_000
STRIDE_BASE = 22
STRIDES = (STRIDE_BASE**2, STRIDE_BASE, 1)

# A per-trade gain below this is rounding error and counts as a tie.
_GAIN_TOLERANCE = 1e-18

# Floor for the capital remaining after a total loss, so that this loss outweighs all wins.
_RUIN_FLOOR = 1e-100


def growth_optimal_risk(trades: DataFrame) -> DataFrame:
    """Return each account's optimal fraction in [0, 1] and its growth, such that no single loss causes ruin."""
    stake = (col("money_at_risk") * GRID_STEPS).alias("stake")
    outcomes = staged(
        get_trades_with_risk_reward(trades).select("account_id", "profit", stake)
    )
    with_steps = outcomes.withColumn("steps", lit(0))
    for stride in STRIDES:
        with_steps = join_lookup(
            outcomes, _hill_climb(with_steps, stride), ["account_id"], "inner"
        )
    accounts = with_steps.groupBy("account_id", "steps").agg(
        count("*").alias("trades"),
        expr("avg(log1p(steps * profit / stake))").alias("log_growth"),
        expr("avg(log1p(profit / (stake + steps * profit)))").alias("next_gain"),
        expr("bool_and(stake + (steps + 1) * profit > 0)").alias("survives_next"),
    )
    use_next_step = (
        col("survives_next")
        & (col("steps") < GRID_STEPS)
        & (col("next_gain") > _GAIN_TOLERANCE)
    )
    return accounts.select(
        "account_id",
        "trades",
        ((col("steps") + use_next_step.cast("int")) / GRID_STEPS)
        .cast("decimal(5,4)")
        .alias("best_fraction"),
        exp(
            col("log_growth") + when(use_next_step, col("next_gain")).otherwise(0)
        ).alias("growth_per_trade"),
    )


def _hill_climb(outcomes: DataFrame, stride: int) -> DataFrame:
    """Advance each account's steps by the largest multiple of ``stride`` at which growth is still increasing."""
    slopes = (
        f"sum(profit / greatest(stake + (steps + {n * stride}) * profit, {_RUIN_FLOOR}))"
        for n in range(1, STRIDE_BASE)
    )
    n_strides = expr(" + ".join(f"IF({slope} > 0, 1, 0)" for slope in slopes))
    stride_counts = outcomes.groupBy("account_id", "steps").agg(
        n_strides.alias("strides")
    )
    return stride_counts.select(
        "account_id",
        least(col("steps") + col("strides") * stride, lit(GRID_STEPS)).alias("steps"),
    )


def run_growth_optimal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the risk per trade that would have maximised each account's compound growth."""
    return growth_optimal_risk(read_trades(spark, data_dir))
