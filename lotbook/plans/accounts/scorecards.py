"""Summary metrics, best and worst trades, and win/loss streaks per account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    try_divide,
    when,
)

from lotbook.functions.dates import is_valid_date
from lotbook.functions.rates import win_rate
from lotbook.functions.trades import (
    closed_trades,
    is_closed,
    is_open,
    money_at_risk,
    profit,
)
from lotbook.operators.ordered import OrderedGroups
from lotbook.operators.ranking import top_n_per_key
from lotbook.sources.datasets import read_trades


def account_scorecard(trades: DataFrame) -> DataFrame:
    """Compute win rate, profit, profit factor, mean win and loss, and expectancy of each account's closed trades."""
    trade_metrics = trades.select(
        "account_id",
        is_open().alias("is_open"),
        when(is_closed(), profit()).alias("profit"),
        money_at_risk().alias("money_at_risk"),
    )
    pnl = col("profit")
    at_risk = col("money_at_risk")
    win = when(pnl > 0, pnl)
    loss = when(pnl <= 0, pnl)
    return trade_metrics.groupBy("account_id").agg(
        count_if("is_open").alias("open_trades"),
        count(pnl).alias("closed_trades"),
        count(win).alias("wins"),
        win_rate(count(win), count(pnl)).alias("win_rate"),
        coalesce(F.sum(pnl), lit(0)).alias("profit"),
        try_divide(coalesce(F.sum(win), lit(0)), F.abs(F.sum(loss))).alias(
            "profit_factor"
        ),
        avg(win).alias("mean_win"),
        avg(loss).alias("mean_loss"),
        avg(when(at_risk > 0, pnl / at_risk)).alias("expectancy"),
    )


def best_and_worst_trades(trades: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` largest wins and the ``n`` largest losses per account."""
    side = when(col("profit") > 0, "best").otherwise("worst")
    wins_and_losses = (
        closed_trades(trades).where(col("profit") != 0).withColumn("side", side)
    )
    order_by = [
        F.abs("profit").desc(),
        asc_nulls_last("trade_id"),
        asc_nulls_last("ticker"),
    ]
    ranked = top_n_per_key(wins_and_losses, ["account_id", "side"], order_by, n)
    return ranked.select("account_id", "side", "place", "trade_id", "ticker", "profit")


def win_loss_streaks(trades: DataFrame) -> DataFrame:
    """Compute each account's longest win and loss streaks and its current streak, which is negative for losses.

    Uses gaps-and-islands grouping: wins with the same cumulative loss count form one streak, and vice versa.
    """
    outcomes = (
        closed_trades(trades)
        .where(is_valid_date("sell_datetime"))
        .select(
            "account_id", "sell_datetime", "trade_id", (col("profit") > 0).alias("won")
        )
    )
    won, length = col("won"), col("length")
    sorted_outcomes = OrderedGroups.sort(
        outcomes, ["account_id"], ["sell_datetime", asc_nulls_last("trade_id"), "won"]
    )
    streaks = (
        sorted_outcomes.running_sums(wins=won.cast("int"), losses=(~won).cast("int"))
        .to_frame()
        .groupBy("account_id", "won", when(won, col("losses")).otherwise(col("wins")))
        .agg(
            count("*").alias("length"),
            F.max(col("wins") + col("losses")).alias("ends_at"),
        )
    )
    return streaks.groupBy("account_id").agg(
        F.sum(length).alias("trades"),
        count("*").alias("streaks"),
        F.max(when(won, length).otherwise(0)).alias("longest_win_streak"),
        F.max(when(~won, length).otherwise(0)).alias("longest_loss_streak"),
        max_by(when(won, length).otherwise(-length), "ends_at").alias("current_streak"),
    )


def run_account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's win rate, profit, profit factor and expectancy."""
    return account_scorecard(read_trades(spark, data_dir))


def run_best_and_worst_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's largest wins and losses for review."""
    return best_and_worst_trades(read_trades(spark, data_dir))


def run_win_loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's longest and current win/loss streaks."""
    return win_loss_streaks(read_trades(spark, data_dir))
