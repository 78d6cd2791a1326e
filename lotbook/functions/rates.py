"""Win rate expressions and related aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

# Window size, in rows, of the win rate moving average.
MOVING_AVERAGE_ROWS = 10


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded percentage, or null if the denominator is 0."""
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return try_divide(numerator * 100.0, denominator)


def win_rate(wins: Column | str, total: Column | str) -> Column:
    return F.round(percent(wins, total), 1)


def round_mean(mean: Column, scale: int) -> Column:
    """Round half away from zero, even when floating-point error leaves the mean just short of the midpoint."""
    return F.round(F.round(mean, 10), scale)


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for trades, trades_won and profit. The input must have a profit column."""
    return [
        count("*").alias("trades"),
        count_if(col("profit") > 0).alias("trades_won"),
        F.sum("profit").alias("profit"),
    ]


def outcome_totals() -> list[Column]:
    """Return aggregate expressions that roll up ``outcome_counts`` into trades, trades_won, win_rate and profit."""
    total_trades = F.sum("trades")
    total_wins = F.sum("trades_won")
    return [
        total_trades.alias("trades"),
        total_wins.alias("trades_won"),
        win_rate(total_wins, total_trades).alias("win_rate"),
        F.sum("profit").alias("profit"),
    ]
