"""Backtest fixed-percentage trailing stops against each account's actual exits.

A simulation may run to the end of a symbol's history, so a range join would fan each trade out to years of quotes.
Instead, trades and closing prices are cogrouped by symbol, and each exit is found by binary search.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, unix_date

from lotbook.functions.trades import (
    MONEY_TYPE,
    has_valid_stop_loss,
    has_symbol,
    to_fixed_point,
    is_closed,
    profit,
    symbol,
)
from lotbook.operators.joins import cogroup_salted
from lotbook.plans.market.quotes import MAX_QUOTE_AGE_DAYS, read_quotes
from lotbook.session import staged
from lotbook.sources.datasets import read_trades

TRAIL_PERCENTS = 5, 10, 20
TRADES_PER_TASK = 500_000

_EXITS_SCHEMA = "account_id long, shares int, profit long, trail_percent int, is_stopped boolean, gain_per_share long"


class _ClosePriceSparseTable:
    """Sparse table over one symbol's date-ordered closes, storing the minimum of every power-of-two-length range."""

    def __init__(self, prices: np.ndarray):
        self.prices = prices
        self._minima = [np.append(prices, -1)]
        while (length := 1 << (len(self._minima) - 1)) < len(prices):
            prev_level = self._minima[-1]
            self._minima.append(
                np.minimum(prev_level, np.append(prev_level[length:], [-1] * length))
            )

    def first_below(
        self, start_indices: np.ndarray, thresholds_x100: np.ndarray
    ) -> np.ndarray:
        """Return the first index from each start whose close is below its threshold, or ``len(prices)`` if none."""
        for level, minima in reversed(list(enumerate(self._minima))):
            start_indices = start_indices + (
                (100 * minima[start_indices] >= thresholds_x100) << level
            )
        return start_indices

    def first_falls(self, percent_of_peak: int) -> np.ndarray:
        """For each start, return the first index whose close is below ``percent_of_peak`` of the peak since then."""
        breach_indices = self.first_below(
            np.arange(1, len(self.prices) + 1), percent_of_peak * self.prices
        )
        return np.minimum.accumulate(breach_indices[::-1])[::-1]


def _simulate_trailing_stops(
    trail_percents: Sequence[int], trades: pa.Table, quotes: pa.Table
) -> pa.Table:
    """Simulate one symbol's exits per trail percentage. Fixed-point prices (units of 0.0001) keep comparisons exact."""
    quotes = quotes.sort_by("day")
    quote_days = quotes["day"].to_numpy()
    closes = _ClosePriceSparseTable(quotes["close"].to_numpy())
    entry_days = trades["day"].to_numpy()
    start_indices = quote_days.searchsorted(entry_days, "right")
    has_quote = (
        quote_days.searchsorted(entry_days + MAX_QUOTE_AGE_DAYS, "right")
        > start_indices
    )
    trades, start_indices = trades.filter(has_quote), start_indices[has_quote]
    entry_prices = trades["entry"].to_numpy()
    stop_prices = trades["stop"].to_numpy()

    def simulate_exits(percent: int) -> pa.Table:
        initial_stop_indices = closes.first_below(
            start_indices, np.maximum(100 * stop_prices, (100 - percent) * entry_prices)
        )
        exit_indices = np.minimum(
            initial_stop_indices, closes.first_falls(100 - percent)[start_indices]
        )
        return (
            trades.select(["account_id", "shares", "profit"])
            .append_column(
                "trail_percent", pa.array(np.full(len(exit_indices), percent, np.int32))
            )
            .append_column("is_stopped", pa.array(exit_indices < len(quote_days)))
            .append_column(
                "gain_per_share",
                pa.array(
                    closes.prices[np.minimum(exit_indices, len(quote_days) - 1)]
                    - entry_prices
                ),
            )
        )

    return pa.concat_tables(map(simulate_exits, trail_percents))


def trailing_stop_backtest(
    trades: DataFrame,
    quotes: DataFrame,
    trail_percents: Sequence[int] = TRAIL_PERCENTS,
    trades_per_task: int = TRADES_PER_TASK,
) -> DataFrame:
    """Compare simulated and logged profit per account and trail percentage, counting stopped and improved trades.

    Closed trades are eligible if they have a valid stop loss and a quote within a week after entry. All shares are
    sold at the first close that is below the initial stop or more than the trail percentage below the running peak
    (the maximum of the entry price and prior closes). If neither stop triggers, they are sold at the last close.
    """
    is_eligible = (
        is_closed() & has_symbol() & has_valid_stop_loss() & (col("share_amount") > 0)
    )
    eligible_trades = trades.where(is_eligible & isnotnull("entry_date")).select(
        symbol().alias("symbol"),
        "account_id",
        col("share_amount").alias("shares"),
        profit().alias("profit"),
        unix_date("entry_date").alias("day"),
        to_fixed_point("entry_price").alias("entry"),
        to_fixed_point("initial_stop_loss").alias("stop"),
    )
    closes = quotes.select(
        "symbol",
        unix_date("quote_date").alias("day"),
        to_fixed_point("close_price").alias("close"),
    )
    simulate = partial(_simulate_trailing_stops, trail_percents)
    exits = cogroup_salted(
        staged(eligible_trades),
        closes,
        "symbol",
        simulate,
        _EXITS_SCHEMA,
        trades_per_task,
    )
    simulated_profit = expr("gain_per_share * shares * 0.0001BD")
    return exits.groupBy("account_id", "trail_percent").agg(
        count("*").alias("trades"),
        count_if("is_stopped").alias("stopped"),
        count_if(simulated_profit > col("profit")).alias("improved"),
        F.sum(simulated_profit).cast(MONEY_TYPE).alias("rule_profit"),
        F.sum("profit").alias("logged_profit"),
    )


def run_trailing_stop_backtest(
    spark: SparkSession, data_dir: str, trail_percents: str = "5,10,20"
) -> DataFrame:
    """Backtest trailing stops on closed trades and compare simulated with logged profit."""
    percents = sorted(set(map(int, trail_percents.split(","))))
    return trailing_stop_backtest(
        read_trades(spark, data_dir), read_quotes(spark, data_dir), percents
    )
