"""The most profitable and most frequently traded stocks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    desc,
    lag,
    when,
    year,
)

from lotbook.functions.dates import is_valid_date, format_month, month_start
from lotbook.functions.trades import closed_trades, has_symbol, symbol
from lotbook.operators.ranking import top_n_per_key
from lotbook.sources.datasets import read_trades


def top_tickers_per_month(trades: DataFrame, n: int = 10) -> DataFrame:
    """Return each month's top ``n`` stocks by profit, with their rank in the previous month's list, if any."""
    totals = (
        closed_trades(trades)
        .where(is_valid_date("sell_datetime") & has_symbol())
        .groupBy(month_start("sell_datetime").alias("month"), symbol().alias("symbol"))
        .agg(count("*").alias("trades"), F.sum("profit").alias("profit"))
    )
    by_month = Window.partitionBy("symbol").orderBy("month")
    ranked_last_month = lag("month").over(by_month) == add_months("month", -1)
    return top_n_per_key(totals, ["month"], [desc("profit"), "symbol"], n).select(
        format_month("month").alias("month_of_date"),
        "place",
        "symbol",
        "trades",
        "profit",
        when(ranked_last_month, lag("place").over(by_month)).alias("previous_place"),
    )


def frequent_tickers(trades: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the stocks that account for at least ``min_share`` of the trades entered in a year.

    Symbol cardinality is low, so partial aggregation before the shuffle is as cheap as a sketch and
    ``estimated_trades`` is exact.
    """
    counts = (
        trades.where(is_valid_date("entry_date") & has_symbol())
        .groupBy(year("entry_date").alias("entry_year"), symbol().alias("symbol"))
        .agg(count("*").alias("estimated_trades"))
    )
    yearly_totals = counts.groupBy("entry_year").agg(
        F.sum("estimated_trades").alias("year_trades")
    )
    # Safe to broadcast: the totals have one row per calendar year.
    counts_with_totals = counts.join(broadcast(yearly_totals), "entry_year")
    return counts_with_totals.where(
        col("estimated_trades") / col("year_trades") >= min_share
    )


def run_top_tickers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most profitable stocks of each month."""
    return top_tickers_per_month(read_trades(spark, data_dir))


def run_frequent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequently traded stocks of each year."""
    return frequent_tickers(read_trades(spark, data_dir))
