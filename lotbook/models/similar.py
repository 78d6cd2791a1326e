"""Nearest-neighbour search for the closed trades most similar to each open trade at entry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ln

from lotbook.functions.trades import has_valid_stop_loss, is_open, stop_fraction
from lotbook.operators.neighbours import find_nearest_neighbours
from lotbook.session import staged
from lotbook.sources.datasets import read_trades


def similar_past_trades(trades: DataFrame, num_neighbours: int = 5) -> DataFrame:
    """Return the nearest closed trades, across all accounts, for each open trade.

    Distance uses log-transformed price, market cap, daily range and stop distance. Trades with a null or
    duplicate id are excluded, because the result identifies trades by id.
    """
    is_usable = (
        has_valid_stop_loss() & (col("market_cap") > 0) & (col("adr_percent") > 0)
    )
    features = {
        "price": ln("entry_price"),
        "size": ln("market_cap"),
        "daily_range": ln("adr_percent"),
        "stop": ln(stop_fraction()),
    }
    columns = {**features, "is_open": is_open(), "is_usable": is_usable}
    setups = staged(
        trades.dropna(subset="trade_id")
        .groupBy(col("trade_id").alias("id"))
        .agg(
            count("*").alias("rows"),
            *(F.max(expr).alias(name) for name, expr in columns.items())
        )
        .where((col("rows") == 1) & col("is_usable"))
    )
    neighbours = find_nearest_neighbours(
        setups.where("is_open"),
        setups.where("NOT is_open"),
        list(features),
        num_neighbours,
    )
    return neighbours.select(
        col("id").alias("trade_id"),
        "place",
        col("neighbour_id").alias("neighbour_trade_id"),
        "distance",
    )


def run_similar_past_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closed trades most similar to each open trade at entry."""
    return similar_past_trades(read_trades(spark, data_dir))
