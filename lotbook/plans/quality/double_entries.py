"""Fuzzy duplicate detection for trades logged under different IDs.

Two rows match if account, symbol and share count are equal, the entry dates are at most a day apart and the
prices differ by at most 0.5%. Blocking avoids pairwise comparison: each row is assigned to two *cells*, one per
two-day span containing its entry date, with a price band narrow enough that all rows in a cell match. A match
across bands implies that all non-empty bands in between match their neighbours, so chaining adjacent cells
finds every connection.
"""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    ln,
    unix_date,
)

from lotbook.functions.trades import symbol
from lotbook.operators.components import connected_components
from lotbook.operators.joins import join_lookup
from lotbook.session import checkpointed
from lotbook.sources.datasets import read_trades

PRICE_RATIO = Decimal("1.005")

_PURCHASE_KEY = ["account_id", "symbol", "share_amount"]
_SPAN_KEY = [*_PURCHASE_KEY, "span"]
_CELL_KEY = [*_SPAN_KEY, "band"]


def double_entry_clusters(
    trades: DataFrame, price_ratio: Decimal = PRICE_RATIO
) -> DataFrame:
    """Return each suspected duplicate's trade ID with its cluster ID (the lowest connected ID) and cluster size."""
    # Keep bands slightly narrower than the ratio so floating-point error cannot put non-matching rows in one band.
    band_width = math.log(price_ratio) * 0.999
    entry_day = unix_date("entry_date")
    entries = (
        trades.where(col("entry_price") > 0)
        .withColumn("symbol", symbol())
        .dropna(subset=["trade_id", "symbol", "share_amount", "entry_date"])
        .withColumn("band", floor(ln("entry_price") / band_width))
        .withColumn("span", explode(array(entry_day, entry_day + 1)))
        .select(*_CELL_KEY, "trade_id", "entry_price")
    )
    matched_entries = join_lookup(
        entries, _cluster_duplicate_cells(entries, price_ratio), _CELL_KEY, "inner"
    )
    # Rebalancing co-locates each chain's edges and splits skewed purchase keys across partitions.
    edges = matched_entries.hint("rebalance", *_PURCHASE_KEY).select(
        "trade_id", "first_id"
    )
    members = checkpointed(connected_components(edges).toDF("trade_id", "cluster_id"))
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return join_lookup(members, cluster_sizes, ["cluster_id"], "inner")


def _cluster_duplicate_cells(entries: DataFrame, price_ratio: Decimal) -> DataFrame:
    """Chain adjacent matching cells and return those in chains with multiple trade IDs, with the chain's lowest ID."""
    cells = entries.groupBy(*_CELL_KEY).agg(
        F.min("entry_price").alias("lowest_price"),
        F.max("entry_price").alias("highest_price"),
        F.min("trade_id").alias("first_id"),
        F.max("trade_id").alias("last_id"),
    )
    # Window partitions stay small: the price range allows at most a few thousand bands per span.
    band_window = Window.partitionBy(*_SPAN_KEY).orderBy("band")
    starts_new_chain = (
        col("lowest_price") > lag("highest_price").over(band_window) * price_ratio
    )
    chain_window = Window.partitionBy(*_SPAN_KEY, "chain")
    return (
        cells.withColumn("chain", count_if(starts_new_chain).over(band_window))
        .withColumns(
            {
                "first_id": F.min("first_id").over(chain_window),
                "last_id": F.max("last_id").over(chain_window),
            }
        )
        .where(col("first_id") != col("last_id"))
        .select(*_CELL_KEY, "first_id")
    )


def run_double_entry_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate trades logged under different IDs."""
    return double_entry_clusters(read_trades(spark, data_dir))
