"""Enrich trades with sector data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, last, struct

from lotbook.functions.text import trimmed_or_null
from lotbook.functions.trades import symbol
from lotbook.operators.joins import join_lookup
from lotbook.operators.ranking import first_per_key, last_per_key
from lotbook.sources.datasets import read_sectors, read_table, read_trades

# Sort submissions by event time, since ids only reflect arrival order.
SUBMISSION_ORDER = ("submitted_at", "submission_id")


def build_sector_lookup(sectors: DataFrame) -> DataFrame:
    """Build a sector lookup keyed by symbol, deduplicating tickers by keeping the lowest stock id."""
    deduplicated = first_per_key(sectors, ["ticker"], ["stock_id"])
    return deduplicated.select(
        col("ticker").alias("symbol"), "stock_id", "sector", "industry"
    )


def trades_with_sector(trades: DataFrame, sectors: DataFrame) -> DataFrame:
    """Add the symbol to each trade and left join its stock id, sector and industry from the sector table."""
    return join_lookup(
        trades.withColumn("symbol", symbol()), build_sector_lookup(sectors), ["symbol"]
    )


def sector_at_entry(trades: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join each trade to the latest sector submitted for its symbol as of the entry date.

    The as-of join ignores later reclassifications. Submissions and entries are first deduplicated to one row
    per symbol and day, so the size of the forward-fill window is bounded by the number of days.
    """
    entries = trades.select(
        "trade_id", "account_id", symbol().alias("symbol"), "entry_date"
    )
    valid_submissions = submissions.select(
        symbol().alias("symbol"),
        col("submitted_at").cast("date").alias("entry_date"),
        trimmed_or_null("sector").alias("sector"),
        *SUBMISSION_ORDER,
    ).dropna()
    join_keys = ["symbol", "entry_date"]
    sector_struct = struct("submission_id", "sector").alias("known")
    daily_submissions = last_per_key(
        valid_submissions, join_keys, SUBMISSION_ORDER
    ).select(*join_keys, sector_struct)
    entry_keys = entries.select(*join_keys).dropna().distinct()

    is_entry = col("known").isNull()
    symbol_window = Window.partitionBy("symbol").orderBy("entry_date", is_entry)
    as_of_sectors = (
        daily_submissions.unionByName(entry_keys, allowMissingColumns=True)
        .withColumn("answer", last("known", ignorenulls=True).over(symbol_window))
        .where(is_entry & col("answer").isNotNull())
        .select(*join_keys, "answer.*")
    )
    return join_lookup(entries, as_of_sectors, join_keys)


def run_trades_with_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach sector and industry to every trade."""
    return trades_with_sector(
        read_trades(spark, data_dir), read_sectors(spark, data_dir)
    )


def run_sector_at_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the sector as of each trade's entry date."""
    return sector_at_entry(
        read_trades(spark, data_dir), read_table(spark, data_dir, "sector_submissions")
    )
