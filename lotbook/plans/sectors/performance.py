"""Performance of closed trades by sector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    covar_pop,
    date_sub,
    grouping,
    stddev_pop,
    try_divide,
    weekday,
    when,
)

from lotbook.functions.dates import is_valid_date
from lotbook.functions.rates import outcome_counts, outcome_totals
from lotbook.functions.trades import closed_trades
from lotbook.plans.sectors.lookup import trades_with_sector
from lotbook.sources.datasets import read_sectors, read_trades

MIN_SHARED_WEEKS = 3


def sector_industry_rollup(trades: DataFrame, sectors: DataFrame) -> DataFrame:
    """Roll up win rate and profit by industry, by sector and overall. Unmatched symbols are grouped under null."""
    per_account = (
        trades_with_sector(closed_trades(trades), sectors)
        .groupBy("sector", "industry", "account_id")
        .agg(*outcome_counts())
    )
    grain = (
        when(grouping("sector") == 1, "total")
        .when(grouping("industry") == 1, "sector")
        .otherwise("industry")
    )
    return (
        per_account.rollup("sector", "industry")
        .agg(
            grain.alias("grain"),
            count_distinct("account_id").alias("accounts"),
            *outcome_totals()
        )
        .select(
            "grain",
            "sector",
            "industry",
            "trades",
            "accounts",
            "trades_won",
            "win_rate",
            "profit",
        )
    )


def sector_profit_correlation(trades: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of weekly profit per sector pair, over weeks when both had closed trades.

    Trades are aggregated to one row per sector and week before the self-join.
    """
    close_date = col("sell_datetime").cast("date")
    weekly_profit = (
        trades_with_sector(
            closed_trades(trades).where(is_valid_date("sell_datetime")), sectors
        )
        .where(col("sector").isNotNull())
        .groupBy(date_sub(close_date, weekday(close_date)).alias("week"), "sector")
        .agg(F.sum("profit"))
    )
    sector_pairs = weekly_profit.toDF("week", "sector_a", "a").join(
        weekly_profit.toDF("week", "sector_b", "b"), "week"
    )
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    # Floating-point error can give a constant series a nonzero stddev, so compare its exact min and max instead.
    is_defined = (
        (count("*") >= MIN_SHARED_WEEKS)
        & (F.min("a") < F.max("a"))
        & (F.min("b") < F.max("b"))
    )
    return (
        sector_pairs.where(col("sector_a") < col("sector_b"))
        .groupBy("sector_a", "sector_b")
        .agg(
            count("*").alias("weeks"),
            when(is_defined, correlation).alias("correlation"),
        )
    )


def run_sector_industry_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report win rate and profit by industry, by sector and overall."""
    return sector_industry_rollup(
        read_trades(spark, data_dir), read_sectors(spark, data_dir)
    )


def run_sector_profit_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of weekly profit between sectors."""
    return sector_profit_correlation(
        read_trades(spark, data_dir), read_sectors(spark, data_dir)
    )
