"""Benchmark each account's profit against investing the same capital in a sector index."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    ln,
    sequence,
)

from lotbook.functions.trades import (
    EXIT_DATE_COLUMN,
    MONEY_TYPE,
    has_holding_period,
    is_closed,
    profit,
    symbol,
)
from lotbook.operators.joins import join_dimension, join_lookup
from lotbook.plans.market.quotes import read_quotes
from lotbook.plans.sectors.lookup import build_sector_lookup
from lotbook.session import staged
from lotbook.sources.datasets import read_sectors, read_trades


def sector_log_index(quotes: DataFrame, sector_lookup: DataFrame) -> DataFrame:
    """Return the log level of each sector's equal-weighted index for every calendar day from first to last return.

    The daily growth factor is the mean ratio of each stock's close to its previous close. Gaps are forward-filled.
    """
    close = col("close_price").cast("double")
    factor = close / lag(close).over(Window.partitionBy("symbol").orderBy("quote_date"))
    factors = quotes.select("symbol", "quote_date", factor.alias("factor")).dropna(
        subset="factor"
    )
    sector_factors = (
        join_dimension(factors, sector_lookup, ["symbol"], "inner")
        .groupBy("sector", "quote_date")
        .avg("factor")
    )
    sector_window = Window.partitionBy("sector").orderBy("quote_date")
    levels = sector_factors.select(
        "sector",
        "quote_date",
        F.sum(ln("`avg(factor)`")).over(sector_window).alias("level"),
        coalesce(
            datediff(lead("quote_date").over(sector_window), "quote_date") - 1, lit(0)
        ).alias("still_days"),
    )
    daily_levels = levels.withColumn("later", explode(sequence(lit(0), "still_days")))
    return daily_levels.select(
        "sector", date_add("quote_date", "later").alias("day"), "level"
    )


def profit_against_sector(
    trades: DataFrame, quotes: DataFrame, sectors: DataFrame
) -> DataFrame:
    """Return closed trade count, cost, profit and benchmark profit per account and sector.

    Benchmark profit is a trade's cost times the index return over its holding period. It needs only the index levels
    at entry and exit, which avoids a range join.
    """
    sector_lookup = staged(build_sector_lookup(sectors).select("symbol", "sector"))
    levels = staged(sector_log_index(quotes, sector_lookup))
    last_days = levels.groupBy("sector").agg(F.max("day").alias("last_day"))
    eligible_trades = trades.where(
        is_closed()
        & has_holding_period()
        & expr("share_amount > 0 AND entry_price > 0")
    ).select(
        "account_id",
        symbol().alias("symbol"),
        "entry_date",
        EXIT_DATE_COLUMN,
        expr("share_amount * entry_price").alias("cost"),
        profit().alias("profit"),
    )
    eligible_trades = join_lookup(
        eligible_trades,
        sector_lookup.join(last_days, "sector", "left"),
        ["symbol"],
        "inner",
    )
    for level_col, date_col in (
        ("at_entry", "entry_date"),
        ("at_exit", EXIT_DATE_COLUMN),
    ):
        joined = join_dimension(
            eligible_trades.withColumn("day", least(date_col, "last_day")),
            levels,
            ["sector", "day"],
        )
        eligible_trades = joined.withColumn(
            level_col, coalesce("level", lit(0.0))
        ).drop("day", "level")
    return eligible_trades.groupBy("account_id", "sector").agg(
        count("*").alias("trades"),
        F.sum("cost").cast(MONEY_TYPE).alias("total_cost"),
        F.sum("profit").alias("profit"),
        expr("sum(cost * expm1(at_exit - at_entry))").alias("sector_profit"),
    )


def run_profit_against_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's profit with its sector benchmarks over the same holding periods."""
    quotes = read_quotes(spark, data_dir)
    sectors = read_sectors(spark, data_dir)
    return profit_against_sector(read_trades(spark, data_dir), quotes, sectors)
