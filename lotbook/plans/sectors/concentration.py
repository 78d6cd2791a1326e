"""Portfolio concentration analyses: sector exposure and ticker co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    explode,
    expr,
    isnull,
    last_day,
    lead,
    lit,
    min_by,
    struct,
)

from lotbook.functions.dates import is_valid_date, month_start
from lotbook.functions.trades import MONEY_TYPE, symbol
from lotbook.operators.cooccurrence import count_cooccurrences
from lotbook.operators.joins import join_dimension
from lotbook.operators.ordered import OrderedGroups
from lotbook.plans.holdings.positions import build_position_events, dated_positions
from lotbook.plans.sectors.lookup import trades_with_sector
from lotbook.session import checkpointed
from lotbook.sources.datasets import read_sectors, read_trades


def sector_concentration_month_end(trades: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each account's month-end holdings and largest sector weight, for every month with a trade entry.

    Entry and exit events are first aggregated by account, sector and month. Only the running totals are then
    exploded across the month ends for which they are valid.
    """
    positions = dated_positions(trades).where(
        (col("share_amount") > 0) & (col("entry_price") > 0)
    )
    held_from = last_day("entry_date")
    held_until = last_day(date_add("exit_date", 1))
    month_ends = positions.agg(collect_set(held_from)).scalar()

    month_end_positions = trades_with_sector(
        positions.where(~held_from.eqNullSafe(held_until)), sectors
    )
    sector_window = Window.partitionBy("account_id", "sector").orderBy("day")
    holding_intervals = (
        build_position_events(month_end_positions, held_from, held_until)
        .groupBy(
            "account_id", coalesce("sector", lit("unknown")).alias("sector"), "day"
        )
        .agg(
            F.sum("change").alias("positions"),
            F.sum(expr("change * share_amount * entry_price")).alias("cost"),
        )
        .withColumns(
            {
                "positions": F.sum("positions").over(sector_window),
                "cost": F.sum("cost").over(sector_window).cast(MONEY_TYPE),
                "until": lead("day").over(sector_window),
            }
        )
        .where(col("positions") > 0)
        .withColumn("month_ends", month_ends)
    )
    covered_month_ends = F.filter(
        "month_ends",
        lambda end: (end >= col("day")) & (isnull("until") | (end < col("until"))),
    )
    return (
        holding_intervals.withColumn("month_end", explode(covered_month_ends))
        .groupBy("account_id", "month_end")
        .agg(
            F.sum("positions").alias("positions"),
            F.sum("cost").cast(MONEY_TYPE).alias("total_cost"),
            min_by("sector", struct(-col("cost"), "sector")).alias("top_sector"),
            (F.max("cost").cast("double") / F.sum("cost").cast("double")).alias(
                "top_share"
            ),
        )
    )


def tickers_traded_together(
    trades: DataFrame, sectors: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return pairs of known tickers bought by the same account in the same month, with their lift.

    A basket is the set of known tickers that one account bought in one month, so the sector table bounds its size.
    """
    sorted_symbols = OrderedGroups.sort(
        sectors.select(col("ticker").alias("symbol")).distinct(), [], ["symbol"]
    )
    symbol_index = checkpointed(
        sorted_symbols.running_sums(item=lit(1))
        .to_frame()
        .withColumn("item", (col("item") - 1).cast("int"))
    )
    entries = trades.where(is_valid_date("entry_date")).withColumn("symbol", symbol())
    baskets = checkpointed(
        join_dimension(entries, symbol_index, ["symbol"], "inner")
        .groupBy("account_id", month_start("entry_date"))
        .agg(collect_set("item").alias("items"))
        .select("items")
    )
    item_counts = baskets.select(explode("items").alias("item")).groupBy("item").count()
    symbol_counts = checkpointed(
        symbol_index.join(item_counts, "item").select("item", "symbol", "count")
    )

    pairs = count_cooccurrences(baskets, symbol_index.count()).where(
        col("together") >= min_baskets
    )
    for side in "ab":
        symbol_lookup = symbol_counts.toDF(
            f"item_{side}", f"symbol_{side}", f"baskets_{side}"
        )
        pairs = join_dimension(pairs, symbol_lookup, [f"item_{side}"], "inner")
    total_baskets = baskets.agg(count("*").cast("double")).scalar()
    lift = col("together") * total_baskets / col("baskets_a") / col("baskets_b")
    return pairs.select(
        "symbol_a",
        "symbol_b",
        col("together").alias("baskets"),
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def run_sector_concentration_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the largest sector's share of each account's month-end holdings."""
    return sector_concentration_month_end(
        read_trades(spark, data_dir), read_sectors(spark, data_dir)
    )


def run_tickers_traded_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stocks that accounts buy in the same month."""
    return tickers_traded_together(
        read_trades(spark, data_dir), read_sectors(spark, data_dir)
    )
