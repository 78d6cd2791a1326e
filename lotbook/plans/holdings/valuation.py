"""Mark-to-market valuation of open positions.

Symbols missing from the market feed fall back to the median fill price across all accounts' purchases and sales.
The median is used because outliers from misplaced decimal points would skew the mean.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    sort_array,
    struct,
    when,
)

from lotbook.functions.dates import date_literal, is_valid_date
from lotbook.functions.trades import (
    LOG_AS_OF_DATE,
    MONEY_TYPE,
    has_symbol,
    is_open,
    shares_sold,
    symbol,
)
from lotbook.operators.joins import join_lookup
from lotbook.operators.quantiles import median, compute_value_ranks
from lotbook.operators.ranking import last_per_key, top_n_per_key
from lotbook.plans.market.quotes import MAX_QUOTE_AGE_DAYS, read_quotes
from lotbook.schema import LEGS
from lotbook.sources.datasets import read_trades

RECENT_FILL_COUNT = 5

# The (date, price, quantity) columns for a trade's purchase and for each of its sell legs.
_FILL_COLUMNS = (
    ("entry_date", "entry_price", "share_amount"),
    *(
        (
            f"sell_shares_date_{leg}",
            f"sell_shares_price_{leg}",
            f"sell_shares_amount_{leg}",
        )
        for leg in LEGS
    ),
)


def _extract_fills(trades: DataFrame) -> DataFrame:
    fill_structs = (
        struct(
            col(date_col).alias("price_date"),
            col(price_col).alias("price"),
            col(qty_col).alias("shares"),
        )
        for date_col, price_col, qty_col in _FILL_COLUMNS
    )
    return (
        trades.where(has_symbol())
        .withColumn("symbol", symbol())
        .select("symbol", inline(array(*fill_structs)))
        .where(is_valid_date("price_date") & (col("price") > 0) & (col("shares") > 0))
    )


def daily_fill_prices(trades: DataFrame) -> DataFrame:
    """Return fill count, volume and min/median/max price per symbol and day across all accounts."""
    group_keys = ["symbol", "price_date"]
    return (
        compute_value_ranks(
            _extract_fills(trades), group_keys, "price", F.sum("shares").alias("shares")
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("rows_at").alias("fills"),
            F.sum("shares").alias("shares"),
            F.min("price").alias("lowest_price"),
            median("price").cast("decimal(9,5)").alias("median_price"),
            F.max("price").alias("highest_price"),
        )
    )


def _get_latest_prices(
    trades: DataFrame, quotes: DataFrame, day: dt.date | str
) -> DataFrame:
    """Return each symbol's latest close, unless stale, and its most recent fill prices in ascending order."""
    as_of = date_literal(day)
    recent_quotes = quotes.where(
        col("quote_date").between(as_of - MAX_QUOTE_AGE_DAYS, as_of)
    )
    closes = last_per_key(recent_quotes, ["symbol"], ["quote_date"]).select(
        "symbol", "quote_date", "close_price"
    )
    fills = _extract_fills(trades).where(col("price_date") <= as_of)
    recent_fills = top_n_per_key(
        fills,
        ["symbol"],
        [desc("price_date"), desc("shares"), "price"],
        RECENT_FILL_COUNT,
    )
    fill_aggs = sort_array(collect_list("price")).alias("fill_prices"), F.max(
        "price_date"
    ).alias("fill_date")
    return recent_fills.groupBy("symbol").agg(*fill_aggs).join(closes, "symbol", "full")


def open_position_valuation(
    trades: DataFrame, quotes: DataFrame, day: dt.date | str = LOG_AS_OF_DATE
) -> DataFrame:
    """Value each open trade's remaining shares as of ``day`` at a recent close, falling back to the latest fills.

    The fallback uses the median fill price and reports the sample size in ``fills``. For an even sample size, it
    clamps the entry price between the two middle values. ``below_stop`` flags trades priced below their initial stop.
    """
    positions = trades.where(is_open()).select(
        "trade_id",
        "account_id",
        symbol().alias("symbol"),
        (col("share_amount") - shares_sold()).alias("shares_left"),
        "entry_price",
        "initial_stop_loss",
    )
    shares_left = col("shares_left")
    has_quote = isnotnull("close_price")
    price_date = coalesce("quote_date", "fill_date")
    lower, upper = (
        expr(f"fill_prices[int((size(fill_prices) - {offset}) DIV 2)]")
        for offset in (1, 0)
    )
    price = coalesce(
        "close_price",
        when(lower.isNotNull(), greatest(lower, least(upper, "entry_price"))),
    )
    return join_lookup(
        positions.where(shares_left > 0),
        _get_latest_prices(trades, quotes, day),
        ["symbol"],
    ).select(
        *positions.columns,
        price_date.alias("price_date"),
        price.alias("last_price"),
        ((price - col("entry_price")) * shares_left)
        .cast(MONEY_TYPE)
        .alias("unrealized_profit"),
        (price < col("initial_stop_loss")).alias("below_stop"),
        when(has_quote, "quote").when(lower.isNotNull(), "fills").alias("price_source"),
        when(~has_quote, array_size("fill_prices")).alias("fills"),
        datediff(date_literal(day), price_date).alias("price_age_days"),
    )


def run_daily_fill_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stock's daily volume and prices from the fills of all accounts."""
    return daily_fill_prices(read_trades(spark, data_dir))


def run_open_position_valuation(
    spark: SparkSession, data_dir: str, day: str = LOG_AS_OF_DATE
) -> DataFrame:
    """Value open trades at the last known price, and flag those below their stop."""
    return open_position_valuation(
        read_trades(spark, data_dir), read_quotes(spark, data_dir), day
    )
