"""End-of-day job that marks every account's holdings to market on every market day.

To avoid joining trades to dates, position deltas are aggregated per account, symbol and day into constant-balance
intervals, and only those are joined to prices. Intervals are repartitioned by account and month before being exploded
into daily rows, so each task aggregates a bounded number of days and the daily rows are never shuffled.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from lotbook.functions.dates import MIN_VALID_DATE, date_literal, month_index
from lotbook.functions.trades import (
    LOG_AS_OF_DATE,
    MONEY_TYPE,
    shares_sold_as_of,
    symbol,
)
from lotbook.plans.accounts.curves import daily_profits
from lotbook.plans.holdings.positions import dated_positions
from lotbook.plans.market.quotes import (
    MAX_QUOTE_AGE_DAYS,
    join_quotes_between,
    read_quotes,
    estimate_partitions_for_periods,
    explode_months,
)
from lotbook.schema import LEGS
from lotbook.session import staged, get_unique_work_path
from lotbook.sources.datasets import read_trades
from lotbook.sources.store import Store
from lotbook.sources.versioned import VersionedTable

_VALUATIONS_SCHEMA = f"""
    account_id bigint, market_day date, positions bigint, unpriced bigint, market_value {MONEY_TYPE},
    unrealized_profit {MONEY_TYPE}, realized_profit bigint, total_profit {MONEY_TYPE}
"""


def _compute_position_deltas(trades: DataFrame) -> DataFrame:
    """Return daily position deltas per account and symbol. The priced, shares and cost deltas need an entry price."""
    day = col("day")

    def shares_held_as_of(as_of: Column) -> Column:
        is_held = (col("entry_date") <= as_of) & (
            isnull("exit_date") | (col("exit_date") > as_of)
        )
        return greatest(
            when(is_held, col("share_amount") - shares_sold_as_of(as_of)), lit(0)
        )

    event_dates = array_distinct(
        array("entry_date", *(f"sell_shares_date_{leg}" for leg in LEGS))
    )
    events = (
        dated_positions(trades)
        .withColumn("day", explode(event_dates))
        .where(day >= col("entry_date"))
    )
    position_delta = expr("int(after > 0) - int(before > 0)")
    share_delta = expr("after - before")
    has_price = isnotnull("entry_price")
    return (
        events.withColumns(
            {"after": shares_held_as_of(day), "before": shares_held_as_of(day - 1)}
        )
        .groupBy("account_id", symbol().alias("symbol"), "day")
        .agg(
            F.sum(position_delta).alias("positions"),
            F.sum(when(has_price, position_delta)).alias("priced"),
            F.sum(when(has_price, share_delta)).alias("shares"),
            F.sum(share_delta * col("entry_price")).cast(MONEY_TYPE).alias("cost"),
        )
    )


def _build_balance_intervals(
    deltas: DataFrame,
    keys: Sequence[str],
    amount_cols: Sequence[str],
    period: Sequence[Column],
) -> DataFrame:
    """Return running totals of ``amount_cols`` with validity intervals [first_day, last_day] clipped to ``period``."""
    date_window = Window.partitionBy(*keys).orderBy("day")
    return deltas.select(
        *keys,
        *(F.sum(name).over(date_window).alias(name) for name in amount_cols),
        greatest("day", period[0]).alias("first_day"),
        least(lead("day").over(date_window) - 1, period[1]).alias("last_day"),
    ).where("first_day <= last_day")


def _split_intervals_by_month(intervals: DataFrame) -> DataFrame:
    first_day = col("first_day")
    last_day = col("last_day")
    month_start = add_months(
        trunc(first_day, "month"), col("month") - month_index(first_day)
    )
    bounds = {
        "first_day": greatest(first_day, month_start),
        "last_day": least(last_day, F.last_day(month_start)),
    }
    return explode_months(intervals, first_day, last_day).withColumns(bounds)


def _expand_to_market_days(intervals: DataFrame, market_days: DataFrame) -> DataFrame:
    """Explode intervals into one row per market day. The broadcast is small: at most one row per calendar day."""
    exploded = intervals.withColumn(
        "later", explode(sequence(lit(0), datediff("last_day", "first_day")))
    )
    daily_rows = exploded.withColumn("quote_date", date_add("first_day", "later")).drop(
        "first_day", "last_day", "later"
    )
    return daily_rows.join(broadcast(market_days), "quote_date", "left_semi")


def account_daily_valuation(
    trades: DataFrame,
    quotes: DataFrame,
    day: dt.date | str = LOG_AS_OF_DATE,
    since: dt.date | str = MIN_VALID_DATE,
) -> DataFrame:
    """Return each account's market value and profits on market days with holdings, from ``since`` through ``day``.

    A market day is a date with at least one quote. A position is unpriced, and contributes no value, if it has no
    entry price or its symbol's latest quote is over a week old. realized_profit is cumulative over the account's sales.
    """
    quote_date = col("quote_date")
    is_in_range = quote_date.between(
        date_literal(since) - MAX_QUOTE_AGE_DAYS, date_literal(day)
    )
    closes = staged(
        quotes.where(is_in_range).select("symbol", "quote_date", "close_price")
    )
    market_days = staged(
        closes.select("quote_date").where(quote_date >= date_literal(since)).distinct()
    )
    period = date_literal(
        market_days.agg(F.min("quote_date")).first()[0] or day
    ), date_literal(day)

    next_quote_date = lead("quote_date").over(
        Window.partitionBy("symbol").orderBy("quote_date")
    )
    valid_until = least(next_quote_date - 1, quote_date + MAX_QUOTE_AGE_DAYS)
    prices = _expand_to_market_days(
        closes.withColumns({"first_day": quote_date, "last_day": valid_until}),
        market_days,
    )

    deltas = staged(_compute_position_deltas(trades))
    holdings = _build_balance_intervals(
        deltas, ["account_id", "symbol"], ["priced", "shares", "cost"], period
    ).where("priced > 0")

    profits = daily_profits(trades).selectExpr(
        "account_id", "sell_date AS day", "day_profit AS realized"
    )
    grouped_deltas = deltas.unionByName(profits, allowMissingColumns=True).groupBy(
        "account_id", "day"
    )
    account_deltas = grouped_deltas.agg(
        F.sum("positions").alias("positions"), F.sum("realized").alias("realized")
    )
    accounts = _build_balance_intervals(
        account_deltas, ["account_id"], ["positions", "realized"], period
    ).where("positions > 0")

    holdings = staged(holdings)
    accounts = staged(accounts)
    keys = ["account_id", "month"]
    bounds = (col("first_day"), col("last_day"))
    num_partitions = estimate_partitions_for_periods(
        holdings.unionByName(accounts, allowMissingColumns=True), *bounds
    )
    quoted_holdings = join_quotes_between(
        holdings, prices, *bounds, keys, num_partitions
    )
    market_values = quoted_holdings.selectExpr(
        *keys, "quote_date", "priced", "cost", "shares * close_price AS value"
    )

    def sum_or_zero(name: str, data_type: str = "bigint") -> Column:
        return coalesce(F.sum(name), lit(0)).cast(data_type)

    unrealized = sum_or_zero("value", MONEY_TYPE) - sum_or_zero("cost", MONEY_TYPE)
    return (
        _expand_to_market_days(
            _split_intervals_by_month(accounts).repartition(num_partitions, *keys),
            market_days,
        )
        .unionByName(
            market_values.dropna(subset="quote_date"), allowMissingColumns=True
        )
        .repartition(num_partitions, *keys)
        .groupBy(*keys, quote_date.alias("market_day"))
        .agg(
            sum_or_zero("positions").alias("positions"),
            (sum_or_zero("positions") - sum_or_zero("priced")).alias("unpriced"),
            sum_or_zero("value", MONEY_TYPE).alias("market_value"),
            unrealized.cast(MONEY_TYPE).alias("unrealized_profit"),
            sum_or_zero("realized").alias("realized_profit"),
            (unrealized + sum_or_zero("realized"))
            .cast(MONEY_TYPE)
            .alias("total_profit"),
        )
        .drop("month")
    )


def write_daily_valuation(
    trades: DataFrame,
    quotes: DataFrame,
    store: Store,
    day: dt.date | str = LOG_AS_OF_DATE,
    since: dt.date | str | None = None,
) -> DataFrame:
    """Write valuations through ``day`` and return the table. If ``since`` is set, overwrite only that date range."""
    table = VersionedTable(
        store,
        "daily_valuation",
        StructType.fromDDL(_VALUATIONS_SCHEMA),
        keys=["market_day"],
    )
    start_date = date_literal(since or MIN_VALID_DATE)
    days = store.spark.range(1).select(
        explode(sequence(start_date, greatest(start_date, date_literal(day))))
    )
    table.replace_groups(
        days.toDF("market_day"),
        account_daily_valuation(trades, quotes, day, since or MIN_VALID_DATE),
    )
    return table.read()


def run_account_daily_valuation(
    spark: SparkSession,
    data_dir: str,
    day: str = LOG_AS_OF_DATE,
    since: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Mark every account's holdings to market on every market day, and store the result."""
    target = Store(spark, store or get_unique_work_path(spark, "daily-valuation"))
    return write_daily_valuation(
        read_trades(spark, data_dir), read_quotes(spark, data_dir), target, day, since
    )
