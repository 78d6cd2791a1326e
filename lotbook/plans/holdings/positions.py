"""Position counts and risk exposure.

To avoid a range join between positions and dates, each position is expanded into an entry event and an exit
event. The events are aggregated per day and then accumulated into running totals.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    inline,
    isnull,
    least,
    lit,
    struct,
    when,
)

from lotbook.functions.dates import date_literal, is_valid_date, valid_date_or_null
from lotbook.functions.rates import outcome_totals
from lotbook.functions.trades import (
    EXIT_DATE_COLUMN,
    MONEY_TYPE,
    has_holding_period,
    is_closed,
    is_open,
    profit,
    shares_sold,
    shares_sold_as_of,
    symbol,
)
from lotbook.sources.datasets import read_trades


def dated_positions(trades: DataFrame) -> DataFrame:
    """Return trades with a known holding period, adding an exit_date that is null for open trades."""
    has_valid_dates = when(is_open(), is_valid_date("entry_date")).otherwise(
        has_holding_period()
    )
    return trades.where(has_valid_dates).withColumn(
        "exit_date", when(is_closed(), col(EXIT_DATE_COLUMN))
    )


def build_position_events(
    positions: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Expand each position into events: change = 1 on ``start`` and, if it has an end, change = -1 on ``end``."""
    entry_event = struct(start.alias("day"), lit(1).alias("change"))
    exit_event = struct(end.alias("day"), lit(-1).alias("change"))
    return positions.select("*", inline(array(entry_event, exit_event))).where(
        col("day").isNotNull()
    )


def tickers_at_date(trades: DataFrame, day: dt.date | str) -> DataFrame:
    """Count trades with a ticker that were entered on or before ``day`` and exited on or after it.

    Trades without an exit date are excluded; use ``tickers_per_day`` or ``holdings_at_date`` to include them.
    """
    is_held = date_literal(day).between(col("entry_date"), col(EXIT_DATE_COLUMN))
    return trades.where(is_held).agg(count("ticker").alias("tickers_at_date"))


def tickers_per_day(trades: DataFrame) -> DataFrame:
    """For each entry date, count positions held, distinct tickers held, and positions including open trades."""
    has_ticker = col("ticker").isNotNull()
    is_entry = col("change") == 1
    has_period = has_ticker & (col(EXIT_DATE_COLUMN) >= col("entry_date"))
    events = build_position_events(
        trades, col("entry_date"), when(has_period, date_add(EXIT_DATE_COLUMN, 1))
    )
    change = when(has_period, col("change")).otherwise(0)
    change_with_open = when(is_open(), (has_ticker & is_entry).cast("int")).otherwise(
        change
    )
    daily_ticker_changes = events.groupBy("ticker", "day").agg(
        F.sum(change).alias("change"),
        F.sum(change_with_open).alias("change_with_open"),
        bool_or(is_entry).alias("has_entry"),
    )

    # The distinct count increases when a ticker's first position opens and decreases when its last one closes.
    held_count = F.sum("change").over(Window.partitionBy("ticker").orderBy("day"))
    daily_changes = (
        daily_ticker_changes.withColumn(
            "ticker_change",
            (held_count > 0).cast("int") - (held_count > col("change")).cast("int"),
        )
        .groupBy("day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("change", "ticker_change", "change_with_open")
            ),
            bool_or("has_entry").alias("has_entry"),
        )
    )
    date_window = Window.orderBy("day")
    running_totals = daily_changes.select(
        col("day").alias("held_on"),
        F.sum("change").over(date_window).alias("positions"),
        F.sum("ticker_change").over(date_window).alias("distinct_tickers"),
        F.sum("change_with_open").over(date_window).alias("positions_with_open"),
        "has_entry",
    )
    return running_totals.where("has_entry").drop("has_entry")


def open_position_exposure(trades: DataFrame) -> DataFrame:
    """Return remaining shares, cost basis and open risk to the initial stop per account and symbol."""
    return _aggregate_exposure(trades.where(is_open()), shares_sold())


def holdings_at_date(trades: DataFrame, day: dt.date | str) -> DataFrame:
    """Return ``open_position_exposure`` as of the end of ``day``. Sales apply from their own date, if present."""
    as_of = date_literal(day)
    is_held = (col("entry_date") <= as_of) & (
        isnull("exit_date") | (col("exit_date") > as_of)
    )
    return _aggregate_exposure(
        dated_positions(trades).where(is_held), shares_sold_as_of(as_of)
    )


def _aggregate_exposure(positions: DataFrame, sold_quantity: Column) -> DataFrame:
    shares_left = col("shares_left")
    entry_price = col("entry_price")
    return (
        positions.withColumn("shares_left", col("share_amount") - sold_quantity)
        .where(shares_left > 0)
        .groupBy("account_id", symbol().alias("symbol"))
        .agg(
            count("*").alias("open_trades"),
            F.sum(shares_left).alias("shares_left"),
            F.sum(shares_left * entry_price).cast(MONEY_TYPE).alias("cost"),
            F.sum(shares_left * (entry_price - col("initial_stop_loss")))
            .cast(MONEY_TYPE)
            .alias("open_risk"),
            F.min(valid_date_or_null("entry_date")).alias("oldest_entry"),
        )
    )


def portfolio_risk_timeline(trades: DataFrame) -> DataFrame:
    """Return each account's overnight position count and total portfolio risk on every entry or exit date."""
    change = col("change")
    account_window = Window.partitionBy("account_id").orderBy("change_date")
    return (
        build_position_events(
            dated_positions(trades), col("entry_date"), col("exit_date")
        )
        .groupBy("account_id", col("day").alias("change_date"))
        .agg(
            count_if(change > 0).alias("entries"),
            count_if(change < 0).alias("exits"),
            F.sum(coalesce("portfolio_risk", lit(0)) * change).alias("risk_change"),
        )
        .withColumns(
            {
                "positions": F.sum(col("entries") - col("exits")).over(account_window),
                "total_risk": F.sum("risk_change")
                .over(account_window)
                .cast(MONEY_TYPE),
            }
        )
        .drop("risk_change")
    )


def win_rate_by_positions_held(trades: DataFrame, max_bucket: int = 10) -> DataFrame:
    """Aggregate outcomes by the account's position count at the start of the entry date, capped at ``max_bucket``."""
    positions = dated_positions(trades).withColumn(
        "profit", when(is_closed(), profit())
    )
    entry_event_profit = when(col("change") > 0, col("profit"))
    daily_totals = (
        build_position_events(positions, col("entry_date"), col("exit_date"))
        .groupBy("account_id", "day")
        .agg(
            F.sum("change").alias("change"),
            count(entry_event_profit).alias("trades"),
            count_if(entry_event_profit > 0).alias("trades_won"),
            F.sum(entry_event_profit).alias("profit"),
        )
    )
    opening_count = F.sum("change").over(
        Window.partitionBy("account_id").orderBy("day")
    ) - col("change")
    return (
        daily_totals.withColumn(
            "positions_held", least(opening_count, lit(max_bucket)).cast("int")
        )
        .where(col("trades") > 0)
        .groupBy("positions_held")
        .agg(*outcome_totals())
    )


def run_tickers_at_date(
    spark: SparkSession, data_dir: str, day: str = "2021-11-08"
) -> DataFrame:
    """Count the positions held on a given day."""
    return tickers_at_date(read_trades(spark, data_dir), day)


def run_tickers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the positions and tickers held on every day with an entry."""
    return tickers_per_day(read_trades(spark, data_dir))


def run_open_position_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's open positions and capital at risk."""
    return open_position_exposure(read_trades(spark, data_dir))


def run_holdings_at_date(
    spark: SparkSession, data_dir: str, day: str = "2021-11-08"
) -> DataFrame:
    """Report each account's end-of-day holdings on a past date, net of partial sales."""
    return holdings_at_date(read_trades(spark, data_dir), day)


def run_portfolio_risk_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each account's overnight positions and risk over time."""
    return portfolio_risk_timeline(read_trades(spark, data_dir))


def run_win_rate_by_positions_held(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the win rate by the number of positions already held at entry."""
    return win_rate_by_positions_held(read_trades(spark, data_dir))
