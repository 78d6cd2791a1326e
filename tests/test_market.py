"""Tests for plans that join trades to market quotes, checked against hand-calculated values."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from lotbook import schema
from lotbook.operators import joins
from lotbook.plans.market.backtest import trailing_stop_backtest
from lotbook.plans.market.daily_valuation import (
    account_daily_valuation,
    write_daily_valuation,
)
from lotbook.plans.market.excursions import trade_excursions
from lotbook.plans.market.quotes import PRICE_COLUMNS, daily_quotes, join_quotes_between
from lotbook.plans.market.sector_returns import profit_against_sector
from lotbook.sources.store import Store
from tests.support import (
    OPEN_TRADE_SENTINEL,
    make_dataframe,
    create_isolated_session,
    collect_tuples,
)


def day(day_num: int) -> dt.date:
    return dt.date(2021, 3, day_num)


def quotes(spark, **closes_by_ticker: dict[int, float]):
    """Build daily quotes with the low and high one dollar below and above each close."""
    rows = [
        {
            "ticker": ticker,
            "quote_date": day(day_num),
            **dict(zip(PRICE_COLUMNS, (close - 1, close + 1, close))),
        }
        for ticker, closes_by_day in closes_by_ticker.items()
        for day_num, close in closes_by_day.items()
    ]
    return daily_quotes(
        make_dataframe(
            spark,
            [{"quote_id": i, **row} for i, row in enumerate(rows)],
            schema.STOCK_QUOTES,
        )
    )


def trade(entry_day: int, exit_day: int | None = None, **columns) -> dict:
    purchase = {
        "account_id": 1,
        "ticker": "a",
        "share_amount": 10,
        "entry_price": 10,
        "initial_stop_loss": 8,
    }
    sale = (
        {
            "sell_shares_date_3": day(exit_day),
            "sell_shares_price_3": 11,
            "sell_shares_amount_3": 10,
        }
        if exit_day
        else {}
    )
    return {
        **purchase,
        "entry_date": day(entry_day),
        "sell_datetime": None if exit_day else OPEN_TRADE_SENTINEL,
        **sale,
        **columns,
    }


def test_daily_quotes_keep_latest_valid_row_per_day(spark):
    raw_quotes = [
        ("A", 1, 3, 2),
        (" a", 4, 4, 4),
        ("A", 6, 5, 5),
        ("A", 0, 9, 5),
        ("A", 4, 6, 50),
        ("A", 4, None, 5),
    ]
    rows = [
        {
            "quote_id": i,
            "quote_date": day(1),
            **dict(zip(["ticker", *PRICE_COLUMNS], row)),
        }
        for i, row in enumerate(raw_quotes)
    ]
    assert collect_tuples(
        daily_quotes(make_dataframe(spark, rows, schema.STOCK_QUOTES))
    ) == [("A", day(1), 4, 4, 4)]


def test_excursions_use_inclusive_range_and_break_ties_by_earliest_date(spark):
    prices = quotes(spark, A={1: 50, 2: 12, 3: 9, 4: 12, 5: 7, 6: 2})
    trades = make_dataframe(spark, [trade(2, 5), trade(2, 5), trade(4), trade(5, 4)])
    actual = (
        trade_excursions(trades, prices, day(4))
        .orderBy("entry_date")
        .drop("trade_id", "account_id", "symbol")
    )
    closed_row = (day(2), 4, 13, day(2), 6, day(5), 1.5, 2.0, day(3))
    assert collect_tuples(actual) == [
        closed_row,
        closed_row,
        (day(4), 1, 13, day(4), 11, day(4), 1.5, -0.5, None),
        (day(5), 0, *[None] * 7),
    ]


def test_trailing_stop_triggers_only_on_close_strictly_below_stop(spark):
    prices = quotes(spark, A={8: 20, 9: 19, 10: 18, 11: 17})
    trades = make_dataframe(
        spark,
        [trade(1, 2)] * 3
        + [trade(1, 2, entry_date="2021-02-28"), trade(11, 12), trade(1)],
    )
    actual = trailing_stop_backtest(trades, prices, trades_per_task=1).orderBy(
        "trail_percent"
    )
    assert collect_tuples(actual) == [
        (1, 5, 3, 3, 3, 240, 30),
        (1, 10, 3, 3, 3, 210, 30),
        (1, 20, 3, 0, 3, 210, 30),
    ]


def test_sector_return_averages_stock_returns_after_entry_date(spark):
    prices = quotes(
        spark, A={1: 5, 2: 10, 3: 12, 9: 6}, B={1: 10, 3: 14}, C={1: 2, 3: 90}
    )
    sector_rows = [
        {"stock_id": i, "ticker": ticker, "sector": "Mines"}
        for i, ticker in enumerate("ABD")
    ]
    trades = make_dataframe(
        spark,
        [trade(2, 8, ticker="D"), trade(3, 3), trade(3, 30), trade(2, 8, ticker="C")],
    )
    actual = profit_against_sector(
        trades, prices, make_dataframe(spark, sector_rows, schema.STOCK_SECTORS)
    )
    assert collect_tuples(actual) == [
        (1, "Mines", 3, 300, 30, pytest.approx(30 + 0 - 50))
    ]


def test_valuation_rerun_overwrites_only_requested_dates(spark, tmp_path):
    sale = {
        "sell_shares_date_1": day(6),
        "sell_shares_price_1": 15,
        "sell_shares_amount_1": 4,
    }
    trades = make_dataframe(spark, [trade(1, 10, **sale)])
    store = Store(spark, str(tmp_path))
    other_closes = {2: 5, 8: 5, 9: 5, 10: 5}
    first_run = write_daily_valuation(
        trades, quotes(spark, A={1: 10.5}, B=other_closes), store, day(10)
    )
    expected = [(1, day(day_num), 1, 0, 105, 5, 0, 5) for day_num in (1, 2)] + [
        (1, day(8), 1, 0, 63, 3, 20, 23)
    ]
    assert sorted(collect_tuples(first_run)) == [
        *expected,
        (1, day(9), 1, 1, 0, 0, 20, 20),
    ]
    rerun = write_daily_valuation(
        trades,
        quotes(spark, A={1: 10.5, 2: 9.25}, B=other_closes),
        store,
        day(10),
        since=day(9),
    )
    assert sorted(collect_tuples(rerun)) == [
        *expected,
        (1, day(9), 1, 0, Decimal("55.5"), Decimal("-4.5"), 20, Decimal("15.5")),
    ]


YEAR_DATES = [day(1) + dt.timedelta(offset) for offset in range(365)]


@pytest.fixture(params=["broadcast", "shuffled"])
def year_of_quotes(request, spark, monkeypatch):
    """Return a year of quotes for A, rising $1 a day from $10, and set a target of 1,000 days per task."""
    monkeypatch.setattr("lotbook.plans.market.quotes.DAYS_PER_TASK", 1000)
    if request.param == "shuffled":
        monkeypatch.setattr(
            joins, "_measured_bytes", lambda _: joins.MAX_BROADCAST_BYTES + 1
        )
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    rows = [
        {
            "quote_id": i,
            "ticker": "A",
            "quote_date": date,
            **dict.fromkeys(PRICE_COLUMNS, 10 + i),
        }
        for i, date in enumerate(YEAR_DATES)
    ]
    return daily_quotes(make_dataframe(session, rows, schema.STOCK_QUOTES))


def collect_with_max_partition_size(df) -> tuple[list[tuple], int]:
    rows = collect_tuples(df.withColumn("task", spark_partition_id()))
    return sorted(row[:-1] for row in rows), max(
        Counter(row[-1] for row in rows).values()
    )


def test_daily_valuation_bounds_partition_size_for_long_holding_periods(year_of_quotes):
    trades = make_dataframe(
        year_of_quotes.sparkSession,
        [trade(1, account_id=account) for account in range(20)],
    )
    actual, max_partition_size = collect_with_max_partition_size(
        account_daily_valuation(trades, year_of_quotes, YEAR_DATES[-1])
    )
    daily_metrics = [
        (date, 1, 0, 100 + 10 * i, 10 * i, 0, 10 * i)
        for i, date in enumerate(YEAR_DATES)
    ]
    assert actual == [
        (account, *metrics) for account in range(20) for metrics in daily_metrics
    ]
    assert max_partition_size <= 1000


def test_range_join_splits_skewed_symbol_across_partitions(year_of_quotes):
    df = year_of_quotes.sparkSession.range(0, 20, 1, 1).selectExpr(
        "id", "'A' AS symbol"
    )
    joined = join_quotes_between(
        df, year_of_quotes, lit(YEAR_DATES[0]), lit(YEAR_DATES[-1]), ["id", "month"]
    )
    actual, max_partition_size = collect_with_max_partition_size(
        joined.select("id", "quote_date")
    )
    assert actual == [(row_id, date) for row_id in range(20) for date in YEAR_DATES]
    assert max_partition_size <= 1500
