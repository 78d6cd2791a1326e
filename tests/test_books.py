"""Tests for lot matching, return on capital, valuation and losing streaks against hand-calculated values."""

import datetime as dt
import random
from collections import Counter, deque

from lotbook import schema
from lotbook.plans.accounts.books import fifo_lot_matches, monthly_return_on_capital
from lotbook.plans.accounts.consistency import (
    performance_persistence,
    results_after_losing_days,
)
from lotbook.plans.holdings.valuation import open_position_valuation
from lotbook.plans.market.quotes import daily_quotes
from tests.support import OPEN_TRADE_SENTINEL, make_dataframe, collect_tuples


def bought(shares: int, price, entry_date, **columns) -> dict:
    purchase = {
        "account_id": 1,
        "ticker": "A",
        "share_amount": shares,
        "entry_price": price,
        "entry_date": entry_date,
    }
    return {**purchase, "sell_datetime": OPEN_TRADE_SENTINEL, **columns}


def sold(trade: dict, price, sell_date) -> dict:
    sale = {
        "sell_shares_price_3": price,
        "sell_shares_amount_3": trade["share_amount"],
        "sell_shares_date_3": sell_date,
    }
    return {**trade, **sale, "sell_datetime": str(sell_date)}


def test_sale_matches_oldest_lot_across_trades(spark):
    open_trade = bought(10, 5, "2020-03-01")
    closed_trade = sold(bought(15, 8, "2021-02-01", ticker=" a"), 9, "2021-03-02")
    matches = fifo_lot_matches(
        make_dataframe(spark, [open_trade, closed_trade])
    ).orderBy("buy_date", "shares")
    assert collect_tuples(
        matches.select("shares", "buy_price", "gain", "long_term", "status")
    ) == [
        (10, 5, 40, True, "matched"),
        (5, 8, 5, False, "matched"),
        (10, 8, None, None, "held"),
    ]


def test_lot_matches_agree_with_per_share_fifo_queue(cluster):
    """Most generated trades have unequal buy and sell quantities, and some sales precede any purchase."""
    rng, start = random.Random(0), dt.date(2021, 1, 1)
    entries = [
        bought(rng.choice([1, 2, 5]), 10, start + dt.timedelta(rng.randrange(60)))
        for _ in range(80)
    ]
    trades = [
        sold(entry, 11, entry["entry_date"] + dt.timedelta(rng.randrange(-4, 5)))
        | {"sell_shares_amount_3": rng.choice([1, 2, 5])}
        for entry in entries
    ]
    purchases = [
        (trade["entry_date"], False)
        for trade in trades
        for _ in range(trade["share_amount"])
    ]
    sales = [
        (trade["sell_shares_date_3"], True)
        for trade in trades
        for _ in range(trade["sell_shares_amount_3"])
    ]
    queue, expected = deque(), Counter()
    for day, is_sale in sorted(purchases + sales):
        if is_sale:
            expected[queue.popleft() if queue else None, day] += 1
        else:
            queue.append(day)
    expected.update((day, None) for day in queue)
    actual = fifo_lot_matches(make_dataframe(cluster, trades)).select(
        "buy_date", "sell_date", "shares"
    )
    assert Counter(collect_tuples(actual)) == Counter(
        (*dates, shares) for dates, shares in expected.items()
    )
    assert any(buy_date is None for buy_date, _ in expected)


def test_monthly_return_reports_inactive_months_and_unmatched_shares(spark):
    undersold = {
        **sold(bought(100, 10, "2021-01-20"), 12, "2021-04-03"),
        "sell_shares_amount_3": 99,
    }
    months = monthly_return_on_capital(
        make_dataframe(spark, [undersold, bought(1, 7, "2021-07-31")]), "2021-08-01"
    )
    assert sorted(
        collect_tuples(
            months.select(
                "month_of_date", "peak_capital", "realized_profit", "unmatched_shares"
            )
        )
    ) == [
        *((f"2021-0{month}", 1000, 0, 0) for month in (1, 2, 3)),
        ("2021-04", 1000, 198, 1),
        *((f"2021-0{month}", 7, 0, 0) for month in (7, 8)),
    ]


def test_peak_capital_includes_carried_over_positions_and_day_trades(spark):
    carried_over = sold(bought(10, 10, "2021-01-20"), 12, "2021-02-03")
    day_trade = sold(bought(30, 10, "2021-02-03"), 11, "2021-02-03")
    months = monthly_return_on_capital(
        make_dataframe(spark, [carried_over, day_trade])
    ).drop("account_id")
    assert sorted(collect_tuples(months)) == [
        ("2021-01", 100, 0, 0, 0),
        ("2021-02", 400, 50, 12.5, 0),
    ]


def test_valuation_is_robust_to_outlier_in_latest_fill(spark):
    position = bought(
        10, 10, "2021-01-04", initial_stop_loss="9.5", sell_shares_amount_1=4
    )
    other_trades = [
        sold(bought(1, 9, "2021-01-05", account_id=2), *sale)
        for sale in (("8.9", "2021-01-07"), (91, "2021-01-08"))
    ]
    sparse_trades = [
        bought(1, 10, "2021-01-04", ticker="B"),
        bought(1, 100, "2021-01-09", ticker="B", sell_datetime=None),
    ]
    prices = dict.fromkeys(["low_price", "high_price", "close_price"], 12)
    quote_rows = [
        {"quote_id": i, "ticker": "AC"[i], "quote_date": f"2021-01-0{2 + i}", **prices}
        for i in (0, 1)
    ]
    trades = make_dataframe(
        spark,
        [
            position,
            *other_trades,
            *sparse_trades,
            bought(1, 10, "2021-01-04", ticker="C"),
        ],
    )
    valuation = open_position_valuation(
        trades,
        daily_quotes(make_dataframe(spark, quote_rows, schema.STOCK_QUOTES)),
        "2021-01-10",
    )
    columns = (
        "last_price",
        "unrealized_profit",
        "below_stop",
        "price_source",
        "fills",
        "price_age_days",
    )
    assert collect_tuples(valuation.orderBy("symbol").select(*columns)) == [
        (9, -6, True, "fills", 5, 2),
        (10, 0, None, "fills", 2, 1),
        (12, 2, None, "quote", None, 7),
    ]


def test_losing_streak_counts_only_losses_before_entry_date(spark):
    exits = [
        ("2021-01-04", 9),
        ("2021-01-05", 9),
        ("2021-01-11", 10),
        ("2021-01-12", 14),
    ]
    trades = make_dataframe(
        spark, [sold(bought(1, 10, day), price, day) for day, price in exits]
    )
    groups = results_after_losing_days(trades).select("losing_days", "trades", "profit")
    assert sorted(collect_tuples(groups)) == [(0, 2, 3), (1, 1, -1), (2, 1, 0)]


def test_performance_persistence_compares_only_consecutive_years(spark):
    exit_prices = {
        (1, 2019): 12,
        (2, 2019): 8,
        (1, 2020): 9,
        (2, 2020): 11,
        (1, 2022): 15,
        (2, 2022): 15,
    }
    trades = [
        sold(
            bought(1, 10, f"{year}-01-02", account_id=account, initial_stop_loss=9),
            price,
            f"{year}-06-01",
        )
        for (account, year), price in exit_prices.items()
    ]
    transitions = performance_persistence(
        make_dataframe(spark, trades), groups=2, min_trades=1
    )
    assert sorted(collect_tuples(transitions)) == [(1, 2, 1, 1), (2, 1, 1, 1)]
