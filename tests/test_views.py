"""Check the standard views against hand-calculated expected values."""

import datetime as dt
import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from lotbook.plans.accounts.reviews import missing_reviews
from lotbook.plans.holdings.positions import tickers_at_date
from lotbook.plans.views.catalog import VIEW_NAMES, create_views, drop_views
from lotbook.plans.views.enriched import enriched_trades
from lotbook.plans.views.returns import monthly_return, price_group_summary
from lotbook.plans.views.win_rates import (
    win_rate_by_entry_weekday,
    win_rate_by_entry_weekday_closed,
    win_rate_cumulative,
)
from tests.support import OPEN_TRADE_SENTINEL, make_dataframe, collect_tuples


def make_trade_with_profit(profit: int, **columns) -> dict:
    return {
        "entry_price": 10,
        "sell_shares_price_3": 10 + profit,
        "sell_shares_amount_3": 1,
        **columns,
    }


@pytest.fixture
def enriched(spark):
    return lambda *rows: enriched_trades(make_dataframe(spark, list(rows)))


def test_each_leg_is_independently_rounded_half_away_from_zero(enriched):
    legs = {
        f"sell_shares_price_{leg}": price
        for leg, price in ((1, "10.5"), (2, "10.5"), (3, "9.5"))
    }
    legs |= {
        f"sell_shares_amount_{leg}": amount for leg, amount in ((1, 1), (2, 3), (3, 5))
    }
    trade = {
        "entry_price": 10,
        "initial_stop_loss": "9.5",
        "share_amount": 9,
        "adr_percent": "0.04",
        **legs,
    }
    actual_df = enriched(trade).select(
        *(
            "partial_profit_1",
            "partial_profit_2",
            "partial_profit_3",
            "profit_total",
            "money_at_risk",
        ),
        *("purchase_price_total", "stop_loss_distance", "sl_dist_adr_ratio"),
    )
    assert collect_tuples(actual_df) == [(1, 2, -3, 0, 5, 90, 0.053, 1.32)]


def _round_half_up(value: Fraction, scale: int = 0) -> Fraction:
    magnitude = Fraction(math.floor(abs(value) * 10**scale + Fraction(1, 2)), 10**scale)
    return magnitude if value > 0 else -magnitude


def test_metrics_are_exact_across_full_input_range(enriched):
    rng = random.Random(0)

    def generate_decimal() -> Decimal:
        unscaled = rng.choice(
            [1, 10**8 - 1, rng.randrange(1, 10**8), rng.randrange(1, 400) * 125]
        )
        return Decimal(rng.choice([unscaled, -unscaled])) / 10**4

    def compute_expected(
        entry_price: Fraction,
        stop_loss: Fraction,
        daily_range: Fraction,
        shares: Fraction,
    ) -> tuple:
        distance = (entry_price - stop_loss) / stop_loss
        ratios = float(_round_half_up(distance, 3)), float(
            _round_half_up(distance / daily_range, 2)
        )
        return (
            _round_half_up(entry_price * shares),
            _round_half_up((entry_price - stop_loss) * shares),
            *ratios,
        )

    input_columns = ("entry_price", "initial_stop_loss", "adr_percent", "share_amount")
    inputs = [
        (
            generate_decimal(),
            generate_decimal(),
            generate_decimal(),
            rng.choice([4, 40, 5000, 2**31 - 1, -(2**31)]),
        )
        for _ in range(5000)
    ]
    enriched_df = enriched(*(dict(zip(input_columns, values)) for values in inputs))
    metrics_df = enriched_df.select(
        "purchase_price_total",
        "money_at_risk",
        "stop_loss_distance",
        "sl_dist_adr_ratio",
    )
    assert collect_tuples(metrics_df) == [
        compute_expected(*map(Fraction, values)) for values in inputs
    ]


def test_null_sell_price_defaults_to_zero_without_affecting_profit(enriched):
    actual_df = enriched({"entry_price": 10, "sell_shares_amount_1": 4})
    assert collect_tuples(
        actual_df.select("sell_shares_price_1", "profit_total", "position_open")
    ) == [(0, 0, False)]


def test_division_by_zero_returns_null(enriched):
    actual_df = enriched(
        make_trade_with_profit(5, initial_stop_loss=0, share_amount=0, adr_percent=0)
    )
    assert collect_tuples(
        actual_df.select("stop_loss_distance", "sl_dist_adr_ratio", "risk_reward_ratio")
    ) == [(None, None, None)]


def test_market_cap_groups_have_inclusive_lower_bounds(enriched):
    actual_df = enriched(
        *({"market_cap": cap} for cap in ("0.2999", "0.3", 2, 10, 200, None))
    ).select("cap_group")
    assert [name for (name,) in collect_tuples(actual_df)] == [
        "Micro Cap",
        "Small Cap",
        "Mid Cap",
        "Large Cap",
        "Mega Cap",
        None,
    ]


def test_monthly_return_includes_null_close_times_and_excludes_open_trades(enriched):
    closes = [
        (1, "2021-11-30 23:59:59"),
        (2, "2021-11-01"),
        (4, None),
        (8, OPEN_TRADE_SENTINEL),
        (16, "1970-01-02"),
    ]
    monthly_df = monthly_return(
        enriched(
            *(
                make_trade_with_profit(profit, sell_datetime=close_time)
                for profit, close_time in closes
            )
        )
    )
    assert dict(collect_tuples(monthly_df)) == {"2021-11": 3, None: 4, "1970-01": 16}


def test_moving_average_window_uses_exit_days_not_calendar_days(enriched):
    exit_dates = [dt.date(2021, month, 1) for month in range(1, 12)]
    rows = [
        make_trade_with_profit(
            int(day.month == 1), trade_id=day.month, sell_shares_date_3=day
        )
        for day in exit_dates
    ]
    rates_df = (
        win_rate_cumulative(enriched(*rows))
        .orderBy("trade_id")
        .select("win_rate_cumulative", "win_rate_10_sma")
    )
    assert collect_tuples(rates_df)[:3] + collect_tuples(rates_df)[-2:] == [
        (100, 100),
        (50, 75),
        (33.3, 61.1),
        (10, 29.3),
        (9.1, 20.2),
    ]


def test_weekday_is_excluded_while_its_first_trade_is_open(enriched):
    sunday, monday = "2021-11-07", "2021-11-08"
    enriched_df = enriched(
        make_trade_with_profit(
            1, trade_id=1, entry_date=sunday, sell_datetime=OPEN_TRADE_SENTINEL
        ),
        make_trade_with_profit(1, trade_id=2, entry_date=sunday),
        make_trade_with_profit(0, trade_id=3, entry_date=monday),
        make_trade_with_profit(
            1, trade_id=4, entry_date=monday, sell_datetime=OPEN_TRADE_SENTINEL
        ),
    )
    assert collect_tuples(win_rate_by_entry_weekday(enriched_df)) == [
        (1, 2, 50, 1, "Monday")
    ]
    assert sorted(collect_tuples(win_rate_by_entry_weekday_closed(enriched_df))) == [
        (0, 1, 0, 1, "Monday"),
        (1, 1, 100, 0, "Sunday"),
    ]


def test_common_queries_accept_parameters(spark):
    position = {
        "ticker": "",
        "entry_date": "2020-02-01",
        "sell_shares_date_3": "2020-02-03",
    }
    trades_df = make_dataframe(
        spark,
        [
            make_trade_with_profit(1, **position, trello_trade_review=review_flag)
            for review_flag in ("yes", "Yes", None)
        ],
    )
    assert collect_tuples(
        missing_reviews(trades_df, dt.date(2020, 2, 1), "2020-02-01").select(
            "trello_trade_review"
        )
    ) == [("Yes",)]
    assert [
        collect_tuples(tickers_at_date(trades_df, f"2020-02-0{day}")) for day in (3, 4)
    ] == [[(3,)], [(0,)]]
    assert collect_tuples(
        price_group_summary(enriched_trades(trades_df), threshold=25)
    ) == [("less than 25$", 3, 3, None)]


def test_invalid_date_is_rejected_before_any_job_runs(spark):
    with pytest.raises(ValueError, match="08.11.2021"):
        tickers_at_date(make_dataframe(spark, []), "08.11.2021")


def test_views_are_replaced_by_name(cluster):
    for profit in (1, 2):
        create_views(make_dataframe(cluster, [make_trade_with_profit(profit)]))
        assert collect_tuples(
            cluster.sql("SELECT sum_profit_per_month FROM monthly_return")
        ) == [(profit,)]
    drop_views(cluster)
    assert not any(map(cluster.catalog.tableExists, VIEW_NAMES))
