"""Tests for approximate aggregations and sampling against exact results."""

import bisect
import math
from collections import defaultdict

import numpy as np
import pytest

from lotbook.jobs.activity import run_approx_active_accounts
from lotbook.models.expectancy import expectancy_confidence_interval
from lotbook.plans.accounts.reviews import review_sample
from lotbook.plans.breakdowns.risk_reward import (
    PERCENTILES,
    run_approx_risk_reward_quantiles,
)
from lotbook.sources.datasets import read_trades
from tests.support import (
    assert_tables_equal,
    make_dataframe,
    query_trade_figures,
    collect_tuples,
)


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_accounts_are_within_tolerance(spark, data_dir):
    exact = query_trade_figures(
        data_dir,
        """
        SELECT period, count(*), count(DISTINCT account_id), count(DISTINCT symbol),
            count(DISTINCT (account_id, symbol))
        FROM (
            SELECT *, unnest([strftime(entered, '%Y-%m'), strftime(entered, '%Y'), 'all']) AS period FROM trade_figures
        )
        WHERE symbol IS NOT NULL AND entered IS NOT NULL GROUP BY period ORDER BY period
        """,
    )
    estimated = sorted(collect_tuples(run_approx_active_accounts(spark, data_dir)))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2:] for row in estimated] == [
        pytest.approx(row[2:], rel=0.05, abs=2) for row in exact
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    base_query = (
        "SELECT cap_group, list(risk_reward ORDER BY risk_reward) FROM trade_figures"
    )
    exact = dict(
        query_trade_figures(
            data_dir, f"{base_query} WHERE closed AND money_at_risk > 0 GROUP BY ALL"
        )
    )
    actual = collect_tuples(run_approx_risk_reward_quantiles(spark, data_dir))
    assert {group: count for group, count, *_ in actual} == {
        group: len(values) for group, values in exact.items()
    }
    for group, count, *quantiles in actual:
        for percentile, value in zip(PERCENTILES, quantiles):
            min_rank = bisect.bisect_left(exact[group], value) + 1
            max_rank = bisect.bisect_right(exact[group], value)
            tolerance = 0.002 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= count * percentile / 100
                <= max_rank + tolerance
            )


def test_review_sample_is_unbiased(spark, data_dir):
    candidates = dict(
        query_trade_figures(
            data_dir,
            """
            SELECT account_id, list(DISTINCT trade_id ORDER BY trade_id) FROM trade_figures
            WHERE closed AND trade_id IS NOT NULL AND trello_trade_review IS DISTINCT FROM 'yes' GROUP BY ALL
            """,
        )
    )
    sampled, ranks = defaultdict(list), []
    for account, draw_no, trade_id, count in sorted(
        collect_tuples(review_sample(read_trades(spark, data_dir)))
    ):
        sampled[account].append(trade_id)
        assert (draw_no, count) == (len(sampled[account]), len(candidates[account]))
        ranks += [(candidates[account].index(trade_id) + 0.5) / count] * (count > 5)
    for account, ids in candidates.items():
        assert sampled[account] == sorted(set(sampled[account]) & set(ids)) and len(
            sampled[account]
        ) == min(len(ids), 5)
    assert not ranks or abs(np.mean(ranks) - 0.5) <= 1.5 / math.sqrt(len(ranks))


def test_review_sample_depends_on_seed_not_partitioning_or_duplicates(
    spark, sample_dir
):
    trades = read_trades(spark, sample_dir)
    assert_tables_equal(
        review_sample(trades.union(trades).repartition(5), seed=3),
        review_sample(trades, seed=3),
    )
    assert set(collect_tuples(review_sample(trades, seed=4))) != set(
        collect_tuples(review_sample(trades, seed=3))
    )


@pytest.mark.parametrize("values_per_slice", [20, 4096])
def test_confidence_interval_matches_reference_bootstrap(
    spark, data_dir, values_per_slice
):
    base_query = "SELECT rating, list(risk_reward) FROM trade_figures WHERE closed AND money_at_risk > 0 AND rating > 0"
    exact = {
        rating: np.array(values)
        for rating, values in query_trade_figures(
            data_dir, f"{base_query} GROUP BY ALL"
        )
    }
    actual = collect_tuples(
        expectancy_confidence_interval(
            read_trades(spark, data_dir), values_per_slice=values_per_slice
        )
    )
    assert {rating: count for rating, count, *_ in actual} == {
        rating: len(values) for rating, values in exact.items()
    }
    rng = np.random.default_rng(0)
    for rating, count, expectancy, lower, upper in actual:
        means = [rng.choice(exact[rating], count).mean() for _ in range(5000)]
        limits = np.quantile(means, [0.003, 0.07, 0.93, 0.997])
        assert expectancy == pytest.approx(exact[rating].mean())
        assert limits[0] <= lower <= limits[1] and limits[2] <= upper <= limits[3]


def test_confidence_bounds_equal_observed_values_for_tiny_samples(spark):
    base_trade = {
        "entry_price": 10,
        "initial_stop_loss": 7,
        "share_amount": 1,
        "sell_shares_amount_3": 1,
    }
    sales = (("1", 11), ("2", 7), ("2", 16))
    rows = [
        {**base_trade, "setup_rating": rating, "sell_shares_price_3": price}
        for rating, price in sales
    ]
    actual = expectancy_confidence_interval(make_dataframe(spark, rows)).select(
        "rating", "lower_bound", "upper_bound"
    )
    assert sorted(collect_tuples(actual)) == [(1, 1 / 3, 1 / 3), (2, -1, 2)]


def test_same_seed_gives_same_bounds_regardless_of_row_order(spark, sample_dir):
    trades = read_trades(spark, sample_dir)
    original, repartitioned = (
        sorted(
            collect_tuples(
                expectancy_confidence_interval(df, seed=5, values_per_slice=300)
            )
        )
        for df in (trades, trades.repartition(7))
    )
    assert original == repartitioned and max(row[1] for row in original) > 1000
