"""Tests for models against reference solutions and held-out trades."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, when

from lotbook.models.internal_return import account_internal_return
from lotbook.models.linear import LinearModel
from lotbook.models.optimal_risk import growth_optimal_risk
from lotbook.models.rating_imputation import setup_rating_imputation
from lotbook.models.regression import risk_reward_regression
from lotbook.models.styles import account_style_clusters
from lotbook.models.unusual import unusual_trade_scores
from lotbook.models.win_probability import score_trades, win_probability_model
from lotbook.sources.datasets import read_trades
from tests.support import (
    assert_tables_equal,
    collect_dicts,
    make_dataframe,
    query_trade_figures,
    collect_tuples,
)

SPLIT_DATE = "2022-01-01"
ENTRY_DATE = dt.date(2021, 1, 4)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def held(account_id: int, days: int, price, **columns) -> dict:
    """Build a trade row for one share bought at 10 and sold at `price` after `days` days."""
    sale = {
        "sell_shares_price_3": price,
        "sell_shares_amount_3": 1,
        "sell_shares_date_3": ENTRY_DATE + dt.timedelta(days),
    }
    return {
        "account_id": account_id,
        "entry_date": ENTRY_DATE,
        "entry_price": 10,
        "share_amount": 1,
        **sale,
        **columns,
    }


def test_irr_discounts_sale_proceeds_to_cost(spark, data_dir):
    accounts = query_trade_figures(
        data_dir,
        """
        SELECT account_id, count(*), sum(entry_price::DECIMAL(20, 4) * sell_amount), sum(sell_price * sell_amount),
            list([sell_price::DOUBLE * sell_amount, greatest(sell_date - entered, 1)])
        FROM trade_legs WHERE sell_price > 0 AND sell_amount > 0 AND entry_price > 0 AND sell_date >= entered
        GROUP BY ALL ORDER BY ALL
        """,
    )
    actual = sorted(
        collect_tuples(account_internal_return(read_trades(spark, data_dir)))
    )
    assert [row[:4] for row in actual] == [row[:4] for row in accounts]
    for (_, _, cost, _, sales), (*_, growth) in zip(accounts, actual):
        assert sum(amount / growth**days for amount, days in sales) == pytest.approx(
            float(cost), rel=1e-10
        )


def test_irr_handles_extreme_values(spark):
    rows = [
        held(1, 0, "9999", entry_price="0.0001"),
        held(2, 1, "0.0001", entry_price="9999"),
        held(2, 2_000_000, "0.0001", entry_price="9999"),
        held(3, 5, 12),
        held(3, 500, 8),
        held(4, 9, "9999", entry_price="9999", sell_shares_amount_3=2**31 - 1),
        held(4, 9, "10.0001"),
    ]
    growth = dict(
        collect_tuples(
            account_internal_return(make_dataframe(spark, rows)).select(
                "account_id", "daily_growth"
            )
        )
    )
    assert growth[1] == pytest.approx(9999e4)
    assert 0.0001 / growth[2] + 0.0001 / growth[2] ** 2_000_000 == pytest.approx(
        2 * 9999, rel=1e-6
    )
    assert growth[3] == 1 and growth[4] > 1


def test_optimal_risk_matches_kelly_fraction(spark):
    exit_prices = {
        1: [12, 12, 12, 8, 8],
        2: [14, 8],
        3: [12, 8],
        4: [11, 12],
        5: [10],
        6: [30] * 30 + [2],
    }
    rows = [
        held(account, 1, price, initial_stop_loss=8)
        for account, prices in exit_prices.items()
        for price in prices
    ]
    best_fractions = dict(
        collect_tuples(
            growth_optimal_risk(make_dataframe(spark, rows)).select(
                "account_id", col("best_fraction").cast("double")
            )
        )
    )
    assert best_fractions == {1: 0.2, 2: 0.25, 3: 0, 4: 1, 5: 0, 6: 0.2387}


def test_regression_matches_numpy_least_squares(spark, data_dir):
    rows = query_trade_figures(
        data_dir,
        """
        SELECT 1, rating, (entry_price - initial_stop_loss) / initial_stop_loss / adr_percent,
            ln(market_cap), risk_reward
        FROM trade_figures
        WHERE closed AND rating > 0 AND money_at_risk > 0
            AND initial_stop_loss > 0 AND adr_percent > 0 AND market_cap > 0
        """,
    )
    features = np.array(rows)[:, :-1]
    target = np.array(rows)[:, -1]
    coefficients, rss, *_ = np.linalg.lstsq(features, target, rcond=None)
    standard_errors = np.sqrt(
        rss / (len(rows) - 4) * np.diag(np.linalg.inv(features.T @ features))
    )
    actual = collect_dicts(risk_reward_regression(read_trades(spark, data_dir)))
    assert [row["term"] for row in actual] == [
        "intercept",
        "rating",
        "stop_width",
        "log_market_cap",
    ]
    assert [row["coefficient"] for row in actual] == pytest.approx(
        coefficients, rel=1e-8
    )
    assert [row["standard_error"] for row in actual] == pytest.approx(
        standard_errors, rel=1e-8
    )
    assert {row["trades"] for row in actual} == {len(rows)}


@pytest.mark.parametrize(
    "ratings, caps",
    [
        ("", []),
        ("1234", [1, 5, 2, 9]),
        ("333333", [1, 5, 2, 9, 4, 7]),
        ("123412", [2, 4, 8, 16, 2, 4]),
    ],
)
def test_regression_returns_null_for_insufficient_or_collinear_data(
    spark, ratings, caps
):
    rows = [
        held(
            1,
            1,
            7 + i * i,
            initial_stop_loss=9 - i,
            adr_percent="0.05",
            setup_rating=rating,
            market_cap=cap,
        )
        for i, (rating, cap) in enumerate(zip(ratings, caps))
    ]
    assert (
        collect_tuples(risk_reward_regression(make_dataframe(spark, rows)).drop("term"))
        == [(None, None, len(rows))] * 4
    )


def test_accounts_are_assigned_to_nearest_centroid(spark, data_dir):
    expected_features = query_trade_figures(
        data_dir,
        """
        SELECT account_id, avg(ln(1 + (exited - entered))), avg(portfolio_risk),
            avg(coalesce(sell_shares_amount_1 > 0, false)::INT)
        FROM trade_figures WHERE closed AND entered <= exited AND portfolio_risk IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
    )
    actual = np.array(
        sorted(collect_tuples(account_style_clusters(read_trades(spark, data_dir))))
    )
    assert actual[:, :4] == pytest.approx(np.array(expected_features), rel=1e-12)
    points = actual[:, 1:4] / actual[:, 1:4].std(axis=0)
    styles = actual[:, 4]
    assert list(dict.fromkeys(styles)) == [1, 2, 3, 4]
    centroids = np.array(
        [points[styles == style].mean(axis=0) for style in (1, 2, 3, 4)]
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1) + 1
            == styles
        )
        >= 0.98
    )


@pytest.mark.parametrize(
    "days, styles",
    [
        ([], []),
        ([3, 3], [1, 1]),
        ([3, 9, 3], [1, 2, 1]),
        ([1, 1, 1, 2, 900, 3], [1, 1, 1, 2, 3, 4]),
    ],
)
def test_small_inputs_produce_one_cluster_per_distinct_point(spark, days, styles):
    rows = [
        held(account, n, 10, portfolio_risk="0.01")
        for account, n in enumerate(days)
        for _ in range(account + 1)
    ]
    assert [
        row[-1]
        for row in sorted(
            collect_tuples(account_style_clusters(make_dataframe(spark, rows)))
        )
    ] == styles


def test_win_model_beats_baseline_on_holdout(spark, sample_dir, tmp_path):
    trades = read_trades(spark, sample_dir)
    scored = win_probability_model(trades, SPLIT_DATE, str(tmp_path))
    train_filter = (
        f"closed AND entry_date < '{SPLIT_DATE}' AND sell_datetime < '{SPLIT_DATE}'"
    )
    ((base_rate,),) = query_trade_figures(
        sample_dir,
        f"SELECT avg((profit > 0)::INT) FROM trade_figures WHERE {train_filter}",
    )
    labeled = collect_tuples(
        scored.dropna(subset="won").select("won", "win_probability")
    )
    log_loss = -np.mean(
        [
            math.log(probability if won else 1 - probability)
            for won, probability in labeled
        ]
    )
    baseline_loss = -np.mean(
        [math.log(base_rate if won else 1 - base_rate) for won, _ in labeled]
    )
    assert log_loss < baseline_loss
    report = spark.read.parquet(f"{tmp_path}/report")
    assert collect_tuples(report) == [
        pytest.approx(("Log loss", len(labeled), log_loss, baseline_loss))
    ]

    holdout = trades.where(col("entry_date") >= SPLIT_DATE)
    model = LinearModel.load(spark, f"{tmp_path}/model")
    leakage_columns = [
        name
        for name in trades.columns
        if name.startswith(("sell_", "trello_", "trade_id"))
    ]
    masked = holdout.withColumns(
        {name: lit(None).cast(trades.schema[name].dataType) for name in leakage_columns}
    )
    assert_tables_equal(
        score_trades(masked, model).select("win_probability"),
        scored.select("win_probability"),
    )


@pytest.mark.parametrize(
    "training, lowest, highest",
    [([], 0.5, 0.5), ([12, 12], 0.5, 1 - 1e-9), ([12, 8], 1e-9, 1 - 1e-9)],
)
def test_win_model_handles_minimal_training_data(
    spark, tmp_path, training, lowest, highest
):
    rows = [held(1, 1, price, sell_datetime="2021-02-01") for price in training]
    rows += [
        {"entry_date": SPLIT_DATE},
        {
            "entry_date": SPLIT_DATE,
            "entry_price": -1,
            "initial_stop_loss": 0,
            "adr_percent": 0,
        },
    ]
    probabilities = collect_tuples(
        win_probability_model(
            make_dataframe(spark, rows), SPLIT_DATE, str(tmp_path)
        ).select("win_probability")
    )
    assert len(probabilities) == 2 and all(
        lowest <= probability <= highest for (probability,) in probabilities
    )


def test_imputation_beats_mean_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    trades = read_trades(spark, sample_dir)
    scored = setup_rating_imputation(trades, SPLIT_DATE, f"{tmp_path}/one")
    train_query = f"SELECT avg(rating), count(rating) FROM trade_figures WHERE entry_date < '{SPLIT_DATE}'"
    ((train_mean, train_count),) = query_trade_figures(sample_dir, train_query)
    rows = collect_tuples(scored.select("rating", "predicted_rating"))
    assert len(rows) == trades.count() - train_count and all(
        1 <= predicted <= 5 for _, predicted in rows
    )
    rating, predicted = np.array([row for row in rows if row[0]]).T
    mse_values = np.mean((rating - predicted) ** 2), np.mean((rating - train_mean) ** 2)
    assert mse_values[0] < mse_values[1]
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/one/report").select("model", "baseline")
    ) == [pytest.approx(mse_values)]

    masked = trades.withColumn(
        "setup_rating", when(col("entry_date") < SPLIT_DATE, col("setup_rating"))
    )
    assert_tables_equal(
        setup_rating_imputation(masked, SPLIT_DATE, f"{tmp_path}/other").drop("rating"),
        scored.drop("rating"),
    )


@pytest.mark.parametrize(
    "training, expected",
    [([], 3), ([{"entry_date": ENTRY_DATE, "setup_rating": "5"}], 5)],
)
def test_imputation_handles_minimal_training_data(spark, tmp_path, training, expected):
    rows = [{"account_id": 1, **row} for row in [*training, {}, {"setup_rating": "2"}]]
    scored = setup_rating_imputation(
        make_dataframe(spark, rows), SPLIT_DATE, str(tmp_path)
    )
    assert collect_tuples(scored.select("predicted_rating")) == [(expected,)] * 2


def test_injected_outliers_score_highest_within_account(spark):
    rng = random.Random(0)

    def make_typical_trade(account: int, **columns) -> dict:
        defaults = {
            "share_amount": rng.randint(80, 120) * account,
            "initial_stop_loss": rng.randint(940, 960) / 100,
        }
        return held(
            account,
            rng.randint(3, 6),
            11,
            **{**defaults, "ticker": rng.choice("AB"), **columns},
        )

    outliers = {
        "size": make_typical_trade(1, trade_id=1, share_amount=10_000),
        "stop": make_typical_trade(1, trade_id=2, initial_stop_loss=5),
        "stock": make_typical_trade(100, trade_id=3, ticker="Z"),
        "holding_time": make_typical_trade(
            100, trade_id=4, sell_shares_date_3="2021-12-01"
        ),
    }
    rows = [make_typical_trade(account) for account in (1, 100) for _ in range(60)]
    rows += [*outliers.values(), make_typical_trade(7), {"account_id": 1}]
    scores = collect_dicts(
        unusual_trade_scores(make_dataframe(spark, rows)).orderBy(desc("unusual_score"))
    )
    top_ids_by_reason = {row["main_reason"]: row["trade_id"] for row in scores[:4]}
    assert top_ids_by_reason == {
        reason: row["trade_id"] for reason, row in outliers.items()
    }
    assert len(scores) == len(rows) and [
        row["unusual_score"] for row in scores[-2:]
    ] == [None, None]


def test_anomaly_scores_use_leave_one_out_statistics(spark):
    shares = [10, 20, 15, 400]
    rows = [
        held(1, 1, 11, trade_id=i, share_amount=count) for i, count in enumerate(shares)
    ]
    log_sizes = np.log(shares)
    variance = (3 * log_sizes[:3].var() + 5 * log_sizes.var(ddof=1)) / (2 + 5)
    expected = (log_sizes[3] - log_sizes[:3].mean()) / math.sqrt(variance * (1 + 1 / 3))
    scores = unusual_trade_scores(make_dataframe(spark, rows))
    assert collect_tuples(scores.where("trade_id = 3").select("size_score")) == [
        pytest.approx((expected,))
    ]


def test_solvers_raise_on_non_convergence(spark, odd_dir, tmp_path, monkeypatch):
    trades = read_trades(spark, odd_dir)
    for limit in (
        "internal_return.MAX_STEPS",
        "win_probability.MAX_ITERATIONS",
        "styles.MAX_ITERATIONS",
        "styles.FIT_ATTEMPTS",
    ):
        monkeypatch.setattr(f"lotbook.models.{limit}", 1)
    for solver in (account_internal_return, account_style_clusters):
        with pytest.raises(Exception, match="did not converge"):
            solver(trades).collect()
    with pytest.raises(ArithmeticError, match="did not converge"):
        win_probability_model(trades, "2021-12-01", str(tmp_path))
