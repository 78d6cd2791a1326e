"""Test that each audit detects an injected data quality issue. All rows and responses are synthetic test data."""

import datetime as dt

import pytest

from lotbook import schema
from lotbook.plans.quality.completeness import column_completeness
from lotbook.plans.quality.hindsight import hindsight_edits
from lotbook.plans.sheets.audits import sheet_freshness
from tests.support import OPEN_TRADE_SENTINEL, make_dataframe, collect_tuples


def test_freshness_reports_lag_after_repeated_fetch_failures(spark):
    ok_body = '{"values": [[], [1]]}'
    error_body = '{"error": {"code": 403}}'
    fetches = [
        (1, 1, error_body),
        (1, 2, ok_body),
        (1, 5, error_body),
        (1, 9, error_body),
        (2, 9, ok_body),
        (3, 4, None),
    ]
    pulls = [
        {
            "pull_id": i,
            "sheet_id": sheet_id,
            "fetched_at": dt.datetime(2022, 1, day),
            "body": body,
        }
        for i, (sheet_id, day, body) in enumerate(fetches)
    ]
    freshness_df = sheet_freshness(
        make_dataframe(spark, pulls * 2, schema.SHEET_PULLS)
    ).orderBy("sheet_id")
    result_df = freshness_df.select(
        "failed_pulls", "last_status", "failures_since", "days_behind"
    )
    assert collect_tuples(result_df) == [
        (3, "error", 2, 7),
        (0, "ok", 0, 0),
        (1, "unreadable", 1, None),
    ]


def test_completeness_detects_spike_in_missing_values(spark):
    missing_pct_by_date = {"2021-01-04": 5, "2021-02-01": 7, "2021-03-01": 60}
    trades = [
        {"entry_date": entry_date, "setup_rating": " " if i < missing_pct else "3"}
        for entry_date, missing_pct in missing_pct_by_date.items()
        for i in range(100)
    ]
    shifts_df = column_completeness(make_dataframe(spark, trades)).where(
        "abs(shift) > 4"
    )
    result_df = shifts_df.select(
        "entry_month", "column_name", "missing_share", "earlier_share"
    )
    assert collect_tuples(result_df) == [("2021-03", "setup_rating", 0.6, 0.06)]


def test_hindsight_reports_stop_loss_edits_only_after_trade_close(spark):
    trade = {
        "trade_id": 1,
        "share_amount": 10,
        "entry_price": 10,
        "initial_stop_loss": 7,
        "sell_datetime": OPEN_TRADE_SENTINEL,
    }
    closed = {"initial_stop_loss": 8, "sell_datetime": "2023-01-02"}
    changes = [
        {"initial_stop_loss": 8},
        closed,
        {**closed, "setup_chart": "note"},
        {**closed, "initial_stop_loss": 9},
    ]
    edits = [
        {
            **trade,
            **change,
            "edit_id": -day,
            "edited_at": dt.datetime(2023, 1, day),
            "edit_kind": "update",
        }
        for day, change in enumerate(changes, start=1)
    ]
    result_df = hindsight_edits(
        make_dataframe(spark, [trade]),
        make_dataframe(spark, edits * 2, schema.TRADE_EDITS),
    )
    assert collect_tuples(
        result_df.select("edit_id", "changed_columns", "risk_change")
    ) == [(-4, "initial_stop_loss", -10)]
