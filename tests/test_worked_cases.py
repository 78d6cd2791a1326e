"""Edge-case tests for ties, nulls and date boundaries, using hand-computed results rather than a reference query."""

import datetime as dt
import json
from collections import Counter

import pytest

from lotbook import schema
from lotbook.registry import named_jobs
from tests.support import (
    OPEN_TRADE_SENTINEL,
    make_arrow_table,
    collect_tuples,
    write_part,
)

BLANK_DATE_SENTINEL = dt.date(1899, 12, 30)


def day(day_number: int) -> dt.date:
    """Convert a day number to a date, where day 1 is 2021-01-01."""
    return dt.date(2020, 12, 31) + dt.timedelta(day_number)


def trade(
    trade_id: int | None,
    entry_day: int,
    exit_day: int | None,
    profit: int = 0,
    **columns,
) -> dict:
    """Build a trade row that defaults to one share bought at 100. The trade is open if `exit_day` is None."""
    row = {
        "trade_id": trade_id,
        "account_id": 1,
        "ticker": "A",
        "share_amount": 1,
        "entry_price": 100,
    }
    if exit_day is not None:
        row |= {
            "sell_shares_date_3": day(exit_day),
            "sell_shares_price_3": 100 + profit,
            "sell_shares_amount_3": 1,
        }
    return (
        row
        | {
            "entry_date": day(entry_day),
            "sell_datetime": (
                OPEN_TRADE_SENTINEL if exit_day is None else str(day(exit_day))
            ),
        }
        | columns
    )


def make_edit(edit_id: int, edit_day: int, kind: str = "update", **columns) -> dict:
    timestamps = {"edited_at": str(day(edit_day)), "received_at": str(day(edit_id))}
    return {
        "edit_id": edit_id,
        **timestamps,
        "edit_kind": kind,
        "trade_id": 1,
        "account_id": 1,
        **columns,
    }


@pytest.fixture
def result(cluster, tmp_path):
    """Return a function that writes the input tables, runs a job and collects the selected columns as a Counter."""

    def run_job(
        job_name: str, columns: str, *job_args, **tables: list[dict]
    ) -> Counter:
        for table_name, rows in tables.items():
            write_part(
                tmp_path, table_name, make_arrow_table(rows, schema.TABLES[table_name])
            )
        return Counter(
            collect_tuples(
                named_jobs()[job_name](cluster, str(tmp_path), *job_args).selectExpr(
                    *columns.split()
                )
            )
        )

    return run_job


def test_same_day_trades_share_win_rate_and_are_numbered_by_close_time_desc(result):
    trades = [
        trade(None, 1, 1, 5),
        trade(3, 1, 2, 5),
        trade(2, 1, 2),
        trade(9, 1, 2, -1, sell_datetime=None),
    ]
    trades.append(trade(4, 1, 3, 5, sell_shares_date_3=None))
    actual = result(
        "win_rate_per_trade",
        "trade_id row_num_in_window win_rate_cumulative win_rate_10_sma",
        trades=trades,
    )
    assert actual == Counter(
        [
            (None, 1, None, None),
            (9, 1, 33.3, 33.3),
            (2, 2, 33.3, 33.3),
            (3, 3, 33.3, 33.3),
            (4, 1, 50, 37.5),
        ]
    )


def test_versions_start_with_changes_and_end_with_changes_or_deletes(result):
    edits = [
        make_edit(2, 1),
        make_edit(1, 2),
        make_edit(3, 3, ticker=""),
        make_edit(4, 3, "delete"),
        make_edit(5, 4, "delete"),
        make_edit(6, 5, ticker=""),
    ]
    actual = result(
        "trade_version_history",
        "edit_id version_no day(valid_from) day(valid_to) is_current",
        trade_edits=edits * 2,
    )
    assert actual == Counter(
        [(2, 1, 1, 3, False), (3, 2, 3, 3, False), (6, 3, 5, None, True)]
    )


def test_snapshot_diff_compares_typed_values_in_fetch_order(result):
    def make_pull(pull_id: int, fetch_day: int, *records: list) -> dict:
        body = json.dumps({"values": [["No."], *records]}) if records else "<html>"
        return {
            "pull_id": pull_id,
            "sheet_id": 1,
            "account_id": 1,
            "fetched_at": str(day(fetch_day)),
            "body": body,
        }

    first_pull = make_pull(
        5, 1, [1, "x", "A", 10], [2], [3, "", "A"], ["", "", "no id"]
    )
    second_pull = make_pull(
        4, 3, [4], [2, "", "", 7], [1, "", "B"], ["1.0", "y", "A", "10.9"]
    )
    actual = result(
        "sheet_snapshot_diff",
        "trade_id previous_pull_id change_kind changed_columns",
        sheet_pulls=[first_pull, make_pull(6, 2), second_pull],
    )
    added = [(trade_id, None, "added", None) for trade_id in (1, 2, 3)]
    assert actual == Counter(
        [
            *added,
            (4, 5, "added", None),
            (3, 5, "removed", None),
            (2, 5, "changed", "ticker,share_amount"),
        ]
    )


def test_double_entries_cluster_transitively_at_exact_date_and_price_tolerances(result):
    matching_trades = [
        trade(7, 1, None),
        trade(5, 2, None, entry_price="100.5", ticker=" a"),
        trade(6, 3, None, entry_price="101"),
    ]
    unmatched_trades = [
        trade(8, 5, None, entry_price="101"),
        trade(9, 1, None, entry_price="99.5"),
        trade(4, 1, None, account_id=2),
    ]
    missing_key_trades = [
        trade(None, 4, None, entry_price="101"),
        trade(2, 1, None, ticker=""),
        trade(3, 1, None, ticker=""),
    ]
    actual = result(
        "double_entry_clusters",
        "*",
        trades=matching_trades + unmatched_trades * 2 + missing_key_trades,
    )
    assert actual == Counter([(5, 5, 3), (6, 5, 3), (7, 5, 3)])


def test_drawdown_ends_on_recovery_to_peak_and_reports_earliest_trough(result):
    trades = [
        trade(exit_day, 0, exit_day, profit)
        for exit_day, profit in enumerate([-3, 3, 5, -2, 1, -1], start=1)
    ]
    actual = result(
        "drawdown_episodes",
        "start_date sell_days depth trough_date recovery_date",
        trades=trades,
    )
    assert actual == Counter(
        [(day(1), 1, 3, day(1), day(2)), (day(4), 3, 2, day(4), None)]
    )


def test_streak_tiebreak_sorts_losses_first_and_null_ids_last(result):
    tied_trades = [
        trade(2, 1, 2, 5),
        trade(2, 1, 2, 0),
        trade(None, 1, 2, -1),
        trade(3, 1, 2, 1),
    ]
    ignored_trades = [
        trade(7, 1, None),
        trade(8, 1, 9, 5, sell_datetime=None),
        trade(9, 1, 9, 5, sell_datetime=str(BLANK_DATE_SENTINEL)),
    ]
    assert result(
        "win_loss_streaks",
        "*",
        trades=[trade(5, 1, 1, 1), *tied_trades, *ignored_trades],
    ) == Counter([(1, 5, 4, 2, 1, -1)])


def test_monthly_returns_fill_missing_months_reset_ytd_and_rank_ties_equally(result):
    trades = [
        trade(1, -9, 0, 4),
        trade(2, 1, 32, -1),
        trade(3, 1, 31, 0, account_id=2),
        trade(4, 1, 1, -2, account_id=3),
    ]
    assert result("account_monthly_return", "*", trades=trades) == Counter(
        [
            (1, "2020-12", 1, 4, 4, 4, 1),
            (1, "2021-01", 0, 0, 0, 4, 1),
            (1, "2021-02", 1, -1, -1, 3, 1),
            (2, "2021-01", 1, 0, 0, 0, 1),
            (3, "2021-01", 1, -2, -2, -2, 3),
        ]
    )


def test_sector_submission_is_effective_from_start_of_day(result):
    submission_rows = [
        (1, "02 23:59:59", "mines "),
        (3, "04 09:00", "Shops"),
        (2, "04 09:00", "Tools"),
        (4, "05 00:00", " "),
    ]
    submissions = [
        {
            "submission_id": submission_id,
            "submitted_at": f"2021-01-{day_and_time}",
            "ticker": " a",
            "sector": sector,
        }
        for submission_id, day_and_time, sector in submission_rows
    ]
    trades = [trade(entry_day, entry_day, None) for entry_day in (1, 2, 2, 4, 6)] + [
        trade(0, 9, None, entry_date=None)
    ]
    actual = result(
        "sector_at_entry",
        "trade_id submission_id sector",
        trades=trades,
        sector_submissions=submissions,
    )
    assert actual == Counter(
        [
            (0, None, None),
            (1, None, None),
            *[(2, 1, "mines")] * 2,
            (4, 3, "Shops"),
            (6, 3, "Shops"),
        ]
    )


def test_sector_concentration_includes_positions_exiting_at_month_end(result):
    sectors = [{"stock_id": 1, "ticker": "A", "sector": "zinc", "industry": "ore"}]
    trades = [
        trade(1, 1, 31),
        trade(2, 31, None, ticker=None),
        trade(3, 1, 30),
        trade(4, 60, 90, share_amount=3),
    ]
    actual = result(
        "sector_concentration_month_end", "*", trades=trades, stock_sectors=sectors
    )
    assert actual == Counter(
        [(1, day(31), 2, 200, "unknown", 0.5), (1, day(90), 2, 400, "zinc", 0.75)]
    )


def test_holding_spells_merge_overlapping_but_not_adjacent_intervals(result):
    trades = [
        trade(1, 1, 9, 1),
        trade(2, 2, 3, 2),
        trade(3, 9, 10, 4),
        trade(4, 11, 11, 8),
        trade(5, 1, None),
        trade(6, 11, 10),
    ]
    actual = result(
        "holding_spells", "start_date end_date trades profit", trades=trades
    )
    assert actual == Counter([(day(1), day(10), 3, 7), (day(11), day(11), 1, 8)])


def test_rebuy_window_is_one_to_thirty_days_after_loss(result):
    losing_trade = trade(1, 1, 2, -5)
    later_trades = [
        trade(2, 2, 2, 1),
        trade(3, 3, None),
        trade(4, 32, 32, 4),
        trade(5, 33, 33, -8),
        trade(6, 4, 4, 16, ticker="B"),
    ]
    actual = result(
        "rebuys_after_loss",
        "trade_id loss rebuys first_rebuy_date rebuy_profit",
        trades=[losing_trade, losing_trade, *later_trades],
    )
    assert actual == Counter([(1, -5, 2, day(3), 4)] * 2)


def test_survival_curve_censors_open_trades_at_cutoff(result):
    trades = [
        trade(1, 1, 1),
        trade(2, 1, 3),
        trade(3, 8, None),
        trade(4, 9, None),
        trade(5, 11, None),
        trade(6, 3, 1),
    ]
    actual = result("holding_time_survival", "*", "2021-01-10", trades=trades)
    assert {row[:4]: row[4] for row in actual} == pytest.approx(
        {(None, 0, 4, 1): 0.75, (None, 2, 2, 1): 0.375}
    )


def test_rule_violations_trigger_at_boundaries_and_ignore_nulls(result):
    trades = [
        trade(1, 1, 1, initial_stop_loss=100),
        trade(2, 1, 1, share_amount=0),
        trade(3, 1, 1, share_amount=2, sell_shares_price_1=5),
        trade(4, 2, 1, sell_datetime="2021-01-02"),
        trade(5, 2, 2, sell_shares_date_3=BLANK_DATE_SENTINEL),
        trade(
            6,
            1,
            1,
            sell_datetime=None,
            share_amount=None,
            sell_shares_date_1=BLANK_DATE_SENTINEL,
        ),
    ]
    expected_violations = {
        1: ["stop_not_below_entry"],
        2: ["shares_not_positive", "oversold"],
        3: ["closed_with_shares_left", "half_filled_leg"],
        4: ["sold_before_entry", "close_day_mismatch"],
        5: ["closed_without_exit_date"],
    }
    actual = result("trade_rule_violations", "trade_id rule_name", trades=trades)
    assert actual == Counter(
        (trade_id, rule)
        for trade_id, rules in expected_violations.items()
        for rule in rules
    )


def test_holdings_reflect_end_of_day_positions(result):
    sell_legs = {
        "sell_shares_amount_1": 2,
        "sell_shares_date_1": day(5),
        "sell_shares_amount_2": 4,
        "sell_shares_date_2": BLANK_DATE_SENTINEL,
    }
    trades = [
        trade(1, 1, 5),
        trade(2, 5, 6, share_amount=10, **sell_legs),
        trade(3, 6, None),
        trade(4, 2, None),
    ]
    actual = result(
        "holdings_at_date",
        "open_trades shares_left cost oldest_entry",
        "2021-01-05",
        trades=trades,
    )
    assert actual == Counter([(2, 9, 900, day(2))])


def test_trades_as_of_applies_only_edits_received_by_cutoff(result):
    trades = [
        trade(1, 1, None),
        trade(1, 2, None),
        trade(2, 1, None),
        trade(None, 1, None),
    ]
    edits = [
        make_edit(3, 3, ticker="LATER"),
        make_edit(4, 1, ticker="EARLIER"),
        make_edit(5, 2, "delete", trade_id=2),
        make_edit(6, 4, "delete"),
    ]
    actual = result(
        "trades_as_of",
        "trade_id ticker",
        "2021-01-05",
        trades=trades,
        trade_edits=edits,
    )
    assert actual == Counter([(1, "LATER"), (None, "A")])
