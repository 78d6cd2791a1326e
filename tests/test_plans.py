"""Check that common queries keep the physical plans that make them efficient on a large trade log."""

import re

import pytest

from lotbook.jobs.archive import filter_to_partition
from lotbook.jobs.edits import trade_version_history
from lotbook.registry import named_jobs
from lotbook.sources.datasets import read_table, read_trades
from lotbook.sources.responses import extract_pull_records


@pytest.fixture
def plan_of(cluster, odd_dir, capsys):
    def explain(job: str) -> str:
        named_jobs()[job](cluster, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, shuffles",
    [
        ("enriched_trades", 0),
        ("missing_reviews", 0),
        ("sell_legs", 0),
        ("trades_with_sector", 0),
        ("typed_sheet_rows", 1),
        ("sheet_pull_records", 1),
        ("monthly_return", 1),
        ("win_rate_by_entry_weekday", 1),
        ("win_rate_cumulative", 2),
        ("fifo_lot_matches", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_cross_joins(
    plan_of, job, shuffles
):
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(job), re.MULTILINE)
    assert operators.count("Exchange") == shuffles
    assert not any(
        re.search("Python|Cartesian|NestedLoop", operator) for operator in operators
    )


@pytest.mark.parametrize("job", ["missing_reviews", "tickers_at_date"])
def test_date_filters_are_pushed_down(plan_of, job):
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(entry_date,", plan_of(job))


@pytest.mark.parametrize(
    "job",
    ["monthly_return", "win_rate_cumulative", "price_group_summary", "tickers_per_day"],
)
def test_summaries_prune_large_text_column(plan_of, job):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(job))
    assert "setup_chart" not in read_schema


def test_pulls_are_filtered_before_bodies_are_shuffled(cluster, odd_dir, capsys):
    pulls_df = read_table(cluster, odd_dir, "sheet_pulls")
    extract_pull_records(
        pulls_df, pulls_df.where("pull_id < 3").select("pull_id")
    ).explain("formatted")
    operators = re.findall(r"^\(\d+\) (\w+)", capsys.readouterr().out, re.MULTILINE)
    assert operators.count("Exchange") == 1 and operators.index(
        "BroadcastHashJoin"
    ) < operators.index("Exchange")


def test_backfill_pushes_down_month_filter(cluster, odd_dir, capsys):
    filter_to_partition(read_trades(cluster, odd_dir), "2021-12").explain("formatted")
    pushdown_pattern = r"PushedFilters: .*GreaterThanOrEqual\(sell_datetime,2021-12-01.*LessThan\(sell_datetime,2022-01-01"
    assert re.search(pushdown_pattern, capsys.readouterr().out)


def test_version_history_shuffles_large_text_column_once(cluster, odd_dir, capsys):
    trade_version_history(read_table(cluster, odd_dir, "trade_edits")).explain(
        "formatted"
    )
    assert (
        len(re.findall(r"\) Exchange\nInput .*setup_chart", capsys.readouterr().out))
        == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("best_and_worst_trades"))
