"""Tests for batch job side outputs, failure recovery and idempotency."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull, lit

from lotbook import schema
from lotbook.jobs.archive import (
    summarize_archive,
    backfill_month,
    read_archive,
    write_archive,
)
from lotbook.jobs.edits import TradeTable
from lotbook.jobs.monthly_totals import MonthlyTotals, monthly_return_restatement
from lotbook.jobs.quarantine import DeduplicatedTradeTable, quarantine_sheet_rows
from lotbook.jobs.sectors import ConstraintViolation, SectorTable
from lotbook.jobs.sheet_upsert import SheetTrades, run_sheet_pull_upsert
from lotbook.sources.datasets import read_sectors, read_table, read_trades
from lotbook.sources.store import Store
from tests.support import (
    Stop,
    make_arrow_table,
    assert_tables_equal,
    make_dataframe,
    run_reference_sql,
    inject_failure_before_commit,
    collect_tuples,
    write_part,
)


def _add_pull(data_dir: Path, pull_id: int, body: str) -> None:
    pull = {
        "pull_id": pull_id,
        "sheet_id": 1,
        "account_id": 9,
        "fetched_at": "2022-01-01",
        "body": body,
    }
    write_part(data_dir, "sheet_pulls", make_arrow_table([pull], schema.SHEET_PULLS))


def test_quarantine_preserves_raw_cells_and_overwrites_outputs(spark, tmp_path):
    valid_row = {
        "sheet_id": 1,
        "trade_id": "5",
        "ticker": "A",
        "share_amount": "1",
        "entry_date": "44508",
        "entry_price": "2",
    }
    rows = [
        {**valid_row, "row_no": 1, "entry_price": "$2"},
        {**valid_row, "row_no": 2},
        {**valid_row, "row_no": 3, "trade_id": "5.9"},
    ]
    for batch in ([{**valid_row, "row_no": 7}, {"sheet_id": 1, "row_no": 8}], rows):
        quarantine_sheet_rows(
            make_dataframe(spark, batch, schema.SHEET_ROWS), str(tmp_path)
        )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/loaded").select(
            "row_no", "trade_id", "entry_price"
        )
    ) == [(2, 5, 2)]
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "row_no", "entry_price", "status", "bad_column"
    )
    assert sorted(collect_tuples(quarantine)) == [
        (1, "$2", "bad_cell", "entry_price"),
        (3, "2", "repeated_id", None),
    ]


def test_deduplication_is_lossless_and_idempotent(spark, odd_dir, tmp_path):
    trades = read_trades(spark, odd_dir)
    table = DeduplicatedTradeTable(Store(spark, str(tmp_path)))
    deduplicated = table.rewrite(table.rewrite(trades))
    assert_tables_equal(
        deduplicated, run_reference_sql("trade_table_deduplicate", odd_dir)
    )
    assert_tables_equal(
        deduplicated.union(table.quarantine.read().drop("reason")), trades.distinct()
    )
    reasons = table.quarantine.read().select(isnull("trade_id"), "reason").distinct()
    assert sorted(collect_tuples(reasons)) == [
        (False, "conflicting_id"),
        (True, "missing_id"),
    ]


def test_edit_merge_is_atomic_and_order_independent(
    spark, odd_dir, tmp_path, monkeypatch
):
    trades = read_trades(spark, odd_dir)
    edits = read_table(spark, odd_dir, "trade_edits")
    table = TradeTable(Store(spark, str(tmp_path)))
    table.create_if_missing(trades)
    inject_failure_before_commit(monkeypatch, 2)
    with pytest.raises(Stop):
        table.merge(edits)
    assert_tables_equal(table.read(), trades)

    for batch in (
        edits.where("edited_at >= '2023-03-12'"),
        edits.where("edited_at < '2023-03-12'"),
        edits,
    ):
        table.create_if_missing(trades)
        table.merge(batch)
    assert_tables_equal(table.read(), run_reference_sql("trade_edits_merge", odd_dir))
    assert_tables_equal(
        table.set_aside.read(), edits.where("trade_id IS NULL").distinct()
    )


def test_monthly_totals_apply_edits_exactly_once_after_failure(
    spark, odd_dir, tmp_path, monkeypatch
):
    edits = read_table(spark, odd_dir, "trade_edits")
    totals = MonthlyTotals(Store(spark, str(tmp_path)))
    totals.create_if_missing(read_trades(spark, odd_dir))
    inject_failure_before_commit(monkeypatch, 2)
    with pytest.raises(Stop):
        totals.apply(edits)
    assert_tables_equal(
        monthly_return_restatement(totals, edits),
        run_reference_sql("monthly_return_restatement", odd_dir),
    )
    assert monthly_return_restatement(totals, edits).where("restated").isEmpty()


def test_pulls_load_exactly_once_after_failure(spark, odd_dir, tmp_path, monkeypatch):
    pulls = read_table(spark, odd_dir, "sheet_pulls")
    table = SheetTrades(Store(spark, str(tmp_path)))
    inject_failure_before_commit(monkeypatch, 1)
    with pytest.raises(Stop):
        table.load(pulls)
    assert table.read().isEmpty()

    for batch in (pulls.where("month(fetched_at) = 2"), pulls, pulls):
        table.load(batch)
    assert_tables_equal(table.read(), run_reference_sql("sheet_pull_upsert", odd_dir))
    assert table.store.commit().version == 2
    assert table.loaded_pulls.read().count() == pulls.distinct().count()


def test_same_day_pulls_load_in_two_batches(spark, tmp_path):
    for pull_id in (1, 2):
        _add_pull(tmp_path, pull_id, json.dumps({"values": [["No."], [pull_id]]}))
    loaded = run_sheet_pull_upsert(spark, str(tmp_path), f"{tmp_path}/store")
    assert sorted(collect_tuples(loaded.select("trade_id", "removed"))) == [
        (1, True),
        (2, False),
    ]
    assert Store(spark, f"{tmp_path}/store").commit().version == 2


@pytest.fixture
def sector_table(spark, odd_dir, tmp_path):
    table = SectorTable(Store(spark, str(tmp_path)))
    table.create_if_missing(read_sectors(spark, odd_dir))
    return table


def test_sector_insert_is_idempotent(spark, odd_dir, sector_table):
    submissions = read_table(spark, odd_dir, "sector_submissions")
    sector_table.insert(submissions)
    stocks = sector_table.insert(submissions)
    assert_tables_equal(stocks, run_reference_sql("sector_table_load", odd_dir))
    rejected = sector_table.rejected.read()
    processed_ids = rejected.select("submission_id").union(
        stocks.select("submission_id").dropna()
    )
    assert_tables_equal(processed_ids, submissions.select("submission_id").distinct())
    reasons = {reason for (reason,) in collect_tuples(rejected.select("reason"))}
    assert reasons == {"ticker_null", "sector_null", "industry_null", "ticker_taken"}


def test_sector_upsert_ignores_stale_and_duplicate_submissions(
    spark, odd_dir, sector_table
):
    submissions = read_table(spark, odd_dir, "sector_submissions")
    first_run = sector_table.upsert(submissions)
    rerun = sector_table.upsert(submissions.where("submitted_at < '2021-11-15'"))
    assert_tables_equal(rerun, first_run.withColumn("outcome", lit("unchanged")))
    invalid = submissions.where(
        "NOT coalesce(trim(ticker) <> '' AND trim(sector) <> '' AND trim(industry) <> '', false)"
    )
    assert_tables_equal(sector_table.rejected.read().drop("reason"), invalid.distinct())


def test_sector_table_raises_on_constraint_violations(spark, tmp_path):
    rows = [
        {"stock_id": 1, "ticker": "A", "sector": "S"},
        {"stock_id": 2, "ticker": "A", "sector": "S", "industry": "I"},
    ]
    table = SectorTable(Store(spark, str(tmp_path)))
    with pytest.raises(
        ConstraintViolation, match="industry is not null and ticker is unique"
    ):
        table.create_if_missing(make_dataframe(spark, rows, schema.STOCK_SECTORS))
    assert not table.stocks.exists()


def test_backfill_overwrites_only_target_month_partition(spark, odd_dir, tmp_path):
    def get_file_mtimes() -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    def get_changed_partitions(previous_mtimes: dict[Path, int]) -> set[str]:
        return {
            path.parent.name
            for path, _ in previous_mtimes.items() ^ get_file_mtimes().items()
        }

    trades = read_trades(spark, odd_dir)
    archive_dir = str(tmp_path)
    write_archive(trades, archive_dir)
    initial_mtimes = get_file_mtimes()
    backfill_month(trades, archive_dir, "2021-11")
    assert get_changed_partitions(initial_mtimes) == {"close_month=2021-11"}
    assert_tables_equal(read_archive(spark, archive_dir).drop("close_month"), trades)

    backfill_month(trades.limit(0), archive_dir, "2021-11")
    assert get_changed_partitions(initial_mtimes) == {"close_month=2021-11"}
    assert (
        summarize_archive(read_archive(spark, archive_dir))
        .where("close_month = '2021-11'")
        .isEmpty()
    )
    with pytest.raises(ValueError):
        backfill_month(trades, archive_dir, "../2021-11")
