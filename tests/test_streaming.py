"""Check that each streaming job matches its reference SQL after three out-of-order batches and a mid-batch failure."""

import datetime as dt
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from lotbook import schema
from lotbook.sources.datasets import read_sectors, read_trades, stream_table
from lotbook.streaming.monitors import EditLateness, ReviewDeadlines, StopBreachAlerts
from lotbook.streaming.sheets import SheetLoad
from lotbook.streaming.trades import AccountWinRate, MonthlyReturn, TradeUpserts
from tests.support import (
    OPEN_TRADE_SENTINEL,
    make_arrow_table,
    assert_tables_equal,
    make_dataframe,
    run_reference_sql,
    inject_failure_before_commit,
    collect_tuples,
    write_part,
)


class Unacknowledged(Exception):
    """Simulated failure after a batch is written but before Spark commits it to the checkpoint."""


# Maps each stream name to its job class and source table.
STREAMS = {
    "stream_sheet_load": (SheetLoad, "sheet_pulls"),
    "stream_trade_upserts": (TradeUpserts, "trade_edits"),
    "stream_monthly_return": (MonthlyReturn, "trade_edits"),
    "stream_account_win_rate": (AccountWinRate, "trades"),
    "stream_stop_breach_alerts": (StopBreachAlerts, "trade_edits"),
    "stream_review_deadlines": (ReviewDeadlines, "trade_edits"),
    "stream_edit_lateness": (EditLateness, "trade_edits"),
}


def _inject_failure_after_batch(job, failing_batch_id: int):
    process_batch = job.take_in

    def process_batch_then_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise Unacknowledged

    job.take_in = process_batch_then_fail
    return job


def _make_edit(edit_id: int, trade_id: int, ticker: str) -> dict:
    timestamps = dict.fromkeys(
        ["edited_at", "received_at"], dt.datetime(2023, 1, edit_id)
    )
    return {
        "edit_id": edit_id,
        **timestamps,
        "edit_kind": "update",
        "trade_id": trade_id,
        "account_id": 1,
        "ticker": ticker,
    }


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    job_class, source_table = STREAMS[name]
    lookup_dfs = [read_sectors(spark, odd_dir)] if job_class is StopBreachAlerts else []
    make_job = partial(job_class, spark, str(tmp_path), *lookup_dfs)
    stream_df = stream_table(spark, odd_dir, source_table, files_per_batch=1)

    inject_failure_before_commit(monkeypatch, 2)
    with pytest.raises(StreamingQueryException, match="Stop"):
        make_job().catch_up(stream_df)
    with pytest.raises(StreamingQueryException, match="Unacknowledged"):
        _inject_failure_after_batch(make_job(), 1).catch_up(stream_df)
    assert_tables_equal(
        make_job().catch_up(stream_df), run_reference_sql(name, odd_dir)
    )


def test_streamed_edits_apply_on_top_of_initial_load(spark, odd_dir, tmp_path):
    job = TradeUpserts(spark, str(tmp_path))
    job.table.create_if_missing(read_trades(spark, odd_dir))
    job.catch_up(stream_table(spark, odd_dir, "trade_edits"))
    assert_tables_equal(
        job.table.read(), run_reference_sql("trade_edits_merge", odd_dir)
    )


def test_interleaved_batch_and_streaming_upserts_lose_no_edits(spark, tmp_path):
    job = TradeUpserts(spark, f"{tmp_path}/job")

    def merge_edits(*edits: dict) -> None:
        job.table.merge(make_dataframe(spark, list(edits), schema.TRADE_EDITS))

    def stream_edits(*edits: dict) -> list[tuple]:
        write_part(
            tmp_path, "trade_edits", make_arrow_table(list(edits), schema.TRADE_EDITS)
        )
        return sorted(
            collect_tuples(
                job.catch_up(stream_table(spark, str(tmp_path), "trade_edits")).select(
                    "trade_id", "ticker"
                )
            )
        )

    job.table.create_if_missing(
        make_dataframe(spark, [{"trade_id": 1, "ticker": "OLD"}])
    )
    merge_edits(_make_edit(1, 1, "NEW"), _make_edit(2, 2, "INSERTED"))
    assert stream_edits(_make_edit(3, 3, "STREAMED")) == [
        (1, "NEW"),
        (2, "INSERTED"),
        (3, "STREAMED"),
    ]
    merge_edits(_make_edit(4, 3, "MERGED"))
    assert stream_edits(_make_edit(5, 2, "STREAMED")) == [
        (1, "NEW"),
        (2, "STREAMED"),
        (3, "MERGED"),
    ]
    job.checkpoint += "-after-a-loss"
    assert stream_edits(_make_edit(6, 1, "LAST")) == [
        (1, "LAST"),
        (2, "STREAMED"),
        (3, "MERGED"),
    ]


def test_counting_job_fails_when_checkpoint_is_lost(spark, tmp_path):
    write_part(
        tmp_path,
        "trade_edits",
        make_arrow_table([_make_edit(1, 1, "A")], schema.TRADE_EDITS),
    )
    job = EditLateness(spark, f"{tmp_path}/job")
    stream_df = stream_table(spark, str(tmp_path), "trade_edits")
    job.catch_up(stream_df)
    job.checkpoint += "-after-a-loss"
    with pytest.raises(StreamingQueryException, match="LostCheckpoint"):
        job.catch_up(stream_df)
    assert collect_tuples(job.read().select("deliveries")) == [(1,)]


def test_review_status_reflects_elapsed_time_and_late_arriving_closes(spark, tmp_path):
    def stream_edit(trade_id: int, day: int, **columns) -> dict[int, str]:
        edited_at = dt.datetime(2023, 1, day)
        edit = {
            "edit_id": day,
            "edited_at": edited_at,
            "received_at": edited_at,
            "edit_kind": "update",
            "account_id": 1,
        }
        write_part(
            tmp_path,
            "trade_edits",
            make_arrow_table(
                [{**edit, "trade_id": trade_id, **columns}], schema.TRADE_EDITS
            ),
        )
        job = ReviewDeadlines(spark, f"{tmp_path}/job")
        return dict(
            collect_tuples(
                job.catch_up(stream_table(spark, str(tmp_path), "trade_edits")).select(
                    "trade_id", "status"
                )
            )
        )

    assert stream_edit(1, 10) == {1: "pending"}
    assert stream_edit(
        2, 18, trello_trade_review="yes", sell_datetime=OPEN_TRADE_SENTINEL
    ) == {1: "overdue"}
    assert stream_edit(2, 11) == {1: "overdue", 2: "in_time"}
