import json

import pytest

from lotbook import schema
from lotbook.__main__ import main
from lotbook.jobs.edits import TradeTable
from lotbook.sources.store import Store
from lotbook.streaming.trades import AccountWinRate
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    run_reference_sql,
    collect_tuples,
    write_part,
)


def test_list_prints_jobs_and_parameters(capsys):
    main(["list"])
    assert {"monthly_return", "tickers_at_date day=2021-11-08"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_run_accepts_parameters_and_writes_output(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "tickers_at_date",
            odd_dir,
            "--set",
            "day=1800-01-01",
            "--output",
            str(tmp_path),
            "--format",
            "csv",
        ]
    )
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == [
        "tickers_at_date\n0\n"
    ]
    with pytest.raises(SystemExit, match="no parameter 'date'"):
        main(["run", "tickers_at_date", odd_dir, "--set", "date=2021-01-01"])


def test_stream_processes_all_available_data(spark, odd_dir, tmp_path):
    main(["stream", "account_win_rate", odd_dir, str(tmp_path)])
    assert_tables_equal(
        AccountWinRate(spark, str(tmp_path)).read(),
        run_reference_sql("stream_account_win_rate", odd_dir),
    )


def test_explicit_store_persists_across_runs(spark, tmp_path):
    for trade_id in (2, 3):
        data_dir = tmp_path / str(trade_id)
        edit = {
            "edit_id": trade_id,
            "edited_at": "2023-01-01",
            "edit_kind": "insert",
            "trade_id": trade_id,
        }
        write_part(
            data_dir, "trades", make_arrow_table([{"trade_id": 1}], schema.TRADES)
        )
        write_part(
            data_dir, "trade_edits", make_arrow_table([edit], schema.TRADE_EDITS)
        )
        main(
            [
                "run",
                "trade_edits_merge",
                str(data_dir),
                "--set",
                f"store={tmp_path}/store",
            ]
        )
    stored = TradeTable(Store(spark, f"{tmp_path}/store")).read()
    assert sorted(collect_tuples(stored.select("trade_id"))) == [(1,), (2,), (3,)]
