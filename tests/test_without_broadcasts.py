"""Check that jobs return the same rows when every lookup is too large to broadcast, as can happen on a large log."""

from concurrent.futures import ThreadPoolExecutor

from lotbook.operators import joins
from lotbook.registry import named_jobs
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_tables_equal,
    create_isolated_session,
    run_reference_sql,
)

JOBS = (
    "sheet_pull_upsert",
    "monthly_return_restatement",
    "trade_edits_merge",
    "account_daily_valuation",
    "profit_against_sector",
    "trailing_stop_backtest",
    "trade_excursions",
)


def test_salted_join_fallback_matches_reference_sql(spark, odd_dir, monkeypatch):
    def assert_matches_reference(job: str) -> None:
        assert_tables_equal(
            named_jobs()[job](
                create_isolated_session(spark, CLUSTER_LIKE_CONF), odd_dir
            ),
            run_reference_sql(job, odd_dir),
        )

    monkeypatch.setattr(
        joins, "_measured_bytes", lambda _: joins.MAX_BROADCAST_BYTES + 1
    )
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_matches_reference, JOBS))
