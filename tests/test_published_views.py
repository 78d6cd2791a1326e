"""Check that published views remain available after the publishing job ends."""

import pytest
from lotbook.plans.views.catalog import (
    VIEW_ORDER,
    apply_view_order,
    build_standard_views,
)
from lotbook.plans.views.published import (
    register_published_views,
    publish_views,
    trade_log,
)
from lotbook.sources.datasets import read_trades
from lotbook.sources.store import Store
from tests.support import (
    assert_tables_equal,
    make_dataframe,
    create_isolated_session,
    collect_tuples,
)


def test_new_session_reads_published_views_in_defined_sort_order(
    spark, odd_dir, tmp_path
):
    trades_df = read_trades(spark, odd_dir)
    store = Store(spark, str(tmp_path))
    trade_log(store).replace(make_dataframe(spark, [{"trade_id": 1}]))
    publish_views(store)
    trade_log(store).replace(trades_df)

    reader_session = create_isolated_session(
        spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}
    )
    register_published_views(reader_session, str(tmp_path))
    for name, expected_df in build_standard_views(trades_df).items():
        actual = reader_session.sql(f"SELECT * FROM {name}").toArrow()
        assert_tables_equal(actual, expected_df)
        assert name not in VIEW_ORDER or collect_tuples(actual) == collect_tuples(
            apply_view_order(name, expected_df)
        )


def test_catalog_views_need_no_registration_in_new_sessions(cluster, tmp_path):
    store = Store(cluster, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        register_published_views(cluster, str(tmp_path))
    publish_views(store)
    for months in (["2020-01"], ["2021-12", "2021-02"]):
        trade_log(store).replace(
            make_dataframe(
                cluster, [{"sell_datetime": f"{month}-01"} for month in months]
            )
        )
        register_published_views(cluster, str(tmp_path), database="reports")
        actual_df = cluster.newSession().table("reports.monthly_return")
        assert collect_tuples(actual_df) == [(month, 0) for month in sorted(months)]
