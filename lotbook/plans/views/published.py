"""Persist the standard views as SQL files that outlive the publishing job and need no server.

A published directory contains the trade table and a NAME.sql query file per view. Later sessions need only its path
to load them. The queries use only built-in functions, so they can also be registered in a shared catalog.
"""

import hashlib

from pyspark.sql import SparkSession

from lotbook import folders
from lotbook.functions.dates import WEEKDAYS
from lotbook.functions.rates import MOVING_AVERAGE_ROWS
from lotbook.plans.views import enriched
from lotbook.plans.views.catalog import BASE_VIEW, VIEW_NAMES, VIEW_ORDER
from lotbook.schema import TRADES
from lotbook.sources.store import Store
from lotbook.sources.versioned import VersionedTable

TABLE_NAME = "trade_log"

_VIEWS_DIR = "views"
_COLUMN_SEPARATOR = ",\n    "

_QUERIES = {
    BASE_VIEW: f"""
SELECT {_COLUMN_SEPARATOR.join(enriched.COLUMNS)}
FROM (SELECT *, {_COLUMN_SEPARATOR.join(enriched.DERIVED_COLUMN_EXPRS)} FROM {TABLE_NAME})
""",
    "monthly_return": f"""
SELECT substring_index(string(date(sell_datetime)), '-', 2) AS month_of_date, sum(profit_total) AS sum_profit_per_month
FROM {BASE_VIEW}
WHERE NOT position_open
GROUP BY ALL
""",
    "win_rate_cumulative": f"""
SELECT last.trade_id, sell_shares_date_3, last.sell_datetime, trades_won, trades_total,
    round(round(avg(rate) OVER last_days, 10), 1) AS win_rate_10_sma,
    round(rate, 1) AS win_rate_cumulative, 1L AS row_num_in_window
FROM (
    SELECT *, sum(won) OVER so_far AS trades_won, sum(total) OVER so_far AS trades_total,
        try_divide(100D * sum(won) OVER so_far, sum(total) OVER so_far) AS rate
    FROM (
        SELECT sell_shares_date_3, count(IF(profit_total > 0, trade_id, NULL)) AS won, count(trade_id) AS total,
            max(struct(sell_datetime IS NULL, sell_datetime, ~trade_id, trade_id)) AS last
        FROM {BASE_VIEW}
        WHERE NOT position_open
        GROUP BY sell_shares_date_3
    )
    WINDOW so_far AS (ORDER BY sell_shares_date_3 NULLS LAST)
)
WINDOW last_days AS (ORDER BY sell_shares_date_3 NULLS LAST ROWS {MOVING_AVERAGE_ROWS - 1} PRECEDING)
""",
    "win_rate_by_entry_weekday": f"""
SELECT trades_won, trades_total, round(try_divide(100D * trades_won, trades_total), 1) AS win_rate_by_entry_day,
    day_of_week_num, get(array{WEEKDAYS}, day_of_week_num) AS day_of_week
FROM (
    SELECT dayofweek(entry_date) - 1 AS day_of_week_num,
        count(IF(profit_total > 0, trade_id, NULL)) AS trades_won, count(trade_id) AS trades_total
    FROM {BASE_VIEW}
    GROUP BY ALL
    HAVING bool_or(NOT position_open) AND min(IF(position_open, NULL, trade_id)) <=> min(trade_id)
)
""",
}


def trade_log(store: Store) -> VersionedTable:
    """Return the table backing the published views. It is only updated by full overwrite."""
    return VersionedTable(store, TABLE_NAME, TRADES)


def _build_view_sql(name: str) -> str:
    order_by = ", ".join(f"{column} NULLS LAST" for column in VIEW_ORDER.get(name, ()))
    return _QUERIES[name].lstrip() + (f"ORDER BY {order_by}\n" if order_by else "")


def _file(store: Store, content_hash: str, name: str) -> str:
    return f"{store.path}/{_VIEWS_DIR}/{content_hash}/{name}.sql"


def publish_views(store: Store) -> None:
    """Write the view definitions alongside the trade table, superseding any previous definitions."""
    definitions = {name: _build_view_sql(name).encode() for name in VIEW_NAMES}
    content_hash = hashlib.sha256(b"".join(definitions.values())).hexdigest()[:16]
    with store.step() as commit:
        for name, definition in definitions.items():
            if not folders.exists(
                store.spark, sql_path := _file(store, content_hash, name)
            ):
                folders.write_new(store.spark, sql_path, definition)
        commit.tables[_VIEWS_DIR] = [content_hash]


def register_published_views(
    spark: SparkSession, path: str, database: str | None = None
) -> None:
    """Register the table and views published at ``path`` as temporary views, as of the latest load.

    If ``database`` is given, create persistent views there instead, visible to all users of the same catalog.
    """
    store = Store(spark, path)
    if not {TABLE_NAME, _VIEWS_DIR} <= set(store.commit().tables):
        raise FileNotFoundError(f"No views are published in {path}.")
    (content_hash,), (snapshot_path,) = (
        store.commit().tables[_VIEWS_DIR],
        trade_log(store).locations(),
    )
    queries = {
        TABLE_NAME: f"SELECT * FROM parquet.`{folders.qualify_path(spark, snapshot_path)}`"
    }
    for name in VIEW_NAMES:
        queries[name] = folders.read(spark, _file(store, content_hash, name)).decode()
    if database:
        # Use a new session so that temporary views cannot shadow the database's views.
        spark = spark.newSession()
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        spark.catalog.setCurrentDatabase(database)
    for name, query in queries.items():
        spark.sql(
            f"CREATE OR REPLACE {'' if database else 'TEMPORARY'} VIEW {name} AS {query}"
        )
