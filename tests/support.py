"""Helpers for building small tables and comparing results."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotbook import folders, schema
from lotbook.sql_checks import load_sql

OPEN_TRADE_SENTINEL = dt.datetime(1970, 1, 1)


def _convert_value(value, data_type):
    if value is None or isinstance(value, dt.date):
        return value
    if data_type == schema.DECIMAL:
        return Decimal(str(value))
    if data_type == schema.DAY:
        return dt.date.fromisoformat(value)
    return dt.datetime.fromisoformat(value) if data_type == schema.TIME else value


def make_arrow_table(rows: list[dict], table_schema: StructType) -> pa.Table:
    """Build an Arrow table with nulls for omitted columns, coercing decimals and parsing ISO dates and timestamps."""
    typed_rows = [
        {
            field.name: _convert_value(row.get(field.name), field.dataType)
            for field in table_schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(table_schema))


def make_dataframe(
    spark: SparkSession, rows: list[dict], table_schema: StructType = schema.TRADES
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def write_part(data_dir: Path, name: str, table: pa.Table) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in schema.TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_reference_sql(name: str, data_dir: str | Path) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(load_sql(name)).to_arrow_table()


def query_trade_figures(data_dir: str | Path, query: str) -> list[tuple]:
    """Run a query with the trade_figures and trade_legs views available and return its rows."""
    with connect(data_dir) as connection:
        for name in ("trade_figures", "trade_legs"):
            connection.sql(f"CREATE VIEW {name} AS {load_sql(name)}")
        return connection.sql(query).fetchall()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _is_close(one, other) -> bool:
    both_floats = isinstance(one, float) and isinstance(other, float)
    return (
        math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
        if both_floats
        else one == other
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(collect_tuples(expected))
    extra, missing = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:3]}\nmissing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"got {actual_row}\nexpected {expected_row}"


def create_isolated_session(
    spark: SparkSession, settings: dict[str, str]
) -> SparkSession:
    """Create a session with its own catalog and configuration."""
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


class Stop(Exception):
    """Raised to simulate a crash of the entire job."""


def inject_failure_before_commit(monkeypatch, version: int) -> None:
    """Fail the next attempt to commit the given store version, after all its rows have been written."""
    original_write_new = folders.write_new

    def write_or_fail(spark, location, content):
        if location.endswith(f"/_commits/{version:012d}.json"):
            monkeypatch.setattr(folders, "write_new", original_write_new)
            raise Stop(location)
        original_write_new(spark, location, content)

    monkeypatch.setattr(folders, "write_new", write_or_fail)


# Disable partition coalescing and automatic broadcast joins so small inputs execute like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
