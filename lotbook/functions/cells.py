"""Cast text cells to the trade log schema. Invalid values become null instead of failing the job.

A number is an ASCII decimal with an optional sign, exponent and surrounding ASCII whitespace. Dates are
spreadsheet serial dates: days since 1899-12-30, with the time of day as the fractional part.

The conversions are built as SQL strings so that the DataFrame API and the registered SQL functions can share them.
"""

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, expr

from lotbook import schema
from lotbook.functions.trades import OPEN_SENTINEL_SQL

SERIAL_DATE_EPOCH = dt.date(1899, 12, 30)
MIN_SERIAL_DATE = (dt.date.min - SERIAL_DATE_EPOCH).days
MAX_SERIAL_DATE = (dt.date.max - SERIAL_DATE_EPOCH).days
MICROSECONDS_PER_DAY = 86_400_000_000

_BLANK_PATTERN = r"r'^\s*\z'"
_PLAIN_NUMBER_PATTERN = r"r'^-?\d+(?:\.\d*)?\z'"
_NUMBER_PATTERN = r"r'^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z'"


def _number_sql(cell: str, plain: str, general: str) -> str:
    """Build SQL that parses plain numbers on a fast path and checks the magnitude of rarer formats before parsing."""
    magnitude = f"abs(CAST({cell} AS DOUBLE))"
    return f"""CASE
        WHEN {cell} = '' THEN NULL
        WHEN {cell} RLIKE {_PLAIN_NUMBER_PATTERN} THEN {plain}
        WHEN {cell} RLIKE {_NUMBER_PATTERN} THEN CASE WHEN {magnitude} < 1E-20 THEN 0 WHEN {magnitude} < 1E20 THEN {general} END
    END"""


def _decimal_sql(cell: str, data_type: str) -> str:
    cast_sql = f"try_cast({cell} AS {data_type})"
    return f"CAST({_number_sql(cell, cast_sql, cast_sql)} AS {data_type})"


def _integer_sql(cell: str, data_type: str) -> str:
    """Build SQL that parses a cell as an integer, truncating toward zero."""
    # Casting to scale 19 could round a longer run of nines up to the next integer, so break the run with a 0.
    without_carry = rf"regexp_replace({cell}, r'((?:9\.?){{19}})\d', r'$1\0')"
    # Only the decimal-to-BIGINT cast is exact; decimal-to-INT goes through a double.
    bigint_sql = f"try_cast(try_cast({without_carry} AS DECIMAL(38,19)) AS BIGINT)"
    return _number_sql(
        cell,
        plain=f"try_cast(substring_index({cell}, '.', 1) AS {data_type})",
        general=f"try_cast({bigint_sql} AS {data_type})",
    )


def _null_if_out_of_range_sql(value: str, min_value: int, max_value: int) -> str:
    """Build SQL that returns the value if it is in the inclusive range, otherwise null, evaluating it only once.

    The lambda also stops Spark's code generation from fusing all of a row's conversions into one method that is
    too large for the JVM to compile.
    """
    return f"get(filter(array({value}), number -> number >= {min_value} AND number <= {max_value}), 0)"


def _date_sql(cell: str) -> str:
    days = _null_if_out_of_range_sql(
        _integer_sql(cell, "INT"), MIN_SERIAL_DATE, MAX_SERIAL_DATE
    )
    return f"date_add(DATE '{SERIAL_DATE_EPOCH}', {days})"


def _timestamp_sql(cell: str) -> str:
    serial = _decimal_sql(cell, "DECIMAL(26,19)")
    microseconds = _null_if_out_of_range_sql(
        f"CAST(round({serial} * {MICROSECONDS_PER_DAY}BD) AS BIGINT)",
        0,
        (MAX_SERIAL_DATE + 1) * MICROSECONDS_PER_DAY - 1,
    )
    timestamp = f"timestampadd(MICROSECOND, {microseconds}, TIMESTAMP_NTZ '{SERIAL_DATE_EPOCH} 00:00:00')"
    # The cell is '0' or empty while a trade is open. This is a string comparison, not a numeric one.
    return f"coalesce(CASE WHEN {cell} > '0' THEN {timestamp} END, {OPEN_SENTINEL_SQL})"


def serial_to_date(name: str) -> Column:
    """Convert a serial date to a date. Return null for non-numeric values and years outside 1 to 9999."""
    return expr(_date_sql(f"`{name}`"))


def serial_to_timestamp(name: str) -> Column:
    """Convert a serial date to a microsecond-precision timestamp, falling back to the open-position sentinel."""
    return expr(_timestamp_sql(f"`{name}`"))


def register_sql_functions(spark: SparkSession) -> None:
    """Register serial_to_date and serial_to_timestamp as SQL UDFs. Spark inlines them, so no Python runs per row."""
    for name, return_type, body in (
        ("serial_to_date", "DATE", _date_sql("cell")),
        ("serial_to_timestamp", "TIMESTAMP_NTZ", _timestamp_sql("cell")),
    ):
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(cell STRING) RETURNS {return_type} RETURN {body}"
        )


def typed_cell(name: str) -> Column:
    """Cast a cell to its type in the trades schema. IDs, share counts and dates are truncated; decimals are rounded."""
    data_type = schema.TRADES[name].dataType
    if data_type == schema.TEXT:
        return col(name)
    if data_type == schema.DAY:
        return serial_to_date(name)
    if data_type == schema.TIME:
        return serial_to_timestamp(name)
    build_sql = _decimal_sql if data_type == schema.DECIMAL else _integer_sql
    return expr(build_sql(name, data_type.simpleString()))


def is_blank(name: str) -> Column:
    """Check whether a cell is null, empty or only whitespace.

    Whitespace sorts before '!', so that comparison skips the regex for nearly all cells.
    """
    return expr(
        f"{name} IS NULL OR {name} = '' OR ({name} < '!' AND {name} RLIKE {_BLANK_PATTERN})"
    )


def is_number(name: str) -> Column:
    return expr(f"{name} RLIKE {_NUMBER_PATTERN}")


def is_in_column_range(name: str) -> Column:
    """Check whether a numeric cell is within the range of its column's type."""
    value = (
        serial_to_date(name)
        if schema.TRADES[name].dataType == schema.TIME
        else typed_cell(name)
    )
    return value.isNotNull()
