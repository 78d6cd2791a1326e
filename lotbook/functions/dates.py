"""Calendar expressions. None of them passes through the session's time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofweek,
    get,
    hour,
    lit,
    month,
    rpad,
    substring_index,
    timestamp_add,
    trunc,
    when,
    year,
)

WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

# A 0 in a date cell loads as 1899-12-30, so earlier dates stand for "not filled in".
MIN_VALID_DATE = dt.date(1900, 1, 1)


def date_literal(day: dt.date | str) -> Column:
    """Text that is no ISO date raises a ValueError here, before any job has started."""
    return lit(str(dt.date.fromisoformat(day) if isinstance(day, str) else day)).cast(
        "date"
    )


def is_valid_date(name: str) -> Column:
    """Whether a date or time lies in 1900 or later."""
    return col(name).cast("date") >= date_literal(MIN_VALID_DATE)


def valid_date_or_null(name: str) -> Column:
    """The date, or null if it lies before 1900."""
    return when(is_valid_date(name), col(name))


def month_start(name: str) -> Column:
    """The first day of the month of a date or time."""
    return trunc(col(name).cast("date"), "month")


def month_index(day: Column) -> Column:
    """A count of months that goes up by one from each month to the next."""
    return year(day) * 12 + month(day)


def format_month(name: str) -> Column:
    """The month of a date or time as yyyy-MM."""
    return substring_index(col(name).cast("date").cast("string"), "-", 2)


def hour_start(name: str) -> Column:
    return timestamp_add(
        "HOUR", hour(name), col(name).cast("date").cast("timestamp_ntz")
    )


def format_timestamp(name: str) -> Column:
    """A time as yyyy-MM-dd HH:mm:ss.SSSSSS."""
    text = col(name).cast("string")
    return rpad(
        when(text.contains("."), text).otherwise(concat(text, lit("."))), 26, "0"
    )


def weekday_number(name: str) -> Column:
    """0 for Sunday to 6 for Saturday."""
    return dayofweek(name) - 1


def weekday_name(number: Column) -> Column:
    return get(lit(list(WEEKDAYS)), number)
