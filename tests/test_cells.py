"""Tests for cell type conversions against exact rational arithmetic."""

import datetime as dt
import math
import random
import re
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest

from lotbook.functions.cells import register_sql_functions, typed_cell
from tests.odd_tables import NUMBER_CELLS
from tests.support import OPEN_TRADE_SENTINEL, collect_tuples

EPOCH = dt.datetime(1899, 12, 30)
COLUMNS = ("trade_id", "share_amount", "entry_price", "entry_date", "sell_datetime")

EDGE_CASE_CELLS = [
    *(
        "9223372036854775807.9",
        "-9223372036854775808.9",
        "-9223372036854775809",
        "2147483647.99",
        "-2147483648.5",
    ),
    *(
        "0." + "9" * 40,
        "." + "9" * 40,
        "9." + "9" * 40 + "e3",
        "1" + "0" * 50 + "e-49",
        "0" * 60 + "12",
        "9" * 400,
    ),
    *(
        "9999.99994999",
        "0.00005",
        "-0.00005",
        "0.000049999",
        "5e-5",
        "1E+2",
        "1.e1",
        "-.5e1",
    ),
    *("0e999", "1e-400", "1e400", " 44508.5", "44508.5 ", "e5", ".", "+", "-0"),
    *(
        "-693593",
        "-693593.9",
        "2958465.999999999",
        "2958465.99999999999999",
        "2958466",
        "00",
        "0.5",
    ),
    *(
        "44358.494837962964",
        "\x0b1\x0c",
        "\x001",
        "1\x00",
        "1\x7f",
        "\xa01",
        "1\x85",
        "1 2",
        "1_000",
        "1f",
    ),
    *(
        f" {int_part}.{'9' * nines}5{exponent}"
        for int_part in (0, 8, 99)
        for nines in range(16, 22)
        for exponent in ("", "e-2")
    ),
    *("+" + "9" * 18, "+8" + "9" * 18 + ".9", "+" + "9" * 20, "9" * 41 + "e-40"),
]


def _parse_number(cell: str | None) -> Fraction | None:
    text = (cell or "").strip(" \t\n\x0b\x0c\r")
    is_number = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return Fraction(Decimal(text)) if is_number else None


def _round_half_up(value: Fraction) -> int:
    return math.floor(abs(value) + Fraction(1, 2)) * (1 if value >= 0 else -1)


def _add_to_epoch(**offset) -> dt.datetime | None:
    try:
        return EPOCH + dt.timedelta(**offset)
    except OverflowError:
        return None


def _compute_expected_values(cell: str | None) -> tuple:
    number = _parse_number(cell)
    if number is None:
        return None, None, None, None, OPEN_TRADE_SENTINEL
    int_part = int(number)
    unscaled = _round_half_up(number * 10_000)
    day = _add_to_epoch(days=int(number))
    timestamp = (
        _add_to_epoch(microseconds=_round_half_up(number * 86_400_000_000))
        if cell > "0"
        else None
    )
    return (
        int_part if -(2**63) <= int_part < 2**63 else None,
        int_part if -(2**31) <= int_part < 2**31 else None,
        Decimal(unscaled).scaleb(-4) if abs(unscaled) < 10**8 else None,
        day and day.date(),
        timestamp or OPEN_TRADE_SENTINEL,
    )


def _cast_cells(spark, cells: list) -> list[tuple]:
    df = spark.createDataFrame(
        pa.table({name: pa.array(cells, pa.string()) for name in COLUMNS})
    )
    return collect_tuples(df.repartition(1).select(*map(typed_cell, COLUMNS)))


def _generate_random_cells(count: int) -> list[str]:
    rng = random.Random(0)
    fuzz_strings = [
        "".join(rng.choices("0011245599..e-+ ", k=rng.randrange(1, 6)))
        for _ in range(count)
    ]
    serial_dates = [repr(rng.uniform(0, 60_000)) for _ in range(count)]
    decimals = [
        f"{rng.uniform(-12_000, 12_000):.{rng.randrange(7)}f}" for _ in range(count)
    ]
    return fuzz_strings + serial_dates + decimals


@pytest.mark.parametrize(
    "cells",
    [NUMBER_CELLS + EDGE_CASE_CELLS, _generate_random_cells(3000)],
    ids=["edges", "random"],
)
def test_cells_convert_exactly(spark, cells):
    assert dict(zip(cells, _cast_cells(spark, cells))) == {
        cell: _compute_expected_values(cell) for cell in cells
    }


def test_extreme_exponents_do_not_hang_or_raise(spark):
    underflow, overflow = _cast_cells(spark, ["1e-2147483647", "1e99999999999999"])
    assert underflow == (0, 0, 0, EPOCH.date(), EPOCH)
    assert overflow == (None, None, None, None, OPEN_TRADE_SENTINEL)


def test_conversions_are_callable_from_sql(spark):
    register_sql_functions(spark)
    register_sql_functions(spark)
    converted = spark.sql(
        "SELECT serial_to_date('44508.75'), serial_to_timestamp('44508.75'), serial_to_timestamp('0')"
    )
    assert collect_tuples(converted) == [
        (dt.date(2021, 11, 8), dt.datetime(2021, 11, 8, 18), OPEN_TRADE_SENTINEL)
    ]
