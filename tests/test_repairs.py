"""Tests for realigning shifted sheet columns and repairing mistyped cells. All malformed data is synthetic."""

import datetime as dt

from lotbook import schema
from lotbook.plans.sheets.repairs import cell_repair_suggestions, realigned_sheet_rows
from tests.support import OPEN_TRADE_SENTINEL, make_dataframe, collect_tuples

LABELS = [f"Label {position}" for position in range(len(schema.SHEET_CELLS))]
RECORD = ["7", "", "AAA", "10", "", "44508", "12.5"]

# Maps (column, raw value) to (error type, suggested value).
MISTYPED_CELL_CASES = {
    ("entry_price", " $12.50"): ("currency_sign", 12.5),
    ("entry_price", "12,50"): ("decimal_comma", 12.5),
    ("entry_price", "1,200"): (None, None),
    ("adr_percent", "5%"): ("percent_sign", 0.05),
    ("share_amount", "1,200"): ("thousands_separator", 1200),
    ("share_amount", "100 sh"): ("unit", 100),
    ("entry_date", "20211108"): ("date_as_text", 44508),
    ("entry_date", "2021-02-30"): ("date_as_text", None),
    ("sell_datetime", "2021-11-08 18:00"): ("date_as_text", 44508.75),
    ("sell_datetime", " 43676.43920"): ("padding", 43676.4392),
    ("sell_datetime", "-3"): (None, None),
    ("trade_id", "12b"): (None, None),
}


def _make_sheet_rows(sheet_id: int, *rows: list[str]) -> list[dict]:
    return [
        {"sheet_id": sheet_id, "row_no": row_no, **dict(zip(schema.SHEET_CELLS, cells))}
        for row_no, cells in enumerate(rows)
    ]


def test_columns_are_realigned_by_header_label(spark):
    def swap_columns(cells: list[str]) -> list[str]:
        return [cells[3], *cells[1:3], cells[0], *cells[4:]]

    rows = [
        row
        for sheet_id in (1, 2, 3)
        for row in _make_sheet_rows(sheet_id, LABELS, RECORD)
    ]
    rows += _make_sheet_rows(4, ["Renamed", *LABELS[1:]], RECORD)
    rows += _make_sheet_rows(5, swap_columns(LABELS), swap_columns(RECORD))
    rows += _make_sheet_rows(6, ["Inserted", *LABELS], ["x", *RECORD]) * 2
    realigned_df = realigned_sheet_rows(
        make_dataframe(spark, rows, schema.SHEET_ROWS)
    ).orderBy("sheet_id")
    actual = collect_tuples(
        realigned_df.select(
            "lost_cells",
            "trade_id",
            "ticker",
            "share_amount",
            "entry_date",
            "entry_price",
        )
    )
    expected_trade = (7, "AAA", 10, dt.date(2021, 11, 8), 12.5)
    assert actual == [(None, *expected_trade)] * 5 + [
        ("sell_datetime", *expected_trade)
    ]


def test_trade_missing_close_time_is_closed_if_it_has_exit_date(spark):
    closed_record = [
        dict(zip(schema.SHEET_CELLS, RECORD), sell_shares_date_3="44510").get(name)
        for name in schema.SHEET_CELLS
    ]
    rows = [
        *_make_sheet_rows(1, LABELS),
        *_make_sheet_rows(2, LABELS),
        *_make_sheet_rows(
            3, ["Inserted", *LABELS], ["x", *RECORD], ["x", *closed_record]
        ),
    ]
    realigned_df = realigned_sheet_rows(
        make_dataframe(spark, rows, schema.SHEET_ROWS)
    ).orderBy("row_no")
    assert collect_tuples(
        realigned_df.select("sell_shares_date_3", "sell_datetime")
    ) == [(None, OPEN_TRADE_SENTINEL), (dt.date(2021, 11, 10), None)]


def test_repairs_are_suggested_only_for_unambiguous_errors(spark):
    rows = [
        {"sheet_id": 1, "row_no": row_no, "market_cap": "2", name: cell}
        for row_no, (name, cell) in enumerate(MISTYPED_CELL_CASES, 1)
    ]
    actual = collect_tuples(
        cell_repair_suggestions(
            make_dataframe(spark, rows * 2, schema.SHEET_ROWS)
        ).orderBy("row_no")
    )
    assert [row[2:] for row in actual] == [
        (*cell, *repair) for cell, repair in MISTYPED_CELL_CASES.items()
    ]
