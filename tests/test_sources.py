"""Tests for API response, cell file, CSV and database sources. All response bodies and credentials are synthetic."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, count_if

from lotbook import schema
from lotbook.plans.sheets.audits import sheet_pull_audit
from lotbook.sources.cell_files import read_cell_files
from lotbook.sources.responses import extract_pull_records, summarize_pulls
from tests.odd_tables import NOTES
from tests.support import collect_dicts, make_dataframe, collect_tuples

STATUS_BY_BODY = {
    '{"values": [["No."], []]}': "ok",
    ' {"error": {"code": 1}, "values": [[], [1]]}\n': "ok",
    '{"values": [[null], [[1, [2]], {"a": []}]]}': "ok",
    '{"values": [["No."], [{"a": 1, "a": 2}]]}': "ok",
    '{"values": [["No."]]}': "header_only",
    '{"values": [["No."], "[]"]}': "no_values",
    '{"error": {"code": 429}}': "error",
    '{"error": "", "values": [["No."], "x"]}': "error",
    '{"error": null}': "no_values",
    '{"Values": [["No."]], "ERROR": 1}': "no_values",
    '{"values": []}': "no_values",
    '{"values": "[[1], [2]]"}': "no_values",
    '{"values": [["No."], null]}': "no_values",
    '{"values": [["No."], {"values": [[1]]}]}': "no_values",
    '{"values": [["No."], [1': "unreadable",
    '{"values": [["No."], [1]]} and more': "unreadable",
    '{"values": [["No."], [1]]}, {}': "unreadable",
    '{"values": [["No."], [1]]},null]} junk': "unreadable",
    '{}], "items": [{"values": [["No."], [1]]}': "unreadable",
    '{"values": [["No."], [1]],}': "unreadable",
    '{"values": [["No."], [01]]}': "unreadable",
    '{"values": [["No."], [NaN]]}': "unreadable",
    '{"values": [["No."], [1]], 5: 6}': "unreadable",
    "{'values': [[1], [2]]}": "unreadable",
    '[{"values": [["No."], [1]]}]': "unreadable",
    "null": "unreadable",
    "": "unreadable",
    None: "unreadable",
}


def _make_pulls_df(spark, bodies):
    pull_metadata = {"sheet_id": 1, "account_id": 1, "fetched_at": "2022-01-01"}
    rows = [
        {**pull_metadata, "pull_id": pull_id, "body": body}
        for pull_id, body in enumerate(bodies)
    ]
    return make_dataframe(spark, rows, schema.SHEET_PULLS)


def test_response_bodies_are_strictly_validated(spark):
    actual = collect_tuples(
        summarize_pulls(_make_pulls_df(spark, STATUS_BY_BODY))
        .orderBy("pull_id")
        .select("status")
    )
    assert dict(zip(STATUS_BY_BODY, (status for (status,) in actual))) == STATUS_BY_BODY


def test_summary_counts_match_extracted_records(spark):
    pulls_df = _make_pulls_df(
        spark,
        [
            *STATUS_BY_BODY,
            json.dumps({"values": [[], [None] * 34, [None] * 35, [[]] * 36]}),
        ],
    )
    extracted_counts_df = (
        extract_pull_records(pulls_df)
        .groupBy("pull_id")
        .agg(count("*"), count_if(col("cell_count") < 35))
    )
    summary_df = (
        summarize_pulls(pulls_df)
        .where("status = 'ok'")
        .select("pull_id", "records", "short_records")
    )
    assert sorted(collect_tuples(summary_df)) == sorted(
        collect_tuples(extracted_counts_df)
    )


def test_cells_preserve_original_json_text(spark):
    body = r'{"values": [[], [0.0004, 1.50, -0, 1e2, true, null, "", "a \"1\", 2]\\", "é\n", '
    body += "12345678901234567890123]]}"
    (record,) = collect_dicts(extract_pull_records(_make_pulls_df(spark, [body])))
    expected = [
        "0.0004",
        "1.50",
        "-0",
        "1e2",
        "true",
        None,
        "",
        'a "1", 2]\\',
        "é\n",
        "12345678901234567890123",
    ]
    assert [record[name] for name in schema.SHEET_CELLS] == expected + [None] * 25
    assert (record["row_no"], record["cell_count"]) == (1, 10)


def test_sheet_at_record_limit_is_read_without_truncation(spark):
    note = '"\\' * 200_000
    body = json.dumps(
        {
            "values": [
                ["No."],
                *[[""] * 35] * (schema.MAX_RECORDS_PER_PULL - 1),
                [1.5, "", note],
            ]
        }
    )
    pulls_df = _make_pulls_df(spark, [body])
    assert collect_tuples(
        sheet_pull_audit(pulls_df).select("records", "short_records", "at_limit")
    ) == [(9998, 1, True)]
    assert collect_tuples(
        extract_pull_records(pulls_df)
        .where("trade_id = '1.5'")
        .select("row_no", "ticker")
    ) == [(9998, note)]


@pytest.mark.parametrize(
    "file_format, written_with, read_with, crlf_in_cells",
    [
        ("json", "\n", None, "\r\n"),
        ("csv", "\n", None, "\r\n"),
        ("csv", "\r\n", "\r\n", "\r\n"),
        ("csv", "\r\n", None, "\n"),
    ],
)
def test_reads_cell_files_written_by_external_tools(
    spark, tmp_path, file_format, written_with, read_with, crlf_in_cells
):
    rows = [
        [1, row_no, 9, " 7 ", "helper", note or ""]
        for row_no, note in enumerate(NOTES, start=1)
    ]
    for part, part_rows in enumerate((rows[:5], rows[5:])):
        with open(
            tmp_path / f"{part}.{file_format}", "w", encoding="utf-8", newline=""
        ) as file:
            if file_format == "csv":
                csv.writer(file, lineterminator=written_with).writerows(
                    [[f"label {position}" for position in range(38)], *part_rows]
                )
            else:
                file.writelines(
                    json.dumps(dict(zip(schema.SHEET_ROWS.names, row))) + written_with
                    for row in part_rows
                )

    cells_df = read_cell_files(spark, str(tmp_path), file_format, read_with).orderBy(
        "row_no"
    )
    assert len(cells_df.columns) == 4 + 22
    expected = [
        (" 7 ", note.replace("\r\n", crlf_in_cells) if note else None, None)
        for note in NOTES
    ]
    assert (
        collect_tuples(cells_df.select("trade_id", "ticker", "sell_datetime"))
        == expected
    )


def _read_csv_files(directory: Path) -> list[str]:
    return [path.read_bytes().decode() for path in sorted(directory.glob("*.csv"))]
