"""Parse stored responses from the spreadsheet service.

A pull is one fetch of an entire sheet. Its body is JSON whose ``values`` field contains the rows, header first.
Fetches can fail in many ways, so bodies are parsed strictly and unusable ones yield no records.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode,
    forall,
    from_json,
    get,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructField, StructType

from lotbook.operators.joins import join_dimension
from lotbook.operators.ranking import last_per_key
from lotbook.schema import SHEET_CELLS, SHEET_PULLS, TEXT

# Sorts a sheet's pulls in fetch order. Pull IDs alone only reflect the order in which they were stored.
FETCH_ORDER = ("fetched_at", "pull_id")

_COUNTS_SCHEMA = StructType().add("records", "long").add("short_records", "long")

# Output schema of summarize_pulls.
PULL_SUMMARIES_SCHEMA = StructType(
    [
        *(field for field in SHEET_PULLS if field.name != "body"),
        StructField("status", TEXT),
        *_COUNTS_SCHEMA,
    ]
)

_TEXT_ROWS_SCHEMA = "values array<array<string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random field name, so it cannot collide with anything in a stored body.
_SENTINEL = f"mark_{uuid.uuid4().hex}"

# Captures everything up to the next number outside a string literal, then the number itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def _parse_strict_json(
    body: Column, fields_ddl: str, extract: Callable[[Column], Column]
) -> Column:
    """Return a one-element array: ``extract`` applied to the body, or null if it is not a JSON object of this schema.

    from_json ignores content after the first value. To reject trailing content, the body is wrapped in a JSON array
    and must be followed directly by a sentinel element that it cannot forge.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), body, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = f"{_SENTINEL} array<struct<{fields_ddl}, {_SENTINEL} boolean>>, _corrupt_record string"
    parsed = from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)

    def extract_if_valid(result: Column) -> Column:
        response = get(result[_SENTINEL], 0)
        sentinel = get(result[_SENTINEL], 1)
        return when(
            result["_corrupt_record"].isNull()
            & sentinel[_SENTINEL]
            & response.isNotNull(),
            extract(response),
        )

    return transform(array(parsed), extract_if_valid)


def _usable_values(response: Column) -> Column:
    values = response["values"]
    return when((size(values) > 0) & ~exists(values, isnull), values)


def _with_values(pulls: DataFrame) -> DataFrame:
    """Add a ``values`` column containing the rows as string arrays, or null if the pull is unusable."""
    # Quote numbers to preserve their original text, which Spark would otherwise reformat (0.0004 as 4.0E-4).
    body = regexp_replace("body", _NEXT_NUMBER_PATTERN, '$1"$2"')
    # explode blocks predicate pushdown, so each body is parsed only once.
    return pulls.withColumn(
        "values", explode(_parse_strict_json(body, _TEXT_ROWS_SCHEMA, _usable_values))
    )


def _record_counts(response: Column) -> Column:
    """Count total and short records in a response with variant rows. Return null if the response is unusable."""

    def has_cell(row: Column, index: int) -> Column:
        return try_variant_get(row, f"$[{index}]", "variant").isNotNull()

    rows = response["values"]
    all_rows_are_arrays = forall(
        rows, lambda row: has_cell(row, 0) | (to_json(row) == "[]")
    )
    short_rows = F.filter(
        rows, lambda row, index: (index > 0) & ~has_cell(row, len(SHEET_CELLS) - 1)
    )
    return when(
        (size(rows) > 0) & all_rows_are_arrays,
        struct(size(rows) - 1, size(short_rows)).cast(_COUNTS_SCHEMA),
    )


def _text_record_counts(response: Column) -> Column:
    """Compute the same counts as ``_record_counts`` for rows parsed as string arrays."""
    rows = response["values"]
    short_rows = F.filter(
        rows, lambda row, index: (index > 0) & (size(row) < len(SHEET_CELLS))
    )
    return when(
        _usable_values(response).isNotNull(),
        struct(size(rows) - 1, size(short_rows)).cast(_COUNTS_SCHEMA),
    )


def summarize_pulls(pulls: DataFrame) -> DataFrame:
    """Return one row per pull with its status and, if it is usable, its total and short record counts.

    The status is ok, header_only, error (reported by the service), no_values or unreadable. The fast path does not
    convert cells to strings, so this is much cheaper than extracting the records.
    """
    # Variant rejects some valid JSON, such as duplicate keys. Fall back to the string schema used for extraction.
    variant_counts = _parse_strict_json(
        col("body"), "values array<variant>", _record_counts
    )
    counts = array(
        coalesce(
            variant_counts[0],
            _parse_strict_json(col("body"), _TEXT_ROWS_SCHEMA, _text_record_counts)[0],
        )
    )
    failure_status = _parse_strict_json(
        col("body"),
        "error string",
        lambda response: when(response["error"].isNotNull(), "error").otherwise(
            "no_values"
        ),
    )[0]
    status = (
        when(col("records") > 0, "ok")
        .when(col("records") == 0, "header_only")
        .otherwise(coalesce(failure_status, lit("unreadable")))
    )
    return (
        pulls.select("*", inline(counts))
        .withColumn("status", status)
        .select(*PULL_SUMMARIES_SCHEMA.names)
        .distinct()
    )


def is_usable() -> Column:
    """Return a predicate that matches usable pulls in the output of ``summarize_pulls``."""
    return col("records").isNotNull()


def exclude_known_pulls(pulls: DataFrame, known_pulls: DataFrame) -> DataFrame:
    """Return the pulls whose IDs are not in the materialized ``known_pulls`` table."""
    return join_dimension(
        pulls, known_pulls.select("pull_id"), ["pull_id"], "left_anti"
    )


def get_latest_pull_per_sheet(pulls: DataFrame) -> DataFrame:
    return last_per_key(pulls, ["sheet_id"], FETCH_ORDER)


def extract_pull_records(
    pulls: DataFrame, selected_pulls: DataFrame | None = None
) -> DataFrame:
    """Explode each distinct usable pull into one row per record, with row_no, cell_count and the 35 string cells.

    The header row is always skipped, and short rows are padded with nulls. If ``selected_pulls`` is given, only
    those pulls are extracted and its columns are included in the output. It should be materialized. Other pulls
    are filtered out at the scan, before bodies are shuffled for deduplication.
    """
    if selected_pulls is not None:
        pulls = join_dimension(
            pulls.select("pull_id", "body"), selected_pulls, ["pull_id"], "inner"
        )
    distinct_pulls = pulls.dropDuplicates(["pull_id"])
    metadata_columns = [name for name in distinct_pulls.columns if name != "body"]
    exploded_df = _with_values(distinct_pulls).select(
        *metadata_columns, posexplode("values").alias("row_no", "cells")
    )
    return exploded_df.where(col("row_no") > 0).selectExpr(
        *metadata_columns,
        "row_no",
        "size(cells) AS cell_count",
        *(f"get(cells, {index}) AS {name}" for index, name in enumerate(SHEET_CELLS)),
    )
