"""Repair issues found by the sheet audits: shifted columns and numbers entered as text."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    element_at,
    exists,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    posexplode,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import DataType

from lotbook.functions.cells import (
    SERIAL_DATE_EPOCH,
    is_in_column_range,
    is_blank,
    serial_to_timestamp,
)
from lotbook.functions.dates import is_valid_date
from lotbook.functions.trades import EXIT_DATE_COLUMN, OPEN_SENTINEL_SQL
from lotbook.operators.joins import join_lookup
from lotbook.plans.sheets.audits import sheet_header_drift
from lotbook.plans.sheets.records import ROW_KEY, extract_sheet_records, cast_to_trades
from lotbook.schema import (
    DAY,
    DECIMAL,
    DATA_CELLS,
    NUMERIC_CELLS,
    SHARES,
    SHEET_CELLS,
    TIME,
    TRADES,
)
from lotbook.sources.datasets import read_table

SECONDS_PER_DAY = 86_400

# Serial dates that indicate an open trade: 0 and the open sentinel (1970-01-01).
OPEN_SERIALS = 0, 25_569


class CellRepairRule(NamedTuple):
    """A regex rule that rewrites malformed cells of the given column types as numbers or ISO timestamps."""

    name: str
    types: tuple[DataType, ...]
    pattern: str
    meant: str


# Prices such as 1,200 are not repaired, since the comma could be a decimal or a thousands separator.
REPAIR_RULES = (
    CellRepairRule("currency_sign", (DECIMAL,), r"\$ ?(\d{1,4}(?:\.\d+)?)", "$1"),
    CellRepairRule("decimal_comma", (DECIMAL,), r"(\d{1,4}),(\d\d?|\d{4})", "$1.$2"),
    CellRepairRule("percent_sign", (DECIMAL,), r"(\d{1,3}(?:\.\d+)?) ?%", "$1e-2"),
    CellRepairRule(
        "thousands_separator", (SHARES,), r"(\d{1,3}),(\d{3})(?:,(\d{3}))?", "$1$2$3"
    ),
    CellRepairRule("unit", (SHARES,), r"(\d{1,9}) ?sh(?:ares?)?", "$1"),
    CellRepairRule(
        "date_as_text",
        (DAY, TIME),
        r"([12]\d{3})-?(\d\d)-?(\d\d)( \d\d:\d\d(?::\d\d)?)?",
        "$1-$2-$3$4",
    ),
    CellRepairRule("padding", (TIME,), r"\s*\+?(\d{1,6}(?:\.\d+)?)\s*", "$1"),
)


def realigned_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Build the typed trade log, resolving the columns of shifted sheets by header label instead of position.

    ``lost_cells`` lists the columns shifted out of the fetched range, which are treated as blank. A trade
    whose close time was lost but that has an exit date is still considered closed, with a null close time.
    """
    is_shifted = isnotnull("sources")
    realigned_cells = transform(
        "sources", lambda source_position: element_at("cells", source_position)
    )
    missing_cols = F.filter(
        lit(list(DATA_CELLS)), lambda _, index: get("sources", index).isNull()
    )
    aligned = (
        join_lookup(sheet_rows, _detect_shifted_layouts(sheet_rows), ["sheet_id"])
        .withColumn(
            "cells", when(is_shifted, array(*SHEET_CELLS)).otherwise(array(*DATA_CELLS))
        )
        .withColumn("cells", coalesce(realigned_cells, "cells"))
        .withColumn(
            "lost_cells", when(exists("sources", isnull), concat_ws(",", missing_cols))
        )
    )
    records = extract_sheet_records(aligned, "account_id", "lost_cells", "cells")
    unpacked = records.withColumns(
        {name: get("cells", index) for index, name in enumerate(DATA_CELLS)}
    )
    is_close_time_unknown = col("lost_cells").contains("sell_datetime") & is_valid_date(
        EXIT_DATE_COLUMN
    )
    close_time = when(is_close_time_unknown, None).otherwise(col("sell_datetime"))
    return cast_to_trades(unpacked, *ROW_KEY, "lost_cells").withColumn(
        "sell_datetime", close_time
    )


def _detect_shifted_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Return sheets with shifted header labels, with the actual position of each data cell in ``sources``."""
    # A sheet has at most one drifted label per position.
    expected_positions = map_from_entries(
        collect_list(struct("cell_position", "belongs_at"))
    )
    drift_by_sheet = sheet_header_drift(sheet_rows).groupBy("sheet_id")
    shifted = drift_by_sheet.agg(
        expected_positions.alias("homes"), count("belongs_at").alias("moved")
    ).where(col("moved") > 0)

    def resolve_source_position(position: Column) -> Column:
        shifted_position = array_min(
            map_keys(map_filter("homes", lambda _, expected: expected == position))
        )
        position_if_renamed = when(col("homes")[position].isNull(), position)
        has_drifted = array_contains(map_keys("homes"), position)
        return when(
            has_drifted, coalesce(shifted_position, position_if_renamed)
        ).otherwise(position)

    positions = lit([SHEET_CELLS.index(name) + 1 for name in DATA_CELLS])
    return shifted.select(
        "sheet_id", transform(positions, resolve_source_position).alias("sources")
    )


def _is_lost_on_cast(name: str) -> Column:
    """Check whether casting would lose a non-blank cell's value.

    This includes close times that sort before '0' (e.g. with a leading space), which make the trade appear open.
    """
    if TRADES[name].dataType != TIME:
        return ~is_blank(name) & ~is_in_column_range(name)
    parses_as_open = serial_to_timestamp(name) == expr(OPEN_SENTINEL_SQL)
    return (
        ~is_blank(name)
        & parses_as_open
        & ~(is_in_column_range(name) & col(name).try_cast("double").isin(*OPEN_SERIALS))
    )


def cell_repair_suggestions(sheet_rows: DataFrame) -> DataFrame:
    """Return non-blank cells that cannot be cast, with a suggested number or serial date if a repair rule matches."""
    invalid_values = array(
        *(when(_is_lost_on_cast(name), col(name)) for name in NUMERIC_CELLS)
    )
    invalid_cells = sheet_rows.select(
        *ROW_KEY, posexplode(invalid_values).alias("position", "cell")
    ).dropna(subset="cell")
    column_name = col("column_name")
    cell_text = trim("cell")

    def apply_rule(rule: CellRepairRule) -> Column:
        anchored_pattern = rf"^{rule.pattern}\z"
        repaired_text = regexp_replace(cell_text, anchored_pattern, rule.meant)
        value = (
            _iso_time_to_serial(repaired_text)
            if DAY in rule.types
            else repaired_text.cast("double")
        )
        has_matching_type = column_name.isin(
            [name for name in NUMERIC_CELLS if TRADES[name].dataType in rule.types]
        )
        repair = struct(lit(rule.name).alias("slip"), value.alias("suggestion"))
        return when(has_matching_type & cell_text.rlike(anchored_pattern), repair)

    return (
        extract_sheet_records(invalid_cells, "position", "cell")
        .withColumn("column_name", get(lit(list(NUMERIC_CELLS)), "position"))
        .withColumn("repair", coalesce(*map(apply_rule, REPAIR_RULES)))
        .select(*ROW_KEY, "column_name", "cell", "repair.*")
    )


def _iso_time_to_serial(iso_time: Column) -> Column:
    epoch = lit(str(SERIAL_DATE_EPOCH)).cast(TIME)
    return (iso_time.try_cast(TIME) - epoch).cast("bigint") / SECONDS_PER_DAY


def run_realigned_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw rows to trades, realigning shifted columns by header label."""
    return realigned_sheet_rows(read_table(spark, data_dir, "sheet_rows"))


def run_cell_repair_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cells that cannot be cast, with suggested corrections."""
    return cell_repair_suggestions(read_table(spark, data_dir, "sheet_rows"))
