"""Load sheets in three stages: extract raw cells, drop helper cells and cast to the trade schema."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotbook.functions.cells import register_sql_functions, typed_cell
from lotbook.functions.dates import format_timestamp
from lotbook.schema import HELPER_CELLS, DATA_CELLS, SHEET_CELLS, TIME, TRADE_COLUMNS
from lotbook.sources.datasets import read_table
from lotbook.sources.responses import extract_pull_records

ROW_KEY = ("sheet_id", "row_no")
PREVIEW_RECORDS = 3
PREVIEW_CELLS = ("ticker", "entry_date", "sell_shares_date_3", "sell_datetime")


def extract_sheet_records(sheet_rows: DataFrame, *columns: str) -> DataFrame:
    """Select the row key and the given columns from non-header rows, dropping duplicates."""
    return sheet_rows.where(col("row_no") > 0).select(*ROW_KEY, *columns).distinct()


def drop_helper_cells(records: DataFrame) -> DataFrame:
    return records.drop(*HELPER_CELLS)


def cast_to_trades(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Cast raw cells to the trade log schema, placing the passthrough columns first."""
    return records.select(
        *passthrough_cols,
        *(
            typed_cell(name).alias(name) if name in DATA_CELLS else name
            for name in TRADE_COLUMNS
        )
    )


def typed_sheet_rows(sheet_rows: DataFrame) -> DataFrame:
    """Convert raw sheet rows into the typed trade log."""
    return cast_to_trades(extract_sheet_records(sheet_rows, *TRADE_COLUMNS), *ROW_KEY)


def sheet_pull_records(pulls: DataFrame) -> DataFrame:
    """Parse every usable response into records of 35 string cells."""
    return extract_pull_records(pulls).select(
        "pull_id", "row_no", "sheet_id", "account_id", "cell_count", *SHEET_CELLS
    )


def get_first_records(sheet_rows: DataFrame, limit: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the first ``limit`` records. Keys are collected first to avoid shuffling the cells of other rows."""
    keys = extract_sheet_records(sheet_rows).orderBy(*ROW_KEY).take(limit)
    key_filters = (
        (col("sheet_id") == key.sheet_id) & (col("row_no") == key.row_no)
        for key in keys
    )
    return extract_sheet_records(
        sheet_rows.where(reduce(or_, key_filters, lit(False))),
        "account_id",
        *SHEET_CELLS
    )


def stage_preview(records: DataFrame, limit: int = PREVIEW_RECORDS) -> DataFrame:
    """Preview four cells of the first ``limit`` records, as strings, after each load stage."""
    raw = records.orderBy(*ROW_KEY).limit(limit)
    trimmed = drop_helper_cells(raw)
    stages = {
        "raw": raw,
        "trimmed": trimmed,
        "typed": cast_to_trades(trimmed, *ROW_KEY),
    }

    def format_stage(stage: str, df: DataFrame) -> DataFrame:
        string_cols = (
            (
                format_timestamp(name)
                if df.schema[name].dataType == TIME
                else col(name).cast("string")
            ).alias(name)
            for name in PREVIEW_CELLS
        )
        cell_count = len(set(df.columns) & set(SHEET_CELLS))
        return df.select(
            lit(stage).alias("stage"),
            *ROW_KEY,
            lit(cell_count).alias("stage_columns"),
            *string_cols
        )

    return reduce(
        DataFrame.unionByName, (format_stage(stage, df) for stage, df in stages.items())
    )


def serial_conversion_in_sql(sheet_rows: DataFrame) -> DataFrame:
    """Convert each distinct raw ``sell_datetime`` value to a date and timestamp with the registered SQL functions."""
    spark = sheet_rows.sparkSession
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT serial_text, cells,
            serial_to_date(serial_text) AS as_date, serial_to_timestamp(serial_text) AS as_timestamp
        FROM (SELECT sell_datetime AS serial_text, count(*) AS cells FROM {records} GROUP BY sell_datetime)
        """,
        records=extract_sheet_records(sheet_rows, "sell_datetime"),
    )


def run_typed_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw string cells into the typed trade log."""
    return typed_sheet_rows(read_table(spark, data_dir, "sheet_rows"))


def run_sheet_pull_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored responses into records of 35 string cells."""
    return sheet_pull_records(read_table(spark, data_dir, "sheet_pulls"))


def run_stage_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first records after each load stage."""
    return stage_preview(get_first_records(read_table(spark, data_dir, "sheet_rows")))


def run_serial_conversion_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the serial date SQL functions to each distinct close time value."""
    return serial_conversion_in_sql(read_table(spark, data_dir, "sheet_rows"))
