"""Strict loads that quarantine invalid rows instead of coercing them."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from lotbook.functions.cells import is_in_column_range, is_blank, typed_cell
from lotbook.operators.joins import join_lookup
from lotbook.plans.quality.ids import split_by_id_uniqueness
from lotbook.plans.sheets.records import ROW_KEY, extract_sheet_records, cast_to_trades
from lotbook.schema import (
    NUMERIC_CELLS,
    SHEET_CELLS,
    TEXT,
    TRADE_COLUMNS,
    TRADES,
    extend,
)
from lotbook.session import staging, get_unique_work_path
from lotbook.sources.datasets import overwrite_parquet, read_table, read_trades
from lotbook.sources.store import Store
from lotbook.sources.versioned import VersionedTable

# Columns required for a row to describe a purchase, in sheet order.
PURCHASE_COLUMNS = ("ticker", "share_amount", "entry_date", "entry_price")


def _with_validation_status(records: DataFrame) -> DataFrame:
    """Add status and bad_column from row-level checks. Valid rows have a null status."""
    is_empty = reduce(and_, map(is_blank, PURCHASE_COLUMNS))
    first_invalid = coalesce(
        *(
            when(~is_blank(name) & ~is_in_column_range(name), name)
            for name in NUMERIC_CELLS
        )
    )
    first_missing = coalesce(
        *(when(is_blank(name), name) for name in ("trade_id", *PURCHASE_COLUMNS))
    )
    checked_rows = records.withColumns(
        {"is_empty": is_empty, "bad": first_invalid, "missing": first_missing}
    )
    status = (
        when(col("is_empty"), "empty")
        .when(isnotnull("bad"), "bad_cell")
        .when(isnotnull("missing"), "incomplete")
    )
    bad_column = when(~col("is_empty"), coalesce("bad", "missing"))
    return checked_rows.select(
        *records.columns, status.alias("status"), bad_column.alias("bad_column")
    )


def _flag_duplicates(valid_rows: DataFrame) -> DataFrame:
    """Flag rows whose trade id appears earlier in the same sheet. Only ids are shuffled to find duplicates."""
    rows_with_id = valid_rows.withColumn("id", typed_cell("trade_id"))
    join_keys = ["sheet_id", "id"]
    id_counts = rows_with_id.groupBy(*join_keys).agg(
        count("*").alias("uses"), F.min("row_no").alias("first_row")
    )
    joined = join_lookup(rows_with_id, id_counts.where(col("uses") > 1), join_keys)
    status = when(col("row_no") > col("first_row"), "repeated_id")
    return joined.withColumn("status", status).select(*valid_rows.columns)


def quarantine_sheet_rows(sheet_rows: DataFrame, output_dir: str) -> DataFrame:
    """Write typed valid rows to output_dir/loaded, and rejected rows with their raw cells to output_dir/quarantine.

    Returns each record's status from the two outputs: loaded, empty, bad_cell, incomplete, or repeated_id if
    an earlier valid row in the same sheet has the same trade id.
    """
    with staging(sheet_rows.sparkSession) as stage:
        checked_rows = stage(
            _with_validation_status(
                extract_sheet_records(sheet_rows, "account_id", *SHEET_CELLS)
            )
        )
        candidate_rows = _flag_duplicates(checked_rows.where(isnull("status")))
        loaded = overwrite_parquet(
            cast_to_trades(candidate_rows.where(isnull("status")), *ROW_KEY),
            f"{output_dir}/loaded",
        )
        rejected_rows = checked_rows.unionByName(candidate_rows).where(
            isnotnull("status")
        )
        quarantined = overwrite_parquet(rejected_rows, f"{output_dir}/quarantine")
    loaded_statuses = loaded.select(*ROW_KEY, lit("loaded").alias("status"))
    return loaded_statuses.unionByName(
        quarantined.select(*ROW_KEY, "status", "bad_column"), allowMissingColumns=True
    )


class DeduplicatedTradeTable:
    """A trade table with trade_id as its primary key, plus a quarantine table for rows that violate the key."""

    def __init__(self, store: Store):
        self.store = store
        self.clean = VersionedTable(store, "clean", TRADES)
        self.quarantine = VersionedTable(
            store, "quarantine", extend(TRADES, reason=TEXT), TRADE_COLUMNS
        )

    def rewrite(self, trades: DataFrame) -> DataFrame:
        """Drop exact duplicates, then quarantine rows with a null id and all rows that still share an id.

        Quarantined rows are never removed, so the clean table can safely be used as the input.
        """
        unique_rows, suspect_rows = split_by_id_uniqueness(trades)
        with self.store.step(), staging(trades.sparkSession) as stage:
            deduplicated_rows, rejected_rows = split_by_id_uniqueness(
                stage(suspect_rows.distinct())
            )
            reason = when(isnull("trade_id"), "missing_id").otherwise("conflicting_id")
            self.quarantine.upsert(rejected_rows.withColumn("reason", reason))
            self.clean.replace(unique_rows.unionByName(deduplicated_rows))
        return self.clean.read()


def run_sheet_rows_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load valid sheet rows and quarantine the rest with a reason."""
    return quarantine_sheet_rows(
        read_table(spark, data_dir, "sheet_rows"),
        store or get_unique_work_path(spark, "strict-load"),
    )


def run_trade_table_deduplicate(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deduplicate the trade log by trade id, quarantining rows with missing or conflicting ids."""
    table = DeduplicatedTradeTable(
        Store(spark, store or get_unique_work_path(spark, "unique-trades"))
    )
    return table.rewrite(read_trades(spark, data_dir))
