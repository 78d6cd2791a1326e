"""Pre-load checks for failed fetches, shifted columns and cells that cannot be cast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    isnull,
    lit,
    map_from_entries,
    max_by,
    posexplode,
    struct,
    trim,
    when,
)

from lotbook.functions.cells import is_in_column_range, is_blank, is_number
from lotbook.functions.text import ascii_lower
from lotbook.operators.joins import join_lookup
from lotbook.operators.ordered import OrderedGroups
from lotbook.operators.ranking import first_per_key
from lotbook.plans.sheets.records import extract_sheet_records
from lotbook.schema import NUMERIC_CELLS, MAX_RECORDS_PER_PULL, SHEET_CELLS
from lotbook.session import checkpointed
from lotbook.sources.datasets import read_table
from lotbook.sources.responses import (
    FETCH_ORDER,
    is_usable,
    get_latest_pull_per_sheet,
    summarize_pulls,
)

CELL_OUTCOMES = ("blank_cells", "non_numbers", "out_of_range", "valid_cells")


def sheet_pull_audit(pulls: DataFrame) -> DataFrame:
    """Return each pull's status, record count and change in count since the sheet's previous usable pull.

    A sheet that shrinks or reaches the fetch range limit risks losing trades in the next load.
    """
    summaries = summarize_pulls(pulls).withColumn("usable", is_usable())
    sorted_pulls = OrderedGroups.sort(summaries, ["sheet_id", "usable"], FETCH_ORDER)
    return (
        sorted_pulls.previous(previous_records=col("records"))
        .to_frame()
        .select(
            "pull_id",
            "sheet_id",
            "status",
            "records",
            "short_records",
            (col("records") >= MAX_RECORDS_PER_PULL).alias("at_limit"),
            (col("records") - col("previous_records")).alias("record_change"),
        )
    )


def sheet_freshness(pulls: DataFrame) -> DataFrame:
    """Return the age of each sheet's latest usable pull and the number of failed fetches since.

    Loads silently fall back to the latest usable pull, so a sheet whose fetches keep failing appears
    inactive. ``days_behind`` is measured against the latest fetch across all sheets.
    """
    summaries = checkpointed(summarize_pulls(pulls))
    fetch_key = struct(*FETCH_ORDER)
    latest_usable = get_latest_pull_per_sheet(summaries.where(is_usable())).select(
        "sheet_id", fetch_key.alias("loaded")
    )
    latest_fetch_date = summaries.agg(F.max("fetched_at").cast("date")).scalar()
    return (
        join_lookup(summaries, latest_usable, ["sheet_id"])
        .groupBy("sheet_id")
        .agg(
            count("*").alias("pulls"),
            count_if(~is_usable()).alias("failed_pulls"),
            max_by("status", fetch_key).alias("last_status"),
            F.max("loaded.fetched_at").alias("last_usable_at"),
            count_if(isnull("loaded") | (fetch_key > col("loaded"))).alias(
                "failures_since"
            ),
        )
        .withColumn(
            "days_behind",
            datediff(latest_fetch_date, col("last_usable_at").cast("date")),
        )
    )


def sheet_header_drift(sheet_rows: DataFrame) -> DataFrame:
    """Return header labels that differ from the most common label at their position, with their expected position.

    Cells are read by position, so an inserted column silently shifts every value to its right.
    """
    headers = (
        sheet_rows.where(col("row_no") == 0).select("sheet_id", *SHEET_CELLS).distinct()
    )
    labels = headers.select("sheet_id", posexplode(array(*SHEET_CELLS))).select(
        "sheet_id",
        (col("pos") + 1).alias("cell_position"),
        ascii_lower(trim(coalesce("col", lit("")))).alias("found_label"),
    )
    label_counts = labels.groupBy(
        "cell_position", col("found_label").alias("expected_label")
    ).count()
    expected_labels = first_per_key(
        label_counts, ["cell_position"], [desc("count"), "expected_label"]
    )
    expected_positions = (
        expected_labels.where(col("expected_label") != "")
        .groupBy(col("expected_label").alias("found_label"))
        .agg(F.min("cell_position").alias("belongs_at"))
    )
    # Both broadcast tables have at most one row per cell position.
    return (
        labels.join(broadcast(expected_labels), "cell_position")
        .where(col("found_label") != col("expected_label"))
        .join(broadcast(expected_positions), "found_label", "left")
        .select(
            "sheet_id", "cell_position", "found_label", "expected_label", "belongs_at"
        )
    )


def cell_typing_report(sheet_rows: DataFrame) -> DataFrame:
    """Count the blank, non-numeric, out-of-range and valid cells in each numeric column."""
    blank, non_numeric, out_of_range, valid = range(len(CELL_OUTCOMES))
    codes = (
        when(is_blank(name), blank)
        .when(is_in_column_range(name), valid)
        .when(is_number(name), out_of_range)
        .otherwise(non_numeric)
        for name in NUMERIC_CELLS
    )
    # Classify cells before deduplicating rows to shuffle one byte per cell instead of the full string.
    classified = extract_sheet_records(
        sheet_rows.withColumn("codes", array(*codes).cast("array<tinyint>")), "codes"
    )
    counts = (
        classified.select(posexplode("codes").alias("position", "code"))
        .groupBy("position", "code")
        .count()
    )
    # The map has at most four entries per column. It exists even for empty input, so all columns are reported.
    totals = counts.agg(
        map_from_entries(
            collect_list(struct(array("position", "code"), "count"))
        ).alias("of")
    )
    per_column = totals.select(
        "of", posexplode(lit(list(NUMERIC_CELLS))).alias("position", "column_name")
    )
    count_cols = (
        col("of")[array("position", lit(code))].alias(name)
        for code, name in enumerate(CELL_OUTCOMES)
    )
    return per_column.select("column_name", *count_cols).fillna(0)


def run_sheet_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each fetch failed, had short rows, lost records or reached the range limit."""
    return sheet_pull_audit(read_table(spark, data_dir, "sheet_pulls"))


def run_sheet_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheets whose loaded data is stale because of repeated fetch failures."""
    return sheet_freshness(read_table(spark, data_dir, "sheet_pulls"))


def run_sheet_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find header labels that differ from the common layout."""
    return sheet_header_drift(read_table(spark, data_dir, "sheet_rows"))


def run_cell_typing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each numeric column that would be lost when cast."""
    return cell_typing_report(read_table(spark, data_dir, "sheet_rows"))
