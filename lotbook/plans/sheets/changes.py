"""Build a change log by diffing consecutive full snapshots of each sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, max_by, struct, when

from lotbook.functions.edits import changed_columns
from lotbook.operators.ordered import OrderedGroups
from lotbook.plans.sheets.records import cast_to_trades
from lotbook.schema import DATA_CELLS
from lotbook.sources.datasets import read_table
from lotbook.sources.responses import (
    FETCH_ORDER,
    is_usable,
    extract_pull_records,
    summarize_pulls,
)

_DIFF_SIDES = ("before", "after")


def sheet_snapshot_diff(pulls: DataFrame) -> DataFrame:
    """Return the trades added, changed or removed in each usable pull relative to the sheet's previous one.

    Records are matched on trade id and compared after casting. For duplicate ids, the last row is used.
    """
    usable_pulls = (
        summarize_pulls(pulls)
        .where(is_usable())
        .select("pull_id", "sheet_id", "account_id", "fetched_at")
    )
    pull_sequence = (
        OrderedGroups.sort(usable_pulls, ["sheet_id"], FETCH_ORDER)
        .previous(previous_pull_id=col("pull_id"))
        .following(next_pull_id=col("pull_id"))
        .to_frame()
    )
    records = cast_to_trades(
        extract_pull_records(pulls, pull_sequence),
        "sheet_id",
        "previous_pull_id",
        "pull_id",
        "next_pull_id",
        "row_no",
    )
    # Each record is the "after" side of its own pull's diff and the "before" side of the next pull's diff.
    comparisons = array(
        struct("pull_id", "previous_pull_id", lit("after").alias("side")),
        struct(
            col("next_pull_id").alias("pull_id"),
            col("pull_id").alias("previous_pull_id"),
            lit("before").alias("side"),
        ),
    )
    value_cols = [name for name in DATA_CELLS if name != "trade_id"]
    side_aggs = (
        max_by("trade", when(col("side") == side, col("row_no"))).alias(side)
        for side in _DIFF_SIDES
    )
    group_keys = ["pull_id", "trade_id", "sheet_id", "previous_pull_id"]
    change_kind = (
        when(isnull("before"), "added")
        .when(isnull("after"), "removed")
        .otherwise("changed")
    )
    changed_cols = when(
        change_kind == "changed", changed_columns(*_DIFF_SIDES, value_cols)
    )
    return (
        records.select(
            "sheet_id",
            "trade_id",
            "row_no",
            struct(*value_cols).alias("trade"),
            inline(comparisons),
        )
        .dropna(subset=["pull_id", "trade_id"])
        .groupBy(*group_keys)
        .agg(*side_aggs)
        .where(~col("before").eqNullSafe(col("after")))
        .select(
            *group_keys,
            change_kind.alias("change_kind"),
            changed_cols.alias("changed_columns")
        )
    )


def run_sheet_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trades that each fetch of a sheet added, changed or removed."""
    return sheet_snapshot_diff(read_table(spark, data_dir, "sheet_pulls"))
