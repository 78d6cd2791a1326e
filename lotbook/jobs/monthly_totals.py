"""Incrementally update the stored monthly return from trade edits, without re-aggregating the full trade log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when
from pyspark.sql.types import StructType

from lotbook.functions.dates import format_month
from lotbook.functions.edits import (
    EDIT_ORDER,
    has_trade_id,
    is_delete,
    get_latest_edits,
)
from lotbook.functions.trades import is_closed, profit
from lotbook.operators.joins import join_dimension
from lotbook.operators.ranking import filter_newer_records
from lotbook.session import StageFn, execute_concurrently, staging, get_unique_work_path
from lotbook.sources.datasets import read_table, read_trades
from lotbook.sources.store import Store
from lotbook.sources.versioned import VersionedTable

# Each trade's contribution to its monthly total. Profit is null for open or deleted trades.
_CONTRIBUTION_SCHEMA = "trade_id bigint, account_id bigint, month_of_date string, profit bigint, edit_id bigint, edited_at timestamp_ntz"


class MonthlyTotals:
    """Count and total profit of closed trades per month, or per account and month.

    Applying an edit retracts the trade's previous contribution and adds its new one.
    """

    def __init__(self, store: Store, per_account: bool = False):
        self.store = store
        self.keys = (
            ["account_id", "month_of_date"] if per_account else ["month_of_date"]
        )
        contribution_schema = StructType.fromDDL(_CONTRIBUTION_SCHEMA)
        totals_schema = (
            StructType([contribution_schema[key] for key in self.keys])
            .add("trades", "long")
            .add("profit", "long")
        )
        self.contributions = VersionedTable(
            store, "contributions", contribution_schema, keys=["trade_id"]
        )
        self.totals = VersionedTable(store, "totals", totals_schema, self.keys)

    def create_if_missing(self, trades: DataFrame) -> None:
        if self.totals.exists():
            return
        null_edit_columns = dict.fromkeys(EDIT_ORDER, lit(None))
        month = format_month("sell_datetime")
        closed_trades = trades.where(is_closed()).withColumns(
            {"month_of_date": month, "profit": profit(), **null_edit_columns}
        )
        with self.store.step():
            execute_concurrently(
                trades.sparkSession,
                lambda: self.contributions.replace(closed_trades),
                lambda: self.totals.replace(
                    _aggregate_totals(self._signed(closed_trades, 1), self.keys)
                ),
            )

    def apply(self, edits: DataFrame) -> None:
        """Update the months affected by the edits. Already applied or superseded edits are ignored."""
        updates = edits.where(has_trade_id()).select(
            "trade_id",
            "account_id",
            format_month("sell_datetime").alias("month_of_date"),
            when(is_closed() & ~is_delete(), profit()).alias("profit"),
            *EDIT_ORDER,
        )
        with self.store.step(), staging(edits.sparkSession) as stage:
            latest_updates = stage(get_latest_edits(updates))
            existing = stage(self.contributions.read_keys(latest_updates))
            newer_updates = stage(
                filter_newer_records(latest_updates, existing, "trade_id", EDIT_ORDER)
            )
            execute_concurrently(
                edits.sparkSession,
                lambda: self.contributions.upsert(newer_updates),
                lambda: self._update_totals(existing, newer_updates, stage),
            )

    def _update_totals(
        self, existing: DataFrame, updates: DataFrame, stage: StageFn
    ) -> None:
        superseded = join_dimension(
            existing, updates.select("trade_id"), ["trade_id"], "left_semi"
        )
        deltas = stage(
            _aggregate_totals(
                self._signed(updates, 1).unionByName(self._signed(superseded, -1)),
                self.keys,
            )
        )
        totals = _aggregate_totals(
            deltas.unionByName(self.totals.read_keys(deltas)), self.keys
        )
        self.totals.upsert(totals, deleted=col("trades") == 0)

    def _signed(self, contributions: DataFrame, sign: int) -> DataFrame:
        closed_trades = contributions.where(isnotnull("profit"))
        return closed_trades.select(
            *self.keys,
            lit(sign).alias("trades"),
            (col("profit") * sign).alias("profit"),
        )


def _aggregate_totals(amounts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return amounts.groupBy(*keys).agg(
        F.sum("trades").alias("trades"), F.sum("profit").alias("profit")
    )


def monthly_return_restatement(
    monthly_totals: MonthlyTotals, edits: DataFrame
) -> DataFrame:
    """Apply a batch of edits and return each month's totals before and after."""
    before = monthly_totals.totals.read().withColumn("state", lit("before"))
    monthly_totals.apply(edits)
    snapshots = before.unionByName(
        monthly_totals.totals.read().withColumn("state", lit("after"))
    )
    aggregations = (
        F.sum(when(col("state") == state, col(name)).otherwise(0)).alias(
            f"{name}_{state}"
        )
        for state in ("before", "after")
        for name in ("trades", "profit")
    )
    is_restated = expr("trades_before <> trades_after OR profit_before <> profit_after")
    return (
        snapshots.groupBy(*monthly_totals.keys)
        .agg(*aggregations)
        .withColumn("restated", is_restated)
    )


def run_monthly_return_restatement(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the stored monthly return from edits and flag the months that changed."""
    monthly_totals = MonthlyTotals(
        Store(spark, store or get_unique_work_path(spark, "monthly-totals"))
    )
    monthly_totals.create_if_missing(read_trades(spark, data_dir))
    return monthly_return_restatement(
        monthly_totals, read_table(spark, data_dir, "trade_edits")
    )
