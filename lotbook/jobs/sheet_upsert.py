"""Incremental load that soft-deletes trades removed from their source sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_and, col, isnotnull, lit, max_by, struct
from pyspark.sql.types import BooleanType

from lotbook.operators.joins import join_dimension
from lotbook.plans.sheets.records import cast_to_trades
from lotbook.schema import ID, TIME, TRADE_COLUMNS, TRADES, extend
from lotbook.session import staging, get_unique_work_path
from lotbook.sources.datasets import read_table
from lotbook.sources.responses import (
    PULL_SUMMARIES_SCHEMA,
    is_usable,
    get_latest_pull_per_sheet,
    extract_pull_records,
    summarize_pulls,
    exclude_known_pulls,
)
from lotbook.sources.store import Store
from lotbook.sources.versioned import VersionedTable

_KEY_COLUMNS = ["sheet_id", "trade_id"]
_VALUE_COLUMNS = [name for name in TRADE_COLUMNS if name not in _KEY_COLUMNS]


class SheetTrades:
    """One row per sheet and trade id ever seen, with its latest values and first-seen and last-seen timestamps."""

    def __init__(self, store: Store):
        schema = extend(
            TRADES,
            sheet_id=ID,
            pull_id=ID,
            first_seen_at=TIME,
            last_seen_at=TIME,
            removed=BooleanType(),
        )
        self.store = store
        self.trades = VersionedTable(store, "trades", schema, _KEY_COLUMNS)
        self.loaded_pulls = VersionedTable(
            store, "loaded_pulls", PULL_SUMMARIES_SCHEMA, keys=["sheet_id"]
        )

    def load(self, pulls: DataFrame) -> None:
        """Ingest pulls that are not yet loaded, in any order. Late-arriving pulls never overwrite newer values."""
        with self.store.step(), staging(pulls.sparkSession) as stage:
            new_summaries = stage(
                summarize_pulls(exclude_known_pulls(pulls, self.loaded_pulls.read()))
            )
            if new_summaries.isEmpty():
                return
            usable_pulls = new_summaries.where(is_usable())
            affected_sheet_pulls = (
                self.loaded_pulls.read_keys(usable_pulls)
                .where(is_usable())
                .unionByName(usable_pulls)
            )
            latest_pulls = stage(
                get_latest_pull_per_sheet(affected_sheet_pulls).select(
                    "sheet_id", col("pull_id").alias("newest_id")
                )
            )
            records = extract_pull_records(
                pulls,
                stage(
                    join_dimension(usable_pulls, latest_pulls, ["sheet_id"], "inner")
                ),
            )
            self.trades.upsert(
                _upsert_records(self._stored_rows(latest_pulls), records)
            )
            self.loaded_pulls.append(new_summaries)

    def read(self) -> DataFrame:
        """Return all trades. ``removed`` is true if the trade is missing from its sheet's latest usable pull."""
        return self.trades.read().select(
            *_KEY_COLUMNS, *_VALUE_COLUMNS, "first_seen_at", "last_seen_at", "removed"
        )

    def _stored_rows(self, sheets: DataFrame) -> DataFrame:
        return join_dimension(
            self.trades.read_keys(sheets), sheets, ["sheet_id"], "inner"
        )


def _upsert_records(existing: DataFrame, records: DataFrame) -> DataFrame:
    incoming = cast_to_trades(
        records, "sheet_id", "pull_id", "row_no", "fetched_at", "newest_id"
    ).withColumns(dict.fromkeys(["first_seen_at", "last_seen_at"], col("fetched_at")))
    latest = max_by(
        struct(*_VALUE_COLUMNS, "pull_id", "last_seen_at"),
        struct("last_seen_at", "pull_id", "row_no"),
    )
    is_removed = bool_and(col("pull_id") != col("newest_id"))
    return (
        incoming.where(isnotnull("trade_id"))
        .unionByName(existing, allowMissingColumns=True)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            latest.alias("latest"),
            F.min("first_seen_at").alias("first_seen_at"),
            is_removed.alias("removed"),
        )
        .select(*_KEY_COLUMNS, "latest.*", "first_seen_at", "removed")
    )


def run_sheet_pull_upsert(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load responses incrementally, soft-deleting trades that were removed from their sheet."""
    pulls = read_table(spark, data_dir, "sheet_pulls")
    table = SheetTrades(
        Store(spark, store or get_unique_work_path(spark, "sheet-trades"))
    )
    # Load the newer half first so that current trades are available during the backfill.
    (mean_pull_id,) = (
        pulls.select("pull_id")
        .distinct()
        .agg(avg(col("pull_id").cast("decimal(20,0)")))
        .first()
    )
    table.load(pulls.where(col("pull_id") > lit(mean_pull_id)))
    table.load(pulls)
    return table.read()
