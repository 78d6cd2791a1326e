"""Apply edits incrementally to the stored trade log, avoiding a full reload."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    lit,
    sha2,
    to_json,
    unhex,
    when,
)

from lotbook.functions.edits import (
    EDIT_ORDER,
    has_trade_id,
    is_delete,
    get_latest_edits,
)
from lotbook.operators.joins import join_dimension
from lotbook.operators.ordered import OrderedGroups
from lotbook.operators.ranking import first_per_key, filter_newer_records
from lotbook.schema import ID, TEXT, TIME, TRADE_COLUMNS, TRADE_EDITS, TRADES, extend
from lotbook.session import execute_concurrently, staged, staging, get_unique_work_path
from lotbook.sources.datasets import overwrite_parquet, read_table, read_trades
from lotbook.sources.store import Store
from lotbook.sources.versioned import VersionedTable

_EDIT_METADATA_FIELDS = {"edit_id": ID, "edited_at": TIME, "edit_kind": TEXT}


class TradeTable:
    """Trade log table that is updated by merging edits. A merge is atomic and writes only the edited trades.

    Each edited trade retains its latest edit, with deletes kept as tombstones, so an older edit has no effect
    however late it arrives.
    """

    def __init__(self, store: Store):
        self.store = store
        self.rows = VersionedTable(
            store, "trades", extend(TRADES, **_EDIT_METADATA_FIELDS), keys=["trade_id"]
        )
        self.set_aside = VersionedTable(
            store, "edits_without_id", TRADE_EDITS, keys=["edit_id"]
        )

    def create_if_missing(self, trades_df: DataFrame) -> None:
        if not self.rows.exists():
            self.rows.replace(
                trades_df.withColumns(dict.fromkeys(_EDIT_METADATA_FIELDS, lit(None)))
            )

    def merge(self, edits_df: DataFrame) -> None:
        """Apply each trade's latest edit, replacing or deleting all rows with that trade_id.

        Edits with a null trade_id are quarantined in ``set_aside``.
        """
        missing_id_df = edits_df.where(~has_trade_id()).distinct()
        with self.store.step():
            execute_concurrently(
                edits_df.sparkSession,
                lambda: self._apply_last(edits_df),
                lambda: self.set_aside.upsert(missing_id_df),
            )

    def _apply_last(self, edits_df: DataFrame) -> None:
        with staging(edits_df.sparkSession) as stage:
            latest_df = stage(get_latest_edits(edits_df))
            self.rows.upsert(
                filter_newer_records(
                    latest_df, self.rows.read_keys(latest_df), "trade_id", EDIT_ORDER
                )
            )

    def read(self, *metadata_cols: str) -> DataFrame:
        """Return the current trades, excluding deleted ones.

        ``metadata_cols`` can add edit_id and edited_at, which are null for trades that were never edited.
        """
        return (
            self.rows.read().where(~is_delete()).select(*TRADE_COLUMNS, *metadata_cols)
        )


def trades_as_of(
    trades_df: DataFrame, edits_df: DataFrame, as_of: dt.datetime | str
) -> DataFrame:
    """Return a point-in-time snapshot of the trade log, applying only edits received at or before ``as_of``."""
    cutoff = lit(str(dt.datetime.fromisoformat(str(as_of)))).cast(TIME)
    latest_df = staged(get_latest_edits(edits_df.where(col("received_at") <= cutoff)))
    unedited_df = join_dimension(
        trades_df, latest_df.select("trade_id"), ["trade_id"], "left_anti"
    )
    return unedited_df.unionByName(latest_df.where(~is_delete()).select(*TRADE_COLUMNS))


def trade_version_history(edits_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each edited trade and its validity period.

    A no-op edit creates no version. A delete closes the current version without opening another. Only the edit
    keys and a hash of the trade columns are sorted; the trade columns themselves are shuffled once.
    """
    edits_df = edits_df.where(has_trade_id())
    row_hash = unhex(
        sha2(to_json(array(*(col(name).cast("string") for name in TRADE_COLUMNS))), 256)
    )
    states_df = edits_df.select(
        "trade_id", *EDIT_ORDER, when(~is_delete(), row_hash).alias("state")
    ).distinct()
    state_changes = (
        OrderedGroups.sort(states_df, ["trade_id"], EDIT_ORDER)
        .previous(earlier_state=col("state"))
        .where(~col("state").eqNullSafe(col("earlier_state")))
        .drop("earlier_state")
        .checkpointed()
    )
    versions_df = (
        state_changes.following(valid_to=col("edited_at"))
        .where(isnotnull("state"))
        .running_sums(version_no=lit(1))
        .to_frame()
        .select("edit_id", "version_no", "valid_to")
    )
    return versions_df.join(
        first_per_key(edits_df, ["edit_id"], ["edited_at"]), "edit_id"
    ).select(
        "edit_id",
        col("version_no").cast("int"),
        col("edited_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
        *TRADE_COLUMNS,
    )


def run_trade_edits_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to a stored trade table."""
    table = TradeTable(
        Store(spark, store or get_unique_work_path(spark, "trade-table"))
    )
    table.create_if_missing(read_trades(spark, data_dir))
    table.merge(read_table(spark, data_dir, "trade_edits"))
    return table.read()


def run_trade_version_history(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write every version of each edited trade with its validity period (SCD Type 2)."""
    history_df = trade_version_history(read_table(spark, data_dir, "trade_edits"))
    return overwrite_parquet(
        history_df, store or get_unique_work_path(spark, "trade-history")
    )


def run_trades_as_of(
    spark: SparkSession, data_dir: str, time: str = "2023-02-01 00:00:00"
) -> DataFrame:
    """Rebuild a point-in-time snapshot of the trade log from the edits received by the given time."""
    return trades_as_of(
        read_trades(spark, data_dir), read_table(spark, data_dir, "trade_edits"), time
    )
