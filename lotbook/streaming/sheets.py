"""Streaming ingestion of sheet pull responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotbook.operators.ranking import filter_newer_records
from lotbook.plans.sheets.records import cast_to_trades
from lotbook.schema import TRADES
from lotbook.session import staging, get_unique_work_path
from lotbook.sources.datasets import stream_table
from lotbook.sources.responses import (
    FETCH_ORDER,
    PULL_SUMMARIES_SCHEMA,
    is_usable,
    get_latest_pull_per_sheet,
    extract_pull_records,
    summarize_pulls,
)
from lotbook.sources.versioned import VersionedTable
from lotbook.streaming.base import StreamJob


class SheetLoad(StreamJob):
    """Overwrite each sheet's rows in the trade table with its latest usable pull, unless a newer one is already loaded."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.origin = StructType.fromDDL("sheet_id bigint, row_no int, pull_id bigint")
        self.trades = VersionedTable(
            self.store, "trades", StructType([*self.origin, *TRADES]), ["sheet_id"]
        )
        self.loaded_pulls = VersionedTable(
            self.store, "loaded_pulls", PULL_SUMMARIES_SCHEMA, ["sheet_id"]
        )
        self.unusable_pulls = VersionedTable(
            self.store, "unusable_pulls", PULL_SUMMARIES_SCHEMA, ["pull_id"]
        )

    def apply(self, batch_df: DataFrame) -> None:
        with staging(self.spark) as stage:
            summaries = stage(summarize_pulls(batch_df))
            loaded_pulls = self.loaded_pulls.read_keys(summaries)
            newer_pulls = stage(
                filter_newer_records(
                    get_latest_pull_per_sheet(summaries.where(is_usable())),
                    loaded_pulls,
                    "sheet_id",
                    FETCH_ORDER,
                )
            )
            self.unusable_pulls.upsert(summaries.where(~is_usable()))
            self.trades.replace_groups(
                newer_pulls,
                cast_to_trades(
                    extract_pull_records(batch_df, newer_pulls), *self.origin.names
                ),
            )
            self.loaded_pulls.upsert(newer_pulls)

    def read(self) -> DataFrame:
        return self.trades.read()


def run_stream_sheet_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest responses as they arrive, keeping the latest usable pull for each sheet."""
    job = SheetLoad(spark, store or get_unique_work_path(spark, "sheet-load"))
    return job.catch_up(stream_table(spark, data_dir, "sheet_pulls"))
