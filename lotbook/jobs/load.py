"""End-to-end batch load from stored responses to the trade table and the dashboard exports."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from lotbook.jobs.exports import DASHBOARD_VIEWS, export_views
from lotbook.operators.joins import join_dimension
from lotbook.plans.sheets.records import (
    PREVIEW_RECORDS,
    get_first_records,
    stage_preview,
    typed_sheet_rows,
    cast_to_trades,
)
from lotbook.plans.views.catalog import BASE_VIEW, build_standard_views
from lotbook.plans.views.published import (
    TABLE_NAME,
    register_published_views,
    publish_views,
    trade_log,
)
from lotbook.schema import SHEET_PULLS
from lotbook.session import StageFn, execute_concurrently, staging, get_unique_work_path
from lotbook.sources.csv_files import write_csv
from lotbook.sources.database import Database
from lotbook.sources.datasets import overwrite_parquet, read_table, table_path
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

log = logging.getLogger(__name__)

# Maps each small view to its (label column, metric column).
_VIEW_SUMMARY_COLUMNS = {
    "monthly_return": ("month_of_date", "sum_profit_per_month"),
    "win_rate_cumulative": ("sell_shares_date_3", "win_rate_cumulative"),
    "win_rate_by_entry_weekday": ("day_of_week", "win_rate_by_entry_day"),
}


def sheet_load_and_export(
    spark: SparkSession,
    pulls_path: str,
    output_dir: str,
    database: Database | None = None,
    database_table: str = TABLE_NAME,
) -> DataFrame:
    """Load each sheet's latest usable response, export the result, and return the loaded table.

    Writes the following under ``output_dir``: the table (trade_log), its standard views (views), the failed fetches
    (unusable_pulls), a sample for spot checks (preview), and a CSV directory for the table and each dashboard view
    (csv/NAME). The views are also registered in this session. They serve the previous load until the new one is
    complete, and an interrupted run is safe to rerun. If a database is given, its table is overwritten.
    """
    pulls = spark.read.schema(SHEET_PULLS).parquet(pulls_path)
    store = Store(spark, output_dir)
    trade_table = trade_log(store)
    summary_table = VersionedTable(
        store, "judged_pulls", PULL_SUMMARIES_SCHEMA, keys=["pull_id"]
    )
    with store.step(), staging(spark) as stage:
        summaries, new_summaries = _validate_new_pulls(pulls, summary_table, stage)
        latest_pulls = stage(get_latest_pull_per_sheet(summaries.where(is_usable())))
        execute_concurrently(
            spark,
            lambda: trade_table.replace(
                cast_to_trades(
                    extract_pull_records(
                        pulls, latest_pulls.select("pull_id", "account_id")
                    )
                )
            ),
            lambda: summary_table.append(new_summaries),
            lambda: _report_invalid_pulls(summaries, f"{output_dir}/unusable_pulls"),
            lambda: _save_preview(
                _get_preview_records(pulls, latest_pulls), output_dir
            ),
        )

    trades = trade_table.read()
    publish_views(store)
    if database:
        database.overwrite(trades, database_table)
    execute_concurrently(
        spark,
        lambda: register_published_views(spark, output_dir),
        lambda: write_csv(trades, f"{output_dir}/csv/{TABLE_NAME}"),
        lambda: export_views(
            build_standard_views(trades, DASHBOARD_VIEWS), f"{output_dir}/csv"
        ),
    )
    return trades


def _validate_new_pulls(
    pulls: DataFrame, summary_table: VersionedTable, stage: StageFn
) -> tuple[DataFrame, DataFrame]:
    """Return (all summaries, new summaries). Only pulls that no previous run validated have their bodies parsed."""
    if not summary_table.exists():
        new_summaries = stage(summarize_pulls(pulls))
        return new_summaries, new_summaries
    new_summaries = stage(
        summarize_pulls(exclude_known_pulls(pulls, summary_table.read()))
    )
    return (
        join_dimension(
            summary_table.read(), pulls.select("pull_id"), ["pull_id"], "left_semi"
        ).unionByName(new_summaries),
        new_summaries,
    )


def _report_invalid_pulls(summaries: DataFrame, path: str) -> None:
    invalid_pulls = overwrite_parquet(
        summaries.where(~is_usable()).drop("records", "short_records"), path
    )
    for status, count in (
        invalid_pulls.groupBy("status").count().orderBy("status").collect()
    ):
        log.warning(
            "Skipped %d pulls with status %s; they are listed in %s.",
            count,
            status,
            path,
        )


def _get_preview_records(pulls: DataFrame, latest_pulls: DataFrame) -> DataFrame:
    """Extract records from only the few pulls that can contain the first records."""
    first_pulls = (
        latest_pulls.where(col("records") > 0)
        .orderBy("sheet_id")
        .select("pull_id")
        .take(PREVIEW_RECORDS)
    )
    return extract_pull_records(
        pulls.where(col("pull_id").isin([row.pull_id for row in first_pulls]))
    )


def _save_preview(records: DataFrame, output_dir: str) -> None:
    for row in overwrite_parquet(
        stage_preview(records), f"{output_dir}/preview"
    ).collect():
        log.info("Preview: %s", row.asDict())


def load_and_publish_views(sheet_rows: DataFrame, output_dir: str) -> None:
    """Overwrite the trade table in ``output_dir`` with typed rows, save a preview, and publish the standard views."""
    store = Store(sheet_rows.sparkSession, output_dir)
    execute_concurrently(
        store.spark,
        lambda: trade_log(store).replace(typed_sheet_rows(sheet_rows)),
        lambda: _save_preview(get_first_records(sheet_rows), output_dir),
    )
    publish_views(store)


def summarize_views(spark: SparkSession) -> DataFrame:
    """Return the label and main metric of each row in the session's small views, numbered in query order."""

    def summarize_view(name: str, label_col: str, metric_col: str) -> DataFrame:
        # An unpartitioned window is safe here: these views have at most one row per day.
        position = row_number().over(Window.orderBy("arrival"))
        return spark.sql(
            f"SELECT *, monotonically_increasing_id() AS arrival FROM {name}"
        ).select(
            lit(name).alias("view_name"),
            position.cast("bigint").alias("view_position"),
            col(label_col).cast("string").alias("row_label"),
            col(metric_col).cast("double").alias("figure"),
        )

    return reduce(
        DataFrame.union,
        (
            summarize_view(name, *columns)
            for name, columns in _VIEW_SUMMARY_COLUMNS.items()
        ),
    )


def run_load_and_publish_views(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load raw sheet rows and publish the views, then reload the rows and summarize the views from a new session."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    output_dir = store or get_unique_work_path(spark, "published")
    load_and_publish_views(sheet_rows, output_dir)
    trade_log(Store(spark, output_dir)).replace(typed_sheet_rows(sheet_rows))
    reader_session = spark.newSession()
    register_published_views(reader_session, output_dir)
    log.info(
        "Published %d trades in %s.",
        reader_session.sql(f"SELECT * FROM {BASE_VIEW}").count(),
        output_dir,
    )
    return summarize_views(reader_session)


def run_sheet_load_and_export(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load each sheet's latest response, then export the trade table and the dashboard views."""
    return sheet_load_and_export(
        spark,
        table_path(data_dir, "sheet_pulls"),
        store or get_unique_work_path(spark, "load"),
    )
