"""Register the standard views in the session catalog so analysts can query them with SQL."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, count, lit

from lotbook.plans.views.enriched import enriched_trades
from lotbook.plans.views.returns import monthly_return
from lotbook.plans.views.win_rates import win_rate_by_entry_weekday, win_rate_cumulative
from lotbook.sources.datasets import read_trades

BASE_VIEW = "enriched_trades"
METRIC_VIEWS = {
    "monthly_return": monthly_return,
    "win_rate_cumulative": win_rate_cumulative,
    "win_rate_by_entry_weekday": win_rate_by_entry_weekday,
}
VIEW_NAMES = (BASE_VIEW, *METRIC_VIEWS)

# Sort columns for each metric view (ascending, nulls last).
VIEW_ORDER = {
    "monthly_return": ("month_of_date",),
    "win_rate_cumulative": ("sell_datetime", "sell_shares_date_3"),
    "win_rate_by_entry_weekday": ("day_of_week_num",),
}


def build_standard_views(
    trades: DataFrame, names: Iterable[str] = VIEW_NAMES
) -> dict[str, DataFrame]:
    """Return unsorted DataFrames keyed by view name, without registering them in the catalog."""
    enriched = enriched_trades(trades)
    return {
        name: enriched if name == BASE_VIEW else METRIC_VIEWS[name](enriched)
        for name in names
    }


def apply_view_order(name: str, df: DataFrame) -> DataFrame:
    """Sort the DataFrame by the named view's sort columns, if it has any."""
    return (
        df.orderBy(*map(asc_nulls_last, VIEW_ORDER[name])) if name in VIEW_ORDER else df
    )


def create_views(trades: DataFrame) -> None:
    """Create or replace the session's temporary views. No data is materialized."""
    enriched_trades(trades).createOrReplaceTempView(BASE_VIEW)
    enriched = trades.sparkSession.table(BASE_VIEW)
    for name, build_view in METRIC_VIEWS.items():
        apply_view_order(name, build_view(enriched)).createOrReplaceTempView(name)


def drop_views(spark: SparkSession) -> None:
    """Drop the views in reverse dependency order. The underlying trade data is unaffected."""
    for name in reversed(VIEW_NAMES):
        spark.catalog.dropTempView(name)


def view_catalog_lifecycle(trades: DataFrame) -> DataFrame:
    """Create, replace, query and drop the views, reporting their sizes and catalog state before and after the drop."""
    spark = trades.sparkSession
    create_views(trades)
    create_views(trades)
    view_dfs = {name: spark.sql(f"SELECT * FROM {name}") for name in VIEW_NAMES}
    listed_before_drop = {name: spark.catalog.tableExists(name) for name in VIEW_NAMES}
    drop_views(spark)
    reports = (
        df.select(
            lit(name).alias("view_name"),
            lit(len(df.columns)).alias("column_count"),
            count("*").alias("row_count"),
            lit(listed_before_drop[name]).alias("listed_before_drop"),
            lit(spark.catalog.tableExists(name)).alias("listed_after_drop"),
        )
        for name, df in view_dfs.items()
    )
    return reduce(DataFrame.unionByName, reports)


def run_view_catalog_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, replace, query and drop the standard SQL views."""
    return view_catalog_lifecycle(read_trades(spark, data_dir))
