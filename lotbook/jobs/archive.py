"""Archive of the trade log, partitioned by close month so that queries can use partition pruning."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from lotbook.folders import require_replaceable
from lotbook.functions.dates import date_literal, format_month
from lotbook.functions.trades import is_open, profit
from lotbook.schema import TEXT, TIME, TRADES, extend
from lotbook.session import staging, get_unique_work_path
from lotbook.sources.datasets import overwrite_parquet, read_trades

PARTITION_COLUMN = "close_month"


def _with_partition_column(trades_df: DataFrame) -> DataFrame:
    month = when(is_open(), "open").otherwise(
        coalesce(format_month("sell_datetime"), lit("unknown"))
    )
    return trades_df.withColumn(PARTITION_COLUMN, month)


def _write(df: DataFrame, path: str, overwrite_mode: str) -> None:
    require_replaceable(df.sparkSession, path, prefix=f"{PARTITION_COLUMN}=")
    # Rebalance for evenly sized files: small months are coalesced and large ones are split.
    writer = df.hint("rebalance", PARTITION_COLUMN).write.option(
        "partitionOverwriteMode", overwrite_mode
    )
    writer.parquet(path, mode="overwrite", partitionBy=PARTITION_COLUMN)


def write_archive(trades_df: DataFrame, path: str) -> None:
    """Overwrite the archive, partitioning the trades by close month.

    Open trades go to the 'open' partition, and closed trades with a null close timestamp go to 'unknown'.
    """
    _write(_with_partition_column(trades_df), path, "static")


def filter_to_partition(trades_df: DataFrame, month: str) -> DataFrame:
    """Return the trades for one partition, filtering directly on the close timestamp to allow predicate pushdown."""
    if month == "open":
        return trades_df.where(is_open())
    if month == "unknown":
        return trades_df.where(isnull("sell_datetime"))
    if not re.fullmatch(r"\d{4}-\d\d", month):
        raise ValueError(f"A month is yyyy-MM, 'open' or 'unknown', not {month!r}.")
    start = date_literal(f"{month}-01")
    close_ts = col("sell_datetime")
    return trades_df.where(
        (close_ts >= start.cast(TIME))
        & (close_ts < add_months(start, 1).cast(TIME))
        & ~is_open()
    )


def backfill_month(trades_df: DataFrame, path: str, month: str) -> None:
    """Overwrite one partition from the given trades, leaving all other partitions untouched."""
    with staging(trades_df.sparkSession) as stage:
        partition_df = stage(filter_to_partition(trades_df, month))
        if partition_df.isEmpty():
            # Dynamic overwrite only replaces partitions that receive rows, so clear this one explicitly.
            overwrite_parquet(partition_df, f"{path}/{PARTITION_COLUMN}={month}")
        else:
            _write(_with_partition_column(partition_df), path, "dynamic")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(extend(TRADES, close_month=TEXT)).parquet(path)


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    return archive_df.groupBy(PARTITION_COLUMN).agg(
        count("*").alias("trades"),
        count_distinct("account_id").alias("accounts"),
        F.sum(profit()).alias("profit"),
    )


def run_trade_archive_by_month(
    spark: SparkSession, data_dir: str, month: str = "2021-11", store: str | None = None
) -> DataFrame:
    """Archive the trade log partitioned by close month, then backfill one month."""
    trades_df = read_trades(spark, data_dir)
    path = store or get_unique_work_path(spark, "archive")
    write_archive(trades_df, path)
    backfill_month(trades_df, path, month)
    return summarize_archive(read_archive(spark, path))
