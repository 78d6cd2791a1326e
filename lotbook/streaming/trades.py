"""Maintain current trade state and metrics from streams of edits or newly logged trades."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    collect_list,
    dense_rank,
    desc_nulls_last,
    inline,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lotbook.functions.rates import MOVING_AVERAGE_ROWS, percent, round_mean, win_rate
from lotbook.jobs.edits import TradeTable
from lotbook.jobs.monthly_totals import MonthlyTotals
from lotbook.plans.accounts.curves import daily_outcomes
from lotbook.session import staging, get_unique_work_path
from lotbook.sources.datasets import stream_table
from lotbook.sources.versioned import VersionedTable
from lotbook.streaming.base import StreamJob

_ACCOUNT_WIN_RATE_SCHEMA = """
    account_id bigint, trades_won bigint, trades_total bigint, last_exit_date date, win_rate double,
    win_rate_10_sma double, days array<struct<exit_date: date, won: bigint, total: bigint>>
"""


class TradeUpserts(StreamJob):
    """Maintain the current state of each trade, handling late and duplicate edits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = TradeTable(self.store)

    def apply(self, batch_df: DataFrame) -> None:
        self.table.merge(batch_df)

    def read(self) -> DataFrame:
        return self.table.read("edit_id", "edited_at")


class MonthlyReturn(StreamJob):
    """Maintain each account's monthly return, retracting the profit of corrected, reopened and deleted trades."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.monthly = MonthlyTotals(self.store, per_account=True)

    def apply(self, batch_df: DataFrame) -> None:
        self.monthly.apply(batch_df)

    def read(self) -> DataFrame:
        return self.monthly.totals.read().withColumnRenamed(
            "profit", "sum_profit_per_month"
        )


class AccountWinRate(StreamJob):
    """Maintain each account's win rate and its ten-day moving average from out-of-order trades.

    A day that leaves the window of an account's last ten exit dates never re-enters it. The state therefore holds
    daily counts for those ten days, plus one entry with a null date that aggregates all earlier days.
    """

    is_idempotent = False

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.accounts = VersionedTable(
            self.store,
            "accounts",
            StructType.fromDDL(_ACCOUNT_WIN_RATE_SCHEMA),
            ["account_id"],
        )

    def apply(self, batch_df: DataFrame) -> None:
        with staging(self.spark) as stage:
            batch_counts = stage(daily_outcomes(batch_df))
            stored_counts = self.accounts.read_keys(batch_counts).select(
                "account_id", inline("days")
            )
            self.accounts.upsert(
                _compute_account_win_rates(batch_counts.unionByName(stored_counts))
            )

    def read(self) -> DataFrame:
        return self.accounts.read().drop("days")


def _compute_account_win_rates(daily_counts: DataFrame) -> DataFrame:
    account_window = Window.partitionBy("account_id")
    is_recent = (
        dense_rank().over(account_window.orderBy(desc_nulls_last("exit_date")))
        <= MOVING_AVERAGE_ROWS
    )
    cumulative_window = account_window.orderBy(asc_nulls_first("exit_date"))
    won, total = F.sum("won"), F.sum("total")
    return (
        daily_counts.withColumn("exit_date", when(is_recent, col("exit_date")))
        .groupBy("account_id", "exit_date")
        .agg(won.alias("won"), total.alias("total"))
        .withColumn(
            "rate",
            when(
                isnotnull("exit_date"),
                percent(won.over(cumulative_window), total.over(cumulative_window)),
            ),
        )
        .groupBy("account_id")
        .agg(
            won.alias("trades_won"),
            total.alias("trades_total"),
            F.max("exit_date").alias("last_exit_date"),
            win_rate(won, total).alias("win_rate"),
            round_mean(avg("rate"), 1).alias("win_rate_10_sma"),
            collect_list(struct("exit_date", "won", "total")).alias("days"),
        )
    )


def run_stream_trade_upserts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert each trade's current state, handling late and duplicate edits."""
    job = TradeUpserts(spark, store or get_unique_work_path(spark, "trade-upserts"))
    return job.catch_up(stream_table(spark, data_dir, "trade_edits"))


def run_stream_monthly_return(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally update each account's monthly return from edits."""
    job = MonthlyReturn(spark, store or get_unique_work_path(spark, "monthly-return"))
    return job.catch_up(stream_table(spark, data_dir, "trade_edits"))


def run_stream_account_win_rate(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Incrementally update each account's win rate as trades arrive out of order."""
    job = AccountWinRate(
        spark, store or get_unique_work_path(spark, "account-win-rate")
    )
    return job.catch_up(stream_table(spark, data_dir, "trades"))
