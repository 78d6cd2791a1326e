"""Repeat purchases per account and symbol. Trades are aggregated per day before window functions are applied."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, unix_date, when

from lotbook.functions.dates import is_valid_date
from lotbook.functions.trades import (
    EXIT_DATE_COLUMN,
    closed_trades,
    has_holding_period,
    has_symbol,
    is_closed,
    profit,
    symbol,
)
from lotbook.operators.joins import join_lookup
from lotbook.plans.holdings.positions import build_position_events
from lotbook.sources.datasets import read_trades

_HOLDING_KEY = ["account_id", "symbol"]


def holding_spells(trades: DataFrame) -> DataFrame:
    """Merge closed trades that overlap, directly or transitively, into holding periods (gaps and islands)."""
    daily_totals = (
        closed_trades(trades)
        .where(has_holding_period() & has_symbol())
        .groupBy("account_id", symbol().alias("symbol"), "entry_date")
        .agg(
            F.max(EXIT_DATE_COLUMN).alias("end_date"),
            count("*").alias("trades"),
            F.sum("profit").alias("profit"),
        )
    )
    entry_window = Window.partitionBy(*_HOLDING_KEY).orderBy("entry_date")
    max_prior_end = F.max("end_date").over(
        entry_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_totals.withColumn(
            "spell", count_if(col("entry_date") > max_prior_end).over(entry_window)
        )
        .groupBy(*_HOLDING_KEY, "spell")
        .agg(
            F.min("entry_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("trades").alias("trades"),
            F.sum("profit").alias("profit"),
        )
        .drop("spell")
    )


def rebuys_after_loss(trades: DataFrame, within_days: int = 30) -> DataFrame:
    """Return losing trades whose stock the account rebought within ``within_days`` after exit, with rebuy results."""
    is_loss = is_closed() & has_holding_period() & (col("profit") < 0)
    valid_trades = (
        trades.where(is_valid_date("entry_date") & has_symbol())
        .withColumns({"symbol": symbol(), "profit": profit()})
        .withColumn("exit_date", when(is_loss, col(EXIT_DATE_COLUMN)))
    )
    is_entry = col("change") > 0
    daily_totals = (
        build_position_events(valid_trades, col("entry_date"), col("exit_date"))
        .groupBy(*_HOLDING_KEY, "day")
        .agg(
            count_if(is_entry).alias("entries"),
            F.sum(when(is_entry, col("profit"))).alias("profit"),
            bool_or(~is_entry).alias("has_loss"),
        )
    )
    rebuy_window = (
        Window.partitionBy(*_HOLDING_KEY)
        .orderBy(unix_date("day"))
        .rangeBetween(1, within_days)
    )
    rebuys = daily_totals.select(
        *_HOLDING_KEY,
        col("day").alias("exit_date"),
        "has_loss",
        F.sum("entries").over(rebuy_window).alias("rebuys"),
        F.min(when(col("entries") > 0, col("day")))
        .over(rebuy_window)
        .alias("first_rebuy_date"),
        F.sum("profit").over(rebuy_window).alias("rebuy_profit"),
    ).where(col("has_loss") & (col("rebuys") > 0))
    losses = valid_trades.where(is_loss).select(
        "trade_id", *_HOLDING_KEY, "exit_date", col("profit").alias("loss")
    )
    return join_lookup(
        losses, rebuys.drop("has_loss"), [*_HOLDING_KEY, "exit_date"], "inner"
    )


def run_holding_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an account's overlapping trades in a stock into continuous holding periods."""
    return holding_spells(read_trades(spark, data_dir))


def run_rebuys_after_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find losing trades whose stock was rebought shortly after the exit."""
    return rebuys_after_loss(read_trades(spark, data_dir))
