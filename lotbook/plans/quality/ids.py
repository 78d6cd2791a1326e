"""Data quality checks for trade ids, which are entered manually and have no uniqueness constraint."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    when,
)

from lotbook.functions.dates import (
    format_month,
    month_start,
    weekday_name,
    weekday_number,
)
from lotbook.functions.rates import win_rate
from lotbook.functions.trades import is_closed, profit
from lotbook.operators.joins import join_lookup
from lotbook.sources.datasets import read_trades


def split_by_id_uniqueness(trades: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split trades into rows with a unique id and rows with a null or duplicate id.

    The split only counts ids, so full-row comparison can be limited to the few rows in the second group.
    """
    id_counts = (
        trades.dropna(subset="trade_id")
        .groupBy("trade_id")
        .agg(count("*").alias("uses"))
    )
    with_counts = join_lookup(trades, id_counts.where(col("uses") > 1), ["trade_id"])
    is_unique = isnotnull("trade_id") & isnull("uses")
    return with_counts.where(is_unique).drop("uses"), with_counts.where(
        ~is_unique
    ).drop("uses")


def duplicate_trade_ids(trades: DataFrame) -> DataFrame:
    """Return null and duplicate trade ids, distinguishing exact duplicates from conflicting rows."""
    _, non_unique = split_by_id_uniqueness(trades)
    versions = non_unique.groupBy(*trades.columns).agg(count("*").alias("copies"))
    id_stats = versions.groupBy("trade_id").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("versions"),
        count_distinct("account_id").alias("accounts"),
    )
    problem = when(isnull("trade_id"), "missing_id").when(
        col("versions") == 1, "exact_repeat"
    )
    return id_stats.withColumn("problem", problem.otherwise("conflict"))


def monthly_return_id_fanout(trades: DataFrame) -> DataFrame:
    """Compute the error in monthly profit caused by self-joining the trade log on trade id.

    The join is never materialized: n rows of an id with m rows in total fan out to n * m rows.
    """
    id_month_totals = trades.groupBy(
        "trade_id",
        is_closed().alias("closed"),
        month_start("sell_datetime").alias("month"),
    ).agg(count("*").alias("rows"), F.sum(profit()).alias("profit"))
    # Each id is already aggregated to one row per month, so window partitions are small.
    id_window = Window.partitionBy("trade_id")
    joinable_row_count = when(isnull("trade_id"), 0).otherwise(col("rows"))
    return (
        id_month_totals.withColumns(
            {
                "matched_rows": joinable_row_count * F.sum("rows").over(id_window),
                "matched_profit": joinable_row_count * F.sum("profit").over(id_window),
            }
        )
        .where("closed")
        .groupBy("month")
        .agg(
            F.sum("rows").alias("closed_rows"),
            F.sum("profit").alias("own_profit"),
            F.sum("matched_rows").alias("matched_rows"),
            F.sum("matched_profit").alias("matched_profit"),
        )
        .select(
            format_month("month").alias("month_of_date"),
            "closed_rows",
            "own_profit",
            "matched_rows",
            "matched_profit",
            (col("matched_profit") - col("own_profit")).alias("distortion"),
        )
    )


def weekday_win_rate_id_fanout(trades: DataFrame) -> DataFrame:
    """Compare the win rate by weekday with and without the fan-out from joining weekdays on trade id.

    The join counts each trade, open or closed, once per row that shares its id, under that row's weekday.
    """
    id_weekday_counts = (
        trades.dropna(subset="trade_id")
        .groupBy("trade_id", weekday_number("entry_date").alias("day_of_week_num"))
        .agg(count_if(profit() > 0).alias("own_won"), count("*").alias("own_total"))
    )
    # Each id is already aggregated to one row per weekday, so window partitions are small.
    id_window = Window.partitionBy("trade_id")
    fanout_counts = {
        f"matched_{name}": col("own_total") * F.sum(f"own_{name}").over(id_window)
        for name in ("won", "total")
    }
    return (
        id_weekday_counts.withColumns(fanout_counts)
        .groupBy(
            "day_of_week_num", weekday_name(col("day_of_week_num")).alias("day_of_week")
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("own_won", "own_total", *fanout_counts)
            )
        )
        .withColumns(
            {
                f"{prefix}_win_rate": win_rate(f"{prefix}_won", f"{prefix}_total")
                for prefix in ("own", "matched")
            }
        )
    )


def run_duplicate_trade_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate trade ids."""
    return duplicate_trade_ids(read_trades(spark, data_dir))


def run_monthly_return_id_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how missing or duplicate ids distort monthly profit in reports that join on id."""
    return monthly_return_id_fanout(read_trades(spark, data_dir))


def run_weekday_win_rate_id_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how duplicate ids distort the weekday win rate in reports that join on id."""
    return weekday_win_rate_id_fanout(read_trades(spark, data_dir))
