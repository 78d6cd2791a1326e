"""Account-level time series.

Trades are aggregated per day or month first, so an account's window size is bounded by the date range rather
than by its trade count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
    year,
)

from lotbook.functions.dates import (
    is_valid_date,
    format_month,
    month_index,
    month_start,
)
from lotbook.functions.rates import MOVING_AVERAGE_ROWS, percent, round_mean, win_rate
from lotbook.functions.trades import EXIT_DATE_COLUMN, closed_trades, legs, sale_profit
from lotbook.operators.joins import join_lookup
from lotbook.operators.quantiles import compute_value_ranks
from lotbook.session import checkpointed
from lotbook.sources.datasets import read_trades


def daily_outcomes(trades: DataFrame) -> DataFrame:
    """Count total and winning closed trades per account and exit_date, excluding those with a null trade_id."""
    return (
        closed_trades(trades)
        .where(col("trade_id").isNotNull() & is_valid_date(EXIT_DATE_COLUMN))
        .groupBy("account_id", col(EXIT_DATE_COLUMN).alias("exit_date"))
        .agg(count_if(col("profit") > 0).alias("won"), count("*").alias("total"))
    )


def account_win_rate_cumulative(trades: DataFrame) -> DataFrame:
    """Compute each account's cumulative win rate, its ten-day moving average, and the rolling 30-day win rate."""
    by_day = Window.partitionBy("account_id").orderBy("day_number")
    moving_avg_window = by_day.rowsBetween(1 - MOVING_AVERAGE_ROWS, Window.currentRow)
    last_30_days = by_day.rangeBetween(-29, Window.currentRow)
    return (
        daily_outcomes(trades)
        .withColumn("day_number", unix_date("exit_date"))
        .withColumns(
            {
                "trades_won": F.sum("won").over(by_day),
                "trades_total": F.sum("total").over(by_day),
            }
        )
        .select(
            "account_id",
            "exit_date",
            "trades_won",
            "trades_total",
            win_rate("trades_won", "trades_total").alias("win_rate_cumulative"),
            round_mean(
                avg(percent("trades_won", "trades_total")).over(moving_avg_window), 1
            ).alias("win_rate_10_sma"),
            win_rate(
                F.sum("won").over(last_30_days), F.sum("total").over(last_30_days)
            ).alias("win_rate_30_days"),
        )
    )


def account_monthly_return(trades: DataFrame) -> DataFrame:
    """Build monthly statements from each account's first close to its last, ranked by profit across accounts."""
    by_month = Window.partitionBy("account_id").orderBy("month")
    active_months = (
        closed_trades(trades)
        .where(is_valid_date("sell_datetime"))
        .groupBy("account_id", month_start("sell_datetime").alias("month"))
        .agg(count("*").alias("trades"), F.sum("profit").alias("profit"))
        .withColumn(
            "months_to_next",
            month_index(lead("month").over(by_month)) - month_index(col("month")),
        )
    )
    # Fill gaps by exploding each active month into itself and the inactive months that follow it.
    is_active = col("offset") == 0
    months = active_months.withColumn(
        "offset", explode(sequence(lit(0), coalesce("months_to_next", lit(1)) - 1))
    )
    statements = checkpointed(
        months.select(
            "account_id",
            add_months("month", "offset").alias("month"),
            *(
                when(is_active, col(name)).otherwise(0).alias(name)
                for name in ("trades", "profit")
            ),
        ).withColumns(
            {
                "profit_year_to_date": F.sum("profit").over(
                    by_month.partitionBy("account_id", year("month"))
                ),
                "profit_to_date": F.sum("profit").over(by_month),
            }
        )
    )
    ranks = compute_value_ranks(statements, ["month"], "profit").select(
        "month",
        "profit",
        (col("rows_ranked") - col("rows_through") + 1).alias("month_rank"),
    )
    return join_lookup(statements, ranks, ["month", "profit"], "inner").select(
        "account_id",
        format_month("month").alias("month_of_date"),
        "trades",
        "profit",
        "profit_year_to_date",
        "profit_to_date",
        "month_rank",
    )


def daily_profits(trades: DataFrame) -> DataFrame:
    """Compute sale_count and day_profit per account and sell_date. Each partial sale counts on its own date."""
    return (
        legs(trades)
        .where(is_valid_date("sell_date"))
        .dropna(subset=["sell_price", "sell_amount", "entry_price"])
        .groupBy("account_id", "sell_date")
        .agg(count("*").alias("sale_count"), F.sum(sale_profit()).alias("day_profit"))
    )


def account_equity_curve(trades: DataFrame) -> DataFrame:
    """Compute each account's cumulative realized profit by day, with its running peak and drawdown."""
    by_day = Window.partitionBy("account_id").orderBy("sell_date")
    return (
        daily_profits(trades)
        .withColumn("running_profit", F.sum("day_profit").over(by_day))
        .withColumn(
            "peak_profit", greatest(F.max("running_profit").over(by_day), lit(0))
        )
        .withColumn("drawdown", col("peak_profit") - col("running_profit"))
    )


def drawdown_episodes(trades: DataFrame) -> DataFrame:
    """Return each period of consecutive sell dates that an account was in drawdown, with depth and recovery date."""
    by_day = Window.partitionBy("account_id").orderBy("sell_date")
    equity_curve = account_equity_curve(trades).withColumns(
        {
            "episode": count_if(col("drawdown") == 0).over(by_day),
            "next_date": lead("sell_date").over(by_day),
        }
    )
    return (
        equity_curve.where(col("drawdown") > 0)
        .groupBy("account_id", "episode")
        .agg(
            F.min("sell_date").alias("start_date"),
            count("*").alias("sell_days"),
            F.max("drawdown").alias("depth"),
            min_by("sell_date", struct(-col("drawdown"), "sell_date")).alias(
                "trough_date"
            ),
            max_by("next_date", "sell_date").alias("recovery_date"),
        )
        .drop("episode")
    )


def run_account_win_rate_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's cumulative and rolling 30-day win rates."""
    return account_win_rate_cumulative(read_trades(spark, data_dir))


def run_account_monthly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements for each account, ranked by profit across accounts."""
    return account_monthly_return(read_trades(spark, data_dir))


def run_account_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's realized profit, peak and drawdown by day."""
    return account_equity_curve(read_trades(spark, data_dir))


def run_drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's drawdown periods."""
    return drawdown_episodes(read_trades(spark, data_dir))
