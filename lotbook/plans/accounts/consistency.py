"""Analyses of whether an account's past results predict its later performance."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_if,
    least,
    lit,
    try_divide,
    when,
    year,
)

from lotbook.functions.dates import is_valid_date
from lotbook.functions.rates import outcome_counts, outcome_totals
from lotbook.functions.trades import closed_trades, get_trades_with_risk_reward
from lotbook.operators.joins import join_lookup
from lotbook.operators.quantiles import quantile_bucket, compute_value_ranks
from lotbook.plans.accounts.curves import daily_profits
from lotbook.session import checkpointed
from lotbook.sources.datasets import read_trades


def results_after_losing_days(trades: DataFrame, max_streak: int = 5) -> DataFrame:
    """Aggregate results and risk of closed trades by the account's number of consecutive losing days before entry.

    Risk that rises with the streak length indicates loss chasing. Days without a sale neither extend nor
    end a streak, and streak lengths are capped at ``max_streak``.
    """
    entry_days = (
        closed_trades(trades)
        .where(is_valid_date("entry_date"))
        .groupBy("account_id", col("entry_date").alias("day"))
        .agg(
            *outcome_counts(),
            F.sum("portfolio_risk").alias("risk"),
            count("portfolio_risk").alias("with_risk")
        )
    )
    sale_days = daily_profits(trades).select(
        "account_id", col("sell_date").alias("day"), "day_profit"
    )
    # Sort a day's entries before its sales, since that day's result was not known at entry.
    by_day = Window.partitionBy("account_id").orderBy(
        "day", asc_nulls_first("day_profit")
    )
    losses_before_streak = F.max(
        when(col("day_profit") >= 0, col("losses")).otherwise(0)
    ).over(by_day)
    return (
        entry_days.unionByName(sale_days, allowMissingColumns=True)
        .withColumn("losses", count_if(col("day_profit") < 0).over(by_day))
        .withColumn(
            "losing_days",
            least(col("losses") - losses_before_streak, lit(max_streak)).cast("int"),
        )
        .dropna(subset="trades")
        .groupBy("losing_days")
        .agg(
            *outcome_totals(),
            try_divide(F.sum("risk").cast("double"), F.sum("with_risk")).alias(
                "mean_risk"
            )
        )
    )


def performance_persistence(
    trades: DataFrame, groups: int = 5, min_trades: int = 5
) -> DataFrame:
    """Compute the year-over-year transition matrix of accounts between rank groups (quintiles by default).

    Accounts with at least ``min_trades`` closed trades in a year are ranked by profit per dollar risked; group 1
    is the worst. If performance is random, the transition shares are uniform.
    """
    account_years = checkpointed(
        get_trades_with_risk_reward(trades)
        .where(is_valid_date("sell_datetime"))
        .groupBy("account_id", year("sell_datetime").alias("year"))
        .agg(
            count("*").alias("trades"),
            (F.sum("profit") / F.sum("money_at_risk")).alias("payoff"),
        )
        .where(col("trades") >= min_trades)
    )
    rank_groups = compute_value_ranks(account_years, ["year"], "payoff").select(
        "year", "payoff", quantile_bucket(groups).alias("rank_group")
    )
    next_year = Window.partitionBy("account_id").orderBy("year").rangeBetween(1, 1)
    return (
        join_lookup(account_years, rank_groups, ["year", "payoff"], "inner")
        .withColumn("next_rank_group", F.max("rank_group").over(next_year))
        .dropna(subset="next_rank_group")
        .groupBy("rank_group", "next_rank_group")
        .agg(count("*").alias("account_years"))
        .withColumn(
            "share",
            col("account_years")
            / F.sum("account_years").over(Window.partitionBy("rank_group")),
        )
    )


def run_results_after_losing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether accounts take more risk or perform worse after consecutive losing days."""
    return results_after_losing_days(read_trades(spark, data_dir))


def run_performance_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether one year's top accounts still outperform the following year."""
    return performance_persistence(read_trades(spark, data_dir))
