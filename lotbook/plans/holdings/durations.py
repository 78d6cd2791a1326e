"""Holding period statistics. Trades are pre-aggregated by days held before any window function runs."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, desc, product, year

from lotbook.functions.dates import date_literal
from lotbook.functions.trades import (
    EXIT_DATE_COLUMN,
    cap_group,
    closed_trades,
    days_held,
    has_holding_period,
)
from lotbook.operators.quantiles import mean, quantile, compute_value_ranks
from lotbook.plans.holdings.positions import dated_positions
from lotbook.sources.datasets import read_trades

QUANTILES = {"p25_days": 0.25, "median_days": 0.5, "p75_days": 0.75, "p95_days": 0.95}


def holding_period_quantiles(trades: DataFrame) -> DataFrame:
    """Compute exact quantiles of days held for winning and losing trades, per exit year."""
    holding_periods = (
        closed_trades(trades)
        .where(has_holding_period())
        .select(
            year(EXIT_DATE_COLUMN).alias("exit_year"),
            (col("profit") > 0).alias("won"),
            days_held().alias("days"),
        )
    )
    return (
        compute_value_ranks(
            holding_periods, ["exit_year", "won"], "days", few_values=True
        )
        .groupBy("exit_year", "won")
        .agg(
            F.sum("rows_at").alias("trades"),
            mean("days").alias("mean_days"),
            *(
                quantile("days", fraction).alias(name)
                for name, fraction in QUANTILES.items()
            ),
            F.max("days").alias("max_days"),
        )
    )


def holding_time_survival(trades: DataFrame, cut_off: dt.date | str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of position holding time, in days, per market-cap group.

    Open trades are right-censored at ``cut_off``, so long holding periods are not underestimated.
    """
    durations = (
        dated_positions(trades)
        .withColumn(
            "days_held",
            datediff(coalesce("exit_date", date_literal(cut_off)), "entry_date"),
        )
        .where(col("days_held") >= 0)
        .groupBy(cap_group().alias("cap_group"), "days_held")
        .agg(count("*").alias("rows"), count("exit_date").alias("exits"))
    )
    cap_window = Window.partitionBy("cap_group")
    return (
        durations.withColumn(
            "at_risk", F.sum("rows").over(cap_window.orderBy(desc("days_held")))
        )
        .where(col("exits") > 0)
        .select(
            "cap_group",
            "days_held",
            "at_risk",
            "exits",
            product(1 - col("exits") / col("at_risk"))
            .over(cap_window.orderBy("days_held"))
            .alias("still_held"),
        )
    )


def run_holding_period_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holding periods of winning and losing trades."""
    return holding_period_quantiles(read_trades(spark, data_dir))


def run_holding_time_survival(
    spark: SparkSession, data_dir: str, cut_off: str = "2022-12-31"
) -> DataFrame:
    """Estimate the probability that a position is still held after a given number of days."""
    return holding_time_survival(read_trades(spark, data_dir), cut_off)
