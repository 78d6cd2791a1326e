"""Results of closed trades by attributes known at entry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lotbook.functions.dates import weekday_name, weekday_number
from lotbook.functions.rates import outcome_counts, outcome_totals
from lotbook.functions.trades import (
    cap_group,
    closed_trades,
    has_valid_stop_loss,
    price_group,
    rating,
    stop_width,
)
from lotbook.operators.quantiles import (
    mean,
    median,
    quantile_bucket,
    compute_value_ranks,
)
from lotbook.sources.datasets import read_trades


def performance_cube(trades: DataFrame) -> DataFrame:
    """Compute win rate and profit by market-cap group, price group and entry weekday, with subtotals shown as 'all'."""
    dimensions: dict[str, Column] = {
        "cap_group": cap_group(),
        "price_group": price_group(),
        "day_of_week": weekday_name(weekday_number("entry_date")),
    }
    # The cube expands each input row into eight, so pre-aggregate trades to its finest grain first.
    pre_aggregated = (
        closed_trades(trades)
        .groupBy(
            *(
                coalesce(value, lit("unknown")).alias(name)
                for name, value in dimensions.items()
            )
        )
        .agg(*outcome_counts())
    )
    return (
        pre_aggregated.cube(*dimensions)
        .agg(*outcome_totals())
        .fillna("all", subset=list(dimensions))
    )


def setup_rating_performance(trades: DataFrame) -> DataFrame:
    """Compute win rate, profit, and mean and median risk-reward ratio per setup rating."""
    rated = closed_trades(trades).withColumn("rating", rating())
    return (
        compute_value_ranks(rated, ["rating"], "risk_reward", *outcome_counts())
        .groupBy("rating")
        .agg(
            *outcome_totals(),
            mean("risk_reward").alias("mean_risk_reward"),
            median("risk_reward").alias("median_risk_reward"),
        )
    )


def stop_width_deciles(trades: DataFrame) -> DataFrame:
    """Aggregate results by decile of stop width relative to average daily range (ADR). Ties share a decile."""
    valid_trades = closed_trades(trades).where(
        has_valid_stop_loss() & (col("adr_percent") > 0)
    )
    widths = valid_trades.withColumn("ratio", stop_width())
    return (
        compute_value_ranks(widths, [], "ratio", *outcome_counts())
        .groupBy(quantile_bucket(10).alias("decile"))
        .agg(
            F.min("ratio").alias("min_ratio"),
            F.max("ratio").alias("max_ratio"),
            *outcome_totals(),
        )
    )


def run_performance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down win rate and profit by market cap, price and weekday, with all subtotals."""
    return performance_cube(read_trades(spark, data_dir))


def run_setup_rating_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare performance across setup ratings."""
    return setup_rating_performance(read_trades(spark, data_dir))


def run_stop_width_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare performance across stop-width deciles."""
    return stop_width_deciles(read_trades(spark, data_dir))
