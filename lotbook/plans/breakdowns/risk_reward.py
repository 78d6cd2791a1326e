"""Distribution of R-multiples (profit divided by money at risk) over closed trades with positive risk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    percentile_approx,
)

from lotbook.functions.trades import cap_group, get_trades_with_risk_reward
from lotbook.sources.datasets import read_trades

MIN_BIN = -3
MAX_BIN = 10
PERCENTILES = (1, 25, 50, 75, 99)


def risk_reward_histogram(trades: DataFrame) -> DataFrame:
    """Aggregate trade count and profit into risk-reward bins of width 0.5. Outliers are clamped to the outer bins."""
    clamped_ratio = least(greatest("risk_reward", lit(MIN_BIN)), lit(MAX_BIN))
    bins = (
        get_trades_with_risk_reward(trades)
        .groupBy(floor(clamped_ratio * 2).alias("halves"))
        .agg(count("*").alias("trades"), F.sum("profit").alias("profit"))
    )
    running_window = Window.orderBy("halves")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bins.select(
        (col("halves") / 2).cast("decimal(3,1)").alias("band"),
        "trades",
        "profit",
        (
            F.sum("trades").over(running_window) / F.sum("trades").over(total_window)
        ).alias("cumulative_share"),
    )


def approx_risk_reward_quantiles(
    trades: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles per market-cap group from mergeable sketches, with rank error at most 1 / accuracy."""
    quantiles = percentile_approx(
        "risk_reward", [percent / 100 for percent in PERCENTILES], accuracy
    )
    return (
        get_trades_with_risk_reward(trades)
        .groupBy(cap_group().alias("cap_group"))
        .agg(
            count("*").alias("trades"),
            *(
                quantiles[index].alias(f"p{percent:02d}")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
    )


def run_risk_reward_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of closed trades by risk-reward ratio."""
    return risk_reward_histogram(read_trades(spark, data_dir))


def run_approx_risk_reward_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail percentiles and quartiles of the risk-reward ratio per market-cap group."""
    return approx_risk_reward_quantiles(read_trades(spark, data_dir))
