"""Profit aggregations over the enriched trades, by month and by price group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from lotbook.functions.dates import format_month, month_start
from lotbook.functions.rates import round_mean
from lotbook.functions.trades import price_group
from lotbook.plans.views.enriched import run_enriched_trades


def monthly_return(enriched: DataFrame) -> DataFrame:
    """Sum the dollar profit of closed trades by closing month. Null close times form a separate group."""
    return (
        enriched.where(~col("position_open"))
        .groupBy(month_start("sell_datetime").alias("month"))
        .agg(F.sum("profit_total").alias("sum_profit_per_month"))
        .select(format_month("month").alias("month_of_date"), "sum_profit_per_month")
    )


def price_group_summary(enriched: DataFrame, threshold: int = 10) -> DataFrame:
    """Compute trade count, total profit and mean risk-reward ratio per price group, including open trades."""
    return enriched.groupBy(price_group(threshold).alias("stock_price_group")).agg(
        count("*").alias("count_trades"),
        F.sum("profit_total").alias("sum_profits_in_dollar"),
        round_mean(avg("risk_reward_ratio"), 2).alias("avg_risk_reward_ratio"),
    )


def run_monthly_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the profit of closed trades by closing month."""
    return monthly_return(run_enriched_trades(spark, data_dir))


def run_price_group_summary(
    spark: SparkSession, data_dir: str, threshold: int = 10
) -> DataFrame:
    """Compare trades in low-priced stocks with all other trades."""
    return price_group_summary(run_enriched_trades(spark, data_dir), threshold)
