"""Approximate distinct counts of active accounts and symbols, computed from mergeable monthly sketches.

Monthly distinct counts are not additive, but their HyperLogLog sketches can be merged, so any period can be
estimated without rescanning the trades.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    year,
)

from lotbook.functions.dates import is_valid_date, format_month, month_start
from lotbook.functions.trades import has_symbol, symbol
from lotbook.session import get_unique_work_path
from lotbook.sources.datasets import overwrite_parquet, read_trades

# 2^14 buckets give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_BITS = 14

_DISTINCT_COUNT_EXPRS = {
    "accounts": "account_id",
    "symbols": "symbol",
    "account_symbol_pairs": "xxhash64(account_id, symbol)",
}


def build_monthly_sketches(trades_df: DataFrame) -> DataFrame:
    """Compute the trade count and HLL sketches of accounts, symbols and account-symbol pairs per entry month."""
    sketches = (
        hll_sketch_agg(F.expr(expr), SKETCH_BITS).alias(name)
        for name, expr in _DISTINCT_COUNT_EXPRS.items()
    )
    return (
        trades_df.withColumn("symbol", symbol())
        .where(is_valid_date("entry_date") & has_symbol())
        .groupBy(month_start("entry_date").alias("month"))
        .agg(count("*").alias("trades"), *sketches)
    )


def estimate_active_accounts(sketches_df: DataFrame) -> DataFrame:
    """Merge the monthly sketches to estimate distinct counts per month, per year and overall ('all')."""
    periods = array(format_month("month"), year("month").cast("string"), lit("all"))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _DISTINCT_COUNT_EXPRS
    )
    by_period = sketches_df.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(F.sum("trades").alias("trades"), *estimates)


def run_approx_active_accounts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate active accounts and stocks per period from stored monthly sketches."""
    sketches_df = build_monthly_sketches(read_trades(spark, data_dir))
    return estimate_active_accounts(
        overwrite_parquet(sketches_df, store or get_unique_work_path(spark, "activity"))
    )
