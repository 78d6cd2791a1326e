"""Trade review coverage. Every closed trade should be reviewed and then have its review flag set to 'yes'."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    row_number,
    trim,
    when,
    xxhash64,
)

from lotbook.functions.dates import date_literal, format_month, month_start
from lotbook.functions.text import ascii_lower
from lotbook.functions.trades import (
    REVIEW_COLUMN,
    REVIEWED_VALUE,
    closed_trades,
    is_closed,
)
from lotbook.operators.ranking import top_n_per_key
from lotbook.sources.datasets import read_trades


def missing_reviews(
    trades: DataFrame, first_day: dt.date | str, last_day: dt.date | str
) -> DataFrame:
    """Return closed trades entered in the inclusive date range whose review flag is not exactly 'yes'.

    Trades with a null flag are excluded; ``review_backlog`` counts those.
    """
    in_range = col("entry_date").between(
        date_literal(first_day), date_literal(last_day)
    )
    return trades.where(in_range & (col(REVIEW_COLUMN) != REVIEWED_VALUE) & is_closed())


def review_backlog(trades: DataFrame) -> DataFrame:
    """Compute review coverage per account and entry month, counting misformatted and null flags separately."""
    review_flag = col(REVIEW_COLUMN)
    is_exact_match = review_flag.eqNullSafe(REVIEWED_VALUE)
    is_normalized_match = ascii_lower(trim(review_flag)).eqNullSafe(REVIEWED_VALUE)
    monthly_coverage = (
        closed_trades(trades)
        .groupBy("account_id", month_start("entry_date").alias("entry_month"))
        .agg(
            count("*").alias("closed_trades"),
            count_if(is_exact_match).alias("reviewed"),
            count_if(is_normalized_match & ~is_exact_match).alias("loosely_reviewed"),
            count_if(review_flag.isNull()).alias("unknown_review"),
            count_if(review_flag.isNotNull() & ~is_normalized_match).alias(
                "not_reviewed"
            ),
            F.sum(
                when(~is_normalized_match, least("profit", lit(0))).otherwise(0)
            ).alias("unreviewed_loss"),
        )
    )
    return monthly_coverage.withColumn("entry_month", format_month("entry_month"))


def review_sample(trades: DataFrame, sample_size: int = 5, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of each account's unreviewed trades, for unbiased review of the backlog.

    The ids with the lowest seeded hashes are selected, so row order and duplicates do not affect the result.
    """
    candidates = (
        trades.where(
            is_closed()
            & col("trade_id").isNotNull()
            & ~col(REVIEW_COLUMN).eqNullSafe(REVIEWED_VALUE)
        )
        .select("account_id", "trade_id")
        .distinct()
    )
    sample_hash = xxhash64(lit(seed), "account_id", "trade_id")
    sampled = top_n_per_key(
        candidates, ["account_id"], [sample_hash, "trade_id"], sample_size
    )
    counts = candidates.groupBy("account_id").agg(count("*").alias("candidates"))
    draw_no = row_number().over(Window.partitionBy("account_id").orderBy("trade_id"))
    return sampled.select("account_id", draw_no.alias("draw_no"), "trade_id").join(
        counts, "account_id"
    )


def run_missing_reviews(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2021-11-01",
    last_day: str = "2021-11-30",
) -> DataFrame:
    """List closed trades entered in a date range that are not marked as reviewed."""
    return missing_reviews(read_trades(spark, data_dir), first_day, last_day)


def run_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show review coverage per account and month, including misformatted review flags."""
    return review_backlog(read_trades(spark, data_dir))


def run_review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of each account's unreviewed trades."""
    return review_sample(read_trades(spark, data_dir), seed=seed)
