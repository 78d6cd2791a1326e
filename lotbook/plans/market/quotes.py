"""Validated quotes, deduplicated to one row per symbol and day."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode_outer,
    expr,
    greatest,
    inline_outer,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from lotbook.functions.dates import is_valid_date, month_index
from lotbook.functions.trades import has_symbol, symbol
from lotbook.operators.joins import join_dimension
from lotbook.session import staged
from lotbook.sources.datasets import read_table

PRICE_COLUMNS = "low_price", "high_price", "close_price"

# Quotes older than this are too stale to use for valuation.
MAX_QUOTE_AGE_DAYS = 7

# Target number of daily rows per task after exploding periods. Bounds task memory without affecting results.
DAYS_PER_TASK = 2_000_000


def daily_quotes(stock_quotes: DataFrame) -> DataFrame:
    """Return the prices of the latest valid feed record per symbol and quote_date.

    A record is valid if it has a symbol, a valid date, a positive low, and a close between its low and high.
    """
    is_valid = has_symbol() & is_valid_date("quote_date") & expr("low_price > 0")
    valid_quotes = stock_quotes.where(
        is_valid & col("close_price").between(col("low_price"), col("high_price"))
    )
    latest_prices = (max_by(name, "quote_id").alias(name) for name in PRICE_COLUMNS)
    return valid_quotes.groupBy(symbol().alias("symbol"), "quote_date").agg(
        *latest_prices
    )


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_quotes(read_table(spark, data_dir, "stock_quotes"))


def estimate_partitions_for_periods(
    df: DataFrame, first_day: Column, last_day: Column
) -> int:
    """Estimate the partition count for exploding a staged DataFrame's periods into daily rows.

    Spark would size partitions from the input alone, ignoring the fan-out.
    """
    total_days = (
        df.agg(F.sum(greatest(datediff(last_day, first_day) + 1, lit(1)))).first()[0]
        or 0
    )
    return max(
        math.ceil(total_days / DAYS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def explode_months(df: DataFrame, first_day: Column, last_day: Column) -> DataFrame:
    """Explode each row into one row per month of its period. An empty period yields one row with a null month."""
    months = when(
        first_day <= last_day, sequence(month_index(first_day), month_index(last_day))
    )
    return df.withColumn("month", explode_outer(months))


def join_quotes_between(
    df: DataFrame,
    quotes: DataFrame,
    first_day: Column,
    last_day: Column,
    keys: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Range-join a staged DataFrame to quotes by symbol. Unmatched rows appear at least once with null quote columns.

    Quotes are bucketed by month, so each row joins to a few arrays of at most 31 quotes instead of its symbol's full
    history. The arrays are exploded only after the join, with a partition count that scales with the number of days.
    The result is partitioned by ``keys`` (default: all columns of ``df``), so aggregating within them needs no shuffle.
    ``keys`` may include month, in which case it is also an output column.
    """
    keys = keys or df.columns
    num_partitions = num_partitions or estimate_partitions_for_periods(
        df, first_day, last_day
    )
    quote_array = collect_list(
        struct(*(name for name in quotes.columns if name != "symbol"))
    )
    monthly_quotes = staged(
        quotes.groupBy("symbol", month_index(col("quote_date")).alias("month")).agg(
            quote_array.alias("days")
        )
    )
    partitioned = explode_months(df, first_day, last_day).repartition(
        num_partitions, *keys
    )
    period_quotes = F.filter(
        "days", lambda quote: quote["quote_date"].between(first_day, last_day)
    )
    # Spark skips this second shuffle when the quotes are broadcast.
    joined = (
        join_dimension(partitioned, monthly_quotes, ["symbol", "month"])
        .withColumn("days", period_quotes)
        .repartition(num_partitions, *keys)
    )
    return joined.select(*dict.fromkeys([*df.columns, *keys]), inline_outer("days"))
