"""Monthly completeness metrics for each column of the trade log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, sqrt, trunc, try_divide

from lotbook.functions.dates import format_month, valid_date_or_null
from lotbook.functions.text import trimmed_or_null
from lotbook.schema import DAY, DATA_CELLS, TEXT, TIME, TRADES
from lotbook.sources.datasets import read_trades


def _null_if_missing(name: str) -> Column:
    """Return the column with blank strings and dates before 1900 replaced by null."""
    data_type = TRADES[name].dataType
    if data_type == TEXT:
        return trimmed_or_null(name)
    return valid_date_or_null(name) if data_type in (DAY, TIME) else col(name)


def column_completeness(trades: DataFrame) -> DataFrame:
    """Return the missing-value rate per entry month and column, alongside the rate over all prior months.

    Type casting silently turns invalid values into nulls, so a sheet template change first appears as a rise here.
    ``shift`` is the z-score of the difference and rarely exceeds 4 by chance. Trades without an entry date are
    grouped under a null month, ordered last.
    """
    missing_counts = (
        (count("*") - count(_null_if_missing(name))).alias(name) for name in DATA_CELLS
    )
    counts = (
        trades.groupBy(trunc(valid_date_or_null("entry_date"), "month").alias("month"))
        .agg(count("*").alias("trades"), *missing_counts)
        .unpivot(["month", "trades"], list(DATA_CELLS), "column_name", "missing")
    )
    month_window = Window.partitionBy("column_name").orderBy(asc_nulls_last("month"))
    prior_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    missing_rate = col("missing") / col("trades")
    prior_rate, pooled_rate = (
        F.sum("missing").over(w) / F.sum("trades").over(w)
        for w in (prior_window, month_window)
    )
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * (1 / col("trades") + 1 / F.sum("trades").over(prior_window))
    )
    return counts.select(
        format_month("month").alias("entry_month"),
        "column_name",
        "trades",
        "missing",
        missing_rate.alias("missing_share"),
        prior_rate.alias("earlier_share"),
        try_divide(missing_rate - prior_rate, std_error).alias("shift"),
    )


def run_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the missing-value rate per column and month, and report sudden shifts."""
    return column_completeness(read_trades(spark, data_dir))
