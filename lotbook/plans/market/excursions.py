"""Maximum favorable and adverse excursion (MFE/MAE) of each trade over its holding period."""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    unix_date,
    when,
)

from lotbook.functions.dates import date_literal, valid_date_or_null
from lotbook.functions.trades import (
    EXIT_DATE_COLUMN,
    LOG_AS_OF_DATE,
    to_fixed_point,
    is_open,
    symbol,
)
from lotbook.plans.market.quotes import join_quotes_between, read_quotes
from lotbook.session import staged
from lotbook.sources.datasets import read_trades

_DAYS_IN_CALENDAR = 1 << 23


def _earliest_peak_day(fixed_point_price: Column) -> Column:
    """Return the earliest date with the maximum price.

    Price and date are packed into one number so that Spark uses hash aggregation instead of sorting the rows.
    """
    return max_by(
        "quote_date", fixed_point_price * _DAYS_IN_CALENDAR - unix_date("quote_date")
    )


def trade_excursions(
    trades: DataFrame, quotes: DataFrame, day: dt.date | str = LOG_AS_OF_DATE
) -> DataFrame:
    """Return each trade's highest and lowest price from entry through exit, or through ``day`` if it is open.

    run_for and run_against are the excursions from the entry price in R-multiples (entry-to-stop distance), and
    stop_touched_on is the first date the price reached the stop. All are null for trades without quotes.
    """
    trade_cols = "trade_id", "account_id", symbol().alias("symbol"), "entry_date"
    end_date = (
        when(is_open(), date_literal(day)).otherwise(col(EXIT_DATE_COLUMN)).alias("end")
    )
    # A surrogate row ID keeps duplicate rows separate. Staging materializes it so that it stays stable.
    row_id = monotonically_increasing_id().alias("number")
    periods = staged(
        trades.select(row_id, *trade_cols, end_date, "entry_price", "initial_stop_loss")
    )
    entry_price = col("entry_price")
    stop_price = col("initial_stop_loss")
    highest_price = F.max("high_price")
    lowest_price = F.min("low_price")
    risk_per_share = when(
        entry_price > stop_price, (entry_price - stop_price).cast("double")
    )
    return (
        join_quotes_between(
            periods,
            quotes,
            valid_date_or_null("entry_date"),
            col("end"),
            keys=["number"],
        )
        .groupBy(*periods.columns)
        .agg(
            count("quote_date").alias("quote_days"),
            highest_price.alias("highest_price"),
            _earliest_peak_day(to_fixed_point("high_price")).alias("highest_on"),
            lowest_price.alias("lowest_price"),
            _earliest_peak_day(-to_fixed_point("low_price")).alias("lowest_on"),
            ((highest_price - entry_price) / risk_per_share).alias("run_for"),
            ((entry_price - lowest_price) / risk_per_share).alias("run_against"),
            F.min(when(col("low_price") <= stop_price, col("quote_date"))).alias(
                "stop_touched_on"
            ),
        )
        .drop("number", "end", "entry_price", "initial_stop_loss")
    )


def run_trade_excursions(
    spark: SparkSession, data_dir: str, day: str = LOG_AS_OF_DATE
) -> DataFrame:
    """Measure each trade's maximum favorable and adverse excursion, in multiples of its risk."""
    return trade_excursions(
        read_trades(spark, data_dir), read_quotes(spark, data_dir), day
    )
