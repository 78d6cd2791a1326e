"""Consistency rules and price outlier detection for stored trades."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, least, trunc, when

from lotbook.functions.dates import is_valid_date, valid_date_or_null
from lotbook.functions.trades import (
    EXIT_DATE_COLUMN,
    has_symbol,
    is_closed,
    shares_sold,
    symbol,
)
from lotbook.operators.joins import join_lookup
from lotbook.operators.quantiles import median, compute_value_ranks
from lotbook.schema import LEGS
from lotbook.sources.datasets import read_trades


def _build_violation_conditions() -> dict[str, Column]:
    closed = is_closed()
    shares = col("share_amount")
    sold = shares_sold()
    exit_date = valid_date_or_null(EXIT_DATE_COLUMN)
    incomplete_leg_checks = (
        isnull(f"sell_shares_price_{leg}") != isnull(f"sell_shares_amount_{leg}")
        for leg in LEGS
    )
    first_sale_date = least(
        *(valid_date_or_null(f"sell_shares_date_{leg}") for leg in LEGS)
    )
    return {
        "shares_not_positive": shares <= 0,
        "stop_not_below_entry": col("initial_stop_loss") >= col("entry_price"),
        "oversold": sold > shares,
        "closed_with_shares_left": closed & (sold < shares),
        "half_filled_leg": reduce(or_, incomplete_leg_checks),
        "sold_before_entry": first_sale_date < col("entry_date"),
        "closed_without_exit_date": closed & exit_date.isNull(),
        "close_day_mismatch": closed
        & (valid_date_or_null("sell_datetime").cast("date") != exit_date),
    }


def trade_rule_violations(trades: DataFrame) -> DataFrame:
    """Return one row per trade and violated rule. Dates before 1900 are treated as missing."""
    violations = array(
        *(
            when(condition, name)
            for name, condition in _build_violation_conditions().items()
        )
    )
    return trades.select(
        "trade_id", "account_id", explode(violations).alias("rule_name")
    ).dropna(subset="rule_name")


def entry_price_outliers(
    trades: DataFrame, factor: int = 3, min_peers: int = 5
) -> DataFrame:
    """Return trades whose entry price is far from the symbol's quarterly median across all accounts.

    These outliers are almost always caused by a misplaced decimal point.
    """
    entries = trades.where(
        is_valid_date("entry_date") & (col("entry_price") > 0) & has_symbol()
    ).select(
        "trade_id",
        "account_id",
        symbol().alias("symbol"),
        "entry_date",
        "entry_price",
        trunc("entry_date", "quarter").alias("quarter"),
    )
    group_keys = ["symbol", "quarter"]

    def is_outlier(price: Column) -> Column:
        return (price > col("median_price") * factor) | (
            price * factor < col("median_price")
        )

    # Filter to groups that contain an outlier to keep the lookup side of the join small.
    medians = (
        compute_value_ranks(entries, group_keys, "entry_price")
        .groupBy(*group_keys)
        .agg(
            median("entry_price").cast("decimal(9,5)").alias("median_price"),
            F.sum("rows_at").alias("peers"),
            F.min("entry_price").alias("lowest"),
            F.max("entry_price").alias("highest"),
        )
        .where(
            (col("peers") >= min_peers)
            & (is_outlier(col("lowest")) | is_outlier(col("highest")))
        )
        .drop("lowest", "highest")
    )
    return (
        join_lookup(entries, medians, group_keys, "inner")
        .where(is_outlier(col("entry_price")))
        .drop("quarter")
    )


def run_trade_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List trades that violate consistency rules."""
    return trade_rule_violations(read_trades(spark, data_dir))


def run_entry_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entry prices far from the symbol's quarterly median."""
    return entry_price_outliers(read_trades(spark, data_dir))
