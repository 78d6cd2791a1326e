"""Trade exit analyses: partial sales and stop-loss slippage."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, when

from lotbook.functions.dates import valid_date_or_null
from lotbook.functions.trades import (
    MONEY_TYPE,
    has_valid_stop_loss,
    is_closed,
    legs,
    sale_profit,
    shares_sold,
)
from lotbook.schema import LEGS
from lotbook.sources.datasets import read_trades


def sell_legs(trades: DataFrame) -> DataFrame:
    """Return a ledger with one row per sale, including its profit, remaining shares and days held."""
    remaining_shares = {
        f"shares_left_{leg}": col("share_amount") - shares_sold(leg) for leg in LEGS
    }
    return (
        legs(trades.withColumns(remaining_shares), "shares_left")
        .dropna(how="all", subset=["sell_price", "sell_amount"])
        .select(
            "trade_id",
            "account_id",
            "ticker",
            "leg",
            "sell_date",
            "sell_price",
            "sell_amount",
            coalesce(sale_profit(), lit(0)).alias("partial_profit"),
            "shares_left",
            datediff(
                valid_date_or_null("sell_date"), valid_date_or_null("entry_date")
            ).alias("days_held"),
        )
    )


def partial_sell_benefit(trades: DataFrame) -> DataFrame:
    """Compute each account's gain or loss from partial sales, relative to holding all shares until the exit."""
    exit_price = col(f"sell_shares_price_{LEGS[-1]}")
    shares, gains = [], []
    for leg in LEGS[:-1]:
        price = col(f"sell_shares_price_{leg}")
        amount = col(f"sell_shares_amount_{leg}")
        is_early_sale = price.isNotNull() & (amount > 0)
        shares.append(when(is_early_sale, amount.cast("bigint")).otherwise(0))
        gains.append(when(is_early_sale, (price - exit_price) * amount).otherwise(0))
    return (
        trades.where(is_closed() & exit_price.isNotNull())
        .select(
            "account_id",
            reduce(add, shares).alias("early_shares"),
            reduce(add, gains).alias("benefit"),
        )
        .where(col("early_shares") > 0)
        .groupBy("account_id")
        .agg(
            count("*").alias("trades"),
            count_if(col("benefit") > 0).alias("helped"),
            count_if(col("benefit") < 0).alias("hurt"),
            F.sum("early_shares").alias("shares_sold_early"),
            F.sum("benefit").cast(MONEY_TYPE).alias("total_benefit"),
        )
    )


def stop_loss_slippage(trades: DataFrame) -> DataFrame:
    """Count each account's sales below the initial stop loss and sum the losses beyond the planned risk."""
    stop, entry, price, amount = map(
        col, ("initial_stop_loss", "entry_price", "sell_price", "sell_amount")
    )
    slippage_per_share = when(price < stop, stop - price)
    return (
        legs(trades.where(has_valid_stop_loss()))
        .where((amount > 0) & (price < entry))
        .groupBy("account_id")
        .agg(
            count("*").alias("losing_sales"),
            count(slippage_per_share).alias("breaches"),
            coalesce(F.sum(slippage_per_share * amount), lit(0))
            .cast(MONEY_TYPE)
            .alias("slippage"),
            F.max(slippage_per_share.cast("double") / (entry - stop)).alias(
                "worst_overshoot"
            ),
        )
    )


def run_sell_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all sales, one row per sell leg."""
    return sell_legs(read_trades(spark, data_dir))


def run_partial_sell_benefit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare partial sales with holding until the exit for each account."""
    return partial_sell_benefit(read_trades(spark, data_dir))


def run_stop_loss_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of stop-loss slippage for each account."""
    return stop_loss_slippage(read_trades(spark, data_dir))
