"""Broker-style account ledgers: daily share and cash movements across all of an account's trades.

Every valid purchase and sale is included, and shares that do not reconcile are flagged. Movements are aggregated
per day first, so window sizes are bounded by the number of calendar days.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from lotbook.functions.dates import (
    date_literal,
    is_valid_date,
    format_month,
    month_index,
    month_start,
    valid_date_or_null,
)
from lotbook.functions.rates import percent
from lotbook.functions.trades import (
    LOG_AS_OF_DATE,
    MONEY_TYPE,
    has_symbol,
    is_closed,
    symbol,
)
from lotbook.schema import DECIMAL, LEGS
from lotbook.sources.datasets import read_trades

# A gain is long-term if its shares were held for more than this many months.
LONG_TERM_MONTHS = 12


def _valid_shares(date_col: str, price_col: str, shares_col: str) -> Column:
    """Return the share count of a purchase or sale with a valid date and a positive price and amount, else 0."""
    is_valid = is_valid_date(date_col) & (col(price_col) > 0) & (col(shares_col) > 0)
    return when(is_valid, col(shares_col).cast("bigint")).otherwise(0)


def _movement_struct(day: Column, price_col: str, **shares: Column) -> Column:
    amounts = (
        shares.get(name, lit(0)).cast("bigint").alias(name)
        for name in ("bought", "sold", "own", "unsold")
    )
    return struct(day.alias("day"), col(price_col).alias("price"), *amounts)


def share_movements(trades: DataFrame) -> DataFrame:
    """Return one row per valid purchase or sale: account_id, symbol, entry_price, day, price, bought and sold.

    ``own`` counts the sold shares covered by the trade's own position on that date, net of earlier legs. A closed
    trade with remaining shares gets an extra row on its last date, which reports them as ``unsold``.
    """
    entry_date = col("entry_date")
    remaining = bought = _valid_shares("entry_date", "entry_price", "share_amount")
    movements = [_movement_struct(entry_date, "entry_price", bought=bought)]
    last_day = entry_date
    for leg in LEGS:
        date_col, price_col, amount_col = (
            f"sell_shares_{field}_{leg}" for field in ("date", "price", "amount")
        )
        sold = _valid_shares(date_col, price_col, amount_col)
        sold_since_entry = when(col(date_col) >= entry_date, sold).otherwise(0)
        movements.append(
            _movement_struct(
                col(date_col),
                price_col,
                sold=sold,
                own=least(sold_since_entry, remaining),
            )
        )
        remaining = greatest(remaining - sold_since_entry, lit(0))
        last_day = greatest(last_day, valid_date_or_null(date_col))
    movements.append(
        _movement_struct(
            last_day, "entry_price", unsold=when(is_closed(), remaining).otherwise(0)
        )
    )
    return (
        trades.where(has_symbol())
        .withColumn("symbol", symbol())
        .select("account_id", "symbol", "entry_price", inline(array(*movements)))
        .where("bought + sold + unsold > 0")
    )


def fifo_lot_matches(trades: DataFrame) -> DataFrame:
    """Match each sale to the account's oldest shares of that stock (FIFO), for tax reporting.

    The trade log matches a sale to its own purchase instead, so the two differ wherever trades overlap. A day's
    purchases form one lot at their weighted average price, and so do its sales. The status is ``matched``,
    ``held`` (never sold) or ``uncovered`` (sold in excess of the account's position that day).

    Shares are numbered in purchase order and sold in the same order. Splitting that sequence at each day's
    cumulative purchase and sale totals yields the matches without a join.
    """
    position_window = Window.partitionBy("account_id", "symbol")
    sides = ("bought", "sold")

    def aggregate_lot(side: str) -> Column:
        # Truncate to five decimal places first to avoid the double rounding of a decimal division.
        mean_price = expr(
            f"sum({side} * price) * 100000 DIV sum({side}) * 0.00001BD"
        ).cast(DECIMAL)
        return when(F.sum(side) > 0, struct("day", mean_price.alias("price")))

    by_day = position_window.orderBy("day")
    daily_totals = (
        share_movements(trades)
        .groupBy("account_id", "symbol", "day")
        .agg(
            *(F.sum(side).alias(side) for side in sides),
            *(aggregate_lot(side).alias(f"{side}_lot") for side in sides),
        )
        .withColumns({side: F.sum(side).over(by_day) for side in sides})
        # Cumulative uncovered shares equal the running maximum of cumulative sales minus cumulative purchases.
        .withColumn(
            "short", greatest(F.max(col("sold") - col("bought")).over(by_day), lit(0))
        )
        .withColumn("uncovered", col("short") - lag("short", 1, 0).over(by_day))
    )
    unpivot_expr = """stack(3, 'bought', bought, NULL, bought_lot, 'sold', sold - short, NULL, sold_lot,
        'uncovered', NULL, uncovered, IF(uncovered > 0, sold_lot, NULL)) AS (side, last_share, uncovered, lot)"""
    lot_boundaries = daily_totals.selectExpr(
        "account_id", "symbol", unpivot_expr
    ).dropna(subset="lot")

    # When several sale days tie on last_share, the earliest sold that share and the rest are fully uncovered.
    by_share_desc = position_window.orderBy(
        desc_nulls_last("last_share"), desc("lot.day")
    )
    lots = {
        side: last(when(col("side") == side, col("lot")), True).over(by_share_desc)
        for side in sides
    }
    is_covered = isnull("uncovered")
    segments = lot_boundaries.select(
        "account_id",
        "symbol",
        coalesce(
            "uncovered",
            col("last_share")
            - coalesce(lead("last_share").over(by_share_desc), lit(0)),
        ),
        when(is_covered, lots["bought"]),
        when(is_covered, lots["sold"]).otherwise(col("lot")),
    ).toDF("account_id", "symbol", "shares", *sides)
    return segments.where(col("shares") > 0).select(
        "account_id",
        "symbol",
        col("bought.day").alias("buy_date"),
        col("sold.day").alias("sell_date"),
        "shares",
        col("bought.price").alias("buy_price"),
        col("sold.price").alias("sell_price"),
        expr("(sold.price - bought.price) * shares").cast(MONEY_TYPE).alias("gain"),
        (col("sold.day") > add_months("bought.day", LONG_TERM_MONTHS)).alias(
            "long_term"
        ),
        when(isnull("sold"), "held")
        .when(isnull("bought"), "uncovered")
        .otherwise("matched")
        .alias("status"),
    )


def monthly_return_on_capital(
    trades: DataFrame, as_of_date: dt.date | str = LOG_AS_OF_DATE
) -> DataFrame:
    """Compute each account's monthly realized profit as a percentage of that month's peak invested capital, at cost.

    Unlike a dollar return, this is comparable across account sizes. A day's purchases count before its sales.
    Inactive months with invested capital also get a row, including those from the last movement to ``as_of_date``.
    ``unmatched_shares`` were sold without a purchase in their trade, or left in a closed one; they add no profit.
    """
    entry_price = coalesce("entry_price", lit(0))
    daily_totals = (
        share_movements(trades)
        .groupBy("account_id", "day")
        .agg(
            F.sum(col("bought") * entry_price).cast(MONEY_TYPE).alias("invested"),
            F.sum((col("own") + col("unsold")) * entry_price)
            .cast(MONEY_TYPE)
            .alias("released"),
            F.sum(col("own") * (col("price") - entry_price))
            .cast(MONEY_TYPE)
            .alias("profit"),
            expr("sum(sold - own + unsold)").alias("unmatched"),
        )
    )
    account_window = Window.partitionBy("account_id")
    overnight_capital = (
        F.sum(col("invested") - col("released"))
        .over(account_window.orderBy("day"))
        .cast(MONEY_TYPE)
    )
    active_months = (
        daily_totals.withColumn("overnight", overnight_capital)
        .groupBy("account_id", month_start("day").alias("month"))
        .agg(
            F.max(col("overnight") + col("released")).alias("peak"),
            max_by("overnight", "day").alias("carried"),
            F.sum("profit").alias("profit"),
            F.sum("unmatched").alias("unmatched"),
        )
    )
    idle_until = coalesce(
        add_months(lead("month").over(account_window.orderBy("month")), -1),
        date_literal(as_of_date),
    )
    idle_months = when(
        col("carried") > 0, month_index(idle_until) - month_index(col("month"))
    )
    months = active_months.withColumn("idle", greatest(idle_months, lit(0))).select(
        "*", explode(sequence(lit(0), "idle")).alias("later")
    )

    def fill_if_idle(name: str, fill_value: Column | int) -> Column:
        return when(col("later") == 0, col(name)).otherwise(fill_value)

    peak = fill_if_idle("peak", col("carried")).cast(MONEY_TYPE)
    profit = fill_if_idle("profit", 0).cast(MONEY_TYPE)
    return months.withColumn("month", add_months("month", "later")).select(
        "account_id",
        format_month("month").alias("month_of_date"),
        peak.alias("peak_capital"),
        profit.alias("realized_profit"),
        percent(profit, peak).alias("return_percent"),
        fill_if_idle("unmatched", 0).alias("unmatched_shares"),
    )


def run_fifo_lot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales to purchase lots in FIFO order, with gain and holding term, for tax reporting."""
    return fifo_lot_matches(read_trades(spark, data_dir))


def run_monthly_return_on_capital(
    spark: SparkSession, data_dir: str, day: str = LOG_AS_OF_DATE
) -> DataFrame:
    """Compute each account's monthly profit as a percentage of its peak invested capital."""
    return monthly_return_on_capital(read_trades(spark, data_dir), day)
