"""Money-weighted return (internal rate of return), for comparing accounts of different sizes and holding periods."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    collect_list,
    count,
    datediff,
    exp,
    greatest,
    least,
    lit,
    ln,
    raise_error,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from lotbook.functions.dates import is_valid_date
from lotbook.functions.trades import MONEY_TYPE, legs
from lotbook.sources.datasets import read_trades

MAX_STEPS = 100
TOLERANCE = 1e-15


def account_internal_return(trades: DataFrame) -> DataFrame:
    """Compute each account's daily growth factor at which discounted proceeds equal the cost of the shares sold.

    Sales are pre-aggregated by days held, so the size of each account's collected array is bounded by the date
    range. A sale on the entry date counts as held for one day.
    """
    price, amount, entry_price = map(col, ("sell_price", "sell_amount", "entry_price"))
    by_holding_period = (
        legs(trades.where(is_valid_date("entry_date") & (entry_price > 0)))
        .where((price > 0) & (amount > 0) & (col("sell_date") >= col("entry_date")))
        .groupBy(
            "account_id",
            greatest(datediff("sell_date", "entry_date"), lit(1)).alias("days"),
        )
        .agg(
            count("*").alias("legs"),
            F.sum(entry_price * amount).alias("cost"),
            F.sum(price * amount).alias("proceeds"),
        )
    )
    cost, proceeds = col("cost"), col("proceeds")
    accounts = by_holding_period.groupBy("account_id").agg(
        F.sum("legs").alias("legs"),
        F.sum(cost).cast(MONEY_TYPE).alias("cost"),
        F.sum(proceeds).cast(MONEY_TYPE).alias("proceeds"),
        sort_array(
            collect_list(struct("days", proceeds.cast("double").alias("amount")))
        ).alias("sales"),
    )
    terms = transform(
        "sales",
        lambda sale: sale.withField(
            "log_share", ln(sale["amount"] / cost.cast("double"))
        ),
    )
    growth = exp(_solve_log_growth_rate(col("terms")))
    # Use the exact sums to keep the factor on the correct side of 1, even when they are equal at double precision.
    daily_growth = (
        when(proceeds > cost, greatest(growth, lit(math.nextafter(1, 2))))
        .when(proceeds < cost, least(growth, lit(math.nextafter(1, 0))))
        .otherwise(1.0)
    )
    with_growth = accounts.withColumn("terms", terms).withColumn(
        "daily_growth", daily_growth
    )
    return with_growth.drop("sales", "terms")


def _solve_log_growth_rate(terms: Column) -> Column:
    """Solve ln(sum(exp(log_share - x * days))) = 0 for x using Newton's method.

    The function is decreasing and convex, so iterates starting left of the root converge to it without
    overshooting. The initial guess is the smallest x at which no term exceeds 1, which prevents overflow.
    The job fails if the estimate does not converge.
    """

    def make_state(x: Column, step: Column) -> Column:
        return struct(x.alias("x"), step.alias("step"))

    def make_sums(value: Column, slope: Column) -> Column:
        return struct(value.alias("value"), slope.alias("slope"))

    def iterate(state: Column, _: Column) -> Column:
        def add_term(acc: Column, term: Column) -> Column:
            discounted = exp(term["log_share"] - state["x"] * term["days"])
            return make_sums(
                acc["value"] + discounted, acc["slope"] + discounted * term["days"]
            )

        def apply_newton_step(acc: Column) -> Column:
            x = state["x"] + ln(acc["value"]) * acc["value"] / acc["slope"]
            return make_state(x, x - state["x"])

        next_state = aggregate(
            terms, make_sums(lit(0.0), lit(0.0)), add_term, apply_newton_step
        )
        return when(state["step"] < TOLERANCE, state).otherwise(next_state)

    def get_root_or_raise(state: Column) -> Column:
        failure = raise_error(
            f"An internal return did not converge in {MAX_STEPS} steps."
        )
        return when(state["step"] < TOLERANCE, state["x"]).otherwise(failure)

    x0 = array_max(transform(terms, lambda term: term["log_share"] / term["days"]))
    return aggregate(
        sequence(lit(1), lit(MAX_STEPS)),
        make_state(x0, lit(1.0)),
        iterate,
        get_root_or_raise,
    )


def run_account_internal_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's money-weighted daily return."""
    return account_internal_return(read_trades(spark, data_dir))
