"""Trade metrics, defined as column expressions over the typed trade log.

Monetary amounts are computed exactly and rounded half away from zero. Division by zero returns null. Stored values
have four decimal places, so they are scaled to fixed-point integers (ten-thousandths), which Spark processes much
faster than high-precision decimals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    expr,
    inline,
    lit,
    struct,
    trim,
    when,
)

from lotbook.functions.dates import is_valid_date, valid_date_or_null
from lotbook.functions.text import ascii_upper, trimmed_or_null
from lotbook.schema import DECIMAL, LEGS

# Sentinel close timestamp for positions that are still open.
OPEN_SENTINEL_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

EXIT_DATE_COLUMN = "sell_shares_date_3"

# Default as-of date of the trade log. Jobs can override it.
LOG_AS_OF_DATE = "2022-12-31"

# The review status column, and the only value that counts as reviewed.
REVIEW_COLUMN = "trello_trade_review"
REVIEWED_VALUE = "yes"

# Market cap groups with their exclusive upper bounds, in billions. Larger companies fall into TOP_CAP_GROUP.
CAP_GROUPS = (
    ("Micro Cap", "0.3"),
    ("Small Cap", "2"),
    ("Mid Cap", "10"),
    ("Large Cap", "200"),
)
TOP_CAP_GROUP = "Mega Cap"

# Data type for exact monetary totals.
MONEY_TYPE = "decimal(28,4)"

_SCALE_FACTOR = 10**DECIMAL.scale
_STOP_DISTANCE_SQL = "entry_price - initial_stop_loss"


def is_open() -> Column:
    """Check whether a position is open. Never returns null: a null close timestamp counts as closed."""
    return expr(METRIC_SQL["position_open"])


def is_closed() -> Column:
    return ~is_open()


def _fixed_point_sql(figure: str) -> str:
    """Build SQL that scales a value to integer ten-thousandths. A double has enough precision to keep this exact."""
    return f"CAST(rint(CAST({figure} AS DOUBLE) * {_SCALE_FACTOR}) AS BIGINT)"


def _rounded_quotient_sql(dividend: str, divisor: str) -> str:
    """Build SQL for a quotient x rounded half away from zero. DIV truncates, so this uses trunc(2x) - trunc(x)."""
    return f"(({dividend}) * 2 DIV {divisor} - ({dividend}) DIV {divisor})"


def _dollars_sql(price: str, shares: str) -> str:
    return _rounded_quotient_sql(
        f"{_fixed_point_sql(price)} * {shares}", str(_SCALE_FACTOR)
    )


def _leg_profit_sql(leg: int) -> str:
    profit_sql = _dollars_sql(
        f"sell_shares_price_{leg} - entry_price", f"sell_shares_amount_{leg}"
    )
    return f"coalesce({profit_sql}, 0)"


def leg_profit(leg: int) -> Column:
    """Return the profit of one sell leg in whole dollars, or 0 if a price or the share count is null."""
    return expr(_leg_profit_sql(leg))


def profit() -> Column:
    """Return the total profit of the three legs, rounding each before summing."""
    return expr(" + ".join(_leg_profit_sql(leg) for leg in LEGS))


def money_at_risk() -> Column:
    """Return the loss in whole dollars if all shares were sold at the initial stop loss."""
    return expr(METRIC_SQL["money_at_risk"])


def to_fixed_point(figure: str) -> Column:
    """Convert a stored decimal to a fixed-point integer in ten-thousandths."""
    return expr(_fixed_point_sql(figure))


def shares_sold_as_of(as_of: Column) -> Column:
    """Return the total shares sold in legs with a valid date on or before ``as_of``."""
    amounts = (
        when(
            valid_date_or_null(f"sell_shares_date_{leg}") <= as_of,
            col(f"sell_shares_amount_{leg}"),
        )
        for leg in LEGS
    )
    return sum(coalesce(amount.cast("bigint"), lit(0)) for amount in amounts)


def shares_sold(through_leg: int = LEGS[-1]) -> Column:
    amounts = (
        f"coalesce(sell_shares_amount_{leg}, 0L)" for leg in LEGS if leg <= through_leg
    )
    return expr(" + ".join(amounts))


def has_valid_stop_loss() -> Column:
    return expr("0 < initial_stop_loss AND initial_stop_loss < entry_price")


def _stop_distance_ratio_sql(*factors: str, places: int) -> str:
    """Build SQL that divides the entry-to-stop distance by the product of ``factors``.

    Using a single division keeps the rounding exact.
    """
    dividend = f"{_fixed_point_sql(_STOP_DISTANCE_SQL)} * {10**places * _SCALE_FACTOR ** (len(factors) - 1)}"
    divisor = f"nullif({' * '.join(map(_fixed_point_sql, factors))}, 0)"
    return f"{_rounded_quotient_sql(dividend, divisor)} / {10**places}"


def _cap_group_sql() -> str:
    when_clauses = " ".join(
        f"WHEN market_cap < {upper_bound} THEN '{name}'"
        for name, upper_bound in CAP_GROUPS
    )
    return f"CASE {when_clauses} WHEN market_cap IS NOT NULL THEN '{TOP_CAP_GROUP}' END"


# Derived columns of the main view, written as SQL so that they can also be stored in a view definition.
METRIC_SQL = {
    "position_open": f"sell_datetime <=> {OPEN_SENTINEL_SQL}",
    "purchase_price_total": _dollars_sql("entry_price", "share_amount"),
    # Entry-to-stop distance as a fraction of the stop price, and that fraction in average daily ranges (ADR).
    "stop_loss_distance": _stop_distance_ratio_sql("initial_stop_loss", places=3),
    "sl_dist_adr_ratio": _stop_distance_ratio_sql(
        "initial_stop_loss", "adr_percent", places=2
    ),
    "cap_group": _cap_group_sql(),
    **{f"partial_profit_{leg}": _leg_profit_sql(leg) for leg in LEGS},
    "money_at_risk": _dollars_sql(_STOP_DISTANCE_SQL, "share_amount"),
}


def stop_fraction() -> Column:
    """Return the stop distance as a fraction of the stop price, unrounded because models need full precision."""
    return expr(f"try_divide(CAST({_STOP_DISTANCE_SQL} AS DOUBLE), initial_stop_loss)")


def stop_width() -> Column:
    """Return the ratio of the unrounded stop distance to the average daily range, to two decimal places."""
    return expr(METRIC_SQL["sl_dist_adr_ratio"])


def cap_group() -> Column:
    return expr(METRIC_SQL["cap_group"])


def price_group(threshold: int = 10) -> Column:
    """Label the entry price as below or above the threshold. A price equal to it falls into the upper group."""
    is_below = col("entry_price") < threshold
    return when(is_below, f"less than {threshold}$").when(
        ~is_below, f"greater than {threshold}$"
    )


def symbol() -> Column:
    """Trim and uppercase the ticker to match the sector table. Return null if it is empty."""
    return ascii_upper(trimmed_or_null("ticker"))


def has_symbol() -> Column:
    return trim("ticker") != ""


def rating() -> Column:
    """Return the setup rating as an integer if it is a single digit from 1 to 5, otherwise null."""
    text = trim("setup_rating")
    return when(text.isin(*"12345"), text.cast("int"))


def has_holding_period() -> Column:
    """Check whether the entry date is valid and the exit date is on or after it."""
    return is_valid_date("entry_date") & (col(EXIT_DATE_COLUMN) >= col("entry_date"))


def days_held() -> Column:
    return datediff(EXIT_DATE_COLUMN, "entry_date")


def closed_trades(trades_df: DataFrame) -> DataFrame:
    """Return closed trades with profit, money_at_risk and risk_reward (null unless money_at_risk is positive)."""
    return (
        trades_df.where(is_closed())
        .withColumns({"profit": profit(), "money_at_risk": money_at_risk()})
        .withColumn(
            "risk_reward",
            expr("CASE WHEN money_at_risk > 0 THEN profit / money_at_risk END"),
        )
    )


def get_trades_with_risk_reward(trades_df: DataFrame) -> DataFrame:
    """Return the rows of ``closed_trades`` with a non-null risk_reward."""
    return closed_trades(trades_df).where(col("money_at_risk") > 0)


def legs(trades_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each trade into three rows, one per leg, adding leg, sell_date, sell_price and sell_amount.

    Each name N in ``extra_cols`` adds a column unpivoted from N_1, N_2 and N_3.
    """
    leg_structs = (
        struct(
            lit(leg).alias("leg"),
            *(
                col(f"sell_shares_{field}_{leg}").alias(f"sell_{field}")
                for field in ("date", "price", "amount")
            ),
            *(col(f"{name}_{leg}").alias(name) for name in extra_cols),
        )
        for leg in LEGS
    )
    return trades_df.select("*", inline(array(*leg_structs)))


def sale_profit() -> Column:
    """Return the profit of a ``legs`` row in whole dollars, or null if a price or the share count is null."""
    return expr(_dollars_sql("sell_price - entry_price", "sell_amount"))
