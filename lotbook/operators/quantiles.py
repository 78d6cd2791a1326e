"""Exact ranks and quantiles.

Spark's built-in exact percentile collects all values of a group in one task. This module counts rows per
distinct value first, then computes cumulative counts across partitions. ``median`` and ``quantile`` aggregate
the result of ``compute_value_ranks``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, try_divide, when

from lotbook.operators.ordered import OrderedGroups


def compute_value_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    few_values: bool = False,
) -> DataFrame:
    """Return one row per key and distinct value, with the given aggregates and three non-null counts.

    ``rows_at`` is the count of this value, ``rows_through`` the cumulative count up to and including it, and
    ``rows_ranked`` the total for the key. Set ``few_values`` if the column has bounded cardinality, such as
    a duration in days; a plain window then suffices.
    """
    counts = df.groupBy(*keys, value_col).agg(
        count(value_col).alias("rows_at"), *aggregates
    )
    if few_values:
        running_window = Window.partitionBy(*keys).orderBy(value_col)
        total_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return counts.withColumns(
            {
                "rows_through": F.sum("rows_at").over(running_window),
                "rows_ranked": F.sum("rows_at").over(total_window),
            }
        )
    ranked = OrderedGroups.sort(counts, keys, [value_col])
    return ranked.sums(
        running={"rows_through": col("rows_at")},
        overall={"rows_ranked": col("rows_at")},
    ).to_frame()


def quantile_bucket(num_buckets: int) -> Column:
    """Return the 1-based quantile bucket of a ``compute_value_ranks`` row. Ties use their lowest rank."""
    return expr(
        f"CAST(1 + {num_buckets} * (rows_through - rows_at) DIV rows_ranked AS INT)"
    )


def _quantile_bounds(value_col: str, fraction: float) -> tuple[Column, Column]:
    """Return the sorted values at the floor and ceiling of position fraction * (count - 1)."""
    position = (col("rows_ranked") - 1) * fraction
    lower, upper = (
        F.min(when(col("rows_through") > round_fn(position), col(value_col)))
        for round_fn in (floor, ceil)
    )
    return lower, upper


def median(value_col: str) -> Column:
    """Return the middle value, or the mean of the middle two. Exact for decimals."""
    lower, upper = _quantile_bounds(value_col, 0.5)
    return (lower + upper) / 2


def quantile(value_col: str, fraction: float) -> Column:
    """Return the quantile, interpolated linearly between the two neighbouring values."""
    lower, upper = _quantile_bounds(value_col, fraction)
    position = (F.max("rows_ranked") - 1) * fraction
    return lower + (position - floor(position)) * (upper - lower)


def mean(value_col: str) -> Column:
    return try_divide(F.sum(col(value_col) * col("rows_at")), F.sum("rows_at"))
