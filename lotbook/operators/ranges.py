"""Build a range predicate from a batch's keys so that Parquet scans can skip files and row groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, isnull

MAX_RANGES = 128
_MAX_BUCKETS = 1 << 14


def build_range_filter(df: DataFrame, key: str, max_ranges: int = MAX_RANGES) -> Column:
    """Build a predicate matching every value of an integer column: its min-max range, minus the largest gaps.

    Scans the input twice and collects a bounded number of buckets to the driver.
    """
    min_key, max_key, has_null = df.agg(
        F.min(key), F.max(key), bool_or(isnull(key))
    ).first()
    conditions = [f"{key} IS NULL" if has_null else "false"]
    if min_key is not None:
        buckets = df.dropna(subset=key).groupBy(
            expr(f"{key} DIV {(max_key - min_key) // _MAX_BUCKETS + 1}")
        )
        starts, ends = zip(
            *sorted(row[1:] for row in buckets.agg(F.min(key), F.max(key)).collect())
        )
        indices_by_gap = sorted(
            range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i]
        )
        split_indices = sorted(indices_by_gap[: max_ranges - 1])
        for start_idx, stop_idx in zip(
            [0, *split_indices], [*split_indices, len(starts)]
        ):
            conditions.append(
                f"{key} >= {starts[start_idx]} AND {key} <= {ends[stop_idx - 1]}"
            )
    return expr(" OR ".join(conditions))
