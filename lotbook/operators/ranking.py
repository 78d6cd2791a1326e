"""Top-N selection and deduplication per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1.

    Spark applies the limit in each input partition before the shuffle (a partial WindowGroupLimit), so even
    a skewed key shuffles at most ``n`` rows per partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return first_per_key(df, keys, [desc(name) for name in order_by])


def filter_newer_records(
    incoming: DataFrame, existing: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that are newer, by ``order_by``, than every existing row with the same key."""
    versions = existing.dropna(subset=list(order_by)).select(
        col(key).alias("_key"), struct(*order_by).alias("_stamp")
    )
    is_outdated = (col("_key") == col(key)) & (col("_stamp") >= struct(*order_by))
    return incoming.join(versions, is_outdated, "left_anti")
