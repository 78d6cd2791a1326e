"""Global offsets in a token stream written by multiple tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from lotbook.operators.joins import join_lookup


def with_global_offset(df: DataFrame, token_count: Column | str) -> DataFrame:
    """Convert ``start`` in staged rows from a partition-local to a global offset, with partitions ordered by ``part``.

    The running sum is over partition totals, so its window holds only one row per task that produced output.
    """
    preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy("part").agg(F.sum(token_count).alias("total"))
    base_offsets = totals.select(
        "part", coalesce(F.sum("total").over(preceding), lit(0)).alias("base")
    )
    return (
        join_lookup(df, base_offsets, ["part"], "inner")
        .withColumn("start", col("start") + col("base"))
        .drop("base")
    )
