"""Bootstrap confidence intervals for each setup rating's mean risk-reward, to distinguish an edge from noise.

Sampling trades with replacement is equivalent to drawing multinomial counts over the distinct values. Each rating's
values are hash-partitioned into slices. A resample first draws the number of trades per slice, then samples within
each slice. This is an exact bootstrap for any number of trades.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lotbook.functions.trades import rating, get_trades_with_risk_reward
from lotbook.session import staged
from lotbook.sources.datasets import read_trades

VALUES_PER_SLICE = 4096
_RESAMPLES_PER_BATCH = 100

# Unlike sums of doubles, decimal sums do not depend on row order.
_EXACT_DECIMAL_TYPE = "decimal(38,16)"


def _assign_value_slices(trades: DataFrame, values_per_slice: int) -> DataFrame:
    """Count rows per rating and risk-reward value, and assign each value to a slice by hash."""
    grouped = get_trades_with_risk_reward(trades).groupBy(
        rating().alias("rating"), col("risk_reward").alias("value")
    )
    value_counts = staged(grouped.agg(count("*").alias("rows")).dropna(subset="rating"))
    # Safe to broadcast: one row for each of the five ratings.
    slices = broadcast(
        value_counts.groupBy("rating").agg(
            ceil(count("*") / values_per_slice).alias("slices")
        )
    )
    return (
        value_counts.join(slices, "rating")
        .withColumn("slice", pmod(xxhash64("value"), "slices"))
        .drop("slices")
    )


def _sample_slice_counts(
    value_counts: DataFrame, n_resamples: int, seed: int
) -> DataFrame:
    """Draw each resample's trade count per slice, returning one row per rating, slice and batch of resamples."""

    def draw_counts(key: tuple, slices: pa.Table) -> pa.Table:
        setup_rating, batch_start = (part.as_py() for part in key)
        slices = slices.sort_by("slice")
        counts = slices["rows"].to_numpy()
        rng = np.random.default_rng([seed, setup_rating, batch_start])
        draws = rng.multinomial(
            counts.sum(),
            counts / counts.sum(),
            min(_RESAMPLES_PER_BATCH, n_resamples - batch_start),
        )
        return slices.select(["rating", "slice", "first"]).append_column(
            "draws", pa.array(list(draws.T))
        )

    slice_totals = value_counts.groupBy("rating", "slice").agg(
        F.sum("rows").alias("rows")
    )
    batch_starts = explode(
        sequence(lit(0), lit(n_resamples - 1), lit(_RESAMPLES_PER_BATCH))
    )
    batches = slice_totals.withColumn("first", batch_starts).groupBy("rating", "first")
    return batches.applyInArrow(
        draw_counts, "rating int, slice long, first int, draws array<long>"
    )


def _compute_bootstrap_sums(
    value_counts: DataFrame, n_resamples: int, seed: int
) -> DataFrame:
    """Sum the sampled values for each rating and resample."""

    def resample_slice(
        key: tuple, slice_table: pa.Table, batches: pa.Table
    ) -> pa.Table:
        setup_rating, slice_id = (part.as_py() for part in key)
        slice_table = slice_table.sort_by("value")
        rng = np.random.default_rng([seed, setup_rating, slice_id, 1])
        counts = slice_table["rows"].to_numpy()
        values = slice_table["value"].to_numpy()
        draws = batches.sort_by("first")["draws"].to_pylist()
        sums = np.concatenate(
            [
                (rng.multinomial(sizes, counts / counts.sum()) * values).sum(1)
                for sizes in draws
            ]
        )
        return pa.table(
            {
                "rating": np.full(n_resamples, setup_rating, np.int32),
                "resample": np.arange(n_resamples),
                "sum": sums,
            }
        )

    draws = _sample_slice_counts(value_counts, n_resamples, seed)
    slices = value_counts.groupBy("rating", "slice").cogroup(
        draws.groupBy("rating", "slice")
    )
    partial_sums = slices.applyInArrow(
        resample_slice, "rating int, resample long, sum double"
    )
    return partial_sums.groupBy("rating", "resample").agg(
        F.sum(col("sum").cast(_EXACT_DECIMAL_TYPE)).cast("double").alias("sum")
    )


def expectancy_confidence_interval(
    trades: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 2000,
    seed: int = 0,
    values_per_slice: int = VALUES_PER_SLICE,
) -> DataFrame:
    """Return the mean risk-reward per rating with its bootstrap percentile interval. Deterministic for a given seed."""
    value_counts = _assign_value_slices(trades, values_per_slice)
    quantiles = {
        "lower_bound": (1 - confidence) / 2,
        "upper_bound": (1 + confidence) / 2,
    }
    bounds = (
        expr(f"percentile_disc({q}D) WITHIN GROUP (ORDER BY sum)").alias(name)
        for name, q in quantiles.items()
    )
    observed_sum = F.sum((col("value") * col("rows")).cast(_EXACT_DECIMAL_TYPE)).cast(
        "double"
    )
    ratings = value_counts.groupBy("rating").agg(
        F.sum("rows").alias("trades"), observed_sum.alias("expectancy")
    )
    sums = ratings.join(
        _compute_bootstrap_sums(value_counts, n_resamples, seed)
        .groupBy("rating")
        .agg(*bounds),
        "rating",
    )
    return sums.withColumns(
        {name: col(name) / col("trades") for name in ("expectancy", *quantiles)}
    )


def run_expectancy_confidence_interval(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute a bootstrap confidence interval for each setup rating's mean risk-reward."""
    return expectancy_confidence_interval(read_trades(spark, data_dir), seed=seed)
