"""Pairwise co-occurrence counts for items in a fixed catalogue."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array

# Maximum number of counters that a task holds in memory, at eight bytes each.
MAX_COUNTERS = 16_000_000


def count_cooccurrences(
    baskets: DataFrame, item_count: int, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return each co-occurring pair item_a < item_b with its count in ``together``.

    ``baskets`` has one column of sets of item ids from 0 to item_count - 1. Baskets are not exploded into pairs.
    Each task accumulates a count matrix and emits only the totals, so the shuffle is bounded by the catalogue size.
    A matrix larger than ``max_counters`` is split into stripes by item_a, each requiring one scan of the baskets.
    """
    width = max(item_count, 1)
    height = max(max_counters // width, 1)
    sorted_baskets = baskets.select(sort_array(baskets.columns[0]))
    stripes = (
        sorted_baskets.mapInArrow(
            _make_stripe_counter(start, min(height, width - start), width),
            "item_a int, item_b int, n long",
        )
        for start in range(0, width, height)
    )
    return (
        reduce(DataFrame.unionByName, stripes)
        .groupBy("item_a", "item_b")
        .agg(F.sum("n").alias("together"))
    )


def _make_stripe_counter(start: int, height: int, width: int):
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(height * width, dtype=np.int64)
        for batch in batches:
            items = batch.column(0).flatten().to_numpy().astype(np.int64)
            sizes = batch.column(0).value_lengths().to_numpy()
            basket_end = np.repeat(np.cumsum(sizes), sizes)
            idx = np.flatnonzero((items >= start) & (items < start + height))
            offset = 1
            while len(idx := idx[idx + offset < basket_end[idx]]):
                np.add.at(
                    counters, (items[idx] - start) * width + items[idx + offset], 1
                )
                offset += 1
        nonzero_idx = np.flatnonzero(counters)
        item_a = (nonzero_idx // width + start).astype(np.int32)
        item_b = (nonzero_idx % width).astype(np.int32)
        yield from pa.table(
            {"item_a": item_a, "item_b": item_b, "n": counters[nonzero_idx]}
        ).to_batches(100_000)

    return count_pairs
