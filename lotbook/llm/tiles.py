"""Compare texts pairwise within each group, using bounded-size tiles and without materializing the pairs.

A member is a row with a group, a text's doc_id, variant and n_shingles, and a label. Members with the same label are
already in the same cluster and are not compared. Large groups are split into blocks, and a tile is a pair of blocks.
Members with the group's dominant label get dedicated blocks, which are paired only with the remaining blocks, so a
group of a million known duplicates and a few other texts produces only about a million rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
)

from lotbook.llm.columns import indices
from lotbook.operators.joins import join_dimension
from lotbook.session import StageFn
from lotbook.workers import Batches, map_batches

BLOCK_TEXTS = 256
TILE_KEY = "group", "low_block", "high_block"

_SHINGLES_PER_TEXT = 1000
_PAIRS_PER_BATCH = 2048


def weight(block_texts: int) -> Column:
    """Return a member's weight for block sizing. A long text counts as several texts, capped at half a block."""
    return least(
        ceil(col("n_shingles") / _SHINGLES_PER_TEXT), lit(max(block_texts // 2, 1))
    )


def assign_block(n_blocks: Column) -> Column:
    """Assign a member to a block by hash, so the result is deterministic across task retries."""
    return pmod(xxhash64("doc_id", "variant"), n_blocks)


def replicate_to_tiles(
    members: DataFrame, stage: StageFn, block_texts: int, label: str = "label"
) -> DataFrame:
    """Replicate each member to every tile containing its block. Materialize ``members`` first, as it is read twice."""
    label_weights = members.groupBy("group", label).agg(
        F.sum(weight(block_texts)).alias("weight")
    )
    group_weights = label_weights.groupBy("group").agg(
        F.sum("weight").alias("all"),
        F.max("weight").alias("main"),
        max_by(label, "weight").alias("main_label"),
    )
    large_groups = group_weights.where(col("all") > block_texts).select(
        "group",
        "main_label",
        ceil(col("main") / block_texts).alias("main_blocks"),
        ceil((col("all") - col("main")) / block_texts).alias("other_blocks"),
    )
    is_main = col(label) == col("main_label")
    n_main_blocks = coalesce("main_blocks", lit(0))
    n_other_blocks = coalesce("other_blocks", lit(1))
    block_id = when(is_main, n_other_blocks + assign_block(n_main_blocks)).otherwise(
        assign_block(n_other_blocks)
    )
    paired_blocks = indices(
        lit(0), when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks)
    )
    replicated = join_dimension(members, stage(large_groups), ["group"]).select(
        *members.columns, block_id.alias("block"), explode(paired_blocks).alias("met")
    )
    tile_columns = {
        "low_block": least("block", "met"),
        "high_block": greatest("block", "met"),
    }
    return replicated.withColumns(tile_columns).drop("met")


def map_tiles(
    tiled: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete tiles, sorted by tile and block."""

    def process_partition(batches: Batches) -> Batches:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            last_tile_start = find_group_bounds(table, TILE_KEY)[-2]
            buffered = table[last_tile_start:].to_batches()
            if last_tile_start:
                yield from func(table[:last_tile_start]).to_batches()
        if buffered:
            yield from func(pa.Table.from_batches(buffered)).to_batches()

    return map_batches(
        tiled.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY, "block"),
        process_partition,
        schema,
    )


def find_group_bounds(table: pa.Table, key_columns: tuple[str, ...]) -> np.ndarray:
    """Return the start offset of each run of rows with the same key, followed by the end offset of the last run."""
    keys = np.column_stack([table[name].to_numpy() for name in key_columns])
    return np.flatnonzero(
        np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1), [True]])
    )


def iter_candidate_pairs(
    table: pa.Table, label: str = "label"
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs within each tile, a few thousand pairs at a time.

    Pairs are generated round-robin: every member gets its first candidate before any gets its second. A caller that
    only needs connected components can therefore merge members early and skip most of the remaining pairs.
    """

    def get_group_ends(key_columns: tuple[str, ...]) -> np.ndarray:
        bounds = find_group_bounds(table, key_columns)
        return np.repeat(bounds[1:], np.diff(bounds))

    row_indices = np.arange(len(table))
    labels = table[label].to_numpy()
    is_diagonal = table["low_block"].to_numpy() == table["high_block"].to_numpy()
    candidate_starts = np.where(
        is_diagonal, row_indices + 1, get_group_ends((*TILE_KEY, "block"))
    )
    n_candidates = get_group_ends(TILE_KEY) - candidate_starts
    round_idx, active = 0, row_indices
    while len(active := active[n_candidates[active] > round_idx]):
        rounds = np.arange(
            round_idx,
            min(
                round_idx + _PAIRS_PER_BATCH // len(active) + 1,
                n_candidates[active].max(),
            ),
        )
        active_offsets, round_offsets = np.nonzero(rounds < n_candidates[active, None])
        left = active[active_offsets]
        right = (
            candidate_starts[left] + (left + rounds[round_offsets]) % n_candidates[left]
        )
        labels_differ = labels[left] != labels[right]
        yield left[labels_differ], right[labels_differ]
        round_idx += len(rounds)
