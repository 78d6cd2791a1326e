"""Exact k-nearest-neighbour search between two large point sets, without a cross join.

Space is partitioned into cells level by level: each oversized cell is split at the quantiles of its widest axis.
A query first searches its own cell, which gives an upper bound on the distance to its neighbours, and is then
routed to the few other cells within that radius. The splits are stored in DataFrames, so there is no limit on their
number.
"""

import math
from collections.abc import Sequence
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    col,
    concat_ws,
    explode_outer,
    expr,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    when,
    zip_with,
)

from lotbook.operators.joins import cogroup_salted, join_dimension
from lotbook.operators.kdtree import KdTree
from lotbook.operators.ranking import top_n_per_key
from lotbook.session import staged

ROWS_PER_TASK = 250_000
_BRANCHING_FACTOR = 16
_LEAF_SIZE = 64
_QUERY_BATCH_SIZE = 2048

# Prevents floating-point error from excluding a point that lies exactly on the search radius.
_TOLERANCE_FACTOR = 1 + 1e-9


def find_nearest_neighbours(
    queries: DataFrame,
    points: DataFrame,
    axes: Sequence[str],
    count: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return the ``count`` nearest points to each query as id, neighbour_id, distance and place (the rank).

    Both DataFrames must have a unique ``id`` and the ``axes`` columns. Distance is Euclidean, and ties are broken
    by the lower neighbour_id.
    """
    axes, rows_per_task = list(axes), max(rows_per_task, count)
    root_cell = lit("").alias("cell")
    # No split can separate duplicate points, so keep only the ``count`` lowest ids. The rest can never be neighbours.
    points = staged(
        top_n_per_key(points, axes, ["id"], count).select("id", *axes, root_cell)
    )
    levels = []
    while not (
        splits := staged(_compute_cell_splits(points, axes, rows_per_task))
    ).isEmpty():
        levels.append(splits)
        points = _assign_to_child_cells(points, splits, axes, lit(0.0)).select(
            *points.columns
        )

    def search_cells(asking: DataFrame) -> DataFrame:
        schema = "id long, neighbour_id long, distance double"
        return cogroup_salted(
            asking,
            points,
            "cell",
            partial(_search_cell, axes, count),
            schema,
            rows_per_task,
        )

    local_queries = queries.select(
        "id", *axes, root_cell, lit(math.inf).alias("radius")
    )
    for splits in levels:
        # A cell that was split has more than ``count`` points, so its farthest corner bounds the search radius.
        radius_bound = least("radius", _farthest_corner_distance(axes))
        local_queries = (
            _assign_to_child_cells(local_queries, splits, axes, lit(0.0))
            .withColumn("radius", radius_bound)
            .select(*local_queries.columns)
        )
    local_queries = staged(local_queries)
    candidates = staged(search_cells(local_queries))

    radii = candidates.groupBy("id").agg(
        when(F.count("*") == count, F.max("distance")).alias("needed")
    )
    cross_cell_queries = local_queries.join(radii, "id", "left").select(
        "id",
        *axes,
        root_cell,
        least("radius", "needed").alias("radius"),
        col("cell").alias("home"),
    )
    for splits in levels:
        cross_cell_queries = _assign_to_child_cells(
            cross_cell_queries, splits, axes, col("radius") * _TOLERANCE_FACTOR
        ).select(*cross_cell_queries.columns)
    candidates = candidates.union(
        search_cells(staged(cross_cell_queries.where(col("cell") != col("home"))))
    )
    return top_n_per_key(candidates, ["id"], ["distance", "neighbour_id"], count)


def _compute_cell_splits(
    points: DataFrame, axes: list[str], rows_per_task: int
) -> DataFrame:
    """Return each oversized cell's bounding box, widest axis, and thresholds on that axis with points on both sides."""
    quantile_fractions = [
        child / _BRANCHING_FACTOR for child in range(1, _BRANCHING_FACTOR)
    ]

    def agg_per_axis(agg_func) -> Column:
        return array(*map(agg_func, axes))

    cell_stats = points.groupBy("cell").agg(
        F.count("*").alias("points"),
        agg_per_axis(F.min).alias("lows"),
        agg_per_axis(F.max).alias("highs"),
        agg_per_axis(
            lambda axis: percentile_approx(axis, quantile_fractions, 1000)
        ).alias("quantiles"),
    )
    widths = zip_with("highs", "lows", lambda high, low: high - low)
    oversized = cell_stats.where(col("points") > rows_per_task)
    with_split_axis = oversized.withColumn(
        "axis", (array_position(widths, array_max(widths)) - 1).cast("int")
    )
    # Splitting at the maximum would leave the upper child empty, so use the axis midpoint instead.
    thresholds_sql = "transform(quantiles[axis], cut -> IF(cut < highs[axis], cut, (lows[axis] + highs[axis]) / 2))"
    return with_split_axis.selectExpr(
        "cell", "lows", "highs", "axis", f"array_distinct({thresholds_sql}) AS cuts"
    )


def _assign_to_child_cells(
    df: DataFrame, splits: DataFrame, axes: list[str], radius: Column
) -> DataFrame:
    """Assign rows of split cells to every child within ``radius``. A point on a split belongs to the lower child."""
    coordinate = array(*axes)[col("axis")]
    first_child = array_size(
        F.filter("cuts", lambda threshold: coordinate - threshold > radius)
    )
    last_child = array_size(
        F.filter("cuts", lambda threshold: threshold - coordinate < radius)
    )
    exploded = join_dimension(df, splits, ["cell"]).withColumn(
        "part", explode_outer(sequence(first_child, last_child))
    )
    return exploded.withColumn("cell", concat_ws("/", "cell", "part"))


def _farthest_corner_distance(axes: list[str]) -> Column:
    deltas = (
        expr(f"greatest({axis} - lows[{i}], highs[{i}] - {axis})")
        for i, axis in enumerate(axes)
    )
    return sqrt(reduce(add, (delta * delta for delta in deltas)))


def _search_cell(
    axes: list[str], count: int, asking: pa.Table, offered: pa.Table
) -> pa.Table:
    def get_coordinates(table: pa.RecordBatch | pa.Table) -> np.ndarray:
        return np.column_stack([table[axis].to_numpy() for axis in axes])

    tree = KdTree(get_coordinates(offered), _LEAF_SIZE)
    ids = offered["id"].to_numpy()
    results = []
    for batch in asking.combine_chunks().to_batches(_QUERY_BATCH_SIZE) or [asking]:
        query_idx, neighbour_ids, distances = tree.nearest(
            get_coordinates(batch), count, batch["radius"].to_numpy(), ids
        )
        results.append(
            pa.table(
                {
                    "id": batch["id"].to_numpy()[query_idx],
                    "neighbour_id": neighbour_ids,
                    "distance": distances,
                }
            )
        )
    return pa.concat_tables(results)
