"""Compare skew-resistant operators with their standard equivalents on data where one hot key holds most rows."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    lit,
    percentile,
    spark_partition_id,
)

from lotbook.operators.components import connected_components
from lotbook.operators.cooccurrence import count_cooccurrences
from lotbook.operators.joins import join_dimension, join_lookup, join_salted
from lotbook.operators.kdtree import KdTree
from lotbook.operators.neighbours import find_nearest_neighbours
from lotbook.operators.ordered import OrderedGroups
from lotbook.operators.quantiles import median, quantile, compute_value_ranks
from tests.support import assert_tables_equal, collect_tuples

NUM_ROWS = 2400


@pytest.fixture
def skewed(cluster):
    cluster.conf.set("spark.sql.shuffle.partitions", "8")
    return cluster.range(0, NUM_ROWS, numPartitions=8).selectExpr(
        "id",
        "CASE WHEN id % 5 < 3 THEN 0 WHEN id % 5 = 3 THEN id % 40 END AS key",
        "IF(id % 11 = 0, NULL, id * 7919 % 101) AS value",
    )


def get_max_partition_size(df) -> int:
    """Return the largest partition's row count. Collects all columns so Spark cannot eliminate an unused left join."""
    return max(
        Counter(
            row[0] for row in collect_tuples(df.select(spark_partition_id(), "*"))
        ).values()
    )


def test_ordered_groups_match_window_functions(skewed):
    value = col("value")
    filled_value = coalesce("value", lit(1))
    groups = OrderedGroups.sort(skewed, ["key"], [desc("id")])
    actual = (
        groups.sums({"so_far": value}, {"overall": filled_value})
        .previous(before=value)
        .following(after=value)
    )
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected_df = skewed.select(
        "*",
        F.sum(value).over(window).alias("so_far"),
        F.sum(filled_value).over(Window.partitionBy("key")).alias("overall"),
        lag(value).over(window).alias("before"),
        lead(value).over(window).alias("after"),
    )
    assert_tables_equal(actual.to_frame(), expected_df)


def test_ordered_groups_balance_partitions_when_all_sort_keys_tie(skewed):
    groups = OrderedGroups.sort(skewed.withColumn("key", lit(0)), ["key"], ["key"])
    assert get_max_partition_size(groups.rows) < NUM_ROWS / 3
    assert sorted(
        collect_tuples(groups.running_sums(n=lit(1)).to_frame().select("n"))
    ) == [(n + 1,) for n in range(NUM_ROWS)]


def test_running_sums_preserve_balanced_partitions(skewed):
    groups = OrderedGroups.sort(skewed, ["key"], ["id"])
    assert (
        get_max_partition_size(groups.running_sums(n=lit(1)).rows)
        == get_max_partition_size(groups.rows)
        < NUM_ROWS / 5
    )


@pytest.mark.parametrize("join", [join_lookup, join_salted])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(skewed, join, how):
    lookup_df = skewed.where("key IS NULL OR key < 20").groupBy("key").count()
    joined_df = join(skewed, lookup_df, ["key"], how)
    assert_tables_equal(
        joined_df, skewed.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_salted_join_spreads_hot_key_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert (
        get_max_partition_size(skewed.join(lookup_df, "key", "left")) >= NUM_ROWS * 0.6
    )
    assert (
        get_max_partition_size(join_salted(skewed, lookup_df, ["key"])) < NUM_ROWS * 0.4
    )


def test_salted_join_detects_hot_keys_when_input_exceeds_sample_size(skewed):
    df = skewed.sparkSession.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 5 < 3, -1, id) AS key"
    )
    lookup_df = df.groupBy("key").count()
    joined_df = join_salted(df, lookup_df, ["key"], "inner")
    assert get_max_partition_size(joined_df) < 60_000 * 0.45
    assert_tables_equal(joined_df, df.join(lookup_df, "key").select(*joined_df.columns))


def test_dimension_is_broadcast_only_within_size_limit(skewed):
    dimension_df = skewed.sparkSession.range(30).selectExpr(
        "id AS key", "repeat('x', 100) AS name"
    )
    broadcast_df, sort_merge_df = (
        join_dimension(skewed, dimension_df, ["key"], limit=limit)
        for limit in (10_000, 1_000)
    )
    assert_tables_equal(broadcast_df, sort_merge_df)
    assert [
        ("SortMergeJoin" in df._jdf.queryExecution().toString())
        for df in (broadcast_df, sort_merge_df)
    ] == [False, True]


@pytest.mark.parametrize("few_values", [False, True])
def test_quantiles_are_exact(skewed, few_values):
    ranks_df = compute_value_ranks(skewed, ["key"], "value", few_values=few_values)
    actual_df = ranks_df.groupBy("key").agg(
        median("value").alias("half"), quantile("value", 0.95).alias("most")
    )
    expected_df = skewed.groupBy("key").agg(
        F.median("value").alias("half"), percentile("value", 0.95).alias("most")
    )
    assert_tables_equal(actual_df, expected_df)


@pytest.mark.parametrize("partitions", [1, 7])
def test_connected_components_handle_long_chains_and_large_stars(cluster, partitions):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    chain = nodes[:60]
    star = nodes[60:397]
    pair = nodes[397:399]
    edges = [
        *zip(chain, chain[1:]),
        *((star[5], node) for node in star),
        pair,
        pair[::-1],
        (nodes[399], nodes[399]),
    ]
    edges_df = cluster.createDataFrame(pa.table(list(zip(*edges)), names=["a", "b"]))
    cluster.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    actual_df = connected_components(edges_df.repartition(partitions), links_at_once=40)
    assert sorted(collect_tuples(actual_df)) == sorted(
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    )


@pytest.mark.parametrize("max_counters", [10_000, 250])
def test_cooccurrence_counts_are_exact(cluster, max_counters):
    rng = random.Random(0)
    baskets = [rng.sample(range(25), rng.choice([1, 2, 3, 8, 25])) for _ in range(200)]
    baskets_df = cluster.createDataFrame(
        pa.table({"items": pa.array(baskets, pa.list_(pa.int32()))})
    ).repartition(3)
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert {
        (a, b): n
        for a, b, n in collect_tuples(count_cooccurrences(baskets_df, 25, max_counters))
    } == expected


def _generate_edge_case_points(count: int, seed: int) -> np.ndarray:
    """Generate a dense cluster, a lattice with many tied distances, duplicates of one point, and distant outliers."""
    rng = np.random.default_rng(seed)
    point_sets = [
        rng.normal(size=(count, 3)) * 0.01,
        rng.integers(0, 4, (count, 3)),
        np.ones((count, 3)),
    ]
    return np.concatenate([*point_sets, rng.normal(size=(5, 3)) * 1000])


def _find_neighbors_brute_force(
    queries: np.ndarray, points: np.ndarray, k: int
) -> list[tuple]:
    distances = np.linalg.norm(queries[:, None] - points, axis=2)
    return [
        (query_id, int(point_id))
        for query_id, row in enumerate(distances)
        for point_id in np.argsort(row, kind="stable")[:k]
    ]


@pytest.mark.parametrize("size", [0, 3, 700])
def test_kdtree_search_matches_brute_force(size):
    queries = _generate_edge_case_points(40, 1)
    points = np.random.default_rng(2).permutation(_generate_edge_case_points(250, 2))[
        :size
    ]
    query_ids, neighbour_ids, _ = KdTree(points, 8).nearest(
        queries, 5, np.full(len(queries), np.inf), np.arange(size)
    )
    assert list(zip(query_ids, neighbour_ids)) == _find_neighbors_brute_force(
        queries, points, 5
    )


def test_nearest_neighbours_match_brute_force_across_cells(cluster):
    queries = _generate_edge_case_points(150, 1)
    points = _generate_edge_case_points(800, 2)
    input_dfs = (
        cluster.createDataFrame(
            pa.table({"id": range(len(coords)), **dict(zip("xyz", coords.T))})
        )
        for coords in (queries, points)
    )
    actual_df = find_nearest_neighbours(
        *input_dfs, "xyz", 5, rows_per_task=100
    ).orderBy("id", "place")
    assert collect_tuples(
        actual_df.select("id", "neighbour_id")
    ) == _find_neighbors_brute_force(queries, points, 5)
