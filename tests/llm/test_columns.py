from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lotbook.llm.batches import split_ranges_by_size
from lotbook.llm.columns import indices, prefix_scan, with_struct_fields
from lotbook.llm.tables import filter_by_id
from tests.llm.corpus import CONFLICTING_COLUMNS, documents
from tests.support import collect_dicts, collect_tuples


def test_prefix_scan_computes_cumulative_sums_for_varying_lengths(spark):
    sums = spark.range(35).select(prefix_scan(indices(lit(0), col("id").cast("int"))))
    assert collect_tuples(sums) == [
        (list(accumulate(range(length))),) for length in range(35)
    ]


def test_with_struct_fields_replaces_only_same_named_columns(spark):
    (row,) = collect_dicts(
        with_struct_fields(
            documents(spark, [(1, "abc")]), struct(F.length("text").alias("kept"))
        )
    )
    assert list(row) == [
        "doc_id",
        "text",
        *(name for name in CONFLICTING_COLUMNS if name != "KEPT"),
        "kept",
    ]
    assert (row["record"], row["kept"]) == ("own", 3)


def test_split_ranges_by_size_covers_all_positions():
    assert list(split_ranges_by_size(np.array([4, 4, 4, 0, 50, 1]), 10)) == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]
    assert list(split_ranges_by_size(np.array([], int), 10)) == []


@pytest.mark.parametrize(
    "limit, join", [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_filter_by_id_broadcasts_only_within_limit(cluster, limit, join):
    docs = documents(cluster, [(1, "a"), (2, "b"), (None, "c")])
    ids = documents(cluster, [(1,), (1,), (None,)])
    matched_df, unmatched_df = (
        filter_by_id(docs, ids, keep_matches, limit) for keep_matches in (True, False)
    )
    assert (
        collect_tuples(matched_df.select("text")),
        sorted(collect_tuples(unmatched_df.select("text"))),
    ) == ([("a",)], [("b",), ("c",)])
    assert (
        matched_df.columns == docs.columns
        and join in matched_df._jdf.queryExecution().toString()
    )
