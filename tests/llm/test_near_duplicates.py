import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotbook.llm import tiles
from lotbook.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    run_near_duplicates,
)
from lotbook.llm.sketches import Similarity, sorted_hashes
from lotbook.session import staged
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    Rows,
    run_corpus_sql,
    documents,
    generate_prose,
)
from tests.support import assert_tables_equal, collect_tuples


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"typo{rng.randrange(3)}"
    return " ".join(words)


def find_groups_brute_force(rows: Rows) -> Counter:
    def extract_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return set(zip(words, words[1:])) or set(words)

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    labels = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left_set), (right_id, right_set) in combinations(
        (row for row in shingle_sets if row[0] is not None and row[1]), 2
    ):
        overlap = len(left_set & right_set)
        if labels[left_id] != labels[right_id] and 5 * overlap >= 4 * (
            len(left_set) + len(right_set) - overlap
        ):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return Counter(
        (doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_groups_match_brute_force(cluster):
    rng = random.Random(0)
    unique_words = [f"w{i}" for i in range(102)]
    variants = [
        apply_random_edits(rng, generate_prose(1, 120), rng.randrange(16))
        for _ in range(150)
    ]
    edit_chain = [generate_prose(2, 120)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 5))
    # The first pair has a Jaccard similarity of exactly 80/100; the second falls just below that threshold.
    boundary_texts = [
        " ".join(words)
        for words in (
            unique_words[:101],
            unique_words[:81],
            unique_words[::-1],
            unique_words[80::-1],
        )
    ]
    short_texts = [" ".join(rng.choices("abA", k=rng.randint(1, 7))) for _ in range(40)]
    texts = [
        *variants,
        *edit_chain,
        *boundary_texts,
        *short_texts,
        *[variants[0].upper()] * 30,
        apply_random_edits(rng, LONG_TEXT, 500),
        "WORD",
    ]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (9008, edit_chain[-1]),
        (None, edit_chain[0]),
    ]
    result = find_near_duplicate_groups(
        documents(cluster, rows), Similarity(shingle_words=2), block_texts=16
    )
    assert Counter(collect_tuples(result)) == find_groups_brute_force(rows)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    original = generate_prose(1, 300)
    rows = [
        (5, original),
        (3, apply_random_edits(random.Random(0), original, 2)),
        (8, original),
        (9, generate_prose(2, 300)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = Counter({doc_id for doc_id, _ in rows} - {5, 8}) + Counter([None])
    assert (
        Counter(
            doc_id for (doc_id,) in collect_tuples(deduplicated_df.select("doc_id"))
        )
        == expected
    )


def test_job_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        run_near_duplicates(spark, sample_dir),
        run_corpus_sql("near_duplicates", sample_dir),
    )


def test_tiles_cover_each_candidate_pair_once_with_bounded_size(cluster):
    members = cluster.range(330).selectExpr(
        "id DIV 325 AS group",
        "id AS doc_id",
        "0 AS variant",
        "9L AS n_shingles",
        "IF(id < 300, 0, id) AS label",
    )
    tiled_df = tiles.replicate_to_tiles(members, staged, block_texts=20)

    def get_candidate_pairs(tile: pa.Table) -> pa.Table:
        left_ids, right_ids = tile["doc_id"].to_numpy()[
            np.hstack([np.empty((2, 0), int), *tiles.iter_candidate_pairs(tile)])
        ]
        return pa.table(
            {
                "low": np.minimum(left_ids, right_ids),
                "high": np.maximum(left_ids, right_ids),
            }
        )

    cluster.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    expected = [
        pair
        for group in (range(325), range(325, 330))
        for pair in combinations(group, 2)
        if pair[1] >= 300
    ]
    assert (
        sorted(
            collect_tuples(
                tiles.map_tiles(tiled_df, get_candidate_pairs, "low long, high long")
            )
        )
        == expected
    )
    assert tiled_df.groupBy(*tiles.TILE_KEY).count().agg(F.max("count")).first()[0] < 60
    assert tiled_df.count() < 4 * 330


@pytest.mark.parametrize(
    "size, shared", [(5, 5), (9, 8), (9, 7), (900, 800), (900, 300), (70, 63)]
)
def test_jaccard_estimate_equals_shared_fraction_of_union_sketch(size, shared):
    similarity = Similarity()
    left_set, right_set = (
        {b"%d" % i for i in range(start, start + size)} for start in (0, size - shared)
    )
    sketches = [
        sorted_hashes(shingles)[:64]
        for shingles in (left_set, right_set, left_set | right_set)
    ]
    shared_fraction = np.isin(sketches[2], sorted_hashes(left_set & right_set)).mean()
    (estimate,) = similarity.estimates(
        *(similarity.matrix(sketch, [len(sketch)]) for sketch in sketches[:2])
    )
    assert estimate == (shared_fraction if similarity.links(left_set, right_set) else 0)


def test_rejects_sketch_size_too_small_for_threshold():
    assert Similarity().least_shared == 35
    with pytest.raises(ValueError, match="too small"):
        Similarity(percent=30, sketch_size=8)
