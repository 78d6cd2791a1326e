import random
import re
from collections import Counter

import pytest

from lotbook.llm import wu_manber
from lotbook.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
    run_decontamination,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    generate_prose,
)
from tests.support import assert_tables_equal, collect_dicts


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_occurrences_brute_force(
    words: list, item_words: list, window: int
) -> set[tuple[int, int]]:
    ngram_size = min(window, len(item_words))
    ngrams = {
        tuple(item_words[i : i + ngram_size])
        for i in range(len(item_words) - ngram_size + 1)
    } - {()}
    return {
        (i, i + ngram_size)
        for i in range(len(words))
        if tuple(words[i : i + ngram_size]) in ngrams
    }


@pytest.mark.parametrize("window, shortest", [(1, 1), (2, 2), (5, 1), (5, 3), (10, 10)])
def test_wu_manber_matches_brute_force(window, shortest):
    rng = random.Random(window)
    alphabet = [b"a", b"b", b"ab", b"c", b"d"]
    for _ in range(60):
        items = [
            rng.choices(alphabet, k=rng.randint(shortest, 14))
            for _ in range(rng.randint(1, 4))
        ]
        words = [
            word
            for item in items
            for word in [*rng.choices(alphabet, k=rng.randrange(12)), *item]
        ]
        matcher = wu_manber.WuManberMatcher(
            dict(enumerate(map(b" ".join, items))), window
        )
        expected = [
            (i, *span)
            for i, item in enumerate(items)
            for span in find_occurrences_brute_force(words, item, window)
        ]
        assert sorted(matcher.occurrences(words)) == sorted(expected)


def test_wu_manber_skips_most_positions_in_uncontaminated_text(monkeypatch):
    matcher = wu_manber.WuManberMatcher({0: generate_prose(0, 500).encode()}, 10)
    words = generate_prose(1, 8000).encode().split()
    hash_calls = []
    original_hash = wu_manber._hash
    monkeypatch.setattr(
        wu_manber,
        "_hash",
        lambda *block: hash_calls.append(block) or original_hash(*block),
    )
    assert not list(matcher.occurrences(words))
    assert len(hash_calls) < len(words) / 6


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 700])
def test_find_contamination_matches_brute_force_across_block_sizes(spark, block_bytes):
    question = generate_prose(1, 30).split()
    items = [
        (10, " ".join(question)),
        (9, " ".join(question[5:20])),
        (9, "Two, words"),
        (None, "WORD"),
        (3, None),
    ]
    items += [(4, "?!"), (5, LONG_TEXT[-200:]), (6, "ΟΔΟΣ"), (7, "οδος"), (7, "οδος")]
    texts = [
        " ".join(question[:9]),
        "\n--".join(question[3:16]),
        "so two...WORDS!",
        "two swords",
        "two words two words",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    def compute_expected(text: str | None) -> tuple:
        words = split_words(text)
        spans = [
            (item_id, span)
            for item_id, item in items
            for span in find_occurrences_brute_force(words, split_words(item), 10)
        ]
        item_ids = sorted(
            {"" if item_id is None else str(item_id) for item_id, _ in spans}
        )
        return (
            len(words),
            len({position for _, span in spans for position in range(*span)}),
            tuple(item_ids),
            bool(spans),
        )

    result_rows = collect_dicts(
        find_contamination(
            documents(spark, rows), benchmark(spark, items), block_bytes=block_bytes
        )
    )
    actual = (
        (
            row["doc_id"],
            row["n_words"],
            row["n_hit"],
            tuple(row["item_ids"]),
            row["contaminated"],
        )
        for row in result_rows
    )
    assert Counter(actual) == Counter(
        (doc_id, *compute_expected(text)) for doc_id, text in rows
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(spark, [(1, f"See: {generate_prose(1, 12)}"), *EDGE_CASE_ROWS])
    assert_tables_equal(
        drop_contaminated(docs, benchmark(spark, [(1, generate_prose(1, 12))])),
        docs.where("NOT doc_id <=> 1"),
    )
    assert_tables_equal(drop_contaminated(docs, benchmark(spark, [])), docs)
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    assert_tables_equal(
        run_decontamination(spark, sample_dir),
        run_corpus_sql("decontamination", sample_dir),
    )
