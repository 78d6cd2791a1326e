import random
import unicodedata
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from lotbook.llm.repeats import RepeatRules, remove_repeats, run_repeat_removal
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, read_sample_rows
from tests.support import collect_dicts, collect_tuples

LINE = "the same five words again\n"


def run_remove_repeats(spark, rows, *args) -> Counter:
    return Counter(
        collect_tuples(
            remove_repeats(documents(spark, rows), *args).select("doc_id", "text")
        )
    )


def test_line_deduplication_matches_sequential_reference(cluster):
    rng = random.Random(0)
    lines = [generate_prose(seed, rng.randint(1, 9)) for seed in range(60)]
    variants = [*lines, *(f"  {line.upper().replace(' ', '  ')}\t" for line in lines)]
    rows = [
        (doc_id, "\n".join(rng.choices(variants, k=6)))
        for doc_id in rng.sample(range(90), 90)
    ]
    seen, expected = set(), Counter()
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.splitlines(keepends=True):
            words = tuple(line.lower().split())
            retained_lines += [line] * (len(words) < 5 or words not in seen)
            seen.add(words)
        expected[doc_id, "".join(retained_lines)] += 1
    assert (
        run_remove_repeats(cluster, rows, RepeatRules(min_passage_words=None))
        == expected
    )


def test_removes_inline_duplicate_passage_from_all_but_first_document(cluster):
    prefix = generate_prose(0, 5).replace(".", "")
    passage = generate_prose(1, 60)
    rows = [
        (doc_id, f"📈 {doc_id} {prefix}. {passage} tail {doc_id}")
        for doc_id in (3, 1, 2)
    ]
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(
            remove_repeats(documents(cluster, [*rows, (4, generate_prose(4, 300))]))
        )
    }
    assert [rows_by_id[doc_id]["n_passage_words"] for doc_id in (1, 2, 3, 4)] == [
        0,
        60,
        60,
        0,
    ]
    assert rows_by_id[2]["text"] == f"📈 2 {prefix}. tail 2"
    assert rows_by_id[2]["removed"] == [
        {"start": len(prefix) + 6, "end": len(prefix) + len(passage) + 7}
    ]


@pytest.mark.parametrize("sentence_ends", [0, 1, 2])
def test_detects_passages_over_fifty_words_regardless_of_sentence_boundaries(
    cluster, sentence_ends
):
    def generate_unpunctuated(seed: int, n_words: int) -> str:
        return generate_prose(seed, n_words).replace(".", "")

    rng = random.Random(sentence_ends)
    rows = []
    passage_spans = {}
    for pair in range(100):
        end_positions = rng.sample(range(51), sentence_ends)
        passage = " ".join(
            word + "." * (i in end_positions)
            for i, word in enumerate(generate_unpunctuated(pair, 51).split())
        )
        for doc_id, variant in (
            (pair, passage),
            (100 + pair, unicodedata.normalize("NFD", passage.upper())),
        ):
            before, after = (
                generate_unpunctuated(seed + doc_id, rng.randint(1, 40))
                for seed in (1000, 2000)
            )
            prefix = f" {before} from{doc_id} "
            rows.append((doc_id, f"{prefix}{variant} to{doc_id} {after}"))
            passage_spans[doc_id] = len(prefix), len(prefix) + len(variant) + 1
    for row in collect_dicts(remove_repeats(documents(cluster, rows))):
        start, end = passage_spans[row["doc_id"]]
        assert len(row["removed"]) == (row["doc_id"] >= 100)
        assert all(
            start <= span["start"] and span["end"] <= end for span in row["removed"]
        )


def test_single_repeated_word_is_removed_except_at_boundaries(spark):
    ((_, text),) = run_remove_repeats(spark, [(1, "again " * 50_000)])
    assert 0 < len(text.split()) <= 16


def test_paragraph_deduplication_ignores_line_wrapping(spark):
    rows = [
        (1, "one two three\nfour five\n\nend"),
        (2, "start\n \none two\nthree four five\n\none two three\n"),
    ]
    expected = [rows[0], (2, "start\n \none two three\n")]
    assert run_remove_repeats(spark, rows, RepeatRules("paragraph")) == Counter(
        expected
    )
    with pytest.raises(ValueError):
        RepeatRules("page")


def test_rank_takes_precedence_over_doc_id_with_nulls_last(spark):
    rows = [(1, LINE), (2, LINE + LINE), (3, LINE), (None, LINE)]
    rank = when(col("doc_id").isNull() | (col("doc_id") > 1), 7)
    assert run_remove_repeats(spark, rows, RepeatRules(), rank) == Counter(
        [(1, ""), (2, LINE), (3, ""), (None, "")]
    )


def test_preserves_edge_case_rows(cluster):
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 9007] + [(1, LINE)] * 9
    assert run_remove_repeats(cluster, rows) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert not run_remove_repeats(cluster, [])


def test_removed_spans_reproduce_cleaned_sample_texts(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(run_repeat_removal(spark, sample_dir))
    }
    seen = set()
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        row, cleaned = rows_by_id[doc_id], text
        for span in reversed(row["removed"]):
            cleaned = cleaned[: span["start"]] + cleaned[span["end"] :]
        assert (row["text"], row["n_removed_chars"]) == (
            cleaned,
            len(text) - len(cleaned),
        )
        assert text not in seen or len(text.split()) < 20 or not cleaned
        seen.add(text)
