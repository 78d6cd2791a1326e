import math
import re
from collections import Counter

import pytest

from lotbook.llm.quality import (
    fit_log_ratios,
    fit_on_labels,
    score_quality,
    drop_low_quality,
    run_quality_rules,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, read_sample_rows
from tests.support import collect_dicts, collect_tuples

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(text: str | None) -> tuple:
    def split_words(part: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", part)

    words = split_words(text or "")
    lines = list(filter(split_words, (text or "").split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_base_metrics_match_python_reference(spark):
    distinct = [f"w{i}" for i in range(60)]
    texts = [
        "a a a",
        "a a a a",
        "a b\nc a b c",
        "x\n\nx\n \n \nx \nx\r\n",
        "<#*$%&|> !",
        "a b c A b c",
    ]
    texts += [
        " ".join(words)
        for words in (
            distinct[:49],
            distinct[:50],
            distinct + distinct[:20],
            distinct + distinct[:21],
        )
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    scored_df = score_quality(documents(spark, rows), [0.0]).select(
        "doc_id", *METRIC_COLUMNS, "kept"
    )
    expected = ((doc_id, compute_expected_metrics(text)) for doc_id, text in rows)
    assert Counter(collect_tuples(scored_df)) == Counter(
        (doc_id, *metrics, not metrics[-1]) for doc_id, metrics in expected
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    corpus_df = documents(spark, [(1, "a"), (2, "b"), (3, None)])
    log_ratios = fit_log_ratios(corpus_df.where("doc_id = 1"), corpus_df, smoothing=1)
    scores = dict(
        collect_tuples(score_quality(corpus_df, log_ratios).select("doc_id", "score"))
    )
    assert scores == pytest.approx(
        {1: math.log(2 / 1.5), 2: math.log(1 / 1.5), 3: 0}, abs=1e-3
    )


def test_drops_low_quality_text_and_keeps_unlabelled_prose(spark):
    clean = [(i, generate_prose(i, 150)) for i in range(120)]
    low_quality = [
        (200 + i, generate_prose(200 + i, 150).upper().replace(" ", "!! "))
        for i in range(20)
    ]
    docs_df = documents(spark, [*clean, *low_quality, (300, None), (301, "")])
    labels_df = spark.createDataFrame(
        [*((i, 1) for i in range(60)), (0, 1), (200, 0), (201, None), (None, 1)],
        "doc_id long, quality int",
    )
    filtered_df = drop_low_quality(docs_df, fit_on_labels(docs_df, labels_df))
    assert filtered_df.columns == docs_df.columns
    assert sorted(collect_tuples(filtered_df.select("doc_id", "text"))) == clean


@pytest.mark.parametrize("copies_are_trusted", [False, True])
def test_heavily_duplicated_text_does_not_affect_filtering(spark, copies_are_trusted):
    clean = [(i, generate_prose(i, 150)) for i in range(120)]
    low_quality = [
        (200 + i, generate_prose(200 + i, 150).upper().replace(" ", "!! "))
        for i in range(20)
    ]
    duplicates = [(300 + i, generate_prose(300, 150)) for i in range(70)]
    docs_df = documents(spark, [*clean, *low_quality, *duplicates])
    trusted_df = docs_df.where(
        f"doc_id < 60 OR (doc_id >= 300 AND {copies_are_trusted})"
    )
    filtered_df = drop_low_quality(docs_df, fit_log_ratios(trusted_df, docs_df))
    assert sorted(collect_tuples(filtered_df.select("doc_id"))) == [
        (doc_id,) for doc_id, _ in [*clean, *duplicates]
    ]


def test_duplicate_counts_are_capped_at_max_copy_share(spark):
    trusted_df = documents(spark, [(0, "a")])
    corpus_df = documents(spark, enumerate(["a", *["b"] * 2, *["c"] * 9]))
    log_ratios = fit_log_ratios(trusted_df, corpus_df, smoothing=1, max_copy_share=0.25)
    scores = dict(
        collect_tuples(score_quality(corpus_df, log_ratios).select("text", "score"))
    )
    expected = {"a": 2 / (1 + 1 / 6), "b": 1 / (1 + 2 / 6), "c": 1 / (1 + 3 / 6)}
    assert scores == pytest.approx(
        {text: math.log(ratio) for text, ratio in expected.items()}, abs=1e-3
    )


def test_sample_predictions_match_labels_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    result_df = run_quality_rules(spark, sample_dir)
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(result_df)}
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        assert tuple(
            rows_by_id[doc_id][name] for name in METRIC_COLUMNS
        ) == compute_expected_metrics(text)
    labels = [
        label
        for label in read_sample_rows(sample_dir, "labels", "doc_id", "quality")
        if not rows_by_id[label[0]]["base_failed"]
    ]
    assert sum(
        rows_by_id[doc_id]["kept"] == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    assert not re.search(
        "Python|Exchange", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input_yields_zero_log_ratios_and_no_rows(spark):
    empty_df = documents(spark, [])
    log_ratios = fit_log_ratios(empty_df, empty_df, buckets=4)
    assert (
        log_ratios
        == [0] * 4
        == fit_log_ratios(empty_df, documents(spark, [(1, "a")]), buckets=4)
    )
    assert score_quality(empty_df, log_ratios).isEmpty()
