"""Quality filtering by heuristic rules and a hashed n-gram log-likelihood ratio, using only built-in Spark functions.

Unigrams and bigrams are hashed into a fixed number of buckets. One multinomial over the buckets is fitted on trusted
documents and one on the raw corpus; a document's score is the mean log ratio of the two over its n-grams.
See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). This implementation applies a
score threshold instead of sampling. Fitting shuffles only bucket counts and text digests; scoring needs no shuffle.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from lotbook.llm.columns import indices, let, text_or_empty, total, with_struct_fields
from lotbook.llm.tables import filter_by_id, read_documents, read_labels

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL = "[#*$%&|<>]"

BUCKETS = 1 << 16
SMOOTHING = 10.0
# In nats per n-gram: a document fails if its typical n-gram is about 10% rarer in trusted text than in the corpus.
MIN_SCORE = -0.1
MAX_COPY_SHARE = 1e-4

# Integer weights keep sums deterministic regardless of the order in which tasks finish.
_FULL_WEIGHT = 1 << 16


def _split_words(text: Column) -> Column:
    # Splitting on a single literal character takes Java's fast path, which skips the regex engine.
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _bigrams(words: Column) -> Column:
    """Pair each word with the next one. The last word is paired with null."""
    return arrays_zip(words, F.slice(words, 2, size(words))).cast(
        "array<struct<word: string, next: string>>"
    )


def _hash_buckets(bigram: Column, buckets: int) -> list[Column]:
    """Return the hash buckets of a bigram's first word and of the bigram itself."""
    hashes = xxhash64(bigram["word"]), xxhash64(
        bigram["word"], coalesce(bigram["next"], lit(""))
    )
    return [pmod(value, lit(buckets)).cast("int") for value in hashes]


def _compute_duplicate_weights(corpus: DataFrame, max_copy_share: float) -> DataFrame:
    """Return the digest and reduced weight of each duplicated text that exceeds ``max_copy_share`` of the rows.

    The result has fewer than ``1 / max_copy_share`` rows.
    """
    max_copies = max(corpus.count() * max_copy_share, 1)
    duplicates = (
        corpus.groupBy(xxhash64(text_or_empty()).alias("digest"))
        .count()
        .where(col("count") > max_copies)
    )
    return duplicates.select(
        "digest", ceil(_FULL_WEIGHT * max_copies / col("count")).alias("weight")
    )


def _compute_bucket_weights(
    trusted: DataFrame, corpus: DataFrame, buckets: int, max_copy_share: float
) -> DataFrame:
    """Sum the n-gram weights per bucket for the trusted documents and the raw corpus."""

    def tag_source(docs: DataFrame, is_trusted: bool) -> DataFrame:
        return docs.select(
            text_or_empty().alias("text"), lit(is_trusted).alias("is_trusted")
        )

    texts = (
        tag_source(trusted, True)
        .union(tag_source(corpus, False))
        .withColumn("digest", xxhash64("text"))
    )
    weight = coalesce("weight", lit(_FULL_WEIGHT))
    words = texts.join(
        broadcast(_compute_duplicate_weights(corpus, max_copy_share)), "digest", "left"
    ).select(
        when(col("is_trusted"), weight).otherwise(0).alias("trusted"),
        when(~col("is_trusted"), weight).otherwise(0).alias("raw"),
        _split_words(col("text")).alias("words"),
    )
    bigrams = words.select(
        "trusted", "raw", explode(_bigrams(col("words"))).alias("pair")
    )
    ngrams = bigrams.select(
        "trusted",
        "raw",
        stack(lit(2), *_hash_buckets(col("pair"), buckets)).alias("bucket"),
    )
    return ngrams.groupBy("bucket").agg(
        F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw")
    )


def fit_log_ratios(
    trusted: DataFrame,
    corpus: DataFrame,
    buckets: int = BUCKETS,
    smoothing: float = SMOOTHING,
    max_copy_share: float = MAX_COPY_SHARE,
) -> list[float]:
    """Return each bucket's log ratio of trusted to corpus probability, fitted on all rows without sampling.

    The combined weight of a text's exact duplicates is capped at ``max_copy_share`` of the corpus rows, but is at
    least one row. Without the cap, they would make their own n-grams look untrusted and skew every other score.

    ``smoothing`` is added to both the trusted count and the count expected from the corpus, which shrinks the log
    ratios of rare buckets toward 0. If either input has no words, all log ratios are 0.
    """
    if max_copy_share < 1e-6:
        raise ValueError(
            "The share must be a millionth or more, which bounds the list of texts that exceed it."
        )
    weights = (
        _compute_bucket_weights(trusted, corpus, buckets, max_copy_share)
        .toArrow()
        .to_pydict()
    )
    log_ratios = [0.0] * buckets
    prior = smoothing * _FULL_WEIGHT
    if raw_total := sum(weights["raw"]):
        trusted_share = sum(weights["trusted"]) / raw_total
        for bucket, trusted_weight, raw_weight in zip(
            weights["bucket"], weights["trusted"], weights["raw"]
        ):
            log_ratios[bucket] = math.log(
                (trusted_weight + prior) / (raw_weight * trusted_share + prior)
            )
    return log_ratios


def _score(words: Column, log_ratios: Sequence[float]) -> Column:
    # A single string literal, constant-folded into an array, is much faster to plan than one expression per bucket.
    lookup_table = split(
        lit(",".join(f"{ratio:.3f}" for ratio in log_ratios)), ","
    ).cast("array<double>")

    def mean_log_ratio(ratios: Column) -> Column:
        def score_ngrams(bigram: Column) -> Column:
            unigram_bucket, bigram_bucket = _hash_buckets(bigram, len(log_ratios))
            return ratios[unigram_bucket] + ratios[bigram_bucket]

        return total(_bigrams(words), score_ngrams) / greatest(2 * size(words), lit(1))

    return let(lookup_table, mean_log_ratio)


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must also sort them by key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, index: key(item).isin(
                *(key(get(sorted_items, index + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(items), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams of length ``REPEAT_WINDOW`` that occur more than once.

    Each n-gram's hash (high bits) and start index (low bits) are packed into a long. Sorting these finds the candidate
    duplicates, and only those are compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("text"), start.alias("start")
        )

    starts = indices(lit(0), size(words) - (REPEAT_WINDOW - 1))
    hashed = transform(
        starts,
        lambda start: shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start,
    )
    candidates = transform(
        _items_with_duplicate_key(hashed, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    repeat_starts = _items_with_duplicate_key(
        candidates, lambda candidate: candidate["text"]
    )["start"]
    covered = transform(
        repeat_starts,
        lambda start: array(*(start + offset for offset in range(REPEAT_WINDOW))),
    )
    return size(array_distinct(flatten(covered)))


def _text_metrics(text: Column, words: Column) -> dict[str, Column]:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": let(
            lines,
            lambda bound_lines: size(bound_lines) - size(array_distinct(bound_lines)),
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


def _evaluate_quality(log_ratios: Sequence[float], min_score: float) -> Column:
    text = text_or_empty()

    def compute_metrics(words: Column) -> Column:
        counts = (
            count.cast("long").alias(name)
            for name, count in _text_metrics(text, words).items()
        )
        return struct(*counts, _score(words, log_ratios).alias("score"))

    def apply_rules(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        return metrics.withField("base_failed", failed).withField(
            "kept", ~failed & (metrics["score"] >= min_score)
        )

    return let(let(_split_words(text), compute_metrics), apply_rules)


def score_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_score: float = MIN_SCORE
) -> DataFrame:
    """Add quality metrics and pass/fail flags to every row, replacing existing columns with the same names.

    Words are split on ASCII whitespace. The added columns are n_words, word_chars, n_symbols, n_dup_lines (non-blank
    lines that duplicate an earlier line), n_repeat_words (words in trigrams that occur more than once), score,
    base_failed (fewer than 50 words, or more than half of them repeated) and kept (the base rules pass and the score
    is at least ``min_score``).

    Null and empty texts fail, with all counts and the score at 0. Texts are never truncated, and duplicate rows get
    identical results. Only the text column is read.
    """
    return with_struct_fields(docs, _evaluate_quality(log_ratios, min_score))


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[float], min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with their original columns."""
    return docs.where(
        coalesce(_evaluate_quality(log_ratios, min_score)["kept"], lit(False))
    )


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Run ``fit_log_ratios``, using documents with at least one positive quality label as the trusted set."""
    return fit_log_ratios(filter_by_id(docs, labels.where(col("quality") == 1)), docs)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics, score and pass/fail flags for every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    scored = score_quality(docs, fit_on_labels(docs, read_labels(spark, data_dir)))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "score")
