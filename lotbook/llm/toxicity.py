"""Toxicity classification by compression distance, comparing two zstandard dictionaries on each window of a text.

Toxicity comes from a few words in otherwise non-toxic text. Independently trained dictionaries differ mostly in
their non-toxic vocabulary, and that noise masks the signal. Both dictionaries therefore share a background of the
most frequent non-toxic words, and the toxic one adds cue words that distinguish toxic text. A non-toxic window then
compresses to the same size with both, while a toxic window saves several bytes (its gain). A logistic regression on
the top gains, fitted on all labelled documents, sets the threshold for each text length.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import pairwise, zip_longest
from operator import add

import numpy as np
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    crc32,
    desc,
    exp,
    explode,
    flatten,
    left,
    lit,
    log,
    struct,
    transform,
    when,
    xxhash64,
)

from lotbook.llm.batches import make_text_udf
from lotbook.llm.columns import text_or_empty, unique_column_name, with_struct_fields
from lotbook.llm.tables import read_documents, read_labels
from lotbook.session import staged, staging

SAMPLE_PER_CLASS = 4000
WINDOW_WORDS = 16

_BACKGROUND_WORDS = 7000
_CUE_WORDS = 2000
_MAX_WORD_CHARS = 40
_STEM_CHARS = 4, 5, 6, 7, 8, 10, _MAX_WORD_CHARS + 1
# Minimum ratio of a stem's frequency in toxic documents to that in non-toxic documents for it to be a cue.
_MIN_LIFT = 12

_TOP_GAINS = 3
_MAX_GAIN = 15
_NUM_FEATURES = _TOP_GAINS + 2
_RIDGE_PENALTY = 0.3
_MAX_ITERATIONS = 100

_SPACE = ord(" ")
# Maps non-alphanumeric ASCII bytes to spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
)


def _distinct_words(text: str) -> list[bytes]:
    """Return distinct words in order of first occurrence. Repeated words add no signal."""
    return list(
        dict.fromkeys(text.lower().encode().translate(_WORD_TRANSLATION_TABLE).split())
    )


def _encode_prefix_sums(words: bytes) -> bytes:
    """Replace each byte with the prefix sum within its word, so that matches are anchored to word starts.

    Otherwise the compressor could assemble a cue word from substrings of non-toxic words.
    """
    raw = np.frombuffer(words, np.uint8)
    sums = np.cumsum(raw)
    return (
        (sums - np.maximum.accumulate(np.where(raw == _SPACE, sums, 0)))
        .astype(np.uint8)
        .tobytes()
    )


@lru_cache(maxsize=2)
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Set parameters explicitly: level presets vary with dictionary size, and both compressors must search identically.
    parameters = zstandard.ZstdCompressionParameters(
        window_log=20,
        hash_log=18,
        chain_log=18,
        search_log=9,
        min_match=4,
        strategy=zstandard.STRATEGY_LAZY,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


@dataclass(frozen=True)
class Dictionaries:
    """The raw contents of the toxic and non-toxic (``ordinary``) zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, text: str) -> list[int]:
        """Return the bytes saved per window by the toxic dictionary relative to the non-toxic one."""
        toxic = _build_compressor(self.toxic)
        non_toxic = _build_compressor(self.ordinary)
        words = b" ".join([b"", *_distinct_words(text), b""])
        encoded = _encode_prefix_sums(words)
        spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == _SPACE)
        windows = (
            encoded[start : end + 1]
            for start, end in pairwise([*spaces[:-1:WINDOW_WORDS], spaces[-1]])
        )
        return [
            len(non_toxic.compress(window)) - len(toxic.compress(window))
            for window in windows
        ]

    def evidence(self, text: str) -> list[int]:
        """Return small integer features: capped top gains, then log-scaled positive-gain and total window counts."""
        gains = self.gains(text)
        top_gains = sorted([*gains, *[0] * _TOP_GAINS], reverse=True)[:_TOP_GAINS]
        n_positive = sum(gain > 0 for gain in gains)
        return [
            *(min(gain, _MAX_GAIN) for gain in top_gains),
            n_positive.bit_length(),
            len(gains).bit_length(),
        ]

    def evidence_column(self, spark: SparkSession) -> Column:
        return make_text_udf(spark, self.evidence, "array<int>")(text_or_empty())


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return one row per labelled doc_id, toxic if any of its labels is 1. Labels other than 0 and 1 are ignored."""
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("is_toxic"))


def _sample_words(
    docs: DataFrame, labels: DataFrame, sample_per_class: int
) -> DataFrame:
    """Sample and tokenise documents, deduplicating each class by MinHash, which near-duplicates usually share."""

    def minhash_and_tokenise(text: str) -> tuple:
        words = _distinct_words(text)
        shingles = map(
            b" ".join, zip_longest(words, words[1:], words[2:], fillvalue=b"")
        )
        minhash = min(map(xxhash.xxh3_64_digest, shingles), default=b"")
        return minhash, [
            word for word in map(bytes.decode, words) if len(word) <= _MAX_WORD_CHARS
        ]

    doc_labels = _aggregate_labels(labels)
    toxic, non_toxic = (
        doc_labels.where(col("is_toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_per_class)
        for label in (True, False)
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(toxic.union(non_toxic)), "doc_id"
    )
    tokenise_udf = make_text_udf(
        docs.sparkSession, minhash_and_tokenise, "family binary, words array<string>"
    )
    minhash_groups = with_struct_fields(sample, tokenise_udf(text_or_empty())).groupBy(
        "is_toxic", "family"
    )
    return minhash_groups.agg(F.min("words").alias("words")).drop("family")


def _stems(word: Column) -> Column:
    """Return a word's prefixes, including the full word terminated by a space."""
    return array(*(left(concat(word, lit(" ")), lit(length)) for length in _STEM_CHARS))


def _count_terms_by_class(df: DataFrame, terms: Column, term_col: str) -> DataFrame:
    counts = count_if("is_toxic").alias("toxic"), count_if(~col("is_toxic")).alias(
        "ordinary"
    )
    return (
        df.select("is_toxic", explode(terms).alias(term_col))
        .groupBy(term_col)
        .agg(*counts)
    )


def _select_cue_stems(stems: DataFrame, n_toxic: int, n_non_toxic: int) -> DataFrame:
    """Select stems overrepresented in toxic documents, using a G-test that allows about one false positive overall."""
    toxic = col("toxic")
    non_toxic = col("ordinary")

    def g_term(observed: Column, n_docs: int) -> Column:
        expected = (toxic + non_toxic) * n_docs / (n_toxic + n_non_toxic)
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    candidates = stems.where(toxic > 0)
    is_significant = (
        g_term(toxic, n_toxic) + g_term(non_toxic, n_non_toxic)
        >= math.log(candidates.count() + 1) - 1
    )
    return candidates.where(
        is_significant & (toxic * n_non_toxic >= _MIN_LIFT * non_toxic * n_toxic)
    ).select("stem")


def _build_dictionary_content(words: DataFrame, count_col: str, limit: int) -> bytes:
    """Encode the most frequent words, delimited so that no match spans two words."""
    top_words = (
        words.where(col(count_col) > 0)
        .orderBy(desc(count_col), "word")
        .limit(limit)
        .collect()
    )
    return _encode_prefix_sums(
        "".join(f" {row['word']} \n" for row in top_words).encode()
    )


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS
) -> Dictionaries:
    """Train both dictionaries on at most ``sample_per_class`` documents per class, sampled by a hash of doc_id.

    ``labels`` has columns doc_id and toxic. If a class is missing, the dictionaries are identical and all gains are 0.
    """
    padding = b"\n" * 16
    with staging(docs.sparkSession) as stage:
        sample = stage(_sample_words(docs, labels, sample_per_class))
        n_toxic, n_non_toxic = sample.agg(
            count_if("is_toxic"), count_if(~col("is_toxic"))
        ).first()
        if not n_toxic or not n_non_toxic:
            return Dictionaries(padding, padding)
        stems = stage(
            _count_terms_by_class(
                sample, array_distinct(flatten(transform("words", _stems))), "stem"
            )
        )
        words = stage(_count_terms_by_class(sample, col("words"), "word"))
        stemmed = words.where(col("toxic") > 0).withColumn(
            "stem", explode(_stems(col("word")))
        )
        cues = stage(
            stemmed.join(_select_cue_stems(stems, n_toxic, n_non_toxic), "stem")
            .select("word", "toxic")
            .distinct()
        )
        background = (
            _build_dictionary_content(
                words.join(cues, "word", "left_anti"), "ordinary", _BACKGROUND_WORDS
            )
            + padding
        )
        return Dictionaries(
            toxic=_build_dictionary_content(cues, "toxic", _CUE_WORDS) + background,
            ordinary=background,
        )


def calibrate(features_df: DataFrame, labels: DataFrame) -> list[float]:
    """Fit a logistic regression on all labelled (doc_id, evidence) rows and return the weights, intercept last.

    Only row counts per distinct feature vector are collected, which is a few hundred thousand rows at most.
    """
    groups = (
        features_df.join(_aggregate_labels(labels), "doc_id")
        .groupBy("evidence", "is_toxic")
        .count()
        .collect()
    )
    # Add one non-toxic pseudo-observation with all-zero features, so the model defaults to non-toxic without data.
    groups = [*sorted(map(tuple, groups)), ([0] * _NUM_FEATURES, False, 1)]
    features, is_toxic, counts = (np.array(values, float) for values in zip(*groups))
    inputs = np.column_stack([features, np.ones(len(groups))])
    weights = np.zeros(_NUM_FEATURES + 1)

    def loss(coefs: np.ndarray) -> float:
        logits = inputs @ coefs
        return (
            counts @ (np.logaddexp(0, logits) - is_toxic * logits)
            + _RIDGE_PENALTY / 2 * coefs @ coefs
        )

    for _ in range(_MAX_ITERATIONS):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (
            inputs.T * counts * probs * (1 - probs)
        ) @ inputs + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, inputs.T @ (counts * (is_toxic - probs)) - _RIDGE_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            return weights.tolist()
    raise ArithmeticError(
        f"The calibration did not converge in {_MAX_ITERATIONS} steps."
    )


def _score_evidence(features: Column, weights: Sequence[float]) -> Column:
    logit = (
        reduce(add, (features[i] * weight for i, weight in enumerate(weights[:-1])))
        + weights[-1]
    )
    score = when(features[_NUM_FEATURES - 1] > 0, 1 / (1 + exp(-logit))).otherwise(0.0)
    return struct(score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def score_toxicity(
    docs: DataFrame, dictionaries: Dictionaries, weights: Sequence[float]
) -> DataFrame:
    """Add or replace the columns score (0 to 1) and predicted (1 if score is at least 0.5).

    Null text and text with no words score 0. Texts are never truncated, and duplicate rows get identical
    scores. Only the text column is read, and no shuffle is needed.
    """
    features_col = unique_column_name(docs, "evidence")
    features_df = docs.withColumn(
        features_col, dictionaries.evidence_column(docs.sparkSession)
    )
    return with_struct_fields(
        features_df, _score_evidence(col(features_col), weights)
    ).drop(features_col)


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """Train, calibrate and score with one compression pass, returning doc_id, score and predicted for each row.

    Scoring follows ``score_toxicity``. Labels with a null doc_id or toxic value are ignored. If a class is missing
    from the labels, only the class prior is learnt.
    """
    dictionaries = train_dictionaries(docs, labels, sample_per_class)
    features_df = staged(
        docs.select(
            "doc_id", dictionaries.evidence_column(docs.sparkSession).alias("evidence")
        )
    )
    return with_struct_fields(
        features_df, _score_evidence(col("evidence"), calibrate(features_df, labels))
    ).drop("evidence")


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, holding out the labels of 20% of the ids for evaluation."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    scores = classify_toxicity(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir).where(~is_held_out),
    )
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")
