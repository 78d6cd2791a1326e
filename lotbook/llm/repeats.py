"""Deduplicate text across a corpus by hashing its lines or paragraphs.

Units (lines or paragraphs) are normalized, hashed and grouped by digest across the corpus. The first occurrence is
kept and the rest are removed. Unit matching misses passages pasted into the middle of a line, so phrases within
lines are hashed and grouped the same way, and long runs of duplicate phrases are also removed.

A phrase ends at a sentence boundary or at the word with the minimum hash in a sliding window of 16; see Schleimer
et al., "Winnowing" (2003). A passage therefore splits into the same phrases in any context, except for at most 31
words at its two ends, and every repeated passage of over 50 words is detected, with or without punctuation.

Digests and texts are each shuffled once. An occurrence already seen in its own partition is a known duplicate and
is left out of its digest's group. This limits skew: even a line that appears in every document sends only about one
row per partition to the task that ranks it.
"""

import re
import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from lotbook.llm.batches import make_text_udf, split_batches
from lotbook.llm.columns import (
    long_id,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from lotbook.llm.spans import SPANS_TYPE, merge_spans
from lotbook.llm.tables import read_documents
from lotbook.workers import Batches, map_batches

_UNIT_SEPARATORS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n\s*\n")}
_SENTENCE_END = re.compile(r"[.!?]\s+|[\n。！？]\s*")
_PHRASE_WORDS = 16
_WORD_COUNT_PATTERNS = [
    re.compile(rf"\s*+(?:\S++\s*+){{{count}}}") for count in range(_PHRASE_WORDS + 1)
]

_DOCUMENT_ORDER = "rank", "doc_id", "variant"
_MAX_CACHED_DIGESTS = 500_000
# phrase_words is 0 for units, and digest is null for known duplicates.
_OCCURRENCE_ARROW_SCHEMA = pa.schema(
    {
        "start": pa.int32(),
        "length": pa.int32(),
        "phrase_words": pa.int32(),
        "digest": pa.binary(),
    }
)
_OCCURRENCE_SCHEMA = "rank long, doc_id long, variant int, start int, length int, phrase_words int, digest binary"
_REMOVAL_SCHEMA = f"text string, removed {SPANS_TYPE}, n_removed_chars long, n_repeated_units long, n_passage_words long"


@dataclass(frozen=True)
class RepeatRules:
    """Rules for detecting repeated text. Units and passages below the thresholds recur by chance and are kept.

    ``unit`` is "line" or "paragraph". If ``min_passage_words`` is None, only whole units are compared.
    """

    unit: str = "line"
    min_unit_words: int = 5
    min_passage_words: int | None = 20

    def __post_init__(self) -> None:
        if self.unit not in _UNIT_SEPARATORS:
            raise ValueError(f"The unit must be one of {', '.join(_UNIT_SEPARATORS)}.")

    def occurrences(self, text: str) -> Iterator[tuple]:
        """Yield the text's hashed units and phrases as tuples matching ``_OCCURRENCE_ARROW_SCHEMA``."""
        yield from _hash_units(
            text, _UNIT_SEPARATORS[self.unit], max(self.min_unit_words, 1)
        )
        if self.min_passage_words is not None:
            yield from _hash_phrases(text)

    def cut(self, text: str, repeats: list[dict] | None) -> tuple:
        """Remove repeated text and return a ``_REMOVAL_SCHEMA`` tuple. ``repeats`` must be sorted by start."""
        units, runs = [], []
        for repeat in repeats or ():
            start, end, n_words = (
                repeat["start"],
                repeat["start"] + repeat["length"],
                repeat["phrase_words"],
            )
            if not n_words:
                units.append((start, end))
            elif runs and runs[-1][1] == start:
                runs[-1] = runs[-1][0], end, runs[-1][2] + n_words
            else:
                runs.append((start, end, n_words))
        passages = {
            (start, end): n_words
            for start, end, n_words in runs
            if n_words >= self.min_passage_words
        }
        removed = merge_spans([*units, *passages])
        cleaned = "".join(
            text[prev[1] : curr[0]]
            for prev, curr in pairwise([(0, 0), *removed, (len(text), len(text))])
        )
        return (
            cleaned,
            removed,
            len(text) - len(cleaned),
            len(units),
            sum(passages.values()),
        )


def _parts(text: str, separator: re.Pattern) -> Iterator[tuple[int, int, list[str]]]:
    """Split the text and yield (start, end, words) per segment, normalizing case, Unicode form and whitespace."""
    for start, end in pairwise(
        [0, *(match.end() for match in separator.finditer(text)), len(text)]
    ):
        segment = text[start:end]
        if unicodedata.is_normalized("NFKC", segment):
            yield start, end, segment.casefold().split()
        else:
            yield start, end, [
                unicodedata.normalize("NFKC", word).casefold()
                for word in segment.split()
            ]


def _hash_units(text: str, separator: re.Pattern, min_words: int) -> Iterator[tuple]:
    for start, end, words in _parts(text, separator):
        if len(words) >= min_words:
            yield start, end - start, 0, xxhash.xxh3_128_digest(
                " ".join(words).encode()
            )


def _phrase_bounds(words: list[str]) -> list[int]:
    """Return the word offset of each phrase in a sentence, followed by the total word count."""
    bounds = [0]
    if len(words) >= _PHRASE_WORDS:
        hashes = list(map(zlib.crc32, map(str.encode, words)))
        min_hash = 0
        for window_start, incoming_hash in enumerate(hashes[_PHRASE_WORDS - 1 :]):
            if window_start >= bounds[-1] or incoming_hash < min_hash:
                min_hash = min(hashes[window_start : window_start + _PHRASE_WORDS])
                bounds.append(hashes.index(min_hash, window_start) + 1)
    return bounds if bounds[-1] == len(words) else [*bounds, len(words)]


def _hash_phrases(text: str) -> Iterator[tuple]:
    """Hash each phrase. A 64-bit digest is enough because phrases are only removed within a run of duplicates."""
    for start, sentence_end, words in _parts(text, _SENTENCE_END):
        for first, last in pairwise(_phrase_bounds(words)):
            end = (
                sentence_end
                if last == len(words)
                else _WORD_COUNT_PATTERNS[last - first].match(text, start).end()
            )
            yield start, end - start, last - first, xxhash.xxh3_64_digest(
                " ".join(words[first:last]).encode()
            )
            start = end


def _extract_occurrences(ranked: DataFrame, rules: RepeatRules) -> DataFrame:
    def extract(batches: Batches) -> Batches:
        seen_digests, prev_key = set(), None
        for batch in split_batches(batches):
            if len(seen_digests) > _MAX_CACHED_DIGESTS:
                seen_digests.clear()
            doc_keys = zip(*(batch[name].to_pylist() for name in _DOCUMENT_ORDER))
            row_indices, occurrences = [], []
            for row_index, (doc_key, text) in enumerate(
                zip(doc_keys, batch["text"].to_pylist())
            ):
                if doc_key == prev_key:
                    continue
                prev_key = doc_key
                for start, length, n_words, digest in rules.occurrences(text):
                    row_indices.append(row_index)
                    occurrences.append(
                        (
                            start,
                            length,
                            n_words,
                            None if digest in seen_digests else digest,
                        )
                    )
                    seen_digests.add(digest)
            if occurrences:
                result = batch.select(_DOCUMENT_ORDER).take(row_indices)
                for field, values in zip(_OCCURRENCE_ARROW_SCHEMA, zip(*occurrences)):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result

    return map_batches(
        ranked.sortWithinPartitions(*map(asc_nulls_last, _DOCUMENT_ORDER)),
        extract,
        _OCCURRENCE_SCHEMA,
    )


def _find_repeats(occurrences: DataFrame) -> DataFrame:
    """Collect each document's duplicates: all occurrences except the first of each digest in the corpus."""
    salt = when(isnull("digest"), F.hash("doc_id", "variant"))
    digest_window = Window.partitionBy("digest", salt).orderBy(
        *map(asc_nulls_last, _DOCUMENT_ORDER), "start"
    )
    repeats = occurrences.withColumn("place", F.rank().over(digest_window)).where(
        "digest IS NULL OR place > 1"
    )
    sorted_repeats = sort_array(collect_set(struct("start", "length", "phrase_words")))
    return repeats.groupBy("doc_id", "variant").agg(sorted_repeats.alias("repeats"))


def remove_repeats(
    docs: DataFrame, rules: RepeatRules = RepeatRules(), rank: Column | None = None
) -> DataFrame:
    """Remove repeated text from each row and add the columns below, replacing any with the same names.

    removed holds the removed spans as code point offsets into the original text; n_removed_chars is their total length.
    n_repeated_units counts the removed lines or paragraphs; n_passage_words counts the words in removed passages.

    The first occurrence is kept, ordered by ``rank`` (an optional integer column), then doc_id, then offset, so
    duplicates within a document are also removed. Nulls sort last, and a hash breaks ties between different texts
    with the same id. Rows with the same rank, id and text are treated as one document and get identical results.
    Null text becomes an empty string. Long texts are never truncated, and a fully duplicated document is kept
    with empty text.
    """
    rank = (lit(0) if rank is None else rank).cast("long")
    text = text_or_empty()
    variant = F.hash(text, rank)
    ranked = docs.select(
        rank.alias("rank"), long_id(), variant.alias("variant"), text.alias("text")
    )

    temp_name = unique_column_name(docs, "found")
    matched = col(temp_name)
    repeats = _find_repeats(_extract_occurrences(ranked, rules)).select(
        struct("*").alias(temp_name)
    )
    joined = docs.join(
        repeats,
        col("doc_id").eqNullSafe(matched["doc_id"]) & (variant == matched["variant"]),
        "left",
    )
    return with_struct_fields(
        joined,
        make_text_udf(docs.sparkSession, rules.cut, _REMOVAL_SCHEMA)(
            text, matched["repeats"]
        ),
    ).drop(temp_name)


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with duplicate lines and passages removed, along with the removed spans."""
    cleaned = remove_repeats(read_documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("has_repeated_passage", col("n_passage_words") > 0)
