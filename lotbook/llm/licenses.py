"""License detection by hashing canonicalized text, using only built-in Spark functions.

Documents and known license texts are normalized, broadly following the SPDX matching guidelines, and joined on their
SHA-256 digests. The candidates are the full document, each line and paragraph (to find license notices), and each
span of consecutive paragraphs that could be a license header. Any difference left after normalization prevents a
match, because a modified license is a different license. The join compares digests only, never the text itself.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    least,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from lotbook.llm.columns import indices, let, text_or_empty
from lotbook.llm.known_licenses import load_common_licenses
from lotbook.llm.tables import read_documents
from lotbook.operators.joins import join_lookup

# Maps spellings that are equivalent in license text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# A paragraph containing one of these keywords may start a license of up to _MAX_PARAGRAPHS paragraphs.
_OPENING_WORDS = "licens", "permission", "redistribut", "software"
_MAX_PARAGRAPHS = 8

# Lines may begin with indentation or comment markers.
_LINE_PREFIX_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_PATTERN = (
    r"(?:copyright[\h:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+\d{4})[^\n]*+"
)
_RIGHTS_RESERVED_PATTERN = rf"(?:(\n){_LINE_PREFIX_PATTERN}all rights reserved)?"
_LIST_MARKER_PATTERN = r"\(?(?:\d\d?|[a-z]|[ivx]{2,4})[.)]\h"
_IGNORED_TEXT_PATTERN = rf"(?md)^{_LINE_PREFIX_PATTERN}(?:{_COPYRIGHT_PATTERN}{_RIGHTS_RESERVED_PATTERN}|{_LIST_MARKER_PATTERN})"


def _canonicalize_lines(text: Column) -> Column:
    """Normalize case and spelling, strip copyright lines and list markers, keep only letters, digits and newlines."""
    stripped = regexp_replace(lower(text), _IGNORED_TEXT_PATTERN, "$1")
    normalized = reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        stripped,
    )
    return regexp_replace(replace(normalized, lit(" ")), r"[^\p{L}\p{N}\n]+", "")


def _digest(lines: Column) -> Column:
    """Return the SHA-256 of canonicalized lines, ignoring newlines, or null if they contain no letter or digit."""
    return sha2(nullif(replace(lines, lit("\n")), lit("")), 256)


def canonical_digest(text: Column) -> Column:
    """Hash the text, ignoring case, whitespace, punctuation, copyright lines, list markers and spelling variants."""
    return let(_canonicalize_lines(text), _digest)


def _candidate_digests(
    segments: Column, scope: str, max_span_length: Callable[[Column], Column]
) -> Column:
    """Return the scope, position and digest of each span of segments, up to the length its first segment allows."""

    def hash_spans(bound_segments: Column) -> Column:
        def hash_spans_from(first: Column, start: Column) -> Column:
            def build_candidate(last: Column) -> Column:
                span = array_join(
                    transform(
                        sequence(start, last), lambda index: bound_segments[index]
                    ),
                    "",
                )
                return struct(
                    lit(scope).alias("scope"),
                    start.alias("position"),
                    let(span, _digest).alias("digest"),
                )

            return transform(
                indices(
                    start, least(start + max_span_length(first), size(bound_segments))
                ),
                build_candidate,
            )

        return flatten(transform(bound_segments, hash_spans_from))

    return let(segments, hash_spans)


def _max_paragraphs_from(first: Column) -> Column:
    return when(
        reduce(or_, map(first.contains, _OPENING_WORDS)), _MAX_PARAGRAPHS
    ).otherwise(1)


def _match_known_licenses(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Return the ``find_license_matches`` rows plus variant, a hash that distinguishes texts sharing a doc_id."""
    text = text_or_empty()
    provided_digest = (
        col("digest").cast("string")
        if "digest" in known_licenses.columns
        else lit(None)
    )
    digests = (
        known_licenses.select(
            coalesce(canonical_digest(text), provided_digest).alias("digest"), "license"
        )
        .dropna()
        .distinct()
    )
    canonical = docs.select(
        "doc_id",
        F.hash(text).alias("variant"),
        _canonicalize_lines(text).alias("lines"),
    )
    paragraphs = array_remove(split("lines", r"\n{2,}"), "")
    candidates = concat(
        _candidate_digests(array("lines"), "text", lambda _: lit(1)),
        _candidate_digests(paragraphs, "paragraph", _max_paragraphs_from),
        _candidate_digests(split("lines", "\n"), "line", lambda _: lit(1)),
    )
    return join_lookup(
        canonical.select("doc_id", "variant", inline(candidates)),
        digests,
        ["digest"],
        "inner",
    )


def find_license_matches(docs: DataFrame, known_licenses: DataFrame) -> DataFrame:
    """Return one row per match: doc_id, scope (text, paragraph or line), 0-based position in scope, digest, license.

    ``known_licenses`` has license and text columns. For rows without text, an optional digest column can supply the
    ``canonical_digest``. Rows with no license, or with neither text nor digest, are ignored. A text shared by several
    licenses matches all of them.
    """
    return _match_known_licenses(docs, known_licenses).drop("variant")


def scan_licenses(
    docs: DataFrame, known_licenses: DataFrame | None = None
) -> DataFrame:
    """Return doc_id, licenses (sorted), has_license and is_license_text (the full text matches) for each input row.

    A full-text match takes precedence over partial matches, since sample notices quoted in a license grant nothing.

    ``known_licenses`` defaults to the result of ``load_common_licenses``. Null and empty texts match nothing. Rows
    with the same doc_id, including null, are treated as one document and get the same result. Texts are never
    truncated, and only doc_id and text are read.
    """
    matches = _match_known_licenses(
        docs,
        (
            load_common_licenses(docs.sparkSession)
            if known_licenses is None
            else known_licenses
        ),
    )
    full_text_licenses = collect_set(when(col("scope") == "text", col("license")))
    is_full_match = size(full_text_licenses) > 0
    licenses_by_text = matches.groupBy("doc_id", "variant").agg(
        is_full_match.alias("is_entire"),
        when(is_full_match, full_text_licenses)
        .otherwise(collect_set("license"))
        .alias("names"),
    )
    exploded = licenses_by_text.select(
        col("doc_id").alias("matched_id"),
        "is_entire",
        explode("names").alias("license"),
    )
    licenses_by_doc = exploded.groupBy("matched_id").agg(
        sort_array(collect_set("license")).alias("licenses"),
        bool_or("is_entire").alias("is_entire"),
    )
    return (
        docs.select("doc_id")
        .join(licenses_by_doc, col("doc_id").eqNullSafe(col("matched_id")), "left")
        .select(
            "doc_id",
            coalesce("licenses", array()).alias("licenses"),
            col("licenses").isNotNull().alias("has_license"),
            coalesce("is_entire", lit(False)).alias("is_license_text"),
        )
    )


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for full license texts and license notices."""
    return scan_licenses(read_documents(spark, data_dir))
