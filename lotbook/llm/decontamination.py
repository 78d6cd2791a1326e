"""Detect benchmark contamination in training documents.

The benchmark's search tables are broadcast, so documents are scanned without a shuffle. A benchmark too large
for one broadcast is processed block by block, with each pass adding to the matches from the previous one.
"""

from collections import defaultdict
from functools import partial

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    struct,
    xxhash64,
)

from lotbook.llm.batches import make_text_udf
from lotbook.llm.columns import text_or_empty, unique_column_name, with_struct_fields
from lotbook.llm.spans import SPANS_TYPE, merge_spans
from lotbook.llm.tables import read_benchmark, read_documents
from lotbook.llm.wu_manber import WuManberMatcher
from lotbook.session import staged

WINDOW_WORDS = 10
BLOCK_BYTES = 16 << 20

_BYTES_PER_ITEM = 64
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, hits {SPANS_TYPE}, item_ids array<string>, contaminated boolean"

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items into blocks of at most ``block_bytes``, excluding each block's largest item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    item_size = octet_length("text") + octet_length("item_id") + _BYTES_PER_ITEM
    num_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_size) - F.max(item_size)).alias("size")
        )
        max_block_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_block_size <= block_bytes:
            return [items.where(block_id == i) for i in range(num_blocks)]
        num_blocks = num_blocks * max_block_size // block_bytes + 1


def _build_matchers(
    block: DataFrame, window_words: int
) -> tuple[list[str], list[WuManberMatcher]]:
    """Return the block's item ids in index order, along with its matchers.

    The shortest pattern caps the Wu-Manber shift distance, so single words and short items get separate matchers.
    """
    items = block.toArrow()
    patterns_by_length = defaultdict(dict)
    for item_index, text in enumerate(items["text"].to_pylist()):
        if words := _split_words(text):
            patterns_by_length[len(words) > 1, len(words) >= window_words][
                item_index
            ] = b" ".join(words)
    return items["item_id"].to_pylist(), [
        WuManberMatcher(patterns, window_words)
        for patterns in patterns_by_length.values()
    ]


def _search_text(tables: Broadcast, text: bytes, earlier: dict | None = None) -> tuple:
    """Search a text against one block, merge in earlier matches, and return the ``_CONTAMINATION_SCHEMA`` fields."""
    block_item_ids, matchers = tables.value
    words = _split_words(text)
    spans = (
        {(hit["start"], hit["end"]) for hit in earlier["hits"]} if earlier else set()
    )
    item_ids = set(earlier["item_ids"]) if earlier else set()
    for matcher in matchers:
        for item_index, start, end in matcher.occurrences(words):
            spans.add((start, end))
            item_ids.add(block_item_ids[item_index])
    hits = merge_spans(spans)
    return (
        len(words),
        sum(end - start for start, end in hits),
        hits,
        sorted(item_ids),
        bool(hits),
    )


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of benchmark matches, and return the DataFrame and the new column's name."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    matches_col = unique_column_name(docs, "finds")
    text = text_or_empty().cast("binary")
    for block_index, block in enumerate(_split_benchmark(benchmark, block_bytes)):
        search_udf = make_text_udf(
            spark,
            partial(
                _search_text,
                spark.sparkContext.broadcast(_build_matchers(block, window_words)),
            ),
            _CONTAMINATION_SCHEMA,
        )
        # Materialize the rows between passes so that an executor holds only one block in memory at a time.
        input_df, matches = (
            (staged(docs), search_udf(text, col(matches_col)))
            if block_index
            else (docs, search_udf(text))
        )
        docs = with_struct_fields(input_df, struct(matches.alias(matches_col)))
    return docs, matches_col


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with its matches against benchmark items (item_id, text), replacing same-named columns.

    Words are runs of ASCII letters (case-insensitive), digits and non-ASCII characters. A window is an n-gram of
    ``window_words`` words from an item, or the whole item if it is shorter. Adds n_words, n_hit (words covered by
    any matching window), hits (their spans as word offsets), item_ids (sorted as strings) and contaminated.

    Null and empty texts have no words, in both documents and items, and an empty benchmark matches nothing. A null
    item_id is reported as '', and items that share an id count once. Texts are never truncated, and duplicate
    rows get identical results.
    """
    annotated_docs, matches_col = _with_benchmark_matches(
        docs, benchmark, window_words, block_bytes
    )
    return with_struct_fields(annotated_docs, col(matches_col)).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving the input columns."""
    annotated_docs, matches_col = _with_benchmark_matches(
        docs, benchmark, window_words, block_bytes
    )
    return annotated_docs.where(~col(matches_col)["contaminated"]).drop(matches_col)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated word count, and the count and digest of its matched benchmark item ids."""
    return find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
