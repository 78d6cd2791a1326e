"""Sequence packing: concatenate document tokens and split the stream into fixed-length training sequences.

The first pass tokenizes each partition and stages it in runs (chunks of whole documents). Prefix sums over the
partition totals give each run its global offset. The second pass splits the runs into sequences. Sequences contained
in a single run need no shuffle; only the roughly 2% that span runs are shuffled and merged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    crc32,
    flatten,
    inline,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
    substring,
    when,
)

from lotbook.llm.batches import split_ranges_by_size
from lotbook.llm.offsets import with_global_offset
from lotbook.llm.tables import read_documents
from lotbook.llm.tokens import (
    END_ID,
    Vocabulary,
    select_ids_and_texts,
    resolve_tokenizer_path,
)
from lotbook.session import staged
from lotbook.workers import Batches, map_batches

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
PAD_ID = 0
BYTES_PER_ID = 4

_RUN_TOKENS = 1 << 17
_RUN_SCHEMA = "part long, start long, n_tokens long, doc_ids array<long>, bounds array<long>, ids binary"
_PIECE_FIELDS = "doc_id", "start", "length", "doc_tokens", "offset"
_FRAGMENT_SCHEMA = (
    "sequence_id long, offset long, ids binary,"
    f" pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)
_FRAGMENT_ARROW_TYPE = pa.struct(
    {
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64()))),
    }
)


def _tokenize_into_runs(vocabulary: Vocabulary, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    start = 0
    for doc_ids, token_ids, bounds in vocabulary.encoded(batches):
        for first, last in split_ranges_by_size(np.diff(bounds), _RUN_TOKENS):
            run = token_ids[bounds[first] : bounds[last]]
            yield pa.record_batch(
                {
                    "part": [partition_id],
                    "start": [start],
                    "n_tokens": [len(run)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, last - first], doc_ids[first:last]
                    ),
                    "bounds": [bounds[first : last + 1] - bounds[first]],
                    "ids": [run.tobytes()],
                }
            )
            start += len(run)


def _split_run(
    run: dict, id_type: np.dtype, seq_len: int, whole: bool
) -> Iterator[tuple]:
    """Split a run at sequence boundaries, yielding complete sequences if ``whole`` is true and partial ones if not."""
    token_ids = np.frombuffer(run["ids"], id_type)
    run_start = run["start"]
    bounds = run["bounds"]
    doc_index = 0
    for sequence_id in range(
        run_start // seq_len, (run_start + len(token_ids) - 1) // seq_len + 1
    ):
        seq_start = sequence_id * seq_len - run_start
        begin = max(seq_start, 0)
        end = min(seq_start + seq_len, len(token_ids))
        if (end - begin == seq_len) != whole:
            continue
        pieces, pos = [], begin
        while pos < end:
            while bounds[doc_index + 1] <= pos:
                doc_index += 1
            doc_start = bounds[doc_index]
            doc_end = bounds[doc_index + 1]
            pieces.append(
                (
                    run["doc_ids"][doc_index],
                    pos - doc_start,
                    min(doc_end, end) - pos,
                    doc_end - doc_start,
                    pos - seq_start,
                )
            )
            pos = doc_end
        yield sequence_id, begin - seq_start, token_ids[begin:end].astype(
            "<u4"
        ).tobytes(), pieces


def _build_fragments(
    runs: DataFrame, id_type: np.dtype, seq_len: int, whole: bool
) -> DataFrame:
    def split_runs(batches: Batches) -> Batches:
        for batch in batches:
            for run in batch.to_struct_array():
                fragments = list(_split_run(run.as_py(), id_type, seq_len, whole))
                yield pa.RecordBatch.from_struct_array(
                    pa.array(fragments, _FRAGMENT_ARROW_TYPE)
                )

    return map_batches(runs, split_runs, _FRAGMENT_SCHEMA)


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Concatenate each sequence's fragments in offset order. Group size is bounded by the sequence length."""
    grouped = fragments.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids", "pieces"))).alias("fragments")
    )
    token_ids = aggregate(
        "fragments.ids", lit(b""), lambda acc, fragment_ids: concat(acc, fragment_ids)
    )
    return grouped.select(
        "sequence_id",
        token_ids.alias("ids"),
        flatten("fragments.pieces").alias("pieces"),
    )


def _pad_ids(n_tokens: Column, seq_len: int, pad_id: int) -> Column:
    is_power_of_two = n_tokens.bitwiseAND(n_tokens - 1) == 0
    padded = rpad(
        "ids", seq_len * BYTES_PER_ID, lit(pad_id.to_bytes(BYTES_PER_ID, "little"))
    )
    return when(is_power_of_two, col("ids")).otherwise(padded)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    seq_len: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    pad_id: int = PAD_ID,
) -> DataFrame:
    """Return one row per packed sequence: 0-based sequence_id, n_tokens, ids (little-endian uint32) and pieces.

    Each document is followed by ``end_id``. All sequences but the last are full; the last is padded to ``seq_len``
    unless its length is a power of two. ``pieces`` records the document boundaries: doc_id, start within the
    document, length, doc_tokens, and offset within the sequence.

    Documents are concatenated in input partition order. Every row is packed, including duplicates and rows with a
    null doc_id. A null or empty text produces only ``end_id``, and a long text spans as many sequences as needed.
    Only doc_id and text are read. Empty input produces no sequences.
    """
    if seq_len < 1:
        raise ValueError("A sequence needs room for at least one token.")
    vocabulary = Vocabulary.load(docs.sparkSession, tokenizer_path, end_id)
    runs = with_global_offset(
        staged(
            map_batches(
                select_ids_and_texts(docs),
                partial(_tokenize_into_runs, vocabulary),
                _RUN_SCHEMA,
            )
        ),
        "n_tokens",
    )
    within_runs = _build_fragments(runs, vocabulary.id_type, seq_len, whole=True).drop(
        "offset"
    )
    across_runs = _merge_fragments(
        _build_fragments(runs, vocabulary.id_type, seq_len, whole=False)
    )
    n_tokens = (octet_length("ids") / BYTES_PER_ID).cast("long")
    return within_runs.unionByName(across_runs).select(
        "sequence_id",
        n_tokens.alias("n_tokens"),
        _pad_ids(n_tokens, seq_len, pad_id).alias("ids"),
        "pieces",
    )


def list_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per document piece, with its token ids and their CRC-32 checksum."""
    token_ids = substring(
        "ids", col("offset") * BYTES_PER_ID + 1, col("length") * BYTES_PER_ID
    )
    pieces = sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", token_ids
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def run_sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return the position of each document piece in the packed sequences."""
    sequences = pack_sequences(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return list_pieces(sequences).drop("ids")
