"""A compact binary store of token ids, entropy-coded with ``rans`` and decodable in parallel.

A store is a directory with the following layout. All numbers are little-endian.

- ``frequencies.bin``: the frequency table shared by all blocks, with one 32-bit entry per token id.
- ``part-N.rans``: independent blocks of whole documents, sorted by doc_id. Each block contains a header, document
  ids and lengths, lane states, encoded words, and a CRC-32 of all of these. The header holds CRC-32s of the
  frequency table and of the decoded token ids.
- ``checkpoints``: a Parquet index with each block's offsets in its file and in the token stream, and its doc_id
  range. It is written last, so a store without it is incomplete.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32

from lotbook import folders
from lotbook.llm import files
from lotbook.llm.batches import split_batches
from lotbook.llm.offsets import with_global_offset
from lotbook.llm.rans import RansCodec, CorruptDataError, normalize_frequencies
from lotbook.llm.tables import read_documents
from lotbook.llm.tokens import (
    END_ID,
    Vocabulary,
    select_ids_and_texts,
    resolve_tokenizer_path,
)
from lotbook.session import create_scratch_dir, get_shuffle_partitions, staging
from lotbook.workers import Batches, map_batches

TOKENIZER = "word_bpe_49k.json"
BLOCK_TOKENS = 1 << 20

_MAGIC = b"rANS"
# Magic bytes, frequency table checksum, token id checksum, and the document, lane and word counts.
_HEADER = struct.Struct("<4s5I")
_CHECKSUM = struct.Struct("<I")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_CHECKPOINT_FIELDS = (
    "part",
    "byte_offset",
    "byte_length",
    "start",
    "n_tokens",
    "first_doc_id",
    "last_doc_id",
)
_CHECKPOINT_SCHEMA = ", ".join(f"{name} long" for name in _CHECKPOINT_FIELDS)


def _part_file_path(folder: str, part: int) -> str:
    return f"{folder}/part-{part:07d}.rans"


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


class _BlockFormat:
    """Serializes and deserializes blocks using a shared frequency table."""

    def __init__(self, table: bytes) -> None:
        self._coder = RansCodec(np.frombuffer(table, "<u4"))
        self._table_checksum = zlib.crc32(table)

    def packed(self, documents: np.ndarray, ids: np.ndarray) -> bytes:
        states, words = self._coder.encode(ids)
        sizes = len(documents), len(states), len(words)
        header = _HEADER.pack(
            _MAGIC, self._table_checksum, zlib.crc32(ids.astype("<u4")), *sizes
        )
        body = b"".join(
            [header, documents.tobytes(), states.tobytes(), words.tobytes()]
        )
        return body + _CHECKSUM.pack(zlib.crc32(body))

    def unpacked(self, block: bytes) -> tuple[np.ndarray, np.ndarray]:
        body = block[: -_CHECKSUM.size]
        checksum = block[-_CHECKSUM.size :]
        if not body.startswith(_MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(body)):
            raise CorruptDataError("A block does not match its checksum.")
        _, table_checksum, ids_checksum, n_documents, n_lanes, n_words = (
            _HEADER.unpack_from(body)
        )
        if table_checksum != self._table_checksum:
            raise CorruptDataError("A block was written under another frequency table.")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER.size)
        states = np.frombuffer(body, "<u8", n_lanes, _HEADER.size + documents.nbytes)
        words = np.frombuffer(
            body, "<u4", n_words, _HEADER.size + documents.nbytes + states.nbytes
        )
        ids = self._coder.decode(states, words, int(documents["n_tokens"].sum()))
        if zlib.crc32(ids) != ids_checksum:
            raise CorruptDataError("A block's decoded ids do not match their checksum.")
        return documents, ids


def _tokenized(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for doc_ids, ids, bounds in vocabulary.encoded(batches):
        yield pa.record_batch({"doc_id": doc_ids, "ids": _to_binary_array(ids, bounds)})


def _build_frequency_table(
    tokens: DataFrame, vocab_size: int, id_type: np.dtype
) -> bytes:
    """Build the frequency table from all tokens. Per-task and total counts have at most one row per token id."""

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type),
                minlength=vocab_size,
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = map_batches(tokens.select("ids"), count_tokens, "id long, n long")
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    all_counts = np.zeros(vocab_size, np.int64)
    all_counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return normalize_frequencies(all_counts).tobytes()


def _split_into_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[list[tuple[int | None, bytes]]]:
    """Group rows into blocks independently of batch boundaries, so a retried task writes identical bytes."""
    block, n_bytes = [], 0
    for batch in split_batches(batches, "ids"):
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            block.append((doc_id, ids))
            n_bytes += len(ids)
            if n_bytes >= block_bytes:
                yield block
                block, n_bytes = [], 0
    if block:
        yield block


def _write_part(
    folder: str, table: bytes, id_type: np.dtype, block_tokens: int, batches: Batches
) -> Batches:
    blocks = _split_into_blocks(batches, block_tokens * id_type.itemsize)
    if (first_block := next(blocks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    block_format = _BlockFormat(table)
    checkpoints = []
    start = 0
    with files.whole_file(_part_file_path(folder, partition_id)) as stream:
        for rows in chain([first_block], blocks):
            doc_metadata = [
                (doc_id or 0, doc_id is not None, len(ids) // id_type.itemsize)
                for doc_id, ids in rows
            ]
            all_ids = np.frombuffer(b"".join(ids for _, ids in rows), id_type)
            block = block_format.packed(
                np.array(doc_metadata, _DOCUMENT_DTYPE), all_ids
            )
            last_doc_id = max(
                (doc_id for doc_id, _ in rows if doc_id is not None), default=None
            )
            checkpoints.append(
                (
                    partition_id,
                    stream.tell(),
                    len(block),
                    start,
                    len(all_ids),
                    rows[0][0],
                    last_doc_id,
                )
            )
            stream.write(block)
            start += len(all_ids)
    yield pa.record_batch(
        [pa.array(values, pa.int64()) for values in zip(*checkpoints)],
        list(_CHECKPOINT_FIELDS),
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them to a token store.

    ``folder`` must be new or empty, and shared by all executors. Texts are tokenized once, before the shuffle, so
    only token ids are shuffled. Duplicate rows are kept. Null doc ids sort last, and ties on doc_id are broken by
    the tokens. Null or empty text is stored as just ``end_id``, and a very long text produces an oversized block.
    Only doc_id and text are read. Empty input produces a store with no blocks.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(spark, tokenizer_path, end_id)
    folder = files.create_empty_folder(spark, folder)
    with staging(spark) as stage:
        tokenized = map_batches(
            select_ids_and_texts(docs),
            partial(_tokenized, vocabulary),
            "doc_id long, ids binary",
        )
        tokens = stage(tokenized.withColumn("tie", F.hash("ids")), "zstd")
        table = _build_frequency_table(tokens, vocabulary.size, vocabulary.id_type)
        folders.write_new(spark, f"{folder}/frequencies.bin", table)

        sort_keys = asc_nulls_last("doc_id"), "tie"
        sorted_tokens = tokens.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys, "ids"
        )
        write_partition = partial(
            _write_part, folder, table, vocabulary.id_type, block_tokens
        )
        checkpoints = stage(
            map_batches(sorted_tokens, write_partition, _CHECKPOINT_SCHEMA)
        )
        with_global_offset(checkpoints, "n_tokens").write.parquet(
            f"{folder}/checkpoints"
        )


def _read_blocks(folder: str, table: bytes, batches: Batches) -> Batches:
    block_format = _BlockFormat(table)
    for checkpoint in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_file(_part_file_path(folder, checkpoint["part"])) as file:
            documents, ids = block_format.unpacked(
                file.read_at(checkpoint["byte_length"], checkpoint["byte_offset"])
            )
        bounds = np.concatenate([[0], np.cumsum(documents["n_tokens"], dtype=np.int64)])
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=~documents["has_id"]
                ),
                "start": checkpoint["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": _to_binary_array(ids, bounds),
            }
        )


def read_token_files(
    spark: SparkSession, folder: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset), n_tokens and ids (little-endian uint32).

    If ``id_range`` gives an inclusive (min, max) doc_id range, only the overlapping blocks are decoded. Corrupt data
    fails the read.
    """
    folder = folders.qualify_path(spark, folder)
    checkpoints = spark.read.schema(_CHECKPOINT_SCHEMA).parquet(f"{folder}/checkpoints")
    if id_range:
        checkpoints = checkpoints.where(
            (col("last_doc_id") >= id_range[0]) & (col("first_doc_id") <= id_range[1])
        )
    read_partition = partial(
        _read_blocks, folder, folders.read(spark, f"{folder}/frequencies.bin")
    )
    repartitioned = checkpoints.repartition(get_shuffle_partitions(spark))
    documents = map_batches(
        repartitioned,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )
    return documents.where(col("doc_id").between(*id_range)) if id_range else documents


def run_token_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token store, read it back, and return each document's offset, token count and checksum."""
    folder = output or create_scratch_dir(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        folder,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
