"""Test tokenization, packing and the token store against full-text encodings from the tokenizers library."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from lotbook.llm import packing, token_files
from lotbook.llm.rans import RansCodec, CorruptDataError, normalize_frequencies
from lotbook.llm.token_files import read_token_files, run_token_store, write_token_files
from lotbook.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, read_sample_rows
from tests.support import collect_dicts, collect_tuples

ROWS = [
    *((doc_id * 37 % 101, generate_prose(doc_id, doc_id + 1)) for doc_id in range(101)),
    *EDGE_CASE_ROWS,
]


@cache
def tokenizer(name: str) -> Tokenizer:
    loaded = Tokenizer.from_file(resolve_tokenizer_path(name))
    loaded.encode_special_tokens = True
    return loaded


def encode_token_ids(name: str, text: str | None) -> bytes:
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


@pytest.mark.parametrize("name", [packing.TOKENIZER, token_files.TOKENIZER])
@pytest.mark.parametrize("minds_cuts", [False, True])
def test_cached_encoding_matches_full_text_encoding(name, minds_cuts):
    reference = Tokenizer.from_str(tokenizer(name).to_str())
    reference.encode_special_tokens = True
    if minds_cuts:
        reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    rng = random.Random(0)
    encoder = Encoder(reference.to_str(), np.dtype("<u2"))
    parts = [
        *"   \n\n\t\r\xa0\x85 　\x1c.,!'\"(#<|é語📈Σİ́1",
        "the",
        "It",
        "'s",
        "'LL",
        "<|endoftext|>",
    ]
    for _ in range(3):
        texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(1000)]
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert encoder.encode(pa.array(["", ""]))[1].tolist() == [0, 0, 0]


def test_packing_fills_sequences_and_preserves_all_documents(cluster):
    sequences = collect_dicts(
        packing.pack_sequences(
            documents(cluster, ROWS), resolve_tokenizer_path(packing.TOKENIZER), 300
        )
    )
    sequences.sort(key=lambda sequence: sequence["sequence_id"])
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence["n_tokens"] for sequence in sequences[:-1]} == {300}
    reconstructed, ids = Counter(), b""
    for sequence in sequences:
        offsets = list(
            accumulate((piece["length"] for piece in sequence["pieces"]), initial=0)
        )
        assert offsets == [
            *(piece["offset"] for piece in sequence["pieces"]),
            sequence["n_tokens"],
        ]
        for piece in sequence["pieces"]:
            assert 4 * piece["start"] == len(ids)
            ids += sequence["ids"][4 * piece["offset"] :][: 4 * piece["length"]]
            if len(ids) == 4 * piece["doc_tokens"]:
                reconstructed[piece["doc_id"], ids] += 1
                ids = b""
    assert reconstructed == Counter(
        (doc_id, encode_token_ids(packing.TOKENIZER, text)) for doc_id, text in ROWS
    )


@pytest.mark.parametrize(
    "count, sequences",
    [(0, []), (3, [[1, 1, 1, 9, 9, 9]]), (4, [[1] * 4]), (6, [[1] * 6])],
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, count, sequences):
    docs_df = documents(spark, [(doc_id, None) for doc_id in range(count)])
    packed_df = packing.pack_sequences(
        docs_df, resolve_tokenizer_path(packing.TOKENIZER), 6, pad_id=9
    )
    assert [
        np.frombuffer(row["ids"], "<u4").tolist() for row in collect_dicts(packed_df)
    ] == sequences


def test_packed_sample_matches_reference_token_ids(spark, sample_dir):
    pieces_by_doc = defaultdict(list)
    for piece in collect_dicts(packing.run_sequence_packing(spark, sample_dir)):
        pieces_by_doc[piece["doc_id"]].append(piece)
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = encode_token_ids(packing.TOKENIZER, text)
        assert 4 * sum(piece["length"] for piece in pieces_by_doc[doc_id]) == len(ids)
        assert all(
            p["ids_crc32"] == zlib.crc32(ids[4 * p["start"] :][: 4 * p["length"]])
            for p in pieces_by_doc[doc_id]
        )


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 100_000])
@pytest.mark.parametrize("skew", [1.1, 3, 60])
def test_codec_round_trips_with_size_near_entropy_bound(count, skew):
    symbols = np.random.default_rng(0).zipf(skew, count) % 70_000
    counts = np.bincount(symbols, minlength=70_000)
    codec = RansCodec(normalize_frequencies(counts))
    states, words = codec.encode(symbols)
    assert codec.decode(states, words, count).tolist() == symbols.tolist()
    assert (
        8 * words.nbytes <= -np.log2(counts[symbols] / max(count, 1)).sum() * 1.01 + 64
    )


def test_codec_rejects_truncated_data_and_zero_frequency_symbols():
    codec = RansCodec(normalize_frequencies(np.array([5, 0, 3])))
    states, words = codec.encode(np.array([0, 2] * 200))
    with pytest.raises(CorruptDataError):
        codec.decode(states, words[:-1], 400)
    with pytest.raises(ValueError, match="lacks"):
        codec.encode(np.array([1]))


def test_store_round_trips_documents_in_order_and_detects_corruption(cluster, tmp_path):
    store_dir = str(tmp_path / "a store")
    tokenizer_path = resolve_tokenizer_path(token_files.TOKENIZER)
    write_token_files(
        documents(cluster, ROWS), store_dir, tokenizer_path, block_tokens=500
    )
    stored = sorted(
        collect_dicts(read_token_files(cluster, store_dir)),
        key=lambda row: row["start"],
    )
    expected = Counter(
        (doc_id, encode_token_ids(token_files.TOKENIZER, text)) for doc_id, text in ROWS
    )
    assert Counter((row["doc_id"], row["ids"]) for row in stored) == expected
    assert [row["doc_id"] for row in stored] == sorted(
        row[0] for row in ROWS if row[0] is not None
    ) + [None] * 2
    assert [row["start"] for row in stored] == list(
        accumulate((row["n_tokens"] for row in stored[:-1]), initial=0)
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(cluster, ROWS), store_dir, tokenizer_path)

    # Corrupt the last file by flipping one bit. Blocks in other files remain readable.
    last_file = max(Path(store_dir).glob("*.rans"))
    content = bytearray(last_file.read_bytes())
    content[len(content) // 2] ^= 1
    last_file.write_bytes(content)
    assert sorted(
        collect_tuples(read_token_files(cluster, store_dir, (3, 5)).select("doc_id"))
    ) == [(3,), (4,), (5,)]
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(cluster, store_dir).collect()


def test_empty_input_yields_empty_store(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(token_files.TOKENIZER),
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_store_is_smaller_than_uncompressed_ids(spark, sample_dir, tmp_path):
    expected, token_offset = [], 0
    for doc_id, text in sorted(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = encode_token_ids(token_files.TOKENIZER, text)
        expected.append((doc_id, token_offset, len(ids) // 4, zlib.crc32(ids)))
        token_offset += len(ids) // 4
    assert (
        sorted(collect_tuples(run_token_store(spark, sample_dir, str(tmp_path))))
        == expected
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.rans"))
        < 1.3 * token_offset
    )
