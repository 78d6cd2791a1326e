"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats, so each task pre-splits its texts at boundaries the tokenizer would use anyway,
tokenizes only the pieces that are not yet cached, and reassembles the ids with Arrow.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from lotbook.llm.batches import split_ranges_by_size, split_batches
from lotbook.llm.columns import long_id, text_or_empty
from lotbook.workers import Batches

END_ID = 1

_MAX_CACHE_BYTES = 24 << 20
_BYTES_PER_CALL = 100_000

# Covers every kind of split point. If pre-splitting changes this text's ids, the tokenizer gets whole texts instead.
_PROBE_TEXT = "It's  a test, isn't it?\n\nYes. \nNo!\n 12 apples\tand (é) à 3.5%; #tag*  \n\n\n«語» 語 e.g. a&b x$ y:\"z\""

_LETTER = 1
_MARK = 2
_BLANK = 4
_LINE_FEED = 8
_VISIBLE = 16
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[list(ascii_letters.encode())] |= _LETTER
_BYTE_KINDS[list(b'!"#$%&()*,.:;?')] |= _MARK
_BYTE_KINDS[list(b" \n")] |= _BLANK
_BYTE_KINDS[list(b"\n")] |= _LINE_FEED
# UTF-8 leading bytes that never start a whitespace character.
_BYTE_KINDS[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] |= _VISIBLE


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts and return the pieces and the offsets of each text's first piece, plus a final end offset.

    Splits occur before a space or newline that precedes a word, after such a newline, and between a letter and
    a punctuation mark.
    """
    texts = texts.cast(pa.string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    content = content.slice(bounds[0], bounds[-1] - bounds[0])
    bounds = bounds - bounds[0]
    byte_flags = _BYTE_KINDS[np.frombuffer(content, np.uint8)]

    def is_transition(before: int, after: int) -> np.ndarray:
        return (byte_flags[:-1] & before != 0) & (byte_flags[1:] & after != 0)

    is_split = np.zeros(len(byte_flags) + 1, bool)
    is_split[:-2] = is_transition(_BLANK, _VISIBLE)
    # Ignore lookahead matches that cross into the next text.
    is_split[bounds - 1] = False
    is_split[1:-1] |= is_transition(_LINE_FEED, _VISIBLE) | is_transition(
        _LETTER, _MARK
    )
    is_split[bounds] = True
    splits = np.flatnonzero(is_split).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), content
    ), splits.searchsorted(bounds)


class Encoder:
    """A tokenizer with a size-bounded cache of ids per piece. Special token strings are treated as plain text."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_lists = pa.list_(pa.from_numpy_dtype(id_type))
        self._known_pieces, self._known_ids = pa.array([], pa.string()), pa.array(
            [], self._id_lists
        )
        probe = pa.array([_PROBE_TEXT])
        self._may_cut = (
            self._tokenized(_pieces(probe)[0]).flatten()
            == self._tokenized(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the start offsets of the texts, plus a final end offset."""
        pieces, bounds = (
            _pieces(texts)
            if self._may_cut
            else (texts.cast(pa.string()), np.arange(len(texts) + 1))
        )
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[bounds]

    def _ids_of(self, unique_pieces: pa.Array) -> pa.Array:
        match_indices = pc.index_in(self._known_pieces, unique_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(unique_pieces)), hit_indices)
        new_pieces = unique_pieces.take(miss_indices)
        new_ids = self._tokenized(new_pieces)
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), new_ids]
        )
        if (
            sum(
                arr.nbytes
                for arr in (self._known_pieces, self._known_ids, new_pieces, new_ids)
            )
            <= _MAX_CACHE_BYTES
        ):
            self._known_pieces = pa.concat_arrays([self._known_pieces, new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _tokenized(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], self._id_lists)]
        for start, end in split_ranges_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[start:end].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._id_lists)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, id_type: np.dtype) -> Encoder:
    # Avoid CPU oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, id_type)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document id. ``size`` is the highest token id plus one."""

    definition: Broadcast
    size: int
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int = END_ID) -> "Vocabulary":
        """Load and broadcast a tokenizer file. The file only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(spark.sparkContext.broadcast(definition), max_id + 1, end_id)

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def encoded(
        self, batches: Batches
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Tokenize batches from ``select_ids_and_texts``, yielding doc ids, flat token ids and document offsets."""
        encoder = _get_worker_encoder(self.definition.value, self.id_type)
        for batch in split_batches(batches):
            ids, bounds = encoder.encode(batch["text"])
            pa.default_memory_pool().release_unused()
            yield batch["doc_id"], np.insert(
                ids, bounds[1:], self.end_id
            ), bounds + np.arange(len(bounds))


def select_ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(long_id(), text_or_empty().alias("text"))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the file's path in ``tokenizer_dir``, falling back to the TOKENIZER_DIR environment variable."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, as an argument or in TOKENIZER_DIR."
        )
    return os.path.join(folder, name)
