"""Multi-pattern search for word sequences in a text.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The symbols here are whole words.
"""

from array import array
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

_MAX_BLOCK_WORDS = 3
_SLOTS_PER_WORD = 16
_MAX_SHIFT = 255


class WuManberMatcher:
    """Matches every n-gram of ``ngram_size`` words from the items, or the whole item if it is shorter.

    ``items`` maps each id to its words, joined by single spaces. The search hashes the block of words before the
    cursor, and the shift table gives the minimum distance to the end of a possible match. When the shift is zero,
    the hash of a longer suffix selects a bucket of candidate n-grams, which are verified against the text.
    """

    def __init__(self, items: Mapping[int, bytes], ngram_size: int) -> None:
        lengths = [text.count(b" ") + 1 for text in items.values()]
        self._items = dict(items)
        self._shortest = min(ngram_size, min(lengths))
        self._block = min(_MAX_BLOCK_WORDS, (self._shortest + 2) // 2)
        default_shift = min(self._shortest - self._block + 1, _MAX_SHIFT)
        self._shifts = bytearray([default_shift]) * (_SLOTS_PER_WORD * sum(lengths))

        suffix_hashes, locations = array("Q"), array("i")
        for item_id, text in items.items():
            words = text.split()
            width = min(ngram_size, len(words))
            self._lower_shifts(words, width)
            offsets = list(accumulate((len(word) + 1 for word in words), initial=0))
            ngram_ends = {
                text[offsets[end - width] : offsets[end] - 1]: end
                for end in range(width, len(words) + 1)
            }
            for end in ngram_ends.values():
                suffix_hashes.append(_hash(words, end, self._shortest))
                locations.extend(
                    (item_id, width, offsets[end - width], offsets[end] - 1)
                )
        order = np.argsort(suffix_hashes)
        self._suffixes = np.asarray(suffix_hashes)[order]
        self._places = np.asarray(locations).reshape(-1, 4)[order]

    def _lower_shifts(self, words: list[bytes], width: int) -> None:
        """Cap each block's shift at its distance to the first n-gram's end. Later blocks end an n-gram, so get 0."""
        for end in range(width - self._shortest + self._block, len(words) + 1):
            slot = _hash(words, end, self._block) % len(self._shifts)
            self._shifts[slot] = min(self._shifts[slot], max(width - end, 0))

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield (item id, start word index, exclusive end word index) for every match, including overlapping ones."""
        shifts = self._shifts
        n_slots = len(self._shifts)
        block_size = self._block
        end = self._shortest
        while end <= len(words):
            shift = shifts[_hash(words, end, block_size) % n_slots]
            if not shift:
                for item_id, width, start_byte, end_byte in self._bucket(
                    _hash(words, end, self._shortest)
                ):
                    ngram = self._items[item_id][start_byte:end_byte]
                    if width <= end and b" ".join(words[end - width : end]) == ngram:
                        yield item_id, end - width, end
            end += shift or 1

    def _bucket(self, suffix_hash: int) -> list[list[int]]:
        key = np.uint64(suffix_hash)
        return self._places[
            self._suffixes.searchsorted(key) : self._suffixes.searchsorted(key, "right")
        ].tolist()


def _hash(words: list[bytes], end: int, count: int) -> int:
    return xxh3_64_intdigest(b" ".join(words[end - count : end]))
