"""Static rANS (range asymmetric numeral system) entropy coding with interleaved lanes, vectorized with NumPy.

See Duda, "Asymmetric Numeral Systems" (2013), and Giesen, "Interleaved Entropy Coders" (2014). Symbol i is assigned
to lane i modulo the number of lanes. Each lane has a 64-bit state and renormalizes 32 bits at a time.
"""

from functools import cached_property

import numpy as np

_WORD_BITS = np.uint64(32)
_MIN_STATE = np.uint64(1 << 32)
_SPARE_PRECISION_BITS = 4
# Amortize the 8 bytes of each lane's final state over this many symbols.
_SYMBOLS_PER_LANE = 512


class CorruptDataError(ValueError):
    """Raised when stored data fails an integrity check."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to a power of two. Every nonzero count maps to at least 1."""
    n_slots = 1 << ((len(counts) - 1).bit_length() + _SPARE_PRECISION_BITS)
    nonzero = counts > 0
    frequencies = nonzero + np.floor(
        counts / max(counts.sum(), 1) * (n_slots - nonzero.sum())
    ).astype(np.int64)
    frequencies[counts.argmax()] += n_slots - frequencies.sum()
    return frequencies.astype("<u4")


class RansCodec:
    """rANS encoder and decoder for a fixed frequency table from ``normalize_frequencies``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._precision = np.uint64(int(self._frequencies.sum()).bit_length() - 1)

    @cached_property
    def _symbol_of_slot(self) -> np.ndarray:
        count = len(self._frequencies)
        return np.repeat(
            np.arange(count, dtype=np.min_scalar_type(count - 1)),
            self._frequencies.astype(np.int64),
        )

    def encode(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode symbols and return the final lane states and the 32-bit output words in decoding order."""
        frequencies = self._frequencies[symbols]
        starts = self._starts[symbols]
        if not frequencies.all():
            raise ValueError("The frequency table lacks a symbol.")
        n_lanes = len(symbols) // _SYMBOLS_PER_LANE + 1
        states = np.full(n_lanes, _MIN_STATE)
        emitted = [np.empty(0, np.uint64)]
        for offset in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[offset : offset + n_lanes]
            state = states[: len(frequency)]
            overflow = np.flatnonzero(
                state >> (np.uint64(64) - self._precision) >= frequency
            )
            emitted.append(state[overflow])
            state[overflow] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << self._precision)
                + remainder
                + starts[offset : offset + n_lanes]
            )
        return states.astype("<u8"), np.concatenate(emitted[::-1]).astype("<u4")

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols and return them as 32-bit integers."""
        states = states.astype(np.uint64)
        symbols = np.empty(count, "<u4")
        n_read = 0
        mask = np.uint64(len(self._symbol_of_slot) - 1)
        for offset in range(0, count, len(states)):
            state = states[: count - offset]
            slot = state & mask
            symbol = self._symbol_of_slot[slot.view(np.int64)].astype(np.intp)
            symbols[offset : offset + len(state)] = symbol
            state[:] = (
                self._frequencies[symbol] * (state >> self._precision)
                + slot
                - self._starts[symbol]
            )
            underflow = np.flatnonzero(state < _MIN_STATE)
            if n_read + len(underflow) > len(words):
                raise CorruptDataError("The coded words end too early.")
            state[underflow] = (
                state[underflow] << _WORD_BITS | words[n_read : n_read + len(underflow)]
            )
            n_read += len(underflow)
        if n_read < len(words) or (states != _MIN_STATE).any():
            raise CorruptDataError(
                "Decoding does not end in the state in which encoding began."
            )
        return symbols
