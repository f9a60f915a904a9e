"""Words and hashes of a whole Arrow batch of texts, as numpy arrays.

The texts of a batch lie one after another in one UTF-8 buffer.  Words are
found and hashed over that buffer at once, so Python never loops over words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20240229)
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes that part words at white space: space and the controls 9 to 13.
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

#: Bytes that part words at everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[48:58] = False
NOT_ALPHANUMERIC[65:91] = False
NOT_ALPHANUMERIC[97:123] = False
NOT_ALPHANUMERIC[128:] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and
    the last one ends.  A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def powers(n: int) -> np.ndarray:
    """MULTIPLIER to the power 0 .. n-1, modulo 2**64."""
    out = np.full(max(n, 1), MULTIPLIER, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans ascend, do not overlap and are not empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = BYTE_VALUES[data[place + np.repeat(starts, lengths)]] * powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


@dataclass
class Words:
    """Words of a batch: byte span and hash of each, and the first word of each text (one more entry ends the last)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(column: pa.Array, between: np.ndarray) -> Words:
    """Words of all texts, A-Z in lower case; ``between`` marks the bytes that part words."""
    data, offsets = text_bytes(column)
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # a word ends with its text
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(starts, ends, span_hashes(LOWER[data], starts, ends), np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring words; runs may reach over the end of a text."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for k, power in enumerate(powers(n)):
        total += hashes[k:k + size] * power
    return mix(total)


def starts_of_grams(first: np.ndarray, n: int) -> np.ndarray:
    """True for each run of ``n`` words (as gram_hashes lists them) that lies within one text."""
    total = int(first[-1])
    if total < n:
        return np.zeros(0, bool)
    end = np.repeat(first[1:], np.diff(first))
    return np.arange(total - n + 1) + n <= end[:total - n + 1]
