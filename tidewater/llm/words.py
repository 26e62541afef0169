"""Word hashes of whole batches of texts, computed with numpy on the UTF-8 bytes that Arrow delivers.

A word is a maximal run of bytes other than space and the control characters 9 to
13; letters A to Z count as lower case. Equal words have equal 64-bit hashes, and
different ones differ but for a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
CHUNK_BYTES = 2 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_RADIX = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit (the splitmix64 finaliser)."""
    x = x.astype(np.uint64) + _GOLDEN
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(256, dtype=np.uint64))
_powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(4095, _RADIX)]), dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the radix modulo 2**64, or more."""
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * n - 1, _RADIX)]), dtype=np.uint64)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; NULL is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def chunks(data: np.ndarray, offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes: first text, text after the last, their bytes and offsets."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the number of words of each text."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    letters = LOWER[data[inside]]
    at = np.flatnonzero(begins[inside])
    lengths = np.diff(at, append=len(letters))
    place = np.arange(len(letters), dtype=np.int64) - np.repeat(at, lengths)
    values = _BYTE[letters]
    values *= powers(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, at) + lengths.astype(np.uint64)), counts
