"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Words are runs of bytes other than space and U+0009 to U+000D, unless told otherwise. Texts come as Arrow arrays, whose
bytes are used in place; a null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 21

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

# For reading words without punctuation: all ASCII but letters and digits separates.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15
_RANDOM = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _RANDOM.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _RANDOM[ord("a"):ord("z") + 1]


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in slices of about ``BLOCK_BYTES``; a longer text is a slice of its own."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = byte_offsets(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1)
        yield texts.slice(first, last - first)
        first = last


def byte_offsets(texts: pa.Array) -> np.ndarray:
    """Where each text of a large string array begins in its data buffer, and where the last one ends."""
    if not len(texts):
        return np.zeros(1, dtype=np.int64)
    return np.frombuffer(texts.buffers()[1], dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets of the texts in them."""
    offsets = byte_offsets(texts)
    data = texts.buffers()[2] if len(texts) else None
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of each word, the byte behind it, and the number of words before each text's first."""
    inside = ~separator[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begin = offsets[:-1][offsets[:-1] < offsets[1:]]  # a text's edge also ends a word
    first[begin] = inside[begin]
    last[begin[begin > 0] - 1] = inside[begin[begin > 0] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over the whole word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2^64."""
    out = np.full(count, base & (2 ** 64 - 1), dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for every pair, equal for equal runs wherever they stand."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(base, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(pow(base, -1, 2 ** 64), len(values) + 1)[starts]


def word_hashes(texts: pa.Array, fold: bool = False, separator: np.ndarray = SEPARATOR,
                beginning: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of words before each text's first.

    ``fold`` reads the letters A to Z as a to z. ``beginning`` hashes only so many bytes of each word. Long texts are hashed a stretch at a time.
    """
    data, offsets = text_bytes(texts)
    starts, ends, before = word_bounds(data, offsets, separator)
    if beginning:
        ends = np.minimum(ends, starts + beginning)
    table, hashes, at = _FOLDED if fold else _RANDOM, np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, side="right")))
        low = starts[at]
        hashes[at:stop] = run_hashes(table[data[low:ends[stop - 1]]], starts[at:stop] - low, ends[at:stop] - low)
        at = stop
    return mixed(hashes), before
