"""Vectorised reading of Arrow string columns: bytes, words and word hashes.

Texts are handled as one run of UTF-8 bytes with offsets, so no Python string
is made per text or per word.  Hashes are 64 bits and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

#: Tab, line feed, vertical tab, form feed, carriage return and space.
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values one to one (a multiply and shift finaliser)."""
    x = x ^ np.uint64(salt)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_powers = {}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def text_slices(column: pa.Array | pa.ChunkedArray,
                max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, pa.Array]]:
    """Consecutive pieces (first row, end row, texts) of a string column with
    about ``max_bytes`` of text each; a longer text makes a piece of its own.
    Null becomes the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    first = 0
    while first < len(column):
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        texts = column.slice(first, end - first).cast(pa.large_string())
        yield first, end, pc.fill_null(texts, "")
        first = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (with
    the total as last entry)."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray,
                fold_case: bool = True) -> np.ndarray:
    """Hashes of the bytes from each of ``begins`` to its end, both ascending.  With
    ``fold_case``, A-Z count as a-z."""
    hashes = np.empty(len(begins), np.uint64)
    first = 0
    while first < len(begins):  # a few megabytes at a time
        low = begins[first]
        last = max(first + 1, int(np.searchsorted(ends, low + SLICE_BYTES, side="right")))
        part = data[low:ends[last - 1]]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[part] if fold_case else part]
                  * _power_table(_BASE, len(part)), out=sums[1:])
        b, e = begins[first:last] - low, ends[first:last] - low
        hashes[first:last] = (sums[e] - sums[b]) * _power_table(_BASE_INVERSE, len(part) + 1)[b]
        first = last
    return mix(hashes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the number of the first
    word of each text (with the total as last entry).  Words are runs of bytes
    other than space and the control characters 9 to 13; A-Z count as a-z."""
    data, at = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    solid = ~_IS_SPACE[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    begins[inner] |= solid[inner]
    ends[inner - 1] |= solid[inner - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return span_hashes(data, begins, ends), np.searchsorted(begins, at)


def shingle_hashes(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n_words`` words of each text in order, and the
    number of each text's first run.  A text with fewer words has one run of
    them all; a text without words has none."""
    words, first = word_hashes(texts)
    counts = np.diff(first)
    runs = np.where(counts >= n_words, counts - n_words + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], runs)
    width = np.repeat(np.minimum(counts, n_words), runs)
    padded = np.concatenate([words, np.zeros(n_words, np.uint64)])
    hashes = width.astype(np.uint64)
    for i in range(n_words):
        hashes = hashes * _STEP + np.where(i < width, padded[at + i], np.uint64(0))
    return mix(hashes), starts


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return values[:0]
    return values[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]
