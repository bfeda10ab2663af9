"""64-bit hashes of the words and shingles of many texts at once, in numpy.

A word is a run of bytes other than space and the controls 0x09 to 0x0D, with A-Z
lower-cased; on UTF-8 this equals the same rule on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    codes[65:91] = codes[97:123]
    codes[[32, 9, 10, 11, 12, 13]] = 0
    return codes


_CODES = _byte_codes()


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``BLOCK_BYTES``; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


class WordHasher:
    """Hashes words and shingles; a task keeps one, with the powers that weigh a byte's position."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(0, np.uint64)

    def _powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The first ``n`` powers of the position multiplier and of its inverse."""
        if len(self._up) < n:
            tables = []
            for step in (_STEP, _STEP_INVERSE):
                table = np.full(max(n, BLOCK_BYTES), step, dtype=np.uint64)
                table[0] = 1
                tables.append(np.multiply.accumulate(table))
            self._up, self._down = tables
        return self._up[:n], self._down

    def word_hashes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of a block in order, and the first word's index for each text (with the end)."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        codes = _CODES[data]
        inside = codes != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        begins[heads] = inside[heads]
        starts = np.flatnonzero(begins)
        bounds = np.searchsorted(starts, offsets)
        if not len(starts):
            return np.zeros(0, np.uint64), bounds
        up, down = self._powers(len(data))
        codes *= up
        return mix(np.add.reduceat(codes, starts) * down[starts]), bounds

    def shingle_sets(self, column: pa.Array, width: int) -> Iterator[np.ndarray]:
        """For each text, the sorted distinct hashes of its ``width``-word shingles.

        A text with fewer words has one shingle, its whole word sequence; one without words has none.
        """
        for _, data, offsets in text_blocks(column):
            words, bounds = self.word_hashes(data, offsets)
            rolled = words.copy()
            for k in range(1, width):
                if len(rolled) > k:
                    rolled[:-k] = mix(rolled[:-k] * _STEP + words[k:])
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                if b - a >= width:
                    yield np.unique(rolled[a:b - width + 1])
                elif b > a:
                    whole = words[a:a + 1]
                    for k in range(a + 1, b):
                        whole = mix(whole * _STEP + words[k:k + 1])
                    yield mix(whole + np.uint64(b - a))
                else:
                    yield words[:0]
