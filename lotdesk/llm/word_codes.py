"""Words of many texts as 64-bit codes, computed from an Arrow column's bytes in bulk.

A word is a run of characters other than space, tab and the line breaks U+000A
to U+000D. Equal words have equal codes; different ones differ up to chance
collisions of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_PIECE = 1 << 17


def text_slices(texts: pa.Array, limit: int = 8 << 20) -> Iterator[slice]:
    """Ranges of rows whose texts take about ``limit`` bytes together, one row at least."""
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield slice(start, stop)
        start = stop


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit codes over all their bits."""
    codes = (codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return codes ^ (codes >> np.uint64(29))


class WordCoder:
    """Turns texts into word codes; keeps its tables of powers from call to call.

    A word's code is a polynomial over its bytes: the sum of byte * base^position
    between its limits, divided by base^start modulo 2^64.
    """

    def __init__(self):
        self._grow(_PIECE)

    def _grow(self, size: int) -> None:
        powers = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
        self._powers, self._inverse = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all words, and for each row (and the end) the number of words before it; null has no words."""
        texts = texts.fill_null("").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        inside = (data != 32) & ((data < 9) | (data > 13))
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        limits = offsets[(offsets > 0) & (offsets < len(data))]
        opens[limits], closes[limits - 1] = inside[limits], inside[limits - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        codes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            low = starts[at]
            stop = max(at + 1, int(np.searchsorted(ends, low + _PIECE, "right")))
            size = int(ends[stop - 1] - low)
            if size >= len(self._powers):
                self._grow(2 * size)
            sums = np.zeros(size + 1, np.uint64)
            np.add(data[low : low + size], np.uint64(1), out=sums[1:])
            sums[1:] *= self._powers[:size]
            np.cumsum(sums, out=sums)
            codes[at:stop] = (sums[ends[at:stop] - low] - sums[starts[at:stop] - low]) * self._inverse[starts[at:stop] - low]
            at = stop
        return mixed(codes), np.searchsorted(starts, offsets)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Code of every window of ``width`` consecutive codes."""
    total = np.zeros(max(0, len(codes) - width + 1), np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + codes[i : i + len(total)]
    return mixed(total)
