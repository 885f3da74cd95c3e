"""Whole text columns as numpy arrays: words, hashes and sliding windows without a loop per text.

A word is a run of characters other than the six ASCII white-space characters (space, and tab to
carriage return). Hashes are 64-bit and depend on the bytes alone, so all tasks agree on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio
_STEP = np.uint64(0xD6E8FEB86659FD93)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(29))) * _ODD
    return x ^ (x >> np.uint64(32))


def sliced(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``limit`` bytes of text, or a single row."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text))
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


class Texts:
    """The bytes of a string column, one text after the other; a null text counts as empty."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = column.buffers()
        ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.starts = ends - ends[0]
        self.size = int(self.starts[-1])
        self.data = np.zeros(self.size + 8, np.uint8)  # eight spare bytes let the last word be read in one go
        if self.size:
            self.data[: self.size] = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
        if lower:
            self.data[(self.data >= 65) & (self.data <= 90)] += 32

    def words(self, breaks: np.ndarray = _WHITE) -> Words:
        return Words(self, breaks)


class Words:
    """Where the words of each text lie: ``start``/``end`` are bytes, ``first`` counts words before each text.

    Words are separated by the byte values flagged in ``breaks``.
    """

    def __init__(self, texts: Texts, breaks: np.ndarray = _WHITE):
        self.texts = texts
        white = breaks[texts.data[: texts.size]]
        after, before = np.ones(texts.size, bool), np.ones(texts.size, bool)
        after[1:], before[:-1] = white[:-1], white[1:]
        inner = texts.starts[(texts.starts > 0) & (texts.starts < texts.size)]
        after[inner], before[inner - 1] = True, True
        self.start = np.flatnonzero(~white & after)
        self.end = np.flatnonzero(~white & before) + 1
        self.first = np.searchsorted(self.start, texts.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One hash per word, eight bytes at a time."""
        data = self.texts.data
        eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        left = self.end - self.start
        out = mix(left.astype(np.uint64) + _ODD)
        at, rows = self.start, slice(None)
        while len(left):
            out[rows] = mix(out[rows] * _ODD + (eight[at] & _FIRST_BYTES[np.minimum(left, 8)]))
            more = np.flatnonzero(left > 8)
            rows = more if isinstance(rows, slice) else rows[more]
            at, left = at[more] + 8, left[more] - 8
        return out


def window_hashes(values: np.ndarray, length: int, width: int = 1) -> np.ndarray:
    """Hash of every ``length`` consecutive units, given hashes of every ``width`` consecutive ones.

    Widths are doubled, so the cost grows with the logarithm of the length.
    """
    if len(values) + width - 1 < length:
        return np.empty(0, np.uint64)
    while 2 * width <= length:
        values = mix(values[:-width] * _ODD + values[width:])
        width *= 2
    if width < length:
        rest = length - width
        values = mix(values[:-rest] * _STEP + values[rest:])
    return values


def byte_window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` (8 or more) consecutive bytes."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    return window_hashes(mix(np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))), length, 8)


def window_minima(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of every ``length`` consecutive values."""
    if len(values) < length:
        return values[:0]
    width = 1
    while 2 * width <= length:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    if width < length:
        values = np.minimum(values[: len(values) - (length - width)], values[length - width :])
    return values


def owners(first: np.ndarray) -> np.ndarray:
    """For offsets that cut an array into texts, the number of the text that each element belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def whole_windows(first: np.ndarray, length: int) -> np.ndarray:
    """Starts of the windows that do not cross from one text into the next."""
    owner = owners(first)
    if len(owner) < length:
        return np.empty(0, np.int64)
    return np.flatnonzero(owner[: len(owner) - length + 1] == owner[length - 1 :])
