"""Hashes of words and of word or byte windows, computed on whole Arrow columns with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
#: Multiplier of the window polynomial and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_seeds = np.random.default_rng(2024)
#: A random 64-bit value per byte.
BYTE_VALUES = _seeds.integers(1, 1 << 64, 256, dtype=np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth per byte value: whether it lies in one of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes that part words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))


def pieces(table: pa.Table, column: str = "text", most: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """The table as record batches of about ``most`` bytes of text; a longer text stands alone.

    Arrays over so few bytes stay in the processor's cache.
    """
    for batch in table.to_batches():
        sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + most)))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its rows (one more than rows); null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def find_words(data: np.ndarray, bounds: np.ndarray, parting: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the bounds of each row's words."""
    inside = np.concatenate([~parting[data], [False]])
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | first))
    ends = np.flatnonzero(before & (~inside | first))
    return starts, ends, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (in place)."""
    values ^= values >> U64(30)
    values *= U64(0xBF58476D1CE4E5B9)
    values ^= values >> U64(27)
    values *= U64(0x94D049BB133111EB)
    values ^= values >> U64(31)
    return values


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each word ``data[start:end]``; words are not empty and lie in order."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    places = mix(np.arange(1, int(lengths.max()) + 1, dtype=np.uint64) * U64(BASE)) | U64(1)
    letters = data[within + np.repeat(starts, lengths)]
    sums = np.add.reduceat(BYTE_VALUES[letters] * places[within], offsets[:-1])
    return mix(sums + lengths.astype(np.uint64))


_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        steps = np.full(count, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values; entry i stands for the run that starts at i.

    Runs may cross rows; ``whole_windows`` tells which don't.
    """
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(BASE, len(values)), dtype=np.uint64)])
    return mix((sums[width:] - sums[:-width]) * _power(INVERSE, count))


def whole_windows(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``width`` items that lie inside one row, given the rows' item bounds: start, and start in the row."""
    sizes = np.maximum(np.diff(bounds) - width + 1, 0)
    ends = np.cumsum(sizes)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    return within + np.repeat(bounds[:-1], sizes), within


def covered(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Truth per item: whether a window of ``width`` items that begins in ``starts`` covers it."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(np.minimum(starts + width, length), minlength=length + 1)
    return np.cumsum(change[:-1]) > 0


def runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true items inside rows: row number, and start and end within the row."""
    first = np.zeros(len(mask) + 1, bool)
    first[bounds] = True
    inside = np.concatenate([mask, [False]])
    before = np.concatenate([[False], mask])
    starts = np.flatnonzero(inside & (~before | first))
    ends = np.flatnonzero(before & (~inside | first))
    rows = np.searchsorted(bounds, starts, side="right") - 1
    return rows, starts - bounds[rows], ends - bounds[rows]
