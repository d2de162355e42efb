"""Vectorised hashing of lines, words and word runs over whole Arrow text columns.

Python workers get texts as Arrow string columns. Their UTF-8 bytes lie in one
buffer, so numpy can find and hash the words of thousands of texts at once: a
polynomial prefix sum over the bytes gives the hash of any span in constant
time. Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of them is even."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def byte_set(chars: bytes) -> np.ndarray:
    """A 256-entry table that is true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


WHITESPACE = byte_set(b" \t\n\v\f\r")

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the polynomial's base and of its inverse, grown on demand."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((BASE, _BASE_INVERSE)):
            steps = np.full(max(n + 1, CHUNK_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def ragged_range(counts: np.ndarray) -> np.ndarray:
    """0..n-1 for every n in ``counts``, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


class Texts:
    """Some consecutive texts of a column: ``data`` is their UTF-8 bytes, row i spans offsets[i:i+2]."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.rows = data, offsets, len(offsets) - 1
        self._prefix: np.ndarray | None = None

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of every byte span [start, end)."""
        n = len(self.data)
        powers, inverse = _power_tables(n)
        if self._prefix is None:
            self._prefix = np.zeros(n + 1, np.uint64)
            np.cumsum(BYTE_VALUE[self.data] * powers[:n], out=self._prefix[1:])
        h = (self._prefix[end] - self._prefix[start]) * inverse[start]
        return mix(h + (end - start).astype(np.uint64))

    def tokens(self, separators: np.ndarray = WHITESPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, tokens per row) of the runs of other bytes than ``separators``; no run crosses rows."""
        inside = ~separators[self.data]
        before, after = np.empty_like(inside), np.empty_like(inside)
        if len(inside):
            before[0] = after[-1] = False
            before[1:], after[:-1] = inside[:-1], inside[1:]
            first, last = self.offsets[:-1], self.offsets[1:] - 1
            full = last >= first
            before[first[full]] = False
            after[last[full]] = False
        start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        return start, end, np.diff(np.searchsorted(start, self.offsets))

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, lines per row) of the lines between newlines; an empty text is one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]))
        end = np.sort(np.concatenate([breaks, self.offsets[1:]]))
        return start, end, np.diff(np.searchsorted(breaks, self.offsets)) + 1

    def sums(self, table: np.ndarray) -> np.ndarray:
        """Per row, the sum of table[byte] over its bytes."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(table[self.data], out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """The column cut into runs of rows (first, end, texts) of about ``max_bytes``; nulls read as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        end = min(end, n)
        yield first, end, Texts(data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end


def word_runs(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words, and runs per row.

    A row with fewer words has one run of all its words; a row without words has none.
    """
    runs = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    first = np.cumsum(counts) - counts
    inner = ragged_range(runs)
    at = np.repeat(first, runs) + inner
    left = np.repeat(counts, runs) - inner
    h = np.zeros(len(at), np.uint64)
    factor = 1
    for k in range(length):
        factor = factor * BASE % (1 << 64)
        inside = left > k
        h += np.where(inside, words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else 0, 0).astype(np.uint64) * np.uint64(factor)
    return mix(h), runs


def hash_runs(items: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of every run items[first:end] of 64-bit hashes."""
    n = len(items)
    powers, inverse = _power_tables(n)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(items * powers[:n], out=prefix[1:])
    return mix((prefix[end] - prefix[first]) * inverse[first])


def row_ids(counts: np.ndarray) -> np.ndarray:
    """The row number of every item, given items per row."""
    return np.repeat(np.arange(len(counts)), counts)


def list_array(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and values per row."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
