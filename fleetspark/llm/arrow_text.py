"""Vectorised work on Arrow text columns inside tasks: slicing batches, raw bytes, words and their hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space: tab to carriage return, and the blank.
SPACES = b"\t\n\v\f\r "
#: Text bytes handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes together."""
    if batch.num_rows == 0:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // limit
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array and the offsets of each text; nulls are empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A 64-bit number for each byte, equal for A-Z and a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """The words of several texts: runs of characters other than ASCII white space, A-Z lower-cased.

    ``starts`` and ``ends`` are byte positions in the joined texts, ``hashes``
    64-bit hashes of the lower-cased words, and ``bounds[i]:bounds[i + 1]`` the
    words of text ``i``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        table = np.zeros(256, bool)
        table[list(SPACES)] = True
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = ~table[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(inside & (~before | edge))
        self.ends = np.flatnonzero(before & (~inside | edge))
        self.bounds = np.searchsorted(self.starts, offsets)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values()[data] * _powers(_BASE, len(data))[:len(data)], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts])
                          * _powers(_BASE_INVERSE, len(data))[self.starts])

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Flat positions of several runs ``starts[i] : starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
