"""Word hashing over Arrow batches of text, vectorised in NumPy.

Words are maximal runs of bytes other than ASCII white space. Hashes depend
only on the bytes hashed, so every task gives the same word the same value.
Texts are handled in runs of a few megabytes, which bounds memory for any
batch; only a single text longer than that takes more.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

RUN_BYTES = 2 << 20
#: A run whose arrays stay in a core's cache.
CACHED_BYTES = 1 << 17
_BLOCK = 1 << 20
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class Run(NamedTuple):
    """Consecutive rows of a batch: rows ``first`` to ``last`` (exclusive),
    their bytes, and where each row begins in them (one more entry ends it)."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a run in order: byte range, row within the run, and position
    within the row. ``rows[i]`` to ``rows[i + 1]`` are the words of row i."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: np.ndarray

    @property
    def position(self) -> np.ndarray:
        return np.arange(len(self.row)) - self.rows[self.row]


def extended(schema: StructType, columns: str) -> StructType:
    """A schema with further columns, given as DDL, at its end."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])


def runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[Run]:
    """Cut a column of texts into runs of about ``limit`` bytes. Null texts
    count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Run(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(run: Run, outside: np.ndarray = _SPACE) -> Words:
    """Words of a run. ``outside`` marks the bytes that separate words."""
    inside = np.zeros(len(run.data) + 2, bool)
    inside[1:-1] = ~outside[run.data]
    cut = np.zeros(len(run.data) + 1, bool)
    cut[run.offsets] = True
    start = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    end = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    rows = np.searchsorted(start, run.offsets)
    return Words(start, end, np.repeat(np.arange(len(rows) - 1), np.diff(rows)), rows)


@lru_cache(8)
def _table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    out = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _table(base, max(_BLOCK + 1, 1 << max(size, 1).bit_length()))
    return up[:size], down[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of every byte range. Ranges must be ordered by start."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + _BLOCK, "right")))
        low = start[i]
        if j == i + 1 and end[i] - low > _BLOCK:
            out[i] = int.from_bytes(hashlib.blake2b(data[low : end[i]].tobytes(), digest_size=8).digest())
        else:
            part = data[low : end[i:j].max()]
            up, down = _powers(_BYTE_BASE, len(part))
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
            out[i:j] = mix((sums[end[i:j] - low] - sums[start[i:j] - low]) * down[start[i:j] - low])
        i = j
    return out


def word_hashes(run: Run, words: Words) -> np.ndarray:
    return hash_ranges(run.data, words.start, words.end)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` values from each position on, as far as they
    reach. Windows may span rows: see ``whole_windows``."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _powers(_WORD_BASE, len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up, out=sums[1:])
    return mix((sums[width:] - sums[:n]) * down[:n] + np.uint64(width))


def whole_windows(words: Words, width: int) -> np.ndarray:
    """First words of all windows that lie in one row."""
    n = len(words.row) - width + 1
    return np.flatnonzero(words.row[width - 1 :] == words.row[:n]) if n > 0 else np.zeros(0, np.int64)


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted unsigned integers as the byte planes of their gaps, which
    shuffle compression shrinks well."""
    gaps = np.diff(values, prepend=values.dtype.type(0))
    return gaps.view(np.uint8).reshape(-1, gaps.itemsize).T.tobytes()


def unpack_sorted(packed: bytes, dtype: type = np.uint32) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(packed, np.uint8).reshape(size, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


class Members:
    """Fast membership test of 64-bit values in a set."""

    def __init__(self, values: np.ndarray):
        self.values = np.sort(values)
        bits = min(26, max(10, len(values).bit_length() + 3))
        self.mask = np.uint64((1 << bits) - 1)
        self.near = np.zeros(1 << bits, bool)
        self.near[self.values & self.mask] = True

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``wanted`` are members, and their places in ``values``."""
        at = np.flatnonzero(self.near[wanted & self.mask])
        place = np.searchsorted(self.values, wanted[at])
        place[place == len(self.values)] = 0
        hit = self.values[place] == wanted[at] if len(self.values) else np.zeros(len(at), bool)
        return at[hit], place[hit]
