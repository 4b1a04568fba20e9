"""Vectorised text helpers for functions that run on Arrow batches.

Words are runs of anything but the ASCII blanks (space, tab to carriage
return). Hashes are polynomial (Rabin-Karp) modulo 2**64 with an odd base,
so the hash of any stretch follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each 64-bit value."""
    x = x + np.uint64(((seed + 1) * 0x9E3779B97F4A7C15) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(256, dtype=np.uint64), 7)


class Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._up) < n:
            size = 1 << (n - 1).bit_length()
            step = np.full(size, _BASE, np.uint64)
            back = np.full(size, _INVERSE, np.uint64)
            step[0] = back[0] = 1
            self._up, self._down = np.cumprod(step), np.cumprod(back)
        return self._up, self._down


POWERS = Powers()


def neutral_names(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with names that no operator uses for all columns but ``used``, and the columns that restore them."""
    names = [c if c in used else f"c{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, docs.columns)]


def prefix_hashes(symbols: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` reads the hash of any stretch."""
    up, _ = POWERS(len(symbols) + 1)
    out = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[:len(symbols)], out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches [start, end); equal stretches hash alike wherever they stand."""
    _, down = POWERS(len(prefix))
    return mixed((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most_bytes`` of text (a longer text stands alone)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the len + 1 bounds between them; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and for each text the bounds of its words among them."""
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = ~blank
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = bounds[:-1]
    first[cuts] = inside[cuts]
    last = np.zeros(len(raw) + 1, bool)  # at the byte after a word
    last[1:] = inside[:-1] & ~inside[1:]
    cuts = bounds[1:]
    last[cuts[cuts > 0]] = inside[cuts[cuts > 0] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(prefix_hashes(_BYTE_VALUES[raw]), starts, ends)


def byte_values(raw: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[raw]
