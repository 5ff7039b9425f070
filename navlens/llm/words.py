"""Words of whole texts and their hashes, computed for a batch of texts at once.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count
as a-z. Texts stay UTF-8 bytes in one numpy buffer, so no Python object is made
per word. Hashes are 64-bit polynomial sums, equal in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Each byte of a word in lower case; 0 for bytes that no word holds.
FOLD = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b >= 128) for b in range(256)], np.uint8)

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base ("up") or of its inverse ("down"), modulo 2**64."""
    table = _powers[kind]
    if len(table) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        size = -(-n // 65536) * 65536
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        table = _powers[kind] = np.cumprod(factors, dtype=np.uint64)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of some texts: byte spans in ``data``, 64-bit hashes, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one more entry than texts
    sums: np.ndarray  # hash sums up to each byte

    def text(self, word: int) -> bytes:
        return FOLD[self.data[self.starts[word]:self.ends[word]]].tobytes()

    def stems(self, size: int) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word; a shorter word counts whole."""
        ends = np.minimum(self.starts + size, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * _power("down", len(self.sums))[self.starts])

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each run of n words that lies in one text, and the run's first word."""
        total = len(self.hashes) - n + 1
        if total <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        runs = self.hashes[:total].copy()
        for k in range(1, n):
            runs *= _STEP
            runs += self.hashes[k:total + k]
        keep = np.ones(total, bool)
        for k in range(1, n):  # a run may not start in the last n - 1 words of a text
            last = self.first[1:] - k
            keep[last[(last >= self.first[:-1]) & (last < total)]] = False
        at = np.flatnonzero(keep)
        return mix(runs[at]), at


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the texts that lie at data[offsets[i]:offsets[i + 1]]."""
    n = len(data)
    folded = FOLD[data]
    inside = np.zeros(n + 1, bool)
    inside[:n] = folded != 0
    before = np.zeros(n + 1, bool)
    before[1:] = inside[:-1]
    edge = inside != before
    # A text that ends in a word and one that starts with a word touch in the buffer.
    touch = np.unique(offsets[1:-1])
    touch = touch[(touch > 0) & (touch < n)]
    touch = touch[inside[touch] & before[touch]]
    edges = np.flatnonzero(edge)
    if len(touch):
        edges = np.sort(np.concatenate([edges, touch, touch]))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(folded * _power("up", n), out=sums[1:], dtype=np.uint64)
    hashes = mix((sums[ends] - sums[starts]) * _power("down", n + 1)[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets), sums)


def computed_once(function: Callable, kind: str) -> Callable:
    """A column function that runs ``function`` on Arrow arrays in Python workers.

    Only its arguments leave the JVM, the other columns of a row wait there. It counts as
    nondeterministic, so a filter on its result never makes Spark compute it twice.
    """
    return F.arrow_udf(function, kind).asNondeterministic()


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of an Arrow string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``most`` bytes: first row, end row, bytes, offsets."""
    data, offsets = text_buffers(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
