"""Words of a batch of texts as numpy arrays, with 64-bit hashes of words and word runs.

A word is a run of bytes other than the six ASCII white-space characters. The functions
work on whole Arrow batches inside Spark tasks: no Python loop runs over words.

Hashes are polynomials modulo 2**64 over random byte values, so the hash of any run of
words follows from two prefix sums. They are the same in every process and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time; temporary arrays take about 30 times as much.
SEGMENT_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 1 << 22:
            _powers[base] = known
    return known[:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a batch: text ``i`` has words ``first[i]`` to ``first[i + 1]``.

    ``data`` holds the bytes of all texts, ``starts`` and ``ends`` each word's place in it.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.starts), np.uint64)
        lo = 0
        while lo < len(out):
            at = self.starts[lo]
            hi = max(lo + 1, int(np.searchsorted(self.ends, at + SEGMENT_BYTES, "right")))
            piece = self.data[at : self.ends[hi - 1]]
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[piece] * _power(_BASE, len(piece)), out=sums[1:])
            s, e = self.starts[lo:hi] - at, self.ends[lo:hi] - at
            out[lo:hi] = mix64((sums[e] - sums[s]) * _power(_INVERSE, len(piece))[s])
            lo = hi
        return out

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find the words of each text; with ``lower``, A to Z count as a to z."""
    data, offsets = text_bytes(column)
    if lower:
        data = _LOWER[data]
    inner = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = False, inner
    after = np.empty(len(data) + 1, bool)
    after[-1], after[:-1] = False, inner
    starts = np.flatnonzero(after & (~before | cut))
    ends = np.flatnonzero(before & (~after | cut))
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that begin at each word; empty if there are fewer.

    Runs may cross from one text into the next; callers leave those out.
    """
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _power(_BASE, len(words)), out=sums[1:])
    return mix64((sums[length:] - sums[:n]) * _power(_INVERSE, n))


def inside(first: np.ndarray, length: int) -> np.ndarray:
    """The words at which a run of ``length`` words of one text begins, ascending."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    return ranges(first[:-1], counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``counts[i]`` values for each ``i``, end to end."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + most_bytes, "right")))
        yield batch.slice(at, end - at)
        at = end
