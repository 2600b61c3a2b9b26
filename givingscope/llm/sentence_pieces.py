"""Encoding text with a SentencePiece BPE model by matching all pieces at once.

A suffix array of the distinct stretches of a batch lets a binary search find all places
where a piece occurs. Each place is an edge from the piece's first byte to its end. The
edges, sorted by position, then say which neighbours may be joined: starting from single
characters, the best-scored join of a stretch is made again and again, which is how such
a model is defined. The result equals that of the model's own library.

The model must add a space before a text and change nothing else in it, and fall back to
bytes. A low line as the model writes spaces (U+2581) counts as a space.
"""

from __future__ import annotations

import functools
import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from givingscope.llm.memory import Remembered
from givingscope.llm.words import Words, ranges, text_bytes

_MARK, _SPACE = "▁", 32
#: Stretches with more characters are joined one by one, with a queue.
_LONG = 128
#: Bytes of text in one suffix array, about; temporary arrays take a hundred times as much.
_AT_ONCE = 1 << 19


class PieceModel:
    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        every = range(library.get_piece_size())
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.uint32)
        own = [i for i in every if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        texts = {i: library.id_to_piece(i).replace(_MARK, " ").encode() for i in own}
        self.pieces = sorted((text, i) for i, text in texts.items())
        self.score = np.array([library.get_score(i) for i in every])
        written = texts | {int(i): bytes([b]) for b, i in enumerate(self.bytes)}
        self.written = [written.get(i, b"") for i in every]
        # Bytes that stand next to each other in some piece: elsewhere a text can be cut.
        self.joined = np.zeros((256, 256), bool)
        for text, _ in self.pieces:
            pair = np.frombuffer(text, np.uint8)
            self.joined[pair[:-1], pair[1:]] = True
        self.joined[:, 0x80:0xC0] = True
        self.known = Remembered()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each has (null or empty: none)."""
        column = pc.replace_substring(pc.fill_null(column, ""), _MARK, " ")
        full = pc.not_equal(column, "")
        data, offsets = text_bytes(pc.if_else(full, pc.binary_join_element_wise("", column, " "), column))
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(column), np.int64)
        stretches = Words(data, edges[:-1], edges[1:], np.searchsorted(edges[:-1], offsets), offsets)
        hashes, first, place = np.unique(stretches.hashes(), return_index=True, return_inverse=True)
        at = self.known.places(hashes, lambda new: self._new(data, edges[first[new]], edges[first[new] + 1]))
        sizes = self.known.size[at][place]
        totals = np.concatenate([[0], np.cumsum(sizes)])[stretches.first]
        return self.known.ids[ranges(self.known.begin[at][place], sizes)], np.diff(totals)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """The texts of ids, without the space that encoding puts before each."""
        lengths, begins, letters = self._letters
        size = lengths[ids]
        ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(sizes)])]
        out = letters[ranges(begins[ids], size)]
        first = ends[:-1][(np.diff(ends) > 0)]
        first = first[out[first] == _SPACE]
        kept = np.ones(len(out), bool)
        kept[first] = False
        offsets = ends - np.searchsorted(first, ends)
        return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(out[kept])]).cast(pa.large_string())

    @functools.cached_property
    def _letters(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(text) for text in self.written])
        return lengths, np.cumsum(lengths) - lengths, np.frombuffer(b"".join(self.written), np.uint8)

    def _new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct stretches, and how many each has."""
        piles = np.cumsum(ends - starts) // _AT_ONCE
        cuts = np.flatnonzero(np.diff(piles)) + 1
        found = [self._encode(data, *part) for part in zip(np.split(starts, cuts), np.split(ends, cuts))]
        return tuple(np.concatenate(part) for part in zip(*found))

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = ends - starts
        begins = np.cumsum(sizes + 1) - sizes - 1
        text = np.zeros(int(begins[-1] + sizes[-1]) + 1, np.uint8)
        text[ranges(begins, sizes)] = data[ranges(starts, sizes)]
        edges = self._edges(text)
        first, last, stretch = self._join(text, begins, sizes, edges)
        ids = _found(edges, first, last)
        # A character without a piece becomes its bytes.
        count = np.where(ids >= 0, 1, last - first)
        out = self.bytes[text[ranges(first, count)]]
        out[(np.cumsum(count) - count)[ids >= 0]] = ids[ids >= 0]
        return out, np.bincount(stretch, count, len(starts)).astype(np.int64)

    def _edges(self, text: np.ndarray) -> np.ndarray:
        """Each occurrence of a piece as one number: start, length and id, ascending."""
        low, high, lengths, ids = self._sought
        longest = int(lengths.max())
        padded = np.concatenate([text, np.zeros(longest + 16, np.uint8)])
        key = np.zeros(len(padded) - 8, np.uint64)
        for k in range(8):
            key = (key << np.uint64(8)) | padded[k : k + len(key)]
        order, keys = _suffixes(key, len(text), longest)
        lo, hi = np.searchsorted(keys, low, "left"), np.searchsorted(keys, high, "right")
        for k in np.flatnonzero((lengths > 8) & (hi > lo)):
            piece, a, b = self.pieces[k][0], int(lo[k]), int(hi[k])
            for at in range(8, len(piece), 8):
                part = key[order[a:b] + at]
                want = piece[at : at + 8]
                b = a + int(np.searchsorted(part, np.uint64(int.from_bytes(want.ljust(8, b"\xff"), "big")), "right"))
                a += int(np.searchsorted(part, np.uint64(int.from_bytes(want.ljust(8, b"\0"), "big")), "left"))
            lo[k], hi[k] = a, max(a, b)
        times = hi - lo
        found = (order[ranges(lo, times)] << 26) | np.repeat((lengths << 20) | ids, times)
        found.sort()
        return found

    @functools.cached_property
    def _sought(self) -> tuple[np.ndarray, ...]:
        """For each piece the smallest and largest first eight bytes, its length and its id."""
        first = lambda fill: [int.from_bytes(piece[:8].ljust(8, fill), "big") for piece, _ in self.pieces]
        low, high = (np.array(first(fill), np.uint64) for fill in (b"\0", b"\xff"))
        return low, high, np.array([len(piece) for piece, _ in self.pieces]), np.array([i for _, i in self.pieces])

    def _join(
        self, text: np.ndarray, begins: np.ndarray, sizes: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Join neighbours while a piece allows it: start, end and stretch of what results."""
        inner = ranges(begins, sizes)
        first = inner[(text[inner] & 0xC0) != 0x80]
        stretch = np.searchsorted(begins, first, "right") - 1
        counts = np.bincount(stretch, minlength=len(begins))
        last = np.append(first[1:], 0)
        ends = np.cumsum(counts) - 1
        last[ends] = begins + sizes
        done = [self._join_long(first[e - n + 1 : e + 1], last[e - n + 1 : e + 1], s, edges) for s, (e, n) in enumerate(zip(ends, counts)) if n > _LONG] if counts.max() > _LONG else []
        short = counts[stretch] <= _LONG
        first, last, stretch = first[short], last[short], stretch[short]
        score = self._scores(edges, first[:-1], last[1:], stretch[:-1] == stretch[1:])
        score = np.append(score, -np.inf)[: len(first)]
        while len(first):
            starts = np.flatnonzero(np.concatenate([[True], stretch[1:] != stretch[:-1]]))
            lengths = np.diff(np.append(starts, len(first)))
            best = np.maximum.reduceat(score, starts)
            ready = np.repeat(best == -np.inf, lengths)
            if ready.any():
                done.append((first[ready], last[ready], stretch[ready]))
                first, last, stretch, score = first[~ready], last[~ready], stretch[~ready], score[~ready]
                lengths, best = lengths[best > -np.inf], best[best > -np.inf]
                if not len(first):
                    break
            at = np.flatnonzero(score == np.repeat(best, lengths))
            at = at[np.concatenate([[True], stretch[at[1:]] != stretch[at[:-1]]])]
            last[at] = last[at + 1]
            kept = np.ones(len(first), bool)
            kept[at + 1] = False
            first, last, stretch, score = first[kept], last[kept], stretch[kept], score[kept]
            at -= np.arange(len(at))
            for pair in (at, at[at > 0] - 1):
                right = np.minimum(pair + 1, len(first) - 1)
                score[pair] = self._scores(edges, first[pair], last[right], (stretch[pair] == stretch[right]) & (right > pair))
        first, last, stretch = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(first, kind="stable")
        return first[order], last[order], stretch[order]

    def _scores(self, edges: np.ndarray, start: np.ndarray, end: np.ndarray, joins: np.ndarray) -> np.ndarray:
        out = np.full(len(start), -np.inf)
        ids = _found(edges, start[joins], end[joins])
        out[joins] = np.where(ids >= 0, self.score[ids], -np.inf)
        return out

    def _join_long(self, first: np.ndarray, last: np.ndarray, stretch: int, edges: np.ndarray) -> tuple[np.ndarray, ...]:
        count = len(first)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        first, last, alive = first.tolist(), last.tolist(), [True] * count
        scores = self._scores(edges, np.array(first[:-1]), np.array(last[1:]), np.ones(count - 1, bool)).tolist()
        queue = [(-score, i, last[i + 1]) for i, score in enumerate(scores) if score > -np.inf]
        heapq.heapify(queue)
        while queue:
            _, i, end = heapq.heappop(queue)
            j = after[i]
            if not alive[i] or j >= count or last[j] != end:
                continue
            last[i], alive[j], after[i] = end, False, after[j]
            if after[i] < count:
                before[after[i]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else count
                if b < count:
                    at = int(_found(edges, np.array([first[a]]), np.array([last[b]]))[0])
                    if at >= 0:
                        heapq.heappush(queue, (-self.score[at], a, last[b]))
        left = [i for i in range(count) if alive[i]]
        return np.array([first[i] for i in left]), np.array([last[i] for i in left]), np.full(len(left), stretch)


def _suffixes(key: np.ndarray, size: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of a text in the order of what follows them, to ``depth`` bytes, and each
    one's next eight bytes; ``key`` has those for every place."""
    order = np.argsort(key[:size], kind="stable")
    keys = key[order]
    same = np.concatenate([[False], keys[1:] == keys[:-1]])
    for at in range(8, depth, 8):
        tied = np.flatnonzero(same | np.append(same[1:], False))
        if not len(tied):
            break
        group = np.cumsum(~same)[tied]
        following = key[order[tied] + at]
        again = np.lexsort((following, group))
        order[tied] = order[tied[again]]
        following, group = following[again], group[again]
        same[tied] = np.concatenate([[False], (following[1:] == following[:-1]) & (group[1:] == group[:-1])])
    return order, keys


def _found(edges: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The id of the piece from ``start`` to ``end``, or -1."""
    want = (start << 6) | np.minimum(end - start, 63)
    at = np.minimum(np.searchsorted(edges, want << 20), len(edges) - 1)
    return np.where((edges[at] >> 20 == want) & (end - start < 63), edges[at] & ((1 << 20) - 1), -1) if len(edges) else np.full(len(want), -1)


@functools.lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    """The model of a SentencePiece file's bytes; a Python worker keeps the latest."""
    return PieceModel(model)
