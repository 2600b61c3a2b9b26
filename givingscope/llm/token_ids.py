"""Encoding texts with a tokenizer file, each distinct piece of text once.

Most tokenizers treat a piece of text the same wherever it stands. For those that
lower-case texts, drop white space and never join letters with punctuation, a text's ids
are the ids of its pieces end to end, so a task encodes each piece when it first meets it.
Texts that hold one of the tokenizer's added tokens, such as ``<|endoftext|>``, are encoded whole.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from givingscope.llm.memory import Remembered
from givingscope.llm.words import Words, ranges, split_words

#: Pieces encoded in one call.
_TOGETHER = 256

_KIND = np.zeros(256, np.uint8)
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = 2


def pieces(column: pa.Array) -> Words:
    """Words of the lower-cased texts, cut between an ASCII letter and a punctuation mark."""
    words = split_words(column, lower=True)
    kinds = _KIND[words.data]
    cuts = np.flatnonzero((kinds[1:] ^ kinds[:-1]) == 3) + 1
    cuts = cuts[~np.isin(cuts, words.offsets, assume_unique=False)] if len(cuts) else cuts
    starts = np.sort(np.concatenate([words.starts, cuts]), kind="stable")
    ends = np.sort(np.concatenate([words.ends, cuts]), kind="stable")
    return Words(words.data, starts, ends, np.searchsorted(starts, words.offsets), words.offsets)


class Encoder:
    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values() if token.content]
        self.added = "|".join(added)
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        one = lambda text: self._whole([text])[0].tolist()
        self.by_piece = one("Ab, c\n(d)") == sum(map(one, ["ab", ",", "c", "(", "d", ")"]), [])
        self.known = Remembered()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has (null: none)."""
        if not self.by_piece:
            found = self._whole([text or "" for text in column.to_pylist()])
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(ids) for ids in found], np.int64)
        if self.added:
            special = pc.fill_null(pc.match_substring_regex(column, self.added, ignore_case=True), False)
            if pc.any(special).as_py():
                return self._with_added(column, special.to_numpy(zero_copy_only=False))
        return self._by_pieces(column)

    def _with_added(self, column: pa.Array, special: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`encode`, where the ``special`` texts hold added tokens."""
        ids, sizes = self._by_pieces(pc.if_else(pa.array(special), pa.scalar("", column.type), column))
        texts = np.split(ids, np.cumsum(sizes)[:-1])
        for i, own in zip(np.flatnonzero(special), self._whole(column.filter(pa.array(special)).to_pylist())):
            texts[i] = own
        return np.concatenate(texts), np.array([len(own) for own in texts], np.int64)

    def _by_pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pieces(column)
        hashes, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        at = self.known.places(hashes, lambda new: self._pieces([words.word(i).decode() for i in first[new]]))
        sizes = self.known.size[at][place]
        totals = np.concatenate([[0], np.cumsum(sizes)])[words.first]
        return self.known.ids[ranges(self.known.begin[at][place], sizes)], np.diff(totals)

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, and how many each has. Pieces of letters alone are encoded many at a time: each is one
        word, and the last id of a word closes it."""
        plain = [i for i, text in enumerate(texts) if text.isalpha()]
        out: list[np.ndarray | None] = [None] * len(texts)
        groups = [plain[k : k + _TOGETHER] for k in range(0, len(plain), _TOGETHER)]
        for group, ids in zip(groups, self._whole([" ".join([texts[i] for i in group]) for group in groups])):
            ends = np.flatnonzero(self.closes[ids]) + 1
            if len(ends) == len(group) and ends[-1] == len(ids):
                for i, own in zip(group, np.split(ids, ends[:-1])):
                    out[i] = own
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._whole([texts[i] for i in rest])):
            out[i] = ids
        return np.concatenate(out), np.array([len(ids) for ids in out], np.int64)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer's JSON definition; a Python worker keeps the latest."""
    return Encoder(definition)
