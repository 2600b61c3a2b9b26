"""Hashed word n-gram logistic regression, trained by follow-the-regularised-leader.

The features of a text are its words, its pairs of words, and runs of one to three word
shapes (``Word,`` is ``Aa,``), each hashed to one of ``2 ** bits`` places. A feature's value is the
square root of its share of all features of the text, so every text has length one and
long texts count no more than short ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from givingscope.llm.words import Words, inside, mix64, ranges, run_hashes

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


def shapes(words: Words) -> Words:
    """Words of character kinds in place of characters, each run of one kind written once."""
    kinds = _SHAPE[words.data]
    new = np.ones(len(kinds), bool)
    new[1:] = kinds[1:] != kinds[:-1]
    new[words.starts] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return Words(kinds[new], kept[words.starts], kept[words.ends], words.first, kept[words.offsets])


def features(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all texts: index and value of each, and where each text's begin."""
    texts = len(words.first) - 1
    plain, shape = words.hashes(), shapes(words).hashes()
    text_of = words.text_of_word()
    found, owner = [], []
    for kind, (hashes, length) in enumerate([(plain, 1), (plain, 2), (shape, 1), (shape, 2), (shape, 3)]):
        at = inside(words.first, length)
        runs = run_hashes(hashes, length)[at]
        found.append(mix64(runs + np.uint64(kind)) >> np.uint64(64 - bits))
        owner.append(text_of[at])
    keys = (np.concatenate(owner).astype(np.uint64) << np.uint64(bits)) | np.concatenate(found)
    keys, times = np.unique(keys, return_counts=True)
    owners = (keys >> np.uint64(bits)).astype(np.int64)
    begins = np.searchsorted(owners, np.arange(texts + 1))
    totals = np.bincount(owners, times, texts)
    return (keys & np.uint64((1 << bits) - 1)).astype(np.int64), np.sqrt(times / totals[owners]), begins


@dataclass
class Leader:
    """Follow-the-regularised-leader (proximal) training state of a logistic regression.

    ``alpha`` and ``beta`` set each feature's learning rate, ``l1`` and ``l2`` the penalties. The
    last weight is that of a feature all texts have.
    """

    bits: int
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.02
    z: np.ndarray = field(init=False)
    n: np.ndarray = field(init=False)

    def __post_init__(self):
        self.z = np.zeros((1 << self.bits) + 1)
        self.n = np.zeros((1 << self.bits) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        pull = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, pull / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, index: np.ndarray, value: np.ndarray, label: float, importance: float = 1.0) -> None:
        """Learn one text, given its distinct features."""
        index, value = np.append(index, len(self.z) - 1), np.append(value, 1.0)
        weights, seen = self.weights(index), self.n[index]
        error = probability(weights @ value) - label
        gradient = importance * error * value
        more = seen + gradient**2
        self.z[index] += gradient - (np.sqrt(more) - np.sqrt(seen)) / self.alpha * weights
        self.n[index] = more


def probability(margin: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


def score(words: Words, weights: np.ndarray, most_words: int = 1 << 18) -> np.ndarray:
    """Probability of label 1 for each text: its sparse product with the weights."""
    bits = (len(weights) - 1).bit_length() - 1
    out = np.empty(len(words.first) - 1)
    lo = 0
    while lo < len(out):
        hi = max(lo + 1, int(np.searchsorted(words.first, words.first[lo] + most_words, "right")) - 1)
        index, value, begins = features(_texts(words, lo, hi), bits)
        sums = np.concatenate([[0.0], np.cumsum(weights[index] * value)])
        out[lo:hi] = probability(sums[begins[1:]] - sums[begins[:-1]] + weights[-1])
        lo = hi
    return out


def _texts(words: Words, lo: int, hi: int) -> Words:
    """The texts from ``lo`` up to ``hi`` alone."""
    at, own = words.offsets[lo], slice(words.first[lo], words.first[hi])
    return Words(
        words.data[at : words.offsets[hi]],
        words.starts[own] - at,
        words.ends[own] - at,
        words.first[lo : hi + 1] - words.first[lo],
        words.offsets[lo : hi + 1] - at,
    )
