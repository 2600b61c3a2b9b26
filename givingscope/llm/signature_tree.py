"""Signature trees: finding sets that may overlap enough, by bitmaps and sizes.

Each set has a bitmap with a bit for the hash of each of its elements. Up to ``FANOUT`` sets
share a node, up to ``FANOUT`` nodes the next, and so on. A node holds the OR of the bitmaps
below it and the range of their sizes. Two nodes are looked into only if a set below one
could overlap with a set below the other as much as the wanted similarity takes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from givingscope.llm.groups import join_labels
from givingscope.llm.words import ranges

FANOUT = 8
_AT_ONCE = 1 << 16


@dataclass
class _Level:
    """Nodes of one height: bitmap, sizes, and the most elements that share bits with others."""

    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    shared: np.ndarray
    first: np.ndarray
    count: np.ndarray


def _levels(group: np.ndarray, size: np.ndarray, bits: np.ndarray) -> list[_Level]:
    none = np.zeros(len(size), np.int64)
    levels = [_Level(bits, size, size, size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), none, none)]
    while True:
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        place = np.arange(len(group)) - np.repeat(starts, np.diff(np.append(starts, len(group))))
        first = np.flatnonzero(place % FANOUT == 0)
        below = levels[-1]
        levels.append(
            _Level(
                np.bitwise_or.reduceat(below.bits, first),
                np.minimum.reduceat(below.least, first),
                np.maximum.reduceat(below.most, first),
                np.maximum.reduceat(below.shared, first),
                first,
                np.diff(np.append(first, len(group))),
            )
        )
        if len(first) == len(starts):
            return levels
        group = group[first]


def _may_link(level: _Level, x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set below ``x`` and one below ``y`` may have the wanted Jaccard similarity."""
    fits = (100 * level.most[x] >= percent * level.least[y]) & (100 * level.most[y] >= percent * level.least[x])
    at = np.flatnonzero(fits)
    x, y = x[at], y[at]
    # Equal elements have equal bits, and a set has at most ``shared`` elements more than bits.
    common = np.bitwise_count(level.bits[x] & level.bits[y]).sum(axis=1, dtype=np.int64)
    overlap = common + np.minimum(level.shared[x], level.shared[y])
    fits[at] = (100 + percent) * overlap >= percent * (level.least[x] + level.least[y])
    return fits


def possible_links(group: np.ndarray, size: np.ndarray, bits: np.ndarray, percent: int) -> np.ndarray:
    """Components of the sets of each group under links that the bitmaps leave possible.

    The sets must be in the order of their groups, and best of their sizes within a group.
    Returns the first set of each one's component. No two sets of a group with a Jaccard
    similarity of ``percent`` or more are in different components.
    """
    levels = _levels(group, size, bits)
    labels = np.arange(len(size))
    tops = np.arange(len(levels[-1].least))
    open_pairs = [(len(levels) - 1, tops, tops)]
    while open_pairs:
        height, x, y = open_pairs.pop()
        if len(x) > _AT_ONCE // FANOUT**2 and height:
            half = len(x) // 2
            open_pairs += [(height, x[half:], y[half:]), (height, x[:half], y[:half])]
            continue
        if not height:
            labels = join_labels(labels, x, y)
            continue
        level, below = levels[height], levels[height - 1]
        pairs = level.count[x] * level.count[y]
        at = ranges(np.zeros(len(x), np.int64), pairs)
        width = np.repeat(level.count[y], pairs)
        left = np.repeat(level.first[x], pairs) + at // width
        right = np.repeat(level.first[y], pairs) + at % width
        new = left < right if height == 1 else left <= right
        if height == 1:
            new &= labels[left] != labels[right]
        left, right = left[new], right[new]
        fits = _may_link(below, left, right, percent)
        open_pairs.append((height - 1, left[fits], right[fits]))
    return labels
