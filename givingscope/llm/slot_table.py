"""A minimal perfect hash over the digests of tree nodes, and sums along the tree.

Each digest has its own slot below the number of digests, so that what is known of a node
stands in flat arrays. The slots keep their digests, which tells members from others.
"""

from __future__ import annotations

import numpy as np

from givingscope.llm.words import mix64


def _hash(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = mix64(np.array([level + 1], np.uint64))
    return (mix64(digests[:, 0] + seed) ^ digests[:, 1]) % np.uint64(size)


class SlotTable:
    """Slots of distinct digests, given as two 64-bit numbers each.

    At each level the digests that hash to a place of their own get it. Those that collide
    leave the place empty and go on to the next level.
    """

    def __init__(self, digests: np.ndarray):
        self.ranks: list[np.ndarray] = []
        self.digests = np.zeros_like(digests)
        done, rest = 0, digests
        while len(rest):
            at = _hash(rest, len(self.ranks), 2 * len(rest))
            alone = np.bincount(at.astype(np.int64), minlength=2 * len(rest)) == 1
            # Where a place is taken, its slot; elsewhere -1.
            self.ranks.append(np.where(alone, done + np.cumsum(alone) - 1, -1))
            slots = self.ranks[-1][at.astype(np.int64)]
            self.digests[slots[slots >= 0]] = rest[slots >= 0]
            done += int(alone.sum())
            rest = rest[slots < 0]

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not in the table."""
        found = np.full(len(digests), -1)
        for level, ranks in enumerate(self.ranks):
            open_ = np.flatnonzero(found < 0)
            found[open_] = ranks[_hash(digests[open_], level, len(ranks)).astype(np.int64)]
        known = found >= 0
        known[known] = (self.digests[found[known]] == digests[known]).all(axis=1)
        return np.where(known, found, -1)


def add_to_parents(parent: np.ndarray, depth: np.ndarray, *values: np.ndarray) -> None:
    """Add each slot's values to those of its parent, the deepest slots first; -1 is no parent."""
    order = np.argsort(-depth, kind="stable")
    order = order[parent[order] >= 0]
    cuts = np.flatnonzero(np.diff(depth[order])) + 1
    for level in np.split(order, cuts):
        for value in values:
            np.add.at(value, parent[level], value[level])
