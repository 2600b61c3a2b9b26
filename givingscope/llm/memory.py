"""What a Python worker remembers of the pieces of text that it has encoded."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Pieces remembered at most; then the memory starts anew.
MOST = 1_000_000


class Remembered:
    """Token ids by the hash of a piece of text."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.hashes, self.begin, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def places(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Where the ids of the given distinct pieces stand: places in ``begin`` and ``size``.

        ``encode`` gets the numbers of the pieces not known yet, and returns their ids end to
        end and how many each has.
        """
        if len(self.hashes) > MOST:
            self.forget()
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        new = np.flatnonzero(self.hashes[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if not len(new):
            return at
        ids, sizes = encode(new)
        both = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(both, kind="stable")
        self.hashes = both[order]
        self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(sizes) - sizes])[order]
        self.size = np.concatenate([self.size, sizes])[order]
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        return np.searchsorted(self.hashes, hashes)
