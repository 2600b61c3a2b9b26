"""Product quantisation of unit vectors with coarse inverted lists.

A vector belongs to the list of its nearest coarse centre. What is left of it after the
centre is cut into subspaces, and each part is stored as the number of the nearest code
word. The distance of a whole vector to a stored one is then a sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SUBSPACES, WORDS, ROUNDS = 8, 256, 8


def _centres(rows: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Centres of clusters of the rows (k-means)."""
    count = min(count, len(rows))
    centres = rows[np.random.default_rng(seed).choice(len(rows), count, replace=False)]
    for _ in range(ROUNDS):
        own = nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        sizes = np.bincount(own, minlength=count)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances."""
    both = (rows**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return np.maximum(both - 2 * rows @ centres.T, 0)


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _distances(rows, centres).argmin(axis=1)


@dataclass
class Quantiser:
    coarse: np.ndarray
    words: list[np.ndarray]

    @staticmethod
    def fit(sample: np.ndarray, lists: int) -> Quantiser:
        """Learn centres and code words from unit vectors, at least one."""
        coarse = _centres(sample, lists, 0)
        rest = sample - coarse[nearest(sample, coarse)]
        parts = np.array_split(rest, min(SUBSPACES, rest.shape[1]), axis=1)
        return Quantiser(coarse, [_centres(part, WORDS, 1 + k) for k, part in enumerate(parts)])

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rows, len(self.words), axis=1)

    def encode(self, rows: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in the lists ``own``, and how far each is from what its codes say."""
        rest = self.parts(rows - self.coarse[own])
        codes = np.stack([nearest(part, words) for part, words in zip(rest, self.words)], axis=1)
        error = sum(((part - words[codes[:, k]]) ** 2).sum(axis=1) for k, (part, words) in enumerate(zip(rest, self.words)))
        return codes.astype(np.uint8), np.sqrt(error)

    def visits(self, rows: np.ndarray, reach: float) -> np.ndarray:
        """Which lists to search for each vector: its own, and all whose border is in reach."""
        distances = _distances(rows, self.coarse)
        own = distances.argmin(axis=1)
        apart = np.sqrt(_distances(self.coarse, self.coarse))[own]
        border = (distances - distances[np.arange(len(rows)), own][:, None]) / np.maximum(2 * apart, 1e-12)
        near = border <= reach
        near[np.arange(len(rows)), own] = True
        return near

    def borders(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How far each pair's vectors are from the border between their lists, the nearer of both; 0 within a list."""
        of_left, of_right = self.coarse[nearest(left, self.coarse)], self.coarse[nearest(right, self.coarse)]
        apart = np.maximum(2 * np.linalg.norm(of_left - of_right, axis=1), 1e-12)
        beyond = lambda rows, own, other: (((rows - other) ** 2).sum(axis=1) - ((rows - own) ** 2).sum(axis=1)) / apart
        return np.minimum(beyond(left, of_left, of_right), beyond(right, of_right, of_left))

    def stored_distances(self, rows: np.ndarray, of_list: int, codes: np.ndarray) -> np.ndarray:
        """Distance of each vector to each one stored in a list, as far as its codes tell."""
        tables = [_distances(part, words) for part, words in zip(self.parts(rows - self.coarse[of_list]), self.words)]
        return np.sqrt(sum(table[:, codes[:, k]] for k, table in enumerate(tables)))
