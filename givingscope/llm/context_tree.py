"""Context-tree weighting over bytes.

Each byte is eight binary decisions. Every decision has a tree of contexts: the root
knows nothing of what went before, a node at depth ``d`` knows the last ``d`` bytes. A node
estimates the decision from its own counts (Krichevsky-Trofimov), and the prediction mixes
the estimates of all depths by how well each would have coded the training text.

The counts of a finished training text fix that mixture for good, so it is computed once
for each run of a context and the byte after it. Scoring a text is then a lookup of its runs.

A context is a node if it occurs ``LEAST`` times or more, however long the training text
is. Bytes after other contexts count at the longest suffix that is a node, in a leaf of its own.

The tree is worked on in parts. Contexts that share their last ``top_depth + 1`` bytes make
up one part, and a part needs the others only through the sums at the contexts above them all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from givingscope.llm.words import Words, ranges

END = 10
_SPACE = 32
#: A context met only once says no more than the leaf that it would be taken from.
LEAST = 2


def top_depth(depth: int) -> int:
    """Length of the contexts at which the parts of a tree meet."""
    return min(2, depth - 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for ``x >= 0.5``."""
    shift = np.ones_like(x)
    for k in range(6):
        shift *= x + k
    y = x + 6
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(shift)


def _block_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to such decisions."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


@dataclass
class Decisions:
    """One of the eight decisions, after all contexts of one length.

    A key is a context followed by the bits of the byte that are decided already. ``rest`` counts
    what follows longer contexts that are no nodes; ``below`` adds up the weighted log
    probabilities of those that are. Counts have a row for zeros and one for ones.
    """

    keys: np.ndarray
    counts: np.ndarray
    rest: np.ndarray
    below: np.ndarray

    def weigh(self, node: np.ndarray) -> None:
        """Set what each context that is a ``node`` passes up and down."""
        own = _block_probability(*self.counts)
        self.node = node
        self.weighted = np.logaddexp(own, _block_probability(*self.rest) + self.below) - np.log(2)
        self.stays = np.exp(own - np.log(2) - self.weighted)

    def shorter(self, bits: int) -> Decisions:
        """The same decision after contexts without their oldest byte; keys keep ``bits`` bits."""
        keys, self.parent = np.unique(self.keys & np.uint64((1 << bits) - 1), return_inverse=True)
        add = lambda values: np.bincount(self.parent, values, len(keys))
        return Decisions(keys, _each(add, self.counts), _each(add, self.counts * ~self.node), add(self.weighted * self.node))

    def mix(self, above: np.ndarray) -> np.ndarray:
        """Carry the mixture on from the contexts one byte shorter, given for each key.

        Its rows are the probability of a one that is settled so far, the weight left for longer
        contexts, and the probability if no longer context is a node.
        """
        settled, left, ending = above
        settled = settled + left * self.stays * _estimate(self.counts)
        left = left * (1 - self.stays)
        return np.stack([settled, left, np.where(self.node, settled + left * _estimate(self.rest), ending)])


def _each(add, counts: np.ndarray) -> np.ndarray:
    return np.stack([add(row) for row in counts])


def _estimate(counts: np.ndarray) -> np.ndarray:
    return (counts[1] + 0.5) / (counts.sum(axis=0) + 1)


def _climb(lowest: list[Decisions], depth: int, until: int) -> list[list[Decisions]]:
    """For each decision, its levels from ``depth`` up to ``until``; the last is not weighed yet."""
    nodes, climbed = {}, []
    for bit, level in enumerate(lowest):
        levels = [level]
        for d in range(depth, until, -1):
            if not bit:
                nodes[d] = level.keys[level.counts.sum(axis=0) >= LEAST]
            level.weigh(np.isin(level.keys >> np.uint64(bit), nodes[d]))
            level = level.shorter(8 * (d - 1) + bit)
            levels.append(level)
        climbed.append(levels)
    return climbed


def _part(runs: np.ndarray, times: np.ndarray, depth: int) -> tuple[list[list[Decisions]], list[np.ndarray]]:
    """The levels of a part of the tree, and where each run stands in the lowest."""
    lowest, places = [], []
    for bit in range(8):
        keys, place = np.unique(runs >> np.uint64(8 - bit), return_inverse=True)
        one = (runs >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
        counts = np.stack([np.bincount(place, times * which, len(keys)) for which in (~one, one)])
        lowest.append(Decisions(keys, counts, counts, np.zeros(len(keys))))
        places.append(place)
    return _climb(lowest, depth, top_depth(depth)), places


def part_sums(runs: np.ndarray, times: np.ndarray, depth: int) -> list[Decisions]:
    """What a part of the tree adds to the contexts above it, for each decision.

    A run is a number with its latest byte lowest. ``times`` is 0 for runs that are only scored.
    """
    return [levels[-1] for levels in _part(runs, times, depth)[0]]


def fit_top(sums: list[Decisions], depth: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Keys and mixtures of the contexts at which the parts meet, from the sums of all parts.

    Keys ascend, as :func:`score_runs` searches them.
    """
    found = []
    for levels in _climb(sums, top_depth(depth), 0):
        levels[-1].weigh(np.ones(len(levels[-1].keys), bool))
        mixture = levels[-1].mix(np.array([[0.0], [1.0], [0.5]]))
        for level in levels[-2::-1]:
            mixture = level.mix(mixture[:, level.parent])
        found.append((levels[0].keys, mixture))
    return found


def score_runs(runs: np.ndarray, times: np.ndarray, depth: int, top: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Log10 probability of the last byte of each run in a part of the tree."""
    score = np.zeros(len(runs))
    for bit, (levels, place) in enumerate(zip(*_part(runs, times, depth))):
        keys, mixture = top[bit]
        mixture = mixture[:, np.searchsorted(keys, levels[-1].keys)]
        for level in levels[-2::-1]:
            mixture = level.mix(mixture[:, level.parent])
        one = np.clip(mixture[2], 1e-12, 1 - 1e-12)[place]
        score += np.log10(np.where(runs >> np.uint64(7 - bit) & np.uint64(1), one, 1 - one))
    return score


def byte_stream(words: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts as bytes to code, and where each begins.

    A text is its words with one space between and a line end at the close. ``depth`` line
    ends precede it, as the context of its first bytes; they are not coded.
    """
    lengths, counts = words.ends - words.starts + 1, words.counts()
    until = np.concatenate([[0], np.cumsum(lengths)])
    sizes = np.maximum(until[words.first[1:]] - until[words.first[:-1]], 1) + depth
    begins = np.concatenate([[0], np.cumsum(sizes)])
    stream = np.full(begins[-1], END, np.uint8)
    at = np.repeat(begins[:-1] + depth - until[words.first[:-1]], counts) + until[:-1]
    stream[ranges(at, lengths - 1)] = words.data[ranges(words.starts, lengths - 1)]
    closes = np.zeros(len(at), bool)
    closes[words.first[1:][counts > 0] - 1] = True
    stream[(at + lengths - 1)[~closes]] = _SPACE
    return stream, begins


def byte_runs(stream: np.ndarray, begins: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Each coded byte with the ``depth`` bytes before it, and where the runs of each text begin.

    A run is a number with its latest byte lowest.
    """
    runs = stream.astype(np.uint64)
    for back in range(1, depth + 1):
        runs[back:] |= stream[:-back].astype(np.uint64) << np.uint64(8 * back)
    coded = np.ones(len(stream), bool)
    coded[ranges(begins[:-1], np.full(len(begins) - 1, depth))] = False
    return runs[coded], begins - depth * np.arange(len(begins))
