"""Words under a rule of the caller's own for which bytes belong to a word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from givingscope.llm.words import Words, text_bytes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += ord("a") - ord("A")

#: Digits, letters and every character beyond ASCII; A to Z are lower-cased before.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = ALPHANUMERIC[ord("a") : ord("z") + 1] = ALPHANUMERIC[128:] = True


def lettered_words(column: pa.Array | pa.ChunkedArray, letters: np.ndarray) -> Words:
    """The longest runs of bytes with ``letters[byte]`` in each text, A to Z as a to z."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    inner = np.concatenate([[False], letters[data], [False]])
    # Where a text begins, a word ends and another may start.
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inner[1:] & (~inner[:-1] | cut))
    ends = np.flatnonzero(inner[:-1] & (~inner[1:] | cut))
    return Words(data, starts, ends, np.searchsorted(starts, offsets), offsets)
