"""Patched frame-of-reference blocks: a compact binary form of token ids.

Ids are cut into blocks. A block stores its smallest id and each id's distance from it, in
as many bits as all but its largest tenth need. Distances that need more go to a list of
exceptions. The place where each block's bits begin is indexed, so any run of ids can be
read without the rest.

Layout, little-endian: number of ids (u64); per block the smallest id (u32), the width
(u8), the end of its bits (u64) and of its exceptions (u32); the exceptions' places in their
blocks (u16) and distances (u32); the bits.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
SHARE = 0.9


def encode(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return np.uint64(0).tobytes()
    filled = np.full(blocks * BLOCK, ids[-1], np.uint32)
    filled[: len(ids)] = ids
    filled = filled.reshape(blocks, BLOCK)
    least = filled.min(axis=1)
    distance = filled - least[:, None]
    usual = np.partition(distance, int(SHARE * BLOCK) - 1, axis=1)[:, int(SHARE * BLOCK) - 1]
    width = np.ceil(np.log2(usual.astype(float) + 1)).astype(np.uint8)
    large = distance >= np.left_shift(np.uint64(1), width.astype(np.uint64))[:, None]
    ends = np.cumsum(width.astype(np.uint64) * np.uint64(BLOCK // 8))
    bits = np.zeros(int(ends[-1]), np.uint8)
    for size in np.unique(width[width > 0]):
        own = np.flatnonzero(width == size)
        whole = 16 if size <= 16 else 32
        spread = np.unpackbits(distance[own].astype(f">u{whole // 8}").view(np.uint8).reshape(-1, whole // 8), axis=1)
        packed = np.packbits(spread[:, whole - size :].reshape(len(own), -1), axis=1)
        bits[(ends[own].astype(np.int64) - packed.shape[1])[:, None] + np.arange(packed.shape[1])] = packed
    block, place = np.nonzero(large)
    until = np.cumsum(np.bincount(block, minlength=blocks)).astype(np.uint32)
    parts = [np.uint64(len(ids)), least, width, ends, until, place.astype(np.uint16), distance[large], bits]
    return b"".join(part.tobytes() for part in parts)


def decode(packed: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from place ``start`` up to ``end``, all by default."""
    count = int(np.frombuffer(packed, np.uint64, 1)[0])
    end = count if end is None else min(end, count)
    if start >= end:
        return np.zeros(0, np.uint32)
    blocks, at = -(-count // BLOCK), 8

    def read(kind: type, size: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(packed, kind, size, at)
        at += values.nbytes
        return values

    least, width, ends, until = read(np.uint32, blocks), read(np.uint8, blocks), read(np.uint64, blocks), read(np.uint32, blocks)
    places, distances = read(np.uint16, int(until[-1])), read(np.uint32, int(until[-1]))
    bits = np.frombuffer(packed, np.uint8, -1, at)
    first, last = start // BLOCK, -(-end // BLOCK)
    out = np.zeros((last - first, BLOCK), np.uint32)
    for size in np.unique(width[first:last]):
        own = first + np.flatnonzero(width[first:last] == size)
        if size:
            whole, length = 16 if size <= 16 else 32, int(size) * BLOCK // 8
            stored = bits[(ends[own].astype(np.int64) - length)[:, None] + np.arange(length)]
            spread = np.zeros((len(own) * BLOCK, whole), np.uint8)
            spread[:, whole - size :] = np.unpackbits(stored, axis=1).reshape(-1, size)
            out[own - first] = np.packbits(spread, axis=1).view(f">u{whole // 8}").reshape(-1, BLOCK)
    low = int(until[first - 1]) if first else 0
    exceptions = slice(low, int(until[last - 1]))
    block = np.searchsorted(until, np.arange(exceptions.start, exceptions.stop), "right")
    out[block - first, places[exceptions]] = distances[exceptions]
    out += least[first:last, None]
    return out.ravel()[start - first * BLOCK : end - first * BLOCK]
