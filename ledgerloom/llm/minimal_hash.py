"""A minimal perfect hash: n distinct keys get the slots 0 to n-1, in about three bits a key.

Each level is a bit array. A key that is alone at its position sets the bit and takes a slot
there; the keys that collide move on to the next, smaller level. A key's slot is the number of
bits set before its own.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = 2  # positions per key of a level
_MAX_LEVELS = 100


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    h = np.full(len(keys), level + 1, dtype=np.uint64)
    for word in keys.T:
        h = (h ^ word) * _ODD
        h ^= h >> np.uint64(29)
    return (h % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays for distinct keys, given as rows of unsigned 64-bit words."""
    levels: list[np.ndarray] = []
    while len(keys):
        if len(levels) == _MAX_LEVELS:
            raise ValueError("the keys are not distinct")
        size = _SPACE * len(keys)
        at = _positions(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Each key's slot. A key that was not built in gets some slot or -1: callers compare the
    key that the slot holds."""
    out = np.full(len(keys), -1, dtype=np.int64)
    left, before = np.arange(len(keys)), 0
    for level, bits in enumerate(levels):
        at = _positions(keys[left], level, len(bits))
        hit = bits[at]
        rank = np.cumsum(bits)
        out[left[hit]] = before + rank[at[hit]] - 1
        left, before = left[~hit], before + int(rank[-1])
    return out


def pack(levels: list[np.ndarray]) -> tuple[list[int], bytes]:
    return [len(x) for x in levels], b"".join(np.packbits(x).tobytes() for x in levels)


def unpack(sizes: list[int], packed: bytes) -> list[np.ndarray]:
    levels, at = [], 0
    for size in sizes:
        width = (size + 7) // 8
        bits = np.unpackbits(np.frombuffer(packed, np.uint8, width, at), count=size)
        levels.append(bits.astype(bool))
        at += width
    return levels
