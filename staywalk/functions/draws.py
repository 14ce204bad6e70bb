"""The draws of :func:`staywalk.functions.columns.seeded_draw` for numpy arrays.

``xxhash64`` hashes its arguments one after the other, each with the hash of those before as its seed.
"""

from __future__ import annotations

import numpy as np

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)
_START = np.array([42], np.uint64)
_UNIT_BITS = 53


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _finish(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _P2
    x = (x ^ (x >> np.uint64(29))) * _P3
    return x ^ (x >> np.uint64(32))


def hash_int(value: np.ndarray | int, seed: np.ndarray) -> np.ndarray:
    """The hash of non-negative integers below 2^31."""
    x = (seed + (_P5 + np.uint64(4))) ^ (np.asarray(value).astype(np.uint64) * _P1)
    return _finish(_turn(x, 23) * _P2 + _P3)


def hash_long(value: np.ndarray, seed: np.ndarray) -> np.ndarray:
    x = (seed + (_P5 + np.uint64(8))) ^ (_turn(value * _P2, 31) * _P1)
    return _finish(_turn(x, 27) * _P1 + _P4)


def draw_state(keys: np.ndarray) -> np.ndarray:
    """What the draws of seed 0 and each of the 64-bit ``keys`` have in common."""
    return hash_long(keys, hash_int(0, _START))


def draw(state: np.ndarray, number: int, total: np.ndarray) -> np.ndarray:
    """Each key's draw of that ``number``, uniform in [0, total)."""
    unit = (hash_int(number, state) & np.uint64((1 << _UNIT_BITS) - 1)).astype(np.float64) / (1 << _UNIT_BITS)
    return np.minimum((unit * total).astype(np.int64), total - 1)
