"""Content-defined anchors of long byte strings.

Every window of ``length`` bytes picks one of the ``length // 2``-byte strings inside it,
by content alone. Two equal windows therefore pick the same string at the same offset, so
texts need comparing only where they picked equal strings.
"""

from __future__ import annotations

import numpy as np

#: Window starts handled at once; bounds the memory that a very long text takes.
BLOCK = 1 << 19

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_rng.integers(1 << 40, 1 << 62)) * 2 + 1
_MIX = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    size = 1 << max(12, (n - 1).bit_length())
    if size not in _powers:
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers.clear()
        _powers[size] = (tables[0], tables[1])
    return _powers[size]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` neighbours."""
    n = len(x)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = x
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


def anchors(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchors of ``data``: (key, context hash, anchor, first, last) arrays.

    ``key`` is the hash of the picked string, which starts at ``anchor``; the windows that
    picked it start at ``first`` to ``last``; the context hash covers all their bytes and
    where the anchor lies in them. Texts shorter than ``length`` have no anchors.
    """
    part = length // 2
    width = length - part + 1
    found = []
    for start in range(0, len(data) - length + 1, BLOCK):
        block = np.frombuffer(data, np.uint8, min(BLOCK + length - 1, len(data) - start), start)
        power, inverse = _power_tables(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[block] * power[: len(block)], out=sums[1:])
        hashes = _mixed((sums[part:] - sums[:-part]) * inverse[: len(block) - part + 1])
        # the upper bits order the strings, the lower ones hold the place: ties go left
        places = np.arange(len(hashes), dtype=np.uint64)
        low = np.uint64((1 << 20) - 1)
        picked = (_sliding_min((hashes & ~low) | places, width) & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, picked[1:] != picked[:-1]])
        last = np.r_[first[1:], len(picked)] - 1
        at = picked[first]
        context = (sums[last + length] - sums[first]) * inverse[first]
        shape = ((last - first) * length + (at - first)).astype(np.uint64)
        context = _mixed(context + _mixed(shape + np.uint64(1)))
        found.append((hashes[at], context, at + start, first + start, last + start))
    if not found:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    return tuple(np.concatenate(x) for x in zip(*found))


def window_hashes(data: bytes, length: int) -> np.ndarray:
    """A hash of each window of ``length`` bytes."""
    block = np.frombuffer(data, np.uint8)
    power, inverse = _power_tables(len(block) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[block] * power[: len(block)])]
    return _mixed((sums[length:] - sums[:-length]) * inverse[: len(block) - length + 1])
