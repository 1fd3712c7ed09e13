"""Anchors of text windows: places by which equal windows find each other.

The anchor of a window is the first of the short strings inside it with the
smallest hash.
Equal windows have equal anchors, and neighbouring windows mostly share theirs,
so a text has far fewer anchors than windows.
"""

from __future__ import annotations

import numpy as np

#: Bytes of the short strings.
GRAM = 32
#: Windows that are looked at together. Places within them fit in the low bits of
#: a hash, next to enough high bits to order the hashes.
PART = 1 << 20
_PLACE = np.uint64((1 << 24) - 1)

_random = np.random.Generator(np.random.PCG64(987654321))
_BYTE_VALUES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: One factor per doubling, from one byte to ``GRAM``.
_FACTORS = _random.integers(0, 2**63, GRAM.bit_length() - 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``GRAM`` bytes from each place on, by doubling."""
    hashes, width = _BYTE_VALUES[data], 1
    for factor in _FACTORS:
        hashes = hashes[:-width] * factor + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes * _FACTORS[0]


def smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each place on, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def stretches(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``width`` bytes with their anchor in one place: the
    anchors' hashes, the first windows and the numbers of windows."""
    out = []
    for at in range(0, len(data) - width + 1, PART):
        hashes = gram_hashes(data[at : at + PART + width - 1])
        placed = hashes & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        least = smallest_within(placed, width - GRAM + 1)
        starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        anchors = hashes[(least[starts] & _PLACE).astype(np.int64)].view(np.int64)
        out.append((anchors, starts + at, np.diff(starts, append=len(least))))
    anchors, starts, counts = zip(*out, strict=True)
    return np.concatenate(anchors), np.concatenate(starts), np.concatenate(counts)
