"""Word shingles of texts as arrays of 64-bit hashes, and their MinHash bands."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Words of a shingle.
WIDTH = 5
#: Bands and hash values in each. Texts with 85 % of their shingles in common
#: share no band once in 10^8 times, those with 80 % three times in 10^6.
BANDS, ROWS = 32, 5

_random = np.random.Generator(np.random.PCG64(20240607))


def _odd(n: int) -> np.ndarray:
    return _random.integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE_VALUES = _odd(256)
_WORD_FACTORS = _odd(WIDTH + 1)
#: One permutation gives two values of the signature, its minimum and maximum.
_PERMUTATIONS = _odd(BANDS * ROWS // 2)
_BAND_FACTORS = _odd(ROWS)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

#: A-Z to a-z, and all ASCII white space to the space.
PLAIN_BYTES = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
_SLICE = 1 << 18


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int, known: dict[int, np.ndarray]) -> np.ndarray:
    if base not in known or len(known[base]) < n:
        row = np.full(max(n, _SLICE + 1), base, dtype=np.uint64)
        row[0] = 1
        known[base] = np.multiply.accumulate(row)
    return known[base][:n]


def text_parts(text: bytes) -> Iterator[bytes]:
    """The text in parts that end at a space, so that a long one needs no more memory."""
    start = 0
    while len(text) - start > _SLICE:
        cut = text.rfind(b" ", start + 1, start + _SLICE)
        cut = cut if cut > 0 else text.find(b" ", start + _SLICE)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def word_hashes(text: bytes, known: dict[int, np.ndarray]) -> np.ndarray:
    """A hash for each word; ``known`` keeps tables between calls.

    Running sums of byte values times powers give the hash of any stretch of
    text as a difference, so no word is handled on its own.
    """
    out = []
    for part in text_parts(text.translate(PLAIN_BYTES)):
        data = np.frombuffer(part, dtype=np.uint8)
        edges = np.flatnonzero(np.diff(data != 32, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data), known), out=sums[1:])
        back = _powers(_BASE_INVERSE, len(data) + 1, known)
        out.append(_mixed((sums[ends] - sums[starts]) * back[starts]))
    return np.concatenate(out)


def shingle_set(text: bytes, known: dict[int, np.ndarray]) -> np.ndarray:
    """Sorted distinct shingle hashes. A text of fewer words is one shingle, a
    text without words has none."""
    words = word_hashes(text, known)
    n = len(words)
    if n < WIDTH:
        if not n:
            return words
        whole = np.sum(words * _WORD_FACTORS[:n], dtype=np.uint64) + _WORD_FACTORS[WIDTH] * np.uint64(n)
        return _mixed(np.array([whole], dtype=np.uint64))
    total = words[: n - WIDTH + 1] * _WORD_FACTORS[0]
    for i in range(1, WIDTH):
        total += words[i : n - WIDTH + 1 + i] * _WORD_FACTORS[i]
    return np.unique(_mixed(total))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """Min-max signature of a set that isn't empty, as one key per band.

    Under each permutation both the smallest and the largest hash agree for two
    sets with the probability of their similarity.
    """
    low = np.full(len(_PERMUTATIONS), np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(len(_PERMUTATIONS), dtype=np.uint64)
    for at in range(0, len(hashes), 2048):
        shuffled = np.multiply.outer(_PERMUTATIONS, hashes[at : at + 2048])
        np.minimum(low, shuffled.min(axis=1), out=low)
        np.maximum(high, shuffled.max(axis=1), out=high)
    rows = _mixed(np.concatenate([low, high])).reshape(BANDS, ROWS)
    keys = np.sum(rows * _BAND_FACTORS, axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    return _mixed(keys).view(np.int64)
