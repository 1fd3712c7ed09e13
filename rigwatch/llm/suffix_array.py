"""Suffix arrays by induced sorting, and longest common prefixes, with numpy.

A suffix is S-type if it is smaller than the one after it, else L-type. An
S-type suffix after an L-type one is leftmost-smaller. Once those are in order,
one pass over the letters puts the L-type suffixes in place and another one the
S-type suffixes; each pass handles all suffixes of a letter at once.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is S-type. The last one is L-type."""
    change = np.sign(np.diff(text.astype(np.int16), append=-1))
    decided = np.flatnonzero(change)
    return change[decided[np.searchsorted(decided, np.arange(len(text)))]] > 0


def _deal(found: np.ndarray, text: np.ndarray, lists: list[list[np.ndarray]]) -> None:
    """Append suffixes to the lists of their first letters, in order."""
    letters = text[found]
    order = np.argsort(letters, kind="stable")
    cuts = np.flatnonzero(np.diff(letters[order])) + 1
    for part in np.split(found[order], cuts) if len(found) else ():
        lists[text[part[0]]].append(part)


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.int64)


def _sweep(
    text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], first: np.ndarray, letters: range
) -> list[np.ndarray]:
    """Put the suffixes that are ``wanted`` in order, per first letter.

    Each suffix in place puts the one before it, if wanted, next into its
    letter's list. ``seeds`` follow a letter's own list; ``first`` comes before all.
    """
    lists: list[list[np.ndarray]] = [[] for _ in range(256)]
    for i in first:
        lists[text[i]].append(np.array([i]))
    done: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * 256
    for letter in letters:
        wave, own, others = _joined(lists[letter]), [], []
        while len(wave):
            own.append(wave)
            before = wave[wave > 0] - 1
            before = before[wanted[before]]
            again = text[before] == letter
            others.append(before[~again])
            wave = before[again]
        seed = seeds[letter]
        before = seed[seed > 0] - 1
        others.append(before[wanted[before]])
        done[letter] = _joined(own)
        _deal(_joined(others), text, lists)
    return done


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> list[np.ndarray]:
    """All suffixes per first letter, from ``leftmost`` in their order."""
    seeds: list[list[np.ndarray]] = [[] for _ in range(256)]
    _deal(leftmost, text, seeds)
    last = np.array([len(text) - 1])
    larger = _sweep(text, ~smaller, [_joined(s) for s in seeds], last, range(256))
    falling = _sweep(text, smaller, [part[::-1] for part in larger], last[:0], range(255, -1, -1))
    return [np.concatenate([a, b[::-1]]) for a, b in zip(larger, falling, strict=True)]


def _names(text: np.ndarray, smaller: np.ndarray, places: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Numbers for the substrings between ``places``, equal for equal ones, in text
    order. ``order`` has the places sorted by substring."""
    end = np.append(places[1:], len(text) - 1)
    length = np.zeros(len(text), dtype=np.int64)
    length[places] = end - places + 1
    a, b = order[:-1], order[1:]
    differ = length[a] != length[b]
    open_ = np.flatnonzero(~differ)
    step = 0
    while len(open_):
        x, y = a[open_] + step, b[open_] + step
        unlike = (text[x] != text[y]) | (smaller[x] != smaller[y])
        differ[open_[unlike]] = True
        step += 1
        open_ = open_[~unlike & (length[a[open_]] > step)]
    names = np.zeros(len(text), dtype=np.int64)
    names[order[1:]] = np.cumsum(differ)
    return names[places]


def _ranked(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string of numbers, comparing twice as many
    numbers in each round until no two suffixes tie."""
    rank, reach, n = names, 1, len(names)
    while True:
        later = np.zeros(n, dtype=np.int64)
        later[: max(n - reach, 0)] = rank[reach:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        reach *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of a byte array in lexicographic order."""
    if not len(text):
        return np.empty(0, dtype=np.int64)
    smaller = _smaller_than_next(text)
    places = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(places) > 1:
        is_place = np.zeros(len(text), dtype=bool)
        is_place[places] = True
        rough = np.concatenate(_induced(text, smaller, places))
        places = places[_ranked(_names(text, smaller, places, rough[is_place[rough]]))]
    return np.concatenate(_induced(text, smaller, places))


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in
    ``order``, by place in ``order``.

    In text order, a suffix shares one byte less than the suffix before it unless
    the bytes to their left differ. Only those are compared byte by byte.
    """
    n = len(text)
    if not n:
        return order
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    here = np.arange(n)
    fresh = (here == 0) | (before <= 0) | (text[here - 1] != text[np.maximum(before, 1) - 1])
    fresh[1:] |= before[:-1] < 0
    fresh = np.flatnonzero(fresh)
    shared = np.zeros(len(fresh), dtype=np.int64)
    open_ = np.flatnonzero(before[fresh] >= 0)
    while len(open_):
        a, b = fresh[open_] + shared[open_], before[fresh[open_]] + shared[open_]
        inside = np.maximum(a, b) < n
        open_, a, b = open_[inside], a[inside], b[inside]
        open_ = open_[text[a] == text[b]]
        shared[open_] += 1
    last = np.searchsorted(fresh, here, side="right") - 1
    return np.maximum(shared[last] - (here - fresh[last]), 0)[order]
