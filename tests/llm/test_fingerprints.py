"""Groups of similar fingerprints, against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from rigwatch.llm import fingerprints
from tests.llm.plain import lower


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    runs = [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], most: int = 4) -> dict[int, int]:
    """Smallest linked id by id; all pairs are compared."""
    ids = sorted(prints)
    codes = np.array([prints[i] for i in ids], dtype=np.uint64)
    root = {i: i for i in ids}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for at, i in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(codes[at + 1 :] ^ codes[at]) <= most):
            low, high = sorted((top(i), top(ids[at + 1 + int(j)])))
            root[high] = low
    return {i: top(i) for i in ids}


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up sentences: unrelated ones, copies with a word changed, and odd ones."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "té", "Zu") for b in range(60)]
    out: list[str | None] = [None, "", " \n", "one", "One", "two words", "a b c d", "A b\tc  d", "a b c d e"]
    for length in (30, 150, 400):
        base = rng.choices(words, k=length)
        out += [" ".join(base)] * 3
        for _ in range(60):
            changed = list(base)
            changed[rng.randrange(length)] = rng.choice(words)
            out.append(" ".join(changed))
    return out + [" ".join(rng.choices(words, k=rng.randrange(1, 80))) for _ in range(200)]


@pytest.mark.parametrize("block", [8192, 20])
def test_same_groups_as_all_pairs(spark, texts, block):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    got = {r.doc_id: (r.print % 2**64, r.component_id) for r in fingerprints.find_similar(docs, block=block).collect()}
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    linked = groups(prints)
    assert len(set(linked.values())) < len(set(prints.values()))
    assert got == {i: (prints[i], linked[i]) for i in prints}


def test_shared_and_missing_ids_and_no_rows(spark):
    rows = [(None, "same old text"), (7, "same old text"), (7, "same old text"), (None, "alone"), (9, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in fingerprints.find_similar(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 7), (7, 7), (7, 7), (None, None), (9, 4), (4, 4)], key=str)
    assert fingerprints.find_similar(docs.limit(0)).count() == 0


def test_long_text_in_parts():
    text = " ".join(f"w{i % 977}" for i in range(120_000))
    assert fingerprints.fingerprint(text.encode()) == fingerprint(text)


@pytest.mark.parametrize("spread", ["even", "crowded"])
@pytest.mark.parametrize("parts", [1, 2, 3, 4, 5])
def test_limits_leave_out_no_pair(spread, parts):
    """Wherever the differing bits fall, one part has no more of them than its limit."""
    rng = np.random.default_rng(parts)
    cost = np.cumsum(rng.exponential(1 if spread == "even" else [[100], [1], [1], [1], [1]][:parts], (50, parts, 6)), axis=2)
    allowed, total = fingerprints.limits(cost, 4)
    assert (np.sum(allowed + 1, axis=1) == 5).all()
    assert np.allclose(total, np.take_along_axis(cost, allowed[:, :, None] + 1, 2).sum(axis=(1, 2)))
    for _ in range(200):
        apart = rng.multinomial(4, np.ones(parts) / parts)
        assert (apart <= allowed).any(axis=1).all()
