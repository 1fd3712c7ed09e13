"""Plain Python versions of the operators, one document at a time, to compare with."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def quality(text: str | None) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen, inside = Counter(windows), set()
    for i, window in enumerate(windows):
        if seen[window] > 1:
            inside.update(range(i, i + 8))
    n = len(words)
    return (
        n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(inside), n < 20 or 100 * len(inside) > 30 * n,
    )


def known_secrets(text: str | None) -> str:
    """Places of the known kinds, as kind:start:end."""
    kinds = {
        "assign": (
            r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
            r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            1, 8,
        ),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(kinds.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m[group]) >= least:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def exact_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """keep_id, group_size, kept and text_sha256 by id."""
    groups = defaultdict(set)
    for i, text in rows:
        groups[lower(text or "")].add(i)
    return {i: (max(g), len(g), i == max(g), sha256(t)) for t, g in groups.items() for i in g}


def base_notices(text: str | None) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    places, labels = [], set()
    for phrase, label in phrases.items():
        parts = phrase.split()
        for i in range(len(words) - len(parts) + 1):
            if words[i : i + len(parts)] == parts:
                places.append(i)
                labels.add(label)
    return (
        len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
    )


def shingles(text: str | None) -> set[tuple]:
    words = WORD.findall(lower(text or ""))
    if 0 < len(words) < 5:
        return {tuple(words)}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def near_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id, by id; all pairs are compared."""
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    by_shingle = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            by_shingle[x].append(i)
    shared = Counter((a, b) for g in by_shingle.values() for a in g for b in g if a < b)
    for (a, b), n in shared.items():
        if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


def repeats(rows: list[tuple[int, str | None]], width: int) -> dict[int, tuple]:
    """n_bytes, n_removed, n_spans and kept_sha256 by id."""
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - width + 1):
            part = data[at : at + width]
            if part in seen:
                removed[at : at + width] = b"\1" * width
            seen.add(part)
        kept = bytes(b for b, gone in zip(data, removed, strict=True) if not gone)
        spans = len(re.findall(b"\1+", removed))
        out[i] = (len(data), sum(removed), spans, hashlib.sha256(kept).hexdigest())
    return out


def archive(rows: list[tuple[int, str | None]]) -> dict[int, tuple]:
    """payload_bytes, payload_digest, record_type and refers_to by id."""
    first: dict[str, int] = {}
    for i, html in sorted(rows):
        first.setdefault(html or "", i)
    out = {}
    for i, html in rows:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = first[html or ""] != i
        out[i] = (len(data), digest, "revisit" if again else "response", first[html or ""] if again else None)
    return out
