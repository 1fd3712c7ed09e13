"""Licence notices and identifier tags in documents.

An Aho-Corasick automaton over the words of a text finds notice phrases and
``SPDX-License-Identifier`` tags in one pass. The expression after a tag, with
AND, OR, WITH and parentheses, is parsed by the shunting-yard method and scored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, with their labels.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Further phrases of licence notices.
NOTICE_PHRASES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
    "unlicense": "unlicense",
}
TAG = "spdx license identifier"
#: How freely text under a licence may be used, by label or start of an
#: identifier; the longest match counts. Unknown licences get UNKNOWN.
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0, "0bsd": 1.0,
    "mit": 0.9, "apache": 0.9, "bsd": 0.9, "isc": 0.9, "cc-by": 0.8,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5,
    "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.2, "reserved": 0.0,
}
UNKNOWN = 0.3
#: Identifiers without a digit or hyphen that FREEDOM doesn't list.
PLAIN_IDENTIFIERS = {
    "beerware", "curl", "ftl", "hpnd", "icu", "json", "libpng", "ncsa", "openssl", "postgresql",
    "python", "ruby", "sleepycat", "vim", "w3c", "wtfpl", "zlib",
}
#: Score of a document without any notice.
SILENT = 0.5

#: Words are runs of ASCII letters, digits and all bytes beyond ASCII, so UTF-8
#: text can be cut as bytes: each other byte becomes a space.
_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_EXPRESSION = re.compile(rb"\(|\)|[A-Za-z0-9][A-Za-z0-9.+-]*")
_TAG = re.compile(rb"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_BINDING = {"or": 1, "and": 2, "with": 3}


def freedom(licence: str) -> float:
    name = licence.lower()
    known = [k for k in FREEDOM if name == k or name.startswith((k + "-", k + "+"))]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN


def is_identifier(word: str) -> bool:
    """Whether a word after AND, OR or WITH goes on with the expression, and isn't
    ordinary text."""
    return word in FREEDOM or word in PLAIN_IDENTIFIERS or re.fullmatch(r"[a-z.]*[0-9+-].*", word) is not None


def evaluate(expression: bytes) -> tuple[list[str], float] | None:
    """Licences named in an expression, lower-case, and its freedom: the freest of
    OR, the strictest of AND; an exception after WITH frees a licence halfway.

    Reading stops where the expression ends and other text begins, such as at an
    AND that no licence follows. None if there is no complete expression.
    """
    values: list[float] = []
    waiting: list[str] = []
    names: list[str] = []

    def apply() -> None:
        b, a = values.pop(), values.pop()
        kind = waiting.pop()
        values.append(max(a, b) if kind == "or" else min(a, b) if kind == "and" else (a + 1) / 2)

    operand_next = True
    words = [match[0].decode().lower() for match in _EXPRESSION.finditer(expression)]
    for i, word in enumerate(words):
        if word == "(" and operand_next:
            waiting.append(word)
        elif word == ")" and not operand_next and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif word in _BINDING and not operand_next:
            following = words[i + 1] if i + 1 < len(words) else ""
            if following != "(" and not is_identifier(following):
                break
            while waiting and _BINDING.get(waiting[-1], 0) >= _BINDING[word]:
                apply()
            waiting.append(word)
            operand_next = True
        elif operand_next and word not in "()" and word not in _BINDING:
            if not (waiting and waiting[-1] == "with"):
                names.append(word)
            values.append(freedom(word))
            operand_next = False
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return names, values[0]


@dataclass
class Notices:
    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float


class NoticeFinder:
    """The automaton. Its alphabet is bytes, one letter each."""

    def __init__(self) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for phrase, label in (NOTICE_PHRASES | BASE_PHRASES | {TAG: ""}).items():
            self.automaton.add_word(f" {phrase} ", (phrase, label))
        self.automaton.make_automaton()

    def find(self, text: bytes) -> Notices:
        plain = text.translate(_BYTES)
        words = plain.split()
        line = b" " + b" ".join(words) + b" "
        places, base, labels, tagged = [], set(), set(), False
        for end, (phrase, label) in self.automaton.iter(line.decode("latin-1")):
            if phrase == TAG:
                tagged = True
                continue
            labels.add(label)
            if phrase in BASE_PHRASES:
                base.add(label)
                places.append(end - len(phrase) - 1)
        first = last = None
        if places:
            first, last = line.count(b" ", 0, min(places)), line.count(b" ", 0, max(places))
        scores = [freedom(label) for label in labels]
        for tag in _TAG.finditer(text) if tagged else ():
            if found := evaluate(tag[1]):
                labels.update(found[0])
                scores.append(found[1])
        return Notices(
            len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)),
            min(scores, default=SILENT),
        )


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in every whole text.

    One row per input row: ``id_col``, ``n_words``, ``n_base`` (places of the base
    phrases), ``first_word`` and ``last_word`` (word numbers of their first and
    last start, or null), ``base_labels``, ``labels`` (notices and tags too; both
    distinct, sorted, comma-joined) and ``score``, the freedom of the strictest
    notice from 0 to 1. Null and empty texts have no words and no labels. Repeated
    rows stay, other columns are left out.
    """
    fields = [
        ("n_words", "long"), ("n_base", "long"), ("first_word", "long"), ("last_word", "long"),
        ("base_labels", "string"), ("labels", "string"), ("score", "double"),
    ]
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder()
        for batch in batches:
            found = [finder.find(text.as_py() or b"") for text in batch.column(1)]
            columns = [pa.array([getattr(n, f) for n in found], kinds[k]) for f, k in fields]
            yield pa.record_batch([batch.column(0), *columns], ["id", *(f for f, _ in fields)])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = ", ".join([f"id {kind}", *(f"{f} {k}" for f, k in fields)])
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
