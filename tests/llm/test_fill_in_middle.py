"""Texts rearranged for filling in the middle, against a plain version."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rigwatch.llm import fill_in_middle
from rigwatch.llm.fill_in_middle import CutPlaces


def plain(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, out = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return n, form, len(p), len(m), out


def test_texts_of_many_kinds(spark):
    texts = [
        None, "", "word", "two words", "  ", "<P>marked", "ends in <", "S>starts so", "é😀ab 中文 c\n\n",
        "a" * 70_000, "ab, " * 40_000, "1" * 65_536, "1" * 65_535 + "b" * 3, "x <M", "▁\x00 a",
    ]
    rows = [(i, t) for i, t in enumerate(texts * 12)] + [(None, "no id here"), (None, "no id here"), (3, "two words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("output", F.lit("taken name"))
    got = fill_in_middle.rearrange(docs)
    again = fill_in_middle.restored(F.col("output"), F.col("form")).alias("again")
    got = sorted(got.select("*", again).collect(), key=str)
    want = sorted(((i, *plain(i, t), t or "") for i, t in rows), key=lambda r: str(r))
    assert sorted(map(tuple, got), key=str) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_no_rows(spark):
    assert fill_in_middle.rearrange(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("text", ["", "a", "ab cd", "a" * 200_000, "a1" * 100_000, "abcdefghijkl " * 20_000, "é" * 70_000])
def test_every_cut_place(text):
    ends = np.cumsum([0] + [len(u) for u in re.findall(r"[A-Za-z]+|[^A-Za-z]", text)]).tolist()
    places = CutPlaces(text)
    assert len(places) == len(ends)
    some = {0, len(ends) - 1, *range(0, len(ends), 997)}
    assert [places[k] for k in sorted(some)] == [ends[k] for k in sorted(some)]


def test_compressed_forms():
    # Long words, digits, and a mix of both end up in the three forms.
    forms = {CutPlaces(t).stretches[0][1] for t in ("a" * 9 + " " + "b" * 70_000, "1" * 70_000, "abcdefghi " * 9_000, "ab1" * 30_000)}
    assert forms == {"runs", "offsets", "bitmap"}
