"""Matching tokens of two tokenizers, against a plain version by byte ranges."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rigwatch.llm import alignment
from rigwatch.llm.token_ids import byte_letters

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]


def spans(ids: list[int], names: list[bytes]) -> list[tuple[int, int, int]]:
    out, at = [], 0
    for i, name in zip(ids, names, strict=True):
        out.append((at, at + len(name), i))
        at += len(name)
    return out


def plain(texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    letters, found = byte_letters(), []
    for text in texts:
        want = (" " + (text or "")).encode()
        a = first.encode(want.decode(), add_special_tokens=False).ids
        names_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b = second.encode(text or "")
        pieces = [second.id_to_piece(i) for i in b]
        names_b = [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in zip(b, pieces, strict=True)
        ]
        if not text or b"".join(names_a) != want or b"".join(names_b) != want:
            found.append(([], ""))
            continue
        a, b = spans(a, names_a), spans(b, names_b)
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        groups, at = [], 0
        for end in sorted({x[1] for x in a} & {y[1] for y in b}):
            groups.append("|".join(",".join(str(x[2]) for x in side if at < x[1] <= end) for side in (a, b)))
            at = end
        found.append((links, ";".join(groups), len(a), len(b)))
    counts = Counter(link for links, *_ in found for link in links)
    best: dict[int, int] = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    out = []
    for links, groups, *sizes in found:
        most = sum(counts[link] == best[link[1]] for link in links)
        total = sum(counts[link] for link in links)
        out.append((*(sizes or (0, 0)), len(groups.split(";")) if groups else 0, len(links), most, total, groups))
    return out


@pytest.mark.parametrize("one_in", [alignment.FREQUENT_ONE_IN, 20])
def test_same_links_as_byte_ranges(spark, monkeypatch, one_in):
    """With few pairs known to the workers, the others are looked up through a join."""
    monkeypatch.setattr(alignment, "FREQUENT_ONE_IN", one_in)
    texts = [
        None, "", " ", "a", "The cat sat.", "The cat sat.", "  two  spaces ", "tabs\tand\nlines\r\n", "naïve café 中文 😀",
        "<|endoftext|> and <s> or </s>", "a▁b", "\x00 null", "aaaaaaaaaaaaaaaa aaa", "<0x41>", "unbelievably tokenisation",
        "x = {'k': [1, 22, 333]};", "é   　", "The dog sat on the cat " * 50,
    ]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    rows = alignment.count_pairs(alignment.align(docs, *FILES), *FILES).orderBy("doc_id").collect()
    assert [tuple(r[c] for c in COLUMNS) for r in rows] == plain(texts)


def test_missing_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (5, "one two")], "doc_id long, text string")
    got = alignment.count_pairs(alignment.align(docs, *FILES), *FILES).collect()
    assert sorted(str(r.doc_id) for r in got) == ["5", "None", "None"]
    assert {(r.n_a, r.n_links, r.n_best, r.count_sum) for r in got} == {(2, 2, 2, 6)}
    assert alignment.count_pairs(alignment.align(docs.limit(0), *FILES), *FILES).count() == 0
