"""Removing passages that occur earlier in the corpus, byte by byte.

1. Neighbouring windows of ``WIDTH`` bytes are taken together as stretches with
   one anchor (see ``anchors``). Equal windows have equal anchors, so only
   stretches whose anchor occurs again go on.
2. Of equal stretches all but the earliest are repeated as a whole.
3. Different stretches with one anchor may share windows. Their texts are dealt
   out by anchor, and a suffix array of each share brings equal windows together.
   Where very many stretches have one anchor, digests of their windows do.
4. Each document loses the bytes of its repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.anchors import stretches
from rigwatch.llm.checkpoints import stored
from rigwatch.llm.suffix_array import common_prefixes, suffix_array

WIDTH = 100
#: What tells documents apart: the id, and a hash of the text for ids that repeat.
KEY = ["id", "version"]
#: Bytes that one suffix array covers, about.
SHARE_BYTES = 1_000_000
#: Stretches of one anchor that a suffix array takes; with more, windows are digested.
MOST_STRETCHES = 20_000
#: Documents whose ids are sent to every executor, at 16 bytes each with
#: a hash of the text.
MOST_BROADCAST_IDS = 1_000_000


def _digest(text: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def find_stretches(rows: DataFrame, width: int) -> DataFrame:
    """``anchor``, ``digest``, ``id``, ``version``, ``start`` and ``windows`` of every stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, parts, digests = [], [], []
            for i, text in enumerate(batch.column(2)):
                data = text.as_py() or b""
                if len(data) >= width:
                    found = stretches(np.frombuffer(data, dtype=np.uint8), width)
                    ends = found[1] + found[2] + (width - 1)
                    digests += [_digest(data[a:b]) for a, b in zip(found[1].tolist(), ends.tolist(), strict=True)]
                    owners.append(np.full(len(ends), i))
                    parts.append(found)
            if parts:
                anchors, starts, counts = (np.concatenate(c) for c in zip(*parts, strict=True))
                owner = pa.array(np.concatenate(owners))
                columns = [pa.array(anchors), pa.array(digests, pa.int64())]
                columns += [batch.column(0).take(owner), batch.column(1).take(owner)]
                columns += [pa.array(starts.astype(np.int64)), pa.array(counts.astype(np.int32))]
                yield pa.record_batch(columns, ["anchor", "digest", "id", "version", "start", "windows"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"anchor long, digest long, id {kind}, version long, start long, windows int")


def texts_of(rows: DataFrame, firsts: DataFrame, width: int) -> DataFrame:
    """Adds the ``text`` of each stretch to ``firsts``."""
    ids = firsts.select(*KEY).distinct()
    if ids.count() <= MOST_BROADCAST_IDS:
        # Short ids fit on every executor; then only texts that are needed move.
        rows = rows.join(F.broadcast(ids), KEY, "left_semi")
    places = F.struct(*[c for c in firsts.columns if c not in KEY])
    wanted = firsts.groupBy(*KEY).agg(F.collect_list(places).alias("of"))
    joined = rows.join(wanted, KEY).select(*KEY, "text", F.explode("of").alias("of")).select(*KEY, "of.*", "text")
    part = F.substring("text", (F.col("start") + 1).cast("int"), F.col("windows") + (width - 1))
    return joined.withColumn("text", part).where(F.octet_length("text") == F.col("windows") + (width - 1))


def repeated_windows(text: np.ndarray, begins: np.ndarray, windows: np.ndarray, width: int) -> np.ndarray:
    """Places of windows that also start at an earlier place. ``begins`` and
    ``windows`` say where windows may start."""
    starts = np.zeros(len(text) + 1, dtype=np.int64)
    starts[begins] += 1
    np.subtract.at(starts, begins + windows, 1)
    allowed = np.cumsum(starts[:-1]) > 0
    order = suffix_array(text)
    groups = np.cumsum(common_prefixes(text, order) < width)
    order, groups = order[allowed[order]], groups[allowed[order]]
    heads = np.flatnonzero(np.diff(groups, prepend=-1))
    earliest = np.minimum.reduceat(order, heads) if len(heads) else order
    return np.sort(order[order > np.repeat(earliest, np.diff(np.append(heads, len(order))))])


def shared_inside(texts: DataFrame, width: int) -> DataFrame:
    """Repeated bytes in stretches of one anchor: ``id``, ``version``, ``start`` and ``end``."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = 1 + size // SHARE_BYTES
    dealt = texts.withColumn("share", F.pmod(F.xxhash64("anchor"), F.lit(shares)))
    dealt = dealt.select("share", *KEY, "start", "windows", "text")
    dealt = dealt.repartition(int(min(shares, 100_000)), "share").sortWithinPartitions("share", *KEY, "start")

    def solve(rows: pa.Table) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(rows["text"].to_pylist()), dtype=np.uint8)
        windows, starts = rows["windows"].to_numpy(), rows["start"].to_numpy()
        begins = np.concatenate([[0], np.cumsum(windows[:-1] + (width - 1))]).astype(np.int64)
        found = repeated_windows(data, begins, windows, width)
        heads = np.flatnonzero(np.diff(found, prepend=-2) != 1)
        owner = np.searchsorted(begins, found[heads], side="right") - 1
        first = found[heads] - begins[owner] + starts[owner]
        length = np.diff(np.append(heads, len(found))) + (width - 1)
        columns = [rows[c].take(pa.array(owner)).combine_chunks() for c in KEY]
        columns += [pa.array(first), pa.array(first + length)]
        return pa.RecordBatch.from_arrays(columns, [*KEY, "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            cuts = np.flatnonzero(np.diff(batch["share"].to_numpy())) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                part = batch.slice(a, b - a)
                if held and len(part) and held[-1]["share"][0] != part["share"][0]:
                    yield solve(pa.Table.from_batches(held))
                    held = []
                if len(part):
                    held.append(part)
        if held:
            yield solve(pa.Table.from_batches(held))

    kind = texts.schema["id"].dataType.simpleString()
    return dealt.mapInArrow(run, f"id {kind}, version long, start long, end long")


def shared_by_digest(texts: DataFrame, width: int) -> DataFrame:
    """As ``shared_inside``, for anchors with any number of stretches."""
    place = F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("place")
    window = F.unhex(F.sha2(F.substring("text", F.col("place") + 1, F.lit(width)), 256))
    at = F.struct(*KEY, (F.col("start") + F.col("place")).alias("at")).alias("at")
    windows = texts.select("*", place).select(at, window.alias("window"))
    firsts = windows.groupBy(F.col("window").alias("same")).agg(F.min("at").alias("first"))
    later = windows.join(firsts, F.col("window") == F.col("same")).where("at > first")
    return later.select("at.id", "at.version", F.col("at.at").alias("start"), (F.col("at.at") + width).alias("end"))


def repeated_spans(rows: DataFrame, width: int) -> DataFrame:
    """``id``, ``version``, ``start`` and ``end`` of repeated bytes; spans may overlap."""
    found = find_stretches(rows, width)
    again = found.groupBy(F.col("anchor").alias("shared")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = stored(found.join(again.select("shared"), F.col("anchor") == F.col("shared"), "left_semi"))
    at = F.struct(*KEY, "start")
    classes = stored(repeated.groupBy("anchor", "digest", "windows").agg(F.min(at).alias("first")))
    keys = ["anchor", "digest", "windows"]
    copies = repeated.join(classes, keys).where(at > F.col("first"))
    copies = copies.select(*KEY, "start", (F.col("start") + F.col("windows") + (width - 1)).alias("end"))
    kinds = classes.groupBy(F.col("anchor").alias("of")).agg(F.count(F.lit(1)).alias("kinds"))
    firsts = classes.join(kinds, F.col("anchor") == F.col("of"))
    firsts = firsts.select("anchor", "first.id", "first.version", "first.start", "windows", "kinds")
    texts = stored(texts_of(rows, firsts.where("kinds > 1"), width))
    few = shared_inside(texts.where(F.col("kinds") <= MOST_STRETCHES), width)
    many = shared_by_digest(texts.where(F.col("kinds") > MOST_STRETCHES), width)
    return copies.union(few).union(many)


def remove_repeats(
    docs: DataFrame, width: int = WIDTH, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without the bytes of any ``width``-byte string that starts earlier.

    Earlier is in a document with a smaller id, or before in the same document.
    Strings are judged on the input, never reach over documents, and may overlap.

    One row per input row: ``id_col``, ``n_bytes`` of the UTF-8 text, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the bytes that stay. A null text is
    empty. Rows that repeat an id and text count as one document; different texts
    that share an id are documents of their own, in a fixed order. Rows without an id have no place in the order: they keep their text, and others keep theirs.
    """
    text = F.col(text_col).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("version"), text.alias("text"))
    spans = repeated_spans(rows.where("id is not null"), width)
    by_text = spans.groupBy(*KEY).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = rows.join(by_text, KEY, "left").select("id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column(1), batch.column(2), strict=True):
                data, kept, end, removed, runs = text.as_py() or b"", [], 0, 0, 0
                found = sorted((s["start"], min(s["end"], len(data))) for s in spans.as_py() or ())
                for a, b in found:
                    if a > end or not runs:
                        kept.append(data[end:a])
                        runs += 1
                        end = a
                    removed += max(b - end, 0)
                    end = max(end, b)
                out.append((len(data), removed, runs, b"".join([*kept, data[end:]])))
            columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
            yield pa.record_batch([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.mapInArrow(cut, schema).withColumnRenamed("id", id_col)
