"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Comparing all fingerprints isn't possible, so they meet in buckets. Their 64 bits
are dealt to a few parts, and each part gets a number of bits that may differ in
it. If those numbers, each plus one, add up to one more than the bits that may
differ in all, then two similar fingerprints are within the limit in at least one
part. So each fingerprint looks into the buckets within its limit for each part.

Natural text fills buckets unevenly. Bits that rise and fall together share a
part, and each fingerprint sets its own limits: none where its bucket is crowded,
more where few others are near.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.checkpoints import checkpointed
from rigwatch.llm.components import components
from rigwatch.llm.shingles import PLAIN_BYTES, text_parts

BITS = 64
#: Words of a shingle, and bits in which similar fingerprints may differ.
WIDTH, MOST_BITS = 4, 4
SEED = 42
#: Comparisons that cost as much as one more row in the shuffle.
ROW_COST = 1000
#: Fingerprints that one task compares with as many others at a time.
BLOCK = 8192
#: Crowded buckets whose names are sent to every executor, at some 50 bytes each.
MOST_BROADCAST_BUCKETS = 1_000_000
#: Bits that are counted together when estimating how many fingerprints are near.
_CHUNK = 8


def shingle_hashes(text: bytes, width: int) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``width`` words joined by spaces, in bounded pieces.
    A text of fewer words is one shingle."""
    from xxhash import xxh64_intdigest

    words: list[bytes] = []
    short = True
    for part in text_parts(text.translate(PLAIN_BYTES)):
        words += part.split()
        if len(words) < width:
            continue
        short = False
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        places = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
        yield np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in places], dtype=np.uint64)
        words = words[len(words) - width + 1 :]
    if short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), SEED)], dtype=np.uint64)


def fingerprint(text: bytes, width: int = WIDTH) -> int:
    """The bits that are set in over half the shingle hashes; 0 without words."""
    n, ones = 0, np.zeros(BITS, dtype=np.int64)
    for hashes in shingle_hashes(text, width):
        n += len(hashes)
        ones += bits_of(hashes).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def bits_of(prints: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per fingerprint, lowest bit first."""
    return np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``print`` of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", width) for text in batch.column(1)]
            prints = pa.array(np.array(found, dtype=np.uint64).view(np.int64))
            yield pa.record_batch([batch.column(0), prints], ["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def _summed(prints: DataFrame, count) -> np.ndarray:
    """The sum over all fingerprints of the small array that ``count`` returns for a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(count(batch.column(0).to_numpy().view(np.uint64)) for batch in batches)
        flat = np.ravel(total).astype(np.int64)
        place = np.flatnonzero(flat)
        yield pa.record_batch([pa.array(place), pa.array(flat[place])], ["place", "n"])

    found = prints.select("print").mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    out = np.zeros(count(np.zeros(0, dtype=np.uint64)).shape)
    for place, n in found.collect():
        out.flat[place] = n
    return out


def correlated_order(both: np.ndarray, total: int) -> list[int]:
    """The 64 bits in an order that keeps correlated ones side by side.

    ``both`` holds for each two bits how many fingerprints have both set.
    """
    share = both / max(total, 1)
    mean = np.diag(share)
    spread = np.sqrt(mean * (1 - mean))
    with np.errstate(divide="ignore", invalid="ignore"):
        tie = np.nan_to_num(np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread), posinf=0)
    np.fill_diagonal(tie, 0)
    order = [int(tie.sum(axis=0).argmax())]
    while len(order) < BITS:
        near = tie[order[-_CHUNK:]].sum(axis=0)
        near[order] = -1
        order.append(int(near.argmax()))
    return order


def limits(cost: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row the cheapest limits of its parts, and what they cost.

    ``cost[row, part, k]`` is the cost of letting ``k - 1`` bits differ in a part;
    0 stands for leaving the part out. The ``k`` of a row add up to ``most_bits + 1``.
    """
    rows, parts, _ = cost.shape
    least = np.full((rows, most_bits + 2), np.inf)
    least[:, 0] = 0
    chosen = np.zeros((parts, rows, most_bits + 2), dtype=np.int64)
    for part in range(parts):
        ways = np.full((rows, most_bits + 2, most_bits + 2), np.inf)
        for k in range(most_bits + 2):
            ways[:, k:, k] = least[:, : most_bits + 2 - k] + cost[:, part, k, None]
        chosen[part] = ways.argmin(axis=2)
        least = ways.min(axis=2)
    left, out = np.full(rows, most_bits + 1), np.zeros((rows, parts), dtype=np.int64)
    for part in reversed(range(parts)):
        out[:, part] = chosen[part][np.arange(rows), left]
        left = left - out[:, part]
    return out - 1, least[:, -1]


def _looks(width: int, most_bits: int) -> np.ndarray:
    """Buckets within 0, 1, 2, ... bits of one, in a part of ``width`` bits."""
    ways = [1.0]
    for k in range(1, most_bits + 1):
        ways.append(ways[-1] * max(width - k + 1, 0) / k)
    return np.cumsum(ways)


class Parts:
    """How the bits are dealt to parts, and how crowded the buckets are."""

    def __init__(self, prints: DataFrame, most_bits: int) -> None:
        self.most_bits, self.total = most_bits, prints.count()
        both = _summed(prints, lambda p: (lambda b: b.T @ b)(bits_of(p).astype(np.float64)))
        order = correlated_order(both, self.total)
        self.parts = [part.tolist() for part in np.array_split(order, self._number())]
        self.chunks = [[part[i : i + _CHUNK] for i in range(0, len(part), _CHUNK)] for part in self.parts]
        flat = [chunk for chunks in self.chunks for chunk in chunks]

        def crowds(p: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(v, minlength=1 << _CHUNK) for v in values_of(p, flat)])

        held = _summed(prints, crowds) / max(self.total, 1)
        codes = np.arange(1 << _CHUNK, dtype=np.uint8)
        apart = np.bitwise_count(codes[:, None] ^ codes)
        #: near[chunk, value, d]: share of the fingerprints that differ from the value in d bits.
        self.near = np.stack([held @ (apart == d) for d in range(most_bits + 1)], axis=2)

    def _number(self) -> int:
        """The number of parts that is cheapest if fingerprints were spread evenly."""
        cheapest = {}
        for n in range(1, self.most_bits + 2):
            widths = [len(part) for part in np.array_split(np.arange(BITS), n)]
            looks = np.stack([_looks(w, self.most_bits) for w in widths])
            found = looks * self.total / np.exp2(widths)[:, None]
            cost = np.pad(looks * ROW_COST + found, ((0, 0), (1, 0)))
            cheapest[n] = limits(cost[None], self.most_bits)[1][0]
        return min(cheapest, key=cheapest.get)

    def limits(self, prints: np.ndarray) -> np.ndarray:
        """Bits that may differ in each part, per fingerprint; -1 leaves a part out."""
        at, cost = 0, np.zeros((len(prints), len(self.parts), self.most_bits + 2))
        for i, chunks in enumerate(self.chunks):
            share = np.zeros((len(prints), self.most_bits + 1))
            share[:, 0] = 1
            for value in values_of(prints, chunks):
                step = self.near[at][value]
                share = np.stack(
                    [(share[:, : d + 1] * step[:, d::-1]).sum(axis=1) for d in range(self.most_bits + 1)], axis=1
                )
                at += 1
            looks = _looks(len(self.parts[i]), self.most_bits)
            cost[:, i, 1:] = looks * ROW_COST + np.cumsum(share, axis=1) * self.total
        return limits(cost, self.most_bits)[0]


def values_of(prints: np.ndarray, chunks: list[list[int]]) -> list[np.ndarray]:
    """For each chunk of bits, the number that they form in each fingerprint."""
    bits = bits_of(prints).astype(np.int64)
    return [bits[:, chunk] @ (1 << np.arange(len(chunk))) for chunk in chunks]


def bucket_rows(prints: DataFrame, parts: Parts) -> DataFrame:
    """``part``, ``bucket``, ``print``, ``asks`` and ``held``.

    A fingerprint is held by its own bucket of each part, and asks for those held
    by every bucket within its limit.
    """

    def flips(part: list[int], k: int) -> np.ndarray:
        return np.array([sum(1 << b for b in some) for some in combinations(part, k)], dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            allowed = parts.limits(found)
            for i, part in enumerate(parts.parts):
                own = found & np.bitwise_or.reduce(flips(part, 1))
                yield rows(i, own, found, allowed[:, i] >= 0, True)
                for k in range(1, int(allowed[:, i].max(initial=0)) + 1):
                    far = allowed[:, i] >= k
                    for some in np.array_split(flips(part, k), 1 + len(found) * len(part) ** k // 4_000_000):
                        buckets = np.bitwise_xor.outer(own[far], some).ravel()
                        asking = np.repeat(found[far], len(some))
                        yield rows(i, buckets, asking, np.ones(len(asking), bool), False)

    def rows(part: int, bucket: np.ndarray, prints: np.ndarray, asks: np.ndarray, held: bool) -> pa.RecordBatch:
        columns = [np.full(len(prints), part, np.int32), bucket.view(np.int64), prints.view(np.int64), asks]
        columns.append(np.full(len(prints), held))
        return pa.record_batch([pa.array(c) for c in columns], ["part", "bucket", "print", "asks", "held"])

    return prints.select("print").mapInArrow(run, "part int, bucket long, print long, asks boolean, held boolean")


def joined(a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """``root`` after joining the groups of the nodes ``a[i]`` and ``b[i]``."""
    while True:
        x, y = root[a], root[b]
        new = x != y
        if not new.any():
            return root
        a, b = a[new], b[new]
        root[np.maximum(x[new], y[new])] = np.minimum(x[new], y[new])
        while not np.array_equal(up := root[root], root):
            root = up


def bucket_links(prints: np.ndarray, asks: np.ndarray, held: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is similar in a bucket, fewer than it has rows."""
    asking, found = np.flatnonzero(asks), np.flatnonzero(held)
    root = np.arange(len(prints))
    step = max(1, 4_000_000 // max(len(found), 1))
    for at in range(0, len(asking), step):
        some = asking[at : at + step]
        a, b = np.nonzero(np.bitwise_count(prints[some, None] ^ prints[found]) <= most_bits)
        root = joined(some[a], found[b], root)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved], prints[root[moved]]


def similar(prints: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a`` and ``b`` between distinct fingerprints, enough to connect all
    that are connected by steps of at most ``most_bits`` bits."""
    rows = bucket_rows(prints, Parts(prints, most_bits))
    sizes = rows.groupBy("part", "bucket").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    crowded = checkpointed(sizes.where("blocks > 1"))
    side = F.broadcast(crowded) if crowded.count() <= MOST_BROADCAST_BUCKETS else crowded
    # Those that ask and those that are held are cut into blocks; each two blocks meet in a task.
    own, all_ = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"), F.sequence(F.lit(0), F.col("blocks") - 1)

    def visits(role: str, place) -> Column:
        flags = [F.lit(role == name).alias(name) for name in ("asks", "held")]
        return F.when(F.col(role), F.transform(all_, lambda x: F.struct(*place(x), *flags))).otherwise(F.array())

    crowd = F.concat(
        visits("asks", lambda x: (own.alias("i"), x.alias("j"))),
        visits("held", lambda x: (x.alias("i"), own.alias("j"))),
    )
    alone = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j"), "asks", "held"))
    met = rows.join(side, ["part", "bucket"], "left")
    met = met.select("part", "bucket", "print", F.inline(F.when(F.col("blocks").isNull(), alone).otherwise(crowd)))
    key = ["part", "bucket", "i", "j"]
    met = met.repartition(*key).sortWithinPartitions(*key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left: list[np.ndarray] | None = None
        for batch in batches:
            table = [np.asarray(c.to_numpy(zero_copy_only=False)) for c in batch.columns]
            if left:
                table = [np.concatenate(pair) for pair in zip(left, table, strict=True)]
            new = np.any([np.diff(table[c]) != 0 for c in (0, 1, 3, 4)], axis=0)
            starts = np.concatenate([[0], np.flatnonzero(new) + 1])
            yield linked(table, starts)
            left = [column[starts[-1] :] for column in table]
        if left:
            yield linked(left, np.array([0, len(left[0])]))

    def linked(table: list[np.ndarray], starts: np.ndarray) -> pa.RecordBatch:
        """Links in all buckets that are complete."""
        prints, asks, held = table[2].view(np.uint64), table[5], table[6]
        found = [
            bucket_links(prints[a:b], asks[a:b], held[a:b], most_bits)
            for a, b in zip(starts[:-1], starts[1:], strict=True)
            if b - a > 1
        ]
        ends = [np.concatenate([np.zeros(0, np.uint64), *side]).view(np.int64) for side in zip(*found, strict=True)]
        ends = ends or [np.zeros(0, np.int64)] * 2
        return pa.record_batch([pa.array(e) for e in ends], ["a", "b"])

    return met.mapInArrow(run, "a long, b long").where("a <> b").distinct()


def find_similar(
    docs: DataFrame,
    most_bits: int = MOST_BITS,
    width: int = WIDTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    block: int = BLOCK,
) -> DataFrame:
    """Groups of documents connected by fingerprints that differ in few bits.

    One row per input row: ``id_col``, ``print`` (the fingerprint as a signed 64-bit
    number) and ``component_id`` (smallest id of its group; null if no row of it has
    an id). Texts without words, null ones too, have the fingerprint 0 and are
    linked like any other. Repeated rows have equal results. Other columns are left
    out.
    """
    documents = checkpointed(fingerprints(docs, width, id_col, text_col))
    prints = checkpointed(documents.groupBy("print").agg(F.min("id").alias("first")))
    roots = checkpointed(components(similar(prints, most_bits, block)))
    groups = prints.join(roots, F.col("print") == F.col("node"), "left")
    groups = groups.select("print", "first", F.coalesce("root", "print").alias("root"))
    least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(least, "root").select("print", "component_id")
    return documents.join(groups, "print").select(F.col("id").alias(id_col), "print", "component_id")
