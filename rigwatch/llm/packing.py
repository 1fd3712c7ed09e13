"""Packing tokenised documents into training sequences of a fixed length.

How pieces go together depends only on how many there are of each length. So
the plan is made from that histogram, which has at most one entry per token of
the sequence length however large the corpus is, and pieces then look up their
places by length and number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.llm.checkpoints import checkpointed
from rigwatch.llm.numbering import numbered
from rigwatch.llm.token_ids import encoder, text_slices

CAPACITY = 2048
#: Token id that ends each document.
END_ID = 0


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids of each document in pieces of at most ``capacity``.

    Columns: ``id_col``, ``piece`` from 0, ``start`` (ids before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit numbers). A document's
    ids end with ``END_ID``; a null or empty text is that id alone. Only longer
    documents are cut, and only their first piece may be shorter than
    ``capacity``. Repeated rows are documents of their own; other columns are
    left out. ``tokenizer`` is the path of a ``tokenizers`` JSON file.
    """
    with open(tokenizer, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"definition": f.read()})
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            for first, texts in text_slices(batch.column(1).to_pylist(), 1_000_000):
                rows, pieces, starts, ids = [], [], [], []
                for i, encoded in enumerate(encoder(shared.value).encode(texts)):
                    encoded += end
                    n = len(encoded) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append(first + i)
                        pieces.append(k)
                        starts.append(a)
                        ids.append(encoded[4 * a : 4 * b])
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(rows, pa.int32())),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["id", "piece", "start", "length", "ids"],
                )

    schema = f"id {kind}, piece int, start long, length long, ids binary"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class Places:
    """Places for pieces of one length: piece number ``first + i`` goes to
    sequence ``sequence + i`` at ``offset``, for ``i`` below ``count``."""

    length: int
    first: int
    count: int
    sequence: int
    offset: int


class _Plan:
    """Open sequences by free space, as runs of sequences filled alike."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.left = dict(counts)
        self.used = dict.fromkeys(counts, 0)
        self.sequences = 0
        self.open: dict[int, list[tuple[int, int]]] = {}
        self.places: list[Places] = []

    def put(self, length: int, sequence: int, count: int, offset: int) -> None:
        self.places.append(Places(length, self.used[length], count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def keep(self, free: int, sequence: int, count: int) -> None:
        if free and count:
            self.open.setdefault(free, []).append((sequence, count))

    def match_large(self, large: list[int]) -> None:
        """Pieces above a third of the capacity: at most two share a sequence,
        each with the longest partner that still fits."""
        for length in large:
            while n := self.left[length]:
                fits = (m for m in large if m + length <= self.capacity and self.left[m])
                partner = next(fits, None)
                if partner is None or (partner == length and n == 1):
                    rest = [m for m in large if m < length and m + length <= self.capacity]
                    partner = next((m for m in rest if self.left[m]), None)
                if partner is None:
                    self.keep(self.capacity - length, start := self.new(n), n)
                    self.put(length, start, n, 0)
                    continue
                pairs = n // 2 if partner == length else min(n, self.left[partner])
                start = self.new(pairs)
                self.put(length, start, pairs, 0)
                self.put(partner, start, pairs, length)
                self.keep(self.capacity - length - partner, start, pairs)

    def fill_gaps(self, small: list[int]) -> None:
        """Smaller pieces, longest first, each into the tightest gap that holds it."""
        for length in small:
            free = length
            while self.left[length]:
                while free <= self.capacity and not self.open.get(free):
                    free += 1
                if free > self.capacity:
                    break
                start, count = self.open[free].pop()
                taken = min(count, self.left[length])
                self.keep(free, start + taken, count - taken)
                self.put(length, start, taken, self.capacity - free)
                self.keep(free - length, start, taken)
                free = min(free, max(free - length, length))
            each = self.capacity // length
            if full := self.left[length] // each:
                start = self.new(full)
                for k in range(each):
                    self.put(length, start, full, k * length)
                self.keep(self.capacity - each * length, start, full)
            if rest := self.left[length]:
                start = self.new(1)
                for k in range(rest):
                    self.put(length, start, 1, k * length)
                self.keep(self.capacity - rest * length, start, 1)


def plan_places(counts: dict[int, int], capacity: int = CAPACITY) -> list[Places]:
    """Places for ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Time and result depend on the number of different lengths, not of pieces.
    """
    plan = _Plan(counts, capacity)
    longest_first = sorted(counts, reverse=True)
    plan.match_large([n for n in longest_first if 3 * n > capacity])
    plan.fill_gaps([n for n in longest_first if 3 * n <= capacity])
    return plan.places


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` up to ``capacity``.

    The pieces of a sequence follow each other from offset 0 without gaps.
    ``order`` names columns that tell pieces apart; rows that tie are placed in
    any order. Other columns are kept. Without rows there are no sequences.
    """
    spark = pieces.sparkSession
    pieces = checkpointed(pieces)
    histogram = pieces.groupBy("length").count().collect()
    places = plan_places({r["length"]: r["count"] for r in histogram}, capacity)
    rows = [(p.length, p.first, p.first + p.count, p.sequence - p.first, p.offset) for p in places]
    schema = "length long, _first long, _end long, _shift long, offset long"
    # Bounded by the number of different lengths, so it fits on every executor.
    table = F.broadcast(spark.createDataFrame(rows, schema))
    number = numbered(pieces, ["length"], order, "_number")
    inside = (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_end"))
    return (
        number.join(table, "length")
        .where(inside)
        .withColumn("sequence_id", F.col("_number") + F.col("_shift"))
        .drop("_first", "_end", "_shift", "_number")
    )
