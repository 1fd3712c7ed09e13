"""Reproducible samples of an exact size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.session import work_dir

#: Bits of the hash that rows are counted by; at most 65,536 counts.
_BITS = 16


def hash_sample(rows: DataFrame, n: int, seed: int = 0, total: int | None = None) -> DataFrame:
    """min(``n``, rows) rows without replacement, the same for the same rows and
    seed whatever the partitioning.

    Rows rank by a seeded hash of their content, then by the content. Counts per
    slice of the hash range show where the ``n``-th row lies, so the scan passes on
    little more than ``n`` rows in all, however many tasks there are.

    With their ``total`` number, rows that are costly to make are made only once: those in
    the part of the hash range where twice ``n`` are expected go to the checkpoint folder.
    """
    columns = [F.col(c) for c in rows.columns]
    ranked = rows.withColumn("_rank", F.xxhash64(F.lit(int(seed)), *columns))
    order = [F.col("_rank"), *(c.asc_nulls_first() for c in columns)]
    if total and total > 2 * n:
        work_dir(rows.sparkSession)
        near = ranked.where(F.col("_rank") < F.lit(2**65 * int(n) // total - 2**63)).checkpoint()
        # Repeated rows share a hash, so there may be fewer.
        if near.count() >= n:
            return near.orderBy(*order).limit(int(n)).drop("_rank")
    piece = F.shiftright("_rank", 64 - _BITS)
    counts = sorted((r["piece"], r["count"]) for r in ranked.groupBy(piece.alias("piece")).count().collect())
    total, last = 0, None
    for last, count in counts:
        total += count
        if total >= n:
            break
    near = ranked.where(piece <= F.lit(last)) if last is not None else ranked
    return near.orderBy(*order).limit(int(n)).drop("_rank")
