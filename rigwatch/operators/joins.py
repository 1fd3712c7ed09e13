"""Joins against small tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.session import work_dir

# Largest side, in rows and in bytes, that is shipped to every executor. A per-minute
# statistics row is under 100 bytes, so this is about two years of minutes.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def _bytes(name: str, kind: str) -> Column:
    """About what a value takes in memory."""
    if kind.startswith(("array", "map", "struct")):
        return F.coalesce(F.octet_length(F.to_json(name)), F.lit(0)) + 16
    return (F.coalesce(F.octet_length(name), F.lit(0)) if kind == "string" else F.lit(0)) + 16


def join_small(
    fact: DataFrame,
    small: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_ROW_LIMIT,
    max_bytes: int = BROADCAST_BYTE_LIMIT,
) -> DataFrame:
    """Join ``fact`` to ``small``, broadcasting ``small`` only when it is measured to
    hold at most ``max_rows`` rows and ``max_bytes`` bytes; otherwise a shuffle join.

    The small side is written to the checkpoint folder between the two, so it is computed
    once and takes no executor memory afterwards. A cached table would also be found again
    by a later job whose source files have changed since.
    """
    work_dir(small.sparkSession)
    small = small.checkpoint()
    size = sum((_bytes(*column) for column in small.dtypes), F.lit(0))
    rows, size = small.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    if rows <= max_rows and size <= max_bytes:
        return fact.join(F.broadcast(small), on, how)
    return fact.join(small, on, how)
