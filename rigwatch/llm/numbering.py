"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time, about.
ROWS_PER_SLICE = 20_000


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... within each group of ``keys``.

    Each group is cut into slices by a hash of ``order``. Slices are numbered
    on their own and shifted by the number of rows in earlier slices, so a
    group that holds most of the table still spreads over many tasks.
    ``keys`` must not be null, and ``rows`` must be stored or deterministic.
    Rows that tie in ``order`` get different numbers, in any order.
    """
    slices = 1 + rows.count() // ROWS_PER_SLICE
    cut = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    place = [*keys, "_slice"]
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        cut.groupBy(*place)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(*place, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    )
    own = F.row_number().over(Window.partitionBy(*place).orderBy(*order))
    return (
        cut.withColumn("_own", own)
        .join(shifts, place)
        .withColumn(name, F.col("_own") - 1 + F.col("_shift"))
        .drop("_slice", "_own", "_shift")
    )
