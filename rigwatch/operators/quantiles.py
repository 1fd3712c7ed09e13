"""Precise quantiles of many values in little memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.session import work_dir

#: A rough quantile is off by at most one in so many rows; its state takes a few kilobytes.
ROUGH = 1_000
PRECISE = 100_000


def quantile(rows: DataFrame, column: str, share: float) -> float | None:
    """The value of ``column`` with a ``share`` of all rows up to it; None without values.

    A precise summary of all values takes megabytes in each task, and one task has to merge
    them all. So rough quantiles give the range that holds the value, and only the values
    in there, under 1 % unless they are equal, are summarised precisely. The column is
    computed once and written to the checkpoint folder, as numbers only.
    """
    work_dir(rows.sparkSession)
    # No filter before this: it would compute the column twice.
    values = rows.select(F.col(column).alias("x")).checkpoint()
    ends = [max(0.0, share - 2 / ROUGH), min(1.0, share + 2 / ROUGH)]
    found = values.agg(F.percentile_approx("x", ends, F.lit(ROUGH)), F.count("x")).first()
    if not found[1]:
        return None
    low, high = map(F.lit, found[0])
    within = F.col("x").between(low, high)
    below, inside = values.agg(F.count_if(F.col("x") < low), F.count_if(within)).first()
    # The middle of the wanted row's part of the range, safe from rounding.
    place = (max(1, math.ceil(share * found[1])) - below - 0.5) / inside
    precise = F.percentile_approx("x", F.lit(place), F.lit(PRECISE))
    return float(values.where(within).agg(precise).first()[0])
