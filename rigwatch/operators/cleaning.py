"""Repair of raw telemetry: unified names, impossible values blanked, resent readings merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.operators.joins import join_small
from rigwatch.operators.validation import PHYSICAL_BOUNDS
from rigwatch.schema import MEASURES, RAW_COLUMNS

#: Why a reading was set aside.
NO_DEVICE, RESENT = "no device", "resent"


def trimmed(name: str) -> Column:
    """Text without white space around it."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def plain_name(name: str) -> Column:
    """What names that differ in case and outer white space share; null if nothing is left."""
    return F.nullif(F.lower(trimmed(name)), F.lit(""))


def _repaired(readings: DataFrame, hardware: DataFrame) -> DataFrame:
    known = hardware.groupBy(plain_name("model_name").alias("_plain")).agg(F.min("model_name").alias("_name"))
    rows = join_small(readings.withColumn("_plain", plain_name("model")), known.where("_plain IS NOT NULL"), "_plain")
    bounds = {column: (low, high) for _, column, low, high in PHYSICAL_BOUNDS}

    def measure(name: str) -> Column:
        possible = F.col(name).between(*bounds[name]) if name in bounds else F.lit(True)
        return F.when(~F.isnan(name) & possible, F.col(name))

    names = {"operating_mode": plain_name("operating_mode"), "model": F.coalesce("_name", F.nullif(trimmed("model"), F.lit("")))}
    return rows.withColumns({**{name: measure(name) for name in MEASURES}, **names}).drop("_plain", "_name")


def clean_readings(readings: DataFrame, hardware: DataFrame, place: str) -> DataFrame:
    """Every reading repaired, with the values ``read`` and the ``reason`` to set it aside,
    or null. ``place`` names a column that tells all readings apart.

    NaN and values outside their physical bounds become null. The model takes the
    registry's spelling. Readings without a device are set aside. Of those with the same
    device and time, one with the fewest nulls stays, the first by ``place``.
    """
    read = readings.select(*RAW_COLUMNS, F.col(place).alias("_place"), F.struct(*RAW_COLUMNS).alias("read"))
    nulls = sum((F.isnull(c).cast("int") for c in RAW_COLUMNS), F.lit(0))
    rows = _repaired(read, hardware).withColumn("_rank", F.struct(nulls.alias("nulls"), "_place"))
    named = F.coalesce(trimmed("device_id") != "", F.lit(False))
    # Partial counts come first, so a reading resent very often fills no task.
    resent = (
        rows.where(named)
        .groupBy(F.col("device_id").alias("_device"), F.col("timestamp").alias("_time"))
        .agg(F.count(F.lit(1)).alias("_copies"), F.min("_rank").alias("_first"))
        .where("_copies > 1")
    )
    same = (F.col("device_id") == F.col("_device")) & F.col("timestamp").eqNullSafe(F.col("_time"))
    reason = F.when(~named, F.lit(NO_DEVICE)).when(F.col("_rank") != F.col("_first"), F.lit(RESENT))
    return join_small(rows, resent, same).select(*RAW_COLUMNS, "read", reason.alias("reason"))
