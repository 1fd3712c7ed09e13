"""Reading validity: the implausibility flag, bound checks and the count report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.config import DEFAULTS, FleetSettings

# Inclusive physical bounds checked per reading: name, column, low, high.
PHYSICAL_BOUNDS = (
    ("clock", "asic_clock_freq_mhz", 50.0, 1000.0),
    ("voltage", "asic_voltage_mv", 100.0, 600.0),
    ("temperature", "chip_temperature_c", -10.0, 150.0),
    ("hashrate", "asic_hashrate_th", 0.0, 600.0),
    ("power", "asic_power_w", 0.0, 10000.0),
)

# Fields every reading must carry.
REQUIRED_FIELDS = (
    "timestamp",
    "device_id",
    "model",
    "operating_mode",
    "asic_clock_freq_mhz",
    "asic_voltage_mv",
    "chip_temperature_c",
    "asic_hashrate_th",
    "asic_power_w",
    "fan_speed_rpm",
    "error_count",
)


def invalid_condition(settings: FleetSettings = DEFAULTS) -> Column:
    """True for readings no working device can produce.

    Spark orders NaN above every number, so a NaN temperature counts as too
    hot while NaN power or hashrate passes; a null field passes every test.
    """
    t = F.col("chip_temperature_c")
    return (
        (t > settings.temp_emergency)
        | (t < settings.temp_floor)
        | (F.col("asic_power_w") <= 0)
        | (F.col("asic_hashrate_th") < 0)
    )


def flag_invalid(df: DataFrame, settings: FleetSettings = DEFAULTS) -> DataFrame:
    """Clear ``is_valid`` on implausible readings; rows are never dropped."""
    return df.withColumn(
        "is_valid", F.when(invalid_condition(settings), F.lit(False)).otherwise(F.col("is_valid"))
    )


def violations_expr() -> Column:
    """Names of broken bounds, in bound order, then ``missing_fields``.

    ``between`` is null for a null measure and false for NaN, so both break
    their bound.
    """
    checks = [
        F.when(F.col(column).between(lo, hi), F.lit(None)).otherwise(F.lit(name))
        for name, column, lo, hi in PHYSICAL_BOUNDS
    ]
    any_missing = F.lit(False)
    for field in REQUIRED_FIELDS:
        any_missing = any_missing | F.col(field).isNull()
    checks.append(F.when(any_missing, F.lit("missing_fields")))
    return F.array_compact(F.array(*checks))


def check_physical_bounds(df: DataFrame) -> DataFrame:
    """Add ``violations`` (array of strings) without touching ``is_valid``."""
    return df.withColumn("violations", violations_expr())


def validation_report(df: DataFrame) -> DataFrame:
    """One row of counts: total, valid, invalid and the valid share (0 when empty)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("is_valid")).alias("valid_records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
    )
    return counts.withColumn(
        "validation_rate",
        F.when(
            F.col("total_records") > 0, F.col("valid_records") / F.col("total_records")
        ).otherwise(F.lit(0.0)),
    )
