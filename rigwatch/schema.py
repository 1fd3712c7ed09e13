"""Schemas of the telemetry table at each stage.

Ingestion selects columns by name, so files with extra columns or another
column order load the same way; the stage schemas below are what every
downstream operator can rely on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw telemetry as the collector writes it: name and stored type.
RAW_TELEMETRY = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("operating_mode", T.StringType()),
        T.StructField("asic_clock_freq_mhz", T.FloatType()),
        T.StructField("asic_voltage_mv", T.FloatType()),
        T.StructField("asic_power_w", T.FloatType()),
        T.StructField("chip_temperature_c", T.FloatType()),
        T.StructField("fan_speed_rpm", T.FloatType()),
        T.StructField("asic_hashrate_th", T.FloatType()),
        T.StructField("error_count", T.ShortType()),
        T.StructField("ambient_temperature_c", T.FloatType()),
        T.StructField("energy_price_kwh", T.FloatType()),
        T.StructField("is_healthy", T.BooleanType()),
        T.StructField("failure_type", T.StringType()),
        T.StructField("is_pre_failure", T.BooleanType()),
        T.StructField("hashprice_ph_day", T.FloatType()),
    ]
)

RAW_COLUMNS = tuple(f.name for f in RAW_TELEMETRY.fields)

# Measures widened from float to double on ingest.
MEASURES = (
    "asic_clock_freq_mhz",
    "asic_voltage_mv",
    "asic_power_w",
    "chip_temperature_c",
    "fan_speed_rpm",
    "asic_hashrate_th",
    "ambient_temperature_c",
    "energy_price_kwh",
    "hashprice_ph_day",
)

# Ingested telemetry: the raw columns with doubles and an int error count,
# plus the validity flag.
INGESTED_COLUMNS = RAW_COLUMNS + ("is_valid",)

# Columns added by the feature stage, in output order.
DEVICE_FEATURE_COLUMNS = (
    "temp_mean_5m",
    "power_mean_5m",
    "hashrate_mean_5m",
    "temp_std_5m",
    "power_std_5m",
    "hashrate_std_5m",
    "temp_mean_1h",
    "power_mean_1h",
    "hashrate_mean_1h",
    "temp_std_1h",
    "power_std_1h",
    "voltage_std_1h",
    "dtemp_dt",
    "dpower_dt",
    "dhashrate_dt",
    "actual_efficiency_jth",
    "errors_1h",
    "fan_utilization",
)

FLEET_FEATURE_COLUMNS = (
    "fleet_temp_mean",
    "fleet_temp_std",
    "fleet_hashrate_mean",
    "fleet_efficiency_mean",
    "temp_zscore",
    "hashrate_zscore",
)

FEATURE_COLUMNS = INGESTED_COLUMNS + DEVICE_FEATURE_COLUMNS + FLEET_FEATURE_COLUMNS

KPI_ADDED_COLUMNS = (
    "eta_env",
    "eta_mode",
    "p_cooling_alloc",
    "p_aux",
    "true_efficiency_jth",
    "economic_te",
    "profit_density",
)

KPI_COLUMNS = FEATURE_COLUMNS + KPI_ADDED_COLUMNS
