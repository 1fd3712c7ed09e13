"""Cleaned telemetry: single repairs by hand, and the laws of the job on stored tables."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.operators.cleaning import clean_readings
from rigwatch.plans.cleaning import store_clean_telemetry
from rigwatch.schema import RAW_TELEMETRY
from rigwatch.sources.tables import read_hardware_models, table_path

NAN = float("nan")
AT = datetime(2026, 1, 1)


def test_repairs_by_hand(spark):
    good = dict(timestamp=AT, device_id="a", model="Boreal B9", operating_mode="normal", asic_clock_freq_mhz=500.0,
                asic_voltage_mv=330.0, asic_power_w=3000.0, chip_temperature_c=60.0, fan_speed_rpm=4000.0,
                asic_hashrate_th=100.0, error_count=1, ambient_temperature_c=20.0, energy_price_kwh=0.5,
                is_healthy=True, failure_type="none", is_pre_failure=False, hashprice_ph_day=50.0)
    changes = [
        dict(device_id="names", model=" boreal b9\t", operating_mode=" Low_Power\n"),
        dict(device_id="unknown", model=" Other X ", operating_mode="  "),
        dict(device_id="values", asic_clock_freq_mhz=49.0, asic_voltage_mv=600.0, asic_power_w=-1.0,
             chip_temperature_c=151.0, fan_speed_rpm=NAN, asic_hashrate_th=NAN, energy_price_kwh=NAN),
        dict(device_id=None),
        dict(device_id=" \t"),
        # Of three, the second has a null less once NaN is one.
        dict(device_id="twice", fan_speed_rpm=NAN, error_count=2),
        dict(device_id="twice", error_count=3),
        dict(device_id="twice", asic_power_w=None, model=None, error_count=4),
        dict(device_id="twice ", error_count=5),
    ]
    rows = [tuple((good | c)[n] for n in RAW_TELEMETRY.names) + (i,) for i, c in enumerate(changes)]
    readings = spark.createDataFrame(rows, T.StructType([*RAW_TELEMETRY.fields, T.StructField("place", T.IntegerType())]))
    hardware = spark.createDataFrame([("Boreal B9",), (" ",)], "model_name string")
    found = clean_readings(readings, hardware, "place").collect()
    by_device = {r.device_id: r for r in found if r.reason is None}
    assert sorted(by_device) == ["names", "twice", "twice ", "unknown", "values"]
    assert (by_device["names"].model, by_device["names"].operating_mode) == ("Boreal B9", "low_power")
    assert (by_device["unknown"].model, by_device["unknown"].operating_mode) == ("Other X", None)
    blank = {c for c in RAW_TELEMETRY.names if by_device["values"][c] is None}
    assert blank == {"asic_clock_freq_mhz", "asic_power_w", "chip_temperature_c", "fan_speed_rpm", "asic_hashrate_th", "energy_price_kwh"}
    assert by_device["twice"].error_count == 3
    assert Counter(r.reason for r in found if r.reason) == {"no device": 2, "resent": 2}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_laws(spark, data_root, tmp_dir, folder):
    data = os.path.join(data_root, folder)
    hardware, source = read_hardware_models(spark, data), table_path(data, "fleet_telemetry")
    first, second = (os.path.join(tmp_dir, d) for d in ("first", "second"))
    clean = store_clean_telemetry(spark, source, hardware, first)
    aside = spark.read.parquet(os.path.join(first, "set_aside"))
    assert clean.schema == spark.createDataFrame([], RAW_TELEMETRY).schema
    raw = spark.read.parquet(source)
    assert clean.count() + aside.count() == raw.count()
    assert clean.count() == clean.select("device_id", "timestamp").distinct().count()
    # Rows set aside are among those read, as often.
    read = raw.withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    assert aside.drop("reason").exceptAll(read).count() == 0
    again = store_clean_telemetry(spark, os.path.join(first, "telemetry"), hardware, second)
    assert again.exceptAll(clean).count() == 0 and again.count() == clean.count()
