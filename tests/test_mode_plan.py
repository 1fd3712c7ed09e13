"""Planned operating modes against a plain pandas version."""

from __future__ import annotations

import os

import numpy as np
import pytest

from rigwatch.operators.mode_plan import plan_modes
from rigwatch.plans.batch import validated_telemetry
from rigwatch.sources.tables import read_hardware_models, table_path

from .compare import assert_same_rows, spark_rows


def plain_plan(readings, hardware) -> list[tuple]:
    readings["plain"] = readings.model.str.strip().str.lower()
    hardware["plain"] = hardware.model_name.str.strip().str.lower()
    rows = readings[readings.is_valid & readings.device_id.notna()]
    for c in ("asic_clock_freq_mhz", "asic_voltage_mv", "asic_power_w", "asic_hashrate_th"):
        rows = rows[rows[c] > 0]
    rows = rows.merge(hardware, on="plain")
    f, u = rows.asic_clock_freq_mhz / rows.nominal_clock_mhz, rows.asic_voltage_mv / rows.nominal_voltage_mv
    rows = rows.assign(h=rows.asic_hashrate_th / f, p=rows.asic_power_w / (u * u * f))
    devices = rows.groupby("device_id")[["h", "p"]].mean()
    value = readings.hashprice_ph_day.where(readings.hashprice_ph_day > 0)
    minutes = readings.assign(v=value, e=readings.energy_price_kwh).groupby(readings.timestamp.dt.floor("min"))[["e", "v"]].mean()
    hours = minutes.groupby(minutes.index.hour).mean().dropna()
    plan = []
    for hour, (e, v) in hours.iterrows():
        chosen, wishes = {}, []
        for device, (h, p) in devices.iterrows():
            profits = [(v * h * c / 24 - p * w * w * c * e) / 1000 for c, w in ((0, 0), (0.85, 0.92), (1, 1), (1.12, 1.08))]
            best = int(np.argmax(profits[:3]))
            chosen[device] = (("idle", "low_power", "normal")[best], profits[best])
            if profits[3] > profits[best]:
                wishes.append((profits[best] - profits[3], device, profits[3]))
        for _, device, profit in sorted(wishes)[: len(devices) // 5]:
            chosen[device] = ("overclock", profit)
        plan += [(device, hour, *c) for device, c in chosen.items()]
    return plan


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("price", [1.0, 0.02])
def test_plan(spark, data_root, folder, price):
    data = os.path.join(data_root, folder)
    readings = validated_telemetry(spark, table_path(data, "fleet_telemetry"))
    # Cheap energy makes overclocking pay for more devices than may do so.
    readings = readings.withColumn("energy_price_kwh", readings.energy_price_kwh * price)
    hardware = read_hardware_models(spark, data)
    want = plain_plan(readings.toPandas(), hardware.toPandas())
    got = spark_rows(plan_modes(readings, hardware))
    assert_same_rows(got, want, "plan")
    if price < 1:
        assert "overclock" in {r[2] for r in got}
