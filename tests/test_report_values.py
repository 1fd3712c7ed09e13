"""Every fleet report on one small KPI table, with values worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rigwatch.operators import reports

START = datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def kpi(spark):
    def row(device, model, mode, minute, temperature, power, hashrate, errors, te, ete, pd):
        at = START + timedelta(minutes=minute)
        return (device, model, mode, at, temperature, power, hashrate, errors, te, ete, pd, 3000.0, 340.0, 25.0, 0.05)

    return spark.createDataFrame(
        [
            row("a", "m1", "normal", 70, 90.0, 3200.0, 120.0, 20, 34.0, 1.0, 0.0),
            row("a", "m1", "normal", 0, 80.0, 3000.0, 100.0, 10, 30.0, 0.8, 0.2),
            row("b", "m2", "low_power", 5, 70.0, 1000.0, 50.0, 60, 20.0, 0.5, 0.4),
            row("b", "m2", "normal", 65, 72.0, 1200.0, 60.0, 70, None, None, None),
            row("c", "m2", "overclock", 10, 81.0, 4000.0, 200.0, None, 40.0, 1.2, -0.1),
        ],
        "device_id string, model string, operating_mode string, timestamp timestamp, chip_temperature_c double, "
        "asic_power_w double, asic_hashrate_th double, error_count int, true_efficiency_jth double, "
        "economic_te double, profit_density double, fan_speed_rpm double, asic_voltage_mv double, "
        "ambient_temperature_c double, energy_price_kwh double",
    )


def same(df, rows: list[tuple]) -> None:
    """The rows in this order, with floating-point values nearly equal."""
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(rows)
    for g, w in zip(got, rows, strict=True):
        assert g == tuple(pytest.approx(x) if isinstance(x, float) else x for x in w)


def test_fleet_figures(kpi):
    same(reports.kpi_stats(kpi), [(31.0, 20.0, 40.0, 0.875, 0.125)])
    # Means of device means: 110, 50 and 200 TH/s; 32, 20 and 40 J/TH; and so on.
    same(reports.fleet_summary(kpi), [(3, 120.0, 236 / 3, 2700.0, 92 / 3, 2.6 / 3, 2, 1)])
    # Means of readings. Device a had a profitable reading and one at exactly 1.
    same(reports.fleet_overview(kpi), [(3, 117.5, 80.25, 2800.0, 31.0, 0.875, 2, 2)])
    same(reports.mode_distribution(kpi).orderBy("operating_mode"), [("low_power", 1), ("normal", 2), ("overclock", 1)])


def test_trends(kpi):
    later = START + timedelta(hours=1)
    same(reports.hourly_te(kpi), [(START, 30.0), (later, 34.0)])
    same(reports.hourly_ete(kpi), [(START, 2.5 / 3), (later, 1.0)])
    same(reports.device_series(kpi, "a"), [(START, 100.0, 80.0, 3000.0), (START + timedelta(minutes=70), 120.0, 90.0, 3200.0)])
    seen = reports.control_observations(kpi)
    same(seen.limit(1), [("a", START, 100.0, 3000.0, 80.0, 3000.0, 340.0, 10, 25.0, 0.05, 30.0)])
    assert [r.device_id for r in seen.collect()] == ["a", "b", "c", "b", "a"]


def test_rankings(kpi):
    same(
        reports.device_kpi_summary(kpi),
        [
            ("b", "m2", "low_power", 20.0, 0.5, 50.0, 70.0, 60, 1),
            ("a", "m1", "normal", 32.0, 0.9, 110.0, 85.0, 30, 2),
            ("c", "m2", "overclock", 40.0, 1.2, 200.0, 81.0, None, 1),
        ],
    )
    same(reports.most_efficient_devices(kpi, limit=2), [("b", "m2", 20.0), ("a", "m1", 32.0)])
    ranked = reports.rank_hardware_models(kpi).orderBy("pd_rank")
    same(ranked, [("m2", 30.0, 0.85, 0.15, 2, 1), ("m1", 32.0, 0.9, 0.1, 1, 2)])


def test_error_health(kpi, spark):
    health = reports.error_health(kpi).orderBy("device_id")
    same(health, [("a", 15.0, 85.0, 1 - 15 / 65), ("b", 65.0, 71.0, 0.0), ("c", None, 81.0, None)])
    # Below one error on average, the worst device isn't scored 0.
    same(reports.error_health(kpi.where("device_id = 'a'").withColumn("error_count", F.lit(0))), [("a", 0.0, 85.0, 1.0)])
    scores = spark.createDataFrame([(0.0,), (0.049,), (0.05,), (0.999,), (1.0,), (None,)], "health_score double")
    same(reports.health_histogram(scores), [(1, 0.0, 0.05, 2), (2, 0.05, 0.1, 1), (20, 0.95, 1.0, 2)])


def test_risks_and_actions(kpi):
    same(
        reports.devices_at_risk(kpi),
        [("b", "m2", 70.0, 60.0, 20.0), ("a", "m1", 85.0, 15.0, 32.0), ("c", "m2", 81.0, None, 40.0)],
    )
    assert [r.device_id for r in reports.devices_at_risk(kpi, limit=1).collect()] == ["b"]
    alerts = reports.at_risk_alerts(kpi).select("device_id", "action", "reason").orderBy("device_id")
    same(
        alerts,
        [("a", "underclock", "thermal_throttle"), ("b", "investigate", "high_error_rate"), ("c", "underclock", "thermal_throttle")],
    )
    same(
        reports.maintenance_actions(kpi),
        [("a", "m1", "Normal operation", 85.0), ("c", "m2", "Normal operation", 81.0), ("b", "m2", "Check hardware", 71.0)],
    )


@pytest.mark.parametrize(
    ("temperature", "errors", "at_risk", "action"),
    [(80.0, 50, False, "Check hardware"), (80.1, 0, True, "Normal operation"), (60.0, 51, True, "Check hardware"),
     (85.1, 90, True, "Review cooling"), (60.0, 30, False, "Normal operation")],
)
def test_thresholds(kpi, temperature, errors, at_risk, action):
    one = kpi.where("device_id = 'c'").withColumns({"chip_temperature_c": F.lit(temperature), "error_count": F.lit(errors)})
    assert reports.devices_at_risk(one).count() == at_risk
    assert reports.maintenance_actions(one).first().action == action
