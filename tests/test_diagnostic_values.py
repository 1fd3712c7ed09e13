"""Diagnostics and model inputs on a few readings, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from rigwatch.config import SENSORS
from rigwatch.ml import failure_risk
from rigwatch.ml.failure_risk import FailureRisk, fit_failure_risk
from rigwatch.ml.health_models import HealthModels, model_inputs_frame
from rigwatch.operators import diagnostics, model_inputs
from rigwatch.operators.sequence import SequenceLayout
from rigwatch.plans import jobs, model_jobs

from .test_operators import T0, frame, reading


@pytest.fixture(scope="module")
def models(spark):
    return spark.createDataFrame(
        [("S21", 100.0, 3000.0, 300.0, 500.0, 3, 100), ("none", 100.0, 3000.0, 300.0, 500.0, 0, 100)],
        "model_name string, hashrate_th double, power_watts double, nominal_voltage_mv double, "
        "nominal_clock_mhz double, num_hashboards int, chips_per_board int",
    )


def values(df) -> list[tuple]:
    return [tuple(r)[2:] for r in df.orderBy("timestamp").collect()]


def test_registry_figures(models):
    rows = diagnostics.hardware_specs(models).orderBy(F.desc("total_chips")).collect()
    assert [(r.total_chips, r.hashrate_per_chip_th, r.power_per_chip_w) for r in rows] == [
        (300, pytest.approx(1 / 3), 10.0), (0, None, None)
    ]


def test_tariff_at_the_edges_of_its_bands(spark):
    prices = {"00:00": 0.04, "06:59": 0.04, "07:00": 0.05, "13:59": 0.05, "14:00": 0.07, "20:00": 0.07, "20:01": 0.05,
              "22:00": 0.05, "22:01": 0.04}
    minutes = [int(t[:2]) * 60 + int(t[3:]) for t in prices]
    priced = diagnostics.apply_tariff(frame(spark, [reading(m) for m in minutes]))
    assert [v[0] for v in values(priced)] == list(prices.values())


def test_residuals(spark, models):
    hot = {"asic_clock_freq_mhz": 550.0, "asic_voltage_mv": 330.0, "asic_power_w": 4000.0, "asic_hashrate_th": 60.0}
    rows = [reading(0, chip_temperature_c=88.0, **hot), reading(1, chip_temperature_c=98.0, **hot), reading(2, model="x")]
    got = values(diagnostics.spec_residuals(frame(spark, rows), models))
    # Power 3000 * 1.1^2 * 1.1; hashrate 100 * 1.1, halved at 88 degrees and at its floor of 0.3 at 98.
    assert got[0] == pytest.approx((3993.0, 55.0, 7.0, 5.0)) and got[1] == pytest.approx((3993.0, 33.0, 7.0, 27.0))
    assert got[2] == (None,) * 4
    first = reading(0, chip_temperature_c=70.0, fan_speed_rpm=3000.0)
    second = reading(1, chip_temperature_c=68.0, fan_speed_rpm=2500.0, ambient_temperature_c=20.0, asic_power_w=1500.0)
    got = values(diagnostics.thermal_residuals(frame(spark, [first, second]), models))
    # 0.9 * 70 + 0.1 * (20 + 25 - 7.5) degrees; 3000 - 7 * 100 rpm.
    assert got == [(None, 2500.0, None, 500.0), pytest.approx((66.75, 2300.0, 1.25, 200.0))]


def test_operating_reward(spark):
    rows = [reading(i, asic_hashrate_th=100.0, asic_power_w=3000.0, energy_price_kwh=0.05, chip_temperature_c=t)
            for i, t in enumerate((78.0, 80.0))]
    # 5 dollars of revenue, 3.6 of energy, one per degree above 78.
    assert [v[0] for v in values(diagnostics.operating_reward(frame(spark, rows)))] == pytest.approx([1.4, -0.6])


def signatures(spark, **last) -> tuple[bool, bool, bool]:
    """Flags of the last of 65 readings; ``last`` gives five values of a column."""
    rows = [
        reading(i, **{"asic_voltage_mv": 340.0 + (-1) ** i} | {name: five[i - 60] for name, five in last.items() if i >= 60})
        for i in range(65)
    ]
    return values(diagnostics.failure_signatures(frame(spark, rows)))[-1]


def test_failure_signatures(spark):
    nan = math.nan
    assert signatures(spark) == (False, False, False)
    assert signatures(spark, chip_temperature_c=[65.4, 65.8, 66.2, 66.6, 67.0]) == (True, False, False)
    assert signatures(spark, chip_temperature_c=[65.4, 65.8, 66.2, 66.6, 66.8]) == (False, False, False)
    assert signatures(spark, asic_hashrate_th=[169.0] * 5) == (False, True, False)
    assert signatures(spark, asic_hashrate_th=[171.0] * 5) == (False, False, False)
    assert signatures(spark, asic_hashrate_th=[169.0] * 5, asic_power_w=[3200.0] * 5) == (False, False, False)
    assert signatures(spark, asic_voltage_mv=[337.0, 343.0, 337.0, 343.0, 337.0]) == (False, False, True)
    # A missing number is no sign of a failure, and hides none.
    assert signatures(spark, asic_voltage_mv=[339.0, 341.0, nan, 341.0, 339.0]) == (False, False, False)
    assert signatures(spark, asic_voltage_mv=[337.0, 343.0, nan, 343.0, 337.0]) == (False, False, True)
    assert signatures(spark, asic_hashrate_th=[169.0, 169.0, nan, 169.0, 169.0]) == (False, True, False)


def test_classifier_features(spark):
    rows = [reading(0, asic_power_w=3000.0), reading(1, asic_power_w=9.0, is_valid=False), reading(2, asic_power_w=3300.0)]
    first, second = (v[0] for v in values(model_inputs.classifier_features(frame(spark, rows))))
    at = SENSORS.index("asic_power_w")
    assert [first[at + 7 * i] for i in range(4)] == [3000.0, 0.0, 3000.0, 0.0]
    assert [second[at + 7 * i] for i in range(4)] == pytest.approx([3300.0, 300.0, 3150.0, 300 / 2**0.5])


@pytest.mark.parametrize("chunk_rows", [1_000_000, 60])
def test_invalid_readings_change_no_other_input(spark, chunk_rows):
    """Models see the same history of a valid reading, whatever invalid ones lie between."""
    rows = [reading(i, asic_power_w=3000.0 + i % 7, chip_temperature_c=60.0 + i % 5) for i in range(150)]
    bad = [reading(i, asic_power_w=-1.0, chip_temperature_c=255.0, fan_speed_rpm=1.0, is_valid=False) for i in (3, 59, 60, 61, 120)]
    stats = {f"{f}_{s}": v for s in SENSORS for f, v in (("mean", 50.0), ("std", 10.0))}

    def inputs(some) -> dict:
        found = model_inputs_frame(frame(spark, some), stats, SequenceLayout(chunk_rows=chunk_rows)).collect()
        return {(r.timestamp, r.is_valid): (r.window, r.features) for r in found}

    clean, mixed = inputs(rows), inputs(rows + bad)
    assert {k: v for k, v in mixed.items() if k[1]} == clean
    window, features = mixed[T0 + dt.timedelta(minutes=120), False]
    # Valid history up to the reading, then the invalid reading itself.
    before = clean[T0 + dt.timedelta(minutes=120), True]
    assert len(window) == 7 * 48 and features[:7] != before[1][:7]
    assert window[:-7] in (before[0][7:], clean[T0 + dt.timedelta(minutes=119), True][0][7:])


def test_features_of_training_and_scoring_agree(spark):
    rows = frame(spark, [reading(i, asic_power_w=3000.0 + i * i % 11, error_count=i % 3) for i in range(12)])
    trained = [v[0] for v in values(model_inputs.classifier_features(rows))]
    scored = [r.features for r in model_inputs_frame(rows, None).orderBy("timestamp").collect()]
    assert all(a == pytest.approx(b, abs=1e-9) for a, b in zip(trained, scored, strict=True))


def test_failure_risk(spark, tmp_dir):
    """Made-up devices: before a failure, the first feature is high more often."""
    rows = [(f"d{d}", [float((i * 7 + d) % 10 + 4 * (i % 5 == 0)), 1.0, math.nan], int(i % 5 == 0)) for d in range(8) for i in range(50)]
    data = spark.createDataFrame(rows, "device_id string, features array<double>, label int")
    model = fit_failure_risk(data)
    model.save(spark, tmp_dir)
    again = FailureRisk.load(spark, tmp_dir)
    assert again == model
    risks = data.groupBy("label").agg(F.avg(again.risk(F.col("features"))).alias("risk")).orderBy("label").collect()
    assert risks[0].risk < 0.2 < risks[1].risk
    assert data.agg(F.avg(again.risk(F.col("features")))).first()[0] == pytest.approx(0.2, abs=0.01)
    one = fit_failure_risk(data.where("label = 1"))
    assert data.select(one.risk(F.col("features")).alias("r")).distinct().collect()[0].r == 1.0
    assert fit_failure_risk(data.limit(0)) is None and FailureRisk.load(spark, f"{tmp_dir}/none") is None


@pytest.fixture()
def fleet(spark, tmp_dir, monkeypatch):
    """A folder with two devices' readings, and no trained models."""
    rows = [reading(i, device_id=d, chip_temperature_c=t) for i in range(3) for d, t in (("a", 60.0), ("b", 96.0))]
    rows.append(reading(3, device_id="b", chip_temperature_c=96.0, is_healthy=False, failure_type="thermal"))
    frame(spark, rows).drop("is_valid").write.parquet(f"{tmp_dir}/fleet_telemetry.parquet")
    untrained = HealthModels(None, None, None, None)
    fitted = []
    monkeypatch.setattr(model_jobs, "train_bundle", lambda *a, **k: fitted.append(1) or untrained)
    return tmp_dir, fitted


def test_jobs_without_models(spark, fleet):
    folder, _ = fleet
    documents = {r.device_id: json.loads(r.document) for r in model_jobs.status_documents(spark, folder).collect()}
    assert set(documents) == {"a", "b"} and documents["a"]["health"]["status"] == "unknown"
    assert documents["b"]["ts"] == "2024-01-01T00:03:00.000000" and documents["b"]["kpis"]["temp_c"] == 96.0
    assert documents["b"]["recommendation"] == {"action": "underclock", "reason": "thermal_throttle", "advisory": True}
    commands = model_jobs.health_driven_commands(spark, folder).collect()
    assert {(r.device_id, r.action_type) for r in commands if r.device_id == "b"} == {("b", "shutdown")}
    assert len(commands) == 7
    kept = model_jobs.quarantine_anomalies(spark, folder).collect()
    assert len(kept) == 7 and not any(r.quarantined for r in kept)
    overall = model_jobs.model_metrics(spark, folder).collect()
    assert all(r.accuracy == (0.0 if r.label == 1 else 1.0) for r in overall if r.label is not None)


def test_models_are_fitted_again_after_changes(spark, fleet):
    folder, fitted = fleet
    model_jobs.trained_models(spark, folder)
    model_jobs.trained_models(spark, folder)
    assert len(fitted) == 1
    model_jobs.train_models(spark, folder)
    assert len(fitted) == 2
    frame(spark, [reading(9)]).drop("is_valid").write.mode("append").parquet(f"{folder}/fleet_telemetry.parquet")
    model_jobs.trained_models(spark, folder)
    assert len(fitted) == 3


def test_upcoming_failures(spark, fleet):
    """Device b has no valid reading; device a fails within a day of all of its own."""
    folder, _ = fleet
    schema = "event_id long, device_id string, failure_type string, onset_at timestamp, reported_at timestamp, source string, note string"
    failed = T0 + dt.timedelta(hours=2)
    rows = [(1, "a", "thermal", failed, failed, "auto", None), (2, "b", None, None, failed, "auto", None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/failure_events.parquet")
    labels = [(r.device_id, r.label) for r in jobs.pre_failure_training_set(spark, folder).collect()]
    assert labels == [("a", 1)] * 3
    risks = [tuple(r) for r in model_jobs.predict_upcoming_failure(spark, folder).collect()]
    assert risks == [("a", T0 + dt.timedelta(minutes=2), 1.0)]


def test_fits_of_failure_risk_need_no_second_copy_in_memory(spark, monkeypatch):
    levels, fit = [], failure_risk._fit

    def noted(rows, *args, **options):
        levels.append(rows.storageLevel)
        return fit(rows, *args, **options)

    monkeypatch.setattr(failure_risk, "_fit", noted)
    rows = [(f"d{i % 4}", [float(i)], i // 4 % 2) for i in range(40)]
    rows = spark.createDataFrame(rows, "device_id string, features array<double>, label int")
    assert failure_risk.fit_failure_risk(rows) is not None
    assert levels[0].useDisk and not levels[0].useMemory
