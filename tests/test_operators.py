"""Known values and edge cases on small tables built here."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.config import FleetSettings
from rigwatch.operators import diagnostics, features, model_inputs, reports
from rigwatch.operators.kpi import compute_kpis
from rigwatch.operators.sequence import SequenceLayout
from rigwatch.operators.validation import check_physical_bounds, flag_invalid, validation_report
from rigwatch.plans.batch import feature_frame
from rigwatch.schema import INGESTED_COLUMNS

T0 = dt.datetime(2024, 1, 1)

INGESTED = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("operating_mode", T.StringType()),
        T.StructField("asic_clock_freq_mhz", T.DoubleType()),
        T.StructField("asic_voltage_mv", T.DoubleType()),
        T.StructField("asic_power_w", T.DoubleType()),
        T.StructField("chip_temperature_c", T.DoubleType()),
        T.StructField("fan_speed_rpm", T.DoubleType()),
        T.StructField("asic_hashrate_th", T.DoubleType()),
        T.StructField("error_count", T.IntegerType()),
        T.StructField("ambient_temperature_c", T.DoubleType()),
        T.StructField("energy_price_kwh", T.DoubleType()),
        T.StructField("is_healthy", T.BooleanType()),
        T.StructField("failure_type", T.StringType()),
        T.StructField("is_pre_failure", T.BooleanType()),
        T.StructField("hashprice_ph_day", T.DoubleType()),
        T.StructField("is_valid", T.BooleanType()),
    ]
)


def reading(i=0, **over):
    row = {
        "timestamp": T0 + dt.timedelta(minutes=i),
        "device_id": "miner_001",
        "model": "S21",
        "operating_mode": "normal",
        "asic_clock_freq_mhz": 500.0,
        "asic_voltage_mv": 340.0,
        "asic_power_w": 3500.0,
        "chip_temperature_c": 65.0,
        "fan_speed_rpm": 3000.0,
        "asic_hashrate_th": 200.0,
        "error_count": 0,
        "ambient_temperature_c": 25.0,
        "energy_price_kwh": 0.04,
        "is_healthy": True,
        "failure_type": None,
        "is_pre_failure": False,
        "hashprice_ph_day": 50.0,
        "is_valid": True,
    }
    row.update(over)
    return tuple(row[c] for c in INGESTED_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, INGESTED)


def test_rolling_features_known_values(spark):
    rows = [reading(i, chip_temperature_c=65.0 + i, asic_hashrate_th=200.0 + i) for i in range(10)]
    out = {r["timestamp"]: r for r in feature_frame(frame(spark, rows)).collect()}
    r0, r1, r4, r9 = (out[T0 + dt.timedelta(minutes=i)] for i in (0, 1, 4, 9))
    assert r0["temp_mean_5m"] == 65 and r0["temp_std_5m"] is None and r0["dtemp_dt"] is None
    assert r1["temp_mean_5m"] == 65.5 and math.isclose(r1["temp_std_5m"], 0.707107, rel_tol=1e-5)
    assert r4["temp_mean_5m"] == 67 and math.isclose(r4["temp_std_5m"], 1.581139, rel_tol=1e-5)
    assert r9["temp_mean_5m"] == 72 and math.isclose(r9["temp_mean_1h"], 69.5)
    assert math.isclose(r9["temp_std_1h"], 3.027650, rel_tol=1e-5)
    assert r9["dtemp_dt"] == 1 and math.isclose(r9["actual_efficiency_jth"], 16.746411, rel_tol=1e-6)
    assert math.isclose(r0["actual_efficiency_jth"], 17.5) and r0["temp_zscore"] == 0
    assert r9["errors_1h"] == 0 and r0["fan_utilization"] == 0.5


def test_halo_layout_matches_whole_device_windows(spark):
    rows = []
    for d in ("a", "b", None):
        for i in range(130):
            rows.append(reading(i, device_id=d, chip_temperature_c=60.0 + (i * 7 % 11),
                                asic_power_w=3000.0 + (i * 13 % 17), error_count=i % 3))
    rows.append(reading(5, device_id="a", chip_temperature_c=90.0))  # a tie on time
    df = frame(spark, rows)
    tiny = SequenceLayout(bucket_seconds=60, chunk_rows=60)
    whole = features.device_features(df).collect()
    split = features.device_features(df, layout=tiny).collect()
    small = features.device_features(df, layout=SequenceLayout(bucket_seconds=300, chunk_rows=100))

    def key(r):
        return (r["device_id"] or "", r["timestamp"], r["chip_temperature_c"])

    assert sorted(whole, key=key) == sorted(split, key=key) == sorted(small.collect(), key=key)


def test_halo_is_exact_across_many_chunks(spark):
    rows = [reading(i, chip_temperature_c=float(i % 9), asic_power_w=float(1000 + i)) for i in range(300)]
    df = frame(spark, rows)
    whole = {r["timestamp"]: r for r in features.device_features(df).collect()}
    split = {
        r["timestamp"]: r
        for r in features.device_features(df, layout=SequenceLayout(60, 60)).collect()
    }
    assert whole == split


KPI_BASE = dict(asic_power_w=3510.0, asic_hashrate_th=234.0, ambient_temperature_c=28.0)


@pytest.mark.parametrize(
    "change,cooling,column,expected",
    [
        ({}, 0.2457, "true_efficiency_jth", 16.752049),
        ({}, 0.2457, "economic_te", 0.321639),
        ({}, 0.2457, "profit_density", 0.00207450),
        ({"asic_power_w": 3500.0, "asic_hashrate_th": 200.0, "ambient_temperature_c": 25.0}, 0.245,
         "true_efficiency_jth", 19.075000),
        ({"operating_mode": "overclock"}, 0.2457, "true_efficiency_jth", 19.708293),
        ({"operating_mode": "low_power"}, 0.2457, "true_efficiency_jth", 15.229136),
        ({"ambient_temperature_c": 25.0}, 0.2457, "true_efficiency_jth", 16.350000),
        ({"ambient_temperature_c": 40.0}, 0.2457, "true_efficiency_jth", 18.579545),
        ({"asic_hashrate_th": 186.0, "ambient_temperature_c": 40.0, "energy_price_kwh": 0.15,
          "hashprice_ph_day": 30.0}, 0.2457, "profit_density", -0.00263243),
    ],
)
def test_kpi_known_values(spark, change, cooling, column, expected):
    row = reading(0, **{**KPI_BASE, **change})
    out = compute_kpis(frame(spark, [row]), FleetSettings(cooling_kw=cooling)).first()
    assert math.isclose(out[column], expected, rel_tol=1e-5)


def test_kpi_guards(spark):
    rows = [
        reading(0, asic_hashrate_th=0.0),
        reading(1, asic_power_w=0.0),
        reading(2, hashprice_ph_day=0.0),
        reading(3, ambient_temperature_c=None, operating_mode="NORMAL"),
    ]
    out = {r["timestamp"]: r for r in compute_kpis(frame(spark, rows)).collect()}
    h0, p0, hp0, amb = (out[T0 + dt.timedelta(minutes=i)] for i in range(4))
    assert h0["true_efficiency_jth"] is None and h0["profit_density"] < 0
    assert p0["p_cooling_alloc"] is None and p0["profit_density"] is None
    assert hp0["economic_te"] is None and hp0["profit_density"] is None
    assert amb["eta_env"] == 0.7 and amb["eta_mode"] == 1.0


def test_cooling_sums_to_site_total_each_minute(spark):
    rows = [reading(0, device_id=f"m{i}", asic_power_w=1000.0 + 100 * i) for i in range(5)]
    out = compute_kpis(frame(spark, rows)).agg(F.sum("p_cooling_alloc")).first()[0]
    assert math.isclose(out, 50000.0)


def test_validity_flag_and_bounds(spark):
    rows = [
        reading(0, chip_temperature_c=float("nan")),
        reading(1, chip_temperature_c=-11.0),
        reading(2, asic_power_w=float("nan")),
        reading(3, asic_hashrate_th=None),
        reading(4, asic_power_w=0.0),
        reading(5, asic_clock_freq_mhz=1000.0, asic_voltage_mv=99.0),
    ]
    out = {
        r["timestamp"]: r for r in check_physical_bounds(flag_invalid(frame(spark, rows))).collect()
    }
    got = [(out[T0 + dt.timedelta(minutes=i)]["is_valid"], out[T0 + dt.timedelta(minutes=i)]["violations"])
           for i in range(6)]
    assert got == [
        (False, ["temperature"]),
        (False, ["temperature"]),
        (True, ["power"]),
        (True, ["hashrate", "missing_fields"]),
        (False, []),
        (True, ["voltage"]),
    ]
    report = validation_report(flag_invalid(frame(spark, rows))).first()
    assert (report["total_records"], report["valid_records"], report["invalid_records"]) == (6, 3, 3)
    empty = validation_report(frame(spark, [])).first()
    assert empty["validation_rate"] == 0.0


PROPOSALS = "proposal_id long, device_id string, timestamp timestamp, action_type string, " \
    "clock_multiplier double, reason string, temperature double, voltage double"


def test_labels_and_encoding(spark):
    rows = [
        reading(0, is_healthy=False, failure_type="hashboard"),
        reading(1, is_healthy=True, failure_type="psu"),
        reading(2, is_healthy=False, failure_type="THERMAL"),
        reading(3, is_valid=False),
    ]
    ts = model_inputs.training_set(frame(spark, rows))
    assert sorted(r["label"] for r in ts.collect()) == [0, 0, 2]
    enc = {r["label"]: r["index"] for r in model_inputs.encode_labels(ts).collect()}
    assert enc == {0: 0, 2: 1}


def test_sample_is_reproducible_and_exact_size(spark):
    rows = [reading(i, chip_temperature_c=float(i)) for i in range(50)]
    ts = model_inputs.training_set(frame(spark, rows))
    a = sorted(r["chip_temperature_c"] for r in model_inputs.sample_training(ts, 10, seed=7).collect())
    b = sorted(r["chip_temperature_c"] for r in
               model_inputs.sample_training(ts.repartition(5), 10, seed=7).collect())
    assert a == b and len(a) == 10 and len(set(a)) == 10
    assert model_inputs.sample_training(ts, 100, seed=7).count() == 50


def test_sequence_windows_pad_and_order(spark):
    rows = [reading(i, chip_temperature_c=60.0 + i) for i in range(3)]
    std = model_inputs.standardize(frame(spark, rows))
    out = {r["timestamp"]: r["window"] for r in model_inputs.sequence_windows(std, length=4).collect()}
    w0, w2 = out[T0], out[T0 + dt.timedelta(minutes=2)]
    assert len(w0) == 28 and w0[7:] == [0.0] * 21
    assert w2[0] < w2[7] < w2[14] and w2[21:] == [0.0] * 7


def test_quarantine_fills_from_last_good_reading(spark):
    rows = [
        reading(0, chip_temperature_c=60.0),
        reading(1, chip_temperature_c=99.0, is_valid=False),
        reading(2, chip_temperature_c=98.0, is_valid=False),
        reading(3, chip_temperature_c=61.0),
        reading(0, device_id="x", chip_temperature_c=97.0, is_valid=False),
    ]
    df = frame(spark, rows)
    for layout in (SequenceLayout(), SequenceLayout(bucket_seconds=60, chunk_rows=1)):
        out = {(r["device_id"], r["timestamp"]): r for r in
               diagnostics.quarantine_readings(df, layout=layout).collect()}
        assert out[("miner_001", T0 + dt.timedelta(minutes=2))]["chip_temperature_c"] == 60.0
        assert out[("miner_001", T0 + dt.timedelta(minutes=3))]["chip_temperature_c"] == 61.0
        assert out[("x", T0)]["chip_temperature_c"] is None and out[("x", T0)]["quarantined"]


def test_pre_failure_label_never_duplicates(spark):
    rows = [reading(i * 60) for i in range(30)]
    failures = spark.createDataFrame(
        [("miner_001", T0 + dt.timedelta(hours=20)), ("miner_001", T0 + dt.timedelta(hours=21)),
         ("miner_001", None)],
        "device_id string, onset_at timestamp",
    )
    out = diagnostics.label_pre_failure(frame(spark, rows), failures).collect()
    assert len(out) == 30
    flagged = sorted(r["timestamp"] for r in out if r["pre_failure_logged"])
    assert flagged[0] == T0 and flagged[-1] == T0 + dt.timedelta(hours=20)


def test_setpoints_against_direct_formula(spark):
    models = spark.createDataFrame(
        [("S21", 200.0, 3500.0, 340.0, 500.0)],
        "model_name string, hashrate_th double, power_watts double, nominal_voltage_mv double, "
        "nominal_clock_mhz double",
    )
    row = reading(0, chip_temperature_c=76.0, fan_speed_rpm=3000.0, ambient_temperature_c=30.0)
    out = diagnostics.rank_setpoints(frame(spark, [row]), models).collect()
    assert sorted(r["rank"] for r in out) == list(range(1, 16))
    best = min(out, key=lambda r: r["rank"])
    scores = []
    for ci, c in enumerate(diagnostics.CLOCK_LEVELS):
        for vi, v in enumerate(diagnostics.VOLTAGE_LEVELS):
            p = 3500.0 * v * v * (1 + c)
            t = min(max(0.9 * 76.0 + 0.1 * (30.0 + 50.0 * p / 3500.0 - 15.0 * 3000.0 / 6000.0), 10.0), 95.0)
            h = 200.0 * (1 + c) * min(max(1 - (t - 78.0) / 20.0, 0.1), 1.0)
            scores.append((-(0.05 * h - 0.024 * p * 0.04 - max(0.0, t - 78.0)), 3 * ci + vi))
    assert best["setpoint_id"] == min(scores)[1]
    unmatched = diagnostics.rank_setpoints(frame(spark, [reading(0, model="other")]), models).collect()
    assert len(unmatched) == 15 and all(r["predicted_power_w"] is None for r in unmatched)


def test_reports_on_tiny_fleet(spark):
    rows = [
        reading(0, device_id="a", chip_temperature_c=82.0, error_count=60),
        reading(1, device_id="a", chip_temperature_c=84.0, error_count=60),
        reading(0, device_id="b", chip_temperature_c=60.0),
        reading(0, device_id=None, chip_temperature_c=60.0),
    ]
    kpi = compute_kpis(feature_frame(frame(spark, rows)))
    risk = reports.devices_at_risk(kpi).collect()
    assert [r["device_id"] for r in risk] == ["a"]
    snap = reports.fleet_snapshot(kpi).first()
    assert snap["total_miners"] == 3 and [r["device_id"] for r in snap["at_risk"]] == ["a"]
    assert [r["device_id"] for r in reports.device_list(kpi).collect()] == ["a", "b"]
    latest = {r["device_id"]: r for r in reports.latest_device_status(kpi).collect()}
    assert latest["a"]["chip_temperature_c"] == 84.0 and None not in latest
    advice = {r["device_id"]: r["reason"] for r in reports.recommend_action(
        reports.latest_device_status(kpi)).collect()}
    assert advice["a"] == "thermal_throttle"
    none_at_risk = reports.fleet_snapshot(compute_kpis(feature_frame(frame(spark, rows[2:])))).first()
    assert none_at_risk["at_risk"] == []


def test_pre_failure_label_at_the_edges_of_the_horizon(spark):
    rng = random.Random(3)
    onsets = [("m", T0 + dt.timedelta(hours=h)) for h in (24, 48, 55, 60, 150)]
    hours = [h + d / 3600 for h in range(0, 170, 3) for d in (-1, 0, 1)] + [rng.uniform(0, 170) for _ in range(50)]
    times = [T0 + dt.timedelta(seconds=round(3600 * h)) for h in hours]
    rows = [reading(0, device_id=d, timestamp=t) for t in times for d in ("m", "other", None)]
    failures = spark.createDataFrame([*onsets, *onsets, (None, T0)], "device_id string, onset_at timestamp")
    out = diagnostics.label_pre_failure(frame(spark, rows), failures).collect()
    assert len(out) == len(rows)
    day = dt.timedelta(days=1)
    for r in out:
        want = r["device_id"] == "m" and any(o - day <= r["timestamp"] < o for _, o in onsets)
        assert r["pre_failure_logged"] == want
