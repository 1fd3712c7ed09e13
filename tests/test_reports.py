"""Reports and features on small tables, with values worked out by hand."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rigwatch.operators import reports
from rigwatch.operators.quantiles import quantile
from rigwatch.operators.sampling import hash_sample
from rigwatch.plans import batch

START = datetime(2026, 1, 1, 23, 58)
RAW = (
    "timestamp timestamp, device_id string, model string, operating_mode string, asic_clock_freq_mhz double, "
    "asic_voltage_mv double, asic_power_w double, chip_temperature_c double, fan_speed_rpm double, "
    "asic_hashrate_th double, error_count int, ambient_temperature_c double, energy_price_kwh double, "
    "is_healthy boolean, failure_type string, is_pre_failure boolean, hashprice_ph_day double, is_valid boolean"
)


@pytest.fixture(scope="module")
def telemetry(spark):
    def row(minute, device, power, temperature, hashrate, errors=0):
        at = START + timedelta(minutes=minute)
        return (at, device, "m", "normal", 500.0, 340.0, power, temperature, 3000.0, hashrate, errors, 25.0,
                0.05, True, "none", False, 50.0, True)

    return spark.createDataFrame(
        [
            row(0, "a", 3000.0, 60.0, 100.0, 1), row(1, "a", 3200.0, 64.0, 100.0, 2), row(2, "a", 3400.0, 68.0, 0.0, 4),
            row(0, "b", 1000.0, 70.0, 50.0), row(1, "b", None, 70.0, 50.0),
        ],
        RAW,
    )


def test_device_and_fleet_features(telemetry):
    rows = {(r.device_id, r.timestamp): r for r in batch.feature_frame(telemetry).collect()}
    first, second, third = (rows["a", START + timedelta(minutes=m)] for m in range(3))
    assert (first.temp_mean_5m, first.temp_std_5m, first.dtemp_dt) == (60.0, None, None)
    assert third.temp_mean_5m == 64.0 and third.temp_std_5m == pytest.approx(4.0)
    assert (third.dpower_dt, third.errors_1h, third.fan_utilization) == (200.0, 7, 0.5)
    assert (second.actual_efficiency_jth, third.actual_efficiency_jth) == (32.0, None)
    # Minute 0 holds 60 and 70 degrees: mean 65, sample deviation 50 ** 0.5.
    assert first.fleet_temp_mean == 65.0 and first.temp_zscore == pytest.approx(-5 / 50**0.5)
    assert third.temp_zscore == 0.0  # alone in its minute


def test_fleet_reports(spark):
    kpi = spark.createDataFrame(
        [("a", 30.0, 40.0, 1.0), ("a", 34.0, 44.0, -1.0), ("b", 20.0, 30.0, -2.0)],
        "device_id string, true_efficiency_jth double, economic_te double, profit_density double",
    )
    listed = [r.device_id for r in reports.device_list(kpi).collect()]
    assert listed == ["a", "b"]


def test_sample_is_exact_and_repeatable(spark):
    rows = spark.range(5000).selectExpr("id % 900 AS x")
    picked = sorted(r.x for r in hash_sample(rows.repartition(7), 1234, 3).collect())
    assert len(picked) == 1234
    assert picked == sorted(r.x for r in hash_sample(rows.coalesce(1), 1234, 3).collect())
    assert hash_sample(rows, 9999).count() == 5000 and hash_sample(rows.limit(0), 5).count() == 0


def test_stages_are_stored(spark, telemetry, tmp_dir):
    raw = f"{tmp_dir}/raw"
    telemetry.drop("is_valid").write.parquet(raw)
    for _ in range(2):  # a rerun replaces the tables
        assert batch.store_telemetry(spark, raw, tmp_dir).count() == 5
        assert spark.read.parquet(f"{tmp_dir}/validation_report").first()["total_records"] == 5
        assert batch.store_features(telemetry, tmp_dir).count() == 5
        assert spark.read.parquet(f"{tmp_dir}/features").count() == 5


def test_sample_makes_costly_rows_once(spark):
    made = spark.sparkContext.accumulator(0)

    def costly(parts):
        for part in parts:
            made.add(len(part))
            yield part.assign(x=part.id * part.id)[["x"]]

    rows = spark.range(5000).mapInPandas(costly, "x long")
    want = sorted(r.x for r in hash_sample(rows, 700, 3).collect())
    made.value = 0
    assert sorted(r.x for r in hash_sample(rows, 700, 3, total=5000).collect()) == want
    assert made.value == 5000
    # Equal rows share a hash, and none may be among the first ones.
    alike = spark.range(900).select(F.lit(7).alias("x"))
    assert hash_sample(alike, 100, 3, total=900).count() == 100


def test_quantile_is_the_row_of_that_rank(spark):
    skewed = [0.0] * 3000 + [i**1.5 for i in range(7001)]
    rows = spark.createDataFrame([(x,) for x in skewed] + [(None,)], "x double").repartition(9)
    for share in (0.0005, 0.05, 0.3, 0.5, 0.95, 1.0):
        assert quantile(rows, "x", share) == sorted(skewed)[math.ceil(share * len(skewed)) - 1]
    assert quantile(rows.where("x IS NULL"), "x", 0.5) is None
