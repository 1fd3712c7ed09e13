"""The stored batch job: replacement semantics, read-back, ad-hoc SQL, JSON."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import AnalysisException

from rigwatch.operators import reports
from rigwatch.plans import batch
from rigwatch.sources.sinks import json_records

from .compare import assert_same_rows, spark_rows


def test_run_pipeline_is_repeatable_and_reads_back(spark, data_root, tmp_dir):
    source = os.path.join(data_root, "sf0.001", "fleet_telemetry.parquet")
    dest = os.path.join(tmp_dir, "lake")
    report = batch.run_pipeline(spark, source, dest).first()
    first = spark_rows(batch.read_kpi(spark, dest))
    batch.run_pipeline(spark, source, dest)
    again = spark_rows(batch.read_kpi(spark, dest))
    assert len(first) == report["total_records"]
    assert_same_rows(again, first, "rerun")
    want = spark_rows(batch.kpi_from_source(spark, source))
    assert_same_rows(first, want, "stored kpi")
    dates = os.listdir(os.path.join(dest, "kpi"))
    assert any(d.startswith("date=") for d in dates)
    assert spark.read.parquet(os.path.join(dest, "features_enriched")).columns[-1] == "hashrate_zscore"


def test_wide_rows_are_shuffled_by_date_only_for_many_dates(spark):
    days = spark.range(batch.FEW_DATES + 1).selectExpr("'d' AS device_id", "timestamp_seconds(id * 86400) AS timestamp")
    assert batch.has_few_dates(days.limit(batch.FEW_DATES)) and not batch.has_few_dates(days)
    for gathered in (True, False):
        rows = batch.by_date(days, gathered)
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert ("RebalancePartitions" in plan) != gathered and rows.count() == batch.FEW_DATES + 1


def test_missing_source_raises_and_keeps_tables(spark, data_root, tmp_dir):
    source = os.path.join(data_root, "sf0.001", "fleet_telemetry.parquet")
    dest = os.path.join(tmp_dir, "lake")
    batch.run_pipeline(spark, source, dest)
    before = batch.read_kpi(spark, dest).count()
    with pytest.raises(AnalysisException):
        batch.run_pipeline(spark, os.path.join(tmp_dir, "nowhere"), dest)
    assert batch.read_kpi(spark, dest).count() == before


def test_missing_column_is_an_error(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "fleet_telemetry.parquet"))
    from rigwatch.sources.telemetry import select_ingest_columns

    with pytest.raises(ValueError):
        select_ingest_columns(raw.drop("hashprice_ph_day"))
    extra = select_ingest_columns(raw.withColumn("extra", raw["model"]))
    assert "extra" not in extra.columns and len(extra.columns) == 18


def test_query_tables_binds_parameters_and_needs_kpi(spark, data_root, tmp_dir):
    with pytest.raises(batch.MissingKpiTable):
        batch.query_tables(spark, os.path.join(tmp_dir, "empty"), "SELECT 1")
    source = os.path.join(data_root, "sf0.001", "fleet_telemetry.parquet")
    dest = os.path.join(tmp_dir, "lake")
    batch.run_pipeline(spark, source, dest)
    n = batch.query_tables(
        spark, dest, "SELECT count(*) AS n FROM kpi WHERE operating_mode = ?", args=["normal"]
    ).first()["n"]
    assert n == batch.read_kpi(spark, dest).filter("operating_mode = 'normal'").count()


def test_json_records_parse_back(spark, data_root):
    source = os.path.join(data_root, "odd", "fleet_telemetry.parquet")
    status = reports.latest_device_status(batch.kpi_core_frame(batch.validated_telemetry(spark, source)))
    rows = {r["device_id"]: r for r in status.collect()}
    for r in json_records(status, key="device_id").collect():
        doc = json.loads(r["record"])
        assert list(doc)[0] == "device_id" and list(doc)[1:] == status.columns[1:]
        src = rows[r["device_id"]]
        assert doc["timestamp"] == src["timestamp"].strftime("%Y-%m-%dT%H:%M:%S.%f")
        for k in ("asic_power_w", "true_efficiency_jth", "economic_te"):
            v = src[k]
            if v is None or v != v:
                assert doc[k] is None
            else:
                assert abs(doc[k] - v) <= 1e-12 * max(1.0, abs(v))


def test_stage_tables_take_less_room_than_exports(spark, data_root, tmp_dir):
    source = os.path.join(data_root, "sf0.001", "fleet_telemetry.parquet")
    batch.store_features(batch.validated_telemetry(spark, source), tmp_dir)
    for table in ("features", "features_enriched"):
        files = [f for f in os.listdir(os.path.join(tmp_dir, table)) if f.endswith(".parquet")]
        assert files and all(f.endswith(".zstd.parquet") for f in files)
    exported = batch.export_features(spark.read.parquet(os.path.join(tmp_dir, "features_enriched")), f"{tmp_dir}/out")
    assert all(f.endswith(".snappy.parquet") for f in os.listdir(exported) if f.startswith("part"))
