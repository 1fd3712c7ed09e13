"""Model properties: detector acceptance, attribution additivity, storage."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rigwatch.config import SENSORS
from rigwatch.ml.failure_classifier import (
    explain_failure,
    fit_failure_classifier,
    predict_failure,
)
from rigwatch.ml.health_models import HealthModels, evaluate_health, model_inputs_frame, train_models
from rigwatch.ml.isolation_forest import draw_samples, score_isolation_forest
from rigwatch.ml.sequence_model import SequenceModel, fit_sequence_model, score_sequences

def readings(spark, n: int):
    """Made-up healthy minutes of a small fleet: steady sensors, a few of them NaN."""
    rng = np.random.default_rng(7)
    sensors = {s: rng.normal(1, 0.02, n) * level for s, level in zip(SENSORS, (60, 3300, 210, 330, 2800, 4, 20))}
    sensors["asic_power_w"][[3, 40]] = sensors["asic_hashrate_th"][[5, 41]] = np.nan
    rows = pd.DataFrame(sensors).astype({"error_count": int})
    start = pd.Timestamp("2026-01-01")
    rows["timestamp"] = [start + pd.Timedelta(minutes=i // 4) for i in range(n)]
    rows["device_id"] = [f"d{i % 4}" for i in range(n)]
    return rows.assign(model="m", operating_mode="normal", asic_clock_freq_mhz=500.0, energy_price_kwh=0.05,
                       hashprice_ph_day=50.0, is_pre_failure=False, is_valid=True, is_healthy=True, failure_type="none")


def test_detector_sees_power_despite_nan_readings(spark, tmp_dir):
    rows = readings(spark, 1200)
    models = train_models(spark.createDataFrame(rows), trees=60, rounds=2)
    rows.loc[1199, "asic_power_w"] = 9900.0
    rows.loc[1198, "is_valid"] = False
    scored = evaluate_health(spark.createDataFrame(pd.concat([rows, rows.tail(1)])), models).toPandas()
    assert len(scored) == 1201  # invalid and repeated readings are scored too
    outlier = scored[scored.asic_power_w == 9900.0]
    assert len(outlier) == 2 and outlier.is_anomaly.all()
    assert scored.z_asic_power_w.nunique() > 1000 and scored.z_asic_hashrate_th.nunique() > 1000
    # One sensor among seven moves a forest's score, but needn't carry it past the cut.
    typical, odd = np.zeros((1, 7)), np.zeros((1, 7))
    odd[0, SENSORS.index("asic_power_w")] = 100.0
    assert models.forest.anomaly_scores(odd) > models.forest.anomaly_scores(typical) + 0.02
    assert scored.if_anomaly.mean() < 0.15
    models.save(spark, tmp_dir)
    again = HealthModels.load(spark, tmp_dir)
    assert again.stats == models.stats and again.forest.offset == models.forest.offset
    HealthModels(models.stats, models.sequence, None, None).save(spark, tmp_dir)
    assert HealthModels.load(spark, tmp_dir).forest is None
    with open(os.path.join(tmp_dir, "sequence_model", "sequence", "part-0.parquet"), "w") as f:
        f.write("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        HealthModels.load(spark, tmp_dir)
    assert HealthModels.load(spark, os.path.join(tmp_dir, "missing")).stats is None


def test_trees_draw_different_rows_at_any_size(spark):
    for n in (40, 700, 90_000):
        rows = spark.range(n).select(F.col("id").cast("double").alias("x"))
        drawn = draw_samples(rows, n, trees=20, size=64, seed=1).toPandas()
        assert (drawn.groupby("tree").x.nunique() == min(n, 64)).all() and drawn.tree.nunique() == 20
        assert not drawn.duplicated().any()


def test_sequence_model_threshold_and_roundtrip(spark, tmp_dir):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(400, 1)) * np.ones((1, 28)) + rng.normal(scale=0.05, size=(400, 28))
    windows = spark.createDataFrame([(list(map(float, r)),) for r in base], "window array<double>")
    model = fit_sequence_model(windows, latent=4)
    scored = score_sequences(windows, model).toPandas()
    assert 0.02 <= scored["is_anomaly"].mean() <= 0.08
    odd = spark.createDataFrame([([float(i % 2) * 5 for i in range(28)],)], "window array<double>")
    assert score_sequences(odd, model).first()["is_anomaly"]
    model.save(spark, tmp_dir)
    again = SequenceModel.load(spark, tmp_dir)
    assert again.threshold == model.threshold and np.allclose(again.components, model.components)


def test_classifier_edge_cases(spark):
    one = spark.createDataFrame([([0.0] * 28, 0)], "features array<double>, label int")
    model = fit_failure_classifier(one)
    assert model.classes == [0] and not model.models
    assert predict_failure(one, model).first()["probabilities"] == {0: 1.0}
    assert fit_failure_classifier(one.limit(0)) is None
    untrained = predict_failure(one, None).first()
    assert (untrained["class_id"], untrained["class_name"], untrained["confidence"]) == (0, "normal", 0.0)


def test_windows_are_never_sorted_or_stored(spark, monkeypatch):
    rows = spark.createDataFrame(readings(spark, 400))
    inputs = model_inputs_frame(rows, None)
    plan = inputs._jdf.queryExecution().optimizedPlan().toString()
    assert "Window [" not in plan and plan.index("MapInArrow") < plan.index("Sort ")
    kept = []
    monkeypatch.setattr(type(rows), "persist", lambda self, *level: kept.append(self.columns) or self)
    assert fit_sequence_model(inputs.select("window"), latent=4).components.shape == (336, 4)
    assert not kept


def test_detectors_measure_readings_where_windows_are_made(spark):
    rows = spark.createDataFrame(readings(spark, 400))
    models = train_models(rows, trees=10, rounds=1)
    scored = evaluate_health(rows, models)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan and "window#" not in plan
    apart = score_sequences(model_inputs_frame(rows, models.stats), models.sequence)
    apart = score_isolation_forest(apart.drop("is_anomaly"), models.forest)
    found, want = (df.orderBy("device_id", "timestamp").toPandas() for df in (scored, apart))
    assert np.allclose(found.anomaly_score, want.anomaly_score)
    assert (found.if_anomaly == want.is_anomaly).all() and np.allclose(found.if_score, want.score)


def test_history_reaches_into_earlier_batches(spark):
    rows = spark.createDataFrame(readings(spark, 400)).withColumn("is_valid", F.col("error_count") != 4)
    columns = ["device_id", "timestamp", "window", "features"]
    whole = model_inputs_frame(rows, None).select(columns).orderBy("device_id", "timestamp").collect()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        parts = model_inputs_frame(rows, None).select(columns).orderBy("device_id", "timestamp").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(whole) == 400 and parts == whole


def test_boosting_gives_few_rows_to_one_task_per_class(spark, monkeypatch):
    seen = []

    class Boosting:
        def __init__(self, **settings) -> None:
            pass

        def fit(self, data) -> None:
            seen.append((data.rdd.getNumPartitions(), data.count(), data.where("_y = 1").count()))

    monkeypatch.setattr("rigwatch.ml.failure_classifier.GBTClassifier", Boosting)
    rows = spark.range(12_000).selectExpr("array_repeat(double(id), 28) AS features", "int(id % 3) AS label")
    assert fit_failure_classifier(rows).classes == [0, 1, 2]
    assert seen == [(1, 12_000, 4_000)] * 3
