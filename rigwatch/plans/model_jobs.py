"""Model jobs over a data folder: training, scoring, storage and evaluation.

Models are trained on the folder's valid telemetry. Within one Spark
application a trained bundle is kept per data folder, so scoring jobs run
after training reuse it instead of fitting again, until the folder's files change.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.ml.failure_classifier import predict_failure as predict_classes
from rigwatch.ml.failure_risk import FailureRisk, fit_failure_risk
from rigwatch.ml.health_models import (
    Z_COLUMNS,
    HealthModels,
    Measures,
    detector_measures,
    evaluate_health as evaluate_bundle,
    model_inputs_frame,
    score_detectors,
    standardised_readings,
    train_models as train_bundle,
)
from rigwatch.ml.isolation_forest import score_isolation_forest as score_forest
from rigwatch.ml.sequence_model import score_sequences as score_windows
from rigwatch.operators import control, diagnostics
from rigwatch.operators.model_inputs import classifier_features, label_expr
from rigwatch.plans.batch import validated_telemetry
from rigwatch.plans.jobs import scratch_dir
from rigwatch.session import work_dir
from rigwatch.sources.tables import read_failure_events, table_path

_TRAINED: dict[tuple[str, str], tuple[str, HealthModels]] = {}


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return validated_telemetry(spark, table_path(data_dir, "fleet_telemetry"))


def _files_digest(spark: SparkSession, path: str) -> str:
    """A text that changes with the names, sizes or times of the files at ``path``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    found = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return str(files.agg(F.count(F.lit(1)), F.sum(found)).first())


def trained_models(spark: SparkSession, data_dir: str, fit_anew: bool = False) -> HealthModels:
    """The bundle trained on ``data_dir`` in this application: once per state of its
    telemetry files, or now if ``fit_anew``."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    digest = _files_digest(spark, table_path(data_dir, "fleet_telemetry"))
    if fit_anew or key not in _TRAINED or _TRAINED[key][0] != digest:
        _TRAINED[key] = (digest, train_bundle(_validated(spark, data_dir)))
    return _TRAINED[key][1]


def _inputs(
    spark: SparkSession,
    data_dir: str,
    models: HealthModels,
    wanted: tuple[str, ...] = ("features",),
    measures: Measures | None = None,
) -> DataFrame:
    return model_inputs_frame(_validated(spark, data_dir), models.stats, wanted=wanted, measures=measures)


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three models; one row per saved part."""
    models = trained_models(spark, data_dir, fit_anew=True)
    path = scratch_dir(spark, "models")
    models.save(spark, path)
    rows = [
        ("scaler", os.path.join(path, "scaler"), models.stats is not None, None),
        (
            "sequence_model",
            os.path.join(path, "sequence_model"),
            models.sequence is not None,
            models.sequence.threshold if models.sequence else None,
        ),
        (
            "isolation_forest",
            os.path.join(path, "isolation_forest"),
            models.forest is not None,
            models.forest.offset if models.forest else None,
        ),
        (
            "failure_classifier",
            os.path.join(path, "failure_classifier"),
            models.classifier is not None,
            float(len(models.classifier.classes)) if models.classifier else None,
        ),
    ]
    return spark.createDataFrame(rows, "model string, path string, trained boolean, value double")


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted forest's node table, with the offset on every row."""
    forest = trained_models(spark, data_dir).forest
    if forest is None:
        return spark.createDataFrame([], "tree int, node int, feature int, threshold double, "
                                         "left int, right int, size int, offset double")
    from rigwatch.ml.isolation_forest import NODE_SCHEMA

    return spark.createDataFrame(forest.nodes, NODE_SCHEMA).withColumn("offset", F.lit(forest.offset))


def score_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    models = trained_models(spark, data_dir)
    # Trees see single readings, so these needn't be brought in order.
    rows = standardised_readings(_validated(spark, data_dir), models.stats)
    return score_forest(rows.select("device_id", "timestamp", *Z_COLUMNS), models.forest).select(
        "device_id", "timestamp", "raw_score", "score", "is_anomaly", "label"
    )


def fit_sequence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    seq = trained_models(spark, data_dir).sequence
    if seq is None:
        return spark.createDataFrame([], "latent int, width int, threshold double")
    return spark.createDataFrame(
        [(int(seq.components.shape[1]), int(seq.components.shape[0]), float(seq.threshold))],
        "latent int, width int, threshold double",
    )


def score_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    models = trained_models(spark, data_dir)
    measures = Measures(detector_measures(spark, models).of_windows)
    rows = _inputs(spark, data_dir, models, (), measures)
    return score_windows(rows, models.sequence, measured=True).select(
        "device_id", "timestamp", "anomaly_score", "is_anomaly"
    )


def fit_failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    clf = trained_models(spark, data_dir).classifier
    if clf is None:
        return spark.createDataFrame([], "class_id int, model int, trees int")
    rows = []
    targets = clf.classes[1:] if len(clf.classes) == 2 else (clf.classes if clf.models else [])
    for i, c in enumerate(targets):
        rows.append((int(c), i, int(clf.models[i].getNumTrees)))
    if not rows:
        rows = [(int(clf.classes[0]), -1, 0)]
    return spark.createDataFrame(rows, "class_id int, model int, trees int")


def predict_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    models = trained_models(spark, data_dir)
    rows = _inputs(spark, data_dir, models).select("device_id", "timestamp", "features")
    return predict_classes(rows, models.classifier).select(
        "device_id", "timestamp", "class_id", "class_name", "confidence", "probabilities"
    )


def evaluate_health(spark: SparkSession, data_dir: str) -> DataFrame:
    models = trained_models(spark, data_dir)
    return evaluate_bundle(_validated(spark, data_dir), models).select(
        "device_id",
        "timestamp",
        "anomaly_score",
        "is_anomaly",
        "if_anomaly",
        "class_id",
        "predicted_failure",
        "probabilities",
        "health_score",
        "status",
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trained models, load them back and compare their scores on
    every reading: the largest difference on one reading, per model."""
    models = trained_models(spark, data_dir)
    path = scratch_dir(spark, "roundtrip")
    models.save(spark, path)
    loaded = HealthModels.load(spark, path)

    # Both bundles measure each reading in one pass, each in columns of its own.
    found = {side: detector_measures(spark, m) for side, m in (("kept", models), ("loaded", loaded))}
    measures = Measures(
        {f"{side}_{name}": f for side, m in found.items() for name, f in m.of_windows.items()},
        {f"{side}_{name}": f for side, m in found.items() for name, f in m.of_readings.items()},
    )

    def scored(rows: DataFrame, m: HealthModels, side: str, names: list[str]) -> DataFrame:
        own = {c: c.removeprefix(f"{side}_") for c in rows.columns if c.startswith(f"{side}_")}
        out = predict_classes(score_detectors(rows.withColumnsRenamed(own), m), m.classifier)
        figures = [F.col(c).alias(n) for c, n in zip(("anomaly_score", "if_score", "confidence"), names)]
        return out.select("features", *[c for c in rows.columns if c not in own and c != "features"], *figures)

    names = ["sequence_model", "isolation_forest", "failure_classifier"]
    inputs = _inputs(spark, data_dir, models, measures=measures)
    inputs = inputs.select("features", *measures.of_windows, *measures.of_readings)
    both = scored(scored(inputs, models, "kept", [f"before_{n}" for n in names]), loaded, "loaded", names)
    apart = both.agg(*[F.max(F.abs(F.col(n) - F.col(f"before_{n}"))).alias(n) for n in names]).first()
    equal = {
        "sequence_model": _same(models.sequence, loaded.sequence, "threshold"),
        "isolation_forest": _same(models.forest, loaded.forest, "offset", "features"),
        "failure_classifier": _same(models.classifier, loaded.classifier, "classes", "feature_names"),
    }
    rows = [("scaler", 0.0, models.stats == loaded.stats), *((n, apart[n], equal[n]) for n in names)]
    return spark.createDataFrame(rows, "model string, largest_difference double, parameters_equal boolean")


def _same(a, b, *fields: str) -> bool:
    return all(getattr(a, f, None) == getattr(b, f, None) for f in fields)


#: One device in so many is kept from training to measure accuracy on.
HELD_OUT_ONE_IN = 5


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of failure predictions overall and per true class, and the
    share of readings each detector flags (rollup: label null = overall).

    Measured on devices that the models never saw, chosen by a hash of the id.
    """
    readings = _validated(spark, data_dir)
    held_out = F.pmod(F.xxhash64("device_id"), F.lit(HELD_OUT_ONE_IN)) == 0
    models = train_bundle(readings.where(~held_out))
    scored = evaluate_bundle(readings.where(held_out), models).withColumn("label", label_expr())
    return (
        scored.rollup("label")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg((F.col("class_id") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg(F.col("is_anomaly").cast("double")).alias("sequence_flag_share"),
            F.avg(F.col("if_anomaly").cast("double")).alias("forest_flag_share"),
        )
        .orderBy(F.col("label").asc_nulls_first())
    )


def score_saved_models(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Score telemetry with stored models; nothing is fitted on it.

    ``path`` is a folder written by an earlier training run. Without one, models
    are trained on this folder's telemetry, stored, and loaded from there.
    """
    if path is None:
        path = scratch_dir(spark, "models")
        trained_models(spark, data_dir).save(spark, path)
    models = HealthModels.load(spark, path)
    known = F.col("status") != "unknown"
    return evaluate_bundle(_validated(spark, data_dir), models).select(
        "device_id",
        "timestamp",
        "health_score",
        "status",
        F.when(known, F.col("predicted_failure")).alias("predicted_failure"),
        F.col("is_anomaly").alias("sequence_anomaly"),
        F.col("if_anomaly").alias("forest_anomaly"),
    )


def predict_upcoming_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's risk of a logged failure within a day of its newest valid reading.

    The model learns from all valid readings which ones came before a logged failure.
    It is stored as ``model`` in a folder of its own, beside the features.
    """
    folder = scratch_dir(spark, "failure-risk")
    labelled = diagnostics.label_pre_failure(_validated(spark, data_dir), read_failure_events(spark, data_dir))
    features = classifier_features(labelled, keep=("pre_failure_logged",))
    features = features.withColumn("label", F.col("pre_failure_logged").cast("int")).drop("pre_failure_logged")
    features.write.parquet(os.path.join(folder, "features"))
    rows = spark.read.parquet(os.path.join(folder, "features"))
    model = fit_failure_risk(rows)
    newest = rows.where("device_id IS NOT NULL").groupBy("device_id").agg(
        F.max("timestamp").alias("timestamp"), F.max_by("features", "timestamp").alias("features")
    )
    if model is None:
        return newest.select("device_id", "timestamp", F.lit(None).cast("double").alias("failure_risk"))
    model.save(spark, os.path.join(folder, "model"))
    stored = FailureRisk.load(spark, os.path.join(folder, "model"))
    return newest.select("device_id", "timestamp", stored.risk(F.col("features")).alias("failure_risk"))


def quarantine_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings for the control rules: where both detectors flag one, the device's
    last good sensor values take its place.

    Scored readings are stored first, so models run once. The originals of
    replaced readings go to a table of their own, ``quarantined``, beside them.
    """
    folder = scratch_dir(spark, "quarantine")
    readings = _validated(spark, data_dir)
    flags = [F.col("if_anomaly").alias("forest_anomaly"), F.col("is_anomaly").alias("sequence_anomaly")]
    scored = evaluate_bundle(readings, trained_models(spark, data_dir)).select(*readings.columns, *flags)
    scored.write.parquet(os.path.join(folder, "scored"))
    scored = spark.read.parquet(os.path.join(folder, "scored"))
    both = F.col("forest_anomaly") & F.col("sequence_anomaly")
    scored.where(both).write.parquet(os.path.join(folder, "quarantined"))
    return diagnostics.quarantine_readings(scored, both, keep=("forest_anomaly", "sequence_anomaly"))


def health_driven_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health scored with the normal class excluded feeds the control rules
    (ready) for every scored reading, rate-limited per device."""
    models = trained_models(spark, data_dir)
    scored = evaluate_bundle(_validated(spark, data_dir), models, exclude_normal=True)
    # Every reading is a state of its own, repeated ones too. Ids are given once
    # and stored, as later plans read the states more than once.
    states = scored.select(
        F.monotonically_increasing_id().alias("state_id"),
        "device_id",
        "timestamp",
        F.col("chip_temperature_c").alias("temperature"),
        F.col("asic_voltage_mv").alias("voltage"),
        F.when(F.col("status") != "unknown", F.col("health_score")).alias("health_score"),
    )
    work_dir(spark)
    states = states.checkpoint()
    decided = control.emergency_override(control.decided_states(states, ready=True))
    return decided.select(*control.DECISION_COLUMNS, "health_score")


def explain_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three TreeSHAP contributions per reading and class."""
    from rigwatch.ml.failure_classifier import explain_failure as explain

    models = trained_models(spark, data_dir)
    rows = _inputs(spark, data_dir, models).select("device_id", "timestamp", "features")
    return explain(rows, models.classifier, scratch_dir(spark, "explain"))


def status_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON status document per device: newest reading's KPIs, health
    with the top three failure contributions, the advisory recommendation
    and a one-line explanation.

    Every part is reduced to one row per device before it is joined, and
    attributions are computed for each device's newest scored reading only.
    """
    from rigwatch.ml.failure_classifier import explain_failure as explain
    from rigwatch.operators import reports
    from rigwatch.plans.jobs import _report_rows

    models = trained_models(spark, data_dir)
    # One reading per device gives both the KPIs and the health.
    scored = evaluate_bundle(_report_rows(spark, data_dir), models).filter(F.col("device_id").isNotNull())
    figures = [c for c in reports.STATUS_COLUMNS if c != "device_id"]
    health = ["features", "health_score", "status", "class_id", "predicted_failure"]
    newest = scored.groupBy("device_id").agg(
        F.max_by(F.struct(*figures, *health), F.struct("timestamp", *figures)).alias("h")
    ).select("device_id", "h.*")
    advice = reports.recommend_action(newest.select(*reports.STATUS_COLUMNS)).select(
        "device_id", "action", "reason"
    )
    why = explain(newest.select("device_id", "timestamp", "features"), models.classifier,
                  scratch_dir(spark, "explain"))
    predicted = newest.select("device_id", "class_id")
    top = why.join(predicted, ["device_id", "class_id"]).select("device_id", "top_contributions")
    doc = newest.drop("features").join(advice, "device_id", "left").join(top, "device_id", "left")
    explanation = F.concat_ws(
        " ",
        F.lit("Device"),
        F.col("device_id"),
        F.lit("is"),
        F.coalesce(F.col("status"), F.lit("unscored")),
        F.lit("with"),
        F.coalesce(F.col("predicted_failure"), F.lit("no predicted failure")),
        F.lit("; advice:"),
        F.col("action"),
        F.concat(F.lit("("), F.col("reason"), F.lit(").")),
    )
    record = F.struct(
        F.col("device_id"),
        F.col("timestamp").alias("ts"),
        F.struct(
            F.col("true_efficiency_jth").alias("te"),
            F.col("economic_te").alias("ete"),
            F.col("profit_density").alias("pd"),
            F.col("asic_hashrate_th").alias("hashrate_th"),
            F.col("chip_temperature_c").alias("temp_c"),
        ).alias("kpis"),
        F.struct(
            F.col("health_score").alias("score"),
            F.col("status"),
            F.col("predicted_failure"),
            F.col("top_contributions"),
        ).alias("health"),
        F.struct(F.col("action"), F.col("reason"), F.lit(True).alias("advisory")).alias(
            "recommendation"
        ),
        explanation.alias("explanation"),
    )
    return doc.select(
        "device_id",
        F.to_json(
            record,
            {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
        ).alias("document"),
    )
