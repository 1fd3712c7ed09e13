"""Failure classifier: gradient-boosted trees over the 28 classifier features.

Spark's ``GBTClassifier`` is binary, so the observed classes are handled as:
one class -> a constant model; two classes -> one boosted model for the
second class; more -> one boosted model per class (one-vs-rest), with the
per-class probabilities normalised to sum to 1. Training runs on executors
(Spark ML); the label map is the observed class ids in ascending order.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.config import FAILURE_CLASSES, SENSORS
from rigwatch.operators.health import failure_name
from rigwatch.operators.sampling import hash_sample
from rigwatch.sources.stored import read_if_stored

FEATURE_NAMES = (
    list(SENSORS)
    + [f"{s}_rate" for s in SENSORS]
    + [f"{s}_ma5" for s in SENSORS]
    + [f"{s}_std5" for s in SENSORS]
)

#: Training rows that one task of a boosting job takes. Its jobs are many and short, and
#: with fewer rows a task takes longer to start than to run.
ROWS_PER_TASK = 25_000
#: Readings that share one preparation of the trees: about 100 MB with their contributions.
ROWS_EXPLAINED_AT_ONCE = 200_000


@dataclass
class FailureClassifier:
    classes: list[int]
    models: list[GBTClassificationModel] = field(default_factory=list)
    feature_names: list[str] = field(default_factory=lambda: list(FEATURE_NAMES))

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"classes": self.classes, "feature_names": self.feature_names, "models": len(self.models)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(os.path.join(path, "meta"))
        for i, m in enumerate(self.models):
            m.write().overwrite().save(os.path.join(path, f"model_{i}"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FailureClassifier | None":
        stored = read_if_stored(spark, os.path.join(path, "meta"))
        if stored is None:
            return None
        meta = json.loads(stored.first()["meta"])
        models = [
            GBTClassificationModel.load(os.path.join(path, f"model_{i}")) for i in range(meta["models"])
        ]
        return cls(meta["classes"], models, meta["feature_names"])


def observed_classes(df: DataFrame) -> list[int]:
    """Distinct label ids in ascending order (a handful of class ids)."""
    return sorted(int(r["label"]) for r in df.select("label").distinct().collect())


def fit_failure_classifier(
    df: DataFrame,
    rounds: int = 100,
    depth: int = 6,
    rate: float = 0.1,
    seed: int = 42,
    parallelism: int = 4,
    max_rows: int = 50_000,
    classes: list[int] | None = None,
    total: int | None = None,
) -> FailureClassifier | None:
    """Fit on rows with ``features`` (array of 28 doubles) and ``label``.

    Boosting reads its input several times per round, so it learns from a seeded
    sample of at most ``max_rows`` labelled rows. Returns None when there are no rows.
    ``classes`` are the observed ones and ``total`` is the number of rows, where they can
    be told without making features.
    """
    classes = observed_classes(df) if classes is None else classes
    if not classes:
        return None
    if len(classes) == 1:
        return FailureClassifier(classes)
    targets = classes[1:] if len(classes) == 2 else classes
    # Models of several classes are fitted at a time; each gets its share of the cores.
    cores = max(1, df.sparkSession.sparkContext.defaultParallelism // min(parallelism, len(targets)))
    sample = hash_sample(df.select("features", "label"), max_rows, seed, total).cache()
    parts = min(cores, math.ceil(sample.count() / ROWS_PER_TASK))
    # Boosting keeps its own copy of this for each class. It isn't cached here, as all
    # classes would then be fitted where it lies instead of on all executors.
    data = sample.repartition(parts).select(array_to_vector("features").alias("_x"), "label")

    def fit_one(c: int) -> GBTClassificationModel:
        gbt = GBTClassifier(
            featuresCol="_x",
            labelCol="_y",
            maxIter=rounds,
            maxDepth=depth,
            stepSize=rate,
            seed=seed,
        )
        return gbt.fit(data.withColumn("_y", (F.col("label") == c).cast("double")))

    # The per-class models are independent Spark jobs; submitting them from
    # several threads lets the cluster run them side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(targets)))) as pool:
        models = list(pool.map(fit_one, targets))
    sample.unpersist()
    return FailureClassifier(classes, models)


def _positive_probability(df: DataFrame, model: GBTClassificationModel, name: str) -> DataFrame:
    m = model.copy()
    m.setFeaturesCol("_x")
    m.setProbabilityCol(f"_prob_{name}")
    m.setRawPredictionCol(f"_raw_{name}")
    m.setPredictionCol(f"_pred_{name}")
    out = m.transform(df)
    return out.withColumn(name, vector_to_array(F.col(f"_prob_{name}"))[1]).drop(
        f"_prob_{name}", f"_raw_{name}", f"_pred_{name}"
    )


def class_probabilities(df: DataFrame, model: FailureClassifier | None) -> DataFrame:
    """Add ``probabilities`` (class id -> probability) for rows with ``features``."""
    if model is None or not model.models:
        only = model.classes[0] if model is not None else 0
        return df.withColumn("probabilities", F.create_map(F.lit(only), F.lit(1.0)))
    scored = df.withColumn("_x", array_to_vector("features"))
    classes = model.classes
    if len(classes) == 2:
        scored = _positive_probability(scored, model.models[0], "_p1")
        probs: list[Column] = [F.lit(1.0) - F.col("_p1"), F.col("_p1")]
        temp = ["_p1"]
    else:
        temp = []
        for c, m in zip(classes, model.models):
            scored = _positive_probability(scored, m, f"_p{c}")
            temp.append(f"_p{c}")
        total = sum((F.col(t) for t in temp), F.lit(0.0))
        probs = [F.col(t) / total for t in temp]
    return scored.withColumn(
        "probabilities",
        F.map_from_arrays(F.array(*[F.lit(c) for c in classes]), F.array(*probs)),
    ).drop("_x", *temp)


def predict_failure(df: DataFrame, model: FailureClassifier | None) -> DataFrame:
    """Add ``class_id`` (largest probability, lowest id on ties),
    ``class_name``, ``confidence`` and ``probabilities``.
    Untrained: 0, 'normal', 0.0 and {0: 1.0}."""
    from rigwatch.operators.health import top_class

    if model is None:
        return df.withColumns(
            {
                "class_id": F.lit(0),
                "class_name": F.lit(FAILURE_CLASSES[0]),
                "confidence": F.lit(0.0),
                "probabilities": F.create_map(F.lit(0), F.lit(1.0)),
            }
        )
    scored = class_probabilities(df, model)
    cid = top_class(F.col("probabilities"))
    return scored.withColumns(
        {
            "class_id": cid,
            "class_name": F.coalesce(failure_name(cid), F.lit(FAILURE_CLASSES[0])),
            "confidence": F.array_max(F.map_values("probabilities")),
        }
    )


def tree_tables(spark: SparkSession, model: GBTClassificationModel, path: str):
    """The boosted model's trees as :class:`rigwatch.ml.treeshap.TreeTable`
    objects, read from the model's saved node table under ``path``."""
    from rigwatch.ml.treeshap import TreeTable

    model.write().overwrite().save(path)
    data = spark.read.parquet(os.path.join(path, "data")).select(
        "treeID",
        F.col("nodeData.id").alias("id"),
        F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("leftChild"),
        F.col("nodeData.rightChild").alias("rightChild"),
        F.col("nodeData.rawCount").alias("rawCount"),
        F.col("nodeData.split.featureIndex").alias("featureIndex"),
        F.coalesce(F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)), F.lit(0.0)).alias(
            "threshold"
        ),
    ).toPandas()
    weights = list(model.treeWeights)
    return [TreeTable(data[data["treeID"] == t], weights[t]) for t in range(len(weights))]


EXPLAIN_SCHEMA = (
    "device_id string, timestamp timestamp, class_id int, base_value double, margin double, "
    "top_contributions array<struct<feature:string,contribution:double>>"
)


def explain_failure(
    df: DataFrame, model: FailureClassifier | None, work_path: str, top: int = 3
) -> DataFrame:
    """Per reading and explained class: the expected margin, the reading's
    margin and its ``top`` feature contributions by absolute size (TreeSHAP).
    Untrained: zero contributions for class 0."""
    from rigwatch.ml.treeshap import TreeTable, explain, margin
    from rigwatch.session import ship_code_to_workers

    ship_code_to_workers()
    spark = df.sparkSession
    names = list(model.feature_names) if model else list(FEATURE_NAMES)
    explained: list[tuple[int, list]] = []
    if model is not None and model.models:
        targets = model.classes[1:] if len(model.classes) == 2 else model.classes
        for i, (c, m) in enumerate(zip(targets, model.models)):
            explained.append((int(c), tree_tables(spark, m, os.path.join(work_path, f"class_{c}"))))
    else:
        explained.append((int(model.classes[0]) if model else 0, []))
    # Broadcast plain arrays; executors need no copy of this package to read them.
    bc = spark.sparkContext.broadcast([(c, [t.to_arrays() for t in trees]) for c, trees in explained])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [(c, [TreeTable.from_arrays(a) for a in arrays]) for c, arrays in bc.value]
        for rows in _gathered(batches, ROWS_EXPLAINED_AT_ONCE):
            n = rows.num_rows
            x = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(n, -1)
            for c, trees in models:
                phi, base = explain(trees, x)
                order = np.argsort(-np.abs(phi), axis=1, kind="stable")[:, :top]
                contributions = pa.StructArray.from_arrays(
                    [pa.array(names).take(pa.array(order.ravel())), np.take_along_axis(phi, order, axis=1).ravel()],
                    ["feature", "contribution"],
                )
                ends = np.arange(n + 1, dtype=np.int32) * order.shape[1]
                columns = {
                    "device_id": rows["device_id"],
                    "timestamp": rows["timestamp"],
                    "class_id": np.full(n, c, dtype=np.int32),
                    "base_value": np.full(n, base),
                    "margin": margin(trees, x),
                    "top_contributions": pa.ListArray.from_arrays(pa.array(ends), contributions),
                }
                yield from pa.table(columns).to_batches()

    return df.select("device_id", "timestamp", "features").mapInArrow(run, EXPLAIN_SCHEMA)


def _gathered(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of at least ``size`` rows, except for the last one."""
    kept, rows = [], 0
    for batch in batches:
        kept.append(batch)
        rows += batch.num_rows
        if rows >= size:
            yield pa.Table.from_batches(kept)
            kept, rows = [], 0
    if rows:
        yield pa.Table.from_batches(kept)
