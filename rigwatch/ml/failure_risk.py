"""The risk that a device fails soon, as a calibrated probability.

A logistic model reads the 28 classifier features of a reading, each as its distance
from the fleet's mean and as the square of that, since both unusually high and
unusually low sensors precede failures. A failure is rare, and a model is too sure of
what it has learned by heart. So its scores are calibrated on devices that a model of
the same kind hasn't seen. All readings take part in both steps.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.sources.stored import read_if_stored

#: Distances from the mean count up to this many standard deviations.
FURTHEST = 5.0
#: Calibration never flattens scores below this share of their spread.
LEAST_SLOPE = 0.05


@dataclass
class FailureRisk:
    """Risk = sigmoid of ``slope`` * score + ``offset``, or ``constant`` if all
    readings had the same label."""

    means: list[float]
    spreads: list[float]
    weights: list[float]
    slope: float
    offset: float
    constant: float | None = None

    def risk(self, features: Column) -> Column:
        if self.constant is not None:
            return F.lit(float(self.constant))
        terms = [x * F.lit(w) for x, w in zip(_inputs(features, self.means, self.spreads), self.weights, strict=True)]
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(self.slope) * reduce(add, terms) + F.lit(self.offset))))

    def save(self, spark: SparkSession, path: str) -> None:
        row = spark.createDataFrame([(json.dumps(asdict(self)),)], "model string")
        row.coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FailureRisk | None:
        """The model saved at ``path``, or None if there is none."""
        stored = read_if_stored(spark, path)
        return None if stored is None else cls(**json.loads(stored.first()["model"]))


def _number(features: Column, i: int) -> Column:
    """A feature, with NaN as null."""
    return F.nanvl(features[i], F.lit(None).cast("double"))


def _inputs(features: Column, means: list[float], spreads: list[float]) -> list[Column]:
    away = []
    for i, (mean, spread) in enumerate(zip(means, spreads, strict=True)):
        z = (_number(features, i) - F.lit(mean)) / F.lit(spread or 1.0)
        away.append(F.coalesce(F.greatest(F.lit(-FURTHEST), F.least(F.lit(FURTHEST), z)), F.lit(0.0)))
    return away + [x * x for x in away]


def _fit(rows: DataFrame, column: str, **options) -> LogisticRegressionModel:
    return LogisticRegression(featuresCol=column, labelCol="label", regParam=1e-4, maxIter=50, **options).fit(rows)


def _both_labels(rows: DataFrame) -> bool:
    low, high = rows.agg(F.min("label"), F.max("label")).first()
    return low != high


def fit_failure_risk(rows: DataFrame) -> FailureRisk | None:
    """Fit on rows with ``device_id``, ``features`` (array of doubles) and ``label``
    (1 if a failure followed, else 0). None without rows.

    The id only keeps a device's readings on one side while calibrating.
    """
    first = rows.select(F.size("features"), "label").first()
    if first is None:
        return None
    if not _both_labels(rows):
        return FailureRisk([], [], [], 1.0, 0.0, constant=float(first["label"]))
    features = F.col("features")
    figures = [f(_number(features, i)) for f in (F.avg, F.stddev_pop) for i in range(first[0])]
    figures = [x or 0.0 for x in rows.agg(*figures).first()]
    means, spreads = figures[: first[0]], figures[first[0] :]
    # On disk only: each fit keeps its own copy in memory and reads that once per iteration.
    data = rows.select(
        array_to_vector(F.array(*_inputs(features, means, spreads))).alias("x"),
        F.col("label").cast("double").alias("label"),
        F.pmod(F.xxhash64("device_id"), F.lit(2)).alias("half"),
    ).persist(StorageLevel.DISK_ONLY)
    model = _fit(data, "x")
    slope, offset = 1.0, model.intercept
    halves = [data.where(F.col("half") == i) for i in (0, 1)]
    if all(map(_both_labels, halves)):
        unseen = [_scores(half, _fit(other, "x")) for half, other in zip(halves, reversed(halves), strict=True)]
        bound = Matrices.dense(1, 1, [LEAST_SLOPE])
        line = _fit(unseen[0].union(unseen[1]), "score", lowerBoundsOnCoefficients=bound)
        slope = float(line.coefficients[0])
        offset = slope * model.intercept + line.intercept
    data.unpersist()
    return FailureRisk(means, spreads, model.coefficients.toArray().tolist(), slope, float(offset))


def _scores(rows: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(rows)
    return scored.select("label", array_to_vector(F.array(vector_to_array("rawPrediction")[1])).alias("score"))
