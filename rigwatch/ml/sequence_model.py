"""Sequence anomaly model: reconstruction of 48-step sensor windows through a
16-wide linear bottleneck (principal components), with a threshold at the
95th percentile of training reconstruction error.

Fitting reads all healthy windows: their mean and the 336 x 336 matrix of their
products are summed on the executors, and its eigenvectors are the components.
Scoring projects each window and measures the mean squared reconstruction error
with numpy. A window takes some fifty times the room of a reading, so callers can make
windows where they are read; then only the errors leave Python.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators.quantiles import quantile as precise_quantile
from rigwatch.session import ship_code_to_workers
from rigwatch.sources.stored import read_if_stored

#: Windows in one matrix: under 3 MB of them.
ROWS_AT_ONCE = 1_000


@dataclass
class SequenceModel:
    mean: np.ndarray
    components: np.ndarray
    threshold: float

    def errors(self, windows: np.ndarray) -> np.ndarray:
        return reconstruction_errors(windows, self.mean, self.components)

    def save(self, spark: SparkSession, path: str) -> None:
        meta = {
            "mean": self.mean.tolist(),
            "components": self.components.tolist(),
            "threshold": self.threshold,
        }
        spark.createDataFrame(pd.DataFrame({"model": [json.dumps(meta)]})).coalesce(1).write.mode(
            "overwrite"
        ).parquet(os.path.join(path, "sequence"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SequenceModel | None":
        stored = read_if_stored(spark, os.path.join(path, "sequence"))
        if stored is None:
            return None
        meta = json.loads(stored.first()["model"])
        return cls(np.array(meta["mean"]), np.array(meta["components"]), float(meta["threshold"]))


def reconstruction_errors(windows: np.ndarray, mean: np.ndarray, components: np.ndarray) -> np.ndarray:
    """Mean squared error of each window against its projection on the components."""
    centred = windows - mean[None, :]
    recon = (centred @ components) @ components.T
    return np.mean((centred - recon) ** 2, axis=1)


def _stored_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The windows in the first column."""
    for batch in batches:
        yield from _matrices(batch.column(0))


def _sums(matrices: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The number, sum and products (X'X) of a task's windows, as one row of bytes."""
    found = None
    for x in matrices:
        x = np.hstack([np.ones((len(x), 1)), x])
        found = x.T @ x if found is None else found + x.T @ x
    if found is not None:
        yield pa.record_batch([pa.array([found.tobytes()])], ["sums"])


def _matrices(windows: pa.Array) -> Iterator[np.ndarray]:
    """Windows, as lists or as the bytes of their numbers, in matrices of at most
    ``ROWS_AT_ONCE`` rows."""
    for start in range(0, len(windows), ROWS_AT_ONCE):
        part = windows.slice(start, ROWS_AT_ONCE)
        if pa.types.is_binary(part.type):
            _, ends, numbers = part.buffers()
            first, last = np.frombuffer(ends, dtype=np.int32)[[part.offset, part.offset + len(part)]]
            yield np.frombuffer(numbers[int(first) : int(last)]).reshape(len(part), -1)
            continue
        yield part.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(part), -1)


def fit_sequence_model(
    rows: DataFrame,
    latent: int = 16,
    quantile: float = 0.95,
    windows: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]] | None = None,
) -> SequenceModel | None:
    """Fit on a ``window`` column of flat arrays or their bytes (healthy readings), all of them;
    or on what ``windows`` makes of a task's rows, as matrices with a window in each row.
    Returns None when there is nothing to fit. Reads the rows twice and stores no windows."""
    ship_code_to_workers()
    if windows is None:
        rows, windows = rows.select("window"), _stored_windows
    sums = rows.mapInArrow(lambda batches: _sums(windows(batches)), "sums binary").rdd.map(lambda r: np.frombuffer(r[0]))
    # Each task's sums take under 1 MB and are added up on the executors.
    total = sums.treeAggregate(0.0, add, add)
    if np.isscalar(total):
        return None
    width = math.isqrt(len(total))
    products = total.reshape(width, width)
    n, mean = products[0, 0], products[0, 1:] / products[0, 0]
    spread = products[1:, 1:] / n - np.outer(mean, mean)
    # eigh lists the directions of largest variance last.
    components = np.linalg.eigh(spread)[1][:, ::-1][:, : int(min(latent, len(mean), n))]
    model = SequenceModel(mean, components, 0.0)
    shared = rows.sparkSession.sparkContext.broadcast((model.mean, model.components))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in windows(batches):
            yield pa.record_batch([pa.array(reconstruction_errors(x, *shared.value))], ["anomaly_score"])

    errors = rows.mapInArrow(measure, "anomaly_score double")
    model.threshold = precise_quantile(errors, "anomaly_score", quantile)
    return model


def score_sequences(windows: DataFrame, model: SequenceModel | None, measured: bool = False) -> DataFrame:
    """Add ``anomaly_score`` (mean squared reconstruction error) and
    ``is_anomaly`` (score above the threshold) for each ``window``.
    Without a model: 0 and false. Rows that are ``measured`` have their ``anomaly_score``
    already, from where their windows were made."""
    if model is None:
        return windows.withColumns({"anomaly_score": F.lit(0.0), "is_anomaly": F.lit(False)})
    above = F.col("anomaly_score") > F.lit(float(model.threshold))
    if measured:
        return windows.withColumn("is_anomaly", above)
    ship_code_to_workers()
    # Broadcast plain arrays; executors need no copy of this package to read them.
    shared = windows.sparkSession.sparkContext.broadcast((model.mean, model.components))

    @F.arrow_udf("double")
    def error(window: pa.Array) -> pa.Array:
        errors = [reconstruction_errors(x, *shared.value) for x in _matrices(window)]
        return pa.array(np.concatenate([np.zeros(0), *errors]))

    return windows.withColumn("anomaly_score", error("window")).withColumn("is_anomaly", above)
