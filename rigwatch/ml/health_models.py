"""The three health models as one bundle: training, storage and scoring.

Training reads valid telemetry: the sensor statistics of healthy readings,
the sequence model on healthy readings' 48-step windows, the isolation
forest on healthy readings' standardised sensors and the failure classifier
on every valid reading's 28 features. Scoring covers every reading, invalid and
repeated ones too. It lays each device's readings out once
(:mod:`rigwatch.operators.sequence`) and derives both the sequence window and the
classifier features in that single pass.
"""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.config import SENSORS
from rigwatch.ml.failure_classifier import (
    FailureClassifier,
    fit_failure_classifier,
    observed_classes,
    predict_failure,
)
from rigwatch.ml.isolation_forest import (
    UNLIKELY,
    IsolationForestModel,
    fit_isolation_forest,
    forest_scores,
    score_isolation_forest,
)
from rigwatch.ml.sequence_model import SequenceModel, fit_sequence_model, reconstruction_errors, score_sequences
from rigwatch.operators import health as H
from rigwatch.operators.model_inputs import (
    SEQUENCE_LENGTH,
    STD_EPSILON,
    label_expr,
    sensor_stats,
)
from rigwatch.operators.sequence import (
    CHUNK_KEYS,
    DEFAULT_LAYOUT,
    HALO,
    SequenceLayout,
    drop_layout,
    first_of_group,
    in_chunk_order,
    ordered_frames,
)
from rigwatch.session import ship_code_to_workers
from rigwatch.sources.stored import read_if_stored

log = logging.getLogger(__name__)

Z_COLUMNS = [f"z_{s}" for s in SENSORS]
MIN_HEALTHY_ROWS = 100
#: Readings in the short means and deviations among the classifier's features.
SHORT_FRAME = 5
#: What a reading's history gives the models.
HISTORY_COLUMNS = ("window", "features")
#: Readings whose windows are made at a time: under 3 MB of them.
ROWS_AT_ONCE = 1_000

@dataclass
class Measures:
    """Columns to add to readings: functions that give a number for each row of a matrix,
    which holds the readings' flat windows or their z-scores."""

    of_windows: dict[str, Callable[[np.ndarray], np.ndarray]] = field(default_factory=dict)
    of_readings: dict[str, Callable[[np.ndarray], np.ndarray]] = field(default_factory=dict)


@dataclass
class HealthModels:
    stats: dict[str, float] | None
    sequence: SequenceModel | None
    forest: IsolationForestModel | None
    classifier: FailureClassifier | None

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the models under ``path``, replacing those stored before. The scaler
        table also lists the trained parts, so an older part never comes back."""
        parts = {p: getattr(self, p) is not None for p in ("sequence", "forest", "classifier")}
        row = (json.dumps(self.stats), json.dumps(parts))
        spark.createDataFrame([row], "stats string, parts string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(os.path.join(path, "scaler"))
        if self.sequence is not None:
            self.sequence.save(spark, os.path.join(path, "sequence_model"))
        if self.forest is not None:
            self.forest.save(spark, os.path.join(path, "isolation_forest"))
        if self.classifier is not None:
            self.classifier.save(spark, os.path.join(path, "failure_classifier"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "HealthModels":
        """Models saved under ``path``; untrained ones if nothing was saved there.
        Models that are there but can't be read are an error."""
        stored = read_if_stored(spark, os.path.join(path, "scaler"))
        if stored is None:
            return cls(None, None, None, None)
        row = stored.first()
        trained = json.loads(row["parts"])

        def part(name: str, kind, folder: str):
            if not trained[name]:
                return None
            model = kind.load(spark, os.path.join(path, folder))
            if model is None:
                raise FileNotFoundError(f"{folder} is missing under {path}")
            return model

        return cls(
            json.loads(row["stats"]),
            part("sequence", SequenceModel, "sequence_model"),
            part("forest", IsolationForestModel, "isolation_forest"),
            part("classifier", FailureClassifier, "failure_classifier"),
        )


def _stats_dict(validated: DataFrame) -> dict[str, float]:
    """Sensor statistics of healthy readings; a NaN reading says nothing, as a null."""
    numbers = {s: F.nanvl(F.col(s).cast("double"), F.lit(None).cast("double")) for s in SENSORS}
    row = sensor_stats(validated.withColumns(numbers)).first()
    return {k: (float(v) if v is not None else None) for k, v in row.asDict().items()}


def _standardised(rows: DataFrame, stats: dict[str, float] | None) -> DataFrame:
    cols = []
    for s in SENSORS:
        mean = (stats or {}).get(f"mean_{s}")
        std = (stats or {}).get(f"std_{s}")
        if mean is None or std is None:
            cols.append(F.lit(None).cast("double").alias(f"z_{s}"))
        else:
            cols.append(
                ((F.col(s).cast("double") - F.lit(mean)) / F.lit(std + STD_EPSILON)).alias(f"z_{s}")
            )
    return rows.select("*", *cols)


def _finite_or_zero(c):
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)


def model_inputs_frame(
    readings: DataFrame,
    stats: dict[str, float] | None,
    layout: SequenceLayout = DEFAULT_LAYOUT,
    length: int = SEQUENCE_LENGTH,
    wanted: tuple[str, ...] = HISTORY_COLUMNS,
    packed: bool = False,
    measures: Measures | None = None,
) -> DataFrame:
    """The readings with z-scores, the flat ``window`` and ``features`` (those
    ``wanted``), computed over one per-device layout. ``packed`` windows are the
    bytes of their numbers, which pass between Spark and Python many times faster.
    ``measures`` see the windows where these are made, so that no window leaves its task.

    History holds valid readings only: an invalid reading sees the valid ones before
    it and itself, and no other reading sees it.
    """
    laid = in_chunk_order(ordered_frames(readings, lookback=length - 1, layout=layout, counted="is_valid"))
    return with_history(laid, stats, length, wanted, packed, measures)


def standardised_readings(readings: DataFrame, stats: dict[str, float] | None) -> DataFrame:
    """The readings with z-scores. Models see missing and NaN readings as 0 (the fleet mean)."""
    return _standardised(readings, stats).withColumns({z: _finite_or_zero(F.col(z)) for z in Z_COLUMNS})


def _with_numbers(laid: DataFrame, stats: dict[str, float] | None) -> DataFrame:
    """The readings with the numbers that histories consist of."""
    sensors = {f"_f_{s}": _finite_or_zero(F.col(s).cast("double")) for s in SENSORS}
    return standardised_readings(laid, stats).withColumns(sensors)


def with_history(
    laid: DataFrame,
    stats: dict[str, float] | None,
    length: int,
    wanted: tuple[str, ...],
    packed: bool = False,
    measures: Measures | None = None,
) -> DataFrame:
    """The inputs of :func:`model_inputs_frame` for readings that are laid out in order.

    Windows repeat each reading ``length`` times, so they are made batch by batch
    where they are read, and never sorted, shuffled or stored.
    """
    ship_code_to_workers()
    measures = measures or Measures()
    rows = _with_numbers(laid, stats)
    kinds = {name: T.ArrayType(T.DoubleType()) for name in wanted}
    if packed and "window" in wanted:
        kinds["window"] = T.BinaryType()
    measured = [*measures.of_readings, *measures.of_windows]
    kinds = {n: T.DoubleType() for n in measures.of_readings} | kinds | {n: T.DoubleType() for n in measures.of_windows}
    added = [T.StructField(name, kind) for name, kind in kinds.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add_history(batches, length, wanted, packed, measures)

    out = drop_layout(rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added])))
    return out.drop(*[c for c in out.columns if c.startswith("_") and c not in measured])


def add_history(
    batches: Iterator[pa.RecordBatch],
    length: int,
    wanted: tuple[str, ...],
    packed: bool = False,
    measures: Measures | None = None,
) -> Iterator[pa.RecordBatch]:
    """Add ``window``, ``features`` and ``measures`` to rows that come in order, each
    (device, chunk) in a row."""
    measures = measures or Measures()
    for part, z, f, history in _histories(_measured(batches, measures), length):
        windows = _windows(z, *history, length) if measures.of_windows or "window" in wanted else None
        made = {
            "window": lambda: (_bytes if packed else _lists)(windows),
            "features": lambda: _lists(_recent_features(f, *history)),
        }
        columns = [made[name]() for name in wanted]
        columns += [pa.array(measure(windows)) for measure in measures.of_windows.values()]
        yield pa.record_batch([*part.columns, *columns], [*part.schema.names, *wanted, *measures.of_windows])


def _measured(batches: Iterator[pa.RecordBatch], measures: Measures) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, measure in measures.of_readings.items():
            z = np.stack([batch[c].to_numpy() for c in Z_COLUMNS], axis=1)
            batch = batch.append_column(name, pa.array(measure(z)))
        yield batch


def _healthy_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The windows of the healthy readings among rows that come in order."""
    for part, z, _, history in _histories(batches, SEQUENCE_LENGTH):
        healthy, copy = (part[c].fill_null(False).to_numpy(zero_copy_only=False) for c in ("is_healthy", HALO))
        if (healthy & ~copy).any():
            yield _windows(z, *history, SEQUENCE_LENGTH)[healthy & ~copy]


def _histories(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, tuple[np.ndarray, ...]]]:
    """Small parts of the batches; the z-scores and sensors of their rows and of those before
    them, also of earlier batches; and where each row's history lies, as :func:`_windows` takes it."""
    numbers = [*Z_COLUMNS, *(f"_f_{s}" for s in SENSORS)]
    needed = [*CHUNK_KEYS, "is_valid", *numbers]
    earlier = None
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            rows = pa.Table.from_batches([part]).select(needed)
            rows = rows if earlier is None else pa.concat_tables([earlier, rows])
            valid = rows["is_valid"].combine_chunks().fill_null(False).to_numpy(zero_copy_only=False)
            places = np.flatnonzero(valid)
            at = np.arange(rows.num_rows - part.num_rows, rows.num_rows)
            before = np.cumsum(valid) - valid
            known = before - before[first_of_group(rows)]
            values = np.stack([rows[c].to_numpy() for c in numbers], axis=1)
            z, f = values[:, : len(SENSORS)], values[:, len(SENSORS) :]
            earlier = rows.take(places[-(length - 1) :]) if length > 1 else None
            yield part, z, f, (places, at, before[at], known[at])


def _lists(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as a list."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def _bytes(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as the bytes of its numbers."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1] * values.itemsize
    buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def _windows(
    z: np.ndarray, places: np.ndarray, at: np.ndarray, before: np.ndarray, known: np.ndarray, length: int
) -> np.ndarray:
    """The rows ``at`` with up to ``length`` - 1 valid ones before them, oldest first, then zeros.

    ``places`` are the valid rows, ``before`` counts those before a row, and ``known``
    those of them that belong to its device.
    """
    step = np.arange(length)
    reach = np.minimum(known, length - 1)[:, None]
    nothing = len(z)
    source = np.append(places, nothing).take((before[:, None] - reach) + step, mode="clip")
    source = np.where(step < reach, source, np.where(step == reach, at[:, None], nothing))
    return np.vstack([z, np.zeros((1, z.shape[1]))])[source].reshape(len(at), -1)


def _recent_features(
    f: np.ndarray, places: np.ndarray, at: np.ndarray, before: np.ndarray, known: np.ndarray
) -> np.ndarray:
    """The 28 classifier features of the rows ``at``: sensors, differences to the valid row
    before, and means and deviations over ``SHORT_FRAME`` rows."""
    x = f[at]
    # Differences from the reading itself, so that steady sensors deviate by exactly 0.
    away = []
    for k in range(1, SHORT_FRAME):
        source = np.append(places, 0).take(before - k, mode="clip")
        away.append(np.where((known >= k)[:, None], f[source] - x, 0.0))
    n = 1 + np.minimum(known, SHORT_FRAME - 1)[:, None]
    total, squares = sum(away[1:], away[0]), sum((a * a for a in away[1:]), away[0] * away[0])
    variance = np.maximum((squares - total * total / n) / np.maximum(n - 1, 1), 0.0)
    return np.hstack([x, -away[0], x + total / n, np.where(n > 1, np.sqrt(variance), 0.0)])


def train_models(
    validated: DataFrame,
    trees: int = 200,
    latent: int = 16,
    rounds: int = 100,
    depth: int = 6,
    rate: float = 0.1,
    seed: int = 42,
    layout: SequenceLayout = DEFAULT_LAYOUT,
) -> HealthModels:
    """Fit the sequence model, the isolation forest and the failure
    classifier on valid telemetry (labels from the device's failure type)."""
    ship_code_to_workers()
    stats = _stats_dict(validated)
    valid = validated.filter(F.col("is_valid"))
    laid = in_chunk_order(ordered_frames(valid, lookback=SEQUENCE_LENGTH - 1, layout=layout))
    # Stored in order and without windows, which take some fifty times the room.
    laid = laid.select(
        *CHUNK_KEYS, HALO, *SENSORS, "is_valid", "is_healthy", label_expr().alias("label")
    ).persist(StorageLevel.DISK_ONLY)
    try:
        healthy = standardised_readings(laid.filter(F.col("is_healthy") & ~F.col(HALO)), stats).select(*Z_COLUMNS)
        n_valid, n_healthy = laid.where(~F.col(HALO)).agg(F.count(F.lit(1)), F.count_if("is_healthy")).first()
        if n_healthy < MIN_HEALTHY_ROWS:
            log.warning("only %d healthy readings to train the detectors on", n_healthy)
        sequence = fit_sequence_model(_with_numbers(laid, stats), latent=latent, windows=_healthy_windows)
        forest = (
            fit_isolation_forest(healthy, Z_COLUMNS, trees=trees, seed=seed) if n_healthy else None
        )
        recent = with_history(laid, stats, SEQUENCE_LENGTH, ("features",))
        classifier = fit_failure_classifier(
            recent.select("features", "label"),
            rounds=rounds,
            depth=depth,
            rate=rate,
            seed=seed,
            classes=observed_classes(laid),
            total=n_valid,
        )
    finally:
        laid.unpersist()
    return HealthModels(stats, sequence, forest, classifier)


def detector_measures(spark: SparkSession, models: HealthModels) -> Measures:
    """What the trained detectors measure on a reading, for :func:`model_inputs_frame`."""
    measures = Measures()
    # Broadcast plain data; executors need no copy of this package to read it.
    if models.sequence is not None:
        sequence = spark.sparkContext.broadcast((models.sequence.mean, models.sequence.components))
        measures.of_windows["anomaly_score"] = lambda windows: reconstruction_errors(windows, *sequence.value)
    if models.forest is not None:
        places = [Z_COLUMNS.index(name) for name in models.forest.features]
        forest = spark.sparkContext.broadcast(models.forest.scoring_data())
        measures.of_readings[UNLIKELY] = lambda z: -forest_scores(*forest.value, z[:, places])
    return measures


def score_detectors(inputs: DataFrame, models: HealthModels) -> DataFrame:
    """Sequence score and flag, isolation-forest score and flag, for readings with their
    :func:`detector_measures`."""
    seq = score_sequences(inputs, models.sequence, measured=True)
    with_forest = score_isolation_forest(
        seq.withColumnRenamed("is_anomaly", "_seq_flag"), models.forest, measured=True
    )
    return with_forest.select(
        *[c for c in with_forest.columns if c not in ("raw_score", "score", "is_anomaly", "label", "_seq_flag")],
        F.col("_seq_flag").alias("is_anomaly"),
        F.col("is_anomaly").alias("if_anomaly"),
        F.col("score").alias("if_score"),
    )


def evaluate_health(
    validated: DataFrame,
    models: HealthModels,
    exclude_normal: bool = False,
    layout: SequenceLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Per reading: sequence score and flag, forest flag, failure
    probabilities, then health score, status and predicted failure. Without
    a sequence model the score is 0 and the status 'unknown'."""
    measures = detector_measures(validated.sparkSession, models)
    inputs = model_inputs_frame(validated, models.stats, layout, wanted=("features",), measures=measures)
    predicted = predict_failure(score_detectors(inputs, models), models.classifier)
    scored = H.health_status(predicted, exclude_normal)
    if models.sequence is None:
        scored = scored.withColumns({"health_score": F.lit(0.0), "status": F.lit("unknown")})
    return scored
