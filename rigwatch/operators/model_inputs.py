"""Model inputs: training rows, labels, standardisation, sampling and the
per-device feature vectors and sequence windows the models read.

Only valid readings train or feed the models. Per-device history is read in
time order over the sequence layout, so no window crosses devices and no
device sits in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.operators.sampling import hash_sample
from rigwatch.config import SENSORS
from rigwatch.operators.sequence import (
    DEFAULT_LAYOUT,
    SequenceLayout,
    chunk_window,
    drop_layout,
    ordered_frames,
)

# Failure type -> class id; anything else (or a healthy device) is class 0.
FAILURE_TYPE_CLASS = {"thermal": 1, "hashboard": 2, "psu": 3}
SEQUENCE_LENGTH = 48
STD_EPSILON = 1e-8


def sensor_columns() -> list[Column]:
    return [
        F.col(s).cast("int" if s == "error_count" else "double").alias(s) for s in SENSORS
    ]


def failure_class(failure_type: Column) -> Column:
    """Class id of an exact failure type name; 0 for anything else."""
    (first, first_id), *rest = FAILURE_TYPE_CLASS.items()
    out = F.when(failure_type == first, F.lit(first_id))
    for name, cid in rest:
        out = out.when(failure_type == name, F.lit(cid))
    return out.otherwise(F.lit(0))


def label_expr() -> Column:
    """0 for a healthy device, else the class of its failure type."""
    return F.when(F.col("is_healthy"), F.lit(0)).otherwise(failure_class(F.col("failure_type")))


def training_set(validated: DataFrame, healthy_only: bool = False) -> DataFrame:
    """Valid readings with the 7 sensors and a failure-class ``label``."""
    rows = validated.filter(F.col("is_valid"))
    if healthy_only:
        rows = rows.filter(F.col("is_healthy"))
    return rows.select("device_id", "timestamp", *sensor_columns(), label_expr().alias("label"))


def encode_labels(training: DataFrame) -> DataFrame:
    """Observed labels in ascending order -> consecutive indices from 0.

    The distinct labels are a handful of class ids, so ranking them with a
    global window is a single small task.
    """
    labels = training.select("label").distinct()
    return labels.select(
        "label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("index")
    )


def sensor_stats(validated: DataFrame) -> DataFrame:
    """One row: mean and population std of each sensor over valid, healthy
    readings (repeats counted, nulls ignored)."""
    healthy = validated.filter(F.col("is_valid") & F.col("is_healthy"))
    aggs = []
    for s in SENSORS:
        x = F.col(s).cast("double")
        aggs += [F.avg(x).alias(f"mean_{s}"), F.stddev_pop(x).alias(f"std_{s}")]
    return healthy.agg(*aggs)


def standardize(
    validated: DataFrame, stats: DataFrame | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Valid readings with ``z_<sensor>`` = (x - mean) / (std + 1e-8).

    The statistics are one row; each enters as a scalar subquery (Spark
    evaluates the shared aggregate once).
    """
    if stats is None:
        stats = sensor_stats(validated)
    rows = validated.filter(F.col("is_valid"))

    def stat(name: str) -> Column:
        return stats.select(name).scalar()

    z = [
        ((F.col(s).cast("double") - stat(f"mean_{s}")) / (stat(f"std_{s}") + F.lit(STD_EPSILON))).alias(
            f"z_{s}"
        )
        for s in SENSORS
    ]
    return rows.select("device_id", "timestamp", *keep, *z)


def sample_training(training: DataFrame, n: int = 10000, seed: int = 0) -> DataFrame:
    """min(n, rows) rows without replacement, the same for the same input
    and seed whatever the partitioning.
    """
    return hash_sample(training, n, seed)


def classifier_feature_columns() -> dict[str, Column]:
    w = chunk_window()
    w5 = w.rowsBetween(-4, 0)
    out: dict[str, Column] = {}
    for s in SENSORS:
        x = F.col(f"_f_{s}")
        out[f"_rate_{s}"] = F.coalesce(x - F.lag(x, 1).over(w), F.lit(0.0))
        out[f"_ma5_{s}"] = F.avg(x).over(w5)
        out[f"_std5_{s}"] = F.coalesce(F.stddev_samp(x).over(w5), F.lit(0.0))
    return out


def classifier_features(
    validated: DataFrame, layout: SequenceLayout = DEFAULT_LAYOUT, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Per valid reading, 28 doubles: the 7 sensors (null as 0), their
    differences to the previous valid reading (0 first), their means over the
    reading and up to 4 before, and sample standard deviations over the same
    rows (0 with fewer than two)."""
    rows = validated.filter(F.col("is_valid")).select(
        "*", *[F.coalesce(F.col(s).cast("double"), F.lit(0.0)).alias(f"_f_{s}") for s in SENSORS]
    )
    laid = ordered_frames(rows, lookback=4, layout=layout)
    feats = laid.withColumns(classifier_feature_columns())
    vector = F.array(
        *[F.col(f"_f_{s}") for s in SENSORS],
        *[F.col(f"_rate_{s}") for s in SENSORS],
        *[F.col(f"_ma5_{s}") for s in SENSORS],
        *[F.col(f"_std5_{s}") for s in SENSORS],
    )
    return drop_layout(feats.withColumn("features", vector)).select(
        "device_id", "timestamp", *keep, "features"
    )


def window_expr(vector: str, length: int, w) -> Column:
    """The row's and up to ``length - 1`` earlier vectors, oldest first,
    flattened and padded with zeros at the end.

    Built from ``length`` offset lookups (each O(1) per row) rather than a
    sliding ``collect_list``, which Spark would rebuild for every row.
    """
    width = len(SENSORS) * length
    lagged = [F.lag(vector, k).over(w) for k in range(length - 1, 0, -1)] + [F.col(vector)]
    history = F.flatten(F.array_compact(F.array(*lagged)))
    return F.concat(history, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(history)))


def sequence_windows(
    standardized: DataFrame,
    length: int = SEQUENCE_LENGTH,
    layout: SequenceLayout = DEFAULT_LAYOUT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Per standardised reading, its device's last ``length`` z-vectors
    (oldest first, nulls as 0) flattened to ``7 x length`` doubles; a short
    history is followed by zeros."""
    z = F.array(*[F.coalesce(F.col(f"z_{s}"), F.lit(0.0)) for s in SENSORS])
    tiebreak = tuple(f"z_{s}" for s in SENSORS)
    laid = ordered_frames(
        standardized.withColumn("_z", z), lookback=length - 1, tiebreak=tiebreak, layout=layout
    )
    padded = window_expr("_z", length, chunk_window(tiebreak=tiebreak))
    return drop_layout(laid.withColumn("window", padded)).select(
        "device_id", "timestamp", *keep, "window"
    )
