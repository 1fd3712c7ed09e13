"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) trained and applied on Spark.

Training never multiplies the table by the number of trees: a seeded hash
picks about twice the rows that the trees need during the scan, and each tree
grows from its first ``psi`` rows inside ``applyInPandas``. Trees are small fixed-size node tables (at most
``2 psi - 1`` nodes each), so the forest is collected and broadcast for
scoring, which runs as a vectorised numpy pass over Arrow batches.

Scores follow the usual convention: ``s = 2^(-E[h(x)] / c(psi))``; the
offset puts the ``contamination`` share of training rows below zero, and
``raw_score = -s - offset`` is negative for anomalies.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.operators.quantiles import quantile
from rigwatch.session import ship_code_to_workers
from rigwatch.sources.stored import read_if_stored

#: Rows that go down the trees together, few enough to stay in a processor's cache.
ROWS_AT_ONCE = 4_096

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
    ]
)


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a BST of n items."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + np.euler_gamma) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Grow one isolation tree; returns nodes (node, feature, threshold, left,
    right, size) with leaves marked by feature -1."""
    nodes: list[list] = []

    def build(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append([idx, -1, 0.0, -1, -1, int(len(rows))])
        if depth >= max_depth or len(rows) <= 1:
            return idx
        lo, hi = rows.min(axis=0), rows.max(axis=0)
        splittable = np.flatnonzero(hi > lo)
        if splittable.size == 0:
            return idx
        f = int(rng.choice(splittable))
        t = float(rng.uniform(lo[f], hi[f]))
        mask = rows[:, f] < t
        left = build(rows[mask], depth + 1)
        right = build(rows[~mask], depth + 1)
        nodes[idx][1:5] = [f, t, left, right]
        return idx

    build(x, 0)
    return [tuple(n) for n in nodes]


def _descents(nodes: pd.DataFrame) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each tree as its depth and, by node, feature, threshold, the two children (at twice
    the node's number, left first) and path length. A leaf leads to itself."""
    for _, t in nodes.groupby("tree", sort=True):
        t = t.sort_values("node")
        feature, own = t["feature"].to_numpy(), np.arange(len(t))
        inner = feature >= 0
        left, right = (np.where(inner, t[side].to_numpy(), own) for side in ("left", "right"))
        depth = np.zeros(len(t))
        for node in np.flatnonzero(inner):  # parents come before their children
            depth[[left[node], right[node]]] = depth[node] + 1.0
        children = np.stack([left, right], axis=1).ravel().astype(np.int64)
        length = depth + average_path_length(t["size"].to_numpy())
        yield int(depth.max()), np.where(inner, feature, 0), t["threshold"].to_numpy(dtype=float), children, length


def mean_path_lengths(forest: list[tuple], trees: int, x: np.ndarray) -> np.ndarray:
    """Mean path length of each row over all trees (leaf sizes adjusted), which come as
    :func:`_descents` gives them."""
    total = np.zeros(len(x))
    for start in range(0, len(x), ROWS_AT_ONCE):
        part = x[start : start + ROWS_AT_ONCE]
        n, values = len(part), part.T.ravel()
        row, found, limit, right = np.arange(n), np.empty(n), np.empty(n), np.empty(n, dtype=bool)
        at, place = np.empty(n, dtype=np.int64), np.empty(n, dtype=np.int64)
        for depth, feature, threshold, children, length in forest:
            column = feature.astype(np.int64) * n
            at[:] = 0
            # Results go to the same arrays again and again; "clip" spares a copy.
            for _ in range(depth):
                column.take(at, out=place, mode="clip")
                place += row
                values.take(place, out=found, mode="clip")
                threshold.take(at, out=limit, mode="clip")
                np.logical_not(np.less(found, limit, out=right), out=right)
                at *= 2
                at += right
                children.take(at, out=place, mode="clip")
                at, place = place, at
            total[start : start + ROWS_AT_ONCE] += length.take(at)
    return total / max(trees, 1)


def forest_scores(forest: list[tuple], psi: int, trees: int, x: np.ndarray) -> np.ndarray:
    """s = 2^(-E[h]/c(psi)), in (0, 1]; higher is more anomalous."""
    c = float(average_path_length(np.array([psi]))[0]) or 1.0
    return np.power(2.0, -mean_path_lengths(forest, trees, x) / c)


@dataclass
class IsolationForestModel:
    """A fitted forest: node table, sample size, offset and feature names."""

    features: list[str]
    psi: int
    offset: float
    nodes: pd.DataFrame = field(repr=False)
    trees: int = 0

    def scoring_data(self) -> tuple[list[tuple], int, int]:
        """What :func:`forest_scores` needs, as plain arrays and numbers."""
        return list(_descents(self.nodes)), int(self.psi), int(self.trees)

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean path length of each row over all trees (leaf sizes adjusted)."""
        return mean_path_lengths(list(_descents(self.nodes)), self.trees, x)

    def anomaly_scores(self, x: np.ndarray) -> np.ndarray:
        """s = 2^(-E[h]/c(psi)), in (0, 1]; higher is more anomalous."""
        return forest_scores(*self.scoring_data(), x)

    # Persistence: parameters as JSON, nodes as Parquet, both under ``path``.
    def save(self, spark: SparkSession, path: str) -> None:
        meta = {"features": self.features, "psi": self.psi, "offset": self.offset, "trees": self.trees}
        spark.createDataFrame(pd.DataFrame({"meta": [json.dumps(meta)]})).coalesce(1).write.mode(
            "overwrite"
        ).parquet(os.path.join(path, "meta"))
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(path, "nodes")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForestModel | None":
        """The saved forest, or None (untrained) when nothing is saved there."""
        stored = read_if_stored(spark, os.path.join(path, "meta"))
        if stored is None:
            return None
        meta = json.loads(stored.first()["meta"])
        nodes = spark.read.parquet(os.path.join(path, "nodes")).toPandas()
        return cls(meta["features"], int(meta["psi"]), float(meta["offset"]), nodes, int(meta["trees"]))


def _feature_matrix(pdf: pd.DataFrame, features: list[str]) -> np.ndarray:
    return np.column_stack(
        [pdf[f].to_numpy(dtype=np.float64, na_value=0.0) for f in features]
    ) if len(pdf) else np.zeros((0, len(features)))


def fit_isolation_forest(
    df: DataFrame,
    features: list[str],
    trees: int = 200,
    max_samples: int = 256,
    contamination: float = 0.05,
    seed: int = 42,
) -> IsolationForestModel:
    """Fit on the rows of ``df`` (e.g. standardised healthy readings; nulls
    count as 0) and set the offset from the training rows' scores."""
    ship_code_to_workers()
    n = df.count()
    psi = int(min(max_samples, max(n, 1)))
    depth = int(math.ceil(math.log2(max(psi, 2))))
    cols = [F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None)), F.lit(0.0)).alias(f) for f in features]
    drawn = draw_samples(df.select(*cols), n, trees, psi, seed)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        nodes = grow_tree(_feature_matrix(pdf, features), rng, depth)
        out = pd.DataFrame(nodes, columns=["node", "feature", "threshold", "left", "right", "size"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left": "int32",
                           "right": "int32", "size": "int32"})

    nodes = drawn.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    model = IsolationForestModel(list(features), psi, 0.0, nodes, trees)
    # Offset: the contamination quantile of -s over the training rows.
    scored = score_isolation_forest(df, model, raw_only=True)
    model.offset = quantile(scored, UNLIKELY, contamination) or 0.0
    return model


def draw_samples(rows: DataFrame, n: int, trees: int, size: int, seed: int) -> DataFrame:
    """Adds ``tree`` and repeats rows, so that each tree has ``size`` different rows.

    Every row applies to some trees, by a seeded hash, so that about twice as many
    rows apply as are needed; each tree then takes the first ``size``. The same
    rule holds for a few hundred rows and for any number.
    """
    wanted = 2.0 * trees * size
    tries = int(min(trees, max(1, math.ceil(wanted / max(n, 1)))))
    chance = min(1.0, wanted / (max(n, 1) * tries))
    key = F.xxhash64(F.lit(seed), *rows.columns)
    attempt = F.explode(F.sequence(F.lit(0), F.lit(tries - 1))).alias("_try")
    applied = rows.select("*", key.alias("_k"), attempt)
    tree = F.pmod(F.col("_k") + F.col("_try"), F.lit(trees)).cast("int")
    applied = applied.withColumn("tree", tree).withColumn("_k", F.xxhash64("_k", "_try"))
    applied = applied.where(F.pmod("_k", F.lit(1_000_000_007)) < chance * 1_000_000_007)
    first = Window.partitionBy("tree").orderBy("_k")
    return applied.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= size).drop(
        "_n", "_k", "_try"
    )


SCORE_FIELDS = "raw_score double, score double, is_anomaly boolean, label int"
#: -s of a row, before the offset.
UNLIKELY = "_neg_s"


def score_isolation_forest(
    df: DataFrame, model: IsolationForestModel | None, raw_only: bool = False, measured: bool = False
) -> DataFrame:
    """Add ``raw_score``, ``score`` = max(0, -raw), ``is_anomaly`` (raw < 0)
    and ``label`` (-1 anomaly, 1 normal). Without a model: 0, 0, false, 1.
    Rows that are ``measured`` have the column ``UNLIKELY`` already."""
    if model is None:
        return df.withColumns(
            {
                "raw_score": F.lit(0.0),
                "score": F.lit(0.0),
                "is_anomaly": F.lit(False),
                "label": F.lit(1),
            }
        )
    scored = df if measured else _measured(df, model)
    if raw_only:
        return scored
    raw = F.col("raw_score")
    return scored.withColumn("raw_score", F.col(UNLIKELY) - F.lit(float(model.offset))).drop(UNLIKELY).withColumns(
        {
            "score": F.greatest(F.lit(0.0), -raw),
            "is_anomaly": raw < 0,
            "label": F.when(raw < 0, F.lit(-1)).otherwise(F.lit(1)),
        }
    )


def _measured(df: DataFrame, model: IsolationForestModel) -> DataFrame:
    ship_code_to_workers()
    # Broadcast plain data; executors need no copy of this package to read it.
    shared = df.sparkSession.sparkContext.broadcast(model.scoring_data())

    @F.pandas_udf("double")
    def unlikely(rows: pd.Series) -> pd.Series:
        if not len(rows):
            return pd.Series([], dtype=float)
        return pd.Series(-forest_scores(*shared.value, np.stack(rows.to_numpy()).astype(float)))

    values = [F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None)), F.lit(0.0)) for f in model.features]
    return df.withColumn(UNLIKELY, unlikely(F.array(*values)))
