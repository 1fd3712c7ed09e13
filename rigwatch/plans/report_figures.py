"""Report figures kept current beside the telemetry that they come from.

A refresh reads only telemetry files that are new, changed or gone since the last one.
Their readings are counted and digested per date. Only dates whose readings differ are
computed again, from the files that hold them. A file that was renamed, or files that
were merged, change nothing.

Tables under the destination: ``figures`` by date, ``files`` with what each file held at
each refresh that saw it change, and ``runs``. A refresh notes its dates in ``runs``
before it replaces them, so the next one computes them again if it was stopped.
"""

from __future__ import annotations

import datetime as dt
import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.config import DEFAULTS, FleetSettings
from rigwatch.operators.daily_figures import DATE, MEANS, daily_figures
from rigwatch.operators.validation import flag_invalid
from rigwatch.plans.batch import kpi_core_frame, stage_path
from rigwatch.schema import RAW_COLUMNS
from rigwatch.session import use_utc
from rigwatch.sources.stored import read_if_stored
from rigwatch.sources.telemetry import select_ingest_columns

FIGURES_SCHEMA = ", ".join(
    [
        "device_id string, model string, operating_mode string, readings bigint",
        *(f"avg_{name} double, n_{name} bigint" for name in MEANS),
        "min_te double, max_te double, total_errors bigint, below_1 bigint, from_1 bigint, date date",
    ]
)
FILES_SCHEMA = (
    "run bigint, file string, path string, length bigint, modified timestamp, "
    "date date, readings bigint, digest decimal(38,0)"
)
RUNS_SCHEMA = "run bigint, dates array<date>, finished boolean"


def _read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Telemetry of exactly these files; marks that would match other names are escaped."""
    return spark.read.parquet(*[re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths])


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    found = read_if_stored(spark, path)
    return spark.createDataFrame([], schema) if found is None else found


def _changed_files(spark: SparkSession, source: str, known: DataFrame) -> DataFrame:
    """Files at ``source`` that ``known`` doesn't hold as they are now; gone ones have no length."""
    now = spark.read.format("binaryFile").load(source).select(
        F.col("_metadata.file_path").alias("file"), "path", "length", F.col("modificationTime").alias("modified")
    )
    before = known.where(F.col("length").isNotNull()).select(
        "file", F.col("length").alias("old_length"), F.col("modified").alias("old_modified")
    )
    same = F.col("length").eqNullSafe(F.col("old_length")) & F.col("modified").eqNullSafe(F.col("old_modified"))
    return now.join(before.distinct(), "file", "full").where(~same).select("file", "path", "length", "modified")


def _contents(spark: SparkSession, changed: list, run: int) -> DataFrame:
    """What each changed file holds: readings and their digest per date."""
    files = spark.createDataFrame(changed, "file string, path string, length bigint, modified timestamp")
    paths = [f.path for f in changed if f.length is not None]
    held = spark.createDataFrame([], "file string, date date, readings bigint, digest decimal(38,0)")
    if paths:
        # A null leaves a hash as it is, so where the nulls are is hashed too.
        digest = F.xxhash64(*RAW_COLUMNS, *[F.isnull(c) for c in RAW_COLUMNS]).cast("decimal(38,0)")
        readings = _read_files(spark, paths).where(F.col("timestamp").isNotNull())
        held = readings.groupBy(F.col("_metadata.file_path").alias("file"), F.to_date("timestamp").alias(DATE)).agg(
            F.count(F.lit(1)).alias("readings"), F.sum(digest).cast("decimal(38,0)").alias("digest")
        )
    return files.join(held, "file", "left").withColumn("run", F.lit(run).cast("bigint"))


def _write_figures(
    spark: SparkSession, paths: list[str], dates: list[dt.date], dest: str, settings: FleetSettings
) -> None:
    """Replace the figures of ``dates``. A row without readings stands for each date, so
    that a date is also replaced if nothing is left of it."""
    figures = spark.createDataFrame([(d, 0) for d in dates], "date date, readings bigint")
    if paths:
        readings = flag_invalid(select_ingest_columns(_read_files(spark, paths)), settings)
        kpi = kpi_core_frame(readings.where(F.to_date("timestamp").isin(dates)), settings)
        figures = daily_figures(kpi).unionByName(figures, allowMissingColumns=True)
    figures.hint("rebalance", DATE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        DATE
    ).parquet(stage_path(dest, "figures"))


def refresh_figures(
    spark: SparkSession, source: str, dest: str, settings: FleetSettings = DEFAULTS
) -> list[dt.date]:
    """Bring the figures under ``dest`` up to date with the telemetry files at ``source``,
    and return the dates that were computed again.

    Readings without a time are left out. ``dest`` is for one source and one set of
    settings, and for one refresh at a time.
    """
    use_utc(spark)
    runs = _stored(spark, stage_path(dest, "runs"), RUNS_SCHEMA).collect()
    run = max((r.run for r in runs), default=0) + 1
    finished = {r.run for r in runs if r.finished}
    # A finished run has made good those stopped before it.
    stopped = {d for r in runs if r.run > max(finished, default=0) for d in r.dates}

    newest = Window.partitionBy("file").orderBy(F.desc("run"))
    files = _stored(spark, stage_path(dest, "files"), FILES_SCHEMA)
    known = files.withColumn("age", F.rank().over(newest)).where("age = 1").drop("age")
    # As many rows as files, which Spark's own list of the source holds as well.
    changed = _changed_files(spark, source, known).collect()
    if finished and not changed and not stopped:
        return []
    staged = os.path.join(dest, "staged", uuid.uuid4().hex)
    _contents(spark, changed, run).write.parquet(staged)
    new = spark.read.parquet(staged)

    replaced = known.join(new.select("file").distinct(), "file", "left_semi")
    difference = new.select(DATE, "readings", "digest").unionByName(
        replaced.select(DATE, (-F.col("readings")).alias("readings"), (-F.col("digest")).alias("digest"))
    )
    sums = difference.where(F.col(DATE).isNotNull()).groupBy(DATE).agg(F.sum("readings").alias("n"), F.sum("digest").alias("d"))
    dates = sorted(stopped | {r[0] for r in sums.where("n != 0 OR d != 0").select(DATE).collect()})

    def note(finished: bool) -> None:
        row = spark.createDataFrame([(run, dates, finished)], RUNS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(stage_path(dest, "runs"))

    note(False)
    if dates or not finished:
        current = known.join(new.select("file").distinct(), "file", "left_anti").unionByName(new)
        holding = current.where(F.col(DATE).isin(dates)).select("path").distinct()
        _write_figures(spark, [r.path for r in holding.collect()], dates, dest, settings)
    new.repartition("file").write.mode("append").parquet(stage_path(dest, "files"))
    note(True)
    return dates


def read_figures(
    spark: SparkSession, dest: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Stored figures from date ``first`` to ``last``, both included; other dates aren't read."""
    figures = spark.read.schema(FIGURES_SCHEMA).parquet(stage_path(dest, "figures")).where("readings > 0")
    if first is not None:
        figures = figures.where(F.col(DATE) >= F.lit(first))
    return figures if last is None else figures.where(F.col(DATE) <= F.lit(last))
