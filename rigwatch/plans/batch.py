"""The batch job: raw telemetry -> validated -> features -> KPIs -> stored tables.

Stages only add columns; no stage drops or adds rows. Invalid and repeated
readings flow through to the KPI table, and only model training leaves
invalid rows out.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.config import DEFAULTS, FleetSettings
from rigwatch.operators.features import (
    attach_minute_stats,
    device_features,
    fleet_columns,
    minute_stats,
)
from rigwatch.operators.kpi import kpi_columns
from rigwatch.operators.sequence import DEFAULT_LAYOUT, SequenceLayout
from rigwatch.operators.validation import flag_invalid, validation_report
from rigwatch.schema import (
    FEATURE_COLUMNS,
    INGESTED_COLUMNS,
    KPI_COLUMNS,
    RAW_COLUMNS,
    DEVICE_FEATURE_COLUMNS,
)
from rigwatch.session import use_utc
from rigwatch.sources.stored import read_if_stored
from rigwatch.sources.telemetry import ingest_telemetry

STAGE_TABLES = ("telemetry", "features", "features_enriched", "kpi")
DATE = "date"
#: Stage tables hold many measured numbers, which take a fifth less room than with Snappy.
STAGE_COMPRESSION = "zstd"
#: Up to so many dates, what one task holds of a date makes a file of its own.
FEW_DATES = 10


def validated_telemetry(
    spark: SparkSession, path: str, settings: FleetSettings = DEFAULTS
) -> DataFrame:
    """Ingest telemetry at ``path`` and flag implausible readings."""
    use_utc(spark)
    return flag_invalid(ingest_telemetry(spark, path), settings)


def enrich(
    validated: DataFrame,
    settings: FleetSettings = DEFAULTS,
    layout: SequenceLayout = DEFAULT_LAYOUT,
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Validated telemetry -> feature rows with their minute's fleet
    statistics and the KPI columns, in one plan: one layout for the device
    frames and one broadcast join of per-minute statistics. ``arrange`` gets
    the rows before that join, while they are narrower."""
    stats = minute_stats(validated)
    rows = attach_minute_stats(arrange(device_features(validated, settings, layout)), stats)
    return kpi_columns(rows.withColumns(fleet_columns()), settings)


def kpi_core_frame(validated: DataFrame, settings: FleetSettings = DEFAULTS) -> DataFrame:
    """Validated telemetry with the seven KPI columns but without the
    per-device rolling features: what fleet and device reports read. It
    needs one broadcast join of per-minute statistics and no shuffle of the
    readings."""
    from rigwatch.schema import KPI_ADDED_COLUMNS

    rows = attach_minute_stats(validated, minute_stats(validated))
    return kpi_columns(rows, settings).select(*INGESTED_COLUMNS, *KPI_ADDED_COLUMNS)


def kpi_frame(
    validated: DataFrame,
    settings: FleetSettings = DEFAULTS,
    layout: SequenceLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """The 49-column KPI table over validated telemetry (lazy)."""
    return enrich(validated, settings, layout).select(*KPI_COLUMNS)


def dated_kpi_frame(
    validated: DataFrame,
    settings: FleetSettings = DEFAULTS,
    layout: SequenceLayout = DEFAULT_LAYOUT,
    gathered: bool = False,
) -> DataFrame:
    """The KPI table as :func:`by_date` arranges it. Rows are shuffled and sorted before
    their minute's statistics and KPIs are added, 15 numbers that hardly compress."""
    rows = enrich(validated, settings, layout, lambda rows: by_date(rows, gathered))
    return rows.select(*KPI_COLUMNS, DATE)


def feature_frame(
    validated: DataFrame,
    settings: FleetSettings = DEFAULTS,
    layout: SequenceLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """The 42-column enriched feature table over validated telemetry (lazy)."""
    return enrich(validated, settings, layout).select(*FEATURE_COLUMNS)


def kpi_from_source(spark: SparkSession, path: str, settings: FleetSettings = DEFAULTS) -> DataFrame:
    """KPI rows computed from raw telemetry at ``path`` without storing them.

    Reports built on this keep only the columns they read: Catalyst prunes
    the window expressions and joins nobody uses.
    """
    return kpi_frame(validated_telemetry(spark, path, settings), settings)


def export_features(features: DataFrame, path: str, compression: str = "snappy") -> str:
    """Write the 42 enriched feature columns as Parquet at ``path``, for other tools with Snappy."""
    features.select(*FEATURE_COLUMNS).write.mode("overwrite").option(
        "compression", compression
    ).parquet(path)
    return path


def stage_path(dest: str, table: str) -> str:
    return os.path.join(dest, table)


def has_few_dates(readings: DataFrame) -> bool:
    return readings.select(F.to_date("timestamp")).distinct().limit(FEW_DATES + 1).count() <= FEW_DATES


def by_date(kpi: DataFrame, gathered: bool = False) -> DataFrame:
    """KPI rows with their calendar date, arranged for files by date.

    The ``rebalance`` hint hashes rows by date and lets adaptive execution
    split a date's data over as many tasks as its size needs (and merge
    small ones), so files come out evenly sized and no day sits in one task.
    Rows are ``gathered`` when each task holds few dates. Then the hint would
    only shuffle them once more, at their widest.
    """
    dated = kpi.withColumn(DATE, F.to_date("timestamp"))
    dated = dated if gathered else dated.hint("rebalance", DATE)
    return dated.sortWithinPartitions(DATE, "device_id", "timestamp")


def write_kpi(kpi: DataFrame, path: str, keep_other_dates: bool = False) -> None:
    """Store KPI rows that :func:`by_date` arranged, partitioned by calendar date, each
    file sorted by device and time so device lookups skip row groups. Replaces the
    table, or only the dates that ``kpi`` has rows of.
    """
    (
        kpi.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_dates else "static")
        .partitionBy(DATE)
        .parquet(path, compression=STAGE_COMPRESSION)
    )


def read_kpi(spark: SparkSession, dest: str) -> DataFrame:
    """Stored KPI rows with the 49 KPI columns (the date partition dropped)."""
    use_utc(spark)
    return spark.read.parquet(stage_path(dest, "kpi")).select(*KPI_COLUMNS)


def store_telemetry(
    spark: SparkSession, source: str, dest: str, settings: FleetSettings = DEFAULTS
) -> DataFrame:
    """Ingest ``source``, replace the tables ``telemetry`` and ``validation_report``
    under ``dest``, and return the stored readings."""
    path = stage_path(dest, "telemetry")
    validated = validated_telemetry(spark, source, settings)
    validated.select(*INGESTED_COLUMNS).write.mode("overwrite").parquet(path, compression=STAGE_COMPRESSION)
    telemetry = spark.read.parquet(path)
    validation_report(telemetry).write.mode("overwrite").parquet(stage_path(dest, "validation_report"))
    return telemetry


def store_features(telemetry: DataFrame, dest: str, settings: FleetSettings = DEFAULTS) -> DataFrame:
    """Replace the tables ``features_enriched`` and ``features`` under ``dest`` and
    return the stored enriched rows. The windows are computed once."""
    path = stage_path(dest, "features_enriched")
    export_features(feature_frame(telemetry, settings), path, STAGE_COMPRESSION)
    enriched = telemetry.sparkSession.read.parquet(path)
    features = enriched.select(*INGESTED_COLUMNS, *DEVICE_FEATURE_COLUMNS)
    features.write.mode("overwrite").parquet(stage_path(dest, "features"), compression=STAGE_COMPRESSION)
    return enriched


def run_pipeline(
    spark: SparkSession,
    source: str,
    dest: str,
    settings: FleetSettings = DEFAULTS,
    layout: SequenceLayout = DEFAULT_LAYOUT,
    export_path: str | None = None,
) -> DataFrame:
    """Run ingest -> validate -> features -> KPIs and replace the stage tables
    ``telemetry``, ``features``, ``features_enriched`` and ``kpi`` under
    ``dest``. Returns the validation report (one row).

    The source is read before anything is written, so a missing source
    raises and leaves earlier tables in place. Every table is written in
    overwrite mode, so a rerun, also after a stop mid-run, leaves the same
    tables. The windows are computed once: the feature tables are
    projections of the stored KPI table.
    """
    telemetry = store_telemetry(spark, source, dest, settings)
    arranged = dated_kpi_frame(telemetry, settings, layout, has_few_dates(telemetry))
    write_kpi(arranged, stage_path(dest, "kpi"))
    kpi = read_kpi(spark, dest)

    kpi.select(*INGESTED_COLUMNS, *DEVICE_FEATURE_COLUMNS).write.mode("overwrite").parquet(
        stage_path(dest, "features"), compression=STAGE_COMPRESSION
    )
    export_features(kpi, stage_path(dest, "features_enriched"), STAGE_COMPRESSION)
    if export_path:
        export_features(kpi, export_path)
    return spark.read.parquet(stage_path(dest, "validation_report"))


def register_stage_tables(spark: SparkSession, dest: str) -> list[str]:
    """Register every stored stage table under ``dest`` as a temp view."""
    names = []
    for table in STAGE_TABLES:
        path = stage_path(dest, table)
        df = read_if_stored(spark, path)
        if df is None:
            continue
        if table == "kpi":
            df = df.select(*KPI_COLUMNS)
        df.createOrReplaceTempView(table)
        names.append(table)
    return names


class MissingKpiTable(RuntimeError):
    """Raised when ad-hoc SQL is run before the batch job stored ``kpi``."""


def query_tables(spark: SparkSession, dest: str, sql: str, args=None) -> DataFrame:
    """Run analyst SQL over the stage tables stored under ``dest``.

    Parameters are bound by Spark (``?`` markers with a list, or ``:name``
    with a dict), never formatted into the text.
    """
    use_utc(spark)
    if "kpi" not in register_stage_tables(spark, dest):
        raise MissingKpiTable(
            f"no kpi table under {dest}; run the batch job (run_pipeline) first"
        )
    return spark.sql(sql, args=args)


__all__ = [
    "RAW_COLUMNS",
    "export_features",
    "feature_frame",
    "kpi_frame",
    "kpi_from_source",
    "query_tables",
    "read_kpi",
    "run_pipeline",
    "validated_telemetry",
]
