"""Telemetry ingestion: fixed schema, widened measures, validity flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.schema import MEASURES, RAW_COLUMNS


def read_raw_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Raw telemetry Parquet at ``path`` (a file or a folder of files).

    A missing path raises Spark's ``AnalysisException``.
    """
    return spark.read.parquet(path)


def _ingest_expr(name: str) -> Column:
    if name in MEASURES:
        return F.col(name).cast(T.DoubleType()).alias(name)
    if name == "error_count":
        return F.col(name).cast(T.IntegerType()).alias(name)
    if name == "timestamp":
        return F.col(name).cast(T.TimestampType()).alias(name)
    return F.col(name)


def select_ingest_columns(raw: DataFrame) -> DataFrame:
    """Keep exactly the 17 telemetry columns, by name, with ingest types.

    Float measures become double (the float value is kept exactly) and the
    error count becomes int. Text and flags pass unchanged. ``is_valid``
    starts true; :func:`rigwatch.operators.validation.flag_invalid` clears it.
    Extra columns are dropped; a missing column is an error.
    """
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"telemetry is missing required columns: {missing}")
    return raw.select(*[_ingest_expr(c) for c in RAW_COLUMNS], F.lit(True).alias("is_valid"))


def ingest_telemetry(spark: SparkSession, path: str) -> DataFrame:
    """Read telemetry at ``path`` into the ingest schema (validity not yet checked)."""
    return select_ingest_columns(read_raw_telemetry(spark, path))
