"""Readers for the fleet's reference and control tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def with_session_timestamps(df: DataFrame) -> DataFrame:
    """Cast zone-less timestamps to Spark's TIMESTAMP; in a UTC session the
    wall-clock value is unchanged and time functions accept it."""
    return df.select(
        *[
            F.col(f.name).cast(T.TimestampType()).alias(f.name)
            if isinstance(f.dataType, T.TimestampNTZType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return with_session_timestamps(spark.read.parquet(table_path(data_dir, name)))


def read_hardware_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "hardware_models")


def read_miners(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "miners")


def read_failure_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "failure_events")


def read_device_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "device_states")


def read_command_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "command_proposals")
