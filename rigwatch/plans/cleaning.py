"""Telemetry repaired once for all later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators.cleaning import clean_readings
from rigwatch.plans.batch import stage_path
from rigwatch.schema import RAW_COLUMNS, RAW_TELEMETRY
from rigwatch.session import use_utc
from rigwatch.sources.telemetry import read_raw_telemetry


def store_clean_telemetry(spark: SparkSession, source: str, hardware: DataFrame, dest: str) -> DataFrame:
    """Write the repaired readings of ``source`` to the table ``telemetry`` under ``dest``,
    those set aside to ``set_aside`` as they were read, with a reason; return the former.

    The result has the columns of raw telemetry, so any job can read it in its place.
    """
    use_utc(spark)
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_TELEMETRY.fields]
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("_in_file")
    rows = clean_readings(read_raw_telemetry(spark, source).select(*columns, place), hardware, "_in_file")
    path = stage_path(dest, "telemetry")
    rows.where("reason IS NULL").select(*RAW_COLUMNS).write.mode("overwrite").parquet(path)
    aside = rows.where("reason IS NOT NULL").select("read.*", "reason")
    aside.write.mode("overwrite").parquet(stage_path(dest, "set_aside"))
    return spark.read.parquet(path)
