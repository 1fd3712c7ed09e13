"""Telemetry ingestion as files arrive: fixed raw schema, validity flag and
bound checks, into a checkpointed Parquet sink.

The file source records which files each micro-batch read, and the file
sink commits each batch once, so a stop and restart from the same
checkpoint reads no file twice and loses no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rigwatch.config import DEFAULTS, FleetSettings
from rigwatch.operators.validation import check_physical_bounds, flag_invalid
from rigwatch.schema import RAW_TELEMETRY
from rigwatch.session import use_utc
from rigwatch.sources.telemetry import select_ingest_columns


def telemetry_stream(
    spark: SparkSession, source: str, settings: FleetSettings = DEFAULTS, max_files: int | None = None
) -> DataFrame:
    """Streaming DataFrame of validated readings with ``violations``.

    ``source`` is a folder or a glob of Parquet files with the raw schema.
    """
    use_utc(spark)
    reader = spark.readStream.schema(RAW_TELEMETRY)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    raw = reader.parquet(source)
    return check_physical_bounds(flag_invalid(select_ingest_columns(raw), settings))


def start_telemetry_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    settings: FleetSettings = DEFAULTS,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the stream into a Parquet sink at ``sink``; with
    ``available_now`` it processes what is there and stops."""
    writer = (
        telemetry_stream(spark, source, settings, max_files)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)
