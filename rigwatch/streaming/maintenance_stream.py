"""Rolling features and maintenance alerts on telemetry as it arrives.

Every micro-batch is put behind the last 59 readings of its devices, so the jobs for
stored telemetry give its rolling features, also where one device sends most readings.
These earlier readings, and the action that each device was last told, are stored
between micro-batches.

Everything that a micro-batch writes has a place of its own, and so do the readings that
it starts from. If a stopped stream repeats its last micro-batch, it replaces the results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rigwatch.config import DEFAULTS, FleetSettings
from rigwatch.operators.features import FRAMES, device_features
from rigwatch.operators.joins import join_small
from rigwatch.operators.reports import NO_ACTION, maintenance_action
from rigwatch.operators.sequence import (
    DEFAULT_LAYOUT,
    TELEMETRY_TIEBREAK,
    SequenceLayout,
    chunk_window,
    drop_layout,
    ordered_frames,
)
from rigwatch.schema import DEVICE_FEATURE_COLUMNS, INGESTED_COLUMNS
from rigwatch.streaming.telemetry_stream import telemetry_stream

#: Readings before a new one that its rolling features include.
EARLIER = FRAMES["1h"] - 1
ALERT_COLUMNS = ("device_id", "timestamp", "action", "avg_temp", "avg_errors")
_AVERAGED = ("chip_temperature_c", "error_count")


def device_actions(
    readings: DataFrame, settings: FleetSettings = DEFAULTS, layout: SequenceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """The action that each ``new`` reading's last hour calls for, and whether that is an
    ``alert``: another action than at the new reading before. Before the first one it is
    ``told``, the action that the device was last told, or none."""
    # Among the 60 readings before a new one is another new one, which needs an hour too.
    laid = ordered_frames(readings, lookback=2 * EARLIER + 1, tiebreak=_AVERAGED, layout=layout)
    order = chunk_window(tiebreak=_AVERAGED)
    hour = order.rowsBetween(-EARLIER, 0)
    temperature = F.when(~F.isnan("chip_temperature_c"), F.col("chip_temperature_c"))
    rows = laid.withColumns(
        {"avg_temp": F.avg(temperature).over(hour), "avg_errors": F.avg("error_count").over(hour)}
    ).withColumn("action", maintenance_action(F.col("avg_temp"), F.col("avg_errors"), settings))
    before = F.last(F.when(F.col("new"), F.col("action")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1)
    )
    alert = F.col("action") != F.coalesce(before, "told", F.lit(NO_ACTION))
    rows = drop_layout(rows.withColumn("alert", alert)).where("new")
    return rows.select(*ALERT_COLUMNS, "alert", *_AVERAGED)


def _write(df: DataFrame, sink: str, table: str, place: int) -> DataFrame:
    path = os.path.join(sink, table, f"batch={place}")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _add_batch(
    new: DataFrame, number: int, sink: str, settings: FleetSettings, layout: SequenceLayout
) -> None:
    """Write the features and actions of one micro-batch, and what the next one needs."""
    spark = new.sparkSession
    readings, told = new.withColumn("new", F.lit(True)), None
    if number:
        # Two places take turns, so a repeated micro-batch finds what it started from.
        place = f"batch={(number - 1) % 2}"
        carried = spark.read.parquet(os.path.join(sink, "last_hour", place))
        readings = carried.withColumn("new", F.lit(False)).unionByName(readings)
        told = spark.read.parquet(os.path.join(sink, "told", place))
    features = device_features(readings, settings, layout).where("new")
    _write(features.select("device_id", "timestamp", *DEVICE_FEATURE_COLUMNS), sink, "features", number)

    narrow = readings.select("device_id", "timestamp", *_AVERAGED, "new")
    narrow = narrow.withColumn("told", F.lit(None).cast("string")) if told is None else join_small(narrow, told, "device_id")
    actions = _write(device_actions(narrow, settings, layout), sink, "actions", number)

    latest = Window.partitionBy("device_id").orderBy(*[F.desc(c) for c in ("timestamp", *TELEMETRY_TIEBREAK)])
    last_hour = readings.withColumn("age", F.row_number().over(latest)).where(F.col("age") <= EARLIER)
    _write(last_hour.select(*INGESTED_COLUMNS), sink, "last_hour", number % 2)
    now = actions.groupBy("device_id").agg(F.max_by("action", F.struct("timestamp", *_AVERAGED)).alias("told"))
    if told is not None:
        now = now.unionByName(told.join(now, "device_id", "left_anti"))
    _write(now, sink, "told", number % 2)


def start_maintenance_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    settings: FleetSettings = DEFAULTS,
    layout: SequenceLayout = DEFAULT_LAYOUT,
    max_files: int | None = None,
) -> StreamingQuery:
    """Start the stream over the telemetry files at ``source``, into tables under ``sink``:
    ``features`` with each reading's rolling features, and ``actions``, which
    :func:`read_alerts` reads. ``sink`` and ``checkpoint`` belong together.

    Readings without a device are left out. A late reading gets features from the
    readings before it that are still known, and withdraws no alert.
    """
    readings = telemetry_stream(spark, source, settings, max_files).where(F.col("device_id").isNotNull())

    def add(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        try:
            _add_batch(batch, number, sink, settings, layout)
        finally:
            batch.unpersist()

    writer = readings.select(*INGESTED_COLUMNS).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """One row per reading whose last hour calls for another action than before."""
    return spark.read.parquet(os.path.join(sink, "actions")).where("alert").select(*ALERT_COLUMNS)
