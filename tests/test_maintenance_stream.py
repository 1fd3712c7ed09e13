"""The maintenance stream: its features equal those of stored telemetry, its alerts a plain Python version."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rigwatch.operators.features import device_features
from rigwatch.operators.sequence import SequenceLayout
from rigwatch.plans.batch import validated_telemetry
from rigwatch.schema import DEVICE_FEATURE_COLUMNS
from rigwatch.streaming import maintenance_stream
from rigwatch.streaming.maintenance_stream import read_alerts, start_maintenance_stream

from .compare import assert_same_rows, spark_rows


def plain_alerts(rows: list) -> list[tuple]:
    """Alerts of readings without ties in time, one device after the other."""
    devices = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.timestamp):
        devices[r.device_id].append(r)
    alerts = []
    for device, readings in devices.items():
        told = "Normal operation"
        for i, r in enumerate(readings):
            hour = readings[max(i - 59, 0) : i + 1]
            temps = [x.chip_temperature_c for x in hour if x.chip_temperature_c is not None and not math.isnan(x.chip_temperature_c)]
            errors = [x.error_count for x in hour if x.error_count is not None]
            t, e = (sum(v) / len(v) if v else None for v in (temps, errors))
            action = "Review cooling" if (t or 0) > 85 else "Check hardware" if (e or 0) > 30 else "Normal operation"
            if action != told:
                alerts.append((device, r.timestamp, action, t, e))
            told = action
    return alerts


@pytest.fixture(scope="module")
def arrivals(spark, tmp_path_factory):
    """Made-up readings of devices that run hot or erroneous for a while, in three files."""
    folder = str(tmp_path_factory.mktemp("arrivals"))
    n = F.col("id")
    device, minute = n % 4, F.floor(n / 4)
    hot = F.when((minute % 150 > 60) & (device < 2), 110.0).otherwise(60.0)
    rows = spark.range(4 * 420).select(
        minute.alias("minute"),
        F.timestamp_seconds(F.lit(1_775_000_000) + minute * 60).cast("timestamp_ntz").alias("timestamp"),
        F.when(device < 3, F.concat(F.lit("d"), device.cast("string"))).alias("device_id"),
        F.lit("m").alias("model"),
        F.lit("normal").alias("operating_mode"),
        *[F.lit(v).cast("float").alias(c) for c, v in (("asic_clock_freq_mhz", 500), ("asic_voltage_mv", 330))],
        (F.lit(3000.0) + n % 7).cast("float").alias("asic_power_w"),
        F.when(n % 11 == 0, None).when(n % 13 == 0, F.lit(math.nan)).otherwise(hot).cast("float").alias("chip_temperature_c"),
        F.lit(4000.0).cast("float").alias("fan_speed_rpm"),
        (F.lit(100.0) + n % 5).cast("float").alias("asic_hashrate_th"),
        F.when(n % 17 > 0, F.when((minute % 200 > 90) & (device > 0), 70).otherwise(3)).cast("short").alias("error_count"),
        *[F.lit(v).cast("float").alias(c) for c, v in (("ambient_temperature_c", 20), ("energy_price_kwh", 0.05))],
        F.lit(True).alias("is_healthy"),
        F.lit("none").alias("failure_type"),
        F.lit(False).alias("is_pre_failure"),
        F.lit(50.0).cast("float").alias("hashprice_ph_day"),
    )
    # The second file has few readings, and none of one device.
    parts = ["minute < 200", "minute BETWEEN 200 AND 215 AND device_id = 'd0'",
             "minute > 215 OR minute >= 200 AND device_id IS DISTINCT FROM 'd0'"]
    for i, part in enumerate(parts):
        rows.where(part).drop("minute").coalesce(1).write.parquet(os.path.join(folder, f"part={i}"))
    return folder


def copy_part(spark, arrivals: str, source: str, i: int) -> None:
    spark.read.parquet(os.path.join(arrivals, f"part={i}")).coalesce(1).write.parquet(os.path.join(source, f"part={i}"))


@pytest.mark.parametrize("chunk_rows", [1_000_000, 130])
def test_stream_in_parts_with_a_stop(spark, arrivals, tmp_dir, monkeypatch, chunk_rows):
    source, sink, checkpoint = (os.path.join(tmp_dir, d) for d in ("source", "sink", "checkpoint"))

    def run():
        layout = SequenceLayout(chunk_rows=chunk_rows)
        start_maintenance_stream(spark, os.path.join(source, "*"), sink, checkpoint, layout=layout).awaitTermination()

    copy_part(spark, arrivals, source, 0)
    run()
    copy_part(spark, arrivals, source, 1)
    write = maintenance_stream._write
    with monkeypatch.context() as patched:
        # Stopped after the last but one table of the second micro-batch.
        patched.setattr(maintenance_stream, "_write", lambda df, sink, table, n: 1 / 0 if table == "told" else write(df, sink, table, n))
        with pytest.raises(Exception, match="division by zero"):
            run()
    run()
    copy_part(spark, arrivals, source, 2)
    run()
    run()
    readings = validated_telemetry(spark, os.path.join(source, "*")).where("device_id IS NOT NULL")
    want = plain_alerts(readings.collect())
    assert len(want) > 10
    assert_same_rows(spark_rows(read_alerts(spark, sink)), want, "alerts")
    columns = ("device_id", "timestamp", *DEVICE_FEATURE_COLUMNS)
    got = spark.read.parquet(os.path.join(sink, "features")).select(*columns)
    assert_same_rows(spark_rows(got), spark_rows(device_features(readings).select(*columns)), "features")
