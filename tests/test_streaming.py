"""Streams equal the batch jobs and survive a restart from the checkpoint."""

from __future__ import annotations

import os
from rigwatch.plans.batch import validated_telemetry
from rigwatch.operators.validation import check_physical_bounds
from rigwatch.sources.tables import read_device_states
from rigwatch.streaming.telemetry_stream import start_telemetry_stream

from .compare import assert_same_rows, spark_rows


def test_telemetry_stream_exactly_once(spark, data_root, tmp_dir):
    data = os.path.join(data_root, "sf0.001")
    src = os.path.join(tmp_dir, "tele")
    raw = spark.read.parquet(os.path.join(data, "fleet_telemetry.parquet"))
    raw.limit(700).write.parquet(os.path.join(src, "a"))
    sink, ckpt = os.path.join(tmp_dir, "sink"), os.path.join(tmp_dir, "ckpt")
    start_telemetry_stream(spark, os.path.join(src, "*"), sink, ckpt).awaitTermination()
    raw.subtract(raw.limit(700)).write.parquet(os.path.join(src, "b"))
    start_telemetry_stream(spark, os.path.join(src, "*"), sink, ckpt).awaitTermination()
    start_telemetry_stream(spark, os.path.join(src, "*"), sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    src_rows = spark.read.parquet(os.path.join(src, "*"))
    assert got.count() == src_rows.count()
    want = check_physical_bounds(validated_telemetry(spark, os.path.join(src, "*")))
    assert_same_rows(spark_rows(got), spark_rows(want), "stream_telemetry")
