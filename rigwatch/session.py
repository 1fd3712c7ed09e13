"""Session settings the jobs depend on, and where they keep work files."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Telemetry times carry no zone; a UTC session keeps their wall-clock
    value through casts, truncation to minute or hour and JSON output."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """Shared folder for stage tables and lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh temporary folder, registered as the
    checkpoint folder so later calls agree on it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="rigwatch-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def ship_code_to_workers() -> None:
    """Let Python workers run this package's functions without installing it.

    Functions handed to ``mapInPandas`` and friends are serialised by value
    (code included) instead of by import path, so executors need no copy of
    the package on their ``sys.path``.
    """
    from pyspark import cloudpickle

    import rigwatch

    cloudpickle.register_pickle_by_value(rigwatch)
