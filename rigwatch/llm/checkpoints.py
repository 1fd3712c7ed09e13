"""Cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from rigwatch.session import work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored where every executor can read it.

    Rows keep their values on later reads even if executors are lost, so plans
    may join a frame with results derived from it.
    """
    work_dir(df.sparkSession)  # names a folder for local sessions without one
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """As ``checkpointed``, as a Parquet table: smaller, and read by column.

    The table stays in the checkpoint folder until that is cleared.
    """
    path = f"{work_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
