"""Per-device reading order that stays parallel when one device is huge.

Rolling features are defined over a device's rows in time order ("this row
and the 59 before it"). ``Window.partitionBy("device_id")`` would put every
reading of a device into one task, and a collector that reports many times a
minute can hold a large share of all rows. The layout here never does that:

1. Each row gets ``_seq``, its 0-based position in its device's order. Rows
   are counted per (device, time bucket) with a partial aggregate; a running
   sum over the small table of counts gives each bucket's first position, and
   a row number inside the bucket completes it. No task holds more than one
   device-bucket.
2. Positions are cut into chunks of ``chunk_rows`` rows. The last
   ``lookback`` rows of a chunk are copied into the next chunk as a halo, so a
   window partitioned by (device, chunk) and ordered by ``_seq`` sees exactly
   the rows a whole-device window would. Halo copies are dropped afterwards.

Only devices holding more than ``chunk_rows`` rows take this path. Rows are
first counted per device (a partial aggregate, one row per device); every
other device is windowed whole as chunk 0 in (time, tie-break) order, so the
common case costs one shuffle and one sort. Null device ids form one device,
as in SQL ``PARTITION BY``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SEQ = "_seq"
CHUNK = "_chunk"
HALO = "_halo"
KEY_VALUE = "_key_value"
KEY_NULL = "_key_null"
BUCKET = "_bucket"
CHUNK_KEYS = (KEY_VALUE, KEY_NULL, CHUNK)
# Bucket of rows without a time; sorts before every real bucket.
NO_TIME_BUCKET = -(2**62)


@dataclass(frozen=True)
class SequenceLayout:
    """How a device's rows are split across tasks.

    ``bucket_seconds`` sets the time buckets used to number rows; the largest
    task while numbering holds one device's rows of one bucket.
    ``chunk_rows`` bounds the rows of one device in one window task.
    """

    bucket_seconds: int = 60
    chunk_rows: int = 1_000_000


DEFAULT_LAYOUT = SequenceLayout()

# Columns that break timestamp ties so that every run numbers rows alike.
TELEMETRY_TIEBREAK = (
    "chip_temperature_c",
    "asic_power_w",
    "asic_hashrate_th",
    "asic_voltage_mv",
    "error_count",
    "fan_speed_rpm",
    "ambient_temperature_c",
    "asic_clock_freq_mhz",
    "model",
    "operating_mode",
    "energy_price_kwh",
    "hashprice_ph_day",
    "failure_type",
    "is_healthy",
    "is_pre_failure",
)


def _sort_keys(order: tuple[str, ...]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def with_sequence(
    df: DataFrame,
    key: str = "device_id",
    time_col: str = "timestamp",
    tiebreak: tuple[str, ...] = (),
    layout: SequenceLayout = DEFAULT_LAYOUT,
    counted: str | None = None,
) -> DataFrame:
    """Add ``_seq``: the row's position in its key's (time, tiebreak) order, or the
    number of rows before it for which the column ``counted`` is true.

    Also adds the helper key columns ``_key_value`` and ``_key_null`` that
    :func:`with_chunks` and :func:`chunk_window` partition on.
    """
    bucket_us = int(layout.bucket_seconds) * 1_000_000
    keyed = df.select(
        "*",
        F.coalesce(F.col(key), F.lit("")).alias(KEY_VALUE),
        F.col(key).isNull().alias(KEY_NULL),
        F.coalesce(
            F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_us)), F.lit(NO_TIME_BUCKET)
        ).alias(BUCKET),
    )
    parts = [KEY_VALUE, KEY_NULL, BUCKET]
    one = F.col(counted).cast("int") if counted else F.lit(1)
    counts = keyed.groupBy(*parts).agg(F.sum(one).alias("_n"))
    before = Window.partitionBy(KEY_VALUE, KEY_NULL).orderBy(F.col(BUCKET).asc_nulls_first())
    starts = counts.select(
        *parts,
        F.coalesce(
            F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    joined = keyed.join(starts, on=parts)
    in_bucket = Window.partitionBy(*parts).orderBy(*_sort_keys((time_col,) + tuple(tiebreak)))
    position = F.sum(one).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)) - one
    return joined.withColumn(SEQ, F.col("_start") + position).drop("_start", BUCKET)


def with_chunks(df: DataFrame, lookback: int, layout: SequenceLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Assign ``_chunk`` and add halo copies (``_halo`` true) of each chunk's
    last ``lookback`` rows to the following chunk."""
    size = int(layout.chunk_rows)
    if lookback > size:
        raise ValueError("lookback must not exceed chunk_rows")
    chunk = F.floor(F.col(SEQ) / F.lit(size))
    offset = F.col(SEQ) - chunk * F.lit(size)
    if lookback <= 0:
        targets = F.array(chunk)
    else:
        targets = F.when(
            offset >= F.lit(size - lookback), F.array(chunk, chunk + 1)
        ).otherwise(F.array(chunk))
    return df.select("*", F.posexplode(targets).alias("_copy", CHUNK)).withColumn(
        HALO, F.col("_copy") == 1
    ).drop("_copy")


def chunk_order(time_col: str = "timestamp", tiebreak: tuple[str, ...] = TELEMETRY_TIEBREAK) -> list[Column]:
    """Rows are ordered by time, then the tie-break columns, then ``_seq``
    (set only for split devices, where it follows the same order)."""
    return _sort_keys((time_col, *tiebreak, SEQ))


def chunk_window(time_col: str = "timestamp", tiebreak: tuple[str, ...] = TELEMETRY_TIEBREAK) -> WindowSpec:
    """Window over a device's rows in order, one task per (device, chunk)."""
    return Window.partitionBy(*CHUNK_KEYS).orderBy(*chunk_order(time_col, tiebreak))


def in_chunk_order(laid: DataFrame) -> DataFrame:
    """Each (device, chunk) in one partition, its rows in a row and in order."""
    return laid.repartition(*CHUNK_KEYS).sortWithinPartitions(*CHUNK_KEYS, *chunk_order())


def first_of_group(rows: pa.Table) -> np.ndarray:
    """For rows in chunk order, where the (device, chunk) of each one starts."""
    new = np.ones(rows.num_rows, dtype=bool)
    codes = [rows[key].combine_chunks().dictionary_encode().indices.to_numpy() for key in CHUNK_KEYS]
    new[1:] = np.any([np.diff(c) != 0 for c in codes], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(rows.num_rows), 0))


def drop_layout(df: DataFrame) -> DataFrame:
    """Remove halo copies and helper columns."""
    if HALO in df.columns:
        df = df.filter(~F.col(HALO))
    return df.drop(SEQ, CHUNK, HALO, KEY_VALUE, KEY_NULL)


def ordered_frames(
    df: DataFrame,
    lookback: int,
    key: str = "device_id",
    time_col: str = "timestamp",
    tiebreak: tuple[str, ...] = TELEMETRY_TIEBREAK,
    layout: SequenceLayout = DEFAULT_LAYOUT,
    counted: str | None = None,
) -> DataFrame:
    """Lay rows out for per-device windows reaching ``lookback`` rows back; with
    ``counted``, back to the ``lookback``-th row for which that column is true.

    Compute with :func:`chunk_window` (same ``time_col`` and ``tiebreak``),
    then call :func:`drop_layout`.
    """
    from rigwatch.operators.joins import join_small

    keyed = df.select(
        "*",
        F.coalesce(F.col(key), F.lit("")).alias(KEY_VALUE),
        F.col(key).isNull().alias(KEY_NULL),
    )
    sizes = keyed.groupBy(KEY_VALUE, KEY_NULL).agg(F.count(F.lit(1)).alias("_device_rows"))
    # One small job: how many devices, and is any of them too large for one
    # task? Usually none is, and the layout needs no join and no numbering.
    shape = sizes.agg(
        F.count(F.lit(1)).alias("devices"), F.max("_device_rows").alias("largest")
    ).first()
    if shape is None or shape["largest"] is None or shape["largest"] <= layout.chunk_rows:
        return keyed.select(
            *df.columns,
            KEY_VALUE,
            KEY_NULL,
            F.lit(None).cast("long").alias(SEQ),
            F.lit(0).cast("long").alias(CHUNK),
            F.lit(False).alias(HALO),
        )
    sized = join_small(keyed, sizes, on=[KEY_VALUE, KEY_NULL], how="inner")
    whole = sized.filter(F.col("_device_rows") <= F.lit(int(layout.chunk_rows))).select(
        *df.columns,
        KEY_VALUE,
        KEY_NULL,
        F.lit(None).cast("long").alias(SEQ),
        F.lit(0).cast("long").alias(CHUNK),
        F.lit(False).alias(HALO),
    )
    large = sized.filter(F.col("_device_rows") > F.lit(int(layout.chunk_rows))).select(*df.columns)
    split = with_chunks(with_sequence(large, key, time_col, tiebreak, layout, counted), lookback, layout)
    return whole.unionByName(split.select(*whole.columns))
