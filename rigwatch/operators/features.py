"""Feature stage: per-device rolling statistics and per-minute fleet context.

Device features are row-count frames over each device's readings in time
order ("5m" is this row and the 4 before, "1h" this row and the 59 before);
deltas are differences to the previous row, not divided by elapsed time.
Fleet features compare a reading with every reading of the same minute.

Plan shape: the device frames run over :mod:`rigwatch.operators.sequence`'s
layout (no device in one task), in one pass over ordered Arrow batches at constant
work per row (:mod:`rigwatch.operators.rolling`). Fleet statistics are a partial-plus-final
aggregate by minute, a table as small as the number of minutes, joined back
by broadcast after its size is checked; the fact table is not shuffled by
minute at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.config import DEFAULTS, FleetSettings
from rigwatch.operators.joins import join_small
from rigwatch.operators.rolling import frame_figures
from rigwatch.operators.sequence import (
    CHUNK_KEYS,
    DEFAULT_LAYOUT,
    SEQ,
    SequenceLayout,
    drop_layout,
    first_of_group,
    in_chunk_order,
    ordered_frames,
)
from rigwatch.schema import DEVICE_FEATURE_COLUMNS, FEATURE_COLUMNS
from rigwatch.session import ship_code_to_workers

MINUTE = "minute"

# Per-minute statistics carried on each row before the fleet columns are
# derived: name -> aggregate.
_MINUTE_STATS = {
    "fleet_temp_mean": lambda: F.avg("chip_temperature_c"),
    "fleet_temp_std": lambda: F.stddev_samp("chip_temperature_c"),
    "fleet_hashrate_mean": lambda: F.avg("asic_hashrate_th"),
    "fleet_hashrate_std": lambda: F.stddev_samp("asic_hashrate_th"),
    "fleet_efficiency_mean": lambda: F.avg(raw_efficiency_expr()),
    "fleet_power_sum": lambda: F.sum("asic_power_w"),
}


def minute_expr(ts: str = "timestamp") -> Column:
    return F.date_trunc("minute", F.col(ts))


def raw_efficiency_expr() -> Column:
    """Power over hashrate in J/TH; null unless hashrate is positive."""
    h = F.col("asic_hashrate_th")
    return F.when(h > 0, F.col("asic_power_w") / h)


#: Rows of the short and the long frame, by the ending of their columns' names.
FRAMES = {"5m": 5, "1h": 60}
_MEASURED = {
    "temp": "chip_temperature_c",
    "power": "asic_power_w",
    "hashrate": "asic_hashrate_th",
    "voltage": "asic_voltage_mv",
}
_CHANGES = {"dtemp_dt": "temp", "dpower_dt": "power", "dhashrate_dt": "hashrate"}
_ROLLING = [
    *(f"{name}_{figure}_5m" for figure in ("mean", "std") for name in ("temp", "power", "hashrate")),
    *(f"{name}_mean_1h" for name in ("temp", "power", "hashrate")),
    *(f"{name}_std_1h" for name in ("temp", "power", "voltage")),
    *_CHANGES,
]


def _rolling_columns(rows: pa.Table, place: int | None) -> tuple[list[pa.Array], np.ndarray]:
    """The columns ``_ROLLING`` and ``errors_1h`` for rows in order, each (device, chunk)
    in a row; and the rows' places in their devices' order. ``place`` is that of the
    first row, if it isn't where a (device, chunk) starts."""
    n = rows.num_rows
    first = first_of_group(rows)
    new = first == np.arange(n)
    starts = rows[SEQ].combine_chunks().fill_null(0).to_numpy()[first]
    position = np.arange(n) - first + (starts if place is None else np.where(first == 0, place, starts))

    def numbers(column: str) -> tuple[np.ndarray, np.ndarray]:
        values = rows[column].combine_chunks()
        return values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.float64), values.is_valid().to_numpy(False)

    x, known = (np.stack(a, axis=1) for a in zip(*map(numbers, _MEASURED.values()), strict=True))
    names, found = list(_MEASURED), {}
    for ending, width in FRAMES.items():
        count, mean, deviation = frame_figures(x, known, first, position, width)
        for i, name in enumerate(names):
            found[f"{name}_mean_{ending}"] = mean[:, i], count[:, i] > 0
            found[f"{name}_std_{ending}"] = deviation[:, i], count[:, i] > 1
    for change, name in _CHANGES.items():
        i = names.index(name)
        before, both = np.roll(x[:, i], 1), known[:, i] & np.roll(known[:, i], 1) & ~new
        found[change] = x[:, i] - before, both
    errors, counted = numbers("error_count")
    # Whole numbers can be taken back from a running sum without loss.
    since = np.maximum(first, np.arange(n) - FRAMES["1h"] + 1)
    sums = [np.concatenate([[0], np.cumsum(a.astype(np.int64))]) for a in (errors, counted)]
    total, some = (s[1:] - s[since] for s in sums)
    columns = [pa.array(v, mask=~ok) for v, ok in map(found.get, _ROLLING)]
    return [*columns, pa.array(total, mask=some == 0)], position


def _roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the rolling columns to rows that come in order; frames reach into earlier batches."""
    needed = [*CHUNK_KEYS, SEQ, *_MEASURED.values(), "error_count"]
    earlier = place = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]).select(needed)
        rows = rows if earlier is None else pa.concat_tables([earlier, rows])
        columns, position = _rolling_columns(rows, place)
        added = [c.slice(rows.num_rows - batch.num_rows) for c in columns]
        kept = max(rows.num_rows - FRAMES["1h"] + 1, 0)
        earlier, place = rows.slice(kept), int(position[kept])
        yield pa.record_batch([*batch.columns, *added], [*batch.schema.names, *_ROLLING, "errors_1h"])


def device_features(
    df: DataFrame,
    settings: FleetSettings = DEFAULTS,
    layout: SequenceLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Add the 18 per-device columns (rolling means and sample standard
    deviations, deltas, raw efficiency, hourly errors, fan utilization)."""
    ship_code_to_workers()
    laid = in_chunk_order(ordered_frames(df, lookback=FRAMES["1h"] - 1, layout=layout))
    added = [T.StructField(name, T.DoubleType()) for name in _ROLLING]
    schema = T.StructType([*laid.schema.fields, *added, T.StructField("errors_1h", T.LongType())])
    rows = drop_layout(laid.mapInArrow(_roll, schema)).withColumns(
        {
            "actual_efficiency_jth": raw_efficiency_expr(),
            "fan_utilization": F.col("fan_speed_rpm") / F.lit(settings.fan_full_rpm),
        }
    )
    return rows.select(*df.columns, *DEVICE_FEATURE_COLUMNS)


def minute_stats(df: DataFrame) -> DataFrame:
    """One row per minute with the fleet's temperature, hashrate, efficiency
    and power statistics over every reading of that minute."""
    return df.groupBy(minute_expr().alias(MINUTE)).agg(
        *[agg().alias(name) for name, agg in _MINUTE_STATS.items()]
    )


def attach_minute_stats(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Join each row to its minute's statistics (computed from ``df`` unless
    given); the statistics table is broadcast once its size is checked."""
    if stats is None:
        stats = minute_stats(df)
    keyed = df.withColumn(MINUTE, minute_expr())
    return join_small(keyed, stats, on=MINUTE, how="left").drop(MINUTE)


def _zscore(x: str, mean: str, std: str) -> Column:
    return F.when(F.col(std) > 0, (F.col(x) - F.col(mean)) / F.col(std)).otherwise(F.lit(0.0))


def fleet_columns() -> dict[str, Column]:
    return {
        "temp_zscore": _zscore("chip_temperature_c", "fleet_temp_mean", "fleet_temp_std"),
        "hashrate_zscore": _zscore("asic_hashrate_th", "fleet_hashrate_mean", "fleet_hashrate_std"),
    }


def fleet_features(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Add per-minute fleet means, temperature std and z-scores (0 when the
    minute's std is 0 or null)."""
    return attach_minute_stats(df, stats).withColumns(fleet_columns()).drop(
        "fleet_hashrate_std", "fleet_power_sum"
    )


def build_features(
    validated: DataFrame,
    settings: FleetSettings = DEFAULTS,
    layout: SequenceLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Ingested, flagged telemetry -> the 42-column enriched feature table."""
    stats = minute_stats(validated)
    return fleet_features(device_features(validated, settings, layout), stats).select(
        *FEATURE_COLUMNS
    )
