"""Diagnostics over observed telemetry: tariffs, registry and thermal
residuals, operating reward, setpoint ranking, failure signatures,
quarantine of doubtful readings and labels from logged failures.

The hardware registry is a handful of rows and is broadcast after its size is
checked. Per-device ordered lookbacks use the sequence layout of
:mod:`rigwatch.operators.sequence`, so no device sits in one task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.config import DEFAULTS, SENSORS, FleetSettings
from rigwatch.functions.kpi import DAY_KWH_PER_W
from rigwatch.operators.joins import join_small
from rigwatch.operators.sequence import (
    CHUNK,
    DEFAULT_LAYOUT,
    KEY_NULL,
    KEY_VALUE,
    SEQ,
    SequenceLayout,
    chunk_window,
    drop_layout,
    ordered_frames,
    TELEMETRY_TIEBREAK,
)

# Registry columns the diagnostics read, renamed so they cannot clash with
# telemetry columns.
_SPEC_COLUMNS = {
    "model_name": "_spec_model",
    "hashrate_th": "_rated_hashrate",
    "power_watts": "_rated_power",
    "nominal_voltage_mv": "_nominal_voltage",
    "nominal_clock_mhz": "_nominal_clock",
}


def hardware_specs(models: DataFrame) -> DataFrame:
    """Registry rows plus total chips and per-chip hashrate and power."""
    chips = F.col("num_hashboards") * F.col("chips_per_board")
    return models.withColumn("total_chips", chips).withColumns(
        {
            "hashrate_per_chip_th": F.try_divide(F.col("hashrate_th"), F.col("total_chips")),
            "power_per_chip_w": F.try_divide(F.col("power_watts"), F.col("total_chips")),
        }
    )


def _with_specs(df: DataFrame, models: DataFrame) -> DataFrame:
    specs = models.select(*[F.col(k).alias(v) for k, v in _SPEC_COLUMNS.items()])
    return join_small(df, specs, on=F.col("model") == F.col("_spec_model"), how="left")


def tariff_expr() -> Column:
    """Time-of-use energy price in $/kWh from the hour and minute of day."""
    h = F.hour("timestamp") + F.minute("timestamp") / F.lit(60.0)
    return (
        F.when((h >= 14) & (h <= 20), F.lit(0.07))
        .when(((h >= 7) & (h < 14)) | ((h > 20) & (h <= 22)), F.lit(0.05))
        .otherwise(F.lit(0.04))
    )


def apply_tariff(df: DataFrame) -> DataFrame:
    return df.select("device_id", "timestamp", tariff_expr().alias("tariff_kwh"))


def throttle_factor(temp: Column, floor: float, settings: FleetSettings = DEFAULTS) -> Column:
    """Hashrate derating above the throttle point, clamped to [floor, 1];
    null when the temperature is null."""
    raw = F.lit(1.0) - (temp - F.lit(settings.temp_throttle)) / F.lit(20.0)
    return F.when(temp.isNotNull(), F.least(F.greatest(raw, F.lit(floor)), F.lit(1.0)))


def spec_residuals(
    df: DataFrame, models: DataFrame, throttle_floor: float = 0.3, settings: FleetSettings = DEFAULTS
) -> DataFrame:
    """Observed minus registry-expected power (P ~ V^2 f) and hashrate
    (H ~ f, derated when hot); unmatched models give nulls."""
    j = _with_specs(df, models)
    f = F.col("asic_clock_freq_mhz") / F.col("_nominal_clock")
    v = F.col("asic_voltage_mv") / F.col("_nominal_voltage")
    expected_p = F.col("_rated_power") * v * v * f
    expected_h = (
        F.col("_rated_hashrate") * f * throttle_factor(F.col("chip_temperature_c"), throttle_floor, settings)
    )
    return j.select(
        "device_id",
        "timestamp",
        expected_p.alias("expected_power_w"),
        expected_h.alias("expected_hashrate_th"),
        (F.col("asic_power_w") - expected_p).alias("power_residual_w"),
        (F.col("asic_hashrate_th") - expected_h).alias("hashrate_residual_th"),
    )


def expected_fan_expr(temp: Column) -> Column:
    """Fan law: 3000 rpm at 75 C, 100 rpm per degree, within [1500, 6000]."""
    raw = F.lit(3000.0) + F.lit(100.0) * (temp - F.lit(75.0))
    return F.when(temp.isNotNull(), F.least(F.greatest(raw, F.lit(1500.0)), F.lit(6000.0)))


def thermal_residuals(
    df: DataFrame,
    models: DataFrame,
    settings: FleetSettings = DEFAULTS,
    layout: SequenceLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Observed minus a first-order thermal model driven by the previous
    reading: T = 0.9 T_prev + 0.1 (ambient + 50 P/rated - 15 rpm_prev/6000)."""
    w = chunk_window()
    laid = ordered_frames(_with_specs(df, models), lookback=1, layout=layout)
    prev_t = F.lag("chip_temperature_c", 1).over(w)
    prev_fan = F.lag("fan_speed_rpm", 1).over(w)
    heat = F.lit(50.0) * F.col("asic_power_w") / F.col("_rated_power")
    cooling = F.lit(15.0) * prev_fan / F.lit(settings.fan_full_rpm)
    expected_t = F.lit(0.9) * prev_t + F.lit(0.1) * (F.col("ambient_temperature_c") + heat - cooling)
    out = laid.withColumns(
        {
            "expected_temp_c": expected_t,
            "expected_fan_rpm": expected_fan_expr(F.col("chip_temperature_c")),
        }
    )
    return drop_layout(out).select(
        "device_id",
        "timestamp",
        "expected_temp_c",
        "expected_fan_rpm",
        (F.col("chip_temperature_c") - F.col("expected_temp_c")).alias("temp_residual_c"),
        (F.col("fan_speed_rpm") - F.col("expected_fan_rpm")).alias("fan_residual_rpm"),
    )


def reward_expr(
    hashrate: Column, power: Column, temp: Column, price: Column, hashprice: float, settings: FleetSettings = DEFAULTS
) -> Column:
    """$/day: revenue at ``hashprice`` $/PH/day minus energy cost minus one
    dollar per degree above the throttle point (null temperature -> null)."""
    over = F.when(temp.isNotNull(), F.greatest(temp - F.lit(settings.temp_throttle), F.lit(0.0)))
    return (
        F.lit(hashprice / 1000.0) * hashrate
        - F.lit(DAY_KWH_PER_W) * power * price
        - over
    )


def operating_reward(
    df: DataFrame, hashprice: float = 50.0, settings: FleetSettings = DEFAULTS
) -> DataFrame:
    r = reward_expr(
        F.col("asic_hashrate_th"),
        F.col("asic_power_w"),
        F.col("chip_temperature_c"),
        F.col("energy_price_kwh"),
        hashprice,
        settings,
    )
    return df.select("device_id", "timestamp", r.alias("reward_usd_day"))


# Candidate setpoints: clock change on the nominal clock and voltage factor
# on the nominal voltage. Candidate id = 3 x clock index + voltage index.
CLOCK_LEVELS = (-0.10, -0.05, 0.00, 0.05, 0.10)
VOLTAGE_LEVELS = (0.85, 1.00, 1.15)


SETPOINT_SCHEMA = (
    "device_id string, timestamp timestamp, setpoint_id int, clock_mhz double, "
    "voltage_mv double, predicted_power_w double, predicted_temp_c double, "
    "predicted_hashrate_th double, predicted_reward_usd_day double, rank int, "
    "throttle boolean, trip boolean, voltage_out_of_tolerance boolean"
)


def _score_setpoints(batches, hashprice: float, floor: float, settings: FleetSettings):
    """Score and rank the candidates for each reading of each Arrow batch."""
    import numpy as np
    import pandas as pd

    delta = np.array([c for c in CLOCK_LEVELS for _ in VOLTAGE_LEVELS])
    vfac = np.array([v for _ in CLOCK_LEVELS for v in VOLTAGE_LEVELS])
    ids = np.arange(len(delta))
    k = len(ids)
    for pdf in batches:
        n = len(pdf)
        if n == 0:
            continue

        def col(name):
            return pdf[name].to_numpy(dtype="float64", na_value=np.nan)[:, None]

        rated_p, rated_h = col("_rated_power"), col("_rated_hashrate")
        f = 1.0 + delta[None, :]
        power = rated_p * vfac[None, :] ** 2 * f
        fan = col("fan_speed_rpm")
        with np.errstate(invalid="ignore", divide="ignore"):
            raw_t = 0.9 * col("chip_temperature_c") + 0.1 * (
                col("ambient_temperature_c") + 50.0 * power / rated_p - 15.0 * fan / settings.fan_full_rpm
            )
            next_t = np.where(np.isnan(raw_t), raw_t, np.clip(raw_t, 10.0, settings.temp_emergency))
            derate = np.clip(1.0 - (next_t - settings.temp_throttle) / 20.0, floor, 1.0)
            hashrate = rated_h * f * derate
            over = np.maximum(next_t - settings.temp_throttle, 0.0)
            reward = hashprice / 1000.0 * hashrate - 0.024 * power * col("energy_price_kwh") - over
        # Best reward first, ties by id; NaN (unknown) rewards last.
        key = np.where(np.isnan(reward), np.inf, -reward)
        order = np.lexsort((np.broadcast_to(ids, (n, k)), key), axis=1)
        rank = np.empty((n, k), dtype=np.int32)
        np.put_along_axis(rank, order, np.arange(1, k + 1, dtype=np.int32)[None, :].repeat(n, 0), axis=1)
        out = pd.DataFrame(
            {
                "device_id": np.repeat(pdf["device_id"].to_numpy(), k),
                "timestamp": np.repeat(pdf["timestamp"].to_numpy(), k),
                "setpoint_id": np.tile(ids, n).astype(np.int32),
                "clock_mhz": (col("_nominal_clock") * f).ravel(),
                "voltage_mv": (col("_nominal_voltage") * vfac[None, :]).ravel(),
                "predicted_power_w": power.ravel(),
                "predicted_temp_c": next_t.ravel(),
                "predicted_hashrate_th": hashrate.ravel(),
                "predicted_reward_usd_day": reward.ravel(),
                "rank": rank.ravel(),
            }
        )
        t = next_t.ravel()
        unknown = np.isnan(t)
        out["throttle"] = pd.arrays.BooleanArray(t >= settings.temp_throttle, unknown)
        out["trip"] = pd.arrays.BooleanArray(t >= settings.temp_emergency, unknown)
        out["voltage_out_of_tolerance"] = np.tile(
            np.abs(vfac - 1.0) > settings.voltage_tolerance, n
        )
        # Unknown figures (unregistered model, missing reading) travel as nulls.
        for c in ("clock_mhz", "voltage_mv", "predicted_power_w", "predicted_temp_c",
                  "predicted_hashrate_th", "predicted_reward_usd_day"):
            v = out[c].to_numpy()
            out[c] = pd.arrays.FloatingArray(v, np.isnan(v))
        yield out


def rank_setpoints(
    df: DataFrame,
    models: DataFrame,
    hashprice: float = 50.0,
    throttle_floor: float = 0.1,
    settings: FleetSettings = DEFAULTS,
) -> DataFrame:
    """Score 15 clock/voltage setpoints per reading by predicted reward.

    For each candidate: P = rated (v/v0)^2 (f/f0); next T from the thermal
    model on this reading, clamped to [10, 95]; H = rated (f/f0) x derating
    (floor ``throttle_floor``); reward as :func:`operating_reward`. Ranks run
    1..15 within the reading (best first, ties by id; unknown rewards last).
    Flags: throttle (next T >= 78), trip (>= 95) and voltage outside the
    tolerance. Readings of unregistered models get null figures.

    A reading's 15 candidates are a small matrix computation, done with numpy
    over Arrow batches inside each task: no shuffle, and none of the very
    large generated code that 15 unrolled candidates produce.
    """
    from rigwatch.session import ship_code_to_workers

    ship_code_to_workers()
    j = _with_specs(df, models).select(
        "device_id",
        "timestamp",
        "chip_temperature_c",
        "ambient_temperature_c",
        "fan_speed_rpm",
        "energy_price_kwh",
        "_rated_power",
        "_rated_hashrate",
        "_nominal_clock",
        "_nominal_voltage",
    )
    return j.mapInPandas(
        lambda it: _score_setpoints(it, hashprice, throttle_floor, settings), SETPOINT_SCHEMA
    )


def failure_signatures(
    features: DataFrame, layout: SequenceLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Flag thermal, hashboard and power-supply failure signatures.

    Recent = this row and the 4 before; baseline = the 60 rows before those.
    thermal: 5 recent rows, every temperature rise rate (per minute of
    elapsed time) above 0.3. hashboard: recent mean hashrate below 85% of the
    baseline mean while mean power stays within 5%. psu: recent voltage
    variance above 3x the baseline's. A null statistic, or a baseline with
    fewer than 2 values, gives false. NaN counts as missing.
    """
    w = chunk_window()
    measured = ("chip_temperature_c", "asic_hashrate_th", "asic_power_w", "asic_voltage_mv")
    numbers = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in measured}
    laid = ordered_frames(features.withColumns(numbers), lookback=65, layout=layout)
    prev_t = F.lag("chip_temperature_c", 1).over(w)
    prev_ts = F.lag("timestamp", 1).over(w)
    minutes = (F.unix_micros("timestamp") - F.unix_micros(prev_ts)) / F.lit(60_000_000.0)
    staged = laid.withColumn(
        "_rate", F.try_divide(F.col("chip_temperature_c") - prev_t, minutes)
    )
    recent = w.rowsBetween(-4, 0)
    base = w.rowsBetween(-64, -5)
    h, p, v = F.col("asic_hashrate_th"), F.col("asic_power_w"), F.col("asic_voltage_mv")
    stats = staged.withColumns(
        {
            "_n_recent": F.count(F.lit(1)).over(recent),
            "_min_rate": F.min("_rate").over(recent),
            "_n_rate": F.count("_rate").over(recent),
            "_h_recent": F.avg(h).over(recent),
            "_h_base": F.avg(h).over(base),
            "_p_recent": F.avg(p).over(recent),
            "_p_base": F.avg(p).over(base),
            "_n_h_base": F.count(h).over(base),
            "_n_p_base": F.count(p).over(base),
            "_v_recent": F.var_samp(v).over(recent),
            "_v_base": F.var_samp(v).over(base),
        }
    )
    thermal = (F.col("_n_recent") == 5) & (F.col("_n_rate") == 5) & (F.col("_min_rate") > 0.3)
    hashboard = (
        (F.col("_n_h_base") >= 2)
        & (F.col("_n_p_base") >= 2)
        & (F.col("_h_recent") < F.lit(0.85) * F.col("_h_base"))
        & (F.abs(F.try_divide(F.col("_p_recent"), F.col("_p_base")) - F.lit(1.0)) <= 0.05)
    )
    psu = F.col("_v_recent") > F.lit(3.0) * F.col("_v_base")
    return drop_layout(stats).select(
        "device_id",
        "timestamp",
        F.coalesce(thermal, F.lit(False)).alias("thermal"),
        F.coalesce(hashboard, F.lit(False)).alias("hashboard"),
        F.coalesce(psu, F.lit(False)).alias("psu"),
    )


def quarantine_readings(
    df: DataFrame,
    flagged: Column | None = None,
    layout: SequenceLayout = DEFAULT_LAYOUT,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Replace flagged readings' sensors with the device's last unflagged
    reading (all null when there is none); ``quarantined`` marks them.
    Columns named in ``keep`` are returned unchanged.

    ``flagged`` is the "both detectors agree" condition; by default a reading
    marked invalid. The last good reading may lie any number of rows back, so
    the fill runs in two steps: within each (device, chunk), and across
    chunks through a small table holding each chunk's last good reading.
    """
    if flagged is None:
        flagged = ~F.col("is_valid")
    laid = ordered_frames(
        df.withColumn("_flagged", F.coalesce(flagged, F.lit(False))), lookback=0, layout=layout
    )
    good = F.when(~F.col("_flagged"), F.struct(*[F.col(s) for s in SENSORS]))
    w = chunk_window()
    within = laid.withColumn(
        "_carry", F.last(good, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    )
    chunk_keys = [KEY_VALUE, KEY_NULL, CHUNK]
    position = F.struct(
        *[F.col(c) for c in ("timestamp",) + TELEMETRY_TIEBREAK], F.col(SEQ)
    )
    last_per_chunk = laid.groupBy(*chunk_keys).agg(
        F.max_by(good, F.when(~F.col("_flagged"), position)).alias("_chunk_last")
    )
    before = Window.partitionBy(KEY_VALUE, KEY_NULL).orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_in = last_per_chunk.select(
        *chunk_keys, F.last("_chunk_last", ignorenulls=True).over(before).alias("_from_before")
    )
    joined = join_small(within, carried_in, on=chunk_keys, how="left")
    fill = F.coalesce(F.col("_carry"), F.col("_from_before"))
    out = joined.select(
        "*",
        *[
            F.when(F.col("_flagged"), fill[s]).otherwise(F.col(s)).alias(f"_q_{s}")
            for s in SENSORS
        ],
    )
    return drop_layout(out).select(
        "device_id",
        "timestamp",
        *keep,
        F.col("_flagged").alias("quarantined"),
        *[F.col(f"_q_{s}").alias(s) for s in SENSORS],
    )


def label_pre_failure(
    df: DataFrame, failures: DataFrame, horizon: timedelta = timedelta(days=1)
) -> DataFrame:
    """Add ``pre_failure_logged``: the reading falls within ``horizon``
    before a logged onset of the same device (onset - horizon <= time < onset).

    Events without an onset match nothing; several matching events still
    give one row. Time is cut into periods as long as the horizon. A reading
    then matches if it comes before the last onset of its own period, or at most
    one horizon before the first onset of the next. So one short row per device
    and period is joined, whatever the number of events.
    """
    length = F.lit(int(horizon.total_seconds() * 1_000_000))

    def period(us: Column) -> Column:
        return us - F.pmod(us, length)

    onset = F.unix_micros("onset_at")
    logged = failures.where(F.col("device_id").isNotNull() & F.col("onset_at").isNotNull())
    none = F.lit(None).cast("long")
    own = F.struct(period(onset).alias("period"), onset.alias("before"), none.alias("since"))
    earlier = F.struct(
        (period(onset) - length).alias("period"), none.alias("before"), (onset - length).alias("since")
    )
    spans = (
        logged.select(F.col("device_id").alias("_failed"), F.explode(F.array(own, earlier)).alias("s"))
        .groupBy("_failed", F.col("s.period").alias("_period"))
        .agg(F.max("s.before").alias("_before"), F.min("s.since").alias("_since"))
    )
    time = F.unix_micros("timestamp")
    same = (F.col("device_id") == F.col("_failed")) & (period(time) == F.col("_period"))
    ahead = F.coalesce(time < F.col("_before"), F.lit(False)) | F.coalesce(time >= F.col("_since"), F.lit(False))
    return join_small(df, spans, same).select(*[F.col(c) for c in df.columns], ahead.alias("pre_failure_logged"))
