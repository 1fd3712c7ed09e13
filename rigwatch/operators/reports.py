"""Fleet and device reports over the KPI table.

Each report reads only the columns it needs, so on a stored, date-partitioned
KPI table the scan is pruned to a few columns; on a KPI frame computed on the
fly, Catalyst drops the windows no report column depends on.

"TE rows" are readings with a true efficiency value. Group keys are compared
exactly (no trimming or case folding) and null keys form their own group.
Reports with a row limit order on a full key so the cut is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.config import DEFAULTS, FleetSettings


def te_rows(kpi: DataFrame) -> DataFrame:
    return kpi.filter(F.col("true_efficiency_jth").isNotNull())


def kpi_stats(kpi: DataFrame) -> DataFrame:
    """Mean, min and max TE, mean ETE and mean PD over TE rows (one row)."""
    te = F.col("true_efficiency_jth")
    return te_rows(kpi).agg(
        F.avg(te).alias("avg_te"),
        F.min(te).alias("min_te"),
        F.max(te).alias("max_te"),
        F.avg("economic_te").alias("avg_ete"),
        F.avg("profit_density").alias("avg_pd"),
    )


def device_kpi_summary(kpi: DataFrame) -> DataFrame:
    """Per (device, model, mode) over TE rows, best mean TE first."""
    return (
        te_rows(kpi)
        .groupBy("device_id", "model", "operating_mode")
        .agg(
            F.avg("true_efficiency_jth").alias("avg_te"),
            F.avg("economic_te").alias("avg_ete"),
            F.avg("asic_hashrate_th").alias("avg_hashrate"),
            F.avg("chip_temperature_c").alias("avg_temp"),
            F.sum(F.col("error_count").cast("bigint")).alias("total_errors"),
            F.count(F.lit(1)).alias("sample_count"),
        )
        .orderBy(
            F.col("avg_te").asc_nulls_last(),
            F.col("device_id").asc_nulls_last(),
            F.col("model").asc_nulls_last(),
            F.col("operating_mode").asc_nulls_last(),
        )
    )


def _device_means(kpi: DataFrame) -> DataFrame:
    return (
        te_rows(kpi)
        .groupBy("device_id")
        .agg(
            F.avg("asic_hashrate_th").alias("h"),
            F.avg("chip_temperature_c").alias("t"),
            F.avg("asic_power_w").alias("p"),
            F.avg("true_efficiency_jth").alias("te"),
            F.avg("economic_te").alias("ete"),
        )
    )


def fleet_summary(kpi: DataFrame) -> DataFrame:
    """Fleet headline figures as means of per-device means over TE rows,
    with devices whose mean ETE is below 1 (profitable) or not."""
    means = _device_means(kpi)
    return means.agg(
        F.count(F.lit(1)).alias("total_miners"),
        F.avg("h").alias("avg_hashrate_th"),
        F.avg("t").alias("avg_temp_c"),
        F.avg("p").alias("avg_power_w"),
        F.avg("te").alias("avg_te_jth"),
        F.avg("ete").alias("avg_ete"),
        F.count_if(F.col("ete") < 1).alias("profitable"),
        F.count_if(F.col("ete") >= 1).alias("loss_making"),
    )


def fleet_overview(kpi: DataFrame) -> DataFrame:
    """Row-weighted fleet figures over TE rows; a device counts as
    profitable (unprofitable) when any of its readings has ETE < 1 (>= 1).

    Devices are pre-aggregated (sums, counts and both flags per device), so
    the three distinct counts need no row expansion.
    """
    per_device = (
        te_rows(kpi)
        .groupBy("device_id")
        .agg(
            F.sum("asic_hashrate_th").alias("sh"),
            F.count("asic_hashrate_th").alias("nh"),
            F.sum("chip_temperature_c").alias("st"),
            F.count("chip_temperature_c").alias("nt"),
            F.sum("asic_power_w").alias("sp"),
            F.count("asic_power_w").alias("np"),
            F.sum("true_efficiency_jth").alias("ste"),
            F.count("true_efficiency_jth").alias("nte"),
            F.sum("economic_te").alias("sete"),
            F.count("economic_te").alias("nete"),
            F.max((F.col("economic_te") < 1).cast("int")).alias("any_profit"),
            F.max((F.col("economic_te") >= 1).cast("int")).alias("any_loss"),
        )
    )
    has_id = F.col("device_id").isNotNull()

    def mean(s: str, n: str) -> Column:
        return F.try_divide(F.sum(s), F.sum(n))

    return per_device.agg(
        F.count_if(has_id).alias("total_miners"),
        mean("sh", "nh").alias("avg_hashrate"),
        mean("st", "nt").alias("avg_temp"),
        mean("sp", "np").alias("avg_power"),
        mean("ste", "nte").alias("avg_te"),
        mean("sete", "nete").alias("avg_ete"),
        F.count_if(has_id & (F.col("any_profit") == 1)).alias("profitable"),
        F.count_if(has_id & (F.col("any_loss") == 1)).alias("unprofitable"),
    )


def mode_distribution(kpi: DataFrame) -> DataFrame:
    """Distinct devices per reported operating mode, over all rows."""
    pairs = kpi.select("operating_mode", "device_id").distinct()
    return pairs.groupBy("operating_mode").agg(F.count("device_id").alias("devices"))


def device_list(kpi: DataFrame) -> DataFrame:
    """Distinct non-null device ids, sorted by code point."""
    return (
        kpi.select("device_id")
        .filter(F.col("device_id").isNotNull())
        .distinct()
        .orderBy("device_id")
    )


def hourly_te(kpi: DataFrame) -> DataFrame:
    """Mean TE per hour over TE rows, in time order."""
    return (
        te_rows(kpi)
        .groupBy(F.date_trunc("hour", "timestamp").alias("t"))
        .agg(F.avg("true_efficiency_jth").alias("avg_te"))
        .orderBy("t")
    )


def hourly_ete(kpi: DataFrame) -> DataFrame:
    """Mean ETE per hour over rows with an ETE value, in time order."""
    return (
        kpi.filter(F.col("economic_te").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("t"))
        .agg(F.avg("economic_te").alias("avg_ete"))
        .orderBy("t")
    )


def error_health(kpi: DataFrame) -> DataFrame:
    """Per device: mean errors, mean temperature and an error-based health
    score, 1 - mean errors / max(worst device's mean errors, 1).

    The worst mean is a scalar subquery over the per-device table.
    """
    per_device = kpi.groupBy("device_id").agg(
        F.avg("error_count").alias("avg_errors"), F.avg("chip_temperature_c").alias("avg_temp")
    )
    worst = per_device.agg(F.max("avg_errors")).scalar()
    return per_device.select(
        "device_id",
        "avg_errors",
        "avg_temp",
        (F.lit(1.0) - F.col("avg_errors") / F.greatest(worst, F.lit(1.0))).alias("health_score"),
    )


def health_histogram(health: DataFrame, bins: int = 20) -> DataFrame:
    """Devices per equal-width health bin on [0, 1]; 1.0 goes in the last bin."""
    score = F.col("health_score")
    binned = health.filter(score.isNotNull()).select(
        F.least(F.floor(score * F.lit(bins)).cast("int") + 1, F.lit(bins)).alias("bin")
    )
    return (
        binned.groupBy("bin")
        .agg(F.count(F.lit(1)).alias("devices"))
        .select(
            "bin",
            ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
            (F.col("bin") / F.lit(float(bins))).alias("bin_high"),
            "devices",
        )
        .orderBy("bin")
    )


def most_efficient_devices(kpi: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` (device, model) groups with the lowest mean TE."""
    return (
        te_rows(kpi)
        .groupBy("device_id", "model")
        .agg(F.avg("true_efficiency_jth").alias("te"))
        .orderBy(
            F.col("te").asc_nulls_last(),
            F.col("device_id").asc_nulls_last(),
            F.col("model").asc_nulls_last(),
        )
        .limit(limit)
    )


STATUS_COLUMNS = (
    "device_id",
    "model",
    "operating_mode",
    "asic_hashrate_th",
    "asic_power_w",
    "chip_temperature_c",
    "fan_speed_rpm",
    "error_count",
    "true_efficiency_jth",
    "economic_te",
    "profit_density",
    "timestamp",
)


def latest_device_status(kpi: DataFrame, device_id: str | None = None) -> DataFrame:
    """Each device's newest reading with its KPIs (nulls kept).

    A per-device ``max_by`` over a struct is a partial-plus-final aggregate:
    each task keeps one candidate per device, so a device with a huge share
    of readings costs no more than any other. Ties on the newest timestamp
    are broken by the remaining columns, so reruns pick the same row.
    """
    rows = kpi.filter(F.col("device_id").isNotNull())
    if device_id is not None:
        rows = rows.filter(F.col("device_id") == F.lit(device_id))
    rest = [c for c in STATUS_COLUMNS if c not in ("device_id", "timestamp")]
    order_key = F.struct(
        F.col("timestamp"), *[F.col(c) for c in rest]
    )
    newest = rows.groupBy("device_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in STATUS_COLUMNS[1:]]), order_key).alias("_s")
    )
    return newest.select("device_id", *[F.col("_s")[c].alias(c) for c in STATUS_COLUMNS[1:]])


def _risk_groups(kpi: DataFrame) -> DataFrame:
    return (
        te_rows(kpi)
        .groupBy("device_id", "model")
        .agg(
            F.avg("chip_temperature_c").alias("avg_temp"),
            F.avg("error_count").alias("avg_errors"),
            F.avg("true_efficiency_jth").alias("avg_te"),
        )
        .filter((F.col("avg_temp") > 80) | (F.col("avg_errors") > 50))
    )


def risk_order() -> list[Column]:
    """Most errors first (nulls last), then device and model."""
    return [
        F.col("avg_errors").desc_nulls_last(),
        F.col("device_id").asc_nulls_last(),
        F.col("model").asc_nulls_last(),
    ]


def devices_at_risk(kpi: DataFrame, limit: int | None = 10) -> DataFrame:
    """(device, model) groups running hot (mean T > 80) or erroring heavily
    (mean errors > 50) over TE rows, most errors first; ``limit`` None keeps all."""
    out = _risk_groups(kpi).orderBy(*risk_order())
    return out.limit(limit) if limit is not None else out


def device_series(kpi: DataFrame, device_id: str) -> DataFrame:
    """One device's time, hashrate, temperature and power, in time order."""
    return (
        kpi.filter(F.col("device_id") == F.lit(device_id))
        .select("timestamp", "asic_hashrate_th", "chip_temperature_c", "asic_power_w")
        .orderBy("timestamp")
    )


#: The maintenance action of a device that needs none.
NO_ACTION = "Normal operation"


def maintenance_action(temperature: Column, errors: Column, settings: FleetSettings = DEFAULTS) -> Column:
    """What a device's mean temperature and mean errors call for."""
    return (
        F.when(temperature > settings.temp_warning, F.lit("Review cooling"))
        .when(errors > 30, F.lit("Check hardware"))
        .otherwise(F.lit(NO_ACTION))
    )


def maintenance_actions(
    kpi: DataFrame, limit: int = 20, settings: FleetSettings = DEFAULTS
) -> DataFrame:
    """Per (device, model) over all rows: 'Review cooling' when mean T > 85,
    else 'Check hardware' when mean errors > 30, else 'Normal operation';
    hottest first."""
    groups = kpi.groupBy("device_id", "model").agg(
        F.avg("chip_temperature_c").alias("temp"), F.avg("error_count").alias("_errors")
    )
    action = maintenance_action(F.col("temp"), F.col("_errors"), settings)
    return (
        groups.select("device_id", "model", action.alias("action"), "temp")
        .orderBy(
            F.col("temp").desc_nulls_last(),
            F.col("device_id").asc_nulls_last(),
            F.col("model").asc_nulls_last(),
        )
        .limit(limit)
    )


def _advice(settings: FleetSettings) -> tuple[Column, Column]:
    t = F.col("chip_temperature_c")
    hot = t.isNotNull() & ~F.isnan(t) & (t >= settings.temp_throttle)
    errors = F.col("error_count") > 30
    ete = F.col("economic_te")
    loss = ete.isNotNull() & ~F.isnan(ete) & (ete > 1)
    action = (
        F.when(hot, F.lit("underclock"))
        .when(errors, F.lit("investigate"))
        .when(loss, F.lit("investigate"))
        .otherwise(F.lit("noop"))
    )
    reason = (
        F.when(hot, F.lit("thermal_throttle"))
        .when(errors, F.lit("high_error_rate"))
        .when(loss, F.lit("unprofitable_ete_gt_1"))
        .otherwise(F.lit("nominal"))
    )
    return action, reason


def recommend_action(status: DataFrame, settings: FleetSettings = DEFAULTS) -> DataFrame:
    """Advisory action per device from its newest reading (the rows of
    :func:`latest_device_status`): throttle when hot, investigate high errors
    or ETE above 1, else nothing."""
    action, reason = _advice(settings)
    return status.select(
        "device_id",
        "timestamp",
        "chip_temperature_c",
        "error_count",
        "economic_te",
        action.alias("action"),
        reason.alias("reason"),
    )


def at_risk_alerts(kpi: DataFrame, settings: FleetSettings = DEFAULTS) -> DataFrame:
    """Every at-risk (device, model) with its figures and the recommended
    action for the device's newest reading. Both sides hold one row per
    device or group, so the join is between two aggregates."""
    advice = recommend_action(latest_device_status(kpi), settings).select(
        "device_id", "action", "reason"
    )
    return _risk_groups(kpi).join(advice, on="device_id", how="left").select(
        "device_id", "model", "avg_temp", "avg_errors", "avg_te", "action", "reason"
    )


AT_RISK_TYPE = (
    "array<struct<device_id:string,model:string,avg_temp:double,avg_errors:double,avg_te:double>>"
)


def fleet_snapshot(kpi: DataFrame, limit: int = 10) -> DataFrame:
    """One record: the fleet summary and the ``limit`` devices most at risk
    as an array of structs in risk order (empty when none).

    The top rows come from a top-k (``limit`` rows per task, then merged),
    so at most ``limit`` rows are ever gathered into the array.
    """
    top = devices_at_risk(kpi, limit)
    ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy(*risk_order())))
    packed = ranked.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "_rank",
                    F.struct("device_id", "model", "avg_temp", "avg_errors", "avg_te").alias("row"),
                )
            )
        ).alias("_top")
    ).select(F.transform("_top", lambda e: e["row"]).alias("at_risk"))
    return fleet_summary(kpi).withColumn("at_risk", packed.scalar()).select(
        "total_miners",
        "avg_hashrate_th",
        "avg_temp_c",
        "avg_power_w",
        "avg_te_jth",
        "avg_ete",
        "profitable",
        "loss_making",
        F.coalesce("at_risk", F.array().cast(AT_RISK_TYPE)).cast(AT_RISK_TYPE).alias("at_risk"),
    )


def control_observations(kpi: DataFrame) -> DataFrame:
    """The observation columns a control policy reads, in time order."""
    return kpi.select(
        "device_id",
        "timestamp",
        F.col("asic_hashrate_th").alias("hashrate"),
        F.col("asic_power_w").alias("power"),
        F.col("chip_temperature_c").alias("temp"),
        F.col("fan_speed_rpm").alias("fan"),
        F.col("asic_voltage_mv").alias("voltage"),
        F.col("error_count").alias("errors"),
        F.col("ambient_temperature_c").alias("ambient_temp"),
        F.col("energy_price_kwh").alias("energy_price"),
        F.col("true_efficiency_jth").alias("efficiency"),
    ).orderBy("timestamp", F.col("device_id").asc_nulls_last())


def rank_hardware_models(kpi: DataFrame) -> DataFrame:
    """Per model over TE rows: mean TE, ETE and PD, distinct devices, and the
    rank by mean PD (1 = highest; a null mean PD ranks last)."""
    per_model = te_rows(kpi).groupBy("model").agg(
        F.avg("true_efficiency_jth").alias("avg_te"),
        F.avg("economic_te").alias("avg_ete"),
        F.avg("profit_density").alias("avg_pd"),
        F.count_distinct("device_id").alias("devices"),
    )
    # One row per model: a handful of rows, so a global window is cheap.
    by_pd = Window.orderBy(F.col("avg_pd").desc_nulls_last())
    return per_model.withColumn("pd_rank", F.rank().over(by_pd).cast("int"))
