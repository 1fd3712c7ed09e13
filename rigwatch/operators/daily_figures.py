"""Report figures per day and device, and the fleet reports given from them alone.

A day's figures are means with the number of values behind them, so the figures of any
days can be merged. Each report returns the columns of the report of the same name in
:mod:`rigwatch.operators.reports`. Null and NaN values are left out of every figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DATE = "date"
KEYS = (DATE, "device_id", "model", "operating_mode")

#: Columns of the KPI table whose means are kept, by the short name of their figures.
MEANS = {
    "te": "true_efficiency_jth",
    "ete": "economic_te",
    "hashrate": "asic_hashrate_th",
    "temp": "chip_temperature_c",
    "power": "asic_power_w",
    "pd": "profit_density",
}


def _number(name: str) -> Column:
    return F.when(~F.isnan(name), F.col(name))


def daily_figures(kpi: DataFrame) -> DataFrame:
    """One row per date, device, model and mode, over readings with a true efficiency.

    ``n_<name>`` counts the values behind ``avg_<name>``; ``below_1`` and ``from_1``
    count the readings whose economic efficiency is below 1, or not.
    """
    te, ete = _number(MEANS["te"]), _number(MEANS["ete"])
    figures = [f(_number(c)).alias(p + n) for n, c in MEANS.items() for p, f in (("avg_", F.avg), ("n_", F.count))]
    return (
        kpi.where(te.isNotNull())
        .groupBy(F.to_date("timestamp").alias(DATE), *KEYS[1:])
        .agg(
            F.count(F.lit(1)).alias("readings"),
            *figures,
            F.min(te).alias("min_te"),
            F.max(te).alias("max_te"),
            F.sum(F.col("error_count").cast("bigint")).alias("total_errors"),
            F.count_if(ete < 1).alias("below_1"),
            F.count_if(ete >= 1).alias("from_1"),
        )
    )


def _mean(name: str) -> Column:
    """The mean over all values behind the merged figures; null without any."""
    total = F.sum(F.when(F.col(f"n_{name}") > 0, F.col(f"avg_{name}") * F.col(f"n_{name}")))
    return F.try_divide(total, F.sum(f"n_{name}"))


def kpi_stats(figures: DataFrame) -> DataFrame:
    """Mean, lowest and highest true efficiency, and the other KPIs' means (one row)."""
    return figures.agg(
        _mean("te").alias("avg_te"),
        F.min("min_te").alias("min_te"),
        F.max("max_te").alias("max_te"),
        _mean("ete").alias("avg_ete"),
        _mean("pd").alias("avg_pd"),
    )


def device_kpi_summary(figures: DataFrame) -> DataFrame:
    """Per device, model and mode, best mean true efficiency first."""
    groups = figures.groupBy(*KEYS[1:]).agg(
        *[_mean(name).alias(f"avg_{name}") for name in ("te", "ete", "hashrate", "temp")],
        F.sum("total_errors").alias("total_errors"),
        F.sum("readings").alias("sample_count"),
    )
    return groups.orderBy(*[F.col(c).asc_nulls_last() for c in ("avg_te", *KEYS[1:])])


def fleet_summary(figures: DataFrame) -> DataFrame:
    """Means of the devices' means, and how many devices are profitable on average."""
    devices = figures.groupBy("device_id").agg(*[_mean(name).alias(name) for name in MEANS])
    return devices.agg(
        F.count(F.lit(1)).alias("total_miners"),
        F.avg("hashrate").alias("avg_hashrate_th"),
        F.avg("temp").alias("avg_temp_c"),
        F.avg("power").alias("avg_power_w"),
        F.avg("te").alias("avg_te_jth"),
        F.avg("ete").alias("avg_ete"),
        F.count_if(F.col("ete") < 1).alias("profitable"),
        F.count_if(F.col("ete") >= 1).alias("loss_making"),
    )


def fleet_overview(figures: DataFrame) -> DataFrame:
    """Means over readings, and devices with any profitable or unprofitable reading."""
    named = F.col("device_id").isNotNull()
    devices = figures.where(named).groupBy("device_id").agg(F.sum("below_1").alias("low"), F.sum("from_1").alias("high"))
    counts = devices.agg(
        F.count(F.lit(1)).alias("total_miners"),
        F.count_if(F.col("low") > 0).alias("profitable"),
        F.count_if(F.col("high") > 0).alias("unprofitable"),
    )
    means = figures.agg(*[_mean(name).alias(f"avg_{name}") for name in ("hashrate", "temp", "power", "te", "ete")])
    # Both sides are single rows.
    return counts.join(means).select("total_miners", *means.columns, "profitable", "unprofitable")
