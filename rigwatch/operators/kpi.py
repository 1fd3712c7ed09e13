"""KPI stage: cooling allocation, efficiency factors and TE, ETE, PD."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.config import DEFAULTS, FleetSettings
from rigwatch.functions import kpi as K
from rigwatch.operators.features import attach_minute_stats, minute_expr
from rigwatch.operators.joins import join_small
from rigwatch.schema import KPI_ADDED_COLUMNS

POWER_SUM = "fleet_power_sum"


def kpi_columns(df: DataFrame, settings: FleetSettings = DEFAULTS) -> DataFrame:
    """Add the seven KPI columns to rows carrying their minute's power sum."""
    staged = df.withColumns(
        {
            "eta_env": K.eta_env(settings),
            "eta_mode": K.eta_mode(settings),
            "p_cooling_alloc": K.cooling_share(F.col(POWER_SUM), settings),
            "p_aux": K.aux_power(settings),
        }
    ).withColumn("true_efficiency_jth", K.true_efficiency())
    return staged.withColumns(
        {"economic_te": K.economic_efficiency(), "profit_density": K.profit_density()}
    )


def compute_kpis(
    features: DataFrame,
    settings: FleetSettings = DEFAULTS,
    minute_power: DataFrame | None = None,
) -> DataFrame:
    """Feature rows -> the same rows plus eta_env, eta_mode, p_cooling_alloc,
    p_aux, true_efficiency_jth, economic_te and profit_density.

    ``minute_power`` (``minute``, ``fleet_power_sum``) may be passed when the
    caller already aggregated it; otherwise it is aggregated from
    ``features``.
    """
    if POWER_SUM in features.columns:
        out = kpi_columns(features, settings)
        return out.select(*[c for c in out.columns if c != POWER_SUM])
    if minute_power is None:
        minute_power = features.groupBy(minute_expr().alias("minute")).agg(
            F.sum("asic_power_w").alias(POWER_SUM)
        )
    keyed = features.withColumn("minute", minute_expr())
    joined = join_small(keyed, minute_power.select("minute", POWER_SUM), on="minute")
    out = kpi_columns(joined, settings)
    return out.select(*features.columns, *KPI_ADDED_COLUMNS)


__all__ = ["compute_kpis", "kpi_columns", "attach_minute_stats"]
