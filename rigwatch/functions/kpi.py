"""Efficiency KPI expressions.

TE (true efficiency, J/TH, lower is better) charges a device with its own
power, its share of site cooling and auxiliary power, and corrects for hot
ambient air and the operating mode. ETE (economic TE) is TE priced in energy
against hashprice: below 1 the device earns more than it burns. PD (profit
density) is the margin per watt drawn.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigwatch.config import DEFAULTS, FleetSettings

# Hours per day divided by watts per kilowatt: $/kWh x W -> $/day.
DAY_KWH_PER_W = 0.024


def eta_env(settings: FleetSettings = DEFAULTS) -> Column:
    """Ambient derating, floored; a null ambient gives the floor."""
    return F.greatest(
        F.lit(settings.derating_floor),
        F.lit(1.0)
        - F.lit(settings.derating_slope)
        * (F.col("ambient_temperature_c") - F.lit(settings.temp_reference)),
    )


def eta_mode(settings: FleetSettings = DEFAULTS) -> Column:
    """Mode factor: exact 'low_power' and 'overclock' only, else 1.0."""
    mode = F.col("operating_mode")
    return (
        F.when(mode == "low_power", F.lit(settings.low_power_factor))
        .when(mode == "overclock", F.lit(settings.overclock_factor))
        .otherwise(F.lit(1.0))
    )


def cooling_share(power_sum: Column, settings: FleetSettings = DEFAULTS) -> Column:
    """Site cooling watts times the device's share of the minute's power;
    null when the minute's power sum is 0 or null."""
    return F.lit(settings.cooling_kw * 1000.0) * F.try_divide(F.col("asic_power_w"), power_sum)


def aux_power(settings: FleetSettings = DEFAULTS) -> Column:
    return F.col("asic_power_w") * F.lit(settings.aux_share)


def total_power() -> Column:
    return F.col("asic_power_w") + F.col("p_cooling_alloc") + F.col("p_aux")


def true_efficiency() -> Column:
    h, env, mode = F.col("asic_hashrate_th"), F.col("eta_env"), F.col("eta_mode")
    return F.when((h > 0) & (env > 0) & (mode > 0), total_power() / (h * env * mode))


def economic_efficiency() -> Column:
    te, hp = F.col("true_efficiency_jth"), F.col("hashprice_ph_day")
    return F.when(
        te.isNotNull() & (hp > 0),
        F.lit(DAY_KWH_PER_W) * te * F.col("energy_price_kwh") / (hp / F.lit(1000.0)),
    )


def profit_density() -> Column:
    p, hp = F.col("asic_power_w"), F.col("hashprice_ph_day")
    env, mode = F.col("eta_env"), F.col("eta_mode")
    revenue = hp / F.lit(1000.0) * F.col("asic_hashrate_th")
    cost = F.lit(DAY_KWH_PER_W) * total_power() / (env * mode) * F.col("energy_price_kwh")
    return F.when((p > 0) & (hp > 0) & (env > 0) & (mode > 0), (revenue - cost) / total_power())
