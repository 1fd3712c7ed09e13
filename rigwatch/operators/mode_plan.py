"""Each device's most profitable operating mode by hour of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.config import DEFAULTS, FleetSettings
from rigwatch.operators.cleaning import plain_name
from rigwatch.operators.joins import join_small
from rigwatch.session import work_dir

#: Clock and voltage of each mode as shares of their nominal values.
MODES = {"idle": (0.0, 0.0), "low_power": (0.85, 0.92), "normal": (1.0, 1.0), "overclock": (1.12, 1.08)}


def _positive(name: str) -> Column:
    return ~F.isnan(name) & (F.col(name) > 0)


def device_performance(readings: DataFrame, hardware: DataFrame) -> DataFrame:
    """Each device's hashrate and power at nominal clock and voltage, as the means of its
    valid readings scaled to these. Readings of unregistered models don't count."""
    nominal = (
        hardware.groupBy(plain_name("model_name").alias("_plain"))
        .agg(F.min_by(F.struct("nominal_clock_mhz", "nominal_voltage_mv"), "model_key").alias("_nominal"))
        .where("_plain IS NOT NULL")
    )
    sensors = ("asic_clock_freq_mhz", "asic_voltage_mv", "asic_power_w", "asic_hashrate_th")
    usable = F.col("is_valid") & F.col("device_id").isNotNull()
    for name in sensors:
        usable = usable & _positive(name)
    rows = readings.where(usable).select("device_id", *sensors, plain_name("model").alias("_plain"))
    clock = F.col("asic_clock_freq_mhz") / F.col("_nominal.nominal_clock_mhz")
    voltage = F.col("asic_voltage_mv") / F.col("_nominal.nominal_voltage_mv")
    return (
        join_small(rows, nominal, "_plain", how="inner")
        .groupBy("device_id")
        .agg(
            F.avg(F.col("asic_hashrate_th") / clock).alias("hashrate"),
            F.avg(F.col("asic_power_w") / (voltage * voltage * clock)).alias("power"),
        )
    )


def hourly_prices(readings: DataFrame) -> DataFrame:
    """Mean energy price and hashprice per hour of the day. Each minute counts once,
    however many devices report in it."""
    price = F.when(~F.isnan("energy_price_kwh"), F.col("energy_price_kwh"))
    minutes = readings.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.avg(price).alias("energy"), F.avg(F.when(_positive("hashprice_ph_day"), F.col("hashprice_ph_day"))).alias("value")
    )
    hours = minutes.groupBy(F.hour("minute").alias("hour")).agg(F.avg("energy").alias("energy"), F.avg("value").alias("value"))
    return hours.where("hour IS NOT NULL AND energy IS NOT NULL AND value IS NOT NULL")


def plan_modes(readings: DataFrame, hardware: DataFrame, settings: FleetSettings = DEFAULTS) -> DataFrame:
    """The mode with the highest profit per device and hour of the day, in dollars an hour.

    Only a share of the fleet may overclock in an hour: the devices that gain most by it.
    The others take their best other mode. On equal profits, the slower mode wins.
    """
    work_dir(readings.sparkSession)
    devices = device_performance(readings, hardware).checkpoint()
    allowed = int(settings.overclock_fleet_share * devices.count())
    # At most 24 hours, carried by each device in place of a join.
    hours = hourly_prices(readings).agg(F.collect_list(F.struct("hour", "energy", "value"))).scalar()
    rows = devices.select("*", F.inline(hours))

    def profit(mode: str) -> Column:
        clock, voltage = MODES[mode]
        revenue = F.col("value") * F.col("hashrate") * clock / 24
        return (revenue - F.col("power") * voltage**2 * clock * F.col("energy")) / 1000

    slower = [F.struct(profit(m).alias("profit"), F.lit(-i).alias("order"), F.lit(m).alias("mode"))
              for i, m in enumerate(MODES) if m != "overclock"]
    rows = rows.select("device_id", "hour", F.greatest(*slower).alias("other"), profit("overclock").alias("fast"))
    gain = F.col("fast") - F.col("other.profit")
    most = Window.partitionBy("hour", F.col("fast") > F.col("other.profit")).orderBy(gain.desc(), "device_id")
    overclock = (F.col("fast") > F.col("other.profit")) & (F.col("place") <= allowed)
    return rows.withColumn("place", F.row_number().over(most)).select(
        "device_id",
        "hour",
        F.when(overclock, F.lit("overclock")).otherwise(F.col("other.mode")).alias("mode"),
        F.when(overclock, F.col("fast")).otherwise(F.col("other.profit")).alias("profit_usd"),
    )
