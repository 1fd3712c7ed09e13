"""Operating parameters of the fleet, in one place.

Every operator takes its thresholds from a :class:`FleetSettings` (default
:data:`DEFAULTS`) so that a site can change a limit once and have ingestion,
KPIs, reports and the control gate agree on it. Values are applied as Spark
literals, so Catalyst folds them into the generated code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FleetSettings:
    # Chip temperature limits in degrees C: normal ceiling, throttle point,
    # warning, emergency shutdown and the ambient reference for derating.
    temp_normal_max: float = 70.0
    temp_throttle: float = 78.0
    temp_warning: float = 85.0
    temp_emergency: float = 95.0
    temp_reference: float = 25.0
    # Lowest plausible chip temperature; colder readings are sensor faults.
    temp_floor: float = -10.0
    # Core voltage: allowed relative deviation and the nominal value in mV.
    voltage_tolerance: float = 0.10
    nominal_voltage_mv: float = 340.0
    # Largest clock change per command, seconds between accepted commands,
    # and the largest share of the fleet allowed to overclock.
    clock_step: float = 0.05
    command_interval_s: int = 300
    overclock_fleet_share: float = 0.20
    # Ambient derating of efficiency: slope per degree above the reference
    # and its floor; auxiliary power as a share of device power.
    derating_slope: float = 0.008
    derating_floor: float = 0.70
    aux_share: float = 0.02
    # Mode factors applied to true efficiency.
    low_power_factor: float = 1.10
    overclock_factor: float = 0.85
    # Site cooling power shared out by device power each minute.
    cooling_kw: float = 50.0
    # Fan speed that counts as full scale.
    fan_full_rpm: float = 6000.0


DEFAULTS = FleetSettings()

# The seven sensors the models read, in the order of every feature vector.
SENSORS = (
    "chip_temperature_c",
    "asic_power_w",
    "asic_hashrate_th",
    "asic_voltage_mv",
    "fan_speed_rpm",
    "error_count",
    "ambient_temperature_c",
)

# Failure classes: id -> name. Class 0 is a healthy device.
FAILURE_CLASSES = {0: "normal", 1: "thermal", 2: "hashboard", 3: "psu"}
