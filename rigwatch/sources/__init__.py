"""Readers and writers for the fleet's tables."""

from rigwatch.sources.tables import (
    read_command_proposals,
    read_device_states,
    read_failure_events,
    read_hardware_models,
    read_miners,
    table_path,
)
from rigwatch.sources.telemetry import ingest_telemetry, read_raw_telemetry, select_ingest_columns

__all__ = [
    "ingest_telemetry",
    "read_raw_telemetry",
    "select_ingest_columns",
    "read_command_proposals",
    "read_device_states",
    "read_failure_events",
    "read_hardware_models",
    "read_miners",
    "table_path",
]
