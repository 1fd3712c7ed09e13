"""Spark analytics for fleets of Bitcoin-mining devices.

Ingest and validate per-minute telemetry, derive rolling and fleet-relative
features, compute efficiency KPIs, report on the fleet, train and apply
anomaly and failure models, and turn device states into safety-checked,
rate-limited clock commands.
"""

__version__ = "0.1.0"
