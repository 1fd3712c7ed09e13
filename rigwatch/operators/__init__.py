"""Relational operators over telemetry, control and registry tables."""
