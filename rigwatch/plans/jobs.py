"""Ready-to-run jobs over a data folder.

Each job takes a Spark session and a folder holding the fleet's tables as
``<table>.parquet`` (``fleet_telemetry``, ``hardware_models``, ``miners``,
``failure_events``, ``device_states``, ``command_proposals``) and returns a
DataFrame. Report jobs compute the KPI rows from raw telemetry in the same
plan; a deployment that stores the KPI table with :func:`run_batch` points
the report operators at :func:`rigwatch.plans.batch.read_kpi` instead.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.operators import control, diagnostics, mode_plan, model_inputs, profit, reports, validation
from rigwatch.plans import batch, cleaning, report_figures
from rigwatch.session import use_utc, work_dir
from rigwatch.sources import tables

TELEMETRY = "fleet_telemetry"


def _telemetry_path(data_dir: str) -> str:
    return tables.table_path(data_dir, TELEMETRY)


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch.validated_telemetry(spark, _telemetry_path(data_dir))


def _report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI rows for reports: every KPI table column a report reads (the
    rolling features, which no report reads, are left out)."""
    return batch.kpi_core_frame(_validated(spark, data_dir))


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder for this run under the session's shared work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


# Ingestion and features ---------------------------------------------------


def ingest_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store telemetry in the ingest schema with ``is_valid`` set, and the report of
    valid and invalid readings beside it; returns the stored readings."""
    return batch.store_telemetry(spark, _telemetry_path(data_dir), scratch_dir(spark, "telemetry"))


def clean_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store repaired telemetry and the readings set aside; returns the former."""
    hardware = tables.read_hardware_models(spark, data_dir)
    return cleaning.store_clean_telemetry(spark, _telemetry_path(data_dir), hardware, scratch_dir(spark, "clean"))


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validation_report(_validated(spark, data_dir))


def check_physical_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_physical_bounds(_validated(spark, data_dir)).select(
        "timestamp", "device_id", "is_valid", "violations"
    )


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feature tables; returns the stored enriched features."""
    return batch.store_features(_validated(spark, data_dir), scratch_dir(spark, "features"))


def compute_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the KPI table partitioned by date; returns the stored rows."""
    dest = scratch_dir(spark, "kpi")
    readings = _validated(spark, data_dir)
    arranged = batch.dated_kpi_frame(readings, gathered=batch.has_few_dates(readings))
    batch.write_kpi(arranged, batch.stage_path(dest, "kpi"))
    return batch.read_kpi(spark, dest)


def run_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job into a fresh folder and read the stored KPI table back."""
    dest = scratch_dir(spark, "batch")
    batch.run_pipeline(spark, _telemetry_path(data_dir), dest)
    return batch.read_kpi(spark, dest)


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """An analyst question over the stored tables: each device's mean TE and
    reading count for one operating mode, bound as a named parameter."""
    dest = scratch_dir(spark, "batch")
    batch.run_pipeline(spark, _telemetry_path(data_dir), dest)
    return batch.query_tables(
        spark,
        dest,
        "SELECT device_id, avg(true_efficiency_jth) AS avg_te, count(*) AS readings "
        "FROM kpi WHERE operating_mode = :mode GROUP BY device_id ORDER BY device_id",
        args={"mode": "normal"},
    )


# Reports ------------------------------------------------------------------


def kpi_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpi_stats(_report_rows(spark, data_dir))


def device_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.device_kpi_summary(_report_rows(spark, data_dir))


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fleet_summary(_report_rows(spark, data_dir))


def fleet_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fleet_overview(_report_rows(spark, data_dir))


def mode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mode_distribution(_validated(spark, data_dir))


def device_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.device_list(_validated(spark, data_dir))


def hourly_te(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_te(_report_rows(spark, data_dir))


def hourly_ete(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_ete(_report_rows(spark, data_dir))


def error_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.error_health(_report_rows(spark, data_dir))


def health_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.health_histogram(reports.error_health(_report_rows(spark, data_dir)))


def most_efficient_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_efficient_devices(_report_rows(spark, data_dir))


def latest_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_device_status(_report_rows(spark, data_dir))


def devices_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.devices_at_risk(_report_rows(spark, data_dir))


def _busiest_device(kpi: DataFrame) -> str | None:
    """The device with the most readings (ties: smallest id), for charting
    when no device is named."""
    row = (
        kpi.filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .count()
        .orderBy(F.desc("count"), "device_id")
        .select("device_id")
        .first()
    )
    return row[0] if row else None


def device_series(spark: SparkSession, data_dir: str, device_id: str | None = None) -> DataFrame:
    kpi = _report_rows(spark, data_dir)
    if device_id is None:
        device_id = _busiest_device(_validated(spark, data_dir)) or ""
    return reports.device_series(kpi, device_id)


def maintenance_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.maintenance_actions(_validated(spark, data_dir))


def recommend_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recommend_action(reports.latest_device_status(_report_rows(spark, data_dir)))


def at_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.at_risk_alerts(_report_rows(spark, data_dir))


def fleet_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fleet_snapshot(_report_rows(spark, data_dir))


def control_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.control_observations(_report_rows(spark, data_dir))


def rank_hardware_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rank_hardware_models(_report_rows(spark, data_dir))


def report_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    from rigwatch.sources.sinks import json_records

    return json_records(reports.latest_device_status(_report_rows(spark, data_dir)), key="device_id")


#: What the stored report figures tell a reader; the other columns serve to merge them.
FIGURES_SHOWN = (
    "date",
    "device_id",
    "model",
    "operating_mode",
    "readings",
    "avg_te",
    "min_te",
    "max_te",
    "avg_ete",
    "avg_hashrate",
    "avg_temp",
    "avg_power",
    "total_errors",
)


def refresh_report_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the figures behind the fleet reports per day and device, and read them back."""
    dest = scratch_dir(spark, "figures")
    report_figures.refresh_figures(spark, _telemetry_path(data_dir), dest)
    return report_figures.read_figures(spark, dest).select(*FIGURES_SHOWN)


def daily_gross_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profit.daily_gross_profit(_validated(spark, data_dir))


def plan_operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mode_plan.plan_modes(_validated(spark, data_dir), tables.read_hardware_models(spark, data_dir))


def hardware_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.hardware_specs(tables.read_hardware_models(spark, data_dir))


# Control ------------------------------------------------------------------


def _states(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_device_states(spark, data_dir)


def _proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.read_command_proposals(spark, data_dir)


def propose_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.propose_commands(_states(spark, data_dir))


def decide_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.decide_commands(_states(spark, data_dir))


def emergency_shutdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.emergency_shutdown(_states(spark, data_dir))


def apply_safety(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.apply_safety(_proposals(spark, data_dir))


def rate_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.rate_limited_proposals(_proposals(spark, data_dir)).select(
        "proposal_id", "device_id", "timestamp", "accepted"
    )


def cap_overclocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.cap_overclocks(_proposals(spark, data_dir), tables.read_miners(spark, data_dir))


def gate_operator_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed commands after rate limit, safety gate, overclock cap and emergency shutdown."""
    return control.gate_commands(
        _proposals(spark, data_dir),
        tables.read_miners(spark, data_dir),
        tables.read_hardware_models(spark, data_dir),
    )


# Diagnostics --------------------------------------------------------------


def label_pre_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.label_pre_failure(
        _validated(spark, data_dir), tables.read_failure_events(spark, data_dir)
    ).select("device_id", "timestamp", "pre_failure_logged")


def pre_failure_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings labelled 1 in the day before a logged onset."""
    valid = _validated(spark, data_dir).filter(F.col("is_valid"))
    labelled = diagnostics.label_pre_failure(valid, tables.read_failure_events(spark, data_dir))
    return labelled.select(
        "device_id",
        "timestamp",
        *model_inputs.sensor_columns(),
        F.col("pre_failure_logged").cast("int").alias("label"),
    )


def apply_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.apply_tariff(_validated(spark, data_dir))


def spec_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.spec_residuals(
        _validated(spark, data_dir), tables.read_hardware_models(spark, data_dir)
    )


def thermal_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.thermal_residuals(
        _validated(spark, data_dir), tables.read_hardware_models(spark, data_dir)
    )


def operating_reward(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.operating_reward(_validated(spark, data_dir))


def rank_setpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.rank_setpoints(
        _validated(spark, data_dir), tables.read_hardware_models(spark, data_dir)
    )


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    # The signatures read only measured columns, which the feature stage
    # carries unchanged, so they run on the validated readings directly.
    return diagnostics.failure_signatures(_validated(spark, data_dir))


# Model inputs -------------------------------------------------------------


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_inputs.training_set(_validated(spark, data_dir))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_inputs.encode_labels(model_inputs.training_set(_validated(spark, data_dir)))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_inputs.standardize(_validated(spark, data_dir))


def sample_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_inputs.sample_training(
        model_inputs.training_set(_validated(spark, data_dir), healthy_only=True), seed=42
    )


def classifier_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_inputs.classifier_features(_validated(spark, data_dir))


def sequence_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_inputs.sequence_windows(model_inputs.standardize(_validated(spark, data_dir)))


# Streaming ----------------------------------------------------------------


# A file stream needs a pattern for its path; braces make one that fits one name only.


def stream_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the telemetry stream over the folder's telemetry files until
    caught up, then read the sink."""
    from rigwatch.streaming.telemetry_stream import start_telemetry_stream

    run = scratch_dir(spark, "telemetry-stream")
    sink = os.path.join(run, "sink")
    start_telemetry_stream(
        spark, os.path.join(data_dir, "fleet_telemetry.{parquet}"), sink, os.path.join(run, "checkpoint")
    ).awaitTermination()
    return spark.read.parquet(sink)


def stream_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the command stream over the folder's device states until caught
    up, then read the sink."""
    from rigwatch.streaming.command_stream import start_command_stream

    run = scratch_dir(spark, "command-stream")
    sink = os.path.join(run, "sink")
    start_command_stream(
        spark, os.path.join(data_dir, "device_states.{parquet}"), sink, os.path.join(run, "checkpoint")
    ).awaitTermination()
    return spark.read.parquet(sink)


def stream_maintenance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the maintenance stream over the folder's telemetry files until caught up,
    then read its alerts."""
    from rigwatch.streaming.maintenance_stream import read_alerts, start_maintenance_stream

    run = scratch_dir(spark, "maintenance-stream")
    sink = os.path.join(run, "sink")
    start_maintenance_stream(
        spark, os.path.join(data_dir, "fleet_telemetry.{parquet}"), sink, os.path.join(run, "checkpoint")
    ).awaitTermination()
    return read_alerts(spark, sink)
