"""Stored report figures: their values, reports given from them, and what a refresh computes again."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rigwatch.operators import daily_figures, reports
from rigwatch.plans import batch, report_figures

from .compare import assert_same_rows, spark_rows

REPORTS = ("kpi_stats", "device_kpi_summary", "fleet_summary", "fleet_overview")
NAN = float("nan")


def test_figures_by_hand(spark):
    schema = (
        "timestamp timestamp, device_id string, model string, operating_mode string, true_efficiency_jth double, "
        "economic_te double, asic_hashrate_th double, chip_temperature_c double, asic_power_w double, "
        "profit_density double, error_count int"
    )
    day, next_day = datetime(2026, 1, 1, 23, 59), datetime(2026, 1, 2)
    kpi = spark.createDataFrame(
        [
            (day, "a", "m", "normal", 30.0, 0.5, 100.0, 60.0, 3000.0, 0.1, 2),
            (day, "a", "m", "normal", 40.0, 1.0, NAN, None, 3400.0, NAN, None),
            (day, "a", "m", "normal", NAN, 9.0, 9.0, 9.0, 9.0, 9.0, 9),
            (day, "a", "m", "normal", None, 9.0, 9.0, 9.0, 9.0, 9.0, 9),
            (next_day, "a", "m", None, 20.0, NAN, 50.0, 50.0, 1000.0, None, None),
        ],
        schema,
    )
    columns = ("date", "operating_mode", "readings", "avg_te", "min_te", "max_te", "avg_ete", "avg_hashrate",
               "avg_temp", "avg_power", "total_errors", "below_1", "from_1")
    got = daily_figures.daily_figures(kpi).select(*columns).orderBy("date").collect()
    assert [tuple(r) for r in got] == [
        (date(2026, 1, 1), "normal", 2, 35.0, 30.0, 40.0, 0.75, 100.0, 60.0, 3200.0, 2, 1, 1),
        (date(2026, 1, 2), None, 1, 20.0, 20.0, 20.0, None, 50.0, 50.0, 1000.0, None, 0, 0),
    ]


def without_nan(kpi):
    """The KPI rows as the stored figures see them."""
    doubles = [name for name, kind in kpi.dtypes if kind == "double"]
    return kpi.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in doubles})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_for_any_dates(spark, data_root, tmp_dir, folder):
    source = os.path.join(data_root, folder, "fleet_telemetry.parquet")
    kpi = without_nan(batch.kpi_core_frame(batch.validated_telemetry(spark, source)))
    dates = report_figures.refresh_figures(spark, source, tmp_dir)
    middle = dates[len(dates) // 2]
    for first, last in ((None, None), (middle, None), (None, middle), (middle, middle), (date(1990, 1, 1), date(1990, 1, 2))):
        rows = kpi.where(F.to_date("timestamp").between(first or dates[0], last or dates[-1]))
        figures = report_figures.read_figures(spark, tmp_dir, first, last)
        for name in REPORTS:
            got, want = getattr(daily_figures, name)(figures), getattr(reports, name)(rows)
            assert got.columns == want.columns
            assert_same_rows(spark_rows(got), spark_rows(want), f"{name} from {first} to {last}")


class Telemetry:
    """Telemetry files cut from a stored table, and the figures kept for them."""

    def __init__(self, spark, data_root: str, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.source, self.dest = os.path.join(folder, "telemetry"), os.path.join(folder, "figures")
        rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "fleet_telemetry.parquet"))
        # Minutes are spread over three dates.
        later = F.make_dt_interval(F.minute("timestamp") % 3)
        self.rows = rows.withColumn("timestamp", F.date_trunc("day", F.lit("2026-01-01")).cast("timestamp_ntz") + later)
        self.days = [date(2026, 1, 1), date(2026, 1, 2), date(2026, 1, 3)]

    def write(self, name: str, rows) -> None:
        """One file of this name, in place of any earlier one."""
        rows.toPandas().to_parquet(os.path.join(self.source, name), coerce_timestamps="us", index=False)

    def on(self, *days):
        return self.rows.where(F.to_date("timestamp").isin(list(days)))

    def refresh(self):
        return report_figures.refresh_figures(self.spark, self.source, self.dest)

    def check(self) -> None:
        """The stored figures equal those made afresh."""
        fresh = os.path.join(self.folder, f"fresh-{len(os.listdir(self.folder))}")
        report_figures.refresh_figures(self.spark, self.source, fresh)
        got, want = (spark_rows(report_figures.read_figures(self.spark, d)) for d in (self.dest, fresh))
        assert_same_rows(got, want, "kept figures")


@pytest.fixture()
def telemetry(spark, data_root, tmp_dir):
    out = Telemetry(spark, data_root, tmp_dir)
    os.mkdir(out.source)
    out.write("a b{1}.parquet", out.on(out.days[0], out.days[1]))
    return out


def test_only_changed_dates_are_computed(telemetry):
    t = telemetry
    one, two, three = t.days[:3]
    assert t.refresh() == [one, two]
    assert t.refresh() == []
    t.write("second.parquet", t.on(two, three).where("error_count > 0"))
    assert t.refresh() == [two, three]
    t.check()
    # One value of one date differs in a file with two dates.
    first = t.on(one, two)
    last = first.where(F.to_date("timestamp") == F.lit(two)).agg(F.max("timestamp")).first()[0]
    warmer = F.when(F.col("timestamp") == F.lit(last), F.lit(1.0)).otherwise(F.col("asic_power_w")).cast("float")
    t.write("a b{1}.parquet", first.withColumn("asic_power_w", warmer))
    assert t.refresh() == [two]
    t.check()
    # Another name for the same readings changes nothing; readings that are gone do.
    os.rename(os.path.join(t.source, "second.parquet"), os.path.join(t.source, "third.parquet"))
    assert t.refresh() == []
    t.write("third.parquet", t.on(three).limit(0))
    assert t.refresh() == [two, three]
    t.check()
    assert three not in {r.date for r in report_figures.read_figures(t.spark, t.dest).collect()}
    assert t.refresh() == []


@pytest.mark.parametrize("stopped_at", ["_write_figures", "after the figures"])
def test_stopped_refresh_is_made_good(telemetry, monkeypatch, stopped_at):
    t = telemetry
    t.refresh()
    t.write("more.parquet", t.on(t.days[1]))
    write = report_figures._write_figures

    def stop(*args):
        if stopped_at == "after the figures":
            write(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(report_figures, "_write_figures", stop)
        with pytest.raises(KeyboardInterrupt):
            t.refresh()
    # The new readings are taken back before the next refresh.
    t.write("more.parquet", t.on(t.days[1]).limit(0))
    assert t.refresh() == [t.days[1]]
    t.check()
    assert t.refresh() == []


def test_no_readings(telemetry):
    telemetry.write("a b{1}.parquet", telemetry.rows.limit(0))
    assert telemetry.refresh() == []
    assert report_figures.read_figures(telemetry.spark, telemetry.dest).count() == 0
