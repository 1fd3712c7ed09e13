"""Compare a Spark result with a DuckDB result as multisets of rows,
with a relative tolerance on floating-point values."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "fleet_telemetry",
    "hardware_models",
    "miners",
    "failure_events",
    "device_states",
    "command_proposals",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(v):
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (1, float(f"{v:.6g}"))
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (2, str(v))
    if isinstance(v, (int,)):
        return (1, float(v))
    return (2, str(v))


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df) -> list[tuple]:
    return [_norm(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [_norm(r) for r in con.execute(sql).fetchall()]


def assert_same_rows(got: list[tuple], want: list[tuple], label: str = "") -> None:
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    gs = sorted(got, key=_key)
    ws = sorted(want, key=_key)
    bad = [(g, w) for g, w in zip(gs, ws) if not _close(g, w)]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[0]}"
