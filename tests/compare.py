"""Compare a Spark result with the same result stated in SQL (DuckDB)."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np

TABLES = ["reading_lines", "frame_lines", "sensor_history", "camera_frames",
          "face_detections", "gallery", "enrolment"]


def duck(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in rows]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x))
                 for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b):
        return all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return False


def assert_same(sdf, data_dir: str, sql: str, rel: float = 1e-9, abs_: float = 1e-9,
                round_cols: dict | None = None):
    got = sdf.collect()
    names, want = duck(data_dir, sql)
    assert sdf.columns == names, (sdf.columns, names)
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    g.sort(key=_key)
    w.sort(key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
