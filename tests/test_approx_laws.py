"""Approximate quantiles stay within their stated rank error (brute force)."""

import bisect
import math

from pyspark.sql import functions as F

from fencepost.plans import feeds, history


def _rank_ok(values, v, q, slack):
    """True when v occurs in the sorted values at a rank within slack of q * n."""
    n = len(values)
    lo = bisect.bisect_left(values, v)
    hi = bisect.bisect_right(values, v)
    if lo == hi:
        return False
    target = q * n
    # ranks lo+1 .. hi hold v
    nearest = min(max(target, lo + 1), hi)
    return abs(nearest - target) <= slack


def test_device_quantiles_within_rank_error(spark, sf001):
    got = {(r["sensor_type"], r["device_id"]): r
           for r in feeds.device_quantiles_approx(spark, sf001).collect()}
    rows = feeds.numeric_readings(spark, sf001).filter(
        F.col("event_time").isNotNull() & ~F.isnan("value")
        & (F.col("value") != math.inf) & (F.col("value") != -math.inf)).collect()
    per = {}
    for r in rows:
        per.setdefault((r["sensor_type"], r["device_id"]), []).append(r["value"])
    assert set(per) == set(got)
    for key, vals in per.items():
        vals.sort()
        r = got[key]
        assert r["n"] == len(vals)
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(vals, r[col], q, 0.01 * len(vals) + 1), (key, col)


def test_history_summary_within_rank_error(spark, sf001):
    got = {r["column_name"]: r for r in history.history_summary_approx(spark, sf001).collect()}
    exact = {r["column_name"]: r for r in history.history_describe(spark, sf001).collect()}
    rows = history.history(spark, sf001).collect()
    for c in ("doppler_frequency", "weight", "IR_Sensor", "label"):
        vals = sorted(float(r[c]) for r in rows if r[c] is not None and not math.isnan(r[c]))
        r = got[c]
        assert r["n"] == len(vals) == exact[c]["n"]
        assert r["min"] == exact[c]["min"] and r["max"] == exact[c]["max"]
        assert abs(r["mean"] - exact[c]["mean"]) < 1e-9
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, r[col], q, len(vals) / 10000 + 1), (c, col)
