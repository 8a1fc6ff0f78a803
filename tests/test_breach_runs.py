"""Breach episodes against a brute-force pass over the breached lines."""

import datetime

from fencepost.plans import feeds


def test_breach_runs_match_brute_force(spark, sf001):
    got = sorted(tuple(r) for r in feeds.fence_breach_runs(spark, sf001).collect())
    lines = feeds.fence_status(spark, sf001).filter(
        "status = 'ok' AND breach AND event_time IS NOT NULL AND region_id IS NOT NULL").collect()
    per_fence = {}
    for r in lines:
        ts = r["event_time"].replace(tzinfo=None)
        start = datetime.datetime.fromtimestamp(
            (int(ts.timestamp()) // 5) * 5, datetime.timezone.utc).replace(tzinfo=None)
        per_fence.setdefault(r["region_id"], {}).setdefault(start, []).append(r["device_id"])
    want = []
    step = datetime.timedelta(seconds=5)
    for fence, windows in per_fence.items():
        run = []
        for w in sorted(windows):
            if run and w - run[-1] != step:
                want.append(_summary(fence, run, windows, step))
                run = []
            run.append(w)
        want.append(_summary(fence, run, windows, step))
    assert got == sorted(want)


def _summary(fence, run, windows, step):
    devices = [d for w in run for d in windows[w]]
    return (fence, run[0], run[-1] + step, len(run), len(devices), len(set(devices)))
