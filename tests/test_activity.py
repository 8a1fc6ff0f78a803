"""Visits of known people, and hours with unusual movement."""

import datetime as dt

import pytest

from fencepost.plans import activity
from tests.compare import assert_same

CASES = [(activity.unusual_movement_hours, activity.UNUSUAL_HOURS_SQL), (activity.person_visits, activity.PERSON_VISITS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, job, sql, which, odd, sf001):
    folder = odd if which == "odd" else sf001
    assert_same(job(spark, folder), folder, sql)


def test_visits_over_midnight_and_ties(spark):
    # Sightings made up for the test, in minutes around a midnight.
    midnight = dt.datetime(2026, 3, 3)
    seen = [("Ann", -40, "b", 1), ("Ann", -10, "a", 2), ("Ann", 20, "c", 3), ("Ann", 20, "b", 4),
            ("Ann", 50.1, "a", 5), ("Ann", 3000, "a", 6), ("ann", 0, "a", 7)]
    rows = spark.createDataFrame([(name, midnight + dt.timedelta(minutes=m), camera, str(image)) for name, m, camera, image in seen],
                                 "name string, captured_at timestamp, camera_id string, image_id string")
    got = sorted((r["name"], (r["visit_start"] - midnight).total_seconds() / 60, (r["visit_end"] - midnight).total_seconds() / 60,
                  r["first_camera"], r["last_camera"], r["n_frames"], r["n_cameras"]) for r in activity.visits(rows).collect())
    assert got == [("Ann", -40, 20, "b", "b", 4, 3), ("Ann", 50.1, 50.1, "a", "a", 1, 1), ("Ann", 3000, 3000, "a", "a", 1, 1),
                   ("ann", 0, 0, "a", "a", 1, 1)]
