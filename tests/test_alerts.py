"""Burglar alerts with their sensor evidence."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fencepost.operators.nearby import around, last_before
from fencepost.plans import alerts
from tests.compare import assert_same

START = dt.datetime(2026, 3, 2, 12)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_evidence_matches_sql(spark, which, odd, sf001):
    folder = odd if which == "odd" else sf001
    assert_same(alerts.burglar_alert_evidence(spark, folder), folder, alerts.ALERT_EVIDENCE_SQL)


def moments(*seconds):
    return [(START + dt.timedelta(seconds=s),) for s in seconds]


def test_pairs_around_and_last_before_equal_brute_force(spark):
    # Times made up for the test: ties, edges of slots and hours, long silences.
    times = moments(-4000, 0, 0, 0.5, 59.999999, 60, 3599, 3600, 90_000) + [(None,)]
    events = moments(-60, -59.5, 0, 0, 60, 119.999999, 120.5, 3600, 7300) + [(None,)]
    left, right = spark.createDataFrame(times, "at timestamp"), spark.createDataFrame(events, "event_time timestamp")
    found = sorted(map(tuple, around(left, right, 60).collect()))
    minute = dt.timedelta(seconds=60)
    assert found == sorted((t, e) for t, in times for e, in events if t and e and abs(t - e) <= minute)
    latest = {row.at: row.last_at for row in last_before(left, right).collect()}
    assert latest == {t: max((e for e, in events if e and e <= t), default=None) for t, in times if t}


def test_a_busy_minute_stays_small(spark, tmp_path):
    """A minute with 200,000 readings meets an alert as one row for each second and broken fence."""
    lines = spark.range(200_000).select(
        F.col("id").alias("line_no"), F.element_at(F.array(F.lit("microwave"), F.lit("pressure"), F.lit("fence")), (F.col("id") % 3 + 1).cast("int")).alias("feed"),
        F.lit(START).alias("received_at"),
        F.concat_ws(",", (F.lit(int(START.replace(tzinfo=dt.timezone.utc).timestamp())) + F.col("id") % 60) * 1000, F.lit("d"),
                    F.concat(F.lit("fence-"), F.col("id") % 2), F.when(F.col("id") % 3 == 2, "True").otherwise("100.00")).alias("value"))
    lines.write.parquet(f"{tmp_path}/reading_lines.parquet")
    told = alerts.telling_moments(spark, str(tmp_path))
    assert told.count() <= 60 * 3
    assert told.agg(F.sum("n_breaches"), F.sum("n_movement")).first() == (66_666, 66_667)
