"""Feed and frame jobs agree with their plain-SQL statements."""

import pytest

from fencepost.plans import feeds
from tests.compare import assert_same

CASES = [
    (feeds.parse_reading_lines, feeds.PARSED_READING_LINES_SQL),
    (feeds.numeric_readings, feeds.NUMERIC_READINGS_SQL),
    (feeds.fence_status, feeds.FENCE_STATUS_SQL),
    (feeds.encode_reading_lines, feeds.ENCODED_READING_LINES_SQL),
    (feeds.late_readings, feeds.LATE_READINGS_SQL),
    (feeds.sensor_outages, feeds.SENSOR_OUTAGES_SQL),
    (feeds.feed_quality_report, feeds.FEED_QUALITY_SQL),
    (feeds.device_reading_profile, feeds.DEVICE_PROFILE_SQL),
    (feeds.reading_window_mean, feeds.READING_WINDOW_MEAN_SQL),
    (feeds.fuse_sensors_by_region, feeds.FUSED_BY_REGION_SQL),
    (feeds.fence_breach_windows, feeds.FENCE_WINDOWS_SQL),
    (feeds.repair_outliers, feeds.REPAIRED_READINGS_SQL),
    (feeds.fence_breach_runs, feeds.FENCE_BREACH_RUNS_SQL),
    (feeds.reading_lines_ingest, feeds.READING_INGEST_SQL),
    (feeds.readings_upsert, feeds.UPSERTED_READINGS_SQL),
    (feeds.parse_frame_lines, feeds.PARSED_FRAME_LINES_SQL),
    (feeds.complete_frames, feeds.COMPLETE_FRAMES_SQL),
    (feeds.doppler_in_range, feeds.DOPPLER_IN_RANGE_SQL),
    (feeds.pressure_in_range, feeds.PRESSURE_IN_RANGE_SQL),
    (feeds.ir_level_in_range, feeds.IR_LEVEL_IN_RANGE_SQL),
    (feeds.frame_bound_violations, feeds.FRAME_VIOLATIONS_SQL),
    (feeds.bound_violation_counts, feeds.VIOLATION_COUNTS_SQL),
    (feeds.encode_frame_lines, feeds.ENCODED_FRAME_LINES_SQL),
    (feeds.frame_lines_ingest, feeds.FRAME_INGEST_SQL),
    (feeds.clean_frame_rows, feeds.CLEAN_FRAMES_SQL),
    (feeds.frames_to_history, feeds.FRAMES_AS_HISTORY_SQL),
    (feeds.movement_by_daypart_frames, feeds.FRAME_MOVEMENT_BY_DAYPART_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_matches_sql(spark, job, sql, which, odd, sf001):
    d = odd if which == "odd" else sf001
    assert_same(job(spark, d), d, sql)
