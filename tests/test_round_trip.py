"""Encode-then-parse round trips over generated readings and frames."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fencepost.operators import frames as fr
from fencepost.operators import readings as rd
from fencepost.sources.tables import FRAME_LINES_SCHEMA, READING_LINES_SCHEMA

T0 = datetime.datetime(2026, 3, 2)
IDS = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_",
              min_size=1, max_size=8)
VALUES = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
READING = st.tuples(st.integers(min_value=0, max_value=10**13), IDS, IDS, VALUES)
FRAME = st.tuples(st.integers(min_value=0, max_value=10**13), IDS, IDS, VALUES, IDS, IDS,
                  VALUES, IDS, IDS, st.integers(min_value=0, max_value=10**6))


@settings(max_examples=5, deadline=None)
@given(st.lists(READING, min_size=1, max_size=60))
def test_readings_round_trip(spark, rows):
    # Generated readings, made up for the test.
    lines = [(i, "pressure", T0, f"{t},{d},{r},{v!r}") for i, (t, d, r, v) in enumerate(rows)]
    parsed = rd.keep_numeric(rd.parse_readings(spark.createDataFrame(lines, READING_LINES_SCHEMA)))
    encoded = (rd.encode_readings(parsed.withColumn("status", F.lit("ok"))
                                  .withColumn("breach", F.lit(None).cast("boolean")))
               .select("line_no", F.col("line").alias("value"), F.lit("pressure").alias("feed"),
                       F.lit(T0).alias("received_at")))
    again = {r["line_no"]: r for r in rd.keep_numeric(rd.parse_readings(encoded)).collect()}
    assert len(again) == len(rows)
    for i, (t, d, r, v) in enumerate(rows):
        got = again[i]
        assert (got["time_ms"], got["device_id"], got["region_id"]) == (t, d, r)
        assert abs(got["value"] - v) <= 0.005 + 1e-9 * abs(v)


@settings(max_examples=5, deadline=None)
@given(st.lists(FRAME, min_size=1, max_size=40))
def test_frames_round_trip(spark, rows):
    # Generated frames, made up for the test.
    def num(v):
        return f"{v:.6f}"
    lines = [(i, T0, ",".join([str(f[0]), f[1], f[2], num(f[3]), f[4], f[5], num(f[6]), f[7],
                               f[8], str(f[9])])) for i, f in enumerate(rows)]
    parsed = fr.parse_frames(spark.createDataFrame(lines, FRAME_LINES_SCHEMA))
    assert parsed.filter(~F.col("valid")).count() == 0
    encoded = fr.encode_frames(fr.drop_incomplete(parsed)).select(
        "line_no", "received_at", F.col("line").alias("value"))
    again = {r["line_no"]: r for r in fr.parse_frames(encoded).collect()}
    for i, f in enumerate(rows):
        got = again[i]
        assert got["valid"]
        assert (got["time"], got["mw_sensor_id"], got["ir_fence_value"]) == (f[0], f[1], f[9])
        assert abs(got["mw_value"] - f[3]) <= 0.005 + 1e-9 * abs(f[3])
        assert abs(got["pressure_value"] - f[6]) <= 0.005 + 1e-9 * abs(f[6])
