"""Edge cases of the parsers, decoders and statistics on small built rows."""

import datetime
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fencepost.functions.scalar import clock_hour, daypart, l2_distance, parse_float
from fencepost.operators import frames as fr
from fencepost.operators import history as hs
from fencepost.operators import metrics as mt
from fencepost.operators import profiling as pf
from fencepost.operators import readings as rd
from fencepost.sources.tables import FRAME_LINES_SCHEMA, READING_LINES_SCHEMA

T0 = datetime.datetime(2026, 3, 2, 0, 0, 1)


def _lines(spark, values, feed="microwave"):
    # Feed lines are made up for the test.
    rows = [(i, feed, T0, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, READING_LINES_SCHEMA)


@pytest.mark.parametrize("text", ["1.5", " 1.5 ", "1e3", ".5", "5.", "+2", "1_000", "nan",
                                  "-nan", "inf", "-Infinity", "1.5\r", "\t7\n"])
def test_numbers_kept(spark, text):
    v = spark.range(1).select(parse_float(F.lit(text)).alias("v")).first()["v"]
    assert v is not None


@pytest.mark.parametrize("text", ["", "??", "None", "True", "1.5f", "1d", "0x1p3", "1__0",
                                  "_1", "1_", "e5", ".", "1e", "1,5"])
def test_non_numbers_dropped(spark, text):
    v = spark.range(1).select(parse_float(F.lit(text)).alias("v")).first()["v"]
    assert v is None


def test_number_values(spark):
    got = spark.range(1).select(
        parse_float(F.lit("1_000")).alias("a"), parse_float(F.lit(" .5 ")).alias("b"),
        parse_float(F.lit("-inf")).alias("c"), parse_float(F.lit("NaN")).alias("d")).first()
    assert got["a"] == 1000.0 and got["b"] == 0.5 and got["c"] == -math.inf
    assert math.isnan(got["d"])


def test_reading_fields(spark):
    lines = _lines(spark, ["1000,d1,r1", "1000,d1,r1,5,extra", "", "abc", "1000,,r1,7",
                           "99999999999999999999,d,r,1"])
    rows = {r["line_no"]: r for r in rd.parse_readings(lines).collect()}
    assert rows[0]["raw_value"] is None and rows[0]["n_fields"] == 3
    assert (rows[1]["time_ms"], rows[1]["device_id"], rows[1]["raw_value"]) == (1000, "d1", "5")
    assert rows[2]["time_ms"] is None and rows[2]["device_id"] is None
    assert rows[3]["time_ms"] is None and rows[3]["n_fields"] == 1
    assert rows[4]["device_id"] is None and rows[4]["region_id"] == "r1"
    assert rows[5]["time_ms"] is None and rows[5]["event_time"] is None
    kept = {r["line_no"]: r["value"] for r in rd.keep_numeric(rd.parse_readings(lines)).collect()}
    assert kept == {1: 5.0, 4: 7.0, 5: 1.0}


def test_fence_tokens(spark):
    lines = _lines(spark, ["1,b,f,True", "1,b,f,False", "1,b,f,None", "1,b,f,??", "1,b,f,1",
                           "1,b,f,true", "1,b,f,True\r", "1,b,f", "1,b,f,"], feed="fence")
    got = {r["line_no"]: (r["status"], r["breach"])
           for r in rd.decode_fence(rd.parse_readings(lines)).collect()}
    assert got == {0: ("ok", True), 1: ("ok", False), 2: ("missing", None),
                   3: ("corrupt", None), 4: ("corrupt", None), 5: ("corrupt", None),
                   6: ("corrupt", None), 7: ("missing", None), 8: ("missing", None)}


def test_quarantine_reasons(spark):
    lines = _lines(spark, ["1000,d,r", ",d,r,5", "1000,d,r,None", "1000,d,r,??", "1000,d,r,5",
                           "1000,d,r,"])
    got = {r["line_no"]: r["reason"]
           for r in rd.classify_readings(rd.parse_readings(lines)).collect()}
    assert got == {0: "few_fields", 1: "no_time", 2: "missing_value", 3: "bad_value", 4: None,
                   5: "missing_value"}


def _frames(spark, values):
    # Frame lines are made up for the test.
    rows = [(i, T0, v) for i, v in enumerate(values)]
    return fr.parse_frames(spark.createDataFrame(rows, FRAME_LINES_SCHEMA))


def test_frame_grammar(spark):
    got = {r["line_no"]: r for r in _frames(spark, [
        "1000,a,b,-3.25,c,d,.5,e,f,7",
        ",a,b,50,c,d,50,e,f,",
        "1000,a,b,5.,c,d,50,e,f,7",
        "1000,a,b,1e3,c,d,50,e,f,7",
        "1000,mw-1,b,5,c,d,50,e,f,7",
        "1000,a,b,5,c,d,50,e,f,-1",
        "1000,a,b,5,c,d,50,e,f",
        "1000,a,b,5,c,d,50,e,f,7,8",
        "1000,a,b,5,c,d,50,e,f,7\r",
        "1000,a,b,5,c,d,50,e,f,7\r\r",
        "1000,a,b,5,c,d,50,e,f,7\n",
        "99999999999999999999,a,b,5,c,d,50,e,f,7",
    ]).collect()}
    assert got[0]["valid"] and got[0]["mw_value"] == -3.25 and got[0]["pressure_value"] == 0.5
    assert got[1]["valid"] and got[1]["time"] is None and got[1]["ir_fence_value"] is None
    for bad in (2, 3, 4, 5, 6, 7, 9, 10):
        assert not got[bad]["valid"] and got[bad]["time"] is None, bad
        assert all(got[bad][c] is None for c in fr.FRAME_COLUMNS)
    assert got[8]["valid"] and got[8]["ir_fence_value"] == 7
    assert got[11]["valid"] and got[11]["time"] is None


def test_bounds_inclusive(spark):
    rows = [Row(mw_value=v, pressure_value=70.0, ir_fence_value=10) for v in
            (9.99, 10.0, 300.0, 300.01, float("nan"), None)]
    df = spark.createDataFrame(rows, "mw_value double, pressure_value double, ir_fence_value long")
    assert sorted(r[0] for r in fr.doppler_bounds(df).collect()) == [10.0, 300.0]
    p = spark.createDataFrame([(v,) for v in (39.99, 40.0, 120.0, 120.01)], "pressure_value double")
    assert sorted(r[0] for r in fr.pressure_bounds(p).collect()) == [40.0, 120.0]
    i = spark.createDataFrame([(v,) for v in (0, 255, 256)], "ir_fence_value long")
    assert sorted(r[0] for r in fr.ir_bounds(i).collect()) == [0, 255]


def test_violations_one_row_per_rule(spark):
    df = spark.createDataFrame([(1, 5.0, 130.0, 7), (2, float("nan"), 70.0, 300), (3, None, 70.0, 9)],
                               "line_no long, mw_value double, pressure_value double, "
                               "ir_fence_value long")
    got = sorted((r["line_no"], r["bound_column"], r["side"])
                 for r in fr.bound_violations(df, ["line_no"]).collect())
    assert got == [(1, "mw_value", "low"), (1, "pressure_value", "high"),
                   (2, "ir_fence_value", "high")]


@pytest.mark.parametrize("text,hour,part", [
    ("0:00:00", 0, "morning"), ("11:59:59", 11, "morning"), ("12:00:00", 12, "noon"),
    ("12:59:59", 12, "noon"), ("13:00:00", 13, "evening"), ("15:59:59", 15, "evening"),
    ("16:00:00", 16, "night"), ("23:59:59", 23, "night"), ("24:00:00", None, None),
    ("7:5:3", 7, "morning"), ("10:61:00", None, None), (" 7:05:03", None, None),
    ("", None, None), (None, None, None), ("7:05:03\n", None, None)])
def test_clock_and_daypart(spark, text, hour, part):
    got = spark.createDataFrame([(text,)], "t string").select(
        clock_hour(F.col("t")).alias("h")).select("h", daypart(F.col("h")).alias("p")).first()
    assert (got["h"], got["p"]) == (hour, part)


def test_movement_band_strict(spark):
    df = spark.createDataFrame([(v,) for v in (90.0, 90.01, 119.99, 120.0, None, float("nan"))],
                               "doppler_frequency double")
    assert sorted(r[0] for r in hs.movement_band(df).collect()) == [90.01, 119.99]


def test_describe_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    r = pf.describe_exact(df, ["x"]).first()
    assert r["n"] == 4 and r["mean"] == 2.5 and abs(r["std"] - 1.290994) < 1e-6
    assert (r["p25"], r["p50"], r["p75"]) == (1.75, 2.5, 3.25)


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 5.0, 5.0), (None, 3.0, 5.0), (4.0, 4.0, 5.0)],
                               "x double, y double, c double")
    got = {(r["col_x"], r["col_y"]): r["r"] for r in pf.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert abs(got[("x", "y")] - 0.576557) < 1e-6 and got[("y", "x")] == got[("x", "y")]
    assert got[("x", "c")] is None and got[("c", "c")] is None and got[("x", "x")] == 1.0


def test_histogram_constant_and_edges(spark):
    df = spark.createDataFrame([(0.0, 3.0), (10.0, 3.0), (5.0, 3.0), (None, None)], "x double, c double")
    rows = pf.histogram(df, ["x", "c"]).collect()
    xs = {r["bin"]: r["n"] for r in rows if r["column_name"] == "x"}
    assert len(xs) == 10 and xs[1] == 1 and xs[6] == 1 and xs[10] == 1 and sum(xs.values()) == 3
    cs = [r for r in rows if r["column_name"] == "c"]
    assert len(cs) == 1 and cs[0]["bin"] == 1 and cs[0]["n"] == 3 and cs[0]["bin_lo"] == 3.0


def test_roc_auc_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, s double")
    assert abs(mt.roc_auc(df, "s") - 0.875) < 1e-12


def test_report_never_predicted_class(spark):
    df = spark.createDataFrame([(0, 0), (1, 0), (1, 0)], "label int, prediction int")
    got = {r["class_name"]: r for r in mt.classification_report(mt.confusion_counts(df)).collect()}
    assert got["1"]["precision"] == 0.0 and got["1"]["f1"] == 0.0
    assert abs(got["accuracy"]["f1"] - 1 / 3) < 1e-12 and got["accuracy"]["support"] == 3


def test_l2_distance(spark):
    df = spark.createDataFrame([([0.0, 0.0], [0.5, 0.0]), ([0.0, 0.0], [0.51, 0.0]),
                                ([0.0, 0.0], [1.0]), (None, [1.0, 1.0])], "a array<double>, b array<double>")
    got = [r[0] for r in df.select(l2_distance(F.col("a"), F.col("b"))).collect()]
    assert got[0] == 0.5 and abs(got[1] - 0.51) < 1e-12 and got[2] is None and got[3] is None


def test_encode_parse_round_trip(spark):
    lines = _lines(spark, ["1000,d1,r1,0.125", "2000,d2,r2,1_000", "3000,d3,r3, 7.5 ",
                           "4000,d4,r4,-inf", "5000,d5,r5,nan"])
    readings = rd.keep_numeric(rd.parse_readings(lines)).withColumn("status", F.lit("ok")) \
        .withColumn("breach", F.lit(None).cast("boolean"))
    encoded = rd.encode_readings(readings).select("line_no", F.col("line").alias("value")) \
        .withColumn("feed", F.lit("microwave")).withColumn("received_at", F.lit(T0))
    again = {r["line_no"]: r for r in rd.keep_numeric(rd.parse_readings(encoded)).collect()}
    for r in readings.collect():
        b = again[r["line_no"]]
        assert (b["time_ms"], b["device_id"], b["region_id"]) == (r["time_ms"], r["device_id"],
                                                                  r["region_id"])
        if math.isnan(r["value"]):
            assert math.isnan(b["value"])
        elif math.isinf(r["value"]):
            assert b["value"] == r["value"]
        else:
            assert abs(b["value"] - r["value"]) <= 0.005 + 1e-12


def test_tumbling_windows(spark):
    df = spark.createDataFrame([(0,), (4000,), (5000,)], "ms long").select(
        F.timestamp_millis("ms").alias("event_time"))
    starts = [r[0] for r in rd.tumble(df).groupBy("window_start").count()
              .orderBy("window_start").select("count").collect()]
    assert starts == [2, 1]


def test_column_info_of_a_stream(spark, sf001):
    from fencepost.streaming.feeds import table_stream
    info = pf.column_info(table_stream(spark, sf001, "sensor_history")).collect()
    assert [r["column_name"] for r in info] == ["record_id", "time", "doppler_frequency",
                                               "weight", "IR_Sensor", "label"]
    assert info[5]["data_type"] == "int" and info[0]["non_null"] is None


def test_union_keeps_duplicates(spark):
    a = _lines(spark, ["1000,d1,r1,5"])
    parsed = rd.parse_readings(a)
    assert rd.union_feeds(parsed, parsed).count() == 2


def _faces(spark, rows):
    # Embeddings are made up for the test.
    return spark.createDataFrame(
        [(f"img{i}", 0, 1, 2, 3, 4, e) for i, e in enumerate(rows)],
        "image_id string, face_idx int, top int, right int, bottom int, left int, "
        "embedding array<double>")


def _gallery(spark, rows):
    # Watch-list entries are made up for the test.
    return spark.createDataFrame(rows, "gallery_id bigint, name string, embedding array<double>")


def test_lowest_matching_id_wins_even_if_farther(spark):
    from fencepost.operators import faces as fc
    probes = _faces(spark, [[0.0, 0.0], [5.0, 5.0], None, [0.0, 0.0, 0.0]])
    gallery = _gallery(spark, [(1, "far", [0.4, 0.0]), (2, "near", [0.1, 0.0]),
                               (3, "other", [9.0, 9.0])])
    got = {r["image_id"]: (r["gallery_id"], r["name"])
           for r in fc.identify(probes, gallery).collect()}
    assert got == {"img0": (1, "far"), "img1": (None, None), "img2": (None, None),
                   "img3": (None, None)}
    flagged = {r["image_id"]: (r["known"], r["name"])
               for r in fc.flag_unknown(fc.identify(probes, gallery)).collect()}
    assert flagged["img0"] == (True, "far") and flagged["img1"] == (False, "Burglar")
    pairs = sorted((r["image_id"], r["gallery_id"]) for r in
                   fc.match_embeddings(probes, gallery).collect())
    assert pairs == [("img0", 1), ("img0", 2)]


def test_empty_watch_list(spark):
    from fencepost.operators import faces as fc
    probes = _faces(spark, [[0.0, 0.0], None])
    empty = _gallery(spark, [])
    named = fc.flag_unknown(fc.identify(probes, empty)).collect()
    assert len(named) == 2 and all(r["name"] == "Burglar" and r["gallery_id"] is None
                                   for r in named)
    assert fc.nearest_entries(probes, empty).count() == 0


def test_scalers_on_a_constant_feature(spark):
    from fencepost.operators import model as ml
    df = spark.createDataFrame([(1.0, 7.0, 3), (3.0, 7.0, 5)],
                               "doppler_frequency double, weight double, IR_Sensor long")
    assembled = ml.assemble_features(df)
    std = [r[0] for r in ml.standard_scale(assembled).select(
        ml.as_array("scaled_features")).collect()]
    assert all(v[1] == 0.0 for v in std)
    mm = sorted(r[0] for r in ml.minmax_scale(assembled).select(
        ml.as_array("features_minmax")).collect())
    assert mm == [[0.0, 0.5, 0.0], [1.0, 0.5, 1.0]]


def test_match_tolerance_is_inclusive(spark):
    from fencepost.operators import faces as fc
    probes = _faces(spark, [[0.0, 0.0]])
    gallery = _gallery(spark, [(1, "a", [0.5, 0.0]), (2, "b", [0.51, 0.0])])
    got = [(r["gallery_id"], r["distance"]) for r in fc.match_embeddings(probes, gallery).collect()]
    assert got == [(1, 0.5)]
