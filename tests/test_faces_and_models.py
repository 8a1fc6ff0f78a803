"""Frames, face matching, enrolment and the classifier: brute-force checks,
round trips and held-out quality."""

import os
import tempfile

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Window
from pyspark.sql import functions as F

from fencepost.operators import images as im
from fencepost.operators import model as ml
from fencepost.operators import sequence as sq
from fencepost.plans import faces as fp
from fencepost.plans import model as mp
from tests.compare import assert_same


def test_number_within_matches_row_number(spark):
    rng = np.random.default_rng(3)
    rows = [(int(k), int(t) if rng.random() > 0.05 else None, i)
            for i, (k, t) in enumerate(zip(rng.integers(0, 3, 3000), rng.integers(0, 50, 3000)))]
    df = spark.createDataFrame(rows, "k int, t int, id int")
    order = [F.col("t").asc_nulls_last(), F.col("id")]
    got = sq.number_within(df, ["k"], order, F.floor(F.col("t") / 7))
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert got.select("id", "seq").exceptAll(want.select("id", "seq")).count() == 0
    assert got.count() == df.count()


def test_trailing_stats_across_blocks(spark):
    rng = np.random.default_rng(5)
    rows = [(int(k), i + 1, float(v)) for k in range(2) for i, v in enumerate(rng.normal(size=500))]
    df = spark.createDataFrame(rows, "k int, seq int, v double")
    got = sq.trailing_stats(df, ["k"], "seq", "v", 5, block=37)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(-5, -1)
    want = df.withColumn("m", F.avg("v").over(w)).withColumn("c", F.count("v").over(w))
    j = got.join(want, ["k", "seq"])
    bad = j.filter((F.col("prev_count") != F.col("c"))
                   | (F.abs(F.coalesce(F.col("prev_mean"), F.lit(0.0))
                            - F.coalesce(F.col("m"), F.lit(0.0))) > 1e-9))
    assert j.count() == 1000 and bad.count() == 0


def test_rgb_conversion(spark):
    # Pixels made up for the test: one BGR, one grey and one BGRA image.
    rows = [("bgr", (None, 1, 2, 3, 16, bytes([30, 20, 10, 3, 2, 1]))),
            ("grey", (None, 1, 2, 1, 0, bytes([7, 9]))),
            ("bgra", (None, 1, 1, 4, 24, bytes([30, 20, 10, 255]))),
            ("broken", (None, -1, -1, -1, -1, b"")),
            ("short", (None, 2, 2, 3, 16, bytes([1, 2, 3])))]
    df = spark.createDataFrame(rows, "image_id string, image struct<origin:string, height:int, "
                               "width:int, nChannels:int, mode:int, data:binary>")
    got = {r["image_id"]: r["rgb"] for r in
           df.filter(im.decodable()).select("image_id", im.to_rgb().alias("rgb")).collect()}
    assert got == {"bgr": bytes([10, 20, 30, 1, 2, 3]), "grey": bytes([7, 7, 7, 9, 9, 9]),
                   "bgra": bytes([10, 20, 30])}


def test_camera_frame_ingest_round_trip(spark, sf001):
    frames = fp.camera_frame_ingest(spark, sf001)
    assert frames.count() == frames.select("image_id").distinct().count()
    numbered = fp.number_camera_frames(spark, sf001)
    assert_same(frames.select("camera_id", "image_id", "captured_at", "frame_number"),
                sf001, fp.NUMBERED_FRAMES_SQL)
    r = frames.first()
    assert len(r["rgb"]) == r["height"] * r["width"] * 3
    assert numbered.count() == frames.count()


def test_detect_faces_with_stand_in_model(spark):
    # A stand-in model made up for the test: one box per image, the mean
    # colour as a three-value embedding.
    def factory():
        def detector(pixels):
            return [(0, pixels.shape[1], pixels.shape[0], 0)] if pixels.mean() > 0 else []

        def encoder(pixels, boxes):
            return [pixels.reshape(-1, 3).mean(axis=0).tolist() for _ in boxes]
        return detector, encoder

    df = spark.createDataFrame([("a", 1, 2, bytes([10, 20, 30, 10, 20, 30])),
                                ("b", 1, 1, bytes([0, 0, 0]))],
                               "image_id string, height int, width int, rgb binary")
    faces = im.detect_faces(df, factory).collect()
    assert len(faces) == 1 and faces[0]["image_id"] == "a" and faces[0]["face_idx"] == 0
    assert faces[0]["embedding"] == [10.0, 20.0, 30.0]


def test_approx_matches_precise_and_recall(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = fp.face_gallery_matches(spark, d)
    approx = fp.approx_face_matches(spark, d)
    keys = ["image_id", "face_idx", "gallery_id"]
    e = exact.count()
    assert approx.join(exact, keys, "left_anti").count() == 0
    found = approx.join(exact, keys).filter(F.abs(approx.distance - exact.distance) < 1e-12)
    assert found.count() >= 0.9 * e
    probes = exact.select("image_id", "face_idx").distinct().count()
    assert approx.select("image_id", "face_idx").distinct().count() >= 0.9 * probes


def test_large_watch_list_in_parts(spark, sf001):
    from fencepost.operators import faces as fc
    probes = fp.probes(spark, sf001)
    gallery = fp.gallery(spark, sf001)
    found = fc.match_embeddings(probes, gallery, 1.2, broadcast_limit=2)
    assert_same(found, sf001,
                fp.FACE_MATCHES_SQL.replace("distance <= 0.5", "distance <= 1.2"))


def test_gallery_enrolment_rerun_adds_nothing(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="watch-"), "entries")
    entries = fp.gallery_enrolment(spark, sf001, path)
    first = spark.read.parquet(path).count()
    fp.gallery_enrolment(spark, sf001, path)
    merged = spark.read.parquet(path)
    assert merged.count() == first == fp.gallery(spark, sf001).count() + entries.count()
    assert merged.select("gallery_id").distinct().count() == first


def test_classifier_quality_and_reload(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    folder = tempfile.mkdtemp(prefix="model-")
    summary = mp.intrusion_model_training(spark, d, os.path.join(folder, "m")).first()
    assert summary["n_train"] >= 1000 and summary["train_auc"] >= 0.80
    assert (summary["num_trees"], summary["max_depth"]) == (20, 5)
    metrics = {r["metric"]: r["value"] for r in mp.intrusion_model_evaluation(spark, d).collect()}
    assert metrics["auc"] >= 0.80 and metrics["accuracy"] >= 0.72
    assert metrics["support_0"] + metrics["support_1"] >= 1000
    ablation = {r["omitted"]: r["auc"] for r in mp.sensor_ablation(spark, d).collect()}
    assert ablation["none"] >= 0.80 and ablation["doppler_frequency"] <= ablation["none"] - 0.10
    model = PipelineModel.load(os.path.join(folder, "m"))
    preds = ml.predict(model, mp.split(mp.modelling_rows(spark, d))[1])
    p = preds.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= p[0] <= p[1] <= 1.0


def test_recurring_groups_with_looser_links(spark, sf001):
    got = fp.recurring_unknown_faces(spark, sf001, link_tolerance=0.9)
    sql = fp.RECURRING_UNKNOWN_SQL.replace("<= 0.5 -- link", "<= 0.9")
    assert_same(got, sf001, sql)
    sizes = got.agg(F.max("group_size")).first()[0]
    assert sizes > fp.recurring_unknown_faces(spark, sf001).agg(F.max("group_size")).first()[0]


def test_parts_of_the_watch_list_change_nothing(spark, sf0001):
    from fencepost.operators import faces as fc
    detections = spark.read.parquet(f"{sf0001}/face_detections.parquet")
    probes = detections.select(*fc.PROBE_KEYS, "top", "embedding").limit(60)
    gallery = spark.read.parquet(f"{sf0001}/gallery.parquet")
    for job in (fc.match_embeddings, fc.identify, fc.nearest_entries):
        whole = job(probes, gallery)
        parts = job(probes, gallery, broadcast_limit=3)
        assert whole.count() == parts.count() and whole.exceptAll(parts).count() == 0


def test_matches_of_any_scale_and_length(spark):
    from fencepost.operators import faces as fc
    rng = np.random.default_rng(11)
    for width, middle, scale in ((1, 0.0, 1.0), (64, 5.0, 0.2), (130, -1e6, 3.0), (3, 0.0, 1e-9)):
        listed = middle + scale * rng.normal(size=(40, width))
        seen = listed[rng.integers(0, 40, 60)] + scale * rng.normal(size=(60, width)) * rng.random((60, 1))
        tolerance = float(np.median(np.sqrt(((seen[:, None] - listed) ** 2).sum(2)).min(1)))
        probes = spark.createDataFrame([(str(i), 0, x.tolist()) for i, x in enumerate(seen)], "image_id string, face_idx int, embedding array<double>")
        gallery = spark.createDataFrame([(i, "n", x.tolist()) for i, x in enumerate(listed)], "gallery_id bigint, name string, embedding array<double>")
        away = np.sqrt(((seen[:, None] - listed) ** 2).sum(2))
        want = {(str(i), int(j)) for i, j in zip(*np.where(away <= tolerance * (1 + 1e-6)))}
        assert {(r["image_id"], r["gallery_id"]) for r in fc.match_embeddings(probes, gallery, tolerance * (1 + 1e-6)).collect()} == want
        lowest = {str(i): min((j for k, j in want if k == str(i)), default=None) for i in range(60)}
        assert {r["image_id"]: r["gallery_id"] for r in fc.lowest_matches(probes, gallery, tolerance * (1 + 1e-6)).collect()} == lowest


def test_nearest_entries_of_odd_rows(spark):
    from fencepost.operators import faces as fc
    rng = np.random.default_rng(4)
    # Made-up faces: repeated entries, equal distances, missing keys and values, other lengths.
    listed = [(i, rng.integers(-2, 3, 3).astype(float).tolist()) for i in range(60)]
    listed += [*listed[:5], (60, None), (61, [0.0, None, 0.0]), (62, [0.0]), (None, [1.0, 1.0, 1.0]), (63, [float("inf"), 0.0, 0.0])]
    seen = [(str(i), 0, rng.normal(size=3).tolist()) for i in range(20)]
    seen += [("none", 0, None), ("gap", 0, [0.0, None, 0.0]), ("short", 0, [1.0]), ("key", None, [0.0, 0.0, 0.0]), ("far", 0, [float("inf"), 0.0, 0.0])]
    gallery = spark.createDataFrame([(i, "n", x) for i, x in listed], "gallery_id bigint, name string, embedding array<double>")
    probes = spark.createDataFrame(seen, "image_id string, face_idx int, embedding array<double>")
    want = []
    for image, face, x in seen:
        if x is None or None in x or face is None:
            continue
        away = [(float(np.sqrt(sum((a - b) ** 2 for a, b in zip(x, y)))), i) for i, y in listed if y and None not in y and len(y) == len(x)]
        # NaN comes after all numbers, a missing id before all others.
        nearest = sorted(away, key=lambda pair: (np.isnan(pair[0]), pair[0] if pair[0] == pair[0] else 0, -1 if pair[1] is None else pair[1]))
        want += [(image, face, rank, i, round(d, 9)) for rank, (d, i) in enumerate(nearest[:3], 1)]
    got = [(r["image_id"], r["face_idx"], r["rank"], r["gallery_id"], round(r["distance"], 9)) for r in fc.nearest_entries(probes, gallery).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_nearest_entries_measure_few_distances(spark, sf0001):
    joined = fp.nearest_gallery_entries(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    # The distance itself is left to the entries that the join keeps.
    assert not [line for line in joined.split("\n") if " Join " in f" {line.lstrip(' :+-')} " and "zip_with" in line], joined
    assert joined.count("Window [") == 1
