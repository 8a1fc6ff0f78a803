"""Continuous jobs: restart without loss or duplicates, replays written once,
windows emitted once and within the batch counts."""

import os
import tempfile

from pyspark.sql import functions as F

from fencepost.plans import feeds, streams
from fencepost.plans.faces import IDENTIFIED_FACES_SQL
from fencepost.sources.tables import FRAME_LINES_SCHEMA, READING_LINES_SCHEMA, read_table
from fencepost.streaming import feeds as st
from tests.compare import assert_same


def _split_table(spark, data_dir, name, folder, cut):
    """Write a table as two arrival files (before / from ``cut``) plus a file
    that replays some lines of the first one."""
    t = read_table(spark, data_dir, name)
    early = t.filter(F.col("received_at") < F.lit(cut))
    late = t.filter(F.col("received_at") >= F.lit(cut))
    early.coalesce(1).write.parquet(os.path.join(folder, "part1"))
    late.coalesce(1).write.parquet(os.path.join(folder, "part2"))
    early.filter(F.col("line_no") % 7 == 0).coalesce(1).write.parquet(
        os.path.join(folder, "part3"))


def _run_twice(spark, build, schema, folder, out, ck, each_once=True):
    """Three runs over arriving files, the second with a later file and replays."""
    files = sorted(os.path.join(folder, d, f) for d in ("part1", "part2", "part3")
                   for f in os.listdir(os.path.join(folder, d)) if f.endswith(".parquet"))
    src = tempfile.mkdtemp(prefix="src-")
    os.symlink(files[0], os.path.join(src, "a.parquet"))

    def run():
        rows = build(st.line_stream(spark, src, schema))
        if each_once:
            return st.write_new_rows(rows, st.StreamRun(out, ck)).select(*rows.columns)
        st.append_sink(rows, out, ck).awaitTermination()
        return spark.read.parquet(out)

    first = run().count()
    os.symlink(files[1], os.path.join(src, "b.parquet"))
    os.symlink(files[2], os.path.join(src, "c.parquet"))
    run()
    return first, run()


def test_merged_feed_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="feed-")
    _split_table(spark, sf001, "reading_lines", folder, "2026-03-15 00:00:00")
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    first, result = _run_twice(spark, st.merged_feed, READING_LINES_SCHEMA, folder, out, ck)
    result = result.drop("received_at")
    assert 0 < first < result.count()
    assert result.count() == result.select("line_no").distinct().count()
    assert_same(result, sf001, feeds.NUMERIC_READINGS_SQL)


def test_only_later_batches_are_compared_with_the_table(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="first-")
    source, run = os.path.join(folder, "in"), st.StreamRun(os.path.join(folder, "out"), os.path.join(folder, "ck"))
    compared, unwritten = [], st.unwritten
    monkeypatch.setattr(st, "unwritten", lambda *given: compared.append(1) or unwritten(*given))

    def arrive(*numbers):
        # Made-up lines; a missing number and a missing value are kept once, too.
        lines = spark.createDataFrame([(n, "microwave", None, None if n is None else str(n)) for n in numbers], READING_LINES_SCHEMA)
        lines.coalesce(1).write.mode("append").parquet(source)
        table = st.write_new_rows(st.line_stream(spark, source, READING_LINES_SCHEMA), run)
        return sorted((row["line_no"] for row in table.collect()), key=str)

    assert arrive(1, 2, 2, None, None) == [1, 2, None] and not compared
    assert arrive(2, 3, 3) == [1, 2, 3, None] and len(compared) == 1


def test_clean_feed_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="frames-")
    _split_table(spark, sf001, "frame_lines", folder, "2026-03-15 00:00:00")
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    _, result = _run_twice(spark, st.clean_feed, FRAME_LINES_SCHEMA, folder, out, ck)
    assert_same(result, sf001, feeds.CLEAN_FRAMES_SQL)


def test_fence_feed_restart(spark, sf001):
    folder = tempfile.mkdtemp(prefix="fence-")
    _split_table(spark, sf001, "reading_lines", folder, "2026-03-10 00:00:00")
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    _, result = _run_twice(spark, st.fence_feed, READING_LINES_SCHEMA, folder, out, ck)
    assert_same(result.drop("received_at"), sf001, feeds.FENCE_STATUS_SQL)


def test_window_stream_in_arrival_batches(spark, sf001):
    """Windows arrive over three files; each is written once, every count lies
    between the on-time count and the full batch count."""
    folder = tempfile.mkdtemp(prefix="win-")
    _split_table(spark, sf001, "reading_lines", folder, "2026-03-15 00:00:00")
    out, ck = os.path.join(folder, "out"), os.path.join(folder, "ck")
    _run_twice(spark, st.window_mean_stream, READING_LINES_SCHEMA, folder, out, ck, each_once=False)
    streamed = spark.read.parquet(out)
    keys = ["window_start", "sensor_type", "device_id"]
    assert streamed.count() == streamed.select(*keys).distinct().count()
    full = feeds.reading_window_mean(spark, sf001).withColumnRenamed("n", "n_full")
    joined = streamed.join(full, keys, "left")
    assert joined.filter(F.col("n_full").isNull() | (F.col("n") > F.col("n_full"))).count() == 0
    # Windows closed before the cut only ever saw on-time readings of file one:
    early = full.filter(F.col("window_start") < F.lit("2026-03-14 00:00:00"))
    missing = early.join(streamed, keys, "left_anti").count()
    assert missing == 0


def test_registered_window_stream_equals_batch(spark, sf001):
    got = streams.fuse_sensors_stream(spark, sf001)
    assert_same(got, sf001, feeds.FUSED_BY_REGION_SQL)


def _arriving(spark, data_dir, name, source, kept):
    """Add a file with the ``kept`` rows to a table that is a folder of arriving files."""
    read_table(spark, data_dir, name).filter(kept).coalesce(1).write.mode("append").parquet(
        os.path.join(source, f"{name}.parquet"))


def test_window_jobs_resume_and_close_each_window_once(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="resume-")
    source = os.path.join(folder, "in")
    cut = F.lit("2026-03-15 00:00:00")
    jobs = [(streams.reading_window_mean_stream, feeds.reading_window_mean, ["window_start", "sensor_type", "device_id"], ["n"]),
            (streams.fuse_sensors_stream, feeds.fuse_sensors_by_region, ["window_start", "region_id"], ["mw_n", "pressure_n"])]
    for kept, ended in ((F.col("received_at") < cut, False), (F.col("received_at") >= cut, False), (F.lit(False), True)):
        _arriving(spark, sf0001, "reading_lines", source, kept)
        got = [job(spark, source, out_dir=os.path.join(folder, job.__name__), ended=ended) for job, *_ in jobs]
    for table, (_, batch, keys, counts) in zip(got, jobs):
        assert table.count() == table.select(*keys).distinct().count()
        full = batch(spark, sf0001)
        together = full.join(table.select(*keys, *[F.col(c).alias(f"got_{c}") for c in counts]), keys, "full")
        # Lines from before the cut may be too late in the second file; all others count.
        for c in counts:
            assert together.filter(F.col(f"got_{c}") > F.col(c)).count() == 0
        on_time = together.filter(F.col("window_start") < F.lit("2026-03-14 00:00:00"))
        on_time = on_time.unionByName(together.filter(F.col("window_start") > F.lit("2026-03-15 00:01:00")))
        assert on_time.count() > 0
        for c in counts:
            assert on_time.filter(~F.col(c).eqNullSafe(F.col(f"got_{c}"))).count() == 0


def test_identified_faces_resume_without_copies(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="faces-")
    source, out = os.path.join(folder, "in"), os.path.join(folder, "run")
    for name in ("camera_frames", "gallery"):
        _arriving(spark, sf0001, name, source, F.lit(True))
    early = F.crc32("image_id") % 2 == 0
    for kept in (early, F.lit(True), early):  # the later files repeat faces of the first
        _arriving(spark, sf0001, "face_detections", source, kept)
        got = streams.identify_faces_stream(spark, source, out_dir=out)
    assert_same(got, sf0001, IDENTIFIED_FACES_SQL)


def test_streaming_repair_follows_batch_repair(spark, sf001):
    streamed = streams.repair_outliers_stream(spark, sf001)
    batch = feeds.repair_outliers(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_older_file_landing_second_loses_nothing(spark, sf0001):
    lines = read_table(spark, sf0001, "reading_lines")
    cut = F.lit("2026-03-15 00:00:00")
    folder = tempfile.mkdtemp(prefix="late-")
    source, out = os.path.join(folder, "in"), os.path.join(folder, "run")
    repaired = os.path.join(folder, "repaired")
    for newer in (True, False):
        # The job reads one table; here it is a folder of files that arrive in turn.
        kept = lines.filter((F.col("received_at") >= cut) == F.lit(newer))
        kept.coalesce(1).write.mode("append").parquet(os.path.join(source, "reading_lines.parquet"))
        merged = streams.merged_reading_feed(spark, source, out)
        clean = streams.repair_outliers_stream(spark, source, out_dir=repaired)
    assert_same(merged, sf0001, feeds.NUMERIC_READINGS_SQL)
    batch = feeds.repair_outliers(spark, sf0001)
    assert clean.count() == batch.count() == clean.select("line_no").distinct().count()


def test_batch_preview_runs_on_a_stream(spark, sf001):
    lines = st.table_stream(spark, sf001, "reading_lines")
    query = st.batch_preview(st.merged_feed(lines), n=3, interval="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert query.lastProgress["numInputRows"] >= 0
    finally:
        query.stop()
    assert not query.isActive
