"""Continuous jobs, run over a folder of raw table files.

Each job starts its streaming query over the table's file in ``data_dir``
(``availableNow``: process everything that has arrived, then stop), appends
to a Parquet table with a checkpoint, and returns that table.  With ``out_dir``,
a job goes on where its last run in that folder stopped.

Windowed jobs take a run without ``out_dir`` for the whole feed and close its
last windows; with one, those stay open for later lines until a run is told
that the feed has ended.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencepost.functions.scalar import millis_to_timestamp
from fencepost.operators import faces as fc
from fencepost.operators import model as ml
from fencepost.operators import readings as rd
from fencepost.plans import feeds as batch_jobs
from fencepost.plans.model import save_model, train_model
from fencepost.session import cut_lineage
from fencepost.sources.tables import read_table
from fencepost.streaming import feeds as st


def merged_reading_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Microwave and pressure feeds parsed, numeric readings kept, merged."""
    run = st.new_run(spark, "merged_reading_feed", out_dir)
    rows = st.merged_feed(st.table_stream(spark, data_dir, "reading_lines"))
    return st.write_new_rows(rows, run).select(*rd.READING_COLUMNS, "value")


def clean_frame_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consolidated feed parsed; complete, in-range frames kept."""
    run = st.new_run(spark, "clean_frame_feed", out_dir)
    rows = st.clean_feed(st.table_stream(spark, data_dir, "frame_lines"))
    return st.write_new_rows(rows, run).select(*rows.columns)


def fence_status_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fence-beam lines decoded into breach flags and statuses as they arrive."""
    run = st.new_run(spark, "fence_status_stream", out_dir)
    rows = st.fence_feed(st.table_stream(spark, data_dir, "reading_lines"))
    return st.write_new_rows(rows, run).select(*rd.READING_COLUMNS, "breach", "status")


def reading_window_mean_stream(spark: SparkSession, data_dir: str,
                               duration: str = "5 seconds", min_readings: int = 1,
                               out_dir: str | None = None, ended: bool | None = None) -> DataFrame:
    """Windowed reading mean as a stream, each window written once."""
    return st.run_windows(
        st.table_stream(spark, data_dir, "reading_lines"), st.new_run(spark, "reading_window_mean_stream", out_dir),
        lambda lines, beats: st.window_mean_stream(lines, duration, min_readings=min_readings, heartbeats=beats),
        out_dir is None if ended is None else ended)


def fuse_sensors_stream(spark: SparkSession, data_dir: str, duration: str = "5 seconds",
                        out_dir: str | None = None, ended: bool | None = None) -> DataFrame:
    """Microwave and pressure fused per region and window, as a stream."""
    return st.run_windows(
        st.table_stream(spark, data_dir, "reading_lines"), st.new_run(spark, "fuse_sensors_stream", out_dir),
        lambda lines, beats: st.fused_stream(lines, duration, heartbeats=beats),
        out_dir is None if ended is None else ended)


SCORE_COLUMNS = ["line_no", "time", "mw_sensor_id", "mw_region_id", "prediction",
                 "probability"]


def score_frames(frames: DataFrame, model: PipelineModel) -> DataFrame:
    """Score frames with the intrusion classifier (frame values as features)."""
    renamed = (frames.withColumn("doppler_frequency", F.col("mw_value"))
               .withColumn("weight", F.col("pressure_value"))
               .withColumn("IR_Sensor", F.col("ir_fence_value")))
    return ml.predict(model, renamed).select("received_at", *SCORE_COLUMNS)


def score_frame_stream(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """Score each clean consolidated frame with the saved classifier.

    ``model_dir`` holds a saved classifier, which is used as it is; without
    one, a classifier is trained on the labelled history and saved there.
    """
    run = st.new_run(spark, "score_frame_stream", out_dir)
    path = model_dir or f"{run.output}-model"
    try:
        saved = PipelineModel.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        save_model(train_model(spark, data_dir)[0], path)
        saved = PipelineModel.load(path)
    frames = st.clean_feed(st.table_stream(spark, data_dir, "frame_lines"))
    return st.write_new_rows(score_frames(frames, saved), run).select(*SCORE_COLUMNS)


def intrusion_risk_by_region_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly intrusion risk per consolidated zone from the scored frames."""
    scored = score_frame_stream(spark, data_dir)
    zone = F.regexp_replace(F.col("mw_region_id"), "^mw", "")
    hour = F.date_trunc("hour", millis_to_timestamp(F.col("time")))
    return scored.groupBy(zone.alias("zone"), hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count(F.when(F.col("prediction") == 1.0, 1)).alias("n_alerts"),
        F.avg("probability").alias("mean_probability"))


def identify_faces_stream(spark: SparkSession, data_dir: str, tolerance: float = fc.TOLERANCE,
                          out_dir: str | None = None) -> DataFrame:
    """Identify faces as detections arrive, against the current watch list.

    Each micro-batch runs the batch identification (camera frames and watch
    list are static tables) on the faces that earlier ones haven't written, and
    writes to a folder named by its number, so a batch that is run again
    replaces its own output.
    """
    run = st.new_run(spark, "identify_faces_stream", out_dir)
    frames = read_table(spark, data_dir, "camera_frames").select("image_id")
    gallery = read_table(spark, data_dir, "gallery")
    detections = st.table_stream(spark, data_dir, "face_detections")

    def write_batch(batch: DataFrame, number: int) -> None:
        faces = batch.join(frames, "image_id", "left_semi").dropDuplicates(fc.PROBE_KEYS).persist()
        earlier = batch.sparkSession.read.parquet(run.output).filter(F.col("batch") < number)
        (fc.identify(st.unwritten(faces, earlier, fc.PROBE_KEYS), gallery, tolerance)
         .select("image_id", "face_idx", "gallery_id", "name")
         .write.mode("overwrite").parquet(f"{run.output}/batch={number}"))
        faces.unpersist()

    # An empty table to begin with, so the first batch and an empty feed need no case of their own.
    nobody = spark.createDataFrame([], "image_id string, face_idx int, gallery_id bigint, name string")
    nobody.write.mode("overwrite").parquet(f"{run.output}/batch=-1")
    run.query = (detections.writeStream.foreachBatch(write_batch)
                 .option("checkpointLocation", run.checkpoint).trigger(availableNow=True).start())
    run.query.awaitTermination()
    return spark.read.parquet(run.output).drop("batch")


def repair_outliers_stream(spark: SparkSession, data_dir: str, n: int = 5,
                           min_readings: int = 3, sigma: float = 40.0,
                           noise_mean: float = 1.0, noise_var: float = 0.0,
                           alpha: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """Streaming outlier repair: each device's previous ``n`` raw values carry over.

    A micro-batch is repaired by the batch job, with the last ``n`` readings of
    each device from earlier batches put before its own.  A reading that arrives
    after later ones of its device is judged against those; none is dropped.
    """
    run = st.new_run(spark, "repair_outliers_stream", out_dir)
    recent = f"{run.output}-recent"
    value = F.col("value")
    rows = st.merged_feed(st.table_stream(spark, data_dir, "reading_lines")).filter(
        F.col("event_time").isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf")))
    kept = ["line_no", "sensor_type", "device_id", "time_ms", "event_time", "value"]

    def repair(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        arrived = batch.dropDuplicates(["line_no"]).persist()
        fresh = arrived
        if number:
            fresh = st.unwritten(arrived, session.read.parquet(run.output).filter(F.col("batch") < number), ["line_no"])
        fresh = cut_lineage(fresh.select(*kept, F.lit(False).alias("earlier")))
        arrived.unpersist()
        together = fresh
        if number:
            last = session.read.parquet(f"{recent}/batch={number - 1}")
            together = fresh.unionByName(last.withColumn("earlier", F.lit(True)))
        (batch_jobs.repair_rows(together, n, min_readings, sigma, noise_mean, noise_var, alpha)
         .write.mode("overwrite").parquet(f"{run.output}/batch={number}"))
        # The latest n of each device; the window keeps no more than these per task.
        latest = Window.partitionBy("sensor_type", "device_id").orderBy(F.desc("time_ms"), F.desc("line_no"))
        (together.withColumn("place", F.row_number().over(latest)).filter(F.col("place") <= n)
         .select(*kept).write.mode("overwrite").parquet(f"{recent}/batch={number}"))

    run.query = (rows.writeStream.foreachBatch(repair).option("checkpointLocation", run.checkpoint)
                 .trigger(availableNow=True).start())
    run.query.awaitTermination()
    return spark.read.parquet(run.output).drop("batch")
