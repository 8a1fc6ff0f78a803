"""Continuous jobs over the sensor feeds and detected faces.

Sources are folders that receive files of raw lines (replayable, unlike a
socket) or a socket for live tests; sinks are Parquet tables written with a
checkpoint, so a restarted query resumes where it stopped.

Line by line jobs keep every line, however late, and write each once:
:func:`write_new_rows` compares a micro-batch with what earlier ones wrote for
the same arrival dates and line numbers.  Copies of a line arrive under the same
time, so this is exact and keeps no state but the table itself.

Windowed aggregates use event time with a watermark and append mode: each
window is written once, when the watermark passes its end.  When a feed ends,
no reading is left to move the watermark, so :func:`run_windows` sends a
heartbeat, which closes the windows still open.

``run_query`` starts a query with ``availableNow`` (process what has
arrived, then stop), which is how the jobs run on a schedule; pass
``continuous=True`` to keep it running on a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fencepost.operators import frames as fr
from fencepost.operators import readings as rd
from fencepost.session import run_folder
from fencepost.sources.tables import SCHEMAS, use_utc

WATERMARK_DELAY = "10 seconds"
#: The time of the heartbeat that ends a feed: later than any window's end.
END_OF_FEED = "9999-01-01 00:00:00"


@dataclass
class StreamRun:
    """Where a streaming job writes, and the query that did it."""
    output: str
    checkpoint: str
    query: StreamingQuery | None = None


def line_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_pattern: str | None = None, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded table of the files arriving in ``folder``.

    ``file_pattern`` keeps only matching file names.  ``fmt="text"`` reads
    plain line files as a single ``value`` column.
    """
    use_utc(spark)
    reader = spark.readStream.format(fmt)
    if fmt != "text":
        reader = reader.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket (not replayable; for live feeds and demos)."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table of ``data_dir`` read as a stream of its files.

    The table is one file, or a folder that further files arrive in.
    """
    path = f"{data_dir}/{name}.parquet"
    files = spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles()
    if files and files[0].endswith(f"/{name}.parquet"):
        return line_stream(spark, data_dir, SCHEMAS[name], f"{name}.parquet")
    return line_stream(spark, path, SCHEMAS[name])


def written_rows(spark: SparkSession, run: StreamRun, schema: T.StructType) -> DataFrame:
    """The rows that :func:`write_new_rows` has written, with their ``arrival_date`` and ``batch``."""
    whole = T.StructType([*schema.fields, T.StructField("arrival_date", T.DateType()),
                          T.StructField("batch", T.LongType())])
    return spark.read.schema(whole).parquet(run.output)


def unwritten(rows: DataFrame, written: DataFrame, keys: list[str]) -> DataFrame:
    """The ``rows`` whose ``keys`` the table ``written`` doesn't hold.

    Of that table only the range of the first key that ``rows`` span is read:
    the scan skips files and row groups outside it.  ``rows`` are read twice.
    """
    first = F.col(keys[0])
    low, high = rows.agg(F.min(first), F.max(first)).first()
    near = written.filter(first.between(F.lit(low), F.lit(high)))
    return rows.join(near.select(*keys), keys, "left_anti")


def write_new_rows(rows: DataFrame, run: StreamRun, key: str = "line_no",
                   arrived: str = "received_at", continuous: bool = False) -> DataFrame:
    """Append each row once by ``key``, whatever its time; return the table.

    A micro-batch drops its own copies and those of rows that earlier batches
    wrote under the same arrival date; of those it reads only the files whose
    keys lie in the range of its own.  It writes partitions named by its
    number, so a batch that is run again replaces its own output.
    """
    spark, schema = rows.sparkSession, rows.schema
    partitions = ["arrival_date", "batch"]

    def write(batch: DataFrame, number: int) -> None:
        fresh = batch.dropDuplicates([key]).withColumn("arrival_date", F.to_date(arrived))
        new = fresh
        if number:  # nothing comes before the first batch
            fresh.persist()
            dates = fresh.select(F.col("arrival_date").alias("date")).distinct()
            earlier = (written_rows(batch.sparkSession, run, schema).filter(F.col("batch") < number)
                       .join(F.broadcast(dates), F.col("arrival_date").eqNullSafe(F.col("date")), "left_semi"))
            new = unwritten(fresh, earlier, [key])
        (new.withColumn("batch", F.lit(number).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(run.output))
        fresh.unpersist()

    # An empty table to begin with, so an empty feed needs no case of its own.
    spark.createDataFrame([], schema).select(
        "*", F.lit(None).cast("date").alias(partitions[0]), F.lit(0).cast("bigint").alias(partitions[1])
    ).write.mode("append").partitionBy(*partitions).parquet(run.output)
    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    run.query = (writer.trigger(processingTime="5 seconds") if continuous else writer.trigger(availableNow=True)).start()
    if not continuous:
        run.query.awaitTermination()
    return written_rows(spark, run, schema)


def append_sink(df: DataFrame, output: str, checkpoint: str, continuous: bool = False,
                interval: str = "5 seconds", partition_by: list[str] | None = None
                ) -> StreamingQuery:
    """Append new rows to a Parquet table, with a checkpoint."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = (writer.trigger(processingTime=interval) if continuous
              else writer.trigger(availableNow=True))
    return writer.start()


def batch_preview(df: DataFrame, n: int = 10, interval: str = "5 seconds") -> StreamingQuery:
    """Print the first ``n`` rows of each micro-batch to the console."""
    return (df.writeStream.format("console").option("numRows", n).option("truncate", False)
            .outputMode("append").trigger(processingTime=interval).start())


def run_query(df: DataFrame, run: StreamRun, continuous: bool = False) -> StreamRun:
    """Start ``df`` into the run's sink; with ``availableNow``, wait until it
    has processed everything that has arrived."""
    run.query = append_sink(df, run.output, run.checkpoint, continuous)
    if not continuous:
        run.query.awaitTermination()
    return run


def new_run(spark: SparkSession, job: str, folder: str | None = None) -> StreamRun:
    """Where a job writes: ``folder``, to go on where a run there stopped, or a new one."""
    base = folder or run_folder(spark, job)
    return StreamRun(output=f"{base}/out", checkpoint=f"{base}/checkpoint")


def run_windows(lines: DataFrame, run: StreamRun, windows: Callable[[DataFrame, DataFrame], DataFrame],
                ended: bool) -> DataFrame:
    """Append the finished windows of ``windows(lines, heartbeats)``; return the table.

    ``ended`` says that the feed is over: once all lines are read, a heartbeat
    moves the watermark past every window, so that the open ones are written,
    too.  Lines that arrive in a later run then count no more.  Otherwise open
    windows stay in the checkpoint, for the next run with the same folder.
    """
    spark = lines.sparkSession
    folder = f"{run.output}-heartbeats"
    beat = spark.range(1).select(F.lit(END_OF_FEED).cast("timestamp").alias("event_time"))
    beat.limit(0).write.mode("ignore").parquet(folder)
    rows = windows(lines, line_stream(spark, folder, beat.schema))
    run_query(rows, run)
    if ended:
        beat.write.mode("append").parquet(folder)
        run_query(rows, run)
    return spark.read.schema(rows.schema).parquet(run.output)


# ---------------------------------------------------------------- feeds

def numeric_reading_stream(lines: DataFrame) -> DataFrame:
    """Microwave and pressure lines to numeric readings (bag union of feeds)."""
    kept = lines.filter(F.col("feed").isin(*rd.NUMERIC_FEEDS))
    return rd.keep_numeric(rd.parse_readings(kept))


def merged_feed(lines: DataFrame) -> DataFrame:
    """Parse the microwave and pressure feeds, keep numeric readings, merge."""
    return numeric_reading_stream(lines).select("received_at", *rd.READING_COLUMNS, "value")


def clean_feed(lines: DataFrame, bounds=fr.DEFAULT_BOUNDS) -> DataFrame:
    """Parse the consolidated feed; keep complete frames within bounds."""
    frames = fr.clean_frames(fr.parse_frames(lines), bounds)
    return frames.select("line_no", "received_at", *fr.FRAME_COLUMNS)


def fence_feed(lines: DataFrame) -> DataFrame:
    """Decode fence-beam lines into breach flags and statuses."""
    fence = rd.decode_fence(rd.parse_readings(lines.filter(F.col("feed") == rd.FENCE_FEED)))
    return fence.select("received_at", *rd.READING_COLUMNS, "breach", "status")


def finite_reading_stream(lines: DataFrame, delay: str = WATERMARK_DELAY,
                          heartbeats: DataFrame | None = None) -> DataFrame:
    """Numeric readings with a time and a finite value, event-time watermarked,
    replays dropped (copies share line_no and event time).

    ``heartbeats`` (``event_time``) move the watermark like readings.  They have
    no value, and theirs is a window that no watermark passes.
    """
    v = F.col("value")
    rows = numeric_reading_stream(lines).filter(
        F.col("event_time").isNotNull() & ~F.isnan(v)
        & (v != float("inf")) & (v != float("-inf")))
    if heartbeats is not None:
        rows = rows.unionByName(heartbeats.withColumn("region_id", F.lit("")), allowMissingColumns=True)
    return (rows.withWatermark("event_time", delay)
            .dropDuplicates(["line_no", "event_time"]))


def window_mean_stream(lines: DataFrame, duration: str = "5 seconds",
                       delay: str = WATERMARK_DELAY, min_readings: int = 1,
                       heartbeats: DataFrame | None = None) -> DataFrame:
    """Windowed mean and count per sensor type and device, emitted once."""
    w = F.window("event_time", duration)
    return (finite_reading_stream(lines, delay, heartbeats)
            .groupBy(w.alias("w"), "sensor_type", "device_id")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
            .filter(F.col("n") >= min_readings)
            .select(F.col("w.start").alias("window_start"), "sensor_type", "device_id", "n",
                    "mean"))


def fused_stream(lines: DataFrame, duration: str = "5 seconds",
                 delay: str = WATERMARK_DELAY, heartbeats: DataFrame | None = None) -> DataFrame:
    """Microwave and pressure fused per region and window, emitted once."""
    rows = finite_reading_stream(lines, delay, heartbeats).filter(F.col("region_id").isNotNull())
    mw = F.when(F.col("sensor_type") == "microwave", F.col("value"))
    pr = F.when(F.col("sensor_type") == "pressure", F.col("value"))
    return (rows.groupBy(F.window("event_time", duration).alias("w"), "region_id")
            .agg(F.count(mw).alias("mw_n"), F.avg(mw).alias("mw_mean"),
                 F.count(pr).alias("pressure_n"), F.avg(pr).alias("pressure_mean"))
            .select(F.col("w.start").alias("window_start"), "region_id", "mw_n", "mw_mean",
                    "pressure_n", "pressure_mean"))

