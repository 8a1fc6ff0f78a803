"""Batch jobs over the single-sensor and consolidated feeds.

Each job takes a session and the folder holding the raw tables.  Shape of
every plan: scan (only the columns it needs; Parquet prunes the rest), parse
and filter row by row, project to the output columns, and only then drop
delivered copies by ``line_no`` (one hash-aggregate shuffle on a uniformly
spread key).  Aggregating jobs partition once on their grouping keys and fold
the copy removal into that same shuffle where the key allows it.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fencepost.functions.scalar import millis_to_timestamp
from fencepost.operators import frames as fr
from fencepost.operators import readings as rd
from fencepost.operators import sequence as sq
from fencepost.session import cut_lineage, run_folder
from fencepost.sources.tables import drop_copies, read_table

PARSED_COLUMNS = ["line_no", "sensor_type", "time_ms", "event_time", "device_id",
                  "region_id", "raw_value"]
FRAME_OUT = ["line_no", "received_at", *fr.FRAME_COLUMNS]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def _frame_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "frame_lines")


def _once(df: DataFrame) -> DataFrame:
    return drop_copies(df, ["line_no"])


# ---------------------------------------------------------------- readings

def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line, parsed (copies not yet removed)."""
    return rd.parse_readings(_lines(spark, data_dir))


def parse_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of the three single-sensor feeds, split into typed
    reading fields with the raw value text kept."""
    return _once(parsed_readings(spark, data_dir).select(*PARSED_COLUMNS))


def numeric_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microwave and pressure readings with a numeric value, copies included."""
    lines = _lines(spark, data_dir).filter(F.col("feed").isin(*rd.NUMERIC_FEEDS))
    return rd.keep_numeric(rd.parse_readings(lines)).select(*rd.READING_COLUMNS, "value")


def numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Microwave and pressure readings whose value is a number, as a double."""
    return _once(numeric_lines(spark, data_dir))


def fence_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir).filter(F.col("feed") == rd.FENCE_FEED)
    return rd.decode_fence(rd.parse_readings(lines)).select(
        *rd.READING_COLUMNS, "breach", "status")


def fence_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fence-beam readings decoded into a breach flag and ok/missing/corrupt."""
    return _once(fence_lines(spark, data_dir))


INGEST_COLUMNS = ["line_no", "sensor_type", "received_at", "time_ms", "event_time",
                  "device_id", "region_id", "raw_value", "value", "breach", "status",
                  "reason"]


def classified_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three feeds typed, with a quarantine reason; copies included."""
    return rd.classify_readings(rd.parse_readings(_lines(spark, data_dir))).select(
        *INGEST_COLUMNS)


def replace_table(rows: DataFrame, table: str, partition_col: str) -> None:
    """Write ``rows`` as the whole of ``table``, with about one file per partition."""
    (rows.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(partition_col).parquet(table))


def reading_lines_ingest(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Batch ingest of the three feeds.

    Usable readings are written partitioned by event date and unusable lines
    to a quarantine table with their reason.  A re-run replaces both tables
    whole, also dates that it no longer has.  Returns every line with its
    reason, read back from the two written tables.
    """
    out = out_dir or run_folder(spark, "reading_lines_ingest")
    rows = cut_lineage(_once(classified_lines(spark, data_dir)))
    readings = rows.filter(F.col("reason").isNull()).withColumn(
        "event_date", F.to_date("event_time"))
    replace_table(readings, f"{out}/readings", "event_date")
    rows.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{out}/quarantine")
    kept = spark.read.parquet(f"{out}/readings").select(*INGEST_COLUMNS)
    held = spark.read.parquet(f"{out}/quarantine").select(*INGEST_COLUMNS)
    return kept.unionByName(held)


UPSERT_COLUMNS = ["line_no", "sensor_type", "event_time", "device_id", "region_id", "value",
                  "breach"]


def existing_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame | None:
    """The Parquet table at ``table``, or None if there is none yet."""
    try:
        spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return spark.read.schema(schema).parquet(table)


def merge_by_key(spark: SparkSession, table: str, incoming: DataFrame, key: str,
                 partition_col: str) -> None:
    """Merge ``incoming`` into the Parquet table at ``table`` by ``key``.

    A present key is replaced by the incoming row, a new key is inserted and
    nothing is deleted.  Only the partitions the batch touches are read and
    rewritten (dynamic partition overwrite); the merged partitions are
    checkpointed first, so the rewrite never reads the files it replaces.
    A key's partition value must not change between versions (true for feed
    lines, whose date comes from their own timestamp).
    """
    batch = cut_lineage(incoming.dropDuplicates([key]))
    current = existing_table(spark, table, batch.schema)
    if current is None:
        replace_table(batch, table, partition_col)
        return
    # One row per date; dates without a value have a partition of their own.
    touched = F.broadcast(batch.select(F.col(partition_col).alias("touched")).distinct())
    present = current.join(touched, F.col(partition_col).eqNullSafe(F.col("touched")), "left_semi")
    merged = cut_lineage(present.join(batch.select(key), key, "left_anti")
                         .unionByName(batch.select(*present.columns)))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(table))


def readings_upsert(spark: SparkSession, data_dir: str, table: str | None = None,
                    first_before: str = "2026-03-16 00:00:00",
                    second_from: str = "2026-03-15 00:00:00") -> DataFrame:
    """Maintain the readings table by merging overlapping batches by line_no.

    The first batch holds readings received before ``first_before``, the
    second those received from ``second_from``, so the days in between
    arrive twice; merging by line number keeps one row per line.
    """
    path = table or f"{run_folder(spark, 'readings_upsert')}/readings"
    rows = classified_lines(spark, data_dir).filter(F.col("reason").isNull())
    for cond in (F.col("received_at") < F.to_timestamp(F.lit(first_before)),
                 F.col("received_at") >= F.to_timestamp(F.lit(second_from))):
        batch = rows.filter(cond).select(
            *UPSERT_COLUMNS, F.to_date("event_time").alias("event_date"))
        merge_by_key(spark, path, batch, "line_no", "event_date")
    return existing_table(spark, path, batch.schema).select(*UPSERT_COLUMNS)


def encode_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric and fence readings written back to the four-field wire format."""
    numeric = numeric_lines(spark, data_dir).select(
        "line_no", "sensor_type", "time_ms", "device_id", "region_id", "value",
        F.lit(None).cast("boolean").alias("breach"), F.lit("ok").alias("status"))
    fence = fence_lines(spark, data_dir).select(
        "line_no", "sensor_type", "time_ms", "device_id", "region_id",
        F.lit(None).cast("double").alias("value"), "breach", "status")
    both = numeric.unionByName(fence).filter(
        F.col("time_ms").isNotNull() & F.col("device_id").isNotNull()
        & F.col("region_id").isNotNull())
    return _once(rd.encode_readings(both).select("line_no", "sensor_type", "line"))


def late_readings(spark: SparkSession, data_dir: str, delay_s: float = 10.0) -> DataFrame:
    """Readings that arrived more than ``delay_s`` seconds after their stamp."""
    rows = classified_lines(spark, data_dir).filter(F.col("event_time").isNotNull())
    lateness = (F.unix_micros("received_at") - F.unix_micros("event_time")) / 1e6
    return _once(rows.select("line_no", "sensor_type", "device_id", "event_time",
                             "received_at", lateness.alias("lateness_s"))
                 .filter(F.col("lateness_s") > delay_s))


def sensor_outages(spark: SparkSession, data_dir: str, longest_gap_s: int = 3600) -> DataFrame:
    """Periods of more than ``longest_gap_s`` seconds in which a sensor sent nothing.

    A sensor that is still silent when the feed ends has an outage without an
    end.  Readings are first reduced to the earliest and latest of each stretch
    of ``longest_gap_s`` seconds, within which no gap can be too long; so only a
    few rows of each sensor are put in order, however much it sends.
    """
    sensor = ["sensor_type", "region_id", "device_id"]
    readings = parsed_readings(spark, data_dir).filter(F.col("event_time").isNotNull() & F.col("device_id").isNotNull())
    stretches = readings.groupBy(*sensor, F.floor(F.unix_micros("event_time") / (longest_gap_s * 1_000_000)).alias("stretch")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    end = read_table(spark, data_dir, "reading_lines").agg(F.max("received_at")).first()[0]
    following = F.lead("first").over(Window.partitionBy(*sensor).orderBy("stretch"))
    silent = (F.unix_micros(F.coalesce("outage_end", F.lit(end))) - F.unix_micros("outage_start")) / 1e6
    return (stretches.select(*sensor, F.col("last").alias("outage_start"), following.alias("outage_end"))
            .withColumn("silent_seconds", silent).filter(F.col("silent_seconds") > longest_gap_s))


def feed_quality_report(spark: SparkSession, data_dir: str,
                        delay_s: float = 10.0) -> DataFrame:
    """Daily data-quality counts per feed.

    Two aggregation levels: by ``line_no`` (counting deliveries, spread evenly
    over the cluster), then by (sensor_type, day).  The second level has only
    a few keys per day, each very large at full scale, so it relies on
    partial aggregation before its shuffle rather than on a partitioning by
    those keys.
    """
    rows = classified_lines(spark, data_dir)
    late = (F.unix_micros("received_at") - F.unix_micros("event_time")) > delay_s * 1e6
    per_line = (rows.select(
        "line_no", "sensor_type", F.to_date("received_at").alias("day"), "reason",
        F.coalesce(late, F.lit(False)).alias("late"))
        .groupBy("line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("sensor_type").alias("sensor_type"),
             F.first("day").alias("day"), F.first("reason").alias("reason"),
             F.first("late").alias("late")))
    r = F.col("reason")
    return per_line.groupBy("sensor_type", "day").agg(
        F.sum("copies").alias("delivered"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.count(F.when(r.isNull(), 1)).alias("n_ok"),
        F.count(F.when(r == "few_fields", 1)).alias("n_few_fields"),
        F.count(F.when(r == "no_time", 1)).alias("n_no_time"),
        F.count(F.when(r == "missing_value", 1)).alias("n_missing"),
        F.count(F.when(r == "bad_value", 1)).alias("n_bad"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
    )


def finite_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric readings with a time and a finite value, copies included."""
    v = F.col("value")
    return numeric_lines(spark, data_dir).filter(
        F.col("event_time").isNotNull() & ~F.isnan(v)
        & (v != float("inf")) & (v != float("-inf")))


def _once_within(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop copies after one shuffle on ``keys``, which copies share.

    Hash partitioning on ``keys`` already clusters ``keys + [line_no]``, so
    the copy removal and a later aggregation on ``keys`` reuse one exchange.
    Only for fine-grained keys (a short event-time window and a device or
    region): each key then holds a handful of lines even for a busy device.
    """
    missing = [k for k in [*keys, "line_no"] if k not in df.columns]
    if missing:
        raise ValueError(f"columns {missing} are needed to drop copies")
    return df.repartition(*keys).distinct()


def device_reading_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device count, mean, deviation, extremes, exact median and active
    period of the numeric readings.

    Exact medians use ``percentile``, whose partial buffers hold one count per
    distinct value; feed values have two decimals, so a busy device's buffer
    stays small and partial aggregation absorbs its skew.
    """
    rows = _once(finite_readings(spark, data_dir).select(
        "line_no", "sensor_type", "device_id", "value", "event_time"))
    v = F.col("value")
    return rows.groupBy("sensor_type", "device_id").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), F.percentile(v, 0.5).alias("p50"), F.max(v).alias("max"),
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def device_quantiles_approx(spark: SparkSession, data_dir: str,
                            accuracy: int = 1000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each device's readings.

    ``percentile_approx`` keeps a bounded sketch per device (rank error at
    most n / accuracy), so it scales to every device at full size.
    """
    rows = _once(finite_readings(spark, data_dir).select(
        "line_no", "sensor_type", "device_id", "value"))
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (rows.groupBy("sensor_type", "device_id")
            .agg(F.count("value").alias("n"), q.alias("q"))
            .select("sensor_type", "device_id", "n", F.col("q")[0].alias("p05"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")))


def window_start(ts_col: str, duration: str) -> F.Column:
    return F.window(ts_col, duration).start


def reading_window_mean(spark: SparkSession, data_dir: str, duration: str = "5 seconds",
                        min_readings: int = 1) -> DataFrame:
    """Mean and count of numeric readings per sensor type, device and
    tumbling event-time window."""
    keys = ["window_start", "sensor_type", "device_id"]
    rows = finite_readings(spark, data_dir).select(
        window_start("event_time", duration).alias("window_start"),
        "sensor_type", "device_id", "line_no", "value")
    return (_once_within(rows, keys).groupBy(*keys)
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
            .filter(F.col("n") >= min_readings))


def fuse_sensors_by_region(spark: SparkSession, data_dir: str,
                           duration: str = "5 seconds") -> DataFrame:
    """Microwave and pressure readings fused into one row per region and
    window, with one conditional aggregate per sensor (no stream join)."""
    keys = ["window_start", "region_id"]
    rows = finite_readings(spark, data_dir).filter(F.col("region_id").isNotNull()).select(
        window_start("event_time", duration).alias("window_start"),
        "region_id", "sensor_type", "line_no", "value")
    mw = F.when(F.col("sensor_type") == "microwave", F.col("value"))
    pr = F.when(F.col("sensor_type") == "pressure", F.col("value"))
    return _once_within(rows, keys).groupBy(*keys).agg(
        F.count(mw).alias("mw_n"), F.avg(mw).alias("mw_mean"),
        F.count(pr).alias("pressure_n"), F.avg(pr).alias("pressure_mean"))


def fence_breach_windows(spark: SparkSession, data_dir: str,
                         duration: str = "5 seconds") -> DataFrame:
    """Fence-beam states per fence and tumbling window."""
    keys = ["window_start", "region_id"]
    rows = fence_lines(spark, data_dir).filter(
        F.col("event_time").isNotNull() & F.col("region_id").isNotNull()).select(
        window_start("event_time", duration).alias("window_start"),
        "region_id", "device_id", "line_no", "status", "breach")
    s = F.col("status")
    hit = (s == "ok") & F.col("breach")
    return (_once_within(rows, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(s == "ok", 1)).alias("n_ok"),
        F.count(F.when(s == "missing", 1)).alias("n_missing"),
        F.count(F.when(s == "corrupt", 1)).alias("n_corrupt"),
        F.count(F.when(hit, 1)).alias("n_breach"),
        F.count_distinct(F.when(hit, F.col("device_id"))).alias("breach_beams"))
        .withColumn("breached", F.col("n_breach") > 0))


def repair_outliers(spark: SparkSession, data_dir: str, n: int = 5, min_readings: int = 3,
                    sigma: float = 40.0, noise_mean: float = 1.0, noise_var: float = 0.0,
                    alpha: float = 0.01) -> DataFrame:
    """Replace implausible readings with the mean of the device's previous
    ``n`` raw readings, flagging which were repaired.

    A reading x is implausible when at least ``min_readings`` earlier readings
    exist and ``|x - noise_mean - m| > z(1 - alpha/2) * sqrt(sigma^2 +
    noise_var)``, m being their mean.  Readings are ordered per device by
    time, then line number; the numbering and the trailing window are split
    into time chunks and blocks so a busy device never lands in one task.
    """
    rows = _once(finite_readings(spark, data_dir).select(
        "line_no", "sensor_type", "device_id", "time_ms", "event_time", "value"))
    return repair_rows(rows.withColumn("earlier", F.lit(False)), n, min_readings, sigma, noise_mean,
                       noise_var, alpha)


def repair_rows(rows: DataFrame, n: int, min_readings: int, sigma: float, noise_mean: float,
                noise_var: float, alpha: float) -> DataFrame:
    """Repair ``rows`` as :func:`repair_outliers` does.

    Rows marked ``earlier`` come before all others of their device and are only
    judged against, not returned.
    """
    keys = ["sensor_type", "device_id"]
    hour = F.when(F.col("earlier"), F.lit("0001-01-01").cast("timestamp")).otherwise(F.date_trunc("hour", "event_time"))
    numbered = sq.number_within(rows, keys, [F.desc("earlier"), F.col("time_ms"), F.col("line_no")], hour)
    stats = sq.trailing_stats(numbered, keys, "seq", "value", n)
    limit = NormalDist().inv_cdf(1 - alpha / 2) * math.sqrt(sigma ** 2 + noise_var)
    m = F.col("prev_mean")
    repaired = (F.col("prev_count") >= min_readings) & (
        F.abs(F.col("value") - noise_mean - m) > limit)
    return stats.filter(~F.col("earlier")).select(
        "line_no", "sensor_type", "device_id", "time_ms", "value",
        F.when(repaired, m).otherwise(F.col("value")).alias("clean_value"),
        repaired.alias("repaired"))


def fence_breach_runs(spark: SparkSession, data_dir: str, duration: str = "5 seconds"
                      ) -> DataFrame:
    """Breach episodes per fence: runs of consecutive tumbling windows that
    each hold at least one breach, with start and end time, the number of
    windows and breaches, and the distinct beams that reported a breach.

    Windows are numbered per fence in time order (skew-balanced, per day);
    a window's epoch index minus its number is constant along a run, which
    names the episode without any ordering across the whole fence.
    """
    step = F.expr(f"INTERVAL {duration}")
    seconds = F.unix_seconds(F.lit("1970-01-01 00:00:00").cast("timestamp") + step)
    hits = (fence_lines(spark, data_dir).filter(
        F.col("event_time").isNotNull() & F.col("region_id").isNotNull()
        & (F.col("status") == "ok") & F.col("breach"))
        .select("line_no", "region_id", "device_id",
                window_start("event_time", duration).alias("window_start")))
    hits = drop_copies(hits, ["line_no"])
    windows = hits.groupBy("region_id", "window_start").agg(
        F.count(F.lit(1)).alias("n_breach"))
    numbered = sq.number_within(windows, ["region_id"], [F.col("window_start")],
                                F.to_date("window_start"), "seq")
    episode = (F.floor(F.unix_seconds("window_start") / seconds) - F.col("seq")).alias("episode")
    runs = numbered.select("region_id", "window_start", "n_breach", episode)
    beams = hits.join(runs.select("region_id", "window_start", "episode"),
                      ["region_id", "window_start"])
    n_beams = beams.groupBy("region_id", "episode").agg(
        F.count_distinct("device_id").alias("n_beams"))
    return (runs.groupBy("region_id", "episode").agg(
        F.min("window_start").alias("start_time"),
        (F.max("window_start") + step).alias("end_time"),
        F.count(F.lit(1)).alias("n_windows"), F.sum("n_breach").alias("n_breach"))
        .join(n_beams, ["region_id", "episode"])
        .select("region_id", "start_time", "end_time", "n_windows", "n_breach", "n_beams"))


# ---------------------------------------------------------------- frames

def parsed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered frame line, parsed (copies not yet removed)."""
    return fr.parse_frames(_frame_lines(spark, data_dir))


def parse_frame_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated lines parsed by the ten-field grammar, one per line."""
    return _once(parsed_frames(spark, data_dir))


def complete_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed frames with a value in all ten fields."""
    return _once(fr.drop_incomplete(parsed_frames(spark, data_dir)).select(*FRAME_OUT))


def doppler_in_range(spark: SparkSession, data_dir: str, lo: float = 10,
                     hi: float = 300) -> DataFrame:
    return _once(fr.doppler_bounds(parsed_frames(spark, data_dir), lo, hi).select(*FRAME_OUT))


def pressure_in_range(spark: SparkSession, data_dir: str, lo: float = 40,
                      hi: float = 120) -> DataFrame:
    return _once(fr.pressure_bounds(parsed_frames(spark, data_dir), lo, hi).select(*FRAME_OUT))


def ir_level_in_range(spark: SparkSession, data_dir: str, lo: float = 0,
                      hi: float = 255) -> DataFrame:
    return _once(fr.ir_bounds(parsed_frames(spark, data_dir), lo, hi).select(*FRAME_OUT))


def violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.bound_violations(parsed_frames(spark, data_dir),
                               ["line_no", "time", "mw_sensor_id"])


def frame_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per frame and bound it breaks."""
    return drop_copies(violation_rows(spark, data_dir), ["line_no", "bound_column"])


def bound_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily violation counts per consolidated unit, column and side."""
    keys = ["mw_sensor_id", "day", "bound_column", "side"]
    rows = violation_rows(spark, data_dir).filter(
        F.col("time").isNotNull() & F.col("mw_sensor_id").isNotNull()).select(
        "mw_sensor_id",
        F.to_date(millis_to_timestamp(F.col("time"))).alias("day"),
        "bound_column", "side", "line_no", "value")
    return (drop_copies(rows, ["line_no", "bound_column"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value")))


def encode_frame_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete frames written back to the ten-field wire format."""
    return _once(fr.encode_frames(fr.drop_incomplete(parsed_frames(spark, data_dir)))
                 .select("line_no", "line"))


FRAME_INGEST_COLUMNS = [*FRAME_OUT, "status"]


def frame_lines_ingest(spark: SparkSession, data_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Batch ingest of the consolidated feed.

    Frames with status ok are written partitioned by event date; invalid,
    incomplete and out-of-range frames go to a quarantine table with their
    status.  Returns every frame with its status, read back from both.
    """
    out = out_dir or run_folder(spark, "frame_lines_ingest")
    rows = cut_lineage(_once(parsed_frames(spark, data_dir).withColumn("status", fr.frame_status())
                             .select(*FRAME_INGEST_COLUMNS)))
    ok = rows.filter(F.col("status") == "ok").withColumn(
        "event_date", F.to_date(millis_to_timestamp(F.col("time"))))
    replace_table(ok, f"{out}/frames", "event_date")
    rows.filter(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")
    kept = spark.read.parquet(f"{out}/frames").select(*FRAME_INGEST_COLUMNS)
    held = spark.read.parquet(f"{out}/quarantine").select(*FRAME_INGEST_COLUMNS)
    return kept.unionByName(held)


def clean_frame_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, in-range frames, one per line."""
    return _once(fr.clean_frames(parsed_frames(spark, data_dir)).select(*FRAME_OUT))


def frames_to_history(spark: SparkSession, data_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Clean frames as unlabelled history rows, written in the history's
    layout so the descriptive and predictive jobs can read live data."""
    out = out_dir or run_folder(spark, "frames_to_history")
    fr.frames_as_history(clean_frame_rows(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def movement_by_daypart_frames(spark: SparkSession, data_dir: str, lo: float = 90,
                               hi: float = 120) -> DataFrame:
    """Human movement by part of day over live frames."""
    from fencepost.operators.history import movement_by_daypart
    rows = fr.frames_as_history(clean_frame_rows(spark, data_dir))
    return movement_by_daypart(rows, lo, hi)



# ------------------------------------------------------------ SQL statements
#
# The same results stated as plain SQL over the raw tables (DuckDB dialect),
# used by the tests as an independent statement of what each job returns.

_READINGS_CTE = r"""
split_lines AS (
  SELECT line_no, feed AS sensor_type, received_at, string_split(value, ',') AS p
  FROM (SELECT DISTINCT ON (line_no) * FROM reading_lines)
),
parsed AS (
  SELECT line_no, sensor_type, received_at, len(p) AS n_fields,
         CASE WHEN regexp_matches(p[1], '^[0-9]+\z') THEN TRY_CAST(p[1] AS BIGINT) END AS time_ms,
         NULLIF(p[2], '') AS device_id, NULLIF(p[3], '') AS region_id,
         NULLIF(p[4], '') AS raw_value
  FROM split_lines
),
readings AS (
  SELECT *,
         CASE WHEN time_ms BETWEEN -9223372036854775 AND 9223372036854775
              THEN make_timestamptz(time_ms * 1000) END AS event_time,
         regexp_replace(raw_value, '^[ \t\r\n]+|[ \t\r\n]+\z', '', 'g') AS trimmed
  FROM parsed
),
typed AS (
  SELECT *,
    regexp_matches(trimmed, '^[+-]?(?:[0-9](?:_?[0-9])*(?:\.(?:[0-9](?:_?[0-9])*)?)?|\.[0-9](?:_?[0-9])*)(?:[eE][+-]?[0-9]+)?\z') AS plain_number,
    regexp_matches(trimmed, '^[+-]?(?i:nan|inf|infinity)\z') AS special_number
  FROM readings
),
classified AS (
  SELECT *,
    CASE WHEN sensor_type <> 'fence' THEN
      CASE WHEN regexp_matches(lower(trimmed), '^[+-]?nan\z') THEN 'nan'::DOUBLE
           WHEN regexp_matches(lower(trimmed), '^[+]?inf(inity)?\z') THEN 'inf'::DOUBLE
           WHEN regexp_matches(lower(trimmed), '^-inf(inity)?\z') THEN '-inf'::DOUBLE
           WHEN plain_number THEN TRY_CAST(replace(trimmed, '_', '') AS DOUBLE) END
    END AS value,
    CASE WHEN sensor_type = 'fence' AND raw_value = 'True' THEN TRUE
         WHEN sensor_type = 'fence' AND raw_value = 'False' THEN FALSE END AS breach,
    CASE WHEN sensor_type = 'fence' THEN
           CASE WHEN raw_value IN ('True', 'False') THEN 'ok'
                WHEN raw_value IS NULL OR raw_value = 'None' THEN 'missing'
                ELSE 'corrupt' END
         ELSE
           CASE WHEN coalesce(plain_number OR special_number, FALSE) THEN 'ok'
                WHEN raw_value IS NULL OR raw_value = 'None' THEN 'missing'
                ELSE 'corrupt' END
    END AS status
  FROM typed
),
ingested AS (
  SELECT *,
    CASE WHEN n_fields < 4 THEN 'few_fields'
         WHEN time_ms IS NULL THEN 'no_time'
         WHEN status = 'missing' THEN 'missing_value'
         WHEN status = 'corrupt' THEN 'bad_value' END AS reason
  FROM classified
),
numeric_rows AS (
  SELECT line_no, sensor_type, time_ms, event_time, device_id, region_id, value
  FROM classified
  WHERE sensor_type IN ('microwave', 'pressure') AND status = 'ok'
),
fence_rows AS (
  SELECT line_no, sensor_type, time_ms, event_time, device_id, region_id, breach, status
  FROM classified WHERE sensor_type = 'fence'
),
finite_rows AS (
  SELECT * FROM numeric_rows
  WHERE event_time IS NOT NULL AND NOT isnan(value) AND NOT isinf(value)
)
"""

PARSED_READING_LINES_SQL = f"""WITH {_READINGS_CTE}
SELECT line_no, sensor_type, time_ms, event_time, device_id, region_id, raw_value FROM parsed
  JOIN (SELECT line_no, event_time FROM readings) USING (line_no)
"""

NUMERIC_READINGS_SQL = f"WITH {_READINGS_CTE} SELECT * FROM numeric_rows"

FENCE_STATUS_SQL = f"WITH {_READINGS_CTE} SELECT * FROM fence_rows"

UPSERTED_READINGS_SQL = f"""WITH {_READINGS_CTE}
SELECT line_no, sensor_type, event_time, device_id, region_id, value, breach
FROM ingested WHERE reason IS NULL
"""

READING_INGEST_SQL = f"""WITH {_READINGS_CTE}
SELECT line_no, sensor_type, received_at, time_ms, event_time, device_id, region_id,
       raw_value, value, breach, status, reason
FROM ingested
"""

ENCODED_READING_LINES_SQL = f"""WITH {_READINGS_CTE},
coded AS (
  SELECT line_no, sensor_type, time_ms, device_id, region_id,
         CASE WHEN isnan(value) THEN 'nan' WHEN value = 'inf'::DOUBLE THEN 'inf'
              WHEN value = '-inf'::DOUBLE THEN '-inf' ELSE printf('%.2f', value) END AS text
  FROM numeric_rows
  UNION ALL
  SELECT line_no, sensor_type, time_ms, device_id, region_id,
         CASE WHEN status = 'ok' THEN CASE WHEN breach THEN 'True' ELSE 'False' END
              WHEN status = 'missing' THEN 'None' ELSE '??' END
  FROM fence_rows
)
SELECT line_no, sensor_type, concat_ws(',', time_ms::VARCHAR, device_id, region_id, text) AS line
FROM coded
WHERE time_ms IS NOT NULL AND device_id IS NOT NULL AND region_id IS NOT NULL
"""

LATE_READINGS_SQL = f"""WITH {_READINGS_CTE}
SELECT line_no, sensor_type, device_id, event_time, received_at,
       (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS lateness_s
FROM ingested
WHERE event_time IS NOT NULL AND (epoch_us(received_at) - epoch_us(event_time)) / 1e6 > 10
"""

SENSOR_OUTAGES_SQL = f"""WITH {_READINGS_CTE},
stamps AS (
  SELECT sensor_type, region_id, device_id, event_time AS outage_start,
         lead(event_time) OVER (PARTITION BY sensor_type, region_id, device_id ORDER BY event_time) AS outage_end
  FROM ingested WHERE event_time IS NOT NULL AND device_id IS NOT NULL
),
spans AS (
  SELECT *, (epoch_us(coalesce(outage_end, (SELECT max(received_at) FROM reading_lines)))
             - epoch_us(outage_start)) / 1e6 AS silent_seconds
  FROM stamps
)
SELECT * FROM spans WHERE silent_seconds > 3600
"""

FEED_QUALITY_SQL = f"""WITH {_READINGS_CTE},
delivered AS (
  SELECT feed AS sensor_type, CAST(received_at AS DATE) AS day, count(*) AS delivered
  FROM reading_lines GROUP BY ALL
)
SELECT sensor_type, CAST(received_at AS DATE) AS day, any_value(d.delivered) AS delivered,
       count(*) AS distinct_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_ok,
       count(*) FILTER (WHERE reason = 'few_fields') AS n_few_fields,
       count(*) FILTER (WHERE reason = 'no_time') AS n_no_time,
       count(*) FILTER (WHERE reason = 'missing_value') AS n_missing,
       count(*) FILTER (WHERE reason = 'bad_value') AS n_bad,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 10000000) AS n_late
FROM ingested JOIN delivered d USING (sensor_type)
WHERE d.day = CAST(received_at AS DATE)
GROUP BY sensor_type, CAST(received_at AS DATE)
"""

DEVICE_PROFILE_SQL = f"""WITH {_READINGS_CTE}
SELECT sensor_type, device_id, count(value) AS n, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.5) AS p50,
       max(value) AS max, min(event_time) AS first_time, max(event_time) AS last_time
FROM finite_rows GROUP BY sensor_type, device_id
"""

READING_WINDOW_MEAN_SQL = f"""WITH {_READINGS_CTE}
SELECT make_timestamptz(CAST(floor(epoch_us(event_time) / 5000000) AS BIGINT) * 5000000)
         AS window_start,
       sensor_type, device_id, count(value) AS n, avg(value) AS mean
FROM finite_rows GROUP BY ALL
"""

FUSED_BY_REGION_SQL = f"""WITH {_READINGS_CTE}
SELECT make_timestamptz(CAST(floor(epoch_us(event_time) / 5000000) AS BIGINT) * 5000000)
         AS window_start,
       region_id,
       count(value) FILTER (WHERE sensor_type = 'microwave') AS mw_n,
       avg(value) FILTER (WHERE sensor_type = 'microwave') AS mw_mean,
       count(value) FILTER (WHERE sensor_type = 'pressure') AS pressure_n,
       avg(value) FILTER (WHERE sensor_type = 'pressure') AS pressure_mean
FROM finite_rows WHERE region_id IS NOT NULL GROUP BY ALL
"""

FENCE_WINDOWS_SQL = f"""WITH {_READINGS_CTE}
SELECT make_timestamptz(CAST(floor(epoch_us(event_time) / 5000000) AS BIGINT) * 5000000)
         AS window_start,
       region_id, count(*) AS n_lines,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'missing') AS n_missing,
       count(*) FILTER (WHERE status = 'corrupt') AS n_corrupt,
       count(*) FILTER (WHERE status = 'ok' AND breach) AS n_breach,
       count(DISTINCT device_id) FILTER (WHERE status = 'ok' AND breach) AS breach_beams,
       count(*) FILTER (WHERE status = 'ok' AND breach) > 0 AS breached
FROM fence_rows WHERE event_time IS NOT NULL AND region_id IS NOT NULL GROUP BY ALL
"""

_FRAMES_CTE = r"""
frame_text AS (
  SELECT line_no, received_at, regexp_replace(value, '\r\z', '') AS t
  FROM (SELECT DISTINCT ON (line_no) * FROM frame_lines)
),
frame_parts AS (
  SELECT line_no, received_at,
         regexp_matches(t, '^[0-9]*,[A-Za-z0-9_]*,[A-Za-z0-9_]*,[-+]?[0-9]*\.?[0-9]+,[A-Za-z0-9_]*,[A-Za-z0-9_]*,[-+]?[0-9]*\.?[0-9]+,[A-Za-z0-9_]*,[A-Za-z0-9_]*,[0-9]*\z') AS valid,
         string_split(t, ',') AS p
  FROM frame_text
),
frames AS (
  SELECT line_no, received_at, valid,
    CASE WHEN valid THEN TRY_CAST(NULLIF(p[1], '') AS BIGINT) END AS time,
    CASE WHEN valid THEN NULLIF(p[2], '') END AS mw_sensor_id,
    CASE WHEN valid THEN NULLIF(p[3], '') END AS mw_region_id,
    CASE WHEN valid THEN TRY_CAST(NULLIF(p[4], '') AS DOUBLE) END AS mw_value,
    CASE WHEN valid THEN NULLIF(p[5], '') END AS pressure_sensor_id,
    CASE WHEN valid THEN NULLIF(p[6], '') END AS pressure_sensor_region_id,
    CASE WHEN valid THEN TRY_CAST(NULLIF(p[7], '') AS DOUBLE) END AS pressure_value,
    CASE WHEN valid THEN NULLIF(p[8], '') END AS ir_fence_sensor_id,
    CASE WHEN valid THEN NULLIF(p[9], '') END AS ir_fence_region_id,
    CASE WHEN valid THEN TRY_CAST(NULLIF(p[10], '') AS BIGINT) END AS ir_fence_value
  FROM frame_parts
),
complete AS (
  SELECT * EXCLUDE (valid) FROM frames
  WHERE time IS NOT NULL AND mw_sensor_id IS NOT NULL AND mw_region_id IS NOT NULL
    AND mw_value IS NOT NULL AND pressure_sensor_id IS NOT NULL
    AND pressure_sensor_region_id IS NOT NULL AND pressure_value IS NOT NULL
    AND ir_fence_sensor_id IS NOT NULL AND ir_fence_region_id IS NOT NULL
    AND ir_fence_value IS NOT NULL
),
clean AS (
  SELECT * FROM complete
  WHERE mw_value BETWEEN 10 AND 300 AND pressure_value BETWEEN 40 AND 120
    AND ir_fence_value BETWEEN 0 AND 255
),
violations AS (
  SELECT line_no, time, mw_sensor_id, bound_column, side, value FROM (
    SELECT line_no, time, mw_sensor_id, 'mw_value' AS bound_column, 'low' AS side, mw_value AS value FROM frames WHERE mw_value < 10
    UNION ALL SELECT line_no, time, mw_sensor_id, 'mw_value', 'high', mw_value FROM frames WHERE mw_value > 300 AND NOT isnan(mw_value)
    UNION ALL SELECT line_no, time, mw_sensor_id, 'pressure_value', 'low', pressure_value FROM frames WHERE pressure_value < 40
    UNION ALL SELECT line_no, time, mw_sensor_id, 'pressure_value', 'high', pressure_value FROM frames WHERE pressure_value > 120 AND NOT isnan(pressure_value)
    UNION ALL SELECT line_no, time, mw_sensor_id, 'ir_fence_value', 'low', ir_fence_value::DOUBLE FROM frames WHERE ir_fence_value < 0
    UNION ALL SELECT line_no, time, mw_sensor_id, 'ir_fence_value', 'high', ir_fence_value::DOUBLE FROM frames WHERE ir_fence_value > 255
  )
)
"""

PARSED_FRAME_LINES_SQL = f"WITH {_FRAMES_CTE} SELECT * FROM frames"
COMPLETE_FRAMES_SQL = f"WITH {_FRAMES_CTE} SELECT * FROM complete"
DOPPLER_IN_RANGE_SQL = (
    f"WITH {_FRAMES_CTE} SELECT * EXCLUDE (valid) FROM frames WHERE mw_value BETWEEN 10 AND 300")
PRESSURE_IN_RANGE_SQL = (
    f"WITH {_FRAMES_CTE} SELECT * EXCLUDE (valid) FROM frames "
    "WHERE pressure_value BETWEEN 40 AND 120")
IR_LEVEL_IN_RANGE_SQL = (
    f"WITH {_FRAMES_CTE} SELECT * EXCLUDE (valid) FROM frames "
    "WHERE ir_fence_value BETWEEN 0 AND 255")
FRAME_VIOLATIONS_SQL = f"WITH {_FRAMES_CTE} SELECT * FROM violations"
VIOLATION_COUNTS_SQL = f"""WITH {_FRAMES_CTE}
SELECT mw_sensor_id, CAST(make_timestamptz(time * 1000) AS DATE) AS day, bound_column, side,
       count(*) AS n, min(value) AS min_value, max(value) AS max_value
FROM violations WHERE time IS NOT NULL AND mw_sensor_id IS NOT NULL GROUP BY ALL
"""
ENCODED_FRAME_LINES_SQL = f"""WITH {_FRAMES_CTE}
SELECT line_no, concat_ws(',', time::VARCHAR, mw_sensor_id, mw_region_id, printf('%.2f', mw_value),
       pressure_sensor_id, pressure_sensor_region_id, printf('%.2f', pressure_value),
       ir_fence_sensor_id, ir_fence_region_id, ir_fence_value::VARCHAR) AS line
FROM complete
"""
FRAME_INGEST_SQL = f"""WITH {_FRAMES_CTE}
SELECT f.* EXCLUDE (valid),
  CASE WHEN NOT valid THEN 'invalid'
       WHEN c.line_no IS NULL THEN 'incomplete'
       WHEN k.line_no IS NULL THEN 'out_of_range' ELSE 'ok' END AS status
FROM frames f LEFT JOIN (SELECT line_no FROM complete) c USING (line_no)
     LEFT JOIN (SELECT line_no FROM clean) k USING (line_no)
"""
CLEAN_FRAMES_SQL = f"WITH {_FRAMES_CTE} SELECT * FROM clean"
FRAMES_AS_HISTORY_SQL = f"""WITH {_FRAMES_CTE}
SELECT line_no AS record_id, strftime(make_timestamptz(time * 1000), '%H:%M:%S') AS time,
       mw_value AS doppler_frequency, pressure_value AS weight, ir_fence_value AS IR_Sensor,
       CAST(NULL AS INTEGER) AS label
FROM clean
"""
FRAME_MOVEMENT_BY_DAYPART_SQL = f"""WITH {_FRAMES_CTE},
hours AS (SELECT hour(make_timestamptz(time * 1000)) AS h FROM clean
          WHERE mw_value > 90 AND mw_value < 120)
SELECT CASE WHEN h < 12 THEN 'morning' WHEN h = 12 THEN 'noon'
            WHEN h < 16 THEN 'evening' ELSE 'night' END AS daypart,
       count(*) AS n
FROM hours GROUP BY 1 ORDER BY 1
"""

REPAIRED_READINGS_SQL = f"""WITH {_READINGS_CTE},
stats AS (
  SELECT line_no, sensor_type, device_id, time_ms, value,
         avg(value) OVER w AS m, count(value) OVER w AS k
  FROM finite_rows
  WINDOW w AS (PARTITION BY sensor_type, device_id ORDER BY time_ms, line_no
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT line_no, sensor_type, device_id, time_ms, value,
       CASE WHEN k >= 3 AND abs(value - 1 - m) > 2.5758293035489004::DOUBLE * 40 THEN m ELSE value END
         AS clean_value,
       k >= 3 AND abs(value - 1 - m) > 2.5758293035489004::DOUBLE * 40 AS repaired
FROM stats
"""

FENCE_BREACH_RUNS_SQL = f"""WITH {_READINGS_CTE},
hits AS (
  SELECT region_id, device_id,
         make_timestamptz(CAST(floor(epoch_us(event_time) / 5000000) AS BIGINT) * 5000000) AS ws
  FROM fence_rows
  WHERE status = 'ok' AND breach AND event_time IS NOT NULL AND region_id IS NOT NULL
),
w AS (SELECT region_id, ws, count(*) AS n FROM hits GROUP BY ALL),
r AS (
  SELECT *, CAST(floor(epoch_us(ws) / 5000000) AS BIGINT)
            - row_number() OVER (PARTITION BY region_id ORDER BY ws) AS ep
  FROM w
),
b AS (
  SELECT r.region_id, r.ep, count(DISTINCT h.device_id) AS n_beams
  FROM hits h JOIN r USING (region_id, ws) GROUP BY ALL
)
SELECT region_id, min(ws) AS start_time, max(ws) + INTERVAL 5 SECOND AS end_time,
       count(*) AS n_windows, CAST(sum(n) AS BIGINT) AS n_breach, any_value(b.n_beams) AS n_beams
FROM r JOIN b USING (region_id, ep)
GROUP BY region_id, ep
"""
