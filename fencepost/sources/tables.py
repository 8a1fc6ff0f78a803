"""Readers for the raw perimeter tables.

Every table is stored raw, as the jobs receive it: feeds may deliver a line
twice (an exact copy under the same key), so each reader here can return one
row per key.  Copies are exact, so which copy survives does not matter; the
deduplication is a hash aggregate on the projected row, partially applied
before the shuffle.  Callers that need only a few columns select them before the
deduplication so that the shuffle carries as little as possible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schemas of the raw tables.  Reading with a declared schema keeps
# the history's clock time a string and never lets a reader infer types.
READING_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

FRAME_LINES_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

SENSOR_HISTORY_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("time", T.StringType()),
    T.StructField("doppler_frequency", T.DoubleType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("IR_Sensor", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

IMAGE_SCHEMA = T.StructType([
    T.StructField("origin", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("nChannels", T.IntegerType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])

CAMERA_FRAMES_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("camera_id", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("image", IMAGE_SCHEMA),
])

FACE_DETECTIONS_SCHEMA = T.StructType([
    T.StructField("image_id", T.StringType()),
    T.StructField("face_idx", T.IntegerType()),
    T.StructField("top", T.IntegerType()),
    T.StructField("right", T.IntegerType()),
    T.StructField("bottom", T.IntegerType()),
    T.StructField("left", T.IntegerType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])

GALLERY_SCHEMA = T.StructType([
    T.StructField("gallery_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
])

ENROLMENT_SCHEMA = T.StructType([
    T.StructField("enrol_id", T.LongType()),
    T.StructField("photo_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

SCHEMAS = {
    "reading_lines": READING_LINES_SCHEMA,
    "frame_lines": FRAME_LINES_SCHEMA,
    "sensor_history": SENSOR_HISTORY_SCHEMA,
    "camera_frames": CAMERA_FRAMES_SCHEMA,
    "face_detections": FACE_DETECTIONS_SCHEMA,
    "gallery": GALLERY_SCHEMA,
    "enrolment": ENROLMENT_SCHEMA,
}

# The key under which each raw table's copies are equal.
KEYS = {
    "reading_lines": ["line_no"],
    "frame_lines": ["line_no"],
    "sensor_history": ["record_id"],
    "camera_frames": ["image_id"],
    "face_detections": ["image_id", "face_idx"],
    "gallery": ["gallery_id"],
    "enrolment": ["enrol_id"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Feed and camera times are UTC, and the jobs' days, hours and clock times
    are UTC days, hours and clock times; Spark derives those from the session
    time zone, so every raw-table read makes sure it is UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table as stored, with its declared schema."""
    use_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def drop_copies(df: DataFrame, key: list[str]) -> DataFrame:
    """Drop delivered copies: one row per ``key``.

    Copies are exact (every column equal; a table promise), and so are the
    columns derived from them, so a distinct over the projected row removes
    them.  Spark runs that as a hash aggregate with partial aggregation
    before the shuffle; dropping duplicates on the key alone would carry the
    other columns in ``first()`` buffers, which forces a sort-based aggregate
    whenever one of them is a string.  The key must be among the columns.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} must be kept to drop copies")
    return df.distinct()


def one_per_key(df: DataFrame, name: str) -> DataFrame:
    """Drop delivered copies: one row per key of table ``name``."""
    return drop_copies(df, KEYS[name])


def read_distinct(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table with one row per key."""
    return one_per_key(read_table(spark, data_dir, name), name)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, **options: str) -> DataFrame:
    """Read a CSV export with a header.

    With a schema the types are declared (the history's ``time`` stays text);
    without one they are inferred, which costs an extra pass over the file.
    Plain CSV reads an empty field as NULL; an export that marks NULL with a
    token passes it as ``nullValue``.  Other reader ``options`` pass through.
    """
    reader = spark.read.option("header", header).options(**options)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
