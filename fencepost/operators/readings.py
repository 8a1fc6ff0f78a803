"""Single-sensor feeds: microwave (Doppler), pressure and fence beams.

A feed line is ``time_ms,device_id,region_id,value`` with no header, quoting
or escaping.  Every operator here is row-wise (a projection or a filter), so
it runs on batch and streaming DataFrames alike and never shuffles; the jobs
drop delivered copies (same ``line_no``) only after filtering and projecting,
so the deduplicating shuffle carries as little as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencepost.functions.scalar import (
    digits_to_long,
    millis_to_timestamp,
    parse_float,
    with_once,
)

NUMERIC_FEEDS = ("microwave", "pressure")
FENCE_FEED = "fence"

READING_COLUMNS = ["line_no", "sensor_type", "time_ms", "event_time", "device_id",
                   "region_id"]


def _field(parts: Column, i: int) -> Column:
    return F.nullif(F.get(parts, i), F.lit(""))


def parse_readings(lines: DataFrame, sensor_type: str | Column | None = None) -> DataFrame:
    """Split feed lines into typed reading fields, keeping the raw text.

    The line is cut at every comma with no trimming; fields 1 to 4 are the
    time, device, region and raw value, later fields are ignored and missing
    or empty ones are NULL.  ``sensor_type`` defaults to the ``feed`` column.
    Adds ``n_fields`` (the number of comma-separated fields) for callers that
    quarantine short lines.
    """
    if sensor_type is None:
        stype = F.col("feed")
    elif isinstance(sensor_type, str):
        stype = F.lit(sensor_type)
    else:
        stype = sensor_type
    keep = [c for c in lines.columns if c in ("line_no", "received_at")]
    split = with_once(lines.select(*keep, "value", stype.alias("_stype")), "_parts",
                      F.split(F.col("value"), ",", -1))
    parts = F.col("_parts")
    time_ms = digits_to_long(F.get(parts, 0))
    return split.select(
        *keep,
        F.col("_stype").alias("sensor_type"),
        time_ms.alias("time_ms"),
        millis_to_timestamp(time_ms).alias("event_time"),
        _field(parts, 1).alias("device_id"),
        _field(parts, 2).alias("region_id"),
        _field(parts, 3).alias("raw_value"),
        F.size(parts).alias("n_fields"),
    )


def keep_numeric(readings: DataFrame) -> DataFrame:
    """Readings whose raw value parses as a number, with it as ``value``.

    NaN and the infinities count as numbers, as they do for Python's float().
    """
    parsed = with_once(readings, "value", parse_float(F.col("raw_value")))
    return parsed.filter(F.col("value").isNotNull())


def fence_status(raw: Column) -> Column:
    """``ok`` for the exact tokens True and False, ``missing`` for None or no
    value, ``corrupt`` for anything else (case and white space count)."""
    return (F.when(raw.isin("True", "False"), "ok")
            .when(raw.isNull() | (raw == "None") | (raw == ""), "missing")
            .otherwise("corrupt"))


def decode_fence(readings: DataFrame) -> DataFrame:
    """Add ``breach`` and ``status`` from the fence tokens.

    ``breach`` is NULL unless the status is ``ok``.
    """
    raw = F.col("raw_value")
    return (readings
            .withColumn("breach", F.when(raw == "True", True).when(raw == "False", False))
            .withColumn("status", fence_status(raw)))


def classify_readings(readings: DataFrame) -> DataFrame:
    """Type every reading of all three feeds and give unusable ones a reason.

    ``value`` is the number of a numeric feed, ``breach`` the fence flag and
    ``status`` ok, missing or corrupt.  ``reason`` is ``few_fields`` (under
    four fields), ``no_time``, ``missing_value`` or ``bad_value``; NULL marks a
    usable reading.
    """
    raw = F.col("raw_value")
    is_fence = F.col("sensor_type") == FENCE_FEED
    typed = with_once(readings, "value", F.when(~is_fence, parse_float(raw)))
    number_status = (F.when(F.col("value").isNotNull(), "ok")
                     .when(raw.isNull() | (raw == "None"), "missing")
                     .otherwise("corrupt"))
    status = F.when(is_fence, fence_status(raw)).otherwise(number_status)
    breach = F.when(is_fence & (raw == "True"), True).when(is_fence & (raw == "False"), False)
    reason = (F.when(F.col("n_fields") < 4, "few_fields")
              .when(F.col("time_ms").isNull(), "no_time")
              .when(F.col("status") == "missing", "missing_value")
              .when(F.col("status") == "corrupt", "bad_value"))
    return (typed
            .withColumn("breach", breach)
            .withColumn("status", status)
            .withColumn("reason", reason))


def tumble(readings: DataFrame, duration: str = "5 seconds", time_col: str = "event_time"
           ) -> DataFrame:
    """Add ``window_start``: the start of the epoch-aligned tumbling window of
    ``duration`` that holds each reading's event time."""
    return readings.withColumn("window_start", F.window(time_col, duration).start)


def union_feeds(*readings: DataFrame) -> DataFrame:
    """Bag union of reading feeds by column name; duplicates are kept."""
    out = readings[0]
    for other in readings[1:]:
        out = out.unionByName(other)
    return out


def encode_readings(readings: DataFrame) -> DataFrame:
    """Write readings back to the four-field wire format as ``line``.

    Numbers get two decimals (``nan``, ``inf`` and ``-inf`` for the special
    values); fence readings get True or False when ok, None when missing and
    ?? when corrupt.  Expects ``value`` for numeric feeds and ``status`` /
    ``breach`` for fence readings.
    """
    v = F.col("value")
    number = (F.when(F.isnan(v), "nan")
              .when(v == float("inf"), "inf")
              .when(v == float("-inf"), "-inf")
              .otherwise(F.format_string("%.2f", v)))
    token = (F.when(F.col("status") == "ok",
                    F.when(F.col("breach"), "True").otherwise("False"))
             .when(F.col("status") == "missing", "None")
             .otherwise("??"))
    text = F.when(F.col("sensor_type") == FENCE_FEED, token).otherwise(number)
    return readings.withColumn(
        "line", F.concat_ws(",", F.col("time_ms").cast("string"), F.col("device_id"),
                            F.col("region_id"), text))
