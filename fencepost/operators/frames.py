"""The consolidated three-sensor feed.

A frame line holds one time and a (device, region, value) triple for each of
the microwave, pressure and IR-fence sensors, ten comma-separated fields in
all.  Parsing validates the whole line once with one anchored pattern and
splits it once; bounds are one shared table used by the range filters, the
violation listing and the ingest status.  All operators are row-wise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencepost.functions.scalar import millis_to_timestamp, with_once

FRAME_COLUMNS = [
    "time", "mw_sensor_id", "mw_region_id", "mw_value",
    "pressure_sensor_id", "pressure_sensor_region_id", "pressure_value",
    "ir_fence_sensor_id", "ir_fence_region_id", "ir_fence_value",
]
_TYPES = ["bigint", "string", "string", "double", "string", "string", "double",
          "string", "string", "bigint"]

# Frame grammar: exactly ten fields, no spaces.  Time and IR level are digits;
# ids are ASCII letters, digits or underscores; the two readings are an
# optional sign, optional digits, an optional point, then at least one digit.
_ID = "[A-Za-z0-9_]*"
_NUM = r"[-+]?[0-9]*\.?[0-9]+"
FRAME_PATTERN = (
    rf"^[0-9]*,{_ID},{_ID},{_NUM},{_ID},{_ID},{_NUM},{_ID},{_ID},[0-9]*\z"
)

# Inclusive valid ranges of the three readings: (column, low, high).
DEFAULT_BOUNDS = (
    ("mw_value", 10.0, 300.0),
    ("pressure_value", 40.0, 120.0),
    ("ir_fence_value", 0.0, 255.0),
)


def parse_frames(lines: DataFrame) -> DataFrame:
    """Parse frame lines into ten typed columns plus ``valid``.

    One trailing carriage return is dropped first.  A line that breaks the
    grammar gives NULL in all ten columns; an empty field, or an integer too
    large for BIGINT, gives NULL in its column.
    """
    value = F.col("value")
    text = F.when(value.endswith("\r"), F.expr("substring(value, 1, length(value) - 1)")
                  ).otherwise(value)
    # One validation and one split per line (NULL for an invalid line),
    # evaluated once however many fields and filters read it.
    keep = [c for c in lines.columns if c in ("line_no", "received_at")]
    parsed = with_once(lines.select(*keep, "value"), "_parts",
                       F.when(text.rlike(FRAME_PATTERN), F.split(text, ",", -1)))
    parts = F.col("_parts")
    cols = []
    for i, (name, typ) in enumerate(zip(FRAME_COLUMNS, _TYPES)):
        field = F.nullif(F.get(parts, i), F.lit(""))
        if typ != "string":
            field = field.try_cast(typ)
        cols.append(field.alias(name))
    return parsed.select(*keep, parts.isNotNull().alias("valid"), *cols)


def drop_incomplete(frames: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Frames with a value in every one of ``cols`` (default: the ten fields)."""
    return frames.na.drop(how="any", subset=cols or FRAME_COLUMNS)


def in_range(col: str, lo: float, hi: float) -> Column:
    """``lo <= col <= hi`` compared as numbers; NULL and NaN are out."""
    c = F.col(col).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (c >= lo) & (c <= hi)


def doppler_bounds(frames: DataFrame, lo: float = 10, hi: float = 300) -> DataFrame:
    return frames.filter(in_range("mw_value", lo, hi))


def pressure_bounds(frames: DataFrame, lo: float = 40, hi: float = 120) -> DataFrame:
    return frames.filter(in_range("pressure_value", lo, hi))


def ir_bounds(frames: DataFrame, lo: float = 0, hi: float = 255) -> DataFrame:
    return frames.filter(in_range("ir_fence_value", lo, hi))


def all_in_range(bounds=DEFAULT_BOUNDS) -> Column:
    cond = F.lit(True)
    for col, lo, hi in bounds:
        cond = cond & in_range(col, lo, hi)
    return cond


def violation_structs(bounds=DEFAULT_BOUNDS) -> Column:
    """Array of (bound_column, side, value) for every rule a frame breaks."""
    items = []
    for col, lo, hi in bounds:
        v = F.col(col).cast("double")
        for side, broken in (("low", v < lo), ("high", v > hi)):
            items.append(F.when(broken & ~F.isnan(v), F.struct(
                F.lit(col).alias("bound_column"), F.lit(side).alias("side"),
                v.alias("value"))))
    return F.array_compact(F.array(*items))


def bound_violations(frames: DataFrame, keep: list[str], bounds=DEFAULT_BOUNDS) -> DataFrame:
    """One row per frame and broken rule: ``keep`` columns plus bound_column,
    side and the offending value.  NULL and NaN break no rule."""
    return (frames.select(*keep, F.explode(violation_structs(bounds)).alias("v"))
            .select(*keep, "v.bound_column", "v.side", "v.value"))


def frame_status(bounds=DEFAULT_BOUNDS) -> Column:
    """invalid, incomplete, out_of_range or ok, in that order of precedence."""
    complete = F.lit(True)
    for c in FRAME_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return (F.when(~F.col("valid"), "invalid")
            .when(~complete, "incomplete")
            .when(~all_in_range(bounds), "out_of_range")
            .otherwise("ok"))


def clean_frames(frames: DataFrame, bounds=DEFAULT_BOUNDS) -> DataFrame:
    """Complete frames whose three readings are all within bounds."""
    return drop_incomplete(frames).filter(all_in_range(bounds))


def encode_frames(frames: DataFrame) -> DataFrame:
    """Write complete frames back to the ten-field wire format as ``line``."""
    fields = []
    for name, typ in zip(FRAME_COLUMNS, _TYPES):
        c = F.col(name)
        if typ == "double":
            fields.append(F.format_string("%.2f", c))
        else:
            fields.append(c.cast("string"))
    return frames.withColumn("line", F.concat_ws(",", *fields))


def time_of_day(millis: Column) -> Column:
    """UTC clock time ``HH:MM:SS`` of an epoch-millisecond stamp."""
    return F.date_format(millis_to_timestamp(millis), "HH:mm:ss")


def frames_as_history(frames: DataFrame, *more: str) -> DataFrame:
    """Clean frames in the labelled history's layout, with no label, and with the columns ``more``."""
    return frames.select(
        *more,
        F.col("line_no").alias("record_id"),
        time_of_day(F.col("time")).alias("time"),
        F.col("mw_value").alias("doppler_frequency"),
        F.col("pressure_value").alias("weight"),
        F.col("ir_fence_value").alias("IR_Sensor"),
        F.lit(None).cast("int").alias("label"),
    )
