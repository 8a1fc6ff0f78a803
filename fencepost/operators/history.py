"""The labelled sensor history: typing, time of day and the movement band.

The history is an export with a clock time (no date), the three sensor
readings and an intrusion label.  Human movement is a Doppler frequency
strictly inside 90..120; the counts by part of day are the descriptive job's
headline answer and only those few rows ever reach the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fencepost.functions.scalar import clock_hour, daypart, nan_to_null

FEATURES = ["doppler_frequency", "weight", "IR_Sensor"]
NUMERIC_COLUMNS = ["doppler_frequency", "weight", "IR_Sensor", "label"]
HUMAN_BAND = (90.0, 120.0)


def type_history(history: DataFrame) -> DataFrame:
    """NaN features become NULL; add the clock ``hour`` and ``usable``.

    A row is usable for modelling when its label is 0 or 1 and all three
    features are present.
    """
    out = history
    for c in ("doppler_frequency", "weight"):
        out = out.withColumn(c, nan_to_null(F.col(c)))
    usable = F.col("label").isin(0, 1)
    for c in FEATURES:
        usable = usable & F.col(c).isNotNull()
    return (out.withColumn("hour", clock_hour(F.col("time")))
            .withColumn("usable", F.coalesce(usable, F.lit(False))))


def usable_rows(history: DataFrame) -> DataFrame:
    """Rows usable for modelling: label 0 or 1 and all three features present
    and not NaN."""
    cond = F.col("label").isin(0, 1)
    for c in FEATURES:
        cond = cond & nan_to_null(F.col(c)).isNotNull()
    return history.filter(cond)


def with_daypart(history: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``hour`` and ``daypart`` (morning, noon, evening, night)."""
    hour = clock_hour(F.col(time_col))
    return history.withColumn("hour", hour).withColumn("daypart", daypart(F.col("hour")))


def movement_band(df: DataFrame, lo: float = HUMAN_BAND[0], hi: float = HUMAN_BAND[1],
                  col: str = "doppler_frequency") -> DataFrame:
    """Rows with ``lo < col < hi``, strict at both ends; NULL and NaN drop out."""
    c = F.col(col)
    return df.filter((c > lo) & (c < hi) & ~F.isnan(c))


def movement_by_daypart(df: DataFrame, lo: float = HUMAN_BAND[0],
                        hi: float = HUMAN_BAND[1]) -> DataFrame:
    """Movement readings per part of day, sorted by daypart; empty parts absent."""
    return (with_daypart(movement_band(df, lo, hi))
            .filter(F.col("daypart").isNotNull())
            .groupBy("daypart").agg(F.count("doppler_frequency").alias("n"))
            .orderBy("daypart"))


def movement_rule(df: DataFrame, lo: float = HUMAN_BAND[0], hi: float = HUMAN_BAND[1],
                  col: str = "doppler_frequency") -> DataFrame:
    """Predict intrusion (1) for readings inside the movement band, else 0."""
    c = F.col(col)
    return df.withColumn("prediction", F.when((c > lo) & (c < hi), 1).otherwise(0))
