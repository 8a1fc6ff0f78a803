"""How far the values of many samples lie from those of a reference sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Value ranges of about equal size in which running counts are taken.
RANGES = 256


def value_range(bounds: list[float]) -> Column:
    """Which of the ranges between ``bounds`` a ``value`` lies in."""
    return F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col("value"))) if bounds else F.lit(0)


def totals_below(rows: DataFrame, keys: list[str], count: str) -> DataFrame:
    """For each of ``keys`` and ``part``: the sum of ``count`` over lower parts, and over all parts."""
    whole = Window.partitionBy(*keys)
    lower = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy(*keys, "part").agg(F.sum(count).alias("_n")).select(
        *keys, "part", F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias(f"{count}_below"),
        F.sum("_n").over(whole).alias(f"{count}_all"))


def largest_difference(samples: DataFrame, reference: DataFrame, ranges: int = RANGES) -> DataFrame:
    """``sample, feature, drift``: the largest distance between two distribution functions.

    ``samples`` has ``sample, feature, value`` and ``reference`` has ``feature,
    value``.  Over all numbers x, the share of reference values up to x is
    compared with the sample's share (the Kolmogorov-Smirnov statistic).  It is
    largest at a value of the sample or just below one, so only these are
    looked at.  Equal values are counted first, and running counts are taken
    within value ranges that hold about as many reference values each; no task
    sorts a whole feature.  Features without reference values have no row.
    """
    bounds = {row["feature"]: sorted(set(row["bounds"])) for row in reference.groupBy("feature").agg(
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)], 10 * ranges).alias("bounds")).collect()}
    part = F.coalesce(*[F.when(F.col("feature") == name, value_range(b)) for name, b in bounds.items()], F.lit(0))
    known = reference.groupBy("feature", "value").agg(F.count("*").alias("ref"))
    seen = samples.groupBy("sample", "feature", "value").agg(F.count("*").alias("n"))
    none = F.lit(None).cast(seen.schema["sample"].dataType)
    # One row for each value, with the samples that hold it.
    values = (known.select("feature", "value", "ref", none.alias("sample"), F.lit(None).cast("long").alias("n"))
              .unionByName(seen.withColumn("ref", F.lit(0).cast("long")))
              .groupBy("feature", "value").agg(
                  F.sum("ref").alias("ref"), F.collect_list(F.when(F.col("n").isNotNull(), F.struct("sample", "n"))).alias("held"))
              .withColumn("part", part))
    up_to = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = (values.withColumn("ref_up_to", F.sum("ref").over(up_to)).join(totals_below(values, ["feature"], "ref"), ["feature", "part"])
              .where("ref_all > 0")
              .select("feature", "part", "value", F.inline("held"), "ref",
                      (F.col("ref_up_to") + F.col("ref_below")).alias("ref_up_to"), "ref_all"))
    up_to = Window.partitionBy("sample", "feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    keys = ["sample", "feature", "part"]
    placed = placed.withColumn("n_up_to", F.sum("n").over(up_to)).join(totals_below(placed, keys[:2], "n"), keys)
    n_up_to = F.col("n_up_to") + F.col("n_below")

    def apart(ref: Column, n: Column) -> Column:
        return F.abs(ref / F.col("ref_all") - n / F.col("n_all"))

    at, below = apart(F.col("ref_up_to"), n_up_to), apart(F.col("ref_up_to") - F.col("ref"), n_up_to - F.col("n"))
    return placed.groupBy("sample", "feature").agg(F.max(F.greatest(at, below)).alias("drift"))
