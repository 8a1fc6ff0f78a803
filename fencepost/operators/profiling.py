"""Column profiles of a table: types, counts, statistics, correlation, bins.

Each profile is one or two aggregation passes over the table, with partial
aggregation before the shuffle, and returns a small result (one row per
column, column pair or bin).  NaN counts as missing throughout, so it never
turns a mean into NaN.  The per-column results of one pass are unpivoted with
``stack`` rather than computed in a loop of separate jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fencepost.functions.scalar import nan_to_null
from fencepost.session import cut_lineage


def _clean(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[nan_to_null(F.col(c)).alias(c) for c in cols])


def column_info(df: DataFrame) -> DataFrame:
    """Position, type name and count of non-NULL, non-NaN values per column.

    A stream has no fixed row count, so for one only the schema is reported
    (counts NULL).
    """
    fields = df.schema.fields
    if df.isStreaming:
        rows = [(i + 1, f.name, f.dataType.simpleString(), None, None)
                for i, f in enumerate(fields)]
        return df.sparkSession.createDataFrame(
            rows, "position int, column_name string, data_type string, non_null bigint, "
                  "total_rows bigint")
    counts = []
    for f in fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = nan_to_null(c)
        counts.append(F.count(c).alias(f"n{len(counts)}"))
    agg = df.agg(F.count(F.lit(1)).alias("total_rows"), *counts)
    rows = ", ".join(
        f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', n{i}"
        for i, f in enumerate(fields))
    return agg.selectExpr(
        f"stack({len(fields)}, {rows}) AS (position, column_name, data_type, non_null)",
        "total_rows").select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("non_null").cast("bigint"), "total_rows")


def _stats_exprs(c: str, i: int, quartiles: Column) -> list[Column]:
    x = F.col(c)
    return [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
            quartiles.alias(f"q{i}"), F.max(x).alias(f"max{i}")]


def _describe(df: DataFrame, cols: list[str], quartile_fn) -> DataFrame:
    clean = _clean(df, cols)
    exprs = []
    for i, c in enumerate(cols):
        exprs += _stats_exprs(c, i, quartile_fn(F.col(c)))
    agg = clean.agg(*exprs)
    rows = ", ".join(
        f"'{c}', n{i}, mean{i}, std{i}, CAST(min{i} AS DOUBLE), q{i}[0], q{i}[1], q{i}[2], "
        f"CAST(max{i} AS DOUBLE)" for i, c in enumerate(cols))
    return agg.selectExpr(
        f"stack({len(cols)}, {rows}) AS (column_name, n, mean, std, min, p25, p50, p75, max)")


def describe_exact(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, mean, sample std, min, exact interpolated quartiles and max per column.

    ``percentile`` keeps one count per distinct value in its buffers, which
    suits sensor readings with two decimals and small integer columns.
    """
    return _describe(df, cols, lambda c: F.percentile(c.cast("double"), [0.25, 0.5, 0.75]))


def summary_approx(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_exact` with sketch quartiles (rank error <= n / accuracy)."""
    return _describe(df, cols, lambda c: F.percentile_approx(
        c.cast("double"), [0.25, 0.5, 0.75], accuracy))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r and pair count for every ordered pair of columns.

    Each pair uses the rows where both values are present (pairwise complete);
    r is NULL with fewer than two such rows or a constant column among them.
    One aggregation computes every unordered pair; the rest are mirrored.
    """
    clean = _clean(df, cols)
    exprs = []
    pairs = []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            k = len(pairs)
            pairs.append((a, b, k))
            y, x = F.col(b), F.col(a)
            exprs += [F.regr_count(y, x).alias(f"n{k}"), F.regr_sxx(y, x).alias(f"sxx{k}"),
                      F.regr_syy(y, x).alias(f"syy{k}"), F.regr_sxy(y, x).alias(f"sxy{k}")]
    agg = clean.agg(*exprs)
    rows = []
    for a, b, k in pairs:
        if a == b:
            r = f"CASE WHEN n{k} >= 2 AND sxx{k} > 0 THEN 1.0D END"
        else:
            r = (f"CASE WHEN n{k} >= 2 AND sxx{k} > 0 AND syy{k} > 0 "
                 f"THEN sxy{k} / sqrt(sxx{k} * syy{k}) END")
        rows.append(f"'{a}', '{b}', {r}, n{k}")
        if a != b:
            rows.append(f"'{b}', '{a}', {r}, n{k}")
    return agg.selectExpr(f"stack({len(rows)}, {', '.join(rows)}) AS (col_x, col_y, r, n)")


def bin_edges(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``lo_i`` and ``hi_i`` (minimum and maximum) of every column."""
    clean = _clean(df, cols)
    exprs = []
    for i, c in enumerate(cols):
        exprs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    return clean.agg(*exprs)


def _bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    w = (hi - lo) / bins
    k = F.floor((x - lo) / w) + 1
    return F.when(x.isNull(), None).when(hi == lo, 1).otherwise(
        F.least(F.greatest(k, F.lit(1)), F.lit(bins))).cast("int")


def binned(df: DataFrame, cols: list[str], bins: int = 10,
           edges: DataFrame | None = None) -> DataFrame:
    """The columns replaced by their equal-width bin numbers 1..bins.

    The edges are one row (a global min/max), joined to every row by a
    broadcast of that single row.
    """
    edges = bin_edges(df, cols) if edges is None else edges
    clean = _clean(df, cols)
    joined = clean.crossJoin(F.broadcast(edges))
    return joined.select(*[
        _bin(F.col(c), F.col(f"lo{i}"), F.col(f"hi{i}"), bins).alias(c)
        for i, c in enumerate(cols)])


def histogram(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram of each column: every bin, counts possibly 0.

    A constant column has one bin holding all values; an empty column none.
    """
    edges = cut_lineage(bin_edges(df, cols))
    b = binned(df, cols, bins, edges)
    items = ", ".join(f"'{c}', `{c}`" for c in cols)
    counts = (b.selectExpr(f"stack({len(cols)}, {items}) AS (column_name, bin)")
              .filter(F.col("bin").isNotNull())
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    rows = ", ".join(f"'{c}', CAST(lo{i} AS DOUBLE), CAST(hi{i} AS DOUBLE)"
                     for i, c in enumerate(cols))
    grid = (edges.selectExpr(f"stack({len(cols)}, {rows}) AS (column_name, lo, hi)")
            .filter(F.col("lo").isNotNull())
            .withColumn("bin", F.explode(
                F.when(F.col("lo") == F.col("hi"), F.array(F.lit(1)))
                .otherwise(F.sequence(F.lit(1), F.lit(bins)))))
            .withColumn("w", (F.col("hi") - F.col("lo")) / bins))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n")))


def pair_density(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """Two-dimensional bin counts for each column pair (col_x before col_y).

    Bins are each column's own histogram bins; only rows with both values
    count, and only non-empty cells appear.
    """
    b = binned(df, cols, bins)
    items = []
    for i, a in enumerate(cols):
        for c in cols[i + 1:]:
            items.append(f"'{a}', '{c}', `{a}`, `{c}`")
    pairs = b.selectExpr(
        f"stack({len(items)}, {', '.join(items)}) AS (col_x, col_y, bin_x, bin_y)")
    return (pairs.filter(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
            .groupBy("col_x", "col_y", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("n")))
