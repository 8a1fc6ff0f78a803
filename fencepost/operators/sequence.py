"""Ordered numbering and trailing windows that stay balanced under skew.

A plain ``row_number().over(Window.partitionBy(device))`` puts every row of a
device in one task, and one camera or sensor may send a third of all rows.
Here a group is first cut into time chunks (an hour, a day): each chunk is
numbered on its own, and a chunk's offset is the running total of the row
counts of the group's earlier chunks, computed on the small table of chunk
counts.  Trailing windows ("the previous n rows") then work on fixed-size
blocks of those numbers, each block carrying a copy of the last n rows of
the block before it, so no task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_within(df: DataFrame, keys: list[str], order: list[Column], chunk: Column,
                  out: str = "seq") -> DataFrame:
    """Number the rows of each ``keys`` group from 1 in ``order``.

    ``chunk`` must be monotone in ``order`` (for example the hour of the
    ordering time, with NULL sorting where NULL times sort).  The numbering is
    exactly ``row_number()`` over the whole group.
    """
    chunked = df.withColumn("_chunk", chunk)
    counts = chunked.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(F.col("_chunk").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    o = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys],
                       F.col("_chunk").alias("_o_chunk"), "_offset")
    cond = F.col("_chunk").eqNullSafe(F.col("_o_chunk"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    return (chunked.join(o, cond)
            .drop(*[f"_o_{k}" for k in keys], "_o_chunk")
            .withColumn(out, (F.row_number().over(within) + F.col("_offset")).cast("bigint"))
            .drop("_chunk", "_offset"))


def trailing_stats(df: DataFrame, keys: list[str], seq: str, value: str, n: int,
                   block: int = 100_000) -> DataFrame:
    """Add ``prev_mean`` and ``prev_count``: mean and count of the up to ``n``
    rows just before each row (by ``seq``) in its ``keys`` group.

    Rows are cut into blocks of ``block`` numbers; the last ``n`` rows of each
    block are copied into the next one as context, so each block's window is
    complete and no group is ever held whole by one task.
    """
    if block <= n:
        raise ValueError("block must be larger than n")
    s = F.col(seq)
    home = F.floor((s - 1) / block)
    copies = F.array_compact(F.array(
        F.struct(home.alias("b"), F.lit(False).alias("ctx")),
        F.when((s - 1) % block >= block - n,
               F.struct((home + 1).alias("b"), F.lit(True).alias("ctx")))))
    w = Window.partitionBy(*keys, "_block").orderBy(seq).rowsBetween(-n, -1)
    placed = (df.withColumn("_copy", F.explode(copies))
              .withColumn("_block", F.col("_copy.b")).withColumn("_ctx", F.col("_copy.ctx"))
              .drop("_copy"))
    return (placed
            .withColumn("prev_mean", F.avg(value).over(w))
            .withColumn("prev_count", F.count(value).over(w))
            .filter(~F.col("_ctx")).drop("_block", "_ctx"))
