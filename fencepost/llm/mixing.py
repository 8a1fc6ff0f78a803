"""Mix the sources of a corpus to target weights, in an order that changes over training.

Each source gets a number of words to train on, by its weight.  Its documents
are read in a shuffled order, and again from the start if the target is larger
than the source.  A source's weight may grow or fall during training: the
integral of its schedule says which share of its target is due at any time, and
the inverse gives every document its time.  Sorted by these times, documents
follow the curriculum.

Only column functions are used.  Sources are cut into slices by a hash, and
running totals are taken within slices, so a source of any size is shared among
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencepost.llm.texts import WORD, read_documents
from fencepost.session import run_folder

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Weight at the start and at the end of training, for sources of each of the
#: above: the heaviest lead, the lightest come late.
SCHEDULES = ((3.0, 1.0), (1.0, 1.0), (1.0, 3.0))
#: Words to train on, as a multiple of the corpus.
AMOUNT = 1.5
#: No document is read more often than this.
MOST_READS = 2
#: A source of a billion documents has about a million in each slice.
SLICE_BITS = 10


def chosen(values: tuple, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int") + 1)


def fill_rate(sources: DataFrame, amount: float) -> float:
    """Words for each unit of weight, so that targets add up to ``amount`` times the corpus.

    Sources whose share would exceed ``MOST_READS`` times their size stop there,
    and the rest is shared anew among the others, until none is above.
    """
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    total, rate = total or 0, 0.0
    full, open_weights = 0, weights
    while open_weights:
        higher = (amount * total - MOST_READS * full) / open_weights
        if higher <= rate:
            return rate
        rate = higher
        below = F.col("source_size") * MOST_READS <= F.col("weight") * rate
        full, open_weights = sources.agg(F.coalesce(F.sum(F.when(below, F.col("source_size"))), F.lit(0)),
                                         F.sum(F.when(~below, F.col("weight")))).first()
    return float("inf")


def source_targets(slices: DataFrame, amount: float) -> DataFrame:
    """``source, source_size, target, early, late`` of every source of ``slices``."""
    order = F.col("source").asc_nulls_last()
    folder = run_folder(slices.sparkSession, "mixed-sources")
    (slices.groupBy("source").agg(F.sum("words").alias("source_size")).repartitionByRange(order)
     .withColumn("part", F.spark_partition_id()).write.parquet(folder))
    sources = slices.sparkSession.read.parquet(folder)
    # Names are numbered part by part, after the number of those in earlier parts.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sources.groupBy("part").agg(F.count("*").alias("names")).select(
        "part", F.coalesce(F.sum("names").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1 + F.col("before")
    sources = sources.join(parts, "part").withColumn("kind", place % len(WEIGHTS)).select(
        "source", "source_size", chosen(WEIGHTS, F.col("kind")).alias("weight"),
        chosen(tuple(s[0] for s in SCHEDULES), F.col("kind")).alias("early"),
        chosen(tuple(s[1] for s in SCHEDULES), F.col("kind")).alias("late"))
    rate = F.lit(fill_rate(sources, amount))
    target = F.least(F.col("weight") * rate, F.col("source_size") * F.lit(float(MOST_READS)))
    return sources.select("source", "source_size", target.alias("target"), "early", "late")


def due_time(share: Column, early: Column, late: Column) -> Column:
    """When (0 to 1) a source whose weight goes evenly from ``early`` to ``late`` has had ``share`` of its words."""
    return F.coalesce(F.try_divide(share * (early + late), early + F.sqrt(early * early + (late * late - early * early) * share)),
                      F.lit(0.0))


def mix(docs: DataFrame, amount: float = AMOUNT, carried: list[str] | None = None) -> DataFrame:
    """``document, size, source_size, target, taken, reads`` for each row of ``docs``.

    ``document`` holds the row as it came, or its ``carried`` columns alone, and
    ``size`` its number of words.
    ``taken`` words of it are trained on, repeats counted.  ``reads`` has the
    ``time`` and the ``words`` of each reading; where a source's target ends
    within a document, only its first words are read.  A missing text has no
    words, and a document without words is never read.  Documents without a
    source form one, the last by name.  Equal rows are told apart by nothing:
    one of them may be read more often than another.
    """
    text = F.col("text").cast("string")
    sized = docs.select(
        F.struct(*[docs[name] for name in carried or docs.columns]).alias("document"), F.col("source").alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("draw")).withColumn("slice", F.shiftright("draw", 64 - SLICE_BITS))
    folder = run_folder(docs.sparkSession, "source-slices")
    sized.groupBy("source", "slice").agg(F.sum("size").alias("words")).write.parquet(folder)
    slices = docs.sparkSession.read.parquet(folder)

    targets = source_targets(slices, amount)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(F.col("source").alias("named"), F.col("slice").alias("cut"),
                           F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("slice_start"))
    starts = starts.join(targets, F.col("named").eqNullSafe(F.col("source"))).drop("source")
    placed = sized.join(starts, F.col("source").eqNullSafe(F.col("named")) & (F.col("slice") == F.col("cut")))

    running = Window.partitionBy("source", "slice").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("slice_start") + F.sum("size").over(running) - F.col("size")

    def reading(turn: Column) -> Column:
        begin = F.col("start") + turn * F.col("source_size")
        words = F.greatest(F.least("size", F.round("target").cast("long") - begin), F.lit(0))
        time = due_time(F.least(F.try_divide(begin, F.col("target")), F.lit(1.0)), F.col("early"), F.col("late"))
        return F.struct(time.alias("time"), words.alias("words"))

    reads = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MOST_READS - 1)), reading), lambda r: r.words > 0)
    taken = F.aggregate("reads", F.lit(0).cast("long"), lambda total, r: total + r.words)
    return (placed.withColumn("start", start).withColumn("reads", reads)
            .select("document", "size", "source_size", "target", taken.alias("taken"), "reads"))


def training_order(docs: DataFrame, amount: float = AMOUNT) -> DataFrame:
    """``time, words, document``: a row for each reading of a document, sorted by time."""
    return (mix(docs, amount).select("document", F.inline("reads"))
            .select("time", "words", "document").orderBy("time"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix takes, in the order in which documents are first read."""
    return (mix(read_documents(spark, data_dir), carried=["doc_id"])
            .select("document.doc_id", "size", "source_size", "target", "taken", F.col("reads.time").alias("times"))
            .orderBy(F.get("times", F.lit(0)).asc_nulls_last(), "doc_id"))
