"""Benchmark items that leaked into documents, in DataFrame expressions alone.

Short test items are looked for inside long documents, so the measure is
containment: the share of an item's 5-word shingles that the document has.
Items are partitioned by size, and each partition keeps MinHash sketches of its
own length: the smallest hashes of the item's shingles.  Whatever the length of
a document, it holds about the same share of an item's sketch as of the item.
Documents with enough of a sketch are then compared shingle by shingle, on the
words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.llm.expressions import bind, columns, word_windows
from fencepost.llm.texts import BLANK, read_documents
from fencepost.session import run_folder

SHINGLE = 5
#: Sketch lengths by item size: items of up to so many shingles keep so many
#: hashes.  Short items are kept whole, so nothing is estimated for them.
SKETCHES = ((32, 32), (1_000, 40), (None, 64))
#: Tables of at most so many rows (some tens of bytes each) are broadcast.
MOST_BROADCAST = 1_000_000


def text_words(text: Column) -> Column:
    lowered = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    return F.array_remove(F.split(lowered, f"{BLANK}+"), "")


def hashed_shingles(words: Column) -> Column:
    """Distinct hashes of the word shingles; a shorter text is one shingle."""
    return (F.when(F.size(words) == 0, F.array().cast("array<bigint>"))
            .when(F.size(words) < SHINGLE, F.array(F.xxhash64(F.array_join(words, " "))))
            .otherwise(F.array_distinct(word_windows(words, SHINGLE))))


def worded_shingles(words: Column) -> Column:
    """The distinct shingles themselves."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1))),
                       lambda i: F.array_join(F.slice(words, i, SHINGLE), " "))
    return F.when(F.size(words) == 0, F.array().cast("array<string>")).otherwise(F.array_distinct(runs))


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def if_small(table: DataFrame) -> DataFrame:
    """``table``, to be broadcast if a count shows that it is small enough."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def stored(table: DataFrame, name: str) -> DataFrame:
    folder = run_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def find_contained(docs: DataFrame, items: DataFrame, least: float = 0.75) -> DataFrame:
    """``text_key, doc_id, item_id, containment``: documents that hold ``least`` of an item.

    Items with the same words count as one, under their smallest ``item_id``.
    Case and white space don't matter.  An item of fewer than five words is
    found only where it is the whole document.  Missing and empty texts, of
    items and documents, match nothing; repeated documents give one row, and
    rows that share a ``doc_id`` but not their text are told apart by ``text_key``.
    """
    words = (items.select("item_id", columns(words=text_words(F.col("text"))))
             .where(F.size("words") > 0).groupBy("words").agg(F.min("item_id").alias("item_id")))
    listed = stored(words, "benchmark-items")
    sized = listed.select("item_id", columns(hashes=F.sort_array(hashed_shingles(F.col("words")))))
    length = F.lit(SKETCHES[-1][1])
    for most, kept in reversed(SKETCHES[:-1]):
        length = F.when(F.size("hashes") <= most, kept).otherwise(length)
    sketches = stored(sized.select(
        "item_id", F.size("hashes").alias("item_size"), columns(sketch=F.slice("hashes", 1, length)))
        .select("item_id", "item_size", F.size("sketch").alias("sketch_size"), F.explode("sketch").alias("hash")), "item-sketches")

    shingled = docs.select(text_key(F.col("text")).alias("text_key"), columns(hashes=hashed_shingles(text_words(F.col("text")))))
    # A sketch of the whole item must be matched as the item must; from a longer
    # item's sketch, half of the expected share is asked for: at 40 hashes, one
    # true match in 10^6 falls short of it.
    share = F.when(F.col("item_size") == F.col("sketch_size"), least).otherwise(least / 2)
    candidates = stored(
        shingled.select("text_key", F.size("hashes").alias("doc_size"), F.explode("hashes").alias("hash"))
        .join(if_small(sketches), "hash")
        .where(F.col("doc_size") >= F.col("item_size") * F.lit(least))
        .groupBy("text_key", "item_id", "item_size", "sketch_size").agg(F.count("*").alias("hits"))
        .where(F.col("hits") >= F.col("sketch_size") * share).select("text_key", "item_id"), "leak-candidates")

    suspects = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key")).join(
        if_small(candidates.select("text_key").distinct()), "text_key", "left_semi")
    item_shingles = listed.select("item_id", columns(shingles=worded_shingles(F.col("words")))).select(
        "item_id", F.size("shingles").alias("item_size"), F.explode("shingles").alias("shingle"))
    found = suspects.select("text_key", "doc_id", F.explode(bind(text_words(F.col("text")), worded_shingles)).alias("shingle"))
    return (found.join(if_small(item_shingles), "shingle")
            .groupBy("text_key", "doc_id", "item_id", "item_size").agg(F.count_distinct("shingle").alias("shared"))
            .where(F.col("shared") >= F.col("item_size") * F.lit(least))
            .select("text_key", "doc_id", "item_id", (F.col("shared") / F.col("item_size")).alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.75) -> DataFrame:
    """The rows of ``docs`` that contain no item."""
    leaked = stored(find_contained(docs, items, least).select(F.col("text_key").alias("leaked_key")).distinct(), "leaked-texts")
    return docs.join(if_small(leaked), text_key(docs["text"]) == leaked["leaked_key"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item: the item it has most of, that share, and how many it has."""
    found = find_contained(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    best = F.max_by(F.struct("item_id", "containment"), F.struct("containment", -F.col("item_id")))
    return (found.groupBy("doc_id").agg(best.alias("best"), F.count_distinct("item_id").alias("n_items"))
            .select("doc_id", "best.item_id", "best.containment", "n_items"))
