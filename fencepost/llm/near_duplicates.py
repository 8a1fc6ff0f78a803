"""Near-duplicate documents: groups linked by the Jaccard similarity of word shingles.

Documents with the same set of shingles form one class, which is compared once.
Each class keeps a bottom-k sketch: the smallest hashes of its set under one
hash function.  Lists of the classes that retain a value bring candidates
together, the sketch of their union estimates how similar they are, and the
full sets confirm a link.

No list is expanded into all its pairs.  Similar sets share at least half of
their sketches, so each class is listed only under its rarest values, and a
passage that many documents quote lists none of them unless it is most of their
text.  In a list, all members are compared with the most central one, which
links most of them.  What then remains in a list is mostly unlinked texts that
almost resemble each other.  What each shares with the central text, and what
else with any other, bounds how much two members can share; those that can't be
linked leave the list.  Of the others, each group sends some members at a time
to be compared, first with the most central ones of other groups, then with all
that the bounds allow, until the list is one group or all have had their turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from fencepost.llm.shingles import shingle_set
from fencepost.llm.texts import read_documents
from fencepost.session import run_folder

SKETCH = 40
#: Links need this similarity, in hundredths.
SIMILARITY = 75
#: At similarity 0.75, 40 retained values share 30 on average, with a deviation
#: of 2.7.  Fewer than this (four deviations less) means no link.
LEAST_SHARED = 19
ROWS_PER_TASK = 50_000
#: So many central members of each group are tried before all others.
TRIED_FIRST = 32
#: Tables of at most so many rows of one or two numbers are broadcast.
MOST_BROADCAST = 1_000_000


def stored(table: DataFrame, name: str, rows: int | None = None) -> DataFrame:
    """``table`` written to the shared work folder and read back.

    ``rows``, about as many as there are, keeps small tables from being spread
    over many small files and tasks.
    """
    folder = run_folder(table.sparkSession, name)
    if rows is not None:
        table = table.coalesce(rows // ROWS_PER_TASK + 1)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def long_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*arrays, np.zeros(0, np.int64)]))


@F.arrow_udf(StructType([StructField("n_shingles", LongType()), StructField("set_key", BinaryType()),
                         StructField("sketch", ArrayType(LongType()))]))
def sketched(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        sizes, keys, sketches = [], [], []
        for text in batch:
            hashes = shingle_set(text.as_buffer().to_pybytes() if text.is_valid else b"")
            sizes.append(len(hashes))
            keys.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest())
            sketches.append(hashes[:SKETCH])
        yield pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), long_lists(sketches)], ["n_shingles", "set_key", "sketch"])


@F.arrow_udf(ArrayType(LongType()))
def full_sets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield long_lists([shingle_set(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in batch])


def rare_value_lists(classes: DataFrame) -> DataFrame:
    """``value, node``: each class under those of its sketch that a similar class must share one of.

    A class that shares at least ``t`` of its ``s`` values with another shares
    one of its ``s - t + 1`` rarest.  Values of a single class link nothing.
    """
    values = classes.select("node", "n_shingles", F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("classes")).where("classes > 1")
    # Sets of up to 0.75 k shingles meet only sets whose sketches are whole, too.
    least = F.when(F.col("n_shingles") * 100 <= SKETCH * SIMILARITY,
                   F.ceil(F.col("n_shingles") * F.lit(SIMILARITY) / 100)).otherwise(LEAST_SHARED)
    ordered = values.join(shared, "value").groupBy("node", "n_shingles", "kept").agg(
        F.sort_array(F.collect_list(F.struct("classes", "value"))).alias("common"))
    places = (F.col("kept") - least + 1) - (F.col("kept") - F.size("common"))
    return (ordered.select("node", F.explode(F.slice("common", 1, F.greatest(places, F.lit(0)).cast("int"))).alias("entry"))
            .select("entry.value", "node"))


def confirmed(pairs: DataFrame, classes: DataFrame, documents: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are similar: first by sketch, then in full."""
    def sides(table: DataFrame, column: str) -> list[DataFrame]:
        return [table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")) for side in "ab"]

    first, second = sides(classes, "sketch")
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    in_both = F.size(F.array_intersect(F.array_intersect(union, F.col("sketch_a")), F.col("sketch_b")))
    likely = stored(pairs.join(first, "a").join(second, "b")
                    .where(in_both * SKETCH >= F.size(union) * LEAST_SHARED).select("a", "b"), "likely-links")
    nodes = if_small(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    sets = stored(documents.select(F.col("row_id").alias("node"), "document.text").join(nodes, "node", "left_semi")
                  .select("node", full_sets("text").alias("set")), "full-sets")
    first, second = sides(sets, "set")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (likely.join(first, "a").join(second, "b")
            .where(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * SIMILARITY).select("a", "b"))


def linked_groups(links: DataFrame) -> DataFrame | None:
    """``node, root`` for every node of ``links``: the smallest node that can be reached; None without links.

    Rounds of two steps hang every neighbour of a node on the smallest node
    around it, first those above the node, then those below; the links end as
    stars around the roots.  Each round is written, so none depends on another.
    """
    def hung(edges: DataFrame, above: bool) -> DataFrame:
        near = edges.union(edges.select("b", "a")) if above else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = near.join(least, "a")
        if above:
            found = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            found = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
        return found.where("a <> b").distinct()

    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while count := edges.count():
        edges = stored(hung(hung(edges, True), False), "links", count)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = state
    return None


def linkable(common: Column, size: Column, other: Column) -> Column:
    """Whether sets of these sizes can be similar if they share at most ``common`` shingles."""
    return common * (100 + SIMILARITY) >= (size + other) * SIMILARITY


def bounded(lists: DataFrame, centers: DataFrame, documents: DataFrame) -> DataFrame:
    """``lists`` with bounds on what its members share, without those that can't be linked in their list.

    ``size`` counts a member's shingles and ``inside`` those of the list's central
    text (``centers``: ``value, center``); ``outside`` holds the others that any
    member of any list has, too.
    """
    near = stored(lists.join(centers, "value").select("center", "node").distinct(), "centered")
    nodes = near.select("node").union(near.select("center")).distinct()
    sets = stored(documents.select(F.col("row_id").alias("node"), "document.text").join(nodes, "node", "left_semi")
                  .select("node", full_sets("text").alias("set")), "full-sets")
    each = sets.select("node", F.explode("set").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    common = each.join(shared, "shingle").groupBy("node").agg(F.collect_list("shingle").alias("common"))
    sized = stored(sets.select("node", F.size("set").alias("size")).join(common, "node"), "shared-shingles")
    outside = F.array_except("common", "set")
    counted = stored(near.join(sized, "node").join(sets.select(F.col("node").alias("center"), "set"), "center")
                     .select("center", "node", "size", (F.size("common") - F.size(outside)).alias("inside"), outside.alias("outside")), "bounds")
    entries = lists.join(centers, "value").join(counted, ["center", "node"]).drop("center")
    smallest = entries.groupBy("value").agg(F.min("size").alias("smallest"))
    return (entries.join(smallest, "value").where(linkable(F.col("inside") + F.size("outside"), F.col("size"), F.col("smallest")))
            .drop("smallest"))


def apart(lists: DataFrame) -> DataFrame:
    """The lists whose members are not all of one group."""
    several = lists.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return lists.join(several.select("value"), "value", "left_semi")


def link_classes(classes: DataFrame, documents: DataFrame) -> DataFrame | None:
    """``node, root`` of the classes that are linked to others, or None if there are no links."""
    lists = stored(rare_value_lists(classes), "value-lists")
    sizes = lists.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    # The text that others were copied from shares the most with them, so it is compared first.
    central = lists.join(sizes, "value").groupBy("node").agg(F.sum("n").alias("centrality"))
    lists = stored(lists.join(sizes.select("value"), "value").join(central, "node")
                   .select("value", "node", "centrality", F.col("node").alias("root")), "value-lists")
    groups = centers = None
    bounds: list[str] = []
    chosen, trial = 1, False
    while rows := lists.count():
        main = lists.groupBy("value", "root").agg(F.count("*").alias("n"), F.max("centrality").alias("c")).groupBy("value").agg(
            F.max_by("root", F.struct("n", "c", "root")).alias("main"))
        # Of two members still apart, one at least is outside the list's main group.
        # At first every member is a group of its own, and the most central one is the main group.
        outside = lists.join(main, "value").where("root = main" if centers is None else "root <> main")
        # Once bounds leave few pairs, each other group sends its most central members.
        order = Window.partitionBy("value", *(["root"] if bounds else [])).orderBy(F.desc("centrality"), F.desc("node"))
        first = stored(outside.withColumn("place", F.row_number().over(order)).where(F.col("place") <= chosen)
                       .select("value", F.col("node").alias("x"), F.col("root").alias("root_x"),
                               *[F.col(c).alias(f"{c}_x") for c in bounds]), "compared", rows)
        if centers is None:
            centers = first.select("value", F.col("x").alias("center"))
        possible = F.col("root") != F.col("root_x")
        if bounds:
            for both_outside in (F.least(F.size("outside"), F.size("outside_x")), F.size(F.array_intersect("outside", "outside_x"))):
                possible = possible & linkable(F.least("inside", "inside_x") + both_outside, F.col("size"), F.col("size_x"))
        partners = lists
        if trial:
            partners = lists.withColumn("place", F.row_number().over(order)).where(F.col("place") <= TRIED_FIRST).drop("place")
        pairs = first.withColumnRenamed("value", "met").join(partners, (F.col("met") == F.col("value")) & possible).select(
            F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b"))
        found = confirmed(pairs.distinct(), classes, documents)
        links = found if groups is None else found.union(groups.select("node", "root"))
        groups = linked_groups(links) or groups
        # Those compared with all others have had their turn.
        rest = lists if trial else lists.join(first.select("value", F.col("x").alias("node")), ["value", "node"], "left_anti")
        rest = rest.drop("root")
        if groups is None:
            rest = rest.withColumn("root", F.col("node"))
        else:
            rest = rest.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
        lists = stored(apart(stored(rest, "value-lists", rows)), "value-lists", rows)
        if not bounds:
            bounds = ["size", "inside", "outside"]
            lists = stored(apart(stored(bounded(lists, centers, documents), "value-lists", rows)), "value-lists", rows)
            trial = True
        elif trial:
            trial = False
        else:
            chosen *= 8
    return groups


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``document, n_shingles, component_id, kept`` for each row of ``docs``.

    ``document`` holds the row as it came.  Rows belong to one component if a
    chain of links, each of similarity 0.75 or more, connects them;
    ``component_id`` is its smallest ``doc_id``.  ``kept`` marks one row of each
    component, the one with that id; of repeated rows, the first written.  A
    missing, empty or blank text is linked with nothing, not even its like.
    """
    written = stored(docs.select(F.struct("*").alias("document"), sketched(F.col("text").cast("string")).alias("s"),
                                 F.monotonically_increasing_id().alias("row_id"))
                     .select("row_id", "document", "s.*"), "sketched-documents")
    ids = written.where("n_shingles > 0").select("set_key", F.col("document.doc_id").alias("doc_id"), "row_id")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_id")).alias("first")
    # One row per distinct set, named by its first row.
    keyed = stored(ids.groupBy("set_key").agg(first).select("set_key", "first", F.col("first.row_id").alias("node")), "classes")
    classes = stored(written.select(F.col("row_id").alias("node"), "n_shingles", "sketch").join(keyed.select("node"), "node"), "class-sketches")
    groups = link_classes(classes, written)
    if groups is not None:
        linked = stored(keyed.join(groups, "node"), "linked-classes")
        firsts = linked.groupBy("root").agg(F.min("first").alias("least"))
        joined = linked.join(firsts, "root").select("node", "least")
        keyed = keyed.join(joined, "node", "left").select("set_key", F.coalesce("least", "first").alias("first"))
    named = written.join(keyed.select("set_key", "first"), "set_key", "left")
    empty = F.col("n_shingles") == 0
    return named.select(
        "document", "n_shingles",
        F.when(empty, F.col("document.doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (empty | (F.col("first.row_id") == F.col("row_id"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, as it came."""
    return group_near_duplicates(docs).where("kept").select("document.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    grouped = group_near_duplicates(docs).select("document.doc_id", "n_shingles", "component_id")
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
