"""Face matching: camera faces (probes) against a watch list (gallery).

Distances are Euclidean between embeddings, computed with built-in functions.
The watch list is a bounded lookup table: it is broadcast to every task, in parts
if it is long, so a probe table of any size is matched with no shuffle of pairs.
Links among the probes themselves come from comparing every two parts of their
table.

Where a few missed matches are acceptable, :func:`bucketed` names buckets that
close faces tend to share and others don't.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.ml.feature import BucketedRandomProjectionLSH
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fencepost.functions.scalar import l2_distance, with_once
from fencepost.session import cut_lineage, run_folder

PROBE_KEYS = ["image_id", "face_idx"]
TOLERANCE = 0.5
UNKNOWN_NAME = "Burglar"
# Watch-list entries broadcast at a time; 128 doubles per entry is about 1 KiB,
# so this bounds the broadcast near 100 MiB.
MAX_BROADCAST_GALLERY = 100_000
# Values of an embedding that one compiled expression compares; the JVM only
# interprets longer ones.
COMPILED = 64


def probe_faces(detections: DataFrame, frames: DataFrame, drop_copies: bool = True
                ) -> DataFrame:
    """Detected faces (image_id, face_idx) of the images in ``frames``.

    Copies of a detection are exact, so a distinct removes them (a hash
    aggregate).  Callers that group by the face anyway pass
    ``drop_copies=False`` and let that grouping remove them.
    """
    ids = frames.select("image_id")
    faces = detections.join(ids, "image_id", "left_semi")
    return faces.distinct() if drop_copies else faces


def gallery_slices(gallery: DataFrame, most: int = MAX_BROADCAST_GALLERY) -> list[DataFrame]:
    """The watch list in as many parts as its size needs, each of about ``most`` entries at most.

    Every part is small enough to send to every task, whatever the list's size.
    """
    parts = max(1, -(-gallery.count() // most))
    if parts == 1:
        return [gallery]
    part = F.pmod(F.xxhash64("gallery_id"), F.lit(parts))
    return [gallery.filter(part == i) for i in range(parts)]


def part_by_part(gallery: DataFrame, match: Callable[[DataFrame], DataFrame], most: int,
                 merge: Callable[[DataFrame], DataFrame] = lambda found: found) -> DataFrame:
    """What ``match`` finds in the watch list, taken in parts of about ``most`` entries.

    The parts of a long list are worked off one after the other, each result being
    written to the shared work folder, so only one of them is in memory at any
    time; ``merge`` makes one result of theirs.
    """
    first, *others = gallery_slices(gallery, most)
    if not others:
        return match(first)
    folder = run_folder(gallery.sparkSession, "watch-list-matches")
    for part in [first, *others]:
        match(part).write.mode("append").parquet(folder)
    return merge(gallery.sparkSession.read.parquet(folder))


def longest_embedding(faces: DataFrame) -> int:
    return max(0, faces.agg(F.max(F.size("embedding"))).first()[0] or 0)


def spread(faces: DataFrame, keep: list[str], width: int, side: str) -> DataFrame:
    """``keep`` and one column for each of the first ``width`` values of the embedding.

    Arithmetic on plain columns is compiled, which makes it many times faster
    than functions over arrays.
    """
    values = [F.coalesce(F.get("embedding", F.lit(i)), F.lit(0.0)).alias(f"{side}_{i}") for i in range(width)]
    return faces.select(*keep, *values)


def squares(places: Iterable[int], left: str = "face", right: str = "entry") -> Column:
    """The part of a squared distance that the values at ``places`` make up."""
    apart = [F.col(f"{left}_{i}") - F.col(f"{right}_{i}") for i in places]
    return reduce(add, [x * x for x in apart], F.lit(0.0))


def within(tolerance: float, width: int, left: Column, right: Column, sides: tuple[str, str] = ("face", "entry")) -> Column:
    """Whether two embeddings lie within ``tolerance``; most that don't are told by their first ``width`` values."""
    return (squares(range(width), *sides) <= tolerance * tolerance * (1 + 1e-9)) & (l2_distance(left, right) <= tolerance)


def close_faces(faces: DataFrame, tolerance: float, most_pairs: int = 5_000_000) -> DataFrame:
    """``src, dst``: every pair of different ``node`` of ``faces`` within ``tolerance``, once.

    Every face is compared with every other, in tasks of about ``most_pairs``
    pairs that each read two parts of the table.
    """
    width = min(COMPILED, longest_embedding(faces))
    parts = 1 + int(faces.count() / most_pairs ** 0.5)
    dealt = cut_lineage(faces.where(F.col("embedding").isNotNull()).select("node", "embedding").repartition(parts, "node"))
    left, right = (spread(dealt, [F.col("node").alias(side), F.col("embedding").alias(f"{side}_embedding")], width, side)
                   for side in ("src", "dst"))
    near = within(tolerance, width, F.col("src_embedding"), F.col("dst_embedding"), ("src", "dst"))
    return left.join(right.hint("shuffle_replicate_nl"), (F.col("src") < F.col("dst")) & near).select("src", "dst")


class Grid(NamedTuple):
    """Steps in which the values of embeddings are counted, from the ``middle`` of each place."""

    middle: list[float]
    step: float


def grid_of(gallery: DataFrame) -> Grid:
    """A grid as wide as the longest embedding, whose steps are half the usual deviation from the middle.

    Any grid gives right bounds; this one tells most faces apart.
    """
    values = gallery.select(F.posexplode("embedding").alias("place", "value"))
    finite = F.when(F.abs("value") < float("inf"), F.col("value"))
    found = values.groupBy("place").agg(F.avg(finite).alias("middle"), F.var_pop(finite).alias("spread")).orderBy("place").collect()
    step = (sum(row["spread"] or 0.0 for row in found) / max(1, len(found))) ** 0.5 / 2
    middle = [row["middle"] or 0.0 for row in found]
    return Grid([m if abs(m) < float("inf") else 0.0 for m in middle], step if 0 < step < float("inf") else 1.0)


def on_grid(faces: DataFrame, keep: list[str | Column], grid: Grid, side: str) -> DataFrame:
    """``keep`` and where the embedding lies on ``grid``, in numbers of 64 bits, one for each value.

    Of every 64 values, the first two numbers count the whole steps from the
    middle, up to 3, and the last one tells those below it.
    """
    away = F.zip_with("embedding", F.array(*map(F.lit, grid.middle)).cast("array<double>"), lambda value, middle: (value - middle) / grid.step)
    steps = F.transform(away, lambda x: F.floor(F.least(F.abs(x), F.lit(3.0))).cast("int") + F.when(x < 0, 4).otherwise(0))
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def bits(first: int, bit: int) -> Column:
        each = F.slice("steps", first + 1, min(64, len(grid.middle) - first))
        return F.coalesce(F.aggregate(each, none, lambda number, x: F.shiftleft(number, 1).bitwiseOR(
            F.when(x.bitwiseAND(F.lit(1 << bit)) != 0, one).otherwise(none))), none)

    return faces.withColumn("steps", steps).select(
        *keep, *[bits(first, bit).alias(f"{side}_{first // 64}_{bit}") for first in range(0, len(grid.middle), 64) for bit in range(3)])


def may_match(grid: Grid, tolerance: float) -> Column:
    """Whether a face and an entry, both on ``grid``, can lie within ``tolerance``.

    Values on different sides of the middle are at least as far apart as their
    whole steps together.  The squares of these sums are added up for 64 values
    at a time, which takes a small part of the time of the distance itself.
    """
    least = F.lit(0)
    for word in range(-(-len(grid.middle) // 64)):
        (low, high, below), (low_2, high_2, below_2) = ([F.col(f"{side}_{word}_{bit}") for bit in range(3)] for side in ("face", "entry"))
        apart = below.bitwiseXOR(below_2)
        # The sum of both counts of steps, in binary.
        carry, either = low.bitwiseAND(low_2), high.bitwiseXOR(high_2)
        ones, twos = low.bitwiseXOR(low_2), either.bitwiseXOR(carry)
        fours = high.bitwiseAND(high_2).bitwiseOR(either.bitwiseAND(carry))
        for bits, square in ((ones, 1), (twos, 4), (fours, 16), (ones.bitwiseAND(twos), 4), (ones.bitwiseAND(fours), 8), (twos.bitwiseAND(fours), 16)):
            least = least + F.bit_count(apart.bitwiseAND(bits)) * square
    # Steps are rounded in their last digits.
    return least <= F.lit(min(tolerance / grid.step, 1e6) ** 2 * (1 + 1e-9))


def match_embeddings(probes: DataFrame, gallery: DataFrame, tolerance: float = TOLERANCE,
                     broadcast_limit: int = MAX_BROADCAST_GALLERY) -> DataFrame:
    """All (probe, gallery entry) pairs within ``tolerance``, with the distance.

    A NULL embedding, or one whose length differs from the entry's, matches
    nothing.
    """
    grid = grid_of(gallery)
    faces = on_grid(probes, [*PROBE_KEYS, "embedding"], grid, "face")

    def match(part: DataFrame) -> DataFrame:
        entries = F.broadcast(on_grid(part, ["gallery_id", F.col("embedding").alias("g_embedding")], grid, "entry"))
        # The distance is worked out after the join, so that Spark compiles the join.
        near = with_once(faces.join(entries, may_match(grid, tolerance)), "distance", l2_distance(F.col("embedding"), F.col("g_embedding")))
        return near.where(F.col("distance") <= tolerance).select(*PROBE_KEYS, "gallery_id", "distance")

    return part_by_part(gallery, match, broadcast_limit)


def lowest_matches(probes: DataFrame, gallery: DataFrame, tolerance: float = TOLERANCE, keep: tuple[str, ...] = (),
                   broadcast_limit: int = MAX_BROADCAST_GALLERY) -> DataFrame:
    """Each probe, its ``keep`` columns and the lowest ``gallery_id`` within ``tolerance``, or NULL.

    ``probes`` may still hold exact copies of a detection: the grouping that
    picks the lowest matching id also removes them, so with a broadcast watch
    list this is one shuffle.
    """
    cols = PROBE_KEYS + [c for c in keep if c in probes.columns]
    grid = grid_of(gallery)
    faces = on_grid(probes, [*cols, F.col("embedding").alias("own")], grid, "face")
    matching = F.when(l2_distance(F.col("own"), F.col("other")) <= tolerance, F.col("gallery_id"))

    def match(part: DataFrame) -> DataFrame:
        entries = F.broadcast(on_grid(part, ["gallery_id", F.col("embedding").alias("other")], grid, "entry"))
        return faces.join(entries, may_match(grid, tolerance), "left").groupBy(*cols).agg(F.min(matching).alias("gallery_id"))

    return part_by_part(gallery, match, broadcast_limit,
                        lambda found: found.groupBy(*cols).agg(F.min("gallery_id").alias("gallery_id")))


def identify(probes: DataFrame, gallery: DataFrame, tolerance: float = TOLERANCE,
             keep: tuple[str, ...] = ("top", "right", "bottom", "left"),
             broadcast_limit: int = MAX_BROADCAST_GALLERY) -> DataFrame:
    """Each probe with the matching entry of lowest gallery_id (even when
    another is nearer), or NULL gallery_id and name.

    ``keep`` lists probe columns carried to the output.  Copies of a probe give
    one row.
    """
    best = lowest_matches(probes, gallery, tolerance, keep, broadcast_limit)
    return best.join(gallery.select("gallery_id", "name"), "gallery_id", "left")


def flag_unknown(identified: DataFrame, unknown: str = UNKNOWN_NAME) -> DataFrame:
    """``known`` and the name, with ``unknown`` for faces matching nobody."""
    return (identified.withColumn("known", F.col("gallery_id").isNotNull())
            .withColumn("name", F.when(F.col("known"), F.col("name")).otherwise(F.lit(unknown))))


def nearest_entries(probes: DataFrame, gallery: DataFrame, k: int = 3,
                    broadcast_limit: int = MAX_BROADCAST_GALLERY) -> DataFrame:
    """The ``k`` nearest watch-list entries of each probe (ties: lower id).

    Every probe first meets a small part of the watch list.  The ``k`` nearest
    entries overall lie no farther away than some ``k`` of that part, so of all
    entries only those are ranked that do.
    """
    width = longest_embedding(gallery)
    few = int(3 * (k * min(gallery.count(), broadcast_limit)) ** 0.5)
    # An embedding with a missing value has no distance, and no size either.
    size = F.when(F.forall("embedding", lambda value: value.isNotNull()), F.size("embedding"))
    alike = F.col("face_size") == F.col("entry_size")
    square = reduce(add, [squares(range(at, min(width, at + COMPILED))) for at in range(0, width, COMPILED)], F.lit(0.0))
    # Filtered alike for both uses, so that Spark deals out the faces once.
    seen = probes.select(*PROBE_KEYS, "embedding", size.alias("face_size"))
    for name in (*PROBE_KEYS, "face_size"):
        seen = seen.where(F.col(name).isNotNull())

    def closest(pairs: DataFrame) -> DataFrame:
        order = Window.partitionBy(*PROBE_KEYS).orderBy("distance", "gallery_id")
        return (pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                .select(*PROBE_KEYS, "rank", "gallery_id", "distance"))

    def match(part: DataFrame) -> DataFrame:
        mixed = F.xxhash64("gallery_id")
        sample = part.orderBy(mixed).limit(few).withColumn("heap", F.pmod(mixed, F.lit(k)))
        # The nearest entries of k heaps are k entries, the farthest of which sets the limit.
        limits = (spread(seen, [*PROBE_KEYS, "face_size"], width, "face")
                  .crossJoin(F.broadcast(spread(sample, ["heap", size.alias("entry_size")], width, "entry")))
                  .select(*PROBE_KEYS, "heap", F.when(alike, square).alias("square"))
                  .groupBy(*PROBE_KEYS, "heap").agg(F.min("square").alias("least"))
                  .groupBy(*PROBE_KEYS).agg(F.when(F.count("least") == k, F.max("least")).alias("most")))
        faces = spread(seen.join(limits, PROBE_KEYS, "left"), [*PROBE_KEYS, "most", "embedding", "face_size"], width, "face")
        entries = spread(part, ["gallery_id", F.col("embedding").alias("g_embedding"), size.alias("entry_size")], width, "entry")
        # Squares may differ in their last digits from those of the distance.
        near = F.col("most").isNull() | (square <= F.col("most") * (1 + 1e-9))
        distance = l2_distance(F.col("embedding"), F.col("g_embedding"))
        return closest(faces.join(F.broadcast(entries), alike & near).select(*PROBE_KEYS, "gallery_id", distance.alias("distance")))

    return part_by_part(gallery, match, broadcast_limit, closest)


def bucketed(faces: DataFrame, tolerance: float, projections: int, tables: int, seed: int = 7) -> DataFrame:
    """``faces`` with ``buckets``: one bucket of each table, as numbers.

    A bucket is a cell of side ``4 * tolerance`` in the space of ``projections``
    random projections taken together.  Faces within the tolerance share it in
    about every tenth table or more often; the share of others that do falls by
    about 0.6 with each projection, so use more of them for more faces.  Faces
    of different embedding lengths share none.  A missing embedding has no
    buckets.
    """
    size = F.coalesce(F.size("embedding"), F.lit(-1))
    whole = F.transform("embedding", lambda x: F.coalesce(x.cast("double"), F.lit(0.0)))
    placed = faces.filter(size <= 0).withColumn("buckets", F.lit(None).cast("array<bigint>"))
    for n in sorted(row["n"] for row in faces.select(size.alias("n")).distinct().collect() if row["n"] > 0):
        # Spark may hash a row before it filters by length, so all rows get vectors of this length.
        vector = array_to_vector(F.when(size == n, whole).otherwise(F.array_repeat(F.lit(0.0), n)))
        rows = faces.filter(size == n).withColumn("_vector", vector)
        # Directions have length 1; divided by the root of n, sides fit distances whatever the length.
        cells = BucketedRandomProjectionLSH(inputCol="_vector", outputCol="_cells", seed=seed, bucketLength=4 * tolerance / n ** 0.5,
                                            numHashTables=projections * tables).fit(rows).transform(rows)
        names = [F.xxhash64(F.lit(t), F.lit(n), F.slice("_cells", t * projections + 1, projections)) for t in range(tables)]
        placed = placed.unionByName(cells.withColumn("buckets", F.array(*names)).drop("_vector", "_cells"))
    return placed


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 10_000,
                         checkpoint_every: int = 4) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has one column ``node`` (any orderable type); ``edges`` has
    ``src`` and ``dst``.  Each round sends every node's label along its edges,
    keeps the smallest label seen, then jumps once (a node takes its label's
    label), so labels spread over doubling distances and the rounds grow with
    the logarithm of a component's diameter.  A round is one job: labels are
    persisted, and every ``checkpoint_every`` rounds written to the checkpoint
    folder to cut the lineage.  It stops when no label changes.
    """
    both = cut_lineage(edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    labels = nodes.select("node", F.col("node").alias("label"))
    held = []
    for round_no in range(1, max_rounds + 1):
        sent = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label", F.lit(False).alias("own"))
        mine = labels.select("node", "label", F.lit(True).alias("own"))
        proposed = mine.unionByName(sent).groupBy("node").agg(
            F.min("label").alias("label"), F.max(F.when(F.col("own"), F.col("label"))).alias("old"))
        hop = proposed.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        jumped = proposed.join(hop, "label", "left").select(
            "node", F.least("label", F.coalesce("label2", "label")).alias("label"), "old")
        if round_no % checkpoint_every == 0:
            jumped = cut_lineage(jumped)
        else:
            jumped = jumped.persist()
            held.append(jumped)
        changed = jumped.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("node", "label")
        if round_no % checkpoint_every == 0:
            for df in held:
                df.unpersist()
            held = []
        if not changed:
            return labels
    raise RuntimeError("connected components did not converge")
