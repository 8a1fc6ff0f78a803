"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Scores are exact integer inner products.  They are computed by fast float32
matrix products: modulo a prime below 1024, 64 products of remainders add up to
less than 2^24, which float32 holds exactly.  Remainders modulo several such
primes give the whole score back (Chinese remainder theorem); how many primes
are needed follows from the longest vector.

The query rows (anchors) are sent to the tasks in parts of bounded size, one
after the other.  A task reads its share of all rows in blocks and keeps the
best few for each anchor, so no table of pairs arises.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fencepost.session import run_folder

#: The seven largest primes below 1024.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
#: So many products of two remainders add up to less than 2^24.
EXACT = 64
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Percentages of scores fit a BIGINT for vectors of squared lengths below this.
LONGEST = 2.0 ** 56
#: Lower than any score.
NONE = -(1 << 62)
#: Numbers in the anchors that are sent to the tasks at once (64 MB).
SENT_AT_ONCE = 1 << 23
#: Anchors and rows compared in one matrix.
ANCHORS, ROWS = 512, 8192


def balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """``values`` less the nearest multiple of ``prime``."""
    return values - prime * np.rint(values / np.float32(prime))


def remainders(matrix: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    half = [prime // 2 for prime in primes]
    return [((matrix + h) % prime - h).astype(np.float32) for prime, h in zip(primes, half)]


def primes_for(longest: float) -> tuple[int, ...]:
    """Enough primes to tell apart all scores of vectors with squared lengths up to ``longest``."""
    count, product = 1, PRIMES[0]
    while product <= 4 * longest + 4 and count < len(PRIMES):
        product *= PRIMES[count]
        count += 1
    return PRIMES[:count]


def exact_scores(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """Inner products of all rows of ``left`` and ``right``, given as remainders.

    Each prime adds a digit: what is missing to the right remainder, in units of
    the primes before it.
    """
    digits: list[np.ndarray] = []
    small = np.prod(np.array(primes, float)) < 2 ** 24
    total = None
    weight = 1
    for prime, a, b in zip(primes, left, right):
        product = np.zeros((len(a), len(b)), np.float32)
        for at in range(0, a.shape[1], EXACT):
            product = balanced(product + balanced(a[:, at:at + EXACT] @ b[:, at:at + EXACT].T, prime), prime)
        unit = 1
        for digit, earlier in zip(digits, primes):
            product = balanced(product - balanced(digit * np.float32(unit), prime), prime)
            unit = unit * earlier % prime
        inverse = pow(unit, -1, prime)
        digit = balanced(product * np.float32(inverse), prime)
        digits.append(digit)
        part = digit if small else digit.astype(np.int64)
        total = part if total is None else total + part * part.dtype.type(weight)
        weight *= prime
    return total


class Best:
    """The ``count`` highest scores of each slot, ties going to the smaller id."""

    def __init__(self, slots: int, count: int) -> None:
        self.scores = np.full((slots, count), NONE)
        self.ids = np.zeros((slots, count), np.int64)

    def add(self, slots: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        count = self.scores.shape[1]
        touched = np.unique(slots)
        slots = np.concatenate([np.repeat(touched, count), slots])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        order = np.lexsort((ids, -scores, slots))
        slots, ids, scores = slots[order], ids[order], scores[order]
        place = np.arange(len(slots)) - np.searchsorted(slots, slots)
        top = place < count
        self.scores[slots[top], place[top]] = scores[top]
        self.ids[slots[top], place[top]] = ids[top]


def matrix_of(rows: pa.RecordBatch | pa.Table, width: int) -> np.ndarray:
    """The ``vector`` column as a matrix, shorter vectors filled with zeros."""
    column = rows.column("vector")
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def best_in_windows(anchors: Broadcast, same_label: bool, count: int
                    ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task that finds the best rows of an anchor's label, or of others, in each of its score windows.

    ``anchors`` holds ``ids``, ``labels``, ``matrix``, ``primes``, and the lowest
    and highest score (``low``, ``high``) of each anchor's windows.  Rows come
    sorted by id, so only a higher score can replace an earlier row.
    """
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = anchors.value
        ids, labels, low, high, primes = (given[name] for name in ("ids", "labels", "low", "high", "primes"))
        windows = low.shape[1]
        best = Best(len(ids) * windows, count)
        left = remainders(given["matrix"], primes)
        block = 64  # blocks grow, so that the first ones leave little for the others to replace
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                rows = batch.slice(at, block)
                at, block = at + block, min(2 * block, ROWS)
                row_ids, row_labels = (rows.column(name).to_numpy() for name in ("vec_id", "label"))
                right = remainders(matrix_of(rows, given["matrix"].shape[1]), primes)
                for start in range(0, len(ids), ANCHORS):
                    part = slice(start, start + ANCHORS)
                    scores = exact_scores([r[part] for r in left], right, primes)
                    worst = best.scores[start * windows:(start + ANCHORS) * windows, -1].reshape(-1, windows)
                    least, most = np.maximum(low[part], worst + 1), high[part]
                    a, r = np.nonzero((scores >= like(scores, least.min(1))) & (scores <= like(scores, most.max(1))))
                    fits = ((labels[part][a] == row_labels[r]) == same_label) & (ids[part][a] != row_ids[r])
                    a, r = a[fits], r[fits]
                    found = scores[a, r].astype(np.int64)
                    for window in range(windows):
                        inside = (found >= least[a, window]) & (found <= most[a, window])
                        if inside.any():
                            best.add((start + a[inside]) * windows + window, row_ids[r[inside]], found[inside])
        slot, place = np.nonzero(best.scores > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slot // windows), pa.array(slot % windows), pa.array(best.ids[slot, place]),
             pa.array(best.scores[slot, place])], ["anchor", "window", "vec_id", "score"])

    return task


def like(scores: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """``limits`` as a column of the type of ``scores``; those beyond all scores stay beyond them."""
    if scores.dtype == np.float32:
        limits = np.clip(limits, -(1 << 24), 1 << 24)
    return limits.astype(scores.dtype)[:, None]


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector, squared``: the rows that take part, components as integers."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * SCALE < float(1 << 62), F.lit(False)))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
            .withColumn("squared", squared).where(F.col("squared") < LONGEST))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  A row's score is
    its inner product with the anchor, components times 256 and rounded down.
    An anchor's positives are the ``positives`` best rows of its label.  For
    each one, up to ``negatives`` best rows of other labels follow whose score
    is ``least_percent`` to ``most_percent`` of the positive's.  Ties go to the
    smaller ``vec_id``.

    Rows without an id, label or vector, with a missing or infinite component,
    or with components so large (a squared length of 2^56) that scores would
    leave the range of BIGINT take no part.  Shorter vectors count as if filled
    with zeros.  Rows that share a ``vec_id`` are never paired, and each of them
    is an anchor or candidate of its own.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "hard-negatives")
    integer_vectors(vectors).write.parquet(f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    longest, width = rows.agg(F.max("squared"), F.max(F.size("vector"))).first()
    anchors = rows.where(is_anchor).select("vec_id", "label", "vector")
    parts = -(-anchors.count() * (width or 0) // SENT_AT_ONCE) or 1

    def search(given: dict, same_label: bool, count: int) -> DataFrame:
        sent = spark.sparkContext.broadcast(given)
        found = rows.select("vec_id", "label", "vector").sortWithinPartitions("vec_id").mapInArrow(
            best_in_windows(sent, same_label, count), "anchor long, window long, vec_id long, score long")
        order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    for part in range(parts):
        chosen = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        ids, labels = (chosen.column(name).to_numpy() for name in ("vec_id", "label"))
        given = {"ids": ids, "labels": labels, "matrix": matrix_of(chosen, width or 0), "primes": primes_for(longest or 0.0)}
        everything = {"low": np.full((len(ids), 1), NONE), "high": np.full((len(ids), 1), -NONE)}
        best = search(given | everything, True, positives).select("anchor", "rank", "vec_id", "score").toArrow()
        anchor, rank, positive, score = (column.to_numpy() for column in best.columns)
        windows = {"low": np.full((len(ids), positives), -NONE), "high": np.full((len(ids), positives), NONE)}
        windows["low"][anchor, rank - 1] = -(-least_percent * score // 100)
        windows["high"][anchor, rank - 1] = most_percent * score // 100
        known = spark.createDataFrame(pa.table({
            "anchor": anchor, "window": rank.astype(np.int64) - 1, "anchor_id": ids[anchor], "positive_id": positive,
            "positive_score": score}))
        (search(given | windows, False, negatives).join(known, ["anchor", "window"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score"))
         .write.mode("append").parquet(f"{folder}/negatives"))
    return spark.read.parquet(f"{folder}/negatives")
