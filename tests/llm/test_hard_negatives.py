"""Hard negatives, against plain Python over small vectors made up for the tests."""

import random
from math import floor, isfinite, prod

import numpy as np
import pytest
from pyspark.sql import functions as F

from fencepost.llm import hard_negatives as mining

SCHEMA = "vec_id long, label int, embedding array<float>, score string"


def plain(rows):
    """All negatives by comparing every pair."""
    rows = [(i, label, [floor(256 * x) for x in v]) for i, label, v, _ in rows
            if None not in (i, label, v) and all(x is not None and isfinite(x) for x in v)]
    found = []
    for anchor, label, vector in rows:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other == label) for i, other, v in rows if i != anchor)
        for high, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and -50 * high <= -100 * s[0] <= -95 * high][:3]
            found += [(anchor, positive, rank, i, -high, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(11)
    made = []
    for i in range(600):
        vector = [float(np.float32(chance.gauss(0.2, 0.3))) for _ in range(chance.choice([70, 70, 70, 9]))]
        made.append((i, chance.choice([0, 0, 0, 1, 2, None]), vector, "x"))
    made += [(600 + i, i % 3, made[10][2], "x") for i in range(60)]  # copies tie
    return made + [(700, 1, None, "x"), (705, 1, [], "x"), (710, 1, [float("nan")] * 70, "x"),
                   (715, 1, [float("inf")] + [0.1] * 69, "x"), (720, 2, [None] + [0.1] * 69, "x"), (None, 1, [0.5] * 70, "x")]


def mined(spark, rows, parts=3):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    return sorted(map(tuple, mining.hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()))


def test_negatives_equal_brute_force(spark, rows):
    expected = plain(rows)
    assert len(expected) > 500
    assert mined(spark, rows) == expected


def test_parts_of_the_anchors_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(mining, "SENT_AT_ONCE", 70 * 40)
    assert mined(spark, rows[:300], 2) == plain(rows[:300])


def test_large_components_need_more_primes(spark, rows):
    large = [(i, label, [float(np.float32(x * 4000)) for x in v], s) for i, label, v, s in rows[:200]]
    assert mined(spark, large) == plain(large)


def test_scores_are_exact_for_any_number_of_primes():
    chance = np.random.default_rng(5)
    for size in (3, 900, 30_000, 2_000_000, 25_000_000):
        a, b = (chance.integers(-size, size + 1, (20, 130)) for _ in "ab")
        a[0] = b[0] = size
        b[1] = -size
        primes = mining.primes_for(130.0 * size * size)
        assert prod(primes) > 2 * 130 * size * size
        scores = mining.exact_scores(mining.remainders(a, primes), mining.remainders(b, primes), primes)
        assert (scores.astype(np.int64) == a @ b.T).all()


def test_empty_tables_and_single_labels(spark, rows):
    assert mined(spark, []) == []
    assert mined(spark, [(i, 1, v, s) for i, _, v, s in rows[:50]]) == []
