"""Mixing sources to target weights, against a plain fill of the targets."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fencepost.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes):
    """Weights 5, 2, 1 by name, the nameless source last; full sources leave the rest to the others."""
    names = sorted(sizes, key=lambda n: (n is None, (n or "").encode()))
    weight = {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}
    full = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[n] for n in full)
        rate = rest / sum(w for n, w in weight.items() if n not in full)
        more = {n for n in sizes if n not in full and rate * weight[n] > 2 * sizes[n]}
        if not more:
            return {n: 2.0 * sizes[n] if n in full else rate * weight[n] for n in names}
        full |= more


@pytest.fixture(scope="module")
def rows():
    made = []
    for source, docs, words in [("a", 40, 5), ("B", 300, 20), ("é", 10, 3), (None, 60, 7), ("z", 200, 11), ("y", 3, 900)]:
        made += [(len(made) + i, " ".join(["w"] * (words + i % 3)), source, "x") for i in range(docs)]
    return made + [(None, "no id", "a", None), (7, "again", "a", "x"), (7, "again", "a", "x"),
                   (9001, None, "a", "x"), (9002, " \n\t", None, "x"), (9003, "", "only blanks", "x")]


def test_targets_are_met_and_no_document_is_read_too_often(spark, rows):
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(mixed) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for row in mixed:
        source = row.document.source
        assert row.size == len((row.document.text or "").split())
        assert 0 <= row.taken <= 2 * row.size
        assert row.taken == sum(r.words for r in row.reads)
        assert all(0 <= r.time <= 1 for r in row.reads)
        sizes[source] += row.size
        taken[source] += row.taken
        targets[source] = row.target
    expected = plain_targets(sizes)
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    assert {row.source_size for row in mixed if row.document.source == "B"} == {sizes["B"]}


def test_reruns_agree_whatever_the_partitions(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    first, second = (sorted(map(str, mixing.mix(docs.repartition(n)).collect())) for n in (2, 9))
    assert first == second


def test_schedules_move_sources_in_time(spark, rows):
    """The first source is read mostly early, the third mostly late, each as fast as its weight then."""
    order = mixing.training_order(spark.createDataFrame(rows, SCHEMA)).select("time", "words", "document.source").collect()
    assert [r.time for r in order] == sorted(r.time for r in order)
    share = {}
    for source in ("B", "z"):
        words = [(r.time, r.words) for r in order if r.source == source]
        share[source] = sum(w for t, w in words if t < 0.5) / sum(w for _, w in words)
    # Weights 3 to 1 have given (3 + 2) / 2 of 4 by half time; even weights a half.
    assert share["B"] == pytest.approx(0.625, abs=0.02)
    assert share["z"] == pytest.approx(0.5, abs=0.02)


def test_due_time_inverts_the_integral(spark):
    row = spark.range(101).select((F.col("id") / 100).alias("share"))
    for early, late in [(3.0, 1.0), (1.0, 1.0), (0.0, 2.0), (2.0, 0.0)]:
        for share, time in row.select("share", mixing.due_time(F.col("share"), F.lit(early), F.lit(late))).collect():
            assert early * time + (late - early) * time * time / 2 == pytest.approx(share * (early + late) / 2)


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).collect() == []
