"""Grouping of unknown faces by buckets of random projections, against all pairs."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fencepost.operators import faces as fc
from fencepost.plans import faces as fp
from tests.conftest import data_root


def true_groups(vectors):
    """The group of each vector, by comparing every pair."""
    group = np.arange(len(vectors))
    for i, vector in enumerate(vectors):
        near = np.flatnonzero(np.sqrt(((vectors - vector) ** 2).sum(1)) <= fc.TOLERANCE)
        group[np.isin(group, group[near])] = group[near].min()
    return group


@pytest.fixture(scope="module")
def unknown(spark):
    return fp.unknown_embeddings(spark, os.path.join(data_root(), "sf0.1"), fc.TOLERANCE).orderBy("image_id", "face_idx").persist()


def test_groups_are_nearly_whole_and_never_mixed(spark, unknown):
    rows = unknown.collect()
    label = {row.node: row.label for row in fp.stranger_groups(unknown).collect()}
    parts = defaultdict(Counter)
    for group, row in zip(true_groups(np.array([row.embedding for row in rows])), rows):
        parts[group][label[row.node]] += 1
    several = [found for found in parts.values() if sum(found.values()) > 1]
    assert sum(max(found.values()) for found in several) >= 0.9 * sum(sum(found.values()) for found in several)
    assert len({name for found in parts.values() for name in found}) == sum(len(found) for found in parts.values())


def test_buckets_hold_few_others(unknown):
    """Faces meet the first and last of their buckets: a small share of all pairs."""
    faces = unknown.count()
    placed = fc.bucketed(unknown, fc.TOLERANCE, 14, 20).select("node", F.explode("buckets").alias("bucket"))
    met = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").agg(F.sum("n")).first()[0]
    assert 2 * met < 0.06 * faces * (faces - 1) / 2


def test_sightings_add_up(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = fp.recurring_unknown_faces_by_day(spark, folder).collect()
        seen = fp.unknown_embeddings(spark, folder, fc.TOLERANCE).where("captured_at IS NOT NULL")
        found, expected = Counter(), Counter()
        for row in rows:
            found[row.camera_id, row.day] += row.n_faces
        for camera, day in seen.select("camera_id", F.to_date("captured_at")).collect():
            expected[camera, day] += 1
        assert found == expected
        days = defaultdict(set)
        for row in rows:
            days[row.group_image_id, row.group_face_idx].add(row.day)
        for row in rows:
            own = len(days[row.group_image_id, row.group_face_idx])
            assert row.group_days == own and row.return_rank == 1 + sum(len(other) > own for other in days.values())


def test_embeddings_of_other_lengths_and_missing_values(spark):
    # Vectors made up for the test.
    faces = spark.createDataFrame([(1, [0.1, 0.2]), (2, [0.1, 0.2, 0.0]), (3, None), (4, [None, 0.2]), (5, [0.1, 0.2]), (6, [])],
                                  "node long, embedding array<double>")
    assert {row.node: row.label for row in fp.stranger_groups(faces).collect()} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 1, 6: 6}


def test_every_close_pair_is_found_once(spark):
    # Vectors made up for the test, some of them equal, of another length or with a missing value.
    random = np.random.default_rng(4)
    vectors = (random.normal(size=(300, 70)) * 0.065).tolist()
    vectors += [vectors[0], vectors[1][:69], [None, *vectors[2][1:]], None, []]
    faces = spark.createDataFrame(list(enumerate(vectors)), "node long, embedding array<double>")
    found = [(row.src, row.dst) for row in fc.close_faces(faces, 0.7, most_pairs=10_000).collect()]
    whole = np.array(vectors[:301])
    near = np.sqrt(((whole[:, None] - whole[None]) ** 2).sum(2)) <= 0.7
    expected = {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}
    assert 100 < len(expected) < 40_000 and sorted(found) == sorted(expected)
