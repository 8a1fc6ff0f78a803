"""Plan shape: batch jobs stay in the JVM, and scans read only what they need."""

import inspect
import re
import tempfile

import pytest

from fencepost.plans import activity, faces, feeds, history, model
from fencepost.streaming import feeds as streaming

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def _jobs():
    for module in (feeds, history, faces, model):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and \
                    sig.return_annotation in ("DataFrame", "'DataFrame'"):
                yield f"{module.__name__.rsplit('.', 1)[1]}.{name}", fn


# Pixels are rewritten by array slices; everything else stays in the JVM.
JOBS = {name: job for name, job in _jobs() if name != "faces.frames_with_pixels"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plan(spark, sf0001, name):
    df = JOBS[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan], plan[:2000]


def test_feed_scan_is_pruned_and_filtered(spark, sf0001):
    plan = feeds.numeric_readings(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "PushedFilters: [In(feed" in plan or "feed IN (microwave,pressure)" in plan


def test_pixels_are_shuffled_once(spark, sf0001):
    df = faces.frames_with_pixels(spark, sf0001)

    def with_pixels(node):
        children = node.children()
        own = "Exchange" in node.nodeName() and "image#" in node.output().mkString(",")
        return own + sum(with_pixels(children.apply(i)) for i in range(children.size()))

    plan = df._jdf.queryExecution().executedPlan().initialPlan()
    assert with_pixels(plan) == 1, plan.treeString()


def test_earlier_rows_are_read_by_key_range(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="keys-")
    spark.range(1000).withColumnRenamed("id", "line_no").write.mode("overwrite").parquet(folder)
    fresh = spark.range(990, 1010).withColumnRenamed("id", "line_no")
    left = streaming.unwritten(fresh, spark.read.parquet(folder), ["line_no"])
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(line_no,990), LessThanOrEqual(line_no,1009)" in plan
    assert sorted(row["line_no"] for row in left.collect()) == list(range(1000, 1010))


def exchanged(node):
    """The columns that each shuffle of a plan moves."""
    children = node.children()
    own = [node.output().mkString(",")] if node.nodeName() == "Exchange" else []
    return own + [columns for i in range(children.size()) for columns in exchanged(children.apply(i))]


def test_faces_are_compared_by_plain_columns_first(spark, sf0001):
    for job in (faces.face_gallery_matches, faces.identify_faces, faces.unknown_faces):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        condition = next(line for line in plan.splitlines() if "BroadcastNestedLoopJoin" in line)
        assert "face_0" in condition, condition[:500]


def test_comparison_of_faces_is_compiled(spark, sf0001):
    for job in (faces.face_gallery_matches, faces.identify_faces, faces.unknown_faces):
        df = job(spark, sf0001)
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"\*\(\d+\) BroadcastNestedLoopJoin", plan), plan[:2000]


def test_approximate_matching_moves_no_embeddings(spark, sf0001):
    plan = faces.approx_face_matches(spark, sf0001)._jdf.queryExecution().executedPlan().initialPlan()
    moved = exchanged(plan)
    assert moved and not [columns for columns in moved if "embedding" in columns], moved


def test_visits_compare_faces_once(spark, sf0001):
    plan = activity.person_visits(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan
