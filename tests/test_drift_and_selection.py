"""Drift of live data from training data, and the choice of the classifier."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fencepost.operators import model as ml
from fencepost.operators.drift import largest_difference
from fencepost.operators.metrics import roc_auc
from fencepost.plans import model as mp
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_drift_matches_sql(spark, which, odd, sf001):
    folder = odd if which == "odd" else sf001
    assert_same(mp.live_drift_report(spark, folder), folder, mp.LIVE_DRIFT_SQL)


def brute_force(sample, reference):
    limits = np.unique(np.concatenate([sample, reference]))
    return max(abs((reference <= x).mean() - (sample <= x).mean()) for x in limits)


@pytest.mark.parametrize("ranges", [2, 7, 256])
def test_largest_difference_equals_brute_force(spark, ranges):
    chance = np.random.default_rng(2)
    reference = {"a": np.round(chance.normal(size=900), 1), "b": np.repeat(3.0, 50), "c": np.array([1.0, 2, 3, 4])}
    samples = {("s", "a"): np.round(chance.normal(1, 2, 300), 1), ("t", "a"): reference["a"], ("s", "b"): np.array([3.0, 4.0]),
               ("t", "b"): np.array([9.0]), ("s", "c"): np.array([3.0, 4.0]), ("t", "c"): np.array([-1.0, 9.0]), ("s", "d"): np.array([1.0])}
    left = spark.createDataFrame([(*key, float(v)) for key, values in samples.items() for v in values], "sample string, feature string, value double")
    right = spark.createDataFrame([(key, float(v)) for key, values in reference.items() for v in values], "feature string, value double")
    found = {(row["sample"], row.feature): row.drift for row in largest_difference(left, right, ranges).collect()}
    assert found == pytest.approx({key: brute_force(values, reference[key[1]]) for key, values in samples.items() if key[1] in reference})
    assert found["s", "c"] == 0.5 and found["t", "a"] == 0 and found["t", "b"] == 1


def test_no_training_rows(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/frame_lines.parquet").write.parquet(f"{tmp_path}/frame_lines.parquet")
    spark.read.parquet(f"{sf0001}/sensor_history.parquet").limit(0).write.parquet(f"{tmp_path}/sensor_history.parquet")
    rows = mp.live_drift_report(spark, str(tmp_path)).collect()
    assert rows and all(row.drift is None and row.train_mean is None for row in rows)
    assert [tuple(row) for row in mp.intrusion_model_selection(spark, str(tmp_path), (3, 5)).collect()] == [
        (3, None, False, None), (5, None, False, None)]


def test_selection_by_folds_and_without_the_test_rows(spark, sf001, tmp_path):
    depths, saved = (1, 4), f"{tmp_path}/model"
    rows = {row.max_depth: row for row in mp.intrusion_model_selection(spark, sf001, depths, saved).collect()}
    train, test = mp.split(mp.modelling_rows(spark, sf001))
    areas = []
    for k in range(1, 5):
        model = ml.classifier_pipeline(max_depth=4).fit(train.where(F.col("record_id") % 5 != k).withColumn("label", F.col("label").cast("double")))
        areas.append(roc_auc(ml.predict(model, train.where(F.col("record_id") % 5 == k)), "probability"))
    assert rows[4].mean_auc == pytest.approx(np.mean(areas), abs=0.02)
    assert rows[4].selected and not rows[1].selected and rows[1].test_auc is None
    assert rows[4].mean_auc >= 0.8 and rows[4].test_auc >= 0.8
    assert rows[4].test_auc == roc_auc(ml.predict(PipelineModel.load(saved), test), "probability")

    # Test rows with labels turned round change the test result, and nothing else.
    history = spark.read.parquet(f"{sf001}/sensor_history.parquet")
    turned = F.when(F.col("record_id") % 5 == 0, 1 - F.col("label")).otherwise(F.col("label"))
    history.withColumn("label", turned).coalesce(1).write.parquet(f"{tmp_path}/turned/sensor_history.parquet")
    again = {row.max_depth: row for row in mp.intrusion_model_selection(spark, f"{tmp_path}/turned", depths).collect()}
    assert [again[d].selected for d in depths] == [rows[d].selected for d in depths]
    assert again[4].mean_auc == pytest.approx(rows[4].mean_auc, abs=0.02)
    assert again[4].test_auc < 0.3
