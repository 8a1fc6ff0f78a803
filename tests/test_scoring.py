"""Streamed frame scores equal the saved model's batch scores; the hourly
zone risk agrees with the per-frame scores."""

import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fencepost.plans import feeds, streams


def test_stream_scores_equal_batch_scores(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "m")
    streamed = streams.score_frame_stream(spark, sf001, model_dir=path)
    batch = streams.score_frames(feeds.clean_frame_rows(spark, sf001), PipelineModel.load(path))
    assert streamed.count() == batch.count() == streamed.select("line_no").distinct().count()
    joined = streamed.alias("s").join(batch.alias("b"), "line_no")
    assert joined.count() == batch.count()
    assert joined.filter((F.col("s.probability") != F.col("b.probability"))
                         | (F.col("s.prediction") != F.col("b.prediction"))).count() == 0
    assert streamed.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_zone_risk_agrees_with_frame_scores(spark, sf001):
    risk = {(r["zone"], r["hour_start"]): r
            for r in streams.intrusion_risk_by_region_hour(spark, sf001).collect()}
    frames = feeds.clean_frame_rows(spark, sf001).select(
        F.regexp_replace("mw_region_id", "^mw", "").alias("zone"),
        F.date_trunc("hour", F.timestamp_millis("time")).alias("hour_start")).collect()
    counts = {}
    for f in frames:
        counts[(f["zone"], f["hour_start"])] = counts.get((f["zone"], f["hour_start"]), 0) + 1
    assert {k: r["n_frames"] for k, r in risk.items()} == counts
    for r in risk.values():
        assert 0 <= r["n_alerts"] <= r["n_frames"] and 0.0 <= r["mean_probability"] <= 1.0
