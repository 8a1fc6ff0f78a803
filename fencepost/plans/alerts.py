"""Burglar alerts together with what the perimeter sensors reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencepost.operators.history import HUMAN_BAND
from fencepost.operators.nearby import around, last_before
from fencepost.plans import faces, feeds
from fencepost.session import cut_lineage
from fencepost.sources.tables import drop_copies


def telling_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``event_time, fence, n_breaches, n_movement, max_weight``: the readings that
    tell of people, summed up for each time (and fence, if a beam was broken)."""
    none, value = F.lit(0), F.col("value")
    beams = feeds.fence_lines(spark, data_dir).where("breach").select(
        "line_no", "event_time", F.col("region_id").alias("fence"), F.lit(1).alias("breach"), none.alias("movement"),
        F.lit(None).cast("double").alias("weight"))
    moving = (F.col("sensor_type") == "microwave") & (value > HUMAN_BAND[0]) & (value < HUMAN_BAND[1])
    weight = F.when((F.col("sensor_type") == "pressure") & (F.abs(value) < float("inf")), value)
    numbers = feeds.numeric_lines(spark, data_dir).select(
        "line_no", "event_time", F.lit(None).cast("string").alias("fence"), none.alias("breach"),
        F.when(moving, 1).otherwise(0).alias("movement"), weight.alias("weight")).where("movement = 1 OR weight IS NOT NULL")
    readings = drop_copies(beams.unionByName(numbers).where("event_time IS NOT NULL"), ["line_no"])
    return readings.groupBy("event_time", "fence").agg(
        F.sum("breach").alias("n_breaches"), F.sum("movement").alias("n_movement"), F.max("weight").alias("max_weight"))


def burglar_alert_evidence(spark: SparkSession, data_dir: str, seconds: float = 60) -> DataFrame:
    """Each burglar alert with the site's sensor readings around that time.

    An unknown face on camera may be a passer-by.  Broken fence beams, human
    movement and weight on the pressure pads within ``seconds`` before or after
    the picture, and the last breach before it, tell a break-in.  Cameras and
    sensors share no location, so the readings are those of the whole site.
    """
    alerts = faces.burglar_alerts(spark, data_dir)
    times = alerts.select(F.col("captured_at").alias("at")).where("at IS NOT NULL").distinct()
    moments = cut_lineage(telling_moments(spark, data_dir))
    sums = [F.sum("n_breaches").alias("n_breaches"), F.sum("n_movement").alias("n_movement"),
            F.max("max_weight").alias("max_weight")]
    evidence = (around(times, moments, seconds).groupBy("at", "fence").agg(*sums)
                .groupBy("at").agg(*sums, F.count("fence").alias("n_fences")))
    breaches = last_before(times, moments.where("n_breaches > 0")).withColumnRenamed("last_at", "last_breach_at")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_breaches", "n_fences", "n_movement")]
    return (alerts.withColumnRenamed("captured_at", "at").join(evidence, "at", "left").join(breaches, "at", "left")
            .select("image_id", "camera_id", F.col("at").alias("captured_at"), "n_unknown", *counts, "max_weight", "last_breach_at"))


ALERT_EVIDENCE_SQL = f"""WITH alerts AS ({faces.BURGLAR_ALERTS_SQL}),
numbers AS ({feeds.NUMERIC_READINGS_SQL}),
breaches AS (SELECT event_time, region_id FROM ({feeds.FENCE_STATUS_SQL}) WHERE breach),
near_breaches AS (
  SELECT image_id, count(event_time) AS n_breaches, count(DISTINCT region_id) AS n_fences
  FROM alerts JOIN breaches ON event_time BETWEEN captured_at - INTERVAL 60 SECOND AND captured_at + INTERVAL 60 SECOND
  GROUP BY image_id
),
near_numbers AS (
  SELECT image_id, count(*) FILTER (WHERE sensor_type = 'microwave' AND value > 90 AND value < 120) AS n_movement,
         max(value) FILTER (WHERE sensor_type = 'pressure' AND isfinite(value)) AS max_weight
  FROM alerts JOIN numbers ON event_time BETWEEN captured_at - INTERVAL 60 SECOND AND captured_at + INTERVAL 60 SECOND
  GROUP BY image_id
),
earlier AS (
  SELECT image_id, max(event_time) AS last_breach_at FROM alerts JOIN breaches ON event_time <= captured_at GROUP BY image_id
)
SELECT image_id, camera_id, captured_at, n_unknown, coalesce(n_breaches, 0) AS n_breaches, coalesce(n_fences, 0) AS n_fences,
       coalesce(n_movement, 0) AS n_movement, max_weight, last_breach_at
FROM alerts LEFT JOIN near_breaches USING (image_id) LEFT JOIN near_numbers USING (image_id) LEFT JOIN earlier USING (image_id)
"""
