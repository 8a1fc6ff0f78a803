"""Who was on site, and when zones were busier than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencepost.operators.history import HUMAN_BAND
from fencepost.plans import faces, feeds
from fencepost.session import cut_lineage


def unusual_movement_hours(spark: SparkSession, data_dir: str, min_days: int = 7, deviations: float = 3.0) -> DataFrame:
    """Hours in which a zone saw far more human movement than it does at that time of day.

    An hour is compared with the mean (``usual``) and sample deviation
    (``spread``) of the zone's same hours on all other dates, ``min_days`` or
    more of them.  Hours without any reading are unknown and count nowhere.

    Readings are summed up by hour before anything is compared, so a window
    holds one row per date.
    """
    low, high = HUMAN_BAND
    value, region = F.col("value"), F.col("region_id")
    readings = (feeds.finite_readings(spark, data_dir).filter((F.col("sensor_type") == "microwave") & region.isNotNull())
                .select("line_no", region, F.date_trunc("hour", "event_time").alias("hour_start"),
                        ((value > low) & (value < high)).alias("moved")).distinct())
    hours = readings.groupBy("region_id", "hour_start").agg(F.count_if("moved").alias("n_movement"))
    # The other dates' sums are the whole sums less the hour's own part.
    alike = Window.partitionBy("region_id", F.hour("hour_start"))
    own = F.col("n_movement").cast("double")
    days = F.count("*").over(alike) - 1
    total, squares = F.sum(own).over(alike) - own, F.sum(own * own).over(alike) - own * own
    compared = hours.select("*", days.alias("days"), total.alias("total"), squares.alias("squares")).filter(
        F.col("days") >= max(min_days, 2))
    days, total = F.col("days"), F.col("total")
    variance = (days * F.col("squares") - total * total) / (days * (days - 1))
    return (compared.select("region_id", "hour_start", "n_movement", (total / days).alias("usual"),
                            F.sqrt(F.greatest(variance, F.lit(0.0))).alias("spread"))
            .filter(own > F.col("usual") + deviations * F.col("spread")))


def visits(sightings: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Merge sightings (``name, captured_at, camera_id, image_id``) into visits.

    A person's visit ends where the next sighting comes more than ``pause``
    later.  Sightings are ordered day by day; the last time of a person's
    earlier days and the number of visits begun in them come from a table with
    one row per person and day, so nobody's sightings meet in one task.
    """
    at = F.col("captured_at")
    days = sightings.withColumn("day", F.to_date(at))
    earlier_days = Window.partitionBy("name").orderBy("day")
    ends = days.groupBy("name", "day").agg(F.max(at).alias("end")).select(
        "name", "day", F.lag("end").over(earlier_days).alias("end_before"))
    today = Window.partitionBy("name", "day").orderBy(at)
    before = F.coalesce(F.lag(at).over(today), F.col("end_before"))
    begun = days.join(ends, ["name", "day"]).withColumn(
        "begins", F.coalesce(at > before + F.expr(f"INTERVAL {pause}"), F.lit(True)).cast("int"))
    counts = begun.groupBy("name", "day").agg(F.sum("begins").alias("begun")).select(
        "name", "day", F.coalesce(F.sum("begun").over(earlier_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    numbered = begun.join(counts, ["name", "day"]).withColumn("visit", F.sum("begins").over(today) + F.col("offset"))
    return numbered.groupBy("name", "visit").agg(
        F.min(at).alias("visit_start"), F.max(at).alias("visit_end"),
        F.min(F.struct(at, "camera_id"))["camera_id"].alias("first_camera"),
        F.min(F.struct(-F.unix_micros(at), "camera_id"))["camera_id"].alias("last_camera"),
        F.count_distinct("image_id").alias("n_frames"), F.count_distinct("camera_id").alias("n_cameras")).drop("visit")


def person_visits(spark: SparkSession, data_dir: str, pause: str = "30 minutes") -> DataFrame:
    """Each watch-listed person's visits: when they came and left, and by which cameras."""
    named = faces.identified(spark, data_dir).filter(F.col("name").isNotNull()).select("image_id", "name")
    seen = named.join(faces.frames_info(spark, data_dir), "image_id").filter(F.col("captured_at").isNotNull())
    # Visits read their sightings several times; faces are compared with the watch list once.
    return visits(cut_lineage(seen.select("name", "captured_at", "camera_id", "image_id").distinct()), pause)


# ------------------------------------------------------------ SQL statements

UNUSUAL_HOURS_SQL = f"""WITH {feeds._READINGS_CTE},
hours AS (
  SELECT region_id, date_trunc('hour', event_time) AS hour_start,
         count(*) FILTER (WHERE value > 90 AND value < 120) AS n_movement
  FROM finite_rows WHERE sensor_type = 'microwave' AND region_id IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT h.region_id, h.hour_start, h.n_movement, avg(o.n_movement) AS usual,
         stddev_samp(o.n_movement) AS spread
  FROM hours h JOIN hours o ON o.region_id = h.region_id AND o.hour_start <> h.hour_start
       AND epoch_us(o.hour_start) % 86400000000 = epoch_us(h.hour_start) % 86400000000
  GROUP BY ALL HAVING count(*) >= 7
)
SELECT * FROM compared WHERE n_movement > usual + 3 * spread
"""

PERSON_VISITS_SQL = f"""WITH {faces._PROBES_CTE},
seen AS (
  SELECT name, image_id, camera_id, captured_at,
         lag(captured_at) OVER (PARTITION BY name ORDER BY captured_at) AS before
  FROM named JOIN frame_info USING (image_id) WHERE name IS NOT NULL AND captured_at IS NOT NULL
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR captured_at > before + INTERVAL 30 MINUTE)
              OVER (PARTITION BY name ORDER BY captured_at) AS visit
  FROM seen
),
bounds AS (
  SELECT *, min(captured_at) OVER v AS visit_start, max(captured_at) OVER v AS visit_end
  FROM numbered WINDOW v AS (PARTITION BY name, visit)
)
SELECT name, visit_start, visit_end,
       min(camera_id) FILTER (WHERE captured_at = visit_start) AS first_camera,
       min(camera_id) FILTER (WHERE captured_at = visit_end) AS last_camera,
       count(DISTINCT image_id) AS n_frames, count(DISTINCT camera_id) AS n_cameras
FROM bounds GROUP BY name, visit, visit_start, visit_end
"""
