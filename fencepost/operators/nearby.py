"""Look up what happened around, or last before, given times.

No lookup sorts all events: times are cut into slots, events meet only the times
of their own or a neighbouring slot, and what lies further back is known from
one row for each slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000


def slot(micros: Column, length: int) -> Column:
    return F.floor(micros / length)


def around(times: DataFrame, events: DataFrame, seconds: float, at: str = "at", event_time: str = "event_time") -> DataFrame:
    """Every pair of a time of ``times`` (column ``at``) and an event at most ``seconds`` before or after it.

    Summarise ``events`` by time first: then a busy minute holds no more rows
    than it has distinct times, whatever the number of readings.
    """
    reach = int(seconds * 1_000_000)
    length = max(reach, 1)
    micros, event = F.unix_micros(at), F.unix_micros(event_time)
    slots = F.explode(F.sequence(slot(micros - reach, length), slot(micros + reach, length)))
    return (times.withColumn("_slot", slots).join(events.withColumn("_slot", slot(event, length)), "_slot")
            .where(event.between(micros - reach, micros + reach)).drop("_slot"))


def last_before(times: DataFrame, events: DataFrame, at: str = "at", event_time: str = "event_time") -> DataFrame:
    """``at, last_at``: the latest event at or before each distinct time; NULL if there is none.

    Times are ordered within their hour only.  Earlier hours count with their
    latest event, so what is ordered across hours has one row for each.
    """
    points = (times.select(F.col(at).alias("at"), F.lit(None).cast("timestamp").alias("event")).distinct()
              .unionByName(events.select(F.col(event_time).alias("at"), F.col(event_time).alias("event")).distinct())
              .where(F.col("at").isNotNull()).withColumn("hour", slot(F.unix_micros("at"), HOUR)))
    hours = points.groupBy("hour").agg(F.max("event").alias("latest"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("hour", F.max("latest").over(earlier).alias("before"))
    so_far = F.max("event").over(Window.partitionBy("hour").orderBy("at"))
    return (points.withColumn("within", so_far).where(F.col("event").isNull()).join(hours, "hour")
            .select("at", F.coalesce("within", "before").alias("last_at")))
