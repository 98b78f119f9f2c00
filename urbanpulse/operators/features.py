"""Model-ready features for traffic speed: what was known before each camera reading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions import rules
from urbanpulse.functions.timeparse import utc_micros
from urbanpulse.operators.trends import first_reports

MINUTE = 60_000_000


def known_before(moments: DataFrame, values: DataFrame, key: str, minutes: int) -> DataFrame:
    """For each moment (``key``, ``at`` in microseconds), what ``values`` held strictly earlier under the same key.

    ``latest`` is the last non-null ``latest``, however old; ``n`` and ``total`` are sums over the
    ``minutes`` before, start included.  Both inputs have one row per key and ``at``.

    Rows are ordered within a key's minute only.  Whole minutes are summed first, so the
    ordering across minutes sees one row a minute, however busy the key.
    """
    # A window is the end of its first minute, whole minutes, and the start of its last one.
    ends = moments.select(key, F.col("at").alias("moment"), F.explode(F.array(F.lit(0), F.lit(-minutes * MINUTE))).alias("shift"))
    rows = (ends.withColumn("at", F.col("moment") + F.col("shift")).unionByName(values, allowMissingColumns=True)
            .withColumns({"minute": F.floor(F.col("at") / MINUTE), "is_value": F.col("moment").isNull()}))
    # At equal times a moment comes before the values: they are not earlier.
    minute = Window.partitionBy(key, "minute")
    earlier = minute.orderBy("at", "is_value").rowsBetween(Window.unboundedPreceding, 0)
    later = minute.orderBy(F.desc("at"), F.desc("is_value")).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.select(key, "minute", "moment", "shift", F.last("latest", True).over(earlier).alias("newest"),
                         *(F.sum(c).over(w).alias(f"{c}_{name}") for c in ("n", "total") for name, w in (("earlier", earlier), ("later", later)))
                         ).where("moment is not null")
    before = Window.partitionBy(key).orderBy("minute")
    whole = before.rangeBetween(1 - minutes, -1)
    by_minute = (rows.groupBy(key, "minute").agg(F.max_by("latest", F.when(F.col("latest").isNotNull(), F.col("at"))).alias("latest"),
                                                 F.sum("n").alias("n"), F.sum("total").alias("total"))
                 .select(key, "minute", F.last("latest", True).over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"),
                         F.sum("n").over(whole).alias("n_whole"), F.sum("total").over(whole).alias("total_whole")))
    now = F.col("shift") == 0

    def added(c: str):
        parts = F.when(now, F.coalesce(f"{c}_earlier", F.lit(0)) + F.coalesce(f"{c}_whole", F.lit(0))).otherwise(F.coalesce(f"{c}_later", F.lit(0)))
        return F.sum(parts).alias(c)

    return (within.join(by_minute, [key, "minute"]).groupBy(key, F.col("moment").alias("at"))
            .agg(F.first(F.when(now, F.coalesce("newest", "carried")), True).alias("latest"), added("n"), added("total")))


def traffic_speed_features(traffic_raw: DataFrame, weather_raw: DataFrame, emergency_raw: DataFrame) -> DataFrame:
    """One row per camera reading with a speed: the speed to predict, and the traffic, weather and incidents before it.

    Weather and incidents are those of the reading's district, NULL for a reading
    without a complete location.
    """
    district = F.when(rules.latitude("location").isNotNull(), rules.district(rules.latitude("location"))).alias("district")
    readings = (traffic_raw.where(F.col("camera_id").isNotNull() & F.col("timestamp").isNotNull() & (F.abs("speed") < float("inf")))
                .select(F.col("id").alias("event_id"), "camera_id", F.col("timestamp").alias("event_time"), "speed", district,
                        utc_micros("timestamp").alias("at")))
    speeds = readings.groupBy("camera_id", "at").agg(F.min_by("speed", "event_id").alias("latest"), F.count("*").alias("n"), F.sum("speed").alias("total"))
    traffic = known_before(speeds.select("camera_id", "at"), speeds, "camera_id", 24 * 60)

    measured = F.struct(*(F.when(F.col(c) != -999, F.col(c)).alias(c) for c in ("temperature", "wind_speed", "precipitation")))
    weather = weather_raw.where("timestamp is not null").select("id", district, utc_micros("timestamp").alias("at"), measured.alias("latest"), F.lit(0).alias("n"))
    incidents = first_reports(emergency_raw).select(district, utc_micros("first_seen").alias("at"), F.lit(1).alias("n"))
    events = (weather.unionByName(incidents, allowMissingColumns=True).where("district is not null").groupBy("district", "at")
              .agg(F.min_by("latest", "id").alias("latest"), F.sum("n").alias("n"), F.lit(0).alias("total")))
    around = known_before(readings.where("district is not null").select("district", "at").distinct(), events, "district", 60)

    return (readings.join(traffic.select("camera_id", "at", F.col("latest").alias("previous_speed"), F.try_divide("total", "n").alias("mean_speed_24h")),
                          ["camera_id", "at"])
            .join(around.select("district", "at", "latest", F.col("n").alias("incidents_1h")), ["district", "at"], "left")
            .select("event_id", "camera_id", "event_time", "speed", F.hour("event_time").alias("hour"), (F.dayofweek("event_time") - 1).alias("day_of_week"),
                    "previous_speed", "mean_speed_24h", "latest.temperature", "latest.wind_speed", "latest.precipitation", "incidents_1h"))
