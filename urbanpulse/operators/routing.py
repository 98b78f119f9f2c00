"""Fastest routes over the road network under current traffic.

Times spread from the trips' starting points along the segments, a few steps a
job, until no place gets a shorter time.  Start points are searched once however
many trips share them, and no task holds the network.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.session import shared_root

#: A jam still moves.
SLOWEST_KMH = 5.0
#: Steps along segments in one job; each is a join and an aggregate.
STEPS_PER_JOB = 4


def _recent(as_of: dt.datetime, hours: int) -> Column:
    at = F.lit(as_of).cast("timestamp_ntz")
    return F.col("timestamp").between(at - F.expr(f"interval {hours} hours"), at)


def segment_times(segments: DataFrame, camera_raw: DataFrame, gps_raw: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """``segments`` with ``minutes`` to drive each now, and ``free_minutes`` at its speed limit.

    A watched segment moves at its camera's mean speed of the last ``hours``.  The
    others, and those whose camera is silent, move at the limit, slowed down as much as
    vehicles in the whole city are against their usual speed.  Nothing is
    faster than the limit.
    """
    seen = (camera_raw.where(_recent(as_of, hours) & (F.col("speed") >= 0)).groupBy("camera_id")
            .agg(F.avg("speed").alias("camera_speed")))
    now = F.avg(F.when(_recent(as_of, hours), F.col("speed")))
    usual = F.avg(F.when(F.col("timestamp") <= F.lit(as_of).cast("timestamp_ntz"), F.col("speed")))
    flow = gps_raw.where("speed > 0").agg(F.least(F.lit(1.0), F.coalesce(now / usual, F.lit(1.0)))).first()[0]
    speed = F.greatest(F.lit(SLOWEST_KMH), F.least(F.col("speed_limit"), F.coalesce("camera_speed", F.col("speed_limit") * F.lit(flow))))
    return (segments.join(seen, "camera_id", "left")
            .select(*segments.columns, (60 * F.col("length_km") / speed).alias("minutes"),
                    (60 * F.col("length_km") / F.greatest(F.lit(SLOWEST_KMH), "speed_limit")).alias("free_minutes")))


def fastest_times(segments: DataFrame, starts: DataFrame) -> DataFrame:
    """start, node, minutes, route: the fastest way from each of ``starts`` to every node it reaches.

    ``segments`` need from_node, to_node, segment_id and positive ``minutes``.  Of
    equally fast ways one with fewer segments is taken, then one that comes by the
    lower last segment.
    """
    shared_root(segments.sparkSession)
    roads = (segments.where("from_node != to_node").groupBy("from_node", "to_node")
             .agg(F.min(F.struct("minutes", "segment_id")).alias("road"))
             .select(F.col("from_node").alias("node"), "to_node", "road.*").checkpoint(eager=True))
    best = F.min_by(F.struct("minutes", "route", "step"), F.struct("minutes", F.size("route"), F.element_at("route", -1)))
    found = starts.select("start", F.col("start").alias("node"), F.lit(0.0).alias("minutes"),
                          F.array(F.lit(0).cast("bigint")).alias("route"), F.lit(0).alias("step")).distinct()
    step = 0
    while True:
        for _ in range(STEPS_PER_JOB):
            onward = (found.where(F.col("step") == step).withColumnRenamed("minutes", "before").join(roads, "node")
                      .select("start", F.col("to_node").alias("node"), (F.col("before") + F.col("minutes")).alias("minutes"),
                              F.concat("route", F.array("segment_id")).alias("route"), F.lit(step + 1).alias("step")))
            found = found.unionByName(onward).groupBy("start", "node").agg(best.alias("best")).select("start", "node", "best.*")
            step += 1
        found = found.checkpoint(eager=True)
        if found.where(F.col("step") == step).isEmpty():
            return found.select("start", "node", "minutes", F.slice("route", 2, F.greatest(F.size("route") - 1, F.lit(0))).alias("route"))


def fastest_routes(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per request: minutes, distance_km, delay_minutes against free roads, and ``route``, its segments in order.

    A trip that ends where it starts takes no time.  Without a way there, or at a
    node that no segment touches, all four are NULL.
    """
    nodes = segments.select(F.explode(F.array("from_node", "to_node")).alias("start")).distinct()
    starts = requests.select(F.col("from_node").alias("start")).distinct().join(nodes, "start", "left_semi")
    times = fastest_times(segments, starts).withColumnsRenamed({"start": "from_node", "node": "to_node"})
    trips = requests.select("from_node", "to_node").distinct().join(times, ["from_node", "to_node"])
    lengths = (trips.select("from_node", "to_node", F.explode("route").alias("segment_id"))
               .join(segments.select("segment_id", "length_km", "free_minutes"), "segment_id")
               .groupBy("from_node", "to_node").agg(F.sum("length_km").alias("km"), F.sum("free_minutes").alias("free")))
    routes = trips.join(lengths, ["from_node", "to_node"], "left")
    return (requests.join(routes, ["from_node", "to_node"], "left")
            .select("request_id", "from_node", "to_node", F.round("minutes", 3).alias("minutes"),
                    F.when(F.col("minutes").isNotNull(), F.round(F.coalesce("km", F.lit(0.0)), 3)).alias("distance_km"),
                    F.round(F.col("minutes") - F.coalesce("free", F.lit(0.0)), 3).alias("delay_minutes"), "route"))
