"""The emergency vehicles nearest to each incident."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions import rules
from urbanpulse.functions.timeparse import utc_micros
from urbanpulse.operators.trends import EARTH_RADIUS_KM, first_reports, great_circle_km
from urbanpulse.session import shared_root

#: Edges of the search cells on a sphere of radius 1: the whole sphere, then about 300 km down to 1 km.
CELL_EDGES = (4.0, 0.05, 0.02, 0.01, 0.005, 0.002, 0.001, 0.0005, 0.0002)


def _located(df: DataFrame) -> DataFrame:
    """Rows with a finite ``place``: lat and lng, and x, y and z on the unit sphere."""
    lat, lng = rules.latitude("location"), rules.longitude("location")
    p, q = F.radians(lat), F.radians(lng)
    return (df.where((F.abs(lat) < float("inf")) & (F.abs(lng) < float("inf")))
            .withColumn("place", F.struct(lat.alias("lat"), lng.alias("lng"), (F.cos(p) * F.cos(q)).alias("x"),
                                          (F.cos(p) * F.sin(q)).alias("y"), F.sin(p).alias("z"))).drop("location"))


def _cell(level: Column, edge: Column, shift: tuple[float, float, float] = (0, 0, 0)) -> Column:
    """The cube of a level that holds ``place`` on the unit sphere, or one beside it.  Poles and the date line need no special case."""
    return F.struct(level.alias("level"), *(F.floor(F.col("place")[axis] / edge + s).alias(axis) for axis, s in zip("xyz", shift)))


def _edge(level: Column) -> Column:
    return F.get(F.array(*map(F.lit, CELL_EDGES)), level)


def _own_cells() -> Column:
    """The cell that holds ``place``, on every level."""
    return F.array(*(_cell(F.lit(level), F.lit(edge)) for level, edge in enumerate(CELL_EDGES)))


def vehicle_stays(gps_raw: DataFrame, window_minutes: int) -> DataFrame:
    """Where each emergency vehicle stands, and for which moments: from ``at`` up to but not including ``until``.

    A stay ends with the vehicle's next reading, at the latest after the window.
    Readings are ordered within slots as long as the window; only the first
    reading of the next slot can end a slot's last stay.  ``slot`` repeats a stay for each slot it touches.
    """
    reach = window_minutes * 60_000_000
    rows = (_located(gps_raw.where("device_id is not null and timestamp is not null and lower(vehicle_type) = 'emergency'")
                     .select("device_id", "id", "timestamp", "location"))
            .withColumn("at", utc_micros("timestamp")).withColumn("began", F.floor(F.col("at") / reach)))
    following = rows.groupBy("device_id", (F.col("began") - 1).alias("began")).agg(F.min("at").alias("following"))
    in_slot = Window.partitionBy("device_id", "began").orderBy("at", "id")
    return (rows.withColumn("next", F.lead("at").over(in_slot)).join(following, ["device_id", "began"], "left")
            .withColumn("until", F.least(F.coalesce("next", "following"), F.col("at") + reach + 1)).where("until > at")
            .select("device_id", F.col("timestamp").alias("seen_at"), "place", "at", "until",
                    F.explode(F.sequence("began", F.floor((F.col("until") - 1) / reach))).alias("slot")))


def stays_by_cell(stays: DataFrame) -> DataFrame:
    """Each stay once a level, with the ``cell`` it lies in."""
    return (stays.withColumn("cell", F.explode(_own_cells()))
            .select("slot", "cell", "device_id", "seen_at", F.col("place").alias("stands"), "at", "until"))


def with_levels(incidents: DataFrame, stays: DataFrame, k: int) -> DataFrame:
    """``incidents`` (slot, place, ...) with the ``levels`` to search one after another.

    First the smallest cells that hold several times ``k`` stays, then those with ten times as many, then the whole sphere.
    """
    held = stays.groupBy("slot", "cell").agg(F.count("*").alias("held")).where(F.col("held") >= 6 * k)
    smallest = [F.coalesce(F.max(F.when(F.col("held") >= n * k, F.col("cell.level"))), F.lit(0)) for n in (6, 60)]
    return (incidents.withColumn("cell", F.explode(_own_cells())).join(held, ["slot", "cell"], "left")
            .groupBy(*incidents.columns).agg(F.array(*smallest, F.lit(0)).alias("levels")))


def vehicles_around(incidents: DataFrame, stays: DataFrame, level: Column) -> DataFrame:
    """Each incident with the vehicles that stood in its cells of ``level`` at its moment.

    The cells are the two nearest along each axis, so what lies outside them is further off than half an edge.
    """
    cells = F.array(*(_cell(level, _edge(level), (x, y, z)) for x in (-0.5, 0.5) for y in (-0.5, 0.5) for z in (-0.5, 0.5)))
    return (incidents.select("incident_id", "place", "moment", "slot", F.explode(cells).alias("cell")).join(stays, ["slot", "cell"])
            .where("at <= moment and moment < until")
            .select("incident_id", "device_id", "seen_at", F.round(great_circle_km(F.col("place"), F.col("stands")), 3).alias("distance_km")))


def nearest_responders(emergency_raw: DataFrame, gps_raw: DataFrame, k: int = 3, window_minutes: int = 60) -> DataFrame:
    """Per incident the ``k`` emergency vehicles nearest to it when it was first reported, by each one's last position in the window.

    incident_id, position (from 1), first_seen, device_id, seen_at, distance_km.  An
    incident without any vehicle has one row with NULLs.  The search starts in cells
    as small as the vehicles there allow, so what an incident meets doesn't grow with the fleet;
    incidents whose ``k`` nearest might lie further off go on to larger cells.
    """
    shared_root(emergency_raw.sparkSession)
    stays = stays_by_cell(vehicle_stays(gps_raw, window_minutes)).checkpoint()
    incidents = (_located(first_reports(emergency_raw)).withColumn("moment", utc_micros("first_seen"))
                 .select("incident_id", "first_seen", "place", "moment", F.floor(F.col("moment") / (window_minutes * 60_000_000)).alias("slot")))
    pending = with_levels(incidents, stays, k).checkpoint()
    nearest_first = Window.partitionBy("incident_id").orderBy("distance_km", "device_id")
    settled = []
    for search in range(3):
        level = F.col("levels")[search]
        found = (vehicles_around(pending, stays, level)
                 .withColumn("position", F.row_number().over(nearest_first)).where(F.col("position") <= k)
                 .groupBy("incident_id").agg(F.sort_array(F.collect_list(F.struct("position", "device_id", "seen_at", "distance_km"))).alias("nearest")))
        searched = pending.join(found, "incident_id", "left").checkpoint()
        # Half an edge in km along the surface; distances are rounded to a metre.
        beyond = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(_edge(level) / 4, F.lit(1.0))) - 0.001
        complete = (level == 0) | F.coalesce(F.get("nearest", F.lit(k - 1))["distance_km"] < beyond, F.lit(False))
        settled.append(searched.where(complete))
        pending = searched.where(~complete).drop("nearest")
    return (reduce(DataFrame.unionByName, settled).select("incident_id", "first_seen", F.explode_outer("nearest").alias("near"))
            .select("incident_id", F.coalesce("near.position", F.lit(1)).alias("position"), "first_seen",
                    "near.device_id", "near.seen_at", "near.distance_km"))
