"""Fleet metrics, emergency trends and the effect of incidents on traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions import rules
from urbanpulse.functions.timeparse import utc_micros
from urbanpulse.operators.analytics import incident_lifecycle

EARTH_RADIUS_KM = 6371.0


# ---------------------------------------------------------------- fleet

def great_circle_km(a: Column, b: Column) -> Column:
    """Distance between two (lat, lng) structs in degrees on a sphere; NULL if either is."""
    lat, lng = (F.radians(b[c] - a[c]) / 2 for c in ("lat", "lng"))
    h = F.pow(F.sin(lat), 2) + F.cos(F.radians(a["lat"])) * F.cos(F.radians(b["lat"])) * F.pow(F.sin(lng), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def fleet_metrics(vehicle_raw: DataFrame, gps_raw: DataFrame) -> DataFrame:
    """Per device and date: readings, speeds, and the distance between consecutive positions.

    Legs are measured within each minute and then between the minutes of a
    day, so no task sorts more than a device's minute or 1,440 summaries.
    """
    def readings(rows: DataFrame, source: int) -> DataFrame:
        return rows.select("device_id", "timestamp", "speed", "location", F.struct("timestamp", "id", F.lit(source).alias("source")).alias("at"))

    lat, lng = rules.latitude("location"), rules.longitude("location")
    finite = (F.abs(lat) < float("inf")) & (F.abs(lng) < float("inf"))
    rows = (readings(vehicle_raw, 0).unionByName(readings(gps_raw, 1)).where("device_id is not null and timestamp is not null")
            .withColumns({"minute": F.date_trunc("minute", "timestamp"),
                          "place": F.when(finite, F.struct(lat.alias("lat"), lng.alias("lng")))}))
    before = Window.partitionBy("device_id", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (rows.withColumn("leg", great_circle_km(F.last("place", True).over(before), F.col("place")))
               .groupBy("device_id", "minute").agg(
                   F.count("*").alias("readings"), F.sum("speed").alias("speeds"), F.count("speed").alias("measured"),
                   F.max("speed").alias("max_speed"), F.count_if(rules.is_moving("speed")).alias("moving"),
                   F.count_if(rules.is_speeding("speed")).alias("speeding"), F.sum("leg").alias("km"),
                   F.min_by("place", F.when(F.col("place").isNotNull(), F.col("at"))).alias("first"),
                   F.max_by("place", F.when(F.col("place").isNotNull(), F.col("at"))).alias("last"))
               .withColumn("metric_date", F.to_date("minute")))
    before = Window.partitionBy("device_id", "metric_date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    return (minutes.withColumn("gap", great_circle_km(F.last("last", True).over(before), F.col("first")))
            .groupBy("device_id", "metric_date").agg(
                F.sum("readings").alias("readings"), F.try_divide(F.sum("speeds"), F.sum("measured")).alias("avg_speed"),
                F.max("max_speed").alias("max_speed"), F.sum("moving").alias("moving_readings"),
                F.sum("speeding").alias("speeding_readings"),
                (F.coalesce(F.sum("km"), F.lit(0.0)) + F.coalesce(F.sum("gap"), F.lit(0.0))).alias("distance_km")))


# ---------------------------------------------------------------- incidents

def first_reports(emergency_raw: DataFrame) -> DataFrame:
    """Per incident its earliest report (ties: least id): first_seen, incident_code, location."""
    report = F.struct(F.col("timestamp").alias("first_seen"),
                      rules.incident_code("incident_type", "status").alias("incident_code"), "location")
    return (emergency_raw.where("incident_id is not null and timestamp is not null").groupBy("incident_id")
            .agg(F.min_by(report, F.struct("timestamp", "id")).alias("report")).select("incident_id", "report.*"))


def emergency_trends(emergency_raw: DataFrame) -> DataFrame:
    """Per week and incident category: incidents, those of the week before, how many were resolved and how fast."""
    category = F.substring_index("incident_code", "_", 1).alias("incident_category")
    weeks = (incident_lifecycle(emergency_raw).join(first_reports(emergency_raw).select("incident_id", category), "incident_id")
             .groupBy(F.date_trunc("week", "first_seen").cast("date").alias("week_start"), "incident_category")
             .agg(F.count("*").alias("incidents"), F.count("resolved_at").alias("resolved_incidents"),
                  F.avg("minutes_to_resolve").alias("avg_minutes_to_resolve")))
    earlier = Window.partitionBy("incident_category").orderBy("week_start")
    adjacent = F.lag("week_start").over(earlier) == F.date_sub("week_start", 7)
    return weeks.select("week_start", "incident_category", "incidents",
                        F.when(adjacent, F.lag("incidents").over(earlier)).otherwise(0).alias("previous_incidents"),
                        "resolved_incidents", "avg_minutes_to_resolve")


def incident_traffic_impact(emergency_raw: DataFrame, traffic_raw: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Mean camera speed in each incident's district in the window before and after its first report.

    No incident meets the readings of its window one by one.  Time is cut into
    slots as long as the window, so a window is the end of one slot and the
    start of the next: running sums from both ends of each slot, read at three
    moments an incident, give both windows in one sort.
    """
    length = window_minutes * 60_000_000
    district = rules.district(rules.latitude("location"))
    incidents = (first_reports(emergency_raw).where(rules.latitude("location").isNotNull())
                 .select("incident_id", "incident_code", district.alias("district"), "first_seen"))
    moments = incidents.select(
        "district", F.struct("incident_id", "incident_code", "first_seen").alias("incident"),
        F.explode(F.array(*[F.lit(n) for n in (-1, 0, 1)])).alias("moment")).select(
        "district", (utc_micros("incident.first_seen") + F.col("moment") * length).alias("at"), "incident", "moment",
        F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("speed"))
    readings = (traffic_raw.where(F.col("timestamp").isNotNull() & F.col("speed").isNotNull() & rules.latitude("location").isNotNull())
                .groupBy(district.alias("district"), utc_micros("timestamp").alias("at"))
                .agg(F.count("*").alias("n"), F.sum("speed").alias("speed")))
    # At equal times a moment comes before the readings: they belong to what follows it.
    points = (moments.unionByName(readings, allowMissingColumns=True)
              .withColumns({"slot": F.floor(F.col("at") / length), "reading": F.col("moment").isNull()}))
    slot = Window.partitionBy("district", "slot")
    earlier = slot.orderBy("at", "reading").rowsBetween(Window.unboundedPreceding, 0)
    later = slot.orderBy(F.desc("at"), F.desc("reading")).rowsBetween(Window.unboundedPreceding, 0)
    sums = points.withColumns({f"{c}_{name}": F.sum(c).over(w) for c in ("n", "speed")
                               for name, w in (("earlier", earlier), ("later", later))}).where("not reading")

    def total(column: str, start: int) -> Column:
        return (F.sum(F.when(F.col("moment") == start, F.col(f"{column}_later")).otherwise(0))
                + F.sum(F.when(F.col("moment") == start + 1, F.col(f"{column}_earlier")).otherwise(0)))

    return (sums.groupBy("incident", "district")
            .agg(total("n", -1).alias("readings_before"), total("speed", -1).alias("_before"),
                 total("n", 0).alias("readings_after"), total("speed", 0).alias("_after"))
            .select("incident.incident_id", "incident.incident_code", "district", "incident.first_seen",
                    "readings_before", F.try_divide("_before", "readings_before").alias("speed_before"),
                    "readings_after", F.try_divide("_after", "readings_after").alias("speed_after")))
