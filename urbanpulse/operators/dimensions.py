"""Dimension builders, surrogate keys and the insert/upsert loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from urbanpulse.functions import rules
from urbanpulse.operators.ordering import with_number
from urbanpulse.schemas import FEEDS, FEED_ORDER

CALENDAR_START = dt.datetime(2023, 1, 1)
# Three years of hours counted as 365-day years, so the calendar ends at
# 2025-12-30 23:00 and later events get no time key.
CALENDAR_HOURS = 3 * 365 * 24
CITY = "Metropolis"
KEY_MASK = 0x7FFFFFFFFFFFFFFF


def surrogate_key(*cols) -> Column:
    """A stable non-negative 64-bit key from a complete natural key.

    ``xxhash64`` needs no global sort and gives the same key on every rerun.
    It skips NULL inputs, so callers hash only complete keys.
    """
    return F.xxhash64(*cols).bitwiseAND(F.lit(KEY_MASK))


def dim_time(spark: SparkSession, start: dt.datetime = CALENDAR_START,
             hours: int = CALENDAR_HOURS) -> DataFrame:
    """Hourly calendar rows with calendar fields; Sunday is day 0.

    ``spark.range`` numbers the hours, so the key (hour index + 1) needs no
    window over the whole calendar.
    """
    ts = F.timestamp_add("HOUR", F.col("id"), F.lit(start).cast("timestamp_ntz"))
    dow = F.dayofweek("timestamp_value") - 1
    return (spark.range(hours).select((F.col("id") + 1).alias("time_key"),
                                      ts.alias("timestamp_value"))
            .select("time_key", "timestamp_value",
                    F.to_date("timestamp_value").alias("date_value"),
                    F.year("timestamp_value").alias("year"),
                    F.quarter("timestamp_value").alias("quarter"),
                    F.month("timestamp_value").alias("month"),
                    F.dayofmonth("timestamp_value").alias("day"),
                    dow.alias("day_of_week"),
                    F.hour("timestamp_value").alias("hour"),
                    F.minute("timestamp_value").alias("minute"),
                    F.monthname("timestamp_value").alias("month_name"),
                    F.dayname("timestamp_value").alias("day_name"),
                    dow.isin(0, 6).alias("is_weekend"),
                    F.lit(False).alias("is_holiday")))


def time_hour(event_time, start: dt.datetime = CALENDAR_START,
              hours: int = CALENDAR_HOURS) -> Column:
    """The event's calendar hour, NULL outside the calendar's range.

    Same answer as joining the event hour to ``dim_time`` but without a join:
    the calendar is a pure function of its start and length.
    """
    t = F.col(event_time) if isinstance(event_time, str) else event_time
    end = start + dt.timedelta(hours=hours)
    hour = F.date_trunc("hour", t).cast("timestamp_ntz")
    return F.when((t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz")),
                  hour)


# Weather conditions: code, name, category, description, severity level, severe.
WEATHER_CONDITIONS = [
    ("CLEAR", "Clear Sky", "CLEAR", "Clear skies with good visibility", 1, False),
    ("PARTLY_CLOUDY", "Partly Cloudy", "CLOUDY", "Some clouds, generally pleasant", 2, False),
    ("CLOUDY", "Cloudy", "CLOUDY", "Overcast skies", 2, False),
    ("LIGHT_RAIN", "Light Rain", "RAINY", "Light precipitation", 3, False),
    ("HEAVY_RAIN", "Heavy Rain", "RAINY", "Heavy precipitation affecting visibility", 4, True),
    ("THUNDERSTORM", "Thunderstorm", "STORMY", "Severe weather with lightning", 5, True),
    ("SNOW", "Snow", "SNOWY", "Snow precipitation", 4, True),
    ("FOG", "Fog", "FOGGY", "Reduced visibility due to fog", 4, True),
    ("WINDY", "Windy", "WINDY", "High wind conditions", 3, False),
]

# Incident types: code, name, category, priority, target response minutes,
# requires police, medical, fire.
INCIDENT_TYPES = [
    ("ACCIDENT_MINOR", "Minor Accident", "ACCIDENT", 2, 15, True, False, False),
    ("ACCIDENT_MAJOR", "Major Accident", "ACCIDENT", 4, 8, True, True, False),
    ("MEDICAL_EMERGENCY", "Medical Emergency", "MEDICAL", 5, 5, False, True, False),
    ("FIRE_SMALL", "Small Fire", "FIRE", 3, 10, True, False, True),
    ("FIRE_LARGE", "Large Fire", "FIRE", 5, 5, True, True, True),
    ("SECURITY_INCIDENT", "Security Incident", "SECURITY", 3, 10, True, False, False),
    ("TRAFFIC_JAM", "Traffic Congestion", "TRAFFIC", 2, 30, True, False, False),
    ("ROAD_HAZARD", "Road Hazard", "INFRASTRUCTURE", 3, 20, True, False, False),
    ("WEATHER_RELATED", "Weather Incident", "WEATHER", 3, 15, True, False, False),
]


def dim_weather_condition(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, *r) for i, r in enumerate(WEATHER_CONDITIONS)]
    return spark.createDataFrame(
        rows, "weather_condition_key bigint, condition_code string, condition_name string, "
              "condition_category string, description string, severity_level int, "
              "is_severe boolean")


def dim_incident_type(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, *r) for i, r in enumerate(INCIDENT_TYPES)]
    return spark.createDataFrame(
        rows, "incident_type_key bigint, incident_code string, incident_name string, "
              "incident_category string, priority_level int, response_time_minutes int, "
              "requires_police boolean, requires_medical boolean, requires_fire boolean")


def location_points(landed: dict) -> DataFrame:
    """Complete (latitude, longitude) pairs of every feed's rows with an id."""
    parts = [landed[n].where(F.col("id").isNotNull())
             .select(rules.latitude("location").alias("latitude"),
                     rules.longitude("location").alias("longitude"))
             for n in FEED_ORDER if n in landed]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.where(F.col("latitude").isNotNull())


def dim_location(landed: dict) -> DataFrame:
    """Distinct exact coordinate pairs over all feeds, with zone and district.

    Each branch is de-duplicated by partial aggregation before the single
    shuffle on the pair, so repeated grid points cost one row per task.
    """
    pts = location_points(landed).distinct()
    return pts.select(
        surrogate_key("latitude", "longitude").alias("location_key"),
        "latitude", "longitude",
        F.sha2(F.concat_ws(",", F.col("latitude").cast("string"),
                           F.col("longitude").cast("string")), 256).alias("location_hash"),
        rules.zone("latitude", "longitude").alias("zone_id"),
        rules.district("latitude").alias("district"),
        F.lit("INTERSECTION").alias("location_type"),
        F.lit(CITY).alias("city"),
        F.lit("Unknown").alias("country"),
        F.lit(True).alias("is_monitored"))


DEVICE_COLUMNS = ("device_id", "device_type", "device_status", "is_active",
                  "last_maintenance_date", "installation_date", "firmware_version")


def dim_device(landed: dict) -> DataFrame:
    """One row per (device_id, device_type): each feed types the devices it hears from."""
    parts = [landed[n].where(F.col("id").isNotNull() & F.col("device_id").isNotNull())
             .select("device_id", F.lit(FEEDS[n].device_type).alias("device_type"))
             for n in FEED_ORDER if n in landed]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.distinct().select(
        surrogate_key("device_id", "device_type").alias("device_key"),
        "device_id", "device_type",
        F.lit("ACTIVE").alias("device_status"), F.lit(True).alias("is_active"),
        F.lit(None).cast("date").alias("last_maintenance_date"),
        F.lit(None).cast("date").alias("installation_date"),
        F.lit(None).cast("string").alias("firmware_version"))


VEHICLE_COLUMNS = ("vehicle_id", "make", "model", "year", "fuel_type", "vehicle_type", "is_active")


def vehicles_of_events(vehicle_raw: DataFrame, *keep: str) -> DataFrame:
    """One vehicle per vehicle event, keyed by event id, with defaults for missing attributes; ``keep`` names further columns."""
    return vehicle_raw.select(
        F.col("id").alias("vehicle_id"),
        F.coalesce("make", F.lit("Unknown")).alias("make"),
        F.coalesce("model", F.lit("Unknown")).alias("model"),
        F.coalesce("year", F.lit(2020)).cast("int").alias("year"),
        F.coalesce("fuel_type", F.lit("Gasoline")).alias("fuel_type"),
        F.lit("Standard").alias("vehicle_type"), F.lit(True).alias("is_active"), *keep)


def vehicles_of_gps(gps_raw: DataFrame) -> DataFrame:
    """GPS devices with a vehicle type, keyed by device id.

    Each keeps its latest event's vehicle type (greatest event time, NULL times
    oldest, ties by greatest id) with a grouped ``max_by``, which pre-aggregates
    before the shuffle on the device.
    """
    order = F.struct(F.col("timestamp").isNotNull(), F.col("timestamp"), F.col("id"))
    return (gps_raw.where(F.col("device_id").isNotNull() & F.col("vehicle_type").isNotNull())
            .groupBy(F.col("device_id").alias("vehicle_id"))
            .agg(F.max_by("vehicle_type", order).alias("vehicle_type"))
            .select("vehicle_id", F.lit("Unknown").alias("make"), F.lit("Unknown").alias("model"),
                    F.lit(2020).alias("year"), F.lit("Unknown").alias("fuel_type"), "vehicle_type",
                    F.lit(True).alias("is_active")))


def dim_vehicle(vehicle_raw: DataFrame, gps_raw: DataFrame) -> DataFrame:
    """Vehicle rows keyed by event id, plus GPS devices with a vehicle type keyed by device id."""
    both = vehicles_of_events(vehicle_raw).unionByName(vehicles_of_gps(gps_raw))
    return both.select(surrogate_key("vehicle_id").alias("vehicle_key"), *VEHICLE_COLUMNS)


def insert_missing(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Source rows whose key is not yet in the target (an insert-only load)."""
    return source.join(target.select(*keys), list(keys), "left_anti")


#: Up to so many new rows, their keys are sent to every task that reads a stored table (some 50 MB of ids).
FEW_ROWS = 500_000


def matching(target: DataFrame, source: DataFrame, keys) -> DataFrame:
    """Target rows whose key is in the source, for a source of few rows (see ``FEW_ROWS``).

    Joining a small batch with these instead of the whole target gives the same
    rows, and a large stored table is not shuffled for each batch.
    """
    return target.join(F.broadcast(source.select(*keys)), list(keys), "left_semi")


def append_keys(new: DataFrame, key: str, natural, taken: DataFrame) -> DataFrame:
    """Number new rows after the largest key already taken.

    Like an auto-increment column, but rerunning the same load gives the same
    keys.  Ranges of keys are reserved per cell of the natural key's hash, so
    there is no global sort, and ``taken`` contributes only its maximum.
    """
    base = taken.select(F.coalesce(F.max(key), F.lit(0))).scalar()
    return with_number(new, natural, "_number").withColumn(key, (base + F.col("_number")).cast("bigint")).drop("_number")


def merge_devices(target: DataFrame, source: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert recently seen devices on (device_id, device_type).

    Matched rows become ACTIVE with today's maintenance date and keep their
    key, install date, firmware and creation time; unmatched target rows stay
    as they are; new devices get a fresh key and NULL dates.  Rows that this run
    (the same ``as_of``) has inserted before stay too, so a retry changes nothing.
    """
    keys = ["device_id", "device_type"]
    src = source.select(*keys).distinct().withColumn("_seen", F.lit(True))
    today = F.to_date(F.lit(as_of))
    inserted_now = F.col("created_at").eqNullSafe(F.lit(as_of).cast("timestamp_ntz"))
    merged_existing = (target.join(src, keys, "left").withColumn("_seen", F.col("_seen") & ~inserted_now)
                       .withColumns({
                           "device_status": F.when(F.col("_seen"), F.lit("ACTIVE"))
                           .otherwise(F.col("device_status")),
                           "is_active": F.when(F.col("_seen"), F.lit(True))
                           .otherwise(F.col("is_active")),
                           "last_maintenance_date": F.when(F.col("_seen"), today)
                           .otherwise(F.col("last_maintenance_date"))})
                       .drop("_seen"))
    new = (src.join(target.select(*keys), keys, "left_anti")
           .select(*keys, F.lit("ACTIVE").alias("device_status"), F.lit(True).alias("is_active"),
                   F.lit(None).cast("date").alias("last_maintenance_date"),
                   F.lit(None).cast("date").alias("installation_date"),
                   F.lit(None).cast("string").alias("firmware_version"),
                   F.lit(as_of).cast("timestamp_ntz").alias("created_at")))
    new = append_keys(new, "device_key", keys, target)
    return merged_existing.unionByName(new, allowMissingColumns=True).select(*target.columns)


MERGED_ATTRIBUTES = ("make", "model", "year", "fuel_type", "vehicle_type")


def _with_source(target: DataFrame, source: DataFrame, how: str) -> DataFrame:
    return target.join(source.select("vehicle_id", *[F.col(a).alias(f"_s_{a}") for a in MERGED_ATTRIBUTES],
                                     F.lit(True).alias("_hit")), "vehicle_id", how)


def changes_vehicles(target: DataFrame, source: DataFrame) -> bool:
    """Whether ``source`` would change any vehicle that ``target`` holds."""
    other = ~F.col("is_active")
    for a in MERGED_ATTRIBUTES:
        other = other | ~F.coalesce(f"_s_{a}", a).eqNullSafe(F.col(a))
    return not _with_source(target, source, "inner").where(other).isEmpty()


def updated_vehicles(target: DataFrame, source: DataFrame) -> DataFrame:
    """``target`` with each attribute from ``source`` where that has one; vehicles in ``source`` become active."""
    values = {a: F.coalesce(f"_s_{a}", a) for a in MERGED_ATTRIBUTES}
    values["is_active"] = F.when(F.col("_hit").isNotNull(), F.lit(True)).otherwise(F.col("is_active"))
    return _with_source(target, source, "left").withColumns(values).select(*target.columns)


def merge_vehicles(target: DataFrame, source: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Type-1 upsert on vehicle_id: each attribute is the source's when non-null.

    Defaults are filled before the merge, so a source 'Unknown' overwrites a
    known value.  Matched rows keep their key and creation time.
    """
    new = (source.join(target.select("vehicle_id"), "vehicle_id", "left_anti")
           .select("vehicle_id", *MERGED_ATTRIBUTES, F.lit(True).alias("is_active"),
                   F.lit(as_of).cast("timestamp_ntz").alias("created_at")))
    new = append_keys(new, "vehicle_key", ["vehicle_id"], target)
    return updated_vehicles(target, source).unionByName(new, allowMissingColumns=True).select(*target.columns)


HISTORY_ATTRIBUTES = ("make", "model", "year", "fuel_type")


def _run_starts(df: DataFrame, window, attrs) -> DataFrame:
    """Number the runs of equal attributes in ``window`` order (1, 2, ...); a missing one keeps its last value."""
    df = df.withColumns({a: F.last(a, ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, 0)) for a in attrs})
    current = F.struct(*attrs)
    start = (~F.lag(current).over(window).eqNullSafe(current)).cast("int")
    return df.withColumn("_start", start).withColumn(
        "_run", F.sum("_start").over(window.rowsBetween(Window.unboundedPreceding, 0)))


def vehicle_history(vehicle_raw: DataFrame, attrs=HISTORY_ATTRIBUTES) -> DataFrame:
    """Versioned (type-2) rows of each vehicle's attributes over event time.

    A new version starts whenever a device's attributes differ from its
    previous reading.  A missing attribute keeps the last value reported, and
    is NULL until there is one.  Runs are first found inside each (device,
    minute) — a bounded group even for a device that sends a large share of all
    readings — and then stitched across minutes over one row per run, so no
    window ever holds a device's raw readings.
    """
    attrs = list(attrs)
    rows = (vehicle_raw.where(F.col("device_id").isNotNull() & F.col("timestamp").isNotNull())
            .select("device_id", "timestamp", "id", *attrs,
                    F.date_trunc("minute", "timestamp").alias("_bucket")))
    within = Window.partitionBy("device_id", "_bucket").orderBy("timestamp", "id")
    runs = (_run_starts(rows, within, attrs)
            .groupBy("device_id", "_bucket", "_run")
            .agg(*[F.first(a).alias(a) for a in attrs],
                 F.min("timestamp").alias("_from"), F.max("timestamp").alias("_last"),
                 F.count("*").alias("_n")))
    across = Window.partitionBy("device_id").orderBy("_from", "_bucket", "_seq")
    versions = (_run_starts(runs.withColumnRenamed("_run", "_seq"), across, attrs)
                .groupBy("device_id", F.col("_run").alias("version"))
                .agg(*[F.first(a).alias(a) for a in attrs],
                     F.min("_from").alias("valid_from"), F.max("_last").alias("last_seen"),
                     F.sum("_n").alias("readings")))
    order = Window.partitionBy("device_id").orderBy("version")
    return versions.select(
        F.col("device_id").alias("vehicle_id"), F.col("version").cast("int").alias("version"),
        *attrs, "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        F.lead("valid_from").over(order).isNull().alias("is_current"), "last_seen", "readings")
