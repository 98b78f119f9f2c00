"""Fact builders: one row per clean event, with its rules applied.

The natural-key form returned here needs no join at all: the calendar hour
is computed from the event time (``time_hour``) and place, device and
vehicle are carried as their natural keys.  ``with_surrogate_keys`` resolves
those to the stored dimension keys when a fact table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions import rules
from urbanpulse.operators.dimensions import time_hour


def _place(ts: str):
    return [time_hour(ts).alias("time_hour"),
            rules.latitude("location").alias("latitude"),
            rules.longitude("location").alias("longitude"),
            "device_id"]


def fact_vehicle_events(vehicle_raw: DataFrame) -> DataFrame:
    """One fact per vehicle event; a ``vehicle_key`` that the rows already carry is kept."""
    key = ["vehicle_key"] if "vehicle_key" in vehicle_raw.columns else []
    return vehicle_raw.select(
        *key,
        F.col("id").alias("event_id"), F.col("timestamp").alias("event_timestamp"),
        *_place("timestamp"), F.col("id").alias("vehicle_id"), "speed", "direction",
        rules.is_speeding("speed").alias("is_speeding"))


def fact_traffic_events(traffic_raw: DataFrame) -> DataFrame:
    return traffic_raw.select(
        F.col("id").alias("event_id"), F.col("timestamp").alias("event_timestamp"),
        *_place("timestamp"), "camera_id", F.col("speed").alias("traffic_speed"),
        F.col("direction").alias("traffic_direction"),
        rules.congestion_level("speed").alias("congestion_level"),
        rules.is_congested("speed").alias("is_congested"))


def fact_weather_observations(weather_raw: DataFrame) -> DataFrame:
    return weather_raw.select(
        F.col("id").alias("observation_id"), F.col("timestamp").alias("observation_timestamp"),
        *_place("timestamp"), rules.weather_code("weather_condition").alias("condition_code"),
        "temperature", "humidity", "wind_speed", "precipitation", "air_quality_index",
        rules.is_extreme_weather("temperature", "wind_speed", "precipitation")
        .alias("is_extreme_weather"),
        rules.is_air_quality_poor("air_quality_index").alias("is_air_quality_poor"))


def fact_emergency_incidents(emergency_raw: DataFrame) -> DataFrame:
    return emergency_raw.select(
        F.col("id").alias("incident_id"), F.col("incident_id").alias("incident_unique_id"),
        F.col("timestamp").alias("incident_timestamp"), *_place("timestamp"),
        rules.incident_code("incident_type", "status").alias("incident_code"),
        "status", "description",
        rules.severity_score("incident_type", "status").alias("severity_score"),
        rules.is_resolved("status").alias("is_resolved"))


FACT_BUILDERS = {
    "vehicle": fact_vehicle_events,
    "traffic": fact_traffic_events,
    "weather": fact_weather_observations,
    "emergency": fact_emergency_incidents,
}

# Each fact's (event id, event time) columns: the identity of one clean event.
FACT_IDENTITY = {
    "vehicle": ("event_id", "event_timestamp"),
    "traffic": ("event_id", "event_timestamp"),
    "weather": ("observation_id", "observation_timestamp"),
    "emergency": ("incident_id", "incident_timestamp"),
}


def unseen_events(facts: DataFrame, existing: DataFrame, feed: str) -> DataFrame:
    """Facts whose (event id, event time) pair is not already stored; NULL time matches NULL."""
    ident, ts = FACT_IDENTITY[feed]
    old = existing.select(F.col(ident).alias("_id"), F.col(ts).alias("_ts"))
    cond = (F.col(ident) == F.col("_id")) & F.col(ts).eqNullSafe(F.col("_ts"))
    return facts.join(old, cond, "left_anti")


def with_time_key(df: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Left join on the calendar hour; the calendar has a fixed size, so it is broadcast."""
    cal = dim_time.select(F.col("timestamp_value").alias("time_hour"), "time_key")
    return df.join(F.broadcast(cal), "time_hour", "left")


def with_location_key(df: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Left join on the exact coordinate pair.  The dimension grows with the data, so
    no broadcast is forced; AQE broadcasts it while small and splits skewed points."""
    return df.join(dim_location.select("latitude", "longitude", "location_key"),
                   ["latitude", "longitude"], "left")


def with_device_key(df: DataFrame, dim_device: DataFrame, device_type: str | None) -> DataFrame:
    """Left join on device id and type.  ``device_type=None`` joins on the id alone, which
    multiplies a fact by the number of feeds its device reports on."""
    devices = dim_device if device_type is None else \
        dim_device.where(F.col("device_type") == device_type)
    return df.join(devices.select("device_id", "device_key"), "device_id", "left")


def with_vehicle_key(df: DataFrame, dim_vehicle: DataFrame) -> DataFrame:
    """Left join of the event id to vehicle_id (a shuffle join: the dimension is fact-sized)."""
    return df.join(dim_vehicle.select("vehicle_id", "vehicle_key"), "vehicle_id", "left")


def with_weather_key(df: DataFrame, dim_weather: DataFrame) -> DataFrame:
    """Left join on the mapped condition code; the nine-row lookup is broadcast."""
    return df.join(F.broadcast(dim_weather.select("condition_code", "weather_condition_key")),
                   "condition_code", "left")


def with_incident_key(df: DataFrame, dim_incident: DataFrame) -> DataFrame:
    """Left join on the mapped incident code; the nine-row lookup is broadcast."""
    return df.join(F.broadcast(dim_incident.select("incident_code", "incident_type_key")),
                   "incident_code", "left")


def with_surrogate_keys(facts: DataFrame, feed: str, dims: dict) -> DataFrame:
    """Resolve the natural keys of ``feed``'s facts to stored dimension keys; a miss
    keeps the event with a NULL key.  Devices match on id and type, so a device seen
    on several feeds never multiplies the facts."""
    from urbanpulse.schemas import FEEDS
    out = with_time_key(facts, dims["dim_time"])
    out = with_location_key(out, dims["dim_location"])
    out = with_device_key(out, dims["dim_device"], FEEDS[feed].device_type)
    if feed == "vehicle" and "vehicle_key" not in out.columns:
        out = with_vehicle_key(out, dims["dim_vehicle"])
    if feed == "weather":
        out = with_weather_key(out, dims["dim_weather_condition"])
    if feed == "emergency":
        out = with_incident_key(out, dims["dim_incident_type"])
    return out
