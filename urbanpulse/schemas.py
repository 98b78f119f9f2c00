"""One registry of the feed schemas and the facts that go with each feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LOCATION = T.ArrayType(T.DoubleType())


_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "boolean": T.BooleanType(), "date": T.DateType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(), "array<double>": LOCATION,
}


def _struct(columns: str) -> T.StructType:
    """'name type, name type, ...' → StructType of nullable fields (types above only)."""
    pairs = [c.strip().split(" ", 1) for c in columns.split(", ")]
    return T.StructType([T.StructField(n, _TYPES[t.strip()], True) for n, t in pairs])


@dataclass(frozen=True)
class Feed:
    name: str            # short feed name used in reports
    topic: str           # broker topic
    table: str           # landed table name
    wire: T.StructType   # wire schema, in wire order
    device_type: str     # device dimension type for devices reporting on it
    nan_columns: tuple   # measures whose NaN becomes NULL when cleaning
    renames: tuple       # (wire name, raw name) pairs folded to lower snake case

    @property
    def raw_columns(self) -> list:
        mapping = dict(self.renames)
        return [mapping.get(f.name, f.name) for f in self.wire.fields]


VEHICLE = Feed(
    "vehicle", "vehicle_data", "vehicle_readings",
    _struct("id string, device_id string, timestamp string, location array<double>, "
            "speed double, direction string, make string, model string, year int, fuel_type string"),
    "VEHICLE_SENSOR", ("speed",), ())
GPS = Feed(
    "gps", "gps_data", "gps_readings",
    _struct("id string, device_id string, timestamp string, speed double, "
            "location array<double>, direction string, vehicle_type string"),
    "GPS_TRACKER", ("speed",), ())
TRAFFIC = Feed(
    "traffic", "traffic_camera_data", "camera_readings",
    _struct("id string, device_id string, camera_id string, timestamp string, snapshot string, "
            "location array<double>, direction string, speed double"),
    "TRAFFIC_CAMERA", ("speed",), ())
WEATHER = Feed(
    "weather", "weather_data", "weather_readings",
    _struct("id string, device_id string, timestamp string, location array<double>, "
            "temperature double, weather_condition string, humidity double, wind_speed double, "
            "precipitation double, airQualityIndex double"),
    "WEATHER_STATION",
    ("temperature", "humidity", "wind_speed", "precipitation", "airQualityIndex"),
    (("airQualityIndex", "air_quality_index"),))
EMERGENCY = Feed(
    "emergency", "emergency_incident_data", "emergency_reports",
    _struct("id string, device_id string, incidentId string, timestamp string, "
            "location array<double>, incident_type string, status string, description string"),
    "EMERGENCY_SENSOR", (), (("incidentId", "incident_id"),))

FEEDS = {f.name: f for f in (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)}
FEED_ORDER = ("vehicle", "gps", "traffic", "weather", "emergency")
FACT_FEEDS = ("vehicle", "traffic", "weather", "emergency")
BY_TOPIC = {f.topic: f for f in FEEDS.values()}
TOPICS = tuple(FEEDS[n].topic for n in FEED_ORDER)

LANDING_COLUMNS = _struct("source_file string, file_row int, landed_at timestamp")

MESSAGE = _struct("key binary, value binary, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")

STATE_WRITE = _struct("key string, payload string, ttl_seconds int, written_at timestamp")

LAKE_FILE = _struct("path string, modificationTime timestamp, length bigint")


def landed_schema(feed: Feed) -> T.StructType:
    return T.StructType(feed.wire.fields + LANDING_COLUMNS.fields)


# Star schema DDL.  Filled columns follow the loads; declared-but-never-filled
# columns are kept as typed NULLs so readers see the full table shape.
STAR_DDL = {
    "dim_time": (
        "time_key bigint, timestamp_value timestamp_ntz, date_value date, year int, quarter int, "
        "month int, day int, day_of_week int, hour int, minute int, month_name string, "
        "day_name string, is_weekend boolean, is_holiday boolean, created_at timestamp_ntz"),
    "dim_location": (
        "location_key bigint, latitude double, longitude double, location_hash string, "
        "zone_id string, district string, location_type string, city string, country string, "
        "is_monitored boolean, created_at timestamp_ntz"),
    "dim_device": (
        "device_key bigint, device_id string, device_type string, device_status string, "
        "is_active boolean, last_maintenance_date date, installation_date date, "
        "firmware_version string, created_at timestamp_ntz"),
    "dim_vehicle": (
        "vehicle_key bigint, vehicle_id string, make string, model string, year int, "
        "fuel_type string, vehicle_type string, engine_size string, color string, "
        "is_commercial boolean, is_active boolean, created_at timestamp_ntz"),
    "dim_weather_condition": (
        "weather_condition_key bigint, condition_code string, condition_name string, "
        "condition_category string, description string, severity_level int, is_severe boolean, "
        "created_at timestamp_ntz"),
    "dim_incident_type": (
        "incident_type_key bigint, incident_code string, incident_name string, "
        "incident_category string, priority_level int, response_time_minutes int, "
        "requires_police boolean, requires_medical boolean, requires_fire boolean, "
        "created_at timestamp_ntz"),
    "fact_vehicle_events": (
        "event_key bigint, time_key bigint, location_key bigint, device_key bigint, "
        "vehicle_key bigint, event_id string, speed double, direction string, "
        "distance_traveled double, fuel_consumption double, engine_load double, "
        "is_speeding boolean, is_harsh_braking boolean, is_rapid_acceleration boolean, "
        "event_timestamp timestamp_ntz, created_at timestamp_ntz"),
    "fact_traffic_events": (
        "event_key bigint, time_key bigint, location_key bigint, device_key bigint, "
        "event_id string, camera_id string, vehicle_count int, average_speed double, "
        "traffic_speed double, traffic_direction string, congestion_level int, "
        "traffic_flow_rate double, is_congested boolean, is_accident_detected boolean, "
        "event_timestamp timestamp_ntz, created_at timestamp_ntz"),
    "fact_weather_observations": (
        "observation_key bigint, time_key bigint, location_key bigint, device_key bigint, "
        "weather_condition_key bigint, observation_id string, temperature double, "
        "humidity double, wind_speed double, precipitation double, air_quality_index double, "
        "pressure double, visibility double, uv_index double, heat_index double, "
        "wind_chill double, is_extreme_weather boolean, is_air_quality_poor boolean, "
        "observation_timestamp timestamp_ntz, created_at timestamp_ntz"),
    "fact_emergency_incidents": (
        "incident_key bigint, time_key bigint, location_key bigint, device_key bigint, "
        "incident_type_key bigint, incident_id string, incident_unique_id string, "
        "status string, description string, severity_score int, response_time_minutes int, "
        "resolution_time_minutes int, resources_deployed int, is_resolved boolean, "
        "is_false_alarm boolean, incident_timestamp timestamp_ntz, "
        "resolved_timestamp timestamp_ntz, created_at timestamp_ntz"),
}
DIMENSIONS = ("dim_time", "dim_location", "dim_device", "dim_vehicle",
              "dim_weather_condition", "dim_incident_type")
FACTS = ("fact_vehicle_events", "fact_traffic_events", "fact_weather_observations",
         "fact_emergency_incidents")
FACT_OF_FEED = dict(zip(FACT_FEEDS, FACTS))


def star_schema(table: str) -> T.StructType:
    return _struct(STAR_DDL[table])
