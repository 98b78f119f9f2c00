"""Independent DuckDB SQL for the batch jobs, used to check them.

Each constant states, in plain SQL over the same tables (registered as views
under their table names), what the job of the same name returns with its
default parameters.  The SQL shares nothing with the Spark code but the
rules it encodes.
"""

from __future__ import annotations

# Event-time text accepted by the cleaning rule, and the UTC suffix it drops.
_EVENT_TIME_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?"
_ISO_TIME_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?"


def _ts(col: str) -> str:
    return (f"case when regexp_full_match({col}, '{_EVENT_TIME_RE}') then "
            f"try_cast(regexp_replace({col}, '(Z|\\+00:00)$', '') as timestamp) end")


def _iso(col: str) -> str:
    return (f"case when regexp_full_match({col}, '{_ISO_TIME_RE}') then "
            f"try_cast(regexp_replace({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', '') as timestamp) end")


def _nan(col: str) -> str:
    return f"case when isnan({col}) then null else {col} end"


def _dedupe(table: str, select: str, where: str = "true") -> str:
    return (f"select {select} from {table} where id is not null and {where} "
            f"qualify row_number() over (partition by id order by landed_at, source_file, "
            f"file_row) = 1")


_CLEAN_SELECT = {
    "vehicle_readings": ('id, device_id, {ts} as "timestamp", location, {speed} as speed, '
                         'direction, make, model, year, fuel_type, landed_at'),
    "gps_readings": ('id, device_id, {ts} as "timestamp", location, {speed} as speed, '
                     'direction, vehicle_type, landed_at'),
    "camera_readings": ('id, device_id, {ts} as "timestamp", location, camera_id, snapshot, '
                        'direction, {speed} as speed, landed_at'),
    "weather_readings": ('id, device_id, {ts} as "timestamp", location, {temp} as temperature, '
                         'weather_condition, {hum} as humidity, {wind} as wind_speed, '
                         '{prec} as precipitation, {aqi} as air_quality_index, landed_at'),
    "emergency_reports": ('id, device_id, {ts} as "timestamp", location, '
                          '"incidentId" as incident_id, incident_type, status, description, '
                          'landed_at'),
}


def clean(table: str, where: str = "true") -> str:
    sel = _CLEAN_SELECT[table].format(
        ts=_ts('"timestamp"'), speed=_nan("speed"), temp=_nan("temperature"),
        hum=_nan("humidity"), wind=_nan("wind_speed"), prec=_nan("precipitation"),
        aqi=_nan('"airQualityIndex"'))
    return _dedupe(table, sel, where)


_FEED_TABLES = (("vehicle", "vehicle_readings"), ("gps", "gps_readings"),
                ("traffic", "camera_readings"), ("weather", "weather_readings"),
                ("emergency", "emergency_reports"))
_DEVICE_TYPES = {"vehicle": "VEHICLE_SENSOR", "gps": "GPS_TRACKER", "traffic": "TRAFFIC_CAMERA",
                 "weather": "WEATHER_STATION", "emergency": "EMERGENCY_SENSOR"}


def _all_clean(cols: str) -> str:
    return " union all ".join(f"select '{f}' as feed, {cols} from ({clean(t)})"
                              for f, t in _FEED_TABLES)


def _time_hour(col: str) -> str:
    return (f"case when {col} >= timestamp '2023-01-01 00:00:00' and "
            f"{col} < timestamp '2025-12-31 00:00:00' then date_trunc('hour', {col}) end")


_LAT = "case when location[1] is not null and location[2] is not null then location[1] end"
_LNG = "case when location[1] is not null and location[2] is not null then location[2] end"


def _zone(lat: str, lng: str) -> str:
    return (f"case when {lng} between -74.5 and -73.5 and {lat} between 40 and 41 then 'DOWNTOWN' "
            f"when {lng} between -74.5 and -73.5 and {lat} > 41 and {lat} <= 42 then 'UPTOWN' "
            f"else 'SUBURBAN' end")


def _district(lat: str) -> str:
    return (f"case when {lat} between 40 and 41 then 'CENTRAL_DISTRICT' "
            f"when {lat} > 41 and {lat} <= 42 then 'NORTH_DISTRICT' else 'OUTER_DISTRICT' end")


_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"


def _decode(topic: str, fields: list) -> str:
    def col(name, typ):
        path = f"'$.\"{name}\"'"
        kind = f"json_type(j, {path})"
        if typ == "string":
            return f"case when {kind} = 'VARCHAR' then json_extract_string(j, {path}) end as \"{name}\""
        if typ == "double":
            return f"case when {kind} in {_NUM} then json_extract(j, {path})::double end as \"{name}\""
        if typ == "int":
            return (f"case when {kind} in ('BIGINT', 'UBIGINT') then "
                    f"json_extract(j, {path})::int end as \"{name}\"")
        return (f"case when {kind} = 'ARRAY' then try_cast(json_extract(j, {path}) as double[]) "
                f"end as \"{name}\"")
    cols = ", ".join(col(n, t) for n, t in fields)
    return (f"with m as (select \"partition\", \"offset\", decode(value) as v from feed_messages "
            f"where topic = '{topic}'), "
            f"j as (select \"partition\", \"offset\", case when json_valid(v) and "
            f"json_type(v) = 'OBJECT' then v::json end as j from m) "
            f"select \"partition\", \"offset\", {cols} from j")


DECODE_VEHICLE_MESSAGES_SQL = _decode("vehicle_data", [
    ("id", "string"), ("device_id", "string"), ("timestamp", "string"), ("location", "array"),
    ("speed", "double"), ("direction", "string"), ("make", "string"), ("model", "string"),
    ("year", "int"), ("fuel_type", "string")])
DECODE_GPS_MESSAGES_SQL = _decode("gps_data", [
    ("id", "string"), ("device_id", "string"), ("timestamp", "string"), ("speed", "double"),
    ("location", "array"), ("direction", "string"), ("vehicle_type", "string")])
DECODE_CAMERA_MESSAGES_SQL = _decode("traffic_camera_data", [
    ("id", "string"), ("device_id", "string"), ("camera_id", "string"), ("timestamp", "string"),
    ("snapshot", "string"), ("location", "array"), ("direction", "string"), ("speed", "double")])
DECODE_WEATHER_MESSAGES_SQL = _decode("weather_data", [
    ("id", "string"), ("device_id", "string"), ("timestamp", "string"), ("location", "array"),
    ("temperature", "double"), ("weather_condition", "string"), ("humidity", "double"),
    ("wind_speed", "double"), ("precipitation", "double"), ("airQualityIndex", "double")])
DECODE_EMERGENCY_MESSAGES_SQL = _decode("emergency_incident_data", [
    ("id", "string"), ("device_id", "string"), ("incidentId", "string"), ("timestamp", "string"),
    ("location", "array"), ("incident_type", "string"), ("status", "string"),
    ("description", "string")])

CLEAN_VEHICLE_FEED_SQL = clean("vehicle_readings")
CLEAN_GPS_FEED_SQL = clean("gps_readings")
CLEAN_CAMERA_FEED_SQL = clean("camera_readings")
CLEAN_WEATHER_FEED_SQL = clean("weather_readings")
CLEAN_EMERGENCY_FEED_SQL = clean("emergency_reports")

_POINTS = " union all ".join(
    f"select location[1] as latitude, location[2] as longitude from {t} where id is not null"
    for _, t in _FEED_TABLES)

DIM_LOCATION_SQL = (
    f"with p as (select distinct latitude, longitude from ({_POINTS}) "
    f"where latitude is not null and longitude is not null) "
    f"select latitude, longitude, sha256(concat_ws(',', latitude::varchar, longitude::varchar)) "
    f"as location_hash, {_zone('latitude', 'longitude')} as zone_id, "
    f"{_district('latitude')} as district, 'INTERSECTION' as location_type, "
    f"'Metropolis' as city, 'Unknown' as country, true as is_monitored from p")


def _dim_device(where: str = "true") -> str:
    devices = " union all ".join(
        f"select device_id, '{_DEVICE_TYPES[f]}' as device_type from {t} "
        f"where id is not null and device_id is not null and {where}" for f, t in _FEED_TABLES)
    return (f"select distinct device_id, device_type, 'ACTIVE' as device_status, true as is_active, "
            f"null::date as last_maintenance_date, null::date as installation_date, "
            f"null::varchar as firmware_version from ({devices})")


DIM_DEVICE_SQL = _dim_device()


def _dim_vehicle(where: str = "true") -> str:
    return (
        f"with v as ({clean('vehicle_readings', where)}), g as ({clean('gps_readings', where)}), "
        f"gl as (select device_id, vehicle_type from g where device_id is not null and "
        f"vehicle_type is not null qualify row_number() over (partition by device_id order by "
        f"\"timestamp\" desc nulls last, id desc) = 1) "
        f"select id as vehicle_id, coalesce(make, 'Unknown') as make, coalesce(model, 'Unknown') "
        f"as model, coalesce(year, 2020) as year, coalesce(fuel_type, 'Gasoline') as fuel_type, "
        f"'Standard' as vehicle_type, true as is_active from v union all "
        f"select device_id, 'Unknown', 'Unknown', 2020, 'Unknown', vehicle_type, true from gl")


DIM_VEHICLE_SQL = _dim_vehicle()

INSERT_NEW_DEVICES_SQL = (
    f"select s.device_id, s.device_type, s.device_status, s.is_active, s.last_maintenance_date "
    f"from ({DIM_DEVICE_SQL}) s anti join known_devices k "
    f"on s.device_id = k.device_id and s.device_type = k.device_type")

_WINDOW = ("landed_at >= timestamptz '2025-12-19 00:00:00+00' and "
           "landed_at <= timestamptz '2025-12-20 12:00:00+00'")

MERGE_DEVICES_SQL = (
    f"with s as (select distinct device_id, device_type from ({_dim_device(_WINDOW)})), "
    f"t as (select k.*, s.device_id is not null as seen from known_devices k left join s "
    f"on k.device_id = s.device_id and k.device_type = s.device_type), "
    f"n as (select s.* from s anti join known_devices k on s.device_id = k.device_id and "
    f"s.device_type = k.device_type) "
    f"select device_key, device_id, device_type, case when seen then 'ACTIVE' else device_status "
    f"end as device_status, case when seen then true else is_active end as is_active, "
    f"case when seen then date '2025-12-20' else last_maintenance_date end as "
    f"last_maintenance_date, installation_date, firmware_version from t union all "
    f"select (select max(device_key) from known_devices) + row_number() over "
    f"(order by substr(md5(concat_ws(chr(31), device_id, device_type)), 1, 4), device_id, device_type), device_id, device_type, 'ACTIVE', true, null::date, "
    f"null::date, null::varchar from n")

MERGE_VEHICLES_SQL = (
    f"with s as ({_dim_vehicle(_WINDOW)}), "
    f"m as (select k.vehicle_key, k.vehicle_id, coalesce(s.make, k.make) as make, "
    f"coalesce(s.model, k.model) as model, coalesce(s.year, k.year) as year, "
    f"coalesce(s.fuel_type, k.fuel_type) as fuel_type, coalesce(s.vehicle_type, k.vehicle_type) "
    f"as vehicle_type, case when s.vehicle_id is not null then true else k.is_active end "
    f"as is_active from known_vehicles k left join s on k.vehicle_id = s.vehicle_id), "
    f"n as (select s.* from s anti join known_vehicles k on s.vehicle_id = k.vehicle_id) "
    f"select * from m union all select (select max(vehicle_key) from known_vehicles) + "
    f"row_number() over (order by substr(md5(vehicle_id), 1, 4), vehicle_id), vehicle_id, make, model, year, fuel_type, "
    f"vehicle_type, true from n")

FACT_VEHICLE_EVENTS_SQL = (
    f"select id as event_id, \"timestamp\" as event_timestamp, {_time_hour('\"timestamp\"')} "
    f"as time_hour, {_LAT} as latitude, {_LNG} as longitude, device_id, id as vehicle_id, speed, "
    f"direction, coalesce(speed > 80, false) as is_speeding "
    f"from ({clean('vehicle_readings')})")

FACT_TRAFFIC_EVENTS_SQL = (
    f"select id as event_id, \"timestamp\" as event_timestamp, {_time_hour('\"timestamp\"')} "
    f"as time_hour, {_LAT} as latitude, {_LNG} as longitude, device_id, camera_id, "
    f"speed as traffic_speed, direction as traffic_direction, case when speed < 20 then 5 "
    f"when speed < 40 then 4 when speed < 60 then 3 when speed < 80 then 2 else 1 end "
    f"as congestion_level, coalesce(speed < 30, false) as is_congested "
    f"from ({clean('camera_readings')})")

FACT_WEATHER_OBSERVATIONS_SQL = (
    f"select id as observation_id, \"timestamp\" as observation_timestamp, "
    f"{_time_hour('\"timestamp\"')} as time_hour, {_LAT} as latitude, {_LNG} as longitude, "
    f"device_id, case when weather_condition ilike '%clear%' then 'CLEAR' "
    f"when weather_condition ilike '%cloud%' then 'CLOUDY' "
    f"when weather_condition ilike '%rain%' then 'LIGHT_RAIN' "
    f"when weather_condition ilike '%storm%' then 'THUNDERSTORM' "
    f"when weather_condition ilike '%snow%' then 'SNOW' "
    f"when weather_condition ilike '%fog%' then 'FOG' else 'CLEAR' end as condition_code, "
    f"temperature, humidity, wind_speed, precipitation, air_quality_index, "
    f"coalesce(temperature < -10, false) or coalesce(temperature > 40, false) or "
    f"coalesce(wind_speed > 50, false) or coalesce(precipitation > 50, false) "
    f"as is_extreme_weather, coalesce(air_quality_index > 150, false) as is_air_quality_poor "
    f"from ({clean('weather_readings')})")

_INCIDENT_CODE = (
    "case when incident_type ilike '%accident%' and status = 'CRITICAL' then 'ACCIDENT_MAJOR' "
    "when incident_type ilike '%accident%' then 'ACCIDENT_MINOR' "
    "when incident_type ilike '%medical%' then 'MEDICAL_EMERGENCY' "
    "when incident_type ilike '%fire%' then 'FIRE_SMALL' "
    "when incident_type ilike '%security%' then 'SECURITY_INCIDENT' "
    "when incident_type ilike '%traffic%' then 'TRAFFIC_JAM' "
    "when incident_type ilike '%weather%' then 'WEATHER_RELATED' else 'SECURITY_INCIDENT' end")
_SEVERITY = (
    "case when incident_type ilike '%accident%' and status = 'CRITICAL' then 9 "
    "when incident_type ilike '%medical%' then 8 when incident_type ilike '%fire%' then 7 "
    "when incident_type ilike '%security%' then 6 else 5 end")

FACT_EMERGENCY_INCIDENTS_SQL = (
    f"select id as incident_id, incident_id as incident_unique_id, \"timestamp\" as "
    f"incident_timestamp, {_time_hour('\"timestamp\"')} as time_hour, {_LAT} as latitude, "
    f"{_LNG} as longitude, device_id, {_INCIDENT_CODE} as incident_code, status, description, "
    f"{_SEVERITY} as severity_score, coalesce(status in ('RESOLVED', 'CLOSED', 'COMPLETED'), "
    f"false) as is_resolved from ({clean('emergency_reports')})")

SPEED_BY_HOUR_SQL = (
    f"select hour(time_hour)::int as hour, avg(speed) as avg_speed, count(*) as event_count "
    f"from ({FACT_VEHICLE_EVENTS_SQL}) where time_hour is not null and "
    f"time_hour::date >= date '2025-12-20' - 30 group by 1 order by 1")

ZONE_SPEED_BY_HOUR_SQL = (
    f"select {_zone('latitude', 'longitude')} as zone_id, hour(time_hour)::int as hour, "
    f"avg(speed) as avg_speed, count(*) as event_count, count(*) filter (where is_speeding) "
    f"as speeding_count from ({FACT_VEHICLE_EVENTS_SQL}) where time_hour is not null and "
    f"time_hour::date >= date '2025-12-20' - 30 and latitude is not null and longitude is not "
    f"null group by 1, 2")

# Incident type code, category and target response minutes.
_INCIDENT_TYPES = (
    "(values ('ACCIDENT_MINOR', 'ACCIDENT', 15), ('ACCIDENT_MAJOR', 'ACCIDENT', 8), "
    "('MEDICAL_EMERGENCY', 'MEDICAL', 5), ('FIRE_SMALL', 'FIRE', 10), ('FIRE_LARGE', 'FIRE', 5), "
    "('SECURITY_INCIDENT', 'SECURITY', 10), ('TRAFFIC_JAM', 'TRAFFIC', 30), "
    "('ROAD_HAZARD', 'INFRASTRUCTURE', 20), ('WEATHER_RELATED', 'WEATHER', 15)) "
    "as t(incident_code, incident_category, target)")

INCIDENT_RESPONSE_SQL = (
    f"select t.incident_category, {_district('f.latitude')} as district, "
    f"avg(null::double) as avg_response_time, count(*) as incident_count, "
    f"avg(t.target) as avg_target_response_time "
    f"from ({FACT_EMERGENCY_INCIDENTS_SQL}) f join {_INCIDENT_TYPES} "
    f"on f.incident_code = t.incident_code where f.latitude is not null and f.longitude is "
    f"not null group by 1, 2")

DEVICE_FEED_COVERAGE_SQL = (
    f"with a as ({_all_clean('device_id, \"timestamp\"')}) "
    f"select device_id, "
    + ", ".join(f"count(*) filter (where feed = '{f}') as {f}" for f, _ in _FEED_TABLES)
    + ", (" + " + ".join(f"(count(*) filter (where feed = '{f}') > 0)::int" for f, _ in _FEED_TABLES)
    + ") as feeds_reported, min(\"timestamp\") as first_seen, max(\"timestamp\") as last_seen "
    "from a where device_id is not null group by device_id")

INCIDENT_LIFECYCLE_SQL = (
    f"with e as (select * from ({clean('emergency_reports')}) where incident_id is not null and "
    f"\"timestamp\" is not null), "
    f"f as (select incident_id, status as first_status from e qualify row_number() over "
    f"(partition by incident_id order by \"timestamp\", id) = 1), "
    f"l as (select incident_id, status as last_status from e qualify row_number() over "
    f"(partition by incident_id order by \"timestamp\" desc, id desc) = 1), "
    f"g as (select incident_id, count(*) as update_count, min(\"timestamp\") as first_seen, "
    f"max(\"timestamp\") as last_seen, min(\"timestamp\") filter (where status in "
    f"('RESOLVED', 'CLOSED', 'COMPLETED')) as resolved_at from e group by incident_id) "
    f"select g.incident_id, update_count, first_seen, last_seen, first_status, last_status, "
    f"resolved_at, ((epoch_us(resolved_at) - epoch_us(first_seen)) // 60000000)::bigint "
    f"as minutes_to_resolve from g join f using (incident_id) join l using (incident_id)")

_FIRST_REPORTS = (
    f"select *, {_INCIDENT_CODE} as incident_code from ({clean('emergency_reports')}) where incident_id is not null "
    f"and \"timestamp\" is not null qualify row_number() over (partition by incident_id order by \"timestamp\", id) = 1")

EMERGENCY_TRENDS_SQL = (
    f"with i as (select l.*, split_part(r.incident_code, '_', 1) as category, date_trunc('week', l.first_seen)::date as week "
    f"from ({INCIDENT_LIFECYCLE_SQL}) l join ({_FIRST_REPORTS}) r on l.incident_id = r.incident_id) "
    f"select week, category, count(*), (select count(*) from i p where p.category = i.category and p.week = i.week - 7), "
    f"count(resolved_at), avg(minutes_to_resolve) from i group by week, category")

INCIDENT_TRAFFIC_IMPACT_SQL = (
    f"with r as (select *, {_LAT} as lat from ({_FIRST_REPORTS})), "
    f"i as (select incident_id, incident_code, {_district('lat')} as district, \"timestamp\" as t from r where lat is not null), "
    f"k as (select *, {_LAT} as lat from ({clean('camera_readings')})), "
    f"c as (select {_district('lat')} as district, \"timestamp\" as t, speed from k where lat is not null and speed is not null) "
    f"select incident_id, incident_code, i.district, i.t, count(speed) filter (c.t < i.t), avg(speed) filter (c.t < i.t), "
    f"count(speed) filter (c.t >= i.t), avg(speed) filter (c.t >= i.t) from i left join c on c.district = i.district "
    f"and c.t >= i.t - interval 60 minutes and c.t < i.t + interval 60 minutes group by all")

NEAREST_RESPONDERS_SQL = (
    f"with i as (select incident_id, \"timestamp\" as t, {_LAT} as lat, {_LNG} as lng from ({_FIRST_REPORTS}) where isfinite({_LAT}) and isfinite({_LNG})), "
    f"g as (select id, device_id, \"timestamp\" as seen_at, {_LAT} as lat, {_LNG} as lng from ({clean('gps_readings')}) "
    f"where device_id is not null and lower(vehicle_type) = 'emergency' and isfinite({_LAT}) and isfinite({_LNG})), "
    f"l as (select incident_id, device_id, seen_at, round(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(g.lat - i.lat) / 2), 2) + cos(radians(i.lat)) "
    f"* cos(radians(g.lat)) * pow(sin(radians(g.lng - i.lng) / 2), 2)))), 3) as km from i join g on seen_at between t - interval 60 minutes and t "
    f"qualify row_number() over (partition by incident_id, device_id order by seen_at desc, id desc) = 1), "
    f"r as (select *, row_number() over (partition by incident_id order by km, device_id) as position from l qualify position <= 3) "
    f"select i.incident_id, coalesce(position, 1), t, device_id, seen_at, km from i left join r on r.incident_id = i.incident_id")

_DISTRICT_HERE = f"case when {_LAT} is not null then {_district(_LAT)} end"

TRAFFIC_SPEED_FEATURES_SQL = (
    f"with c as (select id, camera_id, \"timestamp\" as t, speed, {_DISTRICT_HERE} as district from ({clean('camera_readings')}) "
    f"where camera_id is not null and \"timestamp\" is not null and isfinite(speed)), "
    f"w as (select id, \"timestamp\" as t, nullif(temperature, -999) as temperature, nullif(wind_speed, -999) as wind_speed, "
    f"nullif(precipitation, -999) as precipitation, {_DISTRICT_HERE} as district from ({clean('weather_readings')}) where \"timestamp\" is not null), "
    f"i as (select \"timestamp\" as t, {_DISTRICT_HERE} as district from ({_FIRST_REPORTS})), "
    f"p as (select c.id, q.speed from c join c q on q.camera_id = c.camera_id and q.t < c.t "
    f"qualify row_number() over (partition by c.id order by q.t desc, q.id) = 1), "
    f"m as (select c.id, avg(q.speed) as speed from c join c q on q.camera_id = c.camera_id and q.t < c.t and q.t >= c.t - interval 24 hours group by c.id), "
    f"v as (select c.id, w.* exclude (id) from c join w on w.district = c.district and w.t < c.t "
    f"qualify row_number() over (partition by c.id order by w.t desc, w.id) = 1), "
    f"n as (select c.id, count(i.t) as incidents from c left join i on i.district = c.district and i.t < c.t and i.t >= c.t - interval 1 hour "
    f"where c.district is not null group by c.id) "
    f"select c.id, c.camera_id, c.t, c.speed, hour(c.t), dayofweek(c.t), p.speed, m.speed, v.temperature, v.wind_speed, v.precipitation, n.incidents "
    f"from c left join p on p.id = c.id left join m on m.id = c.id left join v on v.id = c.id left join n on n.id = c.id")

FLEET_METRICS_SQL = (
    f"with r as (select id, device_id, \"timestamp\" as t, speed, {_LAT} as lat, {_LNG} as lng, 0 as source "
    f"from ({clean('vehicle_readings')}) union all select id, device_id, \"timestamp\", speed, {_LAT}, {_LNG}, 1 "
    f"from ({clean('gps_readings')})), d as (select *, t::date as day from r where device_id is not null and t is not null), "
    f"p as (select *, lag(lat) over w as lat0, lag(lng) over w as lng0 from d where isfinite(lat) and isfinite(lng) "
    f"window w as (partition by device_id, day order by t, id, source)), "
    f"k as (select device_id, day, sum(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - lat0) / 2), 2) + cos(radians(lat0)) "
    f"* cos(radians(lat)) * pow(sin(radians(lng - lng0) / 2), 2))))) filter (lat0 is not null) as km from p group by all) "
    f"select d.device_id, d.day, count(*), avg(speed), max(speed), count(*) filter (speed > 5), count(*) filter (speed > 80), "
    f"coalesce(any_value(km), 0) from d left join k on k.device_id = d.device_id and k.day = d.day group by all")


def _kpis() -> str:
    def part(sql: str, columns: str) -> str:
        return (f"select time_hour::date as report_date, {_district('latitude')} as district, {columns} from ({sql}) "
                f"where time_hour is not null and latitude is not null group by all")
    v = part(FACT_VEHICLE_EVENTS_SQL, "count(*) as v1, avg(speed) as v2, count(*) filter (is_speeding) as v3")
    t = part(FACT_TRAFFIC_EVENTS_SQL, "count(*) as t1, avg(traffic_speed) as t2, count(*) filter (is_congested) as t3")
    w = part(FACT_WEATHER_OBSERVATIONS_SQL, "count(*) as w1, count(*) filter (is_extreme_weather) as w2, "
                                            "count(*) filter (is_air_quality_poor) as w3")
    e = part(FACT_EMERGENCY_INCIDENTS_SQL, "count(*) as e1, count(*) filter (is_resolved) as e2")
    zero = ", ".join(c if c in ("v2", "t2") else f"coalesce({c}, 0)"
                     for c in ("v1", "v2", "v3", "t1", "t2", "t3", "w1", "w2", "w3", "e1", "e2"))
    return (f"select report_date, district, {zero} from ({v}) full join ({t}) using (report_date, district) "
            f"full join ({w}) using (report_date, district) full join ({e}) using (report_date, district)")


CITY_KPI_REPORT_SQL = _kpis()

LATE_ARRIVAL_REPORT_SQL = (
    f"with a as ({_all_clean('\"timestamp\", landed_at')}), "
    f"d as (select feed, \"timestamp\"::date as event_date, epoch_us(landed_at) - "
    f"epoch_us(\"timestamp\") as delay from a where \"timestamp\" is not null) "
    f"select feed, event_date, count(*) as row_count, count(*) filter (where delay > 3600000000) "
    f"as late_rows, count(*) filter (where delay < 0) as early_rows, "
    f"floor(max(delay) / 1000000.0)::bigint as max_delay_seconds from d group by 1, 2")

APPROX_ROAD_DEVICES_SQL = (
    f"select camera_id as road_id, \"timestamp\"::date as event_date, count(*) as readings, "
    f"count(distinct device_id) as approx_devices from ({clean('camera_readings')}) "
    f"where camera_id is not null and device_id is not null and \"timestamp\" is not null "
    f"group by 1, 2")

_ROAD_LABEL = ("case when average_speed is null then 'unknown' when average_speed >= 45 then "
               "'light' when average_speed >= 25 then 'moderate' when average_speed >= 10 then "
               "'heavy' else 'severe' end")

ROAD_CONDITIONS_SQL = (
    f"with r as (select camera_id as road_id, time_bucket(interval 5 minute, \"timestamp\") "
    f"as window_start, avg(speed) as average_speed, count(distinct device_id) as vehicle_count "
    f"from ({clean('camera_readings')}) where camera_id is not null and \"timestamp\" is not null "
    f"group by 1, 2) select road_id, window_start, window_start + interval 5 minute as "
    f"window_end, average_speed, vehicle_count, {_ROAD_LABEL} as congestion_level from r")

_TOPICS = ("vehicle_data", "gps_data", "traffic_camera_data", "weather_data",
           "emergency_incident_data")

TOPIC_THROUGHPUT_SQL = (
    "with w as (select to_timestamp(floor(epoch(\"timestamp\") / 30) * 30) as window_start, "
    "topic from feed_messages), c as (select window_start, "
    + ", ".join(f"count(*) filter (where topic = '{t}') as {t}" for t in _TOPICS)
    + ", count(*) as total from w group by 1) select window_start, window_start + interval "
    "30 second as window_end, " + ", ".join(_TOPICS) + ", total, ("
    + " + ".join(f"({t} > 0)::int" for t in _TOPICS) + ") as active_topics from c")

VALIDATE_LOAD_SQL = " union all ".join(
    f"select '{f}' as feed, count(*) as row_count, max(landed_at) as latest_ingestion, "
    f"count(*) = 0 as is_empty from ({clean(t)})" for f, t in _FEED_TABLES)

RAW_SUMMARY_SQL = (
    "with c as (" + " union all ".join(
        f"select '{f}' as feed, count(*) as n from ({clean(t)})" for f, t in _FEED_TABLES)
    + ") select feed, sum(n)::bigint as row_count from c group by rollup (feed)")

_REBUILD_COUNTS = " union all ".join([
    "select 'dimension' as kind, 'dim_time' as table_name, 26280 as row_count",
    f"select 'dimension', 'dim_location', count(*) from ({DIM_LOCATION_SQL})",
    f"select 'dimension', 'dim_device', count(*) from ({DIM_DEVICE_SQL})",
    f"select 'dimension', 'dim_vehicle', count(*) from ({DIM_VEHICLE_SQL})",
    "select 'dimension', 'dim_weather_condition', 9",
    "select 'dimension', 'dim_incident_type', 9",
    f"select 'fact', 'fact_vehicle_events', count(*) from ({clean('vehicle_readings')})",
    f"select 'fact', 'fact_traffic_events', count(*) from ({clean('camera_readings')})",
    f"select 'fact', 'fact_weather_observations', count(*) from ({clean('weather_readings')})",
    f"select 'fact', 'fact_emergency_incidents', count(*) from ({clean('emergency_reports')})",
])

LOAD_RAW_FULL_SQL = " union all ".join(
    f"select '{f}' as feed, count(*) as loaded_rows, timestamptz '2025-12-20 12:00:00+00' "
    f"as ingestion_time from ({clean(t)})" for f, t in _FEED_TABLES)

REBUILD_STAR_SQL = f"select table_name, row_count from ({_REBUILD_COUNTS})"

STAR_SUMMARY_SQL = (f"select kind, table_name, sum(row_count)::bigint as row_count from "
                    f"({_REBUILD_COUNTS}) group by rollup (kind, table_name)")

BATCH_SUMMARY_SQL = (
    f"with a as ({_all_clean('landed_at')}), "
    f"b as (select feed, landed_at >= timestamptz '2025-12-20 00:00:00+00' as new from a "
    f"where landed_at <= timestamptz '2025-12-20 12:00:00+00'), "
    f"s as (select count(*) filter (where new) as new_raw_rows, count(*) filter (where new and "
    f"feed <> 'gps') as new_fact_rows, count(*) as total_raw_rows, count(*) filter (where "
    f"feed <> 'gps') as total_fact_rows from b) "
    f"select *, case when new_raw_rows > 0 then 100.0 * new_fact_rows / new_raw_rows end "
    f"as efficiency_pct from s")

FEED_QUALITY_AUDIT_SQL = " union all ".join(
    f"select '{f}' as feed, count(*) as total_rows, count(*) filter (where id is null) as null_ids, "
    f"count(id) - count(distinct id) as repeated_rows, count(*) filter (where \"timestamp\" is "
    f"null) as null_times, count(*) filter (where \"timestamp\" is not null and "
    f"({_ts('\"timestamp\"')}) is null) as bad_times, count(*) filter (where location is null or "
    f"location[1] is null or location[2] is null) as incomplete_locations, count(*) filter "
    f"(where device_id is null) as null_devices from {t}" for f, t in _FEED_TABLES)

LAKE_INVENTORY_SQL = (
    "select regexp_extract(path, '^(.*)/[^/]*$', 1) as directory, count(*) as file_count, "
    "sum(length)::bigint as total_bytes, max(\"modificationTime\") as latest_change "
    "from lake_files group by rollup (directory)")

LAKE_FRESHNESS_SQL = (
    "with p as (select max(\"modificationTime\") as as_of from lake_files), "
    "f as (select regexp_extract(path, '/data/([^/]*)', 1) as feed, \"modificationTime\" as mt "
    "from lake_files where contains(path, '/data/')) "
    "select feed, count(*) filter (where mt > p.as_of - interval 300 second and mt <= p.as_of) "
    "as recent_files, count(*) filter (where mt > p.as_of - interval 300 second and "
    "mt <= p.as_of) = 0 as is_stalled, max(mt) filter (where mt <= p.as_of) as last_change "
    "from f, p group by feed")

SELECT_NEW_LAKE_FILES_SQL = (
    "select path, regexp_extract(path, '/data/([^/]*)', 1) as feed, length, "
    "\"modificationTime\" from lake_files where contains(path, '/data/') and "
    "regexp_extract(path, '([^/]*)$', 1) like '%.parquet' and "
    "not starts_with(regexp_extract(path, '([^/]*)$', 1), '_') and "
    "not starts_with(regexp_extract(path, '([^/]*)$', 1), '.') and "
    "not regexp_matches(path, '(^|/)_') and length > 0 and "
    "(\"modificationTime\" at time zone 'UTC')::date >= date '2025-12-18'")

LATEST_STATE_SQL = (
    "select key, payload, ttl_seconds, written_at, case when ttl_seconds is not null then "
    "written_at + to_seconds(ttl_seconds) end as expires_at from state_writes qualify "
    "row_number() over (partition by key order by written_at desc, payload desc, "
    "ttl_seconds desc nulls last) = 1")

# Live entries at the newest write, every lifetime lengthened by 30 days.
_LIVE = (
    "p as (select max(written_at) as as_of from state_writes), "
    "r as (select w.* from state_writes w, p where w.written_at <= p.as_of qualify "
    "row_number() over (partition by key order by written_at desc, payload desc, "
    "ttl_seconds desc nulls last) = 1), "
    "live as (select key, payload, written_at, case when ttl_seconds is not null then "
    "written_at + to_seconds(ttl_seconds + 2592000) end as expires_at from r, p "
    "where ttl_seconds is null or written_at + to_seconds(ttl_seconds + 2592000) > p.as_of)")

LIVE_STATE_AT_SQL = f"with {_LIVE} select * from live"

STATE_COUNTS_SQL = (f"with {_LIVE} select split_part(key, ':', 1) as family, count(*) as "
                    f"entry_count from live group by rollup (family)")

PAYLOAD_QUALITY_SQL = (
    f"with {_LIVE}, q as (select count(*) as entry_count, count(*) filter (where not "
    f"json_valid(payload)) as invalid_json from live) select entry_count, invalid_json, "
    f"entry_count = 0 as is_empty, (invalid_json + case when entry_count = 0 then 1 else 0 end)"
    f"::bigint as issue_count, case when invalid_json + case when entry_count = 0 then 1 else 0 "
    f"end = 0 then 'ok' else 'warning' end as status from q")


def _kind(name: str) -> str:
    return f"json_type(j, '$.\"{name}\"')"


def _num_default(name: str, default: str) -> tuple:
    k = _kind(name)
    value = f"case when {k} is null then {default} else json_extract(j, '$.\"{name}\"')::double end"
    ok = f"({k} is null or {k} in {_NUM})"
    return value, ok


def _num_optional(name: str) -> tuple:
    k = _kind(name)
    value = f"case when {k} in {_NUM} then json_extract(j, '$.\"{name}\"')::double end"
    ok = f"({k} is null or {k} = 'NULL' or {k} in {_NUM})"
    return value, ok


def _text_default(name: str, default: str) -> tuple:
    k = _kind(name)
    value = f"case when {k} is null then '{default}' else json_extract_string(j, '$.\"{name}\"') end"
    return value, f"({k} is null or {k} = 'VARCHAR')"


def _time_default(name: str) -> tuple:
    k = _kind(name)
    parsed = _iso(f"json_extract_string(j, '$.\"{name}\"')")
    value = f"case when {k} is null then p.as_of::timestamp else {parsed} end"
    return value, f"({k} is null or ({k} = 'VARCHAR' and ({parsed}) is not null))"


def _docs(prefix: str, limit: str = "", name: str = "d") -> str:
    """CTEs ``{name}_k`` (the live keys with the prefix) and ``{name}`` (their JSON objects)."""
    return (f"{name}_k as (select key, payload from live where starts_with(key, '{prefix}') "
            f"{'order by key limit ' + limit if limit else ''}), "
            f"{name} as (select key, payload::json as j from {name}_k where json_valid(payload) "
            f"and json_type(payload) = 'OBJECT')")


def _vehicle_locations(limit: str) -> str:
    lat, lat_ok = _num_default("latitude", "0.0")
    lng, lng_ok = _num_default("longitude", "0.0")
    spd, spd_ok = _num_optional("speed")
    dirn, dir_ok = _num_optional("direction")
    ts, ts_ok = _time_default("timestamp")
    return (f"{_docs('vehicle:location:', limit, 'vdoc')}, "
            f"vl as (select split_part(key, ':', -1) as vehicle_id, {lat} as latitude, {lng} as "
            f"longitude, {spd} as speed, {dirn} as direction, {ts} as \"timestamp\" from vdoc, p "
            f"where {lat_ok} and {lng_ok} and {spd_ok} and {dir_ok} and {ts_ok})")


VEHICLE_LOCATIONS_SQL = f"with {_LIVE}, {_vehicle_locations('100')} select * from vl"


def _roads() -> str:
    spd, spd_ok = _num_default("average_speed", "0.0")
    k = _kind("vehicle_count")
    cnt = f"case when {k} is null then 0 else json_extract(j, '$.\"vehicle_count\"')::int end"
    cnt_ok = f"({k} is null or {k} in ('BIGINT', 'UBIGINT'))"
    lvl, lvl_ok = _text_default("congestion_level", "unknown")
    ts, ts_ok = _time_default("timestamp")
    return (f"{_docs('traffic:road:', '', 'rdoc')}, "
            f"roads as (select substr(key, 14) as road_id, {spd} as average_speed, {cnt} as "
            f"vehicle_count, {lvl} as congestion_level, {ts} as \"timestamp\" from rdoc, p "
            f"where {spd_ok} and {cnt_ok} and {lvl_ok} and {ts_ok})")


ROAD_TRAFFIC_SQL = f"with {_LIVE}, {_roads()} select * from roads where road_id = 'CAM-C03'"

WATCHED_ROADS_SQL = (
    f"with {_LIVE}, {_roads()} select w.road_id, w.display_name, r.average_speed, "
    f"r.vehicle_count, r.congestion_level, r.\"timestamp\" from road_watchlist w join roads r "
    f"on w.road_id = r.road_id")

CONGESTION_BREAKDOWN_SQL = (
    f"with {_LIVE}, {_roads()}, l(congestion_level, o) as (values ('light', 1), ('moderate', 2), "
    f"('heavy', 3), ('severe', 4)) select l.congestion_level, count(r.road_id) as road_count "
    f"from l left join roads r on r.congestion_level = l.congestion_level "
    f"group by l.congestion_level, l.o order by l.o")


def _incidents() -> str:
    typ, typ_ok = _text_default("incident_type", "unknown")
    sev, sev_ok = _text_default("severity", "unknown")
    lat, lat_ok = _num_default("latitude", "0.0")
    lng, lng_ok = _num_default("longitude", "0.0")
    ts, ts_ok = _time_default("timestamp")
    st = _kind("status")
    return (
        f"{_docs('emergency:incident:', '', 'idoc')}, "
        f"inc as (select split_part(key, ':', -1) as incident_id, {typ} as incident_type, "
        f"{lat} as latitude, {lng} as longitude, {sev} as severity, "
        f"json_extract_string(j, '$.\"status\"') as status, {ts} as \"timestamp\" from idoc, p "
        f"where {st} = 'VARCHAR' and json_extract_string(j, '$.\"status\"') = 'active' and "
        f"{typ_ok} and {sev_ok} and {lat_ok} and {lng_ok} and {ts_ok})")


ACTIVE_EMERGENCIES_SQL = f"with {_LIVE}, {_incidents()} select * from inc"

RANK_EMERGENCIES_SQL = (
    f"with {_LIVE}, {_incidents()} select (row_number() over (order by \"timestamp\" desc, "
    f"incident_id))::int as position, incident_id, severity, \"timestamp\" from inc")

SEVERITY_BREAKDOWN_SQL = (
    f"with {_LIVE}, {_incidents()}, l(severity, o) as (values ('critical', 1), ('high', 2), "
    f"('medium', 3), ('low', 4)) select l.severity, count(i.incident_id) as incident_count "
    f"from l left join inc i on i.severity = l.severity group by l.severity, l.o order by l.o")

FLEET_MOTION_SQL = (
    f"with {_LIVE}, {_vehicle_locations('')} select 'moving' as motion, count(*) filter "
    f"(where speed > 5) as vehicle_count from vl union all select 'stationary', count(*) "
    f"filter (where not coalesce(speed > 5, false)) from vl")

ACTIVITY_BOUNDS_SQL = (
    f"with {_LIVE}, {_vehicle_locations('100')}, {_incidents()}, "
    f"pts as (select latitude, longitude from vl union all select latitude, longitude from inc) "
    f"select coalesce(min(latitude), 37.7749) as min_latitude, coalesce(max(latitude), 37.7749) "
    f"as max_latitude, coalesce(min(longitude), -122.4194) as min_longitude, "
    f"coalesce(max(longitude), -122.4194) as max_longitude from pts")

RECENT_ACTIVITY_SQL = (
    f"with {_LIVE}, {_vehicle_locations('100')}, {_incidents()}, "
    f"v as (select 0 as part, 'vehicle' as kind, vehicle_id as item_id, null::varchar as label, "
    f"\"timestamp\" as event_time from vl order by \"timestamp\" desc, vehicle_id limit 5), "
    f"i as (select 1 as part, 'incident', incident_id, upper(left(incident_type, 1)) || "
    f"substr(incident_type, 2), \"timestamp\" from inc order by \"timestamp\" desc, "
    f"incident_id limit 3), b as (select * from v union all select * from i) "
    f"select (row_number() over (order by part, event_time desc, item_id))::int as position, "
    f"kind, item_id, label, event_time from b")


def _summary() -> str:
    checks = []
    vals = []
    for name in ("total_vehicles", "active_emergencies", "congested_roads"):
        k = _kind(name)
        checks.append(f"({k} is null or {k} in {_NUM})")
        vals.append(f"case when {k} is null then 0 else json_extract(j, '$.\"{name}\"')::double::int "
                    f"end as {name}")
    spd, spd_ok = _num_default("average_city_speed", "0.0")
    ts, ts_ok = _time_default("timestamp")
    return (f"sk as (select payload from live where key = 'analytics:city:summary'), "
            f"sd as (select payload::json as j from sk where json_valid(payload) and "
            f"json_type(payload) = 'OBJECT'), "
            f"cached as (select {vals[0]}, {vals[1]}, {spd} as average_city_speed, {vals[2]}, "
            f"{ts} as \"timestamp\", 'cached' as source from sd, p where {' and '.join(checks)} "
            f"and {spd_ok} and {ts_ok})")


CITY_SUMMARY_SQL = (
    f"with {_LIVE}, {_vehicle_locations('')}, {_incidents()}, {_roads()}, {_summary()}, "
    f"computed as (select (select count(*) from live where starts_with(key, "
    f"'vehicle:location:'))::int as total_vehicles, (select count(*) from inc)::int as "
    f"active_emergencies, coalesce((select avg(speed) from vl), 30.0) as average_city_speed, "
    f"(select count(*) from roads where congestion_level in ('heavy', 'severe'))::int as "
    f"congested_roads, (select as_of::timestamp from p) as \"timestamp\", 'computed' as source) "
    f"select * from cached union all select * from computed where not exists "
    f"(select 1 from cached)")


def all_sql() -> dict:
    """Job name → DuckDB SQL, for every job that has one."""
    return {name[:-4].lower(): sql for name, sql in globals().items()
            if name.endswith("_SQL") and isinstance(sql, str)}
