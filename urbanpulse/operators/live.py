"""Live views over the expiring key-value state.

Each view takes the live entries (``live_state_at``) and validates payloads
field by field with VARIANT-typed checks: an absent field takes its default,
while an explicit null or a wrongly typed value makes the record invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from urbanpulse.functions import payload as P
from urbanpulse.functions import rules
from urbanpulse.operators.ordering import with_position

VEHICLE_PREFIX = "vehicle:location:"
ROAD_PREFIX = "traffic:road:"
INCIDENT_PREFIX = "emergency:incident:"
SUMMARY_KEY = "analytics:city:summary"
# Map centre used when there is nothing to show.
DEFAULT_CENTRE = (37.7749, -122.4194)
DEFAULT_CITY_SPEED = 30.0


def _at(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of)


def _number_or_default(doc, name, default):
    """(value, ok): absent → default, a number → itself, anything else invalid."""
    k = P.kind(doc, name)
    value = F.when(k == "absent", F.lit(default)).otherwise(P.as_double(doc, name))
    return value, (k == "absent") | P.is_number(k)


def _optional_number(doc, name):
    """(value, ok): absent or null → NULL, a number → itself, other types invalid."""
    k = P.kind(doc, name)
    value = F.when(P.is_number(k), P.as_double(doc, name))
    return value, k.isin("absent", "null") | P.is_number(k)


def _text_or_default(doc, name, default):
    k = P.kind(doc, name)
    value = F.when(k == "absent", F.lit(default)).otherwise(P.as_string(doc, name))
    return value, k.isin("absent", "string")


def _time_or_default(doc, name, as_of):
    k = P.kind(doc, name)
    parsed = P.as_time(doc, name)
    value = F.when(k == "absent", _at(as_of).cast("timestamp_ntz")).otherwise(parsed)
    return value, (k == "absent") | ((k == "string") & parsed.isNotNull())


def _suffix(key="key") -> Column:
    return F.substring_index(F.col(key), ":", -1)


def vehicle_fields(doc, as_of):
    """(output columns, valid) of a vehicle location payload."""
    lat, lat_ok = _number_or_default(doc, "latitude", 0.0)
    lng, lng_ok = _number_or_default(doc, "longitude", 0.0)
    speed, speed_ok = _optional_number(doc, "speed")
    direction, dir_ok = _optional_number(doc, "direction")
    ts, ts_ok = _time_or_default(doc, "timestamp", as_of)
    cols = {"latitude": lat, "longitude": lng, "speed": speed, "direction": direction,
            "timestamp": ts}
    return cols, P.is_object(doc) & lat_ok & lng_ok & speed_ok & dir_ok & ts_ok


def road_fields(doc, as_of):
    """(output columns, valid) of a road condition payload."""
    speed, speed_ok = _number_or_default(doc, "average_speed", 0.0)
    k = P.kind(doc, "vehicle_count")
    count = F.when(k == "absent", F.lit(0)).otherwise(P.as_long(doc, "vehicle_count")).try_cast("int")
    level, level_ok = _text_or_default(doc, "congestion_level", "unknown")
    ts, ts_ok = _time_or_default(doc, "timestamp", as_of)
    cols = {"average_speed": speed, "vehicle_count": count, "congestion_level": level,
            "timestamp": ts}
    return cols, P.is_object(doc) & speed_ok & k.isin("absent", "integer") & count.isNotNull() & level_ok & ts_ok


def incident_fields(doc, as_of):
    """(output columns, valid and active) of an incident payload."""
    itype, itype_ok = _text_or_default(doc, "incident_type", "unknown")
    sev, sev_ok = _text_or_default(doc, "severity", "unknown")
    lat, lat_ok = _number_or_default(doc, "latitude", 0.0)
    lng, lng_ok = _number_or_default(doc, "longitude", 0.0)
    ts, ts_ok = _time_or_default(doc, "timestamp", as_of)
    status = P.as_string(doc, "status")
    active = (P.kind(doc, "status") == "string") & (status == "active")
    cols = {"incident_type": itype, "latitude": lat, "longitude": lng, "severity": sev,
            "status": status, "timestamp": ts}
    return cols, P.is_object(doc) & active & itype_ok & sev_ok & lat_ok & lng_ok & ts_ok


def summary_fields(doc, as_of):
    """(output columns, valid) of the cached city summary payload."""
    ok = P.is_object(doc)
    cols = {}
    for name in ("total_vehicles", "active_emergencies", "congested_roads"):
        k = P.kind(doc, name)
        ok = ok & ((k == "absent") | P.is_number(k))
        cols[name] = F.when(k == "absent", F.lit(0)).otherwise(P.as_double(doc, name)).try_cast("int")
        ok = ok & cols[name].isNotNull()
    cols["average_city_speed"], speed_ok = _number_or_default(doc, "average_city_speed", 0.0)
    cols["timestamp"], ts_ok = _time_or_default(doc, "timestamp", as_of)
    return cols, ok & speed_ok & ts_ok


def _docs(live: DataFrame, prefix: str) -> DataFrame:
    return (live.where(F.col("key").startswith(prefix))
            .select("key", P.parse(F.col("payload")).alias("doc")))


def vehicle_locations(live: DataFrame, as_of, limit: int | None = 100) -> DataFrame:
    """Current vehicle positions: the first ``limit`` location keys, then invalid ones dropped."""
    keys = live.where(F.col("key").startswith(VEHICLE_PREFIX))
    if limit is not None:
        keys = keys.orderBy("key").limit(limit)
    cols, valid = vehicle_fields("doc", as_of)
    return (keys.select("key", P.parse(F.col("payload")).alias("doc")).where(valid)
            .select(_suffix().alias("vehicle_id"), *[c.alias(n) for n, c in cols.items()]))


def road_entries(live: DataFrame, as_of) -> DataFrame:
    """Every valid live road entry; road_id is the key's text after the prefix."""
    cols, valid = road_fields("doc", as_of)
    road_id = F.expr(f"substring(key, {len(ROAD_PREFIX) + 1})")
    return (_docs(live, ROAD_PREFIX).where(valid)
            .select(road_id.alias("road_id"), *[c.alias(n) for n, c in cols.items()]))


def road_traffic(live: DataFrame, road_id: str, as_of) -> DataFrame:
    """One road's live condition; no rows when the road has no valid live entry."""
    one = live.where(F.col("key") == F.lit(ROAD_PREFIX + road_id))
    return road_entries(one, as_of)


def active_emergencies(live: DataFrame, as_of) -> DataFrame:
    """Live incidents whose status is exactly 'active' (case-sensitive)."""
    cols, valid = incident_fields("doc", as_of)
    return (_docs(live, INCIDENT_PREFIX).where(valid)
            .select(_suffix().alias("incident_id"), *[c.alias(n) for n, c in cols.items()]))


def rank_emergencies(incidents: DataFrame, severity: str | None = None,
                     by: str = "timestamp") -> DataFrame:
    """Order incidents newest first, or by severity (critical > high > medium > low > other)."""
    df = incidents if severity is None else incidents.where(F.col("severity") == severity)
    order = [F.col("timestamp").desc_nulls_last(), F.col("incident_id").asc()]
    if by == "severity":
        df = df.withColumn("_rank", rules.severity_rank("severity"))
        order = [F.col("_rank").asc()] + order
    elif by != "timestamp":
        raise ValueError("by must be 'timestamp' or 'severity'")
    ranked = with_position(df, order)
    return ranked.select(F.col("position").cast("int").alias("position"), "incident_id", "severity", "timestamp")


def _newest(df: DataFrame, id_col: str, k: int) -> DataFrame:
    return df.orderBy(F.col("timestamp").desc_nulls_last(), F.col(id_col).asc()).limit(k)


def recent_activity(vehicles: DataFrame, incidents: DataFrame, vehicle_items: int = 5,
                    incident_items: int = 3) -> DataFrame:
    """The newest vehicle positions, then the newest active incidents, numbered on.

    Both parts are top-k (``limit`` after a sort), so the numbering window
    sees at most ``vehicle_items + incident_items`` rows.
    """
    label = F.concat(F.upper(F.left(F.col("incident_type"), F.lit(1))),
                     F.expr("substring(incident_type, 2)"))
    v = _newest(vehicles, "vehicle_id", vehicle_items).select(
        F.lit(0).alias("_part"), F.lit("vehicle").alias("kind"),
        F.col("vehicle_id").alias("item_id"), F.lit(None).cast("string").alias("label"),
        F.col("timestamp").alias("event_time"))
    i = _newest(incidents, "incident_id", incident_items).select(
        F.lit(1).alias("_part"), F.lit("incident").alias("kind"),
        F.col("incident_id").alias("item_id"), label.alias("label"),
        F.col("timestamp").alias("event_time"))
    both = v.unionByName(i)
    w = Window.orderBy("_part", F.col("event_time").desc_nulls_last(), "item_id")
    return both.select(F.row_number().over(w).cast("int").alias("position"),
                       "kind", "item_id", "label", "event_time")


def watched_roads(roads: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Live conditions for the watched roads, with display names; roads without data drop out."""
    return watchlist.select("road_id", "display_name").join(roads, "road_id", "inner").select(
        "road_id", "display_name", "average_speed", "vehicle_count", "congestion_level",
        "timestamp")


def _labelled_counts(df: DataFrame, column: str, labels, count_name: str) -> DataFrame:
    """Exactly one row per label with its exact-match count, zeros included."""
    aggs = [F.count_if(F.col(column) == F.lit(lab)).alias(lab) for lab in labels]
    one = df.agg(*aggs)
    return one.unpivot([], list(labels), column, count_name)


def severity_breakdown(incidents: DataFrame) -> DataFrame:
    return _labelled_counts(incidents, "severity", ("critical", "high", "medium", "low"),
                            "incident_count")


def congestion_breakdown(roads: DataFrame) -> DataFrame:
    return _labelled_counts(roads, "congestion_level", ("light", "moderate", "heavy", "severe"),
                            "road_count")


def fleet_motion(vehicles: DataFrame) -> DataFrame:
    """Moving (speed > 5) versus stationary vehicles, zeros included."""
    moving = rules.is_moving("speed")
    one = vehicles.agg(F.count_if(moving).alias("moving"), F.count_if(~moving).alias("stationary"))
    return one.unpivot([], ["moving", "stationary"], "motion", "vehicle_count")


def activity_bounds(vehicles: DataFrame, incidents: DataFrame) -> DataFrame:
    """Bounding box of vehicle and incident points; the default centre when there are none."""
    pts = vehicles.select("latitude", "longitude").unionByName(
        incidents.select("latitude", "longitude"))
    lat0, lng0 = DEFAULT_CENTRE
    return pts.agg(F.coalesce(F.min("latitude"), F.lit(lat0)).alias("min_latitude"),
                   F.coalesce(F.max("latitude"), F.lit(lat0)).alias("max_latitude"),
                   F.coalesce(F.min("longitude"), F.lit(lng0)).alias("min_longitude"),
                   F.coalesce(F.max("longitude"), F.lit(lng0)).alias("max_longitude"))


def city_summary(live: DataFrame, as_of) -> DataFrame:
    """The cached summary when live and valid, otherwise one computed from live state.

    One aggregation over the live entries computes every figure at once:
    location keys, active incidents, mean valid vehicle speed, congested
    roads, and the cached entry itself, so the state is read and reduced once.
    """
    d = live.select("key", P.parse(F.col("payload")).alias("doc"))
    key = F.col("key")
    vcols, vvalid = vehicle_fields("doc", as_of)
    _, ivalid = incident_fields("doc", as_of)
    rcols, rvalid = road_fields("doc", as_of)
    scols, svalid = summary_fields("doc", as_of)
    is_v, is_i = key.startswith(VEHICLE_PREFIX), key.startswith(INCIDENT_PREFIX)
    is_r = key.startswith(ROAD_PREFIX)
    cached = F.when((key == SUMMARY_KEY) & svalid, F.struct(*[c.alias(n) for n, c in scols.items()]))
    one = d.agg(
        F.count_if(is_v).cast("int").alias("n_vehicles"),
        F.count_if(is_i & ivalid).cast("int").alias("n_active"),
        F.avg(F.when(is_v & vvalid, vcols["speed"])).alias("mean_speed"),
        F.count_if(is_r & rvalid & rcols["congestion_level"].isin("heavy", "severe"))
        .cast("int").alias("n_congested"),
        F.first(cached, ignorenulls=True).alias("cached"))
    have = F.col("cached").isNotNull()
    now = _at(as_of).cast("timestamp_ntz")
    return one.select(
        F.when(have, F.col("cached.total_vehicles")).otherwise(F.col("n_vehicles"))
        .alias("total_vehicles"),
        F.when(have, F.col("cached.active_emergencies")).otherwise(F.col("n_active"))
        .alias("active_emergencies"),
        F.when(have, F.col("cached.average_city_speed"))
        .otherwise(F.coalesce(F.col("mean_speed"), F.lit(DEFAULT_CITY_SPEED)))
        .alias("average_city_speed"),
        F.when(have, F.col("cached.congested_roads")).otherwise(F.col("n_congested"))
        .alias("congested_roads"),
        F.when(have, F.col("cached.timestamp")).otherwise(now).alias("timestamp"),
        F.when(have, F.lit("cached")).otherwise(F.lit("computed")).alias("source"))


def serving_entries(vehicle_raw: DataFrame, roads: DataFrame, emergency_raw: DataFrame,
                    vehicle_ttl: int = 600, road_ttl: int = 300,
                    incident_ttl: int = 7200) -> DataFrame:
    """The cache entries the live views read, built from the clean feeds.

    Per device, road and incident the latest row wins (event time, ties by
    greatest id), via grouped ``max_by`` so hot devices pre-aggregate.
    """
    from urbanpulse.functions.timeparse import iso_text
    latest_v = (vehicle_raw.where(F.col("timestamp").isNotNull() & F.col("device_id").isNotNull())
                .groupBy("device_id")
                .agg(F.max_by(F.struct("timestamp", "location", "speed", "direction"),
                              F.struct("timestamp", "id")).alias("r")))
    v_payload = F.to_json(F.struct(
        F.col("device_id").alias("vehicle_id"),
        F.get("r.location", 0).alias("latitude"), F.get("r.location", 1).alias("longitude"),
        F.col("r.speed").alias("speed"),
        rules.compass_degrees(F.col("r.direction")).alias("direction"),
        iso_text("r.timestamp").alias("timestamp")), {"ignoreNullFields": "false"})
    v = latest_v.select(F.concat(F.lit(VEHICLE_PREFIX), "device_id").alias("key"),
                        v_payload.alias("payload"), F.lit(vehicle_ttl).alias("ttl_seconds"),
                        F.col("r.timestamp").alias("written_at"))
    latest_r = roads.groupBy("road_id").agg(
        F.max_by(F.struct(*[c for c in roads.columns if c != "road_id"]), "window_start")
        .alias("r"))
    r_payload = F.to_json(F.struct(
        "road_id", iso_text("r.window_start").alias("window_start"),
        iso_text("r.window_end").alias("window_end"),
        F.col("r.average_speed").alias("average_speed"),
        F.col("r.vehicle_count").alias("vehicle_count"),
        F.col("r.congestion_level").alias("congestion_level"),
        iso_text("r.window_end").alias("timestamp")), {"ignoreNullFields": "false"})
    r = latest_r.select(F.concat(F.lit(ROAD_PREFIX), "road_id").alias("key"),
                        r_payload.alias("payload"), F.lit(road_ttl).alias("ttl_seconds"),
                        F.col("r.window_end").alias("written_at"))
    latest_i = (emergency_raw.where(F.col("timestamp").isNotNull()
                                    & F.col("incident_id").isNotNull())
                .groupBy("incident_id")
                .agg(F.max_by(F.struct("timestamp", "incident_type", "location", "status",
                                       "description"),
                              F.struct("timestamp", "id")).alias("r")))
    severity = rules.severity_label(rules.severity_score(F.col("r.incident_type"),
                                                         F.col("r.status")))
    i_payload = F.to_json(F.struct(
        "incident_id", F.lower("r.incident_type").alias("incident_type"),
        F.get("r.location", 0).alias("latitude"), F.get("r.location", 1).alias("longitude"),
        severity.alias("severity"), F.lower("r.status").alias("status"),
        iso_text("r.timestamp").alias("timestamp"),
        F.col("r.description").alias("description")), {"ignoreNullFields": "false"})
    i = latest_i.select(F.concat(F.lit(INCIDENT_PREFIX), "incident_id").alias("key"),
                        i_payload.alias("payload"), F.lit(incident_ttl).alias("ttl_seconds"),
                        F.col("r.timestamp").alias("written_at"))
    return v.unionByName(r).unionByName(i)
