"""Live views over a small fixed cache state with hand-worked answers."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from urbanpulse.operators import live, state
from urbanpulse.schemas import STATE_WRITE

AT = dt.datetime(2025, 8, 25, 12, 40)
T = "2025-08-25T12:{:02d}:00"


def _w(key, payload, minute=35):
    return (key, json.dumps(payload), None, dt.datetime(2025, 8, 25, 12, minute))


@pytest.fixture(scope="module")
def seed(spark):
    # made-up cache contents: a parked bus, a fast van, roads on either side of "congested"
    def vehicle(name, lat, lng, speed):
        return _w(f"vehicle:location:{name}", {"latitude": lat, "longitude": lng, "speed": speed})

    def incident(name, severity, minute):
        return _w(f"emergency:incident:{name}", {"incident_id": name, "latitude": 41.5, "longitude": -73.25,
                                                 "severity": severity, "status": "active", "timestamp": T.format(minute)}, minute)

    def road(name, level):
        return _w(f"traffic:road:{name}", {"average_speed": 20, "congestion_level": level})

    rows = [vehicle("bus", 40.0, -75.0, 0.0), vehicle("van", 41.0, -74.5, 61.5), vehicle("cab", 40.5, -74.0, 12.0),
            incident("late", "high", 31), incident("early", "critical", 2), road("quay", "moderate"), road("ring", "heavy"),
            _w("analytics:city:summary", {"total_vehicles": 9, "active_emergencies": 4,
                                          "average_city_speed": 27.5, "congested_roads": 6})]
    return spark.createDataFrame(rows, STATE_WRITE)


def live_at(writes):
    return state.live_state_at(writes, AT)


def test_ranking_by_time_and_by_severity(seed):
    incidents = live.active_emergencies(live_at(seed), AT)
    by_time = [r["incident_id"] for r in
               live.rank_emergencies(incidents).orderBy("position").collect()]
    by_sev = [r["incident_id"] for r in
              live.rank_emergencies(incidents, by="severity").orderBy("position").collect()]
    assert by_time == ["late", "early"] and by_sev == ["early", "late"]
    only_high = live.rank_emergencies(incidents, severity="high").collect()
    assert [(r["position"], r["incident_id"]) for r in only_high] == [(1, "late")]


def test_city_summary_cached_then_computed(seed):
    cached = live.city_summary(live_at(seed), AT).first()
    assert (cached["total_vehicles"], cached["active_emergencies"], cached["average_city_speed"],
            cached["congested_roads"], cached["source"]) == (9, 4, 27.5, 6, "cached")
    without = live_at(seed.where(F.col("key") != "analytics:city:summary"))
    computed = live.city_summary(without, AT).first()
    assert (computed["total_vehicles"], computed["active_emergencies"],
            computed["congested_roads"], computed["source"]) == (3, 2, 1, "computed")
    assert abs(computed["average_city_speed"] - (0.0 + 61.5 + 12.0) / 3) < 1e-9
    assert computed["timestamp"] == AT


def test_activity_bounds_and_empty_centre(seed, spark):
    entries = live_at(seed)
    b = live.activity_bounds(live.vehicle_locations(entries, AT),
                             live.active_emergencies(entries, AT)).first()
    assert (b["min_latitude"], b["max_latitude"]) == (40.0, 41.5)
    assert (b["min_longitude"], b["max_longitude"]) == (-75.0, -73.25)
    empty = live_at(seed.limit(0))
    e = live.activity_bounds(live.vehicle_locations(empty, AT),
                             live.active_emergencies(empty, AT)).first()
    assert (e["min_latitude"], e["max_longitude"]) == (37.7749, -122.4194)


def test_breakdowns_include_zeros(seed):
    entries = live_at(seed)
    sev = {r["severity"]: r["incident_count"] for r in
           live.severity_breakdown(live.active_emergencies(entries, AT)).collect()}
    assert sev == {"critical": 1, "high": 1, "medium": 0, "low": 0}
    cong = {r["congestion_level"]: r["road_count"] for r in
            live.congestion_breakdown(live.road_entries(entries, AT)).collect()}
    assert cong == {"light": 0, "moderate": 1, "heavy": 1, "severe": 0}


def test_invalid_fields_skip_records_and_absent_fields_default(spark):
    rows = [  # made-up payloads: absent fields, an explicit null, a numeric string, broken JSON
        ("vehicle:location:a", '{"speed": 3}', None, AT),
        ("vehicle:location:b", '{"latitude": null}', None, AT),
        ("vehicle:location:c", '{"latitude": "37.1"}', None, AT),
        ("vehicle:location:d", '{"latitude": 1', None, AT),
        ("vehicle:location:e", '{"timestamp": "2025-08-25T12:00:00+02:00", "speed": null}', None, AT),
    ]
    got = {r["vehicle_id"]: r for r in
           live.vehicle_locations(spark.createDataFrame(rows, STATE_WRITE), AT).collect()}
    assert sorted(got) == ["a", "e"]
    assert (got["a"]["latitude"], got["a"]["speed"], got["a"]["timestamp"]) == (0.0, 3.0, AT)
    assert got["e"]["timestamp"] == dt.datetime(2025, 8, 25, 12, 0) and got["e"]["speed"] is None


def test_a_count_too_large_for_its_column_is_invalid(spark):
    rows = [("traffic:road:a", '{"vehicle_count": 3000000000}', None, AT), ("traffic:road:b", '{"vehicle_count": 3}', None, AT)]
    roads = live.road_entries(spark.createDataFrame(rows, STATE_WRITE), AT).collect()
    assert [r["vehicle_count"] for r in roads] == [3]


def test_a_resolved_incident_leaves_the_incident_view(spark):
    # made-up incident updates: active, then resolved
    t0 = dt.datetime(2025, 12, 1, 8, 0)
    raw = spark.createDataFrame(
        [("u1", "D", "INC-1", t0, [40.0, -74.0], "Accident", "Active", "x", t0),
         ("u2", "D", "INC-1", t0 + dt.timedelta(minutes=5), [40.0, -74.0], "Accident",
          "Resolved", "x", t0)],
        "id string, device_id string, incident_id string, timestamp timestamp_ntz, "
        "location array<double>, incident_type string, status string, description string, "
        "landed_at timestamp")
    vehicles = spark.createDataFrame([], "id string, device_id string, timestamp timestamp_ntz, "
                                         "location array<double>, speed double, direction string")
    roads = spark.createDataFrame([], "road_id string, window_start timestamp_ntz, "
                                      "window_end timestamp_ntz, average_speed double, "
                                      "vehicle_count bigint, congestion_level string")
    entries = live.serving_entries(vehicles, roads, raw).withColumn(
        "written_at", F.col("written_at").cast("timestamp"))
    at = t0 + dt.timedelta(minutes=10)
    current = state.live_state_at(entries, at)
    assert live.active_emergencies(current, at).count() == 0
    payload = json.loads(current.first()["payload"])
    assert payload["status"] == "resolved" and payload["severity"] == "low"


def test_live_state_expires_when_equal(spark):
    t0 = dt.datetime(2025, 12, 1, 0, 0)
    w = spark.createDataFrame([("k", "{}", 60, t0)], STATE_WRITE)
    assert state.live_state_at(w, t0 + dt.timedelta(seconds=59)).count() == 1
    assert state.live_state_at(w, t0 + dt.timedelta(seconds=60)).count() == 0
    assert state.live_state_at(w, t0 + dt.timedelta(seconds=60), extra_seconds=1).count() == 1


def test_batch_summary_without_new_rows_has_no_efficiency(spark):
    from urbanpulse.operators.audit import batch_summary
    old = spark.createDataFrame([(dt.datetime(2025, 12, 19, 10, 0),)], "loaded_at timestamp")
    r = batch_summary(old, old, dt.datetime(2025, 12, 20, 12, 0)).first()
    assert (r["new_raw_rows"], r["total_raw_rows"], r["efficiency_pct"]) == (0, 1, None)


def test_payload_quality_counts_only_unparseable_text(spark):
    from urbanpulse.operators.audit import payload_quality
    from urbanpulse.session import prepare_session
    prepare_session(spark)
    # made-up payloads: a repeated key is still JSON; truncated text is not
    live = spark.createDataFrame([("a", '{"x": 1, "x": 2}'), ("b", "null"), ("c", '{"x": 1'),
                                  ("d", "[1,]")], "key string, payload string")
    r = payload_quality(live).first()
    assert (r["entry_count"], r["invalid_json"], r["issue_count"], r["status"]) == \
        (4, 2, 2, "warning")
    empty = payload_quality(live.limit(0)).first()
    assert (empty["is_empty"], empty["issue_count"], empty["status"]) == (True, 1, "warning")
