"""Queries without SQL: exact round trips and brute-force twins in pandas."""

import json
import os

import pandas as pd
from pyspark.sql import functions as F
from urbanpulse.plans import jobs
from urbanpulse.schemas import FEEDS


def folder(root):
    return os.path.join(root, "odd")


def test_route_state_rules(spark):
    rows = [
        # made-up broker messages for the test
        ("weather_data", 0, 1, '{"id": "w1", "device_id": "D", "location": [40.0, -73.875]}'),
        ("weather_data", 0, 2, '{"id": "w2", "device_id": null, "location": [41.1375]}'),
        ("emergency_incident_data", 0, 3, '{"id": "e1", "device_id": "E", "status": "Active"}'),
        ("emergency_incident_data", 0, 4, '{"id": "e2", "device_id": "E", "status": "active"}'),
        ("traffic_camera_data", 0, 5, '{"id": "t1", "device_id": "T"}'),
        ("gps_data", 0, 6, "not json"),
        ("weather_data", 0, 7, '{"id": "w3", "device_id": "D", "location": [0.0005, -0.000123]}'),
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v string") \
        .select("topic", "partition", "offset", F.encode("v", "UTF-8").alias("value"),
                F.current_timestamp().alias("timestamp"))
    from urbanpulse.operators.state import route_state
    got = {(r["offset"], r["key"], r["ttl_seconds"]) for r in route_state(df).collect()}
    assert got == {(1, "realtime:D", 3600), (1, "weather:40.0_-73.875", 1800),
                   (2, "realtime:unknown", 3600), (3, "realtime:E", 3600),
                   (3, "emergencies:active:E", 7200), (4, "realtime:E", 3600),
                   (5, "realtime:T", 3600), (5, "traffic:unknown", 600),
                   (6, "realtime:unknown", 3600), (6, "gps:unknown", 1800),
                   (7, "realtime:D", 3600), (7, "weather:0.0005_-0.000123", 1800)}
    payload = json.loads(route_state(df).where("offset = 6").first()["payload"])
    assert payload == {f.name: None for f in FEEDS["gps"].wire.fields}


def test_latest_by_event_time_matches_brute_force(spark, data_root):
    from urbanpulse.operators.state import route_state
    msgs = jobs.messages(spark, folder(data_root))
    entries = route_state(msgs, with_event_time=True).toPandas()
    entries["_has"] = entries["event_time"].notna()
    entries = entries.sort_values(["key", "_has", "event_time", "written_at", "topic", "partition",
                                   "offset"], na_position="first")
    want = entries.groupby("key").tail(1).set_index("key")
    got = jobs.latest_state_by_event_time(spark, folder(data_root)).toPandas().set_index("key")
    assert sorted(got.index) == sorted(want.index)
    joined = got.join(want, rsuffix="_w")
    assert (joined["payload"] == joined["payload_w"]).all()


def test_serving_entries_match_brute_force(spark, data_root):
    f = folder(data_root)
    got = {r["key"]: (json.loads(r["payload"]), r["ttl_seconds"], r["written_at"])
           for r in jobs.serving_entries(spark, f).collect()}
    veh = jobs.clean_vehicle_feed(spark, f).toPandas()
    veh = veh[veh["timestamp"].notna() & veh["device_id"].notna()]
    veh = veh.sort_values(["device_id", "timestamp", "id"]).groupby("device_id").tail(1)
    degrees = {"North": 0.0, "North-East": 45.0, "East": 90.0, "South-East": 135.0,
               "South": 180.0, "South-West": 225.0, "West": 270.0, "North-West": 315.0}
    for _, r in veh.iterrows():
        payload, ttl, written = got[f"vehicle:location:{r['device_id']}"]
        loc = r["location"] if r["location"] is not None else []
        assert ttl == 600 and written == r["timestamp"].to_pydatetime()
        assert payload["latitude"] == (loc[0] if len(loc) > 0 else None)
        assert payload["direction"] == degrees.get(r["direction"])
        assert payload["timestamp"] == r["timestamp"].strftime("%Y-%m-%dT%H:%M:%S.%f")
    inc = jobs.clean_emergency_feed(spark, f).toPandas()
    inc = inc[inc["timestamp"].notna() & inc["incident_id"].notna()]
    inc = inc.sort_values(["incident_id", "timestamp", "id"]).groupby("incident_id").tail(1)
    for _, r in inc.iterrows():
        payload, ttl, _ = got[f"emergency:incident:{r['incident_id']}"]
        assert ttl == 7200 and payload["status"] == (r["status"].lower() if r["status"] else None)
    roads = jobs.road_conditions(spark, f).toPandas()
    latest = roads.sort_values(["road_id", "window_start"]).groupby("road_id").tail(1)
    for _, r in latest.iterrows():
        payload, ttl, written = got[f"traffic:road:{r['road_id']}"]
        assert ttl == 300 and written == pd.Timestamp(r["window_end"]).to_pydatetime()
        assert payload["congestion_level"] == r["congestion_level"]
    assert len(got) == len(veh) + len(inc) + len(latest)
