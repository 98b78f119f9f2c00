"""Boundary cases of the business rules, the time parser and the cleaning step."""

import datetime as dt

from urbanpulse.functions import rules
from urbanpulse.functions.timeparse import parse_event_time, parse_iso_time
from urbanpulse.operators import clean


def col_values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_event_time_accepts_iso_forms_and_nulls_junk(spark):
    rows = [("2025-12-01T07:18:19",), ("2025-12-01T07:18:19.448825",), ("2025-12-01T07:18:19Z",),
            ("2025-12-01 07:18:19+00:00",), ("2025-13-45T99:00:00",), ("N/A",), ("",),
            ("1762000000",), (None,), ("2025-12-01T07:18:19.1234567",), ("2025-12-01",),
            ("2025-12-01T07:18:19+01:00",), ("2025-12-01T07:18:19\n",)]
    got = col_values(spark, rows, "s string", parse_event_time("s"))
    base = dt.datetime(2025, 12, 1, 7, 18, 19)
    assert got[:4] == [base, base.replace(microsecond=448825), base, base]
    assert got[4:] == [None] * 9


def test_iso_time_drops_any_offset(spark):
    got = col_values(spark, [("2025-12-01T07:18:19+05:30",)], "s string", parse_iso_time("s"))
    assert got == [dt.datetime(2025, 12, 1, 7, 18, 19)]


def test_zone_and_district_edges(spark):
    rows = [(41.0, -74.0), (42.0, -73.5), (40.5, -75.0), (40.0, -74.5), (41.000001, -74.0),
            (42.000001, -74.0), (None, None)]
    df = spark.createDataFrame(rows, "lat double, lng double")
    got = [tuple(r) for r in df.select(rules.zone("lat", "lng"), rules.district("lat")).collect()]
    assert got == [("DOWNTOWN", "CENTRAL_DISTRICT"), ("UPTOWN", "NORTH_DISTRICT"),
                   ("SUBURBAN", "CENTRAL_DISTRICT"), ("DOWNTOWN", "CENTRAL_DISTRICT"),
                   ("UPTOWN", "NORTH_DISTRICT"), ("SUBURBAN", "OUTER_DISTRICT"),
                   ("SUBURBAN", "OUTER_DISTRICT")]


def test_speed_rules(spark):
    df = spark.createDataFrame([(20.0,), (30.0,), (80.0,), (None,), (80.5,)], "s double")
    got = [tuple(r) for r in df.select(rules.congestion_level("s"), rules.is_congested("s"),
                                       rules.is_speeding("s")).collect()]
    assert got == [(4, True, False), (4, False, False), (1, False, False), (1, False, False),
                   (1, False, True)]


def test_weather_flags_are_strict_and_never_null(spark):
    df = spark.createDataFrame([(-10.0, 50.0, 50.0, 150.0), (None, None, None, None),
                                (40.1, 0.0, 0.0, 151.0)], "t double, w double, p double, a double")
    got = [tuple(r) for r in df.select(rules.is_extreme_weather("t", "w", "p"),
                                       rules.is_air_quality_poor("a")).collect()]
    assert got == [(False, False), (False, False), (True, True)]


def test_weather_code_first_match_wins(spark):
    rows = [("Rainstorm",), ("Partly Cloudy",), ("windy",), (None,), (" CLEAR ",), ("Snow Showers",),
            ("Freezing Fog",)]
    got = col_values(spark, rows, "w string", rules.weather_code("w"))
    assert got == ["LIGHT_RAIN", "CLOUDY", "CLEAR", "CLEAR", "CLEAR", "SNOW", "FOG"]


def test_incident_code_and_severity(spark):
    rows = [("Traffic accident", "CRITICAL"), ("Traffic accident", "critical"), ("Theft", "Active"),
            ("MEDICAL emergency", None), ("fire", "x"), (None, None), ("traffic jam", "Active")]
    df = spark.createDataFrame(rows, "t string, s string")
    got = [tuple(r) for r in df.select(rules.incident_code("t", "s"),
                                       rules.severity_score("t", "s")).collect()]
    assert got == [("ACCIDENT_MAJOR", 9), ("ACCIDENT_MINOR", 5), ("SECURITY_INCIDENT", 5),
                   ("MEDICAL_EMERGENCY", 8), ("FIRE_SMALL", 7), ("SECURITY_INCIDENT", 5),
                   ("TRAFFIC_JAM", 5)]


def test_is_resolved_is_case_sensitive(spark):
    got = col_values(spark, [("Resolved",), ("RESOLVED",), (None,), ("CLOSED",)], "s string",
                     rules.is_resolved("s"))
    assert got == [False, True, False, True]


def test_location_needs_both_coordinates(spark):
    rows = [(None,), ([],), ([40.5],), ([40.5, -74.0, 10.0],), ([None, -74.0],)]
    df = spark.createDataFrame(rows, "location array<double>")
    got = [tuple(r) for r in df.select(rules.latitude("location"),
                                       rules.longitude("location")).collect()]
    assert got == [(None, None), (None, None), (None, None), (40.5, -74.0), (None, None)]


def test_clean_keeps_first_landing_and_nulls_nan(spark):
    t0 = dt.datetime(2025, 12, 1, 0, 0)
    rows = [("a", "d1", "2025-12-01T00:00:00", [40.0, -74.0], float("nan"), "N", "m", "x", 2020,
             "f", "late.parquet", 0, t0 + dt.timedelta(days=1)),
            ("a", "d1", "2025-12-01T00:00:00", [40.0, -74.0], 30.0, "N", "m", "x", 2020, "f",
             "early.parquet", 5, t0),
            ("b", "d2", "junk", None, float("nan"), None, None, None, 0, None, "early.parquet", 6, t0),
            (None, "d3", "2025-12-01T00:00:00", None, 1.0, None, None, None, None, None,
             "early.parquet", 7, t0)]
    schema = ("id string, device_id string, timestamp string, location array<double>, "
              "speed double, direction string, make string, model string, year int, "
              "fuel_type string, source_file string, file_row int, landed_at timestamp")
    out = {r["id"]: r for r in clean.clean_feed(spark.createDataFrame(rows, schema), "vehicle")
           .collect()}
    assert sorted(out) == ["a", "b"]
    assert out["a"]["speed"] == 30.0 and out["a"]["landed_at"] == t0
    assert out["b"]["speed"] is None and out["b"]["timestamp"] is None and out["b"]["year"] == 0
    whole = clean.clean_feed(spark.createDataFrame(rows, schema), "vehicle", whole=True).collect()
    assert {r["id"]: r for r in whole} == out and len(whole) == 2


def test_no_python_udfs_or_cartesian_products_in_batch_plans(spark, data_root):
    import os
    from urbanpulse.plans import jobs
    folder = os.path.join(data_root, "sf0.001")
    for name in ("speed_by_hour", "fact_weather_observations", "dim_location", "star_summary",
                 "city_summary", "route_state"):
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_ingested_since_is_midnight_based(spark):
    rows = [(dt.datetime(2025, 12, 19, 0, 0),), (dt.datetime(2025, 12, 18, 23, 59, 59, 999999),)]
    df = spark.createDataFrame(rows, "ingestion_time timestamp")
    got = clean.ingested_since(df, dt.datetime(2025, 12, 20, 15, 0)).collect()
    assert [r[0] for r in got] == [dt.datetime(2025, 12, 19, 0, 0)]


def test_device_join_on_id_alone_multiplies_facts(spark):
    from urbanpulse.operators.facts import with_device_key
    facts = spark.createDataFrame([("e1", "D")], "event_id string, device_id string")
    dims = spark.createDataFrame([(1, "D", "VEHICLE_SENSOR"), (2, "D", "GPS_TRACKER")],
                                 "device_key bigint, device_id string, device_type string")
    assert with_device_key(facts, dims, "VEHICLE_SENSOR").count() == 1
    assert with_device_key(facts, dims, None).count() == 2


def test_coerce_numerics(spark):
    df = spark.createDataFrame([("2024",), ("2024.0",), ("x",), ("NaN",)], "year string")
    got = [r[0] for r in clean.coerce_numerics(df, {"year": "int"}).collect()]
    assert got == [2024, 2024, None, None]


def test_calendar_ends_before_the_last_day_of_2025(spark):
    from urbanpulse.operators.dimensions import dim_time, time_hour
    rows = [(dt.datetime(2025, 12, 30, 23, 59),), (dt.datetime(2025, 12, 31, 0, 0),),
            (dt.datetime(2022, 12, 31, 23, 59),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert [r[0] for r in df.select(time_hour("t")).collect()] == \
        [dt.datetime(2025, 12, 30, 23, 0), None, None]
    cal = dim_time(spark)
    assert cal.count() == 26280 and cal.select("time_key").distinct().count() == 26280


def test_merging_devices_again_changes_nothing(spark):
    from urbanpulse.operators.dimensions import merge_devices
    as_of = dt.datetime(2025, 12, 20, 12, 0)
    target = spark.createDataFrame(
        [(7, "A", "GPS_TRACKER", "INACTIVE", False, None, None, None, dt.datetime(2025, 1, 1))],
        "device_key bigint, device_id string, device_type string, device_status string, "
        "is_active boolean, last_maintenance_date date, installation_date date, "
        "firmware_version string, created_at timestamp_ntz")
    source = spark.createDataFrame([("B", "GPS_TRACKER"), ("A", "GPS_TRACKER")],
                                   "device_id string, device_type string")
    once = {r["device_id"]: r for r in merge_devices(target, source, as_of).collect()}
    assert once["A"]["last_maintenance_date"] == as_of.date() and once["A"]["device_key"] == 7
    assert once["A"]["device_status"] == "ACTIVE" and once["B"]["last_maintenance_date"] is None
    assert once["B"]["device_key"] == 8
    again = {r["device_id"]: r for r in
             merge_devices(spark.createDataFrame(list(once.values()), target.schema), source,
                           as_of).collect()}
    assert again == once


def test_unseen_events_match_null_times(spark):
    from urbanpulse.operators.facts import unseen_events
    facts = spark.createDataFrame([("e1", None), ("e2", dt.datetime(2025, 1, 1))],
                                  "event_id string, event_timestamp timestamp_ntz")
    stored = spark.createDataFrame([("e1", None)], "event_id string, event_timestamp timestamp_ntz")
    assert [r[0] for r in unseen_events(facts, stored, "vehicle").collect()] == ["e2"]


def test_scans_read_only_the_columns_a_job_uses(spark, data_root):
    import os
    import re
    from urbanpulse.plans import jobs
    folder = os.path.join(data_root, "sf0.001")
    cases = {"speed_by_hour": {"make", "model", "fuel_type", "direction", "location"},
             "raw_summary": {"timestamp", "location", "device_id"},
             "dim_location": {"timestamp", "device_id"},
             "topic_throughput": {"value", "key"}}
    for name, unread in cases.items():
        plan = getattr(jobs, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
        schemas = " ".join(re.findall(r"ReadSchema: (struct<.*)", plan))
        assert schemas, name
        read = set(re.findall(r"([A-Za-z_]+):", schemas))
        assert not (read & unread), (name, read & unread)
