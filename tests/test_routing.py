"""Routes over the road network against Dijkstra's algorithm."""

import datetime as dt
import heapq
import os

import pytest

from urbanpulse.operators import routing
from urbanpulse.plans import jobs
from urbanpulse.sources.tables import read_table


def dijkstra(segments, start):
    roads = {}
    for s in segments:
        roads.setdefault(s.from_node, []).append((s.minutes, s.to_node))
    times, heap = {}, [(0.0, start)]
    while heap:
        t, node = heapq.heappop(heap)
        if node not in times:
            times[node] = t
            for minutes, to in roads.get(node, []):
                heapq.heappush(heap, (t + minutes, to))
    return times


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_trip_takes_the_fastest_route(spark, data_root, name):
    folder = os.path.join(data_root, name)
    timed = routing.segment_times(read_table(spark, folder, "road_segments"), jobs.clean_camera_feed(spark, folder),
                                  jobs.clean_gps_feed(spark, folder), jobs.BATCH_AS_OF)
    segments = timed.collect()
    assert all(0 < s.free_minutes <= s.minutes for s in segments)
    assert len(segments) == read_table(spark, folder, "road_segments").count()
    by_id, touched = {s.segment_id: s for s in segments}, {n for s in segments for n in (s.from_node, s.to_node)}
    got = jobs.route_optimisation(spark, folder).collect()
    assert len(got) == read_table(spark, folder, "route_requests").count()
    times = {start: dijkstra(segments, start) if start in touched else {} for start in {r.from_node for r in got}}
    for r in got:
        want = times[r.from_node].get(r.to_node)
        if want is None:
            assert (r.minutes, r.distance_km, r.delay_minutes, r.route) == (None,) * 4
            continue
        at = r.from_node
        for s in r.route:
            assert by_id[s].from_node == at
            at = by_id[s].to_node
        assert at == r.to_node
        assert r.minutes == pytest.approx(want, abs=1e-3) == pytest.approx(sum(by_id[s].minutes for s in r.route), abs=1e-3)
        assert r.distance_km == pytest.approx(sum(by_id[s].length_km for s in r.route), abs=1e-3)


def test_traffic_turns_trips_away(spark):
    # made-up network: the short road by the camera is jammed, so the long way round wins
    segments = spark.createDataFrame([(1, 1, 2, 1.0, 60, "C"), (2, 1, 3, 1.0, 60, None), (3, 3, 2, 1.0, 60, "SILENT"), (4, 2, 2, 1.0, 60, None)],
                                     "segment_id long, from_node long, to_node long, length_km double, speed_limit int, camera_id string")
    now = dt.datetime(2025, 12, 1, 12)
    requests = spark.createDataFrame([(1, 1, 2), (2, 2, 1), (3, 2, 2), (4, 9, 9), (5, 1, 2)], "request_id long, from_node long, to_node long")
    gps = spark.createDataFrame([], "timestamp timestamp_ntz, speed double")
    for speed, want in ((0.0, [2, 3]), (40.0, [1])):
        cameras = spark.createDataFrame([("C", now, speed), ("C", now - dt.timedelta(days=9), 60.0)], "camera_id string, timestamp timestamp_ntz, speed double")
        rows = {r.request_id: r for r in routing.fastest_routes(requests, routing.segment_times(segments, cameras, gps, now)).collect()}
        assert rows[1].route == rows[5].route == want
        assert rows[2].route is None and rows[4].route is None and (rows[3].route, rows[3].minutes) == ([], 0.0)
