"""The search by cells finds what a full comparison finds, also far from any vehicle."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from urbanpulse.operators.responders import nearest_responders, stays_by_cell, vehicles_around, with_levels


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return round(2 * 6371 * math.asin(min(1, math.sqrt(h))), 3)


def test_nearest_at_every_distance(spark):
    rng, start = random.Random(4), dt.datetime(2025, 12, 1, 12)
    # Made-up places: a crowded town, the date line, a pole, and anywhere.
    places = [lambda: (40 + rng.random() / 20, -74 + rng.random() / 20), lambda: (rng.random(), rng.choice((179.99, -179.99))),
              lambda: (89.99, rng.uniform(-180, 180)), lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180))]
    place = lambda i: list(places[min(3, i % 8)]()) if i % 8 < 4 else list(places[0]())
    seen = lambda: start + dt.timedelta(minutes=rng.randrange(240))
    gps = [(f"g{i:04}", f"d{i % 90}", seen(), place(i % 90), rng.choice(("emergency", "Emergency", "bus"))) for i in range(900)]
    gps += [("x1", None, start, [40.0, -74.0], "emergency"), ("x2", "d1", start, [float("nan"), -74.0], "emergency"), ("x3", "d2", None, [40.0, -74.0], "emergency")]
    calls = [(f"e{i:03}", f"i{i}", seen(), place(i), "Accident", "active") for i in range(80)] + [("e999", "early", start - dt.timedelta(days=1), [40.0, -74.0], None, None)]
    got = nearest_responders(
        spark.createDataFrame(calls, "id string, incident_id string, timestamp timestamp_ntz, location array<double>, incident_type string, status string"),
        spark.createDataFrame(gps, "id string, device_id string, timestamp timestamp_ntz, location array<double>, vehicle_type string"), k=4).collect()
    want = set()
    for _, incident, at, where, *_ in calls:
        last = {}
        for id_, device, t, spot, kind in sorted(gps[:900], key=lambda g: (g[2], g[0])):
            if kind.lower() == "emergency" and at - dt.timedelta(minutes=60) <= t <= at:
                last[device] = (km(where, spot), device, t)
        near = sorted(last.values())[:4]
        want |= {(incident, n, at, device, t, d) for n, (d, device, t) in enumerate(near, 1)} or {(incident, 1, at, None, None, None)}
    rounded = lambda rows: {(*r[:5], r[5] is not None and round(r[5], 2)) for r in rows}
    assert len(got) == len(want)
    assert rounded(map(tuple, got)) == rounded(want)


def test_an_incident_meets_few_of_a_crowded_towns_vehicles(spark):
    place = F.struct(F.expr("40 + id % 50 / 1000").alias("lat"), F.expr("-74 + id div 50 / 1000").alias("lng"))
    xyz = {"x": F.expr("cos(radians(place.lat)) * cos(radians(place.lng))"), "y": F.expr("cos(radians(place.lat)) * sin(radians(place.lng))"),
           "z": F.expr("sin(radians(place.lat))")}
    towns = spark.range(2500).withColumn("place", place).withColumn("place", F.struct("place.lat", "place.lng", *(v.alias(n) for n, v in xyz.items())))
    stays = stays_by_cell(towns.selectExpr("string(id) device_id", "timestamp_ntz '2025-12-01' seen_at", "place", "0L at", "9L until", "0L slot"))
    calls = towns.where("id % 50 = 7").selectExpr("string(id) incident_id", "place", "5L moment", "0L slot")
    met = vehicles_around(with_levels(calls, stays, 3), stays, F.col("levels")[0]).groupBy("incident_id").count().collect()
    assert len(met) == 50
    assert 3 <= min(r["count"] for r in met) <= max(r["count"] for r in met) < 2500 / 4
