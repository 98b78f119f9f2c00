"""Streams: restart from checkpoints without loss or duplicates; stream equals batch."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from urbanpulse.operators import analytics, state
from urbanpulse.operators.state import route_state
from urbanpulse.schemas import MESSAGE, STATE_WRITE, TOPICS, TRAFFIC, landed_schema
from urbanpulse.streaming import expiry, ingest, windows
from urbanpulse.streaming.jobs import road_conditions_stream
from urbanpulse.streaming.sinks import await_all


def split_files(df, target, parts, order):
    """Write ``df`` as ``parts`` files in ``order``, one append per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        (ranked.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("append").parquet(target))


def test_ingest_restarts_without_loss_or_duplicates(spark, data_root, tmp_path):
    msgs = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_messages.parquet"))
    src = str(tmp_path / "src")
    first = msgs.where(F.col("offset") % 2 == 0)
    second = msgs.where(F.col("offset") % 2 == 1)
    split_files(first, src, 3, ["topic", "partition", "offset"])
    lake, ckpt, st = str(tmp_path / "lake"), str(tmp_path / "ckpt"), str(tmp_path / "state")

    def run():
        stream = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(src)
        await_all(ingest.ingest_feeds(stream, lake, ckpt, st), 600)

    run()
    split_files(second, src, 2, ["topic", "partition", "offset"])
    run()
    run()
    got = ingest.read_ingested_lake(spark, lake)
    assert got.count() == msgs.count()
    assert got.select("topic", "partition", "offset").distinct().count() == msgs.count()
    want = state.arrival_latest(route_state(msgs))
    have = ingest.read_state(spark, st)
    assert sorted(map(tuple, have.collect())) == sorted(map(tuple, want.collect()))


def test_throughput_stream_equals_batch(spark, data_root, tmp_path):
    msgs = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_messages.parquet"))
    src = str(tmp_path / "src")
    split_files(msgs, src, 4, ["timestamp", "topic", "partition", "offset"])
    stream = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all([windows.start_throughput(stream, TOPICS, out, ckpt)], 600)
    got = windows.read_throughput(spark, out, TOPICS)
    want = analytics.topic_throughput(msgs, TOPICS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _writes(spark, rows):
    return spark.createDataFrame(rows, STATE_WRITE)


def test_expiry_evicts_after_one_lifetime_and_equal_means_expired(spark, tmp_path):
    t0 = dt.datetime(2025, 12, 1, 0, 0, 0)
    # made-up cache writes for the test
    rows = [("a", '{"v": 1}', 60, t0), ("b", '{"v": 2}', None, t0),
            ("a", '{"v": 3}', 60, t0 + dt.timedelta(seconds=30)),
            ("c", '{"v": 4}', 10, t0 + dt.timedelta(seconds=20)),
            ("d", '{"v": 5}', 90, t0), ("z", "{}", 5, t0 + dt.timedelta(seconds=90))]
    src = str(tmp_path / "src")
    df = _writes(spark, rows)
    split_files(df, src, 3, ["written_at", "key"])
    stream = spark.readStream.schema(STATE_WRITE).option("maxFilesPerTrigger", 1).parquet(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all([expiry.start_expiry(stream, out, ckpt)], 600)
    as_of = t0 + dt.timedelta(seconds=90)
    got = {r["key"]: r["payload"] for r in expiry.read_expiry(spark, out, as_of).collect()}
    # a: rewritten at 30 s, expires at 90 s == as_of -> expired; c expired at 30 s;
    # d expires at 90 s -> expired; b never expires; z is fresh.
    assert got == {"b": '{"v": 2}', "z": "{}"}
    want = state.live_state_at(df, F.lit(as_of), 0)
    assert sorted(r["key"] for r in want.collect()) == sorted(got)
    base = expiry.evict(spark, out, late_seconds=0)
    kept = {r["key"] for r in spark.read.parquet(f"{out}/base={base}").collect()}
    assert kept == {"b", "z"}
    assert sorted(r["key"] for r in expiry.read_expiry(spark, out, as_of).collect()) == ["b", "z"]


def test_road_stream_counts_each_row_once_and_skips_late_rows(spark, tmp_path):
    base = dt.datetime(2025, 12, 1, 8, 0, 0)
    land = dt.datetime(2025, 12, 1, 9, 0, 0)

    def row(i, minute, speed, device, landed_min, file):
        ts = (base + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S")
        return (i, device, "CAM-1", ts, None, [40.0, -74.0], "N", speed, file, 0,
                land + dt.timedelta(minutes=landed_min))

    # made-up camera readings: an id landed twice, and a reading that lands long after
    # newer ones (late by more than the ten-minute allowance, two files later)
    files = [
        [row("e1", 1, 10.0, "d1", 0, "f1"), row("e2", 2, 20.0, "d2", 0, "f1")],
        [row("e3", 40, 30.0, "d1", 1, "f2"), row("e1", 1, 99.0, "d1", 1, "f2")],
        [row("e5", 44, 50.0, "d5", 2, "f3")],
        [row("e4", 3, 70.0, "d3", 3, "f4")],
    ]
    src = str(tmp_path / "src")
    for f in files:
        spark.createDataFrame(f, landed_schema(TRAFFIC)).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(landed_schema(TRAFFIC)).option("maxFilesPerTrigger", 1) \
        .parquet(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    await_all([windows.start_road_conditions(stream, out, ckpt)], 600)
    got = {r["window_start"].minute: (r["average_speed"], r["vehicle_count"])
           for r in windows.read_road_conditions(spark, out).collect()}
    assert got == {0: (15.0, 2), 40: (40.0, 2)}


def test_an_id_counts_once_even_after_its_window_has_closed(spark, tmp_path):
    base = dt.datetime(2025, 12, 1, 10)

    def reading(i, minute, speed, landed):
        at = base + dt.timedelta(minutes=minute)
        return (i, "d-" + i, "CAM-1", at.isoformat(), None, [40.0, -74.0], "N", speed, f"f{landed}", 0, base + dt.timedelta(hours=landed))

    # made-up camera readings, one file each: "a" comes back an hour later, when its window is final, with another speed
    src, work = str(tmp_path / f"{TRAFFIC.table}.parquet"), str(tmp_path / "work")
    for n, row in enumerate([reading("a", 0, 10.0, 0), reading("b", 59, 20.0, 1), reading("a", 61, 90.0, 2), reading("c", 62, 30.0, 3)]):
        spark.createDataFrame([row], landed_schema(TRAFFIC)).coalesce(1).write.mode("append").parquet(src)
        if n == 1:
            road_conditions_stream(spark, str(tmp_path), work, maxFilesPerTrigger=1)
    for _ in range(2):
        got = road_conditions_stream(spark, str(tmp_path), work, maxFilesPerTrigger=1).collect()
        assert sorted((r.window_start.hour, r.window_start.minute, r.average_speed, r.vehicle_count) for r in got) == [
            (10, 0, 10.0, 1), (10, 55, 20.0, 1), (11, 0, 30.0, 1)]


def test_dual_sink_writes_lake_and_state_for_one_feed(spark, data_root, tmp_path):
    msgs = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_messages.parquet"))
    src = str(tmp_path / "src")
    split_files(msgs, src, 2, ["topic", "partition", "offset"])
    stream = spark.readStream.schema(MESSAGE).parquet(src)
    lake, ckpt, st = str(tmp_path / "lake"), str(tmp_path / "ckpt"), str(tmp_path / "state")
    await_all(ingest.dual_sink(stream, "vehicle", lake, ckpt, st), 600)
    vehicle = msgs.where(F.col("topic") == "vehicle_data")
    assert spark.read.parquet(lake).count() == vehicle.count()
    want = state.arrival_latest(route_state(vehicle))
    assert sorted(map(tuple, ingest.read_state(spark, st).collect())) == \
        sorted(map(tuple, want.collect()))


def test_state_counts_by_pattern(spark):
    # made-up live keys for the test
    live = spark.createDataFrame([("vehicle:location:a",), ("vehicle:location:b",), ("gps:x",)],
                                 "key string")
    from urbanpulse.operators.audit import state_counts
    got = {r["family"]: r["entry_count"]
           for r in state_counts(live, {"vehicles": "vehicle:location:%"}).collect()}
    assert got == {"vehicles": 2, "total": 3}


def test_compacted_state_reads_the_same(spark, data_root, tmp_path):
    msgs = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_messages.parquet"))
    src, st, ckpt = str(tmp_path / "src"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    split_files(msgs.where(F.col("offset") % 3 != 0), src, 2, ["topic", "partition", "offset"])

    def run():
        stream = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(src)
        entries = route_state(stream).select(*ingest.STATE_SCHEMA.fieldNames())
        await_all([ingest.write_state(entries, st, ckpt)], 600)

    run()
    before = sorted(map(tuple, ingest.read_state(spark, st).collect()))
    base = ingest.compact_state(spark, st)
    assert base is not None
    assert sorted(map(tuple, ingest.read_state(spark, st).collect())) == before
    split_files(msgs.where(F.col("offset") % 3 == 0), src, 2, ["topic", "partition", "offset"])
    run()
    want = sorted(map(tuple, state.arrival_latest(route_state(msgs)).collect()))
    assert sorted(map(tuple, ingest.read_state(spark, st).collect())) == want
    assert ingest.compact_state(spark, st) > base
    assert sorted(map(tuple, ingest.read_state(spark, st).collect())) == want


def test_readers_open_few_folders_however_many_batches_there_are(spark, tmp_path):
    from urbanpulse.streaming.sinks import log_folders, merge_levels
    schema, path = "key string, n int", str(tmp_path / "log")
    for batch in range(70):
        # made-up log: each batch writes one of three keys
        spark.createDataFrame([(f"k{batch % 3}", batch)], schema).coalesce(1).write.parquet(f"{path}/batch={batch}")
        merge_levels(spark, path, schema, lambda log: log.groupBy("key").agg(F.max("n").cast("int").alias("n")), batch)
    names = [f.rpartition("/")[2] for f in log_folders(spark, path)]
    assert names == ["merged=0-63", *[f"batch={n}" for n in range(64, 70)]]
    assert [f.rpartition("/")[2] for f in log_folders(spark, path, 20)] == ["merged=0-7", "merged=8-15", *[f"batch={n}" for n in range(16, 21)]]
    got = spark.read.schema(schema).parquet(*log_folders(spark, path)).groupBy("key").agg(F.max("n")).collect()
    assert sorted(map(tuple, got)) == [("k0", 69), ("k1", 67), ("k2", 68)]


def test_topic_source_and_sink_formats_are_parameters(spark, tmp_path):
    from urbanpulse.sources.topics import publish_events, read_topic, write_topic
    rate = read_topic(spark, "vehicle_data", fmt="rate", rowsPerSecond="5")
    q = rate.writeStream.format("memory").queryName("rate_probe").trigger(
        processingTime="1 second").start()
    try:
        q.processAllAvailable()
        q.awaitTermination(3)
    finally:
        q.stop()
    assert set(spark.table("rate_probe").columns) == {"timestamp", "value"}
    # made-up vehicle events for the test
    events = spark.createDataFrame(
        [("v1", "D1", "2025-12-01T00:00:00", [40.0, -74.0], 12.5, "North", "m", "x", 2020, "f"),
         (None, None, None, None, None, None, None, None, None, None)],
        "id string, device_id string, timestamp string, location array<double>, speed double, "
        "direction string, make string, model string, year int, fuel_type string")
    out = str(tmp_path / "topic")
    write_topic(publish_events(events, "vehicle"), fmt="parquet", path=out)
    back = spark.read.parquet(out)
    assert back.count() == 2 and back.where("key is null").count() == 1


def test_a_table_of_many_files_streams_like_one_file(spark, data_root, tmp_path):
    from urbanpulse.sources.tables import read_table, stream_table
    source = os.path.join(data_root, "sf0.001")
    whole = read_table(spark, source, "feed_messages")
    whole.repartition(3).write.parquet(str(tmp_path / "feed_messages.parquet"))
    for n, folder in enumerate((source, str(tmp_path))):
        query = (stream_table(spark, folder, "feed_messages", whole.schema).writeStream.format("memory")
                 .queryName(f"streamed_{n}").trigger(availableNow=True).start())
        query.awaitTermination()
        assert spark.table(f"streamed_{n}").count() == whole.count()


def test_a_late_write_to_another_key_survives(spark, tmp_path):
    t0 = dt.datetime(2025, 12, 1)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    # made-up cache writes: the second file holds an older write, and a tie that the longer lifetime wins
    for rows in ([("a", "{}", 600, t0 + dt.timedelta(seconds=60)), ("c", "{}", 5, t0)],
                 [("b", "{}", 600, t0), ("c", "{}", 600, t0)]):
        _writes(spark, rows).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(STATE_WRITE).option("maxFilesPerTrigger", 1).parquet(src)
    await_all([expiry.start_expiry(stream, out, str(tmp_path / "c"))], 600)
    expiry.evict(spark, out)
    live = expiry.read_expiry(spark, out, t0 + dt.timedelta(seconds=60))
    assert sorted(r["key"] for r in live.collect()) == ["a", "b", "c"]


def test_topics_may_lag_and_feeds_may_share_a_state_table(spark, data_root, tmp_path):
    msgs = spark.read.parquet(os.path.join(data_root, "sf0.001", "feed_messages.parquet"))
    src, st = str(tmp_path / "src"), str(tmp_path / "state")
    for topic in TOPICS:
        msgs.where(F.col("topic") == topic).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", 1).parquet(src)
    queries = [windows.start_throughput(stream, TOPICS, str(tmp_path / "out"), str(tmp_path / "c"))]
    for feed in ("vehicle", "gps", "weather"):
        queries += ingest.dual_sink(stream, feed, str(tmp_path / feed), str(tmp_path / "ckpt"), st)
    await_all(queries, 600)
    counted = windows.read_throughput(spark, str(tmp_path / "out"), TOPICS)
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, analytics.topic_throughput(msgs, TOPICS).collect()))
    shared = msgs.where(F.col("topic").isin("vehicle_data", "gps_data", "weather_data"))
    want = sorted(map(tuple, state.arrival_latest(route_state(shared)).collect()))
    assert sorted(map(tuple, ingest.read_state(spark, st).collect())) == want
    ingest.compact_state(spark, st)
    assert sorted(map(tuple, ingest.read_state(spark, st).collect())) == want


def test_each_alert_is_raised_once(spark, tmp_path):
    import json
    from urbanpulse.streaming.jobs import city_alerts_stream
    t0 = dt.datetime(2025, 12, 1)

    def message(n, topic, **fields):
        return (None, bytearray(json.dumps(fields).encode()), topic, 0, n, t0 + dt.timedelta(seconds=n), 0)

    # made-up messages: retries in a later file, an alert without an id, a calm reading and a NaN
    files = [[message(0, "weather_data", id="w1", device_id="d", temperature=45.0, airQualityIndex=200.0),
              message(1, "weather_data", id="w2", temperature=20.0),
              message(2, "weather_data", id="w3", temperature=float("nan"))],
             [message(3, "weather_data", id="w1", device_id="d", temperature=45.0),
              message(4, "emergency_incident_data", id="e1", incidentId="i1", status="CLOSED"),
              message(5, "emergency_incident_data", id="e2", incidentId="i1"),
              message(6, "emergency_incident_data", id="e3")]]
    for rows in files:
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(str(tmp_path / "feed_messages.parquet"))
    got = city_alerts_stream(spark, str(tmp_path), maxFilesPerTrigger=1).select("alert_type", "alert_id")
    assert sorted(map(tuple, got.collect())) == [("EXTREME_WEATHER", "w1"), ("INCIDENT", "i1"), ("POOR_AIR", "w1")]


def test_a_road_reading_counts_as_it_first_landed(spark, data_root):
    from urbanpulse.plans import jobs
    for name in ("sf0.001", "odd"):
        folder = os.path.join(data_root, name)
        got = sorted(map(str, road_conditions_stream(spark, folder).collect()))
        assert got == sorted(map(str, jobs.road_conditions(spark, folder).collect()))
