"""The stream of cache changes against a replay of the write log, and its state."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from urbanpulse.operators import state
from urbanpulse.schemas import STATE_WRITE
from urbanpulse.sources.tables import read_table
from urbanpulse.streaming import expiry
from urbanpulse.streaming.jobs import expire_state_stream, live_updates_stream
from urbanpulse.streaming.sinks import await_all

T0 = dt.datetime(2025, 12, 1)


def replay(writes):
    """Every change by going through the writes one by one."""
    last, newest = {}, max(w[3] for w in writes)
    for w in writes:
        last[w[0], w[3]] = max(last.get((w[0], w[3]), w), w, key=lambda x: (x[1].encode(), x[2] is not None, x[2] or 0))
    changes, live = [], {}

    def end(key, by):
        if key in live and live[key][1] is not None and live[key][1] <= by:
            changes.append((key, live.pop(key)[1], "expired", None))

    for key, payload, ttl, at in sorted(last.values(), key=lambda w: w[3]):
        end(key, at)
        if ttl is not None and ttl <= 0:
            if live.pop(key, None):
                changes.append((key, at, "expired", None))
        else:
            if key not in live:
                changes.append((key, at, "created", payload))
            elif live[key][0] != payload:
                changes.append((key, at, "updated", payload))
            live[key] = (payload, None if ttl is None else at + dt.timedelta(seconds=ttl))
    for key in list(live):
        end(key, newest)
    return sorted(changes, key=str)


def in_files(df, path, parts):
    """``df`` as a table of files in written_at order, one micro-batch each."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("written_at", F.xxhash64("key", "payload"))))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(f"{path}/state_writes.parquet")
    return path


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_equal_a_replay_however_the_log_is_cut(spark, data_root, tmp_path, name):
    writes = read_table(spark, os.path.join(data_root, name), "state_writes").select(*STATE_WRITE.names)
    want = replay([tuple(r) for r in writes.collect()])
    whole = live_updates_stream(spark, os.path.join(data_root, name))
    assert sorted(map(tuple, whole.collect()), key=str) == want
    folder, work = in_files(writes, str(tmp_path), 6), str(tmp_path / "work")
    cut = live_updates_stream(spark, folder, work, maxFilesPerTrigger=1)
    assert sorted(map(tuple, cut.collect()), key=str) == want
    assert sorted(map(tuple, live_updates_stream(spark, folder, work, maxFilesPerTrigger=1).collect()), key=str) == want
    newest = writes.agg(F.max("written_at")).first()[0]
    live = sorted(map(tuple, state.live_state_at(writes, newest).collect()))
    assert sorted(map(tuple, expire_state_stream(spark, folder, work).collect())) == live
    # Once the clock is past the allowance for late writes, expired keys are gone from the store.
    stored = spark.read.format("statestore").load(f"{work}/checkpoint").select("key.*").distinct().collect()
    kept = state.live_state_at(writes, newest, extra_seconds=3600 + 1).select("key").collect()
    assert {r.key for r in stored} <= {r.key for r in kept}


def test_keys_leave_the_store_and_a_restart_goes_on(spark, tmp_path):
    # made-up cache writes, one micro-batch per list: equal times over two files, a lifetime of 0, an end met by a write
    files = [[("a", "1", 60, 0), ("b", "1", None, 0), ("c", "1", 30, 0), ("t", "1", 50, 10)],
             [("t", "2", 50, 10), ("c", "2", 30, 30), ("a", "1", 60, 59), ("d", "1", 0, 59)],
             [("b", "9", 0, 100), ("late", "1", 900, 90), ("a", "3", 5, 119)],
             [("e", "1", 5, 10_000)], [("e", "1", 5, 20_000)]]
    rows = [[(k, p, ttl, T0 + dt.timedelta(seconds=s)) for k, p, ttl, s in f] for f in files]
    src, out, ckpt = (str(tmp_path / n) for n in ("src", "out", "ckpt"))
    for batch in rows:
        spark.createDataFrame(batch, STATE_WRITE).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(STATE_WRITE).parquet(src)
        query = expiry.start_expiry(stream, out, ckpt)
        await_all([query], 600)
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] == 1
    want = replay([w for batch in rows for w in batch])
    got = expiry.read_updates(spark, out, rows[-1][0][3])
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert [r.key for r in expiry.read_expiry(spark, out, rows[-1][0][3]).collect()] == ["e"]
