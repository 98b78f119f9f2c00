"""Topic streams → Parquet lake (one folder per feed) and live key-value state.

Each feed has its own lake query and checkpoint, and the state has another,
so a failing state store never stops the lake.  Nothing on the way into the
lake is cleaned or dropped: one lake row per message, retries and junk
included, identified by (topic, partition, offset).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from urbanpulse.operators.decode import decode_events
from urbanpulse.operators.state import arrival_latest, route_state
from urbanpulse.schemas import FEEDS, FEED_ORDER
from urbanpulse.streaming.sinks import finished_folders, fold_log, read_log, write_batches, write_lake

MESSAGE_IDENTITY = ("topic", "partition", "offset")
STATE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("payload", T.StringType()),
    T.StructField("ttl_seconds", T.IntegerType()), T.StructField("written_at", T.TimestampType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType())])


def lake_schema(feed: str) -> T.StructType:
    ident = [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
             T.StructField("offset", T.LongType())]
    return T.StructType(ident + FEEDS[feed].wire.fields)


def _changed_keys(batch: DataFrame) -> DataFrame:
    """Within one micro-batch, the latest arrival per key (keeping the arrival order columns)."""
    order = F.struct("written_at", "topic", "partition", "offset")
    row = F.struct("payload", "ttl_seconds", "written_at", "topic", "partition", "offset")
    return (batch.groupBy("key").agg(F.max_by(row, order).alias("_w"))
            .select("key", "_w.payload", "_w.ttl_seconds", "_w.written_at", "_w.topic",
                    "_w.partition", "_w.offset"))


def write_state(entries: DataFrame, state_dir: str, checkpoint: str, trigger=None):
    """Write each micro-batch's changed keys to the state table; a failing store stops this query only.

    Written batches are merged to the last entry per key as the stream runs.
    """
    return write_batches(entries, state_dir, checkpoint, trigger, output_mode="append",
                         transform=_changed_keys, name=None, merge=_latest_entries)


def _latest_entries(log: DataFrame) -> DataFrame:
    return _changed_keys(log).select(*STATE_SCHEMA.fieldNames())


def _state_logs(spark: SparkSession, state_dir: str) -> list[str]:
    """The folder's own log and those of the feeds that share it."""
    return [state_dir] + [f"{state_dir}/feed={n}" for n in FEED_ORDER]


def read_state(spark: SparkSession, state_dir: str) -> DataFrame:
    """The state: per key the entry of the latest arrival over all written batches."""
    logs = [read_log(spark, path, STATE_SCHEMA) for path in _state_logs(spark, state_dir)
            if finished_folders(spark, path, "batch")]
    return arrival_latest(reduce(DataFrame.unionByName, logs or [spark.createDataFrame([], STATE_SCHEMA)]))


def compact_state(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the change logs into snapshots of one row per key that readers start from.

    Returns the newest batch folded in, or None when nothing is written yet.
    """
    folded = [fold_log(spark, path, STATE_SCHEMA, _latest_entries) for path in _state_logs(spark, state_dir)]
    return max((n for n in folded if n is not None), default=None)


def dual_sink(messages: DataFrame, feed: str, lake_path: str, checkpoint_root: str,
              state_dir: str | None = None, trigger=None) -> list:
    """One feed's messages to its lake folder and, optionally, to a state table.

    Each sink is its own query with its own checkpoint, so either can fail or
    restart without the other.  Feeds may share a state table: each keeps its
    own log below it.
    """
    topic = messages.where(F.col("topic") == FEEDS[feed].topic)
    queries = [write_lake(decode_events(topic, feed, keep=MESSAGE_IDENTITY), lake_path,
                          f"{checkpoint_root}/lake-{feed}", trigger)]
    if state_dir is not None:
        entries = route_state(topic).select(*STATE_SCHEMA.fieldNames())
        queries.append(write_state(entries, f"{state_dir}/feed={feed}",
                                   f"{checkpoint_root}/state-{feed}", trigger))
    return queries


def ingest_feeds(messages: DataFrame, lake_root: str, checkpoint_root: str,
                 state_dir: str | None = None, trigger=None) -> list:
    """Start the lake query of every feed and, optionally, the state query."""
    queries = []
    for n in FEED_ORDER:
        decoded = decode_events(messages, n, keep=MESSAGE_IDENTITY)
        queries.append(write_lake(decoded, f"{lake_root}/{FEEDS[n].topic}",
                                  f"{checkpoint_root}/lake-{n}", trigger))
    if state_dir is not None:
        entries = route_state(messages).select(*STATE_SCHEMA.fieldNames())
        queries.append(write_state(entries, state_dir, f"{checkpoint_root}/state", trigger))
    return queries


def read_ingested_lake(spark: SparkSession, lake_root: str) -> DataFrame:
    """All five lake folders, by the columns every feed shares."""
    parts = []
    for n in FEED_ORDER:
        df = spark.read.schema(lake_schema(n)).parquet(f"{lake_root}/{FEEDS[n].topic}")
        parts.append(df.select("topic", "partition", "offset", "id", "device_id", "timestamp",
                               "location"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
