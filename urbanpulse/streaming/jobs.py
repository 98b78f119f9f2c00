"""Stream jobs over a data folder: each runs its streams over the available
input (``availableNow``), waits for them, and returns what their sinks hold.

Checkpoints, lake folders and sink tables go to a fresh folder under the
cluster's shared ``spark.checkpoint.dir``; pass ``work`` to resume an
earlier run from its checkpoints instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators.state import route_state
from urbanpulse.schemas import MESSAGE, STATE_WRITE, TOPICS, TRAFFIC, landed_schema
from urbanpulse.session import fresh_dir, prepare_session
from urbanpulse.sources.tables import read_table, stream_table
from urbanpulse.streaming import alerts, expiry, ingest, windows
from urbanpulse.streaming.sinks import await_all, state_on_disk, write_lake

STREAM_TIMEOUT_SECONDS = 1800


def message_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    return stream_table(spark, folder, "feed_messages", MESSAGE, **options)


def ingest_feeds_stream(spark: SparkSession, folder: str, work: str | None = None,
                        **options) -> DataFrame:
    """Five topics → lake folders and live state; returns the lake's rows."""
    prepare_session(spark)
    work = work or fresh_dir(spark, "ingest")
    queries = ingest.ingest_feeds(message_stream(spark, folder, **options), f"{work}/lake",
                                  f"{work}/checkpoints", f"{work}/state")
    await_all(queries, STREAM_TIMEOUT_SECONDS)
    return ingest.read_ingested_lake(spark, f"{work}/lake")


def state_from_stream(spark: SparkSession, folder: str, work: str | None = None,
                      **options) -> DataFrame:
    """Live state maintained from the topic streams: latest arrival per key."""
    prepare_session(spark)
    work = work or fresh_dir(spark, "state")
    entries = route_state(message_stream(spark, folder, **options)).select(
        *ingest.STATE_SCHEMA.fieldNames())
    await_all([ingest.write_state(entries, f"{work}/state", f"{work}/checkpoints/state")],
              STREAM_TIMEOUT_SECONDS)
    return ingest.read_state(spark, f"{work}/state")


def topic_throughput_stream(spark: SparkSession, folder: str, work: str | None = None,
                            **options) -> DataFrame:
    """Messages per topic in 30-second broker-time windows, computed on the stream."""
    prepare_session(spark)
    work = work or fresh_dir(spark, "throughput")
    q = windows.start_throughput(message_stream(spark, folder, **options), TOPICS,
                                 f"{work}/out", f"{work}/checkpoint")
    await_all([q], STREAM_TIMEOUT_SECONDS)
    return windows.read_throughput(spark, f"{work}/out", TOPICS)


def _follow_writes(spark: SparkSession, folder: str, work: str, **options):
    """Run the write log through the expiring state; returns the newest write's time."""
    prepare_session(spark)
    writes = stream_table(spark, folder, "state_writes", STATE_WRITE, **options)
    await_all([expiry.start_expiry(writes, f"{work}/out", f"{work}/checkpoint")], STREAM_TIMEOUT_SECONDS)
    return read_table(spark, folder, "state_writes").select(F.max("written_at")).scalar()


def expire_state_stream(spark: SparkSession, folder: str, work: str | None = None,
                        **options) -> DataFrame:
    """The write log as a stream whose keys leave the state as they expire; live entries at the newest write."""
    work = work or fresh_dir(spark, "expiry")
    newest = _follow_writes(spark, folder, work, **options)
    return expiry.read_expiry(spark, f"{work}/out", newest)


def live_updates_stream(spark: SparkSession, folder: str, work: str | None = None, **options) -> DataFrame:
    """Every cache entry that appears, changes or expires, as dashboards are told."""
    work = work or fresh_dir(spark, "updates")
    newest = _follow_writes(spark, folder, work, **options)
    return expiry.read_updates(spark, f"{work}/out", newest)


def road_conditions_stream(spark: SparkSession, folder: str, work: str | None = None, **options) -> DataFrame:
    """Road conditions per camera and five minutes, computed as camera rows land."""
    prepare_session(spark)
    work = work or fresh_dir(spark, "roads")
    rows = stream_table(spark, folder, TRAFFIC.table, landed_schema(TRAFFIC), **options)
    await_all([windows.start_road_conditions(rows, f"{work}/out", f"{work}/checkpoint")], STREAM_TIMEOUT_SECONDS)
    return windows.read_road_conditions(spark, f"{work}/out")


def city_alerts_stream(spark: SparkSession, folder: str, work: str | None = None, **options) -> DataFrame:
    """Weather, air-quality and incident alerts from the topic streams, each once."""
    prepare_session(spark)
    work = work or fresh_dir(spark, "alerts")
    found = alerts.city_alerts(message_stream(spark, folder, **options))
    with state_on_disk(spark):
        query = write_lake(found, f"{work}/out", f"{work}/checkpoint")
    await_all([query], STREAM_TIMEOUT_SECONDS)
    return spark.read.schema(alerts.ALERT_SCHEMA).parquet(f"{work}/out")
