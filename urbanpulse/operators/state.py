"""Live key-value state: routing records to entries, last write wins, expiry.

A state entry is ``(key, payload, ttl_seconds, written_at)``; its
``expires_at`` is one lifetime after its last write (NULL lifetime: never).
The latest entry per key is a grouped ``max_by`` over a total order, so
partial aggregation collapses hot keys (one device, the city summary key)
before the shuffle, and the same expression serves batch and update-mode
streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions.timeparse import parse_event_time
from urbanpulse.operators.decode import fields_of, parsed
from urbanpulse.schemas import FEEDS, FEED_ORDER

# Lifetimes in seconds of the entries each record writes.
REALTIME_TTL = 3600
VEHICLE_TTL = 3600
GPS_TTL = 1800
EMERGENCY_TTL = 7200
WEATHER_TTL = 1800
TRAFFIC_TTL = 600


def _entry(key: Column, payload: Column, ttl: int) -> Column:
    return F.struct(key.alias("key"), payload.alias("payload"), F.lit(ttl).alias("ttl_seconds"))


def _coordinate_text(c: Column) -> Column:
    """A coordinate as its shortest decimal text with at least one fractional digit.

    Spark's double-to-text cast gives that for ordinary magnitudes but switches
    to exponent notation below 0.001, so tiny values go through a fixed-point
    decimal with trailing zeros trimmed.
    """
    fixed = F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"0+$", "")
    fixed = F.regexp_replace(fixed, r"\.$", ".0")
    tiny = (F.abs(c) < 1e-3) & (c != 0)
    return F.when(tiny, fixed).otherwise(c.cast("string"))


def feed_entries(feed: str, record: Column) -> Column:
    """The array of state entries one decoded record of ``feed`` writes.

    Every record refreshes ``realtime:<device>``; each feed adds its own
    family.  A NULL device becomes ``unknown``; a weather record without a
    complete location writes no weather entry, and only that entry is skipped.
    """
    fields = [f.name for f in FEEDS[feed].wire.fields]
    payload = F.to_json(F.struct(*[record[f].alias(f) for f in fields]),
                        {"ignoreNullFields": "false"})
    device = F.coalesce(record["device_id"], F.lit("unknown"))
    entries = [_entry(F.concat(F.lit("realtime:"), device), payload, REALTIME_TTL)]
    if feed == "vehicle":
        entries.append(_entry(F.concat(F.lit("vehicles:"), device), payload, VEHICLE_TTL))
    elif feed == "gps":
        entries.append(_entry(F.concat(F.lit("gps:"), device), payload, GPS_TTL))
    elif feed == "emergency":
        key = F.when(record["status"] == "Active",
                     F.concat(F.lit("emergencies:active:"), device))
        entries.append(_entry(key, payload, EMERGENCY_TTL))
    elif feed == "weather":
        loc = record["location"]
        key = F.when(F.get(loc, 0).isNotNull() & F.get(loc, 1).isNotNull(),
                     F.concat(F.lit("weather:"), _coordinate_text(F.get(loc, 0)), F.lit("_"),
                              _coordinate_text(F.get(loc, 1))))
        entries.append(_entry(key, payload, WEATHER_TTL))
    elif feed == "traffic":
        camera = F.coalesce(record["camera_id"], F.lit("unknown"))
        entries.append(_entry(F.concat(F.lit("traffic:"), camera), payload, TRAFFIC_TTL))
    return F.array(*entries)


def decode_all(messages: DataFrame) -> DataFrame:
    """Decode every topic in one pass: one struct column per feed, NULL off-topic."""
    on_topic = {n: F.col("topic") == FEEDS[n].topic for n in FEED_ORDER}
    objects = messages.withColumns({n: F.when(on_topic[n], parsed(FEEDS[n])) for n in FEED_ORDER})
    return objects.withColumns({n: F.when(on_topic[n], F.struct(*fields_of(F.col(n), FEEDS[n])))
                                for n in FEED_ORDER})


def route_state(messages: DataFrame, with_event_time: bool = False) -> DataFrame:
    """Every message → its state entries, keyed by (topic, partition, offset, key).

    ``written_at`` is the broker timestamp.  One pass over the messages: the
    topic picks the schema, so each value is parsed once.
    """
    decoded = decode_all(messages)
    entries = event_text = None
    for n in FEED_ORDER:
        is_topic = F.col("topic") == FEEDS[n].topic
        e, t = feed_entries(n, F.col(n)), F.col(n)["timestamp"]
        entries = F.when(is_topic, e) if entries is None else entries.when(is_topic, e)
        event_text = F.when(is_topic, t) if event_text is None else event_text.when(is_topic, t)
    out = (decoded.select("topic", "partition", "offset", F.col("timestamp").alias("written_at"),
                          F.explode(entries).alias("e"), event_text.alias("_event_text"))
           .where(F.col("e.key").isNotNull()))
    cols = ["topic", "partition", "offset", F.col("e.key").alias("key"),
            F.col("e.payload").alias("payload"), F.col("e.ttl_seconds").alias("ttl_seconds"),
            "written_at"]
    if with_event_time:
        cols.append(parse_event_time("_event_text").alias("event_time"))
    return out.select(*cols)


def expires_at(written_at="written_at", ttl="ttl_seconds", extra_seconds: int = 0) -> Column:
    w = F.col(written_at) if isinstance(written_at, str) else written_at
    t = F.col(ttl) if isinstance(ttl, str) else ttl
    return F.when(t.isNotNull(), F.timestamp_add("SECOND", t + F.lit(extra_seconds), w))


def latest_state(writes: DataFrame) -> DataFrame:
    """The last write per key: greatest written_at, then payload, then ttl (NULL lowest)."""
    order = F.struct("written_at", "payload", F.col("ttl_seconds").isNotNull(), "ttl_seconds")
    row = F.struct("payload", "ttl_seconds", "written_at")
    return (writes.groupBy("key").agg(F.max_by(row, order).alias("_w"))
            .select("key", "_w.payload", "_w.ttl_seconds", "_w.written_at")
            .withColumn("expires_at", expires_at()))


def live_state_at(writes: DataFrame, as_of, extra_seconds: int = 0) -> DataFrame:
    """Entries alive at ``as_of``: last write per key up to then, not yet expired.

    ``extra_seconds`` lengthens every lifetime (for replaying sparse history).
    An entry whose expiry equals ``as_of`` is gone.
    """
    at = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    latest = latest_state(writes.where(F.col("written_at") <= at)).drop("expires_at")
    return (latest.withColumn("expires_at", expires_at(extra_seconds=extra_seconds))
            .where(F.col("expires_at").isNull() | (F.col("expires_at") > at))
            .select("key", "payload", "written_at", "expires_at"))


def latest_state_by_event_time(entries: DataFrame) -> DataFrame:
    """Per key the entry with the newest event time, so late data never wins.

    NULL event times rank lowest; ties go to the later write, then topic,
    partition and offset.
    """
    order = F.struct(F.col("event_time").isNotNull(), "event_time", "written_at", "topic",
                     "partition", "offset")
    row = F.struct("payload", "event_time", "written_at", "ttl_seconds")
    return (entries.groupBy("key").agg(F.max_by(row, order).alias("_w"))
            .select("key", "_w.payload", "_w.event_time", "_w.written_at",
                    expires_at("_w.written_at", "_w.ttl_seconds").alias("expires_at")))


def arrival_latest(entries: DataFrame) -> DataFrame:
    """Per key the entry of the latest arrival (broker time, topic, partition, offset)."""
    order = F.struct("written_at", "topic", "partition", "offset")
    row = F.struct("payload", "ttl_seconds", "written_at")
    return (entries.groupBy("key").agg(F.max_by(row, order).alias("_w"))
            .select("key", "_w.payload", "_w.ttl_seconds", "_w.written_at",
                    expires_at("_w.written_at", "_w.ttl_seconds").alias("expires_at")))

