"""The write log as a stream of changes: entries appear, change and expire.

Each key's live entry is kept in Spark's state store, with an event-time timer at
the end of its lifetime, so a key leaves the store when it expires and the store
holds live keys only.  What happens to a key goes to a log: ``created`` and
``updated`` for what readers see, ``renewed`` for a write that only restarts the
clock, ``none`` for one that leaves nothing behind, and ``expired``.  The log
answers both what has changed and what is live.

A key's writes of one micro-batch meet in one task; ``maxFilesPerTrigger`` bounds
them.  The state function runs in Python, so executors need this package.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from urbanpulse.operators.state import expires_at, live_state_at
from urbanpulse.streaming.sinks import fold_log, read_log, write_batches

#: How long an older write may come after a newer one, to this or another key.
LATENESS = "1 hour"
#: How long an expired entry stays in a folded log, so that an older write that comes late can't revive its key.
LATE_SECONDS = 86_400

#: ``revision`` counts a key's writes with the same ``changed_at``; the last counts.  NULL: the lifetime ended.
CHANGES = (T.StructType().add("key", "string").add("changed_at", "timestamp").add("change", "string")
           .add("payload", "string").add("ttl_seconds", "integer").add("revision", "integer"))
_CHANGE = "key string, changed bigint, change string, payload string, ttl_seconds int, revision int"
#: The last write: its end (NULL: never), whether an entry is live until then, and what was live before it.
_ENTRY = ("payload string, ttl_seconds int, written bigint, ends bigint, live boolean, "
          "before string, had_before boolean, revision int")


def _rank(payload: str, ttl: int | None) -> tuple:
    """Of writes at the same time, the one that stays."""
    return payload.encode(), ttl is not None, ttl or 0


def apply_write(entry: tuple | None, written: int, payload: str, ttl: int | None) -> tuple[tuple, list[tuple]]:
    """The entry after a write, and the changes (changed, change, payload, ttl, revision) it makes; times in microseconds."""
    changes, before, had_before, revision = [], None, False, 0
    if entry is not None:
        old_payload, old_ttl, old_written, ends, live, *_ = entry
        if written < old_written or written == old_written and _rank(payload, ttl) <= _rank(old_payload, old_ttl):
            return entry, []
        if written == old_written:
            before, had_before, revision = entry[5], entry[6], entry[7] + 1
        elif live and ends is not None and ends <= written:
            changes.append((ends, "expired", None, None, None))
        elif live:
            before, had_before = old_payload, True
    lives = ttl is None or ttl > 0
    if not lives:
        change = "expired" if had_before else "none"
    elif not had_before:
        change = "created"
    else:
        change = "renewed" if before == payload else "updated"
    changes.append((written, change, payload if lives else None, ttl, revision))
    ends = None if ttl is None else written + max(ttl, 0) * 1_000_000
    return (payload, ttl, written, ends, lives, before, had_before, revision), changes


def follow_key(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One key's writes of a micro-batch in order, or the end of its lifetime."""
    entry, changes = state.getOption, []
    if state.hasTimedOut:
        if entry[4]:
            changes.append((entry[3], "expired", None, None, None))
        state.remove()
    else:
        writes = []
        for frame in frames:
            ttls = [None if pd.isna(t) else int(t) for t in frame["ttl_seconds"]]
            writes += zip(frame["written"].tolist(), frame["payload"].tolist(), ttls)
        for written, payload, ttl in sorted(writes, key=lambda w: (w[0], _rank(w[1], w[2]))):
            entry, made = apply_write(entry, written, payload, ttl)
            changes += made
        state.update(entry)
        if entry[3] is not None:
            state.setTimeoutTimestamp(-(-entry[3] // 1000))
    if changes:
        names = ["key", "changed", "change", "payload", "ttl_seconds", "revision"]
        yield pd.DataFrame([(key[0], *change) for change in changes], columns=names, dtype=object)


def state_changes(writes: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """A stream of cache writes → the changes they make, as :data:`CHANGES` rows."""
    rows = (writes.where("key is not null and payload is not null and written_at is not null")
            .withWatermark("written_at", lateness)
            .select("key", "payload", "ttl_seconds", "written_at", F.unix_micros("written_at").alias("written")))
    changes = rows.groupBy("key").applyInPandasWithState(follow_key, _CHANGE, _ENTRY, "append", GroupStateTimeout.EventTimeTimeout)
    return changes.select("key", F.timestamp_micros("changed").alias("changed_at"), "change", "payload", "ttl_seconds", "revision")


def start_expiry(writes: DataFrame, out: str, checkpoint: str, trigger=None, lateness: str = LATENESS):
    """Log the changes of a stream of cache writes; a restart goes on where the checkpoint ends."""
    return write_batches(state_changes(writes, lateness), out, checkpoint, trigger, output_mode="append", merge=lambda log: log)


def _last_writes(log: DataFrame) -> DataFrame:
    """The last write of each key, with its change."""
    return (log.where("revision is not null").groupBy("key")
            .agg(F.max_by(F.struct(*CHANGES.names[1:]), F.struct("changed_at", "revision")).alias("last")).select("key", "last.*"))


def evict(spark: SparkSession, out: str, late_seconds: int = LATE_SECONDS) -> int | None:
    """Fold the log into one row per key, without those expired more than ``late_seconds`` before the newest write.

    What had changed before is then no longer in the log.
    """
    newest = read_log(spark, out, CHANGES).agg(F.max("changed_at")).first()[0]
    return fold_log(spark, out, CHANGES, lambda log: _last_writes(log).where(
        F.col("ttl_seconds").isNull() | (expires_at("changed_at", extra_seconds=late_seconds) > F.lit(newest))))


def read_expiry(spark: SparkSession, out: str, as_of) -> DataFrame:
    """Entries that expire strictly after ``as_of``, or never; ``as_of`` is no earlier than the newest write."""
    writes = _last_writes(read_log(spark, out, CHANGES)).where("payload is not null")
    return live_state_at(writes.withColumnRenamed("changed_at", "written_at"), as_of)


def read_updates(spark: SparkSession, out: str, until) -> DataFrame:
    """Every change readers see up to ``until``, the newest write: key, changed_at, change, payload.

    Lifetimes that end by then are included, also those whose timer waits for late writes.
    """
    log = read_log(spark, out, CHANGES)
    by_write = (log.where("revision is not null").groupBy("key", "changed_at")
                .agg(F.max_by(F.struct("change", "payload"), "revision").alias("last")).select("key", "changed_at", "last.*")
                .where("change not in ('renewed', 'none')"))
    ended = log.where("revision is null").select("key", "changed_at")
    ending = (_last_writes(log).where("ttl_seconds > 0").select("key", expires_at("changed_at").alias("changed_at"))
              .where(F.col("changed_at") <= F.lit(until)))
    expired = ended.unionByName(ending).distinct().select("key", "changed_at", F.lit("expired").alias("change"), F.lit(None).cast("string").alias("payload"))
    return by_write.unionByName(expired)
