"""Load checks, row-count reports and data-quality audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions.timeparse import parse_event_time
from urbanpulse.schemas import FEED_ORDER
from urbanpulse.sources.lake import directory_of, feed_of

log = logging.getLogger("urbanpulse.audit")


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_load(raw: dict, time_col: str = "ingestion_time") -> DataFrame:
    """Row count and latest ingestion time per raw table, all five feeds always."""
    parts = [raw[n].agg(F.count("*").alias("row_count"), F.max(time_col).alias("latest_ingestion"))
             .select(F.lit(n).alias("feed"), "row_count", "latest_ingestion")
             for n in FEED_ORDER]
    return _union(parts).withColumn("is_empty", F.col("row_count") == 0)


def warn_empty(report: DataFrame) -> list:
    """Log a warning for each empty raw table (the report has five rows); never fails."""
    empty = [r["feed"] for r in report.where("is_empty").select("feed").collect()]
    for feed in empty:
        log.warning("raw table for feed %s is empty after the load", feed)
    return empty


def raw_summary(raw: dict) -> DataFrame:
    """Rows per raw feed table and, with feed NULL, their total."""
    counts = _union([raw[n].agg(F.count("*").alias("n")).select(F.lit(n).alias("feed"), "n")
                     for n in FEED_ORDER])
    return counts.rollup("feed").agg(F.sum("n").cast("bigint").alias("row_count"))


def star_summary(table_counts: DataFrame) -> DataFrame:
    """Per-table rows, dimension and fact subtotals and the grand total.

    ``table_counts`` has (kind, table_name, row_count); ``rollup`` adds the
    subtotal and total rows.
    """
    return (table_counts.rollup("kind", "table_name")
            .agg(F.sum("row_count").cast("bigint").alias("row_count")))


def batch_summary(raw_rows: DataFrame, fact_rows: DataFrame, as_of) -> DataFrame:
    """Raw and fact rows added since midnight of ``as_of``, totals, and efficiency.

    Both inputs have a ``loaded_at`` column.  Efficiency is 100 × new facts ÷
    new raw rows and NULL when no raw rows are new.
    """
    at = F.lit(as_of)
    midnight = F.to_date(at).cast("timestamp")
    tagged = (raw_rows.where(F.col("loaded_at") <= at).select(F.lit(True).alias("_raw"), "loaded_at")
              .unionByName(fact_rows.where(F.col("loaded_at") <= at)
                           .select(F.lit(False).alias("_raw"), "loaded_at")))
    new = F.col("loaded_at") >= midnight
    out = tagged.agg(F.count_if(F.col("_raw") & new).alias("new_raw_rows"),
                     F.count_if(~F.col("_raw") & new).alias("new_fact_rows"),
                     F.count_if(F.col("_raw")).alias("total_raw_rows"),
                     F.count_if(~F.col("_raw")).alias("total_fact_rows"))
    eff = F.try_divide(F.col("new_fact_rows") * 100.0, F.col("new_raw_rows").cast("double"))
    return out.withColumn("efficiency_pct", F.when(F.col("new_raw_rows") > 0, eff))


def feed_quality_audit(landed: dict) -> DataFrame:
    """Per feed: null and repeated ids, unreadable times, incomplete locations, missing devices."""
    parts = []
    for n in FEED_ORDER:
        df = landed[n]
        loc = F.col("location")
        incomplete = loc.isNull() | F.get(loc, 0).isNull() | F.get(loc, 1).isNull()
        parts.append(df.agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.col("id").isNull()).alias("null_ids"),
            (F.count("id") - F.count_distinct("id")).alias("repeated_rows"),
            F.count_if(F.col("timestamp").isNull()).alias("null_times"),
            F.count_if(F.col("timestamp").isNotNull() & parse_event_time("timestamp").isNull())
            .alias("bad_times"),
            F.count_if(incomplete).alias("incomplete_locations"),
            F.count_if(F.col("device_id").isNull()).alias("null_devices"))
            .select(F.lit(n).alias("feed"), "*"))
    return _union(parts)


QUALITY_METRICS = ("null_ids", "repeated_rows", "null_times", "bad_times",
                   "incomplete_locations", "null_devices")


def quality_alerts(report: DataFrame, thresholds: dict | int = 0) -> DataFrame:
    """(feed, metric, value, threshold) for every count above its threshold."""
    limits = thresholds if isinstance(thresholds, dict) else {m: thresholds for m in QUALITY_METRICS}
    long = report.unpivot(["feed"], list(QUALITY_METRICS), "metric", "value")
    pairs = [x for m in QUALITY_METRICS for x in (F.lit(m), F.lit(int(limits.get(m, 0))))]
    return (long.withColumn("threshold", F.element_at(F.create_map(*pairs), F.col("metric")))
            .where(F.col("value") > F.col("threshold")))


def raise_quality_alerts(report: DataFrame, thresholds: dict | int = 0) -> list:
    alerts = quality_alerts(report, thresholds).collect()
    for a in alerts:
        log.warning("feed %s: %s = %d above threshold %d", a["feed"], a["metric"], a["value"],
                    a["threshold"])
    return alerts


def lake_inventory(files: DataFrame) -> DataFrame:
    """File count, bytes and latest change per directory, plus a NULL-directory total."""
    return (files.select(directory_of("path").alias("directory"), "length", "modificationTime")
            .rollup("directory")
            .agg(F.count("*").alias("file_count"), F.sum("length").cast("bigint").alias("total_bytes"),
                 F.max("modificationTime").alias("latest_change")))


def lake_freshness(files: DataFrame, as_of, seconds: int = 300) -> DataFrame:
    """Files changed in the last ``seconds`` per feed folder; none means a stalled stream."""
    at = F.lit(as_of)
    start = F.timestamp_add("SECOND", F.lit(-seconds), at)
    mt = F.col("modificationTime")
    df = files.select(feed_of("path").alias("feed"), "modificationTime").where(
        F.col("feed").isNotNull())
    out = df.groupBy("feed").agg(
        F.count_if((mt > start) & (mt <= at)).alias("recent_files"),
        F.max(F.when(mt <= at, mt)).alias("last_change"))
    return out.select("feed", "recent_files", (F.col("recent_files") == 0).alias("is_stalled"),
                      "last_change")


def payload_quality(live: DataFrame) -> DataFrame:
    """Every live entry checked: empty store and payloads that are not JSON."""
    out = live.agg(F.count("*").alias("entry_count"),
                   F.count_if(F.try_parse_json("payload").isNull()).alias("invalid_json"))
    empty = F.col("entry_count") == 0
    issues = F.col("invalid_json") + F.when(empty, 1).otherwise(0)
    return out.select("entry_count", "invalid_json", empty.alias("is_empty"),
                      issues.cast("bigint").alias("issue_count"),
                      F.when(issues == 0, "ok").otherwise("warning").alias("status"))


def warn_payload_issues(report: DataFrame) -> int:
    row = report.first()
    if row["issue_count"]:
        log.warning("live state has %d payload issue(s)", row["issue_count"])
    return row["issue_count"]


def state_counts(live: DataFrame, patterns: dict | None = None) -> DataFrame:
    """Live keys per family (text before the first ':'), plus a NULL-family total.

    With ``patterns`` ({name: SQL LIKE pattern}) the rows are instead one per
    pattern with its count of matching keys, plus the total.
    """
    if patterns:
        one = live.agg(*[F.count_if(F.col("key").like(p)).alias(n) for n, p in patterns.items()],
                       F.count("*").alias("total"))
        return one.unpivot([], [*patterns, "total"], "family", "entry_count")
    return (live.select(F.substring_index("key", ":", 1).alias("family"))
            .rollup("family").agg(F.count("*").alias("entry_count")))


__all__ = ["validate_load", "warn_empty", "raw_summary", "star_summary", "batch_summary",
           "feed_quality_audit", "quality_alerts", "raise_quality_alerts", "lake_inventory",
           "lake_freshness", "payload_quality", "warn_payload_issues", "state_counts"]
