"""Landed feed rows → raw-table rows.

Cleaning keeps one row per event id (the first landing), parses event time
value by value, turns NaN measures into NULL and folds column names to lower
snake case.  Nothing else is touched: no trimming, no case folding, and
negative, zero or short values stay as they landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions.timeparse import parse_event_time
from urbanpulse.schemas import FEEDS, Feed

LANDING_ORDER = ("landed_at", "source_file", "file_row")


def drop_null_ids(df: DataFrame) -> DataFrame:
    return df.where(F.col("id").isNotNull())


def first_landing(df: DataFrame, order=LANDING_ORDER, key: str = "id") -> DataFrame:
    """Keep, per key, the row that landed first.

    A grouped ``min_by`` per column, all under the same landing order, so
    every column comes from the same (first) row.  It aggregates partially
    before the shuffle, so a key repeated across many files (replays, double
    reads) collapses map-side and a hot key never gathers its rows in one
    task; and because each column is its own aggregate, Catalyst prunes the
    ones a query never reads, down to the Parquet scan.
    """
    rank = F.struct(*order)
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.min_by(c, rank).alias(c) for c in cols]).select(key, *cols)


def first_landing_whole(df: DataFrame) -> DataFrame:
    """The same rows as :func:`first_landing`, for callers that need every column.

    One aggregate holds the row, so the landing order is shuffled once and not
    again with each column; nothing can be pruned.
    """
    rest = [c for c in df.columns if c not in ("id", *LANDING_ORDER)]
    return df.groupBy("id").agg(F.min(F.struct(*LANDING_ORDER, *rest)).alias("_first")).select("id", "_first.*")


def nan_to_null(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def normalize_columns(df: DataFrame, feed: Feed) -> DataFrame:
    return df.withColumnsRenamed(dict(feed.renames)) if feed.renames else df


LEADING = ("id", "device_id", "timestamp", "location")


def raw_order(feed: Feed) -> list:
    """Raw-table column order: identity, time and place first, then the feed's own fields."""
    wire = [f.name for f in feed.wire.fields]
    return list(LEADING) + [c for c in wire if c not in LEADING]


def clean_feed(landed: DataFrame, feed: Feed | str, whole: bool = False) -> DataFrame:
    """The feed's raw rows: its fields (renamed) plus the kept row's ``landed_at``.

    ``whole`` is for callers that read or store all columns: it shuffles less, but prunes none.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    wire = [f.name for f in feed.wire.fields]
    rows = drop_null_ids(landed.select(*wire, *LANDING_ORDER))
    kept = first_landing_whole(rows) if whole else first_landing(rows)
    fixed = {"timestamp": parse_event_time("timestamp")}
    fixed.update({c: nan_to_null(c) for c in feed.nan_columns})
    out = kept.withColumns(fixed).select(*raw_order(feed), "landed_at")
    return normalize_columns(out, feed)


def coerce_numerics(df: DataFrame, columns) -> DataFrame:
    """Measures held as text → numbers; unreadable text or NaN → NULL.

    ``columns`` maps a column to its type ("double" or "int"), or lists
    columns to make double.  Integers go through double, so "2024.0" is 2024.
    """
    types = columns if isinstance(columns, dict) else {c: "double" for c in columns}
    return df.withColumns({c: nan_to_null(F.col(c).try_cast("double")).try_cast(t)
                           for c, t in types.items()})


def parse_timestamps(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """ISO event-time text → timestamp_ntz, value by value; unreadable text is NULL, rows stay."""
    return df.withColumn(column, parse_event_time(column))


def dedupe_by_id(df: DataFrame, order_by=LANDING_ORDER) -> DataFrame:
    """Keep the first row for each id under ``order_by`` (the first landing by default)."""
    return first_landing(df, order_by)


def ingested_since(df: DataFrame, as_of, days: int = 1, column: str = "ingestion_time"
                   ) -> DataFrame:
    """Rows ingested since midnight ``days`` days before ``as_of``'s date (not a rolling window)."""
    start = F.date_sub(F.to_date(F.lit(as_of)), days).cast("timestamp")
    return df.where(F.col(column) >= start)


def split_location(df: DataFrame, drop_missing: bool = False) -> DataFrame:
    """Add latitude (element 0) and longitude (element 1); dimensions drop incomplete pairs,
    facts keep the row with NULL coordinates."""
    from urbanpulse.functions import rules
    out = df.withColumns({"latitude": rules.latitude("location"),
                          "longitude": rules.longitude("location")})
    return out.where(F.col("latitude").isNotNull()) if drop_missing else out
