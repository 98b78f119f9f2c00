"""Event-time text to zone-less timestamps, value by value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: a date, 'T' or one space, hh:mm:ss, an optional
# fraction of up to six digits, and an optional UTC suffix ('Z' or '+00:00').
# '\z' anchors at the very end, so a trailing newline does not match.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|\+00:00)?\z"
UTC_SUFFIX = r"(Z|\+00:00)$"

# ISO date-time text in cached payloads: the same shape with any offset,
# which is dropped without shifting the clock.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ANY_OFFSET = r"(Z|[+-]\d{2}:\d{2})$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_event_time(col) -> Column:
    """Text → timestamp_ntz; unreadable text or an impossible date gives NULL."""
    c = _c(col)
    return F.when(c.rlike(EVENT_TIME_PATTERN),
                  F.regexp_replace(c, UTC_SUFFIX, "").try_cast("timestamp_ntz"))


def parse_iso_time(col) -> Column:
    """ISO date-time text with any offset suffix dropped → timestamp_ntz, else NULL."""
    c = _c(col)
    return F.when(c.rlike(ISO_TIME_PATTERN),
                  F.regexp_replace(c, ANY_OFFSET, "").try_cast("timestamp_ntz"))


def iso_text(col) -> Column:
    """timestamp_ntz → ISO text with microseconds, as the producers write it."""
    return F.date_format(_c(col), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def utc_micros(col) -> Column:
    """Microseconds since the epoch of a zone-less time read as UTC (UTC session)."""
    return F.unix_micros(_c(col).cast("timestamp"))
