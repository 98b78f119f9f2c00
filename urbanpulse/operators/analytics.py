"""Historical analytics over the clean feeds and the fact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions import rules
from urbanpulse.functions.timeparse import utc_micros
from urbanpulse.operators.dimensions import dim_incident_type
from urbanpulse.schemas import FEED_ORDER

MICROS = 1_000_000


def _recent(facts: DataFrame, as_of, days: int) -> DataFrame:
    start = F.date_sub(F.to_date(F.lit(as_of)), days)
    return facts.where(F.col("time_hour").isNotNull() & (F.to_date("time_hour") >= start))


def speed_by_hour(vehicle_facts: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Mean speed and event count per hour of day for calendar hours from ``as_of - days`` on.

    A fact with a calendar hour is exactly a fact that joins to the
    calendar, so the inner join is a filter here; the aggregate is partial
    per task, then one small shuffle of at most 24 groups per task.  The
    result has at most 24 rows, so it is ordered in one partition instead of
    range-partitioning it (which would cost a sampling job).
    """
    return (_recent(vehicle_facts, as_of, days)
            .groupBy(F.hour("time_hour").alias("hour"))
            .agg(F.avg("speed").alias("avg_speed"), F.count("*").alias("event_count"))
            .coalesce(1).sortWithinPartitions("hour"))


def zone_speed_by_hour(vehicle_facts: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Mean speed, events and speeding events per zone and hour of day."""
    df = _recent(vehicle_facts, as_of, days).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (df.groupBy(rules.zone("latitude", "longitude").alias("zone_id"),
                       F.hour("time_hour").alias("hour"))
            .agg(F.avg("speed").alias("avg_speed"), F.count("*").alias("event_count"),
                 F.count_if("is_speeding").alias("speeding_count")))


def incident_response(incident_facts: DataFrame, incident_types: DataFrame | None = None
                      ) -> DataFrame:
    """Incident counts and mean response times by incident category and district.

    The fact's own response time is never filled by a load, so its mean is
    NULL; the mean target response time of the incident types is reported
    beside it.  The nine-row type table is broadcast.
    """
    types = incident_types if incident_types is not None else \
        dim_incident_type(incident_facts.sparkSession)
    located = incident_facts.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    if "response_time_minutes" not in located.columns:
        located = located.withColumn("response_time_minutes", F.lit(None).cast("int"))
    joined = located.join(
        F.broadcast(types.select("incident_code", "incident_category",
                                 F.col("response_time_minutes").alias("_target"))),
        "incident_code", "inner")
    return (joined.groupBy("incident_category", rules.district("latitude").alias("district"))
            .agg(F.avg(F.col("response_time_minutes").cast("double")).alias("avg_response_time"),
                 F.count("*").alias("incident_count"),
                 F.avg("_target").alias("avg_target_response_time")))


def _tagged_union(raw: dict, cols) -> DataFrame:
    parts = [raw[n].select(F.lit(n).alias("feed"), *cols) for n in FEED_ORDER if n in raw]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def device_feed_coverage(raw: dict) -> DataFrame:
    """Per device: clean events on each feed, feeds reported, first and last event."""
    df = _tagged_union(raw, ["device_id", "timestamp"]).where(F.col("device_id").isNotNull())
    counts = [F.count_if(F.col("feed") == n).alias(n) for n in FEED_ORDER]
    out = df.groupBy("device_id").agg(*counts, F.min("timestamp").alias("first_seen"),
                                      F.max("timestamp").alias("last_seen"))
    reported = sum((F.col(n) > 0).cast("int") for n in FEED_ORDER)
    return out.select("device_id", *FEED_ORDER, reported.cast("int").alias("feeds_reported"),
                      "first_seen", "last_seen")


def incident_lifecycle(emergency_raw: DataFrame) -> DataFrame:
    """Per incident: updates, first and last report and status, and time to resolution."""
    df = emergency_raw.where(F.col("incident_id").isNotNull() & F.col("timestamp").isNotNull())
    resolved = F.col("status").isin(*rules.RESOLVED_STATUSES)
    out = df.groupBy("incident_id").agg(
        F.count("*").alias("update_count"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
        F.min_by("status", F.struct("timestamp", "id")).alias("first_status"),
        F.max_by("status", F.struct("timestamp", "id")).alias("last_status"),
        F.min(F.when(resolved, F.col("timestamp"))).alias("resolved_at"))
    minutes = F.timestamp_diff("MINUTE", F.col("first_seen"), F.col("resolved_at"))
    return out.withColumn("minutes_to_resolve", minutes.cast("bigint"))


def _floor_div(c: Column, d: int) -> Column:
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("bigint")


def late_arrival_report(raw: dict, lateness_seconds: int = 3600) -> DataFrame:
    """How late rows land after their event time, per feed and event date (UTC)."""
    df = _tagged_union(raw, ["timestamp", "landed_at"]).where(F.col("timestamp").isNotNull())
    delay = F.unix_micros("landed_at") - utc_micros("timestamp")
    df = df.select("feed", F.to_date("timestamp").alias("event_date"), delay.alias("_delay"))
    out = df.groupBy("feed", "event_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("_delay") > lateness_seconds * MICROS).alias("late_rows"),
        F.count_if(F.col("_delay") < 0).alias("early_rows"),
        F.max("_delay").alias("_max"))
    return out.select("feed", "event_date", "row_count", "late_rows", "early_rows",
                      _floor_div(F.col("_max"), MICROS).alias("max_delay_seconds"))


def approx_road_devices(traffic_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Readings and approximate distinct devices per camera and day.

    HyperLogLog++ keeps a fixed-size sketch per group, merged across tasks,
    so a camera with a huge device population never needs its devices in
    one place; ``rsd`` is the relative standard deviation of the estimate.
    """
    df = traffic_raw.where(F.col("camera_id").isNotNull() & F.col("device_id").isNotNull()
                           & F.col("timestamp").isNotNull())
    return (df.groupBy(F.col("camera_id").alias("road_id"),
                       F.to_date("timestamp").alias("event_date"))
            .agg(F.count("*").alias("readings"),
                 F.approx_count_distinct("device_id", rsd).alias("approx_devices")))


def road_conditions(traffic_raw: DataFrame, width: str = "5 minutes") -> DataFrame:
    """Per camera and tumbling event-time window: mean speed, distinct devices, label."""
    df = traffic_raw.where(F.col("camera_id").isNotNull() & F.col("timestamp").isNotNull())
    out = (df.groupBy(F.col("camera_id").alias("road_id"), F.window("timestamp", width).alias("w"))
           .agg(F.avg("speed").alias("average_speed"),
                F.count_distinct("device_id").alias("vehicle_count")))
    return out.select("road_id", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "average_speed", "vehicle_count",
                      rules.road_congestion("average_speed").alias("congestion_level"))


def topic_throughput(messages: DataFrame, topics, width: str = "30 seconds") -> DataFrame:
    """Messages per topic in tumbling broker-time windows, zeros included."""
    counts = [F.count_if(F.col("topic") == t).alias(t) for t in topics]
    out = (messages.groupBy(F.window("timestamp", width).alias("w"))
           .agg(*counts, F.count("*").alias("total")))
    active = sum((F.col(t) > 0).cast("int") for t in topics)
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *topics, "total", active.cast("int").alias("active_topics"))


# Plausible air temperatures in °C; readings outside are sensor errors (e.g. -999).
TEMPERATURE_RANGE = (-90.0, 60.0)


def _hourly_by_district(df: DataFrame, measures: dict) -> DataFrame:
    located = df.where(F.col("timestamp").isNotNull()).select(
        rules.district(rules.latitude("location")).alias("district"),
        F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("hour"),
        rules.latitude("location").alias("_lat"),
        *[expr.alias(name) for name, expr in measures.items()])
    return (located.where(F.col("_lat").isNotNull())
            .groupBy("district", "hour")
            .agg(*[F.avg(name).alias(name) for name in measures]))


def weather_traffic_correlation(traffic_raw: DataFrame, weather_raw: DataFrame) -> DataFrame:
    """How weather and air quality move with traffic speed, per district and city-wide.

    Camera speeds and weather readings are each averaged per district and
    hour (partial aggregation, so the join afterwards is between two small
    hourly tables), joined on (district, hour), and Pearson correlations of
    mean speed with each weather measure are taken over the hours; the row
    with district NULL covers every district-hour.
    """
    lo, hi = TEMPERATURE_RANGE
    speed = _hourly_by_district(traffic_raw, {"mean_speed": F.col("speed")})
    weather = _hourly_by_district(weather_raw, {
        "temperature": F.when(F.col("temperature").between(lo, hi), F.col("temperature")),
        "precipitation": F.col("precipitation"), "wind_speed": F.col("wind_speed"),
        "air_quality_index": F.col("air_quality_index")})
    hours = speed.join(weather, ["district", "hour"], "inner").where(F.col("mean_speed").isNotNull())
    return (hours.rollup("district")
            .agg(F.count("*").alias("hours"),
                 F.corr("mean_speed", "precipitation").alias("speed_precipitation_corr"),
                 F.corr("mean_speed", "air_quality_index").alias("speed_air_quality_corr"),
                 F.corr("mean_speed", "temperature").alias("speed_temperature_corr"),
                 F.corr("mean_speed", "wind_speed").alias("speed_wind_corr")))


#: Readings that the city's mean for an hour counts as, next to a camera's own.
PRIOR_READINGS = 20


def _speed_readings(traffic_raw: DataFrame) -> DataFrame:
    return traffic_raw.where(F.col("timestamp").isNotNull() & (F.abs("speed") < float("inf"))).select(
        F.col("camera_id").alias("road_id"), "timestamp", "landed_at", "speed")


def _week_slot(time) -> Column:
    """0 to 23 for the hours of a weekday, 24 to 47 for those of a weekend day."""
    return F.hour(time) + F.when(F.dayofweek(time).isin(1, 7), 24).otherwise(0)


def traffic_speed_forecasts(traffic_raw: DataFrame, cuts, days: int = 7) -> DataFrame:
    """Expected speed and label of every camera for each hour of the ``days`` after each cut.

    A cut's history is what had happened and landed before it.  A camera's mean
    at the same hour of a weekday or weekend day is drawn towards the city's
    mean for that hour while the camera has few readings.  All cuts share one
    scan, and only sums per camera and hour slot are shuffled.  ``history_speed``
    is the mean over the cut's whole history.
    """
    at = F.array(*[F.lit(c).cast("timestamp_ntz") for c in cuts])
    known = F.filter(at, lambda c: (c > F.col("timestamp")) & (c.cast("timestamp") > F.col("landed_at")))
    cells = (_speed_readings(traffic_raw)
             .select("road_id", "speed", _week_slot("timestamp").alias("slot"), F.explode(known).alias("as_of"))
             .groupBy("as_of", "road_id", "slot").agg(F.count("*").alias("n"), F.sum("speed").alias("total")))
    # At most 48 slots per cut, whatever the data's size.
    city = cells.groupBy("as_of", "slot").agg((F.sum("total") / F.sum("n")).alias("city_speed"))
    history = cells.groupBy("as_of").agg((F.sum("total") / F.sum("n")).alias("history_speed"))
    first = F.date_trunc("hour", F.col("as_of") + F.expr("interval '59:59.999999' minute to second")).cast("timestamp_ntz")
    hours = F.sequence(first, first + F.expr(f"interval {days * 24 - 1} hours"), F.expr("interval 1 hour"))
    own = F.try_element_at("own", F.col("slot"))
    expected = ((F.coalesce(own["total"], F.lit(0.0)) + PRIOR_READINGS * F.coalesce("city_speed", "history_speed"))
                / (F.coalesce(own["n"], F.lit(0)) + PRIOR_READINGS))
    return (cells.where("road_id is not null").groupBy("as_of", "road_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("slot", F.struct("n", "total")))).alias("own"))
            .withColumn("forecast_hour", F.explode(hours)).withColumn("slot", _week_slot("forecast_hour"))
            .join(F.broadcast(city), ["as_of", "slot"], "left").join(F.broadcast(history), "as_of")
            .withColumn("expected_speed", expected)
            .select("as_of", "road_id", "forecast_hour", "expected_speed",
                    rules.road_congestion("expected_speed").alias("congestion_level"), "history_speed"))


def traffic_forecast_backtest(traffic_raw: DataFrame, cuts) -> DataFrame:
    """Per cut, how far the forecast of the week after it was from the speeds then measured.

    ``cuts`` are midnights at least a week apart.  The baseline forecasts the
    mean speed of the cut's history everywhere.
    """
    actual = (_speed_readings(traffic_raw).groupBy("road_id", F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("forecast_hour"))
              .agg(F.avg("speed").alias("speed")))
    scores = (traffic_speed_forecasts(traffic_raw, cuts).join(actual, ["road_id", "forecast_hour"])
              .groupBy(F.to_date("as_of").alias("cut"))
              .agg(F.count("*").alias("scored_hours"),
                   F.avg(F.abs(F.col("expected_speed") - F.col("speed"))).alias("forecast_mae"),
                   F.avg(F.abs(F.col("history_speed") - F.col("speed"))).alias("baseline_mae"),
                   F.avg((F.col("congestion_level") == rules.road_congestion("speed")).cast("double")).alias("label_accuracy")))
    days = traffic_raw.sparkSession.createDataFrame([(c.date(),) for c in cuts], "cut date")
    return days.join(scores, "cut", "left").withColumn("scored_hours", F.coalesce("scored_hours", F.lit(0)).cast("long"))
