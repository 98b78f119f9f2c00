"""Batch jobs over a data folder of named Parquet tables.

Every public function here takes ``(spark, folder)`` plus keyword
parameters with working defaults, reads the folder's tables, and returns a
DataFrame.  Loads, key numbering and the live views' clock run Spark jobs while
the plan is built; the rest runs when the caller acts on the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from urbanpulse.operators import analytics, audit, clean, decode, dimensions, facts, features, live, responders, routing, state, trends
from urbanpulse.schemas import FEED_ORDER, FACT_FEEDS, TOPICS
from urbanpulse.session import prepare_session
from urbanpulse.sources.tables import landed_feed, read_table

# Default parameters.  The data covers November and December 2025.
REPORT_DATE = dt.date(2025, 12, 20)
BATCH_AS_OF = dt.datetime(2025, 12, 20, 12, 0, 0)
BATCH_SINCE = dt.datetime(2025, 12, 18, 6, 0, 0)
# Replaying sparse history: lengthen every cached lifetime by 30 days.
REPLAY_EXTRA_SECONDS = 2_592_000
WATCHED_ROAD = "CAM-C03"


# ---------------------------------------------------------------- inputs

def landed(spark: SparkSession, folder: str) -> dict:
    prepare_session(spark)
    return {n: landed_feed(spark, folder, n) for n in FEED_ORDER}


def landed_between(spark: SparkSession, folder: str, start, end) -> dict:
    """Landed rows with ``start <= landed_at <= end``."""
    return {n: df.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") <= F.lit(end)))
            for n, df in landed(spark, folder).items()}


def raw(spark: SparkSession, folder: str) -> dict:
    """The raw tables: every feed's landed rows, cleaned."""
    return {n: clean.clean_feed(df, n) for n, df in landed(spark, folder).items()}


def messages(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, folder, "feed_messages")


def state_writes(spark: SparkSession, folder: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, folder, "state_writes")


def latest_write_time(writes: DataFrame):
    """'Now' for replayed state: the newest write (one small aggregate, read as a literal
    so time filters push down into the scan)."""
    return writes.agg(F.max("written_at")).first()[0]


def live_entries(spark: SparkSession, folder: str, as_of=None,
                 extra_seconds: int = REPLAY_EXTRA_SECONDS):
    writes = state_writes(spark, folder)
    at = latest_write_time(writes) if as_of is None else as_of
    return state.live_state_at(writes, at, extra_seconds), at


def _day_before_midnight(as_of: dt.datetime) -> dt.datetime:
    return dt.datetime.combine(as_of.date() - dt.timedelta(days=1), dt.time())


# ---------------------------------------------------------------- decode and clean

def _decode(spark, folder, feed):
    return decode.decode_events(messages(spark, folder), feed)


def decode_vehicle_messages(spark, folder):
    return _decode(spark, folder, "vehicle")


def decode_gps_messages(spark, folder):
    return _decode(spark, folder, "gps")


def decode_camera_messages(spark, folder):
    return _decode(spark, folder, "traffic")


def decode_weather_messages(spark, folder):
    return _decode(spark, folder, "weather")


def decode_emergency_messages(spark, folder):
    return _decode(spark, folder, "emergency")


def _clean(spark, folder, feed):
    prepare_session(spark)
    return clean.clean_feed(landed_feed(spark, folder, feed), feed)


def clean_vehicle_feed(spark, folder):
    return _clean(spark, folder, "vehicle")


def clean_gps_feed(spark, folder):
    return _clean(spark, folder, "gps")


def clean_camera_feed(spark, folder):
    return _clean(spark, folder, "traffic")


def clean_weather_feed(spark, folder):
    return _clean(spark, folder, "weather")


def clean_emergency_feed(spark, folder):
    return _clean(spark, folder, "emergency")


# ---------------------------------------------------------------- dimensions

def dim_location(spark, folder):
    return dimensions.dim_location(landed(spark, folder)).drop("location_key")


def dim_device(spark, folder):
    return dimensions.dim_device(landed(spark, folder)).drop("device_key")


def dim_vehicle(spark, folder):
    r = raw(spark, folder)
    return dimensions.dim_vehicle(r["vehicle"], r["gps"]).drop("vehicle_key")


def insert_new_devices(spark, folder):
    source = dimensions.dim_device(landed(spark, folder))
    known = read_table(spark, folder, "known_devices")
    new = dimensions.insert_missing(known, source, ["device_id", "device_type"])
    return new.select("device_id", "device_type", "device_status", "is_active",
                      "last_maintenance_date")


def merge_devices(spark, folder, as_of: dt.datetime = BATCH_AS_OF):
    recent = landed_between(spark, folder, _day_before_midnight(as_of), as_of)
    merged = dimensions.merge_devices(read_table(spark, folder, "known_devices"),
                                      dimensions.dim_device(recent), as_of)
    return merged.select("device_key", *dimensions.DEVICE_COLUMNS)


def merge_vehicles(spark, folder, as_of: dt.datetime = BATCH_AS_OF):
    recent = landed_between(spark, folder, _day_before_midnight(as_of), as_of)
    source = dimensions.dim_vehicle(clean.clean_feed(recent["vehicle"], "vehicle"),
                                    clean.clean_feed(recent["gps"], "gps"))
    merged = dimensions.merge_vehicles(read_table(spark, folder, "known_vehicles"), source, as_of)
    return merged.select("vehicle_key", *dimensions.VEHICLE_COLUMNS)


# ---------------------------------------------------------------- facts

def fact_vehicle_events(spark, folder):
    return facts.fact_vehicle_events(_clean(spark, folder, "vehicle"))


def fact_traffic_events(spark, folder):
    return facts.fact_traffic_events(_clean(spark, folder, "traffic"))


def fact_weather_observations(spark, folder):
    return facts.fact_weather_observations(_clean(spark, folder, "weather"))


def fact_emergency_incidents(spark, folder):
    return facts.fact_emergency_incidents(_clean(spark, folder, "emergency"))


# ---------------------------------------------------------------- analytics

def speed_by_hour(spark, folder, as_of: dt.date = REPORT_DATE, days: int = 30):
    """Flagship: mean vehicle speed and events per hour of day over the last 30 days."""
    return analytics.speed_by_hour(fact_vehicle_events(spark, folder), as_of, days)


def zone_speed_by_hour(spark, folder, as_of: dt.date = REPORT_DATE, days: int = 30):
    return analytics.zone_speed_by_hour(fact_vehicle_events(spark, folder), as_of, days)


def incident_response(spark, folder):
    return analytics.incident_response(fact_emergency_incidents(spark, folder))


def device_feed_coverage(spark, folder):
    return analytics.device_feed_coverage(raw(spark, folder))


def incident_lifecycle(spark, folder):
    return analytics.incident_lifecycle(_clean(spark, folder, "emergency"))


def late_arrival_report(spark, folder, lateness_seconds: int = 3600):
    return analytics.late_arrival_report(raw(spark, folder), lateness_seconds)


def approx_road_devices(spark, folder):
    return analytics.approx_road_devices(_clean(spark, folder, "traffic"))


def road_conditions(spark, folder, width: str = "5 minutes"):
    return analytics.road_conditions(_clean(spark, folder, "traffic"), width)


def topic_throughput(spark, folder, width: str = "30 seconds"):
    return analytics.topic_throughput(messages(spark, folder), TOPICS, width)


# ---------------------------------------------------------------- audits and reports

def _computed(report: DataFrame) -> DataFrame:
    """A report of a few rows, computed once for both its log lines and its reader."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def _raw_by_landing(spark, folder) -> dict:
    return {n: df.withColumnRenamed("landed_at", "ingestion_time")
            for n, df in raw(spark, folder).items()}


def validate_load(spark, folder):
    return audit.validate_load(_raw_by_landing(spark, folder))


def raw_summary(spark, folder):
    return audit.raw_summary(raw(spark, folder))


def star_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(kind, table_name, row_count) of a full rebuild from all landed rows."""
    ld = landed(spark, folder)
    r = {n: clean.clean_feed(df, n) for n, df in ld.items()}
    tables = {
        "dim_time": dimensions.dim_time(spark),
        "dim_location": dimensions.dim_location(ld),
        "dim_device": dimensions.dim_device(ld),
        "dim_vehicle": dimensions.dim_vehicle(r["vehicle"], r["gps"]),
        "dim_weather_condition": dimensions.dim_weather_condition(spark),
        "dim_incident_type": dimensions.dim_incident_type(spark),
    }
    for n in FACT_FEEDS:
        tables[f"fact_{facts.FACT_BUILDERS[n].__name__[5:]}"] = facts.FACT_BUILDERS[n](r[n])
    parts = [df.agg(F.count("*").alias("row_count"))
             .select(F.lit("dimension" if name.startswith("dim_") else "fact").alias("kind"),
                     F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_summary(spark, folder):
    return audit.star_summary(star_counts(spark, folder))


def batch_summary(spark, folder, as_of: dt.datetime = BATCH_AS_OF):
    r = raw(spark, folder)
    raw_rows = None
    fact_rows = None
    for n in FEED_ORDER:
        rows = r[n].select(F.col("landed_at").alias("loaded_at"))
        raw_rows = rows if raw_rows is None else raw_rows.unionByName(rows)
        if n in FACT_FEEDS:
            fact_rows = rows if fact_rows is None else fact_rows.unionByName(rows)
    return audit.batch_summary(raw_rows, fact_rows, as_of)


def feed_quality_audit(spark, folder, thresholds: dict | int = 0):
    """Quality counts per feed; each count above its threshold is logged as an alert."""
    report = _computed(audit.feed_quality_audit(landed(spark, folder)))
    audit.raise_quality_alerts(report, thresholds)
    return report


def lake_files(spark, folder):
    prepare_session(spark)
    return read_table(spark, folder, "lake_files")


def lake_inventory(spark, folder):
    return audit.lake_inventory(lake_files(spark, folder))


def lake_freshness(spark, folder, as_of=None, seconds: int = 300):
    files = lake_files(spark, folder)
    at = files.agg(F.max("modificationTime")).first()[0] if as_of is None else as_of
    return audit.lake_freshness(files, at, seconds)


def select_new_lake_files(spark, folder, since: dt.datetime = BATCH_SINCE):
    from urbanpulse.sources.lake import select_new_lake_files as pick
    return pick(lake_files(spark, folder), since)


# ---------------------------------------------------------------- live state

def latest_state(spark, folder):
    return state.latest_state(state_writes(spark, folder))


def live_state_at(spark, folder, as_of=None, extra_seconds: int = REPLAY_EXTRA_SECONDS):
    return live_entries(spark, folder, as_of, extra_seconds)[0]


def state_counts(spark, folder):
    return audit.state_counts(live_state_at(spark, folder))


def payload_quality(spark, folder):
    """Issues among the live entries' payloads; their number is logged when there are any."""
    report = _computed(audit.payload_quality(live_state_at(spark, folder)))
    audit.warn_payload_issues(report)
    return report


def vehicle_locations(spark, folder, limit: int | None = 100):
    entries, at = live_entries(spark, folder)
    return live.vehicle_locations(entries, at, limit)


def road_traffic(spark, folder, road_id: str = WATCHED_ROAD):
    entries, at = live_entries(spark, folder)
    return live.road_traffic(entries, road_id, at)


def active_emergencies(spark, folder):
    entries, at = live_entries(spark, folder)
    return live.active_emergencies(entries, at)


def rank_emergencies(spark, folder, severity: str | None = None, by: str = "timestamp"):
    return live.rank_emergencies(active_emergencies(spark, folder), severity, by)


def recent_activity(spark, folder):
    entries, at = live_entries(spark, folder)
    return live.recent_activity(live.vehicle_locations(entries, at),
                                live.active_emergencies(entries, at))


def watched_roads(spark, folder):
    entries, at = live_entries(spark, folder)
    return live.watched_roads(live.road_entries(entries, at),
                              read_table(spark, folder, "road_watchlist"))


def city_summary(spark, folder):
    entries, at = live_entries(spark, folder)
    return live.city_summary(entries, at)


def severity_breakdown(spark, folder):
    return live.severity_breakdown(active_emergencies(spark, folder))


def congestion_breakdown(spark, folder):
    entries, at = live_entries(spark, folder)
    return live.congestion_breakdown(live.road_entries(entries, at))


def fleet_motion(spark, folder):
    return live.fleet_motion(vehicle_locations(spark, folder, limit=None))


def activity_bounds(spark, folder):
    entries, at = live_entries(spark, folder)
    return live.activity_bounds(live.vehicle_locations(entries, at),
                                live.active_emergencies(entries, at))


def route_state(spark, folder):
    return state.route_state(messages(spark, folder))


def latest_state_by_event_time(spark, folder):
    return state.latest_state_by_event_time(
        state.route_state(messages(spark, folder), with_event_time=True))


def serving_entries(spark, folder):
    r = raw(spark, folder)
    roads = analytics.road_conditions(r["traffic"])
    return live.serving_entries(r["vehicle"], roads, r["emergency"])


def publish_feed_events(spark, folder, fmt: str | None = None, **options):
    """Every landed row as a message of its topic, for backfill.

    ``fmt`` and its options name the sink that the messages are written to
    (``kafka`` with its bootstrap servers); without it they go to Parquet files
    in the shared folder, from where they are returned.
    """
    from urbanpulse.session import fresh_dir
    from urbanpulse.sources.topics import publish_events, write_topic
    parts = [publish_events(df.dropDuplicates(["source_file", "file_row"]), n)
             for n, df in landed(spark, folder).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if fmt:
        write_topic(out, fmt, **options)
        return out
    path = f"{fresh_dir(spark, 'topics')}/messages"
    write_topic(out, "parquet", path=path)
    return spark.read.schema(out.schema).parquet(path)


# ---------------------------------------------------------------- warehouse loads

def new_warehouse(spark: SparkSession, name: str = "warehouse"):
    """A fresh warehouse folder under the cluster's shared folder."""
    from urbanpulse.session import fresh_dir
    from urbanpulse.sources.warehouse import Warehouse
    return Warehouse(spark, fresh_dir(spark, name))


def load_raw_full(spark, folder, as_of: dt.datetime = BATCH_AS_OF, warehouse=None):
    """Daily full reload of the five raw tables from every landed row; per-feed counts."""
    from urbanpulse.plans import loads
    wh = warehouse or new_warehouse(spark)
    return loads.load_raw_full(spark, landed(spark, folder), wh, as_of)


def rebuild_star(spark, folder, as_of: dt.datetime = BATCH_AS_OF, warehouse=None):
    """The full-refresh application: reload raw tables, then rebuild the star schema."""
    from urbanpulse.plans import loads
    wh = warehouse or new_warehouse(spark)
    loads.load_raw_full(spark, landed(spark, folder), wh, as_of)
    counts = loads.rebuild_star(spark, wh, as_of)
    return counts.select("table_name", "row_count")


def city_kpi_report(spark, folder, as_of: dt.datetime = BATCH_AS_OF, warehouse=None):
    """Daily key figures per district from the stored star schema, also exported as CSV and JSON.

    Without a ``warehouse`` the star schema is first built from the folder.
    """
    from urbanpulse.plans import reports
    from urbanpulse.session import fresh_dir
    wh = warehouse
    if wh is None:
        wh = new_warehouse(spark)
        rebuild_star(spark, folder, as_of, wh)
    wh.replace("city_kpis", reports.city_kpis(wh))
    report = wh.read("city_kpis")
    reports.export_report(report, fresh_dir(spark, "city-kpi-export"))
    return report


# ---------------------------------------------------------------- fleet and incidents

def fleet_metrics(spark, folder):
    """Distance, speeds, speeding and standstill per vehicle and day."""
    return trends.fleet_metrics(_clean(spark, folder, "vehicle"), _clean(spark, folder, "gps"))


def route_optimisation(spark, folder, as_of: dt.datetime = BATCH_AS_OF):
    """The fastest route of each requested trip under the traffic that cameras and vehicles report."""
    segments = routing.segment_times(read_table(spark, folder, "road_segments"), _clean(spark, folder, "traffic"),
                                     _clean(spark, folder, "gps"), as_of)
    return routing.fastest_routes(read_table(spark, folder, "route_requests"), segments)


def emergency_trends(spark, folder):
    """Incidents per week and category against the week before."""
    return trends.emergency_trends(_clean(spark, folder, "emergency"))


def incident_traffic_impact(spark, folder, window_minutes: int = 60):
    """Mean camera speed around each incident, before and after its first report."""
    return trends.incident_traffic_impact(_clean(spark, folder, "emergency"), _clean(spark, folder, "traffic"), window_minutes)


def nearest_responders(spark, folder, k: int = 3, window_minutes: int = 60):
    """The emergency vehicles nearest to each incident when it was first reported."""
    return responders.nearest_responders(_clean(spark, folder, "emergency"), _clean(spark, folder, "gps"), k, window_minutes)


def traffic_speed_features(spark, folder):
    """Each camera reading with the traffic, weather and incidents before it, to train speed models on."""
    return features.traffic_speed_features(*(_clean(spark, folder, feed) for feed in ("traffic", "weather", "emergency")))


# ---------------------------------------------------------------- advertised analyses

FORECAST_FROM = dt.datetime(2025, 12, 20)
BACKTEST_FROM = dt.date(2025, 12, 1)


def weather_traffic_correlation(spark, folder):
    """Correlation of mean camera speed with weather and air quality, per district."""
    return analytics.weather_traffic_correlation(_clean(spark, folder, "traffic"),
                                                 _clean(spark, folder, "weather"))


def traffic_speed_forecast(spark, folder, as_of: dt.datetime = FORECAST_FROM):
    """Expected speed and congestion label per camera and hour for the week after ``as_of``."""
    return analytics.traffic_speed_forecasts(_clean(spark, folder, "traffic"), [as_of]).drop("as_of", "history_speed")


def traffic_forecast_backtest(spark, folder, first_cut: dt.date = BACKTEST_FROM, cuts: int = 4):
    """The forecast's errors over ``cuts`` past weeks, each unseen when it was made."""
    start = dt.datetime.combine(first_cut, dt.time())
    return analytics.traffic_forecast_backtest(_clean(spark, folder, "traffic"), [start + dt.timedelta(days=7 * k) for k in range(cuts)])


def vehicle_dimension_history(spark, folder):
    """Type-2 history of each vehicle's make, model, year and fuel type over event time."""
    return dimensions.vehicle_history(_clean(spark, folder, "vehicle"))
