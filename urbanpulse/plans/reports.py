"""Reports answered from the stored star schema."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.plans.loads import fact_schema
from urbanpulse.schemas import star_schema
from urbanpulse.sources.warehouse import Warehouse


def stored_events(wh: Warehouse, fact: str, since: dt.date | None = None) -> DataFrame:
    """A stored fact table with its calendar hour, place and incident code in place of their keys.

    ``since`` reads only the partitions from that date on.  Facts that found no
    hour or place keep NULLs.
    """
    def dimension(name: str, *columns) -> DataFrame:
        return wh.read(name, star_schema(name)).select(*columns)

    facts = wh.read(fact, fact_schema(fact))
    if since is not None:
        facts = facts.where(F.col("event_date") >= F.lit(since))
    hours = dimension("dim_time", "time_key", F.col("timestamp_value").alias("time_hour"))
    facts = (facts.join(F.broadcast(hours), "time_key", "left")
             .join(dimension("dim_location", "location_key", "latitude", "longitude", "district"), "location_key", "left"))
    if "incident_type_key" in facts.columns:
        types = dimension("dim_incident_type", "incident_type_key", "incident_code")
        facts = facts.join(F.broadcast(types), "incident_type_key", "left")
    return facts


# What the report counts in each fact table, and the speed that it averages.
KPI_FLAGS = {
    "fact_vehicle_events": {"vehicle_events": None, "speeding_events": "is_speeding"},
    "fact_traffic_events": {"traffic_events": None, "congested_events": "is_congested"},
    "fact_weather_observations": {"weather_observations": None, "extreme_weather": "is_extreme_weather",
                                  "poor_air": "is_air_quality_poor"},
    "fact_emergency_incidents": {"incident_updates": None, "resolved_updates": "is_resolved"},
}
KPI_SPEEDS = {"fact_vehicle_events": ("avg_vehicle_speed", "speed"),
              "fact_traffic_events": ("avg_traffic_speed", "traffic_speed")}
KPI_COLUMNS = ("vehicle_events", "avg_vehicle_speed", "speeding_events", "traffic_events", "avg_traffic_speed",
               "congested_events", "weather_observations", "extreme_weather", "poor_air", "incident_updates",
               "resolved_updates")


def city_kpis(wh: Warehouse, since: dt.date | None = None) -> DataFrame:
    """Key figures per date and district over all four fact tables."""
    parts = []
    for fact, flags in KPI_FLAGS.items():
        figures = [(F.count_if(F.col(flag)) if flag else F.count("*")).alias(name) for name, flag in flags.items()]
        if fact in KPI_SPEEDS:
            name, speed = KPI_SPEEDS[fact]
            figures.append(F.avg(speed).alias(name))
        parts.append(stored_events(wh, fact, since).where("time_hour is not null and district is not null")
                     .groupBy(F.to_date("time_hour").alias("report_date"), "district").agg(*figures))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    report = rows.groupBy("report_date", "district").agg(*[F.max(c).alias(c) for c in KPI_COLUMNS])
    return report.fillna(0, [c for c in KPI_COLUMNS if not c.startswith("avg_")])


def export_report(report: DataFrame, path: str) -> None:
    """Write a report as CSV with a header and as JSON lines, for tools outside Spark."""
    report.write.mode("errorifexists").option("header", True).csv(f"{path}/csv")
    report.write.mode("errorifexists").option("ignoreNullFields", False).json(f"{path}/json")
