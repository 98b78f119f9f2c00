"""Business rules as Column expressions.

The first matching branch wins and a NULL input falls to the last branch, so
no flag is ever NULL.  "Contains" is case-insensitive; status comparisons are
case-sensitive.  Thresholds are parameters whose defaults are the rules the
warehouse loads use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _contains(col, word: str) -> Column:
    return _c(col).ilike(f"%{word}%")


def _complete(loc: Column) -> Column:
    return F.get(loc, 0).isNotNull() & F.get(loc, 1).isNotNull()


def latitude(location) -> Column:
    """Element 0 of the location, or NULL when either coordinate is missing."""
    loc = _c(location)
    return F.when(_complete(loc), F.get(loc, 0))


def longitude(location) -> Column:
    """Element 1 of the location, or NULL when either coordinate is missing."""
    loc = _c(location)
    return F.when(_complete(loc), F.get(loc, 1))


def zone(lat, lng) -> Column:
    """DOWNTOWN / UPTOWN inside the city's longitude band, else SUBURBAN."""
    lat, lng = _c(lat), _c(lng)
    in_band = lng.between(-74.5, -73.5)
    return (F.when(in_band & lat.between(40, 41), "DOWNTOWN")
            .when(in_band & (lat > 41) & (lat <= 42), "UPTOWN")
            .otherwise("SUBURBAN"))


def district(lat) -> Column:
    lat = _c(lat)
    return (F.when(lat.between(40, 41), "CENTRAL_DISTRICT")
            .when((lat > 41) & (lat <= 42), "NORTH_DISTRICT")
            .otherwise("OUTER_DISTRICT"))


def is_speeding(speed, limit: float = 80) -> Column:
    return F.coalesce(_c(speed) > limit, F.lit(False))


def congestion_level(speed) -> Column:
    s = _c(speed)
    return (F.when(s < 20, 5).when(s < 40, 4).when(s < 60, 3).when(s < 80, 2)
            .otherwise(1).cast("int"))


def is_congested(speed, limit: float = 30) -> Column:
    return F.coalesce(_c(speed) < limit, F.lit(False))


def is_extreme_weather(temperature, wind_speed, precipitation) -> Column:
    t, w, p = _c(temperature), _c(wind_speed), _c(precipitation)
    return (F.coalesce(t < -10, F.lit(False)) | F.coalesce(t > 40, F.lit(False))
            | F.coalesce(w > 50, F.lit(False)) | F.coalesce(p > 50, F.lit(False)))


def is_air_quality_poor(aqi, limit: float = 150) -> Column:
    return F.coalesce(_c(aqi) > limit, F.lit(False))


def weather_code(text) -> Column:
    """Free-text condition → condition code of the weather dimension."""
    t = _c(text)
    return (F.when(_contains(t, "clear"), "CLEAR")
            .when(_contains(t, "cloud"), "CLOUDY")
            .when(_contains(t, "rain"), "LIGHT_RAIN")
            .when(_contains(t, "storm"), "THUNDERSTORM")
            .when(_contains(t, "snow"), "SNOW")
            .when(_contains(t, "fog"), "FOG")
            .otherwise("CLEAR"))


def incident_code(incident_type, status) -> Column:
    """Free-text incident type (and a CRITICAL status) → incident type code."""
    t, s = _c(incident_type), _c(status)
    return (F.when(_contains(t, "accident") & (s == "CRITICAL"), "ACCIDENT_MAJOR")
            .when(_contains(t, "accident"), "ACCIDENT_MINOR")
            .when(_contains(t, "medical"), "MEDICAL_EMERGENCY")
            .when(_contains(t, "fire"), "FIRE_SMALL")
            .when(_contains(t, "security"), "SECURITY_INCIDENT")
            .when(_contains(t, "traffic"), "TRAFFIC_JAM")
            .when(_contains(t, "weather"), "WEATHER_RELATED")
            .otherwise("SECURITY_INCIDENT"))


def severity_score(incident_type, status) -> Column:
    t, s = _c(incident_type), _c(status)
    return (F.when(_contains(t, "accident") & (s == "CRITICAL"), 9)
            .when(_contains(t, "medical"), 8)
            .when(_contains(t, "fire"), 7)
            .when(_contains(t, "security"), 6)
            .otherwise(5).cast("int"))


RESOLVED_STATUSES = ("RESOLVED", "CLOSED", "COMPLETED")


def is_resolved(status) -> Column:
    return F.coalesce(_c(status).isin(*RESOLVED_STATUSES), F.lit(False))


def is_moving(speed, threshold: float = 5) -> Column:
    return F.coalesce(_c(speed) > threshold, F.lit(False))


def road_congestion(average_speed) -> Column:
    """Mean road speed → congestion label: >= 45 light, >= 25 moderate, >= 10 heavy."""
    s = _c(average_speed)
    return (F.when(s.isNull(), "unknown").when(s >= 45, "light").when(s >= 25, "moderate")
            .when(s >= 10, "heavy").otherwise("severe"))


def severity_label(score) -> Column:
    """Severity score → the label the live incident view shows."""
    s = _c(score)
    return (F.when(s == 9, "critical").when(s.between(7, 8), "high")
            .when(s == 6, "medium").when(s == 5, "low"))


# Compass names and their bearings in degrees, clockwise from North.
COMPASS_DEGREES = {
    "North": 0.0, "North-East": 45.0, "East": 90.0, "South-East": 135.0,
    "South": 180.0, "South-West": 225.0, "West": 270.0, "North-West": 315.0,
}


def compass_degrees(direction) -> Column:
    """Compass name → bearing in degrees, NULL for anything else."""
    pairs = [x for k, v in COMPASS_DEGREES.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), _c(direction))


# Severity order for the operations panel, most urgent first.
SEVERITY_RANK = {"critical": 1, "high": 2, "medium": 3, "low": 4}


def severity_rank(severity) -> Column:
    pairs = [x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _c(severity)), F.lit(5))
