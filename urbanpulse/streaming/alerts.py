"""City alerts from the live topics, each raised once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from urbanpulse.functions import rules
from urbanpulse.operators.clean import nan_to_null
from urbanpulse.operators.state import decode_all

ALERT_SCHEMA = "alert_type string, alert_id string, device_id string, raised_at timestamp"


def city_alerts(messages: DataFrame) -> DataFrame:
    """Messages → EXTREME_WEATHER, POOR_AIR and INCIDENT alerts, one per type and id.

    On a stream the alerts already raised are kept as state, without a time
    limit: a message repeated at any time, or a topic that lags, raises nothing
    twice.  The state grows with the alerts, not with the messages; start the
    query in :func:`urbanpulse.streaming.sinks.state_on_disk` to keep it off the heap.
    """
    weather, emergency = F.col("weather"), F.col("emergency")
    extreme = rules.is_extreme_weather(*[nan_to_null(weather[c]) for c in ("temperature", "wind_speed", "precipitation")])
    poor_air = rules.is_air_quality_poor(nan_to_null(weather["airQualityIndex"]))

    def alert(kind: str, raised, record, id_field: str):
        return F.when(raised, F.struct(F.lit(kind).alias("alert_type"), record[id_field].alias("alert_id"),
                                       record["device_id"].alias("device_id")))

    raised = F.array(alert("EXTREME_WEATHER", extreme, weather, "id"), alert("POOR_AIR", poor_air, weather, "id"),
                     alert("INCIDENT", emergency.isNotNull(), emergency, "incidentId"))
    return (decode_all(messages.where(F.col("topic").isin("weather_data", "emergency_incident_data")))
            .select(F.explode(raised).alias("alert"), F.col("timestamp").alias("raised_at"))
            .where("alert.alert_id is not null").select("alert.*", "raised_at")
            .dropDuplicates(["alert_type", "alert_id"]))
