"""Reports from the stored star schema equal those from the landed rows."""

import os

from compare import normalize, spark_rows
from urbanpulse.operators import analytics
from urbanpulse.plans import jobs, reports


def test_stored_facts_answer_the_published_queries(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    wh = jobs.new_warehouse(spark)
    jobs.rebuild_star(spark, folder, warehouse=wh)
    vehicles = reports.stored_events(wh, "fact_vehicle_events")
    for report in ("speed_by_hour", "zone_speed_by_hour"):
        stored = getattr(analytics, report)(vehicles, jobs.REPORT_DATE)
        assert normalize(spark_rows(stored)) == normalize(spark_rows(getattr(jobs, report)(spark, folder)))
    incidents = analytics.incident_response(reports.stored_events(wh, "fact_emergency_incidents"))
    assert normalize(spark_rows(incidents)) == normalize(spark_rows(jobs.incident_response(spark, folder)))
    recent = reports.stored_events(wh, "fact_vehicle_events", jobs.REPORT_DATE)
    assert "PartitionFilters: [isnotnull(event_date" in recent._jdf.queryExecution().toString()
