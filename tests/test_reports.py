"""Reports are exact renderings of the jobs they are built from."""

from __future__ import annotations

from tests.conftest import data_dir
from wayfare.plans import alerts as alert_jobs
from wayfare.plans import reports


def _lines(report, section):
    rows = report.where(f"section = '{section}'").orderBy("line_no").collect()
    return [r.line for r in rows]


def _render(df, order):
    rows = df.orderBy(*order).collect()
    return [",".join("" if v is None else str(v) for v in r) for r in rows]


def test_daily_report_sections_match_their_jobs(spark):
    root = data_dir("sf0.01")
    report = reports.daily_alert_report(spark, root)
    cases = {
        "totals": (alert_jobs.alert_totals(spark, root), ["alerts"]),
        "closed": (alert_jobs.closed_by_priority(spark, root), ["priority"]),
        "pending": (alert_jobs.pending_by_priority(spark, root), ["priority"]),
        "by_office": (alert_jobs.office_vs_cumulative(spark, root), ["office_name"]),
        "by_category": (alert_jobs.category_vs_cumulative(spark, root), ["category"]),
        "by_station": (alert_jobs.station_vs_cumulative(spark, root), ["station_name"]),
        "by_hour": (alert_jobs.hourly_vs_cumulative(spark, root), ["hour"]),
    }
    for section, (df, order) in cases.items():
        lines = _lines(report, section)
        assert lines[0] == section and lines[1] == ",".join(df.columns), section
        assert lines[2:] == _render(df, order), section


def test_trend_export_trails_match_the_job(spark):
    root = data_dir("sf0.01")
    report = reports.alert_trend_export(spark, root)
    job = alert_jobs.entity_station_sets(spark, root)
    assert _lines(report, "urgent_trails")[2:] == _render(job, ["entity_id"])
