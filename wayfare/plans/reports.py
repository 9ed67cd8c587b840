"""Scheduled reports and exports built from the named jobs.

A report is a DataFrame of ordered lines ``(section_no, section, line_no,
line)``; :func:`wayfare.sources.sinks.write_report` writes it as one text
file. Every section is a small summary, so rendering costs nothing compared
with the aggregations behind it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators import alerts as ops
from wayfare.operators import flows
from wayfare.operators.cleaning import dedup_alerts, prepare_alerts
from wayfare.functions.text import normalize_kind
from wayfare.functions.times import floor_to_slot, parse_tap_time
from wayfare.session import cut_lineage
from wayfare.sources.sinks import render_report, report_section
from wayfare.sources.tables import read_table

P, C = ops.DEFAULT_REPORT_DAY, ops.DEFAULT_CUMULATIVE_START


def _alerts(spark, root, begin=None, end=None):
    """Prepared alerts (optionally of days ``begin`` through ``end``),
    materialised once in the shared checkpoint folder: every section of a
    report reads them, so the parse and deduplication run once per report."""
    return cut_lineage(prepare_alerts(read_table(spark, root, "alerts"), begin, end))


def daily_alert_report(spark, root, report_day=P, start=C) -> DataFrame:
    """Yesterday's alerts against the running total: totals, channels,
    review outcomes, and tables by office, category, station and hour."""
    alerts = _alerts(spark, root, start, report_day)
    reviews = read_table(spark, root, "reviews")
    office_map = read_table(spark, root, "office_map")
    attributed = ops.attribute_alerts(alerts, office_map)
    sections = [
        report_section(ops.alert_totals(alerts, report_day, start), "totals", ["alerts"]),
        report_section(ops.channel_entity_counts(alerts, report_day), "channels",
                       ["scored_entities"]),
        report_section(ops.false_alarm_counts(alerts, reviews, report_day), "false_alarms", ["gate"]),
        report_section(ops.closed_by_priority(alerts, reviews, report_day), "closed", ["priority"]),
        report_section(ops.pending_by_priority(alerts, reviews, report_day), "pending", ["priority"]),
        report_section(ops.office_scorecard(attributed, reviews, report_day), "office_reviews",
                       ["office_name"]),
        report_section(ops.platform_closed_total(alerts, reviews, office_map, report_day),
                       "platform_closed", ["entities"]),
        report_section(ops.period_vs_cumulative(attributed, "office_name", report_day, start),
                       "by_office", ["office_name"]),
        report_section(ops.period_vs_cumulative(alerts, "category", report_day, start),
                       "by_category", ["category"]),
        report_section(ops.period_vs_cumulative(alerts, "station_name", report_day, start,
                                                active_only=True), "by_station", ["station_name"]),
        report_section(ops.hourly_vs_cumulative(alerts, report_day, start), "by_hour", ["hour"]),
    ]
    return render_report(sections)


def _month_start(day: str) -> str:
    return dt.date.fromisoformat(day).replace(day=1).isoformat()


def monthly_alert_report(spark, root, report_day=P, start=C) -> DataFrame:
    """The month to date (first of the report day's month through the report
    day) against the cumulative counts by office, category and station,
    plus review outcomes of the month's alerts."""
    alerts = _alerts(spark, root, start, report_day)
    reviews = read_table(spark, root, "reviews")
    attributed = ops.attribute_alerts(alerts, read_table(spark, root, "office_map"))
    month = _month_start(report_day)
    month_alerts = alerts.where(F.col("day").between(F.lit(month).cast("date"),
                                                      F.lit(report_day).cast("date")))
    flagged = ops.alerts_with_review_flags(month_alerts, reviews)
    outcomes = flagged.groupBy("priority").agg(
        F.count_distinct(F.when(F.col("closed"), F.col("entity_id"))).alias("closed_entities"),
        F.count_distinct(F.when(~F.col("closed"), F.col("entity_id"))).alias("pending_entities"),
        F.count_distinct(F.when(F.col("closed"), F.struct("entity_id", "station_name")))
        .alias("closed_entity_stations"))
    sections = [
        report_section(ops.period_range_vs_cumulative(attributed, "office_name", month, report_day,
                                                      start), "by_office", ["office_name"]),
        report_section(ops.period_range_vs_cumulative(alerts, "category", month, report_day, start),
                       "by_category", ["category"]),
        report_section(ops.period_range_vs_cumulative(alerts, "station_name", month, report_day,
                                                      start, active_only=True),
                       "by_station", ["station_name"]),
        report_section(outcomes, "review_outcomes", ["priority"]),
    ]
    return render_report(sections)


def alert_trend_export(spark, root) -> DataFrame:
    """Batch export of alert statistics: totals, per day, hour, station and
    category, score histogram, subject trails and office spreads."""
    alerts = _alerts(spark, root)
    raw = dedup_alerts(read_table(spark, root, "alerts"))
    attributed = ops.attribute_alerts(alerts, read_table(spark, root, "office_map"))
    totals = alerts.agg(F.count(F.lit(1)).alias("alerts"),
                        F.count_distinct("entity_id").alias("entities"),
                        F.count_if(F.col("priority") == "urgent").alias("urgent_alerts"))
    sections = [
        report_section(totals, "totals", ["alerts"]),
        report_section(ops.alerts_by_day(alerts), "by_day", ["day"]),
        report_section(ops.alerts_by_hour(alerts, with_day=False), "by_hour", ["hour"]),
        report_section(ops.alerts_by_station(alerts, with_day=False), "by_station",
                       ["station_name"]),
        report_section(ops.alerts_by_category_priority(alerts), "by_category",
                       ["category", "priority"]),
        report_section(ops.station_entity_counts(alerts), "urgent_entities_by_station",
                       ["station_name"]),
        report_section(ops.score_histogram(raw), "scores", ["bucket"]),
        report_section(ops.entity_station_sets(raw), "urgent_trails", ["entity_id"]),
        report_section(ops.entity_office_spread(attributed), "office_spread", ["entity_id"]),
    ]
    return render_report(sections)


def daily_warning_tables(spark, root, report_day=P) -> DataFrame:
    """The report day's rows of the alert summary tables: counts by
    category, subject-days, counts by station and by hour, and the same
    counts attributed to offices."""
    alerts = _alerts(spark, root, report_day, report_day)
    attributed = ops.attribute_alerts(alerts, read_table(spark, root, "office_map"))
    by_office = attributed.groupBy("day", "office_name", "category").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("entity_id").alias("entities"))
    sections = [
        report_section(ops.alerts_by_category_day(alerts), "category_day", ["category"]),
        report_section(ops.alert_entity_days(alerts), "entity_day", ["entity_id", "category"]),
        report_section(ops.alerts_by_station(alerts), "station_day", ["station_name"]),
        report_section(ops.alerts_by_hour(alerts), "hour_day", ["hour"]),
        report_section(by_office, "office_category_day", ["office_name", "category"]),
    ]
    return render_report(sections)


def theft_alert_report(spark, root, category=None) -> DataFrame:
    """Alert counts per date and hour, distinct subjects per station, and
    subject trails sorted by number of alerts."""
    alerts = _alerts(spark, root)
    if category is not None:
        alerts = alerts.where(F.col("category") == category)
    trails = ops.entity_trails(alerts)
    sections = [
        report_section(ops.alerts_by_hour(alerts), "by_date_hour", ["day", "hour"]),
        report_section(ops.station_entity_counts(alerts, None), "entities_by_station",
                       ["station_name"]),
        report_section(trails, "trails", ["n", "entity_id"]),
    ]
    return render_report(sections)


# ---------------------------------------------------------------- second city


def merge_feeds(feeds) -> DataFrame:
    """Bag union of separate tap feeds (for example a city's gate entry
    files and exit files, or two years' exports), given as
    ``{source name: DataFrame}`` in the fare-tap layout, with trimmed card
    ids, typed times and the source kept; duplicates stay."""
    out = None
    for source, f in feeds.items():
        part = f.select("tap_id", F.trim("card_id").alias("card_id"),
                        parse_tap_time("tap_time").alias("tap_time"),
                        normalize_kind("kind").alias("kind"), "line", "station_name",
                        "terminal_id", F.lit(source).alias("source"))
        out = part if out is None else out.unionByName(part)
    return out


def second_city_report(taps: DataFrame) -> DataFrame:
    """Second city's ridership report from its merged gate taps, in the layout
    of the ingested tap table: flows per day and per 15-minute slot, the
    holiday comparison, and the pooled and uplift forecasts. Every section
    comes from these taps."""
    taps = cut_lineage(taps)
    slot = F.date_format(floor_to_slot("tap_time", 15), "HH:mm").alias("slot")
    per_slot = taps.groupBy("day", slot, "kind").agg(F.count(F.lit(1)).alias("n"))
    per_day = taps.groupBy("day", "kind").agg(F.count(F.lit(1)).alias("n"))
    sections = [
        report_section(per_day, "daily", ["day", "kind"]),
        report_section(per_slot, "slots", ["day", "slot", "kind"]),
        report_section(flows.holiday_station_comparison(taps, None, direction="all", min_hour=0),
                       "holiday_vs_baseline", [F.col("holiday_count").desc(), "station_code"]),
        report_section(flows.holiday_forecast_pooled(taps, None), "forecast_pooled", ["station_code", "slot"]),
        report_section(flows.holiday_forecast_uplift(taps, None), "forecast_uplift", ["station_code", "slot"]),
    ]
    return render_report(sections)
