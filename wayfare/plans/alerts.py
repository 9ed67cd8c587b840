"""Alert and review jobs over a folder of feeds.

Every job reads ``alerts`` (and ``reviews`` / ``office_map`` /
``feed_lines`` where needed) from ``root`` and returns a DataFrame.
Report day and cumulative start are parameters; nothing reads the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.functions.text import field
from wayfare.functions.times import parse_local
from wayfare.operators import alerts as ops
from wayfare.operators import cleaning
from wayfare.operators.cleaning import accepted_lines, dedup_alerts, prepare_alerts
from wayfare.sources.tables import read_table

P, C = ops.DEFAULT_REPORT_DAY, ops.DEFAULT_CUMULATIVE_START


def _alerts(spark: SparkSession, root: str, begin: str | None = None,
            end: str | None = None) -> DataFrame:
    return prepare_alerts(read_table(spark, root, "alerts"), begin, end)


def _attributed(spark: SparkSession, root: str, begin: str | None = None,
                end: str | None = None) -> DataFrame:
    return ops.attribute_alerts(_alerts(spark, root, begin, end),
                                read_table(spark, root, "office_map"))


def alert_totals(spark, root, report_day=P, start=C) -> DataFrame:
    """Headline alert and subject counts for the report day and cumulatively."""
    return ops.alert_totals(_alerts(spark, root, start, report_day), report_day, start)


def alerts_by_day(spark, root) -> DataFrame:
    """Alerts and distinct subjects per day."""
    return ops.alerts_by_day(_alerts(spark, root))


def alerts_by_category_day(spark, root) -> DataFrame:
    """Alert counts per category and day (daily summary table)."""
    return ops.alerts_by_category_day(_alerts(spark, root))


def alert_entity_days(spark, root) -> DataFrame:
    """Subject, category and day of every alert (subject-day table)."""
    return ops.alert_entity_days(_alerts(spark, root))


def alerts_by_station(spark, root) -> DataFrame:
    """Alert counts per station and day."""
    return ops.alerts_by_station(_alerts(spark, root))


def alerts_by_hour(spark, root) -> DataFrame:
    """Alert counts per day and hour of day."""
    return ops.alerts_by_hour(_alerts(spark, root))


def alerts_by_category_priority(spark, root) -> DataFrame:
    """Alert counts per category and priority."""
    return ops.alerts_by_category_priority(_alerts(spark, root))


def station_entity_counts(spark, root, priority="urgent") -> DataFrame:
    """Distinct subjects per station, urgent alerts only by default."""
    return ops.station_entity_counts(_alerts(spark, root), priority)


def score_histogram(spark, root, scale=3) -> DataFrame:
    """Match scores truncated to ``scale`` decimals, counted."""
    return ops.score_histogram(dedup_alerts(read_table(spark, root, "alerts")), scale)


def hourly_vs_cumulative(spark, root, report_day=P, start=C) -> DataFrame:
    """Per hour of day, report-day alerts beside cumulative alerts."""
    return ops.hourly_vs_cumulative(_alerts(spark, root, start, report_day), report_day, start)


def entity_station_sets(spark, root, priority="urgent") -> DataFrame:
    """Per urgent subject: sorted station set and number of alerts."""
    return ops.entity_station_sets(dedup_alerts(read_table(spark, root, "alerts")), priority)


def theft_alert_summary(spark, root, category=None) -> DataFrame:
    """Per subject: number of alerts and time-ordered station trail."""
    return ops.entity_trails(_alerts(spark, root), category)


def attribute_alerts(spark, root) -> DataFrame:
    """Each alert attributed to the office(s) responsible for its station."""
    return _attributed(spark, root).select(
        "alert_id", "office_name", "day", "entity_id", "station_name", "category", "priority")


def clean_office_map(spark, root) -> DataFrame:
    """Office-to-station map with names as the alert feed writes them."""
    return cleaning.clean_office_map(read_table(spark, root, "office_map"))


def office_entity_summary(spark, root) -> DataFrame:
    """Per office and subject: distinct stations and alerts."""
    return ops.office_entity_summary(_attributed(spark, root))


def entity_office_spread(spark, root) -> DataFrame:
    """Per subject: the offices it was alerted under and how many."""
    return ops.entity_office_spread(_attributed(spark, root))


def office_vs_cumulative(spark, root, report_day=P, start=C) -> DataFrame:
    """Per office: report-day alerts and subjects beside cumulative ones."""
    return ops.period_vs_cumulative(_attributed(spark, root, start, report_day), "office_name",
                                    report_day, start)


def category_vs_cumulative(spark, root, report_day=P, start=C) -> DataFrame:
    """Per category: report-day alerts and subjects beside cumulative ones."""
    return ops.period_vs_cumulative(_alerts(spark, root, start, report_day), "category", report_day, start)


def station_vs_cumulative(spark, root, report_day=P, start=C) -> DataFrame:
    """Per station active on the report day: day and cumulative counts."""
    return ops.period_vs_cumulative(_alerts(spark, root, start, report_day), "station_name", report_day, start,
                                    active_only=True)


def channel_entity_counts(spark, root, report_day=P) -> DataFrame:
    """Report-day subjects by match channel, scored split by gate devices."""
    return ops.channel_entity_counts(_alerts(spark, root, report_day, report_day), report_day)


def false_alarm_counts(spark, root, report_day=P) -> DataFrame:
    """Valid false-alarm reviews of report-day scored alerts, gate vs other."""
    return ops.false_alarm_counts(_alerts(spark, root, report_day, report_day), read_table(spark, root, "reviews"),
                                  report_day)


def closed_by_priority(spark, root, report_day=P) -> DataFrame:
    """Per priority, report-day subjects with a closed alert."""
    return ops.closed_by_priority(_alerts(spark, root, report_day, report_day), read_table(spark, root, "reviews"),
                                  report_day)


def pending_by_priority(spark, root, report_day=P) -> DataFrame:
    """Per priority, report-day subjects with an alert not closed."""
    return ops.pending_by_priority(_alerts(spark, root, report_day, report_day), read_table(spark, root, "reviews"),
                                   report_day)


def office_scorecard(spark, root, report_day=P) -> DataFrame:
    """Per office: pending, closed and platform-closed subjects."""
    return ops.office_scorecard(_attributed(spark, root, report_day, report_day),
                                read_table(spark, root, "reviews"), report_day)


def platform_closed_total(spark, root, report_day=P) -> DataFrame:
    """Report-day subjects closed through the platform at mapped stations."""
    return ops.platform_closed_total(_alerts(spark, root, report_day, report_day), read_table(spark, root, "reviews"),
                                     read_table(spark, root, "office_map"), report_day)


def registry_entries(feed_lines: DataFrame) -> DataFrame:
    """Registry entries (id, local creation time) from accepted export lines."""
    lines = accepted_lines(feed_lines, "registry")
    return lines.select((field("fields", 0)).try_cast("bigint").alias("registry_id"),
                        parse_local(field("fields", 1), "yyyy-MM-dd HH:mm:ss").alias("created"))


def time_to_close(spark, root) -> DataFrame:
    """Seconds from registry creation to each valid closing review."""
    return ops.time_to_close(dedup_alerts(read_table(spark, root, "alerts")),
                             read_table(spark, root, "reviews"),
                             registry_entries(read_table(spark, root, "feed_lines")))
