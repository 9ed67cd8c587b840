"""Catalogue of the named jobs, for the command line and schedulers."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from wayfare.plans import alerts, ingest, planning, reports, ridership, streams

JOBS = [
    alerts.alert_entity_days, alerts.alert_totals, alerts.alerts_by_category_day,
    alerts.alerts_by_category_priority, alerts.alerts_by_day, alerts.alerts_by_hour, alerts.alerts_by_station,
    alerts.attribute_alerts, alerts.category_vs_cumulative, alerts.channel_entity_counts,
    alerts.clean_office_map, alerts.closed_by_priority, alerts.entity_office_spread,
    alerts.entity_station_sets, alerts.false_alarm_counts, alerts.hourly_vs_cumulative,
    alerts.office_entity_summary, alerts.office_scorecard, alerts.office_vs_cumulative,
    alerts.pending_by_priority, alerts.platform_closed_total, alerts.score_histogram,
    alerts.station_entity_counts, alerts.station_vs_cumulative, alerts.theft_alert_summary,
    alerts.time_to_close,
    ridership.bus_boarding_stops, ridership.clean_metro_taps, ridership.consecutive_legs,
    ridership.daily_anchor_candidates, ridership.daily_card_reach_approx, ridership.daily_feed_volume,
    ridership.daily_flow, ridership.day_group_intensity, ridership.device_latency,
    ridership.device_latency_quantiles_approx, ridership.drop_repeated_readings,
    ridership.field_count_profile, ridership.first_boardings, ridership.flow_series_export,
    ridership.forecast_sheet, ridership.gate_count_reconciliation, ridership.gate_fault_summary,
    ridership.gps_fixes_from_cells, ridership.holiday_forecast, ridership.holiday_forecast_pooled,
    ridership.holiday_forecast_uplift, ridership.holiday_slot_comparison,
    ridership.holiday_station_comparison, ridership.hourly_profile, ridership.interchange_profile,
    ridership.latency_histogram, ridership.long_gap_links, ridership.match_coverage,
    ridership.metro_od_matrix, ridership.metro_trip_signatures, ridership.metro_trips,
    ridership.monthly_home_work_anchors, ridership.network_peak_hours, ridership.network_slot_flow,
    ridership.normalize_event_times, ridership.partition_day_drift, ridership.peak_hour_factor,
    ridership.records_per_device, ridership.resolve_station_names, ridership.section_flow_profiles,
    ridership.slot_profile, ridership.station_entry_peak_hours, ridership.station_io_counts,
    ridership.station_peak_hours, ridership.station_slot_flow_export, ridership.stop_boarding_counts,
    ridership.transfer_counts_by_line, ridership.transfer_flows, ridership.transfer_matrix,
    ridership.transfers_by_hour, ridership.transfers_by_station, ridership.valid_reads_per_device,
    ridership.validate_feed_lines, ridership.vehicle_mileage,
    planning.bus_headways, planning.bus_route_loads, planning.bus_segment_speeds, planning.fare_clearing,
    planning.fare_revenue, planning.fleet_requirement, planning.hourly_od_matrix, planning.metro_section_loads,
    planning.section_closure_impact, planning.station_flow_forecast, planning.station_types,
    reports.alert_trend_export, reports.daily_alert_report, reports.daily_warning_tables,
    reports.monthly_alert_report, reports.theft_alert_report,
    ingest.fare_tap_ingest,
    streams.alert_count_stream, streams.device_latency_stream, streams.live_vehicle_positions,
    streams.station_entry_stream,
]


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of (spark, input folder) returning a DataFrame."""
    return {job.__name__: job for job in JOBS}
