"""Explicit schemas of the raw feeds, so that no reader infers types."""

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

FARE_TAPS = _schema(
    ("tap_id", L), ("card_id", S), ("tap_time", S), ("kind", S), ("amount", S),
    ("balance", S), ("terminal_id", S), ("line", S), ("station_name", S),
    ("device", S), ("export_day", S))

STATION_CODES = _schema(
    ("station_code", S), ("station_name", S), ("line_code", S), ("line_name", S),
    ("lat", D), ("lon", D), ("list_no", I))

ROUTE_STOPS = _schema(
    ("line_id", S), ("line_ref", S), ("direction_code", I), ("stop_id", S),
    ("stop_order", I), ("stop_name", S), ("lat", D), ("lon", D))

BUS_ARRIVALS = _schema(
    ("arrival_id", L), ("plate", S), ("arrive_epoch", L), ("depart_epoch", L),
    ("direction", S), ("line_id", S), ("stop_id", S), ("run_id", S))

GPS_CELLS = StructType([
    StructField("row_key", S, True), StructField("column", S, True),
    StructField("value", BinaryType(), True),
    StructField("cell_ts", TimestampNTZType(), True)])

GATE_COUNTS = _schema(
    ("device_id", S), ("slot_time", S), ("line_name", S), ("station_code", S),
    ("station_name", S), ("entries", L), ("exits", L), ("status", S))

SECTION_READINGS = _schema(
    ("sensor_id", S), ("from_name", S), ("to_name", S), ("flow", L),
    ("read_time", S))

TELEMETRY = _schema(
    ("folder_day", S), ("feed", S), ("mac", S), ("event_time", S),
    ("receive_time", S), ("idno", S), ("payload", S))

ALERTS = _schema(
    ("alert_id", L), ("channel", S), ("entity_id", S), ("priority", S),
    ("category", S), ("station_name", S), ("alert_time", S),
    ("registry_id", L), ("score", S), ("device_class", S))

REVIEWS = _schema(
    ("review_id", L), ("alert_id", L), ("approval_type", S),
    ("updated_epoch", L), ("is_valid", I), ("tag", S))

OFFICE_MAP = _schema(("office_name", S), ("station_name", S))

FEED_LINES = _schema(
    ("feed", S), ("file_name", S), ("line_no", L), ("line", S))

TABLES = {
    "fare_taps": FARE_TAPS,
    "station_codes": STATION_CODES,
    "route_stops": ROUTE_STOPS,
    "bus_arrivals": BUS_ARRIVALS,
    "gps_cells": GPS_CELLS,
    "gate_counts": GATE_COUNTS,
    "section_readings": SECTION_READINGS,
    "telemetry": TELEMETRY,
    "alerts": ALERTS,
    "reviews": REVIEWS,
    "office_map": OFFICE_MAP,
    "feed_lines": FEED_LINES,
}
