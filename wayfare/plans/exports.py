"""Scheduled exports: run a job and write its outputs in their delivery layout.

Each function takes the input folder, an output folder and the job's
parameters, writes with the sinks in :mod:`wayfare.sources.sinks`, and
returns nothing. Per-key files hold a key's rows in order and are written by
one task for each key.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.times import date_lit, parse_tap_time
from wayfare.operators import alerts as A
from wayfare.operators import anchors, boarding, cleaning, flows, network, sequences
from wayfare.operators.ingest import rows_of_exports
from wayfare.plans import alerts as alert_jobs
from wayfare.plans import ridership
from wayfare.sources.sinks import write_delimited, write_per_key
from wayfare.sources.tables import read_table


def _shift(day: str, n: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=n)).isoformat()


def _on_days(df: DataFrame, ts_col: str, days: Sequence[str]) -> DataFrame:
    return df.where(F.to_date(ts_col).isin([date_lit(d) for d in days]))


def daily_bus_boardings(spark, root, out: str, days: Sequence[str]) -> DataFrame:
    """Boardings for the chosen tap dates, written partitioned by tap date.

    Taps are those of the chosen dates; arrivals are read for the day before
    and after as well, so a tap near midnight can match across it.
    """
    taps = boarding.clean_bus_taps(read_table(spark, root, "fare_taps"))
    taps = _on_days(taps, "tap_time", days)
    window = sorted({_shift(d, k) for d in days for k in (-1, 0, 1)})
    arrivals = boarding.enrich_arrivals(
        boarding.clean_arrivals(read_table(spark, root, "bus_arrivals")),
        read_table(spark, root, "route_stops"))
    arrivals = _on_days(arrivals, "arrival_time", window)
    result = boarding.match_boarding_stops(taps, arrivals)
    (result.withColumn("tap_date", F.to_date("tap_time")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("tap_date").parquet(out))
    return result


def daily_anchor_candidates(spark, root, boardings_path: str, out: str,
                            days: Sequence[str]) -> None:
    """Home and work candidates of the chosen days, one folder per role and
    day. ``boardings_path`` is the table written by
    :func:`daily_bus_boardings`."""
    taps = read_table(spark, root, "fare_taps")
    metro = _on_days(sequences.metro_boardings(taps, read_table(spark, root, "station_codes")),
                     "ts", days)
    bus = _on_days(spark.read.parquet(boardings_path), "tap_time", days)
    cands = sequences.anchor_candidates(sequences.unify_boardings(metro, bus))
    (cands.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("role", "day").parquet(out))


def monthly_anchors(spark, candidates_path: str, out: str, month: str) -> None:
    """Home and work anchors of one month (``yyyy-MM``) from the daily
    candidate folders, written per month."""
    cands = spark.read.parquet(candidates_path).where(
        F.date_format("day", "yyyy-MM") == month)
    result = anchors.home_work_anchors(cands).withColumn("month", F.lit(month))
    (result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month", "role").parquet(out))


def station_io_counts(spark, root, out: str) -> None:
    write_delimited(ridership.station_io_counts(spark, root), out, single_file=True)


def transfers(spark, root, out: str, day: str | None = None) -> None:
    """One day's transfers: quarantined tap rows and trip lines, the pairs,
    and counts per metro station, per hour and per station pair."""
    taps = read_table(spark, root, "fare_taps")
    if day is not None:
        taps = rows_of_exports(taps, [day.replace("-", "")])
    lines = cleaning.validate_feed_lines(
        read_table(spark, root, "feed_lines").where(F.col("feed") == "bus_trips"))
    if day is not None:
        lines = lines.where(F.col("file_name").contains(day))
    bad_taps = taps.where(parse_tap_time("tap_time").isNull() | (F.trim("card_id") == ""))
    write_delimited(bad_taps, f"{out}/quarantine/taps", header=True)
    write_delimited(lines.where(~F.col("ok")).select("file_name", "line_no", "line", "reason"),
                    f"{out}/quarantine/trip_lines", header=True)
    metro = sequences.transfer_metro_taps(taps, read_table(spark, root, "station_codes"))
    trips = sequences.bus_trip_events(lines.where("ok").drop("reason", "ok"))
    pairs = sequences.transfer_pairs(metro, trips)
    if day is not None:
        pairs = pairs.where(F.to_date("from_time") == date_lit(day))
    write_delimited(pairs, f"{out}/pairs", partition_by=["direction"], header=True)
    write_delimited(sequences.transfers_by_station(pairs), f"{out}/by_station", header=True)
    write_delimited(sequences.transfers_by_hour(pairs), f"{out}/by_hour", header=True)
    write_delimited(sequences.transfer_matrix(pairs), f"{out}/matrix",
                    partition_by=["direction"], header=True)


def flow_series(spark, root, out: str, dates=None) -> None:
    """One time-ordered series per day type."""
    series = ridership.flow_series_export(spark, root, dates)
    write_per_key(series, "day_type", ["slot_start", "station_code"], out)


def forecast_sheets(spark, root, out: str) -> None:
    """One time-sorted forecast sheet per station."""
    write_per_key(ridership.forecast_sheet(spark, root), "station_code", ["slot"], out)


def holiday_forecasts(spark, root, out: str, direction: str = "out") -> None:
    """Clean taps and resolved stations first, then one time-sorted forecast
    file per station."""
    taps = read_table(spark, root, "fare_taps")
    codes = read_table(spark, root, "station_codes")
    write_per_key(flows.holiday_forecast(taps, codes, direction=direction),
                  "station_code", ["slot"], out)


def holiday_slot_comparisons(spark, root, out: str, holidays: Sequence[str] = ("2026-12-25",),
                             direction: str = "out") -> None:
    """One time-sorted comparison file per station and holiday."""
    taps = read_table(spark, root, "fare_taps")
    codes = read_table(spark, root, "station_codes")
    parts = [flows.holiday_slot_comparison(taps, codes, holiday=h, direction=direction)
             .withColumn("holiday", F.lit(h)) for h in holidays]
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    out_df = out_df.withColumn("station_holiday", F.concat_ws("_", "station_code", "holiday"))
    write_per_key(out_df.drop("holiday"), "station_holiday", ["slot"], out)


def holiday_station_comparison(spark, root, out: str) -> None:
    """Stations sorted by holiday count, largest first."""
    df = ridership.holiday_station_comparison(spark, root)
    write_delimited(df.orderBy(F.col("holiday_count").desc(), "station_code"), out, header=True)


def gate_reconciliation(spark, root, out: str) -> None:
    write_per_key(ridership.gate_count_reconciliation(spark, root), "station_code",
                  ["slot_start"], out)


def section_profiles(spark, root, out: str, begin: str, end: str,
                     aliases=network.NAME_ALIASES) -> None:
    """Both section feeds for one date range, each profile as delimited text."""
    codes = read_table(spark, root, "station_codes")
    readings = read_table(spark, root, "section_readings")
    ops = network.ops_sections(readings, codes, aliases)
    settle = network.settlement_sections(
        cleaning.accepted_lines(read_table(spark, root, "feed_lines"), "settlement"), codes)

    def in_range(df):
        return df.where(F.to_date("ts").between(date_lit(begin), date_lit(end)))

    write_delimited(network.section_profile(in_range(ops)), f"{out}/ops", header=True)
    write_delimited(network.section_profile(in_range(settle)), f"{out}/settlement", header=True)


def station_peaks(spark, root, out: str) -> None:
    write_delimited(ridership.station_peak_hours(spark, root), out, header=True, single_file=True)


def station_slot_flows(spark, root, out: str, begin=None, end=None, stations=None,
                       width: int = 5) -> None:
    """Entries and exits as two delimited outputs."""
    df = ridership.station_slot_flow_export(spark, root, begin, end, stations, width)
    write_delimited(df, out, partition_by=["direction"], header=True)


def theft_extract(spark, extract_path: str, out: str, category=None) -> None:
    """From an alert extract CSV with a header: counts per date and hour,
    distinct subjects per station, and trails sorted by count ascending."""
    from wayfare.operators.cleaning import prepare_alerts
    from wayfare.sources.text import read_csv_table
    raw = read_csv_table(spark, extract_path, header=True)
    raw = raw.select(*[F.col(c).cast(t).alias(c) for c, t in
                       (("alert_id", "bigint"), ("entity_id", "string"), ("category", "string"),
                        ("station_name", "string"), ("alert_time", "string"))])
    alerts = prepare_alerts(raw)
    if category is not None:
        alerts = alerts.where(F.col("category") == category)
    write_delimited(A.alerts_by_hour(alerts), f"{out}/by_date_hour", header=True)
    write_delimited(A.station_entity_counts(alerts, None), f"{out}/entities_by_station",
                    header=True)
    write_delimited(A.entity_trails(alerts).orderBy("n", "entity_id"), f"{out}/trails",
                    header=True)


def hourly_vs_cumulative(spark, root, out: str, **params) -> None:
    write_delimited(alert_jobs.hourly_vs_cumulative(spark, root, **params).orderBy("hour"),
                    out, header=True, single_file=True)


def transfer_matrix(spark, root, out: str) -> None:
    write_delimited(ridership.transfer_matrix(spark, root), out, partition_by=["direction"],
                    header=True)


def feed_line_checks(spark, root, out: str) -> None:
    """Accepted lines per feed, and rejected lines with their reason."""
    checked = cleaning.validate_feed_lines(read_table(spark, root, "feed_lines"))
    (checked.where("ok").select("feed", "file_name", "line_no", "line").write
     .partitionBy("feed").parquet(f"{out}/accepted"))
    (checked.where(~F.col("ok")).select("feed", "file_name", "line_no", "line", "n_fields", "reason")
     .write.parquet(f"{out}/quarantine"))


def mileage(spark, root, out: str, vehicles=None, days=None) -> None:
    """Mileage of the chosen vehicles and days as delimited text."""
    cells = read_table(spark, root, "gps_cells")
    if vehicles is not None:
        cells = cells.where(F.substring("row_key", 1, 9).isin(list(vehicles)))
    if days is not None:
        # Row keys end in the fix time; select the days before pivoting.
        stamps = [d.replace("-", "") for d in days]
        cells = cells.where(F.substring("row_key", 11, 8).isin(stamps))
    fixes = cleaning.gps_fixes_from_cells(cells)
    if days is not None:
        fixes = _on_days(fixes, "fix_time", days)
    write_delimited(network.vehicle_mileage(fixes), out, header=True)
