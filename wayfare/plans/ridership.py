"""Fare-tap, bus, anchor, transfer, network and device-feed jobs over a folder.

Each job reads its feeds from ``root`` with fixed schemas and returns a
DataFrame; parameters have the defaults of the scheduled jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators import anchors, boarding, cleaning, flows, network, quality, sequences
from wayfare.session import cut_lineage
from wayfare.sources.tables import read_table


def _t(spark, root, name):
    return read_table(spark, root, name)


# ---------------------------------------------------------------- cleaning


def clean_metro_taps(spark, root) -> DataFrame:
    """Distinct metro taps with card, time, entry/exit and resolved station."""
    return cleaning.clean_metro_taps(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"))


def resolve_station_names(spark, root) -> DataFrame:
    """Station code and current name for every metro tap."""
    return cleaning.resolve_station_names(_t(spark, root, "fare_taps"),
                                          _t(spark, root, "station_codes"))


def validate_feed_lines(spark, root) -> DataFrame:
    """Width and field checks of every raw export line, with a reason."""
    return cleaning.validate_feed_lines(_t(spark, root, "feed_lines")).select(
        "feed", "file_name", "line_no", "n_fields", "ok", "reason")


def field_count_profile(spark, root) -> DataFrame:
    """Histogram of record widths per raw feed."""
    return cleaning.field_count_profile(_t(spark, root, "feed_lines"))


def normalize_event_times(spark, root) -> DataFrame:
    """Typed event and receive times of the device feed, failures flagged."""
    return cleaning.normalize_event_times(_t(spark, root, "telemetry")).select(
        "folder_day", "feed", "mac", "event_time", "event_ts", "received_ts", "bad_time")


def gps_fixes_from_cells(spark, root) -> DataFrame:
    """One typed GPS fix per row key from the latest cell versions."""
    return cleaning.gps_fixes_from_cells(_t(spark, root, "gps_cells"))


# ---------------------------------------------------------------- flows


def station_io_counts(spark, root) -> DataFrame:
    """Entries and exits per listed station over the whole feed."""
    return flows.station_io_counts(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"))


def daily_flow(spark, root) -> DataFrame:
    """Daily entries and exits per station."""
    return flows.daily_flow(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"))


def network_slot_flow(spark, root, width=15, direction="in") -> DataFrame:
    """Network-wide metro entries (or exits) per 5- or 15-minute slot."""
    return flows.network_slot_flow(_t(spark, root, "fare_taps"), width, direction)


def station_slot_flow_export(spark, root, begin=None, end=None, stations=None,
                             width=5) -> DataFrame:
    """Entries and exits per station and slot for an inclusive date range."""
    return flows.station_slot_flow(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"),
                                   begin, end, stations, width)


def day_group_intensity(spark, root, groups=None) -> DataFrame:
    """Mean daily metro entries per group of days."""
    return flows.day_group_intensity(_t(spark, root, "fare_taps"), groups)


def hourly_profile(spark, root, dates=None) -> DataFrame:
    """Mean metro entries per hour of day over observed days."""
    return flows.hourly_profile(_t(spark, root, "fare_taps"), dates)


def slot_profile(spark, root, dates=None) -> DataFrame:
    """Typical-day entries per station and 15-minute time of day."""
    return flows.slot_profile(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"), dates)


def flow_series_export(spark, root, dates=None, holidays=flows.HOLIDAYS) -> DataFrame:
    """15-minute entry series per station within service hours, by day type."""
    return flows.flow_series(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"),
                             dates, holidays)


def holiday_station_comparison(spark, root, direction="out", holiday=flows.FORECAST_DAYS["holiday"],
                               baseline=flows.FORECAST_DAYS["old"]) -> DataFrame:
    """Per station: holiday exits against the mean of baseline days."""
    return flows.holiday_station_comparison(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"),
                                            holiday, baseline, direction)


def holiday_slot_comparison(spark, root, direction="out", holiday=flows.FORECAST_DAYS["holiday"],
                            baseline=flows.FORECAST_DAYS["old"]) -> DataFrame:
    """Per station and 5-minute slot: holiday exits against baseline mean."""
    return flows.holiday_slot_comparison(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"),
                                         holiday, baseline, direction)


def holiday_forecast(spark, root, direction="out", width=5, network=False,
                     holiday=flows.FORECAST_DAYS["holiday"], old=flows.FORECAST_DAYS["old"],
                     new=flows.FORECAST_DAYS["new"]) -> DataFrame:
    """Holiday forecast per station and slot from last holiday and level change."""
    return flows.holiday_forecast(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"),
                                  holiday, old, new, direction, width, network)


def holiday_forecast_pooled(spark, root, o1="2026-12-04", o2="2026-12-18",
                            holiday=flows.FORECAST_DAYS["holiday"], new="2026-12-28") -> DataFrame:
    """Pooled-baseline holiday forecast per station and slot."""
    return flows.holiday_forecast_pooled(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"),
                                         o1, o2, holiday, new)


def holiday_forecast_uplift(spark, root, holiday=flows.FORECAST_DAYS["holiday"],
                            old=flows.FORECAST_DAYS["old"], new=flows.FORECAST_DAYS["new"]) -> DataFrame:
    """Uplift-first holiday forecast per station and slot."""
    return flows.holiday_forecast_uplift(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"),
                                         holiday, old, new)


def forecast_sheet(spark, root, holiday=flows.FORECAST_DAYS["holiday"], old=flows.FORECAST_DAYS["old"],
                   new=flows.FORECAST_DAYS["new"]) -> DataFrame:
    """Holiday counts, baselines and forecasts for entries and exits per slot."""
    return flows.forecast_sheet(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"),
                                holiday, old, new)


def station_entry_peak_hours(spark, root, dates=None) -> DataFrame:
    """Typical-day peak hour of metro entries per station."""
    return flows.station_entry_peak_hours(_t(spark, root, "fare_taps"),
                                          _t(spark, root, "station_codes"), dates)


def first_boardings(spark, root) -> DataFrame:
    """Each card's earliest boarding (metro entry or matched bus tap) per day."""
    return sequences.first_boardings(boardings(spark, root)).select(
        "card_id", "day", "tap_id", "ts", "mode", "station_id", "lat", "lon")


def network_peak_hours(spark, root) -> DataFrame:
    """Network peak hour of metro taps per service day."""
    return flows.network_peak_hours(_t(spark, root, "fare_taps"))


# ---------------------------------------------------------------- sequences


def metro_trips(spark, root) -> DataFrame:
    """Entry directly followed by exit of the same card within three hours."""
    return sequences.metro_trips(_t(spark, root, "fare_taps"))


def metro_trip_signatures(spark, root) -> DataFrame:
    """Trips grouped by identical entry time, line, stations and exit time."""
    return sequences.trip_signature_counts(sequences.metro_trips(_t(spark, root, "fare_taps")))


def metro_od_matrix(spark, root) -> DataFrame:
    """Daily metro origin-destination matrix from reconstructed trips."""
    return sequences.od_matrix(sequences.metro_trips(_t(spark, root, "fare_taps")))


def stop_boarding_counts(spark, root) -> DataFrame:
    """Matched bus boardings per stop, day and hour."""
    return boarding.stop_boarding_counts(bus_boarding_stops(spark, root))


def consecutive_legs(spark, root) -> DataFrame:
    """Consecutive same-day taps of a card at most three hours apart."""
    return sequences.consecutive_legs(_t(spark, root, "fare_taps"))


def bus_boarding_stops(spark, root) -> DataFrame:
    """Each bus tap with the stop of its vehicle's nearest arrival."""
    return boarding.bus_boarding_stops(_t(spark, root, "fare_taps"),
                                       _t(spark, root, "bus_arrivals"),
                                       _t(spark, root, "route_stops"))


def match_coverage(spark, root) -> DataFrame:
    """Rows and vehicles on each side of the bus match and on both."""
    return boarding.match_coverage(_t(spark, root, "fare_taps"), _t(spark, root, "bus_arrivals"),
                                   _t(spark, root, "route_stops"))


def boardings(spark, root) -> DataFrame:
    """Metro entries and matched bus boardings in one layout, materialised
    in the shared checkpoint folder so the stages after it do not repeat
    the bus matching (and survive lost executors)."""
    taps = _t(spark, root, "fare_taps")
    metro = sequences.metro_boardings(taps, _t(spark, root, "station_codes"))
    bus = boarding.bus_boarding_stops(taps, _t(spark, root, "bus_arrivals"),
                                      _t(spark, root, "route_stops"))
    return cut_lineage(sequences.unify_boardings(metro, bus))


def daily_anchor_candidates(spark, root) -> DataFrame:
    """Home candidate (first boarding) and work candidates (3 h gaps) per card-day."""
    return sequences.anchor_candidates(boardings(spark, root))


def long_gap_links(spark, root) -> DataFrame:
    """Consecutive same-day boardings of a card at least three hours apart."""
    return sequences.long_gap_links(boardings(spark, root))


def monthly_home_work_anchors(spark, root) -> DataFrame:
    """Home and work station per card from all daily candidates."""
    return anchors.home_work_anchors(sequences.anchor_candidates(boardings(spark, root)))


def transfer_flows(spark, root) -> DataFrame:
    """Metro-bus transfer pairs within the 40-minute rule, both directions."""
    metro = sequences.transfer_metro_taps(_t(spark, root, "fare_taps"),
                                          _t(spark, root, "station_codes"))
    trips = sequences.bus_trip_events(
        cleaning.accepted_lines(_t(spark, root, "feed_lines"), "bus_trips"))
    return sequences.transfer_pairs(metro, trips)


def transfer_counts_by_line(spark, root) -> DataFrame:
    """Metro-bus transfers per direction, day, metro line and bus route."""
    metro = sequences.transfer_metro_taps(_t(spark, root, "fare_taps"),
                                          _t(spark, root, "station_codes"))
    trips = sequences.bus_trip_events(
        cleaning.accepted_lines(_t(spark, root, "feed_lines"), "bus_trips"))
    return sequences.transfer_counts_by_line(
        sequences.transfer_pairs(metro, trips, with_lines=True))


def transfers_by_station(spark, root) -> DataFrame:
    """Transfers per direction and metro station, with a total per direction."""
    return sequences.transfers_by_station(transfer_flows(spark, root))


def transfers_by_hour(spark, root) -> DataFrame:
    """Transfers per direction by hour of the first event."""
    return sequences.transfers_by_hour(transfer_flows(spark, root))


def transfer_matrix(spark, root) -> DataFrame:
    """Transfers between first and second station per direction."""
    return sequences.transfer_matrix(transfer_flows(spark, root))


# ---------------------------------------------------------------- network


def drop_repeated_readings(spark, root) -> DataFrame:
    """Section load readings reduced to the first and every change."""
    return network.drop_repeated_readings(
        network.typed_section_readings(_t(spark, root, "section_readings")))


def section_flow_profiles(spark, root, aliases=network.NAME_ALIASES) -> DataFrame:
    """Typical-day 15-minute section loads from both feeds, side by side."""
    codes = _t(spark, root, "station_codes")
    ops = network.ops_sections(_t(spark, root, "section_readings"), codes, aliases)
    settle = network.settlement_sections(
        cleaning.accepted_lines(_t(spark, root, "feed_lines"), "settlement"), codes)
    a = network.section_profile(ops).withColumn("feed", F.lit("ops"))
    b = network.section_profile(settle).withColumn("feed", F.lit("settlement"))
    return a.unionByName(b).select("feed", "from_code", "to_code", "slot", "mean_flow")


def interchange_profile(spark, root) -> DataFrame:
    """Typical-day interchange flow per station and 15-minute slot."""
    return network.interchange_profile(
        cleaning.accepted_lines(_t(spark, root, "feed_lines"), "interchange"))


def gate_count_reconciliation(spark, root) -> DataFrame:
    """Card-tap entries and exits beside gate counts per station and slot."""
    return network.gate_count_reconciliation(_t(spark, root, "fare_taps"),
                                              _t(spark, root, "gate_counts"),
                                              _t(spark, root, "station_codes"))


def station_peak_hours(spark, root) -> DataFrame:
    """Typical-day peak hour per station from gate and interchange flows."""
    return network.station_peak_hours(
        _t(spark, root, "gate_counts"),
        cleaning.accepted_lines(_t(spark, root, "feed_lines"), "interchange"))


def peak_hour_factor(spark, root) -> DataFrame:
    """Peak-hour factor per station."""
    return network.peak_hour_factor(
        _t(spark, root, "gate_counts"),
        cleaning.accepted_lines(_t(spark, root, "feed_lines"), "interchange"))


def gate_fault_summary(spark, root) -> DataFrame:
    """Faulty gate-device reports per station and day."""
    return network.gate_fault_summary(_t(spark, root, "gate_counts"))


def vehicle_mileage(spark, root) -> DataFrame:
    """Daily distance per vehicle from consecutive GPS fixes."""
    return network.vehicle_mileage(cleaning.gps_fixes_from_cells(_t(spark, root, "gps_cells")))


# ---------------------------------------------------------------- device feed


def daily_feed_volume(spark, root) -> DataFrame:
    """Raw against distinct rows per device feed and daily folder."""
    return quality.daily_feed_volume(_t(spark, root, "telemetry"))


def records_per_device(spark, root) -> DataFrame:
    """Deduplicated records per device and folder."""
    return quality.records_per_device(_t(spark, root, "telemetry"))


def valid_reads_per_device(spark, root) -> DataFrame:
    """Deduplicated records against valid identity reads per device."""
    return quality.valid_reads_per_device(_t(spark, root, "telemetry"))


def device_latency(spark, root) -> DataFrame:
    """Mean delivery delay in whole minutes per device."""
    return quality.device_latency(_t(spark, root, "telemetry"))


def latency_histogram(spark, root) -> DataFrame:
    """Devices per rounded mean delay."""
    return quality.latency_histogram(quality.device_latency(_t(spark, root, "telemetry")))


def partition_day_drift(spark, root) -> DataFrame:
    """Rows inside and outside their folder's day."""
    return quality.partition_day_drift(_t(spark, root, "telemetry"))


def device_latency_quantiles_approx(spark, root) -> DataFrame:
    """Approximate median and 95th-percentile delay per device."""
    return quality.device_latency_quantiles(_t(spark, root, "telemetry"))


def daily_card_reach_approx(spark, root, rsd=0.01) -> DataFrame:
    """Approximate distinct cards entering each station per day."""
    # Copies of a tap carry the same card, so no deduplication is needed
    # before a distinct-card estimate.
    taps = flows.metro_taps(_t(spark, root, "fare_taps"), _t(spark, root, "station_codes"),
                            flows.ENTRY_KINDS, dedup=False)
    return (taps.groupBy("station_code", F.to_date("tap_time").alias("day"))
            .agg(F.approx_count_distinct("card_id", rsd).cast("double").alias("cards_est")))
