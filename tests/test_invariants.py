"""Invariants that hold whatever the data: conservation, idempotence,
independence from input partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import as_multiset, data_dir
from wayfare.operators import flows, network, sequences
from wayfare.sources.tables import read_table


def test_slot_counts_sum_to_tap_count(spark):
    taps = read_table(spark, data_dir("sf0.01"), "fare_taps")
    for width in (5, 15):
        total = flows.network_slot_flow(taps, width).agg(F.sum("n")).first()[0]
        assert total == flows.metro_taps(taps, None, flows.ENTRY_KINDS).count()
    io = flows.station_io_counts(taps, read_table(spark, data_dir("sf0.01"), "station_codes"))
    daily = flows.daily_flow(taps, read_table(spark, data_dir("sf0.01"), "station_codes"))
    # Every entry with a readable time is in both; station_io also counts unreadable times.
    assert daily.agg(F.sum("entries")).first()[0] <= io.agg(F.sum("entries")).first()[0]


def test_repeated_reading_removal_is_idempotent(spark):
    readings = network.typed_section_readings(
        read_table(spark, data_dir("sf0.01"), "section_readings"))
    once = network.drop_repeated_readings(readings)
    twice = network.drop_repeated_readings(once)
    assert as_multiset(once.collect()) == as_multiset(twice.collect())


def test_trips_are_a_subset_of_legs(spark):
    taps = read_table(spark, data_dir("sf0.01"), "fare_taps")
    trips = sequences.metro_trips(taps).select("in_tap_id")
    legs = sequences.consecutive_legs(taps).select(F.col("o_tap_id").alias("in_tap_id"))
    # A same-day trip is also a leg; overnight trips are the only exception.
    cross_day = sequences.metro_trips(taps).where(
        F.to_date("in_time") != F.to_date("out_time")).select("in_tap_id")
    assert trips.subtract(legs).subtract(cross_day).count() == 0


def test_results_do_not_depend_on_session_time_zone(spark):
    from wayfare.plans import alerts as alert_jobs
    from wayfare.plans import ridership
    root = data_dir("sf0.01")
    jobs = [alert_jobs.alerts_by_hour, alert_jobs.time_to_close, ridership.bus_boarding_stops,
            ridership.network_peak_hours, ridership.vehicle_mileage]
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([as_multiset(job(spark, root).collect()) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_flows_on_the_ingested_table_equal_flows_on_the_export(spark, tmp_path):
    from wayfare.plans import ingest
    root = data_dir("sf0.01")
    raw = read_table(spark, root, "fare_taps")
    codes = read_table(spark, root, "station_codes")
    typed = ingest.fare_tap_ingest(spark, root, None, str(tmp_path / "taps"), str(tmp_path / "q"))
    for job in (lambda t: flows.daily_flow(t, codes), lambda t: flows.slot_profile(t, codes),
                lambda t: flows.holiday_station_comparison(t, codes),
                lambda t: flows.network_slot_flow(t, 5)):
        assert as_multiset(job(raw).collect()) == as_multiset(job(typed).collect())


def test_transfer_line_counts_add_up_to_the_pairs(spark):
    from wayfare.plans import ridership
    root = data_dir("sf0.01")
    pairs = ridership.transfer_flows(spark, root)
    by_line = ridership.transfer_counts_by_line(spark, root)
    per_direction = {r.direction: r.n for r in
                     by_line.groupBy("direction").agg(F.sum("n").alias("n")).collect()}
    expected = {r.direction: r["count"] for r in pairs.groupBy("direction").count().collect()}
    assert per_direction == expected and sum(expected.values()) > 0
    assert by_line.where(F.col("metro_line").isNull() | F.col("bus_route").isNull()).count() == 0
