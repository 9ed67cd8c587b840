"""Boundary cases of the operators on small rows built here."""

# Every row here (cards, plates, stations, alerts, reviews, feed lines) is made up
# for the tests.

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wayfare.functions.text import count_fields, normalize_plate
from wayfare.functions.times import floor_to_slot, parse_device_time, parse_local
from wayfare.operators import alerts as A
from wayfare.operators import anchors, flows, network, quality, sequences
from wayfare.operators.cleaning import validate_feed_lines

T = dt.datetime


def ts(text):
    return T.fromisoformat(text)


def test_field_count_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a,b,,",), ("a,,b",), (",,",), ("x",)], "line string")
    got = [r[0] for r in df.select(count_fields("line")).collect()]
    assert got == [2, 3, 0, 1]


def test_plate_normalisation(spark):
    rows = [("B 12345",), ("BS12345D",), ("1234D",), ("123",), (None,), ("null",), ("QX-B10231",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(normalize_plate("p")).collect()]
    assert got == ["粤B12345", "粤B12345D", "1234D", "123", None, None, "粤B10231"]


def test_parsing_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([("20260308023000",), ("junk",), ("19700101000000",)], "s string")
        got = [r[0] for r in df.select(parse_local("s", "yyyyMMddHHmmss")).collect()]
        assert got == [ts("2026-03-08 02:30:00"), None, ts("1970-01-01 00:00:00")]
        placeholder = spark.createDataFrame([("1970-01-01 08:00:00",)], "s string")
        assert placeholder.select(parse_device_time("s")).first()[0] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_five_minute_slots(spark):
    df = spark.createDataFrame([(ts("2026-12-01 12:14:21"),), (ts("2026-12-01 12:15:00"),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(floor_to_slot("t", 5)).collect()]
    assert got == [ts("2026-12-01 12:10:00"), ts("2026-12-01 12:15:00")]


def _taps(spark, rows):
    """Raw fare-tap rows: (tap_id, card, time text, kind, terminal, line)."""
    full = [(i, c, t, k, "1.00", "9.00", term, line, "", "G01", "20261201")
            for i, c, t, k, term, line in rows]
    return spark.createDataFrame(
        full, "tap_id bigint, card_id string, tap_time string, kind string, amount string, "
              "balance string, terminal_id string, line string, station_name string, "
              "device string, export_day string")


def test_metro_trip_pairs_only_the_later_entry(spark):
    taps = _taps(spark, [(1, "c", "20261201080000", "metro_in", "261001001", "Line 1"),
                         (2, "c", "20261201080500", "21", "261002001", "Line 1"),
                         (3, "c", "20261201083000", "metro_out", "261003001", "Line 1"),
                         (4, "c", "20261201083000", "metro_out", "261003001", "Line 1")])
    got = sequences.metro_trips(taps).collect()
    assert [(r.in_tap_id, r.seconds, r.out_station) for r in got] == [(2, 1500, "261003")]


def test_long_gap_boardings(spark):
    b = spark.createDataFrame(
        [("c", 1, ts("2026-12-01 07:00:00"), "metro", "s1", 1.0, 1.0),
         ("c", 2, ts("2026-12-01 10:00:00"), "metro", "s2", 1.0, 1.0),
         ("c", 3, ts("2026-12-01 12:59:59"), "bus", "s3", 1.0, 1.0)],
        "card_id string, tap_id bigint, ts timestamp_ntz, mode string, station_id string, "
        "lat double, lon double")
    cands = sequences.anchor_candidates(b).collect()
    work = [(r.tap_id, r.gap_s) for r in cands if r.role == "work"]
    home = [r.tap_id for r in cands if r.role == "home"]
    assert work == [(2, 10800)] and home == [1]


def _trip_lines(spark, rows):
    return spark.createDataFrame(rows, "feed string, file_name string, line_no bigint, line string")


def test_forty_minute_transfer_rule(spark):
    metro = spark.createDataFrame(
        [("c", ts("2026-12-01 08:00:00"), "metro_out", "Alpha", 1),
         ("d", ts("2026-12-01 08:00:00"), "metro_out", "Alpha", 2)],
        "card_id string, ts timestamp_ntz, kind string, station string, tap_id bigint")
    line = "{card},B1,B10001,1,B,{t}.000Z,30001,Stop A,1"
    lines = _trip_lines(spark, [
        ("bus_trips", "f", 1, line.format(card="c", t="2026-12-01T08:40:59")),
        ("bus_trips", "f", 2, line.format(card="d", t="2026-12-01T08:41:00"))])
    trips = sequences.bus_trip_events(
        validate_feed_lines(lines).where("ok").drop("reason", "ok"))
    pairs = sequences.transfer_pairs(metro, trips).collect()
    assert [(p.card_id, p.gap_min, p.to_station) for p in pairs] == [("c", 40, "Stop A")]


def test_repeated_readings(spark):
    rows = [("s", "A", "B", f, ts(f"2026-12-01 05:0{i}:00")) for i, f in enumerate([5, 5, 7, 7, 5])]
    rows.append(("s", "A", "B", None, ts("2026-12-02 05:00:00")))
    rows.append(("s", "A", "B", None, ts("2026-12-02 05:05:00")))
    df = spark.createDataFrame(rows, "sensor_id string, from_name string, to_name string, "
                                     "flow bigint, read_time timestamp_ntz")
    got = [r.flow for r in network.drop_repeated_readings(df).orderBy("read_time").collect()]
    assert got == [5, 7, 5, None]


def test_mileage_does_not_bridge_missing_fixes(spark):
    rows = [("k1", "V", ts("2026-12-01 08:00:00"), 22.50, 114.0),
            ("k2", "V", ts("2026-12-01 08:00:30"), 22.51, 114.0),
            ("k3", "V", ts("2026-12-01 08:01:00"), 0.0, 0.0),
            ("k4", "V", ts("2026-12-01 08:01:30"), 22.52, 114.0),
            ("k5", "W", ts("2026-12-01 08:00:00"), 22.52, 114.0)]
    fixes = spark.createDataFrame(rows, "row_key string, vehicle_id string, fix_time timestamp_ntz, "
                                        "lat double, lon double")
    got = {r.vehicle_id: r.km for r in network.vehicle_mileage(fixes).collect()}
    assert got == {"V": Decimal("1.113"), "W": Decimal("0.000")}


def test_peak_hour_with_range_frame(spark):
    slots = spark.createDataFrame([("x", 420 + 15 * i, f) for i, f in
                                   enumerate([10, 20, 30, 40, 50, 60])],
                                  "k string, m int, flow bigint")
    r = flows.peak_hours(slots, ["k"], "m", "flow").first()
    assert (r.hour_start_min, r.hour_flow, r.peak_slot_min, r.peak_slot_flow, r.day_flow) == \
        (450, 180, 495, 60, 210)
    assert round(r.hour_flow / r.day_flow, 6) == 0.857143
    assert r.hour_flow / (4 * r.peak_slot_flow) == 0.75


def test_neighbourhood_scores(spark):
    def anchors_for(counts):
        rows = [("c", "home", f"s{i}", 22.50 + 0.01 * i, 114.0, n) for i, n in enumerate(counts)]
        visits = spark.createDataFrame(rows, "card_id string, role string, station_id string, "
                                             "lat double, lon double, visits bigint")
        scored = anchors.neighbourhood_scores(visits)
        return ({r.station_id: r.score for r in scored.collect()},
                [r.station_id for r in anchors.choose_anchors(scored).collect()])

    scores, best = anchors_for([6, 3, 2])
    assert scores == {"s0": 9, "s1": 11, "s2": 5} and best == ["s1"]
    assert anchors_for([5, 3, 2])[1] == []


def _slot_taps(spark, counts_by_day, kind="metro_out"):
    rows, i = [], 0
    for day, n in counts_by_day.items():
        for _ in range(n):
            i += 1
            rows.append((i, "c", day.replace("-", "") + "080100", kind, "261001001", "Line 1"))
    return _taps(spark, rows)


def _codes(spark):
    return spark.createDataFrame([("261001", "Alpha", "01", "Line 1", 22.5, 114.0, 1)],
                                 "station_code string, station_name string, line_code string, "
                                 "line_name string, lat double, lon double, list_no int")


def test_forecast_formulas(spark):
    days = {"2026-12-04": 10, "2026-12-11": 11, "2026-12-18": 13, "2026-12-25": 25,
            "2026-12-28": 14, "2027-01-04": 15}
    taps, codes = _slot_taps(spark, days), _codes(spark)
    assert flows.holiday_forecast(taps, codes).first().forecast == 31
    assert flows.holiday_forecast_uplift(taps, codes).first().forecast == 29
    pooled = _slot_taps(spark, {"2026-12-04": 10, "2026-12-18": 13, "2026-12-25": 25,
                                "2026-12-28": 14})
    assert flows.holiday_forecast_pooled(pooled, codes).first().forecast == 30


def test_slot_profile_mean_over_observed_days(spark):
    taps = _slot_taps(spark, {"2026-12-01": 4, "2026-12-02": 4, "2026-12-03": 11}, "metro_in")
    r = flows.slot_profile(taps, _codes(spark)).first()
    assert (r.days, r.mean) == (3, 6)


def test_duplicate_records_and_latency(spark):
    base = ("2026-12-01", "wifi", "m", "2026-12-01 08:00:00")
    rows = [base + ("2026-12-01 08:02:59", None, "{}"),
            base + ("2026-12-01 08:03:00", None, "{}")]
    tel = spark.createDataFrame(rows, "folder_day string, feed string, mac string, "
                                      "event_time string, receive_time string, idno string, "
                                      "payload string")
    vol = quality.daily_feed_volume(tel).first()
    assert (vol.raw_rows, vol.distinct_rows) == (2, 1)
    lat = quality.device_latency(tel)
    assert lat.first().mean_minutes == 2.5
    assert quality.latency_histogram(lat).first().bucket == 2


def _alerts(spark, rows):
    """(alert_id, channel, entity, priority, device_class, station)."""
    full = [(a, ch, e, p, "wanted", st, "2027-01-03 10:00:00", None, "0.9", d)
            for a, ch, e, p, d, st in rows]
    raw = spark.createDataFrame(
        full, "alert_id bigint, channel string, entity_id string, priority string, "
              "category string, station_name string, alert_time string, registry_id bigint, "
              "score string, device_class string")
    from wayfare.operators.cleaning import prepare_alerts
    return prepare_alerts(raw)


def test_channel_difference(spark):
    al = _alerts(spark, [(1, "scored", "e", "urgent", "gate", "S1 Station"),
                         (2, "scored", "e", "urgent", "camera", "S1 Station")])
    r = A.channel_entity_counts(al).first()
    assert (r.scored_entities, r.scored_gate_entities, r.scored_other) == (1, 1, 0)


def _reviews(spark, rows):
    return spark.createDataFrame(
        [(i, a, "closed", 1798000000, v, tag) for i, (a, v, tag) in enumerate(rows)],
        "review_id bigint, alert_id bigint, approval_type string, updated_epoch bigint, "
        "is_valid int, tag string")


def test_closed_and_pending_are_decided_per_alert(spark):
    al = _alerts(spark, [(1, "scored", "e", "urgent", "gate", "S1 Station"),
                         (2, "scored", "e", "urgent", "gate", "S1 Station")])
    rv = _reviews(spark, [(1, 1, "closed_on_site"), (1, 1, "other"), (2, 1, "false_alarm")])
    assert A.closed_by_priority(al, rv).first().entities == 1
    assert A.pending_by_priority(al, rv).first().entities == 1


def test_scorecard_drops_office_without_platform_closure(spark):
    al = _alerts(spark, [(1, "scored", "e", "urgent", "gate", "S1 Station"),
                         (2, "scored", "f", "urgent", "gate", "S1 Station")])
    offices = spark.createDataFrame([("Office", "S1")], "office_name string, station_name string")
    rv = _reviews(spark, [(1, 1, "closed_on_site")])
    attributed = A.attribute_alerts(al, offices)
    assert A.office_scorecard(attributed, rv).count() == 0


def test_settlement_slots_roll_past_midnight(spark):
    lines = _trip_lines(spark, [
        ("settlement", "s", 1, "10000,10001,11.8,op,63,x,01/12/2026"),
        ("settlement", "s", 2, "10000,10001,-2,op,84,x,01/12/2026"),
        ("settlement", "s", 3, "20000,10001,5,op,10,x,01/12/2026")])
    codes = spark.createDataFrame(
        [("261001", "A", "01", "Line 1", 1.0, 1.0, 1), ("261002", "B", "01", "Line 1", 1.0, 1.0, 2)],
        "station_code string, station_name string, line_code string, line_name string, "
        "lat double, lon double, list_no int")
    ok = validate_feed_lines(lines).where("ok").drop("reason", "ok")
    got = sorted((r.ts, r.flow) for r in network.settlement_sections(ok, codes).collect())
    assert got == [(ts("2026-12-01 19:45:00"), 11), (ts("2026-12-02 01:00:00"), 0)]


def test_service_hour_forms(spark):
    from wayfare.operators.cleaning import select_service_hours
    df = spark.createDataFrame([(ts(f"2026-12-01 {t}"),) for t in
                                ("00:30:00", "05:59:59", "06:00:00", "07:00:00", "23:00:00",
                                 "23:00:01")], "t timestamp_ntz")

    def kept(form):
        return sorted(r.t.strftime("%H:%M:%S") for r in select_service_hours(df, "t", form).collect())

    assert kept("day") == ["23:00:00"]
    assert kept("from_six") == ["06:00:00", "07:00:00", "23:00:00", "23:00:01"]
    assert kept("overnight") == ["00:30:00", "06:00:00", "07:00:00", "23:00:00", "23:00:01"]


def test_week_part_counts_saturday_as_workday(spark):
    from wayfare.operators.cleaning import tag_week_part
    df = spark.createDataFrame([(dt.date(2026, 12, d),) for d in (5, 6, 7)], "day date")
    got = {r.day.day: r.week_part for r in tag_week_part(df, "day").collect()}
    assert got == {5: "workday", 6: "sunday", 7: "monday"}
    cal = spark.createDataFrame([(dt.date(2026, 12, 7),)], "day date")
    assert tag_week_part(df, "day", cal, keep="monday").count() == 1


def test_first_boarding_per_card_day(spark):
    b = spark.createDataFrame(
        [("c", 2, ts("2026-12-01 07:00:00")), ("c", 1, ts("2026-12-01 07:00:00")),
         ("c", 3, ts("2026-12-02 06:00:00"))], "card_id string, tap_id bigint, ts timestamp_ntz")
    assert sorted(r.tap_id for r in sequences.first_boardings(b).collect()) == [1, 3]


def test_station_lists_keep_repeats_in_time_order(spark):
    al = _alerts(spark, [(2, "scored", "e", "urgent", "gate", "B Station"),
                         (1, "scored", "e", "urgent", "gate", "B Station"),
                         (3, "scored", "e", "urgent", "gate", "A Station")])
    r = A.entity_station_lists(al).first()
    assert (r.stations, r.alerts) == ("B Station;B Station;A Station", 3)


def test_terminal_slot_flow_counts_each_tap_once(spark):
    taps = _taps(spark, [(1, "c", "20261201080100", "21", "261001001", "Line 1"),
                         (1, "c", "20261201080100", "21", "261001001", "Line 1"),
                         (2, "d", "20261201080400", "metro_in", "261001001", "Line 1")])
    r = flows.terminal_slot_flow(taps).first()
    assert (r.terminal_id, r.kind, r.n) == ("261001001", "metro_in", 2)


def test_gate_feed_time_format(spark):
    from wayfare.operators.cleaning import GATE_FEED_TIME_FORMAT
    df = spark.createDataFrame([("DEC 11 2018 12:12:21:000AM",), ("junk",)], "s string")
    got = [r[0] for r in df.select(parse_local("s", GATE_FEED_TIME_FORMAT)).collect()]
    assert got == [ts("2018-12-11 00:12:21"), None]


def test_record_width_validation(spark):
    from wayfare.operators.cleaning import validate_records
    # Lines made up for the test: a header, a 9-field and a 10-field tap, a short line.
    lines = spark.createDataFrame(
        [("card,time,kind,a,b,terminal,line,name,gate",), ("1,2,3,4,5,6,7,8,9",),
         ("1,2,3,4,5,6,7,8,9,10",), ("1,2",)], "line string")
    got = validate_records(lines, exact=(9, 10), header_contains="card")
    assert [(r.n_fields, r.ok) for r in got.collect()] == [(9, False), (9, True), (10, True),
                                                           (2, False)]


def test_one_bad_row_does_not_end_a_job(spark):
    from wayfare.operators import cleaning
    cells = spark.sql("""select * from values
        ('V00000001_20261201080000', 'rt:T', cast('2026-12-01 08:00:00' as binary), timestamp_ntz'2026-12-01 00:00:01'),
        ('V00000001_20261201080000', 'rt:LAT', X'FFFE', timestamp_ntz'2026-12-01 00:00:01'),
        ('V00000001_20261201080000', 'rt:LON', cast('113.5' as binary), timestamp_ntz'2026-12-01 00:00:01')
        as t(row_key, column, value, cell_ts)""")
    fix = cleaning.gps_fixes_from_cells(cells).first()
    assert fix.lat is None and fix.lon == 113.5
    gates = spark.createDataFrame(
        [("g1", "2026-12-01 08:00:00", "Line 1", "261001", "Silent", None, None, "ok"),
         ("g2", "2026-12-01 08:00:00", "Line 1", "261002", "Busy", 3, 1, "ok")],
        "device_id string, slot_time string, line_name string, station_code string, "
        "station_name string, entries long, exits long, status string")
    lines = spark.createDataFrame([], "feed string, fields array<string>")
    share = {r.station_name: r.share for r in network.station_peak_hours(gates, lines).collect()}
    assert share == {"Silent": None, "Busy": 1.0}
