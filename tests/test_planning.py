"""Planning jobs against brute force, hand-worked cases and error bounds."""

from __future__ import annotations

import datetime as dt
import os
import random
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import as_multiset, data_dir
from wayfare.operators import planning, routes
from wayfare.operators.flows import date_range, flow_series, tag_day_type
from wayfare.plans import streams
from wayfare.sources.tables import read_table


def every_route(graph, origin, target):
    """All routes that visit no station twice, as (metres, stations)."""
    def go(stations, metres):
        if stations[-1] == target:
            yield metres, stations
            return
        for there, length in graph.get(stations[-1], ()):
            if there not in stations:
                yield from go((*stations, there), metres + length)
    return go((origin,), 0)


@pytest.mark.parametrize("seed", range(40))
def test_routes_equal_a_search_of_all_routes(seed):
    rng = random.Random(seed)
    names, graph = "abcdefg", {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if rng.random() < 0.5:
                metres = rng.choice([0, 0, 1, 1, 2])     # many ties and stations at one place
                graph.setdefault(a, []).append((b, metres))
                graph.setdefault(b, []).append((a, metres))
    for a in names:
        found = routes.shortest_routes(a, graph)
        for b in names:
            assert found.get(b) == min(every_route(graph, a, b), default=None)


@pytest.fixture(scope="module")
def small_network(spark):
    """Two lines that meet on foot: X1 - X2 - X3, and Y1 beside X3, - Y2."""
    rows = [("X1", "a", "X", "X", 30.0, 110.0, 1), ("X2", "b", "X", "X", 30.0, 110.01, 2), ("X3", "c", "X", "X", 30.0, 110.02, 3),
            ("Y1", "d", "Y", "Y", 30.0, 110.0201, 4), ("Y2", "e", "Y", "Y", 30.0, 110.04, 5), ("Z1", "f", "Z", "Z", 50.0, 110.0, 6)]
    return spark.createDataFrame(rows, "station_code string, station_name string, line_code string, line_name string, "
                                       "lat double, lon double, list_no int")


def trip(start, seconds, a, b, fare="2.00"):
    t = dt.datetime.fromisoformat(start)
    return t, t + dt.timedelta(seconds=seconds), seconds, a, b, fare


def test_loads_fares_and_closures_on_a_small_network(spark, small_network):
    links = routes.network_links(small_network)
    found = routes.station_routes(small_network, links)
    steps = routes.route_steps(found, links)
    metres = {(r.a, r.b): r.metres for r in links.collect()}
    assert set(metres) == {("X1", "X2"), ("X2", "X1"), ("X2", "X3"), ("X3", "X2"), ("X3", "Y1"), ("Y1", "X3"),
                           ("Y1", "Y2"), ("Y2", "Y1")}
    trips = [trip("2026-12-01 08:10:00", 1200, "X1", "Y2"), trip("2026-12-01 08:14:59", 60, "X2", "X1", "1.01"),
             trip("2026-12-01 09:00:00", 60, "X1", "X1", "0.50"), trip("2026-12-01 09:00:00", 60, "X1", "Z1", "0.25")]
    trips = spark.createDataFrame(trips, "in_time timestamp_ntz, out_time timestamp_ntz, seconds long, in_station string, "
                                         "out_station string, fare string").withColumn("fare", F.col("fare").cast("decimal(12,2)"))
    got = {(r.from_code, r.to_code): (r.slot_start.strftime("%H:%M"), r.load) for r in routes.section_loads(trips, steps).collect()}
    # Half of the way to Y2 is reached after ten minutes, at 08:20.
    assert got == {("X1", "X2"): ("08:00", 1), ("X2", "X3"): ("08:15", 1), ("Y1", "Y2"): ("08:15", 1), ("X2", "X1"): ("08:00", 1)}
    fares = {r.line_code: (r.trips, float(r.revenue)) for r in routes.fares_by_line(trips, steps).collect()}
    x, y = metres["X1", "X2"] + metres["X2", "X3"], metres["Y1", "Y2"]
    assert fares == {"X": (2, round(2.0 - int(200 * y / (x + y)) / 100 + 1.01, 2)), "Y": (1, int(200 * y / (x + y)) / 100),
                     None: (2, 0.75)}
    closed = {(r.station_a, r.station_b): tuple(r)[2:] for r in routes.closure_impact(trips, found, links).collect()}
    assert closed == {("X1", "X2"): (2, 2, 0, 0), ("X2", "X3"): (1, 1, 0, 0), ("Y1", "Y2"): (1, 1, 0, 0)}


def test_no_row_of_the_hourly_matrix_stands_for_few_cards(spark, small_network):
    start = dt.datetime(2026, 12, 1, 8)
    rows = [(start, f"card{i % 5}", "X1", "X2") for i in range(20)]             # five cards
    rows += [(start, f"card{i % 4}", "X2", "X1") for i in range(50)]            # four cards, many trips
    rows += [(start, "other", "X2", "X3")] * 9 + [(start + dt.timedelta(days=1), "later", "X2", "X3")]
    rows += [(start + dt.timedelta(hours=1), f"card{i % 4}", "X1", "X2") for i in range(8)]
    rows += [(start, f"c{i}", "X1", "unlisted") for i in range(9)]
    trips = spark.createDataFrame(rows, "in_time timestamp_ntz, card_id string, in_station string, out_station string")
    matrix = planning.hourly_od_matrix(trips, small_network)
    assert set(map(tuple, matrix.collect())) == {(8, "X1", "X2", 20), (8, None, None, 60)}
    assert matrix.columns == ["hour", "from_station", "to_station", "trips"]
    one_day = planning.hourly_od_matrix(trips, small_network, ["2026-12-01"], k=6)
    assert set(map(tuple, one_day.collect())) == {(8, None, None, 79)}


def test_station_types_are_near_the_best_split_in_any_order(spark):
    root = data_dir("sf0.01")
    profiles = planning.station_profiles(read_table(spark, root, "fare_taps"), read_table(spark, root, "station_codes"))
    rows = profiles.collect()
    points = np.array([r.profile for r in rows])
    rng = np.random.default_rng(1)
    best = np.inf
    for _ in range(300):
        means = points[rng.choice(len(points), 4, replace=False)]
        for _ in range(40):
            group = ((points[:, None] - means) ** 2).sum(2).argmin(1)
            means = np.array([points[group == g].mean(0) if (group == g).any() else means[g] for g in range(4)])
        best = min(best, ((points - means[group]) ** 2).sum())
    for seed in (1, 2):
        mixed = spark.createDataFrame(random.Random(seed).sample(rows, len(rows)), profiles.schema).repartition(5)
        got = {r.station_code: r for r in planning.station_types(mixed).collect()}
        assert len(got) == len(rows)
        assert sum(r.distance ** 2 for r in got.values()) <= 1.1 * best
        group = np.array([got[r.station_code].station_group for r in rows])
        means = {g: points[group == g].mean(0) for g in set(group)}
        for r, p, g in zip(rows, points, group):
            own = np.linalg.norm(p - means[g])
            assert own == pytest.approx(got[r.station_code].distance)
            assert all(np.linalg.norm(p - m) >= 0.99 * own for m in means.values())


def test_fewer_different_profiles_than_groups(spark):
    rows = [("a", 3, [1.0] + [0.0] * 47), ("b", 5, [1.0] + [0.0] * 47), ("c", 1, [0.0] * 47 + [1.0])]
    got = planning.station_types(spark.createDataFrame(rows, "station_code string, taps long, profile array<double>")).collect()
    group = {r.station_code: r.station_group for r in got}
    assert group["a"] == group["b"] != group["c"] and all(r.distance < 1e-9 for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_plain_mean_and_knows_no_later_tap(spark, scale):
    root, first = data_dir(scale), "2026-12-28"
    taps, codes = (read_table(spark, root, t) for t in ("fare_taps", "station_codes"))
    got = planning.station_flow_forecast(taps, codes).toPandas()
    assert len(got) == 120 * 7 * 64 and (got.forecast >= 0).all() and got.actual.sum() > 0
    series = flow_series(taps, codes).toPandas()
    series["slot"] = series.slot_start.dt.strftime("%H:%M")
    past = series[series.day < dt.date.fromisoformat(first)]
    days = spark.createDataFrame([(d,) for d in date_range("2026-12-01", "2027-01-03")], "d string").select(
        "d", tag_day_type(F.col("d").cast("date")).alias("t")).toPandas().set_index("d").t
    n = days[days.index < first].value_counts()
    mean = past.groupby(["station_code", "day_type", "slot"]).flow.sum()
    kinds = got.slot_start.dt.strftime("%Y-%m-%d").map(days)
    keys = zip(got.station_code, kinds, got.slot_start.dt.strftime("%H:%M"))
    plain = np.array([mean.get(k, 0) / n[k[1]] for k in keys])
    assert ((got.forecast - got.actual) ** 2).sum() < ((plain - got.actual) ** 2).sum()
    before = planning.station_flow_forecast(taps.where(F.col("tap_time") < "20261228"), codes).toPandas()
    both = got.merge(before, on=["station_code", "slot_start"])
    assert np.allclose(both.forecast_x, both.forecast_y, rtol=1e-12) and before.actual.sum() == 0


def arrival(run, stop, time, vehicle="v1"):
    return vehicle, run, "L", 1, stop, int(stop[1:]), 30.0, 110.0 + int(stop[1:]) / 100, dt.datetime.fromisoformat("2026-12-01 " + time)


def test_live_positions_in_any_batches_and_after_a_restart(spark, tmp_path):
    root = data_dir("sf0.001")
    cells = read_table(spark, root, "gps_cells")
    cells.orderBy(F.rand(7)).repartition(6).write.parquet(f"{tmp_path}/all")
    files = sorted(f for f in os.listdir(f"{tmp_path}/all") if f.endswith(".parquet"))
    os.mkdir(f"{tmp_path}/gps_cells.parquet")
    for some in (files[:2], files[2:]):
        for f in some:
            shutil.copy(f"{tmp_path}/all/{f}", f"{tmp_path}/gps_cells.parquet")
        got = streams.live_vehicle_positions(spark, str(tmp_path), f"{tmp_path}/table", f"{tmp_path}/checkpoint", 1)
    want = streams.live_vehicle_positions(spark, root)
    assert as_multiset(got.collect()) == as_multiset(want.collect()) and got.count() > 0
