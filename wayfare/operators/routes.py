"""Shortest routes through the metro network, and what trips put on them.

The network is small and does not grow with the taps, so its links go to
every task and each task finds the routes from some of the stations. Trips
are then joined with their route, and counted where they lie.
"""

from __future__ import annotations

import heapq
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.geo import EARTH_RADIUS_M, haversine
from wayfare.functions.times import floor_to_slot
from wayfare.operators.cleaning import current_stations

#: Stations of different lines this many metres apart are linked on foot.
CHANGE_METRES = 300
_ROUTES = "from_station string, to_station string, metres long, stations array<string>, reached array<long>"


def network_links(station_codes: DataFrame, change_metres: float = CHANGE_METRES) -> DataFrame:
    """Links both ways: ``a``, ``b``, whole ``metres`` and the ``line_code``
    they belong to, NULL for a change between lines."""
    stations = current_stations(station_codes).select("station_code", "line_code", "lat", "lon")
    # The code list has one row for each station.
    after = F.lead(F.struct("station_code", "lat", "lon")).over(Window.partitionBy("line_code").orderBy("station_code"))
    along = stations.withColumn("n", after).where("n is not null").select(
        F.col("station_code").alias("a"), F.col("n.station_code").alias("b"),
        haversine("lat", "lon", "n.lat", "n.lon", EARTH_RADIUS_M).alias("metres"), "line_code")
    # Only stations in the same or a neighbouring cell of a grid can be near enough.
    size = change_metres / 111_000
    cell = stations.withColumn("y", F.floor(F.col("lat") / size)).withColumn(
        "x", F.floor(F.col("lon") * F.cos(F.radians(F.round("lat"))) / size))
    around = F.sequence(F.lit(-1), F.lit(1))
    near = (cell.withColumn("dy", F.explode(around)).withColumn("dx", F.explode(around))
            .select(F.col("station_code").alias("b"), F.col("line_code").alias("other"), F.col("lat").alias("lat2"),
                    F.col("lon").alias("lon2"), (F.col("y") + F.col("dy")).alias("y"), (F.col("x") + F.col("dx")).alias("x")))
    metres = haversine("lat", "lon", "lat2", "lon2", EARTH_RADIUS_M)
    change = (cell.join(near, ["x", "y"]).where((F.col("line_code") != F.col("other")) & (metres <= change_metres))
              .select(F.col("station_code").alias("a"), "b", metres.alias("metres"), F.lit(None).cast("string").alias("line_code")))
    both = along.union(along.select("b", "a", "metres", "line_code")).union(change)
    return both.withColumn("metres", F.round("metres").cast("long"))


def shortest_routes(origin: str, links: dict[str, list[tuple[str, int]]], closed: tuple[str, ...] = ()):
    """Shortest route from ``origin`` to every station that it reaches, as
    (metres, stations); of equally short ones, the first in order. The link
    between the two ``closed`` stations is not used."""
    routes: dict[str, tuple[int, tuple[str, ...]]] = {}
    waiting = [(0, (origin,))]
    while waiting:
        metres, stations = heapq.heappop(waiting)
        here = stations[-1]
        if here in routes:
            continue
        routes[here] = metres, stations
        for there, length in links.get(here, ()):
            if there not in routes and {here, there} != set(closed):
                heapq.heappush(waiting, (metres + length, (*stations, there)))
    return routes


def links_by_station(links: DataFrame) -> dict[str, list[tuple[str, int]]]:
    """The links of the network, a few for each station, for use in tasks."""
    out: dict[str, list[tuple[str, int]]] = {}
    for r in links.select("a", "b", "metres").collect():
        out.setdefault(r.a, []).append((r.b, r.metres))
    return out


def station_routes(station_codes: DataFrame, links: DataFrame) -> DataFrame:
    """The shortest route between each two stations: ``from_station``,
    ``to_station``, ``metres``, its ``stations`` and the metres at which each
    is ``reached``. Pairs without a connection have no row."""
    graph = links_by_station(links)
    length = {(a, b): metres for a, some in graph.items() for b, metres in some}

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for origin in frame.station_code:
                for there, (metres, stations) in shortest_routes(origin, graph).items():
                    reached = [0]
                    for step in zip(stations, stations[1:]):
                        reached.append(reached[-1] + length[step])
                    if there != origin:
                        rows.append((origin, there, metres, list(stations), reached))
            yield pd.DataFrame(rows, columns=["from_station", "to_station", "metres", "stations", "reached"])

    return current_stations(station_codes).select("station_code").repartition("station_code").mapInPandas(find, _ROUTES)


def route_steps(routes: DataFrame, links: DataFrame) -> DataFrame:
    """Each route's ``steps`` in order: ``a``, ``b``, the metres at which it
    leaves ``a``, the step's ``length`` and its ``line_code``."""
    steps = F.posexplode(F.arrays_zip("stations", "reached"))
    rows = routes.select("from_station", "to_station", "metres", steps.alias("i", "s"))
    ahead = F.lead("s").over(Window.partitionBy("from_station", "to_station").orderBy("i"))
    rows = rows.withColumn("n", ahead).where("n is not null").select(
        "from_station", "to_station", "metres", "i", F.col("s.stations").alias("a"), F.col("n.stations").alias("b"),
        F.col("s.reached").alias("at"), (F.col("n.reached") - F.col("s.reached")).alias("length"))
    rows = rows.join(links.select("a", "b", "line_code"), ["a", "b"])
    return rows.groupBy("from_station", "to_station", "metres").agg(
        F.array_sort(F.collect_list(F.struct("i", "a", "b", "at", "length", "line_code"))).alias("steps"))


def section_loads(trips: DataFrame, steps: DataFrame, minutes: int = 15) -> DataFrame:
    """Trips on each section between neighbouring stations of a line, by the
    slot in which they leave its first station.

    A trip moves evenly along its route. Trips between stations without a
    connection, or within one station, are left out.
    """
    step = F.explode("steps").alias("s")
    passed = (trips.select("in_time", "seconds", F.col("in_station").alias("from_station"),
                           F.col("out_station").alias("to_station"))
              .join(F.broadcast(steps), ["from_station", "to_station"])
              .select("in_time", "seconds", "metres", step).where("s.line_code is not null"))
    waited = F.coalesce(F.expr("(seconds * s.at) div nullif(metres, 0)"), F.lit(0))
    slot = floor_to_slot(F.timestamp_add("SECOND", waited, F.col("in_time")), minutes)
    return (passed.groupBy(F.col("s.a").alias("from_code"), F.col("s.b").alias("to_code"), slot.alias("slot_start"))
            .agg(F.count(F.lit(1)).alias("load")))


def closure_impact(trips: DataFrame, routes: DataFrame, links: DataFrame) -> DataFrame:
    """What closing each section of a line does to the trips that use it.

    One row per section, ``station_a`` having the lower code: its ``trips``,
    those ``cut_off``, and the metres that detours add for all others
    together (``extra_m``) and at most (``longest_extra_m``).
    """
    graph = links_by_station(links)
    sections = links.where("line_code is not null and a < b").select(
        F.col("a").alias("station_a"), F.col("b").alias("station_b")).distinct()
    pairs = trips.groupBy(F.col("in_station").alias("from_station"), F.col("out_station").alias("to_station")).agg(
        F.count(F.lit(1)).alias("n"))
    steps = F.explode(F.transform(F.slice("stations", 2, F.size("stations") - 1), lambda b, i: F.struct(
        F.least(b, F.get("stations", i)).alias("station_a"), F.greatest(b, F.get("stations", i)).alias("station_b"))))
    used = (pairs.join(routes, ["from_station", "to_station"]).select("from_station", "to_station", "metres", "n", steps.alias("s"))
            .select("s.*", "from_station", "to_station", "metres", "n").join(F.broadcast(sections), ["station_a", "station_b"]))

    def detours(trips_from):
        extra = pd.Series(pd.NA, trips_from.index, "Int64")
        for (origin, a, b), some in trips_from.groupby(["from_station", "station_a", "station_b"]):
            left = shortest_routes(origin, graph, (a, b))
            extra[some.index] = [left[t][0] - m if t in left else pd.NA for t, m in zip(some.to_station, some.metres)]
        return trips_from[["station_a", "station_b", "n"]].assign(extra=extra)

    # A station has at most one row for each other station and section between
    # them. The rows are few, but each needs a search, so all cores take part.
    spread = used.repartition(used.sparkSession.sparkContext.defaultParallelism, "from_station")
    found = spread.groupBy("from_station").applyInPandas(detours, "station_a string, station_b string, n long, extra long")
    return sections.join(found, ["station_a", "station_b"], "left").groupBy("station_a", "station_b").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("trips"),
        F.coalesce(F.sum(F.when(F.col("extra").isNull(), F.col("n"))), F.lit(0)).alias("cut_off"),
        F.coalesce(F.sum(F.col("n") * F.col("extra")), F.lit(0)).alias("extra_m"),
        F.coalesce(F.max("extra"), F.lit(0)).alias("longest_extra_m"))


def fares_by_line(trips: DataFrame, steps: DataFrame) -> DataFrame:
    """Each day's fares divided among the lines that carried the passengers.

    ``trips`` have ``out_time`` and ``fare``. A fare is divided by the metres
    along each line, in whole cents towards zero; the rest goes to the line
    with the most metres, the lowest code on ties. It stays whole, under no
    line, if no metres were ridden along one.
    """
    lines = steps.select("from_station", "to_station", F.explode("steps").alias("s")).where("s.line_code is not null")
    lines = lines.groupBy("from_station", "to_station", F.col("s.line_code").alias("line_code")).agg(
        F.sum("s.length").alias("metres")).where("metres > 0")
    # The line with the most metres comes first.
    lines = lines.groupBy("from_station", "to_station").agg(
        F.sum("metres").alias("all"), F.array_sort(F.collect_list(F.struct((-F.col("metres")).alias("m"), "line_code"))).alias("by_line"))
    fares = (trips.select(F.to_date("out_time").alias("day"), F.col("in_station").alias("from_station"),
                          F.col("out_station").alias("to_station"), (F.col("fare") * 100).cast("long").alias("cents"))
             .join(F.broadcast(lines), ["from_station", "to_station"], "left"))
    # Whole cents towards zero; the first line also has what remains.
    cut = F.transform("by_line", lambda x: F.struct(
        x["line_code"].alias("line_code"), F.call_function("div", F.col("cents") * -x["m"], F.col("all")).alias("cents")))
    rest = F.col("cents") - F.aggregate("cut.cents", F.lit(0).cast("long"), lambda total, c: total + c)
    parts = F.transform("cut", lambda x, i: F.struct(
        x["line_code"].alias("line_code"), (x["cents"] + F.when(i == 0, rest).otherwise(0)).alias("cents")))
    whole = F.array(F.struct(F.lit(None).cast("string").alias("line_code"), F.col("cents").alias("cents")))
    revenue = (F.sum("p.cents").cast("decimal(24, 2)") / 100).cast("decimal(22, 2)")
    return (fares.withColumn("cut", cut).select("day", F.explode(F.coalesce(parts, whole)).alias("p"))
            .groupBy("day", "p.line_code").agg(F.count(F.lit(1)).alias("trips"), revenue.alias("revenue")))
