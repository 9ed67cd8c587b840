"""Per-card tap sequences: trips, legs, transfers and anchor candidates.

Neighbour lookups never partition by card alone: they run in short time
buckets that are linked by their outermost rows
(:mod:`wayfare.functions.sequence`), so a test card that holds a large share
of all taps is split into many window partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.sequence import attach_neighbour, attach_next_within, time_bucket
from wayfare.functions.text import (drop_copies, METRO_IN, METRO_OUT, blank_to_null, field, money,
                                    normalize_kind, station_code_of)
from wayfare.functions.times import (minutes_between, parse_local,
                                     parse_tap_time, seconds_between)
from wayfare.operators.cleaning import current_stations
from wayfare.operators.flows import ENTRY_KINDS, METRO_KINDS

THREE_HOURS = 10800


def _taps(fare_taps: DataFrame, kinds=None) -> DataFrame:
    df = fare_taps if kinds is None else fare_taps.where(F.col("kind").isin(list(kinds)))
    return (df.select("tap_id", F.trim("card_id").alias("card_id"),
                      parse_tap_time("tap_time").alias("ts"),
                      F.col("kind").alias("kind_raw"), normalize_kind("kind").alias("kind"),
                      station_code_of("terminal_id").alias("place"), "line", "terminal_id",
                      "station_name", "amount")
            .where(F.col("ts").isNotNull())
            .transform(lambda d: drop_copies(d, ["tap_id"])))


def metro_trips(fare_taps: DataFrame, max_seconds: int = THREE_HOURS, with_fare: bool = False) -> DataFrame:
    """An entry directly followed by an exit of the same card within
    ``max_seconds`` (inclusive) forms a trip; no day boundary. ``with_fare``
    adds the amount of the exit as ``fare``, 0 if it has none."""
    taps = _taps(fare_taps, METRO_KINDS)
    fare = [F.coalesce(money("nxt.amount"), F.lit(0).cast("decimal(12, 2)")).alias("fare")] if with_fare else []
    seq = attach_next_within(taps, ["card_id"], ["ts", "tap_id"], ["kind", "place"] + ["amount"] * with_fare,
                             "nxt", "ts", max_seconds)
    secs = seconds_between(F.col("ts"), F.col("nxt.ts"))
    return (seq.where((F.col("kind") == METRO_IN) & (F.col("nxt.kind") == METRO_OUT)
                      & (secs <= max_seconds))
            .select(F.col("tap_id").alias("in_tap_id"), "card_id", F.col("ts").alias("in_time"),
                    F.col("line").alias("in_line"), F.col("place").alias("in_station"),
                    F.col("nxt.ts").alias("out_time"), F.col("nxt.place").alias("out_station"),
                    secs.alias("seconds"), *fare))


def trip_signature_counts(trips: DataFrame) -> DataFrame:
    """Trips grouped by identical entry time, line, stations and exit time,
    as the first step toward finding travel companions."""
    return (trips.groupBy("in_time", "in_line", "in_station", "out_station", "out_time")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.count_distinct("card_id").alias("n_cards")))


def consecutive_legs(fare_taps: DataFrame, max_seconds: int = THREE_HOURS) -> DataFrame:
    """Every pair of consecutive same-day taps of a card at most
    ``max_seconds`` apart, whatever the kinds."""
    taps = _taps(fare_taps).where(F.col("kind_raw").isNotNull()) \
        .withColumn("day", F.to_date("ts"))
    seq = attach_next_within(taps, ["card_id", "day"], ["ts", "tap_id"], ["kind_raw", "place"],
                             "d", "ts", max_seconds)
    secs = seconds_between(F.col("ts"), F.col("d.ts"))
    return (seq.where(F.col("d").isNotNull() & (secs <= max_seconds))
            .select("card_id", F.col("tap_id").alias("o_tap_id"), F.col("ts").alias("o_time"),
                    F.col("kind_raw").alias("o_kind"), F.col("place").alias("o_place"),
                    F.col("d.tap_id").alias("d_tap_id"), F.col("d.ts").alias("d_time"),
                    F.col("d.kind_raw").alias("d_kind"), F.col("d.place").alias("d_place"),
                    secs.alias("seconds")))


# ---------------------------------------------------------------- boardings


def metro_boardings(fare_taps: DataFrame, station_codes: DataFrame) -> DataFrame:
    """Metro entries at listed stations as boardings with coordinates of
    the station's current listing."""
    stations = F.broadcast(current_stations(station_codes).select(
        F.col("station_code").alias("station_id"), "lat", "lon"))
    taps = _taps(fare_taps, ENTRY_KINDS).select(
        "card_id", "tap_id", "ts", F.col("place").alias("station_id"))
    return taps.join(stations, "station_id", "inner").select(
        "card_id", "tap_id", "ts", F.lit("metro").alias("mode"), "station_id", "lat", "lon")


def unify_boardings(metro: DataFrame, bus: DataFrame) -> DataFrame:
    """Metro boardings and matched bus boardings in one layout. Each side is
    already one row per tap_id and a tap has one kind, so the union needs no
    further deduplication."""
    b = bus.select("card_id", "tap_id", F.col("tap_time").alias("ts"), F.lit("bus").alias("mode"),
                   F.col("stop_id").alias("station_id"), "lat", "lon")
    return metro.unionByName(b)


def _with_previous(boardings: DataFrame) -> DataFrame:
    b = boardings.withColumn("day", F.to_date("ts"))
    return attach_neighbour(b, ["card_id", "day"], ["ts", "tap_id"], ["station_id", "mode"],
                            "prev", "prev", bucket=time_bucket("ts"))


def anchor_candidates(boardings: DataFrame, min_gap: int = THREE_HOURS) -> DataFrame:
    """Home candidate: first boarding of each card-day. Work candidates:
    every boarding at least ``min_gap`` seconds after the previous boarding
    of the same card-day."""
    seq = _with_previous(boardings)
    gap = seconds_between(F.col("prev.ts"), F.col("ts"))
    cols = ["card_id", "day", "role", "tap_id", "ts", "mode", "station_id", "lat", "lon", "gap_s"]
    home = seq.where(F.col("prev").isNull()).withColumn("role", F.lit("home")) \
        .withColumn("gap_s", F.lit(None).cast("long"))
    work = seq.where(F.col("prev").isNotNull() & (gap >= min_gap)) \
        .withColumn("role", F.lit("work")).withColumn("gap_s", gap)
    return home.select(*cols).unionByName(work.select(*cols))


def long_gap_links(boardings: DataFrame, min_gap: int = THREE_HOURS) -> DataFrame:
    """Consecutive same-day boardings of a card at least ``min_gap`` apart,
    keeping both ends."""
    seq = _with_previous(boardings)
    gap = seconds_between(F.col("prev.ts"), F.col("ts"))
    return (seq.where(F.col("prev").isNotNull() & (gap >= min_gap))
            .select("card_id", "day", F.col("prev.tap_id").alias("from_tap_id"),
                    F.col("prev.ts").alias("from_time"), F.col("prev.station_id").alias("from_station"),
                    F.col("prev.mode").alias("from_mode"), F.col("tap_id").alias("to_tap_id"),
                    F.col("ts").alias("to_time"), F.col("station_id").alias("to_station"),
                    F.col("mode").alias("to_mode"), gap.alias("gap_s")))


# ---------------------------------------------------------------- transfers

TRANSFER_LIMIT_MINUTES = 40


def transfer_metro_taps(fare_taps: DataFrame, station_codes: DataFrame) -> DataFrame:
    """Metro taps with card, time, normalised kind and resolved station
    name (current listed name, else the gate's own trimmed name)."""
    taps = _taps(fare_taps, METRO_KINDS)
    names = F.broadcast(current_stations(station_codes).select(
        F.col("station_code").alias("__code"), F.col("station_name").alias("__name")))
    joined = taps.join(names, taps["place"] == names["__code"], "left")
    own = blank_to_null(F.trim("station_name"))
    station = F.coalesce(F.col("__name"), F.when(F.col("__code").isNull(), own))
    return joined.select("card_id", "ts", "kind", station.alias("station"), "tap_id", "line")


def bus_trip_events(trip_lines: DataFrame) -> DataFrame:
    """Bus trips from accepted export lines: card, boarding time (the
    trailing Z is a literal on local time), boarding stop and, on 17-field
    lines, alighting stop."""
    f = F.col("fields")
    return trip_lines.select(
        F.trim(field(f, 0)).alias("card_id"),
        parse_local(field(f, 5), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("ts"),
        field(f, 7).alias("board_stop"),
        F.when(F.col("n_fields") == 17, field(f, 13)).alias("alight_stop"),
        field(f, 1).alias("route"), "file_name", "line_no")


def _events(metro: DataFrame, trips: DataFrame) -> DataFrame:
    """Both transfer directions' event streams in one frame, keyed by
    direction: exits and trips for metro-to-bus, trips and entries for
    bus-to-metro (a trip belongs to both)."""
    m = metro.where(F.col("kind").isin(METRO_OUT, METRO_IN)).select(
        F.when(F.col("kind") == METRO_OUT, "metro_to_bus").otherwise("bus_to_metro")
        .alias("direction"),
        "card_id", "ts", F.lit(0).alias("src"), F.col("tap_id").alias("ord_id"),
        F.lit("").alias("ord_file"), F.col("station").alias("board"),
        F.col("station").alias("alight"),
        (F.col("line") if "line" in metro.columns else F.lit(None).cast("string")).alias("via"))
    t = trips.select(
        F.explode(F.array(F.lit("metro_to_bus"), F.lit("bus_to_metro"))).alias("direction"),
        "card_id", "ts", F.lit(1).alias("src"), F.col("line_no").alias("ord_id"),
        F.col("file_name").alias("ord_file"), F.col("board_stop").alias("board"),
        F.col("alight_stop").alias("alight"),
        (F.col("route") if "route" in trips.columns else F.lit(None).cast("string")).alias("via"))
    return m.unionByName(t).withColumn("day", F.to_date("ts"))


def transfer_pairs(metro: DataFrame, trips: DataFrame,
                   limit_minutes: int = TRANSFER_LIMIT_MINUTES,
                   with_lines: bool = False) -> DataFrame:
    """Metro-to-bus and bus-to-metro transfers of the same card and day.

    Each direction looks only at its two event types (exits and trips, or
    trips and entries), so an unrelated tap in between does not break a
    pair. At equal times metro taps come before trips. Both directions run
    in one sequence pass keyed by direction.
    """
    order = ["ts", "src", "ord_id", "ord_file"]
    ev = _events(metro, trips)
    # gap_min <= limit means under (limit + 1) whole minutes.
    seq = attach_next_within(ev, ["direction", "card_id", "day"], order,
                             ["board", "alight", "via"], "nx", "ts", (limit_minutes + 1) * 60 - 1)
    gap = minutes_between(F.col("ts"), F.col("nx.ts"))
    m2b = F.col("direction") == "metro_to_bus"
    first_src = F.when(m2b, F.lit(0)).otherwise(F.lit(1))
    from_station = F.when(m2b, F.col("board")).otherwise(F.col("alight"))
    cols = ["direction", "card_id", F.col("ts").alias("from_time"),
            from_station.alias("from_station"), F.col("nx.ts").alias("to_time"),
            F.col("nx.board").alias("to_station"), gap.alias("gap_min")]
    if with_lines:
        cols += [F.col("via").alias("from_line"), F.col("nx.via").alias("to_line")]
    return (seq.where((F.col("src") == first_src) & (F.col("nx.src") == 1 - first_src)
                      & (gap <= limit_minutes)).select(*cols))


def transfer_counts_by_line(pairs: DataFrame) -> DataFrame:
    """Transfers per direction, day, metro line and bus route, from pairs
    made with ``with_lines=True``."""
    m2b = F.col("direction") == "metro_to_bus"
    metro_line = F.when(m2b, F.col("from_line")).otherwise(F.col("to_line"))
    bus_route = F.when(m2b, F.col("to_line")).otherwise(F.col("from_line"))
    return (pairs.groupBy("direction", F.to_date("from_time").alias("day"),
                          metro_line.alias("metro_line"), bus_route.alias("bus_route"))
            .agg(F.count(F.lit(1)).alias("n")))


def transfers_by_station(pairs: DataFrame) -> DataFrame:
    """Transfers per direction and metro station, plus a total per direction."""
    station = F.when(F.col("direction") == "metro_to_bus", F.col("from_station")) \
        .otherwise(F.col("to_station"))
    rolled = (pairs.select("direction", station.alias("metro_station"))
              .rollup("direction", "metro_station")
              .agg(F.count(F.lit(1)).alias("n"), F.grouping("metro_station").alias("g"),
                   F.grouping("direction").alias("gd")))
    return (rolled.where(F.col("gd") == 0)
            .select("direction", "metro_station", (F.col("g") == 1).alias("is_total"), "n"))


def transfers_by_hour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("direction", F.hour("from_time").alias("hour")) \
        .agg(F.count(F.lit(1)).alias("n"))


def transfer_matrix(pairs: DataFrame) -> DataFrame:
    """Transfers between first and second station per direction; bus-to-metro
    pairs without an alighting stop are left out here."""
    keep = ~((F.col("direction") == "bus_to_metro")
             & (F.col("from_station").isNull() | (F.col("from_station") == "")))
    return pairs.where(keep).groupBy("direction", "from_station", "to_station") \
        .agg(F.count(F.lit(1)).alias("n"))


def first_boardings(boardings: DataFrame) -> DataFrame:
    """Each card's earliest boarding per day (ties by tap_id): the home
    candidate sample on its own. A minimum over (ts, tap_id) per card-day,
    combined map-side, so a very active card is reduced before the shuffle."""
    first = F.min(F.struct("ts", "tap_id", *[c for c in boardings.columns
                                              if c not in ("card_id", "ts", "tap_id")]))
    return (boardings.groupBy("card_id", F.to_date("ts").alias("day"))
            .agg(first.alias("f")).select("card_id", "day", "f.*"))


def long_gap_boardings(boardings: DataFrame, min_gap: int = THREE_HOURS) -> DataFrame:
    """Work candidates only: boardings at least ``min_gap`` after the
    previous boarding of the same card-day, with the gap."""
    return anchor_candidates(boardings, min_gap).where(F.col("role") == "work")


def od_matrix(trips: DataFrame) -> DataFrame:
    """Metro origin-destination matrix: trips and distinct cards per entry
    date and (entry station, exit station), with the mean trip time."""
    return (trips.groupBy(F.to_date("in_time").alias("day"), "in_station", "out_station")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_distinct("card_id").alias("cards"),
                 F.avg("seconds").alias("mean_seconds")))
