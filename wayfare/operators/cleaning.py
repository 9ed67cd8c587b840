"""Cleaning, typing and validation of the raw feeds.

Each function takes raw DataFrames and returns a typed DataFrame. Filters
come before deduplication so that the shuffle carries only useful, narrow
rows; repeated export rows are identical copies, so deduplicating on the
record id keeps exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.text import (drop_copies, blank_to_null, count_fields, field,
                                    is_metro, normalize_kind, split_fields,
                                    station_code_of)
from wayfare.functions.times import (parse_alert_time, parse_device_time,
                                     parse_local, parse_tap_time, text_day_range)

# ---------------------------------------------------------------- alerts


def dedup_alerts(alerts: DataFrame) -> DataFrame:
    """One row per alert_id (repeated export rows are identical copies)."""
    return drop_copies(alerts, ["alert_id"])


def prepare_alerts(alerts: DataFrame, begin: str | None = None,
                   end: str | None = None) -> DataFrame:
    """Alerts with a readable time: ``alert_ts`` (local) and ``day``.

    Times come as ``yyyy-MM-dd HH:mm:ss`` or ``yyyy/MM/dd HH:mm:ss``; other
    rows drop. A repeated alert_id counts once. With ``begin``/``end`` only
    those days are kept, filtered on the raw text first so the scan skips
    other days and the deduplication shuffle carries only the period.
    """
    if begin is not None and end is not None:
        alerts = alerts.where(text_day_range("alert_time", begin, end))
    typed = (alerts
             .withColumn("alert_ts", parse_alert_time("alert_time"))
             .where(F.col("alert_ts").isNotNull())
             .withColumn("day", F.to_date("alert_ts")))
    return dedup_alerts(typed)


def clean_office_map(office_map: DataFrame) -> DataFrame:
    """Office-to-station pairs with station names as the alert feed writes
    them (``<name> Station``), one row per pair."""
    office = F.trim("office_name")
    station = F.trim("station_name")
    station = F.when(station.endswith(" Station"), station).otherwise(
        F.concat(station, F.lit(" Station")))
    return (office_map.select(office.alias("office_name"), station.alias("station_name"))
            .distinct())


def closing_flags(reviews: DataFrame) -> DataFrame:
    """Per alert_id, which kinds of valid review it has.

    A closing review is valid with a non-NULL tag other than false_alarm.
    Reducing reviews to one row of flags per alert first keeps a fan-out of
    several reviews from inflating any later count.
    """
    valid = F.col("is_valid") == 1
    closing = valid & F.col("tag").isNotNull() & (F.col("tag") != "false_alarm")
    return (reviews.groupBy("alert_id").agg(
        F.max(closing).alias("closed"),
        F.max(valid & (F.col("tag") == "platform_closed")).alias("platform_closed"),
        F.max(valid & (F.col("tag") == "false_alarm")).alias("false_alarm")))


# ---------------------------------------------------------------- fare taps


def typed_taps(fare_taps: DataFrame) -> DataFrame:
    """Fare taps with typed time, trimmed card, normalised kind and the
    station code part of the terminal id. Nothing is filtered here."""
    return fare_taps.select(
        "tap_id",
        F.trim("card_id").alias("card_id"),
        parse_tap_time("tap_time").alias("tap_time"),
        F.col("kind").alias("kind_raw"),
        normalize_kind("kind").alias("kind"),
        "terminal_id",
        station_code_of("terminal_id").alias("station_code"),
        "line", "station_name", "device", "amount", "balance", "export_day")


def usable_taps(fare_taps: DataFrame, kinds=None, dedup: bool = True) -> DataFrame:
    """Typed taps with a readable time and non-empty card, optionally
    restricted to raw ``kinds``; a repeated tap_id counts once."""
    df = fare_taps
    if kinds is not None:
        df = df.where(F.col("kind").isin(list(kinds)))
    df = typed_taps(df).where(F.col("tap_time").isNotNull() & (F.col("card_id") != ""))
    return df.transform(lambda d: drop_copies(d, ["tap_id"])) if dedup else df


def current_stations(station_codes: DataFrame) -> DataFrame:
    """One row per station code with its current name and place: the row
    with the highest list_no (a renamed station is listed again later)."""
    latest = F.max_by(F.struct("station_name", "line_code", "line_name", "lat", "lon"),
                      F.col("list_no"))
    return (station_codes.groupBy("station_code").agg(latest.alias("s"))
            .select("station_code", "s.*"))


def with_listed_station(taps: DataFrame, station_codes: DataFrame,
                        code_col: str = "station_code") -> DataFrame:
    """Keep taps whose station code is in the code list.

    The code list is a fixed dimension of the network (one row per station)
    so it is broadcast; the fact side is never shuffled for this join.
    """
    codes = F.broadcast(current_stations(station_codes)
                        .select(F.col("station_code").alias("__code")))
    return taps.join(codes, taps[code_col] == codes["__code"], "left_semi")


def resolve_station_names(fare_taps: DataFrame, station_codes: DataFrame) -> DataFrame:
    """Station code and current station name of every metro tap.

    The name comes from the code list when the code is listed, otherwise it
    falls back to the name the gate reported (trimmed, NULL when empty).
    """
    metro = (fare_taps.where(is_metro("kind"))
             .select("tap_id", station_code_of("terminal_id").alias("station_code"),
                     "station_name")
             .transform(lambda d: drop_copies(d, ["tap_id"])))
    stations = F.broadcast(current_stations(station_codes).select(
        F.col("station_code").alias("__code"), F.col("station_name").alias("__name")))
    joined = metro.join(stations, metro["station_code"] == stations["__code"], "left")
    own = blank_to_null(F.trim("station_name"))
    return joined.select(
        "tap_id", "station_code",
        F.coalesce(F.col("__name"), F.when(F.col("__code").isNull(), own)).alias("station_name"),
        F.col("__code").isNotNull().alias("resolved"))


def clean_metro_taps(fare_taps: DataFrame, station_codes: DataFrame) -> DataFrame:
    """Distinct metro taps (card, time, entry or exit, resolved station).

    Repeated rows and gate double-reads collapse because the result is
    distinct on its four columns.
    """
    stations = F.broadcast(current_stations(station_codes).select(
        F.col("station_code").alias("__code"), F.col("station_name").alias("__name")))
    taps = (fare_taps.where(is_metro("kind") & (F.length("terminal_id") > 6))
            .select(F.trim("card_id").alias("card_id"),
                    parse_tap_time("tap_time").alias("tap_time"),
                    normalize_kind("kind").alias("kind"),
                    station_code_of("terminal_id").alias("station_code"),
                    blank_to_null(F.trim("station_name")).alias("own_name"))
            .where(F.col("tap_time").isNotNull() & (F.col("card_id") != "")))
    joined = taps.join(stations, taps["station_code"] == stations["__code"], "left")
    name = F.coalesce(F.col("__name"), F.when(F.col("__code").isNull(), F.col("own_name")))
    return (joined.select("card_id", "tap_time", "kind", name.alias("station_name"))
            .where(F.col("station_name").isNotNull())
            .distinct())


# ---------------------------------------------------------------- raw lines


def _parses(text, fmt: str):
    return parse_local(text, fmt).isNotNull()


def validate_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Check every raw export line against its feed's width and field rules.

    Returns the input columns plus ``fields`` (all split fields),
    ``n_fields`` (after dropping trailing empty fields), ``ok`` and
    ``reason`` (NULL when ok, else the first failed check).
    """
    f = F.col("fields")
    n = F.col("n_fields")
    checks = {
        "bus_trips": [
            (n >= 9, "fewer than 9 fields"),
            (_parses(field(f, 5), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"), "bad boarding time"),
        ],
        "interchange": [
            (n >= 15, "fewer than 15 fields"),
            (F.try_to_date(field(f, 0), "yyyy/MM/dd").isNotNull(), "bad day"),
        ],
        "settlement": [
            (n == 7, "not 7 fields"),
            ((field(f, 2)).try_cast("decimal(38,10)").isNotNull(), "flow not a decimal"),
            ((field(f, 4)).try_cast("int").between(0, 84), "slot index not 0-84"),
            (F.try_to_date(field(f, 6), "dd/MM/yyyy").isNotNull(), "bad date"),
        ],
        "registry": [
            (n == 2, "not 2 fields"),
            ((field(f, 0)).try_cast("bigint").isNotNull(), "id not an integer"),
            (_parses(field(f, 1), "yyyy-MM-dd HH:mm:ss"), "bad create time"),
        ],
    }
    reason = F.lit("unknown feed")
    for feed, rules in checks.items():
        first_failure = None
        for cond, text in reversed(rules):
            first_failure = F.when(~F.coalesce(cond, F.lit(False)), F.lit(text)).otherwise(
                first_failure if first_failure is not None else F.lit(None).cast("string"))
        reason = F.when(F.col("feed") == feed, first_failure).otherwise(reason)
    return (feed_lines
            .withColumn("fields", split_fields("line"))
            .withColumn("n_fields", count_fields("line"))
            .withColumn("reason", reason)
            .withColumn("ok", F.col("reason").isNull()))


def accepted_lines(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed that pass validation, with their split fields."""
    return (validate_feed_lines(feed_lines.where(F.col("feed") == feed))
            .where("ok").drop("reason", "ok"))


def field_count_profile(feed_lines: DataFrame) -> DataFrame:
    """Histogram of record widths per raw feed."""
    return (feed_lines.groupBy("feed", count_fields("line").alias("n_fields"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


# ---------------------------------------------------------------- device feed


def normalize_event_times(telemetry: DataFrame, formats=None) -> DataFrame:
    """Type the device feed's event and receive times; ``bad_time`` flags
    rows whose event time cannot be read. Placeholder 1970 times are
    failures, never values. ``formats`` replaces the default list of
    accepted formats (tried in order)."""
    if formats is None:
        event, received = parse_device_time("event_time"), parse_device_time("receive_time")
    else:
        earliest = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
        e, r = parse_local("event_time", *formats), parse_local("receive_time", *formats)
        event, received = F.when(e >= earliest, e), F.when(r >= earliest, r)
    return (telemetry.withColumn("event_ts", event).withColumn("received_ts", received)
            .withColumn("bad_time", F.col("event_ts").isNull()))


# ---------------------------------------------------------------- GPS cells


def gps_fixes_from_cells(cells: DataFrame) -> DataFrame:
    """Pivot wide-column GPS cells into one typed fix per row key; rows
    without a readable time are no fixes."""
    return latest_cells(cells).where(F.col("fix_time").isNotNull())


def latest_cells(cells: DataFrame) -> DataFrame:
    """One typed row per row key from its current cells, complete or not.

    For each qualifier the latest version (largest cell_ts) wins. A single
    aggregation by row key does the pivot, so cells shuffle once. Bytes that
    are not UTF-8 are an unreadable value (NULL).
    """
    def latest(qualifier: str):
        is_q = F.col("column") == qualifier
        return F.max_by(F.when(is_q, F.col("value")), F.when(is_q, F.col("cell_ts")))

    pivot = cells.groupBy("row_key").agg(
        latest("rt:T").alias("t"), latest("rt:LAT").alias("lat_text"),
        latest("rt:LON").alias("lon_text"), latest("rt:SPD").alias("spd_text"))
    pivot = pivot.select("row_key", *(F.try_validate_utf8(F.col(c).cast("string")).alias(c)
                                      for c in ("t", "lat_text", "lon_text", "spd_text")))
    return (pivot.select(
        "row_key",
        F.substring("row_key", 1, 9).alias("vehicle_id"),
        parse_local("t", "yyyy-MM-dd HH:mm:ss").alias("fix_time"),
        (F.trim("lat_text")).try_cast("double").alias("lat"),
        (F.trim("lon_text")).try_cast("double").alias("lon"),
        (F.trim("spd_text")).try_cast("int").alias("speed")))


# ---------------------------------------------------------------- selections


def select_period(df: DataFrame, ts_col: str, begin: str | None = None, end: str | None = None,
                  dates=None, as_of: str | None = None, offsets: tuple[int, int] | None = None
                  ) -> DataFrame:
    """Rows whose local date is in an inclusive range, in a list of dates,
    or within day ``offsets`` (inclusive, e.g. (-40, -11)) of an explicit
    ``as_of`` date. Filters on a date column reach the scan when ``ts_col``
    is a stored date."""
    from wayfare.functions.times import date_lit
    day = F.to_date(ts_col)
    if begin is not None:
        df = df.where(day >= date_lit(begin))
    if end is not None:
        df = df.where(day <= date_lit(end))
    if dates is not None:
        df = df.where(day.isin([date_lit(d) for d in dates]))
    if as_of is not None and offsets is not None:
        lo, hi = offsets
        df = df.where(day.between(F.date_add(date_lit(as_of), lo), F.date_add(date_lit(as_of), hi)))
    return df


def select_service_hours(df: DataFrame, ts_col: str, form: str = "day") -> DataFrame:
    """Service-hour filters used by the ridership jobs:

    * ``"day"``: after 07:00:00 and at most 23:00:00;
    * ``"from_six"``: hour 6 or later;
    * ``"overnight"``: hour 6 or later, or before 01:00 (service past midnight).
    """
    from wayfare.functions.times import second_of_day
    h = F.hour(ts_col)
    if form == "day":
        sec = second_of_day(ts_col)
        return df.where((sec > 7 * 3600) & (sec <= 23 * 3600))
    if form == "from_six":
        return df.where(h >= 6)
    if form == "overnight":
        return df.where((h >= 6) | (h < 1))
    raise ValueError(f"unknown service-hour form {form!r}")


def tag_week_part(df: DataFrame, day_col: str, calendar: DataFrame | None = None,
                  keep: str | None = None) -> DataFrame:
    """Add ``week_part``: 'monday', 'sunday' or 'workday' (Saturday counts
    as a workday in this scheme), and optionally keep one part within a
    calendar allow-list of dates (a small table with a ``day`` column,
    broadcast)."""
    dow = F.dayofweek(day_col)
    out = df.withColumn("week_part", F.when(dow == 2, "monday").when(dow == 1, "sunday")
                        .otherwise("workday"))
    if keep is not None:
        out = out.where(F.col("week_part") == keep)
    if calendar is not None:
        out = out.join(F.broadcast(calendar.select(F.col("day").alias("__d"))),
                       F.col(day_col) == F.col("__d"), "left_semi")
    return out


def validate_records(lines: DataFrame, sep: str = ",", exact: tuple[int, ...] | None = None,
                     minimum: int | None = None, header_contains: str | None = None,
                     line_col: str = "line") -> DataFrame:
    """Width check of raw delimited records: adds ``fields``, ``n_fields``,
    ``ok`` and ``reason`` (header line, wrong width), so rejects stay a table
    (e.g. alerts 26 fields, reviews 14, taps 9 or 10, gate counts at least 7)."""
    n = count_fields(line_col, sep)
    reason = F.lit(None).cast("string")
    checks = []
    if header_contains is not None:
        checks.append((F.col(line_col).contains(header_contains), "header line"))
    if exact is not None:
        checks.append((~n.isin(list(exact)), f"width not in {list(exact)}"))
    if minimum is not None:
        checks.append((n < minimum, f"fewer than {minimum} fields"))
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return (lines.withColumn("fields", split_fields(line_col, sep)).withColumn("n_fields", n)
            .withColumn("reason", reason).withColumn("ok", F.col("reason").isNull()))


# Time format of the second city's gate feed, e.g. ``DEC 11 2018 12:12:21:000AM``.
GATE_FEED_TIME_FORMAT = "MMM d yyyy h:mm:ss:SSSa"
