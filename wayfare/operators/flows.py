"""Ridership counts, profiles, holiday comparisons and forecasts from taps.

Taps are filtered and projected before the single deduplication shuffle on
``tap_id``; station codes are checked with a broadcast semi join against
the fixed code list, so the fact side is not shuffled for it. Forecast
forms compute one per-(station, slot, day) count table and pivot the days
with conditional aggregates, instead of joining one frame per day.
"""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.text import (drop_copies, METRO_IN, METRO_OUT, is_metro_entry,
                                    is_metro_exit, normalize_kind,
                                    station_code_of)
from wayfare.functions.times import (date_lit, floor_to_slot, parse_tap_time,
                                     second_of_day, text_day_range, text_days,
                                     time_of_day)
from wayfare.operators.cleaning import with_listed_station

ENTRY_KINDS = (METRO_IN, "21")
EXIT_KINDS = (METRO_OUT, "22")
METRO_KINDS = ENTRY_KINDS + EXIT_KINDS

DIRECTION_KINDS = {"in": ENTRY_KINDS, "entries": ENTRY_KINDS,
                   "out": EXIT_KINDS, "exits": EXIT_KINDS,
                   "all": METRO_KINDS}

HOLIDAYS = ("2026-12-24", "2026-12-25", "2027-01-01")

# Numeric kind codes and the labels the ingested table stores instead.
KIND_LABELS = {"21": METRO_IN, "22": METRO_OUT}


def metro_taps(fare_taps: DataFrame, station_codes: DataFrame | None = None,
               kinds: Sequence[str] = METRO_KINDS, require_time: bool = True,
               min_hour: int | None = None, dedup: bool = True) -> DataFrame:
    """Metro taps of ``kinds``: ``tap_id, card_id, tap_time, kind,
    station_code, line``; time readable (unless ``require_time`` is off),
    optionally at or after ``min_hour``, station listed when a code list is
    given, one row per tap_id.

    ``fare_taps`` is either the raw export or the ingested tap table
    (:mod:`wayfare.operators.ingest`: typed, one row per tap_id, station code
    set only for listed stations). The ingested table needs no parsing and
    no deduplication shuffle, and its day partitions can be pruned.
    """
    if _is_ingested(fare_taps):
        labels = sorted({KIND_LABELS.get(k, k) for k in kinds})
        df = fare_taps.where(F.col("kind").isin(labels)).select(
            "tap_id", "card_id", "tap_time", "kind", "station_code", "line")
        if min_hour is not None:
            df = df.where(F.hour("tap_time") >= min_hour)
        if station_codes is not None:
            df = df.where(F.col("station_code").isNotNull())
        return df
    df = (fare_taps.where(F.col("kind").isin(list(kinds)))
          .select("tap_id", F.trim("card_id").alias("card_id"),
                  parse_tap_time("tap_time").alias("tap_time"),
                  normalize_kind("kind").alias("kind"),
                  station_code_of("terminal_id").alias("station_code"), "line"))
    if require_time:
        df = df.where(F.col("tap_time").isNotNull())
    if min_hour is not None:
        df = df.where(F.hour("tap_time") >= min_hour)
    if station_codes is not None:
        df = with_listed_station(df, station_codes)
    return df.transform(lambda d: drop_copies(d, ["tap_id"])) if dedup else df


def _is_ingested(fare_taps: DataFrame) -> bool:
    return dict(fare_taps.dtypes).get("tap_time") == "timestamp_ntz"


def on_tap_days(fare_taps: DataFrame, days=None, begin=None, end=None) -> DataFrame:
    """Keep taps of the given local dates (a list, or begin..end) before any
    parsing: by the ``day`` partition column of the ingested table, or by
    string ranges on the raw text time that Parquet can push down. A superset
    of the exact filter, which callers still apply after parsing."""
    if _is_ingested(fare_taps):
        if days is not None:
            return fare_taps.where(F.col("day").isin([date_lit(d) for d in days]))
        if begin is not None:
            fare_taps = fare_taps.where(F.col("day") >= date_lit(begin))
        return fare_taps if end is None else fare_taps.where(F.col("day") <= date_lit(end))
    if days is not None:
        return fare_taps.where(text_days("tap_time", days))
    return fare_taps.where(text_day_range("tap_time", begin, end, ("compact",)))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def station_io_counts(fare_taps: DataFrame, station_codes: DataFrame) -> DataFrame:
    """Entries and exits per listed station over the whole feed; tap time is
    not checked and stations with only other kinds get zeros."""
    taps = (with_listed_station(
        fare_taps.select("tap_id", "kind", station_code_of("terminal_id").alias("station_code")),
        station_codes).transform(lambda d: drop_copies(d, ["tap_id"])))
    return taps.groupBy("station_code").agg(
        _count_if(is_metro_entry("kind")).alias("entries"),
        _count_if(is_metro_exit("kind")).alias("exits"))


def daily_flow(fare_taps: DataFrame, station_codes: DataFrame) -> DataFrame:
    """Entries and exits per (day, station); days come from tap times."""
    taps = metro_taps(fare_taps, station_codes)
    return taps.groupBy(F.to_date("tap_time").alias("day"), "station_code").agg(
        _count_if(F.col("kind") == METRO_IN).alias("entries"),
        _count_if(F.col("kind") == METRO_OUT).alias("exits"))


def network_slot_flow(fare_taps: DataFrame, width: int = 15,
                      direction: str = "in") -> DataFrame:
    """Network-wide taps per slot of ``width`` minutes (5 or 15)."""
    taps = metro_taps(fare_taps, None, DIRECTION_KINDS[direction])
    return (taps.groupBy(floor_to_slot("tap_time", width).alias("slot_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def station_slot_flow(fare_taps: DataFrame, station_codes: DataFrame,
                      begin: str | None = None, end: str | None = None,
                      stations: Iterable[str] | None = None, width: int = 5) -> DataFrame:
    """Entries and exits per (station, direction, slot) for an inclusive
    date range, optionally for chosen stations."""
    if begin is not None or end is not None:
        fare_taps = on_tap_days(fare_taps, begin=begin, end=end)
    taps = metro_taps(fare_taps, station_codes)
    day = F.to_date("tap_time")
    if begin is not None:
        taps = taps.where(day >= date_lit(begin))
    if end is not None:
        taps = taps.where(day <= date_lit(end))
    if stations is not None:
        taps = taps.where(F.col("station_code").isin(list(stations)))
    direction = F.when(F.col("kind") == METRO_IN, "in").otherwise("out")
    return (taps.groupBy("station_code", direction.alias("direction"),
                         floor_to_slot("tap_time", width).alias("slot_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def _day_map(spark: SparkSession, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    rows = [(g, d) for g, days in groups.items() for d in days]
    return spark.createDataFrame(rows, "day_group string, day string").select(
        "day_group", F.col("day").cast("date").alias("day"))


def date_range(start: str, end: str) -> list[str]:
    import datetime as dt
    a, b = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(a + dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]


DEFAULT_DAY_GROUPS = {
    "eve": ["2026-12-24"],
    "christmas": ["2026-12-25"],
    "new_year": ["2027-01-01"],
    "ordinary": date_range("2026-12-14", "2026-12-18"),
}


def day_group_intensity(fare_taps: DataFrame,
                        groups: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Mean daily metro entries per group of days. The group calendar is a
    parameter-sized table and is broadcast against the daily counts."""
    groups = groups or DEFAULT_DAY_GROUPS
    fare_taps = on_tap_days(fare_taps, sorted({d for days in groups.values() for d in days}))
    daily = (metro_taps(fare_taps, None, ENTRY_KINDS)
             .groupBy(F.to_date("tap_time").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    cal = F.broadcast(_day_map(fare_taps.sparkSession, groups))
    return (daily.join(cal, "day").groupBy("day_group")
            .agg(F.count(F.lit(1)).alias("n_days"), F.avg("n").alias("mean_daily")))


def hourly_profile(fare_taps: DataFrame, dates: Sequence[str] | None = None) -> DataFrame:
    """Mean metro entries per hour of day over the days with taps in it."""
    if dates is not None:
        fare_taps = on_tap_days(fare_taps, dates)
    taps = metro_taps(fare_taps, None, ENTRY_KINDS)
    if dates is not None:
        taps = taps.where(F.to_date("tap_time").isin([date_lit(d) for d in dates]))
    per_day = taps.groupBy(F.to_date("tap_time").alias("day"),
                           F.hour("tap_time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("hour").agg(F.count(F.lit(1)).alias("n_days"), F.avg("n").alias("mean"))


def slot_profile(fare_taps: DataFrame, station_codes: DataFrame,
                 dates: Sequence[str] | None = None, width: int = 15) -> DataFrame:
    """Typical-day entries per (station, time of day): sum of daily counts
    integer-divided by the number of days with a count."""
    if dates is not None:
        fare_taps = on_tap_days(fare_taps, dates)
    taps = metro_taps(fare_taps, station_codes, ENTRY_KINDS)
    if dates is not None:
        taps = taps.where(F.to_date("tap_time").isin([date_lit(d) for d in dates]))
    per_day = taps.groupBy("station_code", F.to_date("tap_time").alias("day"),
                           time_of_day(floor_to_slot("tap_time", width)).alias("slot")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy("station_code", "slot")
            .agg(F.count(F.lit(1)).alias("days"), F.sum("n").alias("total"))
            .select("station_code", "slot", "days",
                    (F.col("total") / F.col("days")).cast("long").alias("mean")))


def tag_day_type(day: Column, holidays: Sequence[str] = HOLIDAYS) -> Column:
    """'holiday' for a listed date, else 'weekend' for Saturday or Sunday,
    else 'workday'."""
    return (F.when(day.isin([date_lit(h) for h in holidays]), "holiday")
            .when(F.dayofweek(day).isin(1, 7), "weekend").otherwise("workday"))


def flow_series(fare_taps: DataFrame, station_codes: DataFrame,
                dates: Sequence[str] | None = None, holidays: Sequence[str] = HOLIDAYS,
                start: str = "07:00:00", end: str = "23:00:00", width: int = 15) -> DataFrame:
    """Entries per station and 15-minute slot within service hours
    (after ``start``, at most ``end``), tagged with day type."""
    if dates is not None:
        fare_taps = on_tap_days(fare_taps, dates)
    taps = metro_taps(fare_taps, station_codes, ENTRY_KINDS)
    if dates is not None:
        taps = taps.where(F.to_date("tap_time").isin([date_lit(d) for d in dates]))

    def sod(text):
        h, m, s = (int(x) for x in text.split(":"))
        return h * 3600 + m * 60 + s

    sec = second_of_day("tap_time")
    taps = taps.where((sec > sod(start)) & (sec <= sod(end)))
    out = taps.groupBy("station_code", floor_to_slot("tap_time", width).alias("slot_start")) \
        .agg(F.count(F.lit(1)).alias("flow"))
    day = F.to_date("slot_start")
    return out.select("station_code", "slot_start", day.alias("day"),
                      tag_day_type(day, holidays).alias("day_type"), "flow")


# ---------------------------------------------------------------- holidays


def _daily_counts(fare_taps, station_codes, direction, days, min_hour, width=None,
                  network=False):
    """Counts per (station_code, day[, slot]) on the given days only; the
    days are also filtered on the raw text so the scan skips the rest."""
    fare_taps = on_tap_days(fare_taps, days)
    taps = metro_taps(fare_taps, station_codes, DIRECTION_KINDS[direction], min_hour=min_hour)
    taps = taps.where(F.to_date("tap_time").isin([date_lit(d) for d in days]))
    keys = [F.lit(None).cast("string").alias("station_code") if network else F.col("station_code"),
            F.to_date("tap_time").alias("day")]
    if width is not None:
        keys.append(time_of_day(floor_to_slot("tap_time", width)).alias("slot"))
    return taps.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _on(day: str, value="n") -> Column:
    return F.sum(F.when(F.col("day") == date_lit(day), F.col(value))).cast("long")


def holiday_station_comparison(fare_taps, station_codes, holiday="2026-12-25",
                               baseline=("2026-12-04", "2026-12-11", "2026-12-18"),
                               direction="out", min_hour=6) -> DataFrame:
    """Per station: holiday count against the mean over baseline days that
    have a count; stations seen on both only."""
    counts = _daily_counts(fare_taps, station_codes, direction, [holiday, *baseline], min_hour)
    is_base = F.col("day").isin([date_lit(d) for d in baseline])
    out = counts.groupBy("station_code").agg(
        _count_if(is_base).alias("baseline_days"),
        F.avg(F.when(is_base, F.col("n"))).alias("baseline_mean"),
        _on(holiday).alias("holiday_count"))
    return out.where((F.col("baseline_days") > 0) & F.col("holiday_count").isNotNull())


def holiday_slot_comparison(fare_taps, station_codes, holiday="2026-12-25",
                            baseline=("2026-12-04", "2026-12-11", "2026-12-18"),
                            direction="out", width=5, min_hour=6) -> DataFrame:
    """Per (station, time-of-day slot): holiday count against the mean over
    baseline days having a count; slots with both only."""
    counts = _daily_counts(fare_taps, station_codes, direction, [holiday, *baseline],
                           min_hour, width)
    is_base = F.col("day").isin([date_lit(d) for d in baseline])
    out = counts.groupBy("station_code", "slot").agg(
        _on(holiday).alias("holiday_count"),
        F.avg(F.when(is_base, F.col("n"))).alias("baseline_mean"))
    return out.where(F.col("holiday_count").isNotNull() & F.col("baseline_mean").isNotNull())


FORECAST_DAYS = dict(holiday="2026-12-25", old=("2026-12-04", "2026-12-11", "2026-12-18"),
                     new=("2026-12-28", "2027-01-04"))


def _slot_day_pivot(fare_taps, station_codes, days: Mapping[str, str], direction, width,
                    min_hour, network) -> DataFrame:
    """One column of counts per named day; only slots counted on all days."""
    counts = _daily_counts(fare_taps, station_codes, direction, list(days.values()), min_hour,
                           width, network)
    out = counts.groupBy("station_code", "slot").agg(
        *[_on(d).alias(name) for name, d in days.items()])
    return out.where(F.greatest(*[F.col(c).isNull() for c in days]) == F.lit(False))


def holiday_forecast(fare_taps, station_codes, holiday=FORECAST_DAYS["holiday"],
                     old=FORECAST_DAYS["old"], new=FORECAST_DAYS["new"], direction="out",
                     width=5, network=False, min_hour=6) -> DataFrame:
    """Holiday forecast per slot: (new_avg * last holiday) div old_avg with
    old_avg = (o1+o2+o3) div 3 and new_avg = (n1+n2) div 2; a slot must be
    counted on all six days. 64-bit integer arithmetic in that order."""
    days = {"o1": old[0], "o2": old[1], "o3": old[2], "h": holiday, "n1": new[0], "n2": new[1]}
    p = _slot_day_pivot(fare_taps, station_codes, days, direction, width, min_hour, network)
    old_avg = F.expr("(o1 + o2 + o3) div 3")
    new_avg = F.expr("(n1 + n2) div 2")
    return p.select("station_code", "slot", old_avg.alias("old_avg"), new_avg.alias("new_avg"),
                    F.col("h").alias("holiday_count")) \
        .withColumn("forecast", F.expr("CASE WHEN old_avg = 0 THEN NULL "
                                       "ELSE (new_avg * holiday_count) div old_avg END"))


def holiday_forecast_pooled(fare_taps, station_codes, o1="2026-12-04", o2="2026-12-18",
                            holiday="2026-12-25", new="2026-12-28", direction="out",
                            width=5, min_hour=6) -> DataFrame:
    """((n * h) div (o1 + o2)) * 2 per slot counted on all four days."""
    days = {"o1": o1, "o2": o2, "h": holiday, "n": new}
    p = _slot_day_pivot(fare_taps, station_codes, days, direction, width, min_hour, False)
    return p.select("station_code", "slot", "o1", "o2", "h", "n",
                    F.expr("CASE WHEN o1 + o2 = 0 THEN NULL ELSE ((n * h) div (o1 + o2)) * 2 END")
                    .alias("forecast"))


def holiday_forecast_uplift(fare_taps, station_codes, holiday=FORECAST_DAYS["holiday"],
                            old=FORECAST_DAYS["old"], new=FORECAST_DAYS["new"],
                            direction="out", width=5, min_hour=6) -> DataFrame:
    """(((3h) div (o1+o2+o3)) * (n1+n2)) div 2 per slot counted on all six
    days; the uplift truncates first."""
    days = {"o1": old[0], "o2": old[1], "o3": old[2], "h": holiday, "n1": new[0], "n2": new[1]}
    p = _slot_day_pivot(fare_taps, station_codes, days, direction, width, min_hour, False)
    return p.select("station_code", "slot", "o1", "o2", "o3", "h", "n1", "n2",
                    F.expr("CASE WHEN o1 + o2 + o3 = 0 THEN NULL "
                           "ELSE (((3 * h) div (o1 + o2 + o3)) * (n1 + n2)) div 2 END")
                    .alias("forecast"))


def forecast_sheet(fare_taps, station_codes, holiday=FORECAST_DAYS["holiday"],
                   old=FORECAST_DAYS["old"], new=FORECAST_DAYS["new"], width=5,
                   min_hour=6) -> DataFrame:
    """Holiday counts, truncated baseline means and forecasts for entries
    and exits per (station, slot), from one count table of both directions.

    A slot is kept when, for both directions, the holiday and at least one
    baseline day have a count and all six forecast days have a count.
    """
    days = {"o1": old[0], "o2": old[1], "o3": old[2], "h": holiday, "n1": new[0], "n2": new[1]}
    fare_taps = on_tap_days(fare_taps, list(days.values()))
    taps = metro_taps(fare_taps, station_codes, METRO_KINDS, min_hour=min_hour)
    taps = taps.where(F.to_date("tap_time").isin([date_lit(d) for d in days.values()]))
    counts = taps.groupBy("station_code", F.to_date("tap_time").alias("day"),
                          time_of_day(floor_to_slot("tap_time", width)).alias("slot"),
                          "kind").agg(F.count(F.lit(1)).alias("n"))
    aggs = []
    for tag, kind in (("in", METRO_IN), ("out", METRO_OUT)):
        for name, d in days.items():
            aggs.append(F.sum(F.when((F.col("day") == date_lit(d)) & (F.col("kind") == kind),
                                     F.col("n"))).cast("long").alias(f"{name}_{tag}"))
    p = counts.groupBy("station_code", "slot").agg(*aggs)
    cols = [F.col(c) for c in p.columns if c not in ("station_code", "slot")]
    p = p.where(F.greatest(*[c.isNull() for c in cols]) == F.lit(False))
    sel = [F.col("station_code"), F.col("slot")]
    for tag in ("in", "out"):
        old_avg = F.expr(f"(o1_{tag} + o2_{tag} + o3_{tag}) div 3")
        new_avg = F.expr(f"(n1_{tag} + n2_{tag}) div 2")
        predict = F.expr(f"CASE WHEN (o1_{tag} + o2_{tag} + o3_{tag}) div 3 = 0 THEN NULL "
                         f"ELSE (((n1_{tag} + n2_{tag}) div 2) * h_{tag}) "
                         f"div ((o1_{tag} + o2_{tag} + o3_{tag}) div 3) END")
        # With all three baseline days present, the truncated baseline mean
        # equals the forecast's old average.
        sel += [F.col(f"h_{tag}").alias(f"{tag}_count"), old_avg.alias(f"normal_{tag}"),
                old_avg.alias(f"old_{tag}"), new_avg.alias(f"new_{tag}"),
                predict.alias(f"predict_{tag}")]
    return p.select(*sel).select(
        "station_code", "slot", "in_count", "normal_in", "out_count", "normal_out",
        "old_in", "new_in", "predict_in", "old_out", "new_out", "predict_out")


# ---------------------------------------------------------------- peaks


def peak_hours(slots: DataFrame, keys: Sequence[str], minute_col: str, flow_col: str,
               hour_minutes: int = 60, slot_minutes: int = 15) -> DataFrame:
    """Peak hour per group of a regular slot series.

    ``slots`` has one row per present slot with its start in minutes
    (``minute_col``) and ``flow_col``. For each present slot s the hour
    [s, s+60) is summed with a range frame, so missing slots count as zero;
    the peak is the largest hour (earliest on ties), its peak slot the
    busiest slot inside it (earliest on ties). Adds ``hour_start_min``,
    ``hour_flow``, ``peak_slot_min``, ``peak_slot_flow``, ``day_flow``.
    """
    keys = list(keys)
    frame = (Window.partitionBy(*keys).orderBy(minute_col)
             .rangeBetween(0, hour_minutes - slot_minutes))
    best_slot = F.max(F.struct(F.col(flow_col), -F.col(minute_col))).over(frame)
    ranked = slots.select(
        *keys, F.col(minute_col).alias("hour_start_min"),
        F.sum(flow_col).over(frame).alias("hour_flow"),
        best_slot.alias("bs"),
        F.sum(flow_col).over(Window.partitionBy(*keys)).alias("day_flow"))
    top = F.max_by(F.struct("hour_start_min", "hour_flow", "bs", "day_flow"),
                   F.struct(F.col("hour_flow"), -F.col("hour_start_min")))
    return (ranked.groupBy(*keys).agg(top.alias("t"))
            .select(*keys, "t.hour_start_min", F.col("t.hour_flow").cast("long").alias("hour_flow"),
                    (-F.col("t.bs.col2")).alias("peak_slot_min"),
                    F.col("t.bs").getField(flow_col).cast("long").alias("peak_slot_flow"),
                    F.col("t.day_flow").cast("long").alias("day_flow")))


def _hhmm(minutes: Column) -> Column:
    return F.format_string("%02d:%02d", (minutes / 60).cast("int"), (minutes % 60).cast("int"))


def network_peak_hours(fare_taps: DataFrame, service_start_hour: int = 6,
                       service_end_hour: int = 1, width: int = 15) -> DataFrame:
    """Network peak hour per service day (06:00 to 01:00 next morning; taps
    before 01:00 belong to the previous day's service)."""
    taps = metro_taps(fare_taps, None, METRO_KINDS)
    h = F.hour("tap_time")
    taps = taps.where((h >= service_start_hour) | (h < service_end_hour))
    service_day = F.when(h < service_end_hour, F.date_sub(F.to_date("tap_time"), 1)) \
        .otherwise(F.to_date("tap_time"))
    slots = (taps.groupBy(service_day.alias("day"),
                          floor_to_slot("tap_time", width).alias("slot_start"))
             .agg(F.count(F.lit(1)).alias("n")))
    midnight = F.col("day").cast("timestamp_ntz")
    slots = slots.withColumn("m", F.timestamp_diff("MINUTE", midnight, F.col("slot_start")))
    peaks = peak_hours(slots, ["day"], "m", "n", slot_minutes=width)
    return peaks.select(
        "day", F.timestamp_add("MINUTE", F.col("hour_start_min"), midnight).alias("hour_start"),
        "hour_flow", F.timestamp_add("MINUTE", F.col("peak_slot_min"), midnight).alias("peak_slot"),
        "peak_slot_flow", "day_flow",
        (F.col("hour_flow") / F.col("day_flow")).alias("share"))


def hhmm(minutes: Column) -> Column:
    return _hhmm(minutes)


def terminal_slot_flow(fare_taps: DataFrame, begin: str | None = None, end: str | None = None,
                       width: int = 5) -> DataFrame:
    """Taps per (terminal, kind, slot) for an inclusive date range: the
    per-device form of the slot flow."""
    df = (fare_taps.where(F.col("kind").isin(list(METRO_KINDS)))
          .select("tap_id", "terminal_id", normalize_kind("kind").alias("kind"),
                  parse_tap_time("tap_time").alias("tap_time"))
          .where(F.col("tap_time").isNotNull()))
    day = F.to_date("tap_time")
    if begin is not None:
        df = df.where(day >= date_lit(begin))
    if end is not None:
        df = df.where(day <= date_lit(end))
    df = drop_copies(df, ["tap_id"])
    return (df.groupBy("terminal_id", "kind", floor_to_slot("tap_time", width).alias("slot_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def station_entry_peak_hours(fare_taps: DataFrame, station_codes: DataFrame,
                             dates: Sequence[str] | None = None) -> DataFrame:
    """Each station's typical-day peak hour of metro entries: the
    15-minute entry profile (truncated mean over observed days) searched
    for its busiest hour, with the busiest slot and the hour's share."""
    profile = slot_profile(fare_taps, station_codes, dates)
    minutes = F.substring("slot", 1, 2).cast("int") * 60 + F.substring("slot", 4, 2).cast("int")
    p = peak_hours(profile.withColumn("m", minutes), ["station_code"], "m", "mean")
    return p.select("station_code", hhmm(F.col("hour_start_min")).alias("hour_start"),
                    "hour_flow", hhmm(F.col("peak_slot_min")).alias("peak_slot"),
                    "peak_slot_flow", "day_flow",
                    (F.col("hour_flow") / F.col("day_flow")).alias("share"))
