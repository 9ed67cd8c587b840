"""Watch-list alert and review aggregations.

Inputs are alerts prepared by :func:`wayfare.operators.cleaning.prepare_alerts`
(typed ``alert_ts`` and ``day``, one row per alert_id). "Entities" always
means an exact count of distinct ``entity_id``.

Where a result needs several distinct counts, the alerts are first reduced
to one row per (group, entity) with conditional counts, and the group totals
are sums over those rows. That plan shuffles once, combines a very active
subject map-side, and avoids the row expansion of multiple ``DISTINCT``
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.cleaning import clean_office_map, closing_flags
from wayfare.functions.times import date_lit

DEFAULT_REPORT_DAY = "2027-01-03"
DEFAULT_CUMULATIVE_START = "2026-12-01"


def _period(df: DataFrame, report_day: str, start: str) -> DataFrame:
    return df.where(F.col("day").between(date_lit(start), date_lit(report_day)))


def _count_if(cond):
    return F.count_if(F.coalesce(cond, F.lit(False)))


def alert_totals(alerts: DataFrame, report_day: str = DEFAULT_REPORT_DAY,
                 start: str = DEFAULT_CUMULATIVE_START) -> DataFrame:
    """Alerts and entities on the report day and cumulatively, overall and
    urgent only; one row."""
    on_day = F.col("day") == date_lit(report_day)
    urgent = F.col("priority") == "urgent"
    per_entity = _period(alerts, report_day, start).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("cum"), _count_if(urgent).alias("cum_u"),
        _count_if(on_day).alias("day"), _count_if(on_day & urgent).alias("day_u"))

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    return per_entity.agg(
        total("day").alias("alerts"), _count_if(F.col("day") > 0).alias("entities"),
        total("day_u").alias("urgent_alerts"), _count_if(F.col("day_u") > 0).alias("urgent_entities"),
        total("cum").alias("cum_alerts"), F.count(F.lit(1)).alias("cum_entities"),
        total("cum_u").alias("cum_urgent_alerts"),
        _count_if(F.col("cum_u") > 0).alias("cum_urgent_entities"))


def alerts_by_day(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("day").agg(F.count(F.lit(1)).alias("alerts"),
                                     F.count_distinct("entity_id").alias("entities"))


def alerts_by_category_day(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("category", "day").agg(F.count(F.lit(1)).alias("n"))


def alert_entity_days(alerts: DataFrame) -> DataFrame:
    return alerts.select("entity_id", "category", "day")


def alerts_by_station(alerts: DataFrame, with_day: bool = True) -> DataFrame:
    keys = ["station_name", "day"] if with_day else ["station_name"]
    return alerts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def alerts_by_hour(alerts: DataFrame, with_day: bool = True) -> DataFrame:
    hour = F.hour("alert_ts").alias("hour")
    keys = [F.col("day"), hour] if with_day else [hour]
    return alerts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def alerts_by_category_priority(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("category", "priority").agg(F.count(F.lit(1)).alias("n"))


def station_entity_counts(alerts: DataFrame, priority: str | None = "urgent") -> DataFrame:
    if priority is not None:
        alerts = alerts.where(F.col("priority") == priority)
    return alerts.groupBy("station_name").agg(F.count_distinct("entity_id").alias("entities"))


def score_histogram(alerts: DataFrame, scale: int = 3) -> DataFrame:
    """Scores truncated toward zero to ``scale`` decimals, counted.

    Scores stay on the scale they are written in (0-1 or 0-100)."""
    score = (F.trim("score")).try_cast("decimal(38,18)")
    trunc = F.when(score >= 0, F.floor(score, F.lit(scale))).otherwise(F.ceil(score, F.lit(scale)))
    return (alerts.where(score.isNotNull())
            .groupBy(trunc.cast(f"decimal(12,{scale})").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def hourly_vs_cumulative(alerts: DataFrame, report_day: str = DEFAULT_REPORT_DAY,
                         start: str = DEFAULT_CUMULATIVE_START) -> DataFrame:
    """Per hour of day: alerts on the report day beside cumulative alerts."""
    return (_period(alerts, report_day, start)
            .groupBy(F.hour("alert_ts").alias("hour"))
            .agg(_count_if(F.col("day") == date_lit(report_day)).alias("day_alerts"),
                 F.count(F.lit(1)).alias("cum_alerts")))


def entity_station_sets(alerts: DataFrame, priority: str | None = "urgent") -> DataFrame:
    """Per (entity, priority): sorted distinct non-empty stations joined by
    ``;`` and the number of alerts. The station set is bounded by the
    network size and is built with partial aggregation."""
    if priority is not None:
        alerts = alerts.where(F.col("priority") == priority)
    station = F.when(F.col("station_name") != "", F.col("station_name"))
    return (alerts.groupBy("entity_id", "priority").agg(
        F.array_join(F.array_sort(F.collect_set(station)), ";").alias("stations"),
        F.count(F.lit(1)).alias("alerts")))


def entity_trails(alerts: DataFrame, category: str | None = None) -> DataFrame:
    """Per entity: its number of alerts and its time-ordered trail
    ``yyyy-MM-dd HH:mm:ss->station`` joined by ``;`` (ties by alert_id).

    The trail is assembled in two levels: each (entity, day) sorts and joins
    only its own alerts, then each entity joins its day pieces in day order.
    A very active subject is therefore sorted in many small pieces.
    """
    if category is not None:
        alerts = alerts.where(F.col("category") == category)
    item = F.concat(F.date_format("alert_ts", "yyyy-MM-dd HH:mm:ss"), F.lit("->"),
                    F.coalesce(F.col("station_name"), F.lit("")))
    daily = alerts.groupBy("entity_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("alert_ts", "alert_id", item.alias("item")))),
            lambda s: s["item"]), ";").alias("piece"))
    return daily.groupBy("entity_id").agg(
        F.sum("n").cast("long").alias("n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("day", "piece"))),
                                 lambda s: s["piece"]), ";").alias("trail"))


# ---------------------------------------------------------------- offices


def attribute_alerts(alerts: DataFrame, office_map: DataFrame) -> DataFrame:
    """Each alert once per office responsible for its station.

    The office map is a fixed dimension (one row per office and station) and
    is broadcast; alerts at unmapped or empty stations drop.
    """
    offices = F.broadcast(clean_office_map(office_map))
    return (alerts.join(offices, "station_name", "inner")
            .select("alert_id", "office_name", "day", "entity_id", "station_name",
                    "category", "priority", *[c for c in ("alert_ts", "channel", "device_class")
                                              if c in alerts.columns]))


def office_entity_summary(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("office_name", "entity_id").agg(
        F.count_distinct("station_name").alias("stations"),
        F.count(F.lit(1)).alias("alerts"))


def entity_office_spread(attributed: DataFrame) -> DataFrame:
    """Per entity: sorted distinct offices joined by ``;`` and their number.
    The office set is bounded by the number of offices."""
    return (attributed.groupBy("entity_id")
            .agg(F.array_sort(F.collect_set("office_name")).alias("o"))
            .select("entity_id", F.array_join("o", ";").alias("offices"),
                    F.size("o").cast("long").alias("n_offices")))


def period_vs_cumulative(alerts: DataFrame, key: str, report_day: str = DEFAULT_REPORT_DAY,
                         start: str = DEFAULT_CUMULATIVE_START,
                         active_only: bool = False) -> DataFrame:
    """Per ``key``: alerts and entities on the report day beside cumulative
    alerts and entities (days start..report_day). Groups idle on the report
    day keep zeros unless ``active_only``."""
    on_day = F.col("day") == date_lit(report_day)
    per_entity = _period(alerts, report_day, start).groupBy(key, "entity_id").agg(
        F.count(F.lit(1)).alias("cum"), _count_if(on_day).alias("d"))
    out = per_entity.groupBy(key).agg(
        F.sum("d").cast("long").alias("alerts"),
        _count_if(F.col("d") > 0).alias("entities"),
        F.sum("cum").cast("long").alias("cum_alerts"),
        F.count(F.lit(1)).alias("cum_entities"))
    if active_only:
        out = out.where(F.col("alerts") > 0)
    return out


def period_range_vs_cumulative(alerts: DataFrame, key: str, period_start: str,
                               report_day: str = DEFAULT_REPORT_DAY,
                               start: str = DEFAULT_CUMULATIVE_START,
                               active_only: bool = False) -> DataFrame:
    """As :func:`period_vs_cumulative` with a period of several days
    (``period_start`` through ``report_day``), such as a month to date."""
    in_period = F.col("day").between(date_lit(period_start), date_lit(report_day))
    per_entity = _period(alerts, report_day, start).groupBy(key, "entity_id").agg(
        F.count(F.lit(1)).alias("cum"), _count_if(in_period).alias("d"))
    out = per_entity.groupBy(key).agg(
        F.sum("d").cast("long").alias("alerts"),
        _count_if(F.col("d") > 0).alias("entities"),
        F.sum("cum").cast("long").alias("cum_alerts"),
        F.count(F.lit(1)).alias("cum_entities"))
    if active_only:
        out = out.where(F.col("alerts") > 0)
    return out


def channel_entity_counts(alerts: DataFrame, report_day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Distinct subjects on the report day by match channel; the scored
    channel is split into gate devices and the remainder (a difference of
    counts)."""
    scored = F.col("channel") == "scored"
    per_entity = (alerts.where(F.col("day") == date_lit(report_day))
                  .groupBy("entity_id").agg(
                      F.max(scored).alias("s"),
                      F.max(scored & (F.col("device_class") == "gate")).alias("g"),
                      F.max(F.col("channel") == "exact").alias("e")))
    return per_entity.agg(
        _count_if(F.col("s")).alias("scored_entities"),
        _count_if(F.col("g")).alias("scored_gate_entities"),
        (_count_if(F.col("s")) - _count_if(F.col("g"))).alias("scored_other"),
        _count_if(F.col("e")).alias("exact_entities"))


def false_alarm_counts(alerts: DataFrame, reviews: DataFrame,
                       report_day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Joined rows of the day's scored alerts with valid false-alarm
    reviews, at gate devices and at other known device classes."""
    day_alerts = alerts.where((F.col("day") == date_lit(report_day))
                              & (F.col("channel") == "scored")).select("alert_id", "device_class")
    fa = reviews.where((F.col("is_valid") == 1) & (F.col("tag") == "false_alarm")).select("alert_id")
    joined = day_alerts.join(fa, "alert_id")
    return joined.agg(_count_if(F.col("device_class") == "gate").alias("gate"),
                      _count_if(F.col("device_class") != "gate").alias("other"))


def alerts_with_review_flags(alerts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Alerts with ``closed``, ``platform_closed`` and ``false_alarm``
    flags (false when the alert has no such review)."""
    flags = closing_flags(reviews)
    out = alerts.join(flags, "alert_id", "left")
    for c in ("closed", "platform_closed", "false_alarm"):
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    return out


def closed_by_priority(alerts: DataFrame, reviews: DataFrame,
                       report_day: str = DEFAULT_REPORT_DAY, pending: bool = False) -> DataFrame:
    """Per priority, distinct subjects of the report day with at least one
    closed alert (or, with ``pending``, one alert without a closing review:
    false alarms stay pending)."""
    flagged = alerts_with_review_flags(alerts.where(F.col("day") == date_lit(report_day)), reviews)
    cond = ~F.col("closed") if pending else F.col("closed")
    return (flagged.where(cond).groupBy("priority")
            .agg(F.count_distinct("entity_id").alias("entities")))


def pending_by_priority(alerts: DataFrame, reviews: DataFrame,
                        report_day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    return closed_by_priority(alerts, reviews, report_day, pending=True)


def office_scorecard(attributed: DataFrame, reviews: DataFrame,
                     report_day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Per office on the report day: pending (distinct priority and entity),
    closed and platform-closed subjects; offices with any zero are left out."""
    flagged = alerts_with_review_flags(
        attributed.where(F.col("day") == date_lit(report_day)), reviews)
    per_entity = flagged.groupBy("office_name", "entity_id", "priority").agg(
        F.max(~F.col("closed")).alias("p"), F.max("closed").alias("c"),
        F.max("platform_closed").alias("pc"))
    per_office_entity = per_entity.groupBy("office_name", "entity_id").agg(
        _count_if(F.col("p")).alias("p"), F.max("c").alias("c"), F.max("pc").alias("pc"))
    out = per_office_entity.groupBy("office_name").agg(
        F.sum("p").cast("long").alias("pending"), _count_if(F.col("c")).alias("closed"),
        _count_if(F.col("pc")).alias("platform_closed"))
    return out.where((F.col("pending") > 0) & (F.col("closed") > 0) & (F.col("platform_closed") > 0))


def platform_closed_total(alerts: DataFrame, reviews: DataFrame, office_map: DataFrame,
                          report_day: str = DEFAULT_REPORT_DAY) -> DataFrame:
    """Distinct subjects of the report day closed through the platform at a
    station that has a responsible office; one row."""
    stations = F.broadcast(clean_office_map(office_map).select("station_name").distinct())
    day_alerts = (alerts.where(F.col("day") == date_lit(report_day))
                  .join(stations, "station_name", "left_semi"))
    platform = reviews.where((F.col("is_valid") == 1) & (F.col("tag") == "platform_closed")) \
        .select("alert_id")
    return (day_alerts.join(platform, "alert_id", "left_semi")
            .agg(F.count_distinct("entity_id").alias("entities")))


def time_to_close(alerts: DataFrame, reviews: DataFrame, registry: DataFrame) -> DataFrame:
    """Seconds from a subject's registry entry to each valid closing review.

    ``alerts`` are deduplicated alerts (time not checked); ``registry`` has
    ``registry_id`` and ``created`` (an id listed twice keeps its earliest).
    """
    from wayfare.functions.times import local_from_epoch, seconds_between
    closing = (reviews.where((F.col("is_valid") == 1) & (F.col("approval_type") == "closed"))
               .select("alert_id", local_from_epoch("updated_epoch").alias("review_time")))
    reg = registry.groupBy("registry_id").agg(F.min("created").alias("created"))
    # Distinct before the registry join: a very active subject has one
    # registry entry, so the join sees one row per closing time, not per alert.
    closed = (closing.join(alerts.where(F.col("registry_id").isNotNull())
                           .select("alert_id", "entity_id", "registry_id"), "alert_id")
              .select("entity_id", "review_time", "registry_id").distinct())
    return (closed.join(reg, "registry_id")
            .select("entity_id", "review_time", "registry_id",
                    F.to_date("review_time").alias("close_day"),
                    seconds_between("created", "review_time").alias("seconds")))


def entity_station_lists(alerts: DataFrame) -> DataFrame:
    """Per (entity, priority): every station of every alert in time order,
    repeats kept, joined by ';' (all priorities). Built per (entity, day)
    first, then per entity in day order, like :func:`entity_trails`."""
    station = F.coalesce(F.col("station_name"), F.lit(""))
    daily = alerts.groupBy("entity_id", "priority", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(F.transform(F.array_sort(F.collect_list(
            F.struct("alert_ts", "alert_id", station.alias("s")))), lambda x: x["s"]), ";")
        .alias("piece"))
    return daily.groupBy("entity_id", "priority").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("day", "piece"))),
                                 lambda x: x["piece"]), ";").alias("stations"),
        F.sum("n").cast("long").alias("alerts"))


def entity_timelines(alerts: DataFrame) -> DataFrame:
    """Per entity: alert count and ``time->station`` timeline; see
    :func:`entity_trails`."""
    return entity_trails(alerts)
