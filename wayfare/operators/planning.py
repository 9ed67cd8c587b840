"""Figures for planners: demand by hour, revenue, station types and forecasts."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.text import BUS_BOARD, METRO_IN, drop_copies, is_metro, money
from wayfare.functions.times import date_lit, parse_tap_time
from wayfare.operators.cleaning import current_stations, select_period, with_listed_station
from wayfare.operators.flows import HOLIDAYS, date_range, flow_series, metro_taps, on_tap_days, tag_day_type
from wayfare.session import cut_lineage


def hourly_od_matrix(trips: DataFrame, station_codes: DataFrame, dates: Sequence[str] | None = None,
                     k: int = 5) -> DataFrame:
    """Trips by hour of entry and station pair, without small groups.

    Pairs with fewer than ``k`` cards in an hour are added up in one row
    without stations, which itself needs ``k`` cards. No row tells about
    fewer than ``k`` cards, and none names a card or a number of cards.
    """
    trips = select_period(trips, "in_time", dates=dates)
    for station in ("in_station", "out_station"):
        trips = with_listed_station(trips, station_codes, station)
    group = ["hour", "from_station", "to_station"]
    cards = cut_lineage(trips.groupBy(
        F.hour("in_time").alias("hour"), F.col("in_station").alias("from_station"),
        F.col("out_station").alias("to_station"), "card_id").agg(F.count(F.lit(1)).alias("n")))
    groups = cards.groupBy(*group).agg(F.sum("n").alias("trips"), F.count(F.lit(1)).alias("cards"))
    small = cards.join(groups.where(F.col("cards") < k), group, "left_semi")
    pooled = small.groupBy("hour").agg(F.sum("n").alias("trips"), F.count_distinct("card_id").alias("cards"))
    return groups.unionByName(pooled, allowMissingColumns=True).where(F.col("cards") >= k).select(*group, "trips")


def fare_revenue(fare_taps: DataFrame) -> DataFrame:
    """Money per day, source and line: metro and bus fares, and any other kind
    of transaction under its own name. Rows whose amount can't be read are
    counted as ``unpriced``."""
    source = F.when(is_metro("kind"), "metro").when(F.col("kind") == BUS_BOARD, "bus").otherwise(F.col("kind"))
    rows = (fare_taps.select("tap_id", F.to_date(parse_tap_time("tap_time")).alias("day"), source.alias("source"), "line",
                             money("amount").alias("amount"))
            .where("day is not null and source is not null").transform(lambda d: drop_copies(d, ["tap_id"])))
    return rows.groupBy("day", "source", "line").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("amount").isNull()).alias("unpriced"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("total"))


def station_profiles(fare_taps: DataFrame, station_codes: DataFrame, holidays: Sequence[str] = HOLIDAYS) -> DataFrame:
    """``taps`` of each station on workdays and their ``profile``: the shares
    of entries in each hour of day, then those of exits."""
    taps = metro_taps(fare_taps, station_codes)
    taps = taps.where(tag_day_type(F.to_date("tap_time"), holidays) == "workday")
    place = F.hour("tap_time") + F.when(F.col("kind") == METRO_IN, 0).otherwise(24)
    counts = taps.groupBy("station_code", place.alias("place")).agg(F.count(F.lit(1)).alias("n"))
    stations = counts.groupBy("station_code").agg(
        F.sum("n").alias("taps"), *(F.sum(F.when(F.col("place") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(48)))
    return stations.select("station_code", "taps", F.array(*(F.col(f"n{i}") / F.col("taps") for i in range(48))).alias("profile"))


def station_types(profiles: DataFrame, k: int = 4, starts: int = 10) -> DataFrame:
    """Stations grouped by the rhythm of their days, and each one's
    ``distance`` from its group's mean profile. The closest of several
    groupings from different starting points is taken."""
    rows = cut_lineage(profiles.withColumn("features", array_to_vector("profile")).orderBy("station_code").coalesce(1)).cache()
    k = min(k, rows.select("profile").distinct().count())
    if k < 2:
        return rows.select("station_code", F.lit(1).alias("station_group"), "taps", F.lit(0.0).alias("distance"))
    models = [KMeans(k=k, seed=seed, maxIter=100, tol=0.0, initSteps=5).fit(rows) for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    found = best.transform(rows).withColumn("station_group", F.col("prediction") + 1)
    means = found.groupBy("station_group").agg(
        F.array(*(F.avg(F.get("profile", F.lit(i))) for i in range(48))).alias("mean"))
    squares = F.aggregate(F.zip_with("profile", "mean", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda a, x: a + x)
    return found.join(means, "station_group").select("station_code", "station_group", "taps", F.sqrt(squares).alias("distance"))


#: How many days the expected pattern counts as beside the days observed.
PATTERN_DAYS = (0.0, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, 128.0)


def station_flow_forecast(fare_taps: DataFrame, station_codes: DataFrame, first_day: str = "2026-12-28", days: int = 7,
                          history_from: str = "2026-12-01", holidays: Sequence[str] = HOLIDAYS) -> DataFrame:
    """Entries per station and quarter of an hour for the days from ``first_day``.

    A slot's mean over past days of the same type is uncertain where few
    passengers enter. It is therefore drawn towards the expected pattern: the
    station's daily entries, spread over the day as in the whole network. For
    each day type, the weight of the pattern is the one that would have
    forecast each past day best from all others. Taps from ``first_day`` on
    only give ``actual``.
    """
    first = dt.date.fromisoformat(first_day)
    last = (first + dt.timedelta(days=days - 1)).isoformat()
    past_days = date_range(history_from, (first - dt.timedelta(days=1)).isoformat())
    spark = fare_taps.sparkSession

    def calendar(dates):
        rows = spark.createDataFrame([(d,) for d in dates], "day string").select(F.col("day").cast("date").alias("day"))
        return rows.withColumn("day_type", tag_day_type(F.col("day"), holidays))

    series = cut_lineage(flow_series(on_tap_days(fare_taps, begin=history_from, end=last), station_codes, holidays=holidays)
                         .where(F.col("slot_start") < F.col("day") + F.expr("interval 23 hours"))
                         .withColumn("slot", F.hour("slot_start") * 4 + F.floor(F.minute("slot_start") / 15)))
    past = series.where(F.col("day") < date_lit(first_day))
    types = calendar(past_days).groupBy("day_type").agg(F.count(F.lit(1)).alias("n"))
    # All of these have a row for each station, day type and slot at most.
    cells = (F.broadcast(current_stations(station_codes).select("station_code", F.explode(
        F.array(*map(F.lit, ("workday", "weekend", "holiday")))).alias("day_type"))).withColumn(
        "slot", F.explode(F.sequence(F.lit(28), F.lit(91)))))
    sums = past.groupBy("station_code", "day_type", "slot").agg(
        F.sum("flow").alias("s"), F.sum(F.col("flow") * F.col("flow")).alias("ss"))
    of_station = sums.groupBy("station_code", "day_type").agg(F.sum("s").alias("station_s"))
    of_slot = sums.groupBy("day_type", "slot").agg(F.sum("s").alias("slot_s"))
    of_type = sums.groupBy("day_type").agg(F.sum("s").alias("type_s"))
    cells = (cells.join(sums, ["station_code", "day_type", "slot"], "left").join(of_station, ["station_code", "day_type"], "left")
             .join(of_slot, ["day_type", "slot"], "left").join(of_type, "day_type", "left").join(types, "day_type", "left").na.fill(0))
    pattern = F.coalesce(F.expr("station_s * slot_s / nullif(type_s * n, 0)"), F.lit(0.0))
    cells = cut_lineage(cells.select("station_code", "day_type", "slot", "n", "s", "ss", pattern.alias("pattern")))

    # With weight w, the forecast of a past day y from the others is (s - y + w * pattern) / (n - 1 + w).
    error = F.expr("""((n + w) * (n + w) * ss - 2 * (n + w) * (s + w * pattern) * s
                       + n * (s + w * pattern) * (s + w * pattern)) / ((n - 1 + w) * (n - 1 + w))""")
    weights = (cells.where("n > 0").select("*", F.explode(F.array(*map(F.lit, PATTERN_DAYS))).alias("w")).where("n - 1 + w > 0")
               .groupBy("day_type", "w").agg(F.sum(error).alias("error"))
               .groupBy("day_type").agg(F.min_by("w", F.struct("error", "w")).alias("w")))
    mean = F.coalesce(F.expr("(s + w * pattern) / nullif(n + w, 0)"), F.lit(0.0))
    forecast = cells.join(F.broadcast(weights), "day_type", "left").select("station_code", "day_type", "slot", mean.alias("forecast"))
    start = F.timestamp_add("MINUTE", F.col("slot") * 15, F.col("day").cast("timestamp_ntz"))
    coming = calendar(date_range(first_day, last)).join(forecast, "day_type").withColumn("slot_start", start)
    actual = series.select("station_code", "slot_start", "flow")
    return coming.join(actual, ["station_code", "slot_start"], "left").select(
        "station_code", "slot_start", "forecast", F.coalesce("flow", F.lit(0)).cast("long").alias("actual"))
