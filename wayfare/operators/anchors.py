"""Home and work anchors from daily boarding candidates.

A station's score is its own visit count plus the visits of every other
station of the same card and role lying strictly between 0 and 2,000 m
away (not transitive). Instead of pairing every station of a card with
every other, stations are placed on a grid of cells at least as wide as the
radius; each station looks only at the cells overlapping the bounding box
of its circle, so only nearby pairs are formed and the exact distance test
decides. The pair count grows with local station density, not with the
square of a card's station set.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.geo import EARTH_RADIUS_M, haversine

NEIGHBOUR_RADIUS_M = 2000.0
MIN_SCORE = 10
# Grid cell edge in degrees; one degree of latitude is ~111.3 km, so 0.02
# degrees (~2.2 km) is wider than the radius.
CELL_DEG = 0.02


def station_visit_counts(candidates: DataFrame) -> DataFrame:
    """Visits per (card, role, station) with the station's coordinates."""
    return candidates.groupBy("card_id", "role", "station_id").agg(
        F.count(F.lit(1)).alias("visits"), F.first("lat", ignorenulls=True).alias("lat"),
        F.first("lon", ignorenulls=True).alias("lon"))


def neighbourhood_scores(visits: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M) -> DataFrame:
    """Add ``score``: own visits plus visits of stations within the radius."""
    # Half-height of the circle in degrees, with a margin for rounding and
    # the change of longitude scale across the circle.
    dlat = math.degrees(radius_m / EARTH_RADIUS_M) * 1.05
    lat_cell = F.floor(F.col("lat") / CELL_DEG).cast("long")
    lon_cell = F.floor(F.col("lon") / CELL_DEG).cast("long")
    # Longitude half-width of the circle at this latitude (capped near poles).
    dlon = F.lit(dlat) / F.greatest(F.cos(F.radians(F.least(F.abs(F.col("lat")), F.lit(89.0)))),
                                    F.lit(1e-6))
    probe = visits.select(
        "card_id", "role", "station_id", "lat", "lon",
        F.explode(F.sequence(F.floor((F.col("lat") - dlat) / CELL_DEG).cast("long"),
                             F.floor((F.col("lat") + dlat) / CELL_DEG).cast("long"))).alias("cy"),
        F.floor((F.col("lon") - dlon) / CELL_DEG).cast("long").alias("x0"),
        F.floor((F.col("lon") + dlon) / CELL_DEG).cast("long").alias("x1"))
    probe = probe.select("*", F.explode(F.sequence("x0", "x1")).alias("cx")).drop("x0", "x1")
    build = visits.select("card_id", "role", F.col("station_id").alias("o_station"),
                          F.col("lat").alias("o_lat"), F.col("lon").alias("o_lon"),
                          F.col("visits").alias("o_visits"),
                          lat_cell.alias("cy"), lon_cell.alias("cx"))
    near = probe.join(build, ["card_id", "role", "cy", "cx"])
    dist = F.round(haversine("lat", "lon", "o_lat", "o_lon", EARTH_RADIUS_M), 4)
    extra = (near.where((F.col("o_station") != F.col("station_id")) & (dist > 0) & (dist < radius_m))
             .groupBy("card_id", "role", "station_id").agg(F.sum("o_visits").alias("extra")))
    return (visits.join(extra, ["card_id", "role", "station_id"], "left")
            .withColumn("score", (F.col("visits") + F.coalesce("extra", F.lit(0))).cast("long"))
            .drop("extra"))


def choose_anchors(scored: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Best station per (card, role): highest score, then more visits, then
    the smaller station id; kept when the score is above ``min_score``. A
    minimum over (-score, -visits, station_id), combined map-side."""
    best = F.min(F.struct((-F.col("score")).alias("ns"), (-F.col("visits")).alias("nv"),
                          "station_id", "lat", "lon", "visits", "score"))
    return (scored.groupBy("card_id", "role").agg(best.alias("b"))
            .select("card_id", "role", "b.station_id", "b.lat", "b.lon", "b.visits", "b.score")
            .where(F.col("score") > min_score))


def home_work_anchors(candidates: DataFrame) -> DataFrame:
    """Home and work anchor per card from a month of daily candidates."""
    return choose_anchors(neighbourhood_scores(station_visit_counts(candidates)))


def neighbourhood_counts(visits: DataFrame) -> DataFrame:
    """Visits with their neighbourhood score; see :func:`neighbourhood_scores`."""
    return neighbourhood_scores(visits)


def home_anchors(candidates: DataFrame) -> DataFrame:
    return home_work_anchors(candidates.where(F.col("role") == "home"))


def work_anchors(candidates: DataFrame) -> DataFrame:
    return home_work_anchors(candidates.where(F.col("role") == "work"))
