"""Gate entry and exit files of the second city.

Each line has ten fields between tabs: the card (0), the kind of tap in
Chinese (2), the station code (4) and the time on a 12-hour clock (6), such
as ``Dec 5 2026 12:07:09:000AM``. The other fields are not used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.text import METRO_IN, METRO_OUT, field, split_fields
from wayfare.functions.times import parse_local
from wayfare.operators.cleaning import GATE_FEED_TIME_FORMAT

ENCODING = "GBK"
KINDS = {"地铁入站": METRO_IN, "地铁出站": METRO_OUT}


def classify_gate_lines(lines: DataFrame) -> DataFrame:
    """Gate lines as taps, with the ``reason`` why a line is none, if so."""
    fields = split_fields("line", "\t")
    kind = F.coalesce(*(F.when(field(fields, 2) == text, label) for text, label in KINDS.items()))
    taps = lines.select("file_name", "line", F.trim(field(fields, 0)).alias("card_id"),
                        parse_local(field(fields, 6), GATE_FEED_TIME_FORMAT).alias("tap_time"),
                        kind.alias("kind"), field(fields, 4).alias("station"))
    return taps.withColumn("reason", F.when(F.col("tap_time").isNull(), "unreadable time")
                           .when(F.col("kind").isNull(), "unknown kind"))


def as_tap_table(taps: DataFrame) -> DataFrame:
    """Gate taps in the layout of the ingested tap table, for the flow jobs.

    The files number no taps, so every line is a tap of its own."""
    return taps.select(F.monotonically_increasing_id().alias("tap_id"), "card_id", "tap_time", "kind",
                       F.col("station").alias("station_code"), F.lit(None).cast("string").alias("line"),
                       F.to_date("tap_time").alias("day"))
