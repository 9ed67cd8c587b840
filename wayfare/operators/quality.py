"""Device-feed quality: volumes, duplicates, identity reads and latency.

Duplicate detection compares every column except the receive time, within
a daily folder, with NULL equal to NULL; it is a grouping on those columns,
so repeated rows are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.times import minutes_between, seconds_between
from wayfare.operators.cleaning import normalize_event_times

PAYLOAD_COLUMNS = ["feed", "folder_day", "mac", "event_time", "idno", "payload"]


def distinct_records(telemetry: DataFrame) -> DataFrame:
    """One row per distinct record ignoring receive time, with ``copies``."""
    return telemetry.groupBy(*PAYLOAD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def daily_feed_volume(telemetry: DataFrame) -> DataFrame:
    return (distinct_records(telemetry).groupBy("feed", "folder_day")
            .agg(F.sum("copies").cast("long").alias("raw_rows"),
                 F.count(F.lit(1)).alias("distinct_rows")))


def records_per_device(telemetry: DataFrame) -> DataFrame:
    return (distinct_records(telemetry).groupBy("feed", "folder_day", "mac")
            .agg(F.count(F.lit(1)).alias("n")))


def valid_reads_per_device(telemetry: DataFrame) -> DataFrame:
    """Deduplicated records against those with a real identity read; a
    device without valid reads keeps a zero."""
    valid = F.col("idno").isNotNull() & (F.col("idno") != "null")
    return (distinct_records(telemetry).groupBy("feed", "folder_day", "mac")
            .agg(F.count(F.lit(1)).alias("all_rows"), F.count_if(valid).alias("valid_rows")))


def _timed(telemetry: DataFrame) -> DataFrame:
    return (normalize_event_times(telemetry)
            .where(F.col("event_ts").isNotNull() & F.col("received_ts").isNotNull()))


def device_latency(telemetry: DataFrame, keys=("mac",)) -> DataFrame:
    """Mean delay per device: receive minus event time in whole minutes
    (truncated toward zero per record), averaged over all rows."""
    t = _timed(telemetry)
    return t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(minutes_between("event_ts", "received_ts")).alias("mean_minutes"))


def latency_histogram(latency: DataFrame) -> DataFrame:
    """Devices per mean delay rounded half-to-even to whole minutes."""
    return (latency.groupBy(F.bround("mean_minutes", 0).cast("long").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("devices")))


def partition_day_drift(telemetry: DataFrame) -> DataFrame:
    """Per folder: rows whose event date is the folder's day, other dates,
    and unreadable event times."""
    t = normalize_event_times(telemetry)
    day = F.date_format("event_ts", "yyyy-MM-dd")
    return t.groupBy("folder_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("event_ts").isNotNull() & (day == F.col("folder_day"))).alias("inside"),
        F.count_if(F.col("event_ts").isNotNull() & (day != F.col("folder_day"))).alias("outside"),
        F.count_if(F.col("event_ts").isNull()).alias("unparsed"))


def device_latency_quantiles(telemetry: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of the delay in seconds per
    device. ``percentile_approx`` keeps a bounded sketch per device, so a
    device sending a large share of the feed costs no more memory than any
    other; its rank error is at most 1/accuracy."""
    t = _timed(telemetry).withColumn("delay_s", seconds_between("event_ts", "received_ts"))
    q = F.percentile_approx("delay_s", [0.5, 0.95], accuracy)
    return (t.groupBy("mac").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("mac", "n", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p95")))
