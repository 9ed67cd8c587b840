"""Streaming jobs over several batches with a restart, and the ingest upsert."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from tests.conftest import as_multiset, data_dir
from wayfare.operators import flows
from wayfare.operators.cleaning import prepare_alerts
from wayfare.operators import alerts as A
from wayfare.plans import ingest, streams
from wayfare.sources.tables import read_table


def _split_into_files(spark, df, folder, n):
    """Write a table as ``n`` files with rows in random order, so copies of
    a record land in different files (batches)."""
    (df.withColumn("__r", F.rand(3)).orderBy("__r").drop("__r")
     .repartition(n).write.mode("overwrite").parquet(folder))
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def _stage(src, dst, files):
    os.makedirs(dst, exist_ok=True)
    for f in files:
        shutil.copy(os.path.join(src, f), os.path.join(dst, f))


def test_alert_stream_survives_restart_and_matches_batch(spark):
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="wayfare-stream-")
    alerts = read_table(spark, root, "alerts")
    files = _split_into_files(spark, alerts, f"{work}/all", 6)
    feed = f"{work}/feed"
    _stage(f"{work}/all", f"{feed}/alerts", files[:3])
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    streams.alert_count_stream(spark, feed, table, ckpt, files_per_batch=1)
    _stage(f"{work}/all", f"{feed}/alerts", files[3:])
    got = streams.alert_count_stream(spark, feed, table, ckpt, files_per_batch=1)
    prepared = prepare_alerts(alerts)
    expected = prepared.groupBy("station_name", "day").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("entity_id").alias("entities"))
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_entry_stream_counts_each_tap_once(spark):
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="wayfare-stream-")
    taps = read_table(spark, root, "fare_taps")
    files = _split_into_files(spark, taps, f"{work}/all", 5)
    feed = f"{work}/feed"
    os.makedirs(feed)
    shutil.copy(os.path.join(root, "station_codes.parquet"), os.path.join(feed, "station_codes.parquet"))
    _stage(f"{work}/all", f"{feed}/fare_taps", files[:2])
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    streams.station_entry_stream(spark, feed, table, ckpt, files_per_batch=1)
    _stage(f"{work}/all", f"{feed}/fare_taps", files[2:])
    got = streams.station_entry_stream(spark, feed, table, ckpt, files_per_batch=2)
    batch = flows.metro_taps(taps, read_table(spark, root, "station_codes"), flows.ENTRY_KINDS)
    expected = batch.groupBy("station_code", flows.floor_to_slot("tap_time", 5).alias("window_start")) \
        .agg(F.count(F.lit(1)).alias("n"))
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_feeds_stream_from_a_file_and_from_a_folder_of_part_files(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="wayfare-stream-")
    for table in ("alerts", "telemetry"):
        read_table(spark, root, table).repartition(3).write.parquet(f"{work}/{table}.parquet")
    for job in (streams.alert_count_stream, streams.device_latency_stream):
        assert as_multiset(job(spark, work).collect()) == as_multiset(job(spark, root).collect())


def test_latency_stream_matches_batch(spark):
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="wayfare-stream-")
    tel = read_table(spark, root, "telemetry")
    files = _split_into_files(spark, tel, f"{work}/feed/telemetry", 4)
    assert len(files) == 4
    got = streams.device_latency_stream(spark, f"{work}/feed", f"{work}/t", f"{work}/c",
                                        files_per_batch=1)
    from wayfare.operators import quality
    expected = quality.device_latency(tel, keys=("mac", "folder_day"))
    assert as_multiset(got.collect()) == as_multiset(expected.collect())


def test_ingest_merges_late_rows_and_reruns_without_duplicates(spark):
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="wayfare-ingest-")
    table, quarantine = f"{work}/taps", f"{work}/quarantine"
    days = ["20261210", "20261211", "20261212"]
    for d in days + [days[1]]:
        ingest.fare_tap_ingest(spark, root, [d], table, quarantine)
    got = spark.read.parquet(table)
    assert got.count() == got.select("tap_id").distinct().count()
    once = ingest.fare_tap_ingest(spark, root, days, f"{work}/once", f"{work}/q2")
    assert as_multiset(got.select(*once.columns).collect()) == as_multiset(once.collect())
    # Late rows from the next export sit in their own tap date's partition.
    assert got.where(F.col("day") != F.to_date("tap_time")).count() == 0
    rejected = spark.read.parquet(quarantine)
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert rejected.count() > 0


def test_daily_ingests_lose_nothing(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="wayfare-ingest-")
    taps = read_table(spark, root, "fare_taps")
    days = sorted({r[0] for r in taps.select("export_day").distinct().collect() if r[0]})
    once = ingest.fare_tap_ingest(spark, root, None, f"{work}/once", f"{work}/once-rejected")
    for part in (days[0::3], days[1::3], days[2::3], days[0:1]):
        got = ingest.fare_tap_ingest(spark, root, part, f"{work}/daily", f"{work}/daily-rejected")
    assert as_multiset(got.collect()) == as_multiset(once.collect())
    rejected = [spark.read.schema("tap_id long, tap_time string, reason string, export string")
                .parquet(f"{work}/{n}-rejected").collect() for n in ("once", "daily")]
    assert as_multiset(rejected[0]) == as_multiset(rejected[1]) and rejected[0]
