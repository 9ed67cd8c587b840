"""Exports write what the jobs compute, in their delivery layout."""

from __future__ import annotations

import glob
import tempfile

from pyspark.sql import functions as F

from tests.conftest import as_multiset, data_dir
from wayfare.operators import anchors
from wayfare.plans import exports, ridership
from wayfare.streaming.counts import compact_upsert_log, read_latest


def test_daily_boardings_match_across_midnight(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="wayfare-exp-") + "/out"
    days = ["2026-12-10", "2026-12-11"]
    for d in days:
        exports.daily_bus_boardings(spark, root, f"{out}/boardings", [d])
    written = spark.read.parquet(f"{out}/boardings").drop("tap_date")
    full = ridership.bus_boarding_stops(spark, root).where(
        F.to_date("tap_time").isin([F.lit(d).cast("date") for d in days]))
    assert written.count() > 0
    assert as_multiset(written.select(*full.columns).collect()) == as_multiset(full.collect())


def test_monthly_anchors_from_daily_folders(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="wayfare-exp-") + "/out"
    days = [f"2026-12-{d:02d}" for d in range(1, 32)] + [f"2027-01-0{d}" for d in range(1, 5)]
    exports.daily_bus_boardings(spark, root, f"{out}/boardings", days)
    exports.daily_anchor_candidates(spark, root, f"{out}/boardings", f"{out}/candidates", days)
    exports.monthly_anchors(spark, f"{out}/candidates", f"{out}/anchors", "2026-12")
    got = spark.read.parquet(f"{out}/anchors").drop("month")
    cands = ridership.daily_anchor_candidates(spark, root).where(
        F.date_format("day", "yyyy-MM") == "2026-12")
    expected = anchors.home_work_anchors(cands)
    assert got.count() > 0
    assert as_multiset(got.select(*expected.columns).collect()) == as_multiset(expected.collect())


def test_per_station_files_and_quarantine(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="wayfare-exp-") + "/out"
    exports.gate_reconciliation(spark, root, f"{out}/gates")
    assert glob.glob(f"{out}/gates/station_code=*/part-*")
    exports.feed_line_checks(spark, root, f"{out}/lines")
    q = spark.read.parquet(f"{out}/lines/quarantine")
    a = spark.read.parquet(f"{out}/lines/accepted")
    total = spark.read.parquet(f"{root}/feed_lines.parquet").count()
    assert q.count() > 0 and q.count() + a.count() == total
    exports.transfers(spark, root, f"{out}/transfers", "2026-12-21")
    pairs = spark.read.option("header", True).csv(f"{out}/transfers/pairs")
    assert pairs.count() > 0


def test_one_day_of_transfers_has_taps_without_an_export_day(spark, tmp_path):
    root, day = data_dir("sf0.01"), "2026-12-21"
    for table in ("fare_taps", "feed_lines", "station_codes"):
        rows = spark.read.parquet(f"{root}/{table}.parquet")
        if table == "fare_taps":
            rows = rows.withColumn("export_day", F.lit(None).cast("string"))
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    exports.transfers(spark, str(tmp_path), f"{tmp_path}/out", day)
    got = spark.read.option("header", True).csv(f"{tmp_path}/out/pairs")
    want = ridership.transfer_flows(spark, root).where(F.to_date("from_time") == day)
    assert got.count() == want.count() > 0


def test_theft_extract_outputs(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="wayfare-exp-") + "/out"
    alerts = spark.read.parquet(f"{root}/alerts.parquet")
    alerts.select("alert_id", "entity_id", "category", "station_name", "alert_time") \
        .write.option("header", True).csv(f"{out}/extract")
    exports.theft_extract(spark, f"{out}/extract", f"{out}/theft")
    trails = spark.read.option("header", True).csv(f"{out}/theft/trails")
    counts = [int(r.n) for r in trails.collect()]
    assert counts and counts == sorted(counts)
    by_hour = spark.read.option("header", True).csv(f"{out}/theft/by_date_hour")
    assert sum(int(r.n) for r in by_hour.collect()) == sum(counts)
    assert spark.read.option("header", True).csv(f"{out}/theft/entities_by_station").count() > 0


def test_entries_and_exits_as_two_outputs_and_series_per_day_type(spark):
    root = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="wayfare-exp-") + "/out"
    exports.station_slot_flows(spark, root, f"{out}/slots", "2026-12-10", "2026-12-12")
    assert sorted(p.split("=")[-1] for p in glob.glob(f"{out}/slots/direction=*")) == ["in", "out"]
    exports.flow_series(spark, root, f"{out}/series")
    kinds = sorted(p.split("=")[-1] for p in glob.glob(f"{out}/series/day_type=*"))
    assert kinds == ["holiday", "weekend", "workday"]
    for folder in glob.glob(f"{out}/series/day_type=*"):
        stamps = []
        for f in sorted(glob.glob(f"{folder}/part-*")):
            with open(f) as fh:
                stamps += [line.split(",")[1] for line in fh.read().splitlines()[1:]]
        assert stamps == sorted(stamps)


def test_compacted_log_has_the_newest_row_of_each_key(spark, tmp_path):
    log, table = str(tmp_path / "log"), str(tmp_path / "table")
    for batch, rows in enumerate([[("a", 1), ("b", 5)], [("a", 3)], [("c", None)]]):
        spark.createDataFrame(rows, "station string, n long").write.parquet(f"{log}/batch={batch}")
    compact_upsert_log(spark, log, table, ["station"], ["n"])
    compacted = spark.read.parquet(table).select("station", "n", "batch")
    assert sorted(map(tuple, compacted.collect())) == [("a", 3, 1), ("b", 5, 0), ("c", None, 2)]
    # Later batches replace rows of the compaction, and a second one starts from the first.
    spark.createDataFrame([("b", 6), ("d", 1)], "station string, n long").write.parquet(f"{log}/batch=3")
    want = [("a", 3), ("b", 6), ("c", None), ("d", 1)]
    for start in (None, table):
        assert sorted(map(tuple, read_latest(spark, log, ["station"], ["n"], start).collect())) == want
    compact_upsert_log(spark, log, f"{table}-2", ["station"], ["n"], table)
    assert sorted(map(tuple, spark.read.parquet(f"{table}-2").select("station", "n").collect())) == want
