"""Plan shape: no Cartesian products, no Python evaluation, pruned and
filtered scans, broadcast only for the fixed dimensions."""

from __future__ import annotations

import contextlib
import io

import pytest

from tests.conftest import data_dir
from wayfare import jobs
from wayfare.__main__ import main
from wayfare.operators.flows import station_slot_flow
from wayfare.plans import alerts, ridership

# These plan their later steps from a written table.
WRITING = {"first_boardings", "monthly_home_work_anchors", "daily_anchor_candidates", "long_gap_links"}
JOBS = {name: job for name, job in jobs.catalogue().items()
        if name in {*vars(alerts), *vars(ridership)} - WRITING}


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_cartesian_or_python(spark, name):
    text = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in text, f"{name} plans {bad}"


def test_scan_reads_only_needed_columns_with_pushed_filter(spark):
    text = plan_text(ridership.daily_flow(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<tap_id:bigint,tap_time:string,kind:string,terminal_id:string>" in text
    assert "PushedFilters: [In(kind," in text


@pytest.mark.parametrize("name", ["vehicle_mileage", "drop_repeated_readings", "metro_trips"])
def test_neighbour_lookups_read_their_feed_once(spark, name):
    assert plan_text(JOBS[name](spark, data_dir("sf0.001"))).count(") Scan parquet") == 1


def test_alert_scan_is_pruned(spark):
    text = plan_text(alerts.alerts_by_category_day(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<alert_id:bigint,category:string,alert_time:string>" in text


def test_day_bounded_jobs_push_text_ranges_to_the_scan(spark):
    text = plan_text(ridership.holiday_forecast(spark, data_dir("sf0.001")))
    assert "PushedFilters:" in text and "GreaterThanOrEqual(tap_time,20261204)" in text
    text = plan_text(alerts.channel_entity_counts(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(alert_time,2027-01-03)" in text
    text = plan_text(ridership.day_group_intensity(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(tap_time,20261214)" in text


@pytest.mark.parametrize("bounds,pushed", [({"begin": "2026-12-20"}, "GreaterThanOrEqual(tap_time,20261220)"),
                                           ({"end": "2026-12-20"}, "LessThan(tap_time,20261221)")])
def test_a_single_bound_reaches_the_scan(spark, bounds, pushed):
    taps, codes = (spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet") for t in ("fare_taps", "station_codes"))
    assert pushed in plan_text(station_slot_flow(taps, codes, **bounds))


def test_holiday_dates_come_from_the_command_line(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "holiday_station_comparison", data_dir("sf0.01"), out,
                 "--set", "holiday=2027-01-01", "--set", "baseline=2026-12-11,2026-12-18"]) == 0
    got = spark.read.parquet(out)
    want = ridership.holiday_station_comparison(spark, data_dir("sf0.01"), holiday="2027-01-01",
                                                baseline=["2026-12-11", "2026-12-18"])
    assert got.count() > 0 and got.exceptAll(want).isEmpty()
    assert got.agg({"baseline_days": "max"}).first()[0] == 2
