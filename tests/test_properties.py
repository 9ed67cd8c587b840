"""Randomised checks against brute-force versions built in plain Python."""

# The random events, taps and arrivals are made up for the tests.

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from wayfare.functions.sequence import attach_neighbour, time_bucket


def _random_events(seed, n=400, keys=3, span_s=6 * 3600):
    rnd = random.Random(seed)
    start = dt.datetime(2026, 12, 1, 6, 0, 0)
    rows = []
    for i in range(n):
        # Coarse times make ties frequent; one key is hot.
        t = start + dt.timedelta(seconds=rnd.randrange(0, span_s, 60))
        k = "hot" if rnd.random() < 0.5 else f"k{rnd.randrange(keys)}"
        rows.append((k, t, i, rnd.randrange(5)))
    return rows


def test_bucketed_neighbour_equals_plain_window(spark):
    rows = _random_events(7)
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id bigint, v int")
    for side in ("prev", "next"):
        got = attach_neighbour(df, ["k"], ["t", "id"], ["v"], "n", side,
                               bucket=time_bucket("t", 900))
        got = {r.id: (r.n.id if r.n else None) for r in got.collect()}
        expected = {}
        by_key = {}
        for k, t, i, v in rows:
            by_key.setdefault(k, []).append((t, i))
        for k, seq in by_key.items():
            seq.sort()
            for pos, (t, i) in enumerate(seq):
                j = pos - 1 if side == "prev" else pos + 1
                expected[i] = seq[j][1] if 0 <= j < len(seq) else None
        assert got == expected, side


def test_approximate_reach_within_five_percent(spark):
    import os
    from wayfare.plans import ridership
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    est = ridership.daily_card_reach_approx(spark, root)
    from wayfare.operators import flows
    from wayfare.sources.tables import read_table
    taps = flows.metro_taps(read_table(spark, root, "fare_taps"),
                            read_table(spark, root, "station_codes"), flows.ENTRY_KINDS)
    exact = taps.groupBy("station_code", F.to_date("tap_time").alias("day")).agg(
        F.count_distinct("card_id").alias("exact"))
    joined = exact.join(est, ["station_code", "day"], "full_outer").collect()
    assert joined and all(r.exact is not None and r.cards_est is not None for r in joined)
    assert all(abs(r.cards_est - r.exact) <= 0.05 * r.exact for r in joined)


def test_approximate_quantiles_within_rank_tolerance(spark):
    import os
    from wayfare.plans import ridership
    from wayfare.operators.cleaning import normalize_event_times
    from wayfare.sources.tables import read_table
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.mac: r for r in ridership.device_latency_quantiles_approx(spark, root).collect()}
    t = normalize_event_times(read_table(spark, root, "telemetry")).where(
        F.col("event_ts").isNotNull() & F.col("received_ts").isNotNull())
    delays = {}
    for r in t.select("mac", F.timestamp_diff("SECOND", "event_ts", "received_ts").alias("d")).collect():
        delays.setdefault(r.mac, []).append(r.d)
    assert set(got) == set(delays)
    for mac, values in delays.items():
        values.sort()
        n = len(values)
        assert got[mac].n == n
        for q, est in ((0.5, got[mac].p50), (0.95, got[mac].p95)):
            assert est in values
            rank = sum(1 for v in values if v <= est) / n
            low = sum(1 for v in values if v < est) / n
            assert low - 0.01 <= q <= rank + 0.01


def test_bounded_next_equals_brute_force(spark):
    from wayfare.functions.sequence import attach_next_within
    rows = _random_events(13, n=500)
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id bigint, v int")
    for gap, width in ((600, 60), (1800, 60), (1800, 7200)):
        got = attach_next_within(df, ["k"], ["t", "id"], ["v"], "n", "t", gap, bucket_seconds=width)
        got = {r.id: (r.n.id if r.n else None) for r in got.collect()}
        expected = {}
        by_key = {}
        for k, t, i, v in rows:
            by_key.setdefault(k, []).append((t, i))
        for seq in by_key.values():
            seq.sort()
            for pos, (t, i) in enumerate(seq):
                nxt = seq[pos + 1] if pos + 1 < len(seq) else None
                ok = nxt is not None and (nxt[0] - t).total_seconds() <= gap
                expected[i] = nxt[1] if ok else None
        assert got == expected, gap
