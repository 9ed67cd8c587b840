"""Readers and writers: exact round trips through a fresh folder."""

# The rows, files and the GBK sample are made up for the tests.

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import as_multiset
from wayfare.sources.sinks import (render_report, report_section, write_delimited,
                                   write_per_key, write_report)
from wayfare.sources.text import read_csv_table, read_delimited, read_jdbc_table


def test_delimited_round_trip_with_rejects(spark):
    folder = tempfile.mkdtemp(prefix="wayfare-io-")
    df = spark.createDataFrame([("c1", "20261201080000", "metro_in"),
                                ("c2", "20261201090000", "21"),
                                ("c3", None, "metro_out")], "card string, ts string, kind string")
    write_delimited(df, f"{folder}/taps")
    # A short line made up for the test, to be rejected.
    with open(f"{folder}/taps/part-short.csv", "w") as fh:
        fh.write("only,two\n")
    rows, rejects = read_delimited(spark, f"{folder}/taps", {"card": 0, "ts": 1, "kind": 2},
                                   min_fields=3)
    # A NULL time is written as an empty inner field, which still counts.
    expected = [("c1", "20261201080000", "metro_in"), ("c2", "20261201090000", "21"),
                ("c3", "", "metro_out")]
    assert as_multiset(rows.collect()) == as_multiset(expected)
    assert [r.line for r in rejects.collect()] == ["only,two"]


def test_gbk_encoded_export(spark):
    folder = tempfile.mkdtemp(prefix="wayfare-io-")
    path = os.path.join(folder, "gate.csv")
    with open(path, "w", encoding="gbk") as fh:
        fh.write("卡号,站点\n1001,地铁站\n")
    df = read_csv_table(spark, path, header=True, encoding="GBK")
    assert df.columns == ["卡号", "站点"] and df.first()[1] == "地铁站"


def test_each_key_has_one_sorted_file(spark):
    folder = tempfile.mkdtemp(prefix="wayfare-io-")
    rows = [("s1" if i % 3 else "s2", 100 - i, i) for i in range(60)]
    df = spark.createDataFrame(rows, "station string, t int, n int")
    write_per_key(df, "station", ["t"], f"{folder}/out", partitions=4)
    for key in ("s1", "s2"):
        [file] = glob.glob(f"{folder}/out/station={key}/*.csv")
        with open(file) as fh:
            values = [int(line.split(",")[0]) for line in fh.read().splitlines()[1:]]
        assert values == sorted(t for s, t, _ in rows if s == key)


def test_report_lines_follow_the_order(spark):
    df = spark.range(50).select(((F.col("id") * 7) % 50).alias("k"), F.lit("x").alias("v"))
    rep = render_report([report_section(df.repartition(5), "s", ["k"])])
    lines = [r.line for r in rep.orderBy("line_no").collect()]
    assert lines[:2] == ["s", "k,v"]
    assert [int(x.split(",")[0]) for x in lines[2:]] == list(range(50))
    folder = tempfile.mkdtemp(prefix="wayfare-io-")
    write_report(rep, f"{folder}/report")
    text = []
    for f in sorted(glob.glob(f"{folder}/report/part-*")):
        with open(f) as fh:
            text += fh.read().splitlines()
    assert text == lines


def test_jdbc_partitioned_read_round_trip(spark):
    url = "jdbc:derby:memory:wayfare_test;create=true"
    df = spark.range(1, 101).select(F.col("id").alias("ID"), (F.col("id") % 7).alias("V"))
    df.write.mode("overwrite").jdbc(url, "ALERTS_T", properties={"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    back = read_jdbc_table(spark, url, "ALERTS_T", "ID", 1, 100, 4,
                           {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    assert back.rdd.getNumPartitions() == 4
    assert as_multiset(back.collect()) == as_multiset(df.collect())
