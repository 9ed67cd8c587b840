"""Shards are even, gapless and keep equal texts together."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from wayfare.llm.sharding import assign_shards, balanced_shards, write_shards
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, shard string, large int"


def placed(spark, rows, shards=4):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    return assign_shards(docs, shards).collect()


def test_even_and_gapless(spark):
    rng = random.Random(2)
    texts = ["é" * rng.randrange(0, 400) for _ in range(1500)]
    rows = list(enumerate(texts)) + [(5, texts[5]), (None, "x"), (9000, None), (9001, "")]
    got = placed(spark, rows)
    assert len(got) == len(rows)
    slots, sizes, homes = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * max(sizes.values())
    assert all(len(h) == 1 for h in homes.values())
    by_id = {r.doc_id: r for r in got}
    assert by_id[9000].size == 16 and by_id[9000].text_crc32 == 0
    assert by_id[7].text_crc32 == zlib.crc32(texts[7].encode())


def test_a_group_larger_than_a_shard_is_split(spark):
    got = placed(spark, [(i, "same text") for i in range(4000)] + [(9000, "other")])
    sizes = defaultdict(int)
    for r in got:
        sizes[r.shard] += r.size
    assert max(sizes.values()) < 1.05 * sum(sizes.values()) / 4


def test_empty_table(spark):
    assert placed(spark, []) == []


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = [(i if i % 5 else None, f"text {i % 7}" if i % 11 else None, "x", 1) for i in range(50)]
    docs = spark.createDataFrame(rows + rows[:9], SCHEMA).drop("shard")
    write_shards(docs, 3, str(tmp_path / "out"))
    got = spark.read.parquet(str(tmp_path / "out")).select(docs.columns)
    assert got.count() == 59 and got.exceptAll(docs).isEmpty()


def test_a_group_that_fits_in_a_shard_is_not_split(spark):
    rows = [(i, "same text") for i in range(800)] + [(i, f"other {i}") for i in range(1000, 3400)]
    assert len({r.shard for r in placed(spark, rows) if r.doc_id < 1000}) == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents(spark, scale):
    got = balanced_shards(spark, data_dir(scale)).collect()
    sizes = defaultdict(int)
    for r in got:
        sizes[r.shard] += r.size
    assert set(sizes) == set(range(40))
    largest = max(r.size for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= largest
