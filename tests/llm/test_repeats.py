"""Removal of repeated byte strings against a direct search for every string."""

from __future__ import annotations

import random

import numpy as np

from wayfare.llm.repeats import remove_repeats, column_order


def direct(rows, width):
    seen, out = {}, {}
    for doc, text in sorted(rows.items()):
        body = (text or "").encode()
        for i in range(len(body) - width + 1):
            seen.setdefault(body[i:i + width], (doc, i))
    for doc, text in rows.items():
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - width + 1):
            if seen[body[i:i + width]] != (doc, i):
                gone[i:i + width] = True
        out[doc] = bytes(b for b, g in zip(body, gone) if not g)
    return out


def sample_rows():
    rng = random.Random(5)

    def words(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [words(n) for n in (100, 130, 260, 400)]
    rows = {i: words(rng.randrange(0, 60)) + rng.choice(shared)[rng.randrange(30):]
            + words(rng.randrange(0, 200)) + rng.choice(shared) for i in range(60)}
    rows |= {100: None, 101: "", 102: "x" * 99, 103: "x" * 100, 104: "x" * 700, 105: rows[3],
             106: rows[3], 107: "ab" * 400, 108: "b" + "ab" * 200, 109: "\0" * 300}
    return rows


def test_columns_are_ordered_with_their_common_prefixes():
    rng = np.random.default_rng(1)
    grid = rng.integers(1, 3, (200, 12)).astype(np.uint8)
    for k, order, shared in column_order(grid):
        texts = [bytes(grid[i, k:]) for i in order]
        assert texts == sorted(texts)
        for a, b, n in zip(texts, texts[1:], shared[1:]):
            assert a[:n] == b[:n] and a[n:n + 1] != b[n:n + 1] or a == b and n == len(a)


def check(spark, rows, width=100, **options):
    df = spark.createDataFrame(list(rows.items()), "doc_id long, text string").repartition(4)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(df, width, **options).collect()}
    assert got == direct(rows, width)


def test_equals_direct_search(spark):
    check(spark, sample_rows())
    check(spark, sample_rows(), width=37)


def test_common_anchors_and_small_blocks(spark):
    check(spark, sample_rows(), wide=1, block_bytes=1000)


def test_odd_rows(spark):
    schema = "doc_id long, text string, kept string, places int"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    text = sample_rows()[3]
    rows = [(1, text, "a", 1), (1, text, "b", 2), (None, text, None, None), (2, text, "c", 3)]
    got = sorted((r.doc_id or 0, len(r.kept)) for r in
                 remove_repeats(spark.createDataFrame(rows, schema)).collect())
    n = len(direct({1: text}, 100)[1])
    assert got == [(0, len(text.encode())), (1, n), (1, n), (2, 0)]
