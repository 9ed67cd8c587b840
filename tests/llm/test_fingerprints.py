"""Fingerprint groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from wayfare.llm.fingerprints import anchors, fingerprint, link_fingerprints


def direct(text, size=3):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not w:
        return 0
    grams = [w[i:i + size] for i in range(max(1, len(w) - size + 1))]
    h = [xxhash.xxh64_intdigest(" ".join(g).encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_each_anchor_of_a_close_fingerprint_is_within_reach():
    rng = random.Random(1)
    one = [rng.getrandbits(64) for _ in range(400)]
    other = [x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 2))) for x in one]
    _, nearest = anchors(np.array(one, np.uint64), 0)
    assert len(nearest) == len(one)
    row, reach = anchors(np.array(other, np.uint64), 2)
    assert len(set(zip(row, reach))) == len(row)
    assert set(enumerate(nearest)) <= set(zip(row, reach))


def test_very_long_text_is_read_whole():
    text = " ".join(f"w{i % 977}" for i in range(700_000))
    assert len(text) > 3 << 20
    assert fingerprint(text.encode()) == direct(text)


def sample():
    rng = random.Random(5)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "ONE"), (6, "two words"), (7, "Ä b c D"),
            (8, "ä b c d"), (9, "Ä  B c d")]
    for base in range(20):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([5, 60, 300]))]
        for _ in range(rng.choice([1, 4, 12])):
            some = list(words)
            for _ in range(rng.choice([0, 1, 2])):
                some[rng.randrange(len(some))] = "other"
            rows.append((len(rows) + 1, " ".join(some)))
    return rows


def test_groups_equal_all_pairs(spark):
    rows = sample()
    marks = {i: direct(t) for i, t in rows}
    root = {i: i for i in marks}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a in marks:
        for b in marks:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= 2:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    docs = spark.createDataFrame([(t, i, "x", 7) for i, t in rows], "text string, doc_id long, fingerprint string, n int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in link_fingerprints(docs).collect()}
    assert got == {i: (f"{m:016x}", find(i)) for i, m in marks.items()}
    linked = {(a, b) for a in marks for b in marks if a < b and 0 < (marks[a] ^ marks[b]).bit_count() <= 2}
    assert linked, "the sample must hold near copies with different fingerprints"


@pytest.mark.parametrize("rows,want", [
    ([], []),
    ([(None, "a b c d"), (None, "a b c d")], [None, None]),
    ([(None, "a b c d"), (9, "a b c d"), (9, "a b c d"), (12, "A b c d")], [9, 9, 9, 9]),
])
def test_odd_rows(spark, rows, want):
    got = link_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.component_id for r in got] == want
