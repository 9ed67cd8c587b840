"""Near copies against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from wayfare.llm.near_copies import _meetings, _places, _some_groups, keep_one_of_each, link_near_copies


def shingle_set(text, size):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(w) < size:
        return {tuple(w)} if w else set()
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}


def direct(rows, size, percent):
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def sample():
    rng = random.Random(4)
    vocabulary = ["w%d" % i for i in range(60)] + ["Ä", "ä", "THE", "the"]
    texts = []
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 4, 8, 20, 45, 70, 150, 400, 900]))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy[:len(copy) - rng.randrange(0, 1 + len(copy) // 20)]))
    texts += [None, "", " \n", "the", "THE", texts[0], texts[5]]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size,percent,block", [(3, 90, 10 ** 6), (5, 80, 10 ** 6), (5, 80, 1500)])
def test_equals_all_pairs(spark, size, percent, block):
    rows = sample()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, root string, keys int")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in link_near_copies(docs, size, percent, block).collect()}
    assert got == direct(rows, size, percent)


def test_a_large_group_is_divided_without_many_copies(spark):
    sizes = [4 + int(1.02 ** i) for i in range(300)]
    members = spark.createDataFrame([(i, 0) for i in range(300)] + [(300, 300), (301, 300)], "doc_id long, root long")
    profile = spark.createDataFrame([*enumerate(sizes), (300, 9), (301, 9)], "doc_id long, n_shingles long")
    places = {}
    for r in _places(members, profile, 80, 12_000).collect():
        places.setdefault(r.place, []).append(r.doc_id)
    assert sorted(places[300]) == [300, 301] and len(places) > 10
    assert max(sum(sizes[i] for i in p) for p in places.values() if 300 not in p) <= 12_000
    assert sum(map(len, places.values())) == 2 * 300 + 2
    meet = {(a, b) for p in places.values() for a in p for b in p}
    assert all((a, b) in meet for a in range(300) for b in range(a, 300) if 100 * sizes[a] >= 80 * sizes[b])


def test_a_large_size_class_is_divided_into_places_of_a_block(spark):
    members = spark.range(2_000).selectExpr("id as doc_id", "0L as root")
    profile = spark.range(2_000).selectExpr("id as doc_id", "100L as n_shingles")
    places = {}
    for r in _places(members, profile, 80, 50_000).collect():
        places.setdefault(r.place, set()).add(r.doc_id)
    assert max(map(len, places.values())) <= 1.2 * 500
    together = [set().union(*(p for p in places.values() if i in p)) for i in range(0, 2_000, 100)]
    assert all(len(t) == 2_000 for t in together)


@pytest.mark.parametrize("words", [30, 300])
def test_a_common_passage_brings_no_documents_together(spark, words):
    passage = " ".join(f"common{i}" for i in range(words // 4))
    rows = [(i, passage + "".join(f" w{i}x{j}" for j in range(words * 3 // 4))) for i in range(200)]
    rows += [(1000 + i, rows[i][1] + " end") for i in range(0, 200, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    met = {tuple(sorted(r)) for r in _meetings(docs, 5, 80).distinct().collect()}
    assert met == {(i, 1000 + i) for i in range(0, 200, 20)}
    assert {r.doc_id: r.component_id for r in link_near_copies(docs).collect()} == {i: i % 1000 for i, _ in rows}


def test_small_groups_are_compared_in_bounded_parts():
    place = [1, 1, 2, 3, 3, 3, 4, 5]
    text = ["aa", None, "bbb", "c" * 9, "c", "c", "d", "e"]
    parts = list(_some_groups([pa.table({"place": place, "text": text})], 5))
    assert [p["place"].to_pylist() for p in parts] == [[1, 1, 2], [3, 3, 3], [4, 5]]


@pytest.mark.parametrize("size,percent,words", [(3, 90, 11), (5, 80, 8)])
def test_short_text_meets_the_same_text_with_one_more_word(spark, size, percent, words):
    text = " ".join(f"w{i}" for i in range(words))
    rows = [(1, text), (2, text + " end"), (3, "other words"), (4, "start " + text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_copies(docs, size, percent).collect()}
    assert got == direct(rows, size, percent) and got[2][1] == got[4][1] == 1


def test_one_of_each_stays(spark):
    rows = sample()
    want = sorted(i for i, (_, c) in direct(rows, 5, 80).items() if i == c)
    docs = spark.createDataFrame([*rows, (None, rows[0][1])], "doc_id long, text string")
    left = [r.doc_id for r in keep_one_of_each(docs).collect()]
    assert sorted(i for i in left if i is not None) == want and None in left
    assert keep_one_of_each(docs.limit(0)).count() == 0
