"""Passages found by winnowing against a direct search for every window."""

from __future__ import annotations

import random
import re

from wayfare.llm.contamination import drop_contaminated, find_passages


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def direct(docs, items, size=10):
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            n = min(size, len(p))
            known = {tuple(p[i:i + n]) for i in range(len(p) - n + 1)} if n else set()
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in known:
                    hit |= set(range(i, i + n))
                    found.add(str(item))
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def sample():
    rng = random.Random(3)

    def text(n):
        return " ".join(rng.choice(["The", "of", "École", "école", "x1", "and-so", "ring"]) for _ in range(n))
    items = [(i, text(rng.randrange(8, 40))) for i in range(15)]
    items += [(20, "one two"), (21, ""), (22, None), (23, "single"), (7, "a b c d e f g h i j k")]
    docs = []
    for i in range(80):
        part = words(rng.choice(items)[1] or "")
        cut = rng.randrange(0, 6)
        docs.append((i, text(rng.randrange(0, 50)) + ". " + ", ".join(part[cut:]) + "\n" + text(5)))
    docs += [(100, None), (101, ""), (102, "One\tTWO!"), (103, "... single"), (104, "the " * 500)]
    return docs, items


def test_equals_direct_search(spark):
    docs, items = sample()
    got = find_passages(
        spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, words int, mark string"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, window int"))
    got = {r.doc_id: (r.n_words, sum(s.end - s.begin for s in r.spans), r["items"]) for r in got.collect()}
    assert got == direct(docs, items)


def test_other_windows_and_a_very_long_text(spark):
    docs, items = sample()
    passage = "q0 q1 q2 q3 q4 q5 q6 q7 q8 q9 q10 q11"
    docs = docs[:40] + [(200, "filler words here " * 70_000 + passage + " end" * 3)]
    items = [*items, (30, passage)]
    frames = [spark.createDataFrame(docs, "doc_id long, text string"),
              spark.createDataFrame(items, "item_id long, text string")]
    for size in (5, 7, 12):
        got = {r.doc_id: (r.n_words, sum(s.end - s.begin for s in r.spans), r["items"])
               for r in find_passages(*frames, window=size).collect()}
        assert got == direct(docs, items, size)


def test_clean_documents_stay(spark):
    docs, items = sample()
    found = direct(docs, items)
    left = drop_contaminated(spark.createDataFrame(docs * 2, "doc_id long, text string"),
                             spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in left) == sorted(2 * [d for d, f in found.items() if not f[1]])


def test_rows_without_an_id_are_searched(spark):
    items = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    docs = spark.createDataFrame([(None, "so a b c d e f g h i j."), (1, "clean")], "doc_id long, text string")
    got = {r.doc_id: ([tuple(s) for s in r.spans], r["items"]) for r in find_passages(docs, items).collect()}
    assert got == {None: ([(1, 11)], ["1"]), 1: ([], [])}
    more = docs.union(spark.createDataFrame([(None, "clean as well"), (None, "clean as well"), (None, None)], docs.schema))
    left = [tuple(r) for r in drop_contaminated(more, items).collect()]
    assert sorted(left, key=str) == sorted([(1, "clean"), (None, None), *[(None, "clean as well")] * 2], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert find_passages(docs.limit(0), items).count() == 0
    assert find_passages(docs, items.limit(0)).first().spans == []
    assert drop_contaminated(docs, items.limit(0)).count() == 1
