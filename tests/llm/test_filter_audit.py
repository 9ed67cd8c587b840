"""The audit of filters against applying every order to the documents."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from wayfare.llm.filter_audit import audit_filters


def failed(rows):
    least = {}
    for i, text, _ in rows:
        if i is not None:
            least[text or ""] = min(i, least.get(text or "", i))
    out = []
    for i, text, _ in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": text in least and (i is None or least[text] < i)}
        out.append({f for f, bad in fails.items() if bad})
    return out


def direct(rows, good, toxic):
    fails = failed(rows)
    out, shapley = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        for order in permutations("ABCDE"):
            left = [n for n, r in enumerate(rows) if (r[2] or "") == part]
            everyone = left
            for step, f in enumerate(order):
                gone = [n for n in left if f in fails[n]]
                left = [n for n in left if f not in fails[n]]
                before = [n for n in everyone if f in fails[n] and n not in gone]
                shapley[part, f] += len(gone)
                out[part, "".join(order), step + 1] = [
                    len(left), len(gone), len(before), sum(fails[n] == {f} for n in everyone),
                    sum(rows[n][0] in good for n in gone), sum(rows[n][0] in toxic for n in gone)]
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def sample():
    rng = random.Random(3)
    rows = [(1, None, None), (2, "", "a"), (None, "", "a"), (None, "alone", "b"), (None, "alone", "b"),
            (3, "Ä b " * 400_000, "b"), (4, "x" * 3_000_000, "b")]
    for n in range(80):
        words = [rng.choice(["Word", "word", "größe", "C", "50%", "a|b"] if n % 3 == 0 else [f"w{k}" for k in range(200)])
                 for _ in range(rng.choice([20, 49, 50, 120]))]
        for _ in range(rng.choice([1, 1, 3])):
            rows.append((10 + len(rows), rng.choice([" ", "\n", "\t "]).join(words), rng.choice(["a", "b", None])))
    return rows + [rows[-1], (rows[-1][0], "another text", "a")]


def test_every_order_equals_filtering_in_turn(spark):
    rows = sample()
    rng = random.Random(4)
    ids = sorted({r[0] for r in rows if r[0]})
    labels = [(i, rng.randint(0, 1), rng.randint(0, 1)) for i in ids[::2]] + [(None, 1, 1), (10 ** 9, 1, 0)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, filter string")
    got = audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    want = direct(rows, {i for i, q, _ in labels if q and i}, {i for i, _, t in labels if t and i})
    assert len(got) == len(want) == 600 * len({r[2] or "" for r in rows})
    assert set(map(tuple, got)) == want


def test_empty_table(spark):
    empty = audit_filters(spark.createDataFrame([], "doc_id long, text string, source string"),
                          spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert empty.collect() == []
