"""Budgets against step-by-step filling, and prefixes against a full sort."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from wayfare.llm.mixture import leaf_budgets, mix, source_domain

LEAVES = [("a", "en", "s1", 100), ("a", "en", "s2", 900), ("a", "de", "s1", 50), ("b", "en", "s3", 5000),
          ("b", "", "s4", 10), ("c", "en", "s5", 0)]


def fill(budget, children):
    """Divide step by step: give by weight, cap, and give again what is left."""
    given = dict.fromkeys(children, 0.0)
    while budget > 1e-9 and (free := [k for k in children if given[k] < children[k][0] - 1e-9]):
        total, left = sum(children[k][1] for k in free), 0.0
        for k in free:
            add = budget * children[k][1] / total
            take = min(add, children[k][0] - given[k])
            given[k] += take
            left += add - take
        budget = left
    return given


def test_shortages_go_to_siblings_before_they_leave_a_node(spark):
    df = spark.createDataFrame(LEAVES, "domain string, lang string, source string, tokens long")
    weights = {("a",): 3.0, ("b",): 1.0, ("c",): 1.0, ("a", "de"): 500.0}
    got = {(r.domain, r.lang, r.source): r.budget for r in leaf_budgets(df, 0.4, 2.0, 0.7, weights).collect()}

    def node(path):
        tokens = sum(x[3] for x in LEAVES if x[:len(path)] == path)
        return 2.0 * tokens, max(weights.get(path, tokens ** 0.7), 1e-9)
    want, level = {(): 0.4 * sum(x[3] for x in LEAVES)}, {(): 0.4 * sum(x[3] for x in LEAVES)}
    for depth in (1, 2, 3):
        want = {}
        for parent, budget in level.items():
            children = {x[:depth] for x in LEAVES if x[:depth - 1] == parent}
            want |= fill(budget, {c: node(c) for c in children})
        level = want
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want), (got, want)


def test_each_leaf_reads_whole_passes_and_a_prefix(spark):
    rows = [(i, "w " * (i % 17), ["en", "de", None][i % 3], f"src{i % 5}", i, "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens int, epoch string")
    got = mix(docs, source_domain(2), share=1.1, max_epochs=3.0).collect()
    total = sum(i % 17 for i in range(3000))
    assert abs(sum(r.tokens for r in got) - 1.1 * total) < 17 * 15
    seen = defaultdict(set)
    for r in got:
        assert r.row.doc_id not in seen[r.epoch]
        seen[r.epoch].add(r.row.doc_id)
    assert seen[1] <= seen[0] and got[0].row.asDict().keys() == set(docs.columns)
    again = mix(docs.repartition(7), source_domain(2), share=1.1, max_epochs=3.0).collect()
    assert sorted((r.epoch, r.row.doc_id) for r in again) == sorted((r.epoch, r.row.doc_id) for r in got)


def test_sources_at_their_target_weights_keep_every_document(spark):
    rows = [(i, "w " * (1 + i // 4 % 9), "en", f"src{i % 4}") for i in range(720)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert sorted(r.row.doc_id for r in mix(docs, source_domain(2)).collect()) == list(range(720))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, None, None), (1, "", "en", "s"), (1, "", "en", "s")],
                                 "doc_id long, text string, lang string, source string")
    assert mix(docs, F.lit(None), share=1.0).count() == 3
    assert mix(docs.limit(0), source_domain()).count() == 0
