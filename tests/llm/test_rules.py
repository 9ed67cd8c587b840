"""Text statistics against a direct count, and learned rules on held-out labels."""

from __future__ import annotations

import random
import re

import pytest

from wayfare.llm import rules
from wayfare.llm.rules import learn_rules, rule_decisions, text_statistics
from tests.conftest import data_dir


def direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = {j for i, g in enumerate(grams) if grams.count(g) > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(hit))


@pytest.mark.parametrize("bits", [rules.POSITION_BITS, 3])
def test_statistics(spark, monkeypatch, bits):
    monkeypatch.setattr(rules, "POSITION_BITS", bits)
    rng = random.Random(1)
    texts = [None, "", " ", "a", "a b", "a a a a", "é#|<\n\n \nx\nx\r\nx", "a b c a b c a"]
    texts += ["".join(rng.choice(["a", "b", "ü", "#"]) + rng.choice([" ", "\n", "\t\v"])
                      for _ in range(rng.randrange(200))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, words int, h string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in text_statistics(docs).collect()}
    assert got == {i: direct(t) for i, t in enumerate(texts)}


def test_rules_reject_bad_documents_and_keep_good_ones(spark):
    root = data_dir("sf0.1")
    rows = rule_decisions(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    rows = [r for r in rows.collect() if not r.base_failed]
    right = {q: sum(r.kept == q for r in rows if r.quality == q) / sum(r.quality == q for r in rows)
             for q in (0, 1)}
    assert right[1] > 0.97 and right[0] > 0.8, right


def test_no_rules_without_both_labels(spark):
    stats = text_statistics(spark.createDataFrame([(1, "a"), (None, None)], "doc_id long, text string"))
    assert learn_rules(stats.selectExpr("*", "true as bad")) == []
    assert learn_rules(stats.selectExpr("*", "true as bad").limit(0)) == []
