"""The line field against sums over all label sequences, and its held-out accuracy."""

from __future__ import annotations

import itertools

import numpy as np

from wayfare.llm.quality import document_quality, keep_good, marginals, score_quality, train
from tests.conftest import data_dir


def test_marginals_equal_sums_over_all_sequences():
    rng = np.random.default_rng(1)
    odds, change = rng.normal(size=9), rng.normal(size=(2, 2))
    state, expected = marginals(odds, np.array([4, 0, 1, 4]), change)
    pairs = np.zeros((2, 2))
    for first, n in ((0, 4), (4, 1), (5, 4)):
        total, good, moves = 0.0, np.zeros(n), np.zeros((2, 2))
        for y in itertools.product((0, 1), repeat=n):
            p = np.exp(sum(odds[first + i] * v for i, v in enumerate(y))
                       + sum(change[a, b] for a, b in zip(y, y[1:])))
            total += p
            good += p * np.array(y)
            for a, b in zip(y, y[1:]):
                moves[a, b] += p
        assert np.allclose(state[first:first + n, 1], good / total)
        pairs += moves / total
    assert np.allclose(expected, pairs)


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    got = document_quality(spark, root)
    rows = got.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").collect()
    right = {q: np.mean([r.predicted == q for r in rows if r.quality == q]) for q in (0, 1)}
    assert right[1] > 0.97 and right[0] > 0.85, right
    assert got.count() == spark.read.parquet(f"{root}/documents.parquet").count()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5, "a"), (1, "", 5, "b"), (None, "\n\n", None, None),
                                  (3, "good words here\nand there", 1, "c")],
                                 "doc_id long, text string, score int, quality string")
    labels = spark.createDataFrame([(3, 1), (3, 1), (1, None)], "doc_id long, quality int")
    model = train(docs, labels)
    assert score_quality(docs, model).where("score between 0 and 1").count() == 4
    assert keep_good(docs, model).columns == docs.columns
    empty = train(docs.limit(0), labels.limit(0))
    assert keep_good(docs, empty).count() == 4 and score_quality(docs.limit(0), empty).count() == 0
