"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What speaks for either are the line's own shape
(symbols, capitals, digits, word lengths, repeated words) and that of its
neighbours, together with the state of the line before. The field is fitted
to documents labelled as a whole, whose lines all take the document's label.
The forward-backward marginals of a document's lines, weighted by their
lengths, make its score, which a logistic curve turns into a probability.

The fit sees a bounded sample of labelled documents; scoring reads every
line of every document inside Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.batches import text_slices, word_hashes

#: Most labelled documents of each class that the fit uses.
SAMPLE_PER_CLASS = 2_000
#: Documents of more lines are not in the fit, whose features the driver holds.
SAMPLE_LINES = 250
#: Documents are rejected below this score.
THRESHOLD = 0.3
_READ_BYTES = 1 << 20
_SHAPE = 10

_KIND = np.full(256, 6, np.int64)
for _kind, _bytes in enumerate([b"#*$%&|<>=~^_{}[]\\@", b"!?", bytes(range(65, 91)), bytes(range(97, 123)),
                                b"0123456789", b" \t\r\v\f"]):
    _KIND[list(_bytes)] = _kind


def line_features(data, begin, end):
    """(row, length, features) of every line; each row has at least one."""
    newline = np.flatnonzero(data == 10)
    start = np.concatenate([begin, newline + 1])
    row = np.concatenate([np.arange(len(begin)), np.searchsorted(begin, newline, "right") - 1])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    last = np.ones(len(row), bool)
    last[:-1] = row[1:] != row[:-1]
    stop = np.where(last, end[row], np.append(start[1:], 0) - 1)
    length = stop - start
    line_of = np.repeat(np.arange(len(row)), np.where(last, length, length + 1))
    kinds = np.bincount(line_of * 7 + _KIND[data], minlength=7 * len(row)).reshape(-1, 7)
    word_row, place, h = word_hashes(data, begin)
    line = line_of[place] if len(place) else place
    words = np.bincount(line, minlength=len(row))
    again = np.zeros(len(h), bool)
    again[1:] = (h[1:] == h[:-1]) & (word_row[1:] == word_row[:-1])
    again = np.bincount(line[again], minlength=len(row))
    size = np.maximum(length, 1)
    own = np.column_stack([
        np.sqrt(kinds[:, [0, 1, 2, 4]] / size[:, None]), kinds[:, 3] / size, kinds[:, 5] / size,
        again / np.maximum(words, 1), np.minimum(size / np.maximum(words, 1), 30) / 10,
        np.log1p(length) / 5, length == 0]).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:][~last[:-1]] = own[:-1][~last[:-1]]
    after[:-1][~last[:-1]] = own[1:][~last[:-1]]
    return row, length, np.hstack([own, before, after, np.ones((len(own), 1))])


def marginals(odds: np.ndarray, count: np.ndarray, change: np.ndarray):
    """Forward-backward over chains of ``count`` lines: (line x state
    marginals, expected number of each transition)."""
    first = np.cumsum(count) - count
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    local = np.column_stack([1 - good, good])
    forward, backward = local.copy(), np.ones_like(local)
    move = np.exp(change)
    longest = int(count.max(initial=0))
    active = np.searchsorted(-count, -np.arange(longest + 1), "left")   # chains longer than t
    expected = np.zeros((2, 2))
    for t in range(1, longest):
        at = first[:active[t]] + t
        f = (forward[at - 1] @ move) * local[at]
        forward[at] = f / f.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = first[:active[t]] + t
        right = local[at] * backward[at]
        b = right @ move.T
        pair = forward[at - 1][:, :, None] * move * right[:, None, :]
        expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at - 1] = b / b.sum(axis=1, keepdims=True)
    both = forward * backward
    return both / both.sum(axis=1, keepdims=True), expected


@dataclass(frozen=True)
class QualityModel:
    """Weights of the field and of the curve from marginals to a probability."""
    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def raw(self, row, length, features, rows):
        """Log-odds of the length-weighted share of good lines."""
        state, _ = marginals(features @ self.weights, np.bincount(row, minlength=rows), self.change)
        weight = length + 1e-3
        share = np.bincount(row, weight * state[:, 1], rows) / np.bincount(row, weight, rows)
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, row, length, features, rows):
        return 1 / (1 + np.exp(-(self.slope * self.raw(row, length, features, rows) + self.offset)))


def fit(row, length, features, label, prior: float, steps: int = 150) -> QualityModel:
    """Fit to documents with ``label`` 0 or 1; ``prior`` is the share of 1 in
    the population that the (balanced) sample stands for."""
    if not len(label) or label.min() == label.max():
        return QualityModel(np.zeros(features.shape[1]), np.zeros((2, 2)), 0.0,
                            0.0 if not len(label) else float(label[0] * 8 - 4))
    count = np.bincount(row, minlength=len(label))
    gold = label[row].astype(float)
    pairs = np.diag(np.bincount(label, count - 1, 2))
    theta = np.zeros(features.shape[1] + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):         # Adam on the regularised likelihood
        weights, change = theta[:-4], theta[-4:].reshape(2, 2)
        state, expected = marginals(features @ weights, count, change)
        slope = np.concatenate([features.T @ (gold - state[:, 1]), (pairs - expected).ravel()])
        slope = slope / len(gold) - 1e-4 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta = theta + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    model = QualityModel(theta[:-4], theta[-4:].reshape(2, 2))
    x = np.column_stack([model.raw(row, length, features, len(label)), np.ones(len(label))])
    weight = np.where(label == 1, prior / np.mean(label), (1 - prior) / (1 - np.mean(label)))
    curve = np.zeros(2)
    for _ in range(25):                      # Newton steps of a weighted logistic regression
        p = 1 / (1 + np.exp(-x @ curve))
        gradient = x.T @ (weight * (label - p)) - 1e-2 * curve
        curve += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), gradient)
    return QualityModel(model.weights, model.change, float(curve[0]), float(curve[1]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of every fit, a fifth of them by id.
    One without an id has no label and so is in no fit either, but not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit on at most ``per_class`` documents of each ``quality`` label, chosen
    by a hash of their id. Labels other than 0 and 1, held-out documents and
    those of more than ``SAMPLE_LINES`` lines are not used, and of rows that
    share an id one is; without labels of both kinds all documents score alike."""
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out())
             .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality")))
    sizes = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    parts = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
             for q in (0, 1)]
    chosen = parts[0].union(parts[1])        # bounded by the two limits
    texts = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .where(F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) < SAMPLE_LINES)
             .groupBy("doc_id").agg(F.min("text").alias("text"), F.min("quality").alias("quality")))

    def run(batches):
        for part, data, begin, end in text_slices(batches, slice_bytes=_READ_BYTES):
            row, length, features = line_features(data, begin, end)
            flat = pa.array(features.ravel())
            at = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(begin)))])
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(length)),
                 pa.ListArray.from_arrays(pa.array(at * features.shape[1], pa.int32()), flat)],
                names=["doc_id", "quality", "length", "features"])
    sample = texts.mapInArrow(run, "doc_id long, quality int, length array<long>, features array<double>")
    sample = sample.toArrow().sort_by("doc_id")
    label = sample.column("quality").to_numpy().astype(np.int64)
    lengths = sample.column("length").to_pylist()
    row = np.repeat(np.arange(len(label)), [len(x) for x in lengths])
    length = np.array([n for x in lengths for n in x], np.int64)
    features = sample.column("features").combine_chunks().flatten().to_numpy().reshape(-1, 3 * _SHAPE + 1)
    prior = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return fit(row, length, features, label, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every row. NULL and
    empty texts are one empty line."""
    def run(batches):
        for part, data, begin, end in text_slices(batches, slice_bytes=_READ_BYTES):
            score = model.score(*line_features(data, begin, end), len(begin))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score)], names=["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""
    def run(batches):
        for part, data, begin, end in text_slices(batches, slice_bytes=_READ_BYTES):
            score = model.score(*line_features(data, begin, end), len(begin))
            yield part.filter(pa.array(score >= threshold))
    return docs.mapInArrow(run, docs.schema)


def document_quality(spark, root) -> DataFrame:
    """Quality score of every document, with the fifth kept out of the fit marked."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = score_quality(docs, train(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
