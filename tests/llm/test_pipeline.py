"""The stages keep clean documents and let their decisions take effect."""

from __future__ import annotations

from corpus_pipeline import STAGES, run
from tests.conftest import data_dir


def test_stages(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    counts = [docs.count()]
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, root).checkpoint()
        assert kept.columns == docs.columns
        docs = kept
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] > 0.5 * counts[0]
    shards = run(spark, root)
    assert shards.count() == counts[-1]
