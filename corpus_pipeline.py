"""From raw documents to balanced training shards.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), works
on all that the step before kept, and returns a DataFrame; all but the last
return documents. ``run`` writes every step as Parquet and reads it again, so
that a lost executor repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.llm import contamination, mixture, near_copies, quality, sharding
from wayfare.session import scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the line classifier accepts."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture reads them."""
    return mixture.mix(docs, mixture.source_domain()).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The shard and slot of every row of the mixture."""
    return sharding.shard_table(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("mixture", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    base = scratch_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
