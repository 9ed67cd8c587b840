"""Connected components of links between documents, as distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a compressed table in the shared checkpoint folder, read again.

    Spark knows the size of the table, so it broadcasts it only if it is small.
    """
    path = scratch_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) from links ``a``, ``b``.

    Alternates two steps until nothing changes: every node passes its
    smallest neighbour to the larger ones, then to the smaller ones. Long
    chains halve with each round. Each round is written to the shared
    checkpoint folder. Nodes without a link to another are left out.
    """
    links = stored(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                links.select("b", F.col("b").alias("component")).distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))
        )).alias("l")).select("l.*")
        links = stored(small.where("a != b").distinct())


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``table``, which has a row for each ``key`` and
    their number ``n``.

    Keys that hold over a thousandth of all rows, at most a thousand of them,
    are broadcast, so that their rows stay where they are.
    """
    often = F.col("n") * 1000 > (table.agg(F.sum("n")).first()[0] or 0)
    hot, others = F.broadcast(table.where(often)), table.where(~often)
    return rows.join(hot, key).union(rows.join(hot, key, "left_anti").join(others, key)).drop("n")
