"""Fixity audit of replicated web archives with Merkle trees.

A replica is a table of records with their ``archive`` file, ``offset`` and
``payload``. Every record has a digest, and ordered ranges of offsets have
the digest of what they hold, level by level up to one root for each file.
The audit compares the roots and goes down only where they differ, so that a
sound file costs one comparison and a damaged record is found by reading the
digests along its own branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.session import cut_lineage

#: Bytes of the smallest ranges, and how many ranges make one of the next level.
RANGE_BYTES = 1 << 18
FANOUT = 8
LEVELS = 3


def response_records(pages: DataFrame, per_file: int = 500) -> DataFrame:
    """WARC response records of crawled pages, ``per_file`` page ids to a file.

    ``pages`` has ``page_id``, ``url`` and ``html``; NULL is an empty value.
    Rows with equal ids follow each other in the order of their contents.
    """
    html = F.coalesce("html", F.lit(""))
    lines = ["WARC/1.1", "WARC-Type: response", F.concat(F.lit("WARC-Target-URI: "), F.coalesce("url", F.lit(""))),
             F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
             "Content-Type: text/html",
             F.concat(F.lit("Content-Length: "), F.octet_length(html).cast("string")), "", html, "", ""]
    text = F.concat_ws("\r\n", *(F.lit(x) if isinstance(x, str) else x for x in lines))
    number = F.coalesce(F.floor(F.col("page_id") / per_file), F.lit(-1))
    records = pages.select(F.format_string("crawl-%08d.warc", number).alias("archive"), "page_id",
                           text.cast("binary").alias("payload"))
    # A file holds a bounded number of records, so its running length is one small window.
    w = Window.partitionBy("archive").orderBy("page_id", "payload").rowsBetween(Window.unboundedPreceding, -1)
    return records.select("archive", F.coalesce(F.sum(F.octet_length("payload")).over(w), F.lit(0)).cast("long")
                          .alias("offset"), "payload")


def _digests(records: DataFrame) -> DataFrame:
    """One row for each place; records written twice to a place count together."""
    each = records.where(F.col("archive").isNotNull() & F.col("offset").isNotNull()).select(
        "archive", "offset", F.sha2(F.coalesce("payload", F.lit(b"")), 256).alias("digest"))
    return cut_lineage(each.groupBy("archive", "offset").agg(
        F.concat_ws("", F.array_sort(F.collect_list("digest"))).alias("digest")))


def _range(level: int) -> Column:
    return F.floor(F.col("offset") / (RANGE_BYTES * FANOUT ** (level - 1)))


def _tree(digests: DataFrame) -> list[DataFrame]:
    """Levels from ranges of records up to the root of each file."""
    levels, below = [], digests
    for level in range(1, LEVELS + 2):
        node = F.lit(0).cast("long") if level > LEVELS else _range(level)
        below = below.groupBy("archive", node.alias("node")).agg(
            F.min("offset").alias("offset"),
            F.array_sort(F.collect_list(F.struct("offset", "digest"))).alias("parts"))
        # Kept, since the next level and the comparison both read it.
        below = cut_lineage(below.select("archive", "node", "offset", F.sha2(F.to_json("parts"), 256).alias("digest")))
        levels.append(below)
    return levels


def audit(replica: DataFrame, other: DataFrame) -> DataFrame:
    """Places where two replicas differ: ``archive``, ``offset`` and ``state``.

    ``state`` is ``damaged`` (different contents), ``missing`` (not in
    ``other``) or ``extra`` (only there). A NULL payload is an empty one;
    records without a file or an offset have no place and are left out.
    """
    a, b = _digests(replica), _digests(other)
    trees = list(zip(_tree(a), _tree(b)))

    def differing(x, y, key):
        x, y = x.select(*key, F.col("digest").alias("one")), y.select(*key, F.col("digest").alias("two"))
        return x.join(y, key, "full").where(~F.col("one").eqNullSafe(F.col("two")))
    key = ["archive", "node"]
    open_nodes = cut_lineage(differing(*trees[-1], key).select("archive", F.lit(None).cast("long").alias("node")))
    for level in range(LEVELS, 0, -1):
        x, y = trees[level - 1]
        if level == LEVELS:
            x, y = (t.join(open_nodes.select("archive"), "archive", "left_semi") for t in (x, y))
        else:
            parent = F.floor(F.col("node") / FANOUT)
            x, y = (t.withColumn("parent", parent).join(
                open_nodes.select("archive", F.col("node").alias("parent")), ["archive", "parent"], "left_semi")
                for t in (x, y))
        open_nodes = differing(x, y, key).select(*key)
    a, b = (t.withColumn("node", _range(1)).join(open_nodes, key, "left_semi") for t in (a, b))
    return differing(a, b, ["archive", "offset"]).select(
        "archive", "offset", F.when(F.col("two").isNull(), "missing").when(F.col("one").isNull(), "extra")
        .otherwise("damaged").alias("state"))
