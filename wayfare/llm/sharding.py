"""Even shards by vector bin packing of bytes, tokens and rows.

Documents with equal texts form a group that stays in one shard. Small
groups are gathered into many bundles by the hash of their text, so that the
number of things to pack is bounded however large the corpus is. The few
groups that alone hold a noticeable part of a shard are packed on their own,
and a group that is larger than a shard is split by the hash of its ids.
Packing places the largest item first, each into the shard where the dot
product of its (bytes, tokens, rows) with the shard's residual capacity is
highest among the shards with room for it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.session import cut_lineage

#: Bundles of small groups for each shard.
BUNDLES = 500
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item of ``sizes`` (items x dimensions), balanced jointly.

    The first dimension decides which shards have room: an item that fits
    nowhere goes where most of it is left.
    """
    sizes = sizes.astype(float)
    share = sizes / np.maximum(sizes.sum(axis=0), 1) * shards
    left = np.ones((shards, share.shape[1]))
    where = np.zeros(len(share), int)
    for item in np.argsort(-share.max(axis=1), kind="stable"):
        need = share[item]
        fits = left[:, 0] >= need[0]
        if fits.any():
            gain = np.where(fits, left @ need, -np.inf)
            to = int(np.argmax(gain))
        else:
            to = int(np.argmax(left[:, 0]))
        where[item] = to
        left[to] -= need
    return where


def assign_shards(docs: DataFrame, shards: int, bundles: int = BUNDLES) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus a fixed row overhead and ``slot``
    the row's place in its shard, gapless from 0. NULL and empty texts are
    one group; repeated rows are placed like any others. Rows without an id
    come first in their bundle. The driver gets one row for each bundle and piece
    of a large group, at most ``(bundles + 2 / part) * shards``, where a group is
    large from ``part`` = 1 / 200 of a shard.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.xxhash64(body).alias("group"),
        (F.regexp_count(body, F.lit(r"\S+"))).cast("long").alias("tokens"))
    rows = cut_lineage(rows)
    total = rows.agg(F.sum("size")).first()[0] or 0
    piece = max(1, total // (200 * shards))
    large = (rows.groupBy("group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > piece)
             .select("group", F.ceil(F.col("bytes") / piece).alias("pieces")))
    # At most 200 groups for each shard are above the limit.
    rows = rows.join(F.broadcast(large), "group", "left")
    # Large groups are numbered in pieces; those that no shard can hold are also packed in pieces.
    piece = F.when(F.col("pieces").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.col("pieces")))
    rows = rows.withColumn("piece", piece).select(
        "doc_id", "size", "text_crc32", "tokens", "piece",
        F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(bundles * shards)))
        .otherwise(F.xxhash64("group", F.when(F.col("pieces") > 200, F.col("piece")).otherwise(0))).alias("bundle"),
        F.col("pieces").isNotNull().alias("large"))
    key = ["large", "bundle", "piece"]
    stats = rows.groupBy(*key).agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                   F.count("*").alias("rows")).orderBy(*key).collect()
    bundle_of, sums = {}, []
    for s in stats:
        at = bundle_of.setdefault((s.large, s.bundle), len(sums))
        if at == len(sums):
            sums.append([0, 0, 0])
        sums[at] = [x + y for x, y in zip(sums[at], (s.size, s.tokens, s.rows))]
    where = pack(np.array(sums).reshape(-1, 3), shards).tolist()
    filled, plan = [0] * shards, []
    for s in stats:
        shard = where[bundle_of[s.large, s.bundle]]
        plan.append((s.large, s.bundle, s.piece, shard, filled[shard]))
        filled[shard] += s.rows
    plan = docs.sparkSession.createDataFrame(
        plan, "large boolean, bundle long, piece long, shard int, before long")
    place = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("place", place).join(F.broadcast(plan), key)
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("before") + F.col("place") - 1).alias("slot")))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write all rows of the documents, as one folder for each shard.

    Rows with the same id and text, or without an id and with the same text, stay together."""
    # Fields of a struct are equal if both are NULL.
    def row(crc):
        return F.struct(F.col("doc_id").cast("long").alias("doc_id"), crc.alias("crc"))
    placed = (assign_shards(docs, shards).groupBy(row(F.col("text_crc32")).alias("row")).agg(F.min("shard").alias("shard")))
    crc = F.crc32(F.coalesce(F.col("text"), F.lit("")))
    (docs.drop("shard").withColumn("row", row(crc)).join(placed, "row").drop("row")
     .write.partitionBy("shard").parquet(path))


def balanced_shards(spark, root, shards: int = 40) -> DataFrame:
    """Place every document into one of 40 shards of nearly equal bytes."""
    return shard_table(spark.read.parquet(f"{root}/documents.parquet"), shards)


def shard_table(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The shard of every row, with the law that the shards keep."""
    return assign_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
