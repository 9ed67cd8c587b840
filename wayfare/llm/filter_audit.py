"""What each text filter removes, by the order in which filters are applied.

Every filter has a table of the ids that fail it. Filter by filter, a
left-semi join with that table takes out the documents that fail and a
left-anti join those that pass, which leaves classes of documents that fail
the same filters. What survives a sequence of filters, and what each step
removes, is a sum over these few classes, so any number of orders costs one
pass over the ids. Texts are read once and never shuffled.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.batches import pieces, text_slices
from wayfare.llm.components import looked_up, stored
from wayfare.session import scratch_path

#: Conditions on a text's counts under which it fails a filter.
TEXT_FILTERS = {
    "A": "words < 50",
    "B": "100 * different < 65 * words",
    "C": "100 * capitals > 5 * characters",
    "D": "symbols > 0",
}
#: The filter that fails texts equal to one with a smaller id.
COPIES = "E"
_COUNTS = ["words", "different", "capitals", "characters", "symbols"]
_CAPITAL, _CHARACTER, _SYMBOL = np.zeros((3, 256), np.int64)
_CAPITAL[65:91] = 1
_CHARACTER[[b for b in range(256) if b & 0xC0 != 0x80]] = 1
_SYMBOL[list(b"#$%&*|")] = 1


def _text_counts(batches):
    """Replace ``text`` by its counts of words, characters and so on."""
    for part, data, begin, end in text_slices(batches):
        counts = []
        for b, e in zip(begin, end):
            words, different = 0, set()
            for piece in pieces(data[b:e].tobytes()):
                some = piece.split()
                words += len(some)
                different.update(some)
            counts.append((words, len(different)))
        columns = list(np.array(counts).T)
        for kind in (_CAPITAL, _CHARACTER, _SYMBOL):
            total = np.concatenate([[0], np.cumsum(kind[data])])
            columns.append(total[end] - total[begin])
        kept = part.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, columns)],
                                         names=[*kept.schema.names, *_COUNTS])


def failing_ids(docs: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The rows of ``docs`` without text, and for each filter the ``row``s that fail it.

    ``row`` is a document's id and a hash of its text, so that rows that
    share an id, or have none, stay apart unless their texts are equal.
    """
    text = F.coalesce("text", F.lit(""))
    counts = "doc_id long, part string, digest string, hash long, " + ", ".join(f"{c} long" for c in _COUNTS)
    facts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
                         F.md5(text).alias("digest"), F.xxhash64(text).alias("hash"), "text")
             .mapInArrow(_text_counts, counts))
    failed = F.array_compact(F.array(*(F.when(F.expr(rule), name) for name, rule in TEXT_FILTERS.items())))
    facts = stored(facts.select("doc_id", "part", "digest", F.struct("doc_id", "hash").alias("row"), failed.alias("failed")))

    copies = facts.groupBy("digest").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    later = looked_up(facts, stored(copies), "digest").where("least < coalesce(doc_id, least + 1)")
    failing = (facts.select("row", F.explode("failed").alias("filter"))
               .union(later.select("row", F.lit(COPIES))).distinct())
    path = scratch_path(docs.sparkSession, "failing")
    failing.write.partitionBy("filter").parquet(path)
    failing = docs.sparkSession.read.schema(failing.schema).parquet(path)
    return (facts.select("doc_id", "part", "row"),
            {name: failing.where(F.col("filter") == name).select("row") for name in [*TEXT_FILTERS, COPIES]})


def classes(rows: DataFrame, relations: list[DataFrame]) -> DataFrame:
    """Add ``found``: bit i is set if the row has a match in ``relations[i]``."""
    rows = rows.withColumn("found", F.lit(0))
    for i, ids in enumerate(relations):
        matched = rows.join(ids, ids.columns, "left_semi").withColumn("found", F.col("found") + (1 << i))
        rows = stored(matched.unionByName(rows.join(ids, ids.columns, "left_anti")))
    return rows


def _total(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each step removes from each source, for every order of the filters.

    ``docs`` has ``doc_id``, ``text`` and ``source``, ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; other columns are ignored. NULL
    texts and sources are empty ones. Of equal texts, those with the smallest
    id pass the filter on copies; rows without an id come after all others,
    and pass if no row with their text has one. Repeated rows all count. An
    empty table has no rows in the result.

    Each row of the result is a ``part`` (source), ``filter_order`` and
    ``step``, with the documents that are ``kept`` after the step, ``removed``
    by it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing no other filter), those removed that are
    labelled good or toxic, and ``shapley``: what its filter removes, summed
    over all orders.
    """
    rows, failing = failing_ids(docs)
    names = list(failing)
    marks = [labels.where("quality = 1").select("doc_id"), labels.where("toxic = 1").select("doc_id")]
    found = classes(rows, [*failing.values(), *marks]).groupBy("part", "found").agg(F.count("*").alias("n"))

    bit = {name: 1 << i for i, name in enumerate(names)}
    orders = [("".join(order), step + 1, sum(bit[f] for f in order[:step]), bit[order[step]])
              for order in permutations(names) for step in range(len(names))]
    steps = F.array(*(F.struct(F.lit(before).alias("before"), F.lit(own).alias("own"))
                      for before, own in sorted({o[2:] for o in orders})))
    found = found.select("part", "n", "found", F.explode(steps).alias("s")).select("part", "n", "found", "s.*")

    def fails(filters: str | Column) -> Column:
        return F.col("found").bitwiseAND(F.col(filters) if isinstance(filters, str) else filters) != 0
    removed = fails("own") & ~fails("before")
    good, toxic = (fails(F.lit(1 << len(names) + i)) for i in range(2))
    figures = found.groupBy("part", "before", "own").agg(
        _total(~fails("own") & ~fails("before")).alias("kept"), _total(removed).alias("removed"),
        _total(fails("own") & fails("before")).alias("redundant"),
        _total(F.col("found").bitwiseAND(F.lit((1 << len(names)) - 1)) == F.col("own")).alias("unique_fails"),
        _total(removed & good).alias("good_lost"), _total(removed & toxic).alias("toxic_lost"))
    orders = docs.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, own int")
    return figures.join(F.broadcast(orders), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley"))


def filter_interactions(spark, root) -> DataFrame:
    """What five text filters remove in each order, by source."""
    return audit_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
