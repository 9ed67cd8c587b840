"""Benchmark passages in training documents, found by winnowing.

Texts are sequences of lower-cased words. Every ``GRAM`` consecutive words
have a hash, and the smallest hash of each ``window - GRAM + 1`` neighbours
is a fingerprint. Two texts that share ``window`` consecutive words select
the same fingerprint from them, so a join on fingerprints misses no such
span. Each hit is extended word by word in both directions from where the
fingerprints meet, and counts if it reaches ``window`` words. A fingerprint
carries the words around it that this needs, so texts are read once and never
shuffled. Words are compared by 64-bit hashes.

All of it is DataFrame code. Fingerprints of the documents are not shuffled
while those of the benchmark are few enough to broadcast.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import cut_lineage

GRAM = 5
#: Most fingerprints of the benchmark that are broadcast, at about 200 bytes each.
BROADCAST_ROWS = 200_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str = "text") -> Column:
    """Lower-cased words: ASCII letters and digits and all non-ASCII characters."""
    lower = F.translate(F.col(text), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lower, SEPARATORS), ""), F.array().cast("array<string>"))


def _places(df: DataFrame, window: int, short: list[int], *keep: str) -> DataFrame:
    """Add ``places``: where ``words`` can meet another text.

    Each is a fingerprint with the words (as hashes) around it, as far as a
    window with it reaches. For items shorter than a window, whose lengths are
    in ``short``, all runs of that many words are added without surroundings.
    """
    df = df.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    n, more = F.size("hashes"), window - GRAM

    def grams(size):
        return F.transform("hashes", lambda h, i: F.xxhash64(
            h, *(F.get("hashes", i + j) for j in range(1, size))))

    def near(at):
        steps = [*range(-more, 0), *range(GRAM, GRAM + more)]
        return [F.get("hashes", at + j) for j in steps]

    df = df.select(*keep, "hashes", grams(GRAM).alias("grams"))
    smallest = F.transform(
        F.slice("grams", 1, F.greatest(n - (window - 1), F.lit(0))),
        lambda g, i: F.least(g, *(F.get("grams", i + j) for j in range(1, more + 1))) if more else g)
    # The first smallest one of each window; neighbours mostly have it in common.
    chosen = F.array_distinct(F.transform(smallest, lambda least, i: F.coalesce(
        *(F.when(F.get("grams", i + j) == least, i + j) for j in range(more + 1)))))
    places = [F.transform(chosen, lambda at: _place(F.get("grams", at), at, GRAM, near(at)))]

    def runs(size):
        return F.transform(F.slice(grams(size), 1, F.greatest(n - (size - 1), F.lit(0))),
                           lambda g, i: _place(F.xxhash64(g, F.lit(size)), i, size))
    places += map(runs, short)
    return df.select(*keep, n.alias("n_words"), F.concat(*places).alias("places"))


def _place(mark: Column, at, size: int, near=()) -> Column:
    return F.struct(mark.alias("mark"), F.lit(at).cast("int").alias("begin"), F.lit(size).alias("size"),
                    F.array(*near).cast("array<bigint>").alias("near"))


def _equal_words(steps) -> Column:
    """How many of the surrounding words in ``steps`` agree before the first that does not."""
    count = F.lit(len(steps))
    for done, i in reversed(list(enumerate(steps))):
        same = F.coalesce(F.get("near", F.lit(i)) == F.get("item_near", F.lit(i)), F.lit(False))
        count = F.when(same, count).otherwise(done)
    return count


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Spans of ``docs`` that share ``window`` consecutive words with ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; further columns are ignored. An item of fewer words is searched
    as a whole. Returns a row for each ``doc_id`` (repeated ids are one
    document, so are rows without an id): ``n_words``, ``spans`` (``begin``
    and ``end`` in words; overlapping ones are one span) and ``items`` (ids
    found, sorted as text). NULL and empty texts have no words; an item
    without words is in no document. Texts of any length are searched whole.
    """
    if window < GRAM:
        raise ValueError(f"window must be at least {GRAM} words")
    items = cut_lineage(items.select(F.col("item_id").cast("string").alias("item_id"),
                                     words().alias("words")).where(F.size("words") > 0))
    short = sorted(r[0] for r in items.select(F.size("words")).distinct().collect() if r[0] < window)
    # An item has one length only, so other runs of its words would be false places.
    known = _places(items.where(F.size("words") >= window), window, [], "item_id")
    for n in short:
        known = known.union(_places(items.where(F.size("words") == n), window, [n], "item_id"))
    known = cut_lineage(known.select("item_id", F.inline_outer("places")).groupBy(
        F.col("mark").alias("item_mark"), F.col("near").alias("item_near")).agg(F.collect_set("item_id").alias("items")))
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)

    # A place of no size stands for the document itself, which stays without a hit.
    # inline() would also filter by the array's size, and the optimizer would then
    # split the text again for every word; inline_outer() does not.
    itself = F.array(_place(F.xxhash64("doc_id"), 0, 0))
    places = (_places(docs.select("doc_id", words().alias("words")), window, short, "doc_id")
              .select("doc_id", "n_words", F.inline_outer(F.concat(itself, "places"))))
    more = window - GRAM
    before, after = _equal_words(range(more - 1, -1, -1)), _equal_words(range(more, 2 * more))
    span = F.struct((F.col("begin") - before).alias("begin"), (F.col("begin") + F.col("size") + after).alias("end"))
    hits = places.join(known, (F.col("mark") == F.col("item_mark"))
                       & ((F.size("near") == 0) | (before + after >= more)), "left")
    return hits.where("size = 0 or items is not null").groupBy("doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set(F.when(F.col("size") > 0, span))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    ).select("doc_id", "n_words", _merged("spans").alias("spans"), "items")


def _merged(places: str) -> Column:
    """Sorted places with those that overlap or touch made one."""
    kind = "array<struct<begin: int, end: int>>"
    places = F.col(places)

    def add(spans, p):
        last = F.element_at(spans, -1)
        joined = F.array(F.struct(last["begin"].alias("begin"),
                                  F.greatest(last["end"], p["end"]).alias("end")))
        return F.when(F.size(spans) == 0, F.array(p)).when(
            p["begin"] <= last["end"],
            F.concat(F.slice(spans, 1, F.size(spans) - 1), joined)
        ).otherwise(F.concat(spans, F.array(p))).cast(kind)
    return F.aggregate(places.cast(kind), F.array().cast(kind), add)


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that share no ``window`` words with an item, unchanged.

    Rows that share an id go together; each row without one is judged by its own text.
    """
    own = F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("text"))
    found = (find_passages(docs.select(own.alias("doc_id"), "text"), items, window).where(F.size("spans") > 0)
             .select(F.col("doc_id").alias("found_id")))
    return docs.join(found.hint("shuffle_hash"), own == F.col("found_id"), "left_anti")


def benchmark_passages(spark, root) -> DataFrame:
    """Per document, the words that lie in 10-word windows of benchmark
    items, and which items those are."""
    found = find_passages(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
