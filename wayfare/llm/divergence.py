"""How the sources of each language differ in their words.

Copies of a text say nothing new about its words, so documents with the same
text and language are one text with a number of copies for each source. Each
text is split into terms once, and its term counts and document frequencies
are added as often as each source has it.

Sources are compared by the shares of terms in parts of ``SCALE``, rounded up
to be at least 1, in whole numbers throughout. A term that a source lacks has
the same small share as any other that it lacks. So the sum over all terms of
a language starts from two sources without any term, and only the terms that
each has, and those that both have, correct it.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.batches import pieces
from wayfare.llm.components import stored

SCALE = 1_000_000_000
#: Terms that a task counts before it passes them on.
HELD_TERMS = 500_000
#: Terms are runs of ASCII letters and non-ASCII characters; A-Z count as a-z.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _count_terms(batches):
    """Rows (lang, term, place of the source, count, docs), partly summed, from (lang, text, copies)."""
    names = ["lang", "term", "place", "count", "docs"]

    def rows(totals):
        found = [(lang, term.decode("utf-8", "replace"), place, n, docs[term])
                 for (lang, place), (counts, docs) in totals.items() for term, n in counts.items()]
        columns = [list(c) for c in zip(*found)] or [[] for _ in names]
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    totals = defaultdict(lambda: (Counter(), Counter()))
    for batch in batches:
        for lang, text, copies in zip(*(c.to_pylist() for c in batch.columns)):
            has = [(totals[lang, place], n) for place, n in enumerate(copies) if n]
            seen: set = set()
            for piece in pieces(text.encode().translate(_TERM_BYTES)):
                terms = piece.split()
                seen.update(terms)
                if len(has) == 1 and has[0][1] == 1:
                    has[0][0][0].update(terms)
                else:
                    some = Counter(terms)
                    for (counts, _), n in has:
                        counts.update({t: n * k for t, k in some.items()})
            for (_, docs), n in has:
                docs.update(seen if n == 1 else dict.fromkeys(seen, n))
        if sum(len(counts) for counts, _ in totals.values()) > HELD_TERMS:
            yield rows(totals)
            totals.clear()
    yield rows(totals)


def term_counts(docs: DataFrame, sources: list[str], least_docs: int) -> DataFrame:
    """``lang`` and ``term`` of terms in ``least_docs`` documents, ``all``
    occurrences, and ``has``: the ``source``s with the term and their ``count``s.

    There is a column of copies for each source, and terms are shuffled once.
    """
    copies = docs.groupBy("lang", "text").agg(*(F.count_if(F.col("source") == s).alias(f"n{i}")
                                                for i, s in enumerate(sources)))
    counts = copies.select("lang", "text", F.array(*(f"n{i}" for i in range(len(sources)))).alias("copies"))
    name = F.get(F.array(*map(F.lit, sources)), F.col("place")).alias("source")
    return (counts.mapInArrow(_count_terms, "lang string, term string, place int, count long, docs long")
            .repartition("lang", "term").groupBy("lang", "term", "place")
            .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("count").alias("all"), F.sum("docs").alias("docs"),
                                         F.collect_list(F.struct(name, "count")).alias("has"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def _share(count: str, size: str) -> Column:
    """1 + floor(SCALE * (count + 1) / size), exact for any long count."""
    return F.expr(f"1 + (cast({count} + 1 as decimal(20, 0)) * {SCALE}BD) div cast({size} as decimal(20, 0))")


def _gap(p: str, q: str) -> Column:
    return F.expr(f"(({p}) - ({q})) * (({p}) - ({q})) div ({q})")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """Sources that differ most from each source, and the terms that mark it.

    ``docs`` has ``text``, ``lang`` and ``source``; NULL counts as empty text
    and other columns are ignored. A language keeps the terms that occur in
    ``least_docs`` of its documents; repeated rows are documents of their
    own. With p a source's share of a term and q that of another source, or
    of the whole language, the gap is (p - q) ** 2 / q, rounded down. The
    result has ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``:

    * part ``pair``: every other source of the language with the sum of the
      gaps over all kept terms, 0 if there are none;
    * part ``term``: the ``top`` terms that the source has in a larger share
      than its language, with their gaps.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")))
    groups = stored(docs.select("lang", "source").distinct())
    # The result has a row for each pair of sources, so their names are few.
    sources = sorted(r[0] for r in groups.select("source").distinct().collect()) or [""]
    terms = stored(term_counts(docs, sources, least_docs))

    langs = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("all").alias("lang_n"))
    found = terms.select("lang", "term", "all", F.inline("has"))
    sizes = (groups.join(found.groupBy("lang", "source").agg(F.sum("count").alias("n")), ["lang", "source"], "left")
             .join(langs, "lang", "left").na.fill(0, ["n", "v", "lang_n"]))
    sizes = stored(sizes.withColumn("size", F.col("n") + F.col("v"))
                   .withColumn("none", F.when(F.col("v") > 0, _share("0", "size"))))
    shares = found.join(sizes, ["lang", "source"]).select(
        "lang", "source", "term", "none", _share("count", "size").alias("p"), _share("all", "lang_n + v").alias("q"))

    marking = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                           _gap("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    marking = marking.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return marking.union(_pairs(shares, sizes).withColumn("rank", F.row_number().over(order)))


def _pairs(shares: DataFrame, sizes: DataFrame) -> DataFrame:
    """The summed gaps from each source to every other one of its language."""
    pairs = stored(sizes.select("lang", "source", "v", F.col("none").alias("p0")).join(
        sizes.select("lang", F.col("source").alias("item"), F.col("none").alias("q0")), "lang").where("source != item"))
    # Terms of one source with equal shares have equal gaps, so they are compared together.
    own = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("n"))
    left = own.join(pairs, ["lang", "source"]).select(
        "lang", "source", "item", (F.col("n") * (_gap("p", "q0") - _gap("p0", "q0"))).alias("value"))
    right = own.withColumnsRenamed({"source": "item", "p": "q"}).join(pairs, ["lang", "item"]).select(
        "lang", "source", "item", (F.col("n") * (_gap("p0", "q") - _gap("p0", "q0"))).alias("value"))
    # A term has one entry for each source at most.
    both = (shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("has"))
            .where(F.size("has") > 1)
            .select("lang", "has", F.explode("has").alias("a")).select("lang", "a", F.explode("has").alias("b"))
            .where("a.source != b.source")
            .select("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"),
                    (_gap("a.p", "b.p") - _gap("a.p", "b.none") - _gap("a.none", "b.p")
                     + _gap("a.none", "b.none")).alias("value")))
    base = pairs.select("lang", "source", "item",
                        F.when(F.col("v") > 0, F.col("v") * _gap("p0", "q0")).otherwise(0).alias("value"))
    return (base.union(left).union(right).union(both).groupBy("lang", "source", "item")
            .agg(F.sum("value").alias("value"))
            .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def source_vocabulary_gaps(spark, root) -> DataFrame:
    """How each source's words differ from its language and from other sources."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
