"""A training mixture with target weights for domains, languages and sources.

The token budget runs down a tree of domain, language and source. Each node
divides its budget among its children by weight; what a child cannot take,
because its texts would repeat more often than allowed, goes to its siblings
first and only what all of them cannot take leaves the node. A source (leaf)
spends its budget on whole passes over its documents and on a prefix of one
more pass, each pass in an order of its own that the seed decides.

The order is by hash, so the prefix is a threshold on the hash: it is found
from token sums of hash ranges, and the documents are never sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.session import cut_lineage

LEVELS = ["domain", "lang", "source"]
#: Leaves are broadcast to the documents up to this number.
BROADCAST_LEAVES = 100_000
#: A leaf's hashes fall into 2 ** RANGE_BITS ranges; only one is looked at row by row.
RANGE_BITS = 12


def word_count() -> Column:
    """Words of the text, the default measure of its tokens."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))


def _divide(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Set ``budget`` of the nodes from ``given``, the budget of their parent.

    With the children in order of capacity per weight, those that are filled
    come first; the others share the rest by weight.
    """
    order = [F.col("capacity") / F.col("weight"), *LEVELS]
    w = Window.partitionBy(*(parent or [F.lit(0)])).orderBy(*order)
    before = F.coalesce(F.sum("capacity").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    heavier = F.sum("weight").over(w.rowsBetween(0, Window.unboundedFollowing))
    full = before + F.col("capacity") / F.col("weight") * heavier <= F.col("given")
    nodes = nodes.withColumn("full", full)
    every = Window.partitionBy(*(parent or [F.lit(0)]))
    rest = F.col("given") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(every)
    budget = F.when(F.col("full"), F.col("capacity")).otherwise(F.try_divide(rest * F.col("weight"), open_weight))
    return nodes.withColumn("budget", budget).drop("full", "given")


def leaf_budgets(leaves: DataFrame, share: float, max_epochs: float, even: float,
                 weights: dict | None = None) -> DataFrame:
    """Tokens that each leaf gives to the mixture.

    ``leaves`` has the tree's levels and ``tokens``. The mixture has ``share``
    times all tokens, or what ``max_epochs`` passes can give. A node weighs
    ``tokens ** even`` unless ``weights`` maps its path, such as
    ``("web", "en")``, to another weight.
    """
    top = leaves.agg(F.coalesce(F.sum("tokens") * share, F.lit(0.0)).alias("given"))
    given = top.select(F.lit(0).alias("root"), "given")
    parent: list[str] = []
    for depth in range(1, len(LEVELS) + 1):
        path = LEVELS[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens"))
        weight = F.pow("tokens", F.lit(even))
        for node, value in (weights or {}).items():
            if len(node) == depth:
                same = F.lit(True)
                for c, v in zip(path, node):
                    same &= F.col(c) == v
                weight = F.when(same, F.lit(float(value))).otherwise(weight)
        nodes = nodes.select(*path, *(F.lit("").alias(c) for c in LEVELS[depth:]), "tokens",
                             (F.col("tokens") * max_epochs).alias("capacity"),
                             F.greatest(weight, F.lit(1e-9)).alias("weight"))
        on = parent or ["root"]
        nodes = (nodes if parent else nodes.withColumn("root", F.lit(0))).join(given, on)
        budgets = _divide(nodes, parent)
        given = budgets.select(*path, F.col("budget").alias("given"))
        parent = path
    return budgets.select(*LEVELS, "tokens", "budget")


def mix(docs: DataFrame, domain: Column, share: float = 1.0, max_epochs: float = 2.0, even: float = 0.7,
        weights: dict | None = None, seed: int = 1, tokens: Column | None = None) -> DataFrame:
    """The mixture: one struct ``row`` with the columns of ``docs`` for each
    time a document is read, with ``domain``, ``tokens`` and ``epoch`` from 0.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; a NULL
    language, source or domain is a node of its own. Repeated rows are chosen
    together. Documents without tokens cost nothing and stay while their
    leaf has a budget for their place in the order.
    """
    names = [F.coalesce(c.cast("string"), F.lit("")).alias(n)
             for n, c in zip(LEVELS, (domain, F.col("lang"), F.col("source")))]
    count = (word_count() if tokens is None else tokens).cast("long")
    small = cut_lineage(docs.select(*names, count.alias("tokens"), F.xxhash64("doc_id").alias("id")))
    leaves = leaf_budgets(small.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), share, max_epochs,
                          even, weights)
    passes = F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(1)).cast("int")
    leaves = cut_lineage(leaves.select(*LEVELS, passes.alias("passes"), "budget",
                                       (F.col("budget") - passes * F.col("tokens")).alias("rest")))
    if leaves.count() <= BROADCAST_LEAVES:
        leaves = F.broadcast(leaves)

    def place(epoch):
        return F.shiftrightunsigned(F.xxhash64("id", epoch, F.lit(seed)), 1)
    last = small.join(leaves, LEVELS).select(*LEVELS, "tokens", "rest", place(F.col("passes")).alias("place"))
    last = last.withColumn("range", F.shiftright("place", 63 - RANGE_BITS))
    w = Window.partitionBy(*LEVELS).orderBy("range")
    sums = last.groupBy(*LEVELS, "range", "rest").agg(F.sum("tokens").alias("sum"))
    sums = sums.withColumn("before", F.sum("sum").over(w) - F.col("sum"))
    edge = (sums.where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("sum") > F.col("rest")))
            .select(*LEVELS, "range", "before"))
    within = Window.partitionBy(*LEVELS).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cut = (last.join(F.broadcast(edge) if leaves.count() <= BROADCAST_LEAVES else edge, [*LEVELS, "range"])
           .withColumn("spent", F.col("before") + F.sum("tokens").over(within))
           .groupBy(*LEVELS).agg(
               F.coalesce(F.max(F.when(F.col("spent") <= F.col("rest"), F.col("place"))),
                          F.shiftleft(F.min("range"), 63 - RANGE_BITS) - 1).alias("cut")))
    plan = cut_lineage(leaves.join(cut, LEVELS, "left").select(*LEVELS, "passes", F.coalesce(
        "cut", F.lit(-1)).alias("cut")))
    if plan.count() <= BROADCAST_LEAVES:
        plan = F.broadcast(plan)
    rows = docs.select(F.struct(*docs.columns).alias("row"), *names, count.alias("tokens"),
                       F.xxhash64("doc_id").alias("id")).join(plan, LEVELS)
    times = F.col("passes") + (place(F.col("passes")) <= F.col("cut")).cast("int")
    return (rows.withColumn("times", times).where("times > 0")
            .select("row", *LEVELS, "tokens", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch")))


def source_domain(domains: int = 4) -> Column:
    """Domain of a document by the number in its source's name, for corpora
    whose sources are numbered and not yet described."""
    number = F.regexp_extract("source", r"(\d+)", 1).try_cast("long")
    return F.concat(F.lit("domain "), F.pmod(F.coalesce(number, F.lit(0)), F.lit(domains)))


def mixed_sources(spark, root) -> DataFrame:
    """Documents of the training mixture with their tree path and epoch."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return mix(docs.select("doc_id", "text", "lang", "source"), source_domain()).select(
        "row.doc_id", *LEVELS, "tokens", "epoch")
