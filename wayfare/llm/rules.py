"""Quality rules learned from labelled documents, as Spark conditions.

Sequential covering learns an ordered list of rules for bad documents. A rule
is a conjunction of thresholds on text statistics. It grows by the threshold
that gains most on one part of the labelled documents, is pruned on the other
part, and the documents it covers are put aside before the next rule. The
learner sees only counts for each statistic, bin and label; the documents
stay in Spark, and the list is applied as one conditional expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.session import cut_lineage

#: Characters that are counted, as parts of a pattern's set.
SYMBOLS, CAPITALS, MARKS = "#*$%&|<>", "A-Z", "!?"
#: Statistics that rules may use, from the counts of ``text_statistics``.
RATIOS = {
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "repeats_per_word": ("n_repeat_words", "n_words"),
    "copies_per_word": ("n_dup_lines", "n_words"),
}
BINS = 40
POSITION_BITS = 24


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts of every text; a NULL text has none of anything.

    ``n_repeat_words`` counts the words that lie in windows of three words
    which the text has at least twice, the first time included.
    """
    text = F.coalesce("text", F.lit(""))

    def only(column, characters):
        return F.regexp_replace(column, f"[^{characters}]+", "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    # The characters to count are few, so one pass over the text finds them all.
    df = docs.select("doc_id", only(text, CAPITALS + MARKS + SYMBOLS).alias("rare"), lines.alias("lines"),
                     F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_dup_lines"]
    df = df.select("doc_id", F.size("words").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
                   *(F.length(only("rare", c)).alias(n) for n, c in
                     (("n_symbols", SYMBOLS), ("n_capitals", CAPITALS), ("n_marks", MARKS))),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                   F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    df = df.select(*counts, F.slice(F.transform("h", lambda h, i: F.xxhash64(
        h, F.get("h", i + 1), F.get("h", i + 2))), 1, F.greatest(F.col("n_words") - 2, F.lit(0))).alias("g"))
    # Windows in the order of their hashes, each with its place in the low bits.
    # Most differ from both neighbours in the high bits; the rest are compared whole.
    low = (1 << POSITION_BITS) - 1
    keyed = F.transform("g", lambda g, i: g.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long")))
    df = df.select(*counts, "g", F.sort_array(keyed).alias("keys"))
    df = df.select(*counts, "g", F.filter("keys", lambda k, i: (F.get("keys", i + 1) <= k.bitwiseOR(F.lit(low)))
                                          | (F.get("keys", i - 1) >= k.bitwiseAND(F.lit(~low)))).alias("near"))
    # The low bits cannot number the windows of a longer text, so all of those are compared whole.
    df = df.select(*counts, F.when(F.size("g") <= low + 1, F.transform("near", lambda k: F.struct(
        F.get("g", k.bitwiseAND(F.lit(low)).cast("int")).alias("g"),
        k.bitwiseAND(F.lit(low)).cast("int").alias("at")))).otherwise(
        F.transform("g", lambda g, i: F.struct(g.alias("g"), i.alias("at")))).alias("near"))
    df = df.select(*counts, F.sort_array("near").alias("near"))
    df = df.select(*counts, F.sort_array(F.transform(F.filter(
        "near", lambda w, i: (F.get("near", i + 1)["g"] == w["g"]) | (F.get("near", i - 1)["g"] == w["g"])),
        lambda w: w["at"])).alias("at"))
    covered = F.aggregate(F.transform("at", lambda p, i: F.least(F.lit(3), F.coalesce(
        F.get("at", i + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return df.select("doc_id", *(F.col(c).cast("long").alias(c) for c in counts[1:]),
                     F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def _ratio(name: str) -> Column:
    over, under = RATIOS[name]
    return F.coalesce(F.try_divide(F.col(over).cast("double"), F.col(under)), F.lit(0.0))


def _condition(rule) -> Column:
    out = F.lit(True)
    for name, sign, value in rule:
        out &= (_ratio(name) >= value) if sign == ">=" else (_ratio(name) < value)
    return out


def _gain(bad, good, all_bad, all_good):
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(all_bad / (all_bad + all_good)))


def learn_rules(labelled: DataFrame, max_rules: int = 8, max_terms: int = 3,
                precision: float = 0.9, least: int = 5) -> list[list[tuple]]:
    """Ordered rules for documents with ``bad`` true.

    ``labelled`` has the counts of ``text_statistics`` and ``bad``. A rule is
    a list of (statistic, ">=" or "<", threshold). It must cover ``least``
    bad documents, and ``precision`` of what it covers must be bad. Without
    labels of both kinds there are no rules.
    """
    names = list(RATIOS)
    rows = cut_lineage(labelled.select(*(_ratio(n).alias(n) for n in names), "bad",
                                       (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prune")))
    grid = rows.agg(*(F.percentile_approx(n, [i / BINS for i in range(1, BINS)], 2000).alias(n)
                      for n in names)).first()
    edges = {n: sorted(set(grid[n] or [])) for n in names}

    def bin_of(name):
        reached = F.filter(F.array(*(F.lit(float(e)) for e in edges[name])).cast("array<double>"),
                           lambda edge: edge <= F.col(name))
        return F.struct(F.lit(name).alias("name"), F.size(reached).alias("bin"))
    bins = [bin_of(n) for n in names]
    rows = cut_lineage(rows.select("bad", "prune", F.map_from_entries(F.array(*bins)).alias("bins")))

    def holds(rule):
        out = F.lit(True)
        for name, sign, value in rule:
            at = F.col("bins")[name]
            out &= (at > edges[name].index(value)) if sign == ">=" else (at <= edges[name].index(value))
        return out

    rules: list = []
    left = rows
    while len(rules) < max_rules:
        rule: list = []
        while len(rule) < max_terms:
            counts = (left.where(holds(rule) & ~F.col("prune")).select("bad", F.explode("bins").alias("name", "bin"))
                      .groupBy("name", "bin").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"))
                      .collect())
            all_bad = sum(c.bad for c in counts if c.name == names[0])
            all_good = sum(c.good for c in counts if c.name == names[0])
            if all_bad < least or not all_good:
                break
            best = (0.0, None)
            for name in names:
                for i, edge in enumerate(edges[name]):
                    above = [c for c in counts if c.name == name and c.bin > i]
                    bad, good = sum(c.bad for c in above), sum(c.good for c in above)
                    for sign, b, g in ((">=", bad, good), ("<", all_bad - bad, all_good - good)):
                        if b >= least:
                            best = max(best, (_gain(b, g, all_bad, all_good), (name, sign, edge)),
                                       key=lambda x: x[0])
            if not best[1]:
                break
            rule.append(best[1])
        if not rule:
            break
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        tests = left.agg(*(F.count_if(holds(p) & (F.col("bad") == b) & F.col("prune"))
                           for p in prefixes for b in (True, False))).first()
        worth = [(tests[2 * i] - tests[2 * i + 1]) / max(1, tests[2 * i] + tests[2 * i + 1]) for i in range(len(rule))]
        keep = max(range(len(rule)), key=lambda i: (worth[i], -i))
        rule = prefixes[keep]
        if (worth[keep] + 1) / 2 < precision:
            break
        rules.append(rule)
        left = left.where(~holds(rule))
    return rules


def verdict(rules: list[list[tuple]]) -> Column:
    """False for documents that a rule rejects, as one ordered condition."""
    out = None
    for rule in rules:
        out = F.when(_condition(rule), False) if out is None else out.when(_condition(rule), False)
    return F.lit(True) if out is None else out.otherwise(True)


def rule_decisions(spark, root) -> DataFrame:
    """Text statistics of every document and whether fixed and learned rules keep it."""
    stats = cut_lineage(text_statistics(spark.read.parquet(f"{root}/documents.parquet")))
    labels = (spark.read.parquet(f"{root}/labels.parquet").where(F.col("quality").isin(0, 1))
              .groupBy("doc_id").agg((F.max("quality") == 0).alias("bad")))
    rules = learn_rules(stats.join(labels, "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
