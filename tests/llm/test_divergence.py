"""Source divergence against a direct calculation over every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from wayfare.llm.divergence import source_divergence


def direct(rows, least=3, top=200):
    groups, df = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang or "", source or ""].update(terms)
        df[lang or ""].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in df[lang].items() if n >= least]
        own = {s: c for (x, s), c in groups.items() if x == lang}

        def shares(counts):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // (n + len(kept)) for t in kept}
        everything = shares(sum(own.values(), Counter()))
        p = {s: shares(c) for s, c in own.items()}
        for s, counts in own.items():
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in own if o != s]
            terms = [((p[s][t] - everything[t]) ** 2 // everything[t], t) for t in kept
                     if counts[t] and p[s][t] > everything[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out |= {(lang, s, part, item, value, r + 1) for r, (value, item) in enumerate(found[:most])}
    return out


def sample():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in "abcdéfGß" for b in ("x", "Yy", "ä", "𝒳")] + ["don't", "x-1-y", "ABC"]
    rows = [(None, None, None), ("", "en", "empty"), ("rare words", "only", "one"), ("rare", "only", None)]
    for n in range(150):
        text = " ".join(rng.choice(words[n % 7:]) for _ in range(rng.randint(0, 40)))
        rows += [(text, rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]))
                 for _ in range(rng.choice([1, 1, 5]))]
    return rows


def test_equals_direct_calculation(spark):
    rows = sample()
    docs = spark.createDataFrame([(*r, 1, "y") for r in rows], "text string, lang string, source string, n int, term string")
    for top in (5, 200):
        got = source_divergence(docs, top=top).collect()
        assert len(got) == len(set(map(tuple, got)))
        assert set(map(tuple, got)) == direct(rows, top=top)


def test_very_long_text(spark):
    rows = [("long word " * 400_000, "en", "a"), ("long", "en", "b"), ("long word", "en", "b")]
    got = source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"))
    assert set(map(tuple, got.collect())) == direct(rows)


@pytest.mark.parametrize("rows", [[], [("", "en", "a"), (None, "en", "b")]])
def test_tables_without_terms(spark, rows):
    got = source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"))
    assert set(map(tuple, got.collect())) == direct(rows)
