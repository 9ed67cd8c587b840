"""Totals after changes equal a recount of the documents that are left."""

from __future__ import annotations

from collections import Counter

from wayfare.llm.token_ledger import TokenLedger, _counter, batch_sums
import os

NAMES = ["byte_bpe_50k", "byte_bpe_multi_50k"]
SCHEMA = "sign int, text string, source string, lang string, tokens string"


def test_totals_follow_changes_once(spark, tmp_path):
    count = {n: _counter(os.environ["TOKENIZER_DIR"], n) for n in NAMES}
    docs = {i: ("some wörds <|endoftext|> " * (i % 7), f"s{i % 3}", None if i % 5 else "en") for i in range(60)}
    ledger = TokenLedger(spark, str(tmp_path / "ledger"), NAMES)
    assert ledger.totals().count() == 0

    def changes(rows):
        return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    ledger.commit("first", changes([(1, *d) for d in docs.values()]))
    second = [(-1, *docs.pop(i)) for i in range(0, 20, 2)]
    for i in (31, 32):
        second.append((-1, *docs[i]))
        docs[i] = ("revised text", *docs[i][1:])
        second.append((1, *docs[i]))
    second += [(None, "x", "s0", "en"), (1, None, "s9", "de"), (-1, None, "s9", "de")]
    for _ in range(2):
        ledger.commit("second", changes(second))
    want = Counter()
    for text, source, lang in docs.values():
        for n in NAMES:
            want[source, lang, n, "documents"] += 1
            want[source, lang, n, "tokens"] += count[n](text)
    got = {(r.source, r.lang, r.tokenizer, k): r[k] for r in ledger.totals().collect() for k in ("documents", "tokens")}
    assert got == dict(want)
    assert batch_sums(changes([]), NAMES).count() == 0
