"""Token totals kept up to date by signed changes.

A change inserts (+1) or deletes (-1) a document; a revision is a deletion of
the old text and an insertion of the new one. A batch of changes becomes one
small table of sums by source, language and tokenizer version, and the totals
are the sums over all batches: no text is counted again. A batch counts once
however often it is committed, also when an earlier attempt broke off.
"""

from __future__ import annotations

import base64
import os
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: How the byte-level vocabularies split a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
_SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


def _counter(folder: str, name: str):
    """Counts the tokens of a text with a rank file of the vocabulary folder."""
    import tiktoken
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, f)}
    encoding = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def batch_sums(changes: DataFrame, tokenizers: list[str], folder: str | None = None) -> DataFrame:
    """Signed documents and tokens by source, language and tokenizer version.

    ``changes`` has ``sign`` (+1 or -1; NULL is 0), ``text``, ``source`` and
    ``lang``, of which NULL is a group of its own; a NULL text has no tokens.
    ``folder`` holds the vocabularies on every executor and defaults to the
    environment variable TOKENIZER_DIR there.
    """
    def run(batches):
        counters = [(t, _counter(folder or os.environ["TOKENIZER_DIR"], t)) for t in tokenizers]
        sums: dict = {}
        for batch in batches:
            for sign, text, source, lang in zip(*(c.to_pylist() for c in batch.columns)):
                for name, count in counters:
                    total = sums.setdefault((source, lang, name), [0, 0])
                    total[0] += sign or 0
                    total[1] += (sign or 0) * count(text or "")
        rows = [(*k, *v) for k, v in sums.items()]
        columns = list(zip(*rows)) if rows else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)],
            names=[*KEYS, "documents", "tokens"])
    return (changes.select(F.col("sign").cast("int"), "text", "source", "lang").mapInArrow(run, _SUMS)
            .groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")))


class TokenLedger:
    """Committed batches in a folder that all executors share."""

    def __init__(self, spark: SparkSession, path: str, tokenizers: list[str], folder: str | None = None):
        self.spark, self.path, self.tokenizers, self.folder = spark, path, tokenizers, folder

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Add a batch, unless one of that name is there.

        The sums are few rows in one file, which appears whole or not at all.
        Should two attempts both finish, totals take the first by name.
        """
        done = self._rows()
        if done is not None and not done.where(F.col("batch") == batch).isEmpty():
            return
        sums = batch_sums(changes, self.tokenizers, self.folder).select(
            F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"), *KEYS, "documents", "tokens")
        sums.coalesce(1).write.mode("append").parquet(self.path)

    def _rows(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"batch string, attempt string, {_SUMS}").parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``documents`` and ``tokens`` now;
        groups without documents or tokens are left out."""
        rows = self._rows()
        if rows is None:
            return self.spark.createDataFrame([], _SUMS)
        first = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return (rows.join(first, ["batch", "attempt"], "left_semi").groupBy(*KEYS)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
                .where("documents != 0 or tokens != 0"))
