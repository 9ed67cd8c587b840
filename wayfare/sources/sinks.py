"""Writers: delimited exports, per-key sorted files and rendered reports."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _as_text(df: DataFrame) -> DataFrame:
    """Arrays joined by ';', everything else cast to text (NULL stays empty)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() == "array":
            c = F.array_join(c, ";")
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_delimited(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                    header: bool = False, sep: str = ",", single_file: bool = False,
                    mode: str = "errorifexists") -> None:
    """Headerless (or headed) delimited text, optionally one folder per value
    of ``partition_by``. ``single_file`` funnels the rows through one task
    and is meant for small results such as reports."""
    out = _as_text(df)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode(mode).option("header", header).option("sep", sep)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_per_key(df: DataFrame, key: str, order: Sequence[str], path: str,
                  partitions: int | None = None, header: bool = True) -> None:
    """One folder per key with one sorted file.

    Each key's rows go to one task, so this is for results that are small per
    key, such as a station's slots, not for raw records.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_df = (_as_text(df.repartition(n, key)
                          .sortWithinPartitions(key, *order)))
    (sorted_df.write.option("header", header)
     .partitionBy(key).csv(path))


def report_section(df: DataFrame, section: str, order: Sequence[str | Column],
                   title: str | None = None) -> DataFrame:
    """A result rendered as report lines: a title, a header line and one
    comma line per row in ``order``.

    Lines are numbered after a distributed sort: the range-partitioned
    sort puts smaller keys in earlier partitions and
    ``monotonically_increasing_id`` increases within and across them, so
    numbers follow the order without moving a section into one task.
    """
    text = _as_text(df)
    row_line = F.concat_ws(",", *[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in text.columns])
    order_cols = [F.col(f"`{o}`") if isinstance(o, str) else o for o in order]
    body = (df.orderBy(*order_cols).select(*[F.col(f"`{c}`") for c in df.columns])
            .transform(_as_text)
            .select((F.monotonically_increasing_id() + 1).alias("line_no"), row_line.alias("line")))
    spark = df.sparkSession
    head = spark.createDataFrame(
        [(-1, title or section), (0, ",".join(df.columns))], "line_no long, line string")
    return (head.unionByName(body)
            .select(F.lit(section).alias("section"), "line_no", "line"))


def render_report(sections: Sequence[DataFrame]) -> DataFrame:
    """Ordered report lines of several sections:
    ``(section_no, section, line_no, line)``."""
    out = None
    for i, s in enumerate(sections):
        part = s.select(F.lit(i).alias("section_no"), "section", "line_no", "line")
        out = part if out is None else out.unionByName(part)
    return out


def write_report(report: DataFrame, path: str) -> None:
    """Write the report's lines in order; part files taken in name order
    give the whole report (a small report is a single part file)."""
    (report.orderBy("section_no", "line_no").select("line")
     .write.text(path))
