"""Readers for delimited text exports, encoded exports and JDBC tables.

Delimited exports are read as all-string columns with an explicit schema
(no inference) and narrowed to named positions in one ``select``; width
checks keep rejected lines as a table instead of dropping them silently.
"""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wayfare.functions.text import count_fields, field, split_fields


def read_lines(spark: SparkSession, paths: Sequence[str] | str,
               encoding: str | None = None) -> DataFrame:
    """Raw lines with their file name. With ``encoding`` (such as GBK) the
    files are decoded by the CSV reader, which supports Java charsets."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    if encoding:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
        # One column, a separator that never occurs, no quoting.
        schema = StructType([StructField("line", StringType())])
        df = (spark.read.schema(schema).option("sep", "\u0001").option("quote", "\u0000")
              .option("encoding", encoding).csv(paths))
    else:
        df = spark.read.text(paths).withColumnRenamed("value", "line")
    return df.select("line", F.col("_metadata.file_path").alias("file_name"))


def read_delimited(spark: SparkSession, paths: Sequence[str] | str,
                   positions: Mapping[str, int], sep: str = ",", min_fields: int | None = None,
                   exact_fields: Iterable[int] | None = None, strip_quotes: bool = True,
                   encoding: str | None = None, skip_header_containing: str | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """Read delimited text and pick named fields by 0-based position.

    Returns ``(rows, rejects)``; a line is rejected when its width (after
    dropping trailing empty fields) is below ``min_fields`` or not in
    ``exact_fields``, or when it contains ``skip_header_containing``.
    """
    lines = read_lines(spark, paths, encoding)
    n = count_fields("line", sep)
    ok = F.lit(True)
    if min_fields is not None:
        ok = ok & (n >= min_fields)
    if exact_fields is not None:
        ok = ok & n.isin(list(exact_fields))
    if skip_header_containing:
        ok = ok & ~F.col("line").contains(skip_header_containing)
    tagged = lines.withColumn("n_fields", n).withColumn("ok", ok)
    parts = split_fields("line", sep)
    cols = []
    for name, pos in positions.items():
        c = field(parts, pos)
        if strip_quotes:
            c = F.regexp_replace(c, '^"|"$', "")
        cols.append(c.alias(name))
    rows = tagged.where("ok").select(*cols)
    rejects = tagged.where(~F.col("ok")).select("file_name", "line", "n_fields")
    return rows, rejects


def read_csv_table(spark: SparkSession, paths: Sequence[str] | str, header: bool = True,
                   names: Sequence[str] | None = None, sep: str = ",",
                   encoding: str | None = None) -> DataFrame:
    """CSV with header-based names, or positional ``names`` for headerless files.
    All columns are strings; no schema inference."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.option("header", header).option("sep", sep)
    if encoding:
        reader = reader.option("encoding", encoding)
    if names is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in names]))
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(paths)


def day_paths(root: str, days: Iterable[str], pattern: str = "{root}/{day}") -> list[str]:
    """Paths of chosen days under a root, for feeds stored one folder per day."""
    return [pattern.format(root=root.rstrip("/"), day=d) for d in days]


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Whole-table JDBC read, split into parallel range queries on a numeric
    column when bounds are given."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_encoded(spark: SparkSession, paths: Sequence[str] | str, charset: str = "GBK",
                 header: bool = False, sep: str = ",") -> DataFrame:
    """Exports written in a legacy charset (such as GBK), decoded by the CSV
    reader. Needs ``spark.sql.legacy.javaCharsets=true`` for non-standard
    charsets (set by :func:`wayfare.session.build_session`)."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return read_csv_table(spark, paths, header=header, sep=sep, encoding=charset)


def read_dates(spark: SparkSession, root: str, days: Iterable[str], pattern: str = "{root}/{day}",
               encoding: str | None = None) -> DataFrame:
    """Lines of chosen days of a feed stored one folder per day; only those
    folders are listed and read."""
    return read_lines(spark, day_paths(root, days, pattern), encoding)
