"""Readers for the raw feeds.

Every reader applies an explicit schema, so a column that drifts in type
fails loudly instead of being inferred differently per file. The readers
are lazy: filters and projections applied afterwards reach the Parquet scan.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed stored as ``<root>/<name>.parquet`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_parquet_days(spark: SparkSession, paths: Iterable[str], name: str,
                      day_column: str | None = None,
                      days: Iterable[str] | None = None) -> DataFrame:
    """Read daily Parquet folders (or files) of one feed.

    ``paths`` may be day folders, globs or a partitioned root; when the root
    is partitioned by ``day_column`` the ``days`` filter prunes partitions.
    """
    df = spark.read.schema(TABLES[name]).parquet(*list(paths))
    if day_column and days is not None:
        df = df.where(F.col(day_column).isin(list(days)))
    return df


def read_telemetry(spark: SparkSession, root: str, days: Iterable[str] | None = None,
                   device: str | None = None) -> DataFrame:
    """Device feed from ``<root>/telemetry.parquet`` (or a folder partitioned
    by ``folder_day``), optionally for chosen folders and one device; both
    filters are pushed to the scan."""
    df = read_table(spark, root, "telemetry")
    if days is not None:
        df = df.where(F.col("folder_day").isin(list(days)))
    if device is not None:
        df = df.where(F.col("mac") == device)
    return df
