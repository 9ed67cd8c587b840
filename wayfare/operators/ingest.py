"""Daily ingest of the fare-tap export into a typed table partitioned by tap date.

Accepted rows are typed and deduplicated on tap_id; rejected rows go to a
quarantine table with a reason. The tap table is partitioned by the date of
the tap (not the export day), so late rows exported the next day land in
their own date's partition. Writes use dynamic partition overwrite: only
the dates touched by the run are rewritten, each as the union of its
existing rows and the run's rows with the run's version of a tap_id
winning. Re-running an export therefore upserts on tap_id and never
duplicates.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.text import drop_copies, is_metro, money, normalize_kind, station_code_of
from wayfare.functions.times import parse_tap_time
from wayfare.operators.cleaning import current_stations
from wayfare.session import cut_lineage

NO_EXPORT = "unknown"

TAP_TABLE_COLUMNS = ["tap_id", "card_id", "tap_time", "kind", "amount", "balance",
                     "station_code", "line", "device", "day"]


def classify_taps(fare_taps: DataFrame, station_codes: DataFrame) -> DataFrame:
    """Typed taps with a ``reason`` column: NULL for accepted rows, else why
    the row is rejected."""
    ts = parse_tap_time("tap_time")
    card = F.trim("card_id")
    reason = (F.when(ts.isNull(), "unreadable tap_time")
              .when(F.col("kind").isNull(), "missing kind")
              .when(card.isNull() | (card == ""), "empty card_id"))
    codes = F.broadcast(current_stations(station_codes).select(F.col("station_code").alias("__c")))
    typed = fare_taps.select(
        "*", reason.alias("reason"), card.alias("__card"), ts.alias("__ts"),
        station_code_of("terminal_id").alias("__code"))
    joined = typed.join(codes, typed["__code"] == codes["__c"], "left")
    return joined.select(
        "tap_id", F.col("__card").alias("card_id"), F.col("__ts").alias("tap_time_ts"),
        "tap_time", "kind", normalize_kind("kind").alias("kind_norm"),
        money("amount").alias("amount_dec"), money("balance").alias("balance_dec"),
        "amount", "balance",
        F.when(is_metro("kind") & F.col("__c").isNotNull(), F.col("__code")).alias("station_code"),
        "terminal_id", "line", "station_name", "device", "export_day", "reason")


def accepted_taps(classified: DataFrame) -> DataFrame:
    """Accepted rows in table layout, one per tap_id."""
    return (classified.where(F.col("reason").isNull())
            .select("tap_id", "card_id", F.col("tap_time_ts").alias("tap_time"),
                    F.col("kind_norm").alias("kind"), F.col("amount_dec").alias("amount"),
                    F.col("balance_dec").alias("balance"), "station_code", "line", "device",
                    F.to_date("tap_time_ts").alias("day"))
            .transform(lambda d: drop_copies(d, ["tap_id"])))


def rejected_taps(classified: DataFrame) -> DataFrame:
    """Rejected raw rows with their reason, partitioned by export."""
    return (classified.where(F.col("reason").isNotNull())
            .select("tap_id", "card_id", "tap_time", "kind", "amount", "balance", "terminal_id",
                    "line", "station_name", "device", "export_day", "reason",
                    F.coalesce("export_day", F.lit(NO_EXPORT)).alias("export")))


def rows_of_exports(fare_taps: DataFrame, export_days) -> DataFrame:
    """Rows that belong to the daily exports ``export_days`` (``yyyyMMdd``).

    A row without an export day belongs to the day of its tap; one whose tap
    time cannot be read either belongs to every run and is rejected there.
    """
    days = list(export_days)
    tap_day = F.date_format(parse_tap_time("tap_time"), "yyyyMMdd")
    return fare_taps.where(F.col("export_day").isin(days) | (
        F.col("export_day").isNull() & (tap_day.isNull() | tap_day.isin(days))))


def ingest_fare_taps(fare_taps: DataFrame, station_codes: DataFrame, table_path: str,
                     quarantine_path: str) -> None:
    """Merge one or more daily exports into the tap table and quarantine.

    Rejects of an export replace those of its earlier run. Rejects without an
    export day come from many runs: they are added, each different row once.
    """
    spark = fare_taps.sparkSession
    classified = classify_taps(fare_taps, station_codes)
    merged = accepted_taps(classified).select(*TAP_TABLE_COLUMNS)
    current = _read_if_present(spark, table_path)
    if current is not None:
        new = cut_lineage(merged)
        days = F.broadcast(new.select("day").distinct())
        kept = (current.join(days, "day", "left_semi")
                .join(new.select("tap_id"), "tap_id", "left_anti")
                .select(*TAP_TABLE_COLUMNS))
        merged = cut_lineage(kept.unionByName(new))
    # Rebalancing splits a busy day over as many writers as its size asks for.
    (merged.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table_path))

    rejected = rejected_taps(classified)
    undated = rejected.where(F.col("export") == NO_EXPORT)
    earlier = _read_if_present(spark, quarantine_path)
    if earlier is not None:
        # Folder names that are all numbers are read as numbers.
        earlier = earlier.withColumn("export", F.col("export").cast("string"))
        undated = undated.unionByName(earlier.where(F.col("export") == NO_EXPORT).select(*undated.columns))
    undated = cut_lineage(undated.distinct())
    (rejected.where(F.col("export") != NO_EXPORT).unionByName(undated).hint("rebalance", "export")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export")
     .parquet(quarantine_path))


def _read_if_present(spark, path: str):
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
