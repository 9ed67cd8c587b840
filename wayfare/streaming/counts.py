"""Incremental counts over feeds read as streams.

Each job is a streaming DataFrame with one aggregation in update mode.
Copies of a record (same record id) are removed with ``dropDuplicates`` on
the id; to count distinct subjects exactly, a second branch drops repeated
(group, subject) pairs, and the two branches are unioned into one
aggregation. No watermark is set, because no row may be dropped for
lateness; state therefore grows with the number of distinct ids and is kept
in RocksDB (see :data:`wayfare.session.RECOMMENDED_CONF`).

Results go to an upsert log: every micro-batch writes its updated rows to
``<table>/batch=<id>``, overwriting that folder, so a batch replayed after a
restart replaces its own earlier attempt. :func:`read_latest` returns the
newest row per key, which is the current result.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfare.functions.text import is_metro_entry, station_code_of
from wayfare.functions.times import (floor_to_slot, minutes_between,
                                     parse_alert_time, parse_device_time,
                                     parse_tap_time)
from wayfare.operators.cleaning import current_stations
from wayfare.sources.schemas import TABLES


def read_feed_stream(spark: SparkSession, folder: str, table: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Stream one feed in ``folder`` with its fixed schema.

    The pattern fits ``<table>.parquet`` as one file or as a folder of part
    files, and a folder ``<table>``, in any store that Spark reads."""
    reader = spark.readStream.schema(TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,.parquet}}")


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts and distinct subjects per (station_name, day), incrementally."""
    ts = parse_alert_time("alert_time")
    valid = (alerts.withColumn("alert_ts", ts).where(F.col("alert_ts").isNotNull())
             .withColumn("day", F.to_date("alert_ts")))
    per_alert = valid.dropDuplicates(["alert_id"]).select(
        "station_name", "day", F.lit(1).alias("a"), F.lit(0).alias("e"))
    per_entity = valid.dropDuplicates(["station_name", "day", "entity_id"]).select(
        "station_name", "day", F.lit(0).alias("a"), F.lit(1).alias("e"))
    return (per_alert.unionByName(per_entity).groupBy("station_name", "day")
            .agg(F.sum("a").cast("long").alias("alerts"), F.sum("e").cast("long").alias("entities")))


def station_entry_counts(taps: DataFrame, station_codes: DataFrame,
                         minutes: int = 5) -> DataFrame:
    """Metro entries per (listed station, ``minutes`` window on tap time),
    a repeated tap_id counted once across batches."""
    codes = F.broadcast(current_stations(station_codes).select(F.col("station_code").alias("__c")))
    entries = (taps.where(is_metro_entry("kind"))
               .select("tap_id", parse_tap_time("tap_time").alias("tap_time"),
                       station_code_of("terminal_id").alias("station_code"))
               .where(F.col("tap_time").isNotNull()))
    entries = entries.join(codes, entries["station_code"] == codes["__c"], "left_semi")
    return (entries.dropDuplicates(["tap_id"])
            .groupBy("station_code", floor_to_slot("tap_time", minutes).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def device_latency_counts(telemetry: DataFrame) -> DataFrame:
    """Per (mac, folder_day): rows with both times readable and the mean of
    their whole-minute delays."""
    t = (telemetry.withColumn("event_ts", parse_device_time("event_time"))
         .withColumn("received_ts", parse_device_time("receive_time"))
         .where(F.col("event_ts").isNotNull() & F.col("received_ts").isNotNull()))
    return t.groupBy("mac", "folder_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(minutes_between("event_ts", "received_ts")).alias("mean_minutes"))


FIX_COLUMNS = ["vehicle_id", "fix_time", "lat", "lon", "speed"]


def latest_positions(fixes: DataFrame) -> DataFrame:
    """Each vehicle's usable fix with the latest time, highest row key on ties.

    A fix is usable if neither coordinate is missing or 0."""
    usable = fixes.where(F.col("fix_time").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0))
    return (usable.groupBy("vehicle_id").agg(F.max(F.struct("fix_time", "row_key", "lat", "lon", "speed")).alias("f"))
            .select("vehicle_id", "f.fix_time", "f.lat", "f.lon", "f.speed"))


def _upsert_log(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def run_to_table(counts: DataFrame, table_path: str, checkpoint_path: str,
                 available_now: bool = True, processing_time: str | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Start the update-mode query writing to the upsert log at
    ``table_path``. With ``available_now`` it processes what is there and
    stops (a scheduled run); otherwise it triggers every ``processing_time``."""
    writer = (counts.writeStream.outputMode("update").foreachBatch(_upsert_log(table_path))
              .option("checkpointLocation", checkpoint_path))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_latest(spark: SparkSession, table_path: str, keys: Sequence[str],
                values: Sequence[str], compacted_path: str | None = None) -> DataFrame:
    """Current result of an upsert log: the newest row per key.

    With ``compacted_path`` only the batches after that compaction are read
    from the log."""
    return _newest(spark, table_path, keys, values, compacted_path).drop("batch")


def compact_upsert_log(spark: SparkSession, table_path: str, compacted_path: str,
                       keys: Sequence[str], values: Sequence[str], earlier_path: str | None = None) -> None:
    """Write the current result of an upsert log as a new table, for
    :func:`read_latest` to start from; ``earlier_path`` is the compaction
    before. Batch folders up to then can be retired."""
    _newest(spark, table_path, keys, values, earlier_path).write.parquet(compacted_path)


def _newest(spark, table_path, keys, values, compacted_path) -> DataFrame:
    log = spark.read.parquet(table_path).select(*keys, *values, "batch")
    if compacted_path is not None:
        compacted = spark.read.parquet(compacted_path)
        upto = compacted.agg(F.max("batch")).first()[0]
        log = compacted.unionByName(log.where(F.col("batch") > (-1 if upto is None else upto)))
    newest = F.max_by(F.struct(*values, "batch"), F.col("batch"))
    return log.groupBy(*keys).agg(newest.alias("v")).select(*keys, "v.*")
