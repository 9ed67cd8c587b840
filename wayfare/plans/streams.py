"""Streaming jobs run as scheduled incremental batches.

Each job streams one feed from ``root``, keeps its state and result table
under the shared checkpoint folder, processes everything available, and
returns the current result table. Running it again on new files continues
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators.cleaning import latest_cells
from wayfare.session import scratch_path
from wayfare.sources.tables import read_table
from wayfare.streaming import counts


def _run(spark: SparkSession, name: str, stream: DataFrame, keys, values,
         table_path: str | None, checkpoint_path: str | None) -> DataFrame:
    base = scratch_path(spark, name) if table_path is None or checkpoint_path is None else None
    table_path = table_path or f"{base}/table"
    checkpoint_path = checkpoint_path or f"{base}/checkpoint"
    query = counts.run_to_table(stream, table_path, checkpoint_path)
    query.awaitTermination()
    return counts.read_latest(spark, table_path, keys, values)


def station_entry_stream(spark, root, table_path=None, checkpoint_path=None,
                         files_per_batch=None) -> DataFrame:
    """Metro entries per station and 5-minute window, maintained incrementally."""
    taps = counts.read_feed_stream(spark, root, "fare_taps", files_per_batch)
    stream = counts.station_entry_counts(taps, read_table(spark, root, "station_codes"))
    return _run(spark, "station_entry_stream", stream, ["station_code", "window_start"], ["n"],
                table_path, checkpoint_path)


def alert_count_stream(spark, root, table_path=None, checkpoint_path=None,
                       files_per_batch=None) -> DataFrame:
    """Alerts and distinct subjects per station and day, maintained incrementally."""
    alerts = counts.read_feed_stream(spark, root, "alerts", files_per_batch)
    return _run(spark, "alert_count_stream", counts.alert_counts(alerts),
                ["station_name", "day"], ["alerts", "entities"], table_path, checkpoint_path)


def live_vehicle_positions(spark, root, table_path=None, checkpoint_path=None, files_per_batch=None) -> DataFrame:
    """Latest known position of every vehicle, maintained from GPS cells.

    The stream keeps the newest version of every cell by fix and logs each
    fix that changes, so cells may come in any order and over any number of
    batches, and a vehicle falls back to an earlier fix if its last one turns
    out to be unusable. The positions are written to a table of their own."""
    cells = counts.read_feed_stream(spark, root, "gps_cells", files_per_batch)
    fixes = _run(spark, "live_vehicle_positions", latest_cells(cells), ["row_key"], counts.FIX_COLUMNS,
                 table_path, checkpoint_path)
    positions = scratch_path(spark, "vehicle_positions")
    counts.latest_positions(fixes).write.parquet(positions)
    return spark.read.parquet(positions)


def device_latency_stream(spark, root, table_path=None, checkpoint_path=None,
                          files_per_batch=None) -> DataFrame:
    """Per-device, per-folder delivery delay, maintained incrementally."""
    telemetry = counts.read_feed_stream(spark, root, "telemetry", files_per_batch)
    return _run(spark, "device_latency_stream", counts.device_latency_counts(telemetry),
                ["mac", "folder_day"], ["n", "mean_minutes"], table_path, checkpoint_path)
