"""The fare-tap ingest job over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wayfare.operators import gate_files
from wayfare.operators.ingest import TAP_TABLE_COLUMNS, ingest_fare_taps, rows_of_exports
from wayfare.session import scratch_path
from wayfare.sources.tables import read_table
from wayfare.sources.text import read_dates, read_lines


def fare_tap_ingest(spark, root, export_days=None, table_path=None,
                    quarantine_path=None) -> DataFrame:
    """Ingest the chosen daily exports (default: all) into the typed tap
    table and quarantine, then return the tap table."""
    if table_path is None or quarantine_path is None:
        base = scratch_path(spark, "fare_tap_ingest")
        table_path = table_path or f"{base}/taps"
        quarantine_path = quarantine_path or f"{base}/quarantine"
    exports = read_table(spark, root, "fare_taps")
    if export_days is not None:
        exports = rows_of_exports(exports, export_days)
    ingest_fare_taps(exports, read_table(spark, root, "station_codes"), table_path,
                     quarantine_path)
    return spark.read.parquet(table_path).select(*TAP_TABLE_COLUMNS)


def gate_file_ingest(spark, root, days=None, quarantine_path=None) -> DataFrame:
    """Read the second city's gate files, one folder ``day=<date>`` per day,
    into typed taps; lines that can't be read go to a quarantine table."""
    lines = (read_lines(spark, root, gate_files.ENCODING) if days is None else
             read_dates(spark, root, days, "{root}/day={day}", gate_files.ENCODING))
    lines = gate_files.classify_gate_lines(lines)
    rejected = lines.where("reason is not null").select("file_name", "line", "reason")
    rejected.write.parquet(quarantine_path or scratch_path(spark, "gate_file_quarantine"))
    return lines.where("reason is null").select("card_id", "tap_time", "kind", "station")
