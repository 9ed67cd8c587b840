"""Section loads, gate counts, interchange flows, station peaks and GPS mileage."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.geo import EARTH_RADIUS_KM, haversine
from wayfare.functions.sequence import attach_neighbour, time_bucket
from wayfare.functions.text import drop_copies, field
from wayfare.functions.times import add_minutes, floor_to_slot, parse_local, time_of_day
from wayfare.operators.cleaning import current_stations
from wayfare.operators.flows import hhmm, metro_taps, peak_hours

# ---------------------------------------------------------------- sections

#: Station names that the operations feed misspells, with the listed name.
NAME_ALIASES = {"Fåvnen Terrace": "Fånven Terrace"}


def typed_section_readings(section_readings: DataFrame) -> DataFrame:
    return (section_readings
            .withColumn("read_time", parse_local("read_time", "yyyy-MM-dd HH:mm:ss"))
            .where(F.col("read_time").isNotNull()))


def drop_repeated_readings(readings: DataFrame) -> DataFrame:
    """Keep each section's first reading and every reading whose flow
    differs from the previous one (NULL equals NULL); runs continue across
    days. Sections are split into daily buckets for the window."""
    day_bucket = time_bucket("read_time", 86400)
    seq = attach_neighbour(readings, ["from_name", "to_name"], ["read_time", "sensor_id"],
                           ["flow"], "prev", "prev", bucket=day_bucket)
    keep = F.col("prev").isNull() | ~F.col("flow").eqNullSafe(F.col("prev.flow"))
    return seq.where(keep).select("sensor_id", "from_name", "to_name", "flow", "read_time")


def settlement_sections(settlement_lines: DataFrame, station_codes: DataFrame) -> DataFrame:
    """Decode accepted settlement lines into (from_code, to_code, ts, flow).

    Only from-ids starting with ``1`` (metro); ``1NNNN`` is the station at
    0-based position NNNN in ascending station-code order. Time is 04:00 +
    15 min x slot index on the line's date, rolling past midnight; flow is
    truncated toward zero and negatives become 0.
    """
    f = F.col("fields")
    # Position in code order over the fixed code list (one row per station),
    # so this small window needs no partitioning.
    positions = current_stations(station_codes).select(
        "station_code",
        (F.row_number().over(Window.orderBy("station_code")) - 1).alias("pos"))
    positions = F.broadcast(positions)
    day = F.to_date(field(f, 6), "dd/MM/yyyy").cast("timestamp_ntz")
    lines = settlement_lines.where(field(f, 0).startswith("1")).select(
        field(f, 0).alias("from_id"), field(f, 1).alias("to_id"),
        F.greatest(F.lit(0), field(f, 2).cast("decimal(38,10)").cast("long")).alias("flow"),
        add_minutes(add_minutes(day, 240), field(f, 4).cast("int") * 15).alias("ts"))

    def pos_of(idcol):
        return F.when(F.col(idcol).rlike("^1[0-9]+$"), F.substring(F.col(idcol), 2, 100).cast("int"))

    a = positions.select(F.col("station_code").alias("from_code"), F.col("pos").alias("fp"))
    b = positions.select(F.col("station_code").alias("to_code"), F.col("pos").alias("tp"))
    return (lines.withColumn("fp", pos_of("from_id")).withColumn("tp", pos_of("to_id"))
            .join(a, "fp").join(b, "tp")
            .select("from_code", "to_code", "ts", "flow"))


def ops_sections(section_readings: DataFrame, station_codes: DataFrame,
                 aliases: Mapping[str, str] = NAME_ALIASES) -> DataFrame:
    """Operations-feed readings reduced to changes, with names corrected by
    ``aliases`` and mapped to station codes by exact current name."""
    readings = drop_repeated_readings(typed_section_readings(section_readings))
    if aliases:
        readings = readings.replace(dict(aliases), subset=["from_name", "to_name"])
    names = current_stations(station_codes).select("station_code", "station_name")
    a = F.broadcast(names.select(F.col("station_name").alias("from_name"),
                                 F.col("station_code").alias("from_code")))
    b = F.broadcast(names.select(F.col("station_name").alias("to_name"),
                                 F.col("station_code").alias("to_code")))
    return (readings.join(a, "from_name").join(b, "to_name")
            .select("from_code", "to_code", F.col("read_time").alias("ts"), "flow"))


def section_profile(sections: DataFrame, width: int = 15) -> DataFrame:
    """Typical-day load per (from, to, slot): sum per date and slot (NULL
    adds nothing), then the mean over dates present."""
    per_day = sections.groupBy("from_code", "to_code", F.to_date("ts").alias("day"),
                               time_of_day(floor_to_slot("ts", width)).alias("slot")) \
        .agg(F.coalesce(F.sum("flow"), F.lit(0)).alias("total"))
    return per_day.groupBy("from_code", "to_code", "slot").agg(F.avg("total").alias("mean_flow"))


# ---------------------------------------------------------------- interchange


def interchange_slot_sums(interchange_lines: DataFrame) -> DataFrame:
    """Per accepted interchange line, the eight directional flows added as
    decimals (empty or unreadable adds 0) and truncated; summed per
    (station, date, slot)."""
    f = F.col("fields")
    total = sum((F.coalesce(field(f, i).try_cast("decimal(20,6)"), F.lit(0))
                 for i in range(7, 15)), F.lit(0))
    rows = interchange_lines.select(
        field(f, 2).alias("station_name"), field(f, 0).alias("date"),
        field(f, 5).alias("slot"), total.cast("long").alias("flow"))
    return rows.groupBy("station_name", "date", "slot").agg(F.sum("flow").alias("total"))


def interchange_profile(interchange_lines: DataFrame) -> DataFrame:
    return (interchange_slot_sums(interchange_lines).groupBy("station_name", "slot")
            .agg(F.avg("total").alias("mean")))


# ---------------------------------------------------------------- gates


def gate_slots(gate_counts: DataFrame, key: str = "station_code") -> DataFrame:
    """Gate counts per (key, slot start): one row per (device, slot) first,
    entries and exits summed over devices with NULL adding nothing."""
    g = (gate_counts.transform(lambda d: drop_copies(d, ["device_id", "slot_time"]))
         .withColumn("slot_start", floor_to_slot(parse_local("slot_time", "yyyy-MM-dd HH:mm:ss"), 15))
         .where(F.col("slot_start").isNotNull()))
    return g.groupBy(key, "slot_start").agg(
        F.coalesce(F.sum("entries"), F.lit(0)).cast("long").alias("gate_in"),
        F.coalesce(F.sum("exits"), F.lit(0)).cast("long").alias("gate_out"))


def gate_count_reconciliation(fare_taps: DataFrame, gate_counts: DataFrame,
                              station_codes: DataFrame) -> DataFrame:
    """Card-tap entries and exits beside gate counts per station and
    15-minute slot, for slots present in all three."""
    taps = metro_taps(fare_taps, station_codes)
    card = taps.groupBy("station_code", floor_to_slot("tap_time", 15).alias("slot_start")).agg(
        F.count_if(F.col("kind") == "metro_in").alias("card_in"),
        F.count_if(F.col("kind") == "metro_out").alias("card_out"))
    card = card.where((F.col("card_in") > 0) & (F.col("card_out") > 0))
    return card.join(gate_slots(gate_counts), ["station_code", "slot_start"]).select(
        "station_code", "slot_start", "card_in", "card_out", "gate_in", "gate_out")


def station_load_profile(gate_counts: DataFrame, interchange_lines: DataFrame) -> DataFrame:
    """Typical-day load per (station name, time of day): truncated mean
    entries + truncated mean exits + truncated mean interchange (0 when
    absent), for slots present on the gate side."""
    per_day = gate_slots(gate_counts, "station_name")
    gate = per_day.groupBy("station_name", time_of_day("slot_start").alias("slot")).agg(
        F.avg("gate_in").cast("long").alias("e"), F.avg("gate_out").cast("long").alias("x"))
    inter = interchange_profile(interchange_lines).select(
        "station_name", "slot", F.col("mean").cast("long").alias("i"))
    joined = gate.join(inter, ["station_name", "slot"], "left")
    return joined.select("station_name", "slot",
                         (F.col("e") + F.col("x") + F.coalesce("i", F.lit(0))).alias("load"))


def station_peak_hours(gate_counts: DataFrame, interchange_lines: DataFrame) -> DataFrame:
    """Each station's typical-day peak hour with its busiest slot and share."""
    load = station_load_profile(gate_counts, interchange_lines)
    minutes = (F.substring("slot", 1, 2).cast("int") * 60 + F.substring("slot", 4, 2).cast("int"))
    load = load.withColumn("m", minutes)
    p = peak_hours(load, ["station_name"], "m", "load")
    return p.select("station_name", hhmm(F.col("hour_start_min")).alias("hour_start"), "hour_flow",
                    hhmm(F.col("peak_slot_min")).alias("peak_slot"), "peak_slot_flow", "day_flow",
                    F.try_divide("hour_flow", "day_flow").alias("share"))


def peak_hour_factor(gate_counts: DataFrame, interchange_lines: DataFrame) -> DataFrame:
    """Peak-hour load divided by four times its busiest 15-minute slot."""
    p = station_peak_hours(gate_counts, interchange_lines)
    return p.select("station_name", "hour_start", "peak_slot", "peak_slot_flow", "hour_flow",
                    F.when(F.col("peak_slot_flow") != 0,
                           F.col("hour_flow") / (F.lit(4.0) * F.col("peak_slot_flow")))
                    .alias("factor"))


# ---------------------------------------------------------------- GPS


def vehicle_mileage(fixes: DataFrame) -> DataFrame:
    """Daily distance per vehicle: haversine legs between consecutive fixes,
    each rounded half-up to 3 decimals; a leg touching a zero or missing
    coordinate is 0 and is not bridged; exact decimal sum."""
    f = fixes.withColumn("day", F.to_date("fix_time"))
    seq = attach_neighbour(f, ["vehicle_id", "day"], ["fix_time", "row_key"], ["lat", "lon"],
                           "prev", "prev", bucket=time_bucket("fix_time"))

    def good(lat, lon):
        return lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)

    ok = good(F.col("lat"), F.col("lon")) & good(F.col("prev.lat"), F.col("prev.lon"))
    leg = F.when(F.col("prev").isNotNull() & ok,
                 F.round(haversine("prev.lat", "prev.lon", "lat", "lon", EARTH_RADIUS_KM), 3)) \
        .otherwise(F.lit(0.0))
    return (seq.groupBy("vehicle_id", "day")
            .agg(F.sum(leg.cast("decimal(18,3)")).cast("decimal(18,3)").alias("km")))


def gate_fault_summary(gate_counts: DataFrame) -> DataFrame:
    """Faulty gate-device reports per station and day: device-slots
    reported, those with status 'fault', devices reporting, devices with at
    least one fault, and the faulty share of device-slots. One row per
    (device, slot) counts once."""
    g = (drop_copies(gate_counts, ["device_id", "slot_time"])
         .withColumn("ts", parse_local("slot_time", "yyyy-MM-dd HH:mm:ss"))
         .where(F.col("ts").isNotNull()))
    fault = F.col("status") == "fault"
    per_device = g.groupBy("station_code", F.to_date("ts").alias("day"), "device_id").agg(
        F.count(F.lit(1)).alias("slots"), F.count_if(fault).alias("faults"))
    return (per_device.groupBy("station_code", "day").agg(
        F.sum("slots").cast("long").alias("device_slots"),
        F.sum("faults").cast("long").alias("fault_slots"),
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("faults") > 0).alias("faulty_devices"))
        .withColumn("fault_share", F.col("fault_slots") / F.col("device_slots")))
