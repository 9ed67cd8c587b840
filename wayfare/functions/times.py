"""Time expressions.

All wall-clock times in the feeds are local times without a zone, so they
are typed as ``timestamp_ntz``. Parsing goes through an explicit ``+0000``
offset and back, which makes the result independent of the session time
zone (no daylight-saving gaps or shifts can creep in).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time of the feeds is UTC+8.
LOCAL_OFFSET_SECONDS = 8 * 3600

# Formats accepted for device-feed times, tried in this order.
DEVICE_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyyMMddHHmmss", "yyyy/MM/dd HH:mm:ss")
# Formats accepted for alert times.
ALERT_TIME_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm:ss")
TAP_TIME_FORMAT = "yyyyMMddHHmmss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_local(c, *formats: str) -> Column:
    """Parse text as a zone-less timestamp by the first format that reads the
    whole string; NULL when none does."""
    c = _col(c)
    parsed = []
    for fmt in formats:
        inst = F.try_to_timestamp(F.concat(c, F.lit("+0000")), F.lit(fmt + "Z"))
        parsed.append(F.timestamp_add("MICROSECOND", F.unix_micros(inst), ntz_epoch()))
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_tap_time(c) -> Column:
    return parse_local(c, TAP_TIME_FORMAT)


def parse_alert_time(c) -> Column:
    return parse_local(c, *ALERT_TIME_FORMATS)


def parse_device_time(c, earliest: str = "2000-01-01 00:00:00") -> Column:
    """Device-feed time in any of its three formats; placeholder years before
    ``earliest`` count as failures."""
    ts = parse_local(c, *DEVICE_TIME_FORMATS)
    return F.when(ts >= F.lit(earliest).cast("timestamp_ntz"), ts)


def local_from_epoch(c, offset_seconds: int = LOCAL_OFFSET_SECONDS) -> Column:
    """Epoch seconds (UTC) to local wall-clock time, zone-less."""
    return F.timestamp_add("SECOND", _col(c) + F.lit(offset_seconds), ntz_epoch())


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def minutes_between(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def floor_to_slot(c, minutes: int) -> Column:
    """Start of the ``minutes``-wide slot holding the time; ``minutes`` must
    divide 60 so slots never cross an hour."""
    if 60 % minutes:
        raise ValueError("slot width must divide 60")
    c = _col(c)
    back = (F.minute(c) % F.lit(minutes)) * 60 + F.second(c)
    return F.timestamp_add("SECOND", -back, c)


def time_of_day(c) -> Column:
    """``HH:mm`` of a timestamp."""
    return F.date_format(_col(c), "HH:mm")


def second_of_day(c) -> Column:
    c = _col(c)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def add_minutes(c, minutes) -> Column:
    return F.timestamp_add("MINUTE", minutes if isinstance(minutes, Column) else F.lit(minutes), _col(c))


def day_of(c) -> Column:
    return F.to_date(_col(c))


def date_lit(day: str) -> Column:
    return F.lit(day).cast("date")


# Date layouts that begin the text times of the feeds; each sorts in time order.
TEXT_DATE_LAYOUTS = {"compact": "%Y%m%d", "dashed": "%Y-%m-%d", "slashed": "%Y/%m/%d"}


def text_day_range(c, begin: str | None, end: str | None, layouts=("dashed", "slashed")) -> Column:
    """Superset filter on a text time column for local dates ``begin``
    through ``end`` (inclusive), one lexicographic range per date layout. A
    bound that is None is open.

    Text times in these layouts sort chronologically, so the ranges are
    exact for well-formed values; they are plain string comparisons that
    Parquet can use to skip row groups. Callers keep the exact filter on the
    parsed time as well.
    """
    import datetime as dt
    c = _col(c)
    cond = None
    for layout in layouts:
        fmt = TEXT_DATE_LAYOUTS[layout]
        part = F.lit(True)
        if begin is not None:
            part &= c >= F.lit(dt.date.fromisoformat(begin).strftime(fmt))
        if end is not None:
            part &= c < F.lit((dt.date.fromisoformat(end) + dt.timedelta(days=1)).strftime(fmt))
        cond = part if cond is None else cond | part
    return cond


def text_days(c, days, layouts=("compact",)) -> Column:
    """Superset filter on a text time column for a list of local dates."""
    cond = None
    for d in days:
        part = text_day_range(c, d, d, layouts)
        cond = part if cond is None else cond | part
    return cond
