"""Text expressions for identifiers, codes and delimited lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region prefix of normalised vehicle plates.
PLATE_PREFIX = "粤B"

# Fare-tap kinds: labels and the numeric codes some exports use instead.
METRO_IN = "metro_in"
METRO_OUT = "metro_out"
BUS_BOARD = "bus_board"
KIND_CODES = {"21": METRO_IN, "22": METRO_OUT}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c, *missing: str) -> Column:
    """NULL for NULL, empty text or any of the ``missing`` sentinels."""
    c = _col(c)
    cond = c.isNull() | (c == "")
    for token in missing:
        cond = cond | (c == token)
    return F.when(~cond, c)


def normalize_plate(c) -> Column:
    """Vehicle plate as a join key.

    Spaces are removed. A plate ending in ``D`` with at least 6 characters
    keeps its last 6, one with another ending and at least 5 characters its
    last 5, each behind the region prefix; shorter plates stay as they are.
    The text ``null`` is missing.
    """
    raw = blank_to_null(_col(c), "null")
    p = F.regexp_replace(raw, " ", "")
    n = F.length(p)
    return (F.when(p.endswith("D") & (n >= 6), F.concat(F.lit(PLATE_PREFIX), F.right(p, F.lit(6))))
             .when(~p.endswith("D") & (n >= 5), F.concat(F.lit(PLATE_PREFIX), F.right(p, F.lit(5))))
             .otherwise(p))


def normalize_kind(c) -> Column:
    """Map the numeric entry/exit codes to labels; other kinds unchanged."""
    c = _col(c)
    out = c
    for code, label in KIND_CODES.items():
        out = F.when(c == code, F.lit(label)).otherwise(out)
    return out


def is_metro_entry(kind) -> Column:
    return _col(kind).isin(METRO_IN, "21")


def is_metro_exit(kind) -> Column:
    return _col(kind).isin(METRO_OUT, "22")


def is_metro(kind) -> Column:
    return _col(kind).isin(METRO_IN, METRO_OUT, "21", "22")


def station_code_of(terminal_id) -> Column:
    """Station code: the first 6 characters of a metro terminal id."""
    return F.substring(_col(terminal_id), 1, 6)


def money(c) -> Column:
    """An amount written as decimal text; NULL when it can't be read."""
    return F.trim(_col(c)).try_cast("decimal(12,2)")


def split_fields(line, sep: str = ",") -> Column:
    """Fields of a delimited line (no quoting)."""
    return F.split(_col(line), _regex_literal(sep), -1)


def count_fields(line, sep: str = ",") -> Column:
    """Number of fields after dropping trailing empty fields: ``a,b,,`` has 2."""
    stripped = F.regexp_replace(_col(line), _regex_literal(sep) + "+$", "")
    return F.when(stripped == "", F.lit(0)).otherwise(
        F.size(F.split(stripped, _regex_literal(sep), -1))).cast("int")


def field(fields, i: int) -> Column:
    """Field ``i`` (0-based) of an array of fields, NULL when absent."""
    return F.get(_col(fields), i)


def _regex_literal(sep: str) -> str:
    return "\\t" if sep == "\t" else "".join("\\" + ch if ch in ".^$|?*+()[]{}\\" else ch for ch in sep)


def drop_copies(df, keys):
    """Remove repeated export rows: one row per value of ``keys``.

    The feeds promise that rows equal in their record id are identical
    copies, so which copy survives does not matter. The aggregation keeps
    map-side partial combining, so a record exported many times is reduced
    before the shuffle.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"copy keys {missing} must be among the columns")
    return df.dropDuplicates(list(keys))
