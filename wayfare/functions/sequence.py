"""Previous / next row of an ordered sequence, safe against hot keys.

A plain ``lag`` over ``Window.partitionBy(card)`` sends every row of a card
to one task. Fare feeds contain test cards and busy vehicles that hold a
large share of all rows, so here each group is split into time buckets: the
window runs per (group, bucket), and the first (or last) row of a bucket
takes its neighbour from the edge row of the nearest non-empty bucket before
(or after) it. The edge rows are one per bucket, so their own window over a
group's buckets stays small. Both windows pass over the same rows, so the
input is read once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.times import ntz_epoch

# Default bucket width for splitting sequences: one hour.
DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Integer bucket number of a zone-less timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.timestamp_diff("SECOND", ntz_epoch(), ts) / F.lit(seconds)).cast("long")


def attach_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     payload: Sequence[str], name: str, side: str = "prev",
                     bucket: Column | None = None) -> DataFrame:
    """Add column ``name``: a struct of ``order`` + ``payload`` fields of the
    previous (``side='prev'``) or next (``side='next'``) row of the same
    ``keys`` group under the total order ``order`` (ascending, non-NULL).

    ``bucket`` must be non-decreasing along ``order`` within a group; when
    given, the window is partitioned by (keys, bucket) as described above.
    Without it the window is partitioned by ``keys`` alone, which is only
    suitable when every group is known to be small.
    """
    if side not in ("prev", "next"):
        raise ValueError("side must be 'prev' or 'next'")
    keys, order, payload = list(keys), list(order), list(payload)
    shift = F.lag if side == "prev" else F.lead
    row = F.struct(*[F.col(c) for c in order + payload])
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(name, shift(row).over(w))

    inside = Window.partitionBy(*keys, "__bucket").orderBy(*order)
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    far_end = (F.last if side == "prev" else F.first)(row).over(whole)
    # A bucket's outermost row has no neighbour inside. These rows meet in a
    # window of their own, where each brings the far end of its bucket along.
    outermost = F.col(name).isNull()
    across = Window.partitionBy(*keys, "__inner").orderBy("__bucket")
    return (df.withColumn("__bucket", bucket)
            .withColumn(name, shift(row).over(inside)).withColumn("__end", far_end)
            .withColumn("__inner", F.when(~outermost, F.col("__bucket")))
            .withColumn("__end", F.when(outermost, F.col("__end")))
            .withColumn("__end", shift("__end").over(across))
            .withColumn(name, F.coalesce(F.col(name), F.col("__end")))
            .drop("__bucket", "__end", "__inner"))


def attach_next_within(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                       payload: Sequence[str], name: str, ts: str, max_gap_seconds: int,
                       bucket_seconds: int = 60) -> DataFrame:
    """Add column ``name``: the next row of the same ``keys`` group (struct of
    ``order`` + ``payload``) when it lies at most ``max_gap_seconds`` after
    this row's ``ts``; NULL when the next row is farther or absent.

    ``order`` starts with ``ts``. What one task holds of a group is set by
    ``bucket_seconds``, not by the gap, so a card that is used all the time
    is spread over many tasks.
    """
    found = attach_neighbour(df, keys, order, payload, name, "next", time_bucket(ts, bucket_seconds))
    gap = F.timestamp_diff("SECOND", F.col(ts), F.col(name).getField(ts))
    return found.withColumn(name, F.when(gap <= max_gap_seconds, F.col(name)))
