"""Listening events: de-duplication and per-user daily totals.

A listen can be delivered more than once; copies share ``listen_id`` and all
values except ``received_at``. Every listening metric counts a listen once,
identifying it by all of those values (an id reused for a different event is
a different listen).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentflow.functions.text import trimmed_lower

LISTEN_COLUMNS = ("listen_id", "user_id", "track_id", "started_at", "seconds", "device")


def period_filter(listens: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Keep listens started on days in ``[start, end)``; pushed to the scan."""
    out = listens
    if start is not None:
        out = out.where(F.col("started_at") >= F.lit(dt.datetime.combine(start, dt.time())))
    if end is not None:
        out = out.where(F.col("started_at") < F.lit(dt.datetime.combine(end, dt.time())))
    return out


def unique_listens(listens: DataFrame, columns: tuple[str, ...] = LISTEN_COLUMNS) -> DataFrame:
    """One row per listen with its earliest arrival (``arrived_at``).

    Copies of a listen agree on every column except ``received_at``, so
    the listen's identity is all of those columns together: a listen id
    reused for a different event is not mistaken for a copy. The partial
    aggregate drops map-side copies before the shuffle, and the key includes
    the listen id, so the work spreads evenly whatever the user skew.
    """
    keys = [c for c in columns if c in listens.columns]
    if "received_at" in listens.columns:
        return listens.groupBy(*keys).agg(F.min("received_at").alias("arrived_at"))
    return listens.select(*keys).distinct()


def same_listen(left: DataFrame, right: DataFrame, columns: tuple[str, ...] = LISTEN_COLUMNS) -> F.Column:
    """Null-safe join condition matching the same listen in two DataFrames."""
    cond = None
    for c in columns:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond


def device_family(c: str = "device") -> F.Column:
    """Device trimmed and lower-cased; ``unknown`` when missing."""
    return F.coalesce(trimmed_lower(c), F.lit("unknown"))


def daily_activity(unique: DataFrame) -> DataFrame:
    """Per user and day: plays, seconds and distinct tracks.

    Within a user's day all rows with one listen id are one play. It counts
    with the largest of their seconds, or 0 if none is known. Null user ids are
    left out; ids without an account are kept.
    """
    plays = (
        unique.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.to_date("started_at").alias("activity_date"), "listen_id")
        .agg(F.max("seconds").alias("seconds"), F.collect_set("track_id").alias("tracks"))
    )
    # a play with several tracks has a row for each; the first stands for the play
    rows = plays.select("user_id", "activity_date", "listen_id", "seconds", F.posexplode_outer("tracks").alias("n", "track_id"))
    is_first = F.coalesce("n", F.lit(0)) == 0
    return rows.groupBy("user_id", "activity_date").agg(
        F.count(F.when(is_first, F.col("listen_id"))).alias("plays"),
        F.coalesce(F.sum(F.when(is_first, F.col("seconds").cast("long"))), F.lit(0)).alias("seconds"),
        F.count_distinct("track_id").alias("tracks"),
    )
