"""Timelines: the observations of one (user_id, segment_type) in date order.

Order within a timeline is ``event_date`` ascending, then ``user_segment``
ascending with nulls first, so same-day observations have a deterministic
order. Names compare exactly and a null segment is an ordinary value.

Scale notes
-----------
Repeated observations (the same user, scheme, date and segment) never add a
day or a move, so every operator first collapses them with
:func:`distinct_observations`. That aggregation combines copies on the map
side before any shuffle and bounds a timeline's size by days x segments, so
one hot account, however many rows it has, cannot overload a window task.
Operators that only need a timeline's first or last observation use a
grouped ``min``/``max`` over ``struct(event_date, user_segment)`` (which
orders exactly like the timeline) instead of a window, keeping them
skew-safe and shuffle-light.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIMELINE = ("user_id", "segment_type")
OBSERVATION = ("user_id", "segment_type", "event_date", "user_segment")


def timeline_window() -> Window:
    """Window over one timeline in timeline order."""
    return Window.partitionBy(*TIMELINE).orderBy(
        F.col("event_date").asc(), F.col("user_segment").asc_nulls_first()
    )


def distinct_observations(log: DataFrame) -> DataFrame:
    """One row per distinct observation with ``copies`` = its stored rows."""
    return log.groupBy(*OBSERVATION).agg(F.count(F.lit(1)).alias("copies"))


def with_neighbours(obs: DataFrame) -> DataFrame:
    """Add the previous segment and date and the next date of each observation.

    ``prev_date`` is null only for a timeline's first observation and
    ``next_date`` only for its last one, so they, not the segment columns,
    mark the ends (a null segment is a legitimate value).
    """
    w = timeline_window()
    return (
        obs.withColumn("prev_segment", F.lag("user_segment").over(w))
        .withColumn("prev_date", F.lag("event_date").over(w))
        .withColumn("next_date", F.lead("event_date").over(w))
    )


def timeline_neighbours(log: DataFrame) -> DataFrame:
    """Distinct observations of ``log`` with their neighbours: one shuffle for each of the two."""
    return with_neighbours(distinct_observations(log))


def is_move() -> Column:
    """True on an observation whose segment differs from the previous one."""
    return F.col("prev_date").isNotNull() & ~F.col("prev_segment").eqNullSafe(F.col("user_segment"))


def is_stay_start() -> Column:
    """True where a maximal run of one segment begins (first row or a move)."""
    return F.col("prev_date").isNull() | is_move()


def ordered_timelines(log: DataFrame) -> DataFrame:
    """Every observation, repeats included, with its 1-based ``position``."""
    w = timeline_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    obs = distinct_observations(log).withColumn("_last", F.sum("copies").over(w))
    return obs.select(
        "user_id",
        "segment_type",
        "user_segment",
        "event_date",
        F.explode(F.sequence(F.col("_last") - F.col("copies") + 1, F.col("_last"))).alias("position"),
    )


def interval_end(as_of: dt.date) -> Column:
    """End of a distinct observation's interval: next date, or ``as_of``."""
    return F.coalesce(F.col("next_date"), F.lit(as_of))


def validity_intervals(log: DataFrame, as_of: dt.date) -> DataFrame:
    """One half-open ``[start_date, end_date)`` per observation, repeats included.

    Of several copies of one observation only the last reaches the next
    observation; the others end where they start, so they add no days.
    """
    obs = timeline_neighbours(log)
    return obs.select(
        "user_id",
        "segment_type",
        "user_segment",
        F.col("event_date").alias("start_date"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("_k"),
        interval_end(as_of).alias("_end"),
        "copies",
    ).select(
        "user_id",
        "segment_type",
        "user_segment",
        "start_date",
        F.when(F.col("_k") < F.col("copies"), F.col("start_date")).otherwise(F.col("_end")).alias("end_date"),
    )


def previous_pairs(log: DataFrame) -> DataFrame:
    """Each observation, repeats included, with the one just before it."""
    obs = timeline_neighbours(log)
    rows = obs.select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("_k")
    )
    first_copy = F.col("_k") == 1
    return rows.select(
        "user_id",
        "segment_type",
        "user_segment",
        "event_date",
        F.when(first_copy, F.col("prev_segment")).otherwise(F.col("user_segment")).alias("previous_segment"),
        F.when(first_copy, F.col("prev_date")).otherwise(F.col("event_date")).alias("previous_date"),
        (F.col("prev_date").isNotNull() | ~first_copy).alias("has_previous"),
    )


def latest_segment(log: DataFrame) -> DataFrame:
    """Each timeline's last observation and its number of rows.

    A grouped ``max`` of ``struct(event_date, user_segment)`` picks the last
    observation in timeline order (null segments sort first), with partial
    aggregation before the shuffle: no window and no skewed task.
    """
    return (
        log.groupBy(*TIMELINE)
        .agg(
            F.max(F.struct("event_date", "user_segment")).alias("_last"),
            F.count(F.lit(1)).alias("observations"),
        )
        .select(
            "user_id",
            "segment_type",
            F.col("_last.user_segment").alias("user_segment"),
            F.col("_last.event_date").alias("event_date"),
            "observations",
        )
    )


def first_segment(log: DataFrame) -> DataFrame:
    """Each timeline's first observation (segment and date)."""
    return (
        log.groupBy(*TIMELINE)
        .agg(F.min(F.struct("event_date", "user_segment")).alias("_first"))
        .select(
            "user_id",
            "segment_type",
            F.col("_first.user_segment").alias("user_segment"),
            F.col("_first.event_date").alias("event_date"),
        )
    )


def intervals(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Non-empty intervals of distinct observations: the days each is held."""
    return intervals_of(timeline_neighbours(log), as_of)


def intervals_of(obs: DataFrame, as_of: dt.date) -> DataFrame:
    """Non-empty intervals from observations that already have neighbours."""
    return obs.select(
        "user_id",
        "segment_type",
        "user_segment",
        F.col("event_date").alias("start_date"),
        interval_end(as_of).alias("end_date"),
    ).where(F.col("start_date") < F.col("end_date"))


def clip_interval(iv: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Cut intervals to ``[start, end)`` and drop those left empty."""
    out = iv
    if start is not None:
        out = out.withColumn("start_date", F.greatest("start_date", F.lit(start)))
    if end is not None:
        out = out.withColumn("end_date", F.least("end_date", F.lit(end)))
    return out.where(F.col("start_date") < F.col("end_date"))


def expand_days(iv: DataFrame, date_col: str = "segment_date") -> DataFrame:
    """One row per day of each interval ``[start_date, end_date)``.

    This is the only operator whose output grows with user-days; callers use
    it when that output is the result itself.
    """
    others = [c for c in iv.columns if c not in ("start_date", "end_date")]
    return iv.select(
        *others,
        F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias(date_col),
    )


def user_day_membership(log: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per user, scheme and day with the segment held that day."""
    return expand_days(intervals(log, as_of)).select(
        "user_id", "segment_type", "segment_date", "user_segment"
    )


def order_violations(log: DataFrame, order_col: str) -> DataFrame:
    """Rows whose date is earlier than that of the previous row of the same
    timeline in arrival order ``order_col``; a data-quality audit."""
    w = Window.partitionBy(*TIMELINE).orderBy(order_col)
    return log.withColumn("previous_date", F.lag("event_date").over(w)).where(
        F.col("event_date") < F.col("previous_date")
    )
