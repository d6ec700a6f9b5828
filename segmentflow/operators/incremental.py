"""Incremental maintenance of timeline results as new observations arrive.

State is the history of observations (``user_id, segment_type, event_date,
user_segment, copies``), to which each load adds its own, and the last
observation of every timeline. A load touches some timelines. Most of them only
grow at their end, so their last observation says all that is needed; the history
is read only for timelines with late observations. Their old and new contributions to a result (census
end-points, transition counts, current segments) are differenced and the
difference is applied to the stored result. What is stored does not depend on
the run date, which is applied when a result is written. So a late row that splits a
stretch, cancels a move or changes a current segment is handled exactly and
the updated result equals a full recompute.

Work per load is a join with the last observations, a scan of the history if any
row is late, windows over what changed, and a rewrite of the stored results
(aggregates bounded by segments and days, and one row per timeline).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentflow.operators import timeline, transitions
from segmentflow.sources import schemas

STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("segment_type", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("copies", T.LongType()),
    ]
)

ENDPOINTS_SCHEMA = T.StructType(
    [
        T.StructField("segment_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("d", T.DateType()),
        T.StructField("open", T.BooleanType()),
        T.StructField("delta", T.LongType()),
    ]
)

FLOWS_SCHEMA = schemas.TRANSITIONS

CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("segment_type", T.StringType()),
        T.StructField("user_segment", T.StringType()),
        T.StructField("since_date", T.DateType()),
        T.StructField("last_date", T.DateType()),
    ]
)


def _merge_copies(obs: DataFrame) -> DataFrame:
    return (
        obs.groupBy(*timeline.OBSERVATION)
        .agg(F.sum("copies").cast("long").alias("copies"))
        .select(*STATE_SCHEMA.fieldNames())
    )


def touched_timelines(current: DataFrame, new_obs: DataFrame) -> DataFrame:
    """One row for each timeline of a load, with its stored last observation.

    ``late`` marks timelines with a new observation that stands before the stored
    last one. All others only grow at their end.
    """
    last = current.select(
        *timeline.TIMELINE, F.col("user_segment").alias("last_segment"), "last_date", "since_date"
    )
    first_new = F.min(F.struct("event_date", "user_segment")).alias("first_new")
    before_last = F.col("first_new") < F.struct(F.col("last_date").alias("event_date"), F.col("last_segment").alias("user_segment"))
    return (
        new_obs.groupBy(*timeline.TIMELINE).agg(first_new)
        .join(last, list(timeline.TIMELINE), "left")
        .withColumn("late", F.col("last_date").isNotNull() & before_last)
        .drop("first_new")
    )


def split_load(touched: DataFrame, history: DataFrame | None, new_obs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The part of the touched timelines that a load changes, before and after it.

    Where a timeline only grows, its last observation is enough: everything before
    it contributes the same to any result. ``history`` (None if no timeline is late)
    is scanned for late timelines only.
    """
    before = touched.where(~F.col("late") & F.col("last_date").isNotNull()).select(
        *timeline.TIMELINE, F.col("last_date").alias("event_date"), F.col("last_segment").alias("user_segment"),
        F.lit(1).cast("long").alias("copies"),
    )
    if history is not None:
        late = touched.where("late").select(*timeline.TIMELINE)
        before = before.unionByName(_merge_copies(history.join(late, list(timeline.TIMELINE), "left_semi")))
    after = _merge_copies(before.unionByName(new_obs.select(*STATE_SCHEMA.fieldNames())))
    return before, after


def _signed(df: DataFrame, col: str, sign: int) -> DataFrame:
    return df.withColumn(col, F.col(col) * F.lit(sign))


def endpoints(obs: DataFrame) -> DataFrame:
    """Starts (+1) and ends (-1) of the intervals of ``obs``, without a run date.

    A timeline's last observation has no end yet: only its start is kept,
    marked ``open``, until :func:`endpoints_at` applies a run date.
    """
    def point(day: str, delta: int, is_open: bool) -> Column:
        return F.struct(F.col(day).alias("d"), F.lit(is_open).alias("open"), F.lit(delta).cast("long").alias("delta"))

    ends = F.when(F.col("next_date").isNull(), F.array(point("event_date", 1, True))).when(
        F.col("event_date") < F.col("next_date"),
        F.array(point("event_date", 1, False), point("next_date", -1, False)),
    )
    return combine_endpoints(
        timeline.with_neighbours(obs).select("segment_type", "user_segment", F.inline(ends))
    )


def endpoints_at(stored: DataFrame, as_of: dt.date) -> DataFrame:
    """Census end-points at a run date: open intervals that began before it end there."""
    closed = stored.where(~F.col("open")).select("segment_type", "user_segment", "d", "delta")
    started = stored.where(F.col("open") & (F.col("d") < F.lit(as_of)))
    ended = started.select("segment_type", "user_segment", F.lit(as_of).alias("d"), (-F.col("delta")).alias("delta"))
    return (
        closed.unionByName(started.drop("open")).unionByName(ended)
        .groupBy("segment_type", "user_segment", "d")
        .agg(F.sum("delta").cast("long").alias("delta"))
        .where(F.col("delta") != 0)
    )


def census_endpoint_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change in stored end-points caused by replacing ``before`` with ``after``."""
    return combine_endpoints(endpoints(after), _signed(endpoints(before), "delta", -1))


def combine_endpoints(*parts: DataFrame) -> DataFrame:
    """Sum end-point tables, dropping keys that cancel out."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (
        out.groupBy("segment_type", "user_segment", "d", "open")
        .agg(F.sum("delta").cast("long").alias("delta"))
        .where(F.col("delta") != 0)
    )


def transition_counts(obs: DataFrame, label: str) -> DataFrame:
    """Moves and terminal rows, the latter without a date until :func:`transitions_at` applies a run date."""
    undated = F.lit(None).cast("date")
    return transitions.count_transitions(
        transitions.transition_events(timeline.with_neighbours(obs), undated, label)
    ).withColumn("users", F.col("users").cast("long"))


def transitions_at(stored: DataFrame, as_of: dt.date) -> DataFrame:
    """Transitions at a run date, which terminal rows get as their date."""
    return stored.withColumn("change_date", F.coalesce("change_date", F.lit(as_of)))


def transition_delta(before: DataFrame, after: DataFrame, label: str) -> DataFrame:
    """Change in stored transition counts caused by replacing ``before`` with ``after``."""
    return combine_transitions(
        transition_counts(after, label), _signed(transition_counts(before, label), "users", -1)
    )


def combine_transitions(*parts: DataFrame) -> DataFrame:
    """Sum transition tables, dropping keys whose count cancels to zero."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (
        out.groupBy(*transitions.TRANSITION_KEYS)
        .agg(F.sum("users").cast("long").alias("users"))
        .where(F.col("users") != 0)
    )


def current_segments(obs: DataFrame) -> DataFrame:
    """Per timeline: last segment, the start of its final run, last date.

    ``since_date`` is the date of the last stay start in timeline order, the
    earliest date from which every later observation holds that segment.
    """
    nb = timeline.with_neighbours(obs)
    return (
        nb.groupBy(*timeline.TIMELINE)
        .agg(
            F.max(F.when(timeline.is_stay_start(), F.struct("event_date", "user_segment"))).alias("_s"),
            F.max("event_date").alias("last_date"),
        )
        .select(
            "user_id",
            "segment_type",
            F.col("_s.user_segment").alias("user_segment"),
            F.col("_s.event_date").alias("since_date"),
            "last_date",
        )
    )


def upsert_current(current: DataFrame, touched: DataFrame, after: DataFrame) -> DataFrame:
    """Replace the rows of touched timelines; a segment that goes on keeps its start."""
    goes_on = (
        ~F.col("late")
        & (F.col("fresh.since_date") == F.col("touched.last_date"))
        & F.col("fresh.user_segment").eqNullSafe(F.col("touched.last_segment"))
    )
    fresh = (
        current_segments(after).alias("fresh")
        .join(touched.alias("touched"), list(timeline.TIMELINE))
        .select(
            *timeline.TIMELINE,
            "fresh.user_segment",
            F.when(goes_on, F.col("touched.since_date")).otherwise(F.col("fresh.since_date")).alias("since_date"),
            "fresh.last_date",
        )
    )
    kept = current.join(touched.select(*timeline.TIMELINE), list(timeline.TIMELINE), "left_anti")
    return kept.unionByName(fresh)
