"""Transitions: users moving between segments, and where everyone is now.

A move is a pair of consecutive observations of a timeline whose segments
differ (null-safe), dated by the later one. Each timeline also gives one
terminal row from its last segment to a terminal label, dated ``as_of``.

All transition rows come out of a single pass over the windowed timelines:
each row emits its move and/or its terminal row through ``inline``, so the
window is evaluated once rather than once per branch of a union.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.operators import timeline

TERMINAL_LABEL = "Current Segment"
TRANSITION_KEYS = ("segment_type", "before_segment", "after_segment", "change_date")


def _move_struct() -> Column:
    return F.when(
        timeline.is_move(),
        F.struct(
            F.col("prev_segment").alias("before_segment"),
            F.col("user_segment").alias("after_segment"),
            F.col("event_date").alias("change_date"),
        ),
    )


def _terminal_struct(as_of: dt.date | Column, label: str) -> Column:
    return F.when(
        F.col("next_date").isNull(),
        F.struct(
            F.col("user_segment").alias("before_segment"),
            F.lit(label).alias("after_segment"),
            F.lit(as_of).alias("change_date"),
        ),
    )


def transition_events(obs: DataFrame, as_of: dt.date | Column | None, label: str = TERMINAL_LABEL) -> DataFrame:
    """One row per move (and per terminal row unless ``as_of`` is None).

    ``obs`` is the output of :func:`timeline.with_neighbours`.
    """
    parts = [_move_struct()]
    if as_of is not None:
        parts.append(_terminal_struct(as_of, label))
    return obs.select(
        "user_id",
        "segment_type",
        F.inline(F.filter(F.array(*parts), lambda x: x.isNotNull())),
    )


def count_transitions(events: DataFrame) -> DataFrame:
    return events.groupBy(*TRANSITION_KEYS).agg(F.count(F.lit(1)).alias("users"))


def daily_transitions(log: DataFrame, as_of: dt.date, label: str = TERMINAL_LABEL,
                      clip: bool = False) -> DataFrame:
    """Moves per scheme, before, after and day, plus terminal rows dated ``as_of``."""
    src = log.where(F.col("event_date") < F.lit(as_of)) if clip else log
    return count_transitions(transition_events(timeline.timeline_neighbours(src), as_of, label))


def segment_moves(log: DataFrame) -> DataFrame:
    """Moves only, without terminal rows."""
    return count_transitions(transition_events(timeline.timeline_neighbours(log), None))


def current_segment_counts(log: DataFrame) -> DataFrame:
    """Timelines per scheme by the segment of their last observation."""
    return (
        timeline.latest_segment(log)
        .groupBy("segment_type", "user_segment")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def flow_totals(transitions: DataFrame) -> DataFrame:
    """Transitions summed over all dates per scheme, before and after."""
    return transitions.groupBy("segment_type", "before_segment", "after_segment").agg(
        F.sum("users").cast("long").alias("sum_users")
    )


def transition_probabilities(moves: DataFrame) -> DataFrame:
    """P(next = b | current = a) per scheme from counted moves.

    The aggregated moves hold at most one row per segment pair, so the
    window over the source segment is small.
    """
    pairs = moves.groupBy("segment_type", "before_segment", "after_segment").agg(
        F.sum("users").cast("long").alias("moves")
    )
    w = Window.partitionBy("segment_type", "before_segment")
    return pairs.withColumn("probability", F.col("moves") / F.sum("moves").over(w))


def daily_flow(log: DataFrame) -> DataFrame:
    """Per segment and day: timelines starting in it, moves in and moves out."""
    obs = timeline.timeline_neighbours(log)
    start = F.when(
        F.col("prev_date").isNull(),
        F.struct(F.col("user_segment").alias("seg"), F.lit(1).alias("s"), F.lit(0).alias("i"), F.lit(0).alias("o")),
    )
    move_in = F.when(
        timeline.is_move(),
        F.struct(F.col("user_segment").alias("seg"), F.lit(0).alias("s"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    )
    move_out = F.when(
        timeline.is_move(),
        F.struct(F.col("prev_segment").alias("seg"), F.lit(0).alias("s"), F.lit(0).alias("i"), F.lit(1).alias("o")),
    )
    ev = obs.select(
        "segment_type",
        F.col("event_date").alias("flow_date"),
        F.inline(F.filter(F.array(start, move_in, move_out), lambda x: x.isNotNull())),
    )
    return (
        ev.groupBy("segment_type", F.col("seg").alias("user_segment"), "flow_date")
        .agg(
            F.sum("s").cast("long").alias("starts"),
            F.sum("i").cast("long").alias("moves_in"),
            F.sum("o").cast("long").alias("moves_out"),
        )
        .withColumn("net", F.col("starts") + F.col("moves_in") - F.col("moves_out"))
    )


def first_entries(log: DataFrame) -> DataFrame:
    """Timelines entering each segment for the first time, per day.

    Two grouped aggregates, no window: the first date per timeline and
    segment, then a count per segment and date.
    """
    firsts = log.groupBy("user_id", "segment_type", "user_segment").agg(
        F.min("event_date").alias("entry_date")
    )
    return firsts.groupBy("segment_type", "user_segment", "entry_date").agg(
        F.count(F.lit(1)).alias("users")
    )


def completed_stays(log: DataFrame) -> DataFrame:
    """Maximal runs of one segment that end in a move, with their length.

    A stay lasts from its first observation to the next, different,
    observation; stays still open at the end of a timeline are left out.
    The second window reuses the first one's partitioning and order, so it
    adds no shuffle.
    """
    starts = timeline.timeline_neighbours(log).where(timeline.is_stay_start())
    w = timeline.timeline_window()
    return (
        starts.withColumn("_next_start", F.lead("event_date").over(w))
        .where(F.col("_next_start").isNotNull())
        .select(
            "user_id",
            "segment_type",
            "user_segment",
            F.col("event_date").alias("stay_start"),
            F.datediff("_next_start", "event_date").alias("days"),
        )
    )


def dwell_times(stays: DataFrame, keys: tuple[str, ...] = ("segment_type", "user_segment")) -> DataFrame:
    return stays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("days").cast("double").alias("mean_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def dwell_quantiles(stays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stay length per segment.

    ``percentile_approx`` keeps a bounded quantile summary per key, so the
    error in rank stays within ``stays / accuracy``.
    """
    return stays.groupBy("segment_type", "user_segment").agg(
        F.count(F.lit(1)).alias("stays"),
        F.percentile_approx("days", 0.5, accuracy).cast("int").alias("p50_days"),
        F.percentile_approx("days", 0.9, accuracy).cast("int").alias("p90_days"),
    )


def segment_paths(log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent three-step paths per scheme.

    Consecutive equal segments collapse to one step; every three
    consecutive steps of a collapsed timeline are one occurrence. Ranking
    runs over the aggregated path counts, whose size is bounded by the
    segment vocabulary, and ``row_number <= top`` is planned as a
    per-partition group limit before the final sort.
    """
    steps = timeline.timeline_neighbours(log).where(timeline.is_stay_start())
    w = timeline.timeline_window()
    triples = (
        steps.select(
            "segment_type",
            F.col("user_segment").alias("first"),
            F.lead("user_segment", 1).over(w).alias("second"),
            F.lead("user_segment", 2).over(w).alias("third"),
            F.lead("event_date", 2).over(w).alias("_third_date"),
        )
        .where(F.col("_third_date").isNotNull())
    )
    counts = triples.groupBy("segment_type", "first", "second", "third").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    rank_w = Window.partitionBy("segment_type").orderBy(
        F.col("occurrences").desc(),
        F.col("first").asc_nulls_first(),
        F.col("second").asc_nulls_first(),
        F.col("third").asc_nulls_first(),
    )
    return (
        counts.withColumn("rank", F.row_number().over(rank_w))
        .where(F.col("rank") <= top)
        .select("segment_type", F.col("rank").cast("int"), "first", "second", "third", "occurrences")
    )


def time_to_reach(log: DataFrame, target: str) -> DataFrame:
    """How soon timelines first reach ``target``, by the segment they started in.

    One grouped aggregate per timeline (first observation and first date in
    the target) and one per starting segment; no window.
    """
    per_timeline = log.groupBy("user_id", "segment_type").agg(
        F.min(F.struct("event_date", "user_segment")).alias("_first"),
        F.min(F.when(F.col("user_segment") == F.lit(target), F.col("event_date"))).alias("_hit"),
    )
    return per_timeline.groupBy(F.col("_first.user_segment").alias("first_segment")).agg(
        F.count(F.lit(1)).alias("timelines"),
        F.count("_hit").alias("churned"),
        F.avg(F.datediff("_hit", "_first.event_date")).cast("double").alias("mean_days"),
    )


def monthly_rates(moves: DataFrame, census: DataFrame) -> DataFrame:
    """Monthly moves per pair as a rate of the source's users on the 1st.

    Both inputs are already aggregated (one row per key and day), so the
    join is between two small tables. Null-safe comparisons push no filters
    below the timelines, so Spark builds those once for both inputs.
    """
    monthly = moves.groupBy(
        "segment_type", F.trunc("change_date", "month").alias("month"), "before_segment", "after_segment"
    ).agg(F.sum("users").cast("long").alias("moves"))
    firsts = census.where(F.dayofmonth("segment_date").eqNullSafe(F.lit(1))).select(
        F.col("segment_type").alias("_st"),
        F.col("segment_date").alias("_month"),
        F.col("user_segment").alias("_seg"),
        F.col("users").alias("_base"),
    )
    on = (
        F.col("segment_type").eqNullSafe(F.col("_st"))
        & F.col("month").eqNullSafe(F.col("_month"))
        & F.col("before_segment").eqNullSafe(F.col("_seg"))
    )
    return monthly.join(firsts, on, "left").select(
        "segment_type",
        "month",
        "before_segment",
        "after_segment",
        "moves",
        F.coalesce(F.col("_base"), F.lit(0)).cast("long").alias("base_users"),
        F.when(F.col("_base") > 0, F.col("moves") / F.col("_base")).alias("rate"),
    )


def retention_curve(log: DataFrame, as_of: dt.date, horizons: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Share of timelines still in their first segment ``h`` days after their
    first observation, per scheme, first segment and horizon.

    Only timelines whose first observation is at least ``h`` days before
    ``as_of`` are judged at horizon ``h``. A timeline is retained when its
    first move (if any) comes more than ``h`` days after its start. One pass
    over the windowed timelines, then per-timeline and per-segment
    aggregates; horizons fan out per timeline, not per day.
    """
    nb = timeline.timeline_neighbours(log)
    per_timeline = nb.groupBy("user_id", "segment_type").agg(
        F.min(F.struct("event_date", "user_segment")).alias("_first"),
        F.min(F.when(timeline.is_move(), F.col("event_date"))).alias("_moved"),
    )
    fanned = per_timeline.select(
        "segment_type",
        F.col("_first.user_segment").alias("first_segment"),
        F.col("_first.event_date").alias("_start"),
        "_moved",
        F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_days"),
    ).where(F.date_add("_start", F.col("horizon_days")) <= F.lit(as_of))
    retained = F.col("_moved").isNull() | (F.col("_moved") > F.date_add("_start", F.col("horizon_days")))
    return (
        fanned.groupBy("segment_type", "first_segment", "horizon_days")
        .agg(F.count(F.lit(1)).alias("timelines"), F.count(F.when(retained, 1)).alias("retained"))
        .withColumn("share", F.col("retained") / F.col("timelines"))
        .withColumn("horizon_days", F.col("horizon_days").cast("int"))
    )
