"""Value segmentation from four weeks of listening.

A listener's activity over the 28 days before a run date is summarised as
active days, active weeks (four 7-day weeks counted back from the run date),
seconds and plays. Frequency and duration bands place the listener in a cell
of a grid, and each cell maps to a value segment.

Profiles for many weekly run dates come from one pass over daily activity:
each (user, day) row is fanned out to the at most four run dates whose
window contains it, so a history of N weekly runs costs about 4x the daily
activity rather than N scans of the listens.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.functions.graph import round_half_up_percent

PERIOD_DAYS = 28
WEEK_DAYS = 7
NOT_STREAMED = "Not streamed"
UNCLASSIFIED = "Unclassified"
VALUE_SCHEME = "Value Segment"

HIGH_SECONDS = 6 * 3600
MEDIUM_SECONDS = 3600

# Value segment of each (frequency band, duration band) cell of the grid.
SEGMENT_GRID = {
    ("daily", "high"): "Superstars",
    ("daily", "medium"): UNCLASSIFIED,
    ("daily", "low"): UNCLASSIFIED,
    ("almost daily", "high"): "Superstars",
    ("almost daily", "medium"): "Loyals",
    ("almost daily", "low"): UNCLASSIFIED,
    ("weekly", "high"): "Loyals",
    ("weekly", "medium"): "Loyals",
    ("weekly", "low"): "Unconvinced",
    ("only 3 weeks", "high"): "Up and coming",
    ("only 3 weeks", "medium"): "Casual",
    ("only 3 weeks", "low"): "Unconvinced",
    ("only 2 weeks", "high"): "Up and coming",
    ("only 2 weeks", "medium"): "Casual",
    ("only 2 weeks", "low"): "Unconvinced",
    ("only 1 week", "high"): "Up and coming",
    ("only 1 week", "medium"): "Getting to grips",
    ("only 1 week", "low"): "Unconvinced",
    ("only 1 day", "high"): "Up and coming",
    ("only 1 day", "medium"): "Getting to grips",
    ("only 1 day", "low"): "Been and Gone",
    ("none", "high"): NOT_STREAMED,
    ("none", "medium"): NOT_STREAMED,
    ("none", "low"): NOT_STREAMED,
}

# Rank, customer action and strategy of each value segment.
SEGMENT_STRATEGY = {
    "Superstars": (7, "Treat me like royalty", "Retain"),
    "Loyals": (6, "Reward and retain", "Retain"),
    "Casual": (5, "Keep me interested", "Grow"),
    "Up and coming": (4, "Encourage me", "Grow"),
    "Getting to grips": (3, "Give me a reason", "Grow"),
    "Unconvinced": (2, "Give me some guidance", "Engage"),
    "Been and Gone": (1, "Help me", "Engage"),
    NOT_STREAMED: (0, None, None),
}


def run_dates(last_run: dt.date, runs: int) -> list[dt.date]:
    """``runs`` weekly run dates ending at ``last_run``, oldest first."""
    return [last_run - dt.timedelta(days=WEEK_DAYS * k) for k in range(runs - 1, -1, -1)]


def activity_profiles(daily: DataFrame, accounts: DataFrame, last_run: dt.date, runs: int = 1) -> DataFrame:
    """Four-week profiles of every account at ``runs`` weekly run dates.

    ``daily`` holds (user_id, activity_date, plays, seconds) from
    de-duplicated listens; ``accounts`` the user ids to profile. Output:
    user_id, run_date, active_days, active_weeks, seconds, plays and
    recent_days (active days in the last week), with zeros for accounts
    without activity in a window.
    """
    first_start = last_run - dt.timedelta(days=WEEK_DAYS * (runs - 1) + PERIOD_DAYS)
    gap = F.datediff(F.lit(last_run), F.col("activity_date"))
    k_hi = F.least(F.floor((gap - 1) / WEEK_DAYS).cast("int"), F.lit(runs - 1))
    k_lo = F.greatest(F.ceil((gap - PERIOD_DAYS) / WEEK_DAYS).cast("int"), F.lit(0))
    fanned = (
        daily.where(
            (F.col("activity_date") >= F.lit(first_start)) & (F.col("activity_date") < F.lit(last_run))
        )
        .select("user_id", "activity_date", "plays", "seconds", gap.alias("_gap"), k_lo.alias("_lo"), k_hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select("*", F.explode(F.sequence("_lo", "_hi")).alias("_k"))
    )
    week = F.floor((F.col("_gap") - F.col("_k") * WEEK_DAYS - 1) / WEEK_DAYS).cast("int") + 1
    per_run = fanned.groupBy("user_id", "_k").agg(
        F.count(F.lit(1)).cast("int").alias("active_days"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), week - 1))).cast("int").alias("active_weeks"),
        F.sum("seconds").cast("long").alias("seconds"),
        F.sum("plays").cast("long").alias("plays"),
        F.count(F.when(week == 1, 1)).cast("int").alias("recent_days"),
    )
    grid = accounts.select("user_id").select("user_id", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("_k"))
    return grid.join(per_run, ["user_id", "_k"], "left").select(
        "user_id",
        F.date_sub(F.lit(last_run), F.col("_k") * WEEK_DAYS).alias("run_date"),
        F.coalesce("active_days", F.lit(0)).cast("int").alias("active_days"),
        F.coalesce("active_weeks", F.lit(0)).cast("int").alias("active_weeks"),
        F.coalesce("seconds", F.lit(0)).cast("long").alias("seconds"),
        F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        F.coalesce("recent_days", F.lit(0)).cast("int").alias("recent_days"),
    )


def frequency_band() -> Column:
    days, weeks = F.col("active_days"), F.col("active_weeks")
    return (
        F.when(days == PERIOD_DAYS, "daily")
        .when(days >= 20, "almost daily")
        .when(weeks == 4, "weekly")
        .when(weeks == 3, "only 3 weeks")
        .when(weeks == 2, "only 2 weeks")
        .when((weeks == 1) & (days >= 2), "only 1 week")
        .when(days == 1, "only 1 day")
        .otherwise("none")
    )


def duration_band() -> Column:
    secs = F.col("seconds")
    return F.when(secs > HIGH_SECONDS, "high").when(secs > MEDIUM_SECONDS, "medium").otherwise("low")


def grid_segment(freq: Column, dur: Column) -> Column:
    """Segment of a grid cell, from a map literal (no join)."""
    pairs = []
    for (f, d), seg in SEGMENT_GRID.items():
        pairs += [F.lit(f"{f}|{d}"), F.lit(seg)]
    return F.element_at(F.create_map(*pairs), F.concat_ws("|", freq, dur))


def assign(profiles: DataFrame) -> DataFrame:
    """Add frequency band, duration band and value segment to profiles."""
    return (
        profiles.withColumn("frequency_band", frequency_band())
        .withColumn("duration_band", duration_band())
        .withColumn("user_segment", grid_segment(F.col("frequency_band"), F.col("duration_band")))
    )


def grid(assigned: DataFrame) -> DataFrame:
    """Users per (frequency band, duration band) with the cell's segment."""
    return assigned.groupBy("frequency_band", "duration_band").agg(
        F.any_value("user_segment").alias("user_segment"),
        F.count(F.lit(1)).alias("users"),
    )


def summary(assigned: DataFrame) -> DataFrame:
    """Users and rounded share per segment, plus a ``Total`` row.

    The total leaves out listeners who never streamed, whose share is null.
    The per-segment counts hold one row per segment name, so the global
    window below runs over that handful of rows only.
    """
    counts = assigned.groupBy("user_segment").agg(F.count(F.lit(1)).alias("users"))
    streamed = F.when(F.col("user_segment") != F.lit(NOT_STREAMED), F.col("users")).otherwise(F.lit(0))
    total = F.sum(streamed).over(Window.partitionBy())
    with_total = counts.withColumn("_total", total.cast("long"))
    segs = with_total.select(
        "user_segment",
        "users",
        F.when(F.col("user_segment") == F.lit(NOT_STREAMED), F.lit(None).cast("long"))
        .otherwise(round_half_up_percent("users", "_total"))
        .alias("share"),
    )
    total_row = counts.agg(F.sum(streamed).cast("long").alias("users")).select(
        F.lit("Total").alias("user_segment"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.lit(100).cast("long").alias("share"),
    )
    return segs.unionByName(total_row)


def strategy_of(segment: str, idx: int, dtype: str) -> Column:
    """Rank (0), action (1) or strategy (2) of the segment in a column, from a map literal."""
    pairs = []
    for seg, vals in SEGMENT_STRATEGY.items():
        pairs += [F.lit(seg), F.lit(vals[idx]).cast(dtype)]
    return F.element_at(F.create_map(*pairs), F.col(segment))


def with_strategy(summary_df: DataFrame) -> DataFrame:
    """Segment rows of the summary with rank, action and strategy (map literals)."""
    return summary_df.where(F.col("user_segment") != F.lit("Total")).select(
        "user_segment",
        strategy_of("user_segment", 0, "int").alias("rank"),
        "users",
        "share",
        strategy_of("user_segment", 1, "string").alias("action"),
        strategy_of("user_segment", 2, "string").alias("strategy"),
    )


def segment_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Listeners (``user_id``, ``user_segment``) whose segment differs between two assignments.

    ``direction`` is ``up`` or ``down`` by the segments' ranks, null if either has
    none; action and strategy are those of the new segment.
    """
    old = before.select("user_id", F.col("user_segment").alias("before_segment"))
    rank, old_rank = strategy_of("user_segment", 0, "int"), strategy_of("before_segment", 0, "int")
    return (
        now.join(old, "user_id")
        .where(~F.col("user_segment").eqNullSafe(F.col("before_segment")))
        .select(
            "user_id",
            "before_segment",
            "user_segment",
            F.when(rank > old_rank, "up").when(rank < old_rank, "down").alias("direction"),
            strategy_of("user_segment", 1, "string").alias("action"),
            strategy_of("user_segment", 2, "string").alias("strategy"),
        )
    )
