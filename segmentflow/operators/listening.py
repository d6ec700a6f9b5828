"""Listening analytics joined with segments and accounts.

Listens are the largest table and one account can hold a large share of
them, so every operator here pre-aggregates listens (per listen id, then per
user and day, track or device) before any join; a join then sees at most one
row per user and key, never a user's raw events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.functions.dates import hours_between
from segmentflow.functions.text import trimmed_lower
from segmentflow.operators.timeline import expand_days
from segmentflow.sources.listening import device_family


def current_value_segment(latest: DataFrame, scheme: str) -> DataFrame:
    """(user_id, user_segment) of each user's latest observation in ``scheme``."""
    return latest.where(F.col("segment_type") == F.lit(scheme)).select("user_id", "user_segment")


def _with_segment(per_user: DataFrame, current: DataFrame) -> DataFrame:
    return per_user.join(current, "user_id", "inner")


def top_tracks(unique: DataFrame, current: DataFrame, track_table: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` tracks reaching most listeners in each current segment.

    Listens collapse to one row per (user, track) before meeting segments;
    ranking uses ``row_number <= top``, which Spark plans as a group limit.
    """
    per_user_track = (
        unique.where(F.col("track_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy("user_id", "track_id")
        .agg(F.sum(F.coalesce(F.col("seconds"), F.lit(0)).cast("long")).alias("seconds"))
    )
    per_seg_track = (
        _with_segment(per_user_track, current)
        .groupBy("user_segment", "track_id")
        .agg(F.count(F.lit(1)).alias("listeners"), F.sum("seconds").cast("long").alias("seconds"))
    )
    w = Window.partitionBy("user_segment").orderBy(
        F.col("listeners").desc(), F.col("seconds").desc(), F.col("track_id").asc()
    )
    ranked = per_seg_track.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    titles = track_table.select("track_id", "title", "artist")
    return ranked.join(titles, "track_id", "left").select(
        "user_segment",
        F.col("rank").cast("int").alias("rank"),
        "track_id",
        "title",
        "artist",
        "listeners",
        "seconds",
    )


def genre_mix(unique: DataFrame, current: DataFrame, track_table: DataFrame) -> DataFrame:
    """Share of listening seconds per cleaned genre within each current segment."""
    per_user_track = (
        unique.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "track_id")
        .agg(F.sum(F.coalesce(F.col("seconds"), F.lit(0)).cast("long")).alias("seconds"))
    )
    per_seg_track = (
        _with_segment(per_user_track, current)
        .groupBy("user_segment", "track_id")
        .agg(F.sum("seconds").cast("long").alias("seconds"))
    )
    genres = track_table.select("track_id", trimmed_lower("genre").alias("_genre"))
    per_genre = (
        per_seg_track.join(genres, "track_id", "left")
        .groupBy("user_segment", F.coalesce(F.col("_genre"), F.lit("unknown")).alias("genre"))
        .agg(F.sum("seconds").cast("long").alias("seconds"))
    )
    total = F.sum("seconds").over(Window.partitionBy("user_segment"))
    return per_genre.withColumn("share", F.when(total != 0, F.col("seconds") / total))


def device_mix(unique: DataFrame, current: DataFrame) -> DataFrame:
    """Plays and seconds per device family in each current segment."""
    per_user_device = (
        unique.where(F.col("user_id").isNotNull())
        .groupBy("user_id", device_family().alias("device"))
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum(F.coalesce(F.col("seconds"), F.lit(0)).cast("long")).alias("seconds"),
        )
    )
    return (
        _with_segment(per_user_device, current)
        .groupBy("user_segment", "device")
        .agg(F.sum("plays").cast("long").alias("plays"), F.sum("seconds").cast("long").alias("seconds"))
    )


def listening_volume(held: DataFrame, daily: DataFrame) -> DataFrame:
    """Per day and segment: members, active members, their plays and seconds.

    ``held`` has the intervals (``user_id``, ``user_segment``, ``start_date``,
    ``end_date``) of one scheme, which don't overlap for a user. Intervals and active
    days share one window per user, where an active day takes the segment of the latest
    interval. Days are expanded after it and counted at once, so no user-days are shuffled.
    """
    interval = F.struct("user_segment", "end_date")
    rows = held.select("user_id", "start_date", "end_date", interval.alias("interval")).unionByName(
        daily.select(
            "user_id", F.col("activity_date").alias("start_date"), F.date_add("activity_date", 1).alias("end_date"),
            "plays", "seconds",
        ),
        allowMissingColumns=True,
    )
    latest = F.last("interval", ignorenulls=True).over(Window.partitionBy("user_id").orderBy("start_date"))
    covered = rows.withColumn("latest", latest).where(F.col("start_date") < F.col("latest.end_date"))
    days = expand_days(
        covered.select(F.col("latest.user_segment").alias("user_segment"), "start_date", "end_date", "plays", "seconds")
    )
    return days.groupBy("segment_date", "user_segment").agg(
        F.count(F.when(F.col("plays").isNull(), 1)).alias("members"),
        F.count("plays").alias("active"),
        F.coalesce(F.sum("plays"), F.lit(0)).cast("long").alias("plays"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("long").alias("seconds"),
    )


def around_moves(moves: DataFrame, daily: DataFrame, days: int) -> DataFrame:
    """Mean active days and seconds in the ``days`` before each kind of move, and in those from it on.

    ``moves`` has one row per user's move. Moves and active days share one window
    per user, so no range join is needed; a user has at most one active row a day.
    """
    none = F.lit(0).cast("long")
    rows = moves.select(
        "user_id", "before_segment", "after_segment", F.unix_date("change_date").alias("day"),
        F.lit(True).alias("is_move"), none.alias("days"), none.alias("seconds"),
    ).unionByName(
        daily.select(
            "user_id", F.unix_date("activity_date").alias("day"), F.lit(False).alias("is_move"),
            F.lit(1).cast("long").alias("days"), "seconds",
        ),
        allowMissingColumns=True,
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    periods = {"before": by_day.rangeBetween(-days, -1), "after": by_day.rangeBetween(0, days - 1)}
    sums = {f"{c}_{p}": F.coalesce(F.sum(c).over(w), none) for c in ("days", "seconds") for p, w in periods.items()}
    return (
        rows.withColumns(sums)
        .where("is_move")
        .groupBy("before_segment", "after_segment")
        .agg(F.count(F.lit(1)).alias("moves"), *(F.avg(c).alias(f"mean_{c}") for c in sums))
    )


def cohort_activity(accounts: DataFrame, listens: DataFrame, months: list[dt.date]) -> DataFrame:
    """Share of each sign-up month's accounts active in each listed month.

    Only whether an account listened in a month matters, so repeated
    deliveries of a listen need no removal first.
    """
    cohorts = accounts.select("user_id", F.trunc("signup_at", "month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    user_months = (
        listens.where(F.col("user_id").isNotNull())
        .select("user_id", F.trunc("started_at", "month").alias("activity_month"))
        .where(F.col("activity_month").isin(*months))
        .distinct()
    )
    active = (
        user_months.join(cohorts, "user_id", "inner")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    grid = sizes.select(
        "cohort_month", "cohort_size", F.explode(F.array(*[F.lit(m) for m in months])).alias("activity_month")
    )
    return grid.join(active, ["cohort_month", "activity_month"], "left").select(
        "cohort_month",
        "activity_month",
        "cohort_size",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("share"),
    )


def heaviest_accounts(unique: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts by plays with their share of all attributed plays.

    The grand total is a scalar subquery, evaluated once; ranking is a
    global top-k (``TakeOrderedAndProject``), which keeps ``top`` rows per
    task before the final merge.
    """
    per_user = (
        unique.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    total = per_user.select(F.sum("plays")).scalar()
    topk = per_user.orderBy(F.col("plays").desc(), F.col("user_id").asc()).limit(top)
    w = Window.orderBy(F.col("plays").desc(), F.col("user_id").asc())
    return topk.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "user_id",
        "plays",
        (F.col("plays") / total).alias("share"),
    )


def approx_daily_listeners(listens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners per day and device family (HLL++)."""
    return (
        listens.where(F.col("user_id").isNotNull())
        .groupBy(F.to_date("started_at").alias("listen_date"), device_family().alias("device"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("listeners"))
    )


def silent_accounts(accounts: DataFrame, listens: DataFrame, ref_date: dt.date) -> DataFrame:
    """Accounts with no listens row at all, with days since sign-up."""
    listened = listens.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    return accounts.join(listened, "user_id", "left_anti").select(
        "user_id",
        "signup_at",
        "plan",
        "country",
        F.datediff(F.lit(ref_date), F.to_date("signup_at")).cast("int").alias("days_since_signup"),
    )


def late_arrivals(unique: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per listening day: listens, late arrivals and the largest delay (hours)."""
    delay = hours_between("started_at", "arrived_at")
    return unique.groupBy(F.to_date("started_at").alias("listen_date")).agg(
        F.count(F.lit(1)).alias("listens"),
        F.count(F.when(delay > F.lit(late_hours), 1)).alias("late"),
        F.max(delay).alias("max_delay_hours"),
    )


def redeliveries(listens: DataFrame) -> DataFrame:
    """Listen ids stored more than once, their delivery spread and whether the
    copies agree on every column but ``received_at`` (nulls equal)."""
    values = F.struct("user_id", "track_id", "started_at", "seconds", "device")
    return (
        listens.groupBy("listen_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.min(values).eqNullSafe(F.max(values)).alias("consistent"),
        )
        .where(F.col("copies") > 1)
    )


def orphan_references(ids: DataFrame, accounts: DataFrame, source: str) -> DataFrame:
    """Rows and distinct ids of ``ids`` (non-null user_id) with no account.

    Ids are counted per user before the anti-join, so the join sees one row
    per id however many rows it has.
    """
    per_id = ids.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("_rows"))
    orphans = per_id.join(accounts.select("user_id"), "user_id", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("users"),
    ).select(F.lit(source).alias("source"), "rows", "users")
