"""Reports over listening activity, accounts and value segments.

Functions take a SparkSession and the folder of raw tables and return lazy
DataFrames. The run date ``as_of`` is today unless given; the four-week period
is the 28 days before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.functions.dates import dated
from segmentflow.operators import listening, segmentation, timeline, transitions
from segmentflow.plans.segment_reports import VALUE_SCHEME, observation_log
from segmentflow.sources import tables
from segmentflow.sources.listening import daily_activity, period_filter, unique_listens

#: Full months before the run date that long reports cover.
MONTHS = 6
HISTORY_RUNS = 22


def _months_before(as_of: dt.date) -> list[dt.date]:
    """First days of the ``MONTHS`` full months before ``as_of``."""
    last = as_of.year * 12 + as_of.month - 1
    return [dt.date(m // 12, m % 12 + 1, 1) for m in range(last - MONTHS, last)]


def _period_start(as_of: dt.date) -> dt.date:
    return as_of - dt.timedelta(days=segmentation.PERIOD_DAYS)


def _unique(spark: SparkSession, folder: str, start: dt.date | None = None,
            end: dt.date | None = None) -> DataFrame:
    return unique_listens(period_filter(tables.listens(spark, folder), start, end))


def _current_value_segment(spark: SparkSession, folder: str) -> DataFrame:
    return listening.current_value_segment(
        timeline.latest_segment(observation_log(spark, folder)), VALUE_SCHEME
    )


# --- activity and segmentation ------------------------------------------

def listen_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return daily_activity(_unique(spark, folder))


def activity_profiles_at(spark: SparkSession, folder: str, as_of: dt.date, runs: int = 1,
                         accounts: DataFrame | None = None) -> DataFrame:
    """Profiles of every account (or of ``accounts``) at ``runs`` weekly run dates ending ``as_of``."""
    first = as_of - dt.timedelta(days=segmentation.WEEK_DAYS * (runs - 1) + segmentation.PERIOD_DAYS)
    daily = daily_activity(_unique(spark, folder, first, as_of))
    return segmentation.activity_profiles(
        daily, tables.listeners(spark, folder) if accounts is None else accounts, as_of, runs
    )


@dated
def activity_profile(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return activity_profiles_at(spark, folder, as_of).select(
        "user_id", "active_days", "active_weeks", "seconds", "plays"
    )


@dated
def value_segment_assignment(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return segmentation.assign(activity_profiles_at(spark, folder, as_of)).select(
        "user_id", "frequency_band", "duration_band", "user_segment"
    )


@dated
def value_segment_rows(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """The day's Value Segment observations, one per account, dated ``as_of``."""
    return value_segment_assignment(spark, folder, as_of).select(
        "user_id",
        F.lit(VALUE_SCHEME).alias("segment_type"),
        "user_segment",
        F.lit(as_of).alias("event_date"),
    )


@dated
def segment_grid(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return segmentation.grid(value_segment_assignment(spark, folder, as_of))


@dated
def segment_summary(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return segmentation.summary(value_segment_assignment(spark, folder, as_of))


@dated
def segment_strategy(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return segmentation.with_strategy(segment_summary(spark, folder, as_of))


@dated
def segmentation_history(spark: SparkSession, folder: str, as_of: dt.date,
                         runs: int = HISTORY_RUNS) -> DataFrame:
    """Weekly Value Segment of every account over ``runs`` run dates, as a log."""
    return segmentation.assign(activity_profiles_at(spark, folder, as_of, runs)).select(
        "user_id",
        F.lit(VALUE_SCHEME).alias("segment_type"),
        "user_segment",
        F.col("run_date").alias("event_date"),
    )


@dated
def assigned_vs_logged(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Assigned segment against the latest logged Value Segment before ``as_of``."""
    logged = (
        observation_log(spark, folder)
        .where((F.col("segment_type") == F.lit(VALUE_SCHEME)) & (F.col("event_date") < F.lit(as_of)))
        .groupBy("user_id")
        .agg(F.max(F.struct("event_date", "user_segment")).alias("_last"))
        .select("user_id", F.col("_last.user_segment").alias("logged_segment"))
    )
    assigned = value_segment_assignment(spark, folder, as_of).select(
        "user_id", F.col("user_segment").alias("assigned_segment")
    )
    return (
        assigned.join(logged, "user_id", "left")
        .groupBy("logged_segment", "assigned_segment")
        .agg(F.count(F.lit(1)).alias("users"))
        .withColumn("agree", F.col("logged_segment").eqNullSafe(F.col("assigned_segment")))
    )


@dated
def silent_listeners(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return listening.silent_accounts(tables.listeners(spark, folder), tables.listens(spark, folder), as_of)


# --- listening by segment -------------------------------------------------

@dated
def top_tracks_by_segment(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return listening.top_tracks(
        _unique(spark, folder, _period_start(as_of), as_of),
        _current_value_segment(spark, folder),
        tables.tracks(spark, folder),
    )


@dated
def genre_mix_by_segment(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return listening.genre_mix(
        _unique(spark, folder, _period_start(as_of), as_of),
        _current_value_segment(spark, folder),
        tables.tracks(spark, folder),
    )


@dated
def device_mix_by_segment(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return listening.device_mix(
        _unique(spark, folder, _period_start(as_of), as_of), _current_value_segment(spark, folder)
    )


def current_segment_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    plans = tables.listeners(spark, folder).select("user_id", F.lower(F.trim("plan")).alias("plan"))
    return (
        _current_value_segment(spark, folder)
        .join(plans, "user_id", "left")
        .groupBy("user_segment", "plan")
        .agg(F.count(F.lit(1)).alias("users"))
    )


@dated
def segment_listening_volume(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Daily listening by the Value Segment held that day, from the first of the full months to the run date."""
    start, end = _months_before(as_of)[0], as_of
    log = observation_log(spark, folder).where(F.col("segment_type") == F.lit(VALUE_SCHEME))
    held = timeline.clip_interval(timeline.intervals(log, as_of), start, end)
    daily = daily_activity(_unique(spark, folder, start, end))
    return listening.listening_volume(held, daily)


@dated
def signup_cohort_activity(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    months = _months_before(as_of)
    return listening.cohort_activity(
        tables.listeners(spark, folder),
        period_filter(tables.listens(spark, folder), months[0], as_of.replace(day=1)),
        months,
    )


def hot_account_share(spark: SparkSession, folder: str) -> DataFrame:
    return listening.heaviest_accounts(_unique(spark, folder))


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return listening.approx_daily_listeners(tables.listens(spark, folder))


def late_listens(spark: SparkSession, folder: str) -> DataFrame:
    return listening.late_arrivals(_unique(spark, folder))


def listen_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return listening.redeliveries(tables.listens(spark, folder))


def orphan_user_references(spark: SparkSession, folder: str) -> DataFrame:
    accounts = tables.listeners(spark, folder)
    return listening.orphan_references(
        tables.listens(spark, folder).select("user_id"), accounts, "listens"
    ).unionByName(
        listening.orphan_references(tables.segment_facts(spark, folder).select("user_id"), accounts, "segment_facts")
    )


@dated
def segment_moves_to_contact(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Opted-in listeners whose value segment changed since the four weeks before.

    The two periods don't overlap, so every listen is read and counted once.
    """
    opted_in = tables.listeners(spark, folder).where("marketing_opt_in")

    def assigned(day: dt.date) -> DataFrame:
        profiles = activity_profiles_at(spark, folder, day, accounts=opted_in)
        return segmentation.assign(profiles).select("user_id", "user_segment")

    return segmentation.segment_changes(assigned(_period_start(as_of)), assigned(as_of))


@dated
def listening_around_moves(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Listening in the four weeks before a move between value segments against the four weeks from it.

    Covers moves for which both periods lie within the ``MONTHS`` full months before the run date.
    """
    start, period = _months_before(as_of)[0], dt.timedelta(days=segmentation.PERIOD_DAYS)
    log = observation_log(spark, folder).where(F.col("segment_type") == F.lit(VALUE_SCHEME))
    moves = transitions.transition_events(timeline.timeline_neighbours(log), None).where(
        F.col("change_date").between(F.lit(start + period), F.lit(as_of - period))
    )
    daily = daily_activity(period_filter(tables.listens(spark, folder), start, as_of))
    return listening.around_moves(moves, daily, segmentation.PERIOD_DAYS).select(
        "before_segment", "after_segment", "moves",
        "mean_days_before", "mean_days_after", "mean_seconds_before", "mean_seconds_after",
    )
