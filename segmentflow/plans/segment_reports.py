"""Reports over the segment observation log.

Every function takes a SparkSession and the folder holding the raw tables,
reads ``segment_facts`` with its fixed schema and returns a lazy DataFrame.
The run date ``as_of`` is today unless given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentflow.functions.dates import dated
from segmentflow.operators import census, graph, timeline, transitions
from segmentflow.sources import facts, tables

VALUE_SCHEME = "Value Segment"
LIFE_STAGE_SCHEME = "Life-stage"
CHURNED = "Been and Gone"


def observation_log(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical observation log read from ``segment_facts``."""
    return facts.canonical_log(tables.segment_facts(spark, folder))


# --- sources -------------------------------------------------------------

def canonical_segment_log(spark: SparkSession, folder: str) -> DataFrame:
    return observation_log(spark, folder)


def segment_fact_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return facts.fact_rejects(tables.segment_facts(spark, folder))


@dated
def scoped_segment_log(spark: SparkSession, folder: str, as_of: dt.date, scheme: str = VALUE_SCHEME,
                       days: int = 30) -> DataFrame:
    """One scheme's observations of the last ``days`` days before the run date."""
    start, end = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    return facts.scope(observation_log(spark, folder), scheme, start, end)


# --- timelines -----------------------------------------------------------

def ordered_timelines(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.ordered_timelines(observation_log(spark, folder))


@dated
def validity_intervals(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return timeline.validity_intervals(observation_log(spark, folder), as_of)


def previous_segment_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.previous_pairs(observation_log(spark, folder))


def latest_segment(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.latest_segment(observation_log(spark, folder))


@dated
def user_day_membership(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return timeline.user_day_membership(observation_log(spark, folder), as_of)


# --- census --------------------------------------------------------------

@dated
def daily_census(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return census.daily_census(observation_log(spark, folder), as_of)


@dated
def census_clipped_backfill(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return census.daily_census(observation_log(spark, folder), as_of, clip=True)


@dated
def sorted_census_positions(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return census.sorted_positions(daily_census(spark, folder, as_of))


@dated
def scheme_daily_totals(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return census.scheme_totals(daily_census(spark, folder, as_of))


@dated
def segment_daily_share(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return census.daily_share(daily_census(spark, folder, as_of))


@dated
def month_end_census(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return census.month_end(daily_census(spark, folder, as_of))


@dated
def monthly_segment_reach(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return census.monthly_reach(observation_log(spark, folder), as_of)


@dated
def monthly_segment_reach_approx(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return census.monthly_reach_approx(observation_log(spark, folder), as_of)


def _with_country(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """``rows`` with the listener's cleaned country; null without an account."""
    accounts = tables.listeners(spark, folder).select(
        F.col("user_id").alias("_uid"), F.upper(F.trim("country")).alias("country")
    )
    return rows.join(accounts, rows["user_id"] == accounts["_uid"], "left").drop("_uid")


@dated
def census_by_country(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Daily census split by the listener's cleaned country.

    The country is attached to intervals (one row per stretch, not per day)
    and becomes one more key of the end-point census, so no user-day rows
    are ever joined.
    """
    iv = timeline.intervals(observation_log(spark, folder), as_of)
    return census.census_from_intervals(
        _with_country(spark, folder, iv), ("segment_type", "user_segment", "country")
    ).select("segment_date", "segment_type", "user_segment", "country", "users")


@dated
def census_restatements(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """How far late loads changed each month-end census before the run date."""
    return census.month_end_restatements(observation_log(spark, folder), as_of)


@dated
def census_change_scores(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """How unusual each day's change in a segment's users is, to notice a faulty load early."""
    return census.change_scores(daily_census(spark, folder, as_of), as_of)


@dated
def value_by_life_stage_census(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Users per value segment and life stage held together on each day."""
    return census.joint_census(observation_log(spark, folder), as_of, VALUE_SCHEME, LIFE_STAGE_SCHEME).select(
        "segment_date", F.col("first_segment").alias("value_segment"), F.col("second_segment").alias("life_stage"), "users"
    )


# --- transitions ---------------------------------------------------------

@dated
def daily_transitions(spark: SparkSession, folder: str, as_of: dt.date,
                      label: str = transitions.TERMINAL_LABEL) -> DataFrame:
    return transitions.daily_transitions(observation_log(spark, folder), as_of, label)


def segment_moves(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.segment_moves(observation_log(spark, folder))


def current_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.current_segment_counts(observation_log(spark, folder))


@dated
def flow_totals(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return transitions.flow_totals(daily_transitions(spark, folder, as_of))


def segment_transition_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.transition_probabilities(segment_moves(spark, folder))


def segment_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.daily_flow(observation_log(spark, folder))


def first_entry_counts(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.first_entries(observation_log(spark, folder))


def segment_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.dwell_times(transitions.completed_stays(observation_log(spark, folder)))


def dwell_time_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Completed stays per segment and the listener's country."""
    stays = _with_country(spark, folder, transitions.completed_stays(observation_log(spark, folder)))
    return transitions.dwell_times(stays, ("segment_type", "user_segment", "country"))


def dwell_time_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.dwell_quantiles(transitions.completed_stays(observation_log(spark, folder)))


def common_segment_paths(spark: SparkSession, folder: str) -> DataFrame:
    return transitions.segment_paths(observation_log(spark, folder))


def winback_moves(spark: SparkSession, folder: str, scheme: str = VALUE_SCHEME,
                  source: str = CHURNED) -> DataFrame:
    log = observation_log(spark, folder).where(F.col("segment_type") == F.lit(scheme))
    moves = transitions.segment_moves(log).where(F.col("before_segment") == F.lit(source))
    return moves.groupBy(F.trunc("change_date", "month").alias("month"), "after_segment").agg(
        F.sum("users").cast("long").alias("users")
    )


def time_to_churn(spark: SparkSession, folder: str, scheme: str = VALUE_SCHEME,
                  target: str = CHURNED) -> DataFrame:
    log = observation_log(spark, folder).where(F.col("segment_type") == F.lit(scheme))
    return transitions.time_to_reach(log, target)


@dated
def monthly_transition_rates(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    log = observation_log(spark, folder)
    return transitions.monthly_rates(transitions.segment_moves(log), census.daily_census(log, as_of))


# --- flow graph ----------------------------------------------------------

def _flows(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return flow_totals(spark, folder, as_of)


@dated
def flow_graph_nodes(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return graph.nodes(_flows(spark, folder, as_of))


@dated
def flow_graph_edges(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    return graph.edges(_flows(spark, folder, as_of))


@dated
def flow_graph_summary(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    flows = _flows(spark, folder, as_of)
    return graph.summary(graph.nodes(flows), graph.edges(flows))


@dated
def flow_graph_document(spark: SparkSession, folder: str, as_of: dt.date,
                        scheme: str = VALUE_SCHEME) -> DataFrame:
    """The graph of one scheme as one row of ``nodes`` and ``edges`` arrays.

    The scheme filter sits above the timeline window on a partitioning key,
    so Catalyst pushes it down to the scan.
    """
    log = observation_log(spark, folder).where(F.col("segment_type") == F.lit(scheme))
    flows = transitions.flow_totals(transitions.daily_transitions(log, as_of))
    return graph.document(graph.nodes(flows), graph.edges(flows))


# --- transition matrices -------------------------------------------------

def segment_steady_state(spark: SparkSession, folder: str) -> DataFrame:
    from segmentflow.operators import markov

    return markov.steady_state(observation_log(spark, folder))


@dated
def segment_census_forecast(spark: SparkSession, folder: str, as_of: dt.date,
                            weeks: int = 12) -> DataFrame:
    from segmentflow.operators import markov

    return markov.census_forecast(observation_log(spark, folder), as_of, weeks)


@dated
def segment_retention_curve(spark: SparkSession, folder: str, as_of: dt.date) -> DataFrame:
    """Share of timelines still in their first segment after 7, 30 and 90 days."""
    return transitions.retention_curve(observation_log(spark, folder), as_of)
