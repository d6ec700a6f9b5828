"""Spark reports against independent DuckDB formulations of the same results.

Each report runs on the sf0.01 tables and on the small odd tables (nulls,
repeated rows and keys) and must return the same rows as its reference
query, compared without order; doubles are compared to 1e-9.
"""

from __future__ import annotations

from functools import partial

import pytest
from comparing import day, duck, rows

from segmentflow.plans import segment_reports as R
from segmentflow.plans import segment_sql as S
from segmentflow.plans import quality_reports as Q
from segmentflow.plans import runs

CASES = {
    "canonical_segment_log": (R.canonical_segment_log, S.CANONICAL_SEGMENT_LOG_SQL),
    "segment_fact_rejects": (R.segment_fact_rejects, S.SEGMENT_FACT_REJECTS_SQL),
    "scoped_segment_log": (R.scoped_segment_log, S.SCOPED_SEGMENT_LOG_SQL),
    "ordered_timelines": (R.ordered_timelines, S.ORDERED_TIMELINES_SQL),
    "validity_intervals": (R.validity_intervals, S.VALIDITY_INTERVALS_SQL),
    "previous_segment_pairs": (R.previous_segment_pairs, S.PREVIOUS_SEGMENT_PAIRS_SQL),
    "latest_segment": (R.latest_segment, S.LATEST_SEGMENT_SQL),
    "user_day_membership": (R.user_day_membership, S.USER_DAY_MEMBERSHIP_SQL),
    "daily_census": (R.daily_census, S.DAILY_CENSUS_SQL),
    "daily_transitions": (R.daily_transitions, S.DAILY_TRANSITIONS_SQL),
    "segment_moves": (R.segment_moves, S.SEGMENT_MOVES_SQL),
    "current_segment_counts": (R.current_segment_counts, S.CURRENT_SEGMENT_COUNTS_SQL),
    "census_clipped_backfill": (partial(R.census_clipped_backfill, as_of=day("2022-01-01")), S.CENSUS_CLIPPED_BACKFILL_SQL),
    "sorted_census_positions": (R.sorted_census_positions, S.SORTED_CENSUS_POSITIONS_SQL),
    "scheme_daily_totals": (R.scheme_daily_totals, S.SCHEME_DAILY_TOTALS_SQL),
    "segment_daily_share": (R.segment_daily_share, S.SEGMENT_DAILY_SHARE_SQL),
    "month_end_census": (R.month_end_census, S.MONTH_END_CENSUS_SQL),
    "monthly_segment_reach": (R.monthly_segment_reach, S.MONTHLY_SEGMENT_REACH_SQL),
    "census_restatements": (R.census_restatements, S.CENSUS_RESTATEMENTS_SQL),
    "value_by_life_stage_census": (R.value_by_life_stage_census, S.VALUE_BY_LIFE_STAGE_CENSUS_SQL),
    "census_by_country": (R.census_by_country, S.CENSUS_BY_COUNTRY_SQL),
    "flow_totals": (R.flow_totals, S.FLOW_TOTALS_SQL),
    "flow_graph_nodes": (R.flow_graph_nodes, S.FLOW_GRAPH_NODES_SQL),
    "flow_graph_edges": (R.flow_graph_edges, S.FLOW_GRAPH_EDGES_SQL),
    "flow_graph_summary": (R.flow_graph_summary, S.FLOW_GRAPH_SUMMARY_SQL),
    "segment_transition_probabilities": (R.segment_transition_probabilities, S.SEGMENT_TRANSITION_PROBABILITIES_SQL),
    "segment_daily_flow": (R.segment_daily_flow, S.SEGMENT_DAILY_FLOW_SQL),
    "first_entry_counts": (R.first_entry_counts, S.FIRST_ENTRY_COUNTS_SQL),
    "segment_dwell_times": (R.segment_dwell_times, S.SEGMENT_DWELL_TIMES_SQL),
    "dwell_time_by_country": (R.dwell_time_by_country, S.DWELL_TIME_BY_COUNTRY_SQL),
    "census_change_scores": (R.census_change_scores, S.CENSUS_CHANGE_SCORES_SQL),
    "segment_name_repair": (runs.run_segment_name_repair, S.SEGMENT_NAME_REPAIR_SQL),
    "common_segment_paths": (R.common_segment_paths, S.COMMON_SEGMENT_PATHS_SQL),
    "winback_moves": (R.winback_moves, S.WINBACK_MOVES_SQL),
    "time_to_churn": (R.time_to_churn, S.TIME_TO_CHURN_SQL),
    "monthly_transition_rates": (R.monthly_transition_rates, S.MONTHLY_TRANSITION_RATES_SQL),
    "future_dated_facts": (Q.future_dated_facts, S.FUTURE_DATED_FACTS_SQL),
    "repeated_observations": (Q.repeated_observations, S.REPEATED_OBSERVATIONS_SQL),
    "load_lateness": (Q.load_lateness, S.LOAD_LATENESS_SQL),
    "busiest_timelines": (Q.busiest_timelines, S.BUSIEST_TIMELINES_SQL),
    "segment_log_quality_report": (Q.segment_log_quality_report, S.SEGMENT_LOG_QUALITY_REPORT_SQL),
    "segment_name_variants": (Q.segment_name_variants, S.SEGMENT_NAME_VARIANTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, folder, name):
    report, sql = CASES[name]
    got = report(spark, folder)
    expected = duck(folder).execute(sql)
    assert [c[0] for c in expected.description] == got.columns
    assert rows(got.collect()) == rows(expected.fetchall())
