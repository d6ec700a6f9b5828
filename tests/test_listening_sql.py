"""Listening, segmentation and export reports against DuckDB formulations."""

from __future__ import annotations

import pytest
from comparing import duck
from comparing import rows as sorted_rows

from segmentflow.plans import listening_reports as L
from segmentflow.plans import listening_sql as S
from segmentflow.plans import quality_reports as Q
from segmentflow.plans import runs

CASES = {
    "listen_daily_activity": (L.listen_daily_activity, S.LISTEN_DAILY_ACTIVITY_SQL),
    "activity_profile": (L.activity_profile, S.ACTIVITY_PROFILE_SQL),
    "value_segment_assignment": (L.value_segment_assignment, S.VALUE_SEGMENT_ASSIGNMENT_SQL),
    "value_segment_rows": (L.value_segment_rows, S.VALUE_SEGMENTATION_JOB_SQL),
    "segment_grid": (L.segment_grid, S.SEGMENT_GRID_SQL),
    "segment_summary": (L.segment_summary, S.SEGMENT_SUMMARY_SQL),
    "segment_strategy": (L.segment_strategy, S.SEGMENT_STRATEGY_SQL),
    "segmentation_history": (L.segmentation_history, S.SEGMENTATION_HISTORY_SQL),
    "assigned_vs_logged": (L.assigned_vs_logged, S.ASSIGNED_VS_LOGGED_SQL),
    "silent_listeners": (L.silent_listeners, S.SILENT_LISTENERS_SQL),
    "current_segment_by_plan": (L.current_segment_by_plan, S.CURRENT_SEGMENT_BY_PLAN_SQL),
    "top_tracks_by_segment": (L.top_tracks_by_segment, S.TOP_TRACKS_BY_SEGMENT_SQL),
    "genre_mix_by_segment": (L.genre_mix_by_segment, S.GENRE_MIX_BY_SEGMENT_SQL),
    "device_mix_by_segment": (L.device_mix_by_segment, S.DEVICE_MIX_BY_SEGMENT_SQL),
    "signup_cohort_activity": (L.signup_cohort_activity, S.SIGNUP_COHORT_ACTIVITY_SQL),
    "hot_account_share": (L.hot_account_share, S.HOT_ACCOUNT_SHARE_SQL),
    "segment_move_campaign": (runs.run_segment_move_campaign, S.SEGMENT_MOVE_CAMPAIGN_SQL),
    "export_backfill": (runs.run_export_backfill, S.EXPORT_BACKFILL_SQL),
    "listening_around_moves": (L.listening_around_moves, S.LISTENING_AROUND_MOVES_SQL),
    "late_listens": (L.late_listens, S.LATE_LISTENS_SQL),
    "listen_redeliveries": (L.listen_redeliveries, S.LISTEN_REDELIVERIES_SQL),
    "orphan_user_references": (L.orphan_user_references, S.ORPHAN_USER_REFERENCES_SQL),
    "segment_listening_volume": (L.segment_listening_volume, S.SEGMENT_LISTENING_VOLUME_SQL),
    "export_observations": (Q.export_observations, S.SEGMENT_EXPORT_INGEST_SQL),
    "export_file_report": (Q.export_file_report, S.EXPORT_FILE_REPORT_SQL),
    "export_order_violations": (Q.export_order_violations, S.EXPORT_ORDER_VIOLATIONS_SQL),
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
    assert sorted_rows(got.collect()) == sorted_rows(expected.fetchall())
