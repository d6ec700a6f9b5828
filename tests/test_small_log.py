"""Reports on a made-up log whose results can be worked out by hand.

Listener 1 moves from A to "Been and Gone" and back, ten days each; listener 2 goes from
no segment to "Been and Gone"; listener 3, who has no account, comes later. One
observation is repeated, one has no listener and one is dated 31 June.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest
from comparing import day, rows

from segmentflow.plans import quality_reports as Q
from segmentflow.plans import segment_reports as R
from segmentflow.sources import schemas

V, GONE = "Value Segment", "Been and Gone"
FACTS = [(1, "A", "1"), (1, "A", "01"), (1, GONE, "11"), (1, "A", "21"), (2, None, "1"), (2, GONE, "11"), (3, "A", "21"),
         (None, "A", "1"), (3, "A", "31")]
LOADED = dt.datetime(2022, 6, 22)
JUNE, D11, D21, D30 = (day(f"2022-06-{d}") for d in ("01", "11", "21", "30"))

EXPECTED = {
    R.segment_dwell_times: [(V, s, 1, 10.0, 10, 10) for s in ("A", GONE, None)],
    R.dwell_time_by_country: [(V, s, "GB", 1, 10.0, 10, 10) for s in ("A", GONE, None)],
    R.first_entry_counts: [(V, "A", JUNE, 1), (V, None, JUNE, 1), (V, GONE, D11, 2), (V, "A", D21, 1)],
    R.winback_moves: [(JUNE, "A", 1)],
    R.time_to_churn: [("A", 2, 1, 10.0), (None, 1, 1, 10.0)],
    R.common_segment_paths: [(V, 1, "A", GONE, "A", 1)],
    R.latest_segment: [(1, V, "A", D21, 4), (2, V, GONE, D11, 2), (3, V, "A", D21, 1)],
    R.month_end_census: [(D30, V, "A", 2), (D30, V, GONE, 1)],
    R.monthly_segment_reach: [(JUNE, V, "A", 2), (JUNE, V, GONE, 2), (JUNE, V, None, 1)],
    R.monthly_transition_rates: [(V, JUNE, "A", GONE, 1, 1, 1.0), (V, JUNE, None, GONE, 1, 1, 1.0), (V, JUNE, GONE, "A", 1, 0, None)],
    R.segment_fact_rejects: [(None, V, "A", "2022", "6", "1", LOADED, "user_id"), (3, V, "A", "2022", "6", "31", LOADED, "date")],
    Q.repeated_observations: [(1, V, "A", JUNE, 2, 1, LOADED, LOADED)],
    Q.load_lateness: [(LOADED.date(), 7, 5, 21)],
    Q.busiest_timelines: [(1, 1, V, 4, JUNE, D21), (2, 2, V, 2, JUNE, D11), (3, 3, V, 1, D21, D21)],
}
ON_THE_LAST_DAY = {
    R.segment_daily_share: [(D30, V, "A", 2, 2 / 3), (D30, V, GONE, 1, 1 / 3)],
    R.census_by_country: [(D30, V, "A", "GB", 1), (D30, V, "A", None, 1), (D30, V, GONE, "GB", 1)],
    # the 28 changes before: A loses one user and gains two, no segment loses one
    R.census_change_scores: [
        (V, "A", D30, 2, 0, 1 / 28, -1 / 28 / math.sqrt((5 - 1 / 28) / 27)),
        (V, None, D30, 0, 0, -1 / 28, 1 / 28 / math.sqrt((1 - 1 / 28) / 27)),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("small"))
    facts = [(u, V, s, "2022", "6", d, LOADED) for u, s, d in FACTS]
    spark.createDataFrame(facts, schemas.SEGMENT_FACTS).write.parquet(f"{path}/segment_facts.parquet")
    accounts = [(1, None, " gb", None, None, None), (2, None, "GB", None, None, None)]
    spark.createDataFrame(accounts, schemas.LISTENERS).write.parquet(f"{path}/listeners.parquet")
    return path


@pytest.mark.parametrize("report", EXPECTED, ids=lambda r: r.__name__)
def test_whole_result(spark, folder, report):
    assert rows(report(spark, folder).collect()) == rows(EXPECTED[report])


@pytest.mark.parametrize("report", ON_THE_LAST_DAY, ids=lambda r: r.__name__)
def test_last_day(spark, folder, report):
    found = report(spark, folder).where(f"segment_date = DATE '{D30}'")
    assert rows(found.collect()) == rows(ON_THE_LAST_DAY[report])
