"""Laws that must hold on any log without observations after the run date."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from comparing import rows
from pyspark.sql import functions as F

from segmentflow.operators import census, graph, timeline, transitions

AS_OF = dt.date(2022, 3, 1)
SEGMENTS = ["A", "B", "C", None, "a "]


@pytest.fixture(scope="module", params=[1, 2, 3])
def log(request, spark):
    """A random log made up for the test: repeats, same-day rows, null segments."""
    rng = random.Random(request.param)
    out = []
    for user in range(60):
        for scheme in ("S1", "S2"):
            for _ in range(rng.randint(1, 8)):
                d = dt.date(2022, 1, 1) + dt.timedelta(days=rng.randint(0, 58))
                row = (user, scheme, rng.choice(SEGMENTS), d, dt.datetime(2022, 1, 1))
                out += [row] * rng.choice([1, 1, 1, 2])
    rng.shuffle(out)
    return spark.createDataFrame(
        out, "user_id long, segment_type string, user_segment string, event_date date, loaded_at timestamp_ntz"
    )


def test_order_and_partitioning_do_not_matter(log):
    base = rows(census.daily_census(log, AS_OF).collect())
    assert rows(census.daily_census(log.repartition(7), AS_OF).collect()) == base
    assert rows(census.daily_census(log.coalesce(1).orderBy(F.rand(5)), AS_OF).collect()) == base
    moves = rows(transitions.daily_transitions(log.repartition(3), AS_OF).collect())
    assert moves == rows(transitions.daily_transitions(log, AS_OF).collect())


def test_scheme_total_counts_timelines_begun(log):
    totals = {(r.segment_date, r.segment_type): r.users for r in census.scheme_totals(census.daily_census(log, AS_OF)).collect()}
    firsts = timeline.first_segment(log).collect()
    for day_offset in range(0, 59, 5):
        d = dt.date(2022, 1, 1) + dt.timedelta(days=day_offset)
        for scheme in ("S1", "S2"):
            begun = sum(1 for r in firsts if r.segment_type == scheme and r.event_date <= d)
            assert totals.get((d, scheme), 0) == begun


def test_terminal_rows_sum_to_timelines(log):
    out = transitions.daily_transitions(log, AS_OF).where(F.col("after_segment") == "Current Segment")
    assert out.agg(F.sum("users")).first()[0] == log.select("user_id", "segment_type").distinct().count()


def test_day_on_day_change_is_starts_plus_moves(log):
    c = {(r.segment_type, r.user_segment, r.segment_date): r.users
         for r in census.daily_census(log, AS_OF).collect()}
    flow = {(r.segment_type, r.user_segment, r.flow_date): r for r in transitions.daily_flow(log).collect()}
    keys = {(t, s) for (t, s, _) in c} | {(t, s) for (t, s, _) in flow}
    for t, s in keys:
        for off in range(1, 59):
            d = dt.date(2022, 1, 1) + dt.timedelta(days=off)
            change = c.get((t, s, d), 0) - c.get((t, s, d - dt.timedelta(days=1)), 0)
            f = flow.get((t, s, d))
            assert change == (f.net if f else 0)


def test_graph_weights_match_edges_and_no_self_loops(log):
    flows = transitions.flow_totals(transitions.daily_transitions(log, AS_OF))
    nodes = graph.nodes(flows).agg(F.sum("weight")).first()[0]
    edges = graph.edges(flows)
    assert nodes == edges.agg(F.sum("sum_users")).first()[0]
    assert edges.where(F.col("before_segment").eqNullSafe(F.col("after_segment"))).count() == 0


def test_retention_curve_matches_brute_force(log):
    got = {(r.segment_type, r.first_segment, r.horizon_days): (r.timelines, r.retained)
           for r in transitions.retention_curve(log, AS_OF).collect()}
    by_timeline: dict = {}
    for r in log.collect():
        by_timeline.setdefault((r.user_id, r.segment_type), set()).add(
            (r.event_date, (r.user_segment is not None, r.user_segment or ""), r.user_segment)
        )
    expected: dict = {}
    for (_, scheme), obs in by_timeline.items():
        ordered = sorted(obs)
        start, first = ordered[0][0], ordered[0][2]
        moved = next((d for (d, _, s), (_, _, p) in zip(ordered[1:], ordered) if s != p), None)
        for h in (7, 30, 90):
            if start + dt.timedelta(days=h) <= AS_OF:
                key = (scheme, first, h)
                n, kept = expected.get(key, (0, 0))
                stays = moved is None or moved > start + dt.timedelta(days=h)
                expected[key] = (n + 1, kept + int(stays))
    assert got == expected
