"""Transitions, terminal rows and timeline operators on hand-built logs."""

from __future__ import annotations

import datetime as dt

from comparing import as_set, day

from segmentflow.operators import timeline, transitions

AS_OF = dt.date(2021, 3, 12)
END = "Current Segment"
MOOD, PACE = "Mood", "Pace"
U1, U2 = 11, 12


def run(make_log, rows, label=END):
    return as_set(transitions.daily_transitions(make_log(rows), AS_OF, label))


def t(before, after, when, users=1, scheme=MOOD):
    return (scheme, before, after, day(when) if isinstance(when, str) else when, users)


def test_moves_and_current_segments(make_log):
    # one listener goes there and back with a repeat between; the other never moves
    rows = [(U1, MOOD, "calm", "2021-02-20"), (U1, MOOD, "lively", "2021-02-28"), (U1, MOOD, "lively", "2021-03-01"),
            (U1, MOOD, "calm", "2021-03-07"), (U2, MOOD, "calm", "2021-03-03")]
    expected = [
        t("calm", "lively", "2021-02-28"),
        t("lively", "calm", "2021-03-07"),
        t("calm", END, AS_OF, 2),
    ]
    assert run(make_log, rows) == sorted(expected, key=repr)


def test_schemes_have_their_own_timelines(make_log):
    # in order of dates alone, these would be moves between the schemes' segments
    rows = [(U1, MOOD, "calm", "2021-03-01"), (U1, PACE, "slow", "2021-03-02"), (U1, MOOD, "lively", "2021-03-03"),
            (U1, PACE, "slow", "2021-03-04")]
    expected = [t("calm", "lively", "2021-03-03"), t("lively", END, AS_OF), t("slow", END, AS_OF, scheme=PACE)]
    assert run(make_log, rows) == sorted(expected, key=repr)


def test_row_after_as_of_still_moves(make_log):
    rows = [(U1, MOOD, "A", "2021-03-10"), (U1, MOOD, "B", "2021-03-15")]
    assert run(make_log, rows) == sorted([t("A", "B", "2021-03-15"), t("B", END, AS_OF)], key=repr)


def test_same_day_rows_order_by_segment_name(make_log):
    # A@10 sorts before B@10, so the timeline is A, A, B: one move and B is current.
    rows = [(U1, MOOD, "A", "2021-03-08"), (U1, MOOD, "B", "2021-03-10"), (U1, MOOD, "A", "2021-03-10")]
    assert run(make_log, rows) == sorted([t("A", "B", "2021-03-10"), t("B", END, AS_OF)], key=repr)


def test_same_move_twice_a_day_counts_twice(make_log):
    rows = [(U1, MOOD, "A", "2021-03-08"), (U1, MOOD, "B", "2021-03-10"), (U2, MOOD, "A", "2021-03-09"),
            (U2, MOOD, "B", "2021-03-10")]
    assert t("A", "B", "2021-03-10", 2) in run(make_log, rows)


def test_null_segment_moves(make_log):
    rows = [(U1, MOOD, "A", "2021-03-08"), (U1, MOOD, None, "2021-03-10")]
    assert run(make_log, rows) == sorted([t("A", None, "2021-03-10"), t(None, END, AS_OF)], key=repr)


def test_label_is_a_parameter(make_log):
    rows = [(U1, MOOD, "A", "2021-03-08")]
    assert run(make_log, rows, label="Now") == [t("A", "Now", AS_OF)]


def test_empty(make_log):
    assert run(make_log, []) == []


def test_laws_on_random_log(make_log):
    rows = [
        (u, MOOD if u % 2 else PACE, ["A", "B", None, "C"][(u * k) % 4], f"2020-{1 + (u + k) % 11:02d}-{1 + (u * k) % 27:02d}")
        for u in range(1, 60)
        for k in range(1, 6)
    ]
    log = make_log(rows)
    out = transitions.daily_transitions(log, AS_OF).collect()
    timelines = log.select("user_id", "segment_type").distinct().count()
    assert sum(r.users for r in out if r.after_segment == END) == timelines
    assert all(r.before_segment != r.after_segment for r in out)
    moves = transitions.segment_moves(log).collect()
    assert sorted(map(tuple, moves), key=repr) == sorted((tuple(r) for r in out if r.after_segment != END), key=repr)


def test_latest_and_ordered(make_log):
    rows = [(U1, MOOD, "B", "2021-03-10"), (U1, MOOD, None, "2021-03-10"), (U1, MOOD, "A", "2021-03-01"),
            (U1, MOOD, "A", "2021-03-01")]
    latest = timeline.latest_segment(make_log(rows)).collect()
    assert [(r.user_segment, r.event_date, r.observations) for r in latest] == [("B", day("2021-03-10"), 4)]
    ordered = as_set(timeline.ordered_timelines(make_log(rows)), ["user_segment", "position"])
    assert ordered == sorted([("A", 1), ("A", 2), (None, 3), ("B", 4)], key=repr)


def test_validity_and_previous_pairs_keep_repeats(make_log):
    rows = [(U1, MOOD, "A", "2021-03-01"), (U1, MOOD, "A", "2021-03-01"), (U1, MOOD, "B", "2021-03-05")]
    iv = as_set(timeline.validity_intervals(make_log(rows), AS_OF), ["user_segment", "start_date", "end_date"])
    assert iv == sorted(
        [("A", day("2021-03-01"), day("2021-03-01")), ("A", day("2021-03-01"), day("2021-03-05")),
         ("B", day("2021-03-05"), AS_OF)],
        key=repr,
    )
    pairs = as_set(timeline.previous_pairs(make_log(rows)), ["user_segment", "previous_segment", "has_previous"])
    assert pairs == sorted([("A", None, False), ("A", "A", True), ("B", "A", True)], key=repr)


def test_order_violations_in_arrival_order(spark):
    rows = [(U1, MOOD, "calm", day("2021-03-02"), 1), (U1, MOOD, "lively", day("2021-03-05"), 2),
            (U1, MOOD, "calm", day("2021-03-04"), 3), (U2, MOOD, "calm", day("2021-03-01"), 4)]
    log = spark.createDataFrame(rows, "user_id long, segment_type string, user_segment string, event_date date, seq int")
    bad = timeline.order_violations(log, "seq").collect()
    assert [(r.event_date, r.previous_date) for r in bad] == [(day("2021-03-04"), day("2021-03-05"))]
