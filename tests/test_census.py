"""Daily census on small hand-built logs, including the edge cases."""

from __future__ import annotations

import datetime as dt

from comparing import as_set, day

from segmentflow.operators import census, timeline

AS_OF = dt.date(2021, 3, 12)
MOOD, PACE = "Mood", "Pace"
U1, U2, U3 = 11, 12, 13


def days(start, end, scheme, segment, users=1):
    """Expected census rows for every day from start to end inclusive."""
    d0, d1 = day(start), day(end)
    return sorted(
        [(d0 + dt.timedelta(days=i), scheme, segment, users) for i in range((d1 - d0).days + 1)], key=repr
    )


def run(make_log, rows, as_of=AS_OF):
    return as_set(census.daily_census(make_log(rows), as_of))


def test_segment_lasts_until_the_next_one_or_the_run(make_log):
    # a month end, a repeated observation and a return to the first segment; rows come in no order
    rows = [(U1, MOOD, "lively", "2021-02-27"), (U1, MOOD, "calm", "2021-02-24"), (U1, MOOD, "calm", "2021-03-09"),
            (U1, MOOD, "calm", "2021-02-25")]
    expected = (
        days("2021-02-24", "2021-02-26", MOOD, "calm")
        + days("2021-02-27", "2021-03-08", MOOD, "lively")
        + days("2021-03-09", "2021-03-11", MOOD, "calm")
    )
    assert run(make_log, rows) == sorted(expected, key=repr)


def test_listeners_add_up_within_a_scheme_only(make_log):
    rows = [(U1, MOOD, "calm", "2021-03-09"), (U2, MOOD, "calm", "2021-03-10"), (U3, MOOD, "calm", "2021-03-11"),
            (U2, PACE, "calm", "2021-03-10")]
    expected = [(day(f"2021-03-{d:02d}"), MOOD, "calm", n) for d, n in ((9, 1), (10, 2), (11, 3))]
    assert run(make_log, rows) == sorted(expected + days("2021-03-10", "2021-03-11", PACE, "calm"), key=repr)


def test_every_day_of_a_leap_year_counts(make_log):
    out = run(make_log, [(U1, MOOD, "calm", "2019-12-31")])
    assert len(out) == 1 + 366 + 31 + 28 + 11
    assert (day("2020-02-29"), MOOD, "calm", 1) in out


def test_run_date_itself_is_not_counted(make_log):
    assert run(make_log, [(U1, MOOD, "calm", "2021-03-12"), (U2, MOOD, "lively", "2021-07-01")]) == []


def test_next_row_after_as_of_stretches_past_it(make_log):
    rows = [(U1, MOOD, "A", "2021-03-10"), (U1, MOOD, "B", "2021-03-15")]
    assert run(make_log, rows) == days("2021-03-10", "2021-03-14", MOOD, "A")


def test_clip_drops_rows_on_or_after_as_of(make_log):
    rows = [(U1, MOOD, "A", "2021-03-10"), (U1, MOOD, "B", "2021-03-15")]
    out = as_set(census.daily_census(make_log(rows), AS_OF, clip=True))
    assert out == days("2021-03-10", "2021-03-11", MOOD, "A")


def test_same_day_rows_order_by_segment_name(make_log):
    # Same-day rows order by name: A@10 comes before B@10, so B holds the day.
    rows = [(U1, MOOD, "A", "2021-03-08"), (U1, MOOD, "B", "2021-03-10"), (U1, MOOD, "A", "2021-03-10")]
    expected = days("2021-03-08", "2021-03-09", MOOD, "A") + days("2021-03-10", "2021-03-11", MOOD, "B")
    assert run(make_log, rows) == sorted(expected, key=repr)


def test_segment_empties_and_refills(make_log):
    rows = [(U1, MOOD, "A", "2021-03-04"), (U1, MOOD, "B", "2021-03-06"), (U1, MOOD, "A", "2021-03-10")]
    expected = (
        days("2021-03-04", "2021-03-05", MOOD, "A")
        + days("2021-03-06", "2021-03-09", MOOD, "B")
        + days("2021-03-10", "2021-03-11", MOOD, "A")
    )
    assert run(make_log, rows) == sorted(expected, key=repr)


def test_null_segment_is_a_value(make_log):
    rows = [(U1, MOOD, "A", "2021-03-08"), (U1, MOOD, None, "2021-03-10")]
    expected = days("2021-03-08", "2021-03-09", MOOD, "A") + days("2021-03-10", "2021-03-11", MOOD, None)
    assert run(make_log, rows) == sorted(expected, key=repr)


def test_empty_log(make_log):
    assert run(make_log, []) == []


def test_running_sum_equals_expansion(make_log):
    rows = [
        (u, MOOD, seg, f"2020-{m:02d}-{d:02d}")
        for u in range(1, 40)
        for (m, d, seg) in [(1 + u % 10, 1 + u % 27, "A"), (3 + u % 9, 2 + u % 25, "B" if u % 3 else "A"),
                            (5 + u % 6, 1 + u % 20, None if u % 7 == 0 else "C")]
    ]
    log = make_log(rows)
    fast = as_set(census.daily_census(log, AS_OF))
    slow_rows = timeline.user_day_membership(log, AS_OF).groupBy("segment_date", "segment_type", "user_segment").count()
    assert fast == as_set(slow_rows)


def test_sorted_positions_are_dense(make_log):
    rows = [(U1, MOOD, "b", "2021-03-08"), (U2, MOOD, "B", "2021-03-09"), (U3, MOOD, None, "2021-03-10")]
    out = census.sorted_positions(census.daily_census(make_log(rows), AS_OF)).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, len(out) + 1))
    assert [r.user_segment for r in out][:2] == [None, None]
    assert out[2].user_segment == "B"


def test_text_lines(make_log):
    rows = [(U1, MOOD, None, "2021-03-11")]
    lines = [r.line for r in census.text_lines(census.daily_census(make_log(rows), AS_OF)).collect()]
    assert lines == ["2021-03-11\tMood\t\\N\t1"]


def test_restatements_by_hand(spark):
    """Made-up loads: an on-time row, one loaded late, one that corrects an earlier day, and a reload."""
    from segmentflow.sources.schemas import CANONICAL_LOG

    rows = [
        (1, "S", "A", "2021-01-10", "2021-01-11"),
        (1, "S", "B", "2021-01-20", "2021-02-02"),  # not known when January was published on 1 February
        (2, "S", None, "2021-01-31", "2021-02-01"),
        (2, "S", None, "2021-01-31", "2021-03-09"),
        (3, "S", "A", "2021-02-05", "2021-02-06"),
        (3, "S", "B", "2021-01-05", "2021-02-20"),
    ]
    log = spark.createDataFrame([(u, t, s, day(d), dt.datetime.fromisoformat(x)) for u, t, s, d, x in rows], CANONICAL_LOG)
    january, february = day("2021-01-31"), day("2021-02-28")
    assert as_set(census.month_end_restatements(log, day("2021-03-01"))) == sorted([
        (january, "S", "A", 1, 0), (january, "S", "B", 0, 2), (january, "S", None, 1, 1),
        (february, "S", "B", 1, 1), (february, "S", "A", 1, 1), (february, "S", None, 1, 1),
    ], key=repr)


def test_joint_census_by_hand(make_log):
    rows = [
        (1, "V", "A", "2021-03-01"), (1, "V", "B", "2021-03-04"), (1, "L", None, "2021-03-03"),
        (1, "L", None, "2021-03-03"), (2, "V", "A", "2021-03-01"), (3, "L", "x", "2021-03-04"), (3, "V", "B", "2021-03-04"),
        (3, "v", "C", "2021-03-05"), (3, "V", "A", "2021-03-20"),
    ]
    found = as_set(census.joint_census(make_log(rows), day("2021-03-06"), "V", "L"))
    days = [day(f"2021-03-0{n}") for n in range(1, 7)]
    assert found == sorted([
        (days[2], "A", None, 1), (days[3], "B", None, 1), (days[4], "B", None, 1), (days[3], "B", "x", 1), (days[4], "B", "x", 1),
    ], key=repr)
