"""Value segmentation: profiles, bands, grid, summary and strategy."""

from __future__ import annotations

import datetime as dt

from segmentflow.operators import segmentation

AS_OF = dt.date(2024, 2, 1)


def daily(spark, rows):
    return spark.createDataFrame(
        [(u, dt.date.fromisoformat(d), p, s) for (u, d, p, s) in rows],
        "user_id long, activity_date date, plays long, seconds long",
    )


def accounts(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "user_id long")


def profile_of(spark, rows, ids, runs=1):
    out = segmentation.activity_profiles(daily(spark, rows), accounts(spark, ids), AS_OF, runs)
    return {(r.user_id, r.run_date): r for r in out.collect()}


def test_weeks_count_back_from_run_date(spark):
    # Jan 31 is week 1, Jan 25 week 1, Jan 24 week 2, Jan 4 week 4; Jan 3 is outside.
    rows = [(1, "2024-01-31", 1, 10), (1, "2024-01-25", 1, 10), (1, "2024-01-24", 2, 10),
            (1, "2024-01-04", 1, 10), (1, "2024-01-03", 5, 99)]
    p = profile_of(spark, rows, [1, 2])
    one = p[(1, AS_OF)]
    assert (one.active_days, one.active_weeks, one.seconds, one.plays, one.recent_days) == (4, 3, 40, 5, 2)
    two = p[(2, AS_OF)]
    assert (two.active_days, two.active_weeks, two.seconds, two.plays) == (0, 0, 0, 0)


def test_several_run_dates_in_one_pass(spark):
    rows = [(1, "2024-01-20", 1, 100)]
    p = profile_of(spark, rows, [1], runs=3)
    assert p[(1, AS_OF)].active_days == 1
    assert p[(1, dt.date(2024, 1, 25))].active_days == 1
    assert p[(1, dt.date(2024, 1, 18))].active_days == 0


def assign_one(spark, days, weeks, seconds):
    prof = spark.createDataFrame([(1, days, weeks, seconds)], "user_id long, active_days int, active_weeks int, seconds long")
    r = segmentation.assign(prof).collect()[0]
    return r.frequency_band, r.duration_band, r.user_segment


def test_band_boundaries(spark):
    assert assign_one(spark, 28, 4, 21601) == ("daily", "high", "Superstars")
    assert assign_one(spark, 28, 4, 21600) == ("daily", "medium", "Unclassified")
    assert assign_one(spark, 20, 4, 3601) == ("almost daily", "medium", "Loyals")
    assert assign_one(spark, 19, 4, 3600) == ("weekly", "low", "Unconvinced")
    assert assign_one(spark, 5, 3, 5000) == ("only 3 weeks", "medium", "Casual")
    assert assign_one(spark, 2, 2, 30000) == ("only 2 weeks", "high", "Up and coming")
    assert assign_one(spark, 2, 1, 4000) == ("only 1 week", "medium", "Getting to grips")
    assert assign_one(spark, 1, 1, 0) == ("only 1 day", "low", "Been and Gone")
    assert assign_one(spark, 0, 0, 0) == ("none", "low", "Not streamed")


def test_summary_rounds_half_up_and_excludes_not_streamed(spark):
    segs = ["Loyals"] * 1 + ["Casual"] * 7 + ["Not streamed"] * 5
    assigned = spark.createDataFrame([(i, s) for i, s in enumerate(segs)], "user_id long, user_segment string")
    out = {r.user_segment: (r.users, r.share) for r in segmentation.summary(assigned).collect()}
    assert out == {"Loyals": (1, 13), "Casual": (7, 88), "Not streamed": (5, None), "Total": (8, 100)}
    strategy = {r.user_segment: (r.rank, r.action, r.strategy)
                for r in segmentation.with_strategy(segmentation.summary(assigned)).collect()}
    assert strategy["Loyals"] == (6, "Reward and retain", "Retain")
    assert strategy["Not streamed"] == (0, None, None)
    assert "Total" not in strategy
