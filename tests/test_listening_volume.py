"""Listening by the segment held that day. Users and totals are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from comparing import day, rows

from segmentflow.operators import listening

HELD = [
    (1, "A", "2022-01-01", "2022-01-04"),
    (1, None, "2022-01-04", "2022-01-06"),
    (2, "A", "2022-01-02", "2022-01-03"),
    (2, "A", "2022-01-05", "2022-01-07"),  # after two days in no segment
    (None, "B", "2022-01-02", "2022-01-04"),
]
DAILY = [
    (1, "2022-01-01", 2, 100), (1, "2022-01-03", 1, 0), (1, "2022-01-04", 5, 50), (1, "2022-01-06", 7, 70),
    (2, "2022-01-01", 3, 30), (2, "2022-01-03", 4, 40), (2, "2022-01-05", 6, 60), (3, "2022-01-02", 8, 80),
]


def test_volume_counts_each_member_and_only_their_listening(spark):
    held = spark.createDataFrame(
        [(u, s, day(a), day(b)) for u, s, a, b in HELD], "user_id long, user_segment string, start_date date, end_date date"
    )
    daily = spark.createDataFrame(
        [(u, day(d), p, s, 1) for u, d, p, s in DAILY],
        "user_id long, activity_date date, plays long, seconds long, tracks long",
    )
    expected = defaultdict(lambda: [0, 0, 0, 0])
    listened = {(u, day(d)): (1, p, s) for u, d, p, s in DAILY}
    for user, segment, start, end in HELD:
        for n in range((day(end) - day(start)).days):
            date = day(start) + dt.timedelta(days=n)
            values = (1, *listened.get((user, date), (0, 0, 0)))
            expected[date, segment] = [a + b for a, b in zip(expected[date, segment], values)]
    volume = listening.listening_volume(held, daily)
    assert rows(volume.collect()) == rows((*key, *values) for key, values in expected.items())
    # days are expanded after the users' rows have met, and no join shuffles them
    plan = volume._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.index("Generate") < plan.index("Window")
