"""Listening totals kept current load by load. Listens are made up."""

from __future__ import annotations

import datetime as dt

from comparing import rows
from pyspark.sql import functions as F

from segmentflow.operators import segmentation
from segmentflow.sources.listening import daily_activity, unique_listens
from segmentflow.sources.schemas import LISTENS
from segmentflow.streaming import listening

AS_OF = dt.date(2022, 3, 10)


def _listen(n: int, user: int | None, day: dt.date, track: int | None = 1, seconds: int | None = 60, late: int = 0) -> tuple:
    start = dt.datetime.combine(day, dt.time(12))
    return (n, user, track, start, seconds, "phone", start + dt.timedelta(days=late))


def _loads() -> list[list[tuple]]:
    jan, feb, mar = dt.date(2022, 1, 5), dt.date(2022, 2, 20), dt.date(2022, 3, 3)
    return [
        [_listen(1, 1, jan), _listen(2, None, jan), _listen(3, 2, jan, track=None), _listen(3, 2, jan, track=None)],
        [_listen(4, 1, feb), _listen(5, 2, feb, seconds=None), _listen(6, None, feb)],
        # late, delivered again, delivered again without a user, and an id that another listen of the day has
        [_listen(7, 1, feb, track=2, late=9), _listen(4, 1, feb, late=9), _listen(6, None, feb, late=9),
         _listen(5, 2, feb, track=9, seconds=30, late=9), _listen(8, 3, mar), _listen(1, 3, mar)],
    ]


def test_totals_after_each_load_equal_a_full_count(spark, tmp_path):
    accounts = spark.createDataFrame([(1,), (2,), (4,)], "user_id long")
    arrived = []
    for n, load in enumerate(_loads()):
        arrived += load
        listening.apply_listens(spark, str(tmp_path), spark.createDataFrame(load, LISTENS), {"batch_id": n}, accounts, AS_OF)
        daily = daily_activity(unique_listens(spark.createDataFrame(arrived, LISTENS)))
        profiles = segmentation.activity_profiles(daily, accounts, AS_OF).select(*listening.PROFILE_SCHEMA.fieldNames())
        assert rows(listening.read_activity(spark, str(tmp_path)).collect()) == rows(daily.collect())
        assert rows(listening.read_profile(spark, str(tmp_path)).collect()) == rows(profiles.collect())
    stored = listening._store(spark, str(tmp_path)).read_all("seen_add")
    assert stored.count() == unique_listens(spark.createDataFrame(arrived, LISTENS)).count()


def test_a_load_reads_stored_listens_of_its_days_only(spark, tmp_path):
    first, second, third = (spark.createDataFrame(load, LISTENS) for load in _loads())
    for n, load in enumerate((first, second)):
        listening.apply_listens(spark, str(tmp_path), load, {"batch_id": n})
    seen = listening._store(spark, str(tmp_path)).read_all("seen_add")
    near = listening.stored_on_days(seen, *listening.days_of(third))
    assert sorted(r.listen_id for r in near.collect()) == [4, 5, 6]
    # the filter reaches the files, whose rows are sorted by day
    assert "GreaterThanOrEqual(activity_date,2022-02-20)" in near._jdf.queryExecution().executedPlan().toString()
    # listens stored without a day are compared with every load
    undated = seen.withColumn("activity_date", F.lit(None).cast("date"))
    assert listening.stored_on_days(undated, *listening.days_of(third)).count() == seen.count()
