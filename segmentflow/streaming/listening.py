"""Keep per-user daily listening totals and four-week profiles current from
the stream of listening events.

Copies of one listen can arrive in different micro-batches and weeks late.
Each micro-batch is de-duplicated against the stored set of listens already
counted (a listen is identified by every column but ``received_at``); only
genuinely new listens are appended to that set (it is never rewritten), and the totals of the (user, day) pairs
they touch are recomputed from the stored listens, so redeliveries count
once and nothing is dropped for lateness.
Every stored version records its micro-batch id, so a batch replayed after
a restart is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentflow.operators import segmentation
from segmentflow.plans.store import VersionedTable
from segmentflow.sources.listening import daily_activity, same_listen, unique_listens

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("listen_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("seconds", T.IntegerType()),
        T.StructField("device", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("activity_date", T.DateType()),
    ]
)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("plays", T.LongType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("tracks", T.LongType()),
    ]
)

#: Loads and profiles need a few weeks of the stored rows; sorted files let them skip the others.
BY_DAY = ("activity_date",)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("active_days", T.IntegerType()),
        T.StructField("active_weeks", T.IntegerType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("plays", T.LongType()),
    ]
)


def _store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(
        spark,
        root,
        {"seen_add": SEEN_SCHEMA, "activity": ACTIVITY_SCHEMA, "profile": PROFILE_SCHEMA},
    )


def days_of(batch: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """First and last day on which a listen of ``batch`` started."""
    day = F.to_date("started_at")
    return tuple(batch.agg(F.min(day), F.max(day)).first())


def stored_on_days(seen: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """Stored listens from the ``first`` to the ``last`` day of a load's listens.

    Copies of a listen and the other listens of its user's day share its day, so a
    load needs no others. Parquet skips dates but not timestamps without a zone,
    hence the stored date. Listens without one are always kept.
    """
    stored = F.col("activity_date")
    return seen.where(stored.isNull() | stored.between(F.lit(first), F.lit(last)))


def apply_listens(spark: SparkSession, root: str, batch: DataFrame, meta: dict,
                  accounts: DataFrame | None = None, as_of: dt.date | None = None) -> int:
    """Add a batch of raw listens to the stored totals; returns the version.

    With ``accounts`` and ``as_of`` a four-week profile part is kept too.
    """
    store = _store(spark, root)
    version = store.next_version()
    fresh = unique_listens(batch).withColumn("activity_date", F.to_date("started_at")).select(*SEEN_SCHEMA.fieldNames())
    seen = store.read_all("seen_add")
    if seen is not None:
        first, last = days_of(batch)
        seen = stored_on_days(seen, first, last)
        unseen = fresh.join(seen, same_listen(fresh, seen), "left_anti")
        new = store.append(version, "seen_add", unseen, sort_by=BY_DAY)
        totals = store.read("activity")
        # listens of later days have no stored ones beside them
        stored_to = totals.where(F.col("activity_date").between(F.lit(first), F.lit(last))).agg(F.max("activity_date")).first()[0]
        touched = (
            new.where(F.col("user_id").isNotNull() & (F.col("activity_date") <= F.lit(stored_to)))
            .select("user_id", "activity_date")
            .distinct()
        )
        earlier = seen.join(touched, (seen["user_id"] == touched["user_id"])
                            & (F.to_date(seen["started_at"]) == touched["activity_date"]), "left_semi")
        recomputed = daily_activity(earlier.unionByName(new.where(F.col("activity_date").isNotNull())))
        kept = totals.join(touched, ["user_id", "activity_date"], "left_anti")
        activity = store.write_part(version, "activity", kept.unionByName(recomputed), sort_by=BY_DAY)
    else:
        new = store.append(version, "seen_add", fresh, sort_by=BY_DAY)
        activity = store.write_part(version, "activity", daily_activity(new), sort_by=BY_DAY)
    if accounts is not None and as_of is not None:
        profile = segmentation.activity_profiles(activity, accounts, as_of).select(*PROFILE_SCHEMA.fieldNames())
        store.write_part(version, "profile", profile)
    return store.record(version, meta)


def activity_handler(root: str, accounts: DataFrame | None = None,
                     as_of: dt.date | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function merging raw listens into stored totals."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = _store(spark, root).meta().get("batch_id")
        if done is not None and int(done) >= batch_id:
            return
        apply_listens(spark, root, batch, {"batch_id": batch_id}, accounts, as_of)

    return handle


def read_activity(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).read("activity")


def read_profile(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, root).read("profile")
