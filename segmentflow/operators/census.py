"""Daily census: how many timelines held each segment on each calendar day.

Each observation holds its segment from its date up to, not including, the
next observation of its timeline; the last one up to the day before the run
date ``as_of``. The census has no zero rows.

Rather than expanding every interval into user-days (cost proportional to
users x days), the census is computed from interval end-points: +1 where an
interval starts and -1 where it ends, summed per segment and date with a
map-side partial aggregate, then a running sum per segment. The running-sum
window sees at most one row per segment and date, however large the log;
only the final census rows are expanded, so work grows with observations
plus output rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.operators import timeline

CENSUS_KEYS = ("segment_type", "user_segment")


def endpoint_deltas(iv: DataFrame, keys: Sequence[str] = CENSUS_KEYS) -> DataFrame:
    """+1 at each interval start and -1 at each end, summed per key and date.

    ``iv`` must hold non-empty intervals ``[start_date, end_date)``. The sum
    runs as a partial aggregate before the shuffle, so the output has at
    most one row per key and date whatever the input size.
    """
    keys = list(keys)
    endpoints = iv.select(
        *keys,
        F.inline(
            F.array(
                F.struct(F.col("start_date").alias("d"), F.lit(1).cast("long").alias("delta")),
                F.struct(F.col("end_date").alias("d"), F.lit(-1).cast("long").alias("delta")),
            )
        ),
    )
    return endpoints.groupBy(*keys, "d").agg(F.sum("delta").alias("delta")).where(F.col("delta") != 0)


def census_from_deltas(deltas: DataFrame, keys: Sequence[str] = CENSUS_KEYS) -> DataFrame:
    """Census rows from end-point deltas: a running sum per key, then each
    positive total expanded up to the day before the next end-point."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("d")
    running = deltas.select(
        *keys,
        "d",
        F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("users"),
        F.lead("d").over(w).alias("next_d"),
    )
    return running.where((F.col("users") > 0) & F.col("next_d").isNotNull()).select(
        F.explode(F.sequence("d", F.date_sub("next_d", 1))).alias("segment_date"),
        *keys,
        "users",
    )


def census_from_intervals(iv: DataFrame, keys: Sequence[str] = CENSUS_KEYS) -> DataFrame:
    """Count, per day and key, the intervals ``[start_date, end_date)`` covering it.

    ``iv`` must hold non-empty intervals; any extra grouping columns (for
    example ``country``) can be passed in ``keys``.
    """
    return census_from_deltas(endpoint_deltas(iv, keys), keys)


def daily_census(log: DataFrame, as_of: dt.date, clip: bool = False) -> DataFrame:
    """Users per segment per day from a canonical observation log.

    With ``clip=True`` observations dated on or after ``as_of`` are dropped
    first, as a backfill at that date would see the log; otherwise a later
    observation still ends the stretch before it, even past ``as_of``.
    """
    src = log.where(F.col("event_date") < F.lit(as_of)) if clip else log
    return census_from_intervals(timeline.intervals(src, as_of)).select(
        "segment_date", "segment_type", "user_segment", "users"
    )


def merge_census(partials: DataFrame) -> DataFrame:
    """Sum partial censuses computed over disjoint sets of timelines."""
    return (
        partials.groupBy("segment_date", "segment_type", "user_segment")
        .agg(F.sum("users").alias("users"))
        .where(F.col("users") != 0)
    )


def sorted_positions(census: DataFrame) -> DataFrame:
    """The census with its 1-based position in (scheme, segment, date) order.

    Rows are numbered within each (scheme, segment) by date, and each
    segment gets the count of rows in the segments before it as an offset.
    Only the per-segment counts (one row per segment) meet in a global
    window; the census rows themselves are never funnelled into one task.
    """
    seg_order = [F.col("segment_type").asc_nulls_first(), F.col("user_segment").asc_nulls_first()]
    counts = census.groupBy("segment_type", "user_segment").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col("segment_type").alias("_st"),
        F.col("user_segment").alias("_us"),
        F.coalesce(
            F.sum("_n").over(Window.orderBy(*seg_order).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    w = Window.partitionBy("segment_type", "user_segment").orderBy("segment_date")
    numbered = census.withColumn("_local", F.row_number().over(w))
    on = F.col("segment_type").eqNullSafe(F.col("_st")) & F.col("user_segment").eqNullSafe(F.col("_us"))
    return numbered.join(offsets, on, "inner").select(
        "segment_date",
        "segment_type",
        "user_segment",
        "users",
        (F.col("_off") + F.col("_local")).cast("long").alias("position"),
    )


def text_lines(census: DataFrame) -> DataFrame:
    """The census as tab-separated lines; a null segment is written ``\\N``."""
    return census.select(
        F.concat_ws(
            "\t",
            F.date_format("segment_date", "yyyy-MM-dd"),
            F.coalesce(F.col("segment_type"), F.lit("\\N")),
            F.coalesce(F.col("user_segment"), F.lit("\\N")),
            F.col("users").cast("string"),
        ).alias("line")
    )


def scheme_totals(census: DataFrame) -> DataFrame:
    """Users covered by each scheme on each day."""
    return census.groupBy("segment_date", "segment_type").agg(F.sum("users").alias("users"))


def daily_share(census: DataFrame) -> DataFrame:
    """Each segment's fraction of its scheme's users on each day.

    The census has at most one row per segment and day, so the window over
    (day, scheme) is small.
    """
    w = Window.partitionBy("segment_date", "segment_type")
    return census.withColumn("share", F.col("users") / F.sum("users").over(w))


def month_end(census: DataFrame) -> DataFrame:
    """Census rows on the last day of their month."""
    return census.where(F.col("segment_date") == F.last_day("segment_date"))


def change_scores(census: DataFrame, as_of: dt.date, days: int = 28) -> DataFrame:
    """How unusual each day's change in a segment's users is against the ``days`` changes before it.

    A segment has 0 users on days without a census row, from its first census day
    to the day before ``as_of``. Days with fewer earlier changes are left out; the
    score is null where all earlier changes are equal.
    """
    series = Window.partitionBy(*CENSUS_KEYS).orderBy("segment_date")
    earlier = series.rowsBetween(-days, -1)
    last = F.coalesce(F.date_sub(F.lead("segment_date").over(series), 1), F.lit(as_of - dt.timedelta(days=1)))
    # each census row also stands for the empty days up to the next one
    filled = (
        census.where(F.col("segment_date") < F.lit(as_of))
        .withColumn("last", last)
        .withColumn("day", F.explode(F.sequence("segment_date", "last")))
        .select(*CENSUS_KEYS, F.col("day").alias("segment_date"),
                F.when(F.col("day") == F.col("segment_date"), F.col("users")).otherwise(F.lit(0)).cast("long").alias("users"))
    )
    changes = filled.withColumn("change", F.col("users") - F.lag("users").over(series))
    spread = F.when(F.max("change").over(earlier) != F.min("change").over(earlier), F.stddev_samp("change").over(earlier))
    return (
        changes.withColumn("known", F.count("change").over(earlier))
        .withColumn("usual_change", F.avg("change").over(earlier))
        .withColumn("score", (F.col("change") - F.col("usual_change")) / spread)
        .where(F.col("known") == days)
        .select(*CENSUS_KEYS, "segment_date", "users", "change", "usual_change", "score")
    )


def monthly_reach(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct users holding each segment on at least one day of each month.

    Each interval is expanded to the months it touches, not to its days.
    """
    iv = timeline.intervals(log, as_of)
    months = iv.select(
        "user_id",
        "segment_type",
        "user_segment",
        F.explode(
            F.sequence(
                F.trunc("start_date", "month"),
                F.trunc(F.date_sub("end_date", 1), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
    )
    return (
        months.distinct()
        .groupBy("month", "segment_type", "user_segment")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def monthly_reach_approx(log: DataFrame, as_of: dt.date, rsd: float = 0.01) -> DataFrame:
    """Approximate :func:`monthly_reach` with HyperLogLog++ sketches.

    No distinct shuffle of (user, month): each task folds users into a
    fixed-size sketch per key, so the cost is one small aggregate.
    """
    iv = timeline.intervals(log, as_of)
    months = iv.select(
        "user_id",
        "segment_type",
        "user_segment",
        F.explode(
            F.sequence(
                F.trunc("start_date", "month"),
                F.trunc(F.date_sub("end_date", 1), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
    )
    return months.groupBy("month", "segment_type", "user_segment").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("users")
    )


def month_end_restatements(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Month-end censuses before ``as_of``, as first published and as known now.

    The census published for a day knew the rows loaded by the day after it. So an
    observation counts from the later of its own date and the day before it was
    loaded; what was known on a day is the latest observation, in timeline order,
    among those that count by then: a running maximum of (date, segment). What is
    known now follows from the same steps with every observation counting from its
    date. Both run over one shuffle of the timelines, and only end-points are summed.
    """
    held = F.struct("event_date", "user_segment").alias("held")
    loaded = F.date_sub(F.to_date("loaded_at"), 1)
    versions = F.array(
        F.struct(F.lit(True).alias("published"), F.greatest("event_date", loaded).alias("start_date")),
        F.struct(F.lit(False).alias("published"), F.col("event_date").alias("start_date")),
    )
    by_time = Window.partitionBy(*timeline.TIMELINE, "published").orderBy("start_date")
    known = (
        log.groupBy(*timeline.OBSERVATION).agg(F.min("loaded_at").alias("loaded_at"))
        .repartition(*timeline.TIMELINE)
        .select(*timeline.TIMELINE, held, F.inline(versions))
        .select(
            "published",
            "segment_type",
            # rows of one start date share the maximum, and only the last of them covers any days
            F.max("held").over(by_time)["user_segment"].alias("user_segment"),
            "start_date",
            F.coalesce(F.lead("start_date").over(by_time), F.lit(as_of)).alias("end_date"),
        )
        .where(F.col("start_date") < F.col("end_date"))
    )
    counts = month_end(census_from_intervals(known, ("published", *CENSUS_KEYS))).where(F.col("segment_date") < F.lit(as_of))

    def users(published: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("published") == published, F.col("users"))), F.lit(0)).cast("long")

    return counts.groupBy("segment_date", *CENSUS_KEYS).agg(
        users(True).alias("published_users"), users(False).alias("current_users")
    )


def joint_census(log: DataFrame, as_of: dt.date, first_scheme: str, second_scheme: str) -> DataFrame:
    """Users per day and pair of segments held together in two schemes (``first_segment``, ``second_segment``).

    One sweep over each user's intervals of both schemes, by start: at every start
    the latest interval of each scheme is known, and the pair holds until the next
    start or the end of either. Pairs are then counted by their end-points, so neither
    user-days nor a join of intervals is needed.
    """
    schemes = log.where(F.col("segment_type").isin(first_scheme, second_scheme))
    # one shuffle by user serves the timelines and the sweep
    obs = timeline.with_neighbours(timeline.distinct_observations(schemes).repartition("user_id"))
    by_start = Window.partitionBy("user_id").orderBy("start_date")

    def latest(scheme: str) -> Column:
        held = F.struct("user_segment", "end_date")
        return F.last(F.when(F.col("segment_type") == scheme, held), ignorenulls=True).over(by_start)

    pairs = (
        timeline.intervals_of(obs, as_of)
        .select(
            "start_date",
            F.lead("start_date").over(by_start).alias("next_start"),
            latest(first_scheme).alias("first"),
            latest(second_scheme).alias("second"),
        )
        .where(F.col("first").isNotNull() & F.col("second").isNotNull())
        .select(
            F.col("first.user_segment").alias("first_segment"),
            F.col("second.user_segment").alias("second_segment"),
            "start_date",
            F.least("next_start", "first.end_date", "second.end_date").alias("end_date"),
        )
        .where(F.col("start_date") < F.col("end_date"))
    )
    return census_from_intervals(pairs, ("first_segment", "second_segment"))
