"""From raw segment facts to the canonical observation log.

A raw fact says "on this day, under this scheme, this user was in this
segment", with the date split into three text parts. The canonical log keeps
``user_id, segment_type, user_segment, event_date, loaded_at`` for every row
that has an id and a real calendar date; the rest are rejects with a reason.
Names are kept exactly as stored: case, trailing spaces and nulls are data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentflow.functions.dates import date_from_parts

REJECT_USER_ID = "user_id"
REJECT_DATE = "date"


def with_event_date(facts: DataFrame) -> DataFrame:
    """Add ``event_date`` built leniently from the three text parts."""
    return facts.withColumn("event_date", date_from_parts("fact_year", "fact_month", "fact_day"))


def reject_reason() -> F.Column:
    """Why a fact with ``event_date`` cannot be used, or null if it can."""
    return (
        F.when(F.col("user_id").isNull(), F.lit(REJECT_USER_ID))
        .when(F.col("event_date").isNull(), F.lit(REJECT_DATE))
    )


def canonical_log(facts: DataFrame) -> DataFrame:
    """Typed observations: one row per usable fact, repeats kept."""
    return (
        with_event_date(facts)
        .where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
        .select("user_id", "segment_type", "user_segment", "event_date", "loaded_at")
    )


def fact_rejects(facts: DataFrame) -> DataFrame:
    """Facts no segment job can use, all columns unchanged plus ``reason``.

    Together with :func:`canonical_log` this partitions the input: every
    row lands in exactly one of the two.
    """
    cols = facts.columns
    return (
        with_event_date(facts)
        .withColumn("reason", reject_reason())
        .where(F.col("reason").isNotNull())
        .select(*cols, "reason")
    )


def scope(log: DataFrame, scheme: str | None = None, start: dt.date | None = None,
          end: dt.date | None = None) -> DataFrame:
    """Restrict a log to one scheme (exact name) and an inclusive date range.

    This runs before any timeline logic, so timelines built on the result
    forget what was held before ``start``; to report on a period with full
    history, filter the output of a job instead.
    """
    out = log
    if scheme is not None:
        out = out.where(F.col("segment_type") == F.lit(scheme))
    if start is not None:
        out = out.where(F.col("event_date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("event_date") <= F.lit(end))
    return out


def merged_log(log: DataFrame, exported: DataFrame) -> DataFrame:
    """Distinct observations of the log and of the old exports, with where each occurs.

    Copies within either source add nothing; they are combined before the shuffle.
    """
    columns = ("user_id", "segment_type", "user_segment", "event_date")

    def marked(source: DataFrame, in_log: bool) -> DataFrame:
        return source.select(*columns, F.lit(in_log).alias("in_log"), F.lit(not in_log).alias("in_exports"))

    return marked(log, True).unionByName(marked(exported, False)).groupBy(*columns).agg(
        F.bool_or("in_log").alias("in_log"), F.bool_or("in_exports").alias("in_exports")
    )


def curated_log(log: DataFrame) -> DataFrame:
    """One row per distinct observation with its earliest load and copy count.

    Partial aggregation runs before the shuffle, so a key repeated many
    times (double loads, reloads) is combined on the map side.
    """
    return log.groupBy("user_id", "segment_type", "user_segment", "event_date").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.count(F.lit(1)).alias("copies"),
    )
