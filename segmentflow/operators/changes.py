"""What changed between two runs of the census and transitions, and how to apply it to a copy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ("table_name", "segment_type", "user_segment", "after_segment", "row_date")


def both_results(census: DataFrame, transitions: DataFrame) -> DataFrame:
    """Census and transitions as one table of ``KEYS`` and ``users``."""
    return census.select(
        F.lit("census").alias("table_name"), "segment_type", "user_segment",
        F.lit(None).cast("string").alias("after_segment"), F.col("segment_date").alias("row_date"), "users",
    ).unionByName(
        transitions.select(
            F.lit("transitions").alias("table_name"), "segment_type", F.col("before_segment").alias("user_segment"),
            "after_segment", F.col("change_date").alias("row_date"), "users",
        )
    )


def changed_rows(old: DataFrame, new: DataFrame, run_date: dt.date) -> DataFrame:
    """Rows that only one of two results has, or whose users differ.

    Both sides meet in one aggregate, which also treats null segments as values.
    """
    none = F.lit(None).cast("long")
    rows = old.select(*KEYS, F.col("users").alias("old_users"), none.alias("new_users")).unionByName(
        new.select(*KEYS, none.alias("old_users"), F.col("users").alias("new_users"))
    )
    return (
        rows.groupBy(*KEYS)
        .agg(F.max("old_users").alias("old_users"), F.max("new_users").alias("new_users"))
        .where(~F.col("old_users").eqNullSafe(F.col("new_users")))
        .select(F.lit(run_date).alias("run_date"), *KEYS, "old_users", "new_users")
    )


def with_changes(results: DataFrame, feed: DataFrame) -> DataFrame:
    """``results`` after the changes of any number of runs, in the order of their run dates.

    A row takes its users from the last run that changed it, so applying a feed again changes nothing.
    """
    rows = results.select(*KEYS, "users", F.lit(None).cast("date").alias("run_date")).unionByName(
        feed.select(*KEYS, F.col("new_users").alias("users"), "run_date")
    )
    order = F.struct(F.col("run_date").isNotNull(), "run_date")
    return rows.groupBy(*KEYS).agg(F.max_by("users", order).alias("users")).where("users IS NOT NULL")
