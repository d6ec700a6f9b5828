"""Data-quality reports over the raw segment log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.functions.text import normal_name
from segmentflow.sources.facts import with_event_date


def log_quality(facts: DataFrame, as_of: dt.date) -> DataFrame:
    """Per stored scheme spelling: rows, nulls, bad and future dates, exact
    repeats and late loads.

    Rows are first grouped by all their columns (a partial aggregate that
    folds repeats on the map side); the second aggregate then counts both
    rows and distinct rows from those groups.
    """
    cols = facts.columns
    groups = facts.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    dated = with_event_date(groups)
    valid = F.col("event_date").isNotNull()
    late_cut = F.date_add("event_date", 2).cast("timestamp_ntz")

    def rows_where(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("long")

    return dated.groupBy("segment_type").agg(
        F.sum("_n").cast("long").alias("rows"),
        rows_where(F.col("user_id").isNull()).alias("null_user_id"),
        rows_where(F.col("user_segment").isNull()).alias("null_segment"),
        rows_where(~valid).alias("bad_date"),
        rows_where(valid & (F.col("event_date") >= F.lit(as_of))).alias("future"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated"),
        rows_where(valid & (F.col("loaded_at") >= late_cut)).alias("late"),
    )


def repeated_observations(log: DataFrame) -> DataFrame:
    """Observations stored more than once, with their loads."""
    return (
        log.groupBy("user_id", "segment_type", "user_segment", "event_date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("loaded_at").alias("loads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") > 1)
    )


def future_dated(log: DataFrame, as_of: dt.date) -> DataFrame:
    """Observations dated on or after ``as_of``, with days ahead."""
    return log.where(F.col("event_date") >= F.lit(as_of)).select(
        "user_id",
        "segment_type",
        "user_segment",
        "event_date",
        "loaded_at",
        F.datediff("event_date", F.lit(as_of)).cast("int").alias("days_ahead"),
    )


def name_variants(facts: DataFrame) -> DataFrame:
    """Spellings of scheme and segment names that differ only in case or
    surrounding spaces, with their row counts.

    Counts per spelling are aggregated first; the window then runs over
    one row per spelling, a table sized by the name vocabulary.
    """
    schemes = (
        facts.where(F.col("segment_type").isNotNull())
        .groupBy(F.col("segment_type").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit("segment_type").alias("column"),
            F.lit(None).cast("string").alias("scheme_key"),
            "spelling",
            normal_name("spelling").alias("normal"),
            "rows",
        )
    )
    segments = (
        facts.where(F.col("user_segment").isNotNull())
        .groupBy(normal_name("segment_type").alias("scheme_key"), F.col("user_segment").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            F.lit("user_segment").alias("column"),
            "scheme_key",
            "spelling",
            normal_name("spelling").alias("normal"),
            "rows",
        )
    )
    both = schemes.unionByName(segments)
    w = Window.partitionBy("column", "scheme_key", "normal")
    return (
        both.withColumn("_spellings", F.count(F.lit(1)).over(w))
        .where(F.col("_spellings") >= 2)
        .drop("_spellings")
    )


def load_lateness(log: DataFrame) -> DataFrame:
    """Per load day: rows, rows more than a day late and the largest lag."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("event_date"))
    return log.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > 1, 1)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag"),
    )


def busiest_timelines(log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` timelines by observation count (a global top-k)."""
    per = log.groupBy("user_id", "segment_type").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )
    order = [F.col("observations").desc(), F.col("user_id").asc(), F.col("segment_type").asc_nulls_first()]
    topk = per.orderBy(*order).limit(top)
    return topk.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "user_id",
        "segment_type",
        "observations",
        "first_date",
        "last_date",
    )
