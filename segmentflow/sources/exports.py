"""Ingest of delimited text exports of the observation log.

Older exports arrive as lines of ``.tsv`` or ``.csv`` files, one row per line
(``file_name, line_no, line``). Each line is classified on its own, so a file
that mixes delimiters, repeats its header or carries stray quotes is handled
without any per-file state, and the work spreads over all lines of all files.

Per line: without a tab, commas count as tabs; double quotes are dropped;
trailing white space is cut. Lines starting with ``user_id`` are headers.
Other lines must have six fields, an integer user id and a real date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentflow.functions.dates import date_from_parts
from segmentflow.functions.text import clean_export_line

REJECT_FIELDS = "fields"
REJECT_USER_ID = "user_id"
REJECT_DATE = "date"
HEADER = "header"
ACCEPTED = "accepted"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every export line with its parsed fields and a ``status``.

    ``status`` is ``header``, ``accepted`` or the reject reason
    (``fields``, ``user_id``, ``date``, checked in that order).
    """
    cleaned = clean_export_line("line")
    fields = F.split(cleaned, "\t", -1)
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        cleaned.alias("_clean"),
        fields.alias("_fields"),
    ).select(
        "file_name",
        "line_no",
        "line",
        F.col("_clean").startswith("user_id").alias("_header"),
        F.size("_fields").alias("_n"),
        F.trim(F.get(F.col("_fields"), 0)).alias("_id_text"),
        F.get(F.col("_fields"), 1).alias("segment_type"),
        F.get(F.col("_fields"), 2).alias("user_segment"),
        F.get(F.col("_fields"), 3).alias("_y"),
        F.get(F.col("_fields"), 4).alias("_m"),
        F.get(F.col("_fields"), 5).alias("_d"),
    )
    user_id = F.col("_id_text").try_cast("long")
    event_date = date_from_parts("_y", "_m", "_d")
    status = (
        F.when(F.col("_header"), F.lit(HEADER))
        .when(F.col("_n") != 6, F.lit(REJECT_FIELDS))
        .when(user_id.isNull(), F.lit(REJECT_USER_ID))
        .when(event_date.isNull(), F.lit(REJECT_DATE))
        .otherwise(F.lit(ACCEPTED))
    )
    return parsed.select(
        "file_name",
        "line_no",
        "line",
        status.alias("status"),
        F.when(F.col("_n") == 6, user_id).alias("user_id"),
        "segment_type",
        "user_segment",
        F.when(F.col("_n") == 6, event_date).alias("event_date"),
    )


def accepted_observations(classified: DataFrame) -> DataFrame:
    """Typed observations from accepted lines, keyed by file and line."""
    return classified.where(F.col("status") == ACCEPTED).select(
        "file_name", "line_no", "user_id", "segment_type", "user_segment", "event_date"
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine: the raw line and why it was refused. Headers are not rejects."""
    return classified.where(~F.col("status").isin(ACCEPTED, HEADER)).select(
        "file_name", "line_no", "line", F.col("status").alias("reason")
    )


def file_report(classified: DataFrame) -> DataFrame:
    """Per file: lines, headers, accepted lines and rejects by reason."""

    def n(status: str) -> F.Column:
        return F.count(F.when(F.col("status") == status, 1)).alias(
            {HEADER: "headers", ACCEPTED: "accepted"}.get(status, f"rejected_{status}")
        )

    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        n(HEADER),
        n(ACCEPTED),
        n(REJECT_FIELDS),
        n(REJECT_USER_ID),
        n(REJECT_DATE),
    )


def order_violations(observations: DataFrame) -> DataFrame:
    """Accepted lines whose date goes backwards within a timeline of a file.

    Lines are taken in ``line_no`` order inside each (file, user, scheme);
    files are never compared with each other. The window partitions by file
    as well as timeline, so a hot account is split across its files.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("file_name", "user_id", "segment_type").orderBy("line_no")
    return (
        observations.withColumn("previous_date", F.lag("event_date").over(w))
        .where(F.col("event_date") < F.col("previous_date"))
        .select("file_name", "line_no", "user_id", "segment_type", "event_date", "previous_date")
    )
