"""Join names that differ only in case or outer spaces.

The choice of a spelling works on one row per stored pair of names, so its cost
depends on the vocabulary and not on the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.functions.text import normal_name


def with_common_spelling(names: DataFrame, column: str, into: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Add ``into``: the spelling, outer spaces removed, that most rows of the same name have.

    ``names`` has a count ``rows``. On a tie the first spelling in code-point
    order is taken; a null name stays null.
    """
    spelling, name = F.trim(column), normal_name(column)
    spelled = F.sum("rows").over(Window.partitionBy(*within, name, spelling))
    best = F.min(F.struct((-F.col("_spelled")).alias("n"), spelling.alias("spelling"))).over(Window.partitionBy(*within, name))
    return names.withColumn("_spelled", spelled).withColumn(into, best["spelling"]).drop("_spelled")


def joined_names(log: DataFrame) -> DataFrame:
    """Every stored scheme and segment with its rows and the names to use instead.

    Schemes are joined first, then segments within each joined scheme.
    """
    names = log.groupBy("segment_type", "user_segment").agg(F.count(F.lit(1)).alias("rows"))
    schemes = with_common_spelling(names, "segment_type", "joined_type")
    return with_common_spelling(schemes, "user_segment", "joined_segment", ("joined_type",))


def repaired_log(log: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct observations under their joined names; ``renamed`` tells whether any row behind one had another name.

    Pass ``names`` as a written table: Spark then sees that it is small enough to
    broadcast, and the few names, which nearly all rows share, are no shuffle keys.
    """
    stored = names.select(
        F.col("segment_type").alias("_type"), F.col("user_segment").alias("_segment"), "joined_type", "joined_segment"
    )
    same = F.col("segment_type").eqNullSafe(F.col("_type")) & F.col("user_segment").eqNullSafe(F.col("_segment"))
    kept = F.col("_type").eqNullSafe(F.col("joined_type")) & F.col("_segment").eqNullSafe(F.col("joined_segment"))
    return (
        log.join(stored, same)
        .groupBy("user_id", F.col("joined_type").alias("segment_type"), F.col("joined_segment").alias("user_segment"), "event_date")
        .agg(F.max(~kept).alias("renamed"))
    )
