"""The flow graph: segments as nodes, summed transitions as weighted edges.

Flows are transitions summed over all dates, terminal rows included. A node
is a source segment; its weight is the sum of its outgoing flows. Shares are
floored integer percentages, computed before any edge is hidden, so hidden
and terminal edges stay in every denominator.

The flows table holds at most (segments x segments) rows per scheme, a size
set by the segment vocabulary and not by the data, so the windows here run
over a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentflow.functions.graph import floor_percent, node_label, segment_color

MIN_VISIBLE_PCT = 6


def nodes(flows: DataFrame, palette: dict[str, str] | None = None) -> DataFrame:
    """One node per (scheme, source segment) with weight, share, colour, label."""
    weights = flows.groupBy("segment_type", "before_segment").agg(
        F.sum("sum_users").cast("long").alias("weight")
    )
    total = F.sum("weight").over(Window.partitionBy("segment_type"))
    return weights.select(
        "segment_type",
        F.col("before_segment").alias("id"),
        F.col("before_segment").alias("title"),
        segment_color("before_segment", palette).alias("color"),
        "weight",
        floor_percent("weight", total).alias("pct"),
    ).withColumn("label", node_label("title", "weight", "pct"))


def edges(flows: DataFrame, palette: dict[str, str] | None = None,
          min_pct: int = MIN_VISIBLE_PCT) -> DataFrame:
    """One edge per flow with its share of the source node and visibility."""
    source_weight = F.sum("sum_users").over(Window.partitionBy("segment_type", "before_segment"))
    return (
        flows.select(
            "segment_type",
            "before_segment",
            "after_segment",
            segment_color("before_segment", palette).alias("color"),
            F.col("sum_users").cast("long").alias("sum_users"),
            floor_percent("sum_users", source_weight).alias("value"),
        )
        .withColumn("label", F.concat(F.col("value").cast("string"), F.lit("%")))
        .withColumn("visible", F.col("value") >= F.lit(min_pct))
    )


def summary(node_df: DataFrame, edge_df: DataFrame) -> DataFrame:
    """Per scheme: total weight and counts of nodes, edges and hidden edges."""
    n = node_df.groupBy("segment_type").agg(
        F.sum("weight").cast("long").alias("total"), F.count(F.lit(1)).alias("nodes")
    )
    e = edge_df.groupBy(F.col("segment_type").alias("_st")).agg(
        F.count(F.lit(1)).alias("edges"),
        F.count(F.when(~F.col("visible"), 1)).alias("hidden_edges"),
    )
    return n.join(e, F.col("segment_type").eqNullSafe(F.col("_st")), "inner").select(
        "segment_type", "total", "nodes", "edges", "hidden_edges"
    )


def document(node_df: DataFrame, edge_df: DataFrame) -> DataFrame:
    """One row holding sorted ``nodes`` and ``edges`` arrays for one scheme.

    The arrays are bounded by the segment vocabulary (nodes) and its square
    (edges); the JSON document is a presentation artefact of that size.
    Both arrays are gathered by one global aggregate over a tagged union.
    """
    node = F.struct(F.col("id"), F.col("title"), F.col("color"), F.col("weight"), F.col("label"))
    edge = F.struct(
        F.col("before_segment").alias("from"),
        F.col("after_segment").alias("to"),
        F.col("color"),
        F.col("sum_users"),
        F.col("value"),
        F.col("label"),
        F.col("visible"),
    )
    node_items = node_df.select(node.alias("n"))
    edge_items = edge_df.select(edge.alias("e"))
    node_type = node_items.schema["n"].dataType
    edge_type = edge_items.schema["e"].dataType
    items = node_items.select("n", F.lit(None).cast(edge_type).alias("e")).unionByName(
        edge_items.select(F.lit(None).cast(node_type).alias("n"), "e")
    )
    return items.agg(
        F.sort_array(F.collect_list("n")).alias("nodes"),
        F.sort_array(F.collect_list("e")).alias("edges"),
    )
