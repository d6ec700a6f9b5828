"""Connected components of a graph of any size, by Spark joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentflow.sources.shared import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to over any number of steps.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise. The
    number of rounds grows with the logarithm of the longest path. Each round
    is written to the shared folder, so a lost executor repeats only its own
    tasks. Nodes without links are not in the result; nulls and links of a node
    to itself are left out.
    """
    edges = stored(
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
        .distinct(),
        "components",
    )
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u > v").distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(
            smaller.where("u > v").union(smallest.select("u", F.col("m").alias("v"))).distinct(), "components"
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        before = state
