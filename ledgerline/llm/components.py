"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import checkpointed


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least"))
    least = least.withColumn("least", F.least("high", "least"))
    linked = both.join(least, "high").where("low > high")
    return linked.select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    linked = edges.join(least, "high").where("low > least")
    moved = linked.select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of ``edges``; a component is named by its smallest node.

    Alternates large-star and small-star steps until every node hangs on its component's smallest
    node.  Each step is an aggregation (combined before the shuffle) and an equi-join, so a node
    with very many links is split like any skewed join, and nothing is collected but a checksum.
    Links with a null end and links to oneself are ignored; an empty input gives no rows.
    """
    a, b = F.col(left), F.col(right)
    edges = checkpointed(
        edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    before = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = checkpointed(_small_star(_large_star(edges)))
    roots = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
