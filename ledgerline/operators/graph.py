"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join of edges with the current vertex values and an
aggregation by target vertex; partial aggregation combines the messages to a
high-degree vertex map-side. The vertex values are checkpointed every
iteration to keep the lineage (and plan) short, and the loop stops when an
iteration changes nothing; Spark's driver only ever sees one number per
iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    both = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).unionByName(
        edges.select(F.col(dst).alias("src"), F.col(src).alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex (column ``id``) with the smallest id of its connected
    component (column ``component``). ``edges`` has ``src`` and ``dst``.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label, so labels travel roughly twice as far per round. Every round's
    labels are checkpointed, which keeps each round's plan the same size.
    """
    und = materialize(undirected(edges))
    labels = materialize(vertices.select("id").distinct().select("id", F.col("id").alias("component")))
    while True:
        msgs = und.join(labels.withColumnRenamed("id", "src"), "src").select(
            F.col("dst").alias("id"), "component")
        step = materialize(labels.unionByName(msgs).groupBy("id").agg(F.min("component").alias("component")))
        hop = step.select(F.col("id").alias("_via"), F.col("component").alias("_next"))
        jump = materialize(step.join(hop, F.col("component") == F.col("_via"), "left").select(
            "id", F.least(F.col("component"), F.coalesce(F.col("_next"), F.col("component"))).alias("component")))
        changed = (jump.alias("n").join(labels.alias("o"), "id")
                   .where(F.col("n.component") != F.col("o.component")).limit(1).count())
        labels = jump
        if changed == 0:
            return labels


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``component_size`` (vertices sharing the component label)."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """Weighted PageRank of an undirected graph given as ``src``, ``dst``,
    ``weight`` (each undirected edge once; it acts in both directions).
    Returns ``id`` and ``rank`` (ranks sum to 1). Iterates until no rank
    changes by more than ``tolerance``."""
    both = edges.select("src", "dst", "weight").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out_weight = both.groupBy("src").agg(F.sum("weight").alias("_out"))
    transitions = materialize(both.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("p")))
    nodes = transitions.select(F.col("src").alias("id")).distinct()
    n = nodes.count()
    ranks = materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    base = (1.0 - damping) / n
    while True:
        contrib = transitions.join(ranks.withColumnRenamed("id", "src"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("_in"))
        new = nodes.join(contrib.withColumnRenamed("dst", "id"), "id", "left").select(
            "id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"))
        new = materialize(new)
        delta = (new.alias("n").join(ranks.alias("o"), "id")
                 .agg(F.max(F.abs(F.col("n.rank") - F.col("o.rank")))).first()[0])
        ranks = new
        if delta is None or delta <= tolerance:
            break
    return ranks
