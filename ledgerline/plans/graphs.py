"""Graph jobs: communities and centrality of co-purchased products, and
communities of soloists who share programs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import leaf_array, leaf_string
from ..functions.text import trim_space
from ..operators.baskets import product_pairs
from ..operators.current import counted_lines, current_orders
from ..operators.graph import component_sizes, connected_components, pagerank
from ..session import materialize, tasks_for
from ..sources.documents import current_documents
from ..sources.tables import Feeds


def co_purchase_edges(spark: SparkSession, base_dir: str, min_orders: int = 3) -> DataFrame:
    """Product pairs (src < dst) bought together in at least ``min_orders``
    current orders, with that number as ``weight``. They are stored, since graph
    algorithms read them several times and counting them is most of the work."""
    feeds = Feeds(spark, base_dir)
    lines = counted_lines(feeds.order_lines, current_orders(feeds.order_headers), feeds.variants, feeds.products, [])
    pairs = product_pairs(lines, min_orders, tasks_for(feeds.order_lines))
    return materialize(pairs.toDF("src", "dst", "weight"))


def co_purchase_product_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected communities of the co-purchase graph, labelled by their
    smallest product id."""
    edges = co_purchase_edges(spark, base_dir)
    vertices = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    labels = component_sizes(connected_components(vertices, edges))
    return labels.select(F.col("id").alias("product_id"), F.col("component").alias("component_id"),
                         F.col("component_size").cast("bigint"))


def product_copurchase_pagerank(spark: SparkSession, base_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of every product in the weighted co-purchase graph."""
    ranks = pagerank(co_purchase_edges(spark, base_dir).select(
        "src", "dst", F.col("weight").cast("double").alias("weight")), damping)
    return ranks.select(F.col("id").alias("product_id"), "rank")


def soloist_collaboration_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Communities of soloists linked by appearing in the same program.

    Each soloist is linked to the smallest soloist name of each document it
    appears in (a star per document instead of every pair), which connects
    the same communities with edges linear in the appearances.
    """
    docs = current_documents(Feeds(spark, base_dir).program_documents)
    works = docs.select("doc_id", F.explode(leaf_array("doc", "works")).alias("work"))
    names = (works.select("doc_id", F.explode(leaf_array("work", "soloists")).alias("s"))
             .select("doc_id", trim_space(leaf_string("s", "soloistName")).alias("name"))
             .where(F.col("name").isNotNull() & (F.col("name") != "")).distinct())
    hubs = names.groupBy("doc_id").agg(F.min("name").alias("hub"))
    edges = names.join(hubs, "doc_id").select(F.col("name").alias("src"), F.col("hub").alias("dst"))
    vertices = names.select(F.col("name").alias("id"))
    labels = component_sizes(connected_components(vertices, edges))
    return labels.select(F.col("id").alias("soloist_name"), F.col("component").alias("component_id"),
                         F.col("component_size").cast("bigint"))
