"""Exact de-duplication with frequent texts split off.

A few texts (boilerplate, crawl errors) can make up a large share of a corpus.
Hashing every row to its text's digest would send each of them to one task. So
the digests are split: a Misra-Gries summary (Spark's ``approx_top_k``) names
candidates, an exact count confirms them, and the surviving row of each confirmed
text is broadcast, which settles its copies where they are read. Only the other
digests are shuffled, and their groups are small.

Texts are equal when all their characters are; null counts as empty. The row with
the largest ``doc_id`` stays (null ids come last). Of several rows with that same
id, one stays. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .common import packed, read_corpus, unpacked, whole_text

SUMMARY_SIZE = 1024
MOST_FREQUENT = 256


def frequent_texts(digests: DataFrame, most: int = MOST_FREQUENT, summary: int = SUMMARY_SIZE) -> DataFrame:
    """At most ``most`` repeated digests with their exact size and surviving id.

    A summary of ``summary`` counters keeps every digest that holds more than
    about ``1/summary`` of the rows; those it misses are rare enough to shuffle.
    """
    candidates = digests.select(
        F.explode(F.expr(f"approx_top_k(digest, {most}, {summary})")).alias("top")).select("top.item")
    return (digests.join(F.broadcast(candidates), F.col("digest") == F.col("item"), "left_semi")
            .groupBy("digest").agg(F.max("doc_id").alias("frequent_keep"), F.count(F.lit(1)).alias("frequent_size"))
            .where("frequent_size > 1"))


def split_frequent(rows: DataFrame, frequent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that a frequent text's survivor replaces, and all other rows."""
    marked = rows.join(F.broadcast(frequent), "digest", "left")
    replaced = F.col("frequent_size").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("frequent_keep"))
    return marked.where(replaced), marked.where(~replaced)


def mark_copies(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row."""
    digests = materialize(docs.select("doc_id", F.sha2(whole_text(), 256).alias("digest")))
    copies, others = split_frequent(digests, materialize(frequent_texts(digests)))
    group = Window.partitionBy("digest")
    settled = copies.select("doc_id", F.col("frequent_keep").alias("keep_id"), F.col("frequent_size").alias("group_size"),
                            F.lit(False).alias("kept"), F.col("digest").alias("text_sha256"))
    grouped = others.select(
        "doc_id", F.max("doc_id").over(group).alias("keep_id"),
        F.coalesce("frequent_size", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.desc_nulls_last("doc_id"))) == 1).alias("kept"),
        F.col("digest").alias("text_sha256"))
    return settled.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    rows = packed(docs).select("row", F.col("row.doc_id").alias("doc_id"),
                               F.sha2(whole_text("row.text"), 256).alias("digest"))
    frequent = materialize(frequent_texts(materialize(rows.select("doc_id", "digest"))))
    _, others = split_frequent(rows, frequent)
    newest = Window.partitionBy("digest").orderBy(F.desc_nulls_last("doc_id"))
    return unpacked(others.withColumn("place", F.row_number().over(newest)).where("place = 1"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each stored document: which row of its equal texts stays."""
    return mark_copies(read_corpus(spark, base_dir))
