"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_pairs(lines: DataFrame, min_orders: int, tasks: int) -> DataFrame:
    """Pairs ``product_a`` < ``product_b`` that occur together in at least ``min_orders`` orders, with
    that number as ``orders``. ``lines`` has ``order_id`` and ``product_id``.

    Products in fewer orders cannot be in such a pair, so they are removed before the
    self-join on the order (the a-priori rule). An order brings many more pairs than lines, so
    orders are dealt to ``tasks`` tasks, each of which counts its own pairs before they are shuffled.
    Only frequent products are held in memory to drop the others; the lines pass by unsorted.
    """
    baskets = lines.select("order_id", "product_id").repartition(tasks, "order_id").distinct()
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_orders).select("product_id"))
    kept = baskets.join(frequent.hint("shuffle_hash"), "product_id", "left_semi").repartition(tasks, "order_id")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))
