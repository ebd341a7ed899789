"""Current versions of feed records.

The order feed resends orders (exact copies) and corrects them (same
order, later ``ingested_at``); the line feed repeats lines. These operators
reduce the feeds to one current row per key. They are hash aggregations with
map-side partial aggregation, so a key's copies are combined before the
shuffle and no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import cents_half_even
from ..session import tasks_for

# A catalog of more variants is not broadcast, and its joins cut each variant's lines into slices.
BROADCAST_VARIANTS = 100_000
VARIANT_SLICES = 16


def current_orders(headers: DataFrame) -> DataFrame:
    """One row per ``order_id``: the version with the greatest ``ingested_at``.

    Rows equal in (order_id, ingested_at) are copies, so picking each column
    by ``max_by`` over ``ingested_at`` is consistent across columns. Adds
    ``order_date`` (calendar date of ``order_ts``) and ``amount`` (the raw
    double rounded to cents, halves to even).
    """
    latest = headers.groupBy("order_id").agg(
        F.max_by("customer_id", "ingested_at").alias("customer_id"),
        F.max_by("order_ts", "ingested_at").alias("order_ts"),
        F.max_by("total_amount", "ingested_at").alias("total_amount"),
        F.max("ingested_at").alias("ingested_at"),
    )
    return latest.select(
        "order_id", "customer_id", "order_ts",
        F.to_date("order_ts").alias("order_date"),
        cents_half_even("total_amount").alias("amount"),
        "ingested_at",
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Order lines with each ``order_item_id`` once (repeats are exact copies)."""
    return lines.dropDuplicates(["order_item_id"])


def lines_of_orders(lines: DataFrame, orders: DataFrame, order_cols: list[str]) -> DataFrame:
    """Lines whose ``order_id`` is one of ``orders``, each ``order_item_id`` once,
    with ``order_cols`` of the order attached.

    The join runs before the de-duplication: both sides are then clustered by
    ``order_id`` and de-duplicating on (order_id, order_item_id) reuses that
    clustering, so the lines are shuffled once instead of twice. Because
    repeated lines are exact copies, (order_id, order_item_id) identifies a
    line as well as order_item_id alone.

    ``lines`` is a stored table. Its size sets the number of partitions, since a task
    holds its lines and orders in memory to sort and de-duplicate them.
    """
    tasks = tasks_for(lines)
    keep = ["order_id"] + [c for c in order_cols if c != "order_id"]
    joined = lines.repartition(tasks, "order_id").join(orders.select(*keep).repartition(tasks, "order_id"), "order_id", "inner")
    return joined.dropDuplicates(["order_id", "order_item_id"])


def counted_lines(lines: DataFrame, orders: DataFrame, variants: DataFrame,
                  products: DataFrame, order_cols: list[str],
                  product_cols: list[str] = ()) -> DataFrame:
    """Lines of current orders whose variant is in ``variants`` and whose
    product is in ``products``; adds ``product_id`` and ``product_cols``.

    Variants are joined to their products first (catalog with catalog), so the
    lines meet the catalog in a single join. A small catalog is broadcast by Spark
    (subject to its size threshold), and the line side is not shuffled on ``variant_id``.
    With a large one, the lines of each variant are dealt to several tasks, which
    all get the variant, so that a best-selling one doesn't fill a single task. Only the
    catalog is held in memory there; the lines pass by unsorted.
    """
    cur = lines_of_orders(lines, orders, order_cols)
    catalog = sellable_variants(variants, products, product_cols)
    if variants.count() <= BROADCAST_VARIANTS:
        return cur.join(catalog, "variant_id", "inner")
    tasks, keys = tasks_for(lines), ["variant_id", "_slice"]
    sliced = cur.withColumn("_slice", F.pmod(F.xxhash64("order_id"), F.lit(VARIANT_SLICES)).cast("int"))
    copies = catalog.withColumn("_slice", F.explode(F.sequence(F.lit(0), F.lit(VARIANT_SLICES - 1))))
    return (sliced.repartition(tasks, *keys)
            .join(copies.repartition(tasks, *keys).hint("shuffle_hash"), keys, "inner").drop("_slice"))


def sellable_variants(variants: DataFrame, products: DataFrame, product_cols=()) -> DataFrame:
    """Variants whose product exists, with ``product_id`` and ``product_cols``."""
    var = variants.select("variant_id", "product_id").where(F.col("product_id").isNotNull())
    return var.join(products.select("product_id", *product_cols), "product_id", "inner")
