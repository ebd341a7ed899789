"""Approximate answers from mergeable sketches.

HyperLogLog++ (distinct counts) and Greenwald-Khanna (quantiles) sketches
are built per task and merged where groups are few, so a dominant group costs one small
sketch per task instead of shuffling its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.current import counted_lines, current_orders, distinct_lines
from ..session import tasks_for
from ..sources.tables import Feeds


def approx_distinct_customers_per_product(spark: SparkSession, base_dir: str,
                                          relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct customers who bought each product.

    A sketch this precise takes 13 KB, so a task must not hold those of a large part of the
    catalog. Repeated purchases are dropped first; then each product's customers meet in one of
    many tasks, which leaves the estimate as it is.
    """
    feeds = Feeds(spark, base_dir)
    lines = counted_lines(feeds.order_lines, current_orders(feeds.order_headers), feeds.variants,
                          feeds.products, ["customer_id"])
    tasks = tasks_for(feeds.order_lines)
    bought = lines.select("product_id", "customer_id").repartition(tasks, "product_id", "customer_id").distinct()
    return bought.repartition(tasks, "product_id").groupBy("product_id").agg(
        F.approx_count_distinct("customer_id", relative_error).cast("bigint").alias("approx_customers"))


def approx_order_amount_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile order amount per month; every value is
    an actual amount whose rank is within n / ``accuracy`` of the exact rank."""
    orders = current_orders(Feeds(spark, base_dir).order_headers).where(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = orders.groupBy(F.trunc("order_date", "month").alias("month")).agg(q.alias("_q"))
    return per.select("month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def approx_top_variants_by_lines(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Variants on at least ``share`` of all lines (with a known variant), with
    their line counts. Per-variant counts combine map-side, and the total comes
    from a window over the per-variant counts, whose size is bounded by the
    catalog, so the counts reported are exact."""
    lines = distinct_lines(Feeds(spark, base_dir).order_lines.select("order_item_id", "variant_id"))
    per = (lines.where(F.col("variant_id").isNotNull()).groupBy("variant_id")
           .agg(F.count(F.lit(1)).alias("approx_lines")))
    total = F.sum("approx_lines").over(Window.partitionBy())
    return (per.withColumn("_total", total).where(F.col("approx_lines") >= F.lit(share) * F.col("_total"))
            .select("variant_id", "approx_lines"))
