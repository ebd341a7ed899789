"""Tasks that sort or de-duplicate order lines get a fixed number of rows, however large the table is."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.operators import current
from ledgerline.operators.allocation import allocate_in_rounds
from ledgerline.operators.baskets import product_pairs
from ledgerline.plans import graphs, sketches, warehouse
from ledgerline.sources.tables import Feeds
from tests.test_plans import _plan


@pytest.fixture
def feed(spark):
    """Made-up orders of five lines each, most of them of one variant, with each line twice."""
    n = 400
    orders = spark.range(n).select(F.col("id").alias("order_id"), F.lit(dt.date(2024, 1, 1)).alias("order_date"))
    lines = spark.range(5 * n).select(
        F.col("id").alias("order_item_id"), F.floor(F.col("id") / 5).alias("order_id"),
        F.when(F.col("id") % 5 < 3, 0).otherwise(F.col("id") % 7).cast("long").alias("variant_id"), F.lit(Decimal(1)).alias("price"))
    variants = spark.range(6).select(F.col("id").alias("variant_id"), (F.col("id") % 4).alias("product_id"))
    return lines.unionByName(lines), orders, variants, spark.range(4).select(F.col("id").alias("product_id"))


def test_more_lines_are_dealt_to_more_tasks(spark, feed, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    lines, orders, *_ = feed
    spread = current.lines_of_orders(lines, orders, ["order_date"])
    assert spread.count() == 2000
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 20 and max(sizes) <= 200


def test_more_sales_are_numbered_by_more_tasks(spark, feed, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    lines, orders, variants, _ = feed
    prices = spark.range(6).select(F.col("id").alias("variant_id"), F.lit(dt.date(2023, 1, 1)).alias("start_date"), F.col("id").alias("price_id"))
    asked = []
    number = warehouse.number_rows
    monkeypatch.setattr(warehouse, "number_rows", lambda *args, **more: asked.append(more.get("partitions")) or number(*args, **more))
    sales = warehouse.sales_fact(orders.withColumn("customer_id", F.lit(1)), lines.withColumn("quantity", F.lit(1)), variants, prices)
    assert asked == [40]
    assert sorted(r.sale_id for r in sales.collect()) == list(range(1, 2001))


def test_a_large_catalog_gives_the_same_lines(spark, feed, monkeypatch):
    lines, orders, variants, products = feed
    repeated = variants.unionByName(variants.where("variant_id = 1"))
    counted = lambda: sorted(map(tuple, current.counted_lines(lines, orders, repeated, products, ["order_date"]).collect()))
    small = counted()
    monkeypatch.setattr(current, "BROADCAST_VARIANTS", 3)
    assert counted() == small and len(small) > 1500


def test_each_product_has_one_sketch(spark, sf001):
    estimates = sketches.approx_distinct_customers_per_product(spark, sf001)
    assert re.search(r"hashpartitioning\(product_id#\d+L, \d+\), REPARTITION_BY_NUM", _plan(estimates))
    feeds = Feeds(spark, sf001)
    lines = current.counted_lines(feeds.order_lines, current.current_orders(feeds.order_headers), feeds.variants,
                                  feeds.products, ["customer_id"])
    merged = lines.groupBy("product_id").agg(F.approx_count_distinct("customer_id", 0.01))
    assert sorted(map(tuple, estimates.collect())) == sorted(map(tuple, merged.collect()))


def test_more_orders_are_filled_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    budgets = spark.range(4000).select(F.col("id").alias("order_id"), F.lit(Decimal("25.00")).alias("budget"))
    largest = []

    def draw(candidates):
        largest.append(candidates.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0])
        return candidates.withColumn("quantity", F.lit(1)).withColumn("price", F.lit(Decimal("10.00")))
    assert allocate_in_rounds(budgets, draw).count() == 12000
    assert len(largest) == 2 and max(largest) <= 250


def test_baskets_pass_unsorted_and_pairs_are_counted_once(spark, feed, sf001):
    lines = feed[0].select("order_id", F.col("variant_id").alias("product_id"))
    assert "ShuffledHashJoin LeftSemi" in _plan(product_pairs(lines, 3, 4))
    assert "parquet" not in _plan(graphs.co_purchase_edges(spark, sf001)).lower()
