"""Customers across channels: online orders and store purchases together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM
from ..operators.asof import merged_asof_lookup
from ..operators.current import counted_lines, current_orders
from ..session import new_run_folder
from ..sources.tables import Feeds
from .common_sql import COUNTED_LINES_CTE, CURRENT_ORDERS_CTE
from .warehouse import write_table


def profiles_of(feeds: Feeds) -> DataFrame:
    """Activity, spend and favourite category of each shopper.

    Orders and purchases are stacked and summed in one aggregation, and purchases are
    counted by customer and category before a favourite is picked, so a customer
    with very many orders is combined before anything is shuffled by customer.
    """
    orders = current_orders(feeds.order_headers)
    store = feeds.store_purchases
    activity = (orders.select("customer_id", F.lit(1).alias("online"), "amount", F.col("order_date").alias("day"))
                .unionByName(store.select("customer_id", F.lit(0).alias("online"), F.col("bought_on").alias("day")), allowMissingColumns=True)
                .groupBy("customer_id").agg(
                    F.sum("online").alias("online_orders"), F.sum("amount").alias("online_spend"),
                    F.sum(1 - F.col("online")).alias("store_items"), F.min("day").alias("first_active"), F.max("day").alias("last_active")))
    lines = counted_lines(feeds.order_lines, orders, feeds.variants, feeds.products, ["customer_id"], ["product_category"])
    bought = store.join(feeds.products.select("product_id", "product_category"), "product_id")
    counts = (lines.select("customer_id", "product_category").unionByName(bought.select("customer_id", "product_category"))
              .where(F.col("product_category").isNotNull())
              .groupBy("customer_id", "product_category").agg(F.count(F.lit(1)).alias("n")))
    favourites = counts.groupBy("customer_id").agg(
        F.min(F.struct(-F.col("n"), "product_category"))["product_category"].alias("favourite_category"))
    none = F.lit(0).cast("bigint")
    return (feeds.shoppers.select("customer_id").join(activity, "customer_id", "left").join(favourites, "customer_id", "left")
            .select("customer_id", F.coalesce("online_orders", none).alias("online_orders"),
                    F.coalesce("online_spend", none).cast(MONEY_SUM).alias("online_spend"),
                    F.coalesce("store_items", none).alias("store_items"), "first_active", "last_active", "favourite_category"))


def customer_profiles(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write one profile for each shopper, also for those who never bought anything."""
    folder = target or new_run_folder(spark, "customer_profiles")
    return write_table(profiles_of(Feeds(spark, base_dir)), f"{folder}/customer_profile")


CUSTOMER_PROFILES_SQL = "WITH " + COUNTED_LINES_CTE + """,
purchases AS (
    SELECT customer_id, product_category FROM counted_lines
    UNION ALL
    SELECT s.customer_id, p.product_category FROM store_purchases s JOIN products p ON p.product_id = s.product_id
),
favourites AS (
    SELECT customer_id, product_category
    FROM (SELECT customer_id, product_category, count(*) AS n FROM purchases WHERE product_category IS NOT NULL GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, product_category) = 1
),
online AS (
    SELECT customer_id, count(*) AS n, sum(amount) AS spend, min(order_date) AS a, max(order_date) AS b
    FROM current_orders GROUP BY customer_id
),
store AS (
    SELECT customer_id, count(*) AS n, min(bought_on) AS a, max(bought_on) AS b FROM store_purchases GROUP BY customer_id
)
SELECT c.customer_id, coalesce(o.n, 0) AS online_orders, CAST(coalesce(o.spend, 0) AS DECIMAL(38,2)) AS online_spend,
       coalesce(s.n, 0) AS store_items, least(o.a, s.a) AS first_active, greatest(o.b, s.b) AS last_active,
       f.product_category AS favourite_category
FROM shoppers c LEFT JOIN online o ON o.customer_id = c.customer_id
LEFT JOIN store s ON s.customer_id = c.customer_id LEFT JOIN favourites f ON f.customer_id = c.customer_id
"""


def store_purchases_after_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store purchase with the customer's last online order up to that day, to see
    which orders bring people into stores. Of several orders on one day the one with the greatest
    id counts. Purchases without such an order, or without a card, have NULLs there."""
    feeds = Feeds(spark, base_dir)
    orders = current_orders(feeds.order_headers).select("customer_id", "order_id", "order_date")
    bought = feeds.store_purchases.select("purchase_id", "customer_id", "product_id", "bought_on")
    matched = merged_asof_lookup(bought, orders, "customer_id", "bought_on", "order_date", "order_id", ["order_id", "order_date"])
    return matched.withColumn("days_since_order", F.datediff("bought_on", "order_date"))


STORE_PURCHASES_AFTER_ORDERS_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
days AS (SELECT customer_id, order_date, max(order_id) AS order_id FROM current_orders GROUP BY ALL)
SELECT s.purchase_id, s.customer_id, s.product_id, s.bought_on, d.order_id, d.order_date,
       CAST(s.bought_on - d.order_date AS INTEGER) AS days_since_order
FROM store_purchases s ASOF LEFT JOIN days d ON s.customer_id = d.customer_id AND s.bought_on >= d.order_date
"""
