"""The four customer and product reports.

* top customers by average order amount over a trailing period,
* customers whose spend this calendar year is below last year's,
* all-time spend per customer and product category,
* best-selling products split by variant name.

Each report aggregates the large feeds first and joins the small aggregate
to the customer or catalog table afterwards, so the big tables are shuffled
at most once, on the aggregation key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from ..functions.money import MONEY_SUM, line_amount, truncated_mean
from ..operators.current import counted_lines, current_orders, distinct_lines
from ..sources.tables import Feeds
from .common_sql import COUNTED_LINES_CTE, CURRENT_ORDERS_CTE, DISTINCT_LINES_CTE

DEFAULT_AS_OF = dt.datetime(2025, 6, 15, 12, 0, 0)


def top_customers_by_avg_order(spark: SparkSession, base_dir: str,
                               as_of: dt.datetime = DEFAULT_AS_OF, months: int = 6,
                               k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest mean order amount among current
    orders dated (as midnight) at or after ``as_of`` minus ``months`` calendar
    months. The mean is truncated at six decimals; ties go to the lower id."""
    feeds = Feeds(spark, base_dir)
    cutoff = wall_clock(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))
    orders = current_orders(feeds.order_headers)
    recent = orders.where(F.col("order_date").cast("timestamp_ntz") >= cutoff)
    per_customer = recent.groupBy("customer_id").agg(
        F.sum("amount").alias("_sum"), F.count("amount").alias("_n"))
    shoppers = feeds.shoppers.select("customer_id", "name", "email")
    ranked = per_customer.join(shoppers, "customer_id").select(
        "customer_id", "name", "email",
        truncated_mean("_sum", "_n").alias("avg_order_amount"))
    return ranked.orderBy(F.col("avg_order_amount").desc_nulls_last(),
                          F.col("customer_id").asc()).limit(k)


TOP_CUSTOMERS_BY_AVG_ORDER_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
per_customer AS (
    SELECT customer_id, sum(amount) AS s, count(amount) AS n
    FROM current_orders
    WHERE CAST(order_date AS TIMESTAMP) >= TIMESTAMP '2025-06-15 12:00:00' - INTERVAL 6 MONTH
    GROUP BY customer_id
)
SELECT sh.customer_id, sh.name, sh.email,
       CASE WHEN n > 0 THEN CAST(CAST((CAST(s * 100 AS HUGEINT) * 10000) // n AS DECIMAL(38,0))
                                 * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) END AS avg_order_amount
FROM per_customer pc JOIN shoppers sh ON sh.customer_id = pc.customer_id
ORDER BY avg_order_amount DESC NULLS LAST, sh.customer_id
LIMIT 5
"""


def declining_spend_customers(spark: SparkSession, base_dir: str,
                              as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customers with current orders in both the current and the previous
    calendar year (of ``as_of``) whose current-year total is strictly below
    the previous year's. Both totals are computed in one pass."""
    feeds = Feeds(spark, base_dir)
    this_year = as_of.year
    orders = current_orders(feeds.order_headers)
    year = F.year("order_date")
    both = orders.where(year.isin(this_year, this_year - 1)).groupBy("customer_id").agg(
        F.sum(F.when(year == this_year, F.col("amount"))).alias("current_year_value"),
        F.sum(F.when(year == this_year - 1, F.col("amount"))).alias("previous_year_value"),
        F.count_if(year == this_year).alias("_cur_orders"),
        F.count_if(year == this_year - 1).alias("_prev_orders"),
    )
    declining = both.where((F.col("_cur_orders") > 0) & (F.col("_prev_orders") > 0)
                           & (F.col("current_year_value") < F.col("previous_year_value")))
    shoppers = feeds.shoppers.select("customer_id", "name", "email")
    return declining.join(shoppers, "customer_id").select(
        "customer_id", "name", "email",
        F.col("current_year_value").cast(MONEY_SUM).alias("current_year_value"),
        F.col("previous_year_value").cast(MONEY_SUM).alias("previous_year_value"))


DECLINING_SPEND_CUSTOMERS_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
per_customer AS (
    SELECT customer_id,
           sum(amount) FILTER (WHERE year(order_date) = 2025) AS cur,
           sum(amount) FILTER (WHERE year(order_date) = 2024) AS prev,
           count(*) FILTER (WHERE year(order_date) = 2025) AS n_cur,
           count(*) FILTER (WHERE year(order_date) = 2024) AS n_prev
    FROM current_orders GROUP BY customer_id
)
SELECT sh.customer_id, sh.name, sh.email,
       CAST(cur AS DECIMAL(38,2)) AS current_year_value,
       CAST(prev AS DECIMAL(38,2)) AS previous_year_value
FROM per_customer pc JOIN shoppers sh ON sh.customer_id = pc.customer_id
WHERE n_cur > 0 AND n_prev > 0 AND cur < prev
"""


def customer_category_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """All-time spend per customer and exact product category, priced with
    what each line charged (quantity x price; NULL quantities add nothing)."""
    feeds = Feeds(spark, base_dir)
    orders = current_orders(feeds.order_headers)
    lines = counted_lines(feeds.order_lines, orders, feeds.variants, feeds.products,
                          ["customer_id"], ["product_category"])
    spend = lines.groupBy("customer_id", "product_category").agg(
        F.sum(line_amount()).cast(MONEY_SUM).alias("total_amount"))
    shoppers = feeds.shoppers.select("customer_id", "name", "email")
    return (spend.join(shoppers, "customer_id")
            .select("customer_id", "name", "email", "product_category", "total_amount")
            .orderBy("customer_id", "product_category"))


CUSTOMER_CATEGORY_SPEND_SQL = "WITH " + COUNTED_LINES_CTE + """
SELECT sh.customer_id, sh.name, sh.email, c.product_category,
       CAST(sum(c.quantity * c.price) AS DECIMAL(38,2)) AS total_amount
FROM counted_lines c JOIN shoppers sh ON sh.customer_id = c.customer_id
GROUP BY sh.customer_id, sh.name, sh.email, c.product_category
ORDER BY sh.customer_id, c.product_category
"""


def top_products_by_variant(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products with most units sold (ties to the lower id; NULL
    units last), split into one row per exact variant name. Lines count
    whether or not their order exists."""
    feeds = Feeds(spark, base_dir)
    lines = distinct_lines(feeds.order_lines.select("order_item_id", "variant_id", "quantity"))
    variants = feeds.variants.select("variant_id", "product_id", "variant_name")
    products = feeds.products.select("product_id", "product_name")
    catalog = variants.join(products.select("product_id"), "product_id")
    by_name = (lines.join(catalog, "variant_id")
               .groupBy("product_id", "variant_name")
               .agg(F.sum("quantity").alias("variant_quantity_sold")))
    totals = by_name.groupBy("product_id").agg(F.sum("variant_quantity_sold").alias("_units"))
    top = totals.orderBy(F.col("_units").desc_nulls_last(), F.col("product_id").asc()).limit(k)
    return (by_name.join(F.broadcast(top.select("product_id")), "product_id")
            .join(products, "product_id")
            .select("product_id", "product_name", "variant_name",
                    F.col("variant_quantity_sold").cast("bigint").alias("variant_quantity_sold"))
            .orderBy(F.col("product_id"), F.col("variant_quantity_sold").desc()))


TOP_PRODUCTS_BY_VARIANT_SQL = "WITH " + DISTINCT_LINES_CTE + """,
by_name AS (
    SELECT v.product_id, v.variant_name, sum(l.quantity) AS units
    FROM distinct_lines l
    JOIN variants v ON v.variant_id = l.variant_id
    JOIN products p ON p.product_id = v.product_id
    GROUP BY v.product_id, v.variant_name
),
top AS (
    SELECT product_id, sum(units) AS units FROM by_name GROUP BY product_id
    ORDER BY units DESC NULLS LAST, product_id LIMIT 5
)
SELECT b.product_id, p.product_name, b.variant_name, CAST(b.units AS BIGINT) AS variant_quantity_sold
FROM by_name b JOIN top t ON t.product_id = b.product_id
JOIN products p ON p.product_id = b.product_id
ORDER BY b.product_id, variant_quantity_sold DESC
"""
