"""Customer, order and product analytics over the current order feed.

All jobs start from the current version of each order and, where lines are
involved, from the counted lines (lines of current orders whose variant and
product exist). Aggregations run before joins to the customer table, and
per-customer sequences avoid windows that would gather a heavy customer's
orders into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM, line_amount
from ..operators.asof import asof_lookup
from ..operators.baskets import product_pairs
from ..operators.current import counted_lines, current_orders, lines_of_orders
from ..operators.sequence import running_totals
from ..session import tasks_for
from ..sources.tables import Feeds
from .common_sql import COUNTED_LINES_CTE, CURRENT_ORDERS_CTE, DISTINCT_LINES_CTE


def _of_known_customers(feeds: Feeds, per_customer: DataFrame) -> DataFrame:
    """Drop unknown customers from rows that are aggregated already, so that a customer
    with very many orders brings only a few rows to the join."""
    return per_customer.join(feeds.shoppers.select("customer_id"), "customer_id", "left_semi")


def _counted(feeds: Feeds, order_cols, product_cols=("product_category",)) -> DataFrame:
    orders = current_orders(feeds.order_headers)
    return counted_lines(feeds.order_lines, orders, feeds.variants, feeds.products,
                         list(order_cols), list(product_cols))


def customer_recency_frequency_spend(spark: SparkSession, base_dir: str,
                                     as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Recency (days since last order), frequency (orders) and monetary value
    (sum of amounts) per known customer, over current orders before ``as_of``."""
    feeds = Feeds(spark, base_dir)
    orders = current_orders(feeds.order_headers).where(F.col("order_date") < F.lit(as_of))
    per = orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY_SUM).alias("monetary"))
    return _of_known_customers(feeds, per).select("customer_id", "first_order_date", "last_order_date",
                      F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
                      "frequency", "monetary")


CUSTOMER_RECENCY_FREQUENCY_SPEND_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT o.customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(DATE '2025-07-01' - max(order_date) AS INTEGER) AS recency_days,
       count(*) AS frequency, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS monetary
FROM current_orders o JOIN shoppers s ON s.customer_id = o.customer_id
WHERE order_date < DATE '2025-07-01'
GROUP BY o.customer_id
"""


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each first-order-month cohort that orders again N months later."""
    feeds = Feeds(spark, base_dir)
    active = _of_known_customers(feeds, current_orders(feeds.order_headers).select(
        "customer_id", F.trunc("order_date", "month").alias("month")).distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = F.months_between("month", "cohort_month").cast("int")
    counts = (active.join(cohorts, "customer_id")
              .groupBy("cohort_month", months_since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).cast("double").alias("retention"))


CUSTOMER_COHORT_RETENTION_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
active AS (
    SELECT DISTINCT o.customer_id, date_trunc('month', order_date)::DATE AS month
    FROM current_orders o JOIN shoppers s ON s.customer_id = o.customer_id
),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM active a JOIN cohorts c ON c.customer_id = a.customer_id
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since
"""


def order_gap_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and longest gap in days between consecutive orders per customer.

    Gaps telescope: their sum is last date minus first date, so the mean needs
    only aggregates. The longest gap is found between consecutive *distinct*
    order dates, whose number per customer is bounded by the calendar, so the
    window never holds more than a few hundred rows however many orders a
    customer places.
    """
    orders = current_orders(Feeds(spark, base_dir).order_headers).where(F.col("customer_id").isNotNull())
    stats = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"))
    days = orders.select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = (days.select("customer_id", F.datediff("order_date", F.lag("order_date").over(w)).alias("_gap"))
            .groupBy("customer_id").agg(F.max("_gap").alias("_max_gap")))
    return stats.where(F.col("orders") >= 2).join(gaps, "customer_id").select(
        "customer_id", "orders",
        (F.datediff("_last", "_first") / (F.col("orders") - 1)).cast("double").alias("avg_gap_days"),
        F.coalesce(F.col("_max_gap"), F.lit(0)).cast("int").alias("max_gap_days"))


ORDER_GAP_DAYS_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
seq AS (
    SELECT customer_id, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_ts, order_id) AS gap
    FROM current_orders WHERE customer_id IS NOT NULL
)
SELECT customer_id, count(*) AS orders, CAST(avg(gap) AS DOUBLE) AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM seq GROUP BY customer_id HAVING count(*) >= 2
"""


def running_customer_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every current order with its position in the customer's sequence and the
    customer's cumulative spend up to and including it."""
    orders = current_orders(Feeds(spark, base_dir).order_headers).where(F.col("customer_id").isNotNull())
    seq = running_totals(orders.select("customer_id", "order_id", "order_ts", "amount"),
                         "customer_id", "order_ts", "order_id", "amount", "order_seq", "running_total")
    return seq.select("customer_id", "order_id", "order_ts", "amount", "order_seq",
                      F.col("running_total").cast(MONEY_SUM).alias("running_total"))


RUNNING_CUSTOMER_SPEND_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT customer_id, order_id, order_ts, amount,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(sum(coalesce(amount, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS running_total
FROM current_orders WHERE customer_id IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_id)
"""


def order_amount_outliers(spark: SparkSession, base_dir: str, min_orders: int = 5,
                          sigmas: float = 3.0) -> DataFrame:
    """Orders above their customer's mean plus ``sigmas`` population standard
    deviations (customers with at least ``min_orders`` priced orders)."""
    orders = (current_orders(Feeds(spark, base_dir).order_headers)
              .where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull()))
    amount = F.col("amount").cast("double")
    stats = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg(amount).alias("mean_amount"),
        F.stddev_pop(amount).alias("stddev_amount")).where(F.col("_n") >= min_orders)
    return (orders.join(stats, "customer_id")
            .where(amount > F.col("mean_amount") + F.lit(sigmas) * F.col("stddev_amount"))
            .select("customer_id", "order_id", "amount", "mean_amount", "stddev_amount"))


ORDER_AMOUNT_OUTLIERS_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
s AS (
    SELECT customer_id, avg(CAST(amount AS DOUBLE)) AS mean_amount,
           stddev_pop(CAST(amount AS DOUBLE)) AS stddev_amount
    FROM current_orders WHERE customer_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY customer_id HAVING count(*) >= 5
)
SELECT o.customer_id, o.order_id, o.amount, s.mean_amount, s.stddev_amount
FROM current_orders o JOIN s ON s.customer_id = o.customer_id
WHERE o.amount IS NOT NULL AND CAST(o.amount AS DOUBLE) > s.mean_amount + 3 * s.stddev_amount
"""


def order_hour_weekday_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and revenue by weekday (1 = Monday) and hour of the order time."""
    orders = current_orders(Feeds(spark, base_dir).order_headers)
    return orders.groupBy((F.weekday("order_ts") + 1).cast("int").alias("weekday"),
                          F.hour("order_ts").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast(MONEY_SUM).alias("revenue"))


ORDER_HOUR_WEEKDAY_COUNTS_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT CAST(isodow(order_ts) AS INTEGER) AS weekday, CAST(hour(order_ts) AS INTEGER) AS hour,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM current_orders GROUP BY ALL
"""


def monthly_active_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct ordering customers and current orders per calendar month.
    Distinct customers are counted in two aggregation steps (per month and
    customer, then per month) instead of a single distinct aggregate."""
    orders = current_orders(Feeds(spark, base_dir).order_headers)
    per = orders.groupBy(F.trunc("order_date", "month").alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("_orders"))
    return per.groupBy("month").agg(F.count("customer_id").alias("active_customers"),
                                    F.sum("_orders").cast("bigint").alias("orders"))


MONTHLY_ACTIVE_CUSTOMERS_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT date_trunc('month', order_date)::DATE AS month, count(DISTINCT customer_id) AS active_customers,
       count(*) AS orders
FROM current_orders GROUP BY 1
"""


def daily_revenue_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily revenue over every calendar day between the first and last order,
    with the trailing seven-day mean. The calendar has one row per day, so the
    ordered window over it stays small whatever the order volume."""
    orders = current_orders(Feeds(spark, base_dir).order_headers)
    daily = orders.groupBy(F.col("order_date").alias("day")).agg(F.sum("amount").alias("_rev"))
    bounds = daily.agg(F.min("day").alias("_lo"), F.max("day").alias("_hi"))
    calendar = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    filled = calendar.join(daily, "day", "left").select(
        "day", F.coalesce(F.col("_rev"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.select("day", "revenue", F.avg(F.col("revenue").cast("double")).over(w).alias("avg_7d"))


DAILY_REVENUE_MOVING_AVERAGE_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
daily AS (SELECT order_date AS day, sum(amount) AS rev FROM current_orders GROUP BY 1),
cal AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily
),
filled AS (
    SELECT c.day, CAST(coalesce(d.rev, 0) AS DECIMAL(38,2)) AS revenue
    FROM cal c LEFT JOIN daily d ON d.day = c.day
)
SELECT day, revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
"""


def late_arriving_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late order records arrive, per month of order time."""
    records = Feeds(spark, base_dir).order_headers.dropDuplicates(["order_id", "ingested_at"])
    delay_us = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("ingested_at"))
    per = records.groupBy(F.trunc(F.to_date("order_ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay_us > F.lit(24 * 3600 * 10**6)).alias("late_records"),
        F.max(delay_us).alias("_max_us"))
    return per.select("month", "records", "late_records",
                      (F.col("late_records") / F.col("records")).cast("double").alias("late_share"),
                      (F.col("_max_us") / F.lit(3600.0 * 10**6)).alias("max_delay_hours"))


LATE_ARRIVING_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_headers),
d AS (SELECT order_ts, date_diff('microsecond', order_ts, ingested_at) AS us FROM r)
SELECT date_trunc('month', order_ts)::DATE AS month, count(*) AS records,
       count(*) FILTER (WHERE us > 86400000000) AS late_records,
       count(*) FILTER (WHERE us > 86400000000) / count(*) AS late_share,
       max(us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1
"""


def basket_product_pairs(spark: SparkSession, base_dir: str, min_orders: int = 5) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` current orders."""
    feeds = Feeds(spark, base_dir)
    return product_pairs(_counted(feeds, [], ()), min_orders, tasks_for(feeds.order_lines))


BASKET_PRODUCT_PAIRS_SQL = "WITH " + COUNTED_LINES_CTE + """,
b AS (SELECT DISTINCT order_id, product_id FROM counted_lines)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def line_price_vs_list_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: what customers paid against the list price in effect on
    the order date, over counted lines with a quantity and a list price."""
    feeds = Feeds(spark, base_dir)
    lines = _counted(feeds, ["order_date"], ()).where(F.col("quantity").isNotNull())
    priced = asof_lookup(lines, feeds.price_history.select("variant_id", "start_date", "price_id", "price"),
                         by="variant_id", left_time="order_date", right_time="start_date",
                         tiebreak="price_id", payload=["price"], prefix="list_")
    matched = priced.where(F.col("list_price").isNotNull())
    per = matched.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("matched_lines"),
        F.sum(line_amount()).cast(MONEY_SUM).alias("charged"),
        F.sum(line_amount("quantity", "list_price")).cast(MONEY_SUM).alias("listed"))
    return per.select("product_id", "matched_lines", "charged", "listed",
                      F.when(F.col("listed") != 0, F.lit(1.0) - F.col("charged").cast("double")
                             / F.col("listed").cast("double")).alias("discount_share"))


LINE_PRICE_VS_LIST_PRICE_SQL = "WITH " + COUNTED_LINES_CTE + """,
m AS (
    SELECT c.order_item_id, c.product_id, c.quantity, c.price, ph.price AS list_price,
           row_number() OVER (PARTITION BY c.order_item_id ORDER BY ph.start_date DESC, ph.price_id DESC) AS rn
    FROM counted_lines c JOIN price_history ph
      ON ph.variant_id = c.variant_id AND ph.start_date <= c.order_date
    WHERE c.quantity IS NOT NULL
)
SELECT product_id, count(*) AS matched_lines,
       CAST(sum(quantity * price) AS DECIMAL(38,2)) AS charged,
       CAST(sum(quantity * list_price) AS DECIMAL(38,2)) AS listed,
       CASE WHEN sum(quantity * list_price) <> 0
            THEN 1.0 - CAST(sum(quantity * price) AS DOUBLE) / CAST(sum(quantity * list_price) AS DOUBLE) END
            AS discount_share
FROM m WHERE rn = 1 AND list_price IS NOT NULL GROUP BY product_id
"""


def price_change_sales_effect(spark: SparkSession, base_dir: str, days: int = 28) -> DataFrame:
    """Units of a variant sold in the ``days`` before and after each change of its list price.

    Lines are added up by variant and day before they meet the price changes, so a
    best-selling variant brings at most one row for each day.
    """
    feeds = Feeds(spark, base_dir)
    periods = feeds.price_history.groupBy("variant_id", "start_date").agg(
        F.max("price_id").alias("price_id"), F.max_by("price", "price_id").alias("price"))
    before = Window.partitionBy("variant_id").orderBy("start_date")
    changes = periods.withColumn("previous_price", F.lag("price").over(before)).where("price <> previous_price")
    orders = current_orders(feeds.order_headers).select("order_id", "order_date")
    daily = (lines_of_orders(feeds.order_lines.select("order_item_id", "order_id", "variant_id", "quantity"), orders, ["order_date"])
             .groupBy("variant_id", "order_date").agg(F.sum("quantity").alias("units")))
    units = lambda when: F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0)).cast("bigint")
    return (changes.join(daily.withColumnRenamed("variant_id", "sold_variant"),
                         (F.col("variant_id") == F.col("sold_variant"))
                         & F.col("order_date").between(F.date_sub("start_date", days), F.date_add("start_date", days - 1)), "left")
            .groupBy("price_id", "variant_id", "start_date", "previous_price", "price")
            .agg(units(F.col("order_date") < F.col("start_date")).alias("units_before"),
                 units(F.col("order_date") >= F.col("start_date")).alias("units_after")))


PRICE_CHANGE_SALES_EFFECT_SQL = "WITH " + CURRENT_ORDERS_CTE + "," + DISTINCT_LINES_CTE + """,
sold AS (
    SELECT l.variant_id, l.quantity, o.order_date
    FROM distinct_lines l JOIN current_orders o ON o.order_id = l.order_id
),
changes AS (
    SELECT *, lag(price) OVER (PARTITION BY variant_id ORDER BY start_date) AS previous_price
    FROM (SELECT * FROM price_history
          QUALIFY row_number() OVER (PARTITION BY variant_id, start_date ORDER BY price_id DESC) = 1)
    QUALIFY price <> previous_price
)
SELECT price_id, variant_id, start_date, previous_price, price,
       coalesce((SELECT sum(quantity) FROM sold s WHERE s.variant_id = c.variant_id
                 AND s.order_date >= c.start_date - 28 AND s.order_date < c.start_date), 0) AS units_before,
       coalesce((SELECT sum(quantity) FROM sold s WHERE s.variant_id = c.variant_id
                 AND s.order_date >= c.start_date AND s.order_date < c.start_date + 28), 0) AS units_after
FROM changes c
"""


def customer_year_over_year_spend(spark: SparkSession, base_dir: str, year: int = 2025) -> DataFrame:
    """Each known customer with orders in ``year`` or the year before: both
    years' spend, the change and the relative change."""
    feeds = Feeds(spark, base_dir)
    y = F.year("order_date")
    orders = current_orders(feeds.order_headers).where(y.isin(year - 1, year))
    per = orders.groupBy("customer_id").agg(
        F.coalesce(F.sum(F.when(y == year - 1, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("spend_prev"),
        F.coalesce(F.sum(F.when(y == year, F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias("spend_cur"))
    change = (F.col("spend_cur") - F.col("spend_prev")).cast(MONEY_SUM)
    return _of_known_customers(feeds, per).select(
        "customer_id", F.col("spend_prev").alias(f"spend_{year - 1}"), F.col("spend_cur").alias(f"spend_{year}"),
        change.alias("change"),
        F.when(F.col("spend_prev") != 0, change.cast("double") / F.col("spend_prev").cast("double"))
        .alias("pct_change"))


CUSTOMER_YEAR_OVER_YEAR_SPEND_SQL = "WITH " + CURRENT_ORDERS_CTE + """,
p AS (
    SELECT o.customer_id,
           CAST(coalesce(sum(amount) FILTER (WHERE year(order_date) = 2024), 0) AS DECIMAL(38,2)) AS spend_2024,
           CAST(coalesce(sum(amount) FILTER (WHERE year(order_date) = 2025), 0) AS DECIMAL(38,2)) AS spend_2025
    FROM current_orders o JOIN shoppers s ON s.customer_id = o.customer_id
    WHERE year(order_date) IN (2024, 2025) GROUP BY o.customer_id
)
SELECT customer_id, spend_2024, spend_2025, CAST(spend_2025 - spend_2024 AS DECIMAL(38,2)) AS change,
       CASE WHEN spend_2024 <> 0 THEN CAST(spend_2025 - spend_2024 AS DOUBLE) / CAST(spend_2024 AS DOUBLE) END
       AS pct_change
FROM p
"""


def monthly_revenue_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, units and distinct orders per calendar month and category.
    Distinct orders are counted in two aggregation steps."""
    feeds = Feeds(spark, base_dir)
    lines = _counted(feeds, ["order_date"])
    per_order = lines.groupBy(F.trunc("order_date", "month").alias("month"), "product_category", "order_id").agg(
        F.sum(line_amount()).alias("_rev"), F.sum("quantity").alias("_units"))
    return per_order.groupBy("month", "product_category").agg(
        F.sum("_rev").cast(MONEY_SUM).alias("revenue"), F.sum("_units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders"))


MONTHLY_REVENUE_BY_CATEGORY_SQL = "WITH " + COUNTED_LINES_CTE + """
SELECT date_trunc('month', order_date)::DATE AS month, product_category,
       CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT order_id) AS orders
FROM counted_lines GROUP BY 1, 2
"""


def category_revenue_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per (category, product), per category and in total, tagged by
    level 2, 1 and 0; a NULL category stays a real group."""
    feeds = Feeds(spark, base_dir)
    lines = _counted(feeds, [])
    per_product = lines.groupBy("product_category", "product_id").agg(F.sum(line_amount()).alias("_rev"))
    rolled = per_product.rollup("product_category", "product_id").agg(
        F.sum("_rev").cast(MONEY_SUM).alias("revenue"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "product_category", "product_id", "revenue")


CATEGORY_REVENUE_ROLLUP_SQL = "WITH " + COUNTED_LINES_CTE + """
SELECT CAST(CASE grouping(product_category, product_id) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       product_category, product_id, CAST(sum(quantity * price) AS DECIMAL(38,2)) AS revenue
FROM counted_lines GROUP BY ROLLUP (product_category, product_id)
"""


def yearly_category_revenue_pivot(spark: SparkSession, base_dir: str,
                                  years: tuple[int, ...] = (2023, 2024, 2025)) -> DataFrame:
    """Revenue per category with one column per order year (pivot on listed
    years, so no extra pass is needed to discover them)."""
    feeds = Feeds(spark, base_dir)
    lines = _counted(feeds, ["order_date"])
    pivot = (lines.withColumn("_year", F.year("order_date"))
             .groupBy("product_category").pivot("_year", list(years))
             .agg(F.sum(line_amount())))
    return pivot.select("product_category", *[
        F.col(str(y)).cast(MONEY_SUM).alias(f"revenue_{y}") for y in years])


YEARLY_CATEGORY_REVENUE_PIVOT_SQL = "WITH " + COUNTED_LINES_CTE + """
SELECT product_category,
       CAST(sum(quantity * price) FILTER (WHERE year(order_date) = 2023) AS DECIMAL(38,2)) AS revenue_2023,
       CAST(sum(quantity * price) FILTER (WHERE year(order_date) = 2024) AS DECIMAL(38,2)) AS revenue_2024,
       CAST(sum(quantity * price) FILTER (WHERE year(order_date) = 2025) AS DECIMAL(38,2)) AS revenue_2025
FROM counted_lines GROUP BY product_category
"""


def top_products_per_category(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of each (non-NULL) category."""
    feeds = Feeds(spark, base_dir)
    lines = _counted(feeds, [])
    per = (lines.groupBy("product_category", "product_id").agg(F.sum(line_amount()).alias("revenue"))
           .where(F.col("revenue").isNotNull() & F.col("product_category").isNotNull()))
    w = Window.partitionBy("product_category").orderBy(F.col("revenue").desc(), F.col("product_id"))
    ranked = per.withColumn("product_rank", F.row_number().over(w)).where(F.col("product_rank") <= k)
    return ranked.select("product_category", F.col("product_rank").cast("int"), "product_id",
                         F.col("revenue").cast(MONEY_SUM).alias("revenue"))


TOP_PRODUCTS_PER_CATEGORY_SQL = "WITH " + COUNTED_LINES_CTE + """,
p AS (
    SELECT product_category, product_id, sum(quantity * price) AS revenue FROM counted_lines
    WHERE product_category IS NOT NULL GROUP BY 1, 2 HAVING sum(quantity * price) IS NOT NULL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id) AS rk FROM p
)
SELECT product_category, CAST(rk AS INTEGER) AS product_rank, product_id,
       CAST(revenue AS DECIMAL(38,2)) AS revenue
FROM r WHERE rk <= 3
"""


def product_units_rank_in_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense rank of units sold within each category (NULL category is its own)."""
    feeds = Feeds(spark, base_dir)
    lines = _counted(feeds, []).where(F.col("quantity").isNotNull())
    per = lines.groupBy("product_id", "product_category").agg(F.sum("quantity").cast("bigint").alias("units"))
    w = Window.partitionBy("product_category").orderBy(F.col("units").desc())
    return per.select("product_id", "product_category", "units",
                      F.dense_rank().over(w).cast("int").alias("units_rank"))


PRODUCT_UNITS_RANK_IN_CATEGORY_SQL = "WITH " + COUNTED_LINES_CTE + """,
p AS (
    SELECT product_id, product_category, CAST(sum(quantity) AS BIGINT) AS units FROM counted_lines
    WHERE quantity IS NOT NULL GROUP BY 1, 2
)
SELECT product_id, product_category, units,
       CAST(dense_rank() OVER (PARTITION BY product_category ORDER BY units DESC) AS INTEGER) AS units_rank
FROM p
"""
