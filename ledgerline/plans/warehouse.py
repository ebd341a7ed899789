"""Warehouse loads: the conformed order table, the sales fact, list-price
lookups, surrogate numbering and incremental refreshes.

The sales fact replaces a per-line loop of key lookups with set operations:
one join of lines to their current order, a broadcast-sized catalog join for
the product, an as-of lookup for the price period and a gap-free numbering.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import wall_clock
from ..functions.money import MONEY, MONEY_SUM, cents_half_even
from ..operators.asof import asof_lookup, next_lookup
from ..operators.current import current_orders, distinct_lines, lines_of_orders
from ..operators.numbering import number_rows
from ..operators.upsert import upsert_latest
from ..session import new_run_folder, tasks_for
from ..sources.catalog import point_tables, stored_table
from ..sources.tables import Feeds
from .common_sql import CURRENT_ORDERS_CTE, DISTINCT_LINES_CTE

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "total_amount", "ingested_at"]
SALES_COLUMNS = ["sale_id", "order_item_id", "order_id", "customer_id", "product_id",
                 "variant_id", "price_id", "quantity", "sale_date"]


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to a folder made for this run and read it back
    (with the known schema, so no footer scan is needed)."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def conform_orders(headers: DataFrame) -> DataFrame:
    """Typed warehouse order table: one current row per order_id."""
    cur = current_orders(headers)
    return cur.select("order_id", "customer_id", "order_date",
                      F.col("amount").cast(MONEY).alias("total_amount"), "ingested_at")


def conform_order_headers(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Reduce the raw order feed to the warehouse order table and write it."""
    folder = target or new_run_folder(spark, "conform_order_headers")
    feeds = Feeds(spark, base_dir)
    return write_table(conform_orders(feeds.order_headers), f"{folder}/order")


CONFORM_ORDER_HEADERS_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT order_id, customer_id, order_date, amount AS total_amount, ingested_at FROM current_orders
"""


def sales_fact(orders: DataFrame, lines: DataFrame, variants: DataFrame,
               price_history: DataFrame) -> DataFrame:
    """One row per distinct line of a current order with its order, customer,
    product, variant and the price period in effect on the sale date.

    ``orders`` needs order_id, customer_id and order_date. The price period is
    the variant's latest start on or before the sale date (ties to the greatest
    price_id; end dates and prices are ignored). sale_id numbers the rows by
    ascending order_item_id.
    """
    cur = orders.select("order_id", "customer_id", F.col("order_date").alias("sale_date"))
    sold = lines_of_orders(
        lines.select("order_item_id", "order_id", "variant_id", "quantity"), cur,
        ["customer_id", "sale_date"])
    numbered = number_rows(sold, ["order_item_id"], "sale_id", partitions=tasks_for(lines))
    return with_product_and_price(numbered, variants, price_history).select(*SALES_COLUMNS)


def with_product_and_price(sold: DataFrame, variants: DataFrame, price_history: DataFrame) -> DataFrame:
    """Sold lines with their product and the price period in effect on ``sale_date``."""
    with_product = sold.join(variants.select("variant_id", "product_id"), "variant_id", "left")
    return asof_lookup(with_product, price_history.select("variant_id", "start_date", "price_id"),
                       by="variant_id", left_time="sale_date", right_time="start_date",
                       tiebreak="price_id", payload=["price_id"])


def build_sales(feeds: Feeds) -> DataFrame:
    """The sales fact of the feeds as they are now."""
    return sales_fact(current_orders(feeds.order_headers), feeds.order_lines, feeds.variants, feeds.price_history)


def build_sales_fact(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Build the sales fact from the feeds and write the sales table."""
    folder = target or new_run_folder(spark, "build_sales_fact")
    return write_table(build_sales(Feeds(spark, base_dir)), f"{folder}/sales")


BUILD_SALES_FACT_SQL = "WITH " + CURRENT_ORDERS_CTE + "," + DISTINCT_LINES_CTE + """,
sold AS (
    SELECT l.order_item_id, l.order_id, o.customer_id, l.variant_id, l.quantity,
           o.order_date AS sale_date
    FROM distinct_lines l JOIN current_orders o ON o.order_id = l.order_id
),
matched AS (
    SELECT s.order_item_id, ph.price_id,
           row_number() OVER (PARTITION BY s.order_item_id
                              ORDER BY ph.start_date DESC, ph.price_id DESC) AS rn
    FROM sold s JOIN price_history ph
      ON ph.variant_id = s.variant_id AND ph.start_date <= s.sale_date
)
SELECT CAST(row_number() OVER (ORDER BY s.order_item_id) AS BIGINT) AS sale_id,
       s.order_item_id, s.order_id, s.customer_id, v.product_id, s.variant_id,
       m.price_id, s.quantity, s.sale_date
FROM sold s
LEFT JOIN variants v ON v.variant_id = s.variant_id
LEFT JOIN matched m ON m.order_item_id = s.order_item_id AND m.rn = 1
"""


def line_list_price_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct line of a current order with the list-price period in
    effect for its variant on the order date (its price may be NULL)."""
    feeds = Feeds(spark, base_dir)
    orders = current_orders(feeds.order_headers).select("order_id", "order_date")
    lines = lines_of_orders(feeds.order_lines.select("order_item_id", "order_id", "variant_id"),
                            orders, ["order_date"])
    priced = asof_lookup(lines, feeds.price_history.select("variant_id", "start_date", "price_id", "price"),
                         by="variant_id", left_time="order_date", right_time="start_date",
                         tiebreak="price_id", payload=["price_id", "price"])
    return priced.select("order_item_id", "variant_id", "order_date", "price_id",
                         F.col("price").alias("list_price"))


LINE_LIST_PRICE_ASOF_SQL = "WITH " + CURRENT_ORDERS_CTE + "," + DISTINCT_LINES_CTE + """,
sold AS (
    SELECT l.order_item_id, l.variant_id, o.order_date
    FROM distinct_lines l JOIN current_orders o ON o.order_id = l.order_id
),
matched AS (
    SELECT s.order_item_id, ph.price_id, ph.price,
           row_number() OVER (PARTITION BY s.order_item_id
                              ORDER BY ph.start_date DESC, ph.price_id DESC) AS rn
    FROM sold s JOIN price_history ph
      ON ph.variant_id = s.variant_id AND ph.start_date <= s.order_date
)
SELECT s.order_item_id, s.variant_id, s.order_date, m.price_id, m.price AS list_price
FROM sold s LEFT JOIN matched m ON m.order_item_id = s.order_item_id AND m.rn = 1
"""


def unpriced_sales_lines(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Set aside the sold lines for which no list price applies, with the reason and the
    variant's next price after the order, which could stand in."""
    folder = target or new_run_folder(spark, "unpriced_sales_lines")
    feeds = Feeds(spark, base_dir)
    unpriced = line_list_price_asof(spark, base_dir).where("list_price IS NULL")
    flag = lambda table, name: table.select("variant_id").distinct().withColumn(name, F.lit(True))
    known = (unpriced.join(flag(feeds.variants, "is_known"), "variant_id", "left")
             .join(flag(feeds.price_history, "has_prices"), "variant_id", "left"))
    reason = (F.when(F.col("variant_id").isNull(), "no_variant").when(F.col("is_known").isNull(), "unknown_variant")
              .when(F.col("has_prices").isNull(), "no_price_history").when(F.col("price_id").isNull(), "before_first_price")
              .otherwise("empty_price"))
    lines = known.select("order_item_id", "variant_id", "order_date", reason.alias("reason"))
    priced = feeds.price_history.where("price IS NOT NULL").select("variant_id", "start_date", "price_id", "price")
    with_next = next_lookup(lines, priced, by="variant_id", left_time="order_date", right_time="start_date", tiebreak="price_id",
                            payload=["price_id", "price"], prefix="next_")
    return write_table(with_next, f"{folder}/unpriced_sales_lines")


UNPRICED_SALES_LINES_SQL = f"""
WITH unpriced AS (SELECT * FROM ({LINE_LIST_PRICE_ASOF_SQL}) WHERE list_price IS NULL),
later AS (
    SELECT u.order_item_id, ph.price_id, ph.price,
           row_number() OVER (PARTITION BY u.order_item_id ORDER BY ph.start_date, ph.price_id DESC) AS rn
    FROM unpriced u JOIN price_history ph ON ph.variant_id = u.variant_id AND ph.start_date > u.order_date AND ph.price IS NOT NULL
)
SELECT u.order_item_id, u.variant_id, u.order_date,
       CASE WHEN u.variant_id IS NULL THEN 'no_variant'
            WHEN u.variant_id NOT IN (SELECT variant_id FROM variants) THEN 'unknown_variant'
            WHEN u.variant_id NOT IN (SELECT variant_id FROM price_history) THEN 'no_price_history'
            WHEN u.price_id IS NULL THEN 'before_first_price' ELSE 'empty_price' END AS reason,
       later.price_id AS next_price_id, later.price AS next_price
FROM unpriced u LEFT JOIN later ON later.order_item_id = u.order_item_id AND rn = 1
"""


def current_price_per_variant(spark: SparkSession, base_dir: str,
                              as_of: dt.date = dt.date(2025, 6, 30)) -> DataFrame:
    """The list-price period in effect for every variant on ``as_of``."""
    feeds = Feeds(spark, base_dir)
    variants = feeds.variants.select("variant_id").withColumn("_as_of", F.lit(as_of))
    priced = asof_lookup(variants, feeds.price_history.select("variant_id", "start_date", "price_id", "price"),
                         by="variant_id", left_time="_as_of", right_time="start_date",
                         tiebreak="price_id", payload=["price_id", "price", "start_date"])
    return priced.select("variant_id", "price_id", "price", "start_date")


CURRENT_PRICE_PER_VARIANT_SQL = """
WITH matched AS (
    SELECT v.variant_id, ph.price_id, ph.price, ph.start_date,
           row_number() OVER (PARTITION BY v.variant_id ORDER BY ph.start_date DESC, ph.price_id DESC) AS rn
    FROM variants v JOIN price_history ph
      ON ph.variant_id = v.variant_id AND ph.start_date <= DATE '2025-06-30'
)
SELECT v.variant_id, m.price_id, m.price, m.start_date
FROM variants v LEFT JOIN matched m ON m.variant_id = v.variant_id AND m.rn = 1
"""


def number_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free line numbers 1..N over distinct lines, by order_id then order_item_id."""
    feeds = Feeds(spark, base_dir)
    lines = distinct_lines(feeds.order_lines.select("order_item_id", "order_id"))
    return number_rows(lines, ["order_id", "order_item_id"], "line_no").select(
        "line_no", "order_item_id", "order_id")


NUMBER_ORDER_LINES_SQL = "WITH " + DISTINCT_LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY order_id, order_item_id) AS BIGINT) AS line_no,
       order_item_id, order_id
FROM distinct_lines
"""

MERGE_T1 = dt.datetime(2025, 1, 1)
MERGE_T2 = dt.datetime(2025, 4, 1)


def merge_order_updates(spark: SparkSession, base_dir: str, t1: dt.datetime = MERGE_T1,
                        t2: dt.datetime = MERGE_T2, table: str | None = None) -> DataFrame:
    """Build the order table from arrivals up to ``t1``, then upsert the
    arrivals in (t1, t2]: a later version replaces the stored row, a new order
    is inserted, nothing is deleted. Re-applying the batch changes nothing.

    With ``table``, a name in the catalog, the batch is merged into that table if it
    exists, and the name then stands for the result."""
    folder = new_run_folder(spark, "merge_order_updates")
    headers = Feeds(spark, base_dir).order_headers
    start = stored_table(spark, table) if table else None
    if start is None:
        start = write_table(conform_orders(headers.where(F.col("ingested_at") <= wall_clock(t1))), f"{folder}/order_v0")
    batch = conform_orders(headers.where((F.col("ingested_at") > wall_clock(t1))
                                         & (F.col("ingested_at") <= wall_clock(t2))))
    merged = upsert_latest(start, batch, "order_id", "ingested_at")
    result = write_table(merged.select(*ORDER_COLUMNS), f"{folder}/order_v1")
    if table:
        point_tables(spark, {table: f"{folder}/order_v1"})
    return result


MERGE_ORDER_UPDATES_SQL = """
WITH current_orders AS (
    SELECT order_id, customer_id, CAST(order_ts AS DATE) AS order_date,
           CAST(round_even(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,18)), 2)
                AS DECIMAL(10,2)) AS total_amount, ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
          FROM order_headers WHERE ingested_at <= TIMESTAMP '2025-04-01 00:00:00')
    WHERE rn = 1
)
SELECT * FROM current_orders
"""


def order_history(headers: DataFrame) -> DataFrame:
    """Every version of every order with the period in which it was the current one.

    The versions of an order are its distinct ``ingested_at``; rows equal in both are
    copies. One shuffle on ``order_id`` serves the de-duplication and the numbering.
    """
    versions = headers.repartition("order_id").dropDuplicates(["order_id", "ingested_at"])
    order = Window.partitionBy("order_id").orderBy("ingested_at")
    amount = cents_half_even("total_amount").cast(MONEY)
    typed = versions.select("order_id", "customer_id", F.to_date("order_ts").alias("order_date"),
                            amount.alias("total_amount"), "ingested_at")
    return typed.select(
        "order_id", F.row_number().over(order).alias("version"), "customer_id", "order_date", "total_amount",
        (F.col("total_amount") - F.lag("total_amount").over(order)).cast("decimal(11,2)").alias("amount_change"),
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(order).alias("valid_to"))


def order_version_history(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the history of the order feed: for any time, the versions valid then are
    the order table as it stood."""
    folder = target or new_run_folder(spark, "order_version_history")
    return write_table(order_history(Feeds(spark, base_dir).order_headers), f"{folder}/order_history")


ORDER_VERSION_HISTORY_SQL = """
WITH v AS (
    SELECT DISTINCT order_id, customer_id, CAST(order_ts AS DATE) AS order_date,
           CAST(round_even(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,18)), 2)
                AS DECIMAL(10,2)) AS total_amount, ingested_at
    FROM order_headers
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, customer_id, order_date, total_amount,
       total_amount - lag(total_amount) OVER w AS amount_change,
       ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)
"""


def revenue_restatement(headers: DataFrame) -> DataFrame:
    """Each month's order revenue when the month closed and now, and what changed it.

    A version of an order was in its month's books if it was the current one when the month
    closed, at midnight after its last day. So one pass over the order history tells for
    each version whether it was reported, is final, or both.
    """
    seen = F.min("valid_from").over(Window.partitionBy("order_id"))
    history = order_history(headers).select(
        F.trunc("order_date", "month").alias("month"), F.coalesce("total_amount", F.lit(0)).alias("amount"),
        "valid_from", "valid_to", seen.alias("first_seen"))
    closed = F.add_months("month", 1).cast("timestamp_ntz")
    final = F.col("valid_to").isNull()
    marked = history.select(
        "month", "amount", final.alias("final"), (final & (F.col("first_seen") >= closed)).alias("late"),
        ((F.col("valid_from") < closed) & (final | (F.col("valid_to") >= closed))).alias("reported"))

    def revenue(kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(kind), F.col("amount"))), F.lit(0)).cast(MONEY_SUM)

    months = marked.where("reported OR final").groupBy("month").agg(
        revenue("reported").alias("reported_revenue"), F.count_if("late").alias("late_orders"),
        revenue("late").alias("late_revenue"), revenue("final").alias("final_revenue"))
    correction = F.col("final_revenue") - F.col("reported_revenue") - F.col("late_revenue")
    return months.select("month", "reported_revenue", "late_orders", "late_revenue",
                         correction.cast(MONEY_SUM).alias("correction_revenue"), "final_revenue")


def monthly_revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late orders and corrections changed each month's revenue after its close."""
    return revenue_restatement(Feeds(spark, base_dir).order_headers)


MONTHLY_REVENUE_RESTATEMENT_SQL = """
WITH v AS (
    SELECT DISTINCT order_id, date_trunc('month', order_ts) AS month, ingested_at,
           coalesce(round_even(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,18)), 2), 0) AS amount
    FROM order_headers
),
months AS (SELECT DISTINCT month, month + INTERVAL 1 MONTH AS closed FROM v),
closing AS (
    SELECT m.month AS books, v.* FROM months m JOIN v ON v.ingested_at < m.closed
    QUALIFY row_number() OVER (PARTITION BY m.month, order_id ORDER BY ingested_at DESC) = 1
),
final AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) = 1),
r AS (SELECT month, sum(amount) AS reported FROM closing WHERE month = books GROUP BY month),
f AS (
    SELECT f.month, sum(f.amount) AS final, count(*) FILTER (c.order_id IS NULL) AS late_orders,
           coalesce(sum(f.amount) FILTER (c.order_id IS NULL), 0) AS late
    FROM final f LEFT JOIN closing c ON c.books = f.month AND c.order_id = f.order_id GROUP BY f.month
)
SELECT CAST(month AS DATE) AS month, CAST(coalesce(reported, 0) AS DECIMAL(38,2)) AS reported_revenue,
       coalesce(late_orders, 0) AS late_orders, CAST(coalesce(late, 0) AS DECIMAL(38,2)) AS late_revenue,
       CAST(coalesce(final, 0) - coalesce(reported, 0) - coalesce(late, 0) AS DECIMAL(38,2)) AS correction_revenue,
       CAST(coalesce(final, 0) AS DECIMAL(38,2)) AS final_revenue
FROM r FULL JOIN f USING (month)
"""


REFRESH_T1 = dt.datetime(2025, 1, 1)
REFRESH_T2 = dt.datetime(2025, 7, 1)


def refresh_sales(spark: SparkSession, base_dir: str, orders: str, sales: str, until: dt.datetime) -> DataFrame:
    """Bring the catalog tables ``orders`` and ``sales`` up to the records that arrived by ``until``.

    The latest arrival in the order table is the high-water mark. Records that came later
    are merged in, and only the sales rows of their orders are worked out anew. Without an
    order table, all records are new. The name of the order table is moved last, so a
    restart after a stop does the same work again, and a repeated run changes nothing.
    """
    feeds = Feeds(spark, base_dir)
    held = stored_table(spark, orders)
    mark = held.agg(F.max("ingested_at")).first()[0] if held is not None else None
    arrived = feeds.order_headers.where(F.col("ingested_at") <= wall_clock(until))
    if mark is not None:
        arrived = arrived.where(F.col("ingested_at") > F.lit(mark).cast("timestamp_ntz"))
        if arrived.isEmpty():
            return spark.table(sales)
    folder = new_run_folder(spark, "incremental_sales_refresh")
    batch = conform_orders(arrived)
    if mark is None:
        merged = write_table(batch, f"{folder}/order")
        rows = sales_fact(merged, feeds.order_lines, feeds.variants, feeds.price_history)
    else:
        merged = write_table(upsert_latest(held, batch, "order_id", "ingested_at").select(*ORDER_COLUMNS), f"{folder}/order")
        changed = batch.select("order_id").distinct()
        redone = sales_fact(merged.join(changed, "order_id", "left_semi"), feeds.order_lines,
                            feeds.variants, feeds.price_history)
        kept = spark.table(sales).join(changed, "order_id", "left_anti")
        rows = number_rows(kept.unionByName(redone).drop("sale_id"), ["order_item_id"], "sale_id").select(*SALES_COLUMNS)
    write_table(rows, f"{folder}/sales")
    point_tables(spark, {sales: f"{folder}/sales"})
    point_tables(spark, {orders: f"{folder}/order"})
    return spark.table(sales)


def incremental_sales_refresh(spark: SparkSession, base_dir: str, t1: dt.datetime = REFRESH_T1,
                              t2: dt.datetime = REFRESH_T2, database: str | None = None) -> DataFrame:
    """Load order and sales tables with the records up to ``t1``, then refresh them with those
    up to ``t2``. Tables that ``database`` holds already are only refreshed; without one,
    the run makes a new database."""
    database = database or f"refresh_{uuid.uuid4().hex[:12]}"
    tables = f"{database}.refreshed_order", f"{database}.refreshed_sales"
    refresh_sales(spark, base_dir, *tables, until=t1)
    return refresh_sales(spark, base_dir, *tables, until=t2)


INCREMENTAL_SALES_REFRESH_SQL = BUILD_SALES_FACT_SQL.replace(
    "FROM order_headers)", "FROM order_headers WHERE ingested_at <= TIMESTAMP '2025-07-01 00:00:00')")
