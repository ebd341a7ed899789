"""Typed warehouse load of the raw feeds with quarantine of rows that break
references, and per-table counts of what was read, dropped, rejected and
written.

Parents load first; each child is checked against the rows its parent
actually wrote, so a line of a rejected order is rejected too. Every run
writes into a fresh folder, to which the tables' names point once it is complete.
So a rerun, or a restart after a stop, ends with the same tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contracts import WAREHOUSE, conform_schema
from ..operators.checks import union_all
from ..session import materialize, new_run_folder, tasks_for
from ..sources.catalog import insert_columns, point_tables
from ..sources.tables import Feeds
from ..operators.numbering import number_rows
from .warehouse import BUILD_SALES_FACT_SQL, build_sales, conform_orders, sales_fact, write_table


def _reasons(df: DataFrame, checks: list[tuple[str, F.Column]]) -> DataFrame:
    """Attach ``_reasons`` (array of failed checks; empty when the row is fine)."""
    return df.withColumn("_reasons", F.array_compact(F.array(*[
        F.when(cond, F.lit(reason)) for reason, cond in checks])))


def _known(parent: DataFrame, key: str, flag: str) -> DataFrame:
    return parent.select(key).distinct().withColumn(flag, F.lit(True))


def load_commerce_warehouse(spark: SparkSession, base_dir: str, database: str = "commerce") -> DataFrame:
    """Load customer, product, variant, price_history, order, order_item and
    sales; write rejected rows with their reasons to ``<table>_rejects``. Once all are
    written, the names in ``database`` stand for them instead of those of the last load."""
    folder = new_run_folder(spark, "load_commerce_warehouse")
    feeds = Feeds(spark, base_dir)
    counts = []

    def finish(name: str, raw: DataFrame, checked: DataFrame) -> DataFrame:
        # the checked rows feed two writes; keep them instead of recomputing
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        good = write_table(checked.where(F.size("_reasons") == 0).drop("_reasons"), f"{folder}/{name}")
        bad = write_table(checked.where(F.size("_reasons") > 0)
                          .withColumn("reason", F.array_join("_reasons", ",")).drop("_reasons"),
                          f"{folder}/{name}_rejects")
        checked.unpersist()
        counts.append((name, raw, good, bad))
        return good

    customer_raw = feeds.shoppers
    customer = finish("customer", customer_raw, conform_schema(customer_raw, WAREHOUSE["customer"])
                      .withColumn("_reasons", F.array().cast("array<string>")))
    product_raw = feeds.products
    product = finish("product", product_raw, conform_schema(product_raw, WAREHOUSE["product"])
                     .withColumn("_reasons", F.array().cast("array<string>")))

    variant_raw = conform_schema(feeds.variants, WAREHOUSE["variant"])
    v = variant_raw.join(_known(product, "product_id", "_p"), "product_id", "left")
    variant = finish("variant", variant_raw, _reasons(v, [
        ("unknown_product", F.col("product_id").isNotNull() & F.col("_p").isNull())]).drop("_p")
        .select(*variant_raw.columns, "_reasons"))

    price_raw = conform_schema(feeds.price_history, WAREHOUSE["price_history"])
    p = price_raw.join(_known(variant, "variant_id", "_v"), "variant_id", "left")
    finish("price_history", price_raw, _reasons(p, [
        ("unknown_variant", F.col("variant_id").isNotNull() & F.col("_v").isNull())]).drop("_v")
        .select(*price_raw.columns, "_reasons"))

    headers = feeds.order_headers
    orders = conform_orders(headers)
    o = orders.join(_known(customer, "customer_id", "_c"), "customer_id", "left")
    order = finish("order", headers, _reasons(o, [
        ("unknown_customer", F.col("customer_id").isNotNull() & F.col("_c").isNull())]).drop("_c")
        .select(*orders.columns, "_reasons"))

    lines_raw = conform_schema(feeds.order_lines, WAREHOUSE["order_item"])
    lines = lines_raw.repartition(tasks_for(feeds.order_lines), "order_item_id").dropDuplicates(["order_item_id"])
    li = (lines.join(_known(order, "order_id", "_o"), "order_id", "left")
          .join(_known(variant, "variant_id", "_v"), "variant_id", "left"))
    order_item = finish("order_item", lines_raw, _reasons(li, [
        ("unknown_order", F.col("order_id").isNotNull() & F.col("_o").isNull()),
        ("missing_variant", F.col("variant_id").isNull()),
        ("unknown_variant", F.col("variant_id").isNotNull() & F.col("_v").isNull()),
        ("bad_quantity", F.col("quantity").isNull() | (F.col("quantity") <= 0)),
    ]).select(*lines_raw.columns, "_reasons"))

    price_history = spark.read.parquet(f"{folder}/price_history")
    sales = sales_fact(order, order_item, variant, price_history)
    finish("sales", order_item, sales.withColumn("_reasons", F.array().cast("array<string>")))
    point_tables(spark, {f"{database}.`{name}`": f"{folder}/{name}" for name, *_ in counts})

    # rejected and written rows partition the de-duplicated rows, so what was
    # dropped follows from the three counts; all counts run as one job
    tagged = union_all([
        frame.select(F.lit(name).alias("table_name"), F.lit(kind).alias("_kind"))
        for name, raw, good, bad in counts
        for kind, frame in (("read", raw), ("rejected", bad), ("written", good))])
    totals = tagged.groupBy("table_name").agg(
        F.count_if(F.col("_kind") == "read").alias("rows_read"),
        F.count_if(F.col("_kind") == "rejected").alias("rows_rejected"),
        F.count_if(F.col("_kind") == "written").alias("rows_written"))
    return totals.select("table_name", "rows_read",
                         (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_written")).alias("rows_dropped"),
                         "rows_rejected", "rows_written")


def append_purchases(table: str, purchases: DataFrame) -> None:
    """Append store purchases to a sales table, filling only the columns they have. Those that
    it holds already are skipped. Numbers continue by ``purchase_id``."""
    sales = purchases.sparkSession.table(table)
    held = sales.where("purchase_id IS NOT NULL").select("purchase_id")
    new = purchases.join(held, "purchase_id", "left_anti").select(
        "purchase_id", "customer_id", "product_id", F.col("bought_on").alias("sale_date"))
    last = sales.agg(F.coalesce(F.max("sale_id"), F.lit(0))).first()[0]
    # Stored before the table changes, which the rows depend on.
    insert_columns(table, materialize(number_rows(new, ["purchase_id"], "sale_id", start=last + 1, partitions=tasks_for(purchases))))


def load_all_channel_sales(spark: SparkSession, base_dir: str, table: str = "commerce.all_channel_sales") -> DataFrame:
    """All sales under one name: the sales fact of the online orders, then the purchases in stores."""
    folder = new_run_folder(spark, "load_all_channel_sales")
    feeds = Feeds(spark, base_dir)
    write_table(build_sales(feeds).withColumn("purchase_id", F.lit(None).cast("bigint")), f"{folder}/sales")
    point_tables(spark, {table: f"{folder}/sales"})
    append_purchases(table, feeds.store_purchases)
    return spark.table(table)


LOAD_ALL_CHANNEL_SALES_SQL = f"""
WITH online AS ({BUILD_SALES_FACT_SQL})
SELECT *, CAST(NULL AS BIGINT) AS purchase_id FROM online
UNION ALL BY NAME
SELECT (SELECT count(*) FROM online) + row_number() OVER (ORDER BY purchase_id) AS sale_id, customer_id, product_id,
       bought_on AS sale_date, purchase_id FROM store_purchases
"""


LOAD_COMMERCE_WAREHOUSE_SQL = """
WITH lv AS (
    SELECT * FROM variants WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM products)
),
cur AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
                   FROM order_headers) WHERE rn = 1
),
lo AS (SELECT * FROM cur WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM shoppers)),
dl AS (SELECT DISTINCT * FROM order_lines),
li AS (
    SELECT * FROM dl
    WHERE order_id IN (SELECT order_id FROM lo) AND variant_id IS NOT NULL
      AND variant_id IN (SELECT variant_id FROM lv) AND quantity IS NOT NULL AND quantity > 0
),
t AS (
    SELECT 'customer' AS table_name, (SELECT count(*) FROM shoppers) AS rows_read, 0 AS rows_dropped,
           0 AS rows_rejected, (SELECT count(*) FROM shoppers) AS rows_written
    UNION ALL SELECT 'product', (SELECT count(*) FROM products), 0, 0, (SELECT count(*) FROM products)
    UNION ALL SELECT 'variant', (SELECT count(*) FROM variants), 0,
           (SELECT count(*) FROM variants) - (SELECT count(*) FROM lv), (SELECT count(*) FROM lv)
    UNION ALL SELECT 'price_history', (SELECT count(*) FROM price_history), 0,
           (SELECT count(*) FROM price_history WHERE variant_id NOT IN (SELECT variant_id FROM lv)),
           (SELECT count(*) FROM price_history WHERE variant_id IN (SELECT variant_id FROM lv))
    UNION ALL SELECT 'order', (SELECT count(*) FROM order_headers),
           (SELECT count(*) FROM order_headers) - (SELECT count(*) FROM cur),
           (SELECT count(*) FROM cur) - (SELECT count(*) FROM lo), (SELECT count(*) FROM lo)
    UNION ALL SELECT 'order_item', (SELECT count(*) FROM order_lines),
           (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM dl),
           (SELECT count(*) FROM dl) - (SELECT count(*) FROM li), (SELECT count(*) FROM li)
    UNION ALL SELECT 'sales', (SELECT count(*) FROM li), 0, 0, (SELECT count(*) FROM li)
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_dropped AS BIGINT) AS rows_dropped,
       CAST(rows_rejected AS BIGINT) AS rows_rejected, CAST(rows_written AS BIGINT) AS rows_written
FROM t
"""
