"""Stand-in warehouse tables generated on Spark at any scale.

Every table is derived from ``spark.range`` or from the real catalog, with
deterministic per-row draws, so generation runs in parallel and the same
seed always gives the same rows. Budget allocation (order lines spending an
order's total) is a running sum over a bounded list of candidate lines:
every candidate costs at least 10.00, so an order of total T needs at most
ceil(T / 10) candidates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.draws import cents_between, date_between, integer_between, pick
from ..operators.allocation import allocate_in_rounds
from ..operators.checks import key_violations, orphan_references, union_all
from ..operators.numbering import number_rows
from ..operators.sampling import pick_uniform
from ..session import new_run_folder, tasks_for
from ..sources.catalog import point_tables
from ..sources.tables import Feeds
from .warehouse import conform_orders, sales_fact, write_table

SEED = 42

# Invented syllables and words the stand-in names and addresses are built from.
SYLLABLES = ["ka", "lo", "mi", "ren", "sa", "tor", "vel", "dun", "ari", "bel",
             "cor", "fen", "gal", "hal", "ist", "jor", "mar", "nol", "pel", "quin"]
STREET_KINDS = ["Street", "Avenue", "Lane", "Road", "Way", "Court", "Place", "Terrace"]
MAIL_DOMAINS = ["mail.example", "post.example", "inbox.example", "letters.example"]
# Variant name prefixes and the capitalised words that follow them.
VARIANT_PREFIXES = ["Size", "Color", "Model", "Edition", "Flavor"]
VARIANT_WORDS = ["Small", "Medium", "Large", "Red", "Blue", "Green", "Basic", "Deluxe",
                 "Classic", "Sport", "Vanilla", "Cherry", "Mint", "Standard", "Limited"]


def _word(seed: int, purpose: str, key: F.Column, parts: int = 2) -> F.Column:
    pieces = [pick(seed, f"{purpose}-{i}", SYLLABLES, key) for i in range(parts)]
    return F.initcap(F.concat(*pieces))


def customers_frame(spark: SparkSession, n: int, seed: int = SEED) -> DataFrame:
    """Customers 1..n with invented names, emails, phones and two addresses."""
    ids = spark.range(1, n + 1).select(F.col("id").alias("customer_id"))
    k = F.col("customer_id")
    first, last = _word(seed, "first", k), _word(seed, "last", k, 3)

    def address(purpose: str) -> F.Column:
        return F.concat_ws(" ", integer_between(seed, f"{purpose}-no", 1, 9999, k).cast("string"),
                           _word(seed, f"{purpose}-street", k), pick(seed, f"{purpose}-kind", STREET_KINDS, k),
                           F.lit(","), _word(seed, f"{purpose}-city", k, 3))

    phone = F.lpad(integer_between(seed, "phone", 0, 9_999_999_999, k).cast("string"), 10, "0")
    return ids.select(
        "customer_id", F.concat_ws(" ", first, last).alias("name"),
        F.concat(F.lower(first), F.lit("."), F.lower(last), k.cast("string"), F.lit("@"),
                 pick(seed, "domain", MAIL_DOMAINS, k)).alias("email"),
        phone.alias("contact_number"), address("ship").alias("shipping_address"),
        address("bill").alias("billing_address"))


def generate_customers(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """As many stand-in customers as the real customer table holds (only its
    row count is read)."""
    n = Feeds(spark, base_dir).shoppers.count()
    return customers_frame(spark, n, seed)


def products_frame(products: DataFrame) -> DataFrame:
    """Number the distinct (category, name) pairs of a catalog 1..N."""
    pairs = (products.select("product_category", "product_name")
             .where(F.col("product_category").isNotNull() & F.col("product_name").isNotNull()).distinct())
    return number_rows(pairs, ["product_category", "product_name"], "product_id").select(
        "product_id", "product_category", "product_name")


def generate_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """A numbered product table built from the catalog's category and name pairs."""
    return products_frame(Feeds(spark, base_dir).products)


def variants_frame(products: DataFrame, seed: int = SEED) -> DataFrame:
    """One to three variants per product, numbered consecutively by product."""
    p = F.col("product_id")
    per = products.select("product_id", integer_between(seed, "variants", 1, 3, p).alias("_n"))
    rows = per.select("product_id", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_k"))
    k = F.col("_k")
    launch = date_between(seed, "launch", F.lit(dt.date(2020, 1, 1)), F.lit(dt.date(2022, 1, 1)), p, k)
    named = rows.select(
        "product_id", "_k",
        F.concat_ws(" ", pick(seed, "prefix", VARIANT_PREFIXES, p, k),
                    pick(seed, "word", VARIANT_WORDS, p, k)).alias("variant_name"),
        launch.alias("launch_date"))
    dated = named.withColumn("discontinue_date", date_between(
        seed, "discontinue", F.col("launch_date"), F.lit(dt.date(2023, 6, 1)), p, k))
    return number_rows(dated, ["product_id", "_k"], "variant_id").select(
        "variant_id", "product_id", "variant_name", "launch_date", "discontinue_date")


def generate_variants(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Stand-in variants for every product of the catalog."""
    return variants_frame(Feeds(spark, base_dir).products.select("product_id"), seed)


def price_history_frame(variants: DataFrame, seed: int = SEED, periods: int = 3) -> DataFrame:
    """``periods`` chained price periods per variant: each period starts on the
    previous one's end date; the first starts in [2022-01-01, 2022-06-01] and
    every end lies in [start, 2024-06-01]."""
    last_day = F.lit(dt.date(2024, 6, 1))
    v = F.col("variant_id")
    indexed = number_rows(variants.select("variant_id").distinct(), ["variant_id"], "_idx")
    starts = indexed.select("variant_id", "_idx", date_between(
        seed, "first-start", F.lit(dt.date(2022, 1, 1)), F.lit(dt.date(2022, 6, 1)), v).alias("_s"))
    # Chain the periods with a fold over the period numbers: each end is a
    # draw between the current start and the last day; it starts the next one.
    chain = F.aggregate(
        F.sequence(F.lit(1), F.lit(periods)),
        F.array().cast("array<struct<k:int,s:date,e:date>>"),
        lambda acc, k: F.concat(acc, F.array(F.struct(
            k.alias("k"),
            F.coalesce(F.try_element_at(acc, F.lit(-1))["e"], F.col("_s")).alias("s"),
            date_between(seed, "end", F.coalesce(F.try_element_at(acc, F.lit(-1))["e"], F.col("_s")), last_day, v, k)
            .alias("e")))))
    rows = starts.select("variant_id", "_idx", F.inline(chain))
    return rows.select(
        ((F.col("_idx") - 1) * periods + F.col("k")).cast("long").alias("price_id"), "variant_id",
        cents_between(seed, "price", 1000, 10000, v, F.col("k")).alias("price"),
        F.col("s").alias("start_date"), F.col("e").alias("end_date"))


def generate_price_history(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Three chained stand-in price periods for every variant of the catalog."""
    return price_history_frame(Feeds(spark, base_dir).variants.select("variant_id"), seed)


def orders_frame(spark: SparkSession, customers: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Orders 1..n for customers drawn uniformly with replacement."""
    o = F.col("order_id")
    ids = spark.range(1, n + 1).select(F.col("id").alias("order_id"))
    orders = pick_uniform(ids, customers, "customer_id", seed, "customer", o)
    return orders.select(
        "order_id", "customer_id",
        date_between(seed, "order-date", F.lit(dt.date(2022, 6, 1)), F.lit(dt.date(2024, 6, 1)), o)
        .alias("order_date"),
        cents_between(seed, "total", 5000, 50000, o).alias("total_amount"))


def count_orders(headers: DataFrame) -> int:
    """Distinct orders of the stored order feed."""
    return headers.select("order_id").repartition(tasks_for(headers), "order_id").distinct().count()


def generate_orders(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """As many stand-in orders as the order feed has distinct orders, for
    customers drawn from the real customer table."""
    feeds = Feeds(spark, base_dir)
    n = count_orders(feeds.order_headers)
    return orders_frame(spark, feeds.shoppers, n, seed)


def order_items_frame(orders: DataFrame, variants: DataFrame, seed: int = SEED) -> DataFrame:
    """Lines that spend each order's total (orders need order_id and a positive
    total_amount). Candidates are drawn in sequence; a line is kept while the
    running total stays below the budget, an exact fit ends the order, and the
    first overshooting line is repriced to the remainder over its quantity
    (rounded half-even, so 0.00 can occur)."""
    o, k = F.col("order_id"), F.col("seq")
    budgets = orders.where(F.col("total_amount") > 0).select("order_id", F.col("total_amount").alias("budget"))
    kept = allocate_in_rounds(budgets, lambda candidates: candidates.select(
        "*", integer_between(seed, "quantity", 1, 3, o, k).cast("int").alias("quantity"),
        cents_between(seed, "price", 1000, 10000, o, k).alias("price")))
    lines = pick_uniform(kept, variants, "variant_id", seed, "variant", o, k)
    return number_rows(lines, ["order_id", "seq"], "order_item_id", partitions=tasks_for(kept)).select(
        "order_item_id", "order_id", "variant_id", "quantity", "price")


def generate_order_items(spark: SparkSession, base_dir: str, seed: int = SEED) -> DataFrame:
    """Stand-in lines for the current orders of the real feed with a positive
    total, drawing variants from the real catalog."""
    feeds = Feeds(spark, base_dir)
    return order_items_frame(conform_orders(feeds.order_headers), feeds.variants, seed)




def generate_commerce_warehouse(spark: SparkSession, base_dir: str, seed: int = SEED,
                                database: str = "stand_in_commerce") -> DataFrame:
    """Fill all seven stand-in tables in dependency order into a fresh folder,
    checking primary and foreign keys before each write (a failed check stops
    the load before anything is written for that table). Sizes follow the
    real tables: as many customers as shoppers, the real catalog's products,
    and as many orders as the order feed. The names in ``database`` then stand for
    the complete set.
    Returns rows written per table."""
    folder = new_run_folder(spark, "generate_commerce_warehouse")
    feeds = Feeds(spark, base_dir)
    written: dict[str, DataFrame] = {}

    def load(name: str, df: DataFrame, key: str, refs=()) -> DataFrame:
        problems = [key_violations(df, key, name)] + [
            orphan_references(df, col, written[parent], pkey, f"{name}.{col}").select(
                F.lit(name).alias("table_name"), F.col("key_value"), F.col("row_count"),
                F.lit(0).cast("bigint").alias("distinct_rows"))
            for col, parent, pkey in refs]
        if union_all(problems).limit(1).count():
            raise ValueError(f"key check failed for generated table {name}")
        written[name] = write_table(df, f"{folder}/{name}")
        return written[name]

    n_customers = feeds.shoppers.count()
    n_orders = count_orders(feeds.order_headers)
    load("customer", customers_frame(spark, n_customers, seed), "customer_id")
    load("product", products_frame(feeds.products), "product_id")
    load("variant", variants_frame(written["product"].select("product_id"), seed), "variant_id",
         [("product_id", "product", "product_id")])
    load("price_history", price_history_frame(written["variant"], seed), "price_id",
         [("variant_id", "variant", "variant_id")])
    load("order", orders_frame(spark, written["customer"], n_orders, seed), "order_id",
         [("customer_id", "customer", "customer_id")])
    load("order_item", order_items_frame(written["order"], written["variant"], seed), "order_item_id",
         [("order_id", "order", "order_id"), ("variant_id", "variant", "variant_id")])
    sales = sales_fact(written["order"], written["order_item"], written["variant"], written["price_history"])
    load("sales", sales, "sale_id",
         [("order_id", "order", "order_id"), ("customer_id", "customer", "customer_id"), ("product_id", "product", "product_id"),
          ("variant_id", "variant", "variant_id"), ("price_id", "price_history", "price_id")])
    point_tables(spark, {f"{database}.`{name}`": f"{folder}/{name}" for name in written})
    counts = [written[t].groupBy().agg(F.count(F.lit(1)).alias("rows_written"))
              .select(F.lit(t).alias("table_name"), "rows_written") for t in written]
    return union_all(counts)


GENERATE_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_category, product_name) AS BIGINT) AS product_id,
       product_category, product_name
FROM (SELECT DISTINCT product_category, product_name FROM products
      WHERE product_category IS NOT NULL AND product_name IS NOT NULL)
"""
