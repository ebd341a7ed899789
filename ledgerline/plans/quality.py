"""Data-quality jobs over the raw feeds: keys, references, widths, price
chains, contact details, reconciliation and quarantine of unfit lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.money import MONEY_SUM, line_amount
from ..functions.text import WHITESPACE_CLASS, code_points, email_key, name_key, trim_space
from ..operators.checks import key_violations, missing_values, orphan_references, over_width, union_all
from ..operators.current import current_orders, distinct_lines, lines_of_orders
from ..session import new_run_folder
from ..sources.tables import RAW_SCHEMAS, Feeds
from .common_sql import CURRENT_ORDERS_CTE, DISTINCT_LINES_CTE
from .warehouse import write_table

# The first column of each raw table, which should identify its rows.
PRIMARY_KEYS = {
    "products": "product_id",
    "variants": "variant_id",
    "price_history": "price_id",
    "shoppers": "customer_id",
    "order_headers": "order_id",
    "order_lines": "order_item_id",
    "program_documents": "doc_id",
}


def check_primary_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values that repeat or are NULL in the first column of each raw table."""
    feeds = Feeds(spark, base_dir)
    return union_all([key_violations(getattr(feeds, t), k, t) for t, k in PRIMARY_KEYS.items()])


def _primary_key_sql(table: str, key: str) -> str:
    cols = ", ".join(f.name for f in RAW_SCHEMAS[table].fields)
    return (f"SELECT '{table}' AS table_name, {key} AS key_value, "
            f"CAST(sum(c) AS BIGINT) AS row_count, count(*) AS distinct_rows "
            f"FROM (SELECT {cols}, count(*) AS c FROM {table} GROUP BY ALL) "
            f"GROUP BY {key} HAVING {key} IS NULL OR sum(c) > 1")


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_primary_key_sql(t, k) for t, k in PRIMARY_KEYS.items())

# (child table, column, parent table, parent key)
FOREIGN_KEYS = [
    ("order_headers", "customer_id", "shoppers", "customer_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "variant_id", "variants", "variant_id"),
    ("variants", "product_id", "products", "product_id"),
    ("price_history", "variant_id", "variants", "variant_id"),
]


def check_foreign_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference values with no parent row, counted over raw child rows."""
    feeds = Feeds(spark, base_dir)
    return union_all([
        orphan_references(getattr(feeds, child), col, getattr(feeds, parent), pkey, f"{child}.{col}")
        for child, col, parent, pkey in FOREIGN_KEYS])


CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}.{col}' AS reference, {col} AS key_value, count(*) AS row_count FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) "
    f"GROUP BY {col}"
    for c, col, p, pk in FOREIGN_KEYS)

# Warehouse column widths (characters) of the text columns loaded from the feeds.
COLUMN_WIDTHS = {
    "shoppers": {"name": 100, "email": 100, "contact_number": 10,
                 "shipping_address": 255, "billing_address": 255},
    "products": {"product_category": 100, "product_name": 100},
    "variants": {"variant_name": 100},
}


def check_column_widths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values longer than the warehouse column widths."""
    feeds = Feeds(spark, base_dir)
    return union_all([over_width(getattr(feeds, t), PRIMARY_KEYS[t], w, t)
                      for t, w in COLUMN_WIDTHS.items()])


CHECK_COLUMN_WIDTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {PRIMARY_KEYS[t]} AS key_value, "
    f"CAST(length({c}) AS INTEGER) AS length FROM {t} WHERE length({c}) > {w}"
    for t, cols in COLUMN_WIDTHS.items() for c, w in cols.items())


# Columns that the warehouse load or its reports can't do without.
REQUIRED_COLUMNS = {
    "products": ["product_id"],
    "variants": ["variant_id", "product_id"],
    "price_history": ["price_id", "variant_id", "price", "start_date"],
    "shoppers": ["customer_id"],
    "order_headers": ["order_id", "customer_id", "order_ts", "total_amount"],
    "order_lines": ["order_item_id", "order_id", "variant_id", "quantity", "price"],
}


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows that lack a value the warehouse load or its reports need. A row that
    lacks two values appears under both columns."""
    feeds = Feeds(spark, base_dir)
    return union_all([missing_values(getattr(feeds, t), PRIMARY_KEYS[t], columns, t)
                      for t, columns in REQUIRED_COLUMNS.items()])


CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {PRIMARY_KEYS[t]} AS key_value, count(*) AS row_count "
    f"FROM {t} WHERE {c} IS NULL GROUP BY {PRIMARY_KEYS[t]}"
    for t, columns in REQUIRED_COLUMNS.items() for c in columns)


def price_period_chain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price periods that break the chain of consecutive periods of a variant."""
    ph = Feeds(spark, base_dir).price_history
    w = Window.partitionBy("variant_id").orderBy("start_date", "price_id")
    prev_start = F.lag("start_date").over(w)
    prev_end = F.lag("end_date").over(w)
    has_next = F.lead("price_id").over(w).isNotNull()
    flagged = ph.select(
        "variant_id", "price_id",
        F.array(
            F.when(F.col("start_date") == prev_start, F.lit("same_start")),
            F.when(prev_end.isNotNull() & (F.col("start_date") < prev_end), F.lit("overlap")),
            F.when(prev_end.isNotNull() & (F.col("start_date") > prev_end), F.lit("gap")),
            F.when(F.col("end_date").isNull() & has_next, F.lit("open_not_last")),
            F.when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")),
            F.when(F.col("price").isNull(), F.lit("null_price")),
        ).alias("_issues"))
    return (flagged.select("variant_id", "price_id", F.explode(F.array_compact("_issues")).alias("issue")))


PRICE_PERIOD_CHAIN_CHECK_SQL = """
WITH p AS (
    SELECT *,
           lag(start_date) OVER w AS prev_start, lag(end_date) OVER w AS prev_end,
           lead(price_id) OVER w AS next_id
    FROM price_history WINDOW w AS (PARTITION BY variant_id ORDER BY start_date, price_id)
)
SELECT variant_id, price_id, 'same_start' AS issue FROM p WHERE start_date = prev_start
UNION ALL SELECT variant_id, price_id, 'overlap' FROM p WHERE prev_end IS NOT NULL AND start_date < prev_end
UNION ALL SELECT variant_id, price_id, 'gap' FROM p WHERE prev_end IS NOT NULL AND start_date > prev_end
UNION ALL SELECT variant_id, price_id, 'open_not_last' FROM p WHERE end_date IS NULL AND next_id IS NOT NULL
UNION ALL SELECT variant_id, price_id, 'end_before_start' FROM p WHERE end_date < start_date
UNION ALL SELECT variant_id, price_id, 'null_price' FROM p WHERE price IS NULL
"""


def variant_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each list-price period with the previous period of its variant."""
    ph = Feeds(spark, base_dir).price_history
    w = Window.partitionBy("variant_id").orderBy("start_date", "price_id")
    with_prev = ph.select("variant_id", "price_id", "price",
                          F.lag("price_id").over(w).alias("previous_price_id"),
                          F.lag("price").over(w).alias("previous_price"))
    change = (F.col("price") - F.col("previous_price")).cast("decimal(11,2)")
    return with_prev.where(F.col("previous_price_id").isNotNull()).select(
        "variant_id", "price_id", "previous_price_id", "previous_price", "price",
        change.alias("change"),
        F.when(F.col("previous_price") != 0,
               change.cast("double") / F.col("previous_price").cast("double")).alias("change_pct"))


VARIANT_PRICE_CHANGES_SQL = """
WITH p AS (
    SELECT variant_id, price_id, price,
           lag(price_id) OVER w AS previous_price_id, lag(price) OVER w AS previous_price
    FROM price_history WINDOW w AS (PARTITION BY variant_id ORDER BY start_date, price_id)
)
SELECT variant_id, price_id, previous_price_id, previous_price, price,
       CAST(price - previous_price AS DECIMAL(11,2)) AS change,
       CASE WHEN previous_price <> 0
            THEN CAST(price - previous_price AS DOUBLE) / CAST(previous_price AS DOUBLE) END AS change_pct
FROM p WHERE previous_price_id IS NOT NULL
"""


def order_total_reconciliation(spark: SparkSession, base_dir: str,
                               tolerance: float = 0.10) -> DataFrame:
    """Current orders with lines whose line total differs from the order amount
    by more than ``tolerance`` (or whose amount is NULL)."""
    feeds = Feeds(spark, base_dir)
    orders = current_orders(feeds.order_headers).select("order_id", "amount")
    lines = lines_of_orders(feeds.order_lines, orders, ["amount"])
    totals = lines.groupBy("order_id").agg(
        F.first("amount").alias("amount"),
        F.coalesce(F.sum(line_amount()), F.lit(0)).cast(MONEY_SUM).alias("lines_total"))
    diff = (F.col("lines_total") - F.col("amount")).cast(MONEY_SUM)
    return totals.where(F.col("amount").isNull() | (F.abs(diff) > F.lit(tolerance))).select(
        "order_id", "amount", "lines_total", diff.alias("difference"))


ORDER_TOTAL_RECONCILIATION_SQL = "WITH " + CURRENT_ORDERS_CTE + "," + DISTINCT_LINES_CTE + """,
t AS (
    SELECT o.order_id, o.amount,
           CAST(coalesce(sum(l.quantity * l.price), 0) AS DECIMAL(38,2)) AS lines_total
    FROM current_orders o JOIN distinct_lines l ON l.order_id = o.order_id
    GROUP BY o.order_id, o.amount
)
SELECT order_id, amount, lines_total, CAST(lines_total - amount AS DECIMAL(38,2)) AS difference
FROM t WHERE amount IS NULL OR abs(lines_total - amount) > 0.10
"""


def orders_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current orders that no order line points to."""
    feeds = Feeds(spark, base_dir)
    orders = current_orders(feeds.order_headers)
    return orders.join(feeds.order_lines.select("order_id"), "order_id", "left_anti").select(
        "order_id", "customer_id", "order_date", "amount")


ORDERS_WITHOUT_LINES_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT order_id, customer_id, order_date, amount FROM current_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""


def sales_outside_variant_life(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of current orders sold before their variant's launch or after its
    discontinuation (days equal to either date are inside the life)."""
    feeds = Feeds(spark, base_dir)
    orders = current_orders(feeds.order_headers).select("order_id", "order_date")
    lines = lines_of_orders(feeds.order_lines.select("order_item_id", "order_id", "variant_id"),
                            orders, ["order_date"])
    life = feeds.variants.select("variant_id", "launch_date", "discontinue_date")
    issues = F.array_compact(F.array(
        F.when(F.col("order_date") < F.col("launch_date"), F.lit("before_launch")),
        F.when(F.col("discontinue_date").isNotNull() & (F.col("order_date") > F.col("discontinue_date")),
               F.lit("after_discontinue"))))
    return (lines.join(life, "variant_id").select("order_item_id", "variant_id", "order_date",
                                                  F.explode(issues).alias("issue")))


SALES_OUTSIDE_VARIANT_LIFE_SQL = "WITH " + CURRENT_ORDERS_CTE + "," + DISTINCT_LINES_CTE + """,
s AS (
    SELECT l.order_item_id, l.variant_id, o.order_date, v.launch_date, v.discontinue_date
    FROM distinct_lines l JOIN current_orders o ON o.order_id = l.order_id
    JOIN variants v ON v.variant_id = l.variant_id
)
SELECT order_item_id, variant_id, order_date, 'before_launch' AS issue FROM s WHERE order_date < launch_date
UNION ALL
SELECT order_item_id, variant_id, order_date, 'after_discontinue' FROM s
WHERE discontinue_date IS NOT NULL AND order_date > discontinue_date
"""


def shopper_contact_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers with missing or malformed email, phone or shipping address."""
    sh = Feeds(spark, base_dir).shoppers
    trimmed = trim_space("email")
    missing_email = F.col("email").isNull() | (trimmed == "")
    parts = F.split(trimmed, "@", -1)
    bad_email = ~missing_email & (
        (F.size(parts) != 2)
        | (F.get(parts, 0) == "") | (F.get(parts, 1) == "")
        | trimmed.rlike(WHITESPACE_CLASS)
        | ~F.coalesce(F.get(parts, 1), F.lit("")).contains("."))
    problems = F.array_compact(F.array(
        F.when(missing_email, F.lit("missing_email")),
        F.when(bad_email, F.lit("bad_email")),
        F.when(F.col("contact_number").isNull(), F.lit("missing_phone")),
        F.when(F.col("contact_number").isNotNull() & ~F.col("contact_number").rlike(r"^[0-9]{10}\z"),
               F.lit("bad_phone")),
        F.when(code_points("shipping_address") > 255, F.lit("address_too_long"))))
    return sh.select("customer_id", F.explode(problems).alias("problem"))


def duplicate_shopper_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose email (trimmed, lower-cased) is shared with another.

    Group sizes come from an aggregate joined back on the key, not from a
    window, so a very common address is counted map-side and its rows are
    never gathered into one task.
    """
    sh = Feeds(spark, base_dir).shoppers.select("customer_id", email_key("email").alias("email_key"))
    keyed = sh.where(F.col("email_key").isNotNull())
    groups = keyed.groupBy("email_key").agg(F.count(F.lit(1)).alias("group_size"),
                                            F.min("customer_id").alias("group_first"))
    shared = groups.where(F.col("group_size") > 1)
    return keyed.join(shared, "email_key").select("email_key", "customer_id", "group_size",
                                                  "group_first")


def normalize_shopper_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """A clean comparable form of every customer's name and email."""
    sh = Feeds(spark, base_dir).shoppers
    return sh.select("customer_id", name_key("name").alias("name_clean"),
                     email_key("email").alias("email_clean"))


def quarantine_order_lines(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Distinct order lines unfit for the warehouse, one row per reason, written
    to a quarantine table."""
    feeds = Feeds(spark, base_dir)
    lines = distinct_lines(feeds.order_lines)
    known_orders = feeds.order_headers.select("order_id").distinct().withColumn("_order_known", F.lit(True))
    known_variants = feeds.variants.select("variant_id").distinct().withColumn("_variant_known", F.lit(True))
    tagged = lines.join(known_orders, "order_id", "left").join(known_variants, "variant_id", "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("_order_known").isNull(), F.lit("unknown_order")),
        F.when(F.col("variant_id").isNull(), F.lit("missing_variant")),
        F.when(F.col("variant_id").isNotNull() & F.col("_variant_known").isNull(), F.lit("unknown_variant")),
        F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), F.lit("bad_quantity")),
        F.when(F.col("price") < 0, F.lit("negative_price"))))
    bad = tagged.select("order_item_id", "order_id", "variant_id", "quantity", "price",
                        F.explode(reasons).alias("reason"))
    folder = target or new_run_folder(spark, "quarantine_order_lines")
    return write_table(bad, f"{folder}/order_line_quarantine")


QUARANTINE_ORDER_LINES_SQL = "WITH " + DISTINCT_LINES_CTE + """
SELECT order_item_id, order_id, variant_id, quantity, price, 'unknown_order' AS reason FROM distinct_lines
WHERE order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL)
UNION ALL SELECT order_item_id, order_id, variant_id, quantity, price, 'missing_variant' FROM distinct_lines
WHERE variant_id IS NULL
UNION ALL SELECT order_item_id, order_id, variant_id, quantity, price, 'unknown_variant' FROM distinct_lines
WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT variant_id FROM variants WHERE variant_id IS NOT NULL)
UNION ALL SELECT order_item_id, order_id, variant_id, quantity, price, 'bad_quantity' FROM distinct_lines
WHERE quantity IS NULL OR quantity < 1
UNION ALL SELECT order_item_id, order_id, variant_id, quantity, price, 'negative_price' FROM distinct_lines
WHERE price < 0
"""


def first_order_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each customer's first current order (earliest order_ts, ties to the
    lowest order_id) and number of current orders."""
    orders = current_orders(Feeds(spark, base_dir).order_headers).where(F.col("customer_id").isNotNull())
    first = orders.groupBy("customer_id").agg(
        F.min(F.struct("order_ts", "order_id")).alias("_first"),
        F.count(F.lit(1)).alias("order_count"))
    return first.select("customer_id", F.col("_first.order_id").alias("first_order_id"),
                        F.col("_first.order_ts").alias("first_order_ts"), "order_count")


FIRST_ORDER_PER_CUSTOMER_SQL = "WITH " + CURRENT_ORDERS_CTE + """
SELECT customer_id, arg_min(order_id, (order_ts, order_id)) AS first_order_id,
       min(order_ts) AS first_order_ts, count(*) AS order_count
FROM current_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


# Python's str.isspace() set as an RE2 class (DuckDB's regular expressions).
_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SHOPPER_CONTACT_VALIDATION_SQL = f"""
WITH s AS (
    SELECT customer_id, email, contact_number, shipping_address,
           regexp_replace(email, '^{_WS}+|{_WS}+$', '', 'g') AS t
    FROM shoppers
),
e AS (SELECT *, (email IS NULL OR t = '') AS missing FROM s)
SELECT customer_id, 'missing_email' AS problem FROM e WHERE missing
UNION ALL SELECT customer_id, 'bad_email' FROM e WHERE NOT missing AND (
    len(string_split(t, '@')) <> 2 OR split_part(t, '@', 1) = '' OR split_part(t, '@', 2) = ''
    OR regexp_matches(t, '{_WS}') OR NOT contains(split_part(t, '@', 2), '.'))
UNION ALL SELECT customer_id, 'missing_phone' FROM e WHERE contact_number IS NULL
UNION ALL SELECT customer_id, 'bad_phone' FROM e
WHERE contact_number IS NOT NULL AND NOT regexp_full_match(contact_number, '[0-9]{{10}}')
UNION ALL SELECT customer_id, 'address_too_long' FROM e WHERE length(shipping_address) > 255
"""

DUPLICATE_SHOPPER_EMAILS_SQL = f"""
WITH k AS (
    SELECT customer_id, lower(regexp_replace(email, '^{_WS}+|{_WS}+$', '', 'g')) AS email_key
    FROM shoppers
),
k2 AS (SELECT * FROM k WHERE email_key IS NOT NULL AND email_key <> ''),
g AS (
    SELECT email_key, count(*) AS group_size, min(customer_id) AS group_first
    FROM k2 GROUP BY email_key HAVING count(*) > 1
)
SELECT k2.email_key, k2.customer_id, g.group_size, g.group_first
FROM k2 JOIN g ON g.email_key = k2.email_key
"""

NORMALIZE_SHOPPER_NAMES_SQL = f"""
SELECT customer_id,
       regexp_replace(regexp_replace(nfc_normalize(name), '{_WS}+', ' ', 'g'), '^ | $', '', 'g') AS name_clean,
       nullif(lower(regexp_replace(email, '^{_WS}+|{_WS}+$', '', 'g')), '') AS email_clean
FROM shoppers
"""
