"""SQL building blocks for the reference queries that tests run in DuckDB
over the raw tables (registered as views under their table names).

They restate, in plain SQL, the rules the Spark jobs implement: which order
version is current, how amounts round, which lines count.
"""

# Current version of every order: greatest ingested_at; amount rounded to
# cents half-to-even from the double's shortest decimal form.
CURRENT_ORDERS_CTE = """
current_orders AS (
    SELECT order_id, customer_id, order_ts,
           CAST(order_ts AS DATE) AS order_date,
           CAST(round_even(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,18)), 2)
                AS DECIMAL(10,2)) AS amount,
           ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
          FROM order_headers)
    WHERE rn = 1
)"""

# Order lines, each order_item_id once (repeats are exact copies).
DISTINCT_LINES_CTE = """
distinct_lines AS (
    SELECT DISTINCT order_item_id, order_id, variant_id, quantity, price FROM order_lines
)"""

# Lines of current orders whose variant and product exist.
COUNTED_LINES_CTE = CURRENT_ORDERS_CTE + "," + DISTINCT_LINES_CTE + """,
counted_lines AS (
    SELECT l.*, o.customer_id, o.order_date, v.product_id, p.product_category
    FROM distinct_lines l
    JOIN current_orders o ON o.order_id = l.order_id
    JOIN variants v ON v.variant_id = l.variant_id
    JOIN products p ON p.product_id = v.product_id
)"""
