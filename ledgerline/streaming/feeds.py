"""Streaming versions of the feed jobs.

Each job reads a raw table as a file stream (new files dropped into the
feed folder are picked up as they arrive), keeps its progress in a
checkpoint folder, and can be stopped and restarted from it. Jobs that
emit each row once write to Spark's exactly-once file sink. Jobs that keep a
table current append what each micro-batch changes, and readers take the newest
row of each key, so a batch that runs again after a stop changes nothing. The
``stream_*`` functions drive a job over everything that has arrived
(``availableNow``) and return the job's output table; pointing one at the
same folder again resumes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import epoch
from ..functions.json import leaf_text
from ..functions.money import MONEY_SUM, cents_half_even
from ..operators.upsert import latest_per_key
from ..plans.programs import placed_rows
from ..plans.warehouse import BUILD_SALES_FACT_SQL, ORDER_COLUMNS, SALES_COLUMNS, with_product_and_price
from ..session import materialize, new_run_folder
from ..sources.documents import parse_documents
from ..sources.tables import RAW_SCHEMAS, read_table


def feed_stream(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A raw table read as a stream from ``<name>*.parquet`` in ``base_dir``, each a
    single file or a folder of part files. A micro-batch takes all files that have
    arrived, or at most ``files_per_trigger``."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# --- record streams: exactly-once file sinks ---------------------------------

def dedupe_order_feed(stream: DataFrame) -> DataFrame:
    """Each distinct order record once; (order_id, ingested_at) identifies a record."""
    return stream.dropDuplicates(["order_id", "ingested_at"])


def late_order_alerts(stream: DataFrame, threshold_hours: int = 168) -> DataFrame:
    """Distinct records that arrived more than ``threshold_hours`` after the order."""
    delay = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("ingested_at")) / F.lit(3600.0 * 10**6)
    return (dedupe_order_feed(stream).withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > threshold_hours)
            .select("order_id", "order_ts", "ingested_at", "delay_hours"))


def _as_instant(local: F.Column) -> F.Column:
    """A wall-clock (no zone) time as the instant with that UTC reading, the
    type watermarks need; independent of the session time zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch(), local))


def _as_local(instant: F.Column) -> F.Column:
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch())


def hourly_orders(stream: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Orders per hour of order time. An hour closes once the watermark (the
    latest order time seen minus ``lateness``) passes it; records for a closed
    hour are dropped. Corrections of an order inside the allowance count once."""
    timed = stream.withColumn("_event", _as_instant(F.col("order_ts")))
    return (timed.withWatermark("_event", lateness)
            .dropDuplicatesWithinWatermark(["order_id"])
            .groupBy(F.window("_event", "1 hour")).agg(F.count(F.lit(1)).alias("orders"))
            .select(_as_local(F.col("window.start")).alias("hour_start"),
                    _as_local(F.col("window.end")).alias("hour_end"), "orders"))


def _to_files(spark: SparkSession, df: DataFrame, folder: str, mode: str = "append") -> DataFrame:
    _run(df.writeStream.format("parquet").outputMode(mode).option("path", f"{folder}/out"), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


def stream_dedupe_order_feed(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_folder(spark, "stream_dedupe_order_feed")
    return _to_files(spark, dedupe_order_feed(feed_stream(spark, base_dir, "order_headers")), folder)


def stream_late_order_alerts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    folder = folder or new_run_folder(spark, "stream_late_order_alerts")
    return _to_files(spark, late_order_alerts(feed_stream(spark, base_dir, "order_headers")), folder)


def stream_hourly_orders_with_watermark(spark: SparkSession, base_dir: str, folder: str | None = None,
                                        lateness: str = "1 day") -> DataFrame:
    folder = folder or new_run_folder(spark, "stream_hourly_orders_with_watermark")
    return _to_files(spark, hourly_orders(feed_stream(spark, base_dir, "order_headers"), lateness), folder)


# --- table-maintaining streams: appended changes ------------------------------

def _keep_changes(spark: SparkSession, stream: DataFrame, folder: str, change: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Append the rows that each micro-batch updates, as ``change`` makes them, with their
    ``batch_id``, and return all rows so far."""
    def append(batch: DataFrame, batch_id: int) -> None:
        change(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{folder}/changes")
    _run(stream.writeStream.outputMode("update").foreachBatch(append), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/changes")


def current_order_changes(stream: DataFrame) -> DataFrame:
    """Streaming aggregation holding the current version of every order in the
    state store; in update mode each micro-batch emits only the orders it
    touched, typed as the warehouse order table."""
    latest = stream.groupBy("order_id").agg(
        F.max_by("customer_id", "ingested_at").alias("customer_id"),
        F.max_by("order_ts", "ingested_at").alias("order_ts"),
        F.max_by("total_amount", "ingested_at").alias("total_amount"),
        F.max("ingested_at").alias("ingested_at"))
    return latest.select("order_id", "customer_id", F.to_date("order_ts").alias("order_date"),
                         cents_half_even("total_amount").alias("total_amount"), "ingested_at")


def stream_upsert_orders(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the warehouse order table current from the order feed.

    The current version of each order lives in the stream's state store; every
    micro-batch appends only the orders it changed, so its work grows with the batch,
    not the table.
    """
    folder = folder or new_run_folder(spark, "stream_upsert_orders")
    changes = _keep_changes(spark, current_order_changes(feed_stream(spark, base_dir, "order_headers")), folder)
    return latest_per_key(changes, "order_id", "ingested_at", ORDER_COLUMNS)


def stream_daily_revenue(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Orders and revenue per order date, corrections replacing earlier amounts, from the
    order table that :func:`stream_upsert_orders` keeps."""
    orders = stream_upsert_orders(spark, base_dir, folder or new_run_folder(spark, "stream_daily_revenue"))
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"))


def orders_with_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Streaming aggregation that brings orders and their lines together, whichever
    arrives first: each micro-batch emits the orders it touches with all lines known so
    far, one row for each line. Lines without an order wait in the state. An order's
    lines are held together there, as many as one basket has."""
    order = headers.select("order_id", F.struct("customer_id", F.to_date("order_ts").alias("sale_date")).alias("order"),
                           "ingested_at")
    line = lines.select("order_id", F.struct("order_item_id", "variant_id", "quantity").alias("line"))
    return (order.unionByName(line, allowMissingColumns=True).where("order_id IS NOT NULL").groupBy("order_id")
            .agg(F.max_by("order", "ingested_at").alias("order"), F.max("ingested_at").alias("ingested_at"),
                 F.collect_set("line").alias("lines"))
            .where("ingested_at IS NOT NULL")
            .select("order_id", "order.*", "ingested_at", F.inline("lines")))


def stream_sales_fact(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Keep the sales fact, without its running number, current from the order and line feeds.

    A later version of an order updates the rows of all its lines. Each micro-batch
    looks up product and price period for the lines it touches only.
    """
    folder = folder or new_run_folder(spark, "stream_sales_fact")
    variants = read_table(spark, base_dir, "variants")
    prices = read_table(spark, base_dir, "price_history")
    stream = orders_with_lines(feed_stream(spark, base_dir, "order_headers"), feed_stream(spark, base_dir, "order_lines"))
    changes = _keep_changes(spark, stream, folder, lambda rows: with_product_and_price(rows, variants, prices).select(
        *SALES_COLUMNS[1:], "ingested_at"))
    return latest_per_key(changes, "order_item_id", "ingested_at", SALES_COLUMNS[1:]).select(*SALES_COLUMNS[1:])


def product_units(lines: DataFrame, variants: DataFrame) -> DataFrame:
    """Running lines and units per product; each order_item_id counts once."""
    return (lines.dropDuplicates(["order_item_id"])
            .join(variants.select("variant_id", "product_id"), "variant_id")
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                       F.sum("quantity").cast("bigint").alias("units")))


def stream_product_units(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Per-product line and unit counts from the order-line stream. Each micro-batch
    appends the new counts of the products it touches."""
    folder = folder or new_run_folder(spark, "stream_product_units")
    counts = product_units(feed_stream(spark, base_dir, "order_lines"), read_table(spark, base_dir, "variants"))
    changes = _keep_changes(spark, counts, folder)
    return latest_per_key(changes, "product_id", "batch_id", ["product_id", "lines", "units"]).drop("batch_id")


def stream_flatten_program_documents(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Flat program rows from the document stream, placed by their positions in the
    document; a newer copy of a document replaces its rows.

    Each micro-batch parses its documents once and appends their flat rows, and a list of
    the documents, which says what the newest copy of each id is even if it has no rows.
    Malformed documents are listed too, with ``is_object`` false. A batch that runs again
    gets a new ``attempt``, and readers follow one attempt for each document.
    """
    folder = folder or new_run_folder(spark, "stream_flatten_program_documents")

    def append(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_documents(batch).withColumn("id", leaf_text("doc", "id")))
        attempt = F.lit(f"{batch_id}-{uuid.uuid4().hex}").alias("attempt")
        placed_rows(parsed.where("is_object")).select("*", attempt).write.mode("append").parquet(f"{folder}/rows")
        parsed.select("doc_id", "id", "received_at", "source_file", "is_object", attempt).write.mode("append").parquet(f"{folder}/documents")
    _run(feed_stream(spark, base_dir, "program_documents").writeStream.foreachBatch(append), f"{folder}/checkpoint")
    documents = spark.read.parquet(f"{folder}/documents").where("is_object")
    newest = documents.groupBy("id").agg(
        F.max_by(F.struct("doc_id", "attempt"), F.struct("received_at", "doc_id", "attempt")).alias("newest")).select("newest.*")
    return spark.read.parquet(f"{folder}/rows").join(newest, ["doc_id", "attempt"], "left_semi").drop("doc_id", "attempt")


# Reference SQL for the final state each stream reaches once the whole feed
# has arrived.
STREAM_DEDUPE_ORDER_FEED_SQL = "SELECT DISTINCT order_id, customer_id, order_ts, total_amount, ingested_at FROM order_headers"

STREAM_LATE_ORDER_ALERTS_SQL = """
SELECT order_id, order_ts, ingested_at, date_diff('microsecond', order_ts, ingested_at) / 3600000000.0 AS delay_hours
FROM (SELECT DISTINCT * FROM order_headers)
WHERE date_diff('microsecond', order_ts, ingested_at) > 168 * 3600000000
"""

STREAM_DAILY_REVENUE_SQL = """
WITH cur AS (
    SELECT CAST(order_ts AS DATE) AS order_date,
           CAST(round_even(CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) AS amount
    FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_headers)
    WHERE rn = 1
)
SELECT order_date, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS revenue FROM cur GROUP BY order_date
"""

STREAM_PRODUCT_UNITS_SQL = """
SELECT v.product_id, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM order_lines) l JOIN variants v ON v.variant_id = l.variant_id
GROUP BY v.product_id
"""

STREAM_SALES_FACT_SQL = f"SELECT * EXCLUDE (sale_id) FROM ({BUILD_SALES_FACT_SQL})"
