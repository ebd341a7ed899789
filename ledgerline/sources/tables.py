"""Raw feed tables, read as Parquet against declared schemas.

Reading against a declared schema (instead of inferring one) keeps the
jobs stable when a file's metadata drifts, and lets Spark prune columns
and push filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_SCHEMAS: dict[str, T.StructType] = {
    "products": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
    ]),
    "variants": T.StructType([
        T.StructField("variant_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("variant_name", T.StringType()),
        T.StructField("launch_date", T.DateType()),
        T.StructField("discontinue_date", T.DateType()),
    ]),
    "price_history": T.StructType([
        T.StructField("price_id", T.LongType()),
        T.StructField("variant_id", T.LongType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
    ]),
    "shoppers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("contact_number", T.StringType()),
        T.StructField("shipping_address", T.StringType()),
        T.StructField("billing_address", T.StringType()),
    ]),
    "order_headers": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_ts", T.TimestampNTZType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]),
    "order_lines": T.StructType([
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("variant_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("price", T.DecimalType(10, 2)),
    ]),
    "program_documents": T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]),
    "store_purchases": T.StructType([
        T.StructField("purchase_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("bought_on", T.DateType()),
    ]),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table (``<base_dir>/<name>.parquet``) with its declared schema."""
    reader = spark.read
    schema = RAW_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


class Feeds:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
