"""Table contracts: the typed shape of every warehouse and program table.

A contract is a Spark schema plus what Spark's Parquet tables do not
enforce themselves: declared text widths, required columns, the primary
key, references to parent tables and an identity column. Jobs use contracts
to create empty tables and conform loaded rows to the warehouse types.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .functions.money import cents_half_even


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str
    width: int | None = None
    required: bool = False


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent table, parent column)
    identity: str | None = None

    @property
    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c.name, _parse(c.type), not c.required,
                          {"maxLength": c.width} if c.width else {})
            for c in self.columns])

    def column(self, name: str) -> ColumnSpec:
        return next(c for c in self.columns if c.name == name)


_SIMPLE = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "date": T.DateType(),
           "double": T.DoubleType(), "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType()}


def _parse(type_name: str) -> T.DataType:
    if type_name.startswith("decimal("):
        precision, scale = type_name[len("decimal("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE[type_name]


def _c(name: str, type_name: str, width: int | None = None, required: bool = False) -> ColumnSpec:
    return ColumnSpec(name, type_name, width, required)


# The seven commerce warehouse tables (keys widened to 64 bits).
WAREHOUSE: dict[str, TableContract] = {
    "customer": TableContract("customer", (
        _c("customer_id", "bigint", required=True), _c("name", "string", 100), _c("email", "string", 100),
        _c("contact_number", "string", 10), _c("shipping_address", "string", 255),
        _c("billing_address", "string", 255)), ("customer_id",)),
    "product": TableContract("product", (
        _c("product_id", "bigint", required=True), _c("product_category", "string", 100),
        _c("product_name", "string", 100)), ("product_id",)),
    "variant": TableContract("variant", (
        _c("variant_id", "bigint", required=True), _c("product_id", "bigint"), _c("variant_name", "string", 100),
        _c("launch_date", "date"), _c("discontinue_date", "date")), ("variant_id",),
        (("product_id", "product", "product_id"),)),
    "price_history": TableContract("price_history", (
        _c("price_id", "bigint", required=True), _c("variant_id", "bigint"), _c("price", "decimal(10,2)"),
        _c("start_date", "date"), _c("end_date", "date")), ("price_id",),
        (("variant_id", "variant", "variant_id"),)),
    "order": TableContract("order", (
        _c("order_id", "bigint", required=True), _c("customer_id", "bigint"), _c("order_date", "date"),
        _c("total_amount", "decimal(10,2)")), ("order_id",), (("customer_id", "customer", "customer_id"),)),
    "order_item": TableContract("order_item", (
        _c("order_item_id", "bigint", required=True), _c("order_id", "bigint"), _c("variant_id", "bigint"),
        _c("quantity", "int"), _c("price", "decimal(10,2)")), ("order_item_id",),
        (("order_id", "order", "order_id"), ("variant_id", "variant", "variant_id"))),
    "sales": TableContract("sales", (
        _c("sale_id", "bigint", required=True), _c("order_item_id", "bigint"), _c("order_id", "bigint"),
        _c("customer_id", "bigint"), _c("product_id", "bigint"), _c("variant_id", "bigint"),
        _c("price_id", "bigint"), _c("quantity", "int"), _c("sale_date", "date")), ("sale_id",),
        (("order_id", "order", "order_id"), ("customer_id", "customer", "customer_id"),
         ("product_id", "product", "product_id"), ("variant_id", "variant", "variant_id"),
         ("price_id", "price_history", "price_id"))),
}

# The five normalised concert-program tables.
PROGRAM_TABLES: dict[str, TableContract] = {
    "concert": TableContract("concert", (
        _c("SerialNo", "bigint", required=True), _c("Season", "string", 50), _c("OrchestraName", "string", 100),
        _c("ConcertDate", "string", 30), _c("ConcertEventType", "string", 100), _c("ConcertVenue", "string", 100),
        _c("ConcertLocation", "string", 100), _c("ConcertTime", "string", 20), _c("IntervalOrNot", "string", 20)),
        ("SerialNo",), identity="SerialNo"),
    "program": TableContract("program", (
        _c("ProgramID", "string", 20, required=True), _c("SerialNo", "bigint"), _c("ConductorName", "string", 100)),
        ("ProgramID",), (("SerialNo", "concert", "SerialNo"),)),
    "work": TableContract("work", (
        _c("WorkID", "string", 20, required=True), _c("ProgramID", "string", 20), _c("WorkTitle", "string", 200),
        _c("ComposerName", "string", 100)), ("WorkID",), (("ProgramID", "program", "ProgramID"),)),
    "soloist": TableContract("soloist", (
        _c("SerialNo", "bigint", required=True), _c("WorkID", "string", 20), _c("SoloistName", "string", 100, True),
        _c("SoloistRoles", "string", 10), _c("SoloistInstrument", "string", 50)), ("SerialNo", "SoloistName"),
        (("SerialNo", "concert", "SerialNo"), ("WorkID", "work", "WorkID"))),
    "movement": TableContract("movement", (
        _c("WorkID", "string", 20), _c("Movement", "string", 200)), (), (("WorkID", "work", "WorkID"),)),
}

# Programs loaded from JSON files, one row for each document of a file.
PROGRAM_FILE_ROWS = TableContract("program_file_rows", (
    _c("program_no", "bigint"), _c("source_file", "string"), _c("file_pos", "int"), _c("Season", "string", 8),
    _c("OrchestraName", "string", 50), _c("ProgramID", "string", 6), _c("ID", "string", 100), _c("concerts", "int"),
    _c("works", "int")), ("program_no",), identity="program_no")


def create_table(spark: SparkSession, contract: TableContract, path: str) -> DataFrame:
    """Create an empty Parquet table with the contract's schema at ``path``."""
    spark.createDataFrame([], contract.schema).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _conform(col: Column, source: T.DataType, target: T.DataType) -> Column:
    if isinstance(target, T.DecimalType) and isinstance(source, (T.DoubleType, T.FloatType)):
        return cents_half_even(col).cast(target)
    if isinstance(target, T.DateType) and isinstance(source, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(col)
    return col.cast(target)


def conform_schema(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the contract's columns in order, cast to its types (ANSI casts;
    floating amounts are rounded to cents half-to-even, date-times keep their
    date). Missing columns become typed NULLs."""
    types = dict(df.dtypes)
    cols = []
    for spec, fld in zip(contract.columns, contract.schema.fields):
        if spec.name in types:
            cols.append(_conform(F.col(spec.name), df.schema[spec.name].dataType, fld.dataType).alias(spec.name))
        else:
            cols.append(F.lit(None).cast(fld.dataType).alias(spec.name))
    return df.select(*cols)
