"""Tables that other jobs find by name in Spark's catalog.

A load writes its tables into new folders and then points the names there, so readers see
the last complete load until the next one is complete. Earlier folders stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def point_tables(spark: SparkSession, folders: dict[str, str]) -> None:
    """Let each name (``database.table``) stand for the Parquet files in its folder."""
    for database in {name.rpartition(".")[0] for name in folders} - {""}:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, folder in folders.items():
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path=folder, source="parquet")


def stored_table(spark: SparkSession, name: str) -> DataFrame | None:
    """The table, or None if the catalog doesn't have it."""
    return spark.table(name) if spark.catalog.tableExists(name) else None


def insert_columns(name: str, rows: DataFrame) -> None:
    """Append ``rows`` to a table. Columns go by name, and those that ``rows`` lacks are NULL."""
    spark = rows.sparkSession
    spark.sql(f"INSERT INTO {name} ({', '.join(rows.columns)}) SELECT * FROM {{rows}}", rows=rows)
    spark.catalog.refreshTable(name)
