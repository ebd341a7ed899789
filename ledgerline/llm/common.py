"""What the corpus operators share: the tables, and how text and rows are held."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path


def read_corpus(spark: SparkSession, base_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def packed(rows: DataFrame) -> DataFrame:
    """Each row as one struct ``row``, so that helper columns can't clash with its
    own; ``unpacked`` restores the columns."""
    return rows.select(F.struct("*").alias("row"))


def unpacked(rows: DataFrame) -> DataFrame:
    return rows.select("row.*")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents that no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles while very many small objects are made
    that have none. It would walk through them again and again."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()
