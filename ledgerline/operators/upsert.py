"""Keep-the-latest merge of keyed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, version: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in (key, version) must be copies. Each column is picked with
    ``max_by`` so the aggregation combines map-side before the shuffle.
    """
    aggs = [F.max_by(c, version).alias(c) for c in columns if c not in (key, version)]
    return df.groupBy(key).agg(*aggs, F.max(version).alias(version)).select(key, *[
        c for c in columns if c != key])


def upsert_latest(table: DataFrame, batch: DataFrame, key: str, version: str) -> DataFrame:
    """Merge ``batch`` into ``table``: a batch row replaces the stored row of
    its key only when its ``version`` is later; new keys are inserted; nothing
    is deleted. Applying the same batch twice gives the same table."""
    columns = table.columns
    return latest_per_key(table.unionByName(batch.select(*columns)), key, version, columns)
