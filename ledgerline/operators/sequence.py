"""Per-key sequences that stay balanced when one key holds most rows.

A window partitioned only by a customer sends all of that customer's rows to
one task. These operators split each key's rows into time buckets (calendar
days), prefix-sum small per-bucket aggregates (at most one row per key and
day, so bounded by the calendar), and run the fine-grained window per (key,
bucket), so a hot key is spread over as many tasks as it has active days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, key: str, time_col: str, tiebreak: str, value: str,
                   seq_name: str, total_name: str) -> DataFrame:
    """Add ``seq_name`` (1, 2, ... within ``key`` ordered by ``time_col`` then
    ``tiebreak``) and ``total_name`` (running sum of ``value`` up to and including
    the row; NULL values count as 0)."""
    bucketed = df.withColumn("_bucket", F.date_trunc("day", F.col(time_col)))
    per_bucket = bucketed.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.coalesce(F.col(value), F.lit(0))).alias("_s"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        key, "_bucket",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s0"))
    within = Window.partitionBy(key, "_bucket").orderBy(time_col, tiebreak)
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = bucketed.select(
        "*", F.row_number().over(within).alias("_rn"),
        F.sum(F.coalesce(F.col(value), F.lit(0))).over(upto).alias("_rs"))
    out = local.join(offsets, [key, "_bucket"])
    return (out.withColumn(seq_name, (F.col("_n0") + F.col("_rn")).cast("int"))
            .withColumn(total_name, F.col("_s0") + F.col("_rs"))
            .drop("_bucket", "_n0", "_s0", "_rn", "_rs"))
