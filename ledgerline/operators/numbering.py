"""Gap-free row numbering in a total order, without a single-partition sort.

``row_number()`` over an unpartitioned window sends every row to one task.
Instead the rows are range-partitioned on the order, sorted within each
partition, and tagged with their partition and local position; the stored
result is then offset by the running count of the partitions before it. Only
one row per partition ever reaches the small offset table, which is why it
can be broadcast safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str,
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows ``start, start+1, ...`` by ``order``.

    ``order`` should be a total order (ties are numbered in an arbitrary but
    fixed way). Ascending columns put NULLs first. The range-partitioned copy is
    checkpointed because range bounds are sampled and could move if the rows
    were recomputed.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(partitions, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_row_tag", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    part = F.shiftright(F.col("_row_tag"), _LOCAL_BITS)
    local = F.col("_row_tag").bitwiseAND((1 << _LOCAL_BITS) - 1)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = (ranged.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("long")))
    return numbered.drop("_part", "_offset", "_row_tag")


def running_offsets(df: DataFrame, order: Sequence[Column | str], weight: str, name: str,
                    partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the sum of ``weight`` over all rows before this one
    in ``order`` (an exclusive running total, 0 for the first row).

    Used to number child rows in their parents' order without sorting the
    children: each parent gets the offset of its first child, and a child's
    number is its parent's offset plus its position inside the parent. Only the
    parents are range-partitioned and stored; within each range partition a
    window adds up the weights, and one total per partition is broadcast.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialize(df.repartitionByRange(partitions, *order_cols)
                         .withColumn("_part", F.spark_partition_id()))
    before = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    sizes = ranged.groupBy("_part").agg(F.sum(weight).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_base"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_base") + F.col("_local")).cast("long"))
            .drop("_part", "_base", "_local"))
