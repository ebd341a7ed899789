"""Uniform random choice of a parent row for every row, with replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from ..functions.draws import integer_between
from .numbering import number_rows

# A larger pool is not broadcast.
BROADCAST_POOL = 100_000


def pick_uniform(rows: DataFrame, pool: DataFrame, pool_key: str, seed: int, purpose: str,
                 *draw_key: Column) -> DataFrame:
    """Attach ``pool_key`` of a uniformly drawn row of ``pool`` to every row.

    The pool's distinct keys are numbered 1..m without gaps; each row draws a
    number from (seed, purpose, draw_key) and joins on it. The draw does not
    depend on partitioning, and the join is an ordinary equi-join (broadcast
    when the pool is small, a shuffle join otherwise), never a cross product.
    Of a large pool, each task holds its part in memory, and the rows pass by unsorted.
    """
    numbered = number_rows(pool.select(pool_key).distinct(), [pool_key], "_slot")
    m = numbered.count()
    drawn = rows.withColumn("_slot", integer_between(seed, purpose, 1, m, *draw_key))
    return drawn.join(numbered if m <= BROADCAST_POOL else numbered.hint("shuffle_hash"), "_slot").drop("_slot")
