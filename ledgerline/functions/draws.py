"""Deterministic random draws.

A draw depends only on a seed, a purpose label and the row's key, never on
how rows are partitioned or ordered, so generated tables are identical
however the work is split and on every rerun.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, purpose: str, *key: Column) -> Column:
    """A double in [0, 1) from a 64-bit hash of (seed, purpose, key...)."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *key)
    return (h.bitwiseAND(F.lit(_MANTISSA)) / F.lit(float(1 << 53))).cast("double")


def integer_between(seed: int, purpose: str, low: int | Column, high: int | Column, *key: Column) -> Column:
    """A whole number in [low, high], both included."""
    low_c = low if isinstance(low, Column) else F.lit(low)
    high_c = high if isinstance(high, Column) else F.lit(high)
    span = (high_c - low_c + 1).cast("double")
    return (low_c + F.floor(uniform(seed, purpose, *key) * span)).cast("long")


def pick(seed: int, purpose: str, words: list[str], *key: Column) -> Column:
    """One element of ``words`` chosen uniformly."""
    arr = F.array(*[F.lit(w) for w in words])
    idx = integer_between(seed, purpose, 1, len(words), *key).cast("int")
    return F.element_at(arr, idx)


def date_between(seed: int, purpose: str, start: Column, end: Column, *key: Column) -> Column:
    """A date in [start, end], both included."""
    days = F.datediff(end, start)
    offset = F.floor(uniform(seed, purpose, *key) * (days + 1).cast("double")).cast("int")
    return F.date_add(start, offset)


def cents_between(seed: int, purpose: str, low_cents: int, high_cents: int, *key: Column) -> Column:
    """A money amount (decimal(10,2)) between two amounts given in cents."""
    cents = integer_between(seed, purpose, low_cents, high_cents, *key)
    return (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)")
