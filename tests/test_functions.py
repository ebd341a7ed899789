"""Column functions against Python's decimal arithmetic on generated values."""

from __future__ import annotations

from decimal import ROUND_DOWN, ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions.money import cents_half_even, truncated_mean

amounts = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-10**7, max_value=10**7).map(lambda c: c / 1000.0),  # many exact halves
)


@settings(max_examples=20, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=40))
def test_cents_half_even_follows_the_shortest_decimal_form(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.c for r in df.select(cents_half_even("x").alias("c")).collect()]
    expected = [Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for v in values]
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=-10**6, max_value=10**8), min_size=1, max_size=30))
def test_truncated_mean(spark, cents):
    df = spark.createDataFrame([(Decimal(c) / 100,) for c in cents], "a decimal(10,2)")
    got = df.agg(truncated_mean(F.sum("a"), F.count("a")).alias("m")).first().m
    mean = Decimal(sum(cents)) / 100 / len(cents)
    assert got == mean.quantize(Decimal("0.000001"), ROUND_DOWN)
