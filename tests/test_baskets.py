"""Products bought together."""

from __future__ import annotations

from ledgerline.operators.baskets import product_pairs


def test_pairs_match_a_plain_count(spark):
    baskets = {1: [1, 2, 3], 2: [1, 2], 3: [2, 1, 1], 4: [3, 1], 5: [4]}
    lines = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "order_id long, product_id long")
    assert sorted(map(tuple, product_pairs(lines, 2, 3).collect())) == [(1, 2, 3), (1, 3, 2)]
