"""Operators checked against brute-force Python on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.allocation import allocate_budget, allocate_in_rounds
from ledgerline.operators.asof import asof_lookup, merged_asof_lookup
from ledgerline.operators.checks import key_violations, key_words, orphan_references
from ledgerline.operators.current import current_orders
from ledgerline.operators.graph import component_sizes, connected_components, pagerank
from ledgerline.operators.numbering import number_rows
from ledgerline.operators.sequence import running_totals


def test_number_rows_is_gap_free_and_ordered(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice([None, 1, 2, 3]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    for parts in (1, 3, 8):
        got = number_rows(df.repartition(parts), ["a", "b", "c"], "n", partitions=parts).collect()
        expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        by_n = sorted(got, key=lambda r: r.n)
        assert [r.n for r in by_n] == list(range(1, 501))
        assert [(r.a, r.b, r.c) for r in by_n] == expected


def test_number_rows_of_empty_frame(spark):
    df = spark.createDataFrame([], "a int")
    assert number_rows(df, ["a"], "n").count() == 0


def test_asof_lookup_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.date(2024, 1, 1)
    periods = [(pid, rnd.choice([1, 2, 3, None]), base + dt.timedelta(days=rnd.randint(0, 60)), rnd.randint(1, 9))
               for pid in range(1, 80)]
    periods.append((200, 1, None, 5))  # a period without a start never matches
    lines = [(lid, rnd.choice([1, 2, 3, 4, None]), base + dt.timedelta(days=rnd.randint(-5, 70)))
             for lid in range(1, 300)]
    right = spark.createDataFrame(periods, "pid long, key int, start date, val int")
    left = spark.createDataFrame(lines, "lid long, key int, day date")
    got = {r.lid: (r.pid, r.val) for r in asof_lookup(left, right, "key", "day", "start", "pid",
                                                       ["pid", "val"]).collect()}
    for lid, key, day in lines:
        cands = [p for p in periods if p[1] is not None and p[1] == key and p[2] is not None and p[2] <= day]
        best = max(cands, key=lambda p: (p[2], p[0])) if cands else None
        assert got[lid] == ((best[0], best[3]) if best else (None, None))


def test_current_orders_pick_latest_version_and_round_half_even(spark):
    t = dt.datetime(2024, 1, 1, 10)
    rows = [(1, 7, t, 2.675, t), (1, 7, t, 2.675, t), (1, 8, t, 10.125, t + dt.timedelta(days=1)),
            (2, None, t, None, t), (3, 9, t, -0.125, t)]
    df = spark.createDataFrame(rows, "order_id long, customer_id long, order_ts timestamp_ntz, "
                                     "total_amount double, ingested_at timestamp_ntz")
    got = {r.order_id: (r.customer_id, r.amount) for r in current_orders(df).collect()}
    assert got == {1: (8, Decimal("10.12")), 2: (None, None), 3: (9, Decimal("-0.12"))}


def test_allocation_cases(spark):
    cases = [  # budget, [(quantity, price)], expected kept lines
        ("100.00", [(2, "30.00"), (1, "40.00"), (1, "10.00")], [(2, "30.00"), (1, "40.00")]),
        ("100.00", [(3, "50.00")], [(3, "33.33")]),
        ("50.05", [(1, "50.00"), (2, "10.00")], [(1, "50.00"), (2, "0.02")]),
        ("50.01", [(1, "50.00"), (3, "10.00")], [(1, "50.00"), (3, "0.00")]),
    ]
    rows = [(i, k, Decimal(b), q, Decimal(p)) for i, (b, cands, _) in enumerate(cases)
            for k, (q, p) in enumerate(cands)]
    df = spark.createDataFrame(rows, "order_id int, seq int, budget decimal(10,2), quantity int, price decimal(10,2)")
    got = allocate_budget(df).orderBy("order_id", "seq").collect()
    for i, (_, _, expected) in enumerate(cases):
        assert [(r.quantity, r.price) for r in got if r.order_id == i] == [(q, Decimal(p)) for q, p in expected]


def test_rounds_draw_few_lines_in_vain_and_spend_the_same(spark):
    budgets = spark.createDataFrame([(i, Decimal(b)) for i, b in enumerate(["0.50", "7.00", "99.99", "250.00", "3000.00"])], "order_id int, budget decimal(10,2)")
    drawn = []

    def draw(candidates):
        drawn.append(candidates.count())
        return candidates.withColumn("quantity", (F.col("seq") % 3 + 1).cast("int")).withColumn(
            "price", ((F.col("seq") * 7 + F.col("order_id")) % 11 + 1).cast("decimal(10,2)"))
    columns = ["order_id", "seq", "quantity", "price"]
    rounds = allocate_in_rounds(budgets, draw).select(columns).collect()
    assert sum(drawn) <= 3 * len(rounds)
    at_once = draw(budgets.select("*", F.explode(F.sequence(F.lit(1), F.lit(600))).alias("seq")))
    assert sorted(rounds) == sorted(allocate_budget(at_once).select(columns).collect())


def test_running_totals_match_sequential_sums(spark):
    rnd = random.Random(5)
    base = dt.datetime(2024, 1, 1)
    rows = [(rnd.choice([1, 2, 3]), i, base + dt.timedelta(days=rnd.randint(0, 120), seconds=rnd.randint(0, 9)),
             None if rnd.random() < 0.1 else Decimal(rnd.randint(1, 999)) / 100) for i in range(400)]
    df = spark.createDataFrame(rows, "c int, o int, ts timestamp_ntz, amt decimal(10,2)")
    got = {r.o: (r.seq, r.total) for r in running_totals(df, "c", "ts", "o", "amt", "seq", "total").collect()}
    for c in (1, 2, 3):
        mine = sorted((r for r in rows if r[0] == c), key=lambda r: (r[2], r[1]))
        total = Decimal(0)
        for n, r in enumerate(mine, start=1):
            total += r[3] or 0
            assert got[r[1]] == (n, total)


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    nodes = list(range(1, 120))
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    chain = [(i, i + 1) for i in range(200, 230)]  # a long path needs many rounds
    nodes += list(range(200, 231))
    edges += chain
    v = spark.createDataFrame([(n,) for n in nodes], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: (r.component, r.component_size) for r in component_sizes(connected_components(v, e)).collect()}
    assert got == _components(nodes, edges)


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 3.0), (2, 3, 5.0), (1, 3, 4.0), (3, 4, 3.0), (4, 5, 6.0), (5, 1, 3.0)]
    got = {r.id: r.rank for r in pagerank(spark.createDataFrame(edges, "src long, dst long, weight double")).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    nbr = {n: {} for n in nodes}
    for a, b, w in edges:
        nbr[a][b] = nbr[a].get(b, 0) + w
        nbr[b][a] = nbr[b].get(a, 0) + w
    rank = {n: 1 / len(nodes) for n in nodes}
    for _ in range(500):
        rank = {p: 0.15 / len(nodes) + 0.85 * sum(rank[q] * nbr[q][p] / sum(nbr[q].values())
                                                  for q in nodes if p in nbr[q]) for p in nodes}
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for n in nodes:
        assert abs(got[n] - rank[n]) <= 1e-4 * rank[n]


def test_text_rules(spark):
    from ledgerline.functions.text import email_key, name_key
    # made-up names: decomposed accent, padding and inner spacing
    df = spark.createDataFrame([("  José   Alba ", " Mail@X.Example "), ("José Alba", "   ")], "n string, e string")
    rows = df.select(name_key("n").alias("n"), email_key("e").alias("e")).collect()
    assert rows[0].n == rows[1].n == "José Alba"
    assert rows[0].e == "mail@x.example" and rows[1].e is None


def test_running_offsets_match_prefix_sums(spark):
    from ledgerline.operators.numbering import running_offsets
    rnd = random.Random(9)
    rows = [(None if i == 0 else f"k{rnd.randint(0, 10**6):07d}-{i}", rnd.randint(0, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, w long")
    got = {r.k: r.off for r in running_offsets(df, ["k"], "w", "off", partitions=5).collect()}
    total = 0
    for k, w in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "")):
        assert got[k] == total
        total += w


def test_key_violations_with_null_and_repeated_keys(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e"), (None, "f")]
    df = spark.createDataFrame(rows, "k long, v string")
    got = {(r.key_value, r.row_count, r.distinct_rows) for r in key_violations(df, "k", "t").collect()}
    assert got == {(1, 2, 1), (2, 2, 2), (None, 3, 2)}


def test_key_checks_match_counting_every_key(spark):
    rnd = random.Random(11)
    near = [rnd.choice([None, -65, -64, -1, 0, 63, 64, 2 ** 63 - 1, -2 ** 63, *range(200)]) for _ in range(400)]
    held = [None, 0, 64, -64, 2 ** 63 - 1, *range(0, 200, 3)]
    df = spark.createDataFrame([(k, i % 2) for i, k in enumerate(near)], "k long, v int")
    parents = spark.createDataFrame([(k,) for k in held], "p long")
    bad = {k for k in near if k is None or near.count(k) > 1}
    for key in ("k", "text"):  # text keys are counted one by one
        rows = df.withColumn("text", F.col("k").cast("string"))
        got = {(r.key_value and int(r.key_value), r.row_count, r.distinct_rows) for r in key_violations(rows, key, "t").collect()}
        assert got == {(k, near.count(k), len({i % 2 for i, x in enumerate(near) if x == k})) for k in bad}
        orphans = orphan_references(rows, key, parents.select(F.col("p").cast(rows.schema[key].dataType).alias("p")), "p", "r").collect()
        assert {(int(r.key_value), r.row_count) for r in orphans} == {(k, near.count(k)) for k in set(near) - set(held)}


def test_neighbouring_keys_shrink_to_few_words(spark):
    words = key_words(spark.range(0, 64_000, 1, 4), "id")
    assert words.count() == 1000
    assert words.agg(F.sum(F.bit_count("bits")), F.sum("rows")).first()[:] == (64_000, 64_000)


@pytest.mark.parametrize("slice_events", [1_000_000, 40, 1])
def test_merged_asof_lookup_matches_brute_force(spark, slice_events):
    rnd = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    some_time = lambda: rnd.choice([None, *[start + dt.timedelta(hours=rnd.randint(0, 300)) for _ in range(20)]])
    some_key = lambda: rnd.choice([None, 1, 1, 1, 1, 2, 3])
    right = [(i, some_key(), some_time(), rnd.choice([None, i])) for i in range(300)] + [(900, 4, start, None)]
    left = [(i, some_key(), some_time()) for i in range(400)] + [(900, 4, start), (901, 5, start)]
    periods = spark.createDataFrame(right, "pid long, key int, since timestamp, val long")
    rows = spark.createDataFrame(left, "lid long, key int, at timestamp")

    def expected(key, at):
        fits = [p for p in right if key is not None and at is not None and p[1] == key and p[2] is not None and p[2] <= at]
        best = max(fits, key=lambda p: (p[2], p[0]), default=None)
        return (best[0], best[3]) if best else (None, None)

    found = merged_asof_lookup(rows, periods, "key", "at", "since", "pid", ["pid", "val"], slice_events=slice_events)
    assert sorted((r.lid, (r.pid, r.val)) for r in found.collect()) == [(i, expected(k, t)) for i, k, t in left]
    kept = merged_asof_lookup(rows, periods, "key", "at", "since", "pid", ["pid"], "drop", slice_events)
    assert sorted(r.lid for r in kept.collect()) == [i for i, k, t in left if expected(k, t)[0] is not None]


def test_merged_asof_lookup_can_insist_on_a_match(spark):
    periods = spark.createDataFrame([(1, 7, 10)], "pid long, key int, since int")
    rows = lambda at: spark.createDataFrame([(7, at)], "key int, at int")
    lookup = lambda at: merged_asof_lookup(rows(at), periods, "key", "at", "since", "pid", ["pid"], "fail").collect()
    assert [r.pid for r in lookup(10)] == [1]
    with pytest.raises(Exception, match="no match for key 7"):
        lookup(9)


def test_merged_asof_lookup_cuts_a_long_history(spark):
    """One key with nearly all rows; no slice holds much more than its share."""
    from ledgerline.operators.asof import _time_cuts

    events = spark.range(200_000).select(F.when(F.col("id") < 100, 2).otherwise(1).alias("_by"), (F.col("id") * 7919 % 200_003).alias("_at"))
    cuts = _time_cuts(events, 10_000).collect()
    assert [r["_by"] for r in cuts] == [1]
    edges = [-1, *cuts[0]["_cuts"], 200_003]
    assert len(edges) > 20 and max(b - a for a, b in zip(edges, edges[1:])) < 15_000
