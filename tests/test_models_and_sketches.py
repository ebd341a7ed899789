"""Models checked by held-out quality and repeatability; sketches checked
against exact answers computed here."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ledgerline.operators.current import counted_lines, current_orders, distinct_lines
from ledgerline.plans import program_analytics, sketches
from ledgerline.sources.tables import Feeds


def test_distinct_customer_estimates_are_close(spark, sf01):
    feeds = Feeds(spark, sf01)
    lines = counted_lines(feeds.order_lines, current_orders(feeds.order_headers), feeds.variants,
                          feeds.products, ["customer_id"])
    exact = {r.product_id: r.n for r in lines.groupBy("product_id").agg(
        F.countDistinct("customer_id").alias("n")).collect()}
    approx = {r.product_id: r.approx_customers for r in
              sketches.approx_distinct_customers_per_product(spark, sf01).collect()}
    assert set(approx) == set(exact)
    for p, n in exact.items():
        assert abs(approx[p] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_are_real_amounts_of_the_right_rank(spark, sf01):
    orders = current_orders(Feeds(spark, sf01).order_headers).where(F.col("amount").isNotNull())
    by_month = {}
    for r in orders.select(F.trunc("order_date", "month").alias("m"), F.col("amount").cast("double").alias("a")).collect():
        by_month.setdefault(r.m, []).append(r.a)
    for r in sketches.approx_order_amount_quantiles(spark, sf01).collect():
        values = sorted(by_month[r.month])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)


def test_heavy_variants(spark, sf01):
    lines = distinct_lines(Feeds(spark, sf01).order_lines).where(F.col("variant_id").isNotNull())
    counts = {r.variant_id: r["count"] for r in lines.groupBy("variant_id").count().collect()}
    n = sum(counts.values())
    got = {r.variant_id: r.approx_lines for r in sketches.approx_top_variants_by_lines(spark, sf01).collect()}
    assert {v for v, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[v] >= 0.005 * n and abs(got[v] - counts[v]) <= 0.001 * n for v in got)


def _current_documents_in_python(spark, base):
    """The documents the jobs keep, recomputed with Python's json module."""
    import json as pyjson
    docs = {}
    for r in Feeds(spark, base).program_documents.collect():
        try:
            body = pyjson.loads(r.body.strip())
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        key = body.get("id")
        key = key if isinstance(key, str) else (pyjson.dumps(key) if isinstance(key, (int, float, bool)) else None)
        if key not in docs or (r.received_at, r.doc_id) > docs[key][0]:
            docs[key] = ((r.received_at, r.doc_id), body)
    return [b for _, b in docs.values()]


def test_distinct_works_estimates_are_close(spark, sf01):
    exact = {}
    for doc in _current_documents_in_python(spark, sf01):
        orchestra = doc.get("orchestra")
        if not isinstance(orchestra, str):
            continue
        works = doc.get("works") if isinstance(doc.get("works"), list) else []
        ids = exact.setdefault(orchestra, set())
        ids.update(w["ID"] for w in works if isinstance(w, dict) and isinstance(w.get("ID"), str))
    got = {r.orchestra: r.approx_works for r in
           program_analytics.approx_distinct_works_per_orchestra(spark, sf01).collect()}
    assert set(got) == set(exact)
    for o, ids in exact.items():
        assert abs(got[o] - len(ids)) <= (2 if len(ids) < 40 else 0.05 * len(ids))


def test_soloist_communities_match_union_find(spark, sf001):
    from ledgerline.plans import graphs
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for doc in _current_documents_in_python(spark, sf001):
        names = set()
        for w in doc.get("works") if isinstance(doc.get("works"), list) else []:
            sol = w.get("soloists") if isinstance(w, dict) else None
            for s in sol if isinstance(sol, list) else []:
                name = s.get("soloistName") if isinstance(s, dict) else None
                if isinstance(name, str) and name.strip():
                    names.add(name.strip())
        names = sorted(names)
        for n in names:
            parent.setdefault(n, n)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.soloist_name: (r.component_id, r.component_size)
           for r in graphs.soloist_collaboration_components(spark, sf001).collect()}
    assert got == expected


def test_co_purchase_components_follow_the_edges(spark, sf001):
    from ledgerline.plans import graphs
    feeds = Feeds(spark, sf001)
    lines = counted_lines(feeds.order_lines, current_orders(feeds.order_headers), feeds.variants,
                          feeds.products, [])
    baskets = {}
    for r in lines.select("order_id", "product_id").distinct().collect():
        baskets.setdefault(r.order_id, set()).add(r.product_id)
    pairs = {}
    for items in baskets.values():
        items = sorted(items)
        for i, a in enumerate(items):
            for b in items[i + 1:]:
                pairs[(a, b)] = pairs.get((a, b), 0) + 1
    edges = {k for k, v in pairs.items() if v >= 3}
    got = {r.product_id: (r.component_id, r.component_size)
           for r in graphs.co_purchase_product_components(spark, sf001).collect()}
    assert set(got) == {p for e in edges for p in e}
    for a, b in edges:
        assert got[a][0] == got[b][0]
    sizes = {}
    for comp, _ in got.values():
        sizes[comp] = sizes.get(comp, 0) + 1
    assert all(size == sizes[comp] and comp == min(p for p, v in got.items() if v[0] == comp)
               for comp, size in got.values())


def test_co_purchase_pagerank_matches_power_iteration(spark, sf001):
    from ledgerline.plans import graphs
    edges = [(r.src, r.dst, r.weight) for r in graphs.co_purchase_edges(spark, sf001).collect()]
    nbr = {}
    for a, b, w in edges:
        nbr.setdefault(a, {})[b] = w
        nbr.setdefault(b, {})[a] = w
    nodes = sorted(nbr)
    out = {q: sum(nbr[q].values()) for q in nodes}
    rank = {p: 1 / len(nodes) for p in nodes}
    for _ in range(300):
        rank = {p: 0.15 / len(nodes) + 0.85 * sum(rank[q] * w / out[q] for q, w in nbr[p].items()) for p in nodes}
    got = {r.product_id: r.rank for r in graphs.product_copurchase_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert all(abs(got[p] - rank[p]) <= 1e-4 * rank[p] for p in nodes)
