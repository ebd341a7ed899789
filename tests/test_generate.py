"""Laws of the stand-in generators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import generate, warehouse
from ledgerline.sources.tables import Feeds


def test_customers(spark, sf001):
    df = generate.generate_customers(spark, sf001)
    rows = df.collect()
    n = Feeds(spark, sf001).shoppers.count()
    assert sorted(r.customer_id for r in rows) == list(range(1, n + 1))
    real = {r.email for r in Feeds(spark, sf001).shoppers.collect()}
    for r in rows:
        assert r.name and r.shipping_address and r.billing_address
        local, _, domain = r.email.partition("@")
        assert local and domain and r.email.count("@") == 1 and r.email not in real
        assert len(r.contact_number) == 10 and r.contact_number.isascii() and r.contact_number.isdigit()
    assert any(r.shipping_address != r.billing_address for r in rows)


def test_same_rows_however_split(spark, sf001):
    a = generate.customers_frame(spark, 300)
    b = generate.customers_frame(spark, 300).repartition(7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_products_are_numbered_by_category_then_name(spark, sf001):
    rows = generate.generate_products(spark, sf001).orderBy("product_id").collect()
    assert [r.product_id for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.product_category, r.product_name) for r in rows]
    assert keys == sorted(keys)


def test_variants(spark, sf001):
    rows = generate.generate_variants(spark, sf001).orderBy("variant_id").collect()
    assert [r.variant_id for r in rows] == list(range(1, len(rows) + 1))
    per = {}
    for r in rows:
        per.setdefault(r.product_id, []).append(r.variant_id)
        prefix, word = r.variant_name.split(" ")
        assert prefix in generate.VARIANT_PREFIXES and word[0].isupper() and word[1:].islower()
        assert dt.date(2020, 1, 1) <= r.launch_date <= dt.date(2022, 1, 1)
        assert r.launch_date <= r.discontinue_date <= dt.date(2023, 6, 1)
    assert all(1 <= len(v) <= 3 and v == list(range(v[0], v[0] + len(v))) for v in per.values())
    assert list(per) == sorted(per)
    assert len(per) == Feeds(spark, sf001).products.count()


def test_price_history_chains(spark, sf001):
    rows = generate.generate_price_history(spark, sf001).orderBy("price_id").collect()
    n = Feeds(spark, sf001).variants.count()
    assert len(rows) == 3 * n and [r.price_id for r in rows] == list(range(1, 3 * n + 1))
    for i in range(0, len(rows), 3):
        a, b, c = rows[i:i + 3]
        assert a.variant_id == b.variant_id == c.variant_id
        assert dt.date(2022, 1, 1) <= a.start_date <= dt.date(2022, 6, 1)
        assert b.start_date == a.end_date and c.start_date == b.end_date
        for r in (a, b, c):
            assert r.start_date <= r.end_date <= dt.date(2024, 6, 1)
            assert Decimal("10.00") <= r.price <= Decimal("100.00")
    assert [rows[i].variant_id for i in range(0, len(rows), 3)] == sorted(rows[i].variant_id for i in range(0, len(rows), 3))


def test_orders(spark, sf001):
    rows = generate.generate_orders(spark, sf001).collect()
    feeds = Feeds(spark, sf001)
    assert sorted(r.order_id for r in rows) == list(range(1, feeds.order_headers.select("order_id").distinct().count() + 1))
    known = {r.customer_id for r in feeds.shoppers.collect()}
    for r in rows:
        assert r.customer_id in known
        assert dt.date(2022, 6, 1) <= r.order_date <= dt.date(2024, 6, 1)
        assert Decimal("50.00") <= r.total_amount <= Decimal("500.00")


def test_order_items_spend_each_total(spark, sf001):
    lines = generate.generate_order_items(spark, sf001)
    orders = warehouse.conform_orders(Feeds(spark, sf001).order_headers).where(F.col("total_amount") > 0)
    rows = lines.orderBy("order_item_id").collect()
    assert [r.order_item_id for r in rows] == list(range(1, len(rows) + 1))
    by_order = {}
    for r in rows:
        by_order.setdefault(r.order_id, []).append(r)
    totals = {r.order_id: r.total_amount for r in orders.collect()}
    assert set(by_order) == set(totals)
    for oid, ls in by_order.items():
        assert all(Decimal("10.00") <= r.price <= Decimal("100.00") and 1 <= r.quantity <= 3 for r in ls[:-1])
        spent = sum(r.quantity * r.price for r in ls)
        assert abs(spent - totals[oid]) <= Decimal("0.005") * ls[-1].quantity


@pytest.mark.parametrize("table", ["customer", "product", "variant", "price_history", "order",
                                   "order_item", "sales"])
def test_warehouse_fill_writes_every_table(spark, sf001, table, tmp_path_factory):
    if not hasattr(test_warehouse_fill_writes_every_table, "result"):
        test_warehouse_fill_writes_every_table.result = {
            r.table_name: r.rows_written for r in generate.generate_commerce_warehouse(spark, sf001).collect()}
    result = test_warehouse_fill_writes_every_table.result
    assert result[table] > 0
    assert result["sales"] == result["order_item"]
