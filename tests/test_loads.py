"""Loads of catalog tables run again, also after a stop midway."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loading, warehouse
from ledgerline.plans.loading import append_purchases
from ledgerline.sources.tables import read_table
from tests.oracle import assert_same_rows


@pytest.fixture
def database() -> str:
    return f"test_{uuid.uuid4().hex[:12]}"


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _stop(*_):
    raise RuntimeError("stopped midway")


def test_a_rerun_replaces_the_loaded_tables(spark, sf001, database, monkeypatch):
    tables = ["customer", "product", "variant", "price_history", "order", "order_item", "sales"]
    loaded = lambda: {name: spark.table(f"{database}.`{name}`") for name in tables}
    counts = loading.load_commerce_warehouse(spark, sf001, database).collect()
    first = loaded()
    with monkeypatch.context() as patch:
        patch.setattr(loading, "sales_fact", _stop)
        with pytest.raises(RuntimeError):
            loading.load_commerce_warehouse(spark, sf001, database)
    assert loaded()["sales"].inputFiles() == first["sales"].inputFiles()

    again = loading.load_commerce_warehouse(spark, sf001, database).collect()
    second = loaded()
    assert sorted(again) == sorted(counts)
    assert second["sales"].inputFiles() != first["sales"].inputFiles()
    assert all(_same(first[name], second[name]) for name in tables)


def test_merging_the_same_batch_again_changes_nothing(spark, sf001, database):
    first = warehouse.merge_order_updates(spark, sf001, table=f"{database}.orders")
    second = warehouse.merge_order_updates(spark, sf001, table=f"{database}.orders")
    assert _same(first, second) and _same(spark.table(f"{database}.orders"), first)


def test_a_refresh_that_stopped_between_its_tables_is_done_again(spark, sf001, database, monkeypatch):
    names = f"{database}.orders", f"{database}.sales"
    warehouse.refresh_sales(spark, sf001, *names, until=warehouse.REFRESH_T1)
    point = warehouse.point_tables

    def stop_before_orders(session, folders):
        _stop() if names[0] in folders else point(session, folders)
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "point_tables", stop_before_orders)
        with pytest.raises(RuntimeError):
            warehouse.refresh_sales(spark, sf001, *names, until=warehouse.REFRESH_T2)
    result = warehouse.refresh_sales(spark, sf001, *names, until=warehouse.REFRESH_T2)
    assert_same_rows(result, sf001, warehouse.INCREMENTAL_SALES_REFRESH_SQL)
    assert warehouse.refresh_sales(spark, sf001, *names, until=warehouse.REFRESH_T2).inputFiles() == result.inputFiles()


def test_purchases_fill_their_columns_once(spark, sf001, database):
    table = f"{database}.all_sales"
    sales = loading.load_all_channel_sales(spark, sf001, table)
    rows = sales.count()
    purchases = read_table(spark, sf001, "store_purchases")
    append_purchases(table, purchases)
    assert spark.table(table).count() == rows
    # A made-up purchase by an unknown customer.
    late = purchases.limit(1).withColumn("purchase_id", F.lit(10**9)).withColumn("customer_id", F.lit(None).cast("bigint"))
    append_purchases(table, late)
    added = spark.table(table).where(f"purchase_id = {10**9}").first().asDict()
    assert added["sale_id"] == rows + 1
    assert {name for name, value in added.items() if value is not None} == {"sale_id", "product_id", "sale_date", "purchase_id"}
