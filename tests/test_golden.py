"""Hand-checked results on small tables built here."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from ledgerline.plans import programs, reports, warehouse
from tests.fixtures import PROGRAMS, commerce_tables, program_tables, write_tables

AS_OF = dt.datetime(2024, 6, 15, 12, 0, 0)


@pytest.fixture(scope="module")
def shop(spark):
    return write_tables(spark, commerce_tables())


def test_top_customers_boundary_day_is_out(spark, shop):
    rows = reports.top_customers_by_avg_order(spark, shop, as_of=AS_OF).collect()
    assert [(r.name, r.avg_order_amount) for r in rows] == [
        ("C4", Decimal("200.000000")), ("C7", Decimal("90.000000")), ("C3", Decimal("80.000000")),
        ("C1", Decimal("66.666666")), ("C5", Decimal("60.000000"))]


def test_top_customers_boundary_day_is_in_at_midnight(spark, shop):
    rows = reports.top_customers_by_avg_order(spark, shop, as_of=dt.datetime(2024, 6, 15)).collect()
    assert [r.name for r in rows] == ["C2", "C4", "C7", "C3", "C1"]


def test_declining_spend(spark, shop):
    rows = reports.declining_spend_customers(spark, shop, as_of=AS_OF).collect()
    assert [(r.name, r.current_year_value, r.previous_year_value) for r in rows] == [
        ("C1", Decimal("200.00"), Decimal("300.00"))]


def test_category_spend_uses_line_price(spark, shop):
    rows = reports.customer_category_spend(spark, shop).collect()
    assert [(r.customer_id, r.product_category, r.total_amount) for r in rows] == [
        (1, "Books", Decimal("450.00")), (1, "Clothing", Decimal("50.00")), (2, "Books", Decimal("500.00")),
        (3, "Clothing", Decimal("160.00")), (4, "Books", Decimal("200.00")),
        (5, "Electronics", Decimal("60.00")), (6, "Electronics", Decimal("60.00"))]


def test_top_products_merge_same_name_variants(spark, shop):
    rows = reports.top_products_by_variant(spark, shop).collect()
    assert [(r.product_name, r.variant_name, r.variant_quantity_sold) for r in rows] == [
        ("P1", "Size A", 7), ("P1", "Color B", 1), ("P2", "Model C", 5), ("P3", "Model D", 3),
        ("P4", "Model E", 2), ("P5", "Model F", 1)]


def test_list_price_as_of_ignores_end_date(spark, shop):
    rows = {r.order_item_id: r.price_id for r in warehouse.line_list_price_asof(spark, shop).collect()}
    assert rows == {1: 3, 2: 4, 8: 3, 3: None, 4: None, 5: None, 6: None, 7: None, 9: None, 10: None}


def test_sales_fact_numbers_lines_and_links_parents(spark, shop):
    sales = warehouse.sales_fact(
        warehouse.current_orders(spark.read.parquet(f"{shop}/order_headers.parquet")),
        spark.read.parquet(f"{shop}/order_lines.parquet"), spark.read.parquet(f"{shop}/variants.parquet"),
        spark.read.parquet(f"{shop}/price_history.parquet")).orderBy("sale_id").collect()
    assert [r.sale_id for r in sales] == list(range(1, 11))
    assert [r.order_item_id for r in sales] == list(range(1, 11))
    assert sales[0].product_id == 1 and sales[0].price_id == 3 and sales[0].customer_id == 1


def test_lines_without_a_price_say_why(spark):
    """Made-up lines, one for each reason, and one with a price."""
    day = dt.date.fromisoformat
    base = write_tables(spark, {
        "order_headers": [(1, 1, dt.datetime(2024, 3, 1), 9.0, dt.datetime(2024, 3, 2))],
        "order_lines": [(i, 1, variant, 1, Decimal(9)) for i, variant in enumerate([None, 99, 1, 2, 3, 4])],
        "variants": [(i, 1, f"Size {i}", None, None) for i in range(1, 5)],
        "price_history": [(10, 2, Decimal(5), day("2024-03-02"), None), (11, 2, Decimal(6), day("2024-03-02"), None),
                          (12, 2, None, day("2024-03-02"), None), (13, 3, Decimal(7), day("2024-01-01"), None), (14, 3, None, day("2024-03-01"), None),
                          (15, 4, Decimal(8), day("2024-03-01"), None)]})
    found = {r.order_item_id: (r.reason, r.next_price_id, r.next_price) for r in warehouse.unpriced_sales_lines(spark, base).collect()}
    assert found == {0: ("no_variant", None, None), 1: ("unknown_variant", None, None), 2: ("no_price_history", None, None),
                     3: ("before_first_price", 11, Decimal(6)), 4: ("empty_price", None, None)}


@pytest.fixture(scope="module")
def docs(spark):
    # made-up bodies: one cut off, one array, one with trailing text
    return write_tables(spark, program_tables(['{"id": "x", "works": [', '[{"id": "y"}]', '{"id": "z"} tail']))


def test_flatten_rows_and_cuts(spark, docs):
    flat = programs.flatten_documents(spark.read.parquet(f"{docs}/program_documents.parquet"))
    rows = flat.orderBy("SerialNo").collect()
    assert len(rows) == 8
    assert [r.SerialNo for r in rows] == list(range(1, 9))
    assert [r.ID for r in rows] == ["a"] * 6 + ["b"] * 2
    instruments = {r.SoloistInstrument for r in rows}
    assert "Mezzo-Sopr" in instruments
    assert {r.IntervalOrNot for r in rows} == {None, "Intermissi"}
    assert sum(1 for r in rows if r.WorkTitle is None) == 2
    assert [r.ConcertVenue for r in rows if r.ID == "b"] == [None, None]
    assert [r.ConcertLocation for r in rows if r.ID == "b"] == ["", ""]


def test_null_profile(spark, docs):
    prof = {r.ColumnName: (r.NullCount, r.NotNullCount) for r in programs.profile_flat_program_nulls(spark, docs).collect()}
    nulls = {k: v[0] for k, v in prof.items() if v[0]}
    assert nulls == {"ConcertVenue": 2, "WorkTitle": 2, "SoloistName": 1, "SoloistRoles": 1,
                     "SoloistInstrument": 1, "Movement": 2, "IntervalOrNot": 6}
    assert all(a + b == 8 for a, b in prof.values())


def test_null_profile_of_empty_table_is_zero(spark, docs):
    none = programs.current_documents(spark.read.parquet(f"{docs}/program_documents.parquet").limit(0))
    assert {(r.NullCount, r.NotNullCount) for r in programs.flat_null_profile(none).collect()} == {(0, 0)}


def test_null_profile_makes_no_flat_rows(spark):
    """A made-up program with a thousand concerts and two thousand soloists has two million flat rows."""
    body = json.dumps({"id": "big", "concerts": [{"Venue": "Hall"} if i % 2 else {} for i in range(1000)],
                       "works": [{"ID": "w", "soloists": [{"soloistName": "A"} if i % 4 else {} for i in range(2000)]}, {"ID": "pause"}]})
    base = write_tables(spark, {"program_documents": [(1, "big.json", dt.datetime(2024, 1, 1), body)]})
    prof = {r.ColumnName: (r.NullCount, r.NotNullCount) for r in programs.profile_flat_program_nulls(spark, base).collect()}
    assert prof["SerialNo"] == prof["WorkID"] == (0, 2_000_000)
    assert (prof["ConcertVenue"], prof["SoloistName"], prof["Season"]) == ((1_000_000, 1_000_000), (500_000, 1_500_000), (2_000_000, 0))


def test_normalised_tables(spark, docs):
    flat = programs.flatten_documents(spark.read.parquet(f"{docs}/program_documents.parquet"))
    assert programs.concerts_of(flat).count() == 5
    assert sorted(tuple(r) for r in programs.programs_of(flat).collect()) == [("1", None, "X"), ("2", None, "Z")]
    assert programs.works_of(flat).count() == 3
    assert programs.soloists_of(flat).count() == 7
    assert [tuple(r) for r in programs.movements_of(flat).collect()] == [("w1", "I")]


def test_normalize_reports_violations(spark, docs):
    report = programs.normalize_programs(spark, docs).collect()
    found = {(r.table_name, r.check, r.key_value): r.row_count for r in report}
    assert found[("Work", "primary_key", "w1")] == 2
    assert ("Soloist", "foreign_key", "6") in found and ("Soloist", "foreign_key", "7") in found
    assert not any(k[1] == "foreign_key" and k[0] == "Soloist" and k[2] in {"1", "5"} for k in found)


def test_malformed_bodies_are_set_aside(spark, docs):
    bad = programs.quarantine_malformed_program_documents(spark, docs).collect()
    assert sorted(r.doc_id for r in bad) == [100, 101, 102]


def test_resent_copy_replaces_document(spark):
    newer = json.loads(json.dumps(PROGRAMS[1]))
    newer["orchestra"] = "South"
    folder = write_tables(spark, program_tables([json.dumps(newer)]))
    flat = programs.flatten_documents(spark.read.parquet(f"{folder}/program_documents.parquet"))
    assert {r.OrchestraName for r in flat.collect() if r.ID == "b"} == {"South"}


def test_document_without_id_is_numbered_first(spark):
    anonymous = json.loads(json.dumps(PROGRAMS[1]))
    del anonymous["id"]
    folder = write_tables(spark, program_tables([json.dumps(anonymous)]))
    rows = programs.flatten_documents(spark.read.parquet(f"{folder}/program_documents.parquet")).orderBy(
        "SerialNo").collect()
    assert [r.SerialNo for r in rows] == list(range(1, 11))
    assert [r.ID for r in rows] == [None, None] + ["a"] * 6 + ["b"] * 2
