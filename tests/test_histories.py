"""Hand-checked cases of jobs that follow customers, months and works over time."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from ledgerline.plans import customers, program_analytics, warehouse
from tests.fixtures import write_tables

DAY = dt.datetime.fromisoformat


def test_restatement_tells_late_orders_from_corrections(spark):
    headers = [
        (1, 1, DAY("2024-01-05"), 100.0, DAY("2024-01-05T01:00")), (1, 1, DAY("2024-01-05"), 90.0, DAY("2024-02-03")),  # corrected after the close
        (2, 1, DAY("2024-01-31"), 10.0, DAY("2024-02-01")),  # arrives when the month has just closed
        (3, 1, DAY("2024-01-31"), None, DAY("2024-01-31T23:59")),
        (4, 1, DAY("2024-01-09"), 7.0, DAY("2024-01-09")), (4, 1, DAY("2024-02-09"), 7.0, DAY("2024-03-09")),  # moves to February
        (4, 1, DAY("2024-02-09"), 7.0, DAY("2024-03-09"))]
    folder = write_tables(spark, {"order_headers": headers})
    rows = {r.month.month: tuple(map(str, r[1:])) for r in warehouse.monthly_revenue_restatement(spark, folder).collect()}
    assert rows == {1: ("107.00", "1", "10.00", "-17.00", "100.00"), 2: ("0.00", "0", "0.00", "7.00", "7.00")}


def test_profiles_join_both_channels(spark):
    order = lambda i, customer, day, amount: (i, customer, DAY(day), amount, DAY(day))
    folder = write_tables(spark, {
        "shoppers": [(i, None, None, None, None, None) for i in (1, 2, 3)],
        "products": [(1, "Tea", None), (2, "Art", None), (3, None, None)],
        "variants": [(1, 1, None, None, None), (2, 2, None, None, None)],
        "order_headers": [order(1, 1, "2024-01-05", 5.0), order(2, 1, "2024-03-05", None), order(3, 9, "2024-01-01", 1.0)],
        "order_lines": [(1, 1, 1, 50, Decimal(1)), (1, 1, 1, 50, Decimal(1)), (2, 1, 8, 1, Decimal(1))],
        "store_purchases": [(1, 1, 2, dt.date(2024, 4, 1)), (2, 2, 3, dt.date(2023, 4, 1)), (3, None, 1, dt.date(2024, 1, 1))]})
    rows = {r.customer_id: tuple(r[1:]) for r in customers.customer_profiles(spark, folder).collect()}
    assert rows == {
        1: (2, Decimal("5.00"), 1, dt.date(2024, 1, 5), dt.date(2024, 4, 1), "Art"),  # one purchase each, so the name decides
        2: (0, Decimal("0.00"), 1, dt.date(2023, 4, 1), dt.date(2023, 4, 1), None),
        3: (0, Decimal("0.00"), 0, None, None, None)}
    after = {r.purchase_id: (r.order_id, r.days_since_order) for r in customers.store_purchases_after_orders(spark, folder).collect()}
    assert after == {1: (2, 27), 2: (None, None), 3: (None, None)}


def test_repertoire_merges_spellings(spark):
    work = lambda number, title, composer, conductor: {"ID": number, "workTitle": title, "composerName": composer, "conductorName": conductor}
    bodies = [  # made up for the test
        {"id": "a", "concerts": [{"Date": "2001"}, {"Date": "2003"}, {}],
         "works": [work("1", "The  Sea", "Ann  B", "X"), work("2", "the sea ", "ann b", "x"), work("3", " ", "ann b", "X")]},
        {"id": "b", "works": [work(1, "THE SEA", "ANN B", None), work(None, "The Sea", "", "X")]}]
    folder = write_tables(spark, {"program_documents": [
        (i, "f", dt.datetime(2024, 1, 1), json.dumps(body)) for i, body in enumerate(bodies)]})
    rows = {r.composer_key: tuple(r) for r in program_analytics.repertoire_catalog(spark, folder).collect()}
    assert rows == {"ann b": ("the sea", "ann b", 2, 2, 2, 3, "2001", "2003"), None: ("the sea", None, 0, 1, 1, 0, None, None)}
