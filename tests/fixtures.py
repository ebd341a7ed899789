"""Small feed tables built by the tests (all names, emails and documents are
made up for the tests), written as Parquet into a fresh folder."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

from ledgerline.sources.tables import RAW_SCHEMAS


def _d(s: str | None):
    return None if s is None else dt.date.fromisoformat(s)


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="ledgerline-fixture-")
    for name, rows in tables.items():
        # the jobs read <name>.parquet; a Parquet folder of that name works the same
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def commerce_tables() -> dict[str, list[tuple]]:
    """Eight customers, six products and eleven orders covering boundary days,
    future orders, ties, same-name variants and expired prices."""
    shoppers = [(i, f"C{i}", f"c{i}@example.com", None, None, None) for i in range(1, 9)]
    products = [(1, "Books", "P1"), (2, "Books", "P2"), (3, "Clothing", "P3"), (4, "Clothing", "P4"),
                (5, "Electronics", "P5"), (6, "Electronics", "P6")]
    variants = [(1, 1, "Size A", None, None), (2, 1, "Size A", None, None), (3, 1, "Color B", None, None),
                (4, 2, "Model C", None, None), (5, 3, "Model D", None, None), (6, 4, "Model E", None, None),
                (7, 5, "Model F", None, None), (8, 6, "Model G", None, None), (9, 2, "Unsold", None, None)]
    prices = [(1, 1, "10.00", "2022-01-01", "2023-03-01"), (2, 1, "11.00", "2023-03-01", "2023-03-01"),
              (3, 1, "12.00", "2023-03-01", "2023-09-01"), (4, 2, "20.00", "2022-01-01", "2024-06-01"),
              (5, 3, "30.00", "2024-03-01", "2024-06-01")]
    orders = [(1, 1, "2023-03-01", 300.0), (2, 1, "2024-01-10", 100.0), (3, 1, "2024-02-10", 50.0),
              (4, 1, "2024-03-10", 50.0), (5, 2, "2023-12-15", 500.0), (6, 3, "2023-12-16", 80.0),
              (7, 3, "2024-04-01", 80.0), (8, 4, "2024-05-01", 200.0), (9, 5, "2024-05-02", 60.0),
              (10, 6, "2024-05-03", 60.0), (11, 7, "2024-07-01", 90.0)]
    items = [(1, 1, 1, 3, "100.00"), (2, 2, 2, 2, "50.00"), (3, 3, 3, 1, "50.00"), (4, 4, 5, 2, "25.00"),
             (5, 5, 4, 5, "100.00"), (6, 6, 5, 1, "80.00"), (7, 7, 6, 2, "40.00"), (8, 8, 1, 2, "100.00"),
             (9, 9, 7, 1, "60.00"), (10, 10, 8, 1, "60.00")]
    headers = []
    for oid, cid, day, total in orders:
        ts = dt.datetime.fromisoformat(day)
        headers.append((oid, cid, ts, total, ts + dt.timedelta(hours=1)))
    return {
        "shoppers": shoppers, "products": products, "variants": variants,
        "price_history": [(a, b, Decimal(c), _d(d), _d(e)) for a, b, c, d, e in prices],
        "order_headers": headers,
        "order_lines": [(a, b, c, d, Decimal(e)) for a, b, c, d, e in items],
    }


# Three made-up concert programs: two concerts x three works, one concert with
# a lower-case key and an empty soloist, and one with no concerts.
PROGRAMS = [
    {"id": "a", "programID": "1", "season": "2001-02", "orchestra": "North",
     "concerts": [
         {"Date": "2001-10-01", "eventType": "Season", "Venue": "Hall", "Location": "Town", "Time": "8:00PM"},
         {"Date": "2001-10-02", "eventType": "Season", "Venue": "Hall", "Location": "Town", "Time": "8:00PM"}],
     "works": [
         {"ID": "w1", "workTitle": "Duo", "composerName": "K", "conductorName": "X", "movement": "I",
          "soloists": [{"soloistName": "S1", "soloistRoles": "S", "soloistInstrument": "Violin"},
                       {"soloistName": "S2", "soloistRoles": "A", "soloistInstrument": "Mezzo-Soprano"}]},
         {"ID": "w0", "interval": "Intermission", "soloists": []},
         {"ID": "w2", "workTitle": {"em": "Aria"}, "composerName": "L", "conductorName": "Y",
          "interval": "Intermission",
          "soloists": [{"soloistName": "S3", "soloistRoles": "S", "soloistInstrument": "Piano"}]}]},
    {"id": "b", "programID": "2", "season": "2001-02", "orchestra": "North",
     "concerts": [{"Date": "2001-11-01", "eventType": "Tour", "venue": "Barn", "Location": "", "Time": "3:00PM"}],
     "works": [
         {"ID": "w1", "workTitle": "Duo", "composerName": "K", "conductorName": "Z", "movement": "I",
          "soloists": [{"soloistName": "S1", "soloistRoles": "S", "soloistInstrument": "Violin"}, {}]}]},
    {"id": "c", "programID": "3", "concerts": [],
     "works": [{"ID": "w3", "soloists": [{"soloistName": "S4"}]}]},
]


def program_tables(extra_bodies: list[str] = ()) -> dict[str, list[tuple]]:
    base = dt.datetime(2024, 1, 1)
    rows = [(i + 1, "batch-1.json", base + dt.timedelta(minutes=i), json.dumps(doc))
            for i, doc in enumerate(PROGRAMS)]
    for j, body in enumerate(extra_bodies):
        rows.append((100 + j, "batch-2.json", base + dt.timedelta(hours=1, minutes=j), body))
    return {"program_documents": rows}
