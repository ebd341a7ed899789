"""Streams stopped and restarted over feed files arriving in pieces, and the
database round trip."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.plans import programs, warehouse
from ledgerline.sources.documents import malformed_documents, valid_documents
from ledgerline.sources.tables import RAW_SCHEMAS, read_table
from ledgerline.streaming import feeds as streams


def _pieces(spark, source: str, name: str, parts: int) -> tuple[str, list]:
    """Split a feed table into ``parts`` files (in arrival order) kept aside in
    a staging folder; return the empty feed folder and the staged files."""
    feed = tempfile.mkdtemp(prefix="feed-")
    stage = tempfile.mkdtemp(prefix="stage-")
    df = read_table(spark, source, name)
    order = "ingested_at" if name == "order_headers" else ("received_at" if name == "program_documents" else "order_item_id")
    tagged = df.withColumn("_piece", F.ntile(parts).over(Window.orderBy(order)))
    files = []
    for i in range(1, parts + 1):
        out = os.path.join(stage, f"p{i}")
        tagged.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(out)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        files.append((os.path.join(out, part), os.path.join(feed, f"{name}-{i:03d}.parquet")))
    return feed, files


def _arrive(files, upto: int) -> None:
    for src, dst in files[:upto]:
        if not os.path.exists(dst):
            os.link(src, dst)


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_stream_restarts_to_the_batch_result(spark, sf001):
    feed, files = _pieces(spark, sf001, "order_headers", 4)
    root = tempfile.mkdtemp(prefix="stream-")
    _arrive(files, 2)
    streams.stream_upsert_orders(spark, feed, folder=root)
    _arrive(files, 4)
    got = streams.stream_upsert_orders(spark, feed, folder=root)
    again = streams.stream_upsert_orders(spark, feed, folder=root)
    expected = warehouse.conform_orders(read_table(spark, sf001, "order_headers")).select(*warehouse.ORDER_COLUMNS)
    assert _same(got, expected) and _same(again, expected)


def test_daily_revenue_stream_applies_corrections_once(spark, sf001):
    feed, files = _pieces(spark, sf001, "order_headers", 3)
    root = tempfile.mkdtemp(prefix="stream-")
    _arrive(files, 1)
    streams.stream_daily_revenue(spark, feed, folder=root)
    _arrive(files, 3)
    got = streams.stream_daily_revenue(spark, feed, folder=root)
    cur = warehouse.current_orders(read_table(spark, sf001, "order_headers"))
    expected = cur.groupBy("order_date").agg(F.count(F.lit(1)).alias("orders"),
                                             F.sum("amount").cast("decimal(38,2)").alias("revenue"))
    assert _same(got, expected)


def test_sales_stream_joins_feeds_that_arrive_in_pieces(spark, sf001):
    feed, lines = _pieces(spark, sf001, "order_lines", 3)
    other, headers = _pieces(spark, sf001, "order_headers", 3)
    for name in ("variants", "price_history"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), os.path.join(feed, f"{name}.parquet"))
    headers = [(source, path.replace(other, feed)) for source, path in headers]
    root = tempfile.mkdtemp(prefix="stream-")
    for upto_lines, upto_headers in ((2, 1), (2, 2), (3, 3)):  # some lines come before their order, some after
        _arrive(lines, upto_lines)
        _arrive(headers, upto_headers)
        got = streams.stream_sales_fact(spark, feed, folder=root)
    assert _same(got, warehouse.build_sales_fact(spark, sf001).drop("sale_id"))


def test_a_batch_that_runs_again_changes_nothing(spark, sf001):
    """The stream stops after a batch is written but before it is recorded as done."""
    feed, files = _pieces(spark, sf001, "order_headers", 2)
    root = tempfile.mkdtemp(prefix="stream-")
    _arrive(files, 2)
    expected = streams.stream_upsert_orders(spark, feed, folder=root).collect()
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    again = streams.stream_upsert_orders(spark, feed, folder=root)
    assert sorted(again.collect()) == sorted(expected)
    assert spark.read.parquet(f"{root}/changes").count() == 2 * len(expected)


def test_hourly_counts_close_with_the_watermark(spark, tmp_path):
    """The orders are made up for the test."""
    feed = tmp_path / "feed"

    def arrive(number: int, *orders: tuple[int, str]) -> None:
        rows = [(order_id, 1, dt.datetime.fromisoformat(at), 1.0, dt.datetime(2024, 1, 9)) for order_id, at in orders]
        spark.createDataFrame(rows, RAW_SCHEMAS["order_headers"]).coalesce(1).write.parquet(f"{feed}/order_headers-{number}.parquet")

    arrive(1, (1, "2024-01-01T10:05"), (1, "2024-01-01T10:05"), (2, "2024-01-01T10:55"))
    streams.stream_hourly_orders_with_watermark(spark, str(feed), folder=str(tmp_path / "run"))
    arrive(2, (3, "2024-01-03T09:00"))  # closes the first hour
    streams.stream_hourly_orders_with_watermark(spark, str(feed), folder=str(tmp_path / "run"))
    arrive(3, (4, "2024-01-01T10:10"), (5, "2024-01-05T09:00"))  # order 4 is too late
    got = streams.stream_hourly_orders_with_watermark(spark, str(feed), folder=str(tmp_path / "run")).collect()
    assert {(r.hour_start.isoformat(), r.orders) for r in got} == {("2024-01-01T10:00:00", 2), ("2024-01-03T09:00:00", 1)}


def test_dedupe_and_alert_streams_emit_each_record_once(spark, sf001):
    feed, files = _pieces(spark, sf001, "order_headers", 3)
    root = tempfile.mkdtemp(prefix="stream-")
    _arrive(files, 2)
    streams.stream_dedupe_order_feed(spark, feed, folder=root)
    _arrive(files, 3)
    got = streams.stream_dedupe_order_feed(spark, feed, folder=root)
    assert _same(got, read_table(spark, sf001, "order_headers").distinct())


def test_product_units_stream(spark, sf001):
    feed, files = _pieces(spark, sf001, "order_lines", 3)
    # the catalog table sits beside the line feed, as the job expects
    os.symlink(os.path.join(sf001, "variants.parquet"), os.path.join(feed, "variants.parquet"))
    root = tempfile.mkdtemp(prefix="stream-")
    _arrive(files, 1)
    streams.stream_product_units(spark, feed, folder=root)
    _arrive(files, 3)
    got = streams.stream_product_units(spark, feed, folder=root)
    lines = read_table(spark, sf001, "order_lines").dropDuplicates(["order_item_id"])
    expected = streams.product_units(lines, read_table(spark, sf001, "variants"))
    assert _same(got, expected)


def test_flatten_stream_matches_batch(spark, sf001):
    feed, files = _pieces(spark, sf001, "program_documents", 3)
    root = tempfile.mkdtemp(prefix="stream-")
    _arrive(files, 2)
    streams.stream_flatten_program_documents(spark, feed, folder=root)
    _arrive(files, 3)
    got = streams.stream_flatten_program_documents(spark, feed, folder=root)
    assert got.select("ID", "concert_pos", "work_pos", "soloist_pos").distinct().count() == got.count()
    flat = programs.flatten_documents(read_table(spark, sf001, "program_documents")).drop("SerialNo")
    assert _same(got.select(*flat.columns), flat)


def test_streams_read_tables_stored_as_folders(spark, sf001):
    feed = tempfile.mkdtemp(prefix="feed-")
    headers = read_table(spark, sf001, "order_headers")
    headers.repartition(3).write.parquet(f"{feed}/order_headers.parquet")
    assert _same(streams.stream_dedupe_order_feed(spark, feed, folder=tempfile.mkdtemp(prefix="stream-")), headers.distinct())


def test_bodies_with_anything_after_the_object_are_malformed(spark):
    bodies = ['{"id":"a"}', ' {"id":"b"} ', '{"id":"c"}]', '{"id":"d"}] tail', '{"id":"e"},{"id":"f"}', '{"id":"g"} {}', "[]", None]
    docs = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r["body"] for r in valid_documents(docs).collect()} == set(bodies[:2])
    assert malformed_documents(docs).count() == 6
