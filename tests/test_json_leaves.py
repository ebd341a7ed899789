"""Leaves of JSON documents, one small case for each rule. All documents are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.json import json_type_name, leaf, leaf_string, leaf_text
from ledgerline.plans import program_analytics, programs
from ledgerline.sources.documents import parse_documents
from tests.fixtures import write_tables


def feed(*bodies: str) -> list[tuple]:
    start = dt.datetime(2024, 1, 1)
    return [(i, "made-up.json", start + dt.timedelta(hours=i), body) for i, body in enumerate(bodies)]


@pytest.mark.parametrize("value,text,kind", [
    ("1.50", "1.50", "number"), ("2e3", "2e3", "number"), ("-0.0", "-0.0", "number"), ("9" * 60, "9" * 60, "number"), ("true", "true", "boolean"),
    ('"1.50"', "1.50", "string"), ('"a \\"7\\" b 8"', 'a "7" b 8', "string"), ('"\\\\"', "\\", "string"), ("null", None, "null"),
    ('{"em": 5}', None, "object"), ("[1, 2]", None, "array")])
def test_leaves_keep_their_json_text(spark, value, text, kind):
    docs = spark.createDataFrame([(f'{{"other": 3, "x": {value} }}',)], "body string")
    row = parse_documents(docs).select(leaf_text("doc", "x").alias("text"), json_type_name(leaf("doc", "x")).alias("kind"),
                                       leaf_string("doc", "x").alias("string")).first()
    assert (row.text, row.kind, row.string) == (text, kind, text if kind == "string" else None)


@pytest.mark.parametrize("body,valid", [
    ('{"a":1,"a":2}', True), (' \n{"a":-1.5E+2}\t', True), ("{}", True), ('{"a":01}', False), ('{"a":1.}', False), ('{"a":+1}', False), ('{"a":1 2}', False),
    ('{"a":1}{"b":2}', False), ('{"a":"x 5}', False), ("[1]", False), ("", False), ('{"a":"\x02"}', False)])
def test_only_single_objects_are_valid(spark, body, valid):
    docs = spark.createDataFrame([(body,)], "body string")
    assert parse_documents(docs).first().is_object is valid


def test_a_number_and_its_text_are_one_id(spark):
    base = write_tables(spark, {"program_documents": feed('{"id": 7}', '{"id": "7"}', '{"id": 7.0}', '{"id": null}', "{}", '{"id": [7]}')})
    found = {r.id: (r.kept_doc_id, r.copies, r.distinct_bodies) for r in program_analytics.dedupe_program_documents(spark, base).collect()}
    assert found == {"7": (1, 2, 2), "7.0": (2, 1, 1), None: (5, 3, 3)}


def test_flat_rows_have_numbers_as_written_and_the_last_of_repeated_keys(spark):
    body = '{"id": "p", "season": "old", "season": 1842.50, "concerts": [{"Venue": 1e2}], "works": [{"soloists": [{"soloistName": "A"}]}]}'
    base = write_tables(spark, {"program_documents": feed(body)})
    row = programs.flatten_program_documents(spark, base).select("Season", "ConcertVenue").first()
    assert row[:] == ("1842.50", "1e2")
    assert programs.quarantine_malformed_program_documents(spark, base).where(F.lit(True)).count() == 0
