"""Small document tables that the tests build themselves."""

from __future__ import annotations

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, digest string"


@pytest.fixture(scope="session")
def table(spark):
    """A documents table from (doc_id, text) pairs, with extra columns whose names
    operators might use themselves."""
    def build(rows, lang=None, source=lambda i: f"site{i % 3}"):
        return spark.createDataFrame(
            [(i, t, lang and lang(i), source(i or 0), None, "own", "own", "own") for i, t in rows], COLUMNS)
    return build


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, a null id, repeated rows, a repeated id, a long text
    and NUL characters."""
    long = " ".join(f"word{i * 7919 % 5003}" for i in range(20_000))
    return [(1, None), (2, ""), (None, "no id at all here"), (4, "same words in this row"), (4, "same words in this row"),
            (4, "other words under that id"), (7, long), (8, long + " end"), (9, "\n\n\n"), (10, "!!! ???"), (11, "naïve 漢字 \U0001f600 text"),
            (12, "nul\0 inside \0\0"), (13, "\0")]
