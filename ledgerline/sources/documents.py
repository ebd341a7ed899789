"""The concert-program document feed: one JSON object per row.

Bodies are parsed once into Spark's variant type. A body counts as a
document only when, after surrounding white space is removed, it is exactly
one JSON object: it is parsed as the first element of an array whose second is a
hash of the body. Closing brackets, trailing text or a second value in the body
would keep the hash from being the second element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json import leaf_text, with_parsed
from ..functions.text import trim_space


def _parse_once(docs: DataFrame) -> DataFrame:
    """Parse every body once into ``_wrapped``, an array of the body and its hash."""
    trimmed = trim_space("body")
    wrapped = F.concat(F.lit("["), trimmed, F.lit(',"'), _mark(), F.lit('"]'))
    return with_parsed(docs, "_wrapped", wrapped).withColumn("_opens", trimmed.startswith("{"))


def _mark() -> Column:
    return F.hex(F.xxhash64("body"))


def _is_object() -> Column:
    single = (F.col("_wrapped").isNotNull() & F.col("_opens")
              & (F.try_variant_get("_wrapped", "$[1]", "string") == _mark()))
    return F.coalesce(single, F.lit(False))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed object as a variant, NULL when the body is not
    one JSON object) and ``is_object``. Keeps every row."""
    parsed = _parse_once(docs).withColumn("is_object", _is_object())
    return (parsed.withColumn("doc", F.when(F.col("is_object"), F.try_variant_get("_wrapped", "$[0]", "variant")))
            .drop("_wrapped", "_opens"))


def _keep(docs: DataFrame, valid: bool) -> DataFrame:
    # Selecting rows through a generator keeps the parse below it from being
    # copied into a pushed-down filter, so each body is parsed exactly once.
    parsed = _parse_once(docs)
    cond = _is_object() if valid else ~_is_object()
    chosen = F.when(cond, F.array(F.struct(F.try_variant_get("_wrapped", "$[0]", "variant").alias("doc"))))
    return parsed.select(*docs.columns, F.inline(chosen))


def valid_documents(docs: DataFrame) -> DataFrame:
    """Rows whose body is one JSON object, with ``doc`` (the parsed object)."""
    return _keep(docs, True)


def malformed_documents(docs: DataFrame) -> DataFrame:
    """Rows whose body is not exactly one JSON object."""
    return _keep(docs, False).drop("doc")


def current_documents(docs: DataFrame) -> DataFrame:
    """Parseable documents, one per document id, see ``newest_copies``."""
    return newest_copies(valid_documents(docs))


def newest_copies(parsed: DataFrame) -> DataFrame:
    """Of parsed documents, one per document id: the copy with the greatest
    received_at, then the greatest doc_id. Documents without an id form one
    group. Adds ``id``.

    The choice is a ``max_by`` aggregation, so copies (and the whole group of
    documents lacking an id) are combined map-side before the shuffle.
    """
    keyed = parsed.withColumn("id", leaf_text("doc", "id"))
    latest = keyed.groupBy("id").agg(F.max_by(
        F.struct("doc_id", "received_at", "source_file", "doc"),
        F.struct("received_at", "doc_id")).alias("_latest"))
    return latest.select("id", "_latest.doc_id", "_latest.received_at", "_latest.source_file",
                         "_latest.doc")


def parse_elements(rows: DataFrame, text: str) -> DataFrame:
    """``rows`` with ``doc``, the parsed object in column ``text``. Malformed text stops the job."""
    parsed = with_parsed(rows, "doc", F.col(text))
    return parsed.withColumn("doc", F.when(F.col("doc").isNotNull(), F.col("doc")).otherwise(
        F.raise_error(F.concat(F.lit("malformed JSON: "), F.left(text, F.lit(100))))))
