"""Constraint checks that return the violating rows instead of rejecting a write.

Every check is an aggregation with map-side partial aggregation followed, at
most, by a join of small aggregates, so even a key held by a large share of
the rows (for example NULL) is combined before it is shuffled.

Whole-number keys are checked by bitmaps: one 64-bit word stands for 64 neighbouring
keys. Keys that stand close together in the files then shrink to a few words where they
are read, and scattered keys cost no more than they would one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import code_points


def word_of(key: str) -> Column:
    """The number of the bitmap word that holds ``key``."""
    return F.shiftright(F.col(key).cast("bigint"), 6)


def key_words(df: DataFrame, key: str) -> DataFrame:
    """``word``, its ``bits`` (one for each of its 64 keys that occurs) and the ``rows``
    that hold these keys. Rows with a NULL key share the NULL word."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(key).cast("bigint").bitwiseAND(63).cast("int"))
    return df.groupBy(word_of(key).alias("word")).agg(F.bit_or(bit).alias("bits"), F.count(F.lit(1)).alias("rows"))


def _has_whole_keys(df: DataFrame, key: str) -> bool:
    return isinstance(df.schema[key].dataType, T.IntegralType)


def key_violations(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or held by more than one row.

    Returns table_name, key_value, row_count (rows holding the value) and
    distinct_rows (distinct whole rows among them; 1 means exact repeats).
    A bitmap word with more rows than bits holds a repeated key, so only the keys
    of such words are counted one by one. Whole rows are compared just for the
    offending keys, which a semi-join picks out first.
    """
    keys = df.select(key)
    if _has_whole_keys(df, key):
        crowded = key_words(df, key).where(F.col("word").isNull() | (F.col("rows") > F.bit_count("bits"))).select("word")
        keys = keys.join(crowded, word_of(key).eqNullSafe(F.col("word")), "left_semi")
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
    bad_keys = bad.select(F.col(key).alias("_bad_key"))
    suspects = df.join(bad_keys, df[key].eqNullSafe(bad_keys["_bad_key"]), "left_semi")
    copies = suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    distinct = copies.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("distinct_rows"))
    joined = bad.join(distinct, bad[key].eqNullSafe(distinct["_k"]), "inner")
    return joined.select(F.lit(table_name).alias("table_name"), F.col(key).alias("key_value"),
                         F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def orphan_references(child: DataFrame, column: str, parent: DataFrame, parent_key: str,
                      reference: str) -> DataFrame:
    """Non-NULL reference values of ``child.column`` with no parent row, with
    the number of raw child rows holding each.

    For whole-number keys, the bits that a child's word has and its parent's lacks are
    the orphans, and only their rows are looked at again."""
    if _has_whole_keys(child, column) and _has_whole_keys(parent, parent_key):
        child = child.join(_lacking_keys(child, column, parent, parent_key),
                           F.col(column) == F.col("_orphan"), "left_semi")
        return _reference_counts(child, column, reference)
    parents = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull())
    return _reference_counts(child, column, reference).join(parents.withColumnRenamed(column, "key_value"), "key_value", "left_anti").select(
        "reference", "key_value", "row_count")


def _reference_counts(child: DataFrame, column: str, reference: str) -> DataFrame:
    counts = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select(F.lit(reference).alias("reference"), F.col(column).alias("key_value"), "row_count")


def _lacking_keys(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """The non-NULL keys of ``child`` that ``parent`` lacks, as ``_orphan``."""
    held = key_words(parent.where(F.col(parent_key).isNotNull()), parent_key).select("word", F.col("bits").alias("held"))
    words = key_words(child.where(F.col(column).isNotNull()), column).join(held, "word", "left")
    lacking = F.col("bits").bitwiseAND(F.bitwise_not(F.coalesce("held", F.lit(0).cast("bigint"))))
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda place: F.getbit(lacking, place) == 1)
    return words.where(lacking != 0).select(F.shiftleft("word", 6).alias("first"), F.explode(places).alias("place")).select(
        (F.col("first") + F.col("place")).alias("_orphan"))


def over_width(df: DataFrame, key: str, widths: dict[str, int], table_name: str) -> DataFrame:
    """Text values longer (in code points, as stored) than their declared width."""
    parts = []
    for column, width in widths.items():
        length = code_points(column)
        parts.append(df.where(length > width).select(
            F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
            F.col(key).alias("key_value"), length.cast("int").alias("length")))
    return union_all(parts)


def missing_values(df: DataFrame, key: str, columns: Sequence[str], table_name: str) -> DataFrame:
    """Keys of the rows that are NULL in one of ``columns``, with their number, in one scan."""
    lacking = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (df.select(F.explode(lacking).alias("column_name"), F.col(key).alias("key_value"))
            .groupBy("column_name", "key_value").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "key_value", "row_count"))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
