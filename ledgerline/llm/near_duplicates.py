"""Near-duplicate groups by SimHash, found with the pigeonring filter.

A document's 64-bit fingerprint takes, for each bit, the majority over the hashes
of its word shingles. Documents link when at most ``distance`` bits differ, and
groups are the connected components of those links.

Cut the 64 bits into a ring of ``distance + 1`` segments. If two fingerprints
differ in at most ``distance`` bits, then some segment starts a chain in which the
first k segments together differ in at most ``k * distance / segments`` bits, for
every k. The first two steps of that chain (no difference, then at most one) serve
as a lookup key: a fingerprint is filed under its own two segments and under those
with one zero bit of the second set. The later steps prune the candidates under a
key before whole fingerprints are compared. No pair that qualifies is lost.

Only distinct fingerprints are compared, so exact copies cost nothing here. Under
a key, a search from member to member emits a spanning forest of the links
instead of all pairs.

Null counts as empty text. Texts without words have fingerprint zero and link like
any other. Null ids can belong to a group but never name it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import materialize
from .common import packed, read_corpus, unpacked, whole_text

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
HASHES_AT_ONCE = 1 << 16


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as an unsigned 64-bit number. Words are runs without
    ASCII white space, with A-Z lower-cased."""
    tokens = text.encode("utf-8", "surrogatepass").lower().split()  # of bytes, both touch ASCII only
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    total = max(1, len(tokens) - words + 1)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = np.fromiter(hashes, "<u8", min(HASHES_AT_ONCE, total - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash that tells apart rows with the same id) and
    ``fingerprint`` as a signed long."""
    @F.pandas_udf("long")
    def of_text(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64))

    text = whole_text()
    return docs.select("doc_id", F.xxhash64(text).alias("text_key"), of_text(text).alias("fingerprint"))


def ring(distance: int) -> list[tuple[int, int]]:
    """Offset and width of each segment."""
    if not 2 <= distance <= 15:
        raise ValueError("the filter is built for distances of 2 to 15 bits")
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def ring_keys(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """Keys, the values filed under them, and whether these are the values' own keys."""
    segments = ring(distance)
    cut = lambda i: values >> np.uint64(segments[i][0]) & np.uint64((1 << segments[i][1]) - 1)
    for i, (_, width) in enumerate(segments):
        after = (i + 1) % len(segments)
        second = cut(after)
        key = (np.uint64(i) << np.uint64(56)) | cut(i) << np.uint64(28) | second
        yield key, values, True
        for bit in range(segments[after][1]):
            zero = second >> np.uint64(bit) & np.uint64(1) == 0
            yield key[zero] | np.uint64(1 << bit), values[zero], False


def near(one: np.ndarray, many: np.ndarray, start: int, distance: int) -> np.ndarray:
    """Which of ``many`` differ from ``one`` in at most ``distance`` bits, given
    the segment at which their key's chain starts."""
    segments = ring(distance)
    differ = one ^ many
    total = np.zeros(differ.shape, np.int64)
    fits = np.ones(differ.shape, bool)
    for length in range(1, len(segments) + 1):
        offset, width = segments[(start + length - 1) % len(segments)]
        total += np.bitwise_count(differ >> np.uint64(offset) & np.uint64((1 << width) - 1))
        fits &= total <= length * distance // len(segments)
    return fits


def spanning_links(own: np.ndarray, guests: np.ndarray, start: int, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected under one key. Guests (filed with a bit
    set) are compared with the key's own values only; their other links have other keys."""
    values = np.concatenate([own, guests])
    is_own = np.arange(len(values)) < len(own)
    open_ = np.arange(len(values))
    while len(open_):
        frontier, open_ = [open_[0]], open_[1:]
        while frontier and len(open_):
            at = frontier.pop()
            reach = near(values[at], values[open_], start, distance)
            if not is_own[at]:
                reach &= is_own[open_]
            for other in open_[reach]:
                yield int(values[at]), int(values[other])
            frontier.extend(open_[reach])
            open_ = open_[~reach]


def link_fingerprints(distinct: DataFrame, distance: int = MOST_BITS) -> DataFrame:
    """``src``, ``dst``: enough links between the rows' ``fingerprint`` to connect all
    that are connected by differences of at most ``distance`` bits."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for key, filed, own in ring_keys(values, distance):
                yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(filed.view(np.int64)),
                                       pa.array(np.full(len(key), own))], names=["key", "value", "own"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(keys: np.ndarray, values: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
            begins = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)])) if len(keys) else np.zeros(1, int)
            found = []
            for a, b in zip(begins[:-1][np.diff(begins) > 1], begins[1:][np.diff(begins) > 1]):
                mine = own[a:b]
                if mine.any():
                    found.extend(spanning_links(values[a:b][mine], values[a:b][~mine], int(keys[a]) >> 56, distance))
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])

        kept = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)]
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            keys, values, own = (np.concatenate(x) for x in zip(kept, [new[0], new[1].view(np.uint64), new[2]]))
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0  # the last key may go on in the next batch
            yield links_of(keys[:last], values[:last], own[:last])
            kept = [keys[last:], values[last:], own[last:]]
        yield links_of(*kept)

    filed = distinct.select("fingerprint").mapInArrow(file, "key long, value long, own boolean")
    return (filed.repartition("key").sortWithinPartitions("key")
            .mapInArrow(link, "src long, dst long"))


def group_fingerprints(marked: DataFrame, distance: int = MOST_BITS) -> DataFrame:
    """Each ``fingerprint`` of ``marked`` (``doc_id``, ``fingerprint``) with its
    ``group`` and that group's smallest document as ``component_id``."""
    smallest = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = link_fingerprints(smallest, distance).distinct()
    # Names sort by smallest document, so a component's smallest name tells its smallest document,
    # and no component has to be gathered for that. Repeated and null ids stay apart.
    name = F.struct(F.col("first_id").isNull().alias("no_id"), F.coalesce("first_id", F.lit(0)).alias("first_id"), "fingerprint")
    for end in ("src", "dst"):
        links = links.join(smallest.select(F.col("fingerprint").alias(end), name.alias("name")), end).drop(end).withColumnRenamed("name", end)
    links = materialize(links)
    ends = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id")))
    label = connected_components(ends, links).select("id.fingerprint", F.col("component").alias("least"))
    return smallest.join(label, "fingerprint", "left").withColumn("least", F.coalesce("least", name)).select(
        "fingerprint", F.col("least.fingerprint").alias("group"), F.when(~F.col("least.no_id"), F.col("least.first_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MOST_BITS) -> DataFrame:
    """One row of each group, with all its columns: that with the smallest id."""
    marked = materialize(fingerprints(docs, words))
    grouped = marked.join(group_fingerprints(marked, distance), "fingerprint")
    stays = grouped.groupBy("group").agg(
        F.min_by(F.struct("doc_id", "text_key"), F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("stays")).select("stays.*")
    stays = stays.select(F.col("doc_id").alias("stay_id"), F.col("text_key").alias("stay_key"))
    rows = packed(docs).select("row", F.col("row.doc_id").alias("doc_id"), F.xxhash64(whole_text("row.text")).alias("text_key"))
    kept = rows.join(stays, F.col("doc_id").eqNullSafe(F.col("stay_id")) & (F.col("text_key") == F.col("stay_key")))
    same = Window.partitionBy("doc_id", "text_key").orderBy(F.lit(0))
    return unpacked(kept.withColumn("place", F.row_number().over(same)).where("place = 1"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each stored document."""
    marked = materialize(fingerprints(read_corpus(spark, base_dir)))
    return (marked.join(group_fingerprints(marked), "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))
