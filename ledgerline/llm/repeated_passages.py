"""Removal of passages that an earlier document has already, by suffix sorting.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts in a document
with a smaller id. Sorting every suffix of a corpus would move many times its size,
so only suffixes at anchors are sorted: in each run of ``LENGTH`` bytes the
``PREFIX``-byte string with the smallest hash. Equal strings of ``LENGTH`` bytes have
the same anchor, so nothing is lost. It takes three steps:

1. Find the anchors whose prefix occurs in more than one document. Only hashes are
   exchanged for this, and most anchors drop out.
2. Sort the other anchors' suffixes in runs, front-code them (each keeps only what
   differs from the one before) and exchange the runs by a hash of the prefix. Loser
   trees merge them. Every entry carries the length that it shares with the last
   suffix written, so known prefixes are never compared again, and the merged list's
   common lengths come for free.
3. In the merged list, suffixes that share the bytes after an anchor stand together.
   With the bytes before the anchor they give the smallest document of every string
   around it, and so the bytes to remove.

A passage in very many documents isn't gathered anywhere: in each run one entry stands
for all with the same surroundings, and the others are settled there.

Null counts as empty text. Null ids count as larger than all others. Rows with the same
id don't remove each other's bytes. Texts shorter than ``LENGTH`` stay whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_corpus, whole_text

LENGTH = 50
PREFIX = 20
AROUND = LENGTH - PREFIX
PIECE_BYTES = 1 << 20
RUN_BYTES = 12 << 20
RUN_SUFFIXES = 150_000
HASH_BYTES = 6  # texts that share a hash by chance are told apart when suffixes are compared
SUFFIX_COLUMNS = ["part", "same", "rest", "lefts", "ids", "documents", "owners", "places"]
NO_ID = np.iinfo(np.int64).max


def doubled(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` of each ``width`` neighbouring values, from joins of 1, 2, 4, ... of them."""
    step, done, result = 1, 0, None
    while True:
        if width & step:
            result = values if result is None else join(result[:len(values) - done], values[done:][:len(result)], step)
            done += step
        if 2 * step > width:
            return result
        values, step = join(values[:-step], values[step:], step), 2 * step


def smallest(a: np.ndarray, b: np.ndarray, _: int) -> np.ndarray:
    return np.minimum(a[:len(b)], b)


def find_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and prefix hashes of a text's anchors."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start in range(0, len(text) - LENGTH + 1, PIECE_BYTES):
        piece = np.frombuffer(text, np.uint8, min(PIECE_BYTES + LENGTH - 1, len(text) - start), start)
        mixed = (piece.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        powers = [pow(0xD6E8FEB86659FD93, n, 1 << 64) for n in range(PREFIX)]
        grams = doubled(mixed, PREFIX, lambda a, b, n: a[:len(b)] * np.uint64(powers[n]) + b)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0xD6E8FEB86659FD93)
        least = doubled(grams, AROUND + 1, smallest)
        edge = np.zeros(AROUND, np.uint64)
        chosen = np.flatnonzero(~doubled(~np.concatenate([edge, least, edge]), AROUND + 1, smallest) == grams)
        places.append(chosen + start)
        hashes.append(grams[chosen])
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def squeeze(values: np.ndarray, width: int = 8) -> bytes:
    """Compressed numbers: all their first bytes, then all second ones, up to ``width``."""
    return zstandard.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())


def spread_out(data: bytes, width: int = 8) -> np.ndarray:
    """The numbers that ``squeeze`` packed."""
    columns = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1)
    table = np.zeros((columns.shape[1], 8), np.uint8)
    table[:, :width] = columns.T
    return table.view("<i8").ravel()


def squeeze_places(keys: np.ndarray, places: np.ndarray) -> dict[str, list[bytes]]:
    """Rows' documents and places, packed as steps from the row before."""
    documents, owners = np.unique(keys, return_inverse=True)
    return {"documents": [documents.tobytes()], "owners": [squeeze(np.diff(owners, prepend=0))],
            "places": [squeeze(np.diff(places, prepend=0))]}


def read_places(row: dict) -> tuple[np.ndarray, np.ndarray]:
    owners = np.cumsum(spread_out(row["owners"]))
    return np.frombuffer(row["documents"], np.int64)[owners], np.cumsum(spread_out(row["places"]))


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """True where a sorted table's row differs from the one before."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return changes


def by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part's number and rows."""
    order = np.argsort(parts, kind="stable")
    begins = np.flatnonzero(group_starts(parts[order]))
    for part, rows in zip(parts[order][begins], np.split(order, begins[1:])) if len(order) else ():
        yield int(part), rows


def anchor_batches(parts: int):
    """Python stage: keyed texts to packed anchors by part. Of anchors that several of a
    run's documents share, one goes to the part of its hash; the rest are known to be
    shared and go to parts by their document."""

    def pack(keys: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((keys, hashes))
        starts = group_starts(hashes[order])
        group = np.cumsum(starts) - 1
        several = np.bincount(group[group_starts(hashes[order], keys[order])], minlength=group[-1] + 1 if len(group) else 0) > 1
        shared, first = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        shared[order], first[order] = several[group], starts
        for known in (False, True):
            chosen = np.flatnonzero(shared if known else ~shared | first)
            spread = (keys[chosen].view(np.uint64) if known else hashes[chosen] >> np.uint64(20)) % np.uint64(parts)
            for part, rows in by_part(spread.astype(np.int64)):
                rows = chosen[rows]
                rows = rows[np.lexsort((places[rows], keys[rows]))]
                yield pa.record_batch({
                    "part": [part], "known": [known], "hashes": [b"" if known else squeeze(hashes[rows], HASH_BYTES)],
                    **squeeze_places(keys[rows], places[rows])})

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
                text = text.as_buffer().to_pybytes()
                places, hashes = find_anchors(text)
                run.append((np.full(len(places), key), places, hashes))
                size += len(text)
                if size > RUN_BYTES:
                    yield from pack(*map(np.concatenate, zip(*run)))
                    run, size = [], 0
        if run:
            yield from pack(*map(np.concatenate, zip(*run)))

    return stage


def shared_batches(parts: int):
    """Python stage: packed anchors, sorted by part, to the places of shared ones, packed by document."""

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in parts_of(batches):
            found = [read_places(r) for r in rows if r["known"]]
            fresh = [(*read_places(r), spread_out(r["hashes"], HASH_BYTES)) for r in rows if not r["known"]]
            if fresh:
                keys, places, hashes = map(np.concatenate, zip(*fresh))
                order = np.lexsort((keys, hashes))
                group = np.cumsum(group_starts(hashes[order])) - 1
                several = np.bincount(group[group_starts(hashes[order], keys[order])]) > 1
                found.append((keys[order][several[group]], places[order][several[group]]))
            keys, places = map(np.concatenate, zip(*found))
            yield from by_document(parts, keys, places, np.zeros(len(keys), np.int64))

    return stage


def by_document(parts: int, keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Spans, packed for the part of their document."""
    for part, rows in by_part((keys.view(np.uint64) % np.uint64(parts)).astype(np.int64)):
        rows = rows[np.lexsort((starts[rows], keys[rows]))]
        yield pa.record_batch({"part": [part], **squeeze_places(keys[rows], starts[rows]), "sizes": [squeeze(sizes[rows])]})


def span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Python stage: packed spans, sorted by part, to one row for each document. Spans that
    overlap or touch become one."""
    for rows in parts_of(batches):
        keys, starts = map(np.concatenate, zip(*map(read_places, rows)))
        ends = starts + np.concatenate([spread_out(r["sizes"]) for r in rows])
        order = np.lexsort((starts, keys))
        keys, starts, ends = keys[order], starts[order], ends[order]
        opens = group_starts(keys)
        document = np.cumsum(opens)
        apart = np.int64(1 << 40)  # longer than any text, so that no document's spans reach the next one
        reach = np.maximum.accumulate(ends + document * apart)
        fresh = np.append(True, (starts + document * apart)[1:] > reach[:-1])
        last = np.append(np.flatnonzero(fresh)[1:], len(keys)) - 1
        counts = np.append(np.flatnonzero(group_starts(keys[fresh])), fresh.sum()).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(counts), pa.array(x.astype(np.int32))) for x in (starts[fresh], reach[last] - document[last] * apart)]
        yield pa.record_batch({"key": keys[opens], "starts": lists[0], "ends": lists[1]})


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of each part, for batches sorted by part."""
    rows: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if rows and rows[0]["part"] != row["part"]:
                yield rows
                rows = []
            rows.append(row)
    if rows:
        yield rows


def front_code(suffixes: np.ndarray) -> tuple[bytes, bytes]:
    """Lengths that sorted rows share with the row before, and the bytes that follow."""
    same = np.zeros(len(suffixes), np.uint8)
    differ = suffixes[1:] != suffixes[:-1]
    same[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), LENGTH)
    return same.tobytes(), suffixes[np.arange(LENGTH) >= same[:, None]].tobytes()


def front_decode(same: bytes, rest: bytes) -> tuple[np.ndarray, np.ndarray]:
    lengths, rows = np.frombuffer(same, np.uint8), np.arange(len(same))
    suffixes = np.zeros((len(same), LENGTH), np.uint8)
    own = np.arange(LENGTH) >= lengths[:, None]
    suffixes[own] = np.frombuffer(rest, np.uint8)
    for column in range(LENGTH):
        suffixes[:, column] = suffixes[np.maximum.accumulate(np.where(own[:, column], rows, 0)), column]
    return suffixes, lengths


def merge_runs(runs: Sequence[tuple[Sequence[bytes], Sequence[int]]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs with a loser tree; give (run, row) in order, and the length that
    each entry shares with the one before.

    A run comes with the lengths that its entries share with the one before. An entry's
    known length always refers to the last entry written. Of two entries the one with
    the longer known length comes first; only at equal lengths are bytes compared, from
    there on.
    """
    leaves = 1 << max(1, (len(runs) - 1).bit_length())
    heads: list[bytes | None] = [run[0][0] if i < len(runs) and len(run[0]) else None for i, run in enumerate([*runs, *[((), ())] * (leaves - len(runs))])]
    known, rows, losers = [0] * leaves, [0] * leaves, [0] * leaves

    def first(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's known length then refers to the winner."""
        x, y = heads[a], heads[b]
        if y is None or x is None:
            return (a, b) if y is None else (b, a)
        i, j = known[a], known[b]
        if i != j:
            return (a, b) if i > j else (b, a)
        if x[i:] == y[i:]:
            known[max(a, b)] = LENGTH
            return (a, b) if a < b else (b, a)
        differ = int.from_bytes(x[i:]) ^ int.from_bytes(y[i:])
        known_now = LENGTH - (differ.bit_length() + 7) // 8
        if x[known_now] < y[known_now]:
            known[b] = known_now
            return a, b
        known[a] = known_now
        return b, a

    def play(node: int) -> int:
        if node >= leaves:
            return node - leaves
        winner, losers[node] = first(play(2 * node), play(2 * node + 1))
        return winner

    order, lengths, top = [], [], play(1)
    while heads[top] is not None:
        order.append((top, rows[top]))
        lengths.append(known[top])
        rows[top] += 1
        suffixes, shared = runs[top]
        if rows[top] < len(suffixes):
            heads[top], known[top] = suffixes[rows[top]], shared[rows[top]]
        else:
            heads[top] = None
        node = (top + leaves) // 2
        while node:
            top, losers[node] = first(top, losers[node])
            node //= 2
    return order, lengths


def number_rows(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of a byte table's rows, and the length each shares with the row before."""
    padded = np.zeros((len(table), -(-table.shape[1] // 8) * 8), np.uint8)
    padded[:, :table.shape[1]] = table
    order = np.lexsort(padded.view(">u8").T[::-1])
    differ = table[order][1:] != table[order][:-1]
    same = np.full(len(table), table.shape[1])
    same[:1], same[1:] = 0, np.where(differ.any(axis=1), differ.argmax(axis=1), table.shape[1])
    return order, same


def removed_around(ids: np.ndarray, before: np.ndarray, follows: np.ndarray, lefts: np.ndarray,
                   shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For anchors in suffix order: the removed bytes before the anchor, and those from
    the anchor on; both 0 if none.

    ``shared`` holds the common lengths of neighbouring suffixes, ``lefts`` the bytes
    before each anchor in reverse, ``before`` and ``follows`` how many bytes the text has
    there (up to AROUND).
    """
    order, same = number_rows(lefts)
    start, end = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
    left, least = np.empty(len(ids), np.int64), np.empty(len(ids), np.int64)
    for back in range(AROUND + 1):
        right = np.cumsum(shared < LENGTH - back)
        left[order] = np.cumsum(same < back) if back else 0
        valid = np.flatnonzero((before >= back) & (follows >= AROUND - back))
        if not len(valid):
            continue
        string = right[valid] * (len(ids) + 1) + left[valid]
        by_string = np.argsort(string, kind="stable")
        begins = np.flatnonzero(group_starts(string[by_string]))
        least[valid[by_string]] = np.repeat(np.minimum.reduceat(ids[valid][by_string], begins), np.diff(np.append(begins, len(valid))))
        gone = valid[least[valid] < ids[valid]]
        start[gone] = back
        end[gone] = np.maximum(end[gone], LENGTH - back)
    return start, end


def suffix_batches(parts: int):
    """Python stage: texts with the places of shared anchors to front-coded sorted runs."""

    def pack(keys: np.ndarray, ids: np.ndarray, places: np.ndarray, lengths: np.ndarray, strings: np.ndarray) -> Iterator[pa.RecordBatch]:
        before, follows = np.minimum(places, AROUND), np.minimum(lengths - places - PREFIX, AROUND)
        columns = np.concatenate([strings[:, AROUND:], strings[:, AROUND - 1::-1], before[:, None].astype(np.uint8), follows[:, None].astype(np.uint8)], axis=1)
        order, same = number_rows(columns)
        group = np.empty(len(ids), np.int64)
        group[order] = np.cumsum(same < columns.shape[1]) - (same[0] < columns.shape[1])
        least = np.full(len(ids), NO_ID)
        np.minimum.at(least, group, ids)
        settled = (ids > least[group]) & (before + follows >= AROUND)
        # In suffix order by construction, since the suffix comes first in the columns.
        order = order[~settled[order]]
        prefix = np.ascontiguousarray(columns[:, :PREFIX])
        spread = np.zeros(len(ids), np.uint64)
        for column in prefix.T:
            spread = spread * np.uint64(0x100000001B3) + column
        spread = (spread ^ spread >> np.uint64(31)) % np.uint64(parts)
        for part, rows in by_part(spread[order].astype(np.int64)):
            rows = order[rows]
            same, rest = front_code(columns[rows, :LENGTH])
            documents, owner = np.unique(keys[rows], return_index=True)
            packed = [zstandard.compress(x) for x in (same, rest, columns[rows, LENGTH:].tobytes())]
            yield pa.record_batch([[part], *([x] for x in packed), [ids[rows][owner].tobytes()],
                                   *squeeze_places(keys[rows], places[rows]).values()], names=SUFFIX_COLUMNS)
        settled = np.flatnonzero(settled)
        for batch in by_document(parts, keys[settled], (places - before)[settled], (before + PREFIX + follows)[settled]):
            part, *spans, sizes = batch.columns
            yield pa.record_batch([part, *[pa.array([b""])] * 2, sizes, pa.array([b""]), *spans], names=SUFFIX_COLUMNS)

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, size = [], 0
        for batch in batches:
            for key, doc_id, text, places in zip(batch.column("key").to_pylist(), batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("places")):
                text = text.as_buffer().to_pybytes()
                places = places.values.to_numpy().astype(np.int64)
                padded = np.frombuffer(bytes(AROUND) + text + bytes(LENGTH), np.uint8)
                for some in np.array_split(places, -(-len(places) // RUN_SUFFIXES)):
                    strings = np.lib.stride_tricks.sliding_window_view(padded, AROUND + LENGTH)[some]
                    run.append((np.full(len(some), key), np.full(len(some), NO_ID if doc_id is None else doc_id), some, np.full(len(some), len(text)), strings))
                    size += len(some)
                    if size > RUN_SUFFIXES:
                        yield from pack(*map(np.concatenate, zip(*run)))
                        run, size = [], 0
        if run:
            yield from pack(*map(np.concatenate, zip(*run)))

    return stage


def removal_batches(parts: int):
    """Python stage: front-coded runs, sorted by part, to removed spans, packed by document."""

    def merged(runs: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        decoded = [front_decode(*map(zstandard.decompress, (r["same"], r["rest"]))) for r in runs]
        text = [s.tobytes() for s, _ in decoded]
        order, shared = merge_runs([([t[i:i + LENGTH] for i in range(0, len(t), LENGTH)], lengths.tolist())
                                    for t, (_, lengths) in zip(text, decoded)])
        first = np.cumsum([0] + [len(s) for s, _ in decoded])
        place = np.array([first[run] + row for run, row in order])
        keys, places = (np.concatenate(x)[place] for x in zip(*map(read_places, runs)))
        ids = np.concatenate([np.frombuffer(r["ids"], np.int64)[np.cumsum(spread_out(r["owners"]))] for r in runs])[place]
        lefts = np.frombuffer(b"".join(zstandard.decompress(r["lefts"]) for r in runs), np.uint8).reshape(-1, AROUND + 2)[place]
        back, on = removed_around(ids, lefts[:, AROUND], lefts[:, AROUND + 1], lefts[:, :AROUND], np.array(shared))
        gone = on > 0
        return keys[gone], (places - back)[gone], (back + on)[gone]

    def stage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in parts_of(batches):
            found = [(*read_places(r), spread_out(r["lefts"])) for r in rows if not r["same"]]
            if runs := [r for r in rows if r["same"]]:
                found.append(merged(runs))
            yield from by_document(parts, *map(np.concatenate, zip(*found)))

    return stage


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``key``, ``starts``, ``ends``: the byte spans to remove, in order and apart, for
    ``docs`` with a ``key`` for each row, ``doc_id`` and ``text`` as bytes."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spans = "part long, documents binary, owners binary, places binary, sizes binary"

    def exchanged(rows: DataFrame) -> DataFrame:
        return rows.repartition(parts, "part").sortWithinPartitions("part")

    def by_row(packed: DataFrame) -> DataFrame:
        return exchanged(packed).mapInArrow(span_batches, "key long, starts array<int>, ends array<int>")

    anchors = docs.select("key", "text").mapInArrow(
        anchor_batches(parts), "part long, known boolean, hashes binary, documents binary, owners binary, places binary")
    shared = by_row(exchanged(anchors).mapInArrow(shared_batches(parts), spans))
    runs = docs.join(shared.select("key", F.col("starts").alias("places")), "key").select("key", "doc_id", "text", "places").mapInArrow(
        suffix_batches(parts), ", ".join(f"{name} {'long' if name == 'part' else 'binary'}" for name in SUFFIX_COLUMNS))
    return by_row(exchanged(runs).mapInArrow(removal_batches(parts), spans))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``."""
    text = whole_text()
    keyed = docs.select(F.xxhash64("doc_id", text).alias("key"), "doc_id", text.cast("binary").alias("text"))
    spans = repeated_spans(keyed)

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, begin, end in zip(texts, starts, ends):
            begin, end = ([], []) if begin is None else (begin, end)
            kept = b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)]))
            rows.append((kept, len(text) - len(kept), len(begin)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    return (keyed.join(spans, "key", "left").select("doc_id", F.length("text").cast("long").alias("n_bytes"), cut("text", "starts", "ends").alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))


def repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each stored document without passages of earlier ones."""
    return cut_repeats(read_corpus(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
