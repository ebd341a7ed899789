"""Finds word sequences that occur together more often than their parts suggest.

Phrases are counted in stripes: each prefix keys a counter of the words that follow it.
Tasks count what they read in such stripes, and stripes of one prefix are merged word by
word. A phrase's count is its entry in the stripe of its prefix, and the largest entry of
its own stripe tells whether a longer phrase takes it in.

A phrase is as frequent as required only if all its parts are. So words are counted first,
then pairs of frequent words, then phrases of three and more words whose pairs are all
frequent. Tasks know the frequent words and pairs from a table of ``2**26`` bits, one for
each hash. Its size is fixed, and a wrong hit costs time, not exactness: what falls short
is dropped after merging. Prefixes with more than a thousandth of all words, of which there
are at most a thousand, have their stripes split by the next word, so no task gets all of one.
Inside stripes, words are 64-bit hashes of word and language.

Everything is counted for each language; null is the language ``und``. Null and empty texts
have no words, long texts are read whole, repeated rows count again, and an empty table gives
an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from .common import read_corpus, whole_text

# A byte that UTF-8 never uses stands where a phrase must end.
STOP = b"\xff"
STOPS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", STOP * 10)
BYTES_AT_ONCE = 4_000_000
WORDS_AT_ONCE = 400_000
ENTRIES_AT_ONCE = 3_000_000
FILTER_BITS = 26
BUSY_SHARE = 1000

# Stripes are sent in buckets, as packed numbers: the prefixes, how many words follow each,
# these words, and how often. A bucket's number modulo ``SIZES`` is the phrases' length.
LEAST_BUCKETS = 1 << 14
WORDS_PER_BUCKET = 100_000
SIZES = 64
STRIPES = "bucket long, prefix binary, width binary, following binary, times binary"
ENTRY = "size int, prefix long, following long, key long, n long"


def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of a few texts of one language at a time, in order, with ``STOP`` between pieces."""
    for batch in batches:
        waiting = defaultdict(list)
        sizes = Counter()
        for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            waiting[lang].append(text)
            sizes[lang] += len(text)
            if sizes[lang] > BYTES_AT_ONCE:
                yield lang, split_words(waiting.pop(lang))
                del sizes[lang]
        for lang, texts in waiting.items():
            yield lang, split_words(texts)


def split_words(texts: list[bytes]) -> list[bytes]:
    return STOP.join(texts).lower().translate(STOPS).replace(STOP, b" " + STOP + b" ").split()


class WordKeys(dict):
    """64-bit hashes of one language's words; ``STOP`` is 0."""

    def __init__(self, lang: str):
        super().__init__({STOP: 0})
        self.seed = crc32(lang.encode())

    def __missing__(self, word: bytes) -> int:
        key = self[word] = xxhash.xxh3_64_intdigest(word, self.seed) or 1
        return key

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > WORDS_AT_ONCE:
            self.clear()
            self[STOP] = 0
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def joined(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Keys of phrases from those of their prefixes and last words."""
    mixed = prefix * np.uint64(0x9E3779B97F4A7C15) + following
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def key_filter(keys: DataFrame) -> np.ndarray:
    """One bit for each of ``2**FILTER_BITS`` hashes, set for the column ``key`` of ``keys``."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    parts = (keys.select(F.shiftright(slot, 15).cast("int").alias("part"), slot.bitwiseAND(32767).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    table = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
    for part, bits in parts.collect():
        table[part] = np.frombuffer(bits, np.uint8)
    return table.reshape(-1)


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, ``key`` and ``n``; a null word holds the language's total."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, words in totals.items():
                del words[STOP]
                keys = WordKeys(lang)
                rows = [[None, *words], np.array([0, *map(keys.__getitem__, words)], np.uint64).view(np.int64), [words.total(), *words.values()]]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows[0])), pa.array(rows[0], pa.binary()).cast(pa.string()),
                                                  pa.array(rows[1]), pa.array(rows[2], pa.int64())], ["lang", "word", "key", "n"])
            totals.clear()

        for lang, words in read_words(batches):
            totals[lang].update(words)
            if sum(map(len, totals.values())) > WORDS_AT_ONCE:
                yield from counted()
        yield from counted()

    return texts.mapInArrow(count, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


Entries = tuple[np.ndarray, ...]


def pair_entries(words: np.ndarray, busy: np.ndarray, keys: np.ndarray) -> Iterator[Entries]:
    """Stripe entries (size, busy, prefix, following) for pairs of frequent words."""
    known = passes(words, keys) & (keys != 0)
    at = np.flatnonzero(known[:-1] & known[1:])
    yield np.full(len(at), 2, np.int32), np.isin(keys[at], busy), keys[at], keys[at + 1]


def longer_entries(words: np.ndarray, pairs: np.ndarray, busy: np.ndarray, longest: int, keys: np.ndarray) -> Iterator[Entries]:
    """The same for three words and more, all pairs of which are frequent."""
    known = passes(words, keys) & (keys != 0)
    prefix = joined(keys[:-1], keys[1:])
    both = known[:-1] & known[1:] & passes(pairs, prefix)
    at = np.flatnonzero(both)
    prefix, is_busy = prefix[at], np.isin(prefix[at], busy)
    both = np.append(both, np.zeros(longest, bool))
    for size in range(3, longest + 1):
        goes_on = both[at + size - 2]
        at, prefix, is_busy = at[goes_on], prefix[goes_on], is_busy[goes_on]
        following = keys[at + size - 1]
        yield np.full(len(at), size, np.int32), is_busy, prefix, following
        prefix = joined(prefix, following)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where rows differ from the one before, the first row included."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = reduce(np.logical_or, (c[1:] != c[:-1] for c in columns))
    return np.flatnonzero(differs)


def packed_numbers(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """The values as binary rows that start where ``begins`` says."""
    offsets = np.append(begins, len(values)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def to_stripes(entries: list[Entries], buckets: int) -> pa.RecordBatch:
    """Counts equal entries, gathers them under their prefix, and packs stripes by bucket."""
    size, busy, prefix, following = map(np.concatenate, zip(*entries))
    section = np.where(busy, following >> np.uint64(56), np.uint64(0))
    bucket = (joined(prefix, section) % np.uint64(buckets)).astype(np.int64) * SIZES + size
    order = np.lexsort((following, prefix, bucket))
    bucket, prefix, following = bucket[order], prefix[order], following[order]
    each = changes(bucket, prefix, following)
    times = np.diff(np.append(each, len(prefix))).astype(np.int32)
    bucket, prefix, following = bucket[each], prefix[each], following[each]
    heads = changes(bucket, prefix)
    width = np.diff(np.append(heads, len(prefix))).astype(np.int32)
    rows = changes(bucket)
    stripes = np.searchsorted(heads, rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[rows]), packed_numbers(prefix[heads], stripes), packed_numbers(width, stripes),
         packed_numbers(following, rows), packed_numbers(times, rows)], ["bucket", "prefix", "width", "following", "times"])


def count_stripes(texts: DataFrame, entries_of: Callable[[np.ndarray], Iterator[Entries]], buckets: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: dict[str, WordKeys] = {}
        waiting: list[Entries] = []
        held = 0
        for lang, words in read_words(batches):
            for entries in entries_of(keys.setdefault(lang, WordKeys(lang)).of(words)) if len(words) > 1 else ():
                if len(entries[0]):
                    waiting.append(entries)
                    held += len(entries[0])
            if held > ENTRIES_AT_ONCE:
                yield to_stripes(waiting, buckets)
                waiting, held = [], 0
        if waiting:
            yield to_stripes(waiting, buckets)

    return texts.mapInArrow(count, STRIPES)


def merge_stripes(stripes: DataFrame, least: int) -> DataFrame:
    """Adds up the stripes of each prefix; entries of ``least`` and more stay.

    Buckets arrive one after the other, so only one is held between batches.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (np.int64, np.uint64, np.uint64, np.int64)
        held = [np.empty(0, kind) for kind in kinds]

        def frequent(rows: list[np.ndarray]) -> pa.RecordBatch:
            bucket, prefix, following, n = (c[rows[3] >= least] for c in rows)
            columns = (bucket % SIZES).astype(np.int32), *(c.view(np.int64) for c in (prefix, following, joined(prefix, following))), n
            return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["size", "prefix", "following", "key", "n"])

        for batch in batches:
            if not batch.num_rows:
                continue
            packs = [column.to_pylist() for column in batch.columns[1:]]
            prefix, width, following, times = (np.frombuffer(b"".join(p), k) for p, k in zip(packs, (np.uint64, np.int32, np.uint64, np.int32)))
            bucket = np.repeat(batch.column(0).to_numpy(), [len(p) // prefix.itemsize for p in packs[0]])
            rows = [np.repeat(bucket, width), np.repeat(prefix, width), following, times.astype(np.int64)]
            rows = [np.concatenate(pair) for pair in zip(held, rows)]
            order = np.lexsort((rows[2], rows[1]))
            rows = [c[order] for c in rows]
            each = changes(rows[1], rows[2])
            rows = [c[each] for c in rows[:3]] + [np.add.reduceat(rows[3], each)]
            last = rows[0] == bucket[-1]
            held = [c[last] for c in rows]
            yield frequent([c[~last] for c in rows])
        yield frequent(held)

    return stripes.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, ENTRY)


def spell_out(entries: DataFrame, words: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases from their stripe entries and the phrases one word shorter.

    ``ahead`` and ``behind`` hold the counts of a phrase's parts: before and after the
    first word, the second and so on.
    """
    begun = shorter.select(F.col("key").alias("prefix"), "lang", F.col("phrase").alias("front"), F.col("ahead").alias("before"), F.col("n").alias("front_n"))
    last = words.select(F.col("key").alias("following"), F.col("phrase").alias("word"))
    rest = shorter.select("lang", F.col("phrase").alias("back"), F.col("behind").alias("after"), F.col("n").alias("back_n"))
    spelled = entries.join(begun, "prefix").join(last, "following").withColumn("phrase", F.concat_ws(" ", "front", "word"))
    spelled = spelled.withColumn("back", F.expr("substr(phrase, locate(' ', phrase) + 1)"))
    return spelled.join(rest, ["lang", "back"]).select(
        "lang", "phrase", "size", "key", "n", "front", "back", F.concat("before", F.array("front_n")).alias("ahead"),
        F.concat(F.array("back_n"), "after").alias("behind"))


def count_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of two to ``longest`` words that occur ``least`` times and more in ``texts``
    (``lang`` and the binary ``text``), and the number of words in each language."""
    counts = materialize(word_counts(texts).where(f"n >= {least} or word is null"))
    totals = counts.where("word is null").select("lang", F.col("n").alias("all_words"))
    no_parts = F.array().cast("array<long>")
    words = counts.where("word is not null").select(
        "lang", F.col("word").alias("phrase"), "key", "n", no_parts.alias("ahead"), no_parts.alias("behind"))
    all_words = totals.agg(F.sum("all_words")).first()[0] or 0
    buckets = max(LEAST_BUCKETS, all_words // WORDS_PER_BUCKET)

    def busy(phrases: DataFrame) -> np.ndarray:
        return np.array([key for key, in phrases.where(F.col("n") > all_words // BUSY_SHARE).select("key").collect()], np.int64).view(np.uint64)

    word_filter = key_filter(words)
    pairs = materialize(merge_stripes(count_stripes(texts, partial(pair_entries, word_filter, busy(words)), buckets), least))
    longer = materialize(merge_stripes(
        count_stripes(texts, partial(longer_entries, word_filter, key_filter(pairs), busy(pairs), longest), buckets), least))
    found = [materialize(spell_out(pairs, words, words))]
    for size in range(3, longest + 1):
        found.append(materialize(spell_out(longer.where(F.col("size") == size), words, found[-1])))
    return reduce(DataFrame.unionByName, found), totals


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``lang``, ``phrase``, ``n`` (its count), and for the cut where its parts attract each
    other least: ``left_n``, ``right_n`` and ``score``, a thousand times the observed count
    over the one expected by chance, rounded down."""
    exact = lambda column: f"cast({column} as decimal(19, 0))"
    cuts = F.expr(f"""array_min(transform(sequence(1, size - 1), k -> struct(
        ({exact('1000 * n')} * {exact('all_words')}) div ({exact('ahead[k - 1]')} * {exact('behind[k - 1]')}) as score,
        k, ahead[k - 1] as left_n, behind[k - 1] as right_n)))""")
    return phrases.join(totals, "lang").withColumn("cut", cuts).select("lang", "phrase", "n", "all_words", "cut.left_n", "cut.right_n", "cut.score")


def longer_counts(phrases: DataFrame) -> DataFrame:
    """For each phrase inside a longer one, the largest count of those (``longer_n``). One more
    word at either end is enough, as no longer phrase is more frequent than the ones inside it."""
    return (phrases.select("lang", F.explode(F.array_distinct(F.array("front", "back"))).alias("phrase"), "n")
            .groupBy("lang", "phrase").agg(F.max("n").alias("longer_n")))


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, covered_percent: int = 100) -> DataFrame:
    """The scored phrases of ``docs``, without those inside a longer phrase that has at
    least ``covered_percent`` of their occurrences."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().cast("binary").alias("text"))
    phrases, totals = count_phrases(texts, least, longest)
    scored = score_phrases(phrases, totals).join(longer_counts(phrases), ["lang", "phrase"], "left")
    return scored.where(f"longer_n is null or 100 * longer_n < {covered_percent} * n").drop("longer_n")


def top_collocations(spark: SparkSession, base_dir: str, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language of the stored documents."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    found = find_collocations(read_corpus(spark, base_dir)).withColumn("rank", F.row_number().over(order).cast("long"))
    return found.where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", F.col("n").alias("a"), F.col("left_n").alias("l"), F.col("right_n").alias("r"), F.col("all_words").alias("n"), "score")
