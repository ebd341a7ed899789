"""Groups spelling variants: words one inserted, deleted or replaced letter apart.

Every prefix of a word is a node of a trie, and every suffix is one of the trie of
reversed words. With the nodes numbered, a word with one position skipped is a pair of
integers (prefix node, suffix node), and so is a whole word cut at a position where
another word may have one letter more. Two words are neighbours exactly if they share
such a pair. All words under one pair differ in the letter at one position, so a pair
never has more words than the alphabet has letters, plus one, however large the corpus.
No pairs of words are made: each takes the most frequent other word under each of its
node pairs, and counts the rest.

Words are runs of Latin letters up to U+00FF, with A to Z in lower case. Null and empty
texts have none, long texts are read whole, and repeated rows count again. Words with
equal counts go by code-point order. Empty tables give empty results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .common import read_corpus

# In UTF-8, the letters U+00C0 to U+00FF are the byte C3 and one more.
RUN = re.compile(rb"(?:[a-z]++|(?:\xc3[\x80-\xbf])++)++")
WORDS_AT_ONCE = 400_000


def without_letter(word: bytes, place: int) -> bytes:
    letters = word.decode()
    place %= len(letters)
    return (letters[:place] + letters[place + 1:]).encode()


def count_words(docs: DataFrame, misspell_every: int | None = None) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``.

    With ``misspell_every``, words whose checksum with their ``doc_id`` it divides lose one
    letter there, which plants variants whose origin is known. A null id counts as empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.binary()).cast(pa.string()),
                                               pa.array(totals.values(), pa.int64())], ["word", "n"])
            totals.clear()
            return rows

        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words = RUN.findall(text.lower())
                totals.update(words)
                if misspell_every:
                    start = crc32(doc_id + b":")
                    marks = {word: mark for word in set(words) if (mark := crc32(word, start)) % misspell_every == 0}
                    for word, times in Counter(filter(marks.__contains__, words)).items():
                        totals[word] -= times
                        totals[without_letter(word, marks[word])] += times
                if len(totals) > WORDS_AT_ONCE:
                    yield counted()
        yield counted()

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary").alias(c) for c in ("doc_id", "text")))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def trie_paths(words: DataFrame) -> DataFrame:
    """``words`` with ``ahead`` and ``behind``: the numbers of the trie nodes on the way
    through the word and through its reverse, the root first."""
    spelled = words.select("word", "n", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "letters"))
    steps = spelled.select("word", "n", "side", F.posexplode(
        F.expr("transform(sequence(0, length(letters)), i -> left(letters, i))")).alias("depth", "path"))
    nodes = materialize(steps.select("side", "path").distinct().withColumn("node", F.monotonically_increasing_id()))
    on_side = lambda side: F.expr(f"array_sort(collect_list(struct(depth, node)) filter (where side = {side})).node")
    return steps.join(nodes, ["side", "path"]).groupBy("word", "n").agg(on_side(0).alias("ahead"), on_side(1).alias("behind"))


def node_pairs(paths: DataFrame) -> DataFrame:
    """One row for each word and position, skipped (``whole`` false) or merely cut.

    ``counts`` is false for all but the last of equal letters in a row: skipping any of
    them gives the same word, which is one neighbour.
    """
    skipped = """transform(sequence(1, length(word)), i -> struct(
        ahead[i - 1] as prefix, behind[length(word) - i] as suffix, false as whole,
        substr(word, i, 1) != substr(word, i + 1, 1) as counts))"""
    cut = """transform(sequence(0, length(word)), i -> struct(
        ahead[i] as prefix, behind[length(word) - i] as suffix, true as whole, true as counts))"""
    return paths.select("word", "n", F.inline(F.expr(f"concat({skipped}, {cut})")))


def near_words(words: DataFrame) -> DataFrame:
    """For each word with neighbours: how many (``n_near``), and the most frequent one
    (``nearest``: its count, negative, and the word)."""
    met = (node_pairs(trie_paths(words)).groupBy("prefix", "suffix")
           .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("rank"), "word", "whole", "counts"))).alias("met"))
           .where("size(met) > 1")
           .withColumn("skipped", F.expr("size(filter(met, m -> not m.whole))"))
           .withColumn("longer", F.expr("size(filter(met, m -> not m.whole and m.counts))")))
    each = met.select("skipped", "longer", F.expr("size(met) > skipped").alias("has_whole"),
                      F.expr("slice(met, 1, 2)").alias("first"), F.inline("met"))
    other = F.when(F.col("first")[0]["word"] == F.col("word"), F.col("first")[1]).otherwise(F.col("first")[0])
    near = F.when(F.col("whole"), F.col("longer")).otherwise(
        F.col("skipped") - 1 + (F.col("has_whole") & F.col("counts")).cast("int"))
    return (each.select("word", F.struct(other["rank"].alias("rank"), other["word"].alias("word")).alias("other"), near.alias("near"))
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("other").alias("nearest")))


def last_forms(links: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its chain of forms ends. ``links`` has ``word`` and
    ``form``. Each round doubles the part of every chain that is settled."""
    roots = materialize(links.select("word", F.col("form").alias("root")))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        step = materialize(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """``word``, ``n``, ``n_near``, its ``form`` with ``form_n``, and ``root``.

    ``words`` holds distinct words with their counts. A word's form is its most frequent
    neighbour, if that is at least ``times`` as frequent (2 or more, so chains end).
    """
    found = words.join(near_words(words), "word", "left")
    is_form = -F.col("nearest.rank") >= times * F.col("n")
    formed = materialize(found.select(
        "word", F.when(is_form, F.col("nearest.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("nearest.rank")).alias("form_n")))
    return (formed.join(last_forms(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def frequent_words(counts: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    return counts.where((F.length("word") >= least_letters) & (F.col("n") >= least_count))


def word_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored documents' words of five letters and more with their usual spelling.

    One word in 97 loses a letter first, so that misspellings with a known origin occur.
    """
    counts = count_words(read_corpus(spark, base_dir), misspell_every=97)
    return group_variants(materialize(frequent_words(counts)))
