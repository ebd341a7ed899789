"""Merkle-tree fingerprints of documents.

A text is cut into sections (ended by an empty line), these into paragraphs (lines)
and these into sentences. Long sentences, and long texts without any sentence end, are
cut further between words, or between characters where a word is very long. The words
around a place decide whether it is a cut, so an edit only changes the leaves near it.
Every cut keeps all characters, so the pieces joined give the text again.

The pieces are hashed; a paragraph's digest is made from its pieces' hashes, a
section's from its paragraphs' digests, and the root from the sections'. Two texts are
equal when their roots are. Where roots differ, going down the branches that differ
finds the edited section, paragraph and piece, and the share of common leaves tells how
alike the texts are.

Null counts as empty text. Equal texts have equal trees, and a text of any length
is hashed whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_corpus, whole_text

SECTION_END = r"(?<=\n\n)(?!\n)"
PARAGRAPH_END = r"(?<=\n)(?!\n)"
SENTENCE_END = r"(?<=[.!?][ \n])"
WORD_END = r"(?<=\s)(?=\S)"
LONG = 80
WORDS_A_PIECE = 6
CHARS_A_PIECE = 32
MOST_UNITS = 64


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def units_of(sentence: Column) -> Column:
    """Words with the space after them; very long ones as single characters."""
    return F.flatten(F.transform(F.split(sentence, WORD_END), lambda word: F.when(
        F.length(word) > LONG, F.split(word, "")).otherwise(F.array(word))))


def ends_piece(units: Column, at: Column) -> Column:
    """Whether the hash of the three units up to this place makes it a cut."""
    one_in = F.when(F.length(F.get(units, at - 1)) == 1, CHARS_A_PIECE).otherwise(WORDS_A_PIECE)
    return (at == F.size(units)) | (F.pmod(F.xxhash64(*(F.get(units, at - back) for back in (3, 2, 1))), one_in) == 0)


def piece_hashes(units: Column) -> Column:
    """Hashes of the pieces between cuts. Repetitive text may have no cut for long, so a
    piece also ends after ``MOST_UNITS``."""
    ends = F.filter(F.sequence(F.lit(1), F.size(units)), lambda at: ends_piece(units, at))
    starts = bound(ends, lambda ends: F.flatten(F.transform(ends, lambda end, i: F.sequence(
        F.coalesce(F.get(ends, i - 1), F.lit(0)) + 1, end, F.lit(MOST_UNITS)))))
    return bound(starts, lambda starts: F.transform(starts, lambda start, i: F.xxhash64(F.slice(
        units, start, F.coalesce(F.get(starts, i + 1), F.size(units) + 1) - start))))


def leaves_of(text: Column) -> Column:
    """Hashes of sentences or their pieces, as sections of paragraphs."""
    return F.transform(F.split(text, SECTION_END), lambda section: F.transform(
        F.split(section, PARAGRAPH_END), lambda paragraph: F.flatten(F.transform(
            F.split(paragraph, SENTENCE_END), lambda sentence: F.when(
                F.length(sentence) > LONG, bound(units_of(sentence), piece_hashes))
            .otherwise(F.array(F.xxhash64(sentence)))))))


def paragraph_digests(leaves: Column) -> Column:
    return F.transform(leaves, lambda section: F.transform(
        section, lambda paragraph: F.sha2(F.array_join(paragraph.cast("array<string>"), ","), 256)))


def section_digests(paragraphs: Column) -> Column:
    return F.transform(paragraphs, lambda section: F.sha2(F.array_join(section, ","), 256))


def root_digest(sections: Column) -> Column:
    return F.sha2(F.array_join(sections, ","), 256)


def likeness(leaves: Column, others: Column) -> Column:
    """Share of distinct leaves that two trees have in common, from 0 to 1."""
    common = F.size(F.array_intersect(leaves, others))
    return 2.0 * common / (F.size(F.array_distinct(leaves)) + F.size(F.array_distinct(others)))


def first_difference(branches: Column, others: Column) -> Column:
    """Place, from 1, of the first branch that differs; null if none does."""
    place = F.array_position(F.zip_with(branches, others, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(place > 0, place)


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text`` and ``next_leaves``: those of the next document by descending
    ``doc_id``; the last is followed by the first. ``docs`` has ``doc_id`` and ``text``, and
    gets its own ``leaves`` too. Null ids come last.

    The ids are cut into ranges of about equal size, and each range also gets the
    first row of the one that follows, so a single shuffle brings neighbours together.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    cuts = sorted(set(cuts or []))
    bounds = F.lit(cuts) if cuts else F.array().cast("array<bigint>")
    ranged = docs.withColumn("span", F.when(F.col("doc_id").isNull(), -1).otherwise(
        F.size(F.filter(bounds, lambda cut: cut < F.col("doc_id")))))
    tops = ranged.groupBy("span").agg(F.max("doc_id").alias("top"))
    # One row for each range, so these windows and the broadcast are small.
    whole = Window.orderBy("span")
    above = tops.select(F.col("span").alias("from_span"), "top", F.coalesce(
        F.lead("span").over(whole), F.min("span").over(Window.partitionBy())).alias("to_span"))
    guests = (ranged.join(F.broadcast(above), (F.col("span") == F.col("from_span")) & F.col("doc_id").eqNullSafe(F.col("top")))
              .select("doc_id", "text", F.col("to_span").alias("span"), F.lit(True).alias("guest")))
    order = Window.partitionBy("span").orderBy("guest", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    return (ranged.withColumn("guest", F.lit(False)).unionByName(guests).withColumn("leaves", leaves_of(F.col("text")))
            .withColumns({"next_text": F.lead("text").over(order), "next_leaves": F.lead("leaves").over(order)})
            .where("NOT guest").drop("span", "guest"))


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited copy, whose last half is replaced by the
    beginning of the next document.

    Besides the fingerprints and likenesses, ``edited_section``, ``edited_paragraph`` and
    ``edited_piece`` give the first place where the copy's tree differs.
    """
    rows = with_next(docs.select("doc_id", whole_text().alias("text")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half)))
    trees = edited.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "leaves", "next_leaves",
                          leaves_of(F.col("edited")).alias("edited_leaves"))
    trees = trees.withColumns({"own": paragraph_digests(F.col("leaves")), "other": paragraph_digests(F.col("edited_leaves"))})
    trees = trees.withColumns({"sections": section_digests(F.col("own")), "edited_sections": section_digests(F.col("other"))})
    flat = lambda name: F.flatten(F.flatten(F.col(name)))
    section = first_difference(F.col("sections"), F.col("edited_sections"))
    at = section.cast("int") - 1
    paragraph = first_difference(F.coalesce(F.get("own", at), F.array().cast("array<string>")),
                                 F.coalesce(F.get("other", at), F.array().cast("array<string>")))
    pieces = lambda name: F.coalesce(F.get(F.get(name, at), paragraph.cast("int") - 1), F.array().cast("array<bigint>"))
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", root_digest(F.col("sections")).alias("fingerprint"),
        root_digest(F.col("edited_sections")).alias("edited_fingerprint"),
        likeness(flat("leaves"), flat("edited_leaves")).alias("near_edited"),
        likeness(flat("leaves"), flat("next_leaves")).alias("near_next"), section.alias("edited_section"),
        paragraph.alias("edited_paragraph"), first_difference(pieces("leaves"), pieces("edited_leaves")).alias("edited_piece"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of each stored document and of its edited copy."""
    return compare_edits(read_corpus(spark, base_dir))
