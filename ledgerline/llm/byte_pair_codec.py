"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

A text is split into words by the vocabulary's pattern. The bytes of each word a task hasn't
seen yet become rows of token and position. A recursive query joins neighbouring tokens with
the merge table and contracts the pair of the lowest rank, leftmost first, until no pair of the
word merges. Decoding joins tokens with their bytes and aggregates these in order.

Only the vocabulary travels to the tasks. Texts of any length are encoded whole; a task holds
a few texts and a bounded number of words at a time. A word of very many different letters needs
a round for each merge. Null counts as the empty text, which has no tokens. Equal rows give equal
results, and an empty table an empty one.
"""

from __future__ import annotations

import base64
import hashlib
import os
import sys
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import packed, read_corpus, whole_text

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# One character of each class that the pattern tells apart.
CLASSES = {r"\p{L}": "é", r"\p{N}": "0", r"\s": "\n", r"[^\s\p{L}\p{N}]": "§"}
CHARS_AT_ONCE = 4_000_000
WORDS_KEPT = 500_000

# All ways to make a token from two others. A token is fragile if it is part of one with a
# lower rank: then only the leftmost of several equal pairs may be contracted at once.
MERGES_SQL = """
CREATE TABLE merges AS
WITH cuts AS (SELECT id, letters, unnest(range(2, length(letters), 2)) AS cut FROM vocabulary),
     found AS (SELECT l.id AS left_id, r.id AS right_id, cuts.id FROM cuts
               JOIN vocabulary l ON l.letters = cuts.letters[:cut] JOIN vocabulary r ON r.letters = cuts.letters[cut + 1:]),
     fragile AS (SELECT left_id AS id FROM found WHERE left_id > id UNION SELECT right_id FROM found WHERE right_id > id)
SELECT found.*, id IN (FROM fragile) AS fragile FROM found
"""

# ``start`` holds a row for each token: its word, where it begins and ends, and the next token
# of the word. Of two contracted tokens the right one's row stays, with the new token.
# Where equal pairs overlap, as in a run of one letter, every other one is taken.
ENCODE_SQL = """
WITH RECURSIVE parts AS (
    SELECT word, begins, ends, id, following, false AS done FROM start
    UNION ALL
    SELECT * FROM (
        WITH pairs AS (
            SELECT word, begins, ends, merges.id, fragile FROM parts
            JOIN merges ON left_id = parts.id AND right_id = following WHERE NOT done),
        best AS (
            SELECT word, min(id) AS id, min(id::BIGINT << 40 | begins) & ((1::BIGINT << 40) - 1) AS begins FROM pairs GROUP BY word),
        hits AS (
            SELECT pairs.* FROM pairs JOIN best ON best.word = pairs.word AND best.id = pairs.id AND (best.begins = pairs.begins OR NOT fragile)),
        repeated AS (SELECT word FROM hits GROUP BY word HAVING count(*) > 1),
        taken AS (
            SELECT word, begins, ends, id FROM hits WHERE word NOT IN (FROM repeated)
            UNION ALL
            SELECT word, begins, ends, id FROM (
                SELECT *, row_number() OVER (PARTITION BY word, run ORDER BY begins) AS place FROM (
                    SELECT *, sum(is_first) OVER (PARTITION BY word ORDER BY begins) AS run FROM (
                        SELECT *, (lag(ends) OVER (PARTITION BY word ORDER BY begins) IS DISTINCT FROM begins)::INT AS is_first
                        FROM hits WHERE word IN (FROM repeated))))
            WHERE place % 2 = 1)
        SELECT parts.word, coalesce(made.begins, parts.begins), parts.ends, coalesce(made.id, parts.id),
               coalesce(next_made.id, parts.following), best.word IS NULL
        FROM parts LEFT JOIN best ON best.word = parts.word
        LEFT JOIN taken made ON made.word = parts.word AND made.ends = parts.begins
        LEFT JOIN taken next_made ON next_made.word = parts.word AND next_made.begins = parts.ends
        WHERE NOT done AND NOT EXISTS (FROM taken WHERE taken.word = parts.word AND taken.begins = parts.begins)))
SELECT list(id ORDER BY begins) AS ids FROM parts WHERE done GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(letters, '' ORDER BY place)) AS decoded FROM tokens JOIN vocabulary USING (id) GROUP BY text
"""


def class_members(pattern: str, characters: str) -> set[str]:
    """Those of the characters that the tiktoken library counts to a class."""
    single_bytes = {bytes([b]): b for b in range(256)}
    library = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
    # Characters outside the pattern have no tokens.
    return set(library.decode_bytes(library.encode_ordinary(characters)).decode())


def stand_ins() -> dict[int, str]:
    """Characters that the regex module counts to other classes than the tiktoken library
    does, as their Unicode versions differ, with one of the library's class."""
    every = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    return {ord(c): like for pattern, like in CLASSES.items()
            for c in class_members(pattern, every).difference(regex.findall(pattern, every))}


class ByteCoder:
    """Encodes and decodes texts, and remembers words."""

    def __init__(self, vocabulary: dict[bytes, int], others: dict[int, str]):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(PATTERN)
        self.others, self.other_characters = others, frozenset(map(chr, others))
        self.first = np.array([vocabulary[bytes([b])] for b in range(256)], np.int32)
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.run("CREATE TABLE vocabulary AS SELECT * FROM tokens", tokens=pa.table(
            {"id": pa.array(vocabulary.values(), pa.int32()), "letters": [token.hex().upper() for token in vocabulary]}))
        self.run(MERGES_SQL)
        self.forget()

    def run(self, sql: str, **tables: pa.Table) -> duckdb.DuckDBPyRelation | None:
        for name, rows in tables.items():
            self.database.register(name, rows)
        return self.database.sql(sql)

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)

    def split(self, text: str) -> list[str]:
        if text.isascii() or self.other_characters.isdisjoint(text):
            return self.pattern.findall(text)
        cuts = accumulate(map(len, self.pattern.findall(text.translate(self.others))), initial=0)
        return [text[begin:end] for begin, end in pairwise(cuts)]

    def learn(self, words: list[str]) -> None:
        """Encode words that aren't known yet."""
        encoded = [word.encode() for word in words]
        whole = np.array([self.vocabulary.get(word, -1) for word in encoded], np.int32)
        lengths = np.where(whole < 0, [len(word) for word in encoded], 1)
        ends = np.cumsum(lengths)
        ids = self.first[np.frombuffer(b"".join(w if i < 0 else b"\0" for w, i in zip(encoded, whole.tolist())), np.uint8)]
        ids[ends[whole >= 0] - 1] = whole[whole >= 0]
        following = np.append(ids[1:], np.int32(-1))
        following[ends - 1] = -1
        begins = np.arange(len(ids))
        found = self.run(ENCODE_SQL, start=pa.table({
            "word": np.repeat(np.arange(len(words)), lengths), "begins": begins, "ends": begins + 1, "id": ids, "following": following}))
        lists = found.to_arrow_table()["ids"].combine_chunks()
        self.numbers |= zip(words, range(len(self.numbers), len(self.numbers) + len(words)))
        self.starts = np.append(self.starts, self.starts[-1] + lists.offsets.to_numpy()[1:])
        self.ids = np.append(self.ids, lists.flatten().to_numpy())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.split(text) for text in texts]
        if len(self.numbers) > WORDS_KEPT:
            self.forget()
        if new := set(chain.from_iterable(split)).difference(self.numbers):
            self.learn(list(new))
        words = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64)
        lengths = self.starts[words + 1] - self.starts[words]
        ends = np.append(0, np.cumsum(lengths))
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[words] - ends[:-1], lengths)]
        return np.split(ids, ends[np.cumsum([len(s) for s in split], dtype=np.int64)])[:-1]

    def decode(self, coded: list[np.ndarray]) -> list[bytes]:
        lengths = [len(ids) for ids in coded]
        texts = [b""] * len(coded)
        if sum(lengths):
            tokens = pa.table({"text": np.repeat(np.arange(len(coded)), lengths), "place": np.arange(sum(lengths)),
                               "id": np.concatenate(coded).astype(np.int32)})
            for text, decoded in self.run(DECODE_SQL, tokens=tokens).fetchall():
                texts[text] = decoded
        return texts


def few_at_once(values: pd.Series, most: int = CHARS_AT_ONCE) -> Iterator[list]:
    """The values in order, in lists of at most ``most`` characters or tokens, or one value."""
    some, held = [], 0
    for value in values:
        if some and held + len(value) > most:
            yield some
            some, held = [], 0
        some.append(value)
        held += len(value)
    if some:
        yield some


def encode_texts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each row (as the struct ``row``) with the ``ids`` of its text."""
    others = stand_ins()

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = ByteCoder(vocabulary, others)
        for batch in batches:
            yield pd.Series([ids for texts in few_at_once(batch) for ids in coder.encode(texts)], dtype=object)

    return packed(docs).withColumn("ids", encode(whole_text("row.text")))


def decode_ids(coded: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``coded`` with the bytes that its ``ids`` stand for as ``decoded``; null has none."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = ByteCoder(vocabulary, {})
        for batch in batches:
            yield pd.Series([text for ids in few_at_once(batch) for text in coder.decode(ids)], dtype=object)

    return coded.withColumn("decoded", decode(F.coalesce("ids", F.array().cast("array<int>"))))


def digest_tokens(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each row (as the struct ``row``) with ``n_tokens``, ``ids_sha256`` of its ids as
    little-endian 32-bit integers, and ``decoded_sha256`` of the bytes decoded from them.
    Ids and texts don't leave the task."""
    others = stand_ins()
    digest = lambda content: hashlib.sha256(content).hexdigest()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = ByteCoder(vocabulary, others)
        for batch in batches:
            rows = []
            for texts in few_at_once(batch):
                coded = coder.encode(texts)
                rows += [(len(ids), digest(ids.astype("<u4").tobytes()), digest(text)) for ids, text in zip(coded, coder.decode(coded))]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return packed(docs).withColumn("coded", code(whole_text("row.text"))).select("row", "coded.*")


def read_vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """Tokens with their ranks. The folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def document_byte_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of each stored document."""
    docs = read_corpus(spark, base_dir).select("doc_id", "text")
    return digest_tokens(docs, read_vocabulary()).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
