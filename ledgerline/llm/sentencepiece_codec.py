"""SentencePiece encoding and decoding for merge-type vocabularies.

Encoding starts from single characters. An agenda holds every adjacent pair whose
join is a piece of the vocabulary, best score first and leftmost among equals; the
top pair is merged and its new neighbours are added, until the agenda is empty.
Characters outside the vocabulary become their UTF-8 byte pieces.

No piece has a space mark after another character, so a text falls apart into
words that can be encoded on their own. Each task keeps the words it has seen in
two generations of bounded size. In every Arrow batch the words that are new are
also encoded by the sentencepiece library, and where the two differ the library's
ids are used and counted in ``n_corrected``.

Null counts as the empty text, whose only id is the end id. Texts of any length are
encoded whole. Equal rows give equal results, and an empty table an empty one.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from operator import add

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import no_cycle_search, packed, read_corpus, whole_text

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
WORDS_KEPT = 500_000
SHORT_WORD = 48
NO_PIECE = 1 << 40
TEXTS_AT_ONCE = 256
MODEL_FILE = "piece_bpe_32k.model"


class MergeEncoder:
    """Encodes words by score-ordered merges, and remembers them."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.library.get_piece_size())
        self.bytes = {int(self.library.id_to_piece(i)[3:5], 16): i for i in pieces if self.library.is_byte(i)}
        self.ids = {self.library.id_to_piece(i): i for i in pieces
                    if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))}
        scores = {piece: self.library.get_score(i) for piece, i in self.ids.items()}
        place = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.ranks = {piece: place[score] for piece, score in scores.items()}
        self.joined = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        self.splits = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.stems: dict[str, tuple[int, ...]] = {}
        self.corrected: set[str] = set()

    def merge(self, word: str) -> tuple[int, ...]:
        """Ids of a word by the agenda alone."""
        found: list[int] = []
        for part in self.merge_few(word) if len(word) <= SHORT_WORD else self.merge_many(word):
            if part in self.ids:
                found.append(self.ids[part])
            elif self.bytes:
                found.extend(self.bytes[b] for b in part.encode())
            else:
                found.append(self.library.unk_id())
        return tuple(found)

    def merge_few(self, word: str) -> list[str]:
        """Pieces of a short word. Its agenda is a plain list of each pair's rank, which is
        faster to search than a heap is to keep."""
        rank = self.ranks.get
        parts = list(word)
        agenda = [rank(pair, NO_PIECE) for pair in map(add, word, word[1:])]
        while agenda and (best := min(agenda)) < NO_PIECE:
            at = agenda.index(best)
            parts[at] = pair = parts[at] + parts[at + 1]
            del parts[at + 1], agenda[at]
            if at:
                agenda[at - 1] = rank(parts[at - 1] + pair, NO_PIECE)
            if at < len(agenda):
                agenda[at] = rank(pair + parts[at + 1], NO_PIECE)
        return parts

    def merge_many(self, word: str) -> list[str]:
        """Pieces of a word of any length. The agenda is a heap whose entries are a pair's
        rank and place in one number; one is void if the pair there has changed since."""
        ranks = self.ranks
        parts = list(word)
        count = len(parts)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        agenda = [ranks[pair] << 32 | i for i, pair in enumerate(map(add, word, word[1:])) if pair in ranks]
        heapq.heapify(agenda)
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right == count or not parts[left] or ranks.get(pair := parts[left] + parts[right]) != entry >> 32:
                continue
            parts[left], parts[right] = pair, ""
            follows = after[left] = after[right]
            if follows < count:
                before[follows] = left
                if (rank := ranks.get(pair + parts[follows])) is not None:
                    heapq.heappush(agenda, rank << 32 | left)
            if (leads := before[left]) >= 0 and (rank := ranks.get(parts[leads] + pair)) is not None:
                heapq.heappush(agenda, rank << 32 | leads)
        return [part for part in parts if part]

    def merge_stem(self, word: str) -> tuple[int, ...]:
        """The same, with marks at the word's end that no piece joins to what stands before
        them encoded apart, so that words that differ only there share the work."""
        end = len(word)
        while end > 1 and (word[end - 2], word[end - 1]) not in self.joined:
            end -= 1
        if end == len(word):
            return self.merge(word)
        ids: tuple[int, ...] = ()
        for part in (word[:end], *word[end:]):
            known = self.recent.get(part) or self.stems.get(part)
            if known is None:
                known = self.stems[part] = self.merge(part)
            ids += known
        return ids

    def words(self, text: str) -> list[str]:
        normal = self.library.normalize(text) if text else ""
        return WORD.findall(normal) if self.splits else [normal] * bool(normal)

    def learn(self, texts: list[list[str]]) -> None:
        """Encode the words that aren't known yet, and check them with the library."""
        if len(self.recent) > WORDS_KEPT:
            self.older, self.recent = self.recent, {}
            self.stems.clear()
            self.corrected &= self.older.keys()
        recent, older = self.recent, self.older
        new = []
        for word in set(chain.from_iterable(texts)).difference(recent):
            if word in older:
                recent[word] = older[word]
            else:
                new.append(word)
        # The library puts one space mark before a text, which these words have already.
        expected = self.library.encode([w[1:].replace(SPACE, " ") for w in new], num_threads=1) if new else []
        for word, ids in zip(new, expected, strict=True):
            recent[word] = merged = self.merge_stem(word)
            if word[0] == SPACE and len(word) > 1 and list(merged) != ids:
                recent[word] = tuple(ids)
                self.corrected.add(word)

    def encode(self, texts: Iterable[str]) -> Iterator[tuple[list[int], int]]:
        """Each text's ids, with the end id, and how many of its words were corrected."""
        waiting = iter(texts)
        while some := [self.words(t) for t in islice(waiting, TEXTS_AT_ONCE)]:
            with no_cycle_search():
                self.learn(some)
            for words in some:
                ids = list(chain.from_iterable(map(self.recent.__getitem__, words)))
                ids.append(self.library.eos_id())
                yield ids, sum(w in self.corrected for w in words) if self.corrected else 0


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Each row (as the struct ``row``) with its ``ids``, which end with the end id,
    ``decoded_sha256`` of the text decoded from them, and ``n_corrected``."""
    @F.pandas_udf("ids array<int>, decoded_sha256 string, n_corrected long")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = MergeEncoder(model)
        for batch in batches:
            yield pd.DataFrame([(ids, sha256(encoder.library.decode(ids)), corrected) for ids, corrected in encoder.encode(batch)],
                               columns=["ids", "decoded_sha256", "n_corrected"])

    return packed(docs).withColumn("coded", encode(whole_text("row.text"))).select("row", "coded.*")


def digest_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Each row (as the struct ``row``) with ``n_tokens``, ``ids_sha256`` of its ids in
    decimal joined by spaces, ``decoded_sha256`` of the text decoded from them, and
    ``n_corrected``. Ids and texts don't leave the task."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string, n_corrected long")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = MergeEncoder(model)
        for batch in batches:
            yield pd.DataFrame([(len(ids), sha256(" ".join(map(str, ids))), sha256(encoder.library.decode(ids)), corrected)
                                for ids, corrected in encoder.encode(batch)],
                               columns=["n_tokens", "ids_sha256", "decoded_sha256", "n_corrected"])

    return packed(docs).withColumn("coded", code(whole_text("row.text"))).select("row", "coded.*")


def read_model(folder: str | None = None) -> bytes:
    """The model file's bytes, which travel to the executors with the plan. The
    folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of each stored document."""
    docs = read_corpus(spark, base_dir).select("doc_id", "text")
    return digest_tokens(docs, read_model()).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_corrected")
