"""Language identification with a string kernel.

Two texts are as alike as the character n-grams that both contain: the
blended-spectrum presence kernel counts the shared n-grams of one to three
characters and divides by the geometric mean of the two sets' sizes. Kernel ridge
regression, one language against the rest, learns from a bounded sample. Nyström
landmarks (some texts of the sample) stand for the full kernel matrix.

A text is scored in blocks of ``BLOCK`` characters, all of them, and the blocks'
scores are averaged by length, so a long text isn't blurred by the n-grams that any
long text contains. Since the kernel is a dot product of presence vectors, the
landmarks and the regression fold into one matrix, and an Arrow batch is scored by
matrix products.

A text that is null or has no letter is ``und`` with score 0. If there is no labelled
row to learn from, all are ``und``. Equal texts get equal results; of languages with
equal scores, the first in the alphabet wins.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, packed, read_corpus, whole_text

LONGEST_GRAM = 3
FEATURES = 1 << 15
BLOCK = 2000
SAMPLE_ROWS = 3000
LANDMARKS = 400
RIDGE = 0.1
BLOCKS_AT_ONCE = 128
UNKNOWN = "und"


def blocks_of(text: str) -> list[str]:
    """A text in pieces of equal length, none longer than a block."""
    pieces = max(1, -(-len(text) // BLOCK))
    size = -(-len(text) // pieces) or 1
    return [text[i:i + size] for i in range(0, max(1, len(text)), size)]


def presence(blocks: Sequence[str]) -> np.ndarray:
    """A row for each block: which hashed n-grams it contains, scaled to length one."""
    blocks = [b.lower() for b in blocks]
    chars = np.frombuffer("".join(blocks).encode("utf-32-le", "surrogatepass"), np.uint32)
    row = np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
    found = np.zeros((len(blocks), FEATURES), bool)
    gram = np.zeros(len(chars), np.uint32)
    for length in range(1, LONGEST_GRAM + 1):
        tail = chars[length - 1:]
        gram = (gram[:len(tail)] * np.uint32(0x01000193)) ^ (tail + np.uint32(length)) * np.uint32(0x9E3779B1)
        whole = row[:len(tail)] == row[length - 1:]
        found[row[:len(tail)][whole], ((gram ^ gram >> np.uint32(15)) * np.uint32(0x85EBCA6B) >> np.uint32(17))[whole]] = True
    size = np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1)).astype(np.float32)
    return found / size


def fit(texts: Sequence[str], languages: Sequence[str], landmarks: int = LANDMARKS) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, and the matrix and offsets that turn presence rows into scores."""
    known = sorted(set(languages))
    if not known:
        return [], np.zeros((FEATURES, 0), np.float32), np.zeros(0)
    blocks = [(block, language) for text, language in zip(texts, languages, strict=True) for block in blocks_of(text)]
    texts, languages = zip(*blocks)
    marks = presence([texts[i] for i in np.random.default_rng(0).permutation(len(texts))[:landmarks]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(float))
    strong = values > 1e-6 * values.max()
    whiten = vectors[:, strong] / np.sqrt(values[strong])
    features = np.concatenate([presence(texts[i:i + BLOCKS_AT_ONCE]) @ marks.T for i in range(0, len(texts), BLOCKS_AT_ONCE)]) @ whiten
    target = np.where(np.array(languages)[:, None] == np.array(known), 1.0, -1.0)
    centre, offset = features.mean(axis=0), target.mean(axis=0)
    features = features - centre
    weights = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ (target - offset))
    return known, (marks.T @ (whiten @ weights)).astype(np.float32), offset - centre @ weights


def learning_sample(docs: DataFrame, most: int = SAMPLE_ROWS) -> tuple[list[str], list[str]]:
    """Whole texts and languages of at most ``most`` rows that may be learned from,
    picked by a hash of the id."""
    ids = (docs.where(~held_out() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
           .select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.join(F.broadcast(ids.distinct()), "doc_id").where("lang IS NOT NULL").limit(most)
            .select(whole_text().alias("text"), "lang").collect())
    rows = sorted((r for r in rows if any(map(str.isalpha, r["text"]))), key=tuple)
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def predict_languages(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """Each row (as the struct ``row``) with ``lang_pred`` and ``score``, from 0 to 1."""
    languages, matrix, offset = model

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            totals = np.zeros((len(texts), len(languages)))
            lengths = np.zeros(len(texts))
            waiting: list[tuple[int, str]] = []

            def score() -> None:
                owners = np.array([owner for owner, _ in waiting])
                sizes = np.array([len(block) for _, block in waiting], float)
                np.add.at(totals, owners, (presence([block for _, block in waiting]) @ matrix + offset) * sizes[:, None])
                np.add.at(lengths, owners, sizes)
                waiting.clear()

            lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
            for i, text in enumerate(texts):
                for block in blocks_of(text) if lettered[i] and languages else ():
                    waiting.append((i, block))
                    if len(waiting) == BLOCKS_AT_ONCE:
                        score()
            if waiting:
                score()
            if not languages:
                yield pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
                continue
            means = totals / np.maximum(lengths, 1)[:, None]
            best = means.argmax(axis=1)
            yield pd.DataFrame({
                "lang_pred": [languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)],
                "score": np.where(lettered, np.clip((means.max(axis=1) + 1) / 2, 0, 1), 0.0)})

    return packed(docs).withColumn("guess", predict(whole_text("row.text"))).select("row", "guess.*")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each stored document, learned from the table's own labels."""
    docs = read_corpus(spark, base_dir).select("doc_id", "text", "lang")
    guessed = predict_languages(docs.select("doc_id", "text"), fit(*learning_sample(docs)))
    return guessed.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
