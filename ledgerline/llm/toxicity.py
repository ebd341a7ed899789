"""Toxicity scores from a small bidirectional recurrent network.

A text is read as words. Each word enters as the sum of two vectors: one for the
word itself, if the sample had it often enough, and the mean of vectors for its
runs of three characters, which also covers unseen spellings. Gated recurrent units run over
a window of words in both directions, attention pools their states, and a logistic
unit scores the window. All overlapping windows of the whole text are scored, and
the text's score is that of its worst window, rescaled on the sample.

The network is trained here in numpy on a bounded sample of labelled rows. Labels
belong to whole texts, while one insult makes a text toxic, so after a first pass
over all windows only each text's worst window is trained.

Null and empty texts are scored as one window without words. Without any labelled
row of both kinds, every score is 0. Equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import held_out, packed, read_corpus, whole_text

WINDOW, STEP = 32, 24
HIDDEN, EMBEDDING, GRAMS = 8, 12, 1 << 13
# Rows to learn from: most toxic ones, and most others.
SAMPLE_TOXIC, SAMPLE_OTHERS = 1000, 2000
# A missed toxic text counts as much as so many others that are taken for toxic.
TOXIC_WEIGHT = 2
LEAST_USES = 4
WINDOWS_AT_ONCE = 1024
WORDS_KEPT = 200_000
# ASCII letters are lower-cased and other ASCII signs separate words; all other bytes belong to words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(LETTERS).split()


def window_rows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and first word of all windows, for texts of these many words."""
    counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // STEP))
    owners = np.repeat(np.arange(len(lengths)), counts)
    return owners, (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP


def summed(rows: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that belong to each of ``size`` places."""
    total = np.zeros((size, rows.shape[1]), np.float32)
    if len(places):
        order = np.argsort(places, kind="stable")
        places = places[order]
        begins = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        total[places[begins]] = np.add.reduceat(rows[order], begins)
    return total


def sigmoid(x: np.ndarray) -> np.ndarray:
    half = np.tanh(x * np.float32(0.5))
    half *= 0.5
    half += 0.5
    return half


class Network:
    """The network's arrays. Both directions are computed together, as the first axis."""

    def __init__(self, words: Sequence[bytes]):
        rng = np.random.default_rng(7)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.known = {w: i + 1 for i, w in enumerate(words)}
        self.p = {
            "word": draw(len(words) + 1, EMBEDDING, scale=0.1), "gram": draw(GRAMS, EMBEDDING, scale=0.05),
            "enter": draw(2, EMBEDDING, 3 * HIDDEN, scale=EMBEDDING ** -0.5), "bias": np.zeros((2, 1, 3 * HIDDEN), np.float32),
            "carry": draw(2, HIDDEN, 3 * HIDDEN, scale=HIDDEN ** -0.5), "attend": draw(2 * HIDDEN, scale=0.1),
            "out": draw(2 * HIDDEN, scale=0.3), "base": np.full(1, -2, np.float32)}
        self.p["word"][0] = 0
        self.scale = np.array([1.0, 0.0])

    def spell(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Known-word numbers, and the words' runs of three characters (with a space at
        either end) with where each word's runs begin."""
        chars = np.frombuffer(b" " + b"  ".join(words) + b"  ", np.uint8).astype(np.uint32)
        grams = (chars[:-2] * np.uint32(961) ^ chars[1:-1] * np.uint32(40503) ^ chars[2:] * np.uint32(2654435761)) >> np.uint32(3)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        return np.fromiter((self.known.get(w, 0) for w in words), np.int64, len(words)), grams % GRAMS, np.cumsum(sizes) - sizes

    def embed(self, words: Sequence[bytes]) -> np.ndarray:
        """Vectors of the words, after a first one for "no word"."""
        if not words:
            return np.zeros((1, EMBEDDING), np.float32)
        known, grams, begins = self.spell(words)
        spelled = np.add.reduceat(self.p["gram"][grams], begins) / np.diff(np.append(begins, len(grams)))[:, None]
        return np.concatenate([np.zeros((1, EMBEDDING), np.float32), self.p["word"][known] + spelled])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """What each word feeds the gates of both directions."""
        return (vectors @ self.p["enter"] + self.p["bias"]).astype(np.float32)

    def run(self, inputs: np.ndarray, ids: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, ...]:
        """Logits of windows of word numbers, with the states and attention behind them."""
        n = len(ids)
        states = np.empty((WINDOW, n, 2 * HIDDEN), np.float32)
        state = np.zeros((2, n, HIDDEN), np.float32)
        x = np.empty((2, n, 3 * HIDDEN), np.float32)
        ids = np.ascontiguousarray(ids.T)
        for t in range(WINDOW):
            inputs[0].take(ids[t], axis=0, out=x[0], mode="clip")
            inputs[1].take(ids[WINDOW - 1 - t], axis=0, out=x[1], mode="clip")
            carried = state @ self.p["carry"]
            gates = sigmoid(x[..., :2 * HIDDEN] + carried[..., :2 * HIDDEN])
            new = gates[..., HIDDEN:] * carried[..., 2 * HIDDEN:]
            new += x[..., 2 * HIDDEN:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((state, carried, gates, new))
            state = state - new
            state *= gates[..., :HIDDEN]
            state += new
            states[t, :, :HIDDEN], states[WINDOW - 1 - t, :, HIDDEN:] = state
        scores = states @ self.p["attend"]
        share = np.exp(scores - scores.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, states)
        return pooled @ self.p["out"] + self.p["base"], pooled, states, share

    def logits(self, vectors: np.ndarray, ids: np.ndarray) -> np.ndarray:
        inputs = self.project(vectors)
        return np.concatenate([self.run(inputs, ids[i:i + WINDOWS_AT_ONCE])[0] for i in range(0, len(ids), WINDOWS_AT_ONCE)])

    def gradients(self, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean log loss, by parameter and by word vector."""
        keep: list = []
        logits, pooled, states, share = self.run(self.project(vectors), ids, keep)
        error = (sigmoid(logits) - labels).astype(np.float32) / len(ids)
        g = {"out": pooled.T @ error, "base": error.sum(keepdims=True)}
        to_pooled = error[:, None] * self.p["out"]
        to_score = share * np.einsum("tnh,nh->tn", states - pooled, to_pooled)
        g["attend"] = np.einsum("tn,tnh->h", to_score, states)
        to_states = share[..., None] * to_pooled + to_score[..., None] * self.p["attend"]
        g["carry"] = np.zeros_like(self.p["carry"])
        to_x = np.empty((2, WINDOW, len(ids), 3 * HIDDEN), np.float32)
        back = np.zeros_like(keep[0][0])
        for t in reversed(range(WINDOW)):
            old, carried, gates, new = keep[t]
            update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            back = back + np.stack([to_states[t, :, :HIDDEN], to_states[WINDOW - 1 - t, :, HIDDEN:]])
            to_new = back * (1 - update) * (1 - new * new)
            to_gates = np.concatenate([back * (old - new), to_new * carried[..., 2 * HIDDEN:]], axis=2) * gates * (1 - gates)
            to_carried = np.concatenate([to_gates, to_new * reset], axis=2)
            to_x[0, t], to_x[1, WINDOW - 1 - t] = np.concatenate([to_gates, to_new], axis=2)
            g["carry"] += old.transpose(0, 2, 1) @ to_carried
            back = back * update + to_carried @ self.p["carry"].transpose(0, 2, 1)
        to_inputs = np.stack([summed(x.reshape(-1, 3 * HIDDEN), ids.T.ravel(), len(vectors)) for x in to_x])
        g["enter"], g["bias"] = vectors.T @ to_inputs, to_inputs.sum(axis=1, keepdims=True)
        return g, (to_inputs @ self.p["enter"].transpose(0, 2, 1)).sum(axis=0)


def class_odds(features: Sequence[np.ndarray], labels: np.ndarray, learns: np.ndarray, size: int) -> np.ndarray:
    """How much likelier each feature is in toxic texts than in others, as a logarithm."""
    shares = []
    for kind in (labels == 1) & learns, (labels == 0) & learns:
        uses = np.concatenate([np.zeros(0, int), *(features[i] for i in np.flatnonzero(kind))])
        shares.append((np.bincount(uses, minlength=size) + 0.5) / (kind.sum() + 1))
    return np.log(shares[0]) - np.log(shares[1])


def train(texts: Sequence[str], labels: Sequence[int], steps: int = 120, at_once: int = 256,
          rate: float = 0.01) -> Network | None:
    """Fit the network by Adam: on all windows first, for the last quarter of the steps on
    each text's worst one. Then fit the scale from worst windows to whole texts. Word
    vectors start from how much likelier a word is in toxic texts, which lets a few
    hundred rows suffice."""
    if len(set(labels)) < 2:
        return None
    number: dict[bytes, int] = {}
    coded = [np.array([number.setdefault(w, len(number) + 1) for w in words_of(t)], np.int32) for t in texts]
    used = [np.unique(words) - 1 for words in coded]
    vocabulary = list(number)
    uses = np.bincount(np.concatenate(used), minlength=len(vocabulary))
    net = Network(sorted(w for w, n in zip(vocabulary, uses, strict=True) if n >= LEAST_USES))
    known, grams, begins = net.spell(vocabulary)
    sizes = np.diff(np.append(begins, len(grams)))
    ids, owners = windows_of(coded)
    labels = np.array(labels, np.float32)
    learns = np.arange(len(texts)) % 5 > 0  # the others only set the scale
    spelled = [np.unique(np.concatenate([grams[b:b + s] for b, s in zip(begins[u], sizes[u])])) if len(u) else u for u in used]
    net.p["word"][:, 0] += class_odds([np.unique(known[u]) for u in used], labels, learns, len(net.p["word"]))
    net.p["word"][0] = 0
    net.p["gram"][:, 1] += class_odds(spelled, labels, learns, GRAMS)
    rng = np.random.default_rng(1)
    mean, spread = ({k: np.zeros_like(v) for k, v in net.p.items()} for _ in range(2))
    pool = np.flatnonzero(learns[owners])
    for step in range(steps):
        if step == steps - steps // 4:
            worst = worst_windows(net.logits(net.embed(vocabulary), ids), owners)
            pool = worst[learns[owners[worst]]]
        rows = rng.choice(pool, at_once)
        used, local = np.unique(np.append(ids[rows].ravel(), 0), return_inverse=True)
        vectors = net.embed([vocabulary[i - 1] for i in used[1:]])
        g, to_words = net.gradients(vectors, local[:-1].reshape(len(rows), WINDOW), labels[owners[rows]])
        used, to_words = used[1:] - 1, to_words[1:]
        g["word"] = summed(to_words, known[used], len(net.p["word"]))
        g["word"][0] = 0
        spelled = np.concatenate([grams[b:b + s] for b, s in zip(begins[used], sizes[used])]) if len(used) else np.zeros(0, int)
        g["gram"] = summed(np.repeat(to_words / sizes[used][:, None], sizes[used], axis=0), spelled, GRAMS)
        for k, v in g.items():
            mean[k] += 0.1 * (v - mean[k])
            spread[k] += 0.01 * (v * v - spread[k])
            net.p[k] -= rate * (mean[k] / (1 - 0.9 ** (step + 1))) / (np.sqrt(spread[k] / (1 - 0.99 ** (step + 1))) + 1e-6)
    logits = net.logits(net.embed(vocabulary), ids)
    top, labels = logits[worst_windows(logits, owners)][~learns].astype(float), labels[~learns]
    x = np.column_stack([top, np.ones_like(top)])
    counts = np.where(labels == 1, TOXIC_WEIGHT, 1)
    bound = np.linalg.inv((x.T * counts) @ x / 4 + np.eye(2))
    for _ in range(500):  # logistic regression on one value, drawn towards the network's own scale
        net.scale = net.scale - bound @ (x.T @ (counts * (sigmoid(x @ net.scale) - labels)) + net.scale - [1, 0])
    return net


def windows_of(texts: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All windows over the texts' word numbers (0 past the end), and their owners."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = np.fromiter(chain(chain.from_iterable(texts), [0] * WINDOW), np.int32, int(lengths.sum()) + WINDOW)
    owners, first = window_rows(lengths)
    begins = (np.cumsum(lengths) - lengths)[owners] + first
    ids = np.lib.stride_tricks.sliding_window_view(flat, WINDOW)[begins]
    ids[np.arange(WINDOW) >= (lengths[owners] - first)[:, None]] = 0
    return ids, owners


def worst_windows(logits: np.ndarray, owners: np.ndarray) -> np.ndarray:
    order = np.lexsort((logits, owners))
    return order[np.append(owners[1:] != owners[:-1], True)]


def learning_sample(docs: DataFrame, labels: DataFrame, toxic: int = SAMPLE_TOXIC,
                    others: int = SAMPLE_OTHERS) -> tuple[list[str], list[int]]:
    """Whole texts and labels of at most ``toxic`` toxic and ``others`` other documents that
    may be learned from, picked by a hash of the id."""
    marked = (labels.where(~held_out() & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    picked = [marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for kind, most in ((1, toxic), (0, others))]
    rows = (docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
            .limit(toxic + others).select("text", "toxic").collect())
    rows = sorted(rows, key=tuple)
    return [r["text"] for r in rows], [r["toxic"] for r in rows]


def score_texts(docs: DataFrame, net: Network | None) -> DataFrame:
    """Each row (as the struct ``row``) with its toxicity ``score`` from 0 to 1."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        number: dict[bytes, int] = {}
        inputs = net.project(net.embed([])) if net else None
        for batch in batches:
            found = np.zeros(len(batch))
            for start in range(0, len(batch) if net else 0, 256):
                split = [words_of(t) for t in batch.iloc[start:start + 256]]
                if len(number) > WORDS_KEPT:
                    number, inputs = {}, net.project(net.embed([]))
                new = list(set(chain.from_iterable(split)).difference(number))
                number.update(zip(new, range(inputs.shape[1], inputs.shape[1] + len(new))))
                inputs = np.concatenate([inputs, net.project(net.embed(new))[:, 1:]], axis=1)
                ids, owners = windows_of([list(map(number.__getitem__, words)) for words in split])
                top = np.full(len(split), -np.inf)
                for i in range(0, len(ids), WINDOWS_AT_ONCE):
                    np.maximum.at(top, owners[i:i + WINDOWS_AT_ONCE], net.run(inputs, ids[i:i + WINDOWS_AT_ONCE])[0])
                found[start:start + 256] = sigmoid(top * net.scale[0] + net.scale[1])
            yield pd.Series(found)

    return packed(docs).withColumn("score", score(whole_text("row.text")))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Network | None:
    return train(*learning_sample(docs, labels))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows, with all their columns, that score less than a half."""
    return score_texts(docs, fit_toxicity(docs, labels)).where("score < 0.5").select("row.*")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each stored document, learned from the stored labels."""
    docs = read_corpus(spark, base_dir).select("doc_id", "text")
    scored = score_texts(docs, fit_toxicity(docs, read_corpus(spark, base_dir, "labels")))
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
