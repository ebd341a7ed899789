"""Classifiers, on held-out rows of texts made up for the test."""

from __future__ import annotations

import random
import zlib

from ledgerline.llm import language_id, toxicity

SYLLABLES = {"xa": ["ba", "do", "ki", "lu", "ne"], "yo": ["shra", "vint", "oek", "urm", "ist"]}


def prose(rng: random.Random, kind: str, words: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES[kind], k=rng.randint(1, 3))) for _ in range(words)]


def is_held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_languages(table, odd_rows):
    rng = random.Random(4)
    kinds = {1000 + i: rng.choice(["xa", "yo"]) for i in range(300)}
    rows = [(i, " ".join(prose(rng, kind, rng.randint(3, 60)))) for i, kind in kinds.items()]
    docs = table(rows + odd_rows, lang=kinds.get)
    guessed = language_id.predict_languages(docs, language_id.fit(*language_id.learning_sample(docs)))
    result = [(r["row"]["doc_id"], r["row"]["text"], r["lang_pred"], r["score"]) for r in guessed.collect()]
    assert len(result) == len(rows) + len(odd_rows)
    held = [(kinds[i], guess) for i, _, guess, _ in result if i in kinds and is_held_out(i)]
    assert sum(a == b for a, b in held) >= 0.97 * len(held) > 0
    assert all((guess == "und") == (not any(map(str.isalpha, text or ""))) and 0 <= score <= 1 for _, text, guess, score in result)
    unlabelled = language_id.predict_languages(docs, language_id.fit([], []))
    assert {r["lang_pred"] for r in unlabelled.collect()} == {"und"}


def test_toxic_texts(spark, table, odd_rows):
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(1000, 1600):
        words = prose(rng, "xa", rng.randint(5, 150))
        toxic = int(rng.random() < 0.3)
        for _ in range(toxic * (1 + len(words) // 40)):  # "grumm" words stand for insults
            words.insert(rng.randrange(len(words)), "grumm" + rng.choice(SYLLABLES["xa"]))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    truth = dict(labels)
    marks = spark.createDataFrame(labels + [(None, 1), (1, None)], "doc_id long, toxic int")
    docs = table(rows + odd_rows)
    net = toxicity.fit_toxicity(docs, marks)
    scored = [(r["row"]["doc_id"], r["score"]) for r in toxicity.score_texts(docs, net).collect()]
    assert len(scored) == len(rows) + len(odd_rows) and all(0 <= s <= 1 for _, s in scored)
    held = [(truth[i], s >= 0.5) for i, s in scored if i in truth and is_held_out(i)]
    assert sum(a == b for a, b in held) >= 0.95 * len(held) > 0
    kept = toxicity.drop_toxic(docs, marks)
    assert kept.columns == docs.columns
    assert toxicity.drop_toxic(docs, marks.limit(0)).count() == len(rows) + len(odd_rows)
    assert toxicity.drop_toxic(docs.limit(0), marks).count() == 0
