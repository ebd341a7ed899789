"""Operators on the words of a whole corpus, against plain Python."""

from __future__ import annotations

import re
from collections import Counter
from zlib import crc32

from ledgerline.llm import collocations, spelling_variants


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int]) -> set[tuple]:
    forms, rows = {}, []
    for word, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_apart(word, v))
        if near and -near[0][0] >= 2 * n:
            forms[word] = near[0][1]
        rows.append((word, n, len(near)))
    result = set()
    for word, n, near in rows:
        root = word
        while root in forms:
            root = forms[root]
        result.add((word, forms.get(word), root, n, near, counts.get(forms.get(word))))
    return result


def test_variants_match_all_pairs(spark):
    stems = ["letter", "better", "bitter", "sitter", "aaaaa", "aaaaaa", "aabaa", "étéès", "naïve", "naive", "÷×÷×÷"]
    words = {w for s in stems for i in range(len(s)) for w in (s, s[:i] + s[i + 1:], s[:i] + "e" + s[i:], s[:i] + "z" + s[i + 1:])}
    counts = {w: 1 + crc32(w.encode()) % 7 * 3 ** (crc32(w[::-1].encode()) % 4) for w in sorted(words)}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert set(map(tuple, spelling_variants.group_variants(table).collect())) == plain_variants(counts)


def test_words_are_counted_in_whole_texts(table, odd_rows):
    rows = odd_rows + [(30, "Crème BRÛLÉE crème a-b xÿzĀtail ÀÉ"), (31, "word1word " * 500)]
    plain = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            mark = crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            plain[run[:mark % len(run)] + run[mark % len(run) + 1:] if mark % 3 == 0 else run] += 1
    found = spelling_variants.count_words(table(rows), misspell_every=3).where("n > 0").collect()
    assert {r["word"]: r["n"] for r in found} == plain


def test_no_words_have_no_variants(table):
    assert spelling_variants.group_variants(spelling_variants.count_words(table([]))).count() == 0


def plain_collocations(rows: list[tuple[str | None, str | None]], least: int, longest: int) -> set[tuple]:
    totals, counts = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    found = {p: n for p, n in counts.items() if n >= least and len(p) > 2}
    inside = {(p[0], *p[i:j]) for p, n in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and n >= counts[(p[0], *p[i:j])]}
    result = set()
    for phrase, a in found.items():
        if phrase not in inside:
            lang, n = phrase[0], totals[phrase[0]]
            parts = [(counts[phrase[:k + 1]], counts[(lang, *phrase[k + 1:])]) for k in range(1, len(phrase) - 1)]
            score, _, left, right = min((1000 * a * n // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
            result.add((lang, " ".join(phrase[1:]), a, n, left, right, score))
    return result


def test_collocations_match_plain_counts(table, odd_rows, monkeypatch):
    monkeypatch.setattr(collocations, "ENTRIES_AT_ONCE", 50)
    monkeypatch.setattr(collocations, "BUSY_SHARE", 20)
    texts = ["New York is big, new york IS old. the New\tYork  Times", "a b a b a b a b", "of the new york times\x0bof the",
             "x\xa0y z x\xa0y z", "é è é è! é è", "a a a a a a a"]
    rows = odd_rows + [(100 + i, texts[crc32(b"%d" % i) % len(texts)]) for i in range(120)]
    lang = lambda i: [None, "en", "fr"][(i or 0) % 3]
    found = collocations.find_collocations(table(rows, lang=lang), least=4, longest=5).select(
        "lang", "phrase", "n", "all_words", "left_n", "right_n", "score").collect()
    expected = plain_collocations([(lang(i), t) for i, t in rows], 4, 5)
    assert len(found) == len(expected) > 20
    assert set(map(tuple, found)) == expected


def test_scores_are_exact_past_64_bits(spark):
    a, n, l, r = 9 * 10**14, 10**17 + 1, 10**15 + 7, 9 * 10**14 + 3
    phrases = spark.createDataFrame([("en", "big data", 2, a, [l], [r])], "lang string, phrase string, size int, n long, ahead array<long>, behind array<long>")
    totals = spark.createDataFrame([("en", n)], "lang string, all_words long")
    assert collocations.score_phrases(phrases, totals).first()["score"] == 1000 * a * n // (l * r)


def test_no_texts_have_no_collocations(table):
    assert collocations.find_collocations(table([])).count() == 0
