"""Operators that compare or arrange documents, against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash

import corpus_pipeline
from ledgerline.llm import exact_dedup, mixing, near_duplicates, repeated_passages, sentencepiece_codec


def made_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeilnorst") for _ in range(rng.randint(2, 7))) for _ in range(words))


def test_passages_match_brute_force(table, odd_rows):
    rng = random.Random(3)
    shared = [made_text(rng, 20) for _ in range(3)]
    rows = [(i, " ".join([made_text(rng, rng.randint(0, 40)), rng.choice(shared)[rng.randint(0, 30):], made_text(rng, 5), rng.choice(shared)]))
            for i in range(60)] + [(100 + i, t) for i, t in enumerate(["a" * 300, "a" * 200, "\0" * 80, "x" * 49, "\0" * 60 + "b"])]
    rows += [(200 + (i or 0), t) for i, t in odd_rows if i != 4]
    seen, expected = {}, {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if seen.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = True
        expected[i] = (np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    result = repeated_passages.cut_repeats(table(rows)).collect()
    assert {r["doc_id"]: (bytes(r["kept"]), r["n_removed"], r["n_spans"]) for r in result} == expected


def test_merging_equals_sorting():
    rng = random.Random(5)
    runs = [sorted(bytes(rng.choice(b"ab") for _ in range(50)) for _ in range(rng.randint(0, 30))) for _ in range(7)]
    runs[3] = runs[1][:]
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), 50)
    order, lengths = repeated_passages.merge_runs([(r, [0, *map(common, r, r[1:])][:len(r)]) for r in runs])
    merged = [runs[a][b] for a, b in order]
    assert merged == sorted(s for r in runs for s in r)
    assert lengths[1:] == list(map(common, merged, merged[1:]))


def test_exact_copies(table, odd_rows):
    rows = odd_rows + [(1000 + i, "boilerplate") for i in range(500)]
    groups = Counter(t or "" for _, t in rows)
    largest = {t: max((i for i, u in rows if (u or "") == t and i is not None), default=None) for t in groups}
    result = exact_dedup.mark_copies(table(rows)).collect()
    assert len(result) == len(rows)
    assert sum(r["kept"] for r in result) == len(groups)
    assert all(r["kept"] is False or r["doc_id"] == r["keep_id"] for r in result)
    assert Counter((r["keep_id"], r["group_size"]) for r in result) == Counter(
        {k: v for k, v in Counter((largest[t or ""], groups[t or ""]) for _, t in rows).items()})
    kept = exact_dedup.drop_copies(table(rows))
    assert kept.columns == table([]).columns
    assert sorted((r["text"] or "", r["doc_id"] or 0) for r in kept.collect()) == sorted((t, i or 0) for t, i in largest.items())


def test_near_copies_match_brute_force(table, odd_rows):
    rng = random.Random(1)
    base = made_text(rng, 400).split()
    rows = odd_rows + [(100 + i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(80)] + [(300 + i, made_text(rng, 6)) for i in range(200)]
    prints = [near_duplicates.simhash(t or "") for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    first = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in set(group)}
    marked = near_duplicates.fingerprints(table(rows))
    found = marked.join(near_duplicates.group_fingerprints(marked), "fingerprint").select("doc_id", "component_id").collect()
    assert Counter(map(tuple, found)) == Counter((i, first[g]) for (i, _), g in zip(rows, group))
    kept = near_duplicates.drop_near_duplicates(table(rows))
    assert kept.columns == table([]).columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(first.values())


@pytest.mark.parametrize("distance", [3, 4])
def test_no_close_pair_escapes_the_ring(distance):
    rng = np.random.default_rng(2)
    for _ in range(300):
        one = int(rng.integers(1 << 63))
        other = one
        for bit in rng.choice(64, distance, replace=False):
            other ^= 1 << int(bit)
        keys = [{(int(k[0]), own) for k, v, own in near_duplicates.ring_keys(np.array([x], np.uint64), distance) if len(k)} for x in (one, other)]
        assert any((k, True) in keys[1] or own and (k, False) in keys[1] for k, own in keys[0])


def test_sources_stay_within_a_block_of_their_share():
    frame, weights = 512, {"a": 0.5, "b": 0.3, "c": 0.15, "d": 0.05}
    slots = mixing.slots_per_frame(weights, frame)
    taken = mixing.pfair_frame(slots, frame)
    assert sorted(slot for *_, slot in taken) == list(range(frame))
    done = Counter()
    for source, block, slot in taken:
        assert done[source] == block
        done[source] += 1
        assert all(abs(done[s] - (slot + 1) * slots[s] / frame) < 1 for s in slots)


def test_the_mix_keeps_every_row(table, odd_rows):
    rows = odd_rows + [(100 + i, "text " * 50) for i in range(300)]
    docs = table(rows, source=lambda i: None if i % 50 == 0 else "hot" if i % 4 else "small")
    planned = mixing.schedule(docs, block_chars=1000, frame=64)
    assert planned.where("slot < release OR slot >= deadline").count() == 0
    mixed = mixing.mix_sources(docs, {"hot": 3, "small": 1})
    assert mixed.columns == docs.columns
    assert Counter(map(tuple, mixed.collect())) == Counter(map(tuple, docs.collect()))
    assert mixing.mix_sources(table([])).count() == 0


@pytest.fixture
def shuffle_partitions(spark):
    """Sets the number of shuffle partitions until the test ends."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    yield lambda number: spark.conf.set(key, number)
    spark.conf.set(key, before)


def test_shares_hold_in_characters(table, shuffle_partitions):
    docs = table([(i, "x" * (20 + i % 60)) for i in range(1500)], source=lambda i: "small" if i % 10 == 0 else "large")
    plans = []
    for number in (3, 40):
        shuffle_partitions(number)
        planned = mixing.schedule(docs, {"small": 1, "large": 1}, ("doc_id", "source", "text"), block_chars=1000, frame=60)
        plans.append(sorted((r["slot"], r["place"], r["row"]["doc_id"], r["row"]["source"], len(r["row"]["text"]) + 1) for r in planned.collect()))
    assert plans[0] == plans[1]
    last = max(slot for slot, _, _, source, _ in plans[0] if source == "small")
    share = mixing.slots_per_frame({"small": 1, "large": 1, "rest": 1}, 60)["small"] / 60
    for source in ("small", "large"):
        for now in range(last):
            done = sum(chars for slot, _, _, name, chars in plans[0] if name == source and slot <= now)
            assert abs(done - (now + 1) * share * 1000) < 1000 + 80


def test_every_source_has_its_own_weight(table):
    source = lambda i: [None, "large", f"site{i % 400}"][i % 3]
    docs = table([(i, "x" * 50) for i in range(3000)], source=source)
    planned = mixing.schedule(docs, keep=("source",), block_chars=100).collect()
    volumes = Counter(source(i) for i in range(3000))
    total = sum((51 * n) ** 0.5 for n in volumes.values())
    slots = {name: sorted(r["slot"] for r in planned if r["row"]["source"] == name) for name in volumes}
    for name, count in volumes.items():
        share = (51 * count) ** 0.5 / total
        for now in range(0, min(500, int(51 * count / share / 100)), 20):
            done = 51 * sum(slot <= now for slot in slots[name])
            assert abs(done - (now + 1) * share * 100) < 100 + 51
    small = 51 * sum(slot < 250 for name in volumes if name not in (None, "large") for slot in slots[name])
    assert abs(small / 25_000 - (1 - 2 * 51_000 ** 0.5 / total)) < 0.05


def test_encoded_documents_keep_their_place_in_the_mix(spark, table):
    docs = table([(i, "some text " * 40) for i in range(400)])
    mixed = corpus_pipeline.mix_sources(spark, docs, "").checkpoint()
    encoded = corpus_pipeline.encode(spark, mixed.repartition(7, "doc_id"), "")
    restored = [r["doc_id"] for r in encoded.orderBy("position", "doc_id").collect()]
    assert restored == [r["doc_id"] for r in mixed.collect()] == [r["doc_id"] for r in mixing.mix_sources(docs).collect()]


def test_the_pipeline_runs_on_odd_rows(spark, table, odd_rows, tmp_path):
    """Made-up prose, with copies and near copies of one long document."""
    prose = lambda seed, size: " ".join(f"w{(i * 7919 + seed * 104729) % 9973}" for i in range(size))
    clean = [(100 + i, prose(i, 60 + i)) for i in range(30)]
    rows = odd_rows + clean + [(200, prose(50, 400)), (201, prose(50, 400)), (202, prose(50, 400) + " end")]
    table(rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = Counter(r["doc_id"] for r in result)
    assert all(kept[i] == 1 for i, _ in clean)
    assert sum(kept[i] for i in (200, 201, 202)) == 1 and kept[200] == 0
    assert kept[1] + kept[2] == 1 and kept[None] == 1
    texts = dict(rows)
    library = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_codec.read_model())
    for r in result:
        if r["doc_id"] != 4:  # two texts have that id
            assert r["ids"] == library.encode(texts[r["doc_id"]] or "", add_eos=True)
            assert r["decoded_sha256"] == hashlib.sha256(library.decode(r["ids"]).encode()).hexdigest() and r["n_corrected"] == 0


def test_empty_tables(table):
    empty = table([])
    assert repeated_passages.cut_repeats(empty).count() == 0
    assert exact_dedup.mark_copies(empty).count() == exact_dedup.drop_copies(empty).count() == 0
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one two three", "Ä one TWO three\x0bfour five six", "a b c d " * 50])
def test_simhash_matches_a_plain_count_of_bits(text):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    assert near_duplicates.simhash(text) == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
