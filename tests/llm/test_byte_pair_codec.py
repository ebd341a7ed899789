"""Byte-level tokens, against the tiktoken library."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm import byte_pair_codec as codec


@pytest.fixture(scope="module")
def vocabulary():
    return codec.read_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=codec.PATTERN, mergeable_ranks=vocabulary, special_tokens={})


@pytest.fixture(scope="module")
def coder(vocabulary):
    return codec.ByteCoder(vocabulary, codec.stand_ins())


ODD_TEXTS = ["a" * 3001, " " * 777 + "x", "ab" * 500, "=-" * 333 + "=" * 55, "abababaaab" * 9, "漢字仮名交じり文" * 40, "\0\0\0", "it's we'LL 'd", "\r\n\t 　x\xa0y",
             "".join(chr(97 + i * i * 7 % 26) for i in range(2000)), "<|endoftext|>", "a\U00018da7a1\U00018da7 \U000107bb.", "\U0001f600\U0001f468‍\U0001f469"]


def test_tokens_match_the_library(table, odd_rows, vocabulary, library):
    rows = odd_rows + [(100 + i, t) for i, t in enumerate(ODD_TEXTS)]
    expected = sorted((i or 0, library.encode_ordinary(t or "")) for i, t in rows)
    coded = codec.encode_texts(table(rows), vocabulary)
    assert sorted((r["doc_id"] or 0, r["ids"]) for r in coded.select("row.doc_id", "ids").collect()) == expected
    decoded = codec.decode_ids(coded, vocabulary).select("row.text", "decoded").collect()
    assert all((r["text"] or "").encode() == r["decoded"] for r in decoded)
    sha = lambda content: hashlib.sha256(content).hexdigest()
    digests = codec.digest_tokens(table(rows), vocabulary).select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert sorted((r[0] or 0, *r[1:]) for r in digests) == sorted(
        (i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode_bytes(ids))) for i, ids in expected)
    assert codec.encode_texts(table([]), vocabulary).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=40), st.text(alphabet="abtheè '\n1", max_size=60)), max_size=5))
def test_any_text_matches_the_library(coder, library, texts):
    coded = coder.encode(texts)
    assert [ids.tolist() for ids in coded] == [library.encode_ordinary(t) for t in texts]
    assert coder.decode(coded) == [t.encode() for t in texts]


def test_words_are_forgotten_and_learned_again(coder, library, monkeypatch):
    monkeypatch.setattr(codec, "WORDS_KEPT", 3)
    for text in ["one two three four five", "six one two", "", "five"]:
        assert coder.encode([text])[0].tolist() == library.encode_ordinary(text)
