"""Byte-pair encoding against the reference library on odd texts."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civicworks.llm.bpe import Encoder, Vocabulary, decode, encode, token_digests, vocabulary_file

ODD = [
    "", " ", "\n\t", "The  quick brown fox's", "ΟΔΥΣΣΕΥΣ Σ", "İstanbul ŞİŞ", "é é", "a" * 5000, "aaa aaaa", "ababab" * 400,
    "x<|endoftext|>Y <|startoftext|><|ENDOFTEXT|>", "日本語テキスト", "😀👍🏽", "it'll we've I'M 'd''s", "１２3½²", "\x1c\x1d\x1e\x1f\x85  a\x1cb",
    "!!! ... --- $$$", "\x00\x01", "ǅ ß ﬀ", "​﻿",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(vocabulary_file())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file())


def ids_of(encoder, texts):
    ids, sizes = encoder.encode(texts)
    out, at = [], 0
    for n in sizes:
        out.append(ids[at : at + n].tolist())
        at += n
    return out


def test_odd_texts(vocabulary, library):
    got = ids_of(Encoder(vocabulary), [None, *ODD])
    assert got[0] == []
    for text, ids in zip(ODD, got[1:]):
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:40]


def test_random_words_with_a_small_memory(vocabulary, library):
    rng = random.Random(3)
    encoder = Encoder(vocabulary, kept=50)
    for _ in range(20):
        texts = [" ".join("".join(rng.choices("etaoinshrdlu'éA9-", k=rng.randrange(1, 14))) for _ in range(30)) for _ in range(5)]
        assert ids_of(encoder, texts) == [library.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=("Cs", "Cn")), max_size=40))
def test_any_text(vocabulary, library, text):
    assert ids_of(Encoder(vocabulary), [text]) == [library.encode(text, add_special_tokens=False).ids]


def test_frame_round_trip(spark, vocabulary, library):
    rows = [(i, t, "clash") for i, t in enumerate([None, *ODD, ODD[3]])]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    for r in decode(encode(df, vocabulary), vocabulary).collect():
        want = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == want and r.decoded == library.decode(want, skip_special_tokens=False)
    assert encode(df.limit(0), vocabulary).count() == 0


def test_digests(spark, data_root, library):
    tables = os.path.join(data_root, "odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    for r in token_digests(spark, tables).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
