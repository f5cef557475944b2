"""Token files against the tokenizers library, and keyed lookups against a dictionary."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civicworks.llm.bpe import Vocabulary, vocabulary_file
from civicworks.llm.common import new_folder
from civicworks.llm.perfect_hash import PerfectHash
from civicworks.llm.token_files import END_ID, LibraryEncoder, read_token_files, token_file_digests, write_token_files


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_file())


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(vocabulary_file())


def in_order(rows, library):
    """``doc_id, start, ids`` of all rows, by ascending id."""
    out, at = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, END_ID]
        out.append((i, at, ids))
        at += len(ids)
    return out


@pytest.mark.parametrize("n", [0, 1, 2, 65, 20_000])
def test_every_key_gets_its_own_place(n):
    keys = np.unique(np.random.default_rng(n).integers(-(2**63), 2**63 - 1, n))
    places = PerfectHash.of(keys)(keys)
    assert sorted(places.tolist()) == list(range(len(keys)))


def test_lookup(spark, library):
    texts = ["", None, "A  b\tc", "one <|endoftext|> two", "Élan vital! " * 4000, "x" * 3000, " \n"]
    rows = [(i * 7 - 300, f"{texts[i % 7] or ''} {i}" if i % 3 else texts[i % 7]) for i in range(200)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, start string").repartition(5)
    shards = write_token_files(table, new_folder(spark, "test-token-files"), vocabulary_file())
    want = in_order(rows, library)
    found = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_token_files(table, shards).collect()]
    assert sorted(found) == want
    assert sum(r.n_docs for r in shards.collect()) == 200

    keys = [-300, -293, 7, 7, 8, 10**15, -(10**15), 1093]  # repeated, unknown, and outside of all shards
    some = read_token_files(spark.createDataFrame([(k,) for k in keys], "doc_id long"), shards).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in some) == [(i, at, len(ids)) for i, at, ids in want if i in keys]


def test_repeated_and_missing_ids(spark, library):
    rows = [(5, "five"), (5, "five"), (5, "another five"), (None, "no id"), (9, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    shards = write_token_files(table, new_folder(spark, "test-token-files"), vocabulary_file())
    found = read_token_files(table, shards).collect()
    assert sorted(r.doc_id for r in found) == [-(2**63), 5, 5, 5, 9]
    ids = sorted(np.frombuffer(r.ids, "<u4").tolist() for r in found)
    assert ids == sorted(ids for _, _, ids in in_order(rows, library))
    spans = sorted((r.start, r.start + r.n_tokens) for r in found)
    assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    shards = write_token_files(empty, new_folder(spark, "test-token-files"), vocabulary_file())
    assert shards.count() == 0 and read_token_files(empty, shards).count() == 0


def test_digests_of_all_documents(spark, odd, library):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    want = [(i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, at, ids in in_order(rows, library)]
    assert sorted(map(tuple, token_file_digests(spark, odd).collect())) == want


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from("aZé's.,9 \t"), st.characters(exclude_categories=("Cs", "Cn"))), max_size=30))
def test_any_text(library, vocabulary, text):
    ids, _ = LibraryEncoder(vocabulary_file(), vocabulary).encode([text])
    assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_separators_beside_white_space(library, vocabulary):
    """Made-up text that ends in white space and has a separator that is none to the vocabulary."""
    for text in ["\x1f\x85", "\x1f ", " \x1ca "]:
        ids, _ = LibraryEncoder(vocabulary_file(), vocabulary).encode([text])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
