"""Encoding and decoding with a word-level byte-pair vocabulary, merging many words at once in numpy."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.llm.common import documents
from civicworks.llm.lookup import Seen, gather

#: A worker remembers the ids of about this many distinct stretches of text before it starts afresh.
KEPT = 150_000
#: Texts that are encoded or decoded at a time, to keep a worker's memory small.
SLICE = 500
_NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it is printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters, spare = [""] * 256, 256
    for byte in range(256):
        if byte in plain:
            letters[byte] = chr(byte)
        else:
            letters[byte] = chr(spare)
            spare += 1
    return letters


def normalized(text: str) -> str:
    """Composed and in lower case, letter by letter, so a capital sigma never becomes a final one."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class Vocabulary:
    """A byte-pair vocabulary with word-end symbols, read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for piece, i in [*ids.items(), *self.special.items()]:
            self.pieces[i] = piece
        self.words = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.final = np.array([ids[c + suffix] for c in letters])
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * len(self.pieces) + ids[b] for a, b in merges])
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in merges])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and the number of ids of each word.

        All words' symbols lie in one flat array. Each round finds the rank of every neighbouring pair by binary search
        and merges each word's pair of lowest rank wherever it occurs in the word, from the left. That equals merging
        one pair at a time, as a pair never ranks before the pairs that its parts are made of. Words without a
        further merge leave the array.
        """
        raw = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols, owner = self.inner[data], np.repeat(np.arange(len(raw)), sizes)
        last = np.cumsum(sizes) - 1
        symbols[last] = self.final[data[last]]
        done_symbols, done_owner = [], []
        while len(symbols):
            keys = symbols[:-1] * len(self.pieces) + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = (self.keys[at] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(found, self.ranks[at], _NONE), _NONE)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lengths = np.diff(starts, append=len(owner))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            still = lowest < _NONE
            done_symbols.append(symbols[~still])
            done_owner.append(owner[~still])
            symbols, owner, ranks, lowest = symbols[still], owner[still], ranks[still], lowest[still]
            here = np.flatnonzero(ranks == lowest)
            if not len(here):
                break
            # In a run such as "aaa" the pairs overlap: only every other one, from the left, is merged.
            run = np.flatnonzero(np.diff(here, prepend=-2) != 1)
            within = np.arange(len(here)) - np.repeat(run, np.diff(run, append=len(here)))
            here = here[within % 2 == 0]
            symbols[here] = self.merged[ranks[here]]
            keep = np.ones(len(symbols), bool)
            keep[here + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        symbols, owner = np.concatenate(done_symbols or [symbols]), np.concatenate(done_owner or [owner])
        order = np.argsort(owner, kind="stable")
        return symbols[order].astype(np.int32), np.bincount(owner, minlength=len(raw))


class Encoder:
    """Encodes texts and remembers the ids of the stretches between white space that it has met."""

    def __init__(self, vocabulary: Vocabulary, kept: int = KEPT):
        self.vocabulary, self.kept = vocabulary, kept
        self.find = regex.compile(vocabulary.words).findall
        self.at_space = regex.compile(r"\s+").split
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")").split
        self._forget()

    def _forget(self) -> None:
        self.seen = Seen()
        for text in self.vocabulary.special:
            self.seen[text, "special"] = len(self.seen)
        self.ids = np.array([*self.vocabulary.special.values()], np.int32)
        self.sizes = np.ones(len(self.ids), np.int64)

    def _stretches(self, text: str) -> list:
        if not any(special in text for special in self.vocabulary.special):
            # str.split() also splits at four separators that are no white space to the vocabulary's pattern.
            return self.at_space(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        found = []
        for k, part in enumerate(self.at_special(text)):
            found += [(part, "special")] if k % 2 else self._stretches(part)
        return found

    def _learn(self, stretches: list[str]) -> None:
        """Encode new stretches by way of their distinct words."""
        words, rows = Seen(), []
        for stretch in stretches:
            rows.append([words[w] for w in self.find(normalized(stretch))])
        flat = np.array([w for row in rows for w in row], np.int64)
        ids, sizes = self.vocabulary.encode_words(list(words))
        begins = np.cumsum(sizes) - sizes
        upto = np.concatenate(([0], np.cumsum(sizes[flat])))
        ends = upto[np.cumsum([0, *map(len, rows)])]
        self.ids = np.concatenate((self.ids, ids[gather(begins[flat], sizes[flat])]))
        self.sizes = np.concatenate((self.sizes, np.diff(ends)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the number of ids of each text."""
        if len(self.seen) > self.kept:
            self._forget()
        known, number = len(self.seen), self.seen.__getitem__
        rows = [np.fromiter(map(number, self._stretches(t)), np.int32) if t else np.empty(0, np.int32) for t in texts]
        if len(self.seen) > known:
            self._learn(list(islice(self.seen, known, None)))
        flat = np.concatenate(rows) if rows else np.empty(0, np.int32)
        sizes = self.sizes[flat]
        upto = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[gather((np.cumsum(self.sizes) - self.sizes)[flat], sizes)]
        return ids, np.diff(upto[np.cumsum([0, *map(len, rows)])])


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``, the token ids of ``text``; it replaces a column of that name.

    A null or blank text has no ids. Special tokens that a text spells out become their ids; none are added.
    """

    @F.arrow_udf("array<int>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            parts = [encoder.encode(batch.slice(k, SLICE).to_pylist()) for k in range(0, len(batch), SLICE)]
            sizes = np.concatenate([[0], *(sizes for _, sizes in parts)])
            flat = np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in parts)])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(sizes).astype(np.int32)), pa.array(flat))

    return docs.withColumn(ids, tokens(text))


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text``: the vocabulary's pieces for ``ids``, word ends included, joined by a space."""

    @F.arrow_udf("string")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = vocabulary.pieces.__getitem__
        for batch in batches:
            parts = []
            for k in range(0, len(batch), SLICE):
                rows = batch.slice(k, SLICE)
                flat, ends = rows.flatten().to_numpy(), np.cumsum([0, *rows.value_lengths().to_pylist()])
                parts.append(pa.array([" ".join(map(piece, flat[a:b].tolist())) for a, b in zip(ends, ends[1:])], pa.string()))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return docs.withColumn(text, joined(ids))


def vocabulary_file(folder: str | None = None) -> str:
    """The word vocabulary in a folder of public tokenizers, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    vocabulary = Vocabulary(vocabulary_file())
    coded = decode(encode(documents(spark, tables_dir).select("doc_id", "text"), vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
