"""Token ids in plain binary files, with an index that finds a document's ids in constant time.

A shard is two files. ``<shard>.ids`` holds nothing but token ids, little-endian and unsigned, documents one after the
other by ascending ``doc_id``. ``<shard>.index`` is a numpy archive: a minimal perfect hash over the shard's ids of
documents, and for every place in it a fingerprint of the document's id, its first row and its number of rows; ``ends``
tells where each row's token ids end.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicworks.llm.bpe import Encoder, Vocabulary, byte_letters, normalized, vocabulary_file
from civicworks.llm.common import documents, new_folder, stored
from civicworks.llm.perfect_hash import PerfectHash, mixed

END_ID = 2
#: Bytes that a reader takes from a file at a time; a longer document is read whole.
BLOCK = 16 << 20
#: Distinct stretches of text whose ids a task remembers before it starts afresh.
KEPT = 300_000
_PRINT_SEED = 1 << 20
_LEAST = np.iinfo(np.int64).min


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


class LibraryEncoder(Encoder):
    """Has the tokenizers library merge each new word, and remembers the ids of the stretches between white space."""

    def __init__(self, path: str, vocabulary: Vocabulary):
        self.merge = _tokenizer(path).model.tokenize
        self.letters = dict(enumerate(byte_letters()))
        super().__init__(vocabulary, kept=KEPT)

    def _learn(self, stretches: list[str]) -> None:
        words, ids, sizes = {}, [], []
        for stretch in stretches:
            word, end = (stretch, "") if stretch.isalpha() else (stretch[:-1], stretch[-1:])
            if stretch.isascii() and word.isalpha() and not end.isalnum():  # the usual case, a word and perhaps a full stop
                parts = (word.lower(), end) if end else (word.lower(),)
            else:
                parts = self.find(normalized(stretch))
            before = len(ids)
            for part in parts:
                found = words.get(part)
                if found is None:
                    found = words[part] = self._ids(part)
                ids += found
            sizes.append(len(ids) - before)
        self.ids = np.concatenate((self.ids, np.array(ids, np.int32)))
        self.sizes = np.concatenate((self.sizes, np.array(sizes, np.int64)))

    def _ids(self, word: str) -> list[int]:
        if not word.isascii() or not word.isprintable():
            word = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.letters)
        return [token.id for token in self.merge(word)]


def _slices(texts: pa.Array, most: int = 4 << 20) -> Iterator[list[str | None]]:
    """The texts in runs of about ``most`` bytes."""
    block = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield texts.slice(a, b - a).to_pylist()


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` of all ``docs``, write the ids as shards below ``folder`` and return the table of shards.

    ``end_id`` closes every document; a null or empty text has no other id. ``folder`` must be a path that all executors
    share and pyarrow can open. Each shard covers a range of ids of documents: ``first`` and ``last``, ``n_docs``,
    ``n_tokens``, ``start``, the number of token ids in all shards before it, its ``path`` and the ``width`` of an id in
    bytes. Rows that share a ``doc_id`` all stay, side by side; a null id counts as the smallest long. A task that runs
    again writes files of new names, and the table lists only those of the run that counted.
    """
    target, base = fs.FileSystem.from_uri(folder)
    target.create_dir(base, recursive=True)
    known = Vocabulary(vocabulary)
    width = 2 if max(end_id, len(known.pieces) - 1) < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, base = fs.FileSystem.from_uri(folder)
        encoder, keys, sizes = LibraryEncoder(vocabulary, known), [], []
        path = f"{base}/{uuid.uuid4().hex}"
        with out.open_output_stream(f"{path}.ids") as payload:
            for batch in batches:
                keys.append(batch["doc_id"].fill_null(_LEAST).to_numpy())
                for texts in _slices(batch["text"]):
                    ids, n = encoder.encode(texts)
                    payload.write(np.insert(ids, np.cumsum(n), end_id).astype(f"<u{width}").tobytes())
                    sizes.append(n + 1)
        keys, ends = np.concatenate([*keys, np.empty(0, np.int64)]), np.cumsum(np.concatenate([*sizes, np.empty(0, np.int64)]))
        if not len(keys):
            out.delete_file(f"{path}.ids")
            return
        with out.open_output_stream(f"{path}.index") as index:
            index.write(_index(keys, ends))
        row = [keys[0], keys[-1], len(keys), ends[-1], path.removeprefix(base + "/")]
        yield pa.RecordBatch.from_pylist([dict(zip(("first", "last", "n_docs", "n_tokens", "name"), row))])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = stored(ordered.mapInArrow(write, "first long, last long, n_docs long, n_tokens long, name string"), "token-shards")
    rows = shards.orderBy("first").collect()  # one row per shard
    starts = np.cumsum([0, *(r.n_tokens for r in rows)]).tolist()
    table = [(*r[:4], start, f"{folder}/{r.name}", width) for r, start in zip(rows, starts)]
    types = "first long, last long, n_docs long, n_tokens long, start long, path string, width int"
    return docs.sparkSession.createDataFrame(table, types)


def _index(keys: np.ndarray, ends: np.ndarray) -> bytes:
    """Index of a shard whose rows have these ascending ``keys`` and end at ``ends``."""
    distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
    places = PerfectHash.of(distinct)
    order = np.argsort(places(distinct))
    prints = mixed(distinct, _PRINT_SEED).astype(np.uint32)
    levels = {f"level{i}": level for i, level in enumerate(places.levels)}
    out = io.BytesIO()
    np.savez(out, prints=prints[order], first=first[order].astype(np.uint32), rows=rows[order].astype(np.uint32), ends=ends, **levels)
    return out.getvalue()


class Shard:
    """One shard, open for lookups."""

    def __init__(self, path: str, width: int):
        self.files, self.path = fs.FileSystem.from_uri(path)
        self.width = width
        with self.files.open_input_stream(f"{self.path}.index") as file, np.load(io.BytesIO(file.read())) as parts:
            self.prints, self.first, self.rows, self.ends = (parts[k] for k in ("prints", "first", "rows", "ends"))
            self.places = PerfectHash([parts[f"level{i}"] for i in range(len(parts.files) - 4)])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every stored row of the documents ``keys``: which of the keys it has, and where its ids start and end."""
        places = self.places(keys)
        known = places >= 0
        known[known] = self.prints[places[known]] == mixed(keys[known], _PRINT_SEED).astype(np.uint32)
        asked, places = np.flatnonzero(known), places[known]
        rows = self.rows[places].astype(np.int64)
        upto = np.cumsum(rows)
        row = np.arange(rows.sum()) + np.repeat(self.first[places] - (upto - rows), rows)
        return np.repeat(asked, rows), np.where(row > 0, self.ends[row - 1], 0), self.ends[row]

    def read(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        """Token ids of each stretch. Stretches that follow one another are read together, up to a block at a time."""
        with self.files.open_input_file(f"{self.path}.ids") as file:
            at = 0
            while at < len(starts):
                upto = at + 1
                while upto < len(starts) and starts[upto] == ends[upto - 1] and (ends[upto] - starts[at]) * self.width <= BLOCK:
                    upto += 1
                data = file.read_at(int(ends[upto - 1] - starts[at]) * self.width, int(starts[at]) * self.width)
                ids = np.frombuffer(data, f"<u{self.width}")
                for a, b in zip(starts[at:upto] - starts[at], ends[at:upto] - starts[at]):
                    yield ids[a:b]
                at = upto


def read_token_files(keys: DataFrame, shards: DataFrame) -> DataFrame:
    """Look up the documents ``keys.doc_id`` in the shards that ``write_token_files`` has returned.

    Returns ``doc_id, start, n_tokens`` and ``ids``, as bytes of little-endian unsigned 32-bit numbers, for every stored
    row of each asked document; ``start`` counts the token ids of all rows before it. Documents that no shard has are
    left out, an id asked for twice counts once, and a null id comes back as the smallest long. A fingerprint of 32 bits
    tells known ids from unknown ones, so about one unknown id in four billion gets another document's ids.
    """
    table = shards.orderBy("first").collect()  # one row per shard
    firsts = np.array([r["first"] for r in table], np.int64)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, last = (-1, None), None
        for batch in batches:
            asked = np.unique(batch["doc_id"].fill_null(_LEAST).to_numpy(zero_copy_only=False))
            asked = asked[asked != last] if last is not None else asked
            last = asked[-1] if len(asked) else last
            home = np.searchsorted(firsts, asked, "right") - 1
            for number in np.unique(home[home >= 0]).tolist():
                if opened[0] != number:
                    opened = number, Shard(table[number].path, table[number].width)
                yield from _rows(opened[1], asked[home == number], table[number].start)

    asked = keys.select(F.col("doc_id").cast("long")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return asked.mapInArrow(look_up, "doc_id long, start long, n_tokens long, ids binary")


def _rows(shard: Shard, keys: np.ndarray, before: int) -> Iterator[pa.RecordBatch]:
    """What a shard has of ascending ``keys``, in batches of about a block."""
    which, starts, ends = shard.find(keys)
    order = np.argsort(starts)
    which, starts, ends = which[order], starts[order], ends[order]
    block = np.cumsum(ends - starts) * 4 // BLOCK
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(which)]
    for a, b in zip(cuts, cuts[1:]):
        ids = pa.array((x.astype("<u4").tobytes() for x in shard.read(starts[a:b], ends[a:b])), pa.binary())
        places = (keys[which[a:b]], starts[a:b] + before, (ends - starts)[a:b])
        yield pa.RecordBatch.from_arrays([*map(pa.array, places), ids], ["doc_id", "start", "n_tokens", "ids"])


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files, and read each document's place and checksum back from them."""
    docs = documents(spark, tables_dir)
    shards = write_token_files(docs, new_folder(spark, "token-files"), vocabulary_file())
    return read_token_files(docs, shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
