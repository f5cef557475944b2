"""Collocations: word sequences that occur far more often than their parts would by chance."""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicworks.llm.common import documents, stored

#: Bytes of text that a task takes apart at a time.
SLICE = 4 << 20
#: Windows that a task sorts at a time. All windows of a route are sorted together.
SORTED = 500_000
#: A word pair that begins more windows than this doesn't route them on its own: the words after it count as well.
CROWDED = 100_000
#: Bits of a filter, 8 MB. A fuller filter lets more rare pairs through, which costs time but changes no result.
FILTER_BITS = 1 << 26

_BREAK = b"\xff"  # never part of UTF-8
_BREAKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _BREAK * 10)


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Word numbers of the texts, slice by slice, and the words that they stand for. Number 0 marks the end of a piece."""
    texts = texts.cast(pa.large_binary()).drop_null()
    block = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        joined = _BREAK.join([b"", *texts.slice(a, b - a).to_pylist(), b""])
        found = joined.lower().translate(_BREAKS).replace(_BREAK, b" \xff ").split()
        coded = pa.array(found, pa.binary()).dictionary_encode()
        yield coded.indices.to_numpy(), coded.dictionary


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for numbers, words in _words(batch.filter(pc.equal(batch["lang"], lang))["text"]):
                yield lang, numbers, words


def _batch(lang: str, texts: pa.Array, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows of one language; texts are bytes of UTF-8."""
    texts = texts.cast(pa.string(), safe=False)
    arrays = [pa.array([lang]).take(pa.array(np.zeros(len(texts), np.int8))), texts, *map(pa.array, columns.values())]
    return pa.RecordBatch.from_arrays(arrays, ["lang", "phrase", *columns])


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n``: how often each word occurs; an empty phrase counts all words of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in _by_language(batches):
            n = np.bincount(numbers, minlength=len(words))
            n[0] = 0
            n[0] = n.sum()
            yield _batch(lang, pa.concat_arrays([pa.array([b""]), words[1:]]), n=n)

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _bit(first: Column | np.ndarray, second: Column | np.ndarray) -> Column | np.ndarray:
    """Place of a word pair in a filter, from the checksums of the words."""
    return (first * 1_000_003 + second) % FILTER_BITS


def pair_filter(pairs: DataFrame) -> np.ndarray:
    """Bits that are set for all of ``pairs``, and by chance for a few others. Its size doesn't grow with the pairs.

    A single word counts as a pair of itself and nothing.
    """
    first, second = F.expr("crc32(substring_index(phrase, ' ', 1))"), F.expr("crc32(substr(phrase, instr(phrase || ' ', ' ') + 1))")
    bit = _bit(F.crc32("lang") + first, second) + 1  # Spark counts the bits from 1
    parts = pairs.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = parts.collect()
    size = max([len(r.bits) for r in found], default=1)
    bits = np.zeros((FILTER_BITS // size // 8 + 1, size), np.uint8)
    for r in found:
        bits[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    return bits.ravel()


def _has(bits: np.ndarray, first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    at = _bit(first, second)
    return (bits[at >> 3] >> (at & 7) & 1).astype(bool)


def _sums(lang: str, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Checksums of the words, with that of the language added and without."""
    sums = np.array([crc32(w) for w in words.to_pylist()], np.int64)
    return sums + crc32(lang.encode()), sums


def pair_counts(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """``lang, phrase, n``: how often two words follow each other, for words that the filter lets through."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, known in _by_language(batches):
            kept = _has(words, _sums(lang, known)[0], 0)
            kept[0] = False  # the end of a piece
            first, second = numbers[:-1].astype(np.int64), numbers[1:]
            both = kept[first] & kept[second]
            pairs, n = np.unique(first[both] * len(known) + second[both], return_counts=True)
            texts = [known.take(pa.array(x)) for x in divmod(pairs, len(known))]
            yield _batch(lang, pc.binary_join_element_wise(*texts, b" "), n=n)

    return docs.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _distinct_prefixes(ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of leading words: the group of every window that has as many, -1 for shorter ones."""
    group = np.zeros(len(ids), np.int64)
    for column in ids.T:
        here = (group >= 0) & (column > 0)
        _, number = np.unique(group[here] * (int(column.max(initial=0)) + 1) + column[here], return_inverse=True)
        group = np.full(len(ids), -1)
        group[here] = number
        yield group


def windows(docs: DataFrame, frequent: np.ndarray, crowded: np.ndarray, max_words: int) -> DataFrame:
    """Three to ``max_words`` words from every place in a text on, as far as all pairs in them are frequent.

    Rows are ``lang, phrase, since, n``. Such a row stands for its leading words of each length from ``since`` on, ``n``
    times over, and its first ``since`` words are its route. They reach to the end of the first pair that is not crowded,
    so no route is crowded. What lies before has its own row for each length, added up within the slice.
    """

    def leading(flags: np.ndarray) -> np.ndarray:
        """How many of the pairs that begin at each place, one after the other, have their flag set."""
        flags = np.append(flags, np.zeros(max_words - 1, bool))
        return np.cumprod(np.lib.stride_tricks.sliding_window_view(flags, max_words - 1), axis=1).sum(axis=1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, numbers, words in _by_language(batches):
            with_lang, plain = _sums(lang, words)
            first, second = with_lang[numbers[:-1]], plain[numbers[1:]]
            linked = (numbers[:-1] > 0) & (numbers[1:] > 0) & _has(frequent, first, second)
            sizes = leading(linked) + 1
            lead = leading(linked & _has(crowded, first, second)) + 1  # words before the end of a pair that is not crowded
            at = np.flatnonzero(sizes > 2)
            sizes, lead = sizes[at], lead[at]
            ids = np.append(numbers, np.zeros(max_words, numbers.dtype))[at[:, None] + np.arange(max_words)]
            ids[np.arange(max_words) >= sizes[:, None]] = 0
            for size, group in enumerate(_distinct_prefixes(ids), 1):
                for rows, since in (((lead >= size) & (size > 2), None), ((sizes == size) & (lead < size), lead + 1)):
                    at = np.flatnonzero(rows)
                    if len(at):
                        _, one, n = np.unique(group[at], return_index=True, return_counts=True)
                        at = at[one]
                        texts = pc.binary_join_element_wise(*[words.take(pa.array(ids[at, k])) for k in range(size)], b" ")
                        starts = np.full(len(at), size) if since is None else since[at]
                        yield _batch(lang, texts, since=starts.astype(np.int32), n=n)

    return docs.mapInArrow(cut, "lang string, phrase string, since int, n long")


def frequent_prefixes(ids: np.ndarray, since: np.ndarray, n: np.ndarray, min_count: int) -> Iterator[tuple[int, int, int]]:
    """Sort windows by a multikey three-way quicksort and give what leading words occur ``min_count`` times.

    ``ids`` holds a row of word numbers for every window, 0 after its end. Each step splits some windows by one word into
    those with a smaller, an equal and a larger one. The equal ones share all words up to there, so their number is a
    count, and they are split by the next word. Parts with too few windows are abandoned. Gives a window, the number of
    its leading words and their count.
    """
    parts = [(np.arange(len(ids)), 0)]
    while parts:
        at, depth = parts.pop()
        if n[at].sum() < min_count:
            continue
        column = ids[at, depth]
        pivot = column[len(column) // 2]
        parts += [(at[column < pivot], depth), (at[column > pivot], depth)]
        equal = at[column == pivot]
        if pivot > 0:
            count = n[equal][since[equal] <= depth + 1].sum()
            if depth and count >= min_count:
                yield equal[0], depth + 1, count
            if depth + 1 < ids.shape[1]:
                parts.append((equal, depth + 1))


def phrase_counts(rows: DataFrame, min_count: int, max_words: int, at_once: int = SORTED) -> DataFrame:
    """``lang, phrase, n`` of all phrases of three words or more that occur at least ``min_count`` times in ``windows``.

    A task sorts about ``at_once`` windows at a time, always whole routes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            route = batch["route"].to_numpy()
            ends = np.flatnonzero(np.diff(route)) + 1
            if waiting and route[0] != waiting[-1]["route"][-1].as_py():
                ends = np.append(0, ends)
            if len(ends) and sum(map(len, waiting)) + ends[-1] >= at_once:
                yield from counted(pa.Table.from_batches([*waiting, batch.slice(0, ends[-1])]))
                waiting, batch = [], batch.slice(ends[-1])
            waiting.append(batch)
        if waiting:
            yield from counted(pa.Table.from_batches(waiting))

    def counted(table: pa.Table) -> Iterator[pa.RecordBatch]:
        words = pc.split_pattern(table["phrase"].combine_chunks(), " ")
        sizes = pc.list_value_length(words).to_numpy()
        ids = np.zeros((len(table), max_words + 1), np.int32)
        ids[:, 0] = table["lang"].combine_chunks().dictionary_encode().indices.to_numpy() + 1
        flat = words.flatten().dictionary_encode()
        ids[:, 1:][np.arange(max_words) < sizes[:, None]] = flat.indices.to_numpy() + 1
        # The language is the first key, so it counts as a word here.
        since = np.maximum(table["since"].to_numpy(), 3) + 1
        found = [(at, size - 1, n) for at, size, n in frequent_prefixes(ids, since, table["n"].to_numpy(), min_count)]
        dictionary = flat.dictionary.to_pylist()
        yield pa.RecordBatch.from_pydict(
            {
                "lang": pa.array([table["lang"][int(at)].as_py() for at, _, _ in found], pa.string()),
                "phrase": pa.array([" ".join(dictionary[i - 1] for i in ids[at, 1 : size + 1]) for at, size, _ in found], pa.string()),
                "n": pa.array([int(n) for _, _, n in found], pa.int64()),
            }
        )

    routed = rows.withColumn("route", F.expr("xxhash64(lang, substring_index(phrase, ' ', since))"))
    routed = routed.repartition("route").sortWithinPartitions("route")
    return routed.mapInArrow(count, "lang string, phrase string, n long")


def _size(phrase: str) -> Column:
    return F.size(F.split(phrase, " "))


def collocations(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, top: int = 2000, crowded: int = CROWDED
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their two parts would together.

    Takes ``text`` and ``lang``; other columns are ignored. Texts are lower-cased in ASCII and split into pieces at
    punctuation and line ends, and no phrase crosses a piece. Candidates are all phrases of 2 to ``max_words`` words that
    occur ``min_count`` times or more, overlaps included. With ``n`` words in the language, a candidate that occurs ``a``
    times and is cut into parts that occur ``l`` and ``r`` times scores ``floor(1000 * a * n / (l * r))``; its
    lowest-scoring cut counts, the first of several. A candidate inside a longer one that occurs as often is dropped.
    Returns ``lang, rank, phrase, a, l, r, n, score``; equal scores rank by ``a``, then by the phrase. A null language is
    ``und``, a null text has no words, repeated rows count again, and an empty table has no phrases. ``crowded`` is how
    many windows may share a leading pair before they are spread by further words; it changes no result.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = stored(word_counts(docs), "phrase-words").where(F.col("n") >= min_count)
    totals, words = words.where("phrase = ''").selectExpr("lang", "n total"), words.where("phrase <> ''")
    pairs = stored(pair_counts(docs, pair_filter(words)).where(F.col("n") >= min_count), "phrase-pairs")
    found = pairs
    if max_words > 2:
        cut = windows(docs, pair_filter(pairs), pair_filter(pairs.where(F.col("n") > crowded)), max_words)
        found = pairs.union(stored(phrase_counts(cut, min_count, max_words), "phrase-counts"))

    inner = F.explode(
        F.expr("flatten(transform(sequence(2, size(w) - 1), k -> transform(sequence(1, size(w) - k + 1), i -> array_join(slice(w, i, k), ' '))))")
    )
    longer = found.withColumn("w", F.split("phrase", " ")).where("size(w) > 2").select("lang", inner.alias("phrase"), "n")
    left = found.join(longer, ["lang", "phrase", "n"], "left_anti")

    cuts = left.withColumn("k", F.explode(F.sequence(F.lit(1), _size("phrase") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substr(phrase, length(first) + 2)"))
    parts = words.union(found)
    cuts = cuts.join(parts.selectExpr("lang", "phrase first", "n l"), ["lang", "first"])
    cuts = cuts.join(parts.selectExpr("lang", "phrase rest", "n r"), ["lang", "rest"]).join(totals, "lang")
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "total", "l", "r")}
    cuts = cuts.withColumns({f"{c}_": v for c, v in exact.items()}).withColumn("score", F.expr("1000BD * n_ * total_ div (l_ * r_)"))
    least = cuts.groupBy("lang", "phrase", F.col("n").alias("a"), F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = least.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading collocations of all documents in each language."""
    return collocations(documents(spark, tables_dir))
