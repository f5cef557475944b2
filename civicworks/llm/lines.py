"""Removing repeated lines across documents, small edits included, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.llm.common import documents, stored

MAX_EDITS = 2
#: Shorter lines count as repeated only if they are equal: two edits make many short lines of each other.
MIN_EDITED_CHARS = 24
#: Up to this many rows, 16 MB, are sent to every executor instead of moving all lines to them.
BROADCAST_ROWS = 1_000_000
_BLANK = " \t\r\x0b\x0c"


def _segments(length: Column, max_edits: int) -> list[tuple[Column, Column]]:
    """First position (from 1) and size of each of ``max_edits + 1`` nearly equal segments of a line."""
    n = max_edits + 1
    cuts = [F.floor(length * k / n).cast("int") for k in range(n + 1)]
    return [(a + 1, b - a) for a, b in zip(cuts, cuts[1:])]


def _key(segment: int, length: Column, text: Column) -> Column:
    return F.xxhash64(F.lit(segment), length, text)


def _index_keys(max_edits: int) -> list[Column]:
    size = F.col("size")
    return [_key(i, size, F.substr("line", at, n)) for i, (at, n) in enumerate(_segments(size, max_edits))]


def _probe_keys(max_edits: int) -> list[Column]:
    """Where else a segment of a line that is up to ``max_edits`` shorter can lie in this line.

    With ``shift`` the difference in length, segment ``i`` has ``i`` edits at most on its left or ``max_edits - i`` on its
    right, which leaves few positions.
    """
    keys = []
    for shift in range(max_edits + 1):
        size = F.col("size") - shift
        for i, (at, n) in enumerate(_segments(size, max_edits)):
            right = max_edits - i
            for move in range(max(-i, shift - right), min(i, shift + right) + 1):
                if shift or move:  # else it is the line's own segment
                    keys.append(_key(i, size, F.substr("line", at + move, n)))
    return keys


def _trimmed(line: Column) -> Column:
    """The line without white space around it. Most lines have none, which their ends show at little cost."""
    blank_end = F.lit(False)
    for blank in _BLANK:
        blank_end = blank_end | line.startswith(blank) | line.endswith(blank)
    return F.when(blank_end, F.btrim(line, F.lit(_BLANK))).otherwise(line)


def split_lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: its place ``doc_id, text_id, at``, ``line``, ``line_id`` and ``size``; white space around it is dropped."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("line", _trimmed(F.col("line"))).where("line <> ''")
    return lines.withColumn("line_id", F.unhex(F.md5("line"))).withColumn("size", F.length("line"))


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(key, F.lit(slots))


def _marks(key: Column) -> Column:
    """Three of the 64 bits of a long, taken from other bits of the key than its slot."""
    mark = lambda n: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(key, F.lit(n)), F.lit(64)).cast("int"))
    return mark(1).bitwiseOR(mark(2)).bitwiseOR(mark(3))


def likely_rows(rows: DataFrame, keys: DataFrame, slots: int) -> DataFrame:
    """All rows of which ``key`` is in ``keys``, and few others.

    The keys leave marks in a table of at most ``slots`` longs, which is sent to every executor however many keys there are.
    """
    key = F.col("key")
    marked = keys.groupBy(_slot(key, slots).alias("slot")).agg(F.bit_or(_marks(key)).alias("marks"))
    likely = rows.withColumn("slot", _slot(key, slots)).join(F.broadcast(marked), "slot")
    return likely.where(F.col("marks").bitwiseAND(_marks(key)) == _marks(key)).drop("slot", "marks")


def rows_with_keys(rows: DataFrame, keys: DataFrame, broadcast_rows: int) -> DataFrame:
    """The rows of which ``key`` is in the distinct ``keys``; of the others, hardly any are moved."""
    if keys.count() <= broadcast_rows:
        return rows.join(F.broadcast(keys), "key")
    return likely_rows(rows, keys, broadcast_rows).join(keys, "key")


def edited_lines(lines: DataFrame, firsts: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """``line_id`` of the lines of which an earlier line is at most ``max_edits`` edits away.

    Such lines share one of ``max_edits + 1`` segments, so they have the hash of a segment in common. Nearly all hashes
    belong to one line only. They are dropped first, and only lines with another hash bring their text along to be
    compared, with an edit distance that fills just the band around its diagonal.
    """
    long = lines.where(F.col("size") >= min_chars)
    keys = [*_index_keys(max_edits), *_probe_keys(max_edits)]
    met = long.withColumn("one", F.xxhash64("line")).select("one", F.explode(F.array(*keys)).alias("key"))
    met = met.groupBy("key").agg(F.min("one").alias("low"), F.max("one").alias("high")).where("low <> high").select("key")
    members = long.select("line_id", "line", F.posexplode(F.array(*keys)).alias("number", "key"))
    members = rows_with_keys(members, stored(met, "line-keys"), BROADCAST_ROWS)
    members = members.groupBy("key", (F.col("number") > max_edits).alias("probe"), "line_id").agg(F.first("line").alias("line"))
    members = stored(members.join(firsts, "line_id"), "line-members")
    index = members.where("not probe").selectExpr("key", "line_id a", "line one", "first first_a")
    probes = members.selectExpr("key", "probe", "line_id b", "line other", "first first_b")
    once = F.when(F.col("probe"), F.col("a") != F.col("b")).otherwise(F.col("a") < F.col("b"))
    near = once & (F.levenshtein("one", "other", max_edits) >= 0)
    pairs = index.join(probes, (index["key"] == probes["key"]) & near)
    return pairs.select(F.when(F.col("first_a") > F.col("first_b"), F.col("a")).otherwise(F.col("b")).alias("line_id")).distinct()


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_EDITED_CHARS) -> DataFrame:
    """Keep of every line its first occurrence, by ``doc_id`` and place in the text, and drop the later ones.

    A line also goes if an earlier line is at most ``max_edits`` edits away, when both have ``min_chars`` characters or
    more; shorter lines go only if they are equal, and 0 compares all lines. Blank lines stay. Returns all columns with
    the new ``text``, and adds ``n_lines``, the lines that aren't blank, and ``n_removed``. A null text stays null. Rows
    that are equal in ``doc_id`` and ``text`` are one document. The work on a text grows with its length, however many
    lines it has.
    """
    lines = split_lines(docs)
    firsts = stored(lines.groupBy("line_id").agg(F.min(F.struct("doc_id", "text_id", "at")).alias("first")), "line-firsts")
    gone = edited_lines(lines, firsts, max_edits, min_chars)
    staying = firsts.join(gone, "line_id", "left_anti").select("first.*")

    staying = staying.groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_list("at")).alias("_stay"))
    keyed = docs.withColumn("_text_id", F.xxhash64("text"))
    staying = staying.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), "_stay")
    joined = keyed.join(staying, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_id") == F.col("_text")), "left")
    return _rebuilt(joined).drop("_text_id", "_doc", "_text", "_stay")


def _rebuilt(docs: DataFrame) -> DataFrame:
    blank = lambda line: _trimmed(line) == ""
    # One flag for each line up to the last that stays, made from the gaps between those that stay.
    gap = lambda at, i: at - F.coalesce(F.get("_stay", i - 1), F.lit(-1)) - 1
    flags = F.flatten(F.transform("_stay", lambda at, i: F.concat(F.array_repeat(F.lit(False), gap(at, i)), F.array(F.lit(True)))))
    flags = F.coalesce(flags, F.array().cast("array<boolean>"))
    raw = F.split("text", "\n")
    kept = F.zip_with(raw, flags, lambda line, stays: F.when(F.coalesce(stays, F.lit(False)) | blank(line), line))
    n_lines = F.coalesce(F.size(F.filter(raw, lambda line: ~blank(line))), F.lit(0))
    n_stay = F.coalesce(F.size("_stay"), F.lit(0))
    return docs.withColumns({"n_lines": n_lines, "n_removed": n_lines - F.greatest(n_stay, F.lit(0)), "text": F.array_join(kept, "\n")})


def repeated_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or an earlier part of it has, up to two edits."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
