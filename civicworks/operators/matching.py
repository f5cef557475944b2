"""Joins of parsed place names to the gazetteer: similarity join, substring join, code lookup.

Only *distinct* queries are matched; results are joined back to the contracts.
Both joins find every match without scoring each query against each place:

* the similarity join first looks where the best place most likely is: below the
  municipality that a query names, or one much like it. That settles queries whose place
  has exactly their names. For the others it gives the score to beat. They go down the
  hierarchy: provinces, municipalities below those that are near enough, and barangays
  below these. Queries that name a province and one other level do the same in two steps.
  Queries that leave more out compare their distinct names level by level:
  a mean reaches a score only if one of its levels does. Names are compared by length and
  letters before their edit distance is taken;
* the substring join is exact: a name containing the query contains the query's
  first n-gram, so an equi-join on that n-gram followed by ``contains`` finds every
  match.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicworks.operators.gazetteer import bounded, level_of, name_key

QUERY_LEVELS = ["barangay", "municipality", "province"]


def _grams(key: Column, n: int) -> Column:
    """Distinct n-grams of a text (the text itself when shorter than n)."""
    return F.array_distinct(F.when(F.length(key) <= n, F.array(key)).otherwise(
        F.transform(F.sequence(F.lit(1), F.length(key) - n + 1), lambda i: F.substring(key, i, n))))


def similarity(a: Column, b: Column) -> Column:
    """``100 * (1 - levenshtein / longer length)``; 0 when either side is missing."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.coalesce(F.when(longest > 0, 100.0 * (1 - F.levenshtein(a, b) / longest)), F.lit(0.0))


def _outlined(df: DataFrame, side: str, *names: str) -> DataFrame:
    """Adds the length of each name and its letters as bits of a number.

    A letter has a bit for its first occurrence and one for all others. Several letters may share their bits.
    """
    one = F.lit(1).cast("bigint")

    def add(bits: Column, letter: Column) -> Column:
        first = F.call_function("shiftleft", one, F.ascii(letter) % 32)
        return bits.bitwiseOR(F.when(bits.bitwiseAND(first) == 0, first).otherwise(F.call_function("shiftleft", first, F.lit(32))))

    for name in names:
        letters = F.aggregate(F.split(f"{side}_{name}", ""), F.lit(0).cast("bigint"), add)
        df = df.withColumns({f"{side}_{name}_length": F.length(f"{side}_{name}"), f"{side}_{name}_letters": letters})
    return df


def _most(name: str) -> Column:
    """The highest similarity that the outlines of two names allow.

    An edit changes the length by one at most, and brings in or takes out one letter at most.
    """
    a, b, q, p = (F.col(f"{side}_{name}_{part}") for part in ("length", "letters") for side in "qp")
    common = F.bit_count(q.bitwiseAND(p))
    edits = F.greatest(F.abs(a - b), F.bit_count(q) - common, F.bit_count(p) - common)
    return F.coalesce(100.0 * (1 - edits / F.greatest(a, b)), F.lit(0.0))


def _spread(df: DataFrame) -> DataFrame:
    """Deals few rows that each meet many over all tasks."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism * 4)


def near_names(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """``via, q_name, p_name``: pairs of names at one level whose similarity reaches the wanted name's ``least``.

    ``wanted`` has ``via``, ``q_name`` and ``least``, ``known`` has ``via`` and ``p_name``. Most pairs are settled by their
    lengths and letters, without an edit distance.
    """
    wanted = wanted.groupBy("via", "q_name").agg(F.min("least").alias("least"))
    spread = _spread(_outlined(wanted, "q", "name"))
    known = _outlined(known.distinct(), "p", "name")
    near = spread.join(bounded(known), "via").where(_most("name") >= F.col("least") - 1e-6)
    return near.where(_reaches(F.col("q_name"), F.col("p_name"), F.col("least"))).select("via", "q_name", "p_name")


def _reaches(a: Column, b: Column, least: Column) -> Column:
    return similarity(a, b) >= least - 1e-6


def near_homes(whole: DataFrame, known: DataFrame) -> DataFrame:
    """Queries with each municipality and province of ``known`` below which a place can reach the query's ``least``.

    A gazetteer has far fewer provinces than municipalities. So provinces are compared first, and municipalities only
    below those that are near enough; ``s_municipality`` and ``s_province`` keep the similarities. Queries stay in their
    tasks: the pairs are far more than the queries, so they are never moved.
    """
    municipality, province = QUERY_LEVELS[1:]
    need = len(QUERY_LEVELS) * F.col("least") - 1e-6
    known = known.distinct()
    provinces = F.broadcast(_outlined(known.select("p_province").distinct(), "p", province))
    near = _spread(_outlined(whole, "q", *QUERY_LEVELS)).crossJoin(provinces).where(_most(province) + 200 >= need)
    near = near.withColumn("s_province", _alike("province"))
    near = near.join(bounded(_outlined(known, "p", municipality)), "p_province")
    near = near.where(_most(municipality) + F.col("s_province") + 100 >= need)
    near = near.withColumn("s_municipality", _alike("municipality"))
    return near.where(F.col("s_municipality") + F.col("s_province") + 100 >= need)


def _below(homes: DataFrame, places: DataFrame) -> DataFrame:
    """``qid, psgc_id, ord, score`` of queries and the barangays of their ``homes``; ``least`` is the score that a query asks for."""
    finest, *upper = QUERY_LEVELS
    home = F.col("s_municipality") + F.col("s_province")
    down = homes.join(bounded(_outlined(places, "p", finest)), [f"p_{x}" for x in upper])
    # The lengths and letters of the finest names settle most places without an edit distance.
    score = (similarity(F.col(f"q_{finest}"), F.col(f"p_{finest}")) + F.col("s_municipality") + F.col("s_province")) / len(QUERY_LEVELS)
    near = down.where(_most(finest) + home >= len(QUERY_LEVELS) * F.col("least") - 1e-6)
    return near.select("qid", "psgc_id", "ord", score.alias("score"))


def _in_provinces(queries: DataFrame, places: DataFrame) -> DataFrame:
    """``qid, psgc_id, ord, score`` of queries that name a province and one finer level, and the places of that level.

    Provinces are compared first, and places only below those that are near enough for the query's ``least``.
    """
    def finest(side: str) -> Column:
        return F.when(F.col("level") == "barangay", F.col(f"{side}_barangay")).otherwise(F.col(f"{side}_municipality"))

    need = 2 * F.col("least") - 1e-6
    queries = queries.select("qid", "level", "least", "q_province", finest("q").alias("q_name"))
    places = places.where("level <> 'province'").select("psgc_id", "ord", "level", "p_province", finest("p").alias("p_name"))
    provinces = F.broadcast(_outlined(places.select("p_province").distinct(), "p", "province"))
    near = _spread(_outlined(queries, "q", "name", "province")).crossJoin(provinces).where(_most("province") + 100 >= need)
    near = near.withColumn("s_province", _alike("province")).where(F.col("s_province") + 100 >= need)
    near = near.join(bounded(_outlined(places, "p", "name")), ["level", "p_province"]).where(_most("name") + F.col("s_province") >= need)
    return near.select("qid", "psgc_id", "ord", ((_alike("name") + F.col("s_province")) / 2).alias("score"))


def _split(q: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries that name every level, and the others."""
    complete = F.lit(True)
    for lvl in QUERY_LEVELS:
        complete = complete & (F.col(f"q_{lvl}") != "")
    return q.where(complete), q.where(~complete)


def _at_home(q: DataFrame, p: DataFrame, threshold: float) -> DataFrame:
    """``qid, psgc_id, ord, score`` of the places where a query's best one most likely is.

    These are the places below the municipality most like the query's, among those that share its name or province. A
    query that does not name every level looks at all places that share the broadest name it has.
    """
    (whole, partly), upper = _split(q), QUERY_LEVELS[1:]
    below = p.where(F.col("level") == QUERY_LEVELS[0]).drop("level")
    known = below.select(*[f"p_{x}" for x in upper]).distinct()
    wanted = _spread(whole.select(*[f"q_{x}" for x in upper]).distinct())
    shared = None
    for lvl in upper:
        pairs = wanted.join(bounded(known), F.col(f"q_{lvl}") == F.col(f"p_{lvl}"))
        shared = pairs if shared is None else shared.unionByName(pairs)
    parts = {f"s_{x}": similarity(F.col(f"q_{x}"), F.col(f"p_{x}")) for x in upper}
    home = F.struct(*[f"p_{x}" for x in upper], *parts)
    homes = shared.withColumns(parts).groupBy(*[f"q_{x}" for x in upper]).agg(
        F.max_by(home, F.col("s_municipality") + F.col("s_province")).alias("home")).select(*[f"q_{x}" for x in upper], "home.*")
    whole = _outlined(whole, "q", QUERY_LEVELS[0]).withColumn("least", F.lit(threshold))
    found = _below(whole.join(homes, [f"q_{x}" for x in upper]), below)

    broadest = F.coalesce(*[F.when(F.col(f"q_{x}") != "", x) for x in reversed(QUERY_LEVELS)])
    partly = partly.select("*", _named("q")).where(F.col("via") == broadest).withColumnRenamed("q_name", "p_name")
    around = partly.join(bounded(p.select("*", _named("p"))), ["level", "via", "p_name"])
    return found.unionByName(around.select("qid", "psgc_id", "ord", _mean(_alike).alias("score")))


def _named(side: str) -> Column:
    """One row per level that has a name: ``via`` and the name."""
    names = [F.struct(F.lit(lvl).alias("via"), F.col(f"{side}_{lvl}").alias(f"{side}_name")) for lvl in QUERY_LEVELS]
    return F.inline(F.filter(F.array(*names), lambda n: n[f"{side}_name"] != ""))


def _alike(level: str) -> Column:
    return similarity(F.col(f"q_{level}"), F.col(f"p_{level}"))


def _mean(measure: Callable[[str], Column]) -> Column:
    """Mean of a measure of a query and a place over the levels that the query names."""
    named = {lvl: F.col(f"q_{lvl}") != "" for lvl in QUERY_LEVELS}
    total = sum(F.when(named[lvl], measure(lvl)).otherwise(0.0) for lvl in QUERY_LEVELS)
    return total / sum(named[lvl].cast("int") for lvl in QUERY_LEVELS)


def _scored(q: DataFrame, p: DataFrame, threshold: float, reached: DataFrame | None = None) -> DataFrame:
    """``qid, psgc_id, ord, score`` of pairs of queries and places, among them every pair that reaches ``threshold``, each once.

    ``reached`` has the ``score`` that some queries (``qid``) ask for instead, which spares them most places.
    """
    if reached is None:
        q = q.withColumn("least", F.lit(threshold))
    else:
        q = q.join(reached.select("qid", F.col("score").alias("least")), "qid", "left").fillna(threshold, "least")
    whole, partly = _split(q)
    below = p.where(F.col("level") == QUERY_LEVELS[0]).drop("level")
    down = _below(near_homes(whole, below.select(*[f"p_{x}" for x in QUERY_LEVELS[1:]])), below)

    paired = (F.col("q_province") != "") & (F.col("level") != "province")
    down = down.unionByName(_in_provinces(partly.where(paired), p))
    partly = partly.where(~paired)

    q, p = (_outlined(df, side, *QUERY_LEVELS).select("*", _named(side)) for df, side in ((partly, "q"), (p, "p")))
    near = near_names(q.select("via", "q_name", "least"), p.select("via", "p_name"))
    across = q.join(near, ["via", "q_name"]).join(bounded(p), ["level", "via", "p_name"])
    across = across.where(_mean(_most) >= F.col("least") - 1e-6)
    # A place that is near at several levels counts at the first of them only.
    reached = [F.when((F.col(f"q_{lvl}") != "") & _reaches(F.col(f"q_{lvl}"), F.col(f"p_{lvl}"), F.col("least")), lvl) for lvl in QUERY_LEVELS]
    across = across.where(F.col("via") == F.coalesce(*reached))
    return down.unionByName(across.select("qid", "psgc_id", "ord", _mean(_alike).alias("score")))


def fuzzy_match(queries: DataFrame, places: DataFrame, threshold: float = 60.0, k: int = 5) -> DataFrame:
    """Similarity join: ``(qid, psgc_id, score, n_matches)`` for each query with a candidate.

    ``queries``: ``qid`` and ``barangay``, ``municipality``, ``province`` (any may be null).
    ``places``: the resolved gazetteer (``resolve_hierarchy``) with ``ord``.
    The score averages the name similarity over the levels the query names; candidates
    scoring at least ``threshold`` are ranked by score, then ``ord``; the best wins and
    ``n_matches`` counts the kept candidates (at most ``k``).

    The result is that of scoring every place at the query's finest level.
    """
    key = lambda col: F.coalesce(name_key(F.col(col)), F.lit(""))
    q = queries.select("qid", *[key(lvl).alias(f"q_{lvl}") for lvl in QUERY_LEVELS])
    present = {lvl: F.col(f"q_{lvl}") != "" for lvl in QUERY_LEVELS}
    q = q.withColumn("level", F.coalesce(*[F.when(present[lvl], lvl) for lvl in QUERY_LEVELS])).where("level IS NOT NULL").checkpoint()
    p = places.select(
        F.col("psgc_code").alias("psgc_id"), "ord", level_of(F.col("location_type")).alias("level"),
        *[key(f"{lvl}_name").alias(f"p_{lvl}") for lvl in QUERY_LEVELS],
    ).where(F.col("level").isin(QUERY_LEVELS)).checkpoint()

    # Most queries find k places and a good one below the municipality they name. Only a place as good can change that.
    first = _best(_at_home(q, p, threshold), threshold, k).checkpoint()
    enough = first.where(F.col("n_matches") == k)
    done = enough.where("score = 100")
    rest = _best(_scored(q.join(done, "qid", "left_anti"), p, threshold, enough), threshold, k)
    rest = rest.join(enough.select("qid", F.col("n_matches").alias("n_first")), "qid", "left").withColumn(
        "n_matches", F.coalesce("n_first", "n_matches")).drop("n_first")
    return done.unionByName(rest)


def _best(scored: DataFrame, threshold: float, k: int) -> DataFrame:
    """``qid, psgc_id, score, n_matches``: the best place of each query and how many reach ``threshold``, at most ``k``."""
    return scored.where(F.col("score") >= threshold).groupBy("qid").agg(
        F.min_by(F.struct("psgc_id", "score"), F.struct(-F.col("score"), "ord")).alias("best"),
        F.least(F.count(F.lit(1)), F.lit(k)).cast("bigint").alias("n_matches"),
    ).select("qid", "best.psgc_id", "best.score", "n_matches")


def direct_match(queries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Substring join: ``(qid, psgc_id, n_matches)``; the first entry by ``ord`` whose
    upper-cased name equals or contains the upper-cased ``search_name``.

    Exact: every name containing the query contains its first n-gram (n = 3, or the
    query's length when shorter), so the equi-join on that n-gram misses nothing.
    """
    q = queries.select("qid", F.upper(F.col("search_name")).alias("s")).where(
        F.coalesce(F.col("s") != "", F.lit(False)))
    q = q.withColumn("n", F.least(F.length("s"), F.lit(3))).withColumn("gram", F.substring("s", 1, 3)).withColumn(
        "gram", F.substring(F.col("gram"), 1, F.col("n")))
    names = gazetteer.select(F.upper(F.col("name")).alias("uname")).distinct()
    index = names.select("uname", F.explode(F.array_distinct(F.flatten(F.array(
        *[_grams(F.col("uname"), n) for n in (1, 2, 3)])))).alias("gram"))
    hits = q.join(bounded(index), "gram").where(F.col("uname").contains(F.col("s"))).select("qid", "uname")
    entries = gazetteer.select(F.upper(F.col("name")).alias("uname"), "psgc_id", "ord")
    matched = hits.join(bounded(entries), "uname")
    return matched.groupBy("qid").agg(F.min_by("psgc_id", F.col("ord")).alias("psgc_id"),
                                      F.count(F.lit(1)).cast("bigint").alias("n_matches"))


def lookup_place(matches: DataFrame, places: DataFrame, code: str = "psgc_id") -> DataFrame:
    """Join matched codes to resolved places; ``lookup`` is found, unknown_code or no_code."""
    p = bounded(places.select(F.col("psgc_code").alias("_code"), "barangay_name", "municipality_name",
                              "province_name", "region_name", "psgc_code", "location_type"))
    joined = matches.join(p, matches[code] == p["_code"], "left")
    status = (F.when(F.col(code).isNull(), "no_code").when(F.col("_code").isNull(), "unknown_code")
              .otherwise("found"))
    return joined.withColumn("lookup", status).drop("_code")
