"""Text rules as Column expressions: place extraction, cleaning, region aliases, safe names.

Everything here runs inside the JVM (regular expressions and higher-order array
functions), so the rules stay in whole-stage code generation and never ship rows
to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Place patterns, case-insensitive, group 1 of the first match (ASCII letters only).
BARANGAY_PATTERN = r"(?i)BARANGAY\s+([A-Z][A-Z\s]+?)(?:,|$)"
MUNICIPALITY_PATTERN = r"(?i)(?:MUNICIPALITY OF|CITY OF|MUNICIPALITY|CITY)\s+([A-Z][A-Z\s]+?)(?:,|$)"
PROVINCE_PATTERN = r"(?i)([A-Z][A-Z\s]+?)\s+(?:PROVINCE|PROV)"

# Words that disqualify the comma-part fallback for a municipality.
NOT_MUNICIPALITY_WORDS = ["PROVINCE", "REGION", "NORTH", "SOUTH", "EAST", "WEST"]
# Words that make the last comma part a province when no pattern matches.
PROVINCE_WORDS = ["COTABATO", "MINDORO", "LEYTE", "CEBU", "PALAWAN"]
COMPASS_WORDS = ["NORTH", "SOUTH", "EAST", "WEST"]

# Region aliases: raw code -> canonical name.
REGION_ALIASES = {
    "Region I": "Ilocos Region",
    "Region II": "Cagayan Valley",
    "Region III": "Central Luzon",
    "Region IV-A": "CALABARZON",
    "Region IV-B": "MIMAROPA Region",
    "Region V": "Bicol Region",
    "Region VI": "Western Visayas",
    "Region VII": "Central Visayas",
    "Region VIII": "Eastern Visayas",
    "Region IX": "Zamboanga Peninsula",
    "Region X": "Northern Mindanao",
    "Region XI": "Davao Region",
    "Region XII": "Soccsksargen",
    "Region XIII": "Caraga",
    "CAR": "Cordillera Administrative Region (CAR)",
    "NCR": "National Capital Region (NCR)",
    "BARMM": "Bangsamoro Autonomous Region in Muslim Mindanao (BARMM)",
}

# White space removed by ``strip``: ASCII white space and the Unicode space characters.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def strip(col: Column) -> Column:
    """Strip leading and trailing white space of any kind (tabs, CR, LF included)."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def _extract(col: Column, pattern: str) -> Column:
    """Group 1 of the first match, stripped; null when there is no match. The group must not match an empty text."""
    return strip(F.nullif(F.regexp_extract(col, pattern, 1), F.lit("")))


def _holds_any(col: Column, words: Sequence[str]) -> Column:
    return F.upper(col).rlike("|".join(words))


def _comma_parts(col: Column) -> Column:
    return F.split(col, ",", -1)


def extract_barangay(col: Column) -> Column:
    return _extract(col, BARANGAY_PATTERN)


def extract_municipality(col: Column, not_words: Sequence[str] = NOT_MUNICIPALITY_WORDS) -> Column:
    """Name after a city or municipality keyword; else the second-to-last comma part."""
    parts = _comma_parts(col)
    second_last = strip(F.try_element_at(parts, F.lit(-2)))
    fallback = F.when((F.size(parts) >= 2) & (second_last != "") & ~_holds_any(second_last, not_words), second_last)
    return F.coalesce(_extract(col, MUNICIPALITY_PATTERN), fallback)


def extract_province(col: Column, words: Sequence[str] = PROVINCE_WORDS) -> Column:
    """Words before PROVINCE/PROV; else the last comma part when it names a known province word."""
    last = strip(F.try_element_at(_comma_parts(col), F.lit(-1)))
    fallback = F.when(_holds_any(last, words), last)
    return F.coalesce(_extract(col, PROVINCE_PATTERN), fallback)


def clean_province(col: Column) -> Column:
    """Remove an ordinal district-office suffix, then any parenthesis mentioning DEO; strip."""
    step1 = F.regexp_replace(col, r"(?i)\s+\d+(st|nd|rd|th)\s+DEO.*$", "")
    step2 = F.regexp_replace(step1, r"(?i)\s*\([^)]*DEO[^)]*\)", "")
    return strip(step2)


def normalize_region(col: Column, aliases: dict[str, str] = REGION_ALIASES) -> Column:
    """Canonical region name.

    Stripped text (null gives ``''``); an exact alias maps directly; else the longest
    alias found inside on token boundaries; else the stripped text unchanged.
    """
    s = F.coalesce(strip(col), F.lit(""))
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    by_length = sorted(aliases, key=lambda a: (-len(a), a))
    partial = None
    for alias in by_length:
        hit = s.rlike(r"(?<![A-Za-z0-9-])" + _quote(alias) + r"(?![A-Za-z0-9-])")
        partial = F.when(hit, F.lit(aliases[alias])) if partial is None else partial.when(hit, F.lit(aliases[alias]))
    return F.coalesce(F.try_element_at(mapping, s), partial.otherwise(s))


def _quote(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def safe_name(col: Column, max_len: int | None = None) -> Column:
    """Replace every character other than a letter, a digit, '-' or '_' by '_'; optionally cut."""
    cleaned = F.regexp_replace(col, r"[^\p{L}\p{Nd}_\-]", "_")
    return F.substring(cleaned, 1, max_len) if max_len else cleaned


def preview(col: Column, n: int = 100) -> Column:
    """First ``n`` characters ('' when null), plus '...' only when the text was longer."""
    text = F.coalesce(col, F.lit(""))
    return F.when(F.length(text) > n, F.concat(F.substring(text, 1, n), F.lit("..."))).otherwise(text)


def _contains(a: Column, b: Column) -> Column:
    return F.coalesce(F.instr(a, b) > 0, F.lit(False)) | F.coalesce(b == F.lit(""), F.lit(False))


def with_clean_description(
    df: DataFrame, out: str, desc: str = "description", barangay: str = "barangay",
    municipality: str = "municipality", province: str = "province",
    province_words: Sequence[str] = PROVINCE_WORDS,
) -> DataFrame:
    """Adds ``out``: the description ``desc`` with its place parts removed by position rules.

    ``barangay``, ``municipality`` and ``province`` name columns holding the places
    extracted from the same text. Missing text gives ``''``; text without a comma is
    returned as it is. Otherwise the comma parts are stripped and compared in upper case:

    1. the last part goes if it contains, or lies within, the province, or holds a
       compass word and a word of the province; with no province, if it holds PROV
       or a known province word;
    2. the second-to-last part goes if it contains, or lies within, the
       municipality; with no municipality, if it holds MUNICIPALITY or CITY;
    3. any part starting with BARANGAY goes, and any other of the last three parts
       that contains the barangay name;
    4. when rule 2 removed a part starting with BARANGAY, the last part goes too.

    The rest is joined with ', ', stripped and loses a trailing compass word; a
    result under 10 characters gives back the original text.

    The parts array, its upper-case copy and the per-row rule flags are each built in
    their own projection, so the per-part lambda only reads columns: the work is
    linear in the number of parts even for package lists of thousands of characters.
    """
    d = F.col(desc)
    staged = df.withColumn("_cd_parts", F.when(F.instr(d, ",") > 0, F.transform(F.split(d, ",", -1), lambda x: strip(x))))
    staged = staged.withColumns({
        "_cd_upper": F.transform(F.col("_cd_parts"), lambda x: F.upper(x)),
        "_cd_n": F.size(F.col("_cd_parts")),
        "_cd_p": F.upper(F.col(province)), "_cd_m": F.upper(F.col(municipality)), "_cd_b": F.upper(F.col(barangay)),
    })
    upper, n = F.col("_cd_upper"), F.col("_cd_n")
    P, M, B = F.col("_cd_p"), F.col("_cd_m"), F.col("_cd_b")
    staged = staged.withColumns({"_cd_last": F.get(upper, n - 1), "_cd_second": F.get(upper, n - 2)})
    last, second = F.col("_cd_last"), F.col("_cd_second")
    has_p = F.coalesce(P != "", F.lit(False))
    has_m = F.coalesce(M != "", F.lit(False))
    has_b = F.coalesce(B != "", F.lit(False))
    p_words = F.filter(F.split(F.coalesce(P, F.lit("")), r"\s+"), lambda w: w != "")
    rule1 = F.when(
        has_p,
        _contains(last, P) | _contains(P, last)
        | (last.rlike("|".join(COMPASS_WORDS)) & F.exists(p_words, lambda w: F.instr(last, w) > 0)),
    ).otherwise(last.rlike("PROV|" + "|".join(province_words)))
    rule2 = (n >= 2) & F.when(has_m, _contains(second, M) | _contains(M, second)).otherwise(
        F.coalesce(second.rlike("MUNICIPALITY|CITY"), F.lit(False))
    )
    staged = staged.withColumns({"_cd_r1": rule1, "_cd_r2": rule2, "_cd_hb": has_b})
    r1, r2 = F.col("_cd_r1"), F.col("_cd_r2")

    def marked_by_rule3(i: Column, part: Column) -> Column:
        earlier = ((i == n - 1) & r1) | ((i == n - 2) & r2)
        named = F.col("_cd_hb") & F.coalesce(F.instr(part, B) > 0, F.lit(False)) & ~earlier & (i >= n - 3)
        return part.startswith("BARANGAY") | named

    rule4 = r2 & F.coalesce(second.startswith("BARANGAY"), F.lit(False)) & ~r1 & ~marked_by_rule3(n - 1, last)
    staged = staged.withColumn("_cd_r4", rule4)
    r4 = F.col("_cd_r4")
    kept = F.filter(
        F.transform(F.when(n >= 1, F.sequence(F.lit(0), n - 1)), lambda i: F.when(
            ~(((i == n - 1) & (r1 | r4)) | ((i == n - 2) & r2) | marked_by_rule3(i, F.get(upper, i))),
            F.get(F.col("_cd_parts"), i),
        )),
        lambda x: x.isNotNull(),
    )
    staged = staged.withColumn("_cd_joined", strip(F.array_join(kept, ", ")))
    trimmed = F.regexp_replace(F.col("_cd_joined"), r"(?i)\s+(NORTH|SOUTH|EAST|WEST)$", "")
    cleaned = F.when(F.length(trimmed) < 10, d).otherwise(trimmed)
    result = F.when(d.isNull() | (d == ""), F.lit("")).when(F.instr(d, ",") == 0, d).otherwise(cleaned)
    temps = ["_cd_parts", "_cd_upper", "_cd_n", "_cd_p", "_cd_m", "_cd_b", "_cd_last", "_cd_second", "_cd_r1",
             "_cd_r2", "_cd_hb", "_cd_r4", "_cd_joined"]
    return staged.withColumn(out, result).drop(*temps)
