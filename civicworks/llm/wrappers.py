"""Main text of web pages, by wrappers inferred from the pages of each host."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicworks.llm.common import stored

#: Elements that never hold text of an article, whatever they are called.
NO_TEXT = set("script style noscript template iframe svg object head title select textarea button".split())
ASIDE = set("nav footer aside form menu dialog".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr br".split())
#: Elements that hold the article, so no name marks them as another part.
KEPT = set("html body main article".split())
_OTHER = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|popup|promo\w*|related|repl(?:y|ies)|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widgets?)"
)
#: Whole names in class, id or role that mark a part as something other than the article. A compound name counts if it
#: only adds what kind of box it is ("comment-list"), not if it tells about something else ("has-sidebar").
OTHER_PART = re.compile(
    rf"(?:site[-_])?{_OTHER}(?:[-_](?:{_OTHER}|area|bar|box|buttons?|container|form|items?|links?|list|posts?|section|wrap|wrapper))*", re.IGNORECASE
)
#: Names of parts that hold what readers wrote. An article element in there is one of their comments.
COMMENTS = re.compile(r"comments?|disqus|repl(?:y|ies)|respond", re.IGNORECASE)
#: Different articles of a host that must share a text before it counts as constant; two may just be versions of one.
LEAST_SHARED = 3
#: Token streams of a host that one task aligns with one another, on average.
STREAMS = 64

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_TEXT = re.compile(r"(.*)#([0-9a-f]{16})?[?+]*", re.DOTALL)
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "option": {"option"}}


class Part(NamedTuple):
    """An open element: its name, a key for the path down to it, and what the path says about its text.

    The key has a fixed length, so a page with very many open elements takes no more memory per element than any other.
    """

    name: str
    key: str
    apart: bool
    other: bool
    header: bool
    held: bool
    inside: bool
    around: bool

    @property
    def path(self) -> str:
        """The key and whether the text can be part of an article: ``a`` inside of an article or main part, ``t``
        elsewhere, ``-`` if not. An article element within another part may be the article or a teaser, so it reads ``t``.
        """
        if self.apart or self.other or (self.header and not self.inside):
            return f"{self.key}-"
        return f"{self.key}{'a' if self.inside and not self.around else 't'}"


PAGE = Part("", "", False, False, False, False, False, False)


@lru_cache(maxsize=100_000)
def path_key(parent: str, name: str) -> str:
    return blake2b(f"{parent}/{name}".encode("utf-8", "replace"), digest_size=8).hexdigest()


def opened(parent: Part, name: str, attributes: str = "") -> Part:
    """The part that an element opens below ``parent``."""
    labels = " ".join("".join(found) for found in _NAMES.findall(attributes)).split()
    named = [label for label in labels if name not in KEPT and OTHER_PART.fullmatch(label)]
    holds = name in ("article", "main")
    first = holds and not parent.held
    kind = "other" if named else "main" if "main" in labels else ""
    return Part(
        name,
        path_key(parent.key, f"{name}[{kind}]"),
        parent.apart or name in NO_TEXT or name in ASIDE or any(map(COMMENTS.search, named)),
        bool(named) or (parent.other and not first),
        parent.header or name == "header",
        parent.held or holds,
        parent.inside or holds or kind == "main",
        parent.around or (first and name == "article" and parent.other),
    )


def blocks(html: str | None) -> Iterator[tuple[str, str]]:
    """Every block element and every piece of its text, as the path of open elements and the text ("" at its start)."""
    html, open_, counts, at = html or "", [PAGE], Counter(), 0
    while at < len(html):
        tag = _TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text and not text.isspace():
            yield open_[-1].path, unescape(text)
        elif text:
            yield open_[-1].path, " "
        if not tag:
            return
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if counts[name]:
                while (closed := open_.pop().name) != name:
                    counts[closed] -= 1
                counts[name] -= 1
                yield open_[-1].path, ""
        elif name in ("script", "style", "textarea", "title"):
            end = re.compile(rf"</{name}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
            open_.append(opened(open_[-1], name))
            counts[name] += 1
        elif name == "br":
            yield open_[-1].path, " "
        elif name not in INLINE:
            closes = _CLOSED_BY.get(name, {"p"})
            for k in range(len(open_) - 1, 0, -1):
                if open_[k].name in closes:
                    counts.subtract(part.name for part in open_[k:])
                    del open_[k:]
                    break
                if open_[k].name not in ("p", "li", "td", "th", "dd", "dt"):
                    break
            if name not in VOID:
                open_.append(opened(open_[-1], name, tag[3]))
                counts[name] += 1
            yield open_[-1].path, ""


def lines(html: str | None) -> Iterator[tuple[str, str]]:
    """Every start and end of a block element ("") and every line of text, white space as one space, with its path."""
    at, block = "", ""
    for path, text in [*blocks(html), ("", "")]:
        if block and (not text or path != at):
            if line := " ".join(block.split()):
                yield at, line
            block = ""
        if text:
            at, block = path, block + text
        else:
            yield path, ""


def text_key(path: str, line: str) -> str:
    return blake2b(f"{path}\n{line}".encode("utf-8", "replace"), digest_size=8).hexdigest()


def article_slot(path: str) -> bool | None:
    """Whether text at a path lies inside an article or main part; None if it cannot belong to an article."""
    return {"a": True, "t": False}.get(path[-1:])


def fold(tokens: list[str]) -> list[str]:
    """Replace a group of tokens that follows itself by one repeated group, whose tokens end in ``+``."""
    kinds = sorted(set(tokens))
    letter = {t: chr(0x10000 + i) for i, t in enumerate(kinds)}
    text, repeated = "".join(letter[t] for t in tokens), set()
    while True:
        group = re.search(r"(.{1,12}?)\1+", text)
        if not group:
            return [kinds[ord(c) - 0x10000] + "+" * (c in repeated) for c in text]
        repeated |= set(group[1])
        text = text[: group.start()] + group[1] + text[group.end() :]


def align(wrapper: list[str], page: list[str]) -> list[str]:
    """Generalise a wrapper so that it matches one more token stream; what only one side has becomes optional (``?``)."""
    bare = [t.rstrip("?+") for t in wrapper], [t.rstrip("?+") for t in page]
    merged = []
    for kind, a, b, c, d in SequenceMatcher(None, *bare, autojunk=False).get_opcodes():
        if kind == "equal":
            for t, mine, theirs in zip(bare[0][a:b], wrapper[a:b], page[c:d]):
                merged.append(t + "".join(m for m in "+?" if m in (mine + theirs)[len(t) :].replace(t, "", 1)))
        else:
            merged += [t if t.endswith("?") else t + "?" for t in [*wrapper[a:b], *page[c:d]]]
    return merged


def page_tokens(html: str | None) -> str:
    """Token stream of a page: block elements and texts, with the key of each text that may be an article or a notice.

    Inside of an article or main part every text belongs to the article, also a subheading that other articles have.
    """
    tokens = []
    for path, line in lines(html):
        token = path if not line else f"{path}#" if article_slot(path) is not False else f"{path}#{text_key(path, line)}"
        if not tokens or tokens[-1] != token:
            tokens.append(token)
    return "\n".join(tokens)


def settle(tokens: str, constant: Set[str] = frozenset()) -> str:
    """Token stream for alignment: only constant texts keep their key, others become slots; repeated groups are folded."""
    left = []
    for token in tokens.split("\n"):
        text = _TEXT.fullmatch(token)
        if text and text[2] not in constant:
            token = f"{text[1]}#"
        if not left or left[-1] != token:
            left.append(token)
    return "\n".join(fold(left))


def stream(html: str | None) -> str:
    """Settled token stream of a single page, which has no constant texts."""
    return settle(page_tokens(html))


def _merge(pages: pd.DataFrame) -> pd.DataFrame:
    wrapper: list[str] | None = None
    for tokens in pages.sort_values(["n", "wrapper"], ascending=[False, True])["wrapper"]:
        tokens = tokens.split("\n")
        wrapper = tokens if wrapper is None else align(wrapper, tokens)
    return pd.DataFrame({"host": pages["host"].iloc[:1], "wrapper": ["\n".join(wrapper or [])], "n": [int(pages["n"].sum())]})


def constant_texts(pages: DataFrame) -> DataFrame:
    """``of, constant``: keys of the texts that most articles of a host repeat word for word at the same path.

    ``pages`` has ``host`` and ``tokens``. Copies of an article count once, so a text is not constant because its page is
    stored many times.
    """
    keys = F.array_sort(F.array_distinct(F.regexp_extract_all("tokens", F.lit("#([0-9a-f]{16})(?:\n|$)"), F.lit(1))))
    articles = pages.select("host", keys.alias("keys")).where(F.size("keys") > 0).distinct()
    each = articles.select("host", F.explode(F.concat(F.array(F.lit("")), "keys")).alias("key"))
    shared = stored(each.groupBy("host", "key").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_SHARED), "shared-texts")
    total = shared.where("key = ''").select(F.col("host").alias("of"), F.col("n").alias("articles"))
    most = shared.where("key != ''").join(total, F.col("host") == F.col("of")).where("2 * n > articles")
    return most.groupBy("of").agg(F.concat_ws("\n", F.array_sort(F.collect_list("key"))).alias("constant"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper``: one token pattern per host that matches the streams of all its pages.

    Texts that differ between the pages become slots; texts that stay the same are part of the pattern. Equal streams are
    counted first, so a host with very many pages leaves few rows. Its distinct streams are aligned in groups of about
    ``STREAMS``, then the groups' patterns in such groups, until each host has one.
    """
    tokens = F.pandas_udf(lambda html: html.map(page_tokens), "string")
    read = stored(pages.select("host", tokens("html").alias("tokens")), "page-tokens")

    @F.pandas_udf("string")
    def settled(tokens: pd.Series, constant: pd.Series) -> pd.Series:
        known = {c: frozenset((c or "").split("\n")) for c in constant.unique()}
        return pd.Series([settle(t, known[c]) for t, c in zip(tokens, constant)], dtype=object)

    constant = stored(constant_texts(read), "constant-texts")
    streams = read.join(constant, F.col("host") == F.col("of"), "left").select("host", settled("tokens", "constant").alias("wrapper"))
    counted = streams.groupBy("host", "wrapper").agg(F.count("*").alias("n"))
    return merged(stored(counted, "page-streams")).select("host", "wrapper")


def merged(streams: DataFrame, size: int = STREAMS) -> DataFrame:
    """One row per host from ``host, wrapper, n``: rounds of merges, each in groups of about ``size`` streams."""
    schema = "host string, wrapper string, n long"
    while True:
        groups = streams.groupBy("host").agg(F.ceil(F.count("*") / size).alias("groups")).where("groups > 1")
        groups = stored(groups.withColumnRenamed("host", "of"), "stream-groups")
        if groups.isEmpty():
            return streams.groupBy("host").applyInPandas(_merge, schema)
        dealt = streams.join(groups, F.col("host") == F.col("of"), "left").select(streams.columns + ["groups"])
        part = F.pmod(F.xxhash64("wrapper"), F.coalesce("groups", F.lit(1))).alias("part")
        streams = stored(dealt.groupBy("host", part).applyInPandas(_merge, schema), "partial-wrappers")


def article_slots(wrapper: str | None) -> tuple[dict[str, bool], set[str]]:
    """The text slots of a wrapper that can hold an article, each with whether it lies inside an article or main part,
    and the keys of the wrapper's own texts."""
    texts = [text for text in map(_TEXT.fullmatch, (wrapper or "").split("\n")) if text]
    slots = {text[1]: inside for text in texts if (inside := article_slot(text[1])) is not None}
    return slots, {text[2] for text in texts if text[2]}


def article(html: str | None, wrapper: tuple[dict[str, bool], set[str]]) -> str:
    """Text of a page's article slots: one line per block, white space in a block as one space.

    Texts of the wrapper itself are left out, unless the page has no other. A page with text in an article or main part
    gives only that; any other page gives the text of all its slots.
    """
    slots, constant = wrapper
    found = [(path, line) for path, line in lines(html) if line and path in slots]
    if constant:
        found = [(path, line) for path, line in found if slots[path] or text_key(path, line) not in constant] or found
    return "\n".join([line for path, line in found if slots[path]] or [line for _, line in found])


def extract_articles(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article of each page, to rows with ``url`` and ``html``.

    Pages without a host share a wrapper. A null or empty page gives an empty text. Repeated rows each get theirs.
    A host with fewer than ``LEAST_SHARED`` different articles keeps texts that its pages repeat outside of articles.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    hosted = pages.withColumn("host", host)
    wrappers = stored(infer_wrappers(hosted), "wrappers").withColumnRenamed("host", "of")

    @F.pandas_udf("string")
    def text(html: pd.Series, wrapper: pd.Series) -> pd.Series:
        slots = {w: article_slots(w) for w in wrapper.unique()}
        return pd.Series([article(h, slots[w]) for h, w in zip(html, wrapper)], dtype=object)

    joined = hosted.join(wrappers, F.col("host") == F.col("of"), "left")
    return joined.withColumn("text", text("html", "wrapper")).drop("host", "of", "wrapper")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = extract_articles(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
