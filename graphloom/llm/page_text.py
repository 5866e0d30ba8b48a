"""Main text of web pages, with a suffix array over the pages of each host.

A page becomes a stream of blocks (headings, paragraphs, list items...), each
marked by the elements around it: declared article text, declared clutter
(menus, footers, forms, adverts, comments...), article text in an element whose
name only hints at clutter, or none of these. The word streams of the undecided
blocks of a host's pages are concatenated and their suffixes sorted by the first
``RUN`` words. Suffixes that agree there stand side by side; where they come
from different pages, their words are a repeated run. Undecided text is clutter
when repeated runs cover it, and unique runs are kept. Declared article text
stays even if another page quotes it.

A host's pages are dealt into arrays of about ``per_array`` pages by a hash of
the page, so a giant host is spread over many tasks. Runs that stand in
several arrays of a host are found by their hashes, and each array is given
its own, so the result is that of one array over the whole host.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.state import materialize

#: Words that two pages must share in a row. A power of two.
RUN = 8

#: Elements whose content is not text.
RAW = "script|style|noscript|template|iframe|object|svg|annotation-xml|annotation|textarea|title|select|canvas|audio|video"
#: Elements that hold clutter.
CLUTTER_TAGS = {"head", "nav", "footer", "aside", "form", "button", "dialog", "menu", "fieldset"}
#: Parts of class names, ids and roles that name clutter.
CLUTTER_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright disqus dialog footer form gdpr login masthead menu modal nav navbar
    navigation newsletter notice notices notification popup promo promotion recommended related replies respond search
    share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget""".split()
)
#: Those that name text by readers, which is not repeated elsewhere.
READER_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
#: Parts that say nothing of an element's content. A name made of these and of clutter words
#: alone names clutter; with any other part, as in related-work, it only hints at it.
PLAIN_WORDS = set(
    """area block body bottom box button buttons col column container content entry group header inner item items
    left link links list main middle page panel post posts right row section site slot text thread title top unit user
    widget widgets wrap wrapper""".split()
)
#: Parts of names that tell of a page's layout, as in has-sidebar, and not of the element itself.
LAYOUT_WORDS = {"has", "hide", "is", "no", "non", "not", "with", "without"}
#: Names of elements that hold the article.
ARTICLE_NAMES = set(
    """article articlebody article-body article-content article-text content entry entry-content main main-content
    post post-body post-content story story-body""".split()
)
#: Elements that are part of a block and do not end it.
INLINE = set(
    """a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rt rp s samp small
    span strike strong sub sup time tt u var wbr""".split()
)
INLINE |= set(
    """maction math menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow
    ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics""".split()
)
#: Elements that begin a new word: line breaks and the parts of a formula.
SPACED = {"br", "mi", "mn", "mo", "ms", "mtext"}
#: Elements tracked for what they declare; others may stay open without harm.
HOLDERS = CLUTTER_TAGS | {"html", "body", "article", "main", "header", "section", "div", "ul", "ol", "table", "figure", "details"}
OPEN, ARTICLE, CLUTTER, SUSPECT = 0, 1, 2, 3

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:svg|annotation(?:-xml)?)\b[^>]*/>|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    # a quote opens a value only after an equals sign; elsewhere it is an apostrophe
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def _declares(tag: str, attributes: str, around: int) -> int:
    """What an element says about its content, given what surrounds it."""
    if around == CLUTTER or tag in CLUTTER_TAGS:
        return CLUTTER
    names = [n.lower() for m in _NAMES.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").split()]
    parts = [set(re.split("[-_]+", n)) for n in names]
    if tag not in ("html", "body", "main"):
        named = [p for p in parts if p & CLUTTER_WORDS and not p & LAYOUT_WORDS]
        if any(p & READER_WORDS or all(w in CLUTTER_WORDS or w in PLAIN_WORDS or not w or w.isdigit() for w in p) for p in named):
            return CLUTTER
        if around == SUSPECT or named and around == ARTICLE:
            return SUSPECT
    if tag == "header" and around not in (ARTICLE, SUSPECT):
        return CLUTTER
    return ARTICLE if tag in ("article", "main") or ARTICLE_NAMES.intersection(names) else around


def _n_words(found: list[tuple[int, str]], kind: int) -> int:
    return sum(b.count(" ") + 1 for k, b in found if k == kind)


def blocks(page: str | None) -> list[tuple[int, str]]:
    """The blocks of text in page order, each with what the markup declares.

    Where all declared articles stand inside clutter, the first of those inside
    the fewest such elements is the page's main article, unless the page has
    more undeclared text. The elements around it are then no clutter.
    """
    found, wrapped = _blocks(page or "", frozenset())
    if wrapped and not any(kind == ARTICLE for kind, _ in found):
        unwrapped = _blocks(page or "", frozenset(min(wrapped, key=len)))[0]
        if _n_words(unwrapped, ARTICLE) > _n_words(found, OPEN):
            return unwrapped
    return found


def _blocks(page: str, wrappers: frozenset[int]) -> tuple[list[tuple[int, str]], list[list[int]]]:
    """The blocks of text, and for each article inside clutter where the clutter
    elements around it start. Elements that start at ``wrappers`` declare nothing."""
    found: list[tuple[int, str]] = []
    wrapped: list[list[int]] = []
    holders: list[tuple[str, int, int | None]] = []
    text: list[str] = []
    at, around = 0, OPEN

    def close() -> None:
        if words := html.unescape("".join(text)).split():
            found.append((around, " ".join(words)))
        text.clear()

    for m in _TAG.finditer(page):
        text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in SPACED and not m[2]:
            text.append(" ")
        if not tag or tag in INLINE:
            continue
        inside = around
        if tag in HOLDERS:
            if not m[2] and not m[4].endswith("/"):
                own = _declares(tag, m[4], OPEN if around == CLUTTER else around)
                if m.start() in wrappers:
                    own = around
                elif around == CLUTTER and own == ARTICLE:
                    wrapped.append([start for _, _, start in holders if start is not None])
                inside = CLUTTER if around == CLUTTER else own
                holders.append((tag, around, m.start() if own == CLUTTER and m.start() not in wrappers else None))
            elif any(t == tag for t, _, _ in holders):
                while holders:
                    t, inside, _ = holders.pop()
                    if t == tag:
                        break
        close()
        around = inside
    text.append(page[at:])
    close()
    return found, wrapped


def run_hashes(words: np.ndarray, distinct: np.ndarray, page: np.ndarray, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of ``run`` words within a page start, and a 64-bit hash of
    each. ``words`` are places in ``distinct``."""
    n = len(words) - run + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    of_word = pd.util.hash_array(distinct, categorize=False)[words]
    hashes = np.zeros(n, np.uint64)
    for k in range(run):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + of_word[k : k + n]
    starts = np.flatnonzero(page[:n] == page[run - 1 :])
    return starts, hashes[starts]


def repeated(words: np.ndarray, page: np.ndarray, run: int = RUN, known: np.ndarray | None = None) -> np.ndarray:
    """Which words lie in a run of at least ``run`` words that stands on two or
    more pages. ``words`` are numbers, ``page`` tells each word's page, and
    ``known`` where runs start that other pages are known to hold."""
    # rank of every suffix by its first 1, 2, 4, ... words
    rank, length = words, 1
    while length < run and len(rank) > length:
        pairs = rank[:-length].astype(np.int64) * (int(rank.max()) + 1) + rank[length:]
        rank = np.unique(pairs, return_inverse=True)[1]
        length *= 2
    covered = np.zeros(len(words) + 1, np.int64)
    if length < run:
        return covered[:-1] > 0
    starts = np.flatnonzero(page[: len(rank)] == page[length - 1 :])
    order = starts[np.argsort(rank[starts], kind="stable")]  # the suffix array, pages ascending within equal runs
    if not len(order):
        return covered[:-1] > 0
    first = np.flatnonzero(np.append(True, np.diff(rank[order]) != 0))
    last = np.append(first[1:], len(order)) - 1
    shared = np.repeat(page[order[first]] != page[order[last]], last - first + 1)
    np.add.at(covered, order[shared], 1)
    np.add.at(covered, order[shared] + length, -1)
    if known is not None:
        np.add.at(covered, known, 1)
        np.add.at(covered, known + length, -1)
    return np.cumsum(covered[:-1]) > 0


Blocks = list[tuple[int, str]]


def _undecided(page: Blocks) -> list[str]:
    return [text for kind, text in page if kind in (OPEN, SUSPECT)]


def _numbered(pages: list[Blocks]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of all undecided blocks as places in the distinct ones, these,
    and each word's page."""
    words = [[w for text in _undecided(page) for w in text.split(" ")] for page in pages]
    flat = np.array([w for own in words for w in own], dtype=object)
    return *pd.factorize(flat), np.repeat(np.arange(len(pages)), [len(own) for own in words])


def main_texts(pages: list[Blocks], elsewhere: np.ndarray | None = None) -> list[tuple[str, int]]:
    """Main text of each page of one host, and how many of its undecided words are
    repeated. ``elsewhere`` has the hashes of runs that the host's other pages hold."""
    numbers, distinct, page, known = *_numbered(pages), None
    if elsewhere is not None and len(elsewhere):
        starts, hashes = run_hashes(numbers, distinct, page)
        known = starts[np.isin(hashes, elsewhere)]
    covered = np.concatenate([[0], np.cumsum(repeated(numbers, page, known=known))])
    out, at = [], 0
    for found in pages:
        before, declared = int(covered[at]), any(kind in (ARTICLE, SUSPECT) for kind, _ in found)
        kept = []
        for kind, text in found:
            end = at + text.count(" ") + 1 if kind in (OPEN, SUSPECT) else at
            unique = 2 * (covered[end] - covered[at]) < end - at
            if kind == ARTICLE or unique and kind == (SUSPECT if declared else OPEN):
                kept.append(text)
            at = end
        # a page that repeats as a whole is a copy, not clutter
        kept = kept or [text for kind, text in found if kind == (SUSPECT if declared else OPEN)]
        out.append(("\n".join(kept), int(covered[at]) - before))
    return out


def extract_text(
    pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html", per_array: int = 1000
) -> DataFrame:
    """``(page_id, url, text, n_repeated)`` for every row of ``pages``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line break. Null and empty pages have
    empty text. Pages without a host in their address form a host of their
    own; repeated rows each keep their row.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^\w+://([^/?#]*)", 1)), F.lit(""))

    @F.pandas_udf("kinds array<int>, texts array<string>")
    def parsed(found: pd.Series) -> pd.DataFrame:
        rows = [[b for b in blocks(p) if b[0] != CLUTTER] for p in found]
        return pd.DataFrame({"kinds": [[k for k, _ in r] for r in rows], "texts": [[t for _, t in r] for r in rows]})

    own = pages.select(
        F.col(page_id).cast("string").alias("page_id"),  # pandas would turn numbers beside a null into floats
        F.col(url).alias("url"),
        F.col(page).alias("html"),
        host.alias("host"),
    )
    large = own.groupBy("host").count().where(F.col("count") > per_array)
    # written first, so that the join knows its size
    large = materialize(pages.sparkSession, large.withColumnRenamed("host", "of"), "page-text", "large-hosts")
    arrays = F.coalesce(F.ceil(F.col("count") / per_array), F.lit(1))
    dealt = own.join(large, F.col("host") == F.col("of"), "left").select(
        "page_id", "url", "html", "host", arrays.alias("arrays"), F.pmod(F.xxhash64("page_id", "url"), arrays).alias("array")
    )
    # parsed before the shuffle, so that no markup travels
    dealt = dealt.withColumn("page", parsed("html")).select("page_id", "url", "host", "arrays", "array", "page.kinds", "page.texts")

    def plain(group: pd.DataFrame) -> list[Blocks]:
        return [list(zip(k.tolist(), t, strict=True)) for k, t in zip(group["kinds"], group["texts"], strict=True)]

    def hashed(group: pd.DataFrame) -> pd.DataFrame:
        """The distinct runs of an array, in parts by hash."""
        parts = int(group["arrays"].iloc[0])
        if parts == 1:
            return group[["host", "array"]].iloc[:0].assign(part=0, runs=b"")
        runs = np.unique(run_hashes(*_numbered(plain(group)))[1])
        part = (runs % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        dealt_runs = np.split(runs[order], np.searchsorted(part[order], np.arange(1, parts)))
        return pd.DataFrame({"part": range(parts), "runs": [x.tobytes() for x in dealt_runs]}).assign(
            host=group["host"].iloc[0], array=group["array"].iloc[0]
        )

    def shared(group: pd.DataFrame) -> pd.DataFrame:
        """Of each array's runs in one part, those that another array has too."""
        own = [np.frombuffer(x, np.uint64) for x in group["runs"]]
        runs, n = np.unique(np.concatenate(own), return_counts=True)
        both = runs[n > 1]
        return group[["host", "array"]].assign(runs=[x[np.isin(x, both)].tobytes() for x in own])

    def extract(group: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        texts = main_texts(plain(group), np.frombuffer(b"".join(others["runs"]), np.uint64))
        return group[["page_id", "url"]].assign(text=[t for t, _ in texts], n_repeated=[n for _, n in texts])

    schema = "page_id string, url string, text string, n_repeated long"
    by_array = dealt.groupBy("host", "array")
    runs = by_array.applyInPandas(hashed, "host string, array long, part long, runs binary")
    across = runs.groupBy("host", "part").applyInPandas(shared, "host string, array long, runs binary")
    texts = by_array.cogroup(across.groupBy("host", "array")).applyInPandas(extract, schema)
    return texts.withColumn("page_id", F.col("page_id").cast(pages.schema[page_id].dataType))
