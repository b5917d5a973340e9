"""Extract the main text of web pages as a maximum-scoring run of tokens.

A page is a sequence of words and tags. Each token has a weight: positive where tokens of
its kind lie mostly in the main text of labelled pages, negative where they lie mostly
outside. One scan finds the contiguous run with the largest sum. Elements that never hold
main text (scripts, navigation, forms, notices, comments and the like) are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.text import read_table

#: A comment, declaration, raw-text element, tag, or text up to the next of these.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|iframe|svg(?![^>]*/>))\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*>|</?[a-zA-Z][^>]*(?:>|\Z)|[^<]+|<",
    re.S | re.I,
)
NAME = re.compile(r"</?([a-zA-Z][a-zA-Z0-9]*)")
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that stay within a line of text; all others end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q s samp small source span strike strong "
    "sub sup svg time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that are never main text, by name or by a class, id or role of such words.
SIDE_ELEMENTS = frozenset("nav header footer aside form button select menu dialog head".split())
#: Side elements that never hold the page's article; a form may span the whole page.
NEVER_MAIN = SIDE_ELEMENTS - {"form", "header"}
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header "
    "login menu nav navbar navigation newsletter notice notices popup promo related share sidebar social sponsored subscribe".split()
)
#: Words that say nothing about the content: "site-footer" is a footer.
PLAIN_WORDS = frozenset("area bar block box button buttons item items left link links list right section site top widget".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = ("article", "main")
EDGE = "edge"
#: A run goes on over the edge of an article only if it gains more words than this.
EDGE_WORDS = 30
WORD_SPLIT = re.compile(r"[^a-z0-9]+")


def marked_side(tag: str) -> bool:
    """Whether a class, id or role of the tag names a side part and nothing else. Others,
    like "with-sidebar" or "related-work", leave the decision to the scores."""
    for marks in MARKS.findall(tag):
        for mark in "".join(marks).lower().split():
            words = {w for w in WORD_SPLIT.split(mark) if w and not w.isdigit()}
            if words & SIDE_WORDS and words <= SIDE_WORDS | PLAIN_WORDS:
                return True
    return False


def blocks(page: str) -> Iterator[tuple[str, str | None, bool]]:
    """The page as (kind, text, inside): runs of text with kind ``word`` and tags with
    kind ``name`` or ``/name``. ``inside`` tells whether an article or main element
    holds the token; the tags of the outermost such element have the kind ``edge``.
    Side elements and their content are left out, except those that hold the page's
    first article or main element, or the title of an article."""
    side: list[tuple[str, int]] = []
    inside = 0
    kept: set[int] = set()
    seen = False
    tokens = TOKEN.finditer(page)
    while m := next(tokens, None):
        token = m.group()
        if token[0] != "<" or token == "<":
            if not side:
                yield "word", token, inside > 0
            continue
        found = NAME.match(token)
        if not found or m.group(1):
            continue
        name, closing = found.group(1).lower(), token[1] == "/"
        if side:
            if name in EMPTY or token.endswith("/>"):
                continue
            if not closing:
                holds = (name in MAIN and not seen and not inside) or (name == "h1" and inside)
                if holds and not any(outer in NEVER_MAIN for outer, _ in side):
                    # Read on from the outermost of the elements around it, now kept.
                    kept.update(at for _, at in side)
                    tokens = TOKEN.finditer(page, side[0][1])
                    side.clear()
                    continue
                side.append((name, m.start()))
            elif any(outer == name for outer, _ in side):
                while side.pop()[0] != name:
                    pass
            if not (closing and name in MAIN + ("body", "html")):
                continue
            side.clear()
        elif not closing and name not in EMPTY and not token.endswith("/>"):
            # A header inside the article holds its title.
            by_name = name in SIDE_ELEMENTS and not (name == "header" and inside)
            if m.start() not in kept and (by_name or (name not in HEADINGS and name not in MAIN + ("body", "html") and marked_side(token))):
                side.append((name, m.start()))
                continue
        if name in MAIN:
            seen = True
            inside = max(0, inside + (-1 if closing else 1))
            if inside == (0 if closing else 1):
                yield EDGE, None, True
                continue
        yield ("/" if closing else "") + name, None, inside > 0


def token_counts(pages: Iterator[str]) -> Counter:
    """How many tokens of each kind lie inside and outside of the main text."""
    counts: Counter = Counter()
    for page in pages:
        for kind, text, inside in blocks(page):
            counts[kind, inside] += len(text.split()) if text is not None else 1
    return counts


def fit_weights(pages: DataFrame) -> dict[str, float]:
    """Token weights from pages that label their main text with an article or main
    element. Words get the logarithm of how much likelier they are inside than outside,
    at least 0.1; tags get theirs, at most -0.01. Kinds never seen get -0.5."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            items = token_counts(rows["html"].fillna(""))
            yield pd.DataFrame([(k[:40], i, n) for (k, i), n in items.items()], columns=["kind", "inside", "n"])

    labelled = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select(pages["html"].alias("html"))
    rows = labelled.mapInPandas(count, "kind string, inside boolean, n long").groupBy("kind").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inner"), F.sum(F.when(~F.col("inside"), F.col("n")).otherwise(0)).alias("outer")
    )
    rows = rows.orderBy(F.desc(F.col("inner") + F.col("outer")), "kind").limit(MOST_KINDS).collect()
    inner, outer = sum(r.inner for r in rows) + 1, sum(r.outer for r in rows) + 1
    odds = {r.kind: math.log((r.inner + 1) / inner) - math.log((r.outer + 1) / outer) for r in rows}
    return {k: max(0.1, v) if k == "word" else min(-0.01, v) for k, v in odds.items()} | ({} if "word" in odds else {"word": 1.0})


#: Weight of a tag that an article or main element holds: hardly any.
LABELLED_TAG = -0.001
#: Tag kinds that get a weight of their own; pages may invent any number of names.
MOST_KINDS = 500


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest sum; the longest of equals."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total >= best and total > 0:
            best, span = total, (start, i + 1)
    return span


def extract(page: str, weights: dict[str, float]) -> str:
    """The main text of a page, one line per block; empty if it has none."""
    tokens = list(blocks(page))
    scores = []
    for kind, text, inside in tokens:
        if text is not None:
            scores.append(weights["word"] * len(text.split()))
        else:
            scores.append(-EDGE_WORDS * weights["word"] if kind == EDGE else LABELLED_TAG if inside else weights.get(kind, -0.5))
    start, end = best_run(scores)
    lines, line = [], []
    for kind, text, _ in tokens[start:end] + [("/p", None, False)]:
        if text is not None:
            line.append(text)
        elif kind.lstrip("/") not in INLINE:
            joined = " ".join(html.unescape("".join(line)).split())
            if joined:
                lines.append(joined)
            line = []
    return "\n".join(lines)


def main_texts(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page in ``pages``.

    The whole of ``html`` is read; null counts as empty and gives an empty text.
    Character references are decoded and white space within a block becomes one space.
    Without ``weights`` they are learnt from the pages. Other columns are ignored."""
    weights = fit_weights(pages) if weights is None else weights

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            text = [extract(page, weights) for page in rows["html"].fillna("")]
            yield pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": text, "n_chars": [len(t) for t in text]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(run, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return main_texts(read_table(spark, data_dir, "pages"))
