"""Main text of web pages by the distribution of text over their lines.

Markup is stripped into lines, one per block element. Text lengths are summed over a sliding window of
lines: a stretch of text in which the sums surge reaches on either side to where they dive to nothing, and
all text between the long stretches is kept. The edges of ``article`` and ``main`` count as dives, and ``main``
adds to the weight of its text, but the lengths decide: an ``article`` may be a mere teaser.
An ``article`` that the text starts or ends in is kept up to its own edge, links included.
What markup names as menu, notice, comment and the like is left out, unless it holds most of the page's text. Of an article's own header
the ``h1`` stays.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 5  # lines
SURGE = 80  # characters in a window
MAIN_WEIGHT = 800  # characters that standing in ``main`` adds to a stretch
HEADING_WEIGHT = 160  # characters that holding the ``h1`` adds to an element
SHARE = 0.25  # a further stretch of text belongs to the main text if it has this share of the longest one

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|noscript|template|textarea|select|svg|iframe|object|canvas|video|audio)\b[^<>]*+>.*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<close>/?)(?P<name>[a-z][^\s/<>]*+)(?P<attributes>(?:"[^"]*"|'[^']*'|[^<>"'])*+)>
      | <[!?/][^<>]*+>""", re.S | re.I | re.X)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
SKIPPED = frozenset("nav header footer aside button dialog menu head".split())
MAIN = frozenset(("article", "main"))
# Words in class, id or role that mark an element as something other than the article.
NOT_ARTICLE = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising banner sponsor sponsored promo promotion "
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc sidebar sidebars aside complementary widget widgets "
    "header masthead topbar footer contentinfo copyright colophon notice notices cookie cookies consent gdpr alert popup modal overlay dialog "
    "reviews feedback "
    "share sharing social related recommended recommendations newsletter subscribe signup login search form".split())
# Words for what stands above an article, its title included.
HEADER = frozenset(("header", "masthead"))
# The same for what readers wrote, which is often longer than the article.
DISCUSSION = frozenset("comment comments commentlist respond reply replies disqus discussion".split())
# Class names that tell what an element is about or has beside it, not what it is.
ABOUT = re.compile(r"(?<![\w-])(?:category|tag|has|no|with|without)-[\w-]+", re.I)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[a-z]+|[A-Z]+(?![a-z])|[A-Z][a-z]+")


class Line(NamedTuple):
    text: str
    length: int  # without links
    place: str  # "main", "article" or neither
    part: int  # the innermost element around it that is named as something else; 0 for none
    run: int  # the same for lines without white space or a block's edge between them
    article: int  # the innermost ``article`` around it; 0 for none


class Part(NamedTuple):
    """An element that its name, or being a form, marks as something other than the article."""

    around: int  # the part that it lies in
    discussion: bool
    header: bool  # of an article


def name_words(attributes: str) -> set[str]:
    """The words in class, id and role."""
    return {word.lower() for found in NAMES.findall(attributes) for word in WORDS.findall(ABOUT.sub("", "".join(found)))}


def page_lines(page: str) -> tuple[list[Line], list[Part], int]:
    """Text of each block in page order, the parts that they lie in, and the part that holds the first ``h1``."""
    lines: list[Line] = []
    parts = [Part(0, False, False)]
    open_tags: list[str] = []
    open_parts = [(-1, 0)]  # depth and number
    open_articles = [(-1, 0)]
    texts: list[str] = []
    counts = dict.fromkeys(MAIN, 0)
    linked, skip_from, last, heading, run, n_articles = 0, None, 0, -1, 0, 0

    def part() -> int:
        """The part that text at this place belongs to; a title doesn't belong to the header around it."""
        number = open_parts[-1][1]
        while parts[number].header and "h1" in open_tags:
            number = parts[number].around
        return number

    def end_line(block: bool = True) -> None:
        nonlocal linked, run
        raw = html.unescape("".join(texts))
        run += raw[:1].isspace()
        if text := " ".join(raw.split()):
            place = "main" if counts["main"] else "article" if counts["article"] else ""
            lines.append(Line(text, max(0, len(text) - 2 * linked), place, part(), run, open_articles[-1][1]))
        run += block or raw[-1:].isspace()
        texts.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal skip_from
        for tag in open_tags[depth:]:
            if tag in MAIN:
                counts[tag] -= 1
        del open_tags[depth:]
        for stack in (open_parts, open_articles):
            while stack[-1][0] >= depth:
                stack.pop()
        if skip_from is not None and depth <= skip_from:
            skip_from = None

    for token in TOKEN.finditer(page):
        if skip_from is None and token.start() > last:
            texts.append(page[last:token.start()])
            linked += (token.start() - last) * ("a" in open_tags[-3:])
        last = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        words = name_words(token["attributes"]) if token["attributes"] and not token["close"] and name not in ("html", "body", "main") else set()
        discussion = not words.isdisjoint(DISCUSSION)
        header = open_articles[-1][1] > 0 and (name == "header" or not words.isdisjoint(HEADER)) and words & NOT_ARTICLE <= HEADER
        other = name == "form" or discussion or header or not words.isdisjoint(NOT_ARTICLE)
        if name not in INLINE:
            end_line()
            if open_tags and open_tags[-1] == "p" and not token["close"] and name != "br":
                close(len(open_tags) - 1)  # a paragraph ends where the next block begins
        elif other:
            end_line(False)
        if token["close"]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth] == name:
                    if open_parts[-1][0] >= depth:
                        end_line(False)
                    close(depth)
                    break
        elif name not in VOID and not token["attributes"].endswith("/"):
            if name == "body" and "head" in open_tags:
                close(open_tags.index("head"))
            if skip_from is None:
                if name in SKIPPED and not header:
                    skip_from = len(open_tags)
                elif other:
                    parts.append(Part(open_parts[-1][1], discussion or parts[open_parts[-1][1]].discussion, header))
                    open_parts.append((len(open_tags), len(parts) - 1))
            open_tags.append(name)
            if name == "h1" and heading < 0 and skip_from is None:
                heading = part()
            if name == "article":
                n_articles += 1
                open_articles.append((len(open_tags) - 1, n_articles))
            if name in MAIN:
                counts[name] += 1
    if skip_from is None:
        texts.append(page[last:])
    end_line()
    return lines, parts, heading


def article_lines(page: str) -> list[Line]:
    """The page's lines without the parts that are named as something else; the one with most text is kept if no text outside them is longer."""
    lines, parts, heading = page_lines(page)
    if len(parts) == 1:
        return lines
    sizes = np.bincount([x.part for x in lines], [x.length for x in lines], len(parts))
    discussion = np.array([x.discussion and number != heading for number, x in enumerate(parts)])
    if sizes[~discussion].sum() >= SURGE:
        sizes[discussion] = 0
    if heading >= 0 and sizes[heading]:
        sizes[heading] += HEADING_WEIGHT
    kept, part = {0}, int(sizes.argmax())
    while part:
        kept.add(part)
        part = parts[part].around
    return [x for x in lines if x.part in kept]


def main_text(page: str) -> str:
    """Text between the surge and the dive, in page order, with single spaces; empty if the page has none."""
    lines: list[Line] = []
    for line in article_lines(page):
        if lines and bool(lines[-1].place) != bool(line.place):
            lines += [Line("", 0, "", 0, -1, 0)] * WINDOW
        lines.append(line)
    if not lines:
        return ""
    lengths = np.array([x.length for x in lines])
    in_main = np.array([x.place == "main" for x in lines]) & (lengths > 0)
    sums = np.convolve(lengths, np.ones(WINDOW, int))[WINDOW // 2:][:len(lengths)]
    surge = (sums >= min(SURGE, max(1, sums.max() // 2))) | in_main
    stretches = np.flatnonzero(np.diff(np.concatenate([[0], sums > 0, [0]]))).reshape(-1, 2)
    stretches = [(a, b) for a, b in stretches if surge[a:b].any()]
    if not stretches:
        return ""
    weights = np.array([lengths[a:b].sum() + MAIN_WEIGHT * in_main[a:b].any() for a, b in stretches])
    main = np.flatnonzero(weights >= SHARE * weights.max())
    begin, end = stretches[main[0]][0], stretches[main[-1]][1]
    own = begin + np.flatnonzero(lengths[begin:end])  # links at either end are not part of it
    begin, end = own[0], own[-1]
    articles = np.array([x.article for x in lines])
    if articles[begin]:  # unless they lie in the same article
        begin = min(begin, np.flatnonzero(articles == articles[begin])[0])
    if articles[end]:
        end = max(end, np.flatnonzero(articles == articles[end])[-1])
    kept = [x for x in lines[begin:end + 1] if x.text]
    return "".join(" " * (x.run != before.run) + x.text for before, x in zip(kept[:1] + kept, kept))


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text``, the page's main text, to every row; empty for null, empty and text-free pages.

    A column that is already named ``text`` is replaced.
    """
    pages = pages.withColumn("_page", F.coalesce(F.col(column), F.lit(""))).drop("text")
    schema = pages.drop("_page").withColumn("text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("_page")], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in schema.names[:-1]), texts], names=schema.names)

    return pages.mapInArrow(run, schema)
