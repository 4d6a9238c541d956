"""Extract the main text of web pages by comparing each with its neighbour on the same host."""

from __future__ import annotations

import html
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .url_rules import host_and_path

TAG = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?][^>]*>""", re.S)
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp", "noembed", "noframes"}
#: Parts of a page that are never its text.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "svg", "math", "object", "head"}
ASIDE_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*=\s*(?:"|'|)[^"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe"""
    r"""|comments?|disqus|replies|sidebar|menu|nav|navbar|navigation|breadcrumbs?|header|footer|masthead|share|social|related|widget|complementary|contentinfo|search)(?![a-z])""",
    re.I,
)
NAMED = {"div", "section", "ul", "ol", "p", "table", "span", "figure", "dl"}
MAIN = {"article", "main"}
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th",
    "thead", "tr", "ul",
}


def lines_of(page: str | None) -> list[tuple[str, bool]]:
    """The page's text lines, one for each block, and whether they stand in its article.

    Menus, headers, footers, forms, adverts, notices, comments and the like are left out, by
    their elements or names; one that is never closed ends where the article begins.
    """
    page, lines, words, at = page or "", [], [], 0
    in_main, skipped, depth = 0, "", 0

    def close() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            lines.append((text, in_main > 0))

    while tag := TAG.search(page, at):
        if not skipped:
            words.append(page[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        ending = bool(tag[1])
        if name in RAW and not ending:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif skipped and not (name in MAIN and not ending and not in_main):
            if name == skipped:
                depth += -1 if ending else 1
                skipped = skipped if depth else ""
        elif not ending and not tag[3].endswith("/") and (name in ASIDE or name in NAMED and ASIDE_NAMES.search(tag[3])):
            close()
            skipped, depth = name, 1
        elif name in BLOCKS:
            close()
            skipped = ""
            if name in MAIN:
                in_main = max(0, in_main + (-1 if ending else 1))
        elif name == "br":
            words.append(" ")
    if not skipped:
        words.append(page[at:])
    close()
    return lines


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence with ``b``."""
    places: dict[str, list[int]] = {}
    for j, line in enumerate(b):
        places.setdefault(line, []).append(j)
    ends, links = [], []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(lines: list[tuple[str, bool]], other: list[tuple[str, bool]]) -> str:
    """The page's lines without those that it shares with ``other``. Lines of an article are the
    page's own even if another page prints them too; next to an article other lines are not text."""
    shared = shared_lines([t for t, _ in lines], [t for t, main in other if not main])
    has_article = any(main for _, main in lines)
    return "\n".join(t for i, (t, main) in enumerate(lines) if main or not has_article and i not in shared)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page: its main text, blocks joined by line feeds.

    Pages are sorted by host and path over all partitions. Each is compared with the nearest one before
    or after it on its host that is not a copy of it, whichever url has more in common with its own (the
    first and last of a partition have one side only). A longest common subsequence aligns their lines, and shared
    lines go. Null pages have an empty text. Rows count one by one, also if a url is null or repeated.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), host.alias("host"), path.alias("path"), F.col("html").cast("string").alias("html"))
    parts = 4 * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "host", "path", "page_id").sortWithinPartitions("host", "path", "page_id", "url", "html")

    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for b in batches:
            for page, url, host, path, text in b[["page_id", "url", "host", "path", "html"]].itertuples(index=False):
                yield page, url, host, path, lines_of(text)

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        """Neighbouring copies in one: their host, their lines, and each one's id, url and path."""
        for (host, lines), copies in groupby(parsed(batches), key=lambda page: (page[2], page[4])):
            yield host, lines, [(page, url, path) for page, url, _, path, _ in copies]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before, run, out = None, None, []
        for after in chain(runs(batches), [None]):
            if run:
                near = [(x[1], x[2][end][2]) for x, end in ((before, -1), (after, 0)) if x and x[0] == run[0]]
                texts: dict[int | None, str] = {}
                for page, url, path in run[2]:
                    side = max(range(len(near)), key=lambda i: len(os.path.commonprefix([near[i][1], path])), default=None)
                    if side not in texts:
                        texts[side] = main_text(run[1], near[side][0] if near else [])
                    out.append((page, url, texts[side]))
                    if len(out) == 500:
                        yield pd.DataFrame(out, columns=["page_id", "url", "text"])
                        out = []
            before, run = run, after
        yield pd.DataFrame(out, columns=["page_id", "url", "text"])

    return rows.mapInPandas(extract, "page_id long, url string, text string")

