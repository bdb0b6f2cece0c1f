"""The main text of web pages, found by how text is distributed over their lines.

Markup is stripped and every block of a page becomes a line. The lengths of a few lines in a row are
summed: where such a sum rises from nothing is a surge, where it falls back to nothing a dive, and the
text between them is kept if enough of it stands there. Two things weigh nothing in these sums: links
outside a marked article, and parts that the markup itself names as something else (menus, adverts, forms, reader comments
and the like). The latter also leave a gap as wide as the window, so that text on both sides is judged
apart, and are never kept.

Where a page marks its article, only that is looked at, and every surge in it counts. Otherwise a
stretch of text needs a fair share of the greatest sum on the page.

Pages are read as browsers do: a tag or comment that is never closed runs to the end, a part that is never
closed hides nothing. Null, empty and text-free pages have an empty text. Repeated rows are read alike.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines whose lengths are summed, and the share of the greatest sum that a stretch of text needs to be kept.
WINDOW, SHARE = 3, 0.3

# Always succeeds once begun, so no text is looked at twice.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|textarea|title|noscript|template|iframe|svg)\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)
    | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""", re.DOTALL | re.IGNORECASE | re.VERBOSE)
NAMING = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)|'([^']*+)|([^\s"'>]++))""", re.IGNORECASE)

INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small
    span strike strong sub sup time tt u var wbr""".split())
ARTICLE, HEADINGS = frozenset(["article", "main"]), frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
#: Parts that are not the article by their tag, and by a word in their class, id or role.
OTHER_TAGS = frozenset("head nav header footer aside form dialog menu select button datalist object".split())
OTHER_WORDS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter notice notices
    popup promo promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget widgets""".split())
#: An article of its own that belongs to another one.
OTHER_ARTICLES = frozenset("ad advert comment comments promo recommended related reply sponsored teaser".split())


def _words(attributes: str) -> set[str]:
    return {word for found in NAMING.findall(attributes) for word in re.split(r"[^a-z0-9]+", "".join(found).lower())} if "=" in attributes else set()


def parts(tags: list[tuple[str, bool, str]]) -> tuple[dict[int, int], dict[int, int]]:
    """Where articles and other parts begin and end, as places in `tags` (name, whether it ends a part, attributes).

    An article that is never closed ends with the page.
    """
    opened, closed = defaultdict(list), {}
    for at, (name, ends, _) in enumerate(tags):
        if not ends:
            opened[name].append(at)
        elif opened[name]:
            closed[opened[name].pop()] = at
    articles, others, until = {}, {}, -1
    holds = [at for at, (name, ends, attributes) in enumerate(tags) if name in ARTICLE and not ends and not _words(attributes) & OTHER_ARTICLES]
    following = iter([*holds, len(tags)])
    article = next(following)
    for at, (name, ends, attributes) in enumerate(tags):
        if at == article:
            articles[at] = closed.get(at, len(tags))
            until, article = max(until, articles[at]), next(following)
        elif ends or at not in closed or name in INLINE or name in ("html", "body") or article < closed[at]:
            continue  # what holds an article is not something else
        else:
            words = _words(attributes) & (OTHER_ARTICLES if name in ARTICLE else OTHER_WORDS) if name not in HEADINGS else set()
            if at < until:  # the heading of an article belongs to it
                words, name = words - {"header"}, "" if name == "header" else name
            if words or name in OTHER_TAGS:
                others[at] = closed[at]
    return articles, others


def lines(html: str) -> tuple[list[tuple[str, int]], bool]:
    """(text, weight) of every block of a page in order, and whether the page marks its article."""
    tags, pieces, at = [], [], 0
    for m in MARKUP.finditer(html):
        pieces.append(html[at:m.start()])
        tags.append((m["name"].lower() if m["name"] else "", bool(m["end"]), m["rest"] or ""))
        at = m.end()
    pieces.append(html[at:])
    articles, others = parts(tags)
    found, block, weight, linked = [], [], 0, 0
    article_until = other_until = -1

    def flush() -> None:
        nonlocal block, weight
        if text := " ".join(unescape("".join(block)).split()):
            found.append((text, weight))
        block, weight = [], 0

    for k, piece in enumerate(pieces):
        if k > other_until and (k <= article_until or not articles):
            block.append(piece)
            weight += 0 if linked and not articles else len(piece.strip())
        if k == len(tags):
            break
        name, ends, _ = tags[k]
        if name == "a":
            linked = not ends
        elif name == "br":
            block.append(" ")
        if name and name not in INLINE:
            flush()
            linked = False
        if k in articles:
            article_until = max(article_until, articles[k])
        if k in others and others[k] > other_until:
            other_until = others[k]
            found += [("", 0)] * WINDOW
    flush()
    return found, bool(articles)


def main_text(html: str | None) -> str:
    """The blocks of a page's main text, separated by empty lines."""
    found, marked = lines(html or "")
    sums = [sum(weight for _, weight in found[k : k + WINDOW]) for k in range(len(found))]
    least = 1 if marked else SHARE * max(sums, default=0)
    kept, k = [], 0
    while k < len(found):
        if not found[k][1]:  # no surge before text that weighs something
            k += 1
            continue
        dive = k
        while dive < len(found) and sums[dive]:
            dive += 1
        if max(sums[k:dive]) >= least:
            kept.append((k, dive))
        k = dive
    return "\n\n".join(text for surge, dive in kept for text, _ in found[surge:dive] if text)


def extracted(pages: DataFrame) -> DataFrame:
    """One row (page_id, url, text, n_chars) per page of `pages` (page_id, url, html)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
