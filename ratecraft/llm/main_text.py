"""The main text of web pages, found by the consensus of each host's pages.

Pages of a host share a template.  Every page names the container that holds most
of its running text, as a path of tags and classes without numbers; the path that
most pages of the host name is then read on all of them.  A page with little text of
its own so gets the article's place from its neighbours.
"""

from __future__ import annotations

from collections import defaultdict
import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratecraft.sources.storage import materialize

# Levels of a path, from the container up.
PATH_LEVELS = 8

# Comments, elements without readable text up to their end tag, tags, declarations.  No
# part looks past the next "<" before it is sure to match, so that broken pages take no longer.
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(?P<raw>iframe|math|noscript|script|select|style|svg|template|textarea|title)\b.*?(?:</(?P=raw)\b[^>]*>|\Z)"
    r"|(?P<end>/?)(?P<tag>[a-z][^\s/<>]*+)"
    r"(?:(?P<attributes>(?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+')*+)>|(?P<rest>[^>]*+)(?:>|\Z))"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

# Tags inside running text; any other tag starts a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base col embed frame hr input link meta param source track".split())
CONTAINERS = set("article body center div main section td".split())
# Open elements that end where the element named first starts.
IMPLIED_ENDS = {
    "body": {"head"}, "li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in classes, ids and roles, of what stands beside the article.
BESIDE_TAGS = set("aside button dialog footer form head menu nav".split())
BESIDE_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer masthead menu nav navbar navigation newsletter notice notices pager pagination popup promo related"
    " replies share sharing sidebar social sponsored subscribe toolbar".split()
)


class Element:
    """An element that holds blocks of text, with its generalised path."""

    __slots__ = ("tag", "parent", "path", "beside")

    def __init__(self, tag: str, attributes: str, parent: Element | None):
        names = {kind.lower(): a or b or c for kind, a, b, c in _NAMES.findall(attributes)}
        classes = sorted({re.sub(r"\d+", "", name) for name in names.get("class", "").split()})
        above = parent.path.split("/")[1 - PATH_LEVELS :] if parent else []
        self.tag, self.parent, self.path = tag, parent, "/".join([*above, ".".join([tag, *classes])])
        self.beside = bool(parent and parent.beside) or tag in BESIDE_TAGS
        if tag == "header":
            # The header of an article holds its headline; any other is the site's.
            self.beside |= not any(e.tag == "article" for e in self.ancestors())
        elif tag not in ("html", "body", "main"):
            self.beside |= any(map(names_side_matter, names.values()))

    def ancestors(self):
        element = self.parent
        while element:
            yield element
            element = element.parent


def names_side_matter(names: str) -> bool:
    """True if a class, id or role begins or ends with a word for menus, adverts and the like."""
    words = [re.split("[-_]+", name) for name in names.lower().split()]
    return any(w[0] not in ("has", "no", "with") and not BESIDE_WORDS.isdisjoint((w[0], w[-1])) for w in words)


def read_blocks(page: str) -> list[tuple[Element, str, int]]:
    """Blocks of text outside menus, adverts and the like: element, text and characters in links.

    Character references are left as they are.  End tags may be missing or wrong.
    """
    blocks, pieces, linked, in_link, at = [], [], 0, False, 0
    element = Element("", "", None)

    def close_block():
        nonlocal pieces, linked
        text = "".join(pieces)
        if not element.beside and text and not text.isspace():
            blocks.append((element, text, linked))
        pieces, linked = [], 0

    for found in _MARKUP.finditer(page):
        pieces.append(page[at : found.start()])
        linked += in_link * len(pieces[-1])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            in_link = not found["end"]
        elif tag == "br":
            pieces.append(" ")
        if not tag or tag in INLINE:
            continue
        close_block()
        in_link = False
        if found["end"]:
            ended = element if element.tag == tag else next((e for e in element.ancestors() if e.tag == tag), None)
            element = ended.parent if ended else element
        elif tag not in VOID:
            if element.tag == "p":
                element = element.parent
            while element.tag in IMPLIED_ENDS.get(tag, ()):
                element = element.parent
            element = Element(tag, found["attributes"] or found["rest"] or "", element)
    pieces.append(page[at:])
    close_block()
    return blocks


def best_path(page: str | None) -> str | None:
    """Path of the container with most running text; null if the page has no text.

    Text counts fully for the nearest container and for any article around it, and
    half as much for each further container.  Text in links counts against it.
    """
    scores = defaultdict(float)
    for element, text, linked in read_blocks(page or ""):
        worth, share = len(text) - 2 * linked, 1.0
        for holder in (element, *element.ancestors()):
            if holder.tag in CONTAINERS:
                scores[holder.path] += worth if holder.tag == "article" else worth * share
                share /= 2
    return max(scores, key=lambda path: (scores[path], path), default=None)


def text_at(page: str | None, path: str | None) -> str:
    """The text of all elements at ``path``, white space evened, blocks two line ends apart."""
    blocks = []
    for element, text, _ in read_blocks(page or ""):
        if path is None or any(e.path == path for e in (element, *element.ancestors())):
            text = " ".join(html.unescape(text).split())
            if text:
                blocks.append(text)
    return "\n\n".join(blocks)


def main_text(page: str | None, path: str | None) -> str:
    """The text at the host's ``path``, or at the page's own best path where that holds none."""
    return (text_at(page, path) if path else "") or text_at(page, best_path(page))


@F.pandas_udf(T.StringType())
def best_paths(pages: pd.Series) -> pd.Series:
    return pages.map(best_path)


@F.pandas_udf(T.StringType())
def main_texts(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series(map(main_text, pages, paths), dtype=object)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: page_id, url, text, n_chars.

    ``pages`` has page_id, url and html.  One row per row of ``pages``; a null or
    empty page has an empty text.  Each page of a host has one vote on the path of the
    host's articles, ties go to the greater path.  Pages without a host in their url,
    and pages that lack the chosen path, are read at their own best path.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("_host"))
    votes = (
        pages.where("_host IS NOT NULL")
        .select("_host", best_paths("html").alias("_path"))
        .where("_path IS NOT NULL")
        .groupBy("_host", "_path")
        .count()
    )
    chosen = materialize(votes.groupBy("_host").agg(F.max(F.struct("count", "_path"))["_path"].alias("_path")))
    read = pages.join(chosen, "_host", "left").select("page_id", "url", main_texts("html", "_path").alias("text"))
    return read.withColumn("n_chars", F.length("text").cast("long"))
