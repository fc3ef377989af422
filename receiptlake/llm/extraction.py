"""Main text of web pages, freed of what their sites repeat.

A page's elements are hashed bottom-up, so that equal subtrees have equal
hashes wherever they stand.  Spark counts for every site on how many of its
pages a subtree recurs; those on many pages are the site's template, and are
deleted from each page before its text is read.  Pages are told apart by their
titles, so one article published under many addresses is no template.

Sentences recur too (quotations, standing phrases), so elements that only hold
text are never judged by themselves, only containers and elements with a class,
id or role.  Sites with too few pages to count are served by a list of element
names and class words that stand for menus, notices, comments and the like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from receiptlake.llm.storage import stored

#: A subtree is template if so many differently titled pages of a site have it, and so large a share of them.
LEAST_PAGES = 5
LEAST_SHARE = 0.01

#: Elements nested deeper count as text of the one around them, as in browsers.
DEEPEST = 512

# Attributes hold no "<" outside quotes here, so a tag that never ends costs no search through the rest of the page.
_ATTRIBUTES = r"""(?:[^<>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|iframe|noscript|template|svg)\b{_ATTRIBUTES}>(.*?)(?:</\1[^>]*>|\Z)"
    rf"|<(/?)([a-z][^\s/<>]*)({_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start and end separate blocks of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that separate words within a block.
_GAPS = frozenset("br td th option".split())
#: An open element of the first kind ends where one of the second kind starts, unless one of the third is between.
_ENDS = {
    **{tag: (("p",), ("button", "td", "th", "table")) for tag in _BLOCKS - {"li", "dd", "dt", "tr", "tbody", "thead", "tfoot", "caption"}},
    "li": (("li",), ("ul", "ol", "menu")), "dd": (("dd", "dt"), ("dl",)), "dt": (("dd", "dt"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("table", "tr")), "th": (("td", "th"), ("table", "tr")), "option": (("option",), ("select",)),
}
#: Elements that hold text rather than a part of the page.
_TEXTUAL = frozenset(
    "a abbr b blockquote br caption cite code dd del dfn dt em font h1 h2 h3 h4 h5 h6 i img ins kbd li mark p pre q s small span strong "
    "sub sup td th time tr tt u var".split()
)
_FRAMES = frozenset("html body article main head".split())

#: Elements that never belong to an article.
FURNITURE = frozenset("nav footer aside form button select dialog menu head".split())
#: Words in a class, id or role that say the same.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice overlay popup promo related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe".split()
)
#: The same, but only outside of articles, whose own headings often stand in such elements.
HEADER_WORDS = frozenset("header masthead topbar".split())


class Page:
    """A page's elements in order of their starts, with the pieces of text between tags.

    Elements are never nested in the objects; each knows its parent's number.
    """

    def __init__(self, html: str):
        self.title = ""
        self.parents, self.tags, self.named = [-1], [""], [""]
        self.digests: list[int] = [0]  # of elements that could be template; 0: none
        self.pieces: list[tuple[int, int, str]] = []  # (element, block, text)
        self.blocks = 0
        self._open = [0]
        self._parts: list[list[bytes]] = [[]]
        self._holds = [False]  # whether an article or main part lies within
        self._read(html)

    def _read(self, html: str) -> None:
        at = 0
        for token in _TOKEN.finditer(html):
            if token.start() > at:
                self._text(html[at : token.start()])
            at = token.end()
            raw, content, closing, tag, attributes = token.groups()
            if tag:
                self._tag(tag.lower(), closing, attributes)
            elif raw and not self.title and raw.lower() == "title":
                self.title = " ".join(unescape(content).split())
        if at < len(html):
            self._text(html[at:])
        while len(self._open) > 1:
            self._close()

    def _text(self, text: str) -> None:
        if "&" in text:
            text = unescape(text)
        self.pieces.append((self._open[-1], self.blocks, text))
        if plain := text.strip():
            self._parts[-1].append(plain.encode())

    def _tag(self, tag: str, closing: str, attributes: str) -> None:
        if tag in _GAPS:
            self.pieces.append((self._open[-1], self.blocks, " "))
        elif tag in _BLOCKS:
            self.blocks += 1
        if closing:
            for depth in range(len(self._open) - 1, 0, -1):
                if self.tags[self._open[depth]] == tag:
                    while len(self._open) > depth:
                        self._close()
                    break
            return
        if tag in _ENDS:
            ended, barriers = _ENDS[tag]
            for depth in range(len(self._open) - 1, 0, -1):
                other = self.tags[self._open[depth]]
                if other in ended:
                    while len(self._open) > depth:
                        self._close()
                    break
                if other in barriers:
                    break
        if tag in _VOID or len(self._open) > DEEPEST:
            return
        if tag in ("article", "main"):
            for k in range(len(self._holds)):
                self._holds[k] = True
        self.parents.append(self._open[-1])
        self.tags.append(tag)
        self.named.append(" ".join("".join(x) for x in _NAMED.findall(attributes)) if "=" in attributes else "")
        self.digests.append(0)
        self._open.append(len(self.tags) - 1)
        self._parts.append([])
        self._holds.append(False)

    def _close(self) -> None:
        element, parts, holds = self._open.pop(), self._parts.pop(), self._holds.pop()
        if not parts:
            return
        tag = self.tags[element]
        digest = xxhash.xxh64_intdigest(b"\0".join([tag.encode(), *parts])) - (1 << 63)
        self._parts[-1].append(digest.to_bytes(8, "little", signed=True))
        if not holds and tag not in _FRAMES and (self.named[element] or tag not in _TEXTUAL):
            self.digests[element] = digest

    def _is_furniture(self, element: int, within: bool) -> bool:
        """Whether an element's name, class, id or role says that it is no part of the text; ``within`` an article or not."""
        tag = self.tags[element]
        if tag in FURNITURE:
            # A form right in the body may wrap the whole page.
            return tag != "form" or within or self.tags[self.parents[element]] != "body"
        if tag == "header" and not within:
            return True
        if self.named[element] and tag not in ("html", "body", "main"):
            words = {w.lower() for w in _WORD.findall(self.named[element])}
            return not words.isdisjoint(FURNITURE_WORDS) or not within and not words.isdisjoint(HEADER_WORDS)
        return False

    def text(self, template: set[int]) -> str:
        """The article's blocks joined by empty lines: all articles of the page, else its main part, else the whole page."""
        tags, parents = self.tags, self.parents
        frames = [k for k, tag in enumerate(tags) if tag == "article" and not self._is_furniture(k, True)] or [k for k, tag in enumerate(tags) if tag == "main"]
        around = {0}  # what an article stands in is not judged
        for k in frames:
            while (k := parents[k]) not in around:
                around.add(k)
        within, kept = [not frames] * len(tags), [True] * len(tags)
        for k in frames:
            within[k] = True
        for k in range(1, len(tags)):
            within[k] = within[k] or within[parents[k]]
            kept[k] = kept[parents[k]] and (k in around or self.digests[k] not in template and not self._is_furniture(k, bool(frames) and within[k]))
        blocks: dict[int, list[str]] = {}
        for element, block, piece in self.pieces:
            if within[element] and kept[element]:
                blocks.setdefault(block, []).append(piece)
        joined = (" ".join("".join(b).split()) for b in blocks.values())
        return "\n\n".join(b for b in joined if b)


def site_templates(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """(site, template) for ``pages`` (site, html): hashes of the subtrees that recur on many pages of a site.

    A site's list is bounded by the elements of a page over ``least_share``,
    however many pages there are.  Pages without a site are not counted.
    """

    def subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site, html in zip(batch["site"], batch["html"], strict=True):
                page = Page(html)
                title = xxhash.xxh64_intdigest(page.title.encode()) - (1 << 63)
                rows += [(site, digest, title) for digest in {0, *page.digests}]  # 0 counts the pages themselves
            yield pd.DataFrame(rows, columns=["site", "subtree", "title"])

    found = pages.where("site is not null and html is not null").select("site", "html")
    seen = found.mapInPandas(subtrees, "site string, subtree long, title long").distinct()
    counts = stored(seen.groupBy("site", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages))
    sizes = counts.where("subtree = 0").select("site", F.col("n").alias("pages"))
    often = counts.where("subtree <> 0").join(sizes, "site").where(F.col("n") >= least_share * F.col("pages"))
    return often.groupBy("site").agg(F.collect_list("subtree").alias("template"))


@F.pandas_udf(StringType())
def main_text(html: pd.Series, template: pd.Series) -> pd.Series:
    """The text of a page's article without the subtrees in ``template``."""
    return pd.Series([Page(h).text(set(t.tolist())) for h, t in zip(html, template, strict=True)], dtype=object)


def extract_text(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``text`` of the article on every one of ``pages`` (page_id, url, html), with page_id and url.

    White space within a block of text becomes one space and blocks are joined
    by an empty line; nothing of the article is cut.  A null or empty page gives
    an empty text.  Rows stay as they are, repeated ones too; a page without a
    usable url counts for no site.
    """
    site = F.nullif(F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    sited = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), site.alias("site"))
    # Written first, so that Spark knows the size and broadcasts the templates only if they are few.
    templates = stored(site_templates(sited, least_pages, least_share))
    none = F.array().cast("array<bigint>")
    return sited.join(templates, "site", "left").select("page_id", "url", main_text("html", F.coalesce("template", none)).alias("text"))
