"""The main text of web pages, without what their site repeats on every page.

Menus, footers, notices and adverts come from a site's templates, so the same
element subtree stands on many of its pages. Each page is parsed once into
blocks of text and hashed subtrees. Spark counts on how many pages of a host
each subtree occurs, and those that recur are deleted. Elements that are no
part of an article by their meaning (``nav``, ``class="comments"``) go as well,
so pages of small sites come out clean too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from html import unescape
from itertools import accumulate
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from churnmart.llm.frames import read_table, spread_lookup
from churnmart.session import materialize

#: A subtree belongs to the template if it stands on at least this many pages of a host that differ in their text.
TEMPLATE_PAGES = 5

#: A comment, an end tag, a start tag with its attributes, or another declaration. Each also ends with the page.
MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|/([a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)"""
    r"""|([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)|[!?/][^>]*(?:>|\Z))""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))|(?<!\S)(hidden)(?!\S)""", re.S)

#: Elements whose content is no markup and no text of the page.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes", "noscript"}
#: Elements within a line of text; all others start a new block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "nobr", "output", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var"}
#: Elements without content, and those that stand for white space in a line.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
SPACE = {"br", "td", "th"}
#: Elements that close an open paragraph don't nest in it.
ITEMS, LISTS = {"li", "dt", "dd", "option"}, {"ul", "ol", "dl", "select", "menu"}

#: Elements and roles that are never part of the main text.
OTHER_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "template", "svg", "object", "canvas",
              "audio", "video", "head"}
OTHER_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alertdialog", "form"}
#: Words in a class or id that say the same.
OTHER_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "overlay", "pager", "pagination", "popup", "promo", "related", "replies", "share",
               "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
#: Classes and ids of a page's head, unless they stand in an article.
HEADERS = {"header", "site-header", "page-header", "topbar", "top-bar"}


@dataclass
class Page:
    """Blocks of text in page order, whether each may be main text, and the subtrees that a template can hold."""
    blocks: list[str] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)
    #: Hash, first block and last block + 1 of each subtree.
    subtrees: list[tuple[bytes, int, int]] = field(default_factory=list)


class _Element:
    __slots__ = ("tag", "first", "parts", "size", "linked", "item", "article", "other", "holds")

    def __init__(self, tag: str, first: int, parent: _Element | None) -> None:
        self.tag, self.first, self.parts, self.size, self.linked = tag, first, [tag.encode()], 0, 0
        self.article = tag == "article" or parent is not None and parent.article
        self.item, self.other, self.holds = -1, False, tag in ("h1", "article", "main")


def _is_other(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's name or attributes say that it is no main text."""
    if tag in OTHER_TAGS or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main") or not attributes or attributes.isspace():
        return False
    for name, double, single, bare, hidden in ATTRIBUTE.findall(attributes):
        value, name = (double or single or bare).lower(), name.lower()
        if hidden or name == "role" and value.strip() in OTHER_ROLES or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and "display:none" in re.sub(r"\s", "", value):
            return True
        if name in ("class", "id") and (not OTHER_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", value))
                                        or not in_article and not HEADERS.isdisjoint(value.split())):
            return True
    return False


def _covered(size: int, ranges: list[tuple[int, int]]) -> list[bool]:
    """For each of ``size`` places, whether some range holds it."""
    steps = [0] * (size + 1)
    for first, last in ranges:
        steps[first] += 1
        steps[last] -= 1
    return [depth > 0 for depth in accumulate(steps[:size])]


def parse_page(html: str) -> Page:
    """Split a page into blocks and subtrees, in time that grows with its length alone.

    End tags may be missing. In an article, only subtrees that are mostly
    links can belong to a template, so passages that several articles quote
    stay.
    """
    page, line, stack, opened = Page(), [], [_Element("", 0, None)], {}
    others, articles, mains, link, at = [], [], [], False, 0

    def end_block() -> None:
        if line:
            text = " ".join("".join(line).split())
            line.clear()
            if text:
                page.blocks.append(text)

    def close(depth: int) -> None:
        """Close all elements from ``depth`` on."""
        end_block()
        while len(stack) > depth:
            element, last = stack.pop(), len(page.blocks)
            opened[element.tag] -= 1
            parent, digest = stack[-1], blake2b(b"\0".join(element.parts), digest_size=8).digest()
            parent.parts.append(digest)
            parent.size, parent.linked, parent.holds = parent.size + element.size, parent.linked + element.linked, parent.holds or element.holds
            if last > element.first:
                span = (element.first, last)
                if not element.article or 2 * element.linked > element.size:
                    page.subtrees.append((digest, *span))
                if element.other:
                    others.append((*span, element.holds))
                if element.tag == "article" and not parent.article:
                    articles.append(span)
                elif element.tag == "main":
                    mains.append(span)

    def add_text(text: str) -> None:
        if "&" in text:
            text = unescape(text)
        line.append(text)
        if bare := text.strip():
            element = stack[-1]
            element.parts.append(bare.encode("utf-8", "replace"))
            element.size += len(bare)
            element.linked += len(bare) if link else 0

    while at < len(html):
        found = MARKUP.search(html, at)
        if not found:
            add_text(html[at:])
            break
        if found.start() > at:
            add_text(html[at:found.start()])
        at, end_tag, tag = found.end(), found[1], found[2]
        if end_tag:
            end_tag = end_tag.lower()
            if end_tag in INLINE:
                link = link and end_tag != "a"
            elif opened.get(end_tag):
                depth = len(stack) - 1
                while stack[depth].tag != end_tag:
                    depth -= 1
                close(depth)
        elif tag:
            tag = tag.lower()
            if tag in SPACE:
                line.append(" ")
            if tag in RAW:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)
            elif tag in INLINE:
                link = link or tag == "a"
            elif tag == "hr":
                end_block()
            elif tag not in EMPTY and tag not in SPACE:
                link = False
                if opened.get("p"):
                    depth = len(stack) - 1
                    while stack[depth].tag != "p":
                        depth -= 1
                    close(depth)
                if tag in ITEMS and stack[-1].item >= 0:
                    close(stack[-1].item)
                end_block()
                parent = stack[-1]
                element = _Element(tag, len(page.blocks), parent)
                element.other = _is_other(tag, found[3], parent.article)
                element.item = len(stack) if tag in ITEMS else -1 if tag in LISTS else parent.item
                stack.append(element)
                opened[tag] = opened.get(tag, 0) + 1
    close(1)

    # An element that is named like a frame but holds the heading and most of the text is the page itself.
    sizes = [0, *accumulate(len(block) for block in page.blocks)]
    frame = [(a, b) for a, b, holds in others if not holds or 2 * (sizes[b] - sizes[a]) <= sizes[-1]]
    rest = [not other for other in _covered(len(page.blocks), frame)]
    page.main = rest
    for spans in (articles, mains):
        inside = [a and b for a, b in zip(rest, _covered(len(page.blocks), spans))]
        if any(inside):
            page.main = inside
            break
    return page


def page_host(url: str | None) -> str:
    """The host of a page's address in lower case, empty if there is none."""
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def _number(*parts: bytes) -> int:
    return int.from_bytes(blake2b(b"\0".join(parts), digest_size=8).digest(), "little", signed=True)


def page_subtrees(pages: DataFrame) -> DataFrame:
    """``pages`` (row, url, html) to row, ``subtrees`` and ``content``.

    A subtree's ``key`` names its hash and the host. ``content`` stands for the
    page's own text: the hash of the longest block that may be main text.
    """
    subtree = pa.struct([("key", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            subtrees, content = [], []
            for url, html in zip(batch.column("url").to_pylist(), batch.column("html")):
                page, host = parse_page(html.as_py() or ""), page_host(url).encode("utf-8", "replace")
                own = max((b for b, good in zip(page.blocks, page.main) if good), key=len, default="")
                subtrees.append([(_number(host, d), first, last) for d, first, last in page.subtrees] if host else [])
                content.append(_number(own.encode("utf-8", "replace")))
            yield pa.record_batch([batch.column("row"), pa.array(subtrees, pa.list_(subtree)), pa.array(content, pa.int64())],
                                  ["row", "subtrees", "content"])

    return pages.select("row", "url", "html").mapInArrow(
        parsed, "row binary, subtrees array<struct<key: long, first: int, last: int>>, content long")


def page_blocks(pages: DataFrame) -> DataFrame:
    """``pages`` (row, page_id, url, html) with the page's blocks in place of html; null for those that aren't main text."""
    names = ["row", "page_id", "url"]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (parse_page(html.as_py() or "") for html in batch.column("html"))
            blocks = [[b if good else None for b, good in zip(page.blocks, page.main)] for page in found]
            yield pa.record_batch([*(batch.column(name) for name in names), pa.array(blocks, pa.list_(pa.string()))], [*names, "blocks"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select(*names, "html").mapInArrow(parsed, f"row binary, page_id {kind}, url string, blocks array<string>")


def template_subtrees(uses: DataFrame, least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Keys of ``uses`` (key, content) that occur with at least ``least_pages`` different contents, and how often."""
    return uses.groupBy("key", "content").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n").alias("uses")).where(F.col("pages") >= least_pages)


def extract_text(pages: DataFrame, least_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """The main text of each row of ``pages`` (page_id, url, html), its blocks joined by line ends.

    Returns page_id, url, text, n_blocks (all blocks of the page) and
    n_template (those deleted because the site repeats them). Copies of one
    article on many pages of a host are no template: pages count by their
    longest block. A null or empty page has an empty text, and so has one
    without main text. Repeated rows are returned as often as they occur; a
    page without a host is cleaned by the meaning of its elements alone.
    """
    # Pages are parsed twice, so that their texts are shuffled once and never stored in between.
    row = F.unhex(F.md5(F.to_json(F.struct("page_id", "url", "html")).cast("binary")))
    rows = pages.select(row.alias("row"), "page_id", "url", "html")
    subtrees = materialize(page_subtrees(rows), "subtrees")
    uses = subtrees.select("row", "content", F.inline("subtrees"))
    templates = materialize(template_subtrees(uses, least_pages).select("key", "uses", F.lit(True).alias("recurs")), "templates")
    total = subtrees.agg(F.sum(F.size("subtrees"))).first()[0] or 0
    found = spread_lookup(uses.select("key", "row", "first", "last"), templates, "key", "uses", total).where("recurs")
    deleted = found.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("deleted"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, template, pages_blocks = [], [], batch.column("blocks").to_pylist()
            for blocks, spans in zip(pages_blocks, batch.column("deleted").to_pylist()):
                gone = _covered(len(blocks), [(span["first"], span["last"]) for span in spans or ()])
                texts.append("\n".join(block for block, bad in zip(blocks, gone) if block is not None and not bad))
                template.append(sum(gone))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array([len(blocks) for blocks in pages_blocks], pa.int32()), pa.array(template, pa.int32())],
                                  ["page_id", "url", "text", "n_blocks", "n_template"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return page_blocks(rows).join(deleted, "row", "left").select("page_id", "url", "blocks", "deleted").mapInArrow(
        joined, f"page_id {kind}, url string, text string, n_blocks int, n_template int")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each row of ``pages`` and its length in code points."""
    texts = extract_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_blocks", "n_template")
