"""Main text of web pages, without the template of their site."""

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.text import slices, utf8
from telemetra.sources.tables import read_table
from telemetra.sources.workspace import run_dir

#: Markup that holds no text for readers, with all up to its end tag. Where that
#: is missing, scripts and styles hide the rest of the page, others only their tag.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b[^>]*(?:/>|(?<!/)>.*?(?:</\1\s*>|\Z))"
    r"|<(noscript|template|svg|iframe|object|textarea|select|title)\b[^>]*(?:/>|(?<!/)>(?:.*?</\2\s*>)?)",
    re.DOTALL | re.IGNORECASE,
)
#: Links, whose texts differ from page to page in the same menu.
_LINK = re.compile(r"<a\b[^>]*>.*?</a\s*>", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"""<(/?)([A-Za-z][A-Za-z0-9-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""")
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stay inside a line of text; all others start a block.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that are never part of an article; a header may hold its title.
_ASIDE = {"nav", "footer", "aside", "form", "button", "menu", "dialog", "head"}
#: Elements that no class takes out of the text.
_TEXT = {"html", "body", "article", "main"}
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: A class counts as a whole, with or without these words for places and parts: not ``no-sidebar`` or ``comments-open``.
_WHOLE = r"(?:(?:site|page|main|top|bottom|left|right|global|primary|post|entry)[-_])?(?:%s)(?:[-_](?:area|bar|banner|block|box|buttons|container|form|items|links|list|menu|posts|section|wrapper))?"
#: Classes of what holds other people's texts or other articles.
_OTHERS = re.compile(
    _WHOLE % r"(?:(?:user|reader|visitor|blog|fb|facebook)[-_]?)?comments?(?:[-_]?(?:list|thread|feed))?|disqus(?:[-_]thread)?|replies|related"
)
#: Classes of what may stand inside an article without being part of it.
_NOTICE = re.compile(_WHOLE % r"ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|breadcrumbs?|share|social|newsletter|subscribe|widget")
#: Classes of what stands around an article.
_FRAME = re.compile(_WHOLE % r"banner|nav|navbar|navigation|menu|sidebar|header|footer")
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SPACE = re.compile(r"\s+")


class Element(NamedTuple):
    """An open block element: what it is, and where its markup and its text blocks start."""

    name: str
    number: int
    start: int
    first: int
    article: bool


class Block(NamedTuple):
    """A run of text between block tags, with the numbers of the elements that hold it."""

    text: str
    path: tuple[int, ...]
    article: bool


class Subtree(NamedTuple):
    """A closed element: a hash of its markup and text without links, and the blocks that it holds."""

    digest: int
    first: int
    last: int
    article: bool


@lru_cache(10_000)
def _meaning(names: str) -> tuple[bool, bool, bool]:
    """Whether one of the classes tells others' texts, a notice, or a frame of the article."""
    other, notice, frame = (any(map(kind.fullmatch, names.lower().split())) for kind in (_OTHERS, _NOTICE, _FRAME))
    return other, other or notice, frame


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def page_blocks(page: str, hashed: bool = True) -> tuple[list[Block], dict[int, tuple[int, int]]]:
    """The text blocks of a page in order, without menus, notices and the like;
    and for each element that may belong to the site's template, by its number
    on the page, a hash of its markup and text and one of the longest block
    outside it, which tells what page it stands on (none unless ``hashed``)."""
    page = _HIDDEN.sub(" ", page)
    blocks: list[Block] = []
    stack = [Element("", 0, 0, 0, False)]
    closed: dict[int, Subtree] = {}
    asides: set[int] = set()
    others: set[int] = set()
    holders: dict[str, list[tuple[int, ...]]] = {"article": [], "main": []}
    text: list[str] = []
    number = at = 0

    def flush() -> None:
        line = _SPACE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if line:
            blocks.append(Block(line, tuple(x.number for x in stack), stack[-1].article))

    def close(count: int, end: int) -> None:
        for _ in range(count):
            element = stack.pop()
            if hashed and element.name not in _TEXT and element.first < len(blocks):
                markup = _SPACE.sub(" ", _LINK.sub("<a>", page[element.start : end]))
                closed[element.number] = Subtree(_digest(markup), element.first, len(blocks), element.article)

    for tag in _TAG.finditer(page):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        other, notice, frame = _meaning("" if name in _TEXT or not tag[3] else " ".join(map("".join, _NAMES.findall(tag[3]))))
        if name in _INLINE and not notice and not (tag[1] and stack[-1].name == name):
            if name == "br":
                text.append(" ")
            continue
        flush()
        if tag[1]:
            close(next((i for i, x in enumerate(reversed(stack), 1) if x.name == name), 0), tag.end())
        elif name not in _VOID and not tag[3].endswith("/"):
            if stack[-1].name in _CLOSES.get(name, ()):
                close(1, tag.start())
            number += 1
            inside = stack[-1].article
            if name in holders and not any(x.name == name for x in stack):
                holders[name].append(tuple(x.number for x in stack))
            if notice or name in _ASIDE or not inside and (name == "header" or frame):
                asides.add(number)
            if other or name in ("aside", "nav", "footer"):
                others.add(number)
            stack.append(Element(name, number, tag.start(), len(blocks), inside or name in holders))
    text.append(page[at:])
    flush()
    close(len(stack) - 1, len(page))

    articles = holders["article"] or holders["main"]
    if not any(asides.isdisjoint(path) for path in articles):
        asides.difference_update(next((path for path in articles if others.isdisjoint(path)), ()))
    read = [asides.isdisjoint(block.path) for block in blocks]
    return [block for block, own in zip(blocks, read, strict=True) if own], _recurring(blocks, read, closed)


def _recurring(blocks: list[Block], read: list[bool], closed: dict[int, Subtree]) -> dict[int, tuple[int, int]]:
    """The elements that may be template, each with its hash and that of the
    longest block outside it. One that holds the article, most of its text or
    all text of the page is none."""
    sizes = {
        article: np.cumsum([0, *(len(block.text) * (own and block.article >= article) for block, own in zip(blocks, read, strict=True))])
        for article in (False, True)
    }
    inside = np.cumsum([0, *(block.article for block in blocks)])
    orders = {
        article: sorted((i for i, own in enumerate(read) if own and blocks[i].article >= article), key=lambda i: -len(blocks[i].text))
        for article in (False, True)
    }
    digests: dict[int, int] = {}
    found = {}
    for number, (digest, first, last, article) in closed.items():
        size = sizes[article]
        own = size[last] - size[first]
        if not own or (2 * own > size[-1] if article else inside[last] > inside[first]):
            continue
        longest = next((i for i in orders[article] if not first <= i < last), None)
        if longest is not None:
            if longest not in digests:
                digests[longest] = _digest(blocks[longest].text)
            found[number] = digest, digests[longest]
    return found


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        found = [list(set(page_blocks(page.decode())[1].values())) for page in utf8(batch.column("html"))]
        rows = pa.array(np.repeat(np.arange(len(found)), [len(own) for own in found]))
        subtrees, rests = (pa.array([pair[i] for own in found for pair in own], pa.int64()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([batch.column("host").take(rows), rests, subtrees], ["host", "rest", "subtree"])


def _article(page: str, template: set[int]) -> str:
    blocks, subtrees = page_blocks(page, hashed=bool(template))
    if any(block.article for block in blocks):
        blocks = [block for block in blocks if block.article]
    dropped = {number for number, (digest, _) in subtrees.items() if digest in template}
    return "\n".join(block.text for block in blocks if dropped.isdisjoint(block.path))


def extract_articles(pages: DataFrame, min_pages: int = 10, min_share: float = 0.3) -> DataFrame:
    """The main text of ``pages`` (url, html and any other columns).

    An element is part of its site's template if the same element, with equal
    markup and text but for its links, stands beside at least ``min_pages`` different texts on
    the host, and beside as many as ``min_share`` of its pages. The longest
    block outside the element tells the texts apart, so an article that many
    pages repeat keeps its paragraphs. Those elements go, inside the article
    too, but never one that holds the article or most of its text.

    Menus, headers, footers, side bars, notices, adverts, forms and comments
    go by their tags or classes, since many hosts have too few pages to count,
    unless the article stands in them. If a page has an ``article`` or
    ``main`` element, only that is read.

    Returns all columns and ``text`` (an input column of that name is
    replaced): the blocks in page order, one per line, with white space inside
    a block made one space. A null or empty page has an empty text. Pages
    without a host count as one host.

    Element hashes are counted per host with partial sums. The templates are
    written to the shared folder first: as Spark then knows how small they are,
    it can bring them to the pages and leave those where they lie.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.struct("*").alias("page"), host.alias("host"))
    markup = rows.select("host", F.col("page")["html"].alias("html"))
    counts = markup.mapInArrow(_subtrees, "host string, rest long, subtree long").groupBy("host", "subtree").agg(F.count_distinct("rest").alias("on"))
    sizes = markup.groupBy("host").agg(F.count_distinct(F.xxhash64("html")).alias("of"))
    templates = (
        counts.where(F.col("on") >= min_pages)
        .join(sizes, "host")
        .where(F.col("on") >= min_share * F.col("of"))
        .groupBy("host")
        .agg(F.collect_list("subtree").alias("template"))
    )
    folder = run_dir(pages.sparkSession, "templates")
    templates.write.parquet(folder)
    templates = pages.sparkSession.read.schema(templates.schema).parquet(folder)

    def articles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            templates = (set(own or ()) for own in batch.column("template").to_pylist())
            texts = map(_article, (page.decode() for page in utf8(batch.column("html"))), templates)
            yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(texts, pa.string())], ["page", "text"])

    joined = rows.join(templates, "host", "left").select("page", F.col("page")["html"].alias("html"), "template")
    kept = [F.col("page")[name].alias(name) for name in pages.columns if name.lower() != "text"]
    return joined.mapInArrow(articles, joined.select("page").schema.add("text", "string")).select(*kept, "text")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What does each web page say, apart from its site's furniture?"""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_articles(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
