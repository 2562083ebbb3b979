"""Extract the main text of web pages by learning each host's page template (wrapper induction).

Every page of a host is aligned with the host's smallest page, which holds little but the template. Simple
tree matching pairs as many elements as possible without changing their order or nesting. An
element without a partner is placed by its label below its parent's partner. Where a place holds the
same text on all pages that have it, the text belongs to the template; what varies is content.

Some parts vary and are still no content. Elements for menus, headers, footers, sidebars, forms and
scripts are left out, and so are those whose class, id or role says that they hold adverts, notices or
comments. If a page marks its main part or its articles, only those count; otherwise texts made of links alone
are taken for menus.

Nulls and odd rows: a null or empty page has an empty text, and pages without a host are learnt
together. Copies of one article count once, so that they don't look like a template. Elements nested deeper
than ``DEEPEST`` count as neighbours. Pages are read whole, and repeated rows are kept. Other columns
are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import read, save
from encore.llm.url_filter import host_and_path

# Different articles that must share a text at one place before it counts as template.
LEAST_ARTICLES = 3
DEEPEST = 200
# Elements that stand within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base col embed hr link meta param source track".split())
LEFT_OUT = set("aside audio button canvas datalist dialog footer head iframe menu nav noscript object script select style svg template textarea title video".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split())
# Words in a class or an id that tell of something beside the article.
BESIDE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer gdpr header masthead menu modal "
    "nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion recommended related share sharing sidebar social sponsor sponsored subscribe teaser widget".split()
)
LAYOUT = {"has", "no", "with", "without"}
WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Elements that end where another of their kind starts.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
EXTRACTED = "page_id long, url string, text string"


class Element:
    """An element of a page, or a text in it: those have no children."""

    __slots__ = ("beside", "children", "label", "linked", "tag", "text")

    def __init__(self, tag: str, label: str, beside: bool = False) -> None:
        self.tag, self.label, self.beside = tag, label, beside
        self.children: list[Element] = []
        self.text, self.linked = "", False


class Reader(HTMLParser):
    """Builds the tree of a page's elements above the line, with each text's white space evened out."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.root = Element("html", "html")
        self.open, self.words, self.links, self.plain = [self.root], [], 0, False
        self.feed(html)
        self.close()
        self.end_text()

    def handle_data(self, data: str) -> None:
        self.words.append(data)
        if not self.links and not data.isspace():
            self.plain = True

    def end_text(self) -> None:
        if self.words:
            text = " ".join("".join(self.words).split())
            if text:
                leaf = Element("", "")
                leaf.text, leaf.linked = text, not self.plain
                self.open[-1].children.append(leaf)
            self.words, self.plain = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.words.append(" ")
            self.links += tag == "a"
            return
        self.end_text()
        while (last := self.open[-1].tag) in ENDED_BY and (ENDED_BY[last] is None or tag in ENDED_BY[last]):
            self.open.pop()
        if tag in EMPTY:
            return
        given = dict(attrs) if attrs else {}
        named = f"{given.get('class') or ''} {given.get('id') or ''}" if given else ""
        words = {x.lower() for x in WORD.findall(named)}
        inside = any(x.tag in ("article", "main") for x in self.open)
        role = given.get("role")
        out = tag in LEFT_OUT or role in ROLES or "hidden" in given or (tag == "header" and not inside)
        if tag in ("main", "h1") or role == "main":
            tag = tag if tag == "h1" else "main"
            for above in self.open:
                above.beside = False
        beside = tag == "form" or (tag not in ("html", "body", "main", "h1") and bool(words & BESIDE) and not words & LAYOUT)
        element = Element(tag, " ".join([tag, *sorted(words)]), beside)
        if not out:
            self.open[-1].children.append(element)
        if len(self.open) < DEEPEST:
            self.open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_text()
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return


def marked(element: Element, tag: str) -> list[Element]:
    """The outermost elements of a kind."""
    if element.tag == tag:
        return [element]
    return [found for child in element.children if not child.beside for found in marked(child, tag)]


def content(html: str | None) -> Element:
    """The part of a page that can hold its article."""
    root = Reader(html).root if html else Element("html", "html")
    chosen = marked(root, "main") or marked(root, "article")
    top = Element("", "content")
    top.children = chosen or [root]
    thin(top, bool(chosen))
    return top


def thin(element: Element, links_too: bool) -> None:
    """Take out what stands beside the article, and elements left without text."""
    kept = []
    for child in element.children:
        if child.beside:
            continue
        if child.children:
            thin(child, links_too)
        if child.children or (child.text and (links_too or not child.linked)):
            kept.append(child)
    element.children = kept


def matches(a: Element, b: Element, known: dict[tuple[int, int], int]) -> int:
    """How many elements of two trees can be paired in order; equal texts count twice."""
    if a.label != b.label:
        return 0
    if not a.children or not b.children:
        return 1 + (a.text == b.text)
    key = id(a), id(b)
    if key not in known:
        known[key] = 1 + table(a, b, known)[-1][-1]
    return known[key]


def table(a: Element, b: Element, known: dict[tuple[int, int], int]) -> list[list[int]]:
    """Best sums for each number of first children of both elements."""
    last = [0] * (len(b.children) + 1)
    rows = [last]
    for x in a.children:
        row = [0]
        for j, y in enumerate(b.children):
            row.append(max(row[j], last[j + 1], last[j] + matches(x, y, known)))
        rows.append(row)
        last = row
    return rows


def places(a: Element, b: Element | None, place: int, known: dict[tuple[int, int], int], numbers: dict[int, int]) -> Iterator[tuple[str, int]]:
    """Each text below ``a`` with its place in the template ``b``."""
    partner: dict[int, Element] = {}
    if b is not None and a.children and b.children:
        rows, i, j = table(a, b, known), len(a.children), len(b.children)
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                partner[i] = b.children[j]
    for i, child in enumerate(a.children):
        twin = partner.get(i)
        at = numbers[id(twin)] if twin is not None else hashed(f"{place} {child.label}")
        if child.children:
            yield from places(child, twin, at, known, numbers)
        else:
            yield child.text, at


def hashed(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


@lru_cache(maxsize=64)
def template(html: str) -> tuple[Element, dict[int, int]]:
    """A host's smallest page and the numbers of its elements."""
    top, numbers = content(html), {}
    waiting = [top]
    while waiting:
        element = waiting.pop()
        numbers[id(element)] = len(numbers)
        waiting += element.children
    return top, numbers


def placed(html: str | None, smallest: str) -> list[tuple[str, int]]:
    """The texts of a page in order, each with its place in the host's template."""
    top, numbers = template(smallest)
    return list(places(content(html), top, 0, {}, numbers))


def smallest_pages(pages: DataFrame) -> DataFrame:
    """``host`` and ``smallest``: one of each host's shortest pages."""
    full = pages.where(F.length("html") > 0).select("host", "html", F.length("html").alias("size"), F.xxhash64("html").alias("digest"))
    least = save(full.groupBy("host").agg(F.min(F.struct("size", "digest")).alias("least")).select("host", "least.*"), "least")
    return full.join(least, ["host", "size", "digest"], "left_semi").groupBy("host").agg(F.min("html").alias("smallest"))


def constant_places(pages: DataFrame) -> DataFrame:
    """``host`` and ``constant``: the places that hold one text on all of the host's pages."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [])
            for host, html, smallest in zip(*(batch[c].to_pylist() for c in ("host", "html", "smallest")), strict=True):
                found = placed(html, smallest)
                article = hashed(max((text for text, _ in found), key=len, default=""))
                for text, place in found:
                    for column, value in zip(out, (host, place, hashed(text), article), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(out, (pa.string(), *[pa.int64()] * 3), strict=True)], ["host", "place", "text", "article"]
            )

    found = pages.select("host", "html", "smallest").mapInArrow(texts, "host string, place long, text long, article long")
    one = (F.min("text") == F.max("text")) & (F.approx_count_distinct("article") >= LEAST_ARTICLES)
    return found.groupBy("host", "place").agg(one.alias("one")).where("one").groupBy("host").agg(F.sort_array(F.collect_list("place")).alias("constant"))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page, its blocks parted by an empty line."""
    known = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host_and_path(F.col("url").cast("string"))[0].alias("host")
    )
    smallest = save(smallest_pages(known), "smallest")
    constant = constant_places(known.where(F.length("html") > 0).join(smallest, "host"))
    templates = save(smallest.join(constant, "host", "left"), "templates")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for html, smallest, constant in zip(*(batch[c].to_pylist() for c in ("html", "smallest", "constant")), strict=True):
                fixed = set(constant or ())
                blocks = placed(html, smallest) if html else []
                found.append("\n\n".join([text for text, place in blocks if place not in fixed]))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string())], ["page_id", "url", "text"])

    return known.join(templates, "host", "left").select("page_id", "url", "html", "smallest", "constant").mapInArrow(texts, EXTRACTED)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))
