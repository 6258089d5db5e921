"""Main text of web pages, without what their site repeats on page after page.

Every element is hashed with all that it holds. Spark counts on how many pages of a host each hash occurs. What
recurs on many of them belongs to the site's template and goes, unless it is inside the article: a sentence that
articles share is still text. Elements whose tag or class says that they aren't content, such as ``nav``, ``footer``
or ``class="ad"``, go on every page, since a menu may differ from page to page.

The article is every ``article`` or ``main`` element, or one with such a role, that is in no other; without one it is
the whole body. Inside it, a class counts only if its whole name says so, such as ``comments-area``, since ``entry-header``
or ``social-history`` may well hold text. So does the id of a container. An ``article`` with such a name, often a
reader's comment, is none.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrowtext import few_rows
from tallyspark.llm.tables import written
from tallyspark.sources.tables import read_table

#: An element is part of a template if it is on at least this many pages of a host, and on this share of them.
PAGES, SHARE = 5, 0.1

#: A quote begins a value only after ``=``. Nothing is tried twice, so the time grows with the length of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup.
_RAW = frozenset("script style textarea title noscript template iframe".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_NO_CONTENT = frozenset("head nav footer aside form script style textarea noscript template iframe button select svg menu dialog".split())
_NO_CONTENT_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer "
    "header menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsor sponsored subscribe".split()
)
#: Words that go with one of those in a name without changing what it says, as in ``comments-area``.
_CONTAINER_WORDS = frozenset("area bar block body box container content form inner item items level list outer panel section thread widget widgets wrap wrapper".split())
#: Inside an article, a header holds its heading.
_NO_CONTENT_IN_MAIN = _NO_CONTENT_WORDS - {"header"}
#: Elements whose id may name what they hold. The ids of headings and paragraphs are made from their text.
_NAMED_BY_ID = frozenset("div section ul ol dl table".split())
_MAIN_ROLES = frozenset(["main", "article"])
#: A start tag of these ends an open element of the tags after it.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_BLOCKS_THAT_END_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class Element:
    """An element with its parts in order: texts and further elements."""

    __slots__ = ("dropped", "main", "parts", "tag")

    def __init__(self, tag: str, attributes: str = "", inside_main: bool = False):
        found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)} if attributes else {}
        self.tag = tag
        self.parts: list[str | Element] = []
        main = tag in _MAIN_ROLES or found.get("role") in _MAIN_ROLES
        if inside_main or main:
            names = found.get("class", "").split() + ([found.get("id", "")] if tag in _NAMED_BY_ID else [])
            named = tag != "main" and any(_names_no_content(name) for name in names)
        else:
            named = bool(found) and not _NO_CONTENT_WORDS.isdisjoint(re.split(r"[\s_-]+", f"{found.get('class', '')} {found.get('id', '')}"))
        self.main = main and not named
        self.dropped = (
            named
            or tag in _NO_CONTENT
            or (tag == "header" and not inside_main)
            or "hidden" in found
            or found.get("aria-hidden") == "true"
        )


def _names_no_content(name: str) -> bool:
    """Whether a whole name says that an element inside an article is no part of it."""
    found = set(re.split(r"[_-]+", name))
    return not found.isdisjoint(_NO_CONTENT_IN_MAIN) and found <= _NO_CONTENT_IN_MAIN | _CONTAINER_WORDS


def parse(page: str) -> Element:
    """The tree of a page. Tags that were left open or closed wrongly are put right as far as text needs it."""
    root = Element("body")
    open_elements, at, mains = [root], 0, 0
    open_tags: Counter[str] = Counter()  # to look for an open element only if there is one

    def close(depth: int) -> int:
        closed = open_elements[depth:]
        del open_elements[depth:]
        open_tags.subtract(e.tag for e in closed)
        return sum(e.main for e in closed)

    while at < len(page):
        token = _TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text:
            open_elements[-1].parts.append(html.unescape(text))
        if not token:
            break
        at = token.end()
        if not token[2] or not token[4]:  # no element, or a tag that the page's end cuts off
            continue
        tag = token[2].lower()
        if token[1]:
            # Close the innermost open element of this name; an end tag of none is ignored.
            if open_tags[tag] > 0:
                mains -= close(next(d for d in range(len(open_elements) - 1, 0, -1) if open_elements[d].tag == tag))
            continue
        ended = {"p"} if tag in _BLOCKS_THAT_END_P else _ENDS.get(tag, ())
        for depth in range(len(open_elements) - 1 if any(open_tags[t] > 0 for t in ended) else 0, 0, -1):
            if open_elements[depth].tag in ended:
                mains -= close(depth)
                break
            if open_elements[depth].tag not in _INLINE:
                break
        element = Element(tag, token[3], mains > 0)
        open_elements[-1].parts.append(element)
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            element.dropped, at = True, end.end() if end else len(page)
        elif tag not in _VOID and not token[3].endswith("/"):
            open_elements.append(element)
            open_tags[tag] += 1
            mains += element.main
    return root


def subtree_hashes(root: Element) -> dict[int, int]:
    """A hash of each element that may be content and lies outside the article, by the element's identity."""
    hashes: dict[int, int] = {}
    todo: list[tuple[Element, bool]] = [(root, False)]
    own: dict[int, int] = {}
    while todo:
        element, seen = todo.pop()
        if not seen:
            todo.append((element, True))
            todo += [(p, False) for p in element.parts if isinstance(p, Element) and not p.dropped and not p.main]
            continue
        digest = xxhash.xxh64(element.tag.encode())
        for part in element.parts:
            digest.update(" ".join(part.split()).encode() if isinstance(part, str) else own.get(id(part), 0).to_bytes(8, "little"))
        own[id(element)] = digest.intdigest()
        if element is not root and element.parts and element.tag not in _INLINE:
            hashes[id(element)] = own[id(element)]
    return hashes


def _main_elements(root: Element) -> list[Element]:
    """The articles of a page in order, without those inside another."""
    found, todo = [], [root]
    while todo:
        element = todo.pop()
        if element.main:
            found.append(element)
        else:
            todo += [p for p in reversed(element.parts) if isinstance(p, Element) and not p.dropped]
    return found


def main_text(root: Element, template: frozenset[int] = frozenset()) -> str:
    """Text of the articles: their blocks in order, joined by one space, each with single spaces."""
    mains = _main_elements(root)
    hashes = subtree_hashes(root) if template and not mains else {}
    pieces: list[str] = []
    todo: list[str | Element] = [*reversed(mains)] or [root]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.dropped and hashes.get(id(part)) not in template:
            gap = [] if part.tag in _INLINE else [" "]
            todo += [*gap, *reversed(part.parts), *gap]
    return " ".join("".join(pieces).split())


def _signed(h: int) -> int:
    return h - (1 << 64) if h >> 63 else h


def _page_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in few_rows(batches):
        hosts, hashes = [], []
        for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            found = {_signed(h) for h in subtree_hashes(parse(page or "")).values()}
            hosts += [host] * len(found)
            hashes += found
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(hashes, pa.int64())], names=["host", "subtree"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Pages count whole. Null or empty HTML, or a page without content, gives an empty text. Pages without a host in
    their ``url`` count as one host. Rows keep their id, null or repeated; a repeated row counts as another page of its
    host. Other columns are ignored. An empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"), host.alias("host"))
    sizes = pages.groupBy("host").agg(F.count("*").alias("pages"))
    counted = pages.select("host", "html").mapInArrow(_page_subtrees, "host string, subtree long").groupBy("host", "subtree").agg(F.count("*").alias("n"))
    recurring = counted.where(F.col("n") >= PAGES).join(sizes, "host").where(F.col("n") >= SHARE * F.col("pages"))
    # A page has few elements, so few can be on a tenth of a host's pages: a host's list is short.
    templates = written(recurring.groupBy("host").agg(F.collect_list("subtree").alias("template")), "html_text")

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = []
            for page, template in zip(batch["html"].to_pylist(), batch["template"].to_pylist()):
                found.append(main_text(parse(page or ""), frozenset(h % (1 << 64) for h in template or ())))
            columns = [batch["page_id"], batch["url"], pa.array(found, pa.string()), pa.array(np.array([len(t) for t in found], np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.join(templates, "host", "left").mapInArrow(texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_text(read_table(spark, data_dir, "pages"))
