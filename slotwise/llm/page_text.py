"""The main text of web pages, by the template that pages of one host share.

A page is a run of tokens: its elements (by their path from the root) and its
blocks of text (by path and wording). A token's occurrence vector says how often it
stands in each page of the host. Tokens with equal vectors form an equivalence
class. One that stands on most pages and has several words or elements is a part of
the host's template: the frame, which is on every page once, notices that some pages
lack, or the fixed wordings of a record that repeats. Since a path begins with that
of the element around it, classes nest as the elements do.

What is left are the slots that the pages fill. The text of a page is that of the
template's articles (those that each page has once) whose slots hold text of the
page's own, with the wordings that stand between. Without an article, it is all that
fills a slot. Menus, footers, adverts, forms and comments, known by element, class
or role, are never part of it.

Pages with no, one and several articles are laid out differently, so each kind has its
own template. Pages that hold the same tokens count once, however many urls they have.

Vectors are compared by a 64-bit fingerprint that Spark combines map-side, so a host
with a third of all pages needs no more memory than any other, and the pages
themselves aren't shuffled by host unless the templates are too many to broadcast.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.url_rules import url_host
from slotwise.session import ensure_checkpoint_dir, ship_package

#: A comment or declaration, or a tag with its name and attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++)""", re.I)
#: Elements whose text runs up to their own end tag, whatever it holds.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stay within a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that never hold the main text.
ASIDE = set(
    "head script style title template noscript iframe object svg canvas form button select textarea nav aside footer "
    "menu dialog noembed noframes".split()
)
#: Whole names (class, id or role) of elements without main text, unless an article or main element stands in them.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice pagination popup promo related share sharing sidebar "
    "signup social sponsor sponsored subscribe widget "
    "ad-slot cookie-banner cookie-consent cookie-notice related-articles related-posts share-buttons social-share".split()
)
#: Elements whose names say nothing of the kind: they hold everything, or are named after their own wording.
NAMED_FREELY = set("html body main article h1 h2 h3 h4 h5 h6".split())
#: Elements that hold the article, the best last.
CONTENT = ["main", "article"]
#: An element that begins ends these, if one is open right above it.
ENDS_ITSELF = set("li td th tr dt dd option".split())
ROOT = 0
#: A class of fewer words and elements may have its vector by chance.
CLASS_SIZE = 3
#: Templates of up to so many characters are sent to every executor; beyond that, pages are shuffled by host.
BROADCAST_CHARACTERS = 32_000_000


class Place(NamedTuple):
    """An open element: its tag, its path, whether its tag leaves it out, the content elements around it, and
    whether each element around it that has a name of ASIDE_NAMES is left out.

    The last can change up to the end of the page, when an article turns up in such an element.
    """

    tag: str
    path: int
    unread: bool
    content: tuple[int, ...]
    named: tuple[list[bool], ...] = ()
    in_article: bool = False

    @property
    def aside(self) -> bool:
        return self.unread or any(left_out for (left_out,) in self.named)


def _hash(text: str, seed: int) -> int:
    from xxhash import xxh64_intdigest

    value = xxh64_intdigest(text.encode("utf-8", "replace"), seed)
    return value - (1 << 64) if value >> 63 else value


def blocks(html: str, opened: Counter | None = None) -> Iterator[tuple[str, Place]]:
    """Each block of text with its place, white space put right and character references decoded.

    Whether a place is left out is only certain after the last block.
    Counts elements by path in `opened`, with their rank in CONTENT (from 1; else 0).
    """
    stack = [Place("", ROOT, False, ())]
    parts: list[str] = []
    at = 0

    def block() -> Iterator[tuple[str, Place]]:
        if parts and (text := " ".join("".join(parts).split())):
            yield text, stack[-1]
        parts.clear()

    while True:
        found = MARKUP.search(html, at)
        if text := html[at : found.start() if found else len(html)]:
            parts.append(unescape(text))
        if not found:
            yield from block()
            return
        at = found.end()
        closing, tag, attributes = found.groups()
        if tag is None:
            continue
        tag = tag.lower()
        names = set()
        if not closing and attributes:
            names = {w for value in NAMES.findall(attributes) for w in value.strip("\"'").lower().split()}
        if tag in INLINE and not names & ASIDE_NAMES and stack[-1].tag not in INLINE:
            continue  # inline elements only count from one that is left out up to its end
        yield from block()
        if tag in VOID:
            continue
        if closing:
            if any(place.tag == tag for place in stack):
                while stack.pop().tag != tag:
                    pass
            continue
        if stack[-1].tag == "p" and tag not in INLINE or stack[-1].tag == tag and tag in ENDS_ITSELF:
            stack.pop()
        above = stack[-1]
        path = _hash(" ".join([tag, *sorted(names)]), above.path & 0xFFFFFFFFFFFFFFFF)
        unread = above.unread or tag in ASIDE or tag == "header" and not above.content
        named = above.named
        if tag in CONTENT and not unread and not above.in_article:
            for left_out in named:
                left_out[0] = False
        elif names & ASIDE_NAMES and tag not in NAMED_FREELY:
            named = (*named, [True])
        place = Place(tag, path, unread, above.content, named, above.in_article or tag == "article")
        rank = CONTENT.index(tag) + 1 if tag in CONTENT and not place.aside else 0
        if rank:
            place = place._replace(content=(*above.content, path))
        if opened is not None:
            opened[path, rank] += 1
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*+(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        stack.append(place)


class Token(NamedTuple):
    """A token of a page: how often it stands there, its rank in CONTENT (from 1; other elements 0, wordings -1), its size."""

    token: int
    times: int
    rank: int
    size: int


def _wording(text: str, place: Place) -> int:
    return _hash(text, place.path & 0xFFFFFFFFFFFFFFFF)


def page_tokens(html: str) -> tuple[int, list[Token]]:
    """The layout of a page (see `_layout`) and its tokens: the page itself, its elements, and wordings that aren't left out."""
    opened: Counter = Counter()
    found = list(blocks(html, opened))
    worded = Counter((_wording(text, place), text.count(" ") + 1) for text, place in found if not place.aside)
    tokens = [Token(ROOT, 1, 0, 1), *(Token(path, n, rank, 1) for (path, rank), n in opened.items())]
    return _layout(opened), tokens + [Token(token, n, -1, size) for (token, size), n in worded.items()]


def _layout(opened: Counter) -> int:
    """0, 1 or 2 for a page with no, one or several articles."""
    return min(sum(n for (_, rank), n in opened.items() if rank == len(CONTENT)), 2)


@lru_cache(maxsize=256)
def _template(written: str) -> tuple[dict[tuple[int, int], set[int]], dict[int, set[int]]]:
    """Content paths by (layout, rank) and wordings by layout, from "layout:rank:token" and so on."""
    content: dict[tuple[int, int], set[int]] = {}
    constant: dict[int, set[int]] = {}
    for part in written.split():
        layout, rank, token = map(int, part.split(":"))
        if rank > 0:
            content.setdefault((layout, rank), set()).add(token)
        else:
            constant.setdefault(layout, set()).add(token)
    return content, constant


def main_text(html: str, template: str = "") -> str:
    """The blocks of the article, one to a line, given the host's template as `host_templates` writes it.

    A page without the template's article is read by itself: by its own article
    or main element, or else all that isn't left out. A page that would have no
    wording of its own keeps them all.
    """
    opened: Counter = Counter()
    found = list(blocks(html, opened))
    kept = [(text, place) for text, place in found if not place.aside]
    content, constants = _template(template)
    layout = _layout(opened)
    constant = constants.get(layout, set())
    own = [(text, place) for text, place in kept if _wording(text, place) not in constant]
    for rank in range(len(CONTENT), 0, -1):
        filled = content.get((layout, rank), set()).intersection(path for _, place in own for path in place.content)
        if filled:
            return "\n".join(text for text, place in kept if not filled.isdisjoint(place.content))
    return "\n".join(text for text, _ in [x for x in kept if x[1].content] or own or kept)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template string) for hosts with a template; `pages` has host and html.

    A token belongs to it if more than half of the distinct pages of a layout have
    it. Wordings also need a class of CLASS_SIZE or more, and a second page to be compared with.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        names = ["host", "layout", "page", "token", "times", "rank", "size"]
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                rows = []
                for host, html in zip(some.column(0).to_pylist(), some.column(1)):
                    layout, found = page_tokens(html.as_py() or "")
                    if any(token.rank < 0 for token in found):  # pages without text say nothing of the template
                        page = _hash(repr(sorted(found)), layout)
                        rows += [(host, layout, page, *token) for token in found]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names)

    vectors = (
        pages.select("host", "html")
        .mapInArrow(tokens, "host string, layout int, page long, token long, times long, rank int, size long")
        .distinct()
        .groupBy("host", "layout", "token", "rank", "size")
        .agg(F.bit_xor(F.xxhash64("page", "times")).alias("vector"), F.count(F.lit(1)).alias("pages"), F.max("times").alias("most"))
        # Wordings of a single page, nearly all of them, go before anything is dealt out by host.
        .filter((F.col("pages") > 1) | (F.col("rank") > 0) | (F.col("token") == ROOT))
        .checkpoint()
    )
    whole = vectors.filter((F.col("token") == ROOT) & (F.col("rank") == 0)).select("host", "layout", F.col("pages").alias("all_pages"))
    common = vectors.join(whole, ["host", "layout"]).filter("2 * pages > all_pages")
    written = F.concat_ws(":", "layout", "rank", "token")
    classes = common.groupBy("host", "layout", "vector", "pages").agg(
        F.sum("size").alias("size"),
        F.collect_list(F.when((F.col("rank") > 0) & (F.col("most") == 1), written)).alias("content"),
        F.collect_list(F.when(F.col("rank") < 0, written)).alias("constant"),
    )
    fixed = F.when((F.col("pages") > 1) & (F.col("size") >= CLASS_SIZE), F.col("constant")).otherwise(F.array())
    parts = classes.select("host", F.array_join(F.concat("content", fixed), " ").alias("part")).filter("part != ''")
    return parts.groupBy("host").agg(F.array_join(F.collect_list("part"), " ").alias("template"))


def extract_text(df: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """`df` with column text: the main text of each page.

    A null or empty html gives an empty text. Pages whose url is null or has no
    host count as one host. Repeated pages are treated alike. A column of `df`
    named text is replaced.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ship_package(df.sparkSession)
    hosts = df.withColumn("_host", url_host(F.col(url)))
    templates = host_templates(hosts.select(F.col("_host").alias("host"), F.col(html).alias("html"))).checkpoint()

    @F.arrow_udf("string")
    def extract(htmls: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", template.as_py() or "") for page, template in zip(htmls, templates)], pa.string())

    templates = templates.select(F.col("host").alias("_of"), F.col("template").alias("_template"))
    characters = templates.agg(F.sum(F.length("_template") + 100)).first()[0] or 0
    if characters <= BROADCAST_CHARACTERS:
        templates = F.broadcast(templates)
    joined = hosts.join(templates, F.col("_host") == F.col("_of"), "left")
    return joined.withColumn("text", extract.asNondeterministic()(F.col(html), "_template")).drop("_host", "_of", "_template")
