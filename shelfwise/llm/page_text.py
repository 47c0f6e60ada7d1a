"""The main text of web pages, without what a site repeats on its pages.

Pages are read twice.  The first pass hashes each element with all it holds;
Spark counts on how many different pages of a host a hash occurs.  The second pass
leaves out elements that recur, and elements that their name marks as navigation,
advertising and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>", re.S)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_RAW = {t: re.compile(rf"</{t}\b[^>]*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNWANTED_TAGS = frozenset("head nav footer aside form menu dialog button select".split())
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement sponsored promo".split())
#: What an article may hold that is not its text.
FOREIGN_NAMES = ADVERT_NAMES | frozenset("nav navigation menu sidebar footer cookie cookies notice comment comments".split())
UNWANTED_NAMES = FOREIGN_NAMES | frozenset(
    "breadcrumb breadcrumbs header banner consent popup modal newsletter subscribe share social related contentinfo complementary search".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT = frozenset(("article", "main"))
WHOLE = frozenset(("html", "body"))
# An element that a start tag of the same group ends if it is still open.
_ENDS = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class _Element:
    """An open element; ``inside`` main content, or one that ``holds`` it; ``nested`` in an article."""

    __slots__ = ("tag", "parts", "first_block", "unwanted", "inside", "nested", "holds")

    def __init__(self, tag: str, first_block: int, unwanted: bool, inside: bool, nested: bool):
        self.tag, self.first_block, self.unwanted, self.inside, self.nested = tag, first_block, unwanted, inside, nested
        self.parts, self.holds = [], tag in CONTENT


def _named(attributes: str, unwanted: frozenset[str]) -> bool:
    """Whether a whole class, id or role is made of ``unwanted`` words: ``cookie-banner`` is, ``no-sidebar`` is not."""
    names = (w for n in _NAMED.finditer(attributes) for w in (n[1] or n[2] or n[3] or "").lower().split())
    return any(all(w in unwanted for w in re.split("[_-]+", name)) for name in names)


def read_page(page: str, recurring: frozenset[int] | set[int] = frozenset()) -> tuple[list[str], list[int]]:
    """The text blocks of a page, and the hashes of its elements outside the main content.

    Blocks in unwanted elements and in those of ``recurring`` are left out.  What
    lies in an ``article`` or ``main`` element is the page's own, however
    often it occurs, and so is an element that holds one.  An element of
    ``recurring`` with most of the page's text is the page's own as well, and so is
    such a form.  Names do not make an element unwanted that is or holds main
    content, except within an article, where further articles are comments.  Headings stay whatever
    their names, and within an article only names of what is foreign to it count.  Of
    elements within a line, such as links, those named as adverts are left out.
    """
    blocks: list[str] = []
    hashes: list[int] = []
    again: list[tuple[int, int]] = []  # the blocks of recurring elements, inner ones first
    forms: list[tuple[int, int]] = []
    words: list[str] = []
    stack = [_Element("", 0, False, False, False)]
    still_open: Counter[str] = Counter()  # by tag
    advert, depth_in_advert, advert_level = "", 0, 0  # the tag of an advert within a line, and the block that holds it

    def end_block() -> None:
        if words:
            text = " ".join(html.unescape("".join(words)).split())
            words.clear()
            if text:
                stack[-1].parts.append(text)
                blocks.append(text)

    def close() -> None:
        end_block()
        e = stack.pop()
        still_open[e.tag] -= 1
        own = xxhash.xxh3_64_intdigest("\0".join((e.tag, *e.parts)).encode("utf-8", "replace")) - (1 << 63)
        stack[-1].parts.append(f"\1{own}")
        stack[-1].holds |= e.holds
        template = not (e.inside or e.holds)
        if template and e.parts:
            hashes.append(own)
        unwanted = e.unwanted and (e.nested or not e.holds)
        if unwanted and e.tag != "form":
            del blocks[e.first_block:]
            for places in (again, forms):
                while places and places[-1][1] > e.first_block:
                    places.pop()
        elif len(blocks) > e.first_block:
            if template and own in recurring:
                again.append((e.first_block, len(blocks)))
            if unwanted:
                forms.append((e.first_block, len(blocks)))

    at = 0
    while m := _TAG.search(page, at):
        if advert and len(stack) < advert_level:
            advert = ""
        if m.start() > at and not advert:
            words.append(page[at:m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW and not m[1]:
            end = _RAW[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag in VOID:
            if tag == "hr":
                end_block()
            words.append(" ")
        elif tag in INLINE:
            if tag == advert:
                depth_in_advert += -1 if m[1] else 1
                advert = advert if depth_in_advert else ""
            elif m[3] and not m[1] and not advert and _named(m[3], ADVERT_NAMES):
                advert, depth_in_advert, advert_level = tag, 1, len(stack)
        elif m[1]:
            if still_open[tag]:
                while stack[-1].tag != tag:
                    close()
                close()
            else:
                end_block()
        else:
            end_block()
            if stack[-1].tag in _ENDS.get(tag, ()):
                close()
            up = stack[-1]
            named = tag not in WHOLE and tag not in HEADINGS and _named(m[3], FOREIGN_NAMES if up.inside else UNWANTED_NAMES)
            unwanted = tag in UNWANTED_TAGS or tag == "header" and not up.inside or named
            still_open[tag] += 1
            stack.append(_Element(tag, len(blocks), unwanted, up.inside or tag in CONTENT, up.nested or up.tag == "article"))
    if not advert or len(stack) < advert_level:
        words.append(page[at:])
    while len(stack) > 1:
        close()
    end_block()
    sizes = [0, *accumulate(map(len, blocks))]
    most = lambda a, b: 2 * (sizes[b] - sizes[a]) > sizes[-1]
    main = next((x for x in reversed(again) if most(*x)), (0, 0))
    cut = [x for x in again if not (main[0] <= x[0] and x[1] <= main[1])] + [x for x in forms if not most(*x)]
    left = len(blocks)
    for a, b in sorted(cut, key=lambda x: (-x[1], x[0])):
        if b <= left:
            del blocks[a:b]
            left = a
    return blocks, hashes


def host_of(url: str) -> Column:
    """The lower-case host of a url column; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def _hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        read = [read_page(x.as_py() or "") for x in b["html"]]
        body = [xxhash.xxh3_64_intdigest("\n".join(blocks).encode("utf-8", "replace")) - (1 << 63) for blocks, _ in read]
        found = [list(set(hashes)) for _, hashes in read]
        yield pa.RecordBatch.from_arrays([b["page_id"], b["host"], pa.array(body, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                                         ["page_id", "host", "body", "hashes"])


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = ["\n".join(read_page(x.as_py() or "", set(r.as_py() or ()))[0]) for x, r in zip(b["html"], b["recurring"])]
        yield pa.RecordBatch.from_arrays([b["page_id"], b["url"], pa.array(found, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.25) -> DataFrame:
    """``page_id, url, text`` of each page; the text is empty if nothing is left.

    An element recurs if at least ``least_pages`` different pages of the host have it,
    and ``least_share`` of all its different pages.  Pages with the same text, such as
    print views, count as one.  Pages without an id keep such elements; a null
    page has no text.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    read = (pages.where("page_id is not null").select("page_id", host_of("url").alias("host"), "html")
            .mapInArrow(_hashes, "page_id long, host string, body long, hashes array<bigint>")).checkpoint()
    found = read.select("page_id", "host", "body", F.explode("hashes").alias("hash"))
    often = found.groupBy("host", "hash").agg(F.count_distinct("body").alias("n")).where(F.col("n") >= least_pages)
    # Stored first, so that Spark can split the elements and pages of a very large host over tasks.
    hosts = read.groupBy("host").agg(F.count_distinct("body").alias("of")).where(F.col("of") >= least_pages).checkpoint()
    recurring = often.join(hosts, "host").where(F.col("n") >= least_share * F.col("of")).select("host", "hash").checkpoint()
    of_page = (found.select("page_id", "host", "hash").join(recurring, ["host", "hash"], "left_semi")
               .groupBy("page_id").agg(F.collect_set("hash").alias("recurring")))
    return pages.join(of_page, "page_id", "left").select("page_id", "url", "html", "recurring").mapInArrow(
        _texts, "page_id long, url string, text string")
