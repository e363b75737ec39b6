"""Main text of web pages, without what the template of their host repeats.

A page is a stream of text blocks, each at a place in the tree of elements.
Neighbours at one place form a group: the items of a menu, or the paragraphs of
a story. A text belongs to the host's template if it stands at its place on
most of the pages that have this place; these counts come from all pages. A
group goes if all its texts are of the template, so a story that ends like the
others keeps its end. Marks that the page's author left, such as ``nav`` or a
class ``sidebar``, decide as well. A class, id or role counts by its whole name:
``related-posts`` stands beside the article, ``related-work`` may be part of it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger._workers import ship_by_value
from keyledger.llm.tables import saved

ship_by_value(__name__)

LEAST_PAGES = 3           # different pages that must share a text of the template
BROADCAST_ROWS = 500_000  # lookup rows sent to all executors; more are joined by key

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|select|svg|title)(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>", re.S | re.I)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements without content, elements that flow within a line of text, and elements that hold no article text.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup svg time tt u var wbr".split())
OUTSIDE = frozenset("head nav header footer aside form button dialog menu iframe".split())
TITLES = frozenset("p h1 h2 h3 h4 h5 h6".split())  # their ids are targets of links and say nothing of their kind
# A class, id or role marks a part beside the article if its name has one of the
# first words and otherwise only words of the second list, or numbers.
ASIDE = frozenset("ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation "
                  "menu breadcrumb breadcrumbs header masthead footer sidebar side widget related recommended notice notices cookie cookies "
                  "consent alert popup modal newsletter subscribe signup login share sharing social comment comments reply replies "
                  "respond discussion disqus pagination pager toolbar search".split())
PLAIN = frozenset("area articles bar block body bottom box button buttons column container content count dialog form global group icons "
                  "inner item items left links list main media message outer overlay page panel posts primary reader readers right row "
                  "secondary section site slot stories thread top unit user users widgets wrap wrapper".split())
HEADS = frozenset("header masthead banner".split())  # within an article these hold its title

SPACE = " \t\n\v\f\r"


def _names(attributes: str) -> list[tuple[str, frozenset[str]]]:
    """(attribute, words of the name) for each name in class, id and role."""
    return [(kind.lower(), frozenset(re.findall("[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())))
            for kind, a, b, c in NAMES.findall(attributes) for name in (a or b or c).split()]


def _beside(tag: str, names: list[tuple[str, frozenset[str]]], main: bool) -> bool:
    """Whether a name marks the element as standing beside the article."""
    aside = ASIDE - HEADS if main else ASIDE
    return any(words & aside and words <= ASIDE | PLAIN for kind, words in names if not (kind == "id" and tag in TITLES))


def blocks(page: str) -> Iterator[tuple[str, bool, bool, str]]:
    """(place, beside, main, text) of each block in page order; beside: marked as not of the article.

    ``place`` is the chain of open elements, apart from inline ones.
    """
    open_tags: list[tuple[str, str, bool, bool]] = []  # tag, place, beside, main
    count = Counter()  # open elements of each tag
    text, at = [], 0

    def state() -> tuple[str, bool, bool]:
        return open_tags[-1][1:] if open_tags else ("", False, False)

    def close(depth: int) -> None:
        count.subtract(x[0] for x in open_tags[depth:])
        del open_tags[depth:]

    for m in TOKEN.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag, names = m[3].lower(), _names(m[4])
        place, beside, main = state()
        marked = _beside(tag, names, main)
        if tag in INLINE and not marked and not count[tag]:
            continue
        if text:
            yield place, beside, main, "".join(text)
            text = []
        if m[2]:
            if count[tag]:
                close(next(i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag))
        elif tag not in EMPTY and not m[4].endswith("/"):
            if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_tags and open_tags[-1][0] == tag:
                close(len(open_tags) - 1)  # these end where the next one begins
                place, beside, main = state()
            # The header of an article holds its title; any other is the site's.
            beside = beside or marked and tag not in ("body", "html", "article", "main") or tag in OUTSIDE and not (tag == "header" and main)
            words = sorted(frozenset().union(*(words for _, words in names)))
            open_tags.append((tag, f"{place}/{tag}" + "".join("." + x for x in words), beside, main or tag in ("article", "main")))
            count[tag] += 1
    if at < len(page):
        text.append(page[at:])
    if text:
        yield *state(), "".join(text)


def _clean(text: str) -> str:
    return " ".join(re.split(f"[{SPACE}]+", html.unescape(text).strip(SPACE)))


def _parts(page: str) -> tuple[str, list[tuple[str, list[str]]]]:
    """The text within ``article`` or ``main``, and the groups (place, texts) outside; both without marked parts."""
    found = [(place, main, _clean(text)) for place, beside, main, text in blocks(page) if not beside]
    found = [x for x in found if x[2]]
    outside = groupby((x for x in found if not x[1]), key=lambda x: x[0])
    return " ".join(text for _, main, text in found if main), [(place, [x[2] for x in group]) for place, group in outside]


def main_text(page: str) -> str:
    """Article text of one page by its own marks: its ``article`` or ``main`` if it has one, else all that is not beside it."""
    inside, outside = _parts(page)
    return inside or " ".join(text for _, texts in outside for text in texts)


GROUPS = pa.list_(pa.struct([("place", pa.string()), ("texts", pa.list_(pa.string()))]))


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_parts(page or "") for page in batch.column("html").to_pylist()]
        groups = [[{"place": place, "texts": texts} for place, texts in outside] for _, outside in parts]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array([x for x, _ in parts], pa.string()), pa.array(groups, GROUPS)],
                              ["page_id", "url", "inside", "groups"])


def _lookup(df: DataFrame) -> DataFrame:
    """``df``, computed once, and sent to all executors if its rows are few enough."""
    df = df.checkpoint()
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def template_texts(texts: DataFrame) -> DataFrame:
    """(place, text) of the template, from ``texts(place, text, page)``: on three pages or more, and on half of those with the place."""
    shared = texts.select("place", "text", "page").distinct().groupBy("place", "text").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    pages = texts.select("place", "page").distinct().groupBy("place").agg(F.count("*").alias("pages"))
    return pages.join(_lookup(shared), "place").where("2 * n >= pages").select("place", "text")


def extract_articles(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every page, from its whole html.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by one space in page order. Null and empty
    pages have an empty text. Pages without a host have no template. Repeated
    rows each get their row. Other columns are not read.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kinds = pages.select("page_id", "url", F.lit("").alias("inside"), F.expr("cast(null as array<struct<place: string, texts: array<string>>>)").alias("groups"))
    parsed = saved(pages.mapInArrow(_parsed, kinds.schema).withColumn("row", F.monotonically_increasing_id()), "page-parts")

    host = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    # Pages that read the same count as one.
    groups = parsed.where(host != "").select("row", "inside", host.alias("host"), F.xxhash64("inside", "groups").alias("page"), F.posexplode("groups").alias("group", "g"))
    texts = groups.select("row", "inside", "page", "group", F.xxhash64("host", "g.place").alias("place"), F.size("g.texts").alias("size"), F.explode("g.texts").alias("text")) \
        .withColumn("text", F.xxhash64("text"))
    known = texts.where("inside = ''").join(_lookup(template_texts(texts)), ["place", "text"])
    gone = known.groupBy("row", "group", "size").agg(F.count("*").alias("n")).where("n = size").groupBy("row").agg(F.collect_list("group").alias("gone"))
    left = F.filter("groups", lambda _, i: ~F.coalesce(F.array_contains("gone", i), F.lit(False)))
    outside = F.array_join(F.flatten(F.transform(left, lambda g: g.texts)), " ")
    text = F.when(F.col("inside") != "", F.col("inside")).otherwise(outside)
    return parsed.join(_lookup(gone), "row", "left").select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
