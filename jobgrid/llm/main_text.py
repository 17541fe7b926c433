"""Main text of web pages, with each site's own templates removed.

Menus, headers, footers, sidebars, forms and scripts are known by their tags, and adverts, notices
and reader comments mostly by their class names. What a site repeats under other names shows only
across its pages: the subtree of every container element is hashed with its markup and text, and
subtrees that a host shows amid several different texts are deleted, however large the host is. Copies
of one article have the same text or next to none around it, so an article that was posted often is not
a template.

Pages are parsed twice, once for the counts and once for the text, so that counting shuffles only
hashes. Each page gets back just those of its own subtrees that recur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..tables import read_table
from .tables import written

# Tags whose content is never main text.
_DROPPED = set("head script style noscript template nav header footer aside button select textarea "
               "iframe object svg math canvas audio video menu dialog".split())
_COMMENT_WORDS = set("comment comments disqus".split())
# Class, id and role words of adverts, notices and navigation.
_DROPPED_WORDS = set("ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice "
                     "sidebar menu navbar nav navigation breadcrumb breadcrumbs footer "
                     "header share sharing social newsletter subscribe popup modal complementary".split())
# Words of names that tell a state, as in "no-sidebar" or "comment-open".
_STATES = set("no not has have with without is hide hidden show open closed enabled disabled".split())
_CONTAINERS = set("div section ul ol dl table figure details fieldset center".split())
_BLOCKS = _CONTAINERS | _DROPPED | set(
    "html body article main p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption blockquote pre hr "
    "address figcaption summary hgroup search legend option".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_WORD = re.compile(r"[a-z]+")


@lru_cache(10_000)
def _aside_words(names: str) -> frozenset[str]:
    """The words of _DROPPED_WORDS and _COMMENT_WORDS that a name starts or ends with, if it tells no state."""
    found = set()
    for words in map(_WORD.findall, names.split()):
        if words and _STATES.isdisjoint(words):
            found |= {words[0], words[-1]} & (_DROPPED_WORDS | _COMMENT_WORDS)
    return frozenset(found)


class _Element:
    __slots__ = ("tag", "dropped", "aside", "article", "main", "start", "texts", "hash", "core")

    def __init__(self, tag, dropped, aside, article, main, start, texts, label):
        self.tag, self.dropped, self.aside, self.article, self.main = tag, dropped, aside, article, main
        self.start, self.texts = start, texts
        self.hash = xxhash.xxh64(label)
        self.core = tag in ("article", "main")  # whether it is or holds such an element


class Page(HTMLParser):
    """The text pieces of a page and the container subtrees they lie in.

    Elements live on an explicit stack, so any nesting and any number of unclosed tags will do.
    pieces: (text, dropped, number of the outermost article or 0, in the main element), None between blocks.
    subtrees: (hash, first piece, end piece) of each container with text.
    asides: (first piece, end piece) of each form and each element that by its name is not main text.
    comments: the same for reader comments.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[tuple[str, bool, int, bool] | None] = []
        self.subtrees: list[tuple[int, int, int]] = []
        self.asides: list[tuple[int, int]] = []
        self.comments: list[tuple[int, int]] = []
        self._texts = 0  # pieces with visible text so far
        self._articles = 0
        self._stack = [_Element("", False, None, 0, False, 0, 0, b"")]
        self._open: Counter[str] = Counter()
        self.feed(html)
        self.close()
        while len(self._stack) > 1:
            self._pop()

    def _pop(self) -> None:
        done = self._stack.pop()
        self._open[done.tag] -= 1
        value = done.hash.intdigest()
        self._stack[-1].hash.update(value.to_bytes(8, "little"))
        if done.tag in _CONTAINERS and self._texts > done.texts:
            self.subtrees.append((value - (1 << 63), done.start, len(self.pieces)))
        self._stack[-1].core |= done.core
        if done.aside == "comments":
            self.comments.append((done.start, len(self.pieces)))
        elif done.aside and not done.core:  # what holds an article is a frame around it
            self.asides.append((done.start, len(self.pieces)))
        if done.tag in _BLOCKS:
            self.pieces.append(None)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.handle_data("\n")
        if tag in _VOID and tag != "hr":
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        # An article's own header holds its headline.
        in_article = self._stack[-1].article > 0
        dropped = tag in _DROPPED and not (tag == "header" and in_article)
        words = frozenset() if tag in ("html", "body") else _aside_words(names) - ({"header"} if in_article else set())
        aside = "comments" if words & _COMMENT_WORDS else "other" if words or tag == "form" else None
        if tag not in _BLOCKS and not dropped and not aside:
            return  # inline markup neither parts blocks nor needs closing
        if tag in _BLOCKS:
            self.pieces.append(None)
            if self._stack[-1].tag == "p" or self._stack[-1].tag == tag == "li":
                self._pop()
        if tag == "hr":
            return
        top = self._stack[-1]
        self._articles += tag == "article"
        article = top.article or (self._articles if tag == "article" else 0)
        main = top.main or tag == "main" or "main" in names.split()
        self._stack.append(_Element(tag, dropped or top.dropped, aside, article, main, len(self.pieces),
                                    self._texts, f"{tag} {names}".encode("utf-8", "replace")))
        self._open[tag] += 1

    def handle_endtag(self, tag):
        if self._open[tag]:
            while self._stack[-1].tag != tag:
                self._pop()
            self._pop()

    def handle_data(self, data):
        top = self._stack[-1]
        if data.strip():
            self._texts += 1
            top.hash.update(" ".join(data.split()).encode("utf-8", "replace"))
        self.pieces.append((data, top.dropped, top.article, top.main))

    def left(self, templates: set[int]) -> list[tuple[str, int, bool] | None]:
        """The pieces, with empty text where they are dropped or in one of the given subtrees.

        Reader comments go. So do forms and elements with the name of an aside, inner ones first, but
        for one that holds all text left by then: that is the page itself.
        """
        gone = bytearray(p is not None and p[1] for p in self.pieces)
        text = bytearray(p is not None and not p[1] and not p[0].isspace() for p in self.pieces)

        def drop(start: int, end: int) -> None:
            gone[start:end] = b"\1" * (end - start)
            text[start:end] = bytes(end - start)

        for value, start, end in self.subtrees:
            if value in templates:
                drop(start, end)
        for start, end in self.comments:
            drop(start, end)
        for start, end in self.asides:
            if text.find(1, 0, start) >= 0 or text.find(1, end) >= 0:
                drop(start, end)
        return [p and ("" if g else p[0], *p[2:]) for p, g in zip(self.pieces, gone)]

    def surroundings(self) -> Iterator[tuple[int, int | None]]:
        """(hash, hash of the page's text around it) of each subtree with text that its tags do not drop.

        The second is None where the text around is less than a quarter of the subtree's: a date or a
        counter beside copies of an article does not make them different pages.
        """
        texts = ["" if p is None else " ".join(p[0].split()) for p in self.left(set())]
        sizes = list(accumulate(map(len, texts), initial=0))
        hashes = list(accumulate((xxhash.xxh64_intdigest(t.encode("utf-8", "replace")) if t else 0 for t in texts), initial=0))
        # Asides count too: without the parts that recur, one may be all that is left.
        own = list(accumulate((0 if p is None or p[1] else len(p[0].strip()) for p in self.pieces), initial=0))
        for value, start, end in self.subtrees:
            if inside := own[end] - own[start]:
                around = (hashes[-1] - hashes[end] + hashes[start]) % (1 << 64) - (1 << 63)
                outside = sizes[-1] - sizes[end] + sizes[start]
                yield value, around if 4 * outside >= inside else None

    def text(self, templates: set[int]) -> str:
        """The blocks of the main part, without dropped elements and the given subtrees."""
        kept = self.left(templates)
        # The articles if one of them holds most of what is left, else the main element if it does, else all.
        total, in_main, articles = 0, 0, Counter()
        for piece in kept:
            if piece and piece[0]:
                size = len("".join(piece[0].split()))
                total += size
                in_main += size * piece[2]
                articles[piece[1]] += size
        del articles[0]
        part = 1 if 2 * max(articles.values(), default=0) > total else 2 if 2 * in_main > total else None
        blocks, now = [], []
        for piece in [*kept, None]:
            if piece is None:
                if block := " ".join("".join(now).split()):
                    blocks.append(block)
                now = []
            elif part is None or piece[part]:
                now.append(piece[0])
        return "\n".join(blocks)


@F.arrow_udf(T.ArrayType(T.StructType().add("subtree", "long").add("around", "long")))
def _subtrees(htmls: pa.Array) -> pa.Array:
    return pa.array([[{"subtree": s, "around": a} for s, a in set(Page(html or "").surroundings())]
                     for html in htmls.to_pylist()],
                    pa.list_(pa.struct([("subtree", pa.int64()), ("around", pa.int64())])))


@F.arrow_udf(T.StringType())
def _text(htmls: pa.Array, templates: pa.Array) -> pa.Array:
    return pa.array([Page(html or "").text(set(known or ())) for html, known in
                     zip(htmls.to_pylist(), templates.to_pylist())], pa.string())


def site_templates(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """(host, page, templates): which subtrees of each of `pages` (host, page, html) recur on its host.

    A subtree recurs when it stands amid at least `min_pages` different texts. `page` tells pages of a
    host apart; pages that share a value get each other's templates too, which changes nothing for them.
    """
    found = pages.select("host", "page", F.explode(_subtrees("html")).alias("s")).select("host", "page", "s.*")
    found = written(found, "subtrees")  # read twice, parsed once
    recurring = found.groupBy("host", "subtree").agg(F.count_distinct("around").alias("pages")).filter(
        F.col("pages") >= min_pages)
    return found.join(recurring, ["host", "subtree"], "left_semi").groupBy("host", "page").agg(
        F.collect_set("subtree").alias("templates"))


def with_main_text(pages: DataFrame) -> DataFrame:
    """`pages` (url, html, ...) with `text`, the main text, one line per block.

    White space within a block becomes one space. A null html gives an empty text; pages without
    a host in their url only lose what tags and class names tell.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    hosted = pages.withColumn("_host", F.coalesce(host, F.lit(""))).withColumn("_page", F.xxhash64("html"))
    slim = hosted.filter(F.col("_host") != "").select(F.col("_host").alias("host"), F.col("_page").alias("page"), "html")
    # Read back from files, Spark knows the size and broadcasts the table only when it is small.
    templates = written(site_templates(slim), "templates").toDF("_host", "_page", "_templates")
    return (hosted.join(templates, ["_host", "_page"], "left")
            .withColumn("text", _text("html", "_templates")).drop("_host", "_page", "_templates"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of `pages`: page_id, url, text and its length n_chars."""
    found = with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
