"""Main text of web pages with a style tree per site.

Pages of one host share their layout.  Their element trees are merged into one
site style tree: a node is a path of elements with their classes, and it knows in how
many distinct pages it occurs and how its contents are spread.  Contents that are the
same on page after page have low entropy and belong to the layout; contents that differ are
what the pages are about.  Of a list of links the form counts instead: a menu may name other
pages each time, but it has as many entries on every page.  Nodes that declare their purpose (a navigation bar, a
footer, a form, an advert) have no importance whatever they say, and being in an
article adds to it.  Branches of low importance are removed from each page, and so are
single lines that nearly all pages repeat in a branch that stays.

Only hashes of contents are shuffled, so a host with a third of all pages is
no larger than its layout.  Nodes on fewer than ``MIN_PAGES`` distinct pages are kept.
On sites without any other node, a page's articles are its text if they hold nearly all of it.

A null or empty page has an empty text.  Pages with a null url form one site.
Repeated pages get equal texts.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.words import text_slices
from carelens.sources import read_table, saved

MIN_PAGES = 5
MIN_IMPORTANCE = 0.3
ARTICLE_IMPORTANCE = 0.15  # added to what is in an article; too little to keep what all pages repeat
MAX_LINE_SHARE = 0.8  # of a node's pages; a line found on more is layout
TRUSTED_SHARE = 0.75  # of a page's text in articles, for sites with too few pages for a style tree

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others separate blocks.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are never part of an article's text.
ASIDE = frozenset(
    "head title nav footer aside button select textarea input script style noscript template iframe object svg canvas menu dialog".split()
)
#: Words of classes, ids and roles that declare the same.
ASIDE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar navigation breadcrumb
    breadcrumbs sidebar footer masthead contentinfo complementary search cookie cookies consent notice alert gdpr popup modal overlay newsletter
    subscribe signup login share sharing social related recommended comment comments reply replies disqus discussion widget toolbar pagination""".split()
)
#: Those for what readers and other pages say, which may come in articles of its own.
COMPANION_WORDS = frozenset("comment comments reply replies related recommended".split())
#: Words that make a class name tell of another element, as in ``has-sidebar``.
ABOUT_OTHERS = frozenset("no not has with without open closed enabled disabled".split())
#: Elements that hold a piece of text; in an article their class names do not matter.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
MENU_LINKS = 3  # from which on links form a list
ARTICLE = frozenset(["article", "main"])
#: Elements that hold the content of a page; whatever is around them is a wrapper.
CONTENT = ARTICLE | {"html", "body"}
#: Elements that leave a head open whose end tag is missing.
IN_HEAD = frozenset("base basefont bgsound link meta title style script noscript noframes template".split())


def _names(attributes: list) -> set[str]:
    """Words of an element's class, id and role that tell of the element itself."""
    found: set[str] = set()
    for name, value in attributes:
        if name in ("class", "id", "role") and value:
            parts = (set(one.replace("_", "-").split("-")) for one in value.lower().split())
            found.update(*(words for words in parts if not words & ABOUT_OTHERS))
    return found


def _is_aside(tag: str, attributes: list, inside: bool) -> bool:
    """Whether an element is an aside whatever it contains."""
    if tag in ASIDE or any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attributes):
        return True
    named = tag in ("html", "body", "main") or (inside and tag in PARAGRAPHS)
    return not named and bool(_names(attributes) & COMPANION_WORDS)


def _sounds_aside(tag: str, attributes: list, inside: bool) -> bool:
    """Whether an element's names call it an aside, which is wrong if it turns out to hold the page's content."""
    if tag in CONTENT or (inside and tag in PARAGRAPHS):
        return False
    return tag == "form" or bool(_names(attributes) & ASIDE_WORDS)


class _Blocks(HTMLParser):
    """Text blocks of a page in order: ``(path, inside an article, text)``, without declared asides."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, bool, int]] = []  # tag, path, in an aside, in an article, number
        self.outer: list[int] = [0]  # the element around each element; number 0 is the page
        self.sounds_aside: list[bool] = [False]
        self.linked: list[bool] = [False]
        self.found: list[tuple[str, bool, list[tuple[int, str]]]] = []
        self.text: list[tuple[int, str]] = []  # pieces of the current block with their elements

    def _top(self) -> tuple[str, str, bool, bool, int]:
        return self.open[-1] if self.open else ("", "", False, False, 0)

    def _end_block(self) -> None:
        if self.text:
            _, path, _, inside, _ = self._top()
            self.found.append((path, inside, self.text))
            self.text = []

    def _end_head(self) -> None:
        self._end_block()
        self._close("head")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or (self._top()[0] == "head" and tag not in IN_HEAD):
            self._end_head()
        if tag in VOID:
            if tag not in INLINE:
                self._end_block()
            return
        if tag not in INLINE:
            self._end_block()
            if tag == "p" and any(x[0] == "p" for x in self.open[-3:]):
                self._close("p")
        _, path, aside, inside, outer = self._top()
        if tag not in INLINE:
            names = next((v for k, v in attrs if k == "class" and v), "")
            path = f"{path}/{tag}.{names}" if names else f"{path}/{tag}"
        aside = aside or _is_aside(tag, attrs, inside)
        if tag in CONTENT and not aside:
            for x in self.open:
                self.sounds_aside[x[4]] = False
        aside = aside or (tag == "header" and not inside)
        self.open.append((tag, path, aside, inside or tag in ARTICLE, len(self.outer)))
        self.outer.append(outer)
        self.sounds_aside.append(_sounds_aside(tag, attrs, inside))
        self.linked.append(tag == "a" or self.linked[outer])

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _close(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if self._top()[0] == "head" and data.strip():
            self._end_head()
        _, _, aside, _, number = self._top()
        if not aside:
            self.text.append((number, data))

    def blocks(self) -> list[tuple[str, bool, str]]:
        self._end_block()
        aside = self.sounds_aside.copy()
        for i, outer in enumerate(self.outer):  # outer elements come first
            aside[i] = aside[i] or aside[outer]
        lines = []
        for path, inside, text in self.found:
            kept = [(i, data) for i, data in text if not aside[i]]
            line = " ".join("".join(data for _, data in kept).split())
            if line:
                links = all(self.linked[i] for i, data in kept if data.strip())
                lines.append((f"{path}/a" if links else path, inside, line))
        return lines


def page_blocks(html: str | None) -> list[tuple[str, bool, str]]:
    """The blocks of one page that do not declare themselves to be beside the point."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    return parser.blocks()


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return pages.select("page_id", "url", "html", host.alias("host"))


def _hash(*parts: str) -> int:
    return xxhash.xxh64_intdigest("\n".join(parts)) >> 1


def site_layouts(pages: DataFrame) -> DataFrame:
    """What the site style trees find unimportant: ``host`` and ``layout``, hashes of nodes and of lines in nodes.

    A site whose nodes are all important has an empty layout, one with too few pages to tell has no row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            rows = []
            for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
                content: dict[tuple[str, bool], list[str]] = {}
                blocks = page_blocks(html)
                page = _hash(*[line for _, _, line in blocks])
                for path, inside, line in blocks:
                    content.setdefault((path, inside), []).append(line)
                for (path, inside), lines in content.items():
                    node = _hash(path)
                    menu = path.endswith("/a") and len(lines) >= MENU_LINKS
                    rows.append((host, node, inside, True, _hash(str(len(lines)) if menu else "", *([] if menu else lines)), page))
                    rows += [(host, node, inside, False, _hash(path, line), page) for line in set(lines)]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = (pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "node", "inside", "whole", "content", "page"])

    # Copies of a page say nothing about the layout, so each distinct page counts once.
    schema = "host string, node long, inside boolean, whole boolean, content long, page long"
    found = _with_host(pages).select("host", "html").mapInArrow(run, schema).distinct()
    counts = saved(found.groupBy("host", "node", "inside", "whole", "content").agg(F.count(F.lit(1)).alias("n")), "layout-counts")
    n, pages_seen = F.col("n"), F.col("pages")
    raised = F.when(F.col("inside"), ARTICLE_IMPORTANCE).otherwise(0.0)
    nodes = (
        counts.where("whole").groupBy("host", "node", "inside")
        .agg(F.sum("n").alias("pages"), F.sum(n * F.log(n)).alias("agreeing"))
        .where(pages_seen >= MIN_PAGES)
    )
    # Entropy of the node's contents, 1 if no two pages agree.
    entropy = 1 - F.col("agreeing") / (pages_seen * F.log(pages_seen))
    lines = counts.where(~F.col("whole") & (n >= MIN_PAGES)).join(nodes.select("host", "node", "pages"), ["host", "node"])
    low_nodes = nodes.select("host", F.when(entropy + raised < MIN_IMPORTANCE, F.col("node")).alias("item"))
    low_lines = lines.where(n > MAX_LINE_SHARE * pages_seen).select("host", F.col("content").alias("item"))
    return low_nodes.union(low_lines).groupBy("host").agg(F.collect_list("item").alias("layout"))


def _trusted_article(blocks: list[tuple[str, bool, str]]) -> list[tuple[str, bool, str]]:
    """The blocks in articles if they are nearly the whole page, else all: teasers are articles too."""
    article = [x for x in blocks if x[1]]
    size, whole = (sum(len(line) for _, _, line in some) for some in (article, blocks))
    return article if size >= TRUSTED_SHARE * whole else blocks


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page."""
    joined = _with_host(pages).join(saved(site_layouts(pages), "site-layouts"), "host", "left").select("page_id", "url", "html", "layout")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html"):
            texts = []
            for html, items in zip(batch["html"].to_pylist(), batch["layout"].to_pylist()):
                blocks, layout = page_blocks(html), set(items or ())
                if items is None:
                    blocks = _trusted_article(blocks)
                elif layout:
                    blocks = [x for x in blocks if _hash(x[0]) not in layout and _hash(x[0], x[2]) not in layout]
                texts.append(" ".join(line for _, _, line in blocks))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
