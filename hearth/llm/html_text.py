"""Main text of web pages: what remains when the site's template is taken away.

Pages of one host share menus, banners and notices. Each page is parsed once into elements, each
element's subtree is hashed, and Spark counts on how many different pages of a host a subtree
stands. Subtrees that recur are template and are deleted. Inside a page's article only boxes
that stand on a fair share of the host's pages and hold little of the article count as template:
many pages may quote the same passage or carry the same article. Parts that HTML names as no
content, such as menus, forms and comments, go wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.llm.storage import settle
from hearth.sources.tables import read_table

#: A subtree on this many different pages of a host is template outside articles.
TEMPLATE_PAGES = 10
#: So is one on this many pages if they are one in ``SHARE`` of the host's; inside articles, too.
LEAST_PAGES = 3
SHARE = 4
#: Elements inside an article that may be template, unless they hold a third of its text.
BOXES = frozenset("div section table ul".split())
#: Each host's rows are dealt to this many groups where templates meet pages.
SALTS = 16

# Comments and declarations; elements whose content is no markup; tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]).*?"
    r"(?:</(?P=raw)(?=[\s/>])[^>]*(?:>|\Z)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)"
    r"(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|</?[a-z!?][^>]*(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements within a line of text; others begin and end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd
label mark meter nobr output picture progress q rp rt ruby s samp small source span strike strong
sub sup time tt u var wbr""".split())
# Elements without content.
VOID = frozenset("area base basefont bgsound col embed frame hr input link meta param track".split())
# Elements that hold no main text, wherever they stand.
NO_TEXT = frozenset("""aside button canvas datalist dialog footer form head menu nav noscript object
select svg template""".split())
# Words of class, id and role names that mark what is no main text.
NO_TEXT_NAMES = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb
breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies disqus
dropdown footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices
notification pagination pager popup promo promoted promotion related replies reply respond search
share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget
widgets""".split())
# Words that such names may have besides; with any other word a name says what the text is about.
PLAIN_NAMES = frozenset("""area article bar block body bottom box button buttons col column container
content desktop entry full group has header icons inner item items js layout left link links list
main media message mobile module outer page panel post posts primary right row secondary section
site slot small sticky stories top ui unit user wide wrap wrapper""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words of names that mark what readers or other pages add; never the main text of a page.
ADDED_NAMES = frozenset("""comment commentlist comments disqus related replies reply respond""".split())
# The elements that end when a sibling of the same kind begins.
CLOSED_BY = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass(slots=True)
class Element:
    """An element that holds blocks of text."""

    tag: str
    names: frozenset[str]
    parent: int
    content: list[str]
    no_text: bool = False
    """Whether its tag or name marks it as no main text."""
    digest: int = 0
    size: int = 0
    """Characters of text in it."""


@dataclass(slots=True)
class Page:
    """Elements of a page, parents first, and its blocks of text with their elements."""

    elements: list[Element]
    blocks: list[tuple[int, str]]

    def above(self, element: int) -> Iterator[int]:
        """The element and those that hold it, from the inside."""
        while element:
            yield element
            element = self.elements[element].parent

    def roots(self) -> set[int]:
        """The elements that hold the article: ``article``, or else the page's main part."""
        marks = ("article", lambda e: e.tag == "article"), ("main", lambda e: e.tag == "main" or (
            "main" in e.names and not e.no_text)), ("body", lambda e: {"article", "body"} <= e.names)
        wrapped: set[int] = set()
        for _, marked in marks:
            found = {k for k, e in enumerate(self.elements) if k and marked(e)}
            found = {k for k in found if found.isdisjoint(self.above(self.elements[k].parent))}
            apart = {k for k in found
                     if not any(self.elements[x].no_text for x in self.above(k))}
            if apart:
                return apart
            wrapped = wrapped or {k for k in found if not any(
                self.elements[x].names & ADDED_NAMES for x in self.above(k)
                if self.elements[x].tag not in ("html", "body"))}
        # A form or an element named after its sidebar may hold the whole page.
        inside = self._inside(wrapped)
        within = sum(len(text) for k, text in self.blocks if k in inside)
        outside = sum(len(text) for k, text in self.blocks
                      if not any(self.elements[x].no_text for x in self.above(k)))
        return wrapped if within > outside else set()

    def left(self) -> tuple[list[str], list[list[int]], list[int]]:
        """Blocks of main text in page order, for each the subtrees that would take it along if
        they were template, and all subtrees of the page that may be template.

        Subtrees outside articles are named by their digests, those inside by the complements.
        """
        roots = self.roots()
        inside = self._inside(roots)
        share = sum(self.elements[k].size for k in roots) // 3
        gone, marks = set(), {0: []}
        for k, e in enumerate(self.elements[1:], 1):
            marks[k] = [] if k in roots else marks[e.parent]
            if k not in roots and (e.no_text or e.tag == "header" and not roots or e.parent in gone):
                gone.add(k)
            elif k not in inside:
                marks[k] = [*marks[k], e.digest]
            elif k not in roots and e.tag in BOXES and e.size < share:
                marks[k] = [*marks[k], ~e.digest]
        kept = [(text, marks[k]) for k, text in self.blocks if k not in gone and (not roots or k in inside)]
        holds = {x for k in roots for x in self.above(k)}
        may_be = {e.digest for k, e in enumerate(self.elements) if k and e.size and k not in inside and k not in holds}
        return [text for text, _ in kept], [m for _, m in kept], sorted(may_be.union(*[m for _, m in kept]))

    def text(self, template: set[int]) -> str:
        """The main text without subtrees of ``template``, an empty line between blocks."""
        return "\n\n".join(text for text, marks in zip(*self.left()[:2]) if template.isdisjoint(marks))

    def _inside(self, roots: set[int]) -> set[int]:
        inside = set(roots)
        for k, e in enumerate(self.elements):
            if e.parent in inside:
                inside.add(k)
        return inside


def _names(tag: str, attributes: str) -> tuple[frozenset[str], bool]:
    """Words of an element's names, and whether one of its names marks it as no main text."""
    words, marked = set(), False
    for kind, value in _NAMES.findall(attributes):
        for name in value.strip("\"'").split():
            own = {w.lower() for w in _WORDS.findall(name)}
            # Headings often get their ids from what they say; main-header is no main part.
            if kind.lower() != "id" or tag not in HEADINGS:
                marked = marked or bool(own & NO_TEXT_NAMES) and own <= NO_TEXT_NAMES | PLAIN_NAMES
            words |= own if own == {"main"} else own - {"main"}
    return frozenset(words), marked and tag not in ("html", "body")


def parse(html: str) -> Page:
    """Read a page; wrong or cut markup is read as far as it goes, never refused."""
    page = Page([Element("", frozenset(), 0, [])], [])
    elements, stack, line, at = page.elements, [0], [], 0

    def end_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            page.blocks.append((stack[-1], text))
            elements[stack[-1]].content.append(text)
            elements[stack[-1]].size += len(text)

    def close() -> None:
        e = elements[stack.pop()]
        e.digest = xxhash.xxh64_intdigest("\0".join([e.tag, *sorted(e.names), *e.content]))
        e.digest >>= 1
        if any(e.content):
            elements[stack[-1]].content.append(f"\1{e.digest}")
            elements[stack[-1]].size += e.size

    for m in _MARKUP.finditer(html):
        line.append(html[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag == "br":
            line.append(" ")
            continue
        end_block()
        if tag in VOID:
            continue
        if m["end"]:
            if any(elements[k].tag == tag for k in stack[1:]):
                while elements[stack[-1]].tag != tag:
                    close()
                close()
            continue
        if elements[stack[-1]].tag in CLOSED_BY.get(tag, ()):
            close()
        elif elements[stack[-1]].tag == "p":
            close()
        names, marked = _names(tag, m["attributes"]) if m["attributes"] else (frozenset(), False)
        elements.append(Element(tag, names, stack[-1], [], marked or tag in NO_TEXT))
        stack.append(len(elements) - 1)
    line.append(html[at:])
    end_block()
    while len(stack) > 1:
        close()
    return page


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [parse(html.as_py()).left() for html in batch["html"]]
        yield batch.drop_columns(["html"]).append_column(
            "blocks", pa.array([p[0] for p in pages], pa.list_(pa.string()))).append_column(
            "marks", pa.array([p[1] for p in pages], pa.list_(pa.list_(pa.int64())))).append_column(
            "subtrees", pa.array([p[2] for p in pages], pa.list_(pa.int64())))


def host_of(url: Column) -> Column:
    """The lower-case host name of an address, empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:/?#]+://(?:[^/?#@]*@)?([^/:?#]*)", 1))


def extract_main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """Main text of each row's page: (page_id, url, text).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Every row
    keeps its own result, whether or not its id or page repeats. Identical pages count once
    towards templates. Pages without a host form one group. A NULL or empty page, or one
    without main text, has the text "". An empty table gives an empty result.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), host_of(F.col("url")).alias("host"))
    rows = rows.withColumn("page", F.xxhash64("host", "html"))
    numbers = T.ArrayType(T.LongType())
    schema = T.StructType([*[f for f in rows.schema if f.name != "html"],
                           T.StructField("blocks", T.ArrayType(T.StringType())),
                           T.StructField("marks", T.ArrayType(numbers)), T.StructField("subtrees", numbers)])
    parsed = settle(rows.mapInArrow(_parsed, schema), "parsed-pages")
    subtrees = parsed.select("host", "page", F.explode("subtrees").alias("subtree")).distinct()
    sizes = parsed.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    often = (F.col("count") >= LEAST_PAGES) & (F.col("count") * SHARE >= F.col("pages"))
    template = (subtrees.groupBy("host", "subtree").count().where(F.col("count") >= LEAST_PAGES).join(sizes, "host")
                .where(often | (F.col("count") >= template_pages) & (F.col("subtree") >= 0))
                .select("host", "subtree", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    deleted = (subtrees.withColumn("salt", F.pmod("page", F.lit(SALTS)).cast("int"))
               .join(template, ["host", "subtree", "salt"])
               .groupBy("page").agg(F.collect_list("subtree").alias("template")))
    # Only pages with text that a template could take are moved.
    free = F.size(F.flatten("marks")) == 0
    marked = parsed.where(~free).join(deleted.hint("shuffle_hash"), "page", "left")
    left = F.filter(F.arrays_zip("blocks", "marks"), lambda b: ~F.arrays_overlap(
        b["marks"], F.coalesce("template", F.array().cast("array<bigint>"))))
    return parsed.where(free).select("page_id", "url", F.array_join("blocks", "\n\n").alias("text")).unionByName(
        marked.select("page_id", "url", F.array_join(left["blocks"], "\n\n").alias("text")))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = extract_main_text(read_table(spark, base_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
