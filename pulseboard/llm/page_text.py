"""Main text of web pages, with each site's template removed.

1. Every page is read into blocks of text. On the way each element that holds blocks
   gets the hash of its subtree: its tag, its texts and the hashes of its children.
2. Spark counts, per host, the pages in which each subtree occurs. Pages count by their longest
   block, so an article published at many addresses counts once and isn't taken for a template.
3. Subtrees that recur on many pages of their host are deleted when the page is read again.
   Elements that HTML or their names mark as menus, adverts, comments and the like go too, as
   their texts may change from page to page.

Where a page marks its article, only that is kept, and its paragraphs and headings stay
however often they occur.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import corpus_table, stored

# A subtree is part of the template from this many pages of its host on, and this share of them.
TEMPLATE_PAGES = 4
TEMPLATE_SHARE = 0.02

# Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Blocks that group others. Inside an article only these can be part of a template.
GROUPS = set("details div dl fieldset figure menu ol section table ul".split())
WITHOUT_END = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup; none of it is text of the page.
RAW = set("iframe noembed noframes noscript script style textarea title xmp".split())
# Elements that are never part of an article, whatever they hold.
NEVER = set("aside audio button canvas datalist dialog head math menu object search select svg template video".split())
# Elements that are not part of an article unless they wrap it.
AROUND = set("footer form header nav".split())
# Words in the class, id or role of such elements.
NEVER_NAMES = set(
    "ad ads advert advertisement advertising adverts comment comments consent cookie cookies disqus gdpr newsletter popup "
    "promo promotion recommended related replies share sharing social sponsor sponsored subscribe subscription teaser widget".split()
)
AROUND_NAMES = set(
    "alert banner breadcrumb breadcrumbs complementary contentinfo footer masthead menu menubar nav navbar navigation notice "
    "notices pager pagination sidebar toolbar".split()
)
# Words that turn such a name into a remark on the element's surroundings, as in "has-sidebar".
REMARKS = set("has no with without".split())
# An element that starts ends an open one of these tags, unless a list or table lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
ENDS_PARAGRAPH = ({"p"}, BLOCKS - {"p"})

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_MAIN = re.compile(r"""\brole\s*=\s*["']?main\b""", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in RAW}


@dataclass
class Element:
    tag: str
    # "" if its text counts, else "around" or "never".
    left_out: str
    first_block: int
    # Where the text after it is.
    place: int
    parts: list[str] = field(default_factory=list)
    holds_article: bool = False


def _left_out(tag: str, attributes: str) -> str:
    """Whether an element's tag and names mark it as no part of an article."""
    if tag in NEVER:
        return "never"
    out = "around" if tag in AROUND else ""
    if attributes and tag not in ("html", "body"):
        for names in _NAMES.findall(attributes):
            for name in names.strip("\"'").split():
                words = set(re.split(r"[^a-z0-9]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()))
                if words & REMARKS:
                    continue
                if words & NEVER_NAMES:
                    return "never"
                if words & AROUND_NAMES:
                    out = "around"
    return out


class Page:
    """The text blocks and subtrees of one page, without those of its ``template``."""

    def __init__(self, source: str, template: frozenset[int] = frozenset()) -> None:
        self.template = template
        # Text and place of each block: 2 in an article, 1 in the main part, 0 elsewhere.
        self.blocks: list[tuple[str, int]] = []
        self.subtrees: list[tuple[int, int]] = []
        self.found = self.place = 0
        self._open = [Element("", "", 0, 0)]
        self._count: dict[str, int] = {}
        self._skipped = 0
        self._pieces: list[str] = []
        self._read(source)
        while len(self._open) > 1:
            self._end_last()
        self._end_block()

    def text(self) -> str:
        """The blocks of the article, else of the main part, else of the whole page."""
        return "\n".join(text for text, place in self.blocks if place >= self.found)

    def longest(self) -> str:
        return max((text for text, place in self.blocks if place >= self.found), key=len, default="")

    def _read(self, source: str) -> None:
        at = 0
        while markup := _MARKUP.search(source, at):
            self._add(source[at : markup.start()])
            at, tag = markup.end(), (markup[2] or "").lower()
            if markup[1]:
                self._end(tag)
            elif tag in RAW:
                end = _RAW_END[tag].search(source, at)
                at = end.start() if end else len(source)
            elif tag:
                self._start(tag, markup[3])
        self._add(source[at:])

    def _add(self, text: str) -> None:
        if text and not self._skipped:
            self._pieces.append(html.unescape(text) if "&" in text else text)

    def _end_block(self) -> None:
        text = " ".join("".join(self._pieces).split())
        self._pieces.clear()
        if text:
            self.blocks.append((text, self.place))
            self._open[-1].parts.append(text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            for tags, limits in (ENDS_PARAGRAPH, ENDS.get(tag, (set(), set()))):
                self._end_open(tags, limits)
            self._end_block()
        elif tag == "br":
            self._add(" ")
        if tag in WITHOUT_END:
            return
        left_out, before = _left_out(tag, attributes), self.place
        place = 2 if tag == "article" else 1 if tag == "main" or _MAIN.search(attributes) else 0
        if left_out and tag not in BLOCKS or place == before == 2:
            # An article within an article is a comment on it.
            left_out = "never"
        if not left_out and not self._skipped and (place > before or tag == "h1"):
            self._keep_around(place)
        self._open.append(Element(tag, left_out, len(self.blocks), before))
        self._count[tag] = self._count.get(tag, 0) + 1
        self._skipped += left_out == "never"

    def _keep_around(self, place: int) -> None:
        """An article, main part or heading begins. What wraps the first two counts, of the last only a form."""
        for element in self._open:
            element.holds_article |= place > 0
            if element.left_out and (place or element.tag == "form"):
                element.left_out = ""
        self.place = max(self.place, place)
        self.found = max(self.found, place)

    def _end_open(self, tags: set[str], limits: set[str]) -> None:
        """End the innermost open element of some tags, unless one of ``limits`` is open inside it."""
        if any(self._count.get(t) for t in tags):
            for i in range(len(self._open) - 1, 0, -1):
                if self._open[i].tag in tags:
                    return self._end_from(i)
                if self._open[i].tag in limits:
                    return None
        return None

    def _end(self, tag: str) -> None:
        self._end_open({tag}, set() if tag in BLOCKS else BLOCKS)

    def _end_from(self, i: int) -> None:
        while len(self._open) > i:
            self._end_last()

    def _end_last(self) -> None:
        element = self._open[-1]
        if element.tag in BLOCKS:
            self._end_block()
        self._open.pop()
        self._count[element.tag] -= 1
        self._skipped -= element.left_out == "never"
        if element.left_out == "around":
            del self.blocks[element.first_block :]
        elif element.parts:
            subtree = xxhash.xxh64_intdigest("\n".join([element.tag, *element.parts])) >> 1
            self._open[-1].parts.append(str(subtree))
            if element.tag in BLOCKS and not element.holds_article and (element.tag in GROUPS or not self.place):
                self.subtrees.append((subtree, self.place))
                if subtree in self.template:
                    del self.blocks[element.first_block :]
        self.place = element.place


def _host() -> F.Column:
    """The host of a page's address in lower case, or null."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    return F.when(host != "", host)


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are separated by a line break, white space in a block is one space. Left out are
    subtrees that recur on ``TEMPLATE_PAGES`` pages and ``TEMPLATE_SHARE`` of the pages of their host.
    A null or empty page has an empty text. Pages whose address names no host
    are read without a template. Each row gives one row, whether its id is null or repeated.
    """
    key = F.xxhash64(F.col("url").cast("string"), F.col("html").cast("string"))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), key.alias("page"))

    def subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page, host, source in zip(*(batch.column(c).to_pylist() for c in ("page", "host", "html")), strict=True):
                read = Page(source)
                content = xxhash.xxh64_intdigest(read.longest()) >> 1
                # Number 0 stands for the page itself.
                out += [(page, host, s, content) for s in {0, *(s for s, place in read.subtrees if place >= read.found)}]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["page", "host", "subtree", "content"])

    hosted = rows.select("page", F.xxhash64(_host()).alias("host"), "html").where(_host().isNotNull() & F.col("html").isNotNull())
    found = stored(hosted.mapInArrow(subtrees, "page long, host long, subtree long, content long"), "page-subtrees")
    counts = found.groupBy("host", "subtree").agg(F.count_distinct("content").alias("pages"))
    hosts = counts.where("subtree = 0").select("host", F.col("pages").alias("of"))
    often = (F.col("pages") >= TEMPLATE_PAGES) & (F.col("pages") >= TEMPLATE_SHARE * F.col("of"))
    template = counts.where(f"subtree != 0 and pages >= {TEMPLATE_PAGES}").join(hosts, "host").where(often).select("host", "subtree")
    parts = found.where("subtree != 0").join(template, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, templates = (batch.column(c).to_pylist() for c in ("html", "template"))
            texts = [Page(h or "", frozenset(t or ())).text() for h, t in zip(sources, templates, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    marked = rows.join(stored(parts, "page-templates"), "page", "left").select("page_id", "url", "html", "template")
    id_type = rows.schema["page_id"].dataType.simpleString()
    return marked.mapInArrow(read, f"page_id {id_type}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all stored pages."""
    return main_text(corpus_table(spark, tables_dir, "pages"))
