"""Main text of web pages by composite text density.

Every element gets a density: its characters outside links per tag. The
subtree whose children's densities sum highest holds the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text_maps import bound_batches

MARKUP = re.compile(
    r"<!--"  # comments
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"  # tags; a '>' in quotes doesn't end them
    r"|<[!?][^>]*+>",  # doctype and processing instructions
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content isn't markup.
RAW = set("script style textarea title noscript iframe xmp".split())
RAW_END = {name: re.compile(rf"</{name}[^>]*>|\Z", re.IGNORECASE) for name in RAW}
#: Elements that never belong to an article.
OUTSIDE = RAW | set("head nav footer aside form button select template svg canvas object dialog menu".split())
#: Words in class, id or role, alone or joined to others, that mark menus, adverts, notices, sidebars and readers' comments.
OUTSIDE_NAMES = set(
    "ad ads advert adverts advertisement adsense sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar complementary masthead footer contentinfo cookie cookies consent notice notices popup modal newsletter subscribe "
    "share sharing social related recommended comment comments respond disqus search login".split()
)
#: Names with one of these words tell how a page looks, not what the element is, as in ``no-sidebar``.
STATES = set("no not has with without open closed enabled disabled free".split())
#: Where the words of a name meet, as in ``comment-list`` or ``commentList``.
WORD_ENDS = re.compile(r"[-_:]+|(?<=[a-z0-9])(?=[A-Z])")
#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article blockquote body br center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul caption".split()
)
#: A start tag on the left ends an open element on the right, if no other block lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that hold a whole page or article; they are never left out for their names.
WHOLE = {"html", "body", "main", "article"}
#: Names of readers' comments, which may be longer than the article.
COMMENTS = set("comment comments respond disqus".split())
#: Share of a page's text outside links from which a form or named element is a wrapper of the page.
WRAPPER_SHARE = 0.8
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ENDS |= {name: {"p"} for name in BLOCKS - set(ENDS) - {"br", "body", "html"}}


def name_words(attributes: str) -> set[str]:
    """The words that the names in class, id and role consist of, in lower case."""
    found = set()
    for names in NAMES.finditer(attributes):
        for name in (names[1] or names[2] or names[3] or "").split():
            words = {w.lower() for w in WORD_ENDS.split(name)}
            if not words & STATES:
                found |= words
    return found


class Page:
    """The block elements of a page in document order, and its pieces of text with the block each lies in.

    Inline elements count as tags of their block.
    """

    def __init__(self, source: str, wrappers: frozenset[int] = frozenset()):
        self.parent, self.kind, self.tags = [-1], ["#root"], [0]
        self.texts: list[tuple[int, str, bool]] = []
        self.names, self.nodes = ["#root"], [0]  # the open elements, and the block of each
        self.open: Counter[str] = Counter()
        self.hidden = 0  # depth of the outermost open element outside the article
        self.never = 0  # the same for elements that can't be wrappers of the page
        self.seen = 0  # characters so far outside links and such elements
        self.wrappers = wrappers  # numbers of forms and named elements to let through
        self.maybe: list[tuple[int, int, int]] = []  # the open ones: depth, number, characters before
        self.held: list[int] = []  # characters in each
        self._read(source)
        self._close(1)

    def _close(self, depth: int) -> None:
        """Close all open elements from ``depth`` on."""
        for name in self.names[depth:]:
            self.open[name] -= 1
        del self.names[depth:], self.nodes[depth:]
        if self.hidden >= depth:
            self.hidden = 0
        if self.never >= depth:
            self.never = 0
        while self.maybe and self.maybe[-1][0] >= depth:
            _, number, before = self.maybe.pop()
            self.held[number] = self.seen - before

    def _end(self, name: str) -> None:
        if self.open[name]:
            depth = len(self.names) - 1
            while self.names[depth] != name:
                depth -= 1
            self._close(depth)

    def _start(self, name: str, attributes: str) -> None:
        may_end = any(self.open[x] for x in ENDS.get(name, ()))
        for depth in range(len(self.names) - 1 if may_end else 0, 0, -1):
            if self.names[depth] in ENDS[name]:
                self._close(depth)
                break
            if self.names[depth] in BLOCKS:
                break
        node = self.nodes[-1]
        named = name_words(attributes) & OUTSIDE_NAMES if "=" in attributes and name not in WHOLE else set()
        never = name in OUTSIDE - {"form"} or named & COMMENTS or name == "header" and not self.open["article"] + self.open["main"]
        maybe = not never and (name == "form" or named)
        self.tags[node] += 1
        if name in VOID:
            return
        if name in BLOCKS:
            self.parent.append(node)
            self.kind.append(name)
            self.tags.append(0)
            node = len(self.parent) - 1
        self.names.append(name)
        self.nodes.append(node)
        self.open[name] += 1
        depth = len(self.names) - 1
        if never and not self.never:
            self.never = depth
        if (never or maybe and len(self.held) not in self.wrappers) and not self.hidden:
            self.hidden = depth
        if maybe:
            self.maybe.append((depth, len(self.held), self.seen))
            self.held.append(0)

    def _text(self, text: str) -> None:
        if not self.never and not self.open["a"]:
            self.seen += len(text.strip())
        if text and not self.hidden:
            self.texts.append((self.nodes[-1], text, self.open["a"] > 0))

    def _read(self, source: str) -> None:
        # No tag ends after the last '>', so none is looked for there.
        at, last = 0, source.rfind(">") + 1
        while tag := MARKUP.search(source, at, last):
            self._text(source[at : tag.start()])
            at = tag.end()
            if tag[0] == "<!--":
                end = source.find("-->", at)
                at = end + 3 if end >= 0 else len(source)
                continue
            name = (tag[2] or "").lower()
            if name in BLOCKS:
                self._text(" ")
            if name and tag[1]:
                self._end(name)
            elif name in RAW:
                at = RAW_END[name].search(source, at).end()
            elif name:
                self._start(name, tag[3] or "")
            if name in BLOCKS:
                self._text(" ")
        self._text(source[at:].split("<!--")[0])

    def page_wrappers(self) -> frozenset[int]:
        """Numbers of the forms and named elements that hold most of the page's text."""
        return frozenset(k for k, n in enumerate(self.held) if n and n >= WRAPPER_SHARE * self.seen)

    def article(self) -> list[bool]:
        """For each block, whether it belongs to the article."""
        n = len(self.parent)
        chars, tags = [0] * n, list(self.tags)
        for node, text, linked in self.texts:
            if not linked:
                chars[node] += len(text.strip())
        for node in range(n - 1, 0, -1):
            chars[self.parent[node]] += chars[node]
            tags[self.parent[node]] += tags[node]
        density = [c / max(t, 1) for c, t in zip(chars, tags)]
        sums = [0.0] * n
        for node in range(1, n):
            sums[self.parent[node]] += density[node]
        best = max(range(n), key=lambda node: (sums[node], node if sums[node] else -node))
        least, node, above = density[best], best, {0}
        while node:
            node = self.parent[node]
            above.add(node)
            least = min(least, density[node])
        # An article may be cut into parts; blocks at least as dense as the path up to the body belong to it.
        inside = [False] * n
        for node in range(n):
            dense = node not in above and chars[node] > 0 and density[node] >= least
            inside[node] = node == best or dense or node > 0 and inside[self.parent[node]]
        # So do headings before such a block, if no menu lies between.
        links = {node for node, text, linked in self.texts if linked and text.strip()}
        before = False
        for node in range(n - 1, 0, -1):
            if inside[node]:
                before = True
            elif self.kind[node] in HEADINGS:
                inside[node] = before
            elif node in links:
                before = False
        return inside


def main_text(source: str | None) -> str:
    """The article of a page as one line; empty if the page has no text.

    Character references are decoded. White space inside a block becomes one
    space, and blocks are joined by one space in page order.
    """
    page = Page(source or "")
    if wrappers := page.page_wrappers():
        page = Page(source, wrappers)
    inside = page.article()
    pieces = [text for node, text, _ in page.texts if inside[node]]
    return " ".join(html.unescape("".join(pieces)).split())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html); null html reads as empty."""
    bound_batches(pages.sparkSession)
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py()) for x in batch.column(2)]
            columns = [*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{source_dir.rstrip('/')}/pages.parquet"))
