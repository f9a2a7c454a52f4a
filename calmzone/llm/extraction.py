"""Main text of web pages by tag-path ratios.

The text of a page is cut into blocks, each with the path of tags from the root down to
it. For every path, text length and punctuation per block are averaged over the page:
paragraphs of an article share a path and are long and punctuated, menus share one and are
not. Both ratios are smoothed over neighbouring blocks, multiplied, and compared with the
page's own mean. The blocks above it are content nodes; the smallest element that holds all
of them is the article, and every block in it belongs to the text, as do headings and
paragraphs that stand beside it.

Elements that are never part of an article (scripts, forms, menus, adverts and so on) are
left out by tag, role, class or id, unless the article itself is in them.

Defined results: null, empty or text-free pages give an empty text; markup that is not
closed or wrongly nested is read as browsers do in the common cases; other columns are
kept, and columns with the names of the outputs are replaced.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calmzone.llm.batches import portions

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_NEVER = frozenset(
    "aside button canvas dialog footer form head iframe input label math menu nav noscript object option script "
    "select style svg template textarea title".split()
)
#: Of these, the ones that a page may wrap its article in.
_WRAPPERS = frozenset("aside dialog footer form header menu nav".split())
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words of a class, id or role that mark what is not the article. A name counts if it is
#: made of such words and of places alone: "comment-list" does, "related-work" doesn't.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disqus footer form gdpr masthead menu modal nav navbar navigation newsletter "
    "notice notices popup promo promoted related replies search share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that only say where or how a marked element stands.
_PLACES = frozenset(
    "area bar block bottom box container content global header inner item items left link links list main outer "
    "page panel right section site slot top unit wrap wrapper".split()
)
#: A start tag closes these if they are open within the given container.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。，、！？；：…]")


class _Page(HTMLParser):
    """Blocks of a page: text, tag path, and the elements around each."""

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        """``wrappers`` are the numbers of elements that aren't left out whatever their marks."""
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.marked: dict[int, bool] = {}  # elements left out for their own sake: may it wrap an article
        self.hidden: dict[int, int] = defaultdict(int)  # length of the sentences left out in each element
        self.open: list[tuple[str, int, bool]] = []  # tag, element number, left out
        self.parents: list[int] = []
        self.tags: list[str] = []
        self.blocks: list[tuple[str, str, int]] = []
        self.pieces: list[str] = []
        self.at: tuple[str, int] = ("", -1)

    def _end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append((text, *self.at))
            self.pieces = []

    def _close(self, tags: set[str] | frozenset[str], within: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags`` and all in it, but none around ``within``."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self._end_block()
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def _left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in _NEVER or tag == "header" and not any(t in _ARTICLE for t, _, _ in self.open):
            return True
        if tag in _ARTICLE or tag in _HEADINGS or tag in ("html", "body"):
            return False
        names = [name for k, v in attrs if v and k in ("class", "id", "role") for name in v.split()]
        parts = [{part.lower() for part in _NAME_PARTS.findall(name)} for name in names]
        return any(found & _MARKS and found <= _MARKS | _PLACES for found in parts)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._end_block()
            self._close({"p"}, _BLOCKS - {"p"})
        if tag in _CLOSES:
            self._close(*_CLOSES[tag])
        if tag in _VOID:
            self.handle_data(" ")
            return
        number = len(self.tags)
        own = number not in self.wrappers and self._left_out(tag, attrs)
        if own:
            self.marked[number] = tag in _WRAPPERS or tag not in _NEVER
        out = bool(self.open) and self.open[-1][2] or own
        self.parents.append(self.open[-1][1] if self.open else -1)
        self.tags.append(tag)
        self.open.append((tag, number, out))

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
            self._close({tag}, frozenset())
        else:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    return
                if self.open[i][0] in _BLOCKS:
                    return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][2]:
            if _PUNCTUATION.search(data):
                self.hidden[self.open[-1][1]] += len(data)
            return
        if not self.pieces or self.pieces[0].isspace():
            self.at = ("/".join(t for t, _, _ in self.open), self.open[-1][1] if self.open else -1)
        self.pieces.append(data)

    def end(self) -> None:
        self.close()
        self._end_block()


def _smoothed(values: list[float]) -> list[float]:
    """Each value averaged with its neighbours, itself counting double."""
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def _weights(blocks: list[tuple[str, str, int]]) -> list[float]:
    """Weight of each content node: its length; 0 for other blocks."""
    by_path: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for text, path, _ in blocks:
        sums = by_path[path]
        sums[0] += len(text)
        sums[1] += len(_PUNCTUATION.findall(text))
        sums[2] += 1
    lengths = _smoothed([by_path[path][0] / by_path[path][2] for _, path, _ in blocks])
    signs = _smoothed([by_path[path][1] / by_path[path][2] for _, path, _ in blocks])
    fused = [length * (1 + sign) for length, sign in zip(lengths, signs)]
    least = 0.5 * sum(fused) / len(fused)
    return [len(text) if score >= least else 0 for (text, _, _), score in zip(blocks, fused)]


def _wrappers(page: _Page) -> frozenset[int]:
    """Elements left out although they hold the article or most of the page's sentences."""
    if not any(page.marked.values()) or any(not _ARTICLE.isdisjoint(path.split("/")) for _, path, _ in page.blocks):
        return frozenset()
    length = [page.hidden.get(e, 0) for e in range(len(page.tags))]
    article = [tag in _ARTICLE for tag in page.tags]
    # children have larger numbers than their parents
    for e in range(len(page.tags) - 1, -1, -1):
        if not page.marked.get(e, True):
            length[e], article[e] = 0, False  # scripts and the like have no text of the page
        if (parent := page.parents[e]) >= 0:
            length[parent] += length[e]
            article[parent] |= article[e]
    shown = sum(len(text) for text, _, _ in page.blocks if _PUNCTUATION.search(text))
    hidden = sum(n for n, parent in zip(length, page.parents) if parent < 0)
    if any(article[e] for e in page.marked):
        return frozenset(e for e in page.marked if article[e])
    menus = ("footer", "menu", "nav")
    return frozenset(e for e in page.marked if page.tags[e] not in menus and 2 * length[e] > shown + hidden)


def main_text(html: str) -> str:
    """The article of a page, one block a line."""
    page = _Page()
    page.feed(html)
    page.end()
    if wrappers := _wrappers(page):
        page = _Page(wrappers)
        page.feed(html)
        page.end()
    if not page.blocks:
        return ""
    weights = _weights(page.blocks)
    nodes: dict[int, int] = defaultdict(int)
    for (_, _, element), weight in zip(page.blocks, weights):
        while weight and element >= 0:
            nodes[element] += 1
            element = page.parents[element]
    containers = _BLOCKS - _HEADINGS - {"p", "li", "pre", "blockquote"}
    content = sum(weight > 0 for weight in weights)
    article = element = max((e for e, n in nodes.items() if page.tags[e] in containers and n == content), default=-1)
    around = set()
    while element >= 0:
        if page.tags[element] in _ARTICLE:
            article, around = element, set()
            break
        element = page.parents[element]
        around.add(element)

    def belongs(element: int) -> bool:
        tag, title = "", False
        while element != article and element not in around:
            if element < 0:
                return False
            tag = page.tags[element]
            title |= tag == "h1"
            element = page.parents[element]
        return element == article or title or tag in _HEADINGS or tag == "p" or tag not in _BLOCKS

    return "\n".join(text for text, _, element in page.blocks if article < 0 or belongs(element))


def article_text(html: Column) -> Column:
    """Main text of a column of whole pages."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(h) for part in portions(batch) for h in part.to_pylist()], pa.string())

    return texts(F.coalesce(html, F.lit("")))


def extract(pages: DataFrame, column: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``output``."""
    return pages.withColumn(output, article_text(F.col(column)))
