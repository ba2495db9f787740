"""Main text of web pages by wrapper induction.

Pages of one host share a wrapper. Each page becomes a small tree of its elements,
in which alike neighbours are one node. The trees are aligned with a page of the
host's most common layout by simple tree matching, which pairs the most nodes without
crossing. A text that an aligned node has on most pages while their main content varies
belongs to the template and goes; all other texts are content, except those that their
element or class names as navigation, advert, notice, form, comment and the like.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.llm.tables import stored

CONSTANT_SHARE = 0.5
CONSTANT_PAGES = 3
#: Elements nested deeper stand beside each other, so no page is too deep to walk.
DEEPEST = 150
#: Rows, cards and the like in a longer run of equal build are one node.
LONGEST_RUN = 12

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[A-Za-z][A-Za-z0-9:-]*)(?P<rest>(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?][^>]*>|(?P<text>[^<]+|<)", re.S)
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "template")}
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd label mark q s samp small span strong sub sup time tt u var br img wbr ins del".split())
#: Elements that close an open paragraph.
_BLOCK = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_NEVER = frozenset("head script style noscript template title textarea nav header footer aside form button select option iframe svg object dialog menu".split())
#: Names of what is never an article's text.
_WORDS = (r"(?:ad|ads|advert\w*|sponsor\w*|nav\w*|menu\w*|breadcrumb\w*|sidebar\w*|footer|masthead|cookie\w*|consent|popup|modal|newsletter|subscribe|"
          r"comments?|commentlist|disqus\w*|pagination|pager|contentinfo|navigation)")
#: Names that a page may also give to its main part, as in 'job-search' or 'notice-board'.
_MAYBE_WORDS = r"(?:banner|promo\w*|header|notice\w*|alert|share|social|related|respond|replies|complementary|search)"
_ASIDE, _MAYBE = (re.compile(rf"(?:^|[\s_-]){words}(?:$|[\s_-])", re.I) for words in (_WORDS, _MAYBE_WORDS))
#: Articles carry names such as 'comments-open' too, so only a whole name counts.
_ASIDE_ARTICLE = re.compile(rf"(?:^|\s)(?:{_WORDS}|{_MAYBE_WORDS})(?:$|\s)", re.I)
_DIGIT = re.compile("[0-9]")
_BLANKS = re.compile(r"\s+")


@dataclass
class Node:
    label: str
    aside: bool = False
    #: Named like something aside, but possibly the main part.
    maybe: bool = False
    kids: list[Node] = field(default_factory=list)
    #: Blocks of text by their order in the page.
    blocks: list[tuple[int, str]] = field(default_factory=list)
    build: int = 0


class _Page:
    """Builds the tree of one page. Text outside inline elements ends at each
    element's edge; unclosed elements end with their parents."""

    def __init__(self, source: str):
        self.root = Node("page")
        self.stack, self.text, self.order = [self.root], [], 0
        self.tags, self.opened = ["page"], Counter()
        at = 0
        while match := _TOKEN.match(source, at):
            at = match.end()
            if match["text"]:
                self.text.append(match["text"])
            elif tag := (match["tag"] or "").lower():
                if match["close"]:
                    self.close(tag)
                elif tag in _RAW:
                    end = _RAW[tag].search(source, at)
                    at = end.end() if end else len(source)
                else:
                    self.open(tag, match["rest"])
        self.flush()

    def flush(self) -> None:
        whole = _BLANKS.sub(" ", html.unescape("".join(self.text))).strip()
        self.text = []
        if whole:
            self.stack[-1].blocks.append((self.order, whole))
            self.order += 1

    def open(self, tag: str, rest: str) -> None:
        if tag in _INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self.flush()
        if tag in _VOID:
            return
        top = self.tags[-1]
        if top == "p" and tag in _BLOCK or top == tag and tag in ("li", "td", "th", "tr", "dd", "dt", "option"):
            self.pop()
        names = " ".join("".join(found) for found in _NAMES.findall(rest))
        named = maybe = False
        if names and tag == "article":
            named = bool(_ASIDE_ARTICLE.search(names))
        elif names and tag not in ("body", "html", "main"):
            named, maybe = bool(_ASIDE.search(names)), bool(_MAYBE.search(names))
        parent = self.stack[min(len(self.stack), DEEPEST) - 1]
        hidden = parent is not self.stack[-1] and self.stack[-1].aside
        # Numbered names, as in 'post-17', differ from page to page.
        same = " ".join(name for name in names.split() if not _DIGIT.search(name))
        node = Node(f"{tag}.{same}" if same else tag, tag in _NEVER or named or hidden, maybe)
        parent.kids.append(node)
        if not rest.endswith("/"):
            self.stack.append(node)
            self.tags.append(tag)
            self.opened[tag] += 1

    def pop(self) -> str:
        self.stack.pop()
        tag = self.tags.pop()
        self.opened[tag] -= 1
        return tag

    def close(self, tag: str) -> None:
        if tag in _INLINE:
            return
        self.flush()
        if self.opened[tag]:
            while self.pop() != tag:
                pass


def _merged(first: Node, second: Node) -> None:
    """Add the texts of a tree to those of another of the same build."""
    first.blocks += second.blocks
    for kid, other in zip(first.kids, second.kids):
        _merged(kid, other)


def _folded(node: Node) -> Node:
    """The tree with neighbours of one label and no elements below made one node, and so
    with what follows in a long run of equally built ones."""
    kids: list[Node] = []
    run = 0
    for kid in map(_folded, node.kids):
        alike = bool(kids) and kids[-1].build == kid.build
        run = run + 1 if alike else 1
        if alike and (not kid.kids or run > LONGEST_RUN):
            _merged(kids[-1], kid)
        else:
            kids.append(kid)
    return Node(node.label, node.aside, node.maybe, kids, node.blocks, _build(node.label, kids))


def page_tree(source: str | None) -> Node:
    return _folded(_Page(source or "").root)


def _shape(node: Node) -> list:
    return [node.label, [_shape(kid) for kid in node.kids]]


def _build(label: str, kids: list[Node]) -> int:
    return hash((label, *(kid.build for kid in kids)))


def _from_shape(shape: list) -> Node:
    kids = [_from_shape(kid) for kid in shape[1]]
    return Node(shape[0], kids=kids, build=_build(shape[0], kids))


class Wrappers:
    """The trees of hosts' shapes, and what is known of matches with them. Pages of one
    host have most of their builds in common, so those read together share it."""

    def __init__(self) -> None:
        self.trees: dict[str, Node] = {}
        self.known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def pairs(self, page: Node, shape: str) -> dict[int, str]:
        """The path in ``shape`` of each node of the page that matches one there."""
        if shape not in self.trees:
            self.trees[shape] = _from_shape(json.loads(shape))
        pairs: dict[int, str] = {}
        _note(page, self.trees[shape], "", pairs, self.known)
        return pairs


def _aligned(rows: list[int], columns: list[int], sizes: np.ndarray) -> list[tuple[int, int]]:
    """The pairs, in order and without crossing, whose sizes have the largest sum;
    ``sizes`` has one for each two kinds. Sums are kept for some rows only and made again
    for those between, so memory stays small for the longest lists."""
    kinds, j, step = np.array(columns), len(columns), isqrt(len(rows)) + 1

    def after(best: np.ndarray, kind: int) -> np.ndarray:
        paired = best.copy()
        np.maximum(best[1:], best[:-1] + sizes[kind][kinds], out=paired[1:])
        return np.maximum.accumulate(paired)

    best, kept, pairs = np.zeros(j + 1, dtype=np.int64), [], []
    for i, kind in enumerate(rows):
        if i % step == 0:
            kept.append(best)
        best = after(best, kind)
    for first in reversed(range(0, len(rows), step)):
        bests = list(accumulate(rows[first:first + step], after, initial=kept.pop()))
        i = len(bests) - 1
        while i and j:
            if bests[i][j] == bests[i - 1][j]:
                i -= 1
            elif bests[i][j] == bests[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((first + i, j))
    return pairs


def _alignment(node: Node, other: Node, known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]]) -> tuple[int, list[tuple[int, int]]]:
    """Size of the largest match of two trees with equal roots, and the places of the
    children that it pairs. Trees of the same two builds are compared once."""
    if (key := (node.build, other.build)) not in known:
        rows, columns = node.kids, other.kids
        same = next((i for i, (kid, twin) in enumerate(zip(rows, columns)) if kid.build != twin.build), min(len(rows), len(columns)))
        pairs = [(i, i) for i in range(same)]
        if same < min(len(rows), len(columns)):
            left, right = ({kid.build: kid for kid in kids[same:]} for kids in (rows, columns))
            sizes = np.array([[_alignment(kid, twin, known)[0] if kid.label == twin.label else 0 for twin in right.values()] for kid in left.values()])
            numbers = [{build: number for number, build in enumerate(kinds)} for kinds in (left, right)]
            rest = _aligned(*([number[kid.build] for kid in kids[same:]] for number, kids in zip(numbers, (rows, columns))), sizes)
            pairs += [(same + i, same + j) for i, j in rest]
        known[key] = 1 + sum([_alignment(rows[i], columns[j], known)[0] for i, j in pairs]), pairs
    return known[key]


def _note(node: Node, other: Node, path: str, pairs: dict[int, str], known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]]) -> int:
    pairs[id(node)] = path
    size, places = _alignment(node, other, known)
    for i, j in places:
        _note(node.kids[i], other.kids[j], f"{path}/{j}", pairs, known)
    return size


def _match(node: Node, shape: list, path: str, pairs: dict[int, str]) -> int:
    """Size of the largest match of two trees with equal roots; ``pairs`` gets the
    path in ``shape`` of each matched node."""
    return _note(node, _from_shape(shape), path, pairs, {})


def _nodes(node: Node) -> Iterator[Node]:
    yield node
    for kid in node.kids:
        yield from _nodes(kid)


def _text_of(node: Node) -> str:
    return "\n".join(text for _, text in node.blocks)


def _entry(slot: str, text: str) -> str:
    """A slot with the text it has, as templates list them."""
    return f"{slot} {hashlib.blake2b(text.encode('utf-8', 'surrogatepass'), digest_size=12).hexdigest()}"


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = [json.dumps(_shape(page_tree(source.as_py()))) for source in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(shapes, pa.string())], ["host", "page_id", "shape"])


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, entry, content): the aligned text nodes of each page, and the
    page's longest text, by which copies of a page are told from different ones."""
    for batch in batches:
        rows, wrappers = [], Wrappers()
        for host, source, shape in zip(*(batch.column(i).to_pylist() for i in range(3))):
            tree = page_tree(source)
            pairs = wrappers.pairs(tree, shape)
            content = max(map(_text_of, _nodes(tree)), key=len)
            rows += [(host, _entry(pairs[id(node)], _text_of(node)), content) for node in _nodes(tree) if node.blocks and id(node) in pairs]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "entry", "content"])


def _content(node: Node, template: set[str], pairs: dict[int, str], itself: bool = False) -> Iterator[tuple[int, str]]:
    """The blocks of a node that aren't template or aside; ``itself`` counts anyway."""
    if (node.aside or node.maybe) and not itself:
        return
    if not (node.blocks and id(node) in pairs and _entry(pairs[id(node)], _text_of(node)) in template):
        yield from node.blocks
    for kid in node.kids:
        yield from _content(kid, template, pairs)


def _tops(node: Node, inside: bool = False) -> Iterator[tuple[Node, bool]]:
    """The outermost articles and main elements that aren't named as aside, and
    whether they stand inside a node that is."""
    if node.label.split(".")[0] in ("article", "main") and not node.aside and not node.maybe:
        yield node, inside
    else:
        for kid in node.kids:
            yield from _tops(kid, inside or node.aside or node.maybe)


def _doubtful(node: Node) -> Iterator[Node]:
    """The outermost nodes that may be the main part in spite of their names."""
    if node.maybe and not node.aside:
        yield node
    elif not node.aside:
        for kid in node.kids:
            yield from _doubtful(kid)


def _size(blocks: set[tuple[int, str]]) -> int:
    return sum(len(text) for _, text in blocks)


def main_text(source: str | None, shape: str | None = None, template: list[str] | None = None, wrappers: Wrappers | None = None) -> str:
    """The page's content blocks, one per line. Articles and main elements are the
    only content if the largest has at least as much text as all that is outside of
    them. Those inside a comment section, sidebar or form count only if one has more
    text than the rest of the page, as where a form wraps the whole page. The same goes
    for a part with a doubtful name, such as 'job-search'."""
    tree = page_tree(source)
    pairs = (wrappers or Wrappers()).pairs(tree, shape) if template else {}
    found = lambda node: set(_content(node, set(template or ()), pairs))
    tops = [(found(top), inside) for top, inside in _tops(tree)]
    tops += [(set(_content(part, set(template or ()), pairs, True)), True) for part in _doubtful(tree)]
    shown, hidden = ([blocks for blocks, inside in tops if inside == which] for which in (False, True))
    blocks, articles = found(tree), set().union(*shown)
    if max(map(_size, shown), default=0) >= _size(blocks - articles) and articles:
        blocks = articles
    if max(map(_size, hidden), default=0) > _size(blocks):
        blocks = blocks.union(*hidden)
    return "\n".join(text for _, text in sorted(blocks))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        wrappers = Wrappers()
        texts = [main_text(*row, wrappers) for row in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def _layout(source: F.Column) -> F.Column:
    """Tells pages by the parts they are built from: the class names of their elements
    without numbers, each once."""
    names = F.regexp_extract_all(source, F.lit(r"""<(?:body|div|main|article|section|table|ul)\s[^>]*?class=["']?([^"'>]*)"""), F.lit(1))
    return F.xxhash64(F.array_distinct(F.transform(names, lambda name: F.regexp_replace(name, "[0-9]+", ""))))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of each page: (page_id, url, text, n_chars), one row per input row.

    Character references are decoded, white space inside a block is one space, and
    blocks are joined by line ends in page order. A node's text is template if the node
    has it on at least half of the host's pages with different content, and on
    three at least, so copies of one article don't make it a template. A null page
    is empty; pages without an address form one host.
    """
    given = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    given = given.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit("")))
    # A written table has a known size, so a small one is broadcast and pages stay where they are.
    firsts = stored(given.groupBy("host", _layout(F.col("html")).alias("layout")).agg(F.count("*").alias("n"), F.min("page_id").alias("page_id"))
              .groupBy("host").agg(F.max(F.struct("n", -F.col("page_id"), "page_id"))["page_id"].alias("page_id")), "host-pages")
    shapes = stored(given.join(firsts, ["host", "page_id"], "left_semi").select("host", "page_id", "html")
                    .mapInArrow(_shapes, "host string, page_id long, shape string").groupBy("host").agg(F.min("shape").alias("shape")), "host-shapes")
    slots = stored(given.join(shapes, "host").select("host", "html", "shape").mapInArrow(_slots, "host string, entry string, content string")
             .select("host", "entry", F.xxhash64("content").alias("content")).distinct(), "host-slots")
    counted = slots.groupBy("host", "entry").agg(F.count("*").alias("n"))
    different = slots.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("contents"))
    templates = stored(counted.join(different, "host").where((F.col("n") >= CONSTANT_PAGES) & (F.col("n") >= CONSTANT_SHARE * F.col("contents")))
                       .groupBy("host").agg(F.collect_set("entry").alias("template")), "host-templates")
    wrappers = stored(shapes.join(templates, "host"), "host-wrappers")
    return (given.join(wrappers, "host", "left").select("page_id", "url", "html", "shape", "template")
            .mapInArrow(_extracted, "page_id long, url string, text string, n_chars long"))
