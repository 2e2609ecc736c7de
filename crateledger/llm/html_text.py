"""The main text of web pages, found by scoring the document tree.

Every paragraph earns points for its length and commas and passes them to its
parent, and half of them to its grandparent. A container's points are
discounted by the share of its text that lies in links, and if an element around
it is named like a menu, advert or notice. The best container and
those of its siblings that also hold text are kept, without the menus, forms,
adverts, notices and comments inside.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never part of an article.
DROPPED = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea iframe object svg "
    "canvas dialog menu".split())
# Elements that start a block of their own; text elsewhere joins the block around it.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre blockquote td li dd h1 h2 h3 h4 h5 h6 div section article main body".split())
ENDS_PARAGRAPH = BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "html", "body"}
# Words in class, id or role that mark what stands around an article, or a wrapper of both.
AROUND = frozenset(
    "ad ads adslot advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related replies reply respond share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget "
    "alert complementary contentinfo search".split())
# Words that say where such an element stands or how it is built, not what it holds.
LAYOUT = frozenset(
    "area articles bar block body bottom box btn button buttons center col column container content desktop feed float "
    "footer form frame group header holder icons inner items layout left link links list main mobile module outer overlay "
    "page panel policy posts region right row section slot slots sticky stories text thread title top unit units wrap "
    "wrapper zone".split())
STATES = frozenset("has hide is no with without".split())
NAME = re.compile(r"[a-z]+")
# The tag of text that stands between blocks.
LOOSE = "#text"
# What a container's points count for inside an element with such a name.
NAMED_SHARE = 0.05
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


class Node:
    __slots__ = ("tag", "parent", "children", "dropped", "named", "titled", "points", "length", "linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, named: bool = False):
        self.tag, self.parent, self.dropped, self.named = tag, parent, dropped, named
        self.titled = tag in ("main", "h1")
        self.children: list[Node | str] = []
        self.points = 0.0
        self.length = self.linked = 0


def _is_dropped(tag: str, attrs: list) -> bool:
    return tag in DROPPED or tag not in ("html", "body", "main") and any(
        name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)


def _tells_around(name: str) -> bool:
    """Whether a class, id or role stands for a menu, advert, notice or comments.

    The last word that isn't about layout decides: 'comment-list' and
    'left-sidebar' do, 'related-work' and 'has-sidebar' don't.
    """
    words = NAME.findall(CAMEL.sub(" ", name).lower())
    if not words or words[0] in STATES:
        return False
    while len(words) > 1 and words[-1] in LAYOUT - AROUND:
        words.pop()
    return words[-1] in AROUND


def _is_named(tag: str, attrs: list) -> bool:
    if tag in ("html", "body", "main"):
        return False
    # The id of a heading repeats its words.
    telling = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    return any(name in telling and value and any(map(_tells_around, value.split())) for name, value in attrs)


class TreeBuilder(HTMLParser):
    """Builds the tree; a block's start ends an open paragraph, as in browsers."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.at.children.append(Node(tag, self.at))
            return
        if tag in ENDS_PARAGRAPH:
            self._close("p", BLOCKS - {"p"})
        if tag in ("li", "td", "th", "tr", "dd", "dt", "option"):
            self._close(tag, {"ul", "ol", "table", "dl", "select"})
        node = Node(tag, self.at, _is_dropped(tag, attrs), _is_named(tag, attrs))
        self.at.children.append(node)
        self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in BLOCKS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close(tag, frozenset() if tag in BLOCKS or tag in DROPPED else BLOCKS)

    def _close(self, tag: str, stop) -> None:
        """Leave the nearest open ``tag``, unless one of ``stop`` lies between."""
        node = self.at
        while node is not self.root:
            if node.tag == tag:
                self.at = node.parent
                return
            if node.tag in stop:
                return
            node = node.parent

    def handle_data(self, data):
        self.at.children.append(data)


def _in_order(root: Node) -> Iterator[tuple[Node, int | None]]:
    """Nodes before their children; a step for each child's end follows."""
    stack = [(root, 0)]
    yield root, None
    while stack:
        node, i = stack.pop()
        while i < len(node.children) and isinstance(node.children[i], str):
            i += 1
        if i < len(node.children):
            stack.append((node, i + 1))
            child = node.children[i]
            if not child.dropped:
                yield child, None
                stack.append((child, 0))
        else:
            yield node, i


def _score(root: Node) -> list[Node]:
    """Points, text length and linked length of every node; the scored nodes.

    What a named element holds counts for the containers in it alone.
    """
    scored = []
    for node, end in _in_order(root):
        if end is None:
            continue
        own = [c for c in node.children if isinstance(c, str)]
        inline = [c for c in node.children if isinstance(c, Node) and not c.dropped]
        node.titled = node.titled or any(c.titled for c in inline)
        inline = [c for c in inline if not c.named]
        text = sum(len(s.strip()) for s in own)
        near = text + sum(c.length for c in inline if c.tag not in BLOCKS)
        node.length = text + sum(c.length for c in inline)
        node.linked = node.length if node.tag == "a" else sum(c.linked for c in inline)
        if node.tag in PARAGRAPHS and near:
            commas = sum(s.count(",") for s in own)
            points = (1 + commas + min(near / 100, 3)) * (1 - node.linked / node.length)
            parent = None if node.named else node.parent or node
            for share, over in ((1.0, parent or node), (0.5, parent and not parent.named and parent.parent)):
                if over:
                    if not over.points:
                        scored.append(over)
                    over.points += share * points
    return scored


def _best(scored: list[Node], worth: Callable[[Node], float]) -> Node:
    """The container worth most; one inside more named elements must be worth far more.

    A named element with the page's title or main part in it is a wrapper and
    doesn't count.
    """
    depths: dict[Node, int] = {}
    best: dict[int, Node] = {}
    for node in scored:
        path = []
        over: Node | None = node
        while over is not None and over not in depths:
            path.append(over)
            over = over.parent
        depth = depths[over] if over is not None else 0
        for inner in reversed(path):
            depth += inner.named and not inner.titled
            depths[inner] = depth
        depth = depths[node]
        if depth not in best or worth(node) > worth(best[depth]):
            best[depth] = node
    chosen = best[min(best)]
    for depth in sorted(best):
        if worth(best[depth]) * NAMED_SHARE > worth(chosen):
            chosen = best[depth]
    return chosen


def _drop_named(root: Node, best: Node) -> None:
    """Drop the named elements that don't hold the best container."""
    holders, over = set(), best
    while over is not None:
        holders.add(over)
        over = over.parent
    for node, end in _in_order(root):
        if end is None and node.named and node not in holders:
            node.dropped = True


def _blocks(nodes: list[Node]) -> list[str]:
    blocks, open_text = [], []

    def end_block():
        text = " ".join("".join(open_text).split())
        if text:
            blocks.append(text)
        open_text.clear()

    for top in nodes:
        end_block()
        stack: list = [top]
        while stack:
            item = stack.pop()
            if item is None:
                end_block()
            elif isinstance(item, str):
                open_text.append(item)
            elif item.tag == "br":
                open_text.append(" ")
            elif not item.dropped:
                if item.tag in BLOCKS:
                    end_block()
                    stack.append(None)
                stack.extend(reversed(item.children))
        end_block()
    return blocks


def _with_loose_text(parent: Node) -> list[Node]:
    """The children of ``parent``; text between blocks, with the links and emphasis in it, as paragraphs."""
    children: list[Node] = []
    for child in parent.children:
        if isinstance(child, Node) and (child.tag in BLOCKS or child.dropped):
            children.append(child)
            continue
        if not children or children[-1].tag != LOOSE:
            children.append(Node(LOOSE, parent))
        loose = children[-1]
        loose.children.append(child)
        loose.length += len(child.strip()) if isinstance(child, str) else child.length
        loose.linked += 0 if isinstance(child, str) else child.linked
    return children


def main_text(html: str | None) -> str:
    """The article of a page: blocks joined by an empty line, else ''."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    scored = _score(builder.root)
    if not scored:
        _drop_named(builder.root, builder.root)
        return "\n\n".join(_blocks([builder.root]))

    def worth(node: Node) -> float:
        return node.points * (1 - node.linked / max(1, node.length))

    best = _best(scored, worth)
    _drop_named(builder.root, best)
    # An article's sections belong together.
    node = best
    while node is not None:
        if node.tag in ("article", "main"):
            best = node
            break
        node = node.parent
    parent = best.parent
    if parent is None:
        return "\n\n".join(_blocks([best]))
    # What lies beside a marked article must prove itself; elsewhere only lists of links are left out.
    marked = best.tag in ("article", "main")
    enough = max(2.0, worth(best) * 0.2)
    kept = []
    for child in _with_loose_text(parent):
        if child is best or best in child.children and child.tag == LOOSE:
            kept.append(child)
        elif not child.dropped and child.length:
            dense = child.linked / child.length
            if worth(child) >= enough or dense < 0.25 and (not marked or child.tag in ("p", "h1", "h2", "h3")):
                kept.append(child)
    return "\n\n".join(_blocks(kept))


def extract_text(pages: DataFrame) -> DataFrame:
    """``text`` and ``n_chars`` (code points) of each page (``page_id``, ``url``, ``html``).

    White space within a block becomes one space. A null or empty page, or one
    without an article, has the text ''. Repeated pages are all returned;
    other columns are ignored.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(h) for h in batch["html"]])

    page_id = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", F.col("url").cast("string"), "html").mapInPandas(
        extract, f"page_id {page_id}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
