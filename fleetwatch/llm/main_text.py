"""Main text of web pages by composite text density.

Every DOM node gets a density: characters per tag, lowered by the share of
characters and tags that belong to links.  A node's score is the sum of its
children's densities; the subtree with the highest score is the article.  It
is widened towards the body while the ancestor stays at least as dense as the
body itself.  A page's own article element, or else its main element, goes
first: it is taken whole, link lists included.  Elements that are never
article text (menus, forms, scripts, notices, comments, ...) are left out
before densities are computed.

Defined results for odd rows: NULL, empty and text-free pages give an empty
text; broken markup is read as browsers do, unclosed elements included;
repeated rows are each extracted.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from .common import SPACES, map_texts

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text starts a line of its own.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
# Elements that never hold article text.
LEFT_OUT = frozenset("""aside button canvas datalist dialog footer form head iframe menu nav
    noscript object script select style svg template textarea title""".split())
# Words in class or id names that mark boilerplate containers.
MARKS = frozenset("""ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs
    comment comments consent cookie cookies disqus disclaimer footer gdpr masthead menu modal nav
    navbar navigation newsletter notice notices pagination popup promo promoted related respond
    responses share sharing sidebar signup social sponsor sponsored subscribe toolbar
    widget""".split())
ROLES = frozenset("banner navigation complementary contentinfo search form dialog alert menu".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE_RUN = re.compile(f"[{SPACES}\xa0]+")
# An open element that a new one of these closes.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"},
           "td": {"table", "tr"}, "th": {"table", "tr"}, "option": {"select"}}


class _Node:
    __slots__ = ("tag", "parent", "items", "chars", "tags", "link_chars", "link_tags", "density",
                 "children_density", "out")

    def __init__(self, tag: str, parent: _Node | None, out: bool):
        self.tag, self.parent, self.out = tag, parent, out
        self.items: list[_Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.children_density = 0.0


class _Tree(HTMLParser):
    """Builds the element tree, repairing what is left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Node("html", None, False)
        self.nodes = [self.root]
        self.open: dict[str, int] = {}

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and tag in (node.tag for node in self.nodes[:3]):
            return
        if tag in BLOCKS and self.open.get("p"):
            self._close({"p"}, {"table", "td", "th", "button"})
        if tag in _CLOSES:
            self._close(_CLOSES[tag], _SCOPES[tag])
        node = _Node(tag, self.at, self.at.out or _is_boilerplate(tag, attrs, self.open))
        self.at.items.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] = self.open.get(tag, 0) + 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.open.get(tag):
            # An inline end tag does not close the blocks opened since.
            self._close({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        if not self.at.out:
            self.at.items.append(data)

    def _close(self, tags: set[str], scope: set[str] | frozenset[str]) -> None:
        node = self.at
        while node.parent is not None and node.tag not in tags:
            if node.tag in scope:
                return
            node = node.parent
        if node.parent is None:
            return
        while self.at is not node.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent


def _is_boilerplate(tag: str, attrs, opened: dict[str, int]) -> bool:
    if tag in LEFT_OUT:
        return True
    inside = opened.get("article") or opened.get("main")
    if tag == "header" and not inside:
        return True
    if tag in ("html", "body", "main", "article") and not inside:
        return False
    for name, value in attrs:
        if name in ("hidden",) or name == "role" and value in ROLES:
            return True
        if name == "aria-hidden" and value == "true":
            return True
        if name == "class" and value:
            if not MARKS.isdisjoint(part.lower() for part in _NAME_PARTS.findall(value)):
                return True
        # Headings, and what they head, are often named after their words: in "related-work" or
        # "cookie-recipes" the last word tells, as it does in "cookie-notice".
        if name == "id" and value and tag not in HEADINGS:
            parts = _NAME_PARTS.findall(value)
            if parts and parts[-1].lower() in MARKS:
                return True
    return False


def _measure(nodes: list[_Node]) -> None:
    """Fill in densities, children before parents."""
    for node in reversed(nodes):
        if node.out:
            continue
        text = sum(len(item) - item.count(" ") for item in node.items if isinstance(item, str))
        node.chars += text
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = next((node for node in nodes if node.tag == "body"), nodes[0])
    linked = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.out or not node.chars:
            continue
        tags, links = max(1, node.tags), max(1, node.link_tags)
        plain = max(1, node.chars - node.link_chars)
        base = math.log(node.chars / plain * node.link_chars + linked * node.chars + math.e)
        spread = node.chars / max(1, node.link_chars) * tags / links
        node.density = node.chars / tags * math.log(max(spread, 1.0) + 1e-9) / math.log(base + 1.0)
        if node.parent is not None:
            node.parent.children_density += node.density


def _own_article(nodes: list[_Node]) -> _Node | None:
    """The element that the page itself declares to be its article.

    Of several, such as teasers beside it, the one that holds more than half
    of their text; without one, the method has to find the article.
    """
    for tag in ("article", "main"):
        declared = [node for node in nodes if node.tag == tag and not node.out and node.chars]
        if declared:
            longest = max(declared, key=lambda node: node.chars)
            outer = sum(node.chars for node in declared if not _inside(node, tag))
            if 2 * longest.chars > outer:
                return longest
    return None


def _inside(node: _Node, tag: str) -> bool:
    while node.parent is not None:
        node = node.parent
        if node.tag == tag:
            return True
    return False


def _article(nodes: list[_Node]) -> _Node:
    """The subtree that holds the article, where the page declares none."""
    body = next((node for node in nodes if node.tag == "body"), nodes[0])
    best = max((node for node in nodes if not node.out), key=lambda n: n.children_density)
    while best is not body and best.parent is not None and best.parent.density >= body.density:
        best = best.parent
    return best


def _is_menu(node: _Node) -> bool:
    """A list or table that is little but links."""
    return (node.tag in ("ul", "ol", "table", "div") and node.link_tags >= 3
            and node.link_chars > 0.8 * node.chars)


def _lines(top: _Node, menus: bool) -> list[str]:
    """The text of a subtree, one line for each block, white space collapsed.

    Lists of links are part of it only with ``menus``.
    """
    lines: list[str] = []
    line: list[str] = []

    def end_line():
        text = _SPACE_RUN.sub(" ", "".join(line)).strip(" ")
        if text:
            lines.append(text)
        line.clear()

    stack: list[tuple[_Node, int]] = [(top, 0)]
    while stack:
        node, i = stack.pop()
        if i == 0 and node.tag in BLOCKS:
            end_line()
        while i < len(node.items):
            item = node.items[i]
            i += 1
            if isinstance(item, str):
                line.append(item)
            elif item.tag == "br":
                line.append(" ")
            elif not item.out and (menus or not _is_menu(item)):
                stack.append((node, i))
                stack.append((item, 0))
                break
        else:
            if node.tag in BLOCKS:
                end_line()
    return lines


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by line feeds."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _measure(tree.nodes)
    own = _own_article(tree.nodes)
    return "\n".join(_lines(own or _article(tree.nodes), menus=own is not None))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points)."""
    def make():
        def extract(html):
            text = main_text(html)
            return text, len(text)
        return extract

    return map_texts(pages, ["page_id", "url"], "html", "text string, n_chars long", make)
