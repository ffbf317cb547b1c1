"""A lenient, single-pass HTML parser that builds a tree of layout nodes and their text blocks.

Plain paragraphs, headings and list items are treated as content of the enclosing node rather than as nodes, so
pages that share a template have the same tree regardless of article length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tag names, grouped by parsing behaviour.
RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noframes|noembed"
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address caption figcaption summary".split()
)
GROUPING_TAGS = set(
    "ul ol dl table thead tbody tfoot tr td th figure hgroup details center fieldset".split()
)
LAYOUT_TAGS = set(
    "div section article main header footer nav aside form menu dialog".split()
)
BLOCK_TAGS = PROSE_TAGS | GROUPING_TAGS | LAYOUT_TAGS
BOILERPLATE_TAGS = set(
    "nav aside footer menu dialog button select svg template object video audio canvas".split()
)
# Open elements that a start tag implicitly closes, innermost first.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright foot footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Words indicating that a name describes the page rather than a boilerplate element, as in "has-sidebar".
QUALIFIERS = {"has", "with", "without", "no", "tag", "category"}

TOKEN = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (?P<raw>{RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</(?P=raw)[^>]*>?|\Z)
            | (/?)([a-z][^\s/>]*)([^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*)>?
            | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
DIGITS = re.compile(r"[0-9]+")

# A node with at least this fraction of its text in links is treated as a menu.
MENU_LINK_DENSITY = 0.7
# Markup-based confidence that a node is boilerplate. SUSPECTED can be a false positive on a whole-page wrapper.
UNMARKED, SUSPECTED, CERTAIN = range(3)


@dataclass(slots=True, eq=False)
class LayoutNode:
    """A layout element. Its `key` is a hash of its path from the root and is stable across pages."""

    key: int
    label: str
    parent: LayoutNode | None
    mark: int = UNMARKED
    in_article: bool = False
    in_main: bool = False
    opens_article: bool = False
    has_title: bool = False
    children: dict[str, int] = field(default_factory=dict)
    characters: int = 0
    link_characters: int = 0


class Page(NamedTuple):
    """A parsed page: layout nodes (parents first) and (node, text) blocks in document order."""

    branches: list[LayoutNode]
    blocks: list[tuple[LayoutNode, str]]

    def article_by_markup(self) -> set[LayoutNode]:
        """Return the candidate article nodes, based only on this page's markup."""
        unmarked = [node for node in self.branches if node.mark == UNMARKED]
        candidates = (
            [node for node in unmarked if node.in_article]
            or [node for node in unmarked if node.in_main]
            or unmarked
        )
        return {
            node
            for node in candidates
            if node.opens_article
            or node.link_characters < MENU_LINK_DENSITY * node.characters
        }


class Element(NamedTuple):
    label: str
    mark: int
    role: str
    is_named: bool


def parse_page(html: str) -> Page:
    builder, position = _PageBuilder(), 0
    for token in TOKEN.finditer(html):
        if token.start() > position:
            builder.add_text(html[position : token.start()])
        position = token.end()
        _, closing, tag, attributes = token.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.page


class _PageBuilder:
    def __init__(self) -> None:
        root = LayoutNode(0, "body", None)
        self.page = Page([root], [])
        # Sentinel node for inline boilerplate, whose text is skipped without ending the enclosing block.
        self.hidden = LayoutNode(0, "", None, CERTAIN)
        self.stack: list[tuple[str, LayoutNode]] = [("", root)]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.in_link = False
        self.has_article = False

    def add_text(self, text: str) -> None:
        if self.stack[-1][1] is self.hidden:
            return
        self.pieces.append(unescape(text))
        if self.in_link:
            self.stack[-1][1].link_characters += len(self.pieces[-1].strip())

    def end_block(self) -> None:
        if self.pieces and self.stack[-1][1] is not self.hidden:
            text = " ".join("".join(self.pieces).lstrip("\ufeff").split())
            node = self.stack[-1][1]
            self.pieces.clear()
            if text:
                node.characters += len(text)
                self.page.blocks.append((node, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._open_element(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS or tag in BOILERPLATE_TAGS:
            if self.open_tags[tag]:
                while self._pop() != tag:
                    pass
        elif self.stack[-1][0] == tag:
            self._pop()

    def _open_element(self, tag: str, attributes: str) -> None:
        element = (
            not attributes and BARE_ELEMENTS.get(tag) or _parse_element(tag, attributes)
        )
        if tag in BLOCK_TAGS:
            self.end_block()
            for implied_end_tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self.stack[-1][0] == implied_end_tag:
                    self._pop()
        elif attributes.endswith("/") or not (element.mark or self.open_tags[tag]):
            return
        node = self.stack[-1][1]
        is_layout = tag in LAYOUT_TAGS or tag in GROUPING_TAGS and not node.in_article
        if node is self.hidden or tag not in BLOCK_TAGS:
            node = self.hidden
        elif element.mark or is_layout or element.is_named:
            node = self._add_branch(node, tag, element)
        node.has_title |= tag == "h1"
        self.stack.append((tag, node))
        self.open_tags[tag] += 1

    def _add_branch(self, parent: LayoutNode, tag: str, element: Element) -> LayoutNode:
        ordinal = parent.children[element.label] = (
            parent.children.get(element.label, 0) + 1
        )
        key = xxh3_64_intdigest(f"{element.label} {ordinal}".encode(), parent.key) >> 1
        is_article = "article" in (tag, element.role)
        is_main = "main" in (tag, element.role)
        mark = max(parent.mark, element.mark)
        if "header" in element.label and not (parent.in_article or parent.in_main):
            mark = max(mark, SUSPECTED)
        if (
            mark == SUSPECTED
            and not element.mark
            and (is_main or is_article)
            and not self.has_article
        ):
            mark = UNMARKED
        self.has_article |= (is_main or is_article) and not mark
        in_article = parent.in_article or is_article
        in_main = parent.in_main or is_main
        self.page.branches.append(
            LayoutNode(
                key,
                element.label,
                parent,
                mark,
                in_article,
                in_main,
                is_article or is_main,
            )
        )
        return self.page.branches[-1]

    def _pop(self) -> str:
        tag = self.stack[-1][0]
        if tag in BLOCK_TAGS:
            self.end_block()
            self.in_link = False
        self.stack.pop()
        self.open_tags[tag] -= 1
        return tag


def _parse_element(tag: str, attributes: str) -> Element:
    values = {
        name: "".join(parts) for name, *parts in ATTRIBUTE.findall(attributes.lower())
    }
    names = sorted(
        set(DIGITS.sub("", f"{values.get('class', '')} {values.get('id', '')}").split())
    )
    word_sets = (
        set(re.findall("[a-z]+", name)) for name in [*names, values.get("role", "")]
    )
    matched_keywords = set().union(
        *(
            words & BOILERPLATE_KEYWORDS
            for words in word_sets
            if not words & QUALIFIERS and len(words) < 4
        )
    )
    is_hidden = "hidden" in values or HIDDEN_STYLE.search(values.get("style", ""))
    if (
        tag in BOILERPLATE_TAGS
        or is_hidden
        or matched_keywords & {"comment", "comments", "related"}
    ):
        mark = CERTAIN
    else:
        mark = SUSPECTED if tag == "form" or matched_keywords else UNMARKED
    return Element(".".join([tag, *names]), mark, values.get("role", ""), bool(names))


BARE_ELEMENTS = {
    tag: _parse_element(tag, "")
    for tag in [*BLOCK_TAGS, "b", "i", "em", "strong", "span", "code"]
}
