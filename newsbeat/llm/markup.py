"""Extraction of text lines from an HTML page, with the structural context of each line."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Element centrality: outside the main content, inside it, or inside an article.
OUTSIDE, MAIN, ARTICLE = range(3)

# Tags grouped by how they affect line splitting.
_PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre caption figcaption".split()
)
_TEXT_BLOCK_TAGS = _PARAGRAPH_TAGS | set(
    "ul ol dl blockquote figure table thead tbody tfoot tr td th".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | set(
    """html body main article section div header footer nav aside form fieldset address details
    summary dialog menu center hgroup hr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes, within the nearest list or table.
_IMPLIED_END_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_SCOPE_BOUNDARY_TAGS = frozenset("ul ol dl menu table".split())

# Elements whose text is never rendered as prose, and boilerplate elements around an article.
_IGNORED_TAGS = frozenset(
    "noscript template svg canvas object audio video select button".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())

# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related share sidebar social sponsor sponsored
    subscribe""".split()
)

_TOKEN = re.compile(
    r"""([^<]+|<(?![a-z!?/]))
    |<!--.*?(?:-->|\Z)
    |<(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\2[^>]*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    |<[^>]*>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LONG_NUMBER = re.compile(r"(?<=-)\d\d+")
_NAME_WORD = re.compile(r"\b(?:has|no|with)[-_]\S*|([a-z]+)")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: Element | None = None
    name: str = ""
    unseen: bool = False
    furniture: bool = False
    centrality: int = OUTSIDE
    # The nearest enclosing container (a block that is not body text), possibly this element.
    box: Element | None = None
    block: Element | None = None
    # For a container, a hash of the tags and classes of the containers on its path from the root.
    path: int = 0


class Line(NamedTuple):
    text: str
    block: Element
    is_link: bool

    @property
    def is_paragraph(self) -> bool:
        """Whether the line is in a text block that has no class attribute."""
        return self.block.tag in _TEXT_BLOCK_TAGS and not self.block.name

    @property
    def slot(self) -> int:
        """A key shared by lines in the same template position, within or across pages."""
        return 2 * self.block.box.path + (self.block.tag in _TEXT_BLOCK_TAGS)


def parse_page_lines(html: str) -> list[Line]:
    """Return the page's lines in order, unescaped and whitespace-normalised. Accepts any text."""
    return _Parser().read(html)


class _Parser:
    def __init__(self) -> None:
        root = Element("")
        root.box = root.block = root
        self.stack = [root]
        self.elements = []
        self.open = Counter()
        self.lines = []
        self.parts = []
        self.unlinked = False

    def read(self, html: str) -> list[Line]:
        for text, _, closing, tag, attributes in _TOKEN.findall(html):
            if text and not self.stack[-1].unseen:
                self.parts.append(unescape(text))
                self.unlinked = (
                    self.unlinked or not self.open["a"] and any(map(str.isalnum, text))
                )
            elif tag:
                tag = tag.lower()
                if self.parts and (tag in _BLOCK_TAGS or tag == "br"):
                    self._end_line()
                if closing:
                    self._close(tag)
                else:
                    self._start(tag, attributes)
        self._end_line()
        for element in self.elements:
            element.furniture = element.furniture or element.parent.furniture
        return self.lines

    def _end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append(Line(text, self.stack[-1].block, not self.unlinked))
        self.parts, self.unlinked = [], False

    def _close(self, tag: str) -> None:
        target_depth = self.open[tag] - 1
        while self.open[tag] > target_depth >= 0:
            self.open[self.stack.pop().tag] -= 1

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self.open["p"]:
            self._close("p")
        if sibling_tags := _IMPLIED_END_TAGS.get(tag):
            stop_tags = (
                ancestor.tag
                for ancestor in reversed(self.stack)
                if ancestor.tag in sibling_tags or ancestor.tag in _SCOPE_BOUNDARY_TAGS
            )
            if (nearest_tag := next(stop_tags, None)) in sibling_tags:
                self._close(nearest_tag)
        if tag in _VOID_TAGS or tag == "svg" and attributes.endswith("/"):
            return

        parent = self.stack[-1]
        element = Element(
            tag,
            parent,
            "",
            parent.unseen or tag in _IGNORED_TAGS,
            tag in _BOILERPLATE_TAGS,
        )
        words = self._describe(element, attributes) if attributes else ()
        is_main = tag == "main" or "role=main" in words
        centrality = ARTICLE if tag == "article" else MAIN if is_main else OUTSIDE
        element.centrality = max(parent.centrality, centrality)
        element.furniture |= (
            tag == "header" or "header" in words
        ) and not parent.centrality
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.box = parent.box
        if tag in _BLOCK_TAGS and (
            tag not in _TEXT_BLOCK_TAGS or element.name and tag not in _PARAGRAPH_TAGS
        ):
            # Numbers in class names, and classes on <html> or <body>, tend to vary between pages.
            class_name = (
                "" if tag in ("html", "body") else _LONG_NUMBER.sub("", element.name)
            )
            element.box, element.path = element, zlib.crc32(
                f"{tag}.{class_name}".encode(), parent.box.path
            )
        self.stack.append(element)
        self.elements.append(element)
        self.open[tag] += 1
        if is_main or tag == "body" or tag == "h1" and parent.centrality == ARTICLE:
            # Ancestors of the main content are wrappers, even if their names suggest boilerplate.
            for wrapper in self.stack:
                wrapper.furniture = wrapper.tag in ("aside", "nav", "footer")
        element.unseen |= element.furniture and tag not in _BLOCK_TAGS

    @staticmethod
    def _describe(element: Element, attributes: str) -> set[str]:
        """Update `element` from its attributes and return the words in its class, id and role."""
        values = {
            key: "".join(value)
            for key, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        element.name, role = values.get("class", ""), values.get("role", "")
        words = set(_NAME_WORD.findall(f"{element.name} {values.get('id', '')} {role}"))
        element.furniture |= not words.isdisjoint(_BOILERPLATE_WORDS)
        style = values.get("style", "").replace(" ", "")
        element.unseen |= "hidden" in values or "display:none" in style
        return words | {f"role={role}"}
