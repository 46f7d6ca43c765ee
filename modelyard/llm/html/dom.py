"""A lenient HTML parser that builds a tree of block elements and text blocks.

All pages in a batch share flat lists in document order, so a subtree is a contiguous range of node
indices. Inline elements and elements without text produce no nodes. A text block inherits hints
from inline elements only if they contain all of its text.
"""

import re
from collections import Counter
from collections.abc import Iterable
from functools import reduce
from html import unescape
from operator import or_
from typing import NamedTuple

import numpy as np

# Block-level tags grouped by role. Custom elements (hyphenated tag names) are treated as "box".
NODE_KINDS = {
    "text": "",
    "box": "div center hgroup details summary",
    "section": "section",
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "quote": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "footer": "footer address",
    "nav": "nav menu",
    "aside": "aside dialog",
    "form": "form fieldset legend",
}
# Keywords in a tag name, class, id or role that suggest an element's purpose.
HINTS = {
    "content": "article articlebody body content entry main post story text prose blog",
    "header": "header masthead topbar head hdr logo brand branding",
    "menu": "nav navbar navigation menu menubar topnav breadcrumb crumb pagination pager skip toc",
    "footer": "footer foot ftr contentinfo copyright colophon legal imprint bottom",
    "sidebar": "aside sidebar side rail widget complementary related recommended popular trending",
    "notice": "cookie consent gdpr notice popup modal overlay dialog alert alertdialog paywall",
    "advert": "ad advert advertisement advertising adsense adsbygoogle adslot sponsor sponsored"
    " promo banner",
    "comment": "comment commentlist disqus discussion reply replies respond response thread",
    "extra": "share sharing social tag byline meta toolbar",
    "form": "form newsletter subscribe signup login search",
}

_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(NODE_KINDS.values()) for tag in tags.split()
}
_HINT_BIT_BY_WORD = {
    word + plural: 1 << bit
    for bit, words in enumerate(HINTS.values())
    for word in words.split()
    for plural in ("", "s")
}
_TEXT, _BOX = 0, 1
_NO_INLINE = ("", 0)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_FORM_CONTROL_TAGS = frozenset("button input select textarea".split())
_DOCUMENT_TAGS = frozenset("html head body".split())
# Elements whose id is usually a slug generated from heading text.
_ANCHOR_TARGET_TAGS = frozenset("h1 h2 h3 h4 h5 h6 span".split())
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag closes implicitly. Other block tags close only <p>.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Classes such as "has-sidebar", "border-bottom" and "category-social" describe an element's
# surroundings, style or topic rather than its purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|no|with|without|align|border|margin|padding|rounded)[-_]\S+"
    r"|(?<!\S)(?:category|tag)-(?!(?:cloud|links|list|menu|nav)\b)\S+"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(\d{9,});?")


def hint_mask(*names: str) -> int:
    """Return the bitmask for the given ``HINTS`` names."""
    return sum(1 << list(HINTS).index(name) for name in names)


class DomForest(NamedTuple):
    """The DOM nodes of a batch of pages. A root is its own parent, and only leaves have text."""

    texts: list[str]
    parents: np.ndarray
    ends: np.ndarray
    depths: np.ndarray
    kinds: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray

    def roots(self) -> np.ndarray:
        """Return the index of each page's root node."""
        return np.flatnonzero(self.depths == 0)

    def of_kind(self, *names: str) -> np.ndarray:
        """Return a mask of the nodes that have one of the given ``NODE_KINDS``."""
        return np.isin(self.kinds, [list(NODE_KINDS).index(name) for name in names])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, or its root if there is none."""
        ancestors = np.where(mask, np.arange(len(mask)), self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def page_texts(self, keep_mask: np.ndarray) -> list[str]:
        """Join the text blocks of the selected nodes with newlines, giving one string per page."""
        nodes = np.flatnonzero(keep_mask)
        pages = np.split(nodes, np.searchsorted(nodes, self.roots()[1:]))
        return [
            "\n".join(filter(None, (self.texts[n] for n in page.tolist())))
            for page in pages
        ]


def _parse_element_hints(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether the element is hidden."""
    names, is_hidden = [tag], False
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "role", "itemprop") or (
            name == "id" and tag not in _ANCHOR_TARGET_TAGS
        ):
            names.append(_MODIFIER_CLASS_PATTERN.sub("", value))
        elif name == "style":
            is_hidden |= bool(_HIDDEN_STYLE_PATTERN.search(value))
        else:
            is_hidden |= name == "hidden" or (name, value) == ("aria-hidden", "true")
    return (
        sum(
            {
                _HINT_BIT_BY_WORD.get(w.lower(), 0)
                for w in _NAME_WORD_PATTERN.findall(" ".join(names))
            }
        ),
        is_hidden,
    )


def _unescape_html(text: str) -> str:
    """Decode character references, including numeric ones too long for ``int`` to parse."""
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]};", text
        )
    )


class _DomBuilder:
    """Accumulates nodes page by page. Each node is a list in the field order of ``DomForest``."""

    TEXT, PARENT, END, DEPTH, KIND, HINTS, LINK_CHARS, CONTROLS = range(8)

    def __init__(self):
        self.nodes, self._described = [], {}
        self._pieces, self._link_chars = [], 0
        # The current block's open inline element with hints, and the hints on its text fragments.
        self._inline = _NO_INLINE
        self._piece_hints = set()

    def add_page(self, html: str) -> None:
        root = len(self.nodes)
        self.nodes.append(["", root, 0, 0, _BOX, 0, 0, 0])
        # Stack of open elements as (tag, node index); the index is None if the content is skipped.
        self._stack, self._n_open, self._link_depth = [("", root)], Counter(), 0
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups()
            if not tag or (tag := tag.lower()) in _DOCUMENT_TAGS:
                continue
            if closing_slash:
                self._end_tag(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            else:
                self._start_tag(tag, attributes)
        self._add_text(html[position:])
        while len(self._stack) > 1:
            self._close()
        self._end_block()
        self.nodes[root][self.END] = len(self.nodes)

    def _add_text(self, text: str) -> None:
        if self._stack[-1][1] is not None:
            self._pieces.append(_unescape_html(text) if "&" in text else text)
            if visible_chars := len(self._pieces[-1].strip()):
                self._piece_hints.add(self._inline[1])
                self._link_chars += visible_chars if self._link_depth else 0

    def _end_block(self) -> None:
        parent = self._stack[-1][1]
        if self._pieces and parent is not None:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._link_chars, len(text))
                end = len(self.nodes) + 1
                hints = 0 if 0 in self._piece_hints else reduce(or_, self._piece_hints)
                self.nodes.append(
                    [text, parent, end, len(self._stack), _TEXT, hints, link_chars, 0]
                )
            self._pieces, self._link_chars, self._piece_hints = [], 0, set()
        if parent is not None:
            self._inline = _NO_INLINE

    def _start_tag(self, tag: str, attributes: str) -> None:
        kind = _KIND_BY_TAG.get(tag, _BOX if "-" in tag else None)
        if kind is not None:
            while self._stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close()
        parent = self._stack[-1][1]
        if tag in _FORM_CONTROL_TAGS and parent is not None:
            self.nodes[parent][self.CONTROLS] += 1
        if tag in _VOID_TAGS or (
            kind is None and tag != "a" and attributes.endswith("/")
        ):
            if tag in ("br", "hr"):
                self._end_block()
            return
        if (tag, attributes) not in self._described:
            self._described[tag, attributes] = _parse_element_hints(tag, attributes)
        hints, is_hidden = self._described[tag, attributes]
        if parent is None or is_hidden or tag in _SKIPPED_TAGS:
            self._open(tag, None)
        elif kind is not None:
            self._end_block()
            self.nodes.append(["", parent, 0, len(self._stack), kind, hints, 0, 0])
            self._open(tag, len(self.nodes) - 1)
        elif tag == "a":
            self._link_depth = len(self._stack) if "href" in attributes.lower() else 0
        elif hints and self._inline == _NO_INLINE:
            self._inline = (tag, hints)

    def _open(self, tag: str, node_index: int | None) -> None:
        self._stack.append((tag, node_index))
        self._n_open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if self._n_open.get(tag):
            while self._close() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag == self._inline[0]:
            self._inline = _NO_INLINE
        elif tag in ("p", "br"):
            self._end_block()

    def _close(self) -> str:
        """Close the innermost element, collapsing it to a leaf if it holds only one text block."""
        self._end_block()
        tag, node_index = self._stack.pop()
        self._n_open[tag] -= 1
        if self._link_depth > len(self._stack):
            self._link_depth = 0
        if node_index is None:
            return tag
        node = self.nodes[node_index]
        n_descendants = len(self.nodes) - node_index - 1
        if n_descendants == 0:
            self.nodes[node[self.PARENT]][self.CONTROLS] += self.nodes.pop()[
                self.CONTROLS
            ]
        elif n_descendants == 1 and self.nodes[-1][self.KIND] == _TEXT:
            block = self.nodes.pop()
            node[self.TEXT], node[self.LINK_CHARS] = (
                block[self.TEXT],
                block[self.LINK_CHARS],
            )
            node[self.HINTS] |= block[self.HINTS]
        node[self.END] = len(self.nodes)
        return tag


def parse_pages(pages: Iterable[str]) -> DomForest:
    """Parse one or more complete pages into a forest. Accepts any text, even malformed HTML."""
    builder = _DomBuilder()
    for html in pages:
        builder.add_page(html)
    texts, *numeric_fields = zip(*builder.nodes)
    return DomForest(list(texts), *np.array(numeric_fields, np.int64))
