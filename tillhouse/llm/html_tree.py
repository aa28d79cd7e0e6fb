"""Parse possibly malformed HTML into a tree of block elements with visible text as the leaves.

Parsing never fails and takes linear time. Omitted end tags are inferred and unmatched ones ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

TEXT_TAG = "#text"
HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

# HTML tags, grouped by how they affect a page's text.
BLOCK_TAGS = (
    *HEADING_TAGS,
    *"""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul
    """.split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
_FORM_CONTROL_TAGS = frozenset(["button", "input", "label", "select"])

# The open elements that each start tag implicitly closes. By default a block closes only <p>.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(BLOCK_TAGS, {"p"}),
    **dict.fromkeys(HEADING_TAGS, {"p", *HEADING_TAGS}),
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    **dict.fromkeys(
        ["tbody", "tfoot"], {"p", "td", "th", "tr", "thead", "tbody", "caption"}
    ),
    "li": {"p", "li"},
    "tr": {"p", "td", "th", "tr", "caption"},
}

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | ({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>(?:[^<]++|<(?!/\1[\s/>]))*+[^>]*+>?
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python rejects very long integer strings, so decimal character references are truncated to eight
# digits, which is still out of the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*+")


@dataclass
class Node:
    """A block element with its class, id and role values in ``names``, or a ``text`` leaf."""

    tag: str
    parent: int
    depth: int
    names: str = ""
    text: str = ""
    link_share: float = 0.0
    controls: int = 0


class _OpenElement(NamedTuple):
    """An unclosed element. ``block`` is the index of the node that its content is added to."""

    tag: str
    block: int
    in_link: bool
    is_hidden: bool


def parse_page(html: str) -> list[Node]:
    """Return nodes in document order, root first, with entities decoded and whitespace collapsed."""
    builder = _TreeBuilder()
    position = int(html.startswith("\ufeff"))
    for markup in _MARKUP_PATTERN.finditer(html):
        start, end = markup.span()
        if position < start:
            builder.add_text(html[position:start])
        position = end
        _, closing_slash, tag, attributes = markup.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    def __init__(self) -> None:
        self.nodes = [Node("body", -1, 0)]
        self.stack = [_OpenElement("", 0, False, False)]
        self.open_tags: Counter[str] = Counter()
        self.run: list[str] = []
        self.linked = 0
        self.after_break = False

    def add_text(self, raw: str) -> None:
        context = self.stack[-1]
        if not context.is_hidden:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#0\1", raw))
                if "&" in raw
                else raw
            )
            self.run.append(text)
            self.linked += len(text.strip()) if context.in_link else 0
            self.after_break = self.after_break and text.isspace()

    def end_run(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                leaf = self._add_node(TEXT_TAG)
                leaf.text, leaf.link_share = text, min(self.linked / len(text), 1.0)
            self.run, self.linked = [], 0

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self.nodes[self.stack[-1].block].controls += 1
        if tag in _VOID_TAGS or (
            tag in _NON_TEXT_TAGS and raw_attributes.endswith("/")
        ):
            return self._add_void(tag)
        names, is_hidden = (
            _parse_attributes(raw_attributes) if raw_attributes else ("", False)
        )
        is_hidden = tag in _NON_TEXT_TAGS or (is_hidden and tag not in ("html", "body"))
        is_block = tag in _IMPLIED_END_TAGS
        if is_block and self.stack[-1].tag not in _NON_TEXT_TAGS:
            self.end_run()
            while self.nodes[self.stack[-1].block].tag in _IMPLIED_END_TAGS[tag]:
                self._pop()
        elif tag == "a":
            self.close(tag)
        elif not (is_block or is_hidden or self.open_tags[tag]):
            return
        _, block, in_link, is_parent_hidden = self.stack[-1]
        if is_block:
            block = len(self.nodes)
            self._add_node(tag).names = names
        in_link = in_link or (tag == "a" and "href" in raw_attributes.lower())
        self.stack.append(
            _OpenElement(tag, block, in_link, is_parent_hidden or is_hidden)
        )
        self.open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_run()

    def _add_void(self, tag: str) -> None:
        """Treat one ``<br>`` as a space. Two in a row, or an ``<hr>``, end the text block."""
        if tag == "hr" or (tag == "br" and self.after_break):
            self.end_run()
        elif tag == "br":
            self.add_text(" ")
            self.after_break = True

    def _pop(self) -> str:
        tag, _, _, is_hidden = self.stack[-1]
        if tag in _IMPLIED_END_TAGS and not is_hidden:
            self.end_run()
        self.stack.pop()
        self.open_tags[tag] -= 1
        return tag

    def _add_node(self, tag: str) -> Node:
        parent = self.stack[-1].block
        self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1))
        return self.nodes[-1]


def _parse_attributes(raw: str) -> tuple[str, bool]:
    """Return an element's joined class, id, role and itemprop values, and whether it is hidden."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw)
    }
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    return names, "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
