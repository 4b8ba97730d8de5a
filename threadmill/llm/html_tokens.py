"""Tokenize an HTML page into a well-nested stream of block tags and text blocks.

Inline tags, comments, scripts and styles are skipped, and omitted optional end tags are inferred,
so that pages generated from the same template produce the same token structure.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter

from threadmill.llm.wrappers import TEXT, WrapperNode

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<opaque>script|style|title|textarea|template|noscript|iframe|svg)(?=[\s>])[^>]*+"
    r"(?<!/)>.*?(?:</(?P=opaque)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?"""
    r"|<[!?][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])\d+\b|\d{5,}")
_HIDDEN_OR_AD = re.compile(r" (?:hidden|ads?|adsbygoogle|advert\w*|sponsor\w*)(?!\S)")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# HTML phrasing elements, elements treated as void, and the elements each tag implicitly closes.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_EMPTY_TAGS = set(
    "area base body br col embed head hr html input link meta param source track".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}
_PARAGRAPH_CHILD_TAGS = {"button", "label", "select", "option", "span"}


def tokenize(page: str) -> tuple[WrapperNode, list[str]]:
    """Return the page's token tree and the text blocks indexed by its nodes' ``blocks``."""
    tokenizer, position = _HtmlTokenizer(), 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            tokenizer.add_text(page[position : match.start()])
        position = match.end()
        if match["tag"]:
            tokenizer.add_tag(match["tag"].lower(), match["rest"], bool(match["end"]))
    tokenizer.add_text(page[position:])
    tokenizer.end_block()
    page_hash = _hash_text("\n".join(tokenizer.texts))
    for leaf in tokenizer.leaves:
        leaf.page = page_hash
    return tokenizer.open[0], tokenizer.texts


class _HtmlTokenizer:
    def __init__(self) -> None:
        self.open = [WrapperNode("html", is_present=True)]
        self.tags = [""]
        self.texts, self.leaves, self._pieces = [], [], []
        self._in_link = False
        self._linked = 0
        self._open_tags = Counter()

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        self._linked += self._in_link and len(text.strip())

    def add_tag(self, tag: str, attributes: str, is_end: bool) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _INLINE_TAGS or self._is_set_apart(tag, attributes, is_end):
            self.end_block()
            if is_end:
                self._close(tag)
            elif tag not in _EMPTY_TAGS and not attributes.endswith("/"):
                self._open(tag, attributes)

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            leaf = WrapperNode(
                TEXT, is_present=True, blocks=[len(self.texts)], text=_hash_text(text)
            )
            leaf.chars, leaf.linked = len(text), min(self._linked, len(text))
            self.open[-1].parts.append(leaf)
            self.leaves.append(leaf)
            self.texts.append(text)
        self._pieces, self._linked = [], 0

    def _is_set_apart(self, tag: str, attributes: str, is_end: bool) -> bool:
        """Return whether an inline tag marks a hidden element or ad and so needs its own token."""
        if is_end:
            return self.tags[-1] == tag
        return bool(
            attributes and _HIDDEN_OR_AD.search(_build_element_label(tag, attributes))
        )

    def _open(self, tag: str, attributes: str) -> None:
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            self.tags[-1] in tags_to_close
            or self.tags[-1] == "p"
            and tag not in _PARAGRAPH_CHILD_TAGS
        ):
            self._close_innermost()
        # Containers with no id, class or role can only be distinguished by their first child.
        if not (parent := self.open[-1]).parts and parent.label in (
            "div",
            "td",
            "section",
        ):
            parent.label += f"/{tag}"
        parent.parts.append(
            WrapperNode(
                _build_element_label(tag, attributes) if attributes else tag,
                is_present=True,
            )
        )
        self.open.append(parent.parts[-1])
        self.tags.append(tag)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
            self._in_link = False

    def _close_innermost(self) -> str:
        self.open.pop()
        self._open_tags[self.tags[-1]] -= 1
        return self.tags.pop()


def _build_element_label(tag: str, raw_attributes: str) -> str:
    """Build a label from the tag and its id, class and role, stripping page-specific numbers."""
    attributes = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE.findall(raw_attributes.lower())
    }
    raw_names = " ".join(attributes.get(name, "") for name in ("id", "class", "role"))
    names = set(_SERIAL_NUMBER.sub("", raw_names).split())
    if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
        names.add("hidden")
    return " ".join([tag, *sorted(names)])


def _hash_text(text: str) -> int:
    return zlib.crc32(text.encode(errors="replace")) + 1
