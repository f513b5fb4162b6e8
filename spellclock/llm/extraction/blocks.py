"""Parse HTML into text blocks, split at block-level tags and annotated with their DOM paths."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache, reduce
from html import unescape
from operator import or_
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# The open elements that each start tag implicitly closes, unless a scope boundary lies between them.
_IMPLIED_END_TAGS = {
    "a": "a",
    "dd": "dd dt",
    "dt": "dd dt",
    "li": "li",
    "td": "td th",
    "th": "td th",
    "tr": "tr",
}
_SCOPE_BOUNDARY_TAGS = frozenset("dl menu ol table ul".split())
_MAX_UNCLOSED = 16

# Tag names and class, id or role tokens that indicate main content or boilerplate.
MAIN_CONTENT_NAMES = ("article", "content", "entry", "main", "post", "story")
BOILERPLATE_BY_REGION = {
    "advert": "ad ads adsbygoogle advert advertisement advertising adverts banner cta promo sponsor sponsored",
    "comments": "comment comments discussion disqus replies reply respond responses",
    "footer": "contentinfo copyright foot footer ftr",
    "form": "form login newsletter search signup subscribe",
    "header": "hdr header masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "share": "recommended related share sharing social teaser",
    "sidebar": "aside complementary rail side sidebar trending widget",
}
BOILERPLATE_NAMES = tuple(" ".join(BOILERPLATE_BY_REGION.values()).split())

# A path is a bitmask: each block-level tag and known name has its own bit; other names are hashed into shared bits.
_KNOWN_NAMES = [
    *(f"<{tag}>" for tag in sorted(_BLOCK_TAGS)),
    *MAIN_CONTENT_NAMES,
    *BOILERPLATE_NAMES,
]
_BIT_BY_NAME = {name: 1 << index for index, name in enumerate(_KNOWN_NAMES)}
KNOWN_BITS, HASHED_BITS = len(_KNOWN_NAMES), 32
_BOILERPLATE_MASK = sum(
    _BIT_BY_NAME[name]
    for name in BOILERPLATE_NAMES
    if name not in BOILERPLATE_BY_REGION["header"].split()
)
_WRAPPER_SHARE_THRESHOLD = 0.6

_TAG = r"""(/?)([A-Za-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)"""
_COMMENT = r"!--.*?(?:-->|\Z)"
_DECLARATION = r"[!?/][^>]*(?:>|\Z)"
_MARKUP = re.compile(f"<(?:{_TAG}|{_COMMENT}|{_DECLARATION})", re.DOTALL)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as `has-sidebar` describe what an element contains rather than its role.
_MODIFIER_CLASS_NAME = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_LONG_CHAR_REFERENCE = re.compile(r"&#(\d{8,});?")


class Block(NamedTuple):
    """A run of text between block-level tags.

    Attributes:
        path: bitmask of the tags and names of all enclosing elements.
        depth: number of enclosing block-level elements.
        climb: number of the previous block's enclosing block-level elements that closed before this block.
        parent, grandparent: ids of the two nearest block-level ancestors of the block's own element.
        link_share: link density, the fraction of characters that are inside links.
    """

    text: str
    path: int
    depth: int
    climb: int
    parent: int
    grandparent: int
    link_share: float


def path_bits(names: Iterable[str]) -> int:
    """Encode names as a path bitmask. Tags are written with angle brackets, such as `<p>`."""
    bits = 0
    for name in names:
        bits |= (
            _BIT_BY_NAME.get(name)
            or 1 << KNOWN_BITS + zlib.crc32(name.encode()) % HASHED_BITS
        )
    return bits


def parse_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with character references decoded and whitespace collapsed.

    Tolerates unclosed, unmatched and truncated tags. Runs in time linear in the page length.
    """
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        tag = tag and tag.lower()
        if is_end_tag:
            parser.close(tag)
        elif tag in _RAW_END_TAG_PATTERNS and not attributes.endswith("/"):
            position = _RAW_END_TAG_PATTERNS[tag].search(html, position).end()
        elif tag:
            parser.open(tag, attributes)
    parser.add_text(html[position:])
    parser.end_block()
    return _strip_wrapper_names(parser.blocks)


def _strip_wrapper_names(blocks: list[Block]) -> list[Block]:
    """Clear boilerplate bits set by page-wide wrappers, such as a form or `sidebar-layout`, as they carry no signal.

    A name is treated as a wrapper if it covers an `<h1>` and most of the page's text.
    """
    candidate_mask = reduce(
        or_,
        (
            block.path & _BOILERPLATE_MASK
            for block in blocks
            if block.path & _BIT_BY_NAME["<h1>"]
        ),
        0,
    )
    if not candidate_mask:
        return blocks
    min_chars, wrapper_mask = (
        _WRAPPER_SHARE_THRESHOLD * sum(len(block.text) for block in blocks),
        0,
    )
    for bit in (bit for bit in _BIT_BY_NAME.values() if bit & candidate_mask):
        wrapper_mask |= bit * (
            sum(len(block.text) for block in blocks if block.path & bit) >= min_chars
        )
    return [block._replace(path=block.path & ~wrapper_mask) for block in blocks]


class _Element(NamedTuple):
    tag: str
    path: int
    is_mute: bool
    depth: int
    # Ids of the nearest block-level element and its two nearest block-level ancestors.
    lineage: tuple[int, int, int]


class _PageParser:
    """Tracks the stack of open elements and accumulates parsed blocks."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_Element("", 0, False, 0, (0, 0, 0))]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._path = -1
        self._link_chars = 0
        self._lowest_depth = 0
        self._elements = 0

    def add_text(self, text: str) -> None:
        if self._stack[-1].is_mute:
            return
        if "&" in text:
            text = unescape(
                _LONG_CHAR_REFERENCE.sub(
                    lambda match: f"&#{match[1].lstrip('0')[:8] or 0};", text
                )
            )
        self._parts.append(text)
        if text and not text.isspace():
            self._path &= self._stack[-1].path
            self._link_chars += len(text) if self._open_tags["a"] else 0

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            self._close_implied(["p"])
        if tag in _IMPLIED_END_TAGS:
            self._close_implied(_IMPLIED_END_TAGS[tag].split())
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            return
        parent, (bits, skip_text) = self._stack[-1], _classify_element(tag, attributes)
        self._elements += 1
        self._open_tags[tag] += 1
        lineage = (self._elements, *parent.lineage[:2]) if is_block else parent.lineage
        self._stack.append(
            _Element(
                tag,
                parent.path | bits,
                parent.is_mute or skip_text,
                parent.depth + is_block,
                lineage,
            )
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif self._stack[-1].tag in _BLOCK_TAGS and tag not in _NON_TEXT_TAGS:
            return
        while self._open_tags[tag]:
            closed_tag = self._stack.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._lowest_depth = min(self._lowest_depth, self._stack[-1].depth)

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            element = self._stack[-1]
            levels_closed = (
                self.blocks[-1].depth - self._lowest_depth if self.blocks else 0
            )
            link_share = min(self._link_chars / len(text), 1.0)
            self.blocks.append(
                Block(
                    text,
                    self._path,
                    element.depth,
                    levels_closed,
                    *element.lineage[1:],
                    link_share,
                )
            )
            self._lowest_depth = element.depth
        self._parts, self._path, self._link_chars = [], -1, 0

    def _close_implied(self, tags: list[str]) -> None:
        if any(self._open_tags[tag] for tag in tags):
            for element in reversed(self._stack[-_MAX_UNCLOSED:]):
                if element.tag in tags:
                    self.close(element.tag)
                if element.tag in tags or element.tag in _SCOPE_BOUNDARY_TAGS:
                    return


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's own path bits and whether to skip its text (hidden or non-text elements)."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = [f"<{tag}>"] * (tag in _BLOCK_TAGS) + [tag] * (tag in _BIT_BY_NAME)
    if tag not in ("html", "body"):
        identifiers = " ".join(values.get(name, "") for name in ("class", "id", "role"))
        names += map(
            str.lower, _NAME_PART.findall(_MODIFIER_CLASS_NAME.sub("", identifiers))
        )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return path_bits(names), tag in _NON_TEXT_TAGS or is_hidden and tag not in (
        "html",
        "body",
    )
