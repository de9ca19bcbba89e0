"""Split an HTML page into text blocks with a lenient, single-pass, linear-time parser."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from operator import itemgetter
from typing import NamedTuple

# HTML element categories: inline, void (no content), raw text (content is not markup), and
# hidden (content is not rendered as page text).
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
    "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "button iframe noscript script select style svg template".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset("iframe noembed noscript script style textarea title".split())
HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Maximum number of names in an element's path; those of the nearest ancestors are kept.
MAX_PATH_NAMES = 48

_MARKUP = re.compile(
    r"<(?:(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*)(?:>|\Z)"
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|\S*))?")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class Element:
    """A parsed HTML element.

    ``path`` maps each tag and class name of the element and its ancestors to its greatest depth.
    """

    tag: str = ""
    depth: int = 0
    block_depth: int = 0
    path: dict[str, int] = field(default_factory=dict)
    is_hidden: bool = False
    is_link: bool = False


class Block(NamedTuple):
    """A run of text between two block boundaries, with its enclosing element."""

    text: str
    element: Element
    link_share: float
    # The lowest common ancestor of this block and the previous one.
    shared: Element


def split_blocks(html: str) -> list[Block]:
    """Return a page's visible blocks in order, with entities decoded and whitespace collapsed."""
    state, position = _ParserState(), 0
    while markup := _MARKUP.search(html, position):
        state.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            state.close(tag)
        elif tag in RAW_TEXT_TAGS and not attributes.endswith("/"):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        else:
            state.open(tag, attributes)
    state.add_text(html[position:])
    state.end_block()
    return state.blocks


class _ParserState:
    """Tracks the stack of open elements and the current block while parsing a page."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._texts: list[str] = []
        self._holder: Element | None = None
        self._link_chars = self._shared_depth = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not text or element.is_hidden:
            return
        text = unescape(text)
        self._texts.append(text)
        if text and not text.isspace():
            self._link_chars += len(text) * element.is_link
            if self._holder is None:
                self._holder = element
            elif element is not self._holder:
                self._holder = self._stack[element.block_depth]

    def end_block(self) -> None:
        if self._holder:
            text = " ".join("".join(self._texts).split())
            link_density = min(self._link_chars / len(text), 1.0)
            common_ancestor = self._stack[self._shared_depth]
            self.blocks.append(Block(text, self._holder, link_density, common_ancestor))
            self._shared_depth = self._holder.block_depth
        self._texts, self._holder, self._link_chars = [], None, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            if not self._stack[-1].is_hidden:
                self.end_block()
            tags_to_close = () if tag == "br" else ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (
                self._stack[self._stack[-1].block_depth].tag in tags_to_close
                and not self._in_unseen()
            ):
                self._pop_to(self._stack[-1].block_depth)
        if (
            tag in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        parent, depth = self._stack[-1], len(self._stack)
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        if tag in ("html", "body"):
            path, is_hidden = {}, False
        else:
            path = parent.path | dict.fromkeys(
                (*names, tag, f"{parent.tag}>{tag}"), depth
            )
        if len(path) > MAX_PATH_NAMES:
            path = dict(sorted(path.items(), key=itemgetter(1))[-MAX_PATH_NAMES:])
        self._depths[tag].append(depth)
        self._stack.append(
            Element(
                tag,
                depth,
                parent.block_depth if tag in INLINE_TAGS or parent.is_hidden else depth,
                path,
                parent.is_hidden or is_hidden or tag in HIDDEN_TAGS,
                parent.is_link or (tag == "a" and "href" in attributes.lower()),
            )
        )

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag``, unless it is inline and contains an open block."""
        depths = self._depths[tag]
        innermost = self._stack[-1]
        if not depths or (tag in INLINE_TAGS and depths[-1] < innermost.block_depth):
            return
        self._pop_to(depths[-1])

    def _in_unseen(self) -> bool:
        return self._stack[-1].is_hidden and any(
            self._depths[tag] for tag in HIDDEN_TAGS
        )

    def _pop_to(self, depth: int) -> None:
        if depth <= self._stack[-1].block_depth:
            self.end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()
        self._shared_depth = min(self._shared_depth, depth - 1)


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id, role and itemprop, and whether it is hidden."""
    values = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    labels = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return [f".{part.lower()}" for part in _NAME_PART.findall(labels)], is_hidden
