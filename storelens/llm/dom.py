"""Parse HTML into a tree of layout nodes and their text blocks, tolerating malformed markup."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh64_intdigest

# Matches comments, elements whose content is never rendered as text, declarations, and tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*+(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUALIFIER = re.compile(r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_]\S*")
_OVERLONG_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _word_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tags grouped by their effect on text extraction.
_PROSE_TAGS = _word_set(
    "p h1 h2 h3 h4 h5 h6 pre blockquote address caption figcaption summary"
)
_PARAGRAPH_TAGS = _PROSE_TAGS | _word_set("li dt dd")
_BLOCK_TAGS = _PARAGRAPH_TAGS | _word_set(
    "article aside center details dialog div dl fieldset figure footer form header hgroup main "
    "menu nav ol section table tbody td tfoot th thead tr ul"
)
_BREAK_TAGS = _word_set("br hr")
_IGNORED_TAGS = _word_set(
    "html head body area base col embed img input link meta param source track wbr"
)
_NON_TEXT_TAGS = _word_set("audio button canvas object select svg template video")
_IMPLIED_END_TAGS = {
    "li": _word_set("p li"),
    **dict.fromkeys(["dt", "dd"], _word_set("p dt dd")),
    **dict.fromkeys(["td", "th"], _word_set("p td th")),
    "tr": _word_set("p td th tr"),
}

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = _word_set("aside dialog footer form menu nav")
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus foot footer masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sharing side sidebar signup social sponsor sponsored subscribe topbar "
    "widget"
)
_HEADER_WORDS = _word_set("head header")
# Headings that start a boilerplate section.
_BOILERPLATE_HEADING = re.compile(
    r"\d* ?((reader |user )?comments?|responses|replies|leave a (comment|reply)"
    r"|related (articles|posts|stories)|advertisement)( ?\(\d+\))?:?",
    re.IGNORECASE,
)

NO_HEADING = 7
_HEADING_LEVELS = {f"h{level}": level for level in range(1, NO_HEADING)}


@dataclass(slots=True)
class Node:
    """A layout node grouping the elements that share a ``path`` of tags and style names.

    ``heading`` is the level of their highest-ranking heading, and ``furniture`` marks boilerplate.
    """

    path: int
    parent: int
    tag: str = ""
    furniture: bool = False
    in_article: bool = False
    in_main: bool = False
    core: bool = False
    heading: int = NO_HEADING
    children: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    """A text block. ``telling`` marks candidate article content that the page doesn't rule out."""

    node: int
    text: str
    heading: int
    telling: bool

    @property
    def is_title(self) -> bool:
        return self.heading == 1


class _Element(NamedTuple):
    tag: str
    node: int
    block_depth: int
    linked: bool
    mute: bool


class _Style(NamedTuple):
    label: str
    role: str | None
    furniture: bool
    header: bool


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(text))
    }


@lru_cache(maxsize=1024)
def _parse_style(tag: str, attribute_text: str) -> _Style:
    """Label and classify an element by its tag, class, id and role.

    Digits in names are ignored, so "post-17" and "post-18" get the same label. Qualifiers such as
    "has-comments" or "tag-social" do not say what an element is, and are skipped.
    """
    attributes = _parse_attributes(attribute_text)
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = {word.lower() for word in _NAME_WORD.findall(_QUALIFIER.sub("", names))}
    is_boilerplate = tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
        words
    )
    is_header = not _HEADER_WORDS.isdisjoint([tag, *words])
    return _Style(
        ".".join([tag, *sorted(words)]),
        attributes.get("role"),
        is_boilerplate,
        is_header,
    )


def _is_hidden(attribute_text: str) -> bool:
    text = attribute_text.lower()
    if "hidden" not in text and "none" not in text:
        return False
    attributes = _parse_attributes(text)
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a deterministic hash that fits a signed 64-bit column."""
    return xxh64_intdigest(text.encode(), seed) >> 1


class Page:
    """A parsed page: ``nodes`` (root first, parents before children) and ``blocks`` in page order."""

    def __init__(self, html: str) -> None:
        self.nodes, self.blocks = [Node(0, 0)], []
        self._stack = [_Element("", 0, 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._numbers: dict[int, int] = {}
        self._parts, self._linked_chars = [], 0

        position = int(html.startswith("\ufeff"))
        for markup in _MARKUP.finditer(html):
            start, end = markup.span()
            if start > position:
                self._add_text(html[position:start])
            position = end
            _, closing, tag, attributes = markup.groups()
            if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
                continue
            if tag in _BREAK_TAGS:
                self._end_block()
            elif closing:
                self._close(tag)
            else:
                self._open(tag, attributes)
        self._add_text(html[position:])
        self._end_block()
        self._mark_headings()
        self._mark_furniture()
        self._mark_article()

    def _add_text(self, raw: str) -> None:
        element = self._stack[-1]
        if not element.mute:
            text = unescape(
                _OVERLONG_CHAR_REF.sub(r"&#\1", raw) if "&#" in raw else raw
            )
            self._parts.append(text)
            if element.linked:
                self._linked_chars += sum(map(str.isalnum, text))

    def _end_block(self) -> None:
        if not self._parts:
            return
        text = " ".join("".join(self._parts).split())
        link_chars = self._linked_chars
        self._parts, self._linked_chars = [], 0
        if text:
            container = self._innermost_block()
            heading = _HEADING_LEVELS.get(container.tag, NO_HEADING)
            is_link_dense = link_chars > 0 and 5 * link_chars > 4 * sum(
                map(str.isalnum, text)
            )
            in_prose = (
                container.tag in _PROSE_TAGS and self.nodes[container.node].in_article
            )
            is_content = heading == 1 or in_prose or not is_link_dense
            self.blocks.append(Block(container.node, text, heading, is_content))

    def _open(self, tag: str, attribute_text: str) -> None:
        if tag in _NON_TEXT_TAGS and attribute_text.endswith("/"):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (container := self._innermost_block()).tag in _IMPLIED_END_TAGS.get(
                tag, ("p",)
            ):
                self._pop_to(container.block_depth)
        _, node, block_depth, in_link, skip_text = self._stack[-1]
        depth = len(self._stack)
        if tag in _BLOCK_TAGS:
            node = self._node_for(tag, _parse_style(tag, attribute_text), node)
            block_depth = depth
        in_link = in_link or (tag == "a" and "href" in attribute_text.lower())
        skip_text = skip_text or tag in _NON_TEXT_TAGS or _is_hidden(attribute_text)
        self._depths[tag].append(depth)
        self._stack.append(_Element(tag, node, block_depth, in_link, skip_text))

    def _close(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag in _BLOCK_TAGS:
            self._end_block()
            if depths:
                self._pop_to(depths[-1])
        elif depths and depths[-1] > self._stack[-1].block_depth:
            self._pop_to(depths[-1])
        elif depths and (tag == "a" or self._stack[depths[-1]].mute):
            self._end_block()
            self._pop_to(depths[-1])

    def _innermost_block(self) -> _Element:
        return self._stack[self._stack[-1].block_depth]

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _node_for(self, tag: str, style: _Style, parent_index: int) -> int:
        """Return the index of an element's node, creating the node if needed.

        Unstyled paragraphs, and unstyled lists and tables in an article, use their parent's node.
        """
        parent = self.nodes[parent_index]
        label = style.label
        parent.children[label] = parent.children.get(label, 0) + 1
        is_boilerplate = style.furniture or (
            style.header and not (parent.in_article or parent.in_main)
        )
        if label == tag and not is_boilerplate:
            if tag in _PARAGRAPH_TAGS or (
                parent.in_article and tag not in ("div", "section")
            ):
                return parent_index
            label += f"[{parent.children[label]}]"
        path = stable_hash(label, parent.path)
        if path not in self._numbers:
            self._numbers[path] = len(self.nodes)
            in_article = parent.in_article or "article" in (tag, style.role)
            in_main = parent.in_main or "main" in (tag, style.role)
            self.nodes.append(
                Node(path, parent_index, tag, is_boilerplate, in_article, in_main)
            )
        return self._numbers[path]

    def _telling_chars(self) -> list[int]:
        char_counts = [0] * len(self.nodes)
        for block in self.blocks:
            char_counts[block.node] += block.telling * len(block.text)
        return char_counts

    def _mark_headings(self) -> None:
        """Set each node's heading level and flag nodes that start with a boilerplate heading.

        A heading within a header or a section is attributed to the enclosing node.
        """
        first_blocks = {block.node: block for block in reversed(self.blocks)}
        for block in self.blocks:
            if block.heading == NO_HEADING:
                continue
            node = self.nodes[block.node]
            if block.node and first_blocks[block.node] is block and not block.is_title:
                node.furniture |= bool(_BOILERPLATE_HEADING.fullmatch(block.text))
            node.heading = min(node.heading, block.heading)
        for node in reversed(self.nodes):
            if node.tag in ("header", "hgroup", "section") and not node.furniture:
                parent = self.nodes[node.parent]
                parent.heading, node.heading = (
                    min(parent.heading, node.heading),
                    NO_HEADING,
                )

    def _mark_furniture(self) -> None:
        """Propagate boilerplate flags to descendant nodes and their blocks.

        A node named like "sidebar-layout" is exempt if it wraps a title and most of the text.
        """
        char_counts = self._telling_chars()
        title_nodes = {block.node for block in self.blocks if block.is_title}
        for index in range(len(self.nodes) - 1, 0, -1):
            node = self.nodes[index]
            char_counts[node.parent] += char_counts[index]
            if index in title_nodes or node.tag == "main":
                title_nodes.add(node.parent)
        for index, node in enumerate(self.nodes):
            wraps_title = (
                node.tag in ("article", "div", "form", "main", "section")
                and index in title_nodes
            )
            is_boilerplate = node.furniture and not (
                wraps_title and 2 * char_counts[index] > char_counts[0]
            )
            node.furniture = is_boilerplate or self.nodes[node.parent].furniture
        for block in self.blocks:
            block.telling &= not self.nodes[block.node].furniture

    def _mark_article(self) -> None:
        """Restrict content to the article or main region and a title, if the page has that region.

        The region's outermost nodes and those with the most text are marked as ``core``.
        """
        region_mask = [node.in_article and not node.furniture for node in self.nodes]
        if not any(region_mask):
            region_mask = [node.in_main and not node.furniture for node in self.nodes]
        if any(region_mask):
            lacks_title = not any(
                block.is_title and region_mask[block.node] for block in self.blocks
            )
            for block in self.blocks:
                block.telling &= region_mask[block.node] or (
                    block.is_title and lacks_title
                )
            char_counts = self._telling_chars()
            max_chars = max(
                count for count, in_region in zip(char_counts, region_mask) if in_region
            )
            for node, count, in_region in zip(self.nodes, char_counts, region_mask):
                node.core = in_region and (
                    count == max_chars or not region_mask[node.parent]
                )
