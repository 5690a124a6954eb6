"""Lenient HTML parser that builds a tree of block elements with text blocks as leaves, even from malformed input."""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Node roles, inferred from the tag, keywords in class, id and role, or the leading heading. FURNITURE means boilerplate.
PLAIN, LANDMARK, NAMED_CONTENT, FURNITURE, NAMED_FURNITURE, NAMED_BOTH, HEADER, TEXT = (
    range(8)
)

BLOCK_TAGS = (
    "body address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table td th tr ul"
).split()
_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(BLOCK_TAGS)}
_TAG_ROLES = {"article": LANDMARK, "main": LANDMARK, "header": HEADER} | dict.fromkeys(
    ("aside", "dialog", "footer", "form", "menu", "nav"), FURNITURE
)

# Void elements (no content), raw text elements (content is not markup), and elements whose text is skipped.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.I)
    for tag in "iframe noscript script style textarea title".split()
}
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_CONTROL_TAGS = frozenset("button input select textarea".split())

# A start tag implicitly closes an open element in its first tuple, unless one in the second was opened more recently.
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

# Attribute keywords that sites commonly use to identify page sections.
CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
HEADER_WORDS = frozenset("head header masthead".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr legal login "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies "
    "reply respond search share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar "
    "widget".split()
)

# Headings that commonly open a section of reader comments, adverts or links to other pages.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:readers?'? |user |your )?(?:comments?|replies)|leave a (?:comment|reply)|advertisements?|sponsored"
    r"|related (?:articles|posts|stories)|(?:leser)?kommentare|anzeige|commentaires|publicité|comentarios|publicidad)"
    r"[\W\d]*",
    re.I,
)
_SUBHEADING_TAG_IDS = frozenset(_TAG_IDS[tag] for tag in _HEADING_TAGS[1:])

_COMMENT_PATTERN = r"<!--(?:-?>|.*?(?:--!?>|\Z))"
_TAG_PATTERN = (
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
)
_DECLARATION_PATTERN = r"<[!?/][^>]*+>?"
_MARKUP_PATTERN = re.compile(
    f"{_COMMENT_PATTERN}|{_TAG_PATTERN}|{_DECLARATION_PATTERN}", re.S
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"(?<!\d)(?:[A-Z]?[a-z]++|[A-Z]++)(?!\d++[a-z])")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|no|with)[-_][\w-]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Node(NamedTuple):
    """An element, or a text block that inherits its parent's tag. Nodes are stored in document order, root first."""

    parent: int
    depth: int
    tag: int
    role: int
    chars: int = 0
    link_chars: int = 0
    sentences: int = 0
    copyrights: int = 0
    controls: int = 0


class Page(NamedTuple):
    """A parsed page: ``nodes`` holds the tree and ``blocks`` holds the text of each text node."""

    nodes: list[Node]
    blocks: list[str]


def parse_page(html: str) -> Page:
    """Parse a full page in linear time, skipping text in scripts, styles, form controls and hidden elements."""
    builder = _PageBuilder()
    position = 0
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, attributes)
        if tag in _RAW_TEXT_END_PATTERNS and not _is_self_closing(attributes):
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
            position = end_match.end() if end_match else len(html)
    builder.text(html[position:])
    return builder.finish()


class _OpenElement(NamedTuple):
    """An open element. ``node`` is the parent node for its text, and ``block_place`` is that block's stack index."""

    tag: str
    node: int
    block_place: int
    in_link: bool
    unread: bool


class _PageBuilder:
    def __init__(self) -> None:
        self._page = Page([Node(-1, 0, 0, PLAIN)], [])
        self._stack = [_OpenElement("", 0, 0, False, False)]
        self._places: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def text(self, raw_text: str) -> None:
        top = self._stack[-1]
        if not top.unread:
            text = unescape(
                _NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw_text)
                if "&#" in raw_text
                else raw_text
            )
            self._parts.append(text)
            self._link_chars += len(text) if top.in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        nodes = self._page.nodes
        if tag in _CONTROL_TAGS:
            nodes[self._stack[-1].node] = nodes[self._stack[-1].node]._replace(
                controls=1
            )
        if tag in ("br", "hr"):
            self.text(" ")
        if (
            tag in _VOID_TAGS
            or tag in _RAW_TEXT_END_PATTERNS
            or tag in ("html", "head", "body")
        ):
            return
        is_block = tag in _TAG_IDS
        if is_block:
            self._end_implied(tag)
        elif tag == "a":
            self.end(tag)
        elif _is_self_closing(attributes):
            return
        role, is_hidden = _classify_element(tag, attributes)
        top = self._stack[-1]
        stack_index = len(self._stack)
        node_index = top.node
        skip_text = top.unread or is_hidden or tag in _SKIPPED_TAGS
        # Treat an inline element with boilerplate keywords as a separate block, unless it is syntax highlighting.
        is_block = (
            is_block
            or role in (NAMED_FURNITURE, NAMED_BOTH)
            and not self._last_open("pre", "code")
        )
        if is_block and not skip_text:
            self._flush()
            node_index = len(nodes)
            nodes.append(
                Node(
                    top.node,
                    nodes[top.node].depth + 1,
                    _TAG_IDS.get(tag, _TAG_IDS["div"]),
                    role,
                )
            )
        self._places[tag].append(stack_index)
        self._stack.append(
            _OpenElement(
                tag,
                node_index,
                stack_index if is_block else top.block_place,
                top.in_link or tag == "a",
                skip_text,
            )
        )

    def end(self, tag: str) -> None:
        """Close an element and its open descendants. An inline end tag never closes a block."""
        stack_index = (
            self._last_open(*_HEADING_TAGS)
            if tag in _HEADING_TAGS
            else self._last_open(tag)
        )
        if stack_index and (
            tag in _TAG_IDS
            or tag in _SKIPPED_TAGS
            or stack_index >= self._stack[-1].block_place
        ):
            self._close(stack_index)

    def finish(self) -> Page:
        self._flush()
        return Page(_prune_nodes(self._page.nodes), self._page.blocks)

    def _end_implied(self, tag: str) -> None:
        block_stack_index = self._stack[-1].block_place
        if self._stack[block_stack_index].tag == "p":
            self._close(block_stack_index)
        if tag in _IMPLIED_END_TAGS:
            siblings, containers = _IMPLIED_END_TAGS[tag]
            if (stack_index := self._last_open(*siblings)) > self._last_open(
                *containers
            ):
                self._close(stack_index)

    def _last_open(self, *tags: str) -> int:
        return max(
            [
                stack_indices[-1]
                for tag in tags
                if (stack_indices := self._places.get(tag))
            ],
            default=0,
        )

    def _close(self, stack_index: int) -> None:
        if self._stack[stack_index - 1].node != self._stack[-1].node:
            self._flush()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()

    def _flush(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            nodes = self._page.nodes
            parent_index = self._stack[-1].node
            counts = (
                len(text),
                min(self._link_chars, len(text)),
                text[-1] in ".!?…。！？",
                "©" in text,
            )
            nodes.append(
                Node(
                    parent_index,
                    nodes[parent_index].depth + 1,
                    nodes[parent_index].tag,
                    TEXT,
                    *counts,
                )
            )
            self._page.blocks.append(text)
            if nodes[
                parent_index
            ].tag in _SUBHEADING_TAG_IDS and _BOILERPLATE_HEADING_PATTERN.fullmatch(
                text
            ):
                self._name_as_furniture(parent_index)
        self._parts, self._link_chars = [], 0

    def _name_as_furniture(self, heading_index: int) -> None:
        """Mark the enclosing section as boilerplate if its role is ``PLAIN`` and the heading is its first child."""
        nodes = self._page.nodes
        section_index = nodes[heading_index].parent
        if (
            0 < section_index == heading_index - 1
            and nodes[section_index].role == PLAIN
        ):
            nodes[section_index] = nodes[section_index]._replace(role=NAMED_FURNITURE)


def _prune_nodes(nodes: list[Node]) -> list[Node]:
    """Drop uninformative nodes: elements without text, and plain ``div`` wrappers around a single element."""
    nonempty_child_counts = [0] * len(nodes)
    has_own_text = [False] * len(nodes)
    controls = [node.controls for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        node = nodes[i]
        has_own_text[node.parent] |= node.role == TEXT
        if node.role == TEXT or nonempty_child_counts[i]:
            nonempty_child_counts[node.parent] += 1
        else:
            controls[node.parent] |= controls[i]
    retained_nodes = nodes[:1]
    new_indices = [0] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        new_indices[i] = parent_index = new_indices[node.parent]
        is_plain_div = node.role == PLAIN and node.tag == _TAG_IDS["div"]
        if (
            node.role == TEXT
            or has_own_text[i]
            or nonempty_child_counts[i] > is_plain_div
        ):
            new_indices[i] = len(retained_nodes)
            retained_nodes.append(
                Node(
                    parent_index,
                    retained_nodes[parent_index].depth + 1,
                    *node[2:-1],
                    controls[i],
                )
            )
    return retained_nodes


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes[-2:].lstrip("\"' \t\r\n") == "/"


def _classify_element(tag: str, attributes: str) -> tuple[int, bool]:
    """Return an element's role and whether it is hidden."""
    role = _TAG_ROLES.get(tag, PLAIN)
    if not attributes:
        return role, False
    attribute_values = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    is_hidden = (
        "hidden" in attribute_values
        or "style" in attribute_values
        and bool(_HIDDEN_STYLE_PATTERN.search(attribute_values["style"]))
    )
    # Ignore heading ids, which repeat the heading text, and link classes, which describe the link target.
    hint_attributes = (
        ()
        if tag == "a"
        else (
            ("class", "role")
            if tag in _HEADING_TAGS
            else ("class", "id", "role", "itemprop")
        )
    )
    # Strip modifiers such as "has-sidebar", which describe an element's contents rather than its role.
    role_hints = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attribute_values.get(name, "") for name in hint_attributes)
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(role_hints)}
    if role == FURNITURE or not words:
        return role, is_hidden
    if words & BOILERPLATE_WORDS:
        return (
            NAMED_BOTH if role == LANDMARK or words & CONTENT_WORDS else NAMED_FURNITURE
        ), is_hidden
    if words & HEADER_WORDS:
        return HEADER, is_hidden
    return role or (NAMED_CONTENT if words & CONTENT_WORDS else PLAIN), is_hidden
