"""Parse possibly malformed HTML into a tree of block elements and text blocks."""

import re
from collections import Counter
from html import unescape

import xxhash

HEADINGS = frozenset(f"h{level}" for level in range(1, 7))

# Inline tags that mark up text within a block, and tags that are treated as having no content.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_EMPTY_TAGS = frozenset(
    "area base body col embed head hr html input link meta param track".split()
)

# Layout tags, as opposed to body text tags.
CONTAINERS = frozenset("article center div main section table tbody td tr".split())

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and words in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select "
    "svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply share sidebar sponsor sponsored subscribe toolbar topbar".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.ASCII | re.VERBOSE,
)
_NAME_ATTRIBUTES = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_LAYOUT_NAME = re.compile(r"\b(?:has|no|with)[-_]\S+")
_HIDDEN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|display\s*:\s*none""", re.IGNORECASE
)


class Node:
    """A block element, or a text block if `text` is set.

    `token` is a hash of the path from the root, so the same tag or text under different paths gets
    different tokens. `furniture` flags boilerplate. `prose` counts the characters in the subtree,
    excluding links and boilerplate.
    """

    __slots__ = ("parent", "tag", "text", "token", "furniture", "prose", "children")

    def __init__(
        self, parent: "Node | None", tag: str, label: str, is_boilerplate: bool = False
    ):
        self.parent = parent
        self.tag = tag
        self.text = ""
        self.prose = 0
        self.children = []
        self.token = xxhash.xxh3_64_intdigest(label, parent.token if parent else 0) >> 1
        self.furniture = tag != "main" and (
            is_boilerplate or bool(parent and parent.furniture)
        )
        if parent:
            parent.children.append(self)


class _TreeBuilder:
    def __init__(self, host: str) -> None:
        self.nodes = [Node(None, "", host)]
        self._open = [self.nodes[0]]
        self._open_tags = Counter()
        self._siblings: Counter[tuple[Node, str]] = Counter()
        self._run: list[str] = []
        self._in_link, self._linked = False, 0
        self._has_paragraph = self._article_has_paragraph = False

    def text(self, raw: str) -> None:
        self._run.append(unescape(raw))
        if self._in_link:
            self._linked += len(self._run[-1].strip()) + 1

    def start(self, tag: str, attributes: str) -> None:
        self.end_block()
        if tag in _EMPTY_TAGS or attributes.endswith("/"):
            return
        is_boilerplate = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and self._open_tags["article"]
        )
        while self._open[-1].tag == "p" or self._open[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close()
        parent, label = self._open[-1], f"<{tag}"
        if attributes:
            words = _tokenise_attributes(attributes)
            is_boilerplate |= not _BOILERPLATE_WORDS.isdisjoint(words) or bool(
                _HIDDEN.search(attributes)
            )
            label += f".{words[:1]}"
        if self._open_tags["article"]:
            # An article nested in one that already has body text is a reader comment or a teaser.
            is_boilerplate |= tag == "article" and self._article_has_paragraph
            if tag == "h1" and parent.furniture and not self._has_paragraph:
                self._free_article()
        if tag in CONTAINERS:
            self._siblings[parent, label] += 1
            label += f"#{self._siblings[parent, label]}"
        self.nodes.append(Node(parent, tag, label, is_boilerplate))
        self._open.append(self.nodes[-1])
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        self.end_block()
        self._in_link = False
        while self._open_tags[tag] and self._close() != tag:
            pass

    def inline(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()

    def end_block(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            block = Node(self._open[-1], "", text)
            block.text = text
            block.prose = 0 if block.furniture else max(0, len(text) - self._linked)
            self.nodes.append(block)
            if block.prose and block.parent.tag == "p":
                self._has_paragraph = True
                self._article_has_paragraph = self._open_tags["article"] > 0
        self._run, self._linked = [], 0

    def _free_article(self) -> None:
        """Clear the boilerplate flag on the leading article and its open descendants.

        Names such as `content-sidebar` on its wrappers only describe the layout.
        """
        if not any(
            self._open_tags[tag] for tag in _BOILERPLATE_TAGS - {"form", "header"}
        ):
            for element in reversed(self._open):
                element.furniture = False
                if element.tag == "article":
                    break

    def _close(self) -> str:
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        return tag


def _tokenise_attributes(attributes: str) -> list[str]:
    """Split a tag's class, id and role into words; `sideBar` yields `sidebar`, `side` and `bar`."""
    names = " ".join(_NAME_ATTRIBUTES.findall(attributes))
    if not names.islower():
        names = f"{names} {_CAMEL_CASE_BOUNDARY.sub('-', names)}".lower()
    return re.findall("[a-z]+", _LAYOUT_NAME.sub("", names))


def parse_page(html: str, host: str) -> list[Node]:
    """Return the root and all nodes in document order, minus scripts, styles, comments and title."""
    builder = _TreeBuilder(host)
    parts = _MARKUP.split(html)
    builder.text(parts[0])
    for is_end, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if tag:
            tag = tag.lower()
            if tag in _INLINE_TAGS:
                builder.inline(tag, bool(is_end), attributes)
            elif tag == "br":
                builder.text(" ")
            elif is_end:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
        if text:
            builder.text(text)
    builder.end_block()
    for node in reversed(builder.nodes[1:]):
        node.parent.prose += node.prose
    return builder.nodes
