"""Parse HTML into a tree of block elements and text runs.

Unclosed tags are closed as a browser would close them, inline markup is merged into its text run, and scripts,
styles and comments are skipped. Elements are flagged as boilerplate (``Block.furniture``) based on their tag,
role, class or id.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

TEXT = "#text"

# Tags grouped by layout role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | frozenset("address blockquote dl figure hr ol p pre ul".split())
_CONTAINER_TAGS = frozenset(
    "article caption center dd details div dt fieldset figcaption hgroup li main section summary "
    "table tbody td tfoot th thead tr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_SKIPPED_TAGS = (
    "button iframe noscript script select style svg template textarea title".split()
)

# Start tag -> (open elements it implicitly closes, ancestors that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Words in a role, class or id that indicate boilerplate, and prefixes that indicate a state instead ("has-sidebar").
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer footer header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored "
    "subscribe widget".split()
)
_STATE_WORDS = frozenset("category has no tag with without".split())

_MAX_DEPTH = 60
_INNERMOST_LEVELS = 20
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_SKIPPED_TAG_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _SKIPPED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Block:
    """An element or a text run. Two blocks can only be aligned if they have the same ``label``."""

    tag: str
    label: str
    furniture: bool = False
    children: list["Block"] = field(default_factory=list)
    text: str = ""
    # Character count of this subtree, excluding links and boilerplate descendants.
    plain_chars: int = 0
    has_headline: bool = False
    # Number of nesting levels below this block.
    height: int = 0


def parse_page(html: str) -> Block:
    """Parse a page into a block tree, tolerating malformed HTML.

    Tag closing and boilerplate detection work the same at any depth. Elements deeper than 60 levels that contain
    more than 20 levels are then replaced by their children, so the tree can be traversed recursively.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            builder.close(tag)
        elif tag not in _SKIPPED_TAG_END_PATTERNS:
            builder.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _SKIPPED_TAG_END_PATTERNS[tag].search(html, position).end()
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [Block("body", "body")]
        self._run: list[str] = []
        self._in_link, self._link_chars = False, 0
        # Depths of open elements by tag, to avoid scanning the stack on deeply nested pages.
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parents: dict[int, Block] = {}
        self._doubtful: list[Block] = []
        self._deepest: list[Block] = []

    def add_text(self, text: str) -> None:
        self._run.append(text := unescape(text))
        self._link_chars += self._in_link * len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            if self._open[-1].tag == "p" or (
                self._open[-1].tag in HEADINGS and tag in PROSE_TAGS
            ):
                self._close_from(len(self._open) - 1)
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
            if tag != "hr":
                self._begin(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._run.append(" ")

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            self._in_link = False
            self._close_nearest(HEADINGS if tag in HEADINGS else (tag,), ())
        elif tag == "a":
            self._in_link = False

    def finish(self) -> Block:
        """Finalize the tree. A flagged block with the headline and most of the text is a container, not boilerplate."""
        self._end_run()
        self._close_from(1)
        for block in self._doubtful:
            if block.plain_chars > self._open[0].plain_chars:
                block.furniture, ancestor = False, block
                while not ancestor.furniture and (
                    ancestor := self._parents.get(id(ancestor))
                ):
                    _accumulate_child_stats(ancestor, block)
        for block in self._deepest:
            block.children = _flatten_children(block)
        return self._open[0]

    def _begin(self, tag: str, attributes: str) -> None:
        name, markers = _parse_attributes(attributes) if attributes else ("", set())
        markers |= _BOILERPLATE_TAGS & {tag}
        if "header" in markers and self._nearest(("article", "main")):
            markers.remove("header")
        self._depths[tag].append(len(self._open))
        self._open.append(Block(tag, f"{tag}.{name}" if name else tag, bool(markers)))

    def _end_run(self) -> None:
        if self._run:
            if text := _normalize_whitespace("".join(self._run)):
                self._attach(
                    Block(
                        TEXT,
                        TEXT,
                        text=text,
                        plain_chars=max(len(text) - self._link_chars, 0),
                    )
                )
            self._run, self._link_chars = [], 0

    def _nearest(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths[tag])], default=0
        )

    def _close_nearest(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        if (depth := self._nearest(tags)) > self._nearest(scope_tags):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            block = self._open.pop()
            self._depths[block.tag].pop()
            if not block.children:
                continue
            self._parents[id(block)] = self._open[-1]
            if len(self._open) == _MAX_DEPTH:
                self._deepest.append(block)
            if block.furniture and block.has_headline and block.tag != "header":
                self._doubtful.append(block)
            # Disambiguate unnamed containers by the token that follows their start tag.
            if block.label in ("div", "section", "td"):
                block.label += (
                    f">{block.children[0].tag}" if block.plain_chars else ">a"
                )
            self._attach(block)

    def _attach(self, block: Block) -> None:
        parent = self._open[-1]
        parent.children.append(block)
        parent.height = max(parent.height, block.height + 1)
        if not block.furniture:
            _accumulate_child_stats(parent, block)


def _flatten_children(parent: Block) -> list[Block]:
    """Return the children in document order, unwrapping those over the height limit or dropping them if boilerplate."""
    flattened, stack = [], parent.children[::-1]
    while stack:
        block = stack.pop()
        if block.height <= _INNERMOST_LEVELS:
            flattened.append(block)
        elif not block.furniture:
            stack += block.children[::-1]
    return flattened


def _normalize_whitespace(text: str) -> str:
    # The ASCII space is the only whitespace character that counts as printable.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _accumulate_child_stats(parent: Block, child: Block) -> None:
    parent.plain_chars += child.plain_chars
    parent.has_headline |= child.has_headline or child.tag == "h1"


def _parse_attributes(attributes: str) -> tuple[str, set[str]]:
    """Return an element's name (its first class, id or role, without digits) and its boilerplate markers."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = [
        name
        for attribute in ("class", "id", "role")
        for name in values.get(attribute, "").split()
    ]
    tokenized = [
        words
        for name in names
        if (words := [word.lower() for word in _WORD.findall(name)])
    ]
    markers = {
        word for words in tokenized if words[0] not in _STATE_WORDS for word in words
    } & _BOILERPLATE_WORDS
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        markers.add("hidden")
    return (
        "-".join(
            dict.fromkeys([*(tokenized[0] if tokenized else []), *sorted(markers)])
        )[:80],
        markers,
    )
