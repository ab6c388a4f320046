"""Parse the block structure of an HTML page. Like a browser, the parser tolerates unclosed and unmatched tags."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

TEXT = "#text"

# Elements that have no content, or that add nothing to the structure.
_EMPTY_TAGS = frozenset(
    "area base body col embed frame head hr html input link meta param track".split()
)
# Elements that start a new block of text. All other elements are treated as inline.
_BLOCK_TAGS = _EMPTY_TAGS.union(
    """address article aside blockquote caption center colgroup dd details dialog dir div dl dt fieldset figcaption
    figure footer form frameset h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is never prose.
_SKIPPED_TAGS = frozenset(
    """annotation annotation-xml audio button canvas iframe noscript object script select style svg template textarea
    title video""".split()
)
# Maps a start tag to the open elements it implicitly closes and the containers that limit the rule's scope.
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_TEXT_ONLY_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())
_NAMING_ATTRIBUTES = ("class", "role", "itemprop", "aria-label")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# ``HTMLParser`` rejects unknown marked sections and numeric character references with thousands of digits.
_UNPARSABLE_MARKUP_PATTERN = re.compile(
    r"(?<=<!)\[|(?<=&#)0+(?=[0-9])|(?<=&#[1-9][0-9]{7})[0-9]+"
)


@dataclass(slots=True)
class Node:
    """A block element, or a text node with the tag ``#text``. ``names`` joins its ``_NAMING_ATTRIBUTES`` values."""

    tag: str
    parent: int
    names: str = ""
    id: str = ""
    is_hidden: bool = False
    text: str = ""
    link_chars: int = 0
    controls: int = 0


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first, decoding character references and collapsing whitespace."""
    parser = _DomParser()
    parser.feed(
        _UNPARSABLE_MARKUP_PATTERN.sub("", html)
        if "<![" in html or "&#" in html
        else html
    )
    parser.close()
    parser.end_text()
    return parser.nodes


class _DomParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", parent=-1)]
        self._path = [0]
        self._depths_of: dict[str, list[int]] = defaultdict(list)
        self._unseen: str | None = None
        self._open_unseen: Counter[str] = Counter()
        # Open custom elements. They become nodes only if a block starts inside them.
        self._custom: list[tuple[str, dict[str, str | None]]] = []
        self._pieces: list[str] = []
        self._in_link = self._after_break = False
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen and tag != "body":
            self._open_unseen[tag] += 1
            return
        self._unseen = None
        if tag in ("input", "button", "select", "textarea"):
            self.nodes[self._path[-1]].controls += 1
        if tag in _SKIPPED_TAGS or (tag == "span" and _is_hidden(dict(attrs))):
            self._unseen, self._open_unseen = tag, Counter([tag])
        elif tag == "br":
            self._line_break()
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in _BLOCK_TAGS:
            self.end_text()
            if tag not in _EMPTY_TAGS:
                for element in [*self._custom, (tag, dict(attrs))]:
                    self._open(*element)
                self._custom = []
        elif "-" in tag:
            self._custom.append((tag, dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if self._unseen and self._open_unseen[tag]:
            self._open_unseen[tag] -= 1
            self._unseen = self._unseen if self._open_unseen[self._unseen] else None
        elif tag == "a":
            self._in_link = False
        elif self._custom and self._custom[-1][0] == tag:
            self._custom.pop()
        elif self._depths_of[tag]:
            self._unseen, self._custom = None, []
            self.end_text()
            self._close_from(self._innermost(tag))
        elif not self._unseen and tag in _BLOCK_TAGS:
            self.end_text()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            self._link_chars += len(data.strip()) if self._in_link else 0

    def end_text(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.nodes.append(
                Node(
                    TEXT,
                    self._path[-1],
                    text=text,
                    link_chars=min(self._link_chars, len(text)),
                )
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self.end_text()
        self._pieces.append(" ")
        self._after_break = True

    def _open(self, tag: str, attributes: dict[str, str | None]) -> None:
        if self.nodes[self._path[-1]].tag in _TEXT_ONLY_TAGS:
            self._close_from(len(self._path) - 1)
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = (
                max(self._innermost(t) for t in tags)
                for tags in _IMPLICIT_CLOSE_RULES[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        names = (
            " ".join(attributes.get(name) or "" for name in _NAMING_ATTRIBUTES)
            if attributes
            else ""
        )
        self.nodes.append(
            Node(
                tag,
                self._path[-1],
                names,
                attributes.get("id") or "",
                _is_hidden(attributes),
            )
        )
        self._depths_of[tag].append(len(self._path))
        self._path.append(len(self.nodes) - 1)

    def _innermost(self, tag: str) -> int:
        return self._depths_of[tag][-1] if self._depths_of[tag] else 0

    def _close_from(self, depth: int) -> None:
        while len(self._path) > depth:
            self._depths_of[self.nodes[self._path.pop()].tag].pop()
        self._in_link = False


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
