"""Parse HTML into a tree of visible content, inferring omitted tags as browsers do."""

import html
import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field

from tillhouse.llm.style_sheets import StyleSheet, parse_declarations

# Element categories from the parsing and rendering sections of the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset("td th".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
PREFORMATTED = frozenset("listing pre textarea xmp".split())
BLOCKS = (
    frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp".split()
    )
    | HEADINGS
    | LISTS
)
TABLE_PARTS = CELLS | ROW_GROUPS | {"tr", "caption"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_HIDDEN_TAGS = (_RAW_TEXT_TAGS - PREFORMATTED) | frozenset(
    "audio canvas datalist defs desc rp template video".split()
)
# Omitted from the tree: head content is never rendered, and all other content implicitly belongs to the body.
_IMPLIED_TAGS = frozenset("html head body colgroup".split())
_FOREIGN_TAGS = frozenset("svg math".split())
# Scope boundaries that explicit and implied end tags cannot cross.
_SCOPES = CELLS | {"table", "caption", "object", "template"}
_TABLE_SCOPES = frozenset("table template".split())
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, _SCOPES | BLOCKS),
    "li": ({"li"}, _SCOPES | LISTS),
    "option": ({"option"}, _SCOPES | {"select"}),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPES | {"ruby"})),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPES | {"dl"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPES)),
}
# Allowed parent tags for each table part.
_TABLE_PARENT_TAGS = {
    **dict.fromkeys(CELLS, _TABLE_SCOPES | ROW_GROUPS | {"tr"}),
    "tr": _TABLE_SCOPES | ROW_GROUPS,
    **dict.fromkeys(ROW_GROUPS | {"caption"}, _TABLE_SCOPES),
}
_SCREEN_MEDIA = ("", "all", "screen")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
# Eight digits already exceed the Unicode range, and Python rejects integer strings with several thousand digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element with element or text children. ``properties`` holds its attributes and applied styles."""

    tag: str
    properties: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    shows_text: bool = True


def parse_page(markup: str) -> tuple[Element, str | None]:
    """Parse a page and return its visible content tree and title. Any string is accepted.

    Style sheets also apply to preceding elements, so the page is parsed a second time if its CSS affects the text.
    """
    markup = (
        markup.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    root, title, css = _build_tree(markup, StyleSheet())
    if sheet := StyleSheet(css):
        root, _, _ = _build_tree(markup, sheet)
    return root, title


def _build_tree(markup: str, sheet: StyleSheet) -> tuple[Element, str | None, str]:
    """Build the tree with ``sheet`` applied. Return its root, the page title and the embedded CSS for screen media."""
    builder = _TreeBuilder(sheet)
    title = None
    css = []
    position = 0
    while match := _MARKUP.search(markup, position):
        builder.text(_unescape(markup[position : match.start()]))
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in _RAW_TEXT_TAGS:
            end = _RAW_TEXT_ENDS[tag].search(markup, position).start()
            content = (
                _unescape(markup[position:end])
                if tag in ("title", "textarea")
                else markup[position:end]
            )
            if tag == "title" and title is None and not builder.depth_of(_FOREIGN_TAGS):
                title = " ".join(content.split())
            elif (
                tag == "style"
                and _is_screen_media(attributes)
                and not builder.depth_of(("template",))
            ):
                css.append(content)
            builder.text(content)
            position = end
    builder.text(_unescape(markup[position:]))
    return builder.root, title, "\n".join(css)


def _is_screen_media(attributes: str) -> bool:
    media_queries = _parse_properties(attributes).get("media", "").lower().split(",")
    return any(query.strip() in _SCREEN_MEDIA for query in media_queries)


def _unescape(text: str) -> str:
    return (
        html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
    )


def _parse_properties(attributes: str) -> dict[str, str]:
    properties = {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE.findall(attributes))
    }
    if "style" in properties:
        properties |= {
            name: value for name, value, _ in parse_declarations(properties["style"])
        }
    return properties


def _is_displayed(tag: str, properties: dict[str, str]) -> bool:
    if tag in _HIDDEN_TAGS:
        return False
    if "display" in properties:
        return properties["display"] != "none"
    return "hidden" not in properties and (tag != "dialog" or "open" in properties)


class _TreeBuilder:
    """Builds the tree using a stack of open elements. Non-displayed elements go on the stack but not in the tree."""

    def __init__(self, sheet: StyleSheet):
        self.root = Element("body")
        self._sheet = sheet
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def depth_of(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching one of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )

    def text(self, content: str) -> None:
        if content and self._open[-1].shows_text:
            self._open[-1].children.append(content)

    def start(self, tag: str, attributes: str) -> bool:
        """Handle a start tag and return whether its element is now open."""
        if tag in _IMPLIED_TAGS:
            return False
        if tag in _TABLE_PARENT_TAGS:
            if not (parent_depth := self.depth_of(_TABLE_PARENT_TAGS[tag])):
                self.text(" ")
                return False
            self._close_from(parent_depth + 1)
            if tag in CELLS and self._open[-1].tag != "tr":
                self._push("tr", {})
        if tag in BLOCKS:
            self._close(("p",), _SCOPES)
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        self._push(tag, _parse_properties(attributes) if attributes else {})
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and self.depth_of(_FOREIGN_TAGS)
        ):
            self._close_from(len(self._open) - 1)
            return False
        return True

    def end(self, tag: str) -> None:
        if tag == self._open[-1].tag and len(self._open) > 1:
            self._close_from(len(self._open) - 1)
        elif tag == "table" or tag in TABLE_PARTS:
            self._close((tag,), _TABLE_SCOPES)
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "br":
            self.start(tag, "")
        elif tag not in BLOCKS:
            self._close_inline(tag)
        elif (
            not self._close(HEADINGS if tag in HEADINGS else (tag,), _SCOPES)
            and tag == "p"
        ):
            self._open[-1].children.append(Element("p"))

    def _push(self, tag: str, properties: dict[str, str]) -> None:
        parent = self._open[-1]
        if self._sheet:
            properties = self._sheet.apply(tag, properties)
        visibility = properties.get("visibility")
        shows_text = (
            visibility == "visible"
            or parent.shows_text
            and visibility not in ("hidden", "collapse")
        )
        element = Element(tag, properties, [], shows_text)
        if _is_displayed(tag, properties):
            parent.children.append(element)
        self._depths[tag].append(len(self._open))
        self._open.append(element)

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> bool:
        depth = self.depth_of(tags)
        if not depth or depth < self.depth_of(boundary_tags):
            return False
        self._close_from(depth)
        return True

    def _close_inline(self, tag: str) -> None:
        """Handle an inline end tag. A nested block stays open unless the inline element is hidden."""
        if depth := self.depth_of((tag,)):
            element = self._open[depth]
            is_visible = element.shows_text and _is_displayed(tag, element.properties)
            self._close((tag,), _SCOPES | BLOCKS if is_visible else _SCOPES)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
