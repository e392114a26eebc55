"""Parse real-world HTML into an element tree, tolerating implied, missing and misplaced end tags."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

# Deeper elements become siblings, as they do in browsers; their text is kept.
MAX_DEPTH = 120


def _tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID = _tags("area base br col embed hr img input link meta param source track wbr")
RAW_TEXT = _tags("iframe noembed noframes script style textarea title xmp")
NON_RENDERED = _tags(
    "audio canvas datalist defs desc iframe noembed noframes rp script style template title video"
)
HEADINGS = _tags("h1 h2 h3 h4 h5 h6")
LISTS = _tags("dir menu ol ul")
CELLS = _tags("td th")
ROW_GROUPS = _tags("tbody tfoot thead")
BLOCKS = (
    HEADINGS
    | LISTS
    | _tags(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p pre search section summary table xmp"
    )
)
TABLE_PARTS = CELLS | ROW_GROUPS | _tags("caption colgroup tr")

# These tags can be skipped: every page has them implicitly, and head elements are never rendered anywhere.
_IMPLIED = _tags("html head body")
_FOREIGN = _tags("math svg")
_SCOPE = CELLS | _tags("caption object table template")
_TABLE_SCOPE = _tags("table template")
_ITEM_SCOPE = _SCOPE | BLOCKS - _tags("address div p")
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (_tags("a"), _SCOPE | BLOCKS),
    "li": (_tags("li"), _ITEM_SCOPE),
    "option": (_tags("option"), _tags("datalist optgroup select")),
    "optgroup": (_tags("optgroup option"), _tags("select")),
    "tr": (TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tags("dd dt"), _ITEM_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (_tags("rp rt"), _tags("ruby"))),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE | BLOCKS)),
    **dict.fromkeys(CELLS, (CELLS | _tags("caption colgroup"), _TABLE_SCOPE)),
    **dict.fromkeys(
        ROW_GROUPS | _tags("caption colgroup"), (TABLE_PARTS, _TABLE_SCOPE)
    ),
}

# Every branch also matches at end of input, so unterminated markup is never scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE | re.ASCII)
    for tag in RAW_TEXT
}
_DECIMAL_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML element. `children` holds elements and decoded text; `style` maps CSS properties to values."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    depth: int = 0
    children: list[Element | str] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)

    @property
    def is_displayed(self) -> bool:
        """Whether the element and its descendants are included in the layout."""
        closed_dialog = self.tag == "dialog" and "open" not in self.attributes
        hidden = (
            self.tag in NON_RENDERED or "hidden" in self.attributes or closed_dialog
        )
        return not hidden and self.style.get("display") != "none"


def parse_declarations(css: str) -> Iterator[tuple[str, str, bool]]:
    """Yield the lowercased property, lowercased value and `!important` flag of each CSS declaration."""
    for declaration in css.lower().split(";"):
        name, _, rest = declaration.partition(":")
        value, _, priority = rest.partition("!")
        if value.strip():
            yield name.strip(), value.strip(), priority.strip() == "important"


def parse(html: str) -> tuple[Element, list[Element]]:
    """Parse a page into its body element and style sheets. Accepts any string and runs in linear time."""
    stack, style_sheets = [Element("body")], []
    for token_type, value, attributes in _tokenize(html):
        if token_type == "text":
            stack[-1].children.append(value)
        elif value not in _IMPLIED:
            if token_type == "start" or value == "br":
                _handle_start_tag(stack, value, attributes)
                if stack[-1].tag == "style" and all(
                    element.tag != "template" for element in stack
                ):
                    style_sheets.append(stack[-1])
            else:
                _handle_end_tag(stack, value)
    return stack[0], style_sheets


def _tokenize(html: str) -> Iterator[tuple[str, str, str]]:
    html = (
        html.replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
        .removeprefix("\ufeff")
    )
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield "text", _decode_entities(html[position : markup.start()]), ""
        position = markup.end()
        if markup["tag"]:
            tag = markup["tag"].lower()
            yield "end" if markup["end"] else "start", tag, markup["attributes"]
            if tag in RAW_TEXT and not markup["end"]:
                position = _RAW_END[tag].search(html, position).start()
                raw = html[markup.end() : position]
                yield "text", (
                    _decode_entities(raw) if tag in ("textarea", "title") else raw
                ), ""
    if position < len(html):
        yield "text", _decode_entities(html[position:]), ""


def _decode_entities(text: str) -> str:
    # Truncate long decimal references: eight digits already exceed the Unicode range, and thousands would
    # exceed Python's limit on string-to-int conversion.
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _handle_start_tag(stack: list[Element], tag: str, raw_attrs: str) -> None:
    if tag in _IMPLIED_END_TAGS:
        while _close_element(stack, *_IMPLIED_END_TAGS[tag]):
            pass
    if tag in BLOCKS:
        _close_element(stack, {"p"}, _SCOPE)
    if tag in CELLS and (stack[-1].tag == "table" or stack[-1].tag in ROW_GROUPS):
        _handle_start_tag(stack, "tr", "")
    attributes = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }
    is_self_closing = (
        tag in VOID
        or raw_attrs.endswith("/")
        and not _FOREIGN.isdisjoint([tag, *(e.tag for e in stack)])
    )
    if (
        not is_self_closing
        and stack[-1].depth >= MAX_DEPTH
        and not stack.pop().is_displayed
    ):
        attributes["hidden"] = ""
    element = Element(tag, attributes, stack[-1].depth + 1)
    if "style" in attributes:
        element.style = {
            name: value for name, value, _ in parse_declarations(attributes["style"])
        }
    stack[-1].children.append(element)
    if not is_self_closing:
        stack.append(element)


def _handle_end_tag(stack: list[Element], tag: str) -> None:
    if stack[-1].tag == tag:
        stack.pop()
    elif tag in NON_RENDERED:
        _close_element(stack, {tag}, frozenset())
    elif tag == "table" or tag in TABLE_PARTS:
        _close_element(stack, {tag}, _TABLE_SCOPE)
    elif tag not in BLOCKS:
        _handle_inline_end_tag(stack, tag)
    elif not _close_element(
        stack,
        HEADINGS if tag in HEADINGS else {tag},
        _SCOPE | LISTS if tag == "li" else _SCOPE,
    ):
        if tag == "p":
            stack[-1].children.append(Element("p"))


def _handle_inline_end_tag(stack: list[Element], tag: str) -> None:
    """Close an inline element but keep its nested blocks open, as in `<b>one<p>two</b> three`."""
    original_stack = stack.copy()
    _close_element(stack, {tag}, _SCOPE)
    stack += [
        element for element in original_stack[len(stack) :] if element.tag in BLOCKS
    ]


def _close_element(
    stack: list[Element], tags: set[str] | frozenset[str], scope: frozenset[str]
) -> bool:
    """Close the innermost open element in `tags` and its descendants, and return whether one was found.

    The search stops at the first element in `scope`.
    """
    for depth in range(len(stack) - 1, 0, -1):
        if stack[depth].tag in tags:
            del stack[depth:]
            return True
        if stack[depth].tag in scope:
            break
    return False
