"""Extract the visible text of web pages, formatted as in a text-mode browser."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tillwatch.llm.frames import sanitize_utf8, expand_struct
from tillwatch.llm.html_style import apply_style_sheets
from tillwatch.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    parse,
)

# Cells and columns beyond these limits are rendered in full but not aligned, which keeps padding bounded.
MAX_COLUMN_WIDTH = 80
MAX_ALIGNED_COLUMNS = 64

_PREFORMATTED = frozenset({"listing", "pre", "textarea", "xmp"})
# Number of line breaks around an element; 2 produces a blank line.
_MARGINS = dict.fromkeys(
    BLOCKS | TABLE_PARTS | {"option", "textarea"}, 1
) | dict.fromkeys(
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}, 2
)
_INDENTED = frozenset({"blockquote", "dd"})
_COLLAPSIBLE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_NUMBER = re.compile(r"\s*([-+]?[0-9]{1,9})")


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add `title` and `text` columns with each page's visible content, including menus and footers.

    Scripts are not run and linked resources are not loaded. Block spacing and preformatted text are preserved,
    list items get markers and table cells are aligned. Scripts, styles, comments, templates and elements hidden
    by the `hidden` attribute or the page's own CSS are excluded.
    Null HTML yields nulls; a page with no visible content yields empty text. Does not shuffle.
    """
    result_type = pa.struct({"title": pa.string(), "text": pa.string()})

    @arrow_udf("title string, text string")
    def render_udf(sources: pa.Array) -> pa.Array:
        return pa.array(
            (
                render(source.as_py()) if source.is_valid else (None, None)
                for source in sources
            ),
            result_type,
        )

    return expand_struct(pages, render_udf(sanitize_utf8(html_col)))


def render(html: str) -> tuple[str | None, str]:
    """Return the page title (None if missing) and the visible text."""
    body, style_sheets = parse(html)
    apply_style_sheets(body, style_sheets)
    layout = _TextLayout()
    layout.add(body, visible=True, preformatted=False)
    titles = (
        child
        for child in body.children
        if isinstance(child, Element) and child.tag == "title"
    )
    title = next(
        (" ".join("".join(element.children).split()) for element in titles), None
    )
    return title, "\n".join(layout.finish())


class _TextLayout:
    """Builder for rendered lines. Spaces and margins are deferred until the next text so that they collapse."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.line: list[str] = []
        self.space, self.margin = False, 0
        # The line prefix of each enclosing block, and the next item number of each enclosing list.
        self.indents: list[str] = []
        self.counters: list[int | None] = []

    def finish(self) -> list[str]:
        self._break(1)
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def add(self, node: Element | str, visible: bool, preformatted: bool) -> None:
        if isinstance(node, str):
            if visible and preformatted:
                self._verbatim(node)
            else:
                self._flow(node if visible else " ")
        elif node.is_displayed:
            nested_list = node.tag in LISTS and self.counters
            margin = 1 if nested_list else _margin(node)
            self._break(margin)
            self._content(
                node, _is_visible(node, visible), _is_preformatted(node, preformatted)
            )
            self._break(margin)

    def _content(self, element: Element, visible: bool, preformatted: bool) -> None:
        if element.tag == "br":
            self._verbatim("\n")
        elif element.tag == "table":
            self._table(element, visible, preformatted)
        else:
            indent_count = len(self.indents)
            counter_count = len(self.counters)
            if element.tag in LISTS:
                self.counters.append(
                    _parse_int_attribute(element, "start", 1)
                    if element.tag == "ol"
                    else None
                )
            elif element.tag == "li":
                self.indents.append(self._marker(element))
            elif element.tag in _INDENTED:
                self.indents.append("  ")
            for index, child in enumerate(element.children):
                after_start_tag = (
                    index == 0
                    and element.tag in _PREFORMATTED
                    and isinstance(child, str)
                )
                self.add(
                    child.removeprefix("\n") if after_start_tag else child,
                    visible,
                    preformatted,
                )
            del self.indents[indent_count:], self.counters[counter_count:]

    def _marker(self, item: Element) -> str:
        if not self.counters or self.counters[-1] is None:
            return "* "
        number = _parse_int_attribute(item, "value", self.counters[-1])
        self.counters[-1] = number + 1
        return f"{number}. "

    def _table(self, table: Element, visible: bool, preformatted: bool) -> None:
        """Render captions and other content outside the cells first, then the cell grid."""
        grid: list[list[list[str]]] = []
        next_free_row: dict[int, int] = {}
        for row, row_visible in self._parts(table, {"tr"}, visible, preformatted):
            cells: list[list[str]] = []
            for cell, cell_visible in self._parts(
                row, CELLS, row_visible, preformatted
            ):
                while next_free_row.get(len(cells), 0) > len(grid):
                    cells.append([])
                cell_layout, start = _TextLayout(), len(cells)
                cell_layout.add(cell, cell_visible, preformatted)
                spanned_cols = range(
                    start,
                    min(
                        start + max(_parse_int_attribute(cell, "colspan", 1), 1),
                        MAX_ALIGNED_COLUMNS,
                    ),
                )
                next_free_row.update(
                    dict.fromkeys(
                        spanned_cols,
                        len(grid) + _parse_int_attribute(cell, "rowspan", 1),
                    )
                )
                cells += [cell_layout.finish(), *([] for _ in spanned_cols[1:])]
            grid.append(cells)
        self._break(1)
        for line in _format_table(grid):
            self._write(line)
            self._break(1)

    def _parts(
        self,
        parent: Element,
        tags: set[str] | frozenset[str],
        visible: bool,
        preformatted: bool,
    ) -> Iterator[tuple[Element, bool]]:
        """Yield a table's rows or a row's cells with their visibility. Other nodes are rendered immediately."""
        for child in parent.children:
            tag = (
                child.tag if isinstance(child, Element) and child.is_displayed else None
            )
            if tag in tags:
                yield child, _is_visible(child, visible)
            elif tag in ROW_GROUPS or tag == "form":
                yield from self._parts(
                    child, tags, _is_visible(child, visible), preformatted
                )
            else:
                self.add(child, visible, preformatted)

    def _flow(self, text: str) -> None:
        text = _COLLAPSIBLE.sub(" ", text)
        self.space |= text.startswith(" ")
        if words := text.strip(" "):
            self._write(words.replace("\xa0", " "))
            self.space = text.endswith(" ")

    def _verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            if index and (self.line or self.lines):
                self._end_line()
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if not self.line:
            if self.margin > 1 and self.lines and self.lines[-1]:
                self.lines.append("")
            self.line += self.indents
            self.indents[:] = [" " * len(indent) for indent in self.indents]
        elif self.space:
            self.line.append(" ")
        self.line.append(text)
        self.space, self.margin = False, 0

    def _break(self, margin: int) -> None:
        if margin and self.line:
            self._end_line()
        self.margin = max(self.margin, margin)

    def _end_line(self) -> None:
        self.lines.append("".join(self.line).rstrip(" "))
        self.line = []


def _format_table(grid: list[list[list[str]]]) -> Iterator[str]:
    """Yield aligned table lines with two spaces between columns. `grid` is indexed by row, cell and line."""
    widths = [0] * max(map(len, grid), default=0)
    for cells in grid:
        for index, lines in enumerate(cells[:MAX_ALIGNED_COLUMNS]):
            widths[index] = max(
                [
                    widths[index],
                    *(w for w in map(_display_width, lines) if w <= MAX_COLUMN_WIDTH),
                ]
            )
    for cells in grid:
        overflow = [line for lines in cells[MAX_ALIGNED_COLUMNS:] for line in lines]
        for parts in zip_longest(
            *cells[:MAX_ALIGNED_COLUMNS], ["  ".join(overflow)], fillvalue=""
        ):
            padded = (
                part + " " * (width - _display_width(part))
                for part, width in zip(parts[:-1], widths)
            )
            if line := "  ".join([*padded, parts[-1]]).rstrip(" "):
                yield line


def _display_width(text: str) -> int:
    """Return the width in terminal columns, counting combining marks as 0 and wide characters as 2."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in "WF")
        for c in text
        if not unicodedata.combining(c)
    )


def _margin(element: Element) -> int:
    display = element.style.get("display")
    default_margin = _MARGINS.get(element.tag, 0)
    if display in ("block", "flex", "grid", "list-item"):
        return max(default_margin, 1)
    return 0 if display == "inline" else default_margin


def _is_visible(element: Element, inherited: bool) -> bool:
    return {"hidden": False, "collapse": False, "visible": True}.get(
        element.style.get("visibility"), inherited
    )


def _is_preformatted(element: Element, inherited: bool) -> bool:
    white_space = element.style.get("white-space")
    return (
        white_space.startswith("pre")
        if white_space
        else inherited or element.tag in _PREFORMATTED
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default
