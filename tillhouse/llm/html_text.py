"""Extract text from HTML pages with browser-like layout of blocks, lists and aligned tables."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Generator, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.documents import arrow_column, with_struct_fields
from tillhouse.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    PREFORMATTED,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    parse_page,
)

# Blocks with default vertical margins in browsers, rendered here as blank lines.
_SPACED_TAGS = (
    HEADINGS | PREFORMATTED | {"blockquote", "dl", "figure", "hr", "p", "table"}
)
_LINE_BREAKING_TAGS = BLOCKS | TABLE_PARTS | PREFORMATTED | {"option"}
# CSS ``display`` values that override an element's default, unless its layout is semantically significant.
_BLOCK_DISPLAYS = frozenset(
    "block flex flow-root grid list-item table table-caption table-row".split()
)
_INLINE_DISPLAYS = frozenset(
    "inline inline-block inline-flex inline-grid table-cell".split()
)
_ALWAYS_BLOCK_TAGS = LISTS | TABLE_PARTS | PREFORMATTED | {"table"}
_INDENT_BY_TAG = {"blockquote": "  ", "dd": "  "}
_BULLET = "- "
_COLUMN_GAP = 2
# Limit the padding an outlier cell can cause. A wider cell is not truncated, but its row becomes misaligned.
_MAX_COLUMN_WIDTH = 80
_MAX_COLUMN_SPAN = 64
_MAX_PADDING = 400

_WHITESPACE_PATTERN = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
_PAGE_TYPE = pa.struct([("title", pa.string()), ("text", pa.string())])

# A trampolined generator: it yields nested layouts instead of recursing, and resumes when they complete.
type _Layout[T] = Generator[_Layout[None], None, T]


def extract_text(pages: DataFrame) -> DataFrame:
    """Add each page's ``title`` and visible ``text``, extracted from its ``html`` without a shuffle.

    Scripts, styles, comments and content hidden by an attribute, inline style or ``<style>`` element are excluded
    (see ``style_sheets``); external style sheets are not fetched. Visible boilerplate such as menus and footers is
    kept. Malformed markup is repaired as in a browser, and text is never truncated, regardless of page length or
    nesting depth. Lists, tables and preformatted text are rendered the same way at every depth.

    Null ``html`` produces nulls, a page with no visible text produces an empty ``text``, and a missing title produces
    a null ``title``. Rows are rendered independently. Existing ``title`` and ``text`` columns are overwritten.
    """

    def render_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                render_page(markup.as_py()) if markup.is_valid else None
                for markup in batch
            ],
            _PAGE_TYPE,
        )

    return with_struct_fields(
        pages,
        arrow_column(
            pages.sparkSession, render_batch, _PAGE_TYPE, F.make_valid_utf8("html")
        ),
        _PAGE_TYPE,
    )


def render_page(markup: str) -> tuple[str | None, str]:
    """Return the title and rendered text of an HTML page."""
    body, title = parse_page(markup)
    flow = _TextFlow()
    _run_layout(flow.add(body.children))
    flow.end_line()
    return title, "\n".join(flow.lines)


def _run_layout(layout: _Layout[None]) -> None:
    """Run a layout generator on an explicit stack, since page nesting can exceed Python's recursion limit."""
    stack = [layout]
    while stack:
        if nested := next(stack[-1], None):
            stack.append(nested)
        else:
            stack.pop()


def _render_lines(nodes: list[Element | str]) -> _Layout[list[str]]:
    flow = _TextFlow()
    yield flow.add(nodes)
    flow.end_line()
    return flow.lines


def _is_block(element: Element) -> bool:
    display = element.properties.get("display")
    if display in _INLINE_DISPLAYS:
        return element.tag in _ALWAYS_BLOCK_TAGS
    return display in _BLOCK_DISPLAYS or element.tag in _LINE_BREAKING_TAGS


class _TextFlow:
    """Accumulates rendered lines of text in document order."""

    def __init__(self):
        self.lines: list[str] = []
        self._pieces: list[str] = []
        self._empty_lines = 0
        self._indent = 0
        # Prefix for the next line: the indent plus the markers of list items that have no text yet.
        self._lead = ""
        self._preformatted = False
        # Next item number for each open list; None for unordered lists.
        self._numbers: list[int | None] = []

    def add(self, nodes: list[Element | str]) -> _Layout[None]:
        for node in nodes:
            if isinstance(node, str):
                self._pieces.append(node)
            elif _is_block(node):
                yield self._add_block(node)
            elif (
                node.tag in _LINE_BREAKING_TAGS
                or node.properties.get("display") == "table-cell"
            ):
                # Add spaces, since adjacent boxes are separated by CSS padding rather than whitespace in the markup.
                yield self.add([" ", *node.children, " "])
            elif node.tag != "br":
                yield self.add(node.children)
            elif self._preformatted:
                self._pieces.append("\n")
            elif not self.end_line():
                self._empty_lines = 1

    def end_line(self) -> bool:
        """Flush the buffered text and return whether anything was written."""
        if not self._pieces:
            return False
        text = "".join(self._pieces)
        self._pieces.clear()
        if not text or text.isspace():
            return False
        self._write(
            text.strip("\n").split("\n")
            if self._preformatted
            else [_WHITESPACE_PATTERN.sub(" ", text).strip(" ")]
        )
        return True

    def _write(self, lines: list[str]) -> None:
        for line in lines:
            if self.lines:
                self.lines += [""] * self._empty_lines
            self.lines.append((self._lead + line.replace("\xa0", " ")).rstrip())
            self._empty_lines, self._lead = 0, " " * self._indent

    def _write_table(self, lines: list[str]) -> None:
        """Write pre-rendered table lines. Without an indent, only the first needs to go through ``_write``."""
        if self._indent:
            self._write(lines)
        else:
            self._write(lines[:1])
            self.lines += lines[1:]

    def _add_block(self, block: Element) -> _Layout[None]:
        has_margin = (
            block.tag in _SPACED_TAGS or block.tag in LISTS and not self._numbers
        )
        self._separate(has_margin)
        indent = self._indent
        preformatted = self._preformatted
        marker = (
            self._next_marker(block)
            if block.tag == "li"
            else _INDENT_BY_TAG.get(block.tag, "")
        )
        self._indent += len(marker)
        self._lead += marker
        self._preformatted |= block.tag in PREFORMATTED or block.properties.get(
            "white-space", ""
        ).startswith("pre")
        if block.tag == "table":
            self._write_table((yield from _render_table(block)))
        elif block.tag in LISTS:
            self._numbers.append(
                _get_int_attribute(block, "start", 1) if block.tag == "ol" else None
            )
            yield self.add(block.children)
            self._numbers.pop()
        else:
            yield self.add(block.children)
        self._separate(has_margin)
        self._indent, self._lead, self._preformatted = (
            indent,
            self._lead[:indent],
            preformatted,
        )

    def _separate(self, has_margin: bool) -> None:
        self.end_line()
        if has_margin:
            self._empty_lines = 1

    def _next_marker(self, item: Element) -> str:
        if not self._numbers or self._numbers[-1] is None:
            return _BULLET
        number = _get_int_attribute(item, "value", self._numbers[-1])
        self._numbers[-1] = number + 1
        return f"{number}. "


class _Cell(NamedTuple):
    """A table cell spanning the columns ``[left, right)``."""

    left: int
    right: int
    lines: list[str]
    alignment: str


def _render_table(table: Element) -> _Layout[list[str]]:
    """Render a table's caption and other non-cell content, followed by its rows with aligned columns."""
    non_cell_nodes: list[Element | str] = []
    rows = yield from _place_cells(_iter_rows(table, non_cell_nodes))
    lines = yield from _render_lines(non_cell_nodes)
    if all(
        cell.left == 0 and cell.alignment not in ("right", "center")
        for row in rows
        for cell in row
    ):
        # No alignment is needed. This fast path avoids repeatedly measuring the same lines in nested wrapper tables.
        for (cell,) in rows:
            lines += cell.lines
        return lines
    cells_by_right_edge = defaultdict(list)
    for row in rows:
        for cell in row:
            cells_by_right_edge[cell.right].append(cell)
    column_offsets = [0]
    for right in range(1, max(cells_by_right_edge, default=0) + 1):
        required_offsets = (
            column_offsets[cell.left]
            + min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            + _COLUMN_GAP
            for cell in cells_by_right_edge.get(right, ())
            if cell.lines
        )
        column_offsets.append(max([column_offsets[-1], *required_offsets]))
    return lines + [line for row in rows for line in _render_row(row, column_offsets)]


def _iter_rows(
    parent: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield the cells of each row in a table, row group or row. Append all other content to ``non_cell_nodes``."""
    cells = []
    for node in parent.children:
        if isinstance(node, Element) and (node.tag == "tr" or node.tag in ROW_GROUPS):
            yield from _iter_rows(node, non_cell_nodes)
        elif isinstance(node, Element) and node.tag in CELLS:
            cells.append(node)
            non_cell_nodes.append(" ")
        else:
            non_cell_nodes.append(node)
    if cells:
        yield cells


def _place_cells(rows: Iterator[list[Element]]) -> _Layout[list[list[_Cell]]]:
    """Place each cell at the next column not occupied by a ``rowspan`` from an earlier row."""
    occupied_until: dict[int, int] = {}
    placed_rows = []
    for row_idx, row in enumerate(rows):
        placed_cells, left = [], 0
        for cell in row:
            while occupied_until.get(left, 0) > row_idx:
                left += 1
            right = left + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMN_SPAN
            )
            if (rowspan := _get_int_attribute(cell, "rowspan", 1)) > 1:
                occupied_until.update(
                    dict.fromkeys(range(left, right), row_idx + rowspan)
                )
            alignment = (
                cell.properties.get("text-align")
                or cell.properties.get("align", "").lower()
            )
            placed_cells.append(
                _Cell(left, right, (yield from _render_lines(cell.children)), alignment)
            )
            left = right
        placed_rows.append(placed_cells)
    return placed_rows


def _render_row(row: list[_Cell], column_offsets: list[int]) -> list[str]:
    lines = [[] for _ in range(max(len(cell.lines) for cell in row))]
    line_widths = [0] * len(lines)
    for cell in row:
        for line_idx, text in enumerate(cell.lines):
            slack = max(
                column_offsets[cell.right]
                - column_offsets[cell.left]
                - _COLUMN_GAP
                - _display_width(text),
                0,
            )
            start = column_offsets[cell.left] + {
                "right": slack,
                "center": slack // 2,
            }.get(cell.alignment, 0)
            padding = min(
                max(
                    start - line_widths[line_idx],
                    _COLUMN_GAP if line_widths[line_idx] else 0,
                ),
                _MAX_PADDING,
            )
            lines[line_idx].append(" " * padding + text)
            line_widths[line_idx] += padding + _display_width(text)
    return ["".join(line).rstrip() for line in lines]


def _display_width(text: str) -> int:
    """Return the width of ``text`` in monospace columns."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (unicodedata.east_asian_width(c) in ("W", "F"))
        for c in text
        if not unicodedata.combining(c)
    )


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = _INTEGER_PATTERN.match(element.properties.get(name, ""))
    return int(match[1]) if match else default
