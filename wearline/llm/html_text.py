"""Extract visible text from HTML, formatted as in a text browser without line wrapping.

Paragraphs, headings, lists and tables are separated by blank lines, and other blocks by line breaks. List items
get a marker and a hanging indent, and table cells are padded into columns.
"""

import re
import unicodedata
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field, replace
from itertools import groupby, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.llm.batches import sanitize_utf8, with_computed_columns
from wearline.llm.html_style import Cascade
from wearline.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse,
)

# Elements whose content browsers do not render, and block elements that have a default margin.
HIDDEN_TAGS = set(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)
SPACED_TAGS = (
    HEADING_TAGS | LIST_TAGS | set("blockquote dl figure hr p pre table xmp".split())
)

BULLET = "- "
COLUMN_GAP = 2

# These limits keep output size linear in input size. Text beyond them is still rendered, without indent or padding.
MAX_NESTING = 24
MAX_COLUMN_WIDTH = 80
MAX_COLUMNS = 64

_COLLAPSIBLE_WHITESPACE = re.compile("[ \t\n\f\r]{2,}|[\t\n\f\r]")


def extract_text(pages_df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible text, replacing any existing column of that name.

    Excludes the head, scripts and similar elements, closed dialogs, and elements with the ``hidden`` attribute,
    ``display: none`` or ``visibility: hidden``. Inline styles and embedded stylesheets are resolved by
    :mod:`wearline.llm.html_style`. Linked stylesheets are not fetched, and ``details`` elements are treated as open.

    Null HTML yields null, and a page with no visible text yields an empty string. Malformed, truncated and deeply
    nested pages are rendered in full, with no length limit. Rows are processed independently: duplicates are
    preserved, other columns do not affect the result, and empty input produces empty output.
    """

    def render_batch(pages: pa.Array) -> dict:
        return {
            "text": [
                None if html is None else render(html) for html in pages.to_pylist()
            ]
        }

    return with_computed_columns(
        pages_df, sanitize_utf8(html_col), "text string", render_batch
    )


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    root, stylesheets = parse(
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    flow = _TextFlow()
    # Use an explicit stack of generators instead of recursion so deep nesting cannot overflow the call stack.
    stack = [_lay_out(root, _LayoutContext(flow, Cascade(stylesheets)))]
    while stack:
        child_layout = next(stack[-1], None)
        if child_layout is None:
            stack.pop()
        else:
            stack.append(child_layout)
    return "\n".join(flow.finish())


class _TextFlow:
    """Buffer of output lines. Margins between adjacent blocks collapse to the largest one."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.blank_due = self.space_due = False

    def write(self, text: str, preserve_whitespace: bool) -> None:
        if preserve_whitespace:
            first_line, *remaining_lines = text.split("\n")
            self._append(first_line)
            for line in remaining_lines:
                self.break_line()
                self._append(line)
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            self.space_due |= text.startswith(" ")
            self._append(text.strip(" "))
            self.space_due |= text.endswith(" ")

    def break_line(self) -> None:
        line, self.parts = "".join(self.parts).replace("\xa0", " ").rstrip(), []
        self.add_lines([line])

    def end_block(self, has_margin: bool = False) -> None:
        if self.parts:
            self.break_line()
        self.blank_due |= has_margin

    def add_lines(self, lines: list[str]) -> None:
        for line in lines:
            if line and self.blank_due and self.lines and self.lines[-1]:
                self.lines.append("")
            if line or self.lines and not self.blank_due:
                self.lines.append(line)
                self.blank_due = False

    def finish(self) -> list[str]:
        self.end_block()
        while self.lines and not self.lines[-1]:
            self.lines.pop()
        return self.lines

    def _append(self, text: str) -> None:
        if text:
            self.parts.append(" " + text if self.space_due and self.parts else text)
            self.space_due = False


@dataclass
class _Table:
    """Table rows, with each cell stored as ``(start_col, end_col, lines)``. ``end_col`` is exclusive."""

    rows: list[list[tuple[int, int, list[str]]]] = field(default_factory=lambda: [[]])
    free_from_row: dict[int, int] = field(default_factory=dict)

    def add_cell(self, lines: list[str], colspan: int, rowspan: int) -> None:
        start_col = self.rows[-1][-1][1] if self.rows[-1] else 0
        while self.free_from_row.get(start_col, 0) > len(self.rows):
            start_col += 1
        end_col = min(start_col + max(colspan, 1), MAX_COLUMNS)
        self.free_from_row.update(
            dict.fromkeys(range(start_col, end_col), len(self.rows) + rowspan)
        )
        self.rows[-1].append((start_col, end_col, lines))

    def lines(self) -> list[str]:
        cells = [cell for row in self.rows for cell in row if cell[2]]
        # A multi-paragraph cell indicates a layout table. Render its cells sequentially to avoid interleaving text.
        if any("" in lines for _, _, lines in cells):
            return [line for _, _, lines in cells for line in (*lines, "")]
        col_offsets = [0] * (MAX_COLUMNS + 1)
        for start_col, end_col, lines in sorted(cells, key=lambda cell: cell[1]):
            end_offset = (
                col_offsets[start_col]
                + min(max(map(_display_width, lines)), MAX_COLUMN_WIDTH)
                + COLUMN_GAP
            )
            if start_col < end_col and end_offset > col_offsets[end_col]:
                col_offsets[end_col:] = [end_offset] * (len(col_offsets) - end_col)
        result = []
        for row in self.rows:
            fragments = sorted(
                (line_index, cell_index, col_offsets[start_col], line)
                for cell_index, (start_col, _, lines) in enumerate(row)
                for line_index, line in enumerate(lines)
            )
            for _, line_fragments in groupby(
                fragments, key=lambda fragment: fragment[0]
            ):
                parts, line_width = [], 0
                for _, _, offset, line in line_fragments:
                    parts.append(
                        " " * max(offset - line_width, COLUMN_GAP if parts else 0)
                        + line
                    )
                    line_width += _display_width(parts[-1])
                result.append("".join(parts))
        return result


class _ListNumbering:
    """Item counter for an ordered list. An item's ``value`` attribute restarts the numbering from that value."""

    def __init__(self, list_element: Element):
        n_items = sum(
            isinstance(child, Element) and child.tag == "li"
            for child in list_element.children
        )
        default_start, self.step = (
            (n_items, -1) if "reversed" in list_element.attributes else (1, 1)
        )
        self.last = _get_int_attribute(list_element, "start", default_start) - self.step

    def marker(self, item: Element) -> str:
        self.last = _get_int_attribute(item, "value", self.last + self.step)
        return f"{self.last}. "


@dataclass(frozen=True)
class _LayoutContext:
    """Layout state that an element inherits from its ancestors."""

    flow: _TextFlow
    cascade: Cascade
    visible: bool = True
    keep_blanks: bool = False
    nesting: int = 0
    numbers: _ListNumbering | None = None
    in_list: bool = False
    table: _Table | None = None


def _lay_out(element: Element, context: _LayoutContext) -> Iterator[Iterator]:
    tag = element.tag
    attributes = element.attributes
    flow = context.flow
    style = context.cascade.style_of(element)
    hidden_by_default = (
        "hidden" in attributes or tag == "dialog" and "open" not in attributes
    )
    display = style.get(
        "display",
        "none" if hidden_by_default else "block" if _is_block(tag) else "inline",
    )
    if tag in HIDDEN_TAGS or display == "none":
        return
    if style.get("visibility") in ("visible", "hidden", "collapse"):
        context = replace(context, visible=style["visibility"] == "visible")
    if "white-space" in style or tag in ("pre", "textarea", "xmp"):
        context = replace(
            context,
            keep_blanks=style.get("white-space", "pre").startswith(
                ("pre", "break-spaces")
            ),
        )

    is_block = not display.startswith(("inline", "contents"))
    has_margin = tag in SPACED_TAGS and not (tag in LIST_TAGS and context.in_list)
    if is_block:
        flow.end_block(has_margin)
    needs_space = tag in ("button", "input", "select", "textarea") or _is_block(tag)
    flow.space_due |= needs_space
    yield from _lay_out_content(
        element, context, is_block and context.nesting < MAX_NESTING
    )
    flow.space_due |= needs_space
    if is_block:
        flow.end_block(has_margin)


def _lay_out_content(
    element: Element, context: _LayoutContext, can_nest: bool
) -> Iterator[Iterator]:
    tag = element.tag
    if tag == "br":
        context.flow.break_line()
    elif tag in LIST_TAGS:
        numbering = _ListNumbering(element) if tag == "ol" else None
        yield from _lay_out_children(
            element, replace(context, numbers=numbering, in_list=True)
        )
    elif tag in ("li", "dd", "blockquote") and can_nest:
        marker = (
            "  "
            if tag != "li"
            else context.numbers.marker(element) if context.numbers else BULLET
        )
        lines = yield from _lay_out_to_lines(element, context)
        indents = (
            zip_longest([marker], lines, fillvalue=" " * len(marker)) if lines else ()
        )
        context.flow.add_lines([line and indent + line for indent, line in indents])
    elif tag == "table":
        # The caption and any text outside cells are written to the flow first, so they appear above the table.
        table = _Table()
        yield from _lay_out_children(
            element, replace(context, table=table if can_nest else None)
        )
        context.flow.end_block()
        context.flow.add_lines(table.lines())
    elif tag in CELL_TAGS and context.table:
        lines = yield from _lay_out_to_lines(element, context)
        context.table.add_cell(
            lines,
            _get_int_attribute(element, "colspan"),
            _get_int_attribute(element, "rowspan"),
        )
    else:
        if tag == "tr" and context.table:
            context.table.rows.append([])
        yield from _lay_out_children(element, context)


def _lay_out_children(element: Element, context: _LayoutContext) -> Iterator[Iterator]:
    for child in element.children:
        if not isinstance(child, str):
            yield _lay_out(child, context)
        elif context.visible:
            context.flow.write(child, context.keep_blanks)


def _lay_out_to_lines(
    element: Element, context: _LayoutContext
) -> Generator[Iterator, None, list[str]]:
    """Lay out an element's children in a separate text flow and return its lines."""
    flow = _TextFlow()
    yield from _lay_out_children(
        element, replace(context, flow=flow, nesting=context.nesting + 1)
    )
    return flow.finish()


def _is_block(tag: str) -> bool:
    return tag in BLOCK_TAGS or tag in TABLE_PART_TAGS or tag == "option"


def _get_int_attribute(element: Element, attribute: str, default: int = 1) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str) -> int:
    """Return the width in terminal columns, counting wide characters as two and combining characters as zero."""
    if line.isascii():
        return len(line)
    return sum(
        1 + (unicodedata.east_asian_width(char) in "WF")
        for char in line
        if not unicodedata.combining(char)
    )
