"""Render an HTML tree as plain text, with block margins, list markers and aligned tables."""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

from buyerlens.llm.html_tree import CELLS, HEADINGS, LISTS, Element

# Cap the padded cell width so that one long cell doesn't widen every row. If padding would grow a
# table by more than MAX_TABLE_GROWTH times, its most padded rows are left unaligned until it fits.
MAX_COLUMN_WIDTH = 60
MAX_TABLE_GROWTH = 16

# Cap indentation so output doesn't grow quadratically with depth. Deeper blocks keep their markers.
MAX_INDENT = 128

_MARGIN_TAGS = (
    HEADINGS | LISTS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
_INDENTS = {"blockquote": "  ", "dd": "  "}
_COLUMN_GAP = 2
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")

# Every row has to skip over the active rowspans, so rowspan is ignored beyond this many columns.
_SPANNING_COLUMNS = 256

# A layout step: a generator that yields the substeps that must finish before it resumes.
_Step = Iterator["_Step"]


class _NestedLines(NamedTuple):
    """A reference to a cell's lines, which avoids copying them at each level of table nesting."""

    prefix: str
    indent: str
    cell: "_Cell"


class _Cell:
    """A table cell's content, column range and text dimensions."""

    def __init__(
        self, parts: list[str | _NestedLines], first_column: int, end_column: int
    ) -> None:
        self.parts = parts
        self.first_column = first_column
        self.end_column = end_column
        self.height = self.size = self.length = self.width = 0
        for part in parts:
            if isinstance(part, str):
                self._grow(
                    1,
                    len(part) + _COLUMN_GAP,
                    len(part),
                    _display_width(part, MAX_COLUMN_WIDTH),
                )
            else:
                nested, offset = part.cell, len(part.prefix)
                self._grow(
                    nested.height,
                    nested.size,
                    offset + nested.length,
                    offset + nested.width,
                )
        self.is_prose = self.height > 1 and self.length > MAX_COLUMN_WIDTH

    def _grow(self, height: int, size: int, length: int, width: int) -> None:
        self.height, self.size = self.height + height, self.size + size
        self.length, self.width = max(self.length, length), max(self.width, width)


class _LineWriter:
    """A buffer of output lines that collapses adjacent margins into one blank line."""

    def __init__(self) -> None:
        self._lines: list[str | _NestedLines] = []
        self._pieces: list[str] = []
        self._space_due = self._margin_due = False
        self.indent = ""
        self.next_prefix: list[str] = []

    def write(self, text: str, keeps_spaces: bool = False) -> None:
        if keeps_spaces:
            for line_index, line in enumerate(text.split("\n")):
                if line_index:
                    self.end_line(even_if_empty=True)
                self._add(line)
        else:
            text = _WHITESPACE_PATTERN.sub(" ", text)
            self._space_due |= text.startswith(" ")
            self._add(text.strip(" "))
            self._space_due |= text.endswith(" ")

    def _add(self, fragment: str) -> None:
        if fragment:
            self._pieces.append(
                f" {fragment}" if self._space_due and self._pieces else fragment
            )
            self._space_due = False

    def end_line(self, even_if_empty: bool = False, margin: bool = False) -> None:
        line, self._pieces = "".join(self._pieces).rstrip(), []
        if line:
            self._lines.append(self._start_line() + line)
        elif even_if_empty and self._lines and not self._margin_due:
            self._lines.append("")
        self._margin_due |= margin

    def inset(self, cell: _Cell) -> None:
        self._lines.append(_NestedLines(self._start_line(), self.indent, cell))

    def _start_line(self) -> str:
        """Write any pending margin and return the prefix for the new line."""
        if self._margin_due and self._lines and self._lines[-1]:
            self._lines.append("")
        prefix = "".join(self.next_prefix) or self.indent
        self._margin_due, self.next_prefix = False, []
        return prefix

    def finish(self) -> list[str | _NestedLines]:
        self.end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines


def render_lines(element: Element) -> list[str]:
    """Render an element's content as lines of plain text."""
    flow = _LineWriter()
    stack = [_write_children(flow, element)]
    while stack:
        if step := next(stack[-1], None):
            stack.append(step)
        else:
            stack.pop()
    return list(_flatten_lines(flow.finish()))


def _flatten_lines(parts: list[str | _NestedLines]) -> Iterator[str]:
    stack, prefix = [(iter(parts), "")], []
    while stack:
        remaining, indent = stack[-1]
        for part in remaining:
            if isinstance(part, _NestedLines):
                if prefix or part.prefix.strip():
                    prefix.append(part.prefix if prefix else indent + part.prefix)
                stack.append(
                    (iter(part.cell.parts), (indent + part.indent)[:MAX_INDENT])
                )
                break
            yield part and ("".join(prefix) or indent) + part
            prefix = []
        else:
            stack.pop()


def _write_children(flow: _LineWriter, parent: Element) -> _Step:
    increment = -1 if parent.tag == "ol" and "reversed" in parent.attributes else 1
    ordinal = _get_int_attribute(
        parent, "start", 1 if increment > 0 else len(_find_children(parent, {"li"}))
    )
    for child in parent.children:
        if isinstance(child, str):
            flow.write(child, parent.keeps_spaces)
        elif child.tag == "br":
            flow.end_line(even_if_empty=True)
        elif not child.is_block:
            yield _write_children(flow, child)
        elif child.tag == "li":
            ordinal = _get_int_attribute(child, "value", ordinal)
            yield _write_block(
                flow, child, f"{ordinal}. " if parent.tag == "ol" else "* "
            )
            ordinal += increment
        else:
            yield _write_block(flow, child, _INDENTS.get(child.tag, ""))


def _write_block(flow: _LineWriter, block: Element, marker: str) -> _Step:
    """Write a block with ``marker`` on its first line and a hanging indent of the same width."""
    has_margin = block.tag in _MARGIN_TAGS and not (block.tag in LISTS and flow.indent)
    flow.end_line(margin=has_margin)
    indent = flow.indent
    num_pending = len(flow.next_prefix)
    flow.next_prefix.append(marker if num_pending else indent + marker)
    flow.indent = (indent + " " * len(marker))[:MAX_INDENT]
    yield (_write_table if block.tag == "table" else _write_children)(flow, block)
    flow.end_line(margin=has_margin)
    flow.indent = indent
    del flow.next_prefix[num_pending:]


def _write_table(flow: _LineWriter, table: Element) -> _Step:
    """Write a table, with the caption and other content outside cells first, as browsers do."""
    non_cell_content = Element("div")

    def collect_children(parents: list[Element], tags) -> list[Element]:
        for parent in parents:
            non_cell_content.children += (
                c for c in parent.children if getattr(c, "tag", "") not in tags
            )
        return [child for parent in parents for child in _find_children(parent, tags)]

    group_order = ["thead", "tbody", "tfoot"]
    groups = sorted(
        collect_children([table], group_order),
        key=lambda group: group_order.index(group.tag),
    )
    rows = []
    # A rowspan never extends beyond its own row group.
    for group in groups:
        yield _assign_cell_columns(
            [
                collect_children([row], CELLS)
                for row in collect_children([group], {"tr"})
            ],
            rows,
        )
    yield _write_children(flow, non_cell_content)
    flow.end_line()
    _write_rows(flow, [cells for cells in rows if cells])


def _assign_cell_columns(
    rows: list[list[Element]], output_rows: list[list[_Cell]]
) -> _Step:
    """Assign each cell a column range, skipping columns occupied by rowspans from earlier rows."""
    rowspans: dict[int, tuple[int, int]] = {}
    for row_index, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while column in rowspans and rowspans[column][0] > row_index:
                column = rowspans[column][1]
            end = column + max(_get_int_attribute(cell, "colspan", 1), 1)
            if column < _SPANNING_COLUMNS:
                rowspans[column] = (
                    row_index + (_get_int_attribute(cell, "rowspan", 1) or len(rows)),
                    end,
                )
            flow = _LineWriter()
            yield _write_children(flow, cell)
            if lines := flow.finish():
                cells.append(_Cell(lines, column, end))
            column = end
        output_rows.append(cells)


def _write_rows(flow: _LineWriter, rows: list[list[_Cell]]) -> None:
    aligned = _select_aligned_rows(rows)
    offsets = _column_offsets(aligned.values())
    for row_index, row in enumerate(rows):
        flow.end_line(
            margin=row_index > 0
            and not (row_index in aligned and row_index - 1 in aligned)
        )
        if row_index in aligned and (len(row) > 1 or offsets[row[0].first_column]):
            flow.write("\n".join(_render_aligned_row(row, offsets)), keeps_spaces=True)
        else:
            for cell in row:
                flow.inset(cell)


def _select_aligned_rows(rows: list[list[_Cell]]) -> dict[int, list[_Cell]]:
    """Return the rows to align, keyed by row index. Cells in other rows are stacked vertically."""
    # Skip rows with prose cells: rendering them side by side would interleave their sentences.
    aligned = {
        i: row for i, row in enumerate(rows) if not any(cell.is_prose for cell in row)
    }
    offsets = _column_offsets(aligned.values())

    def excess_padding(row_index: int) -> int:
        padding = height = 0
        for cell in reversed(rows[row_index]):
            padding += offsets[cell.first_column] * max(cell.height - height, 0)
            height = max(height, cell.height)
        return padding - MAX_TABLE_GROWTH * sum(cell.size for cell in rows[row_index])

    total_excess = sum(map(excess_padding, aligned))
    for row_index in sorted(aligned, key=excess_padding, reverse=True):
        if total_excess <= 0:
            break
        total_excess -= excess_padding(row_index)
        del aligned[row_index]
    return aligned


def _column_offsets(rows: Iterable[list[_Cell]]) -> dict[int, int]:
    cells = [cell for row in rows for cell in row]
    cells_by_end_column: dict[int, list[_Cell]] = {
        cell.first_column: [] for cell in cells
    }
    for cell in cells:
        cells_by_end_column.setdefault(cell.end_column, []).append(cell)
    offsets, offset = {}, 0
    for column in sorted(cells_by_end_column):
        for cell in cells_by_end_column[column]:
            width = min(cell.width, MAX_COLUMN_WIDTH)
            offset = max(offset, offsets[cell.first_column] + width + _COLUMN_GAP)
        offsets[column] = offset
    return offsets


def _render_aligned_row(row: list[_Cell], offsets: dict[int, int]) -> Iterable[str]:
    height = max(cell.height for cell in row)
    fragments = [[] for _ in range(height)]
    widths = [0] * height
    for cell in row:
        for i, line in enumerate(_flatten_lines(cell.parts)):
            gap = max(
                offsets[cell.first_column] - widths[i], _COLUMN_GAP * bool(widths[i])
            )
            fragments[i].append(" " * gap + line)
            widths[i] += gap + _display_width(line, offsets[row[-1].first_column])
    return map("".join, fragments)


def _find_children(parent: Element, tags) -> list[Element]:
    return [
        child
        for child in parent.children
        if isinstance(child, Element) and child.tag in tags
    ]


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(line: str, limit: int) -> int:
    """Return a line's width in monospace columns. Counting may stop once ``limit`` is reached."""
    if line.isascii():
        return len(line)
    base_chars = (
        character for character in line if not unicodedata.combining(character)
    )
    leading_chars = islice(base_chars, limit)
    return sum(
        2 if unicodedata.east_asian_width(c) in ("W", "F") else 1 for c in leading_chars
    )
