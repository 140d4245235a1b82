"""Extract the visible text from HTML, using a layout similar to a text browser's.

Block elements start new lines, and paragraphs, headings, lists and tables are surrounded by blank lines. List
items get markers and hanging indents, and table cells are padded into columns. Lines are never wrapped,
and no boilerplate removal is applied.
"""

import re
import unicodedata
from collections import defaultdict
from itertools import zip_longest
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from shockframe.llm.batches import configure_arrow_batch_size
from shockframe.llm.corpus import TEXT
from shockframe.llm.html_tree import (
    CELL_TAGS,
    HEADING_TAGS,
    PRESERVED_SPACE,
    LIST_TAGS,
    Block,
    build_tree,
)

MARGIN_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
INDENTED_TAGS = {"blockquote", "dd"}
INDENT = "  "
GUTTER = "  "
# Beyond these widths cells keep their text but are no longer aligned, so one huge cell can't inflate every row.
MAX_COLUMN_WIDTH = 60
MAX_TABLE_WIDTH = 300
# Sentinel for a blank line. Adjacent margins collapse, and leading and trailing margins are dropped.
MARGIN = None
MULTI_SPACE_PATTERN = re.compile("  +")
INTEGER_PATTERN = re.compile(r"\s*(-?[0-9]{1,9})")
# Roman numerals in descending order of value, and the largest number they can represent.
ROMAN_NUMERALS = dict(
    m=1000, cm=900, d=500, cd=400, c=100, xc=90, l=50, xl=40, x=10, ix=9, v=5, iv=4, i=1
)
MAX_ROMAN = 3999
# Unicode categories for combining marks and format characters, which have zero display width.
ZERO_WIDTH_CATEGORIES = {"Mn", "Me", "Cf"}

Lines = list[str | None]


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Add or replace the ``text`` column with text rendered from ``html``, without a shuffle.

    All rows are kept. Null or empty HTML produces an empty string, and malformed HTML is rendered best-effort.
    """

    @arrow_udf("string")
    def render_html_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            [render((page.as_py() or b"").decode(errors="replace")) for page in pages],
            pa.string(),
        )

    configure_arrow_batch_size(pages_df.sparkSession)
    return pages_df.withColumn(TEXT, render_html_udf(col("html").cast("binary")))


def render(html: str) -> str:
    """Return the visible text of an HTML page."""
    lines = _resolve_margins(_render_children(build_tree(html)))
    return "\n".join(
        line.replace(PRESERVED_SPACE, " ").rstrip(" ") for line in lines
    ).strip("\n")


def _render_children(block: Block) -> Lines:
    """Render a block's children as lines, in document order."""
    lines, inline_parts = [], []
    number, step = _get_list_start_and_step(block)
    for child in [*block.children, Block("div", {}, [])]:
        if isinstance(child, str):
            inline_parts.append(child)
            continue
        line = MULTI_SPACE_PATTERN.sub(" ", "".join(inline_parts)).strip(" ")
        inline_parts = []
        if line or child.tag == "br":
            lines.append(line)
        child_lines = (
            []
            if not child.children
            else (
                _render_table(child)
                if child.tag == "table"
                else _render_children(child)
            )
        )
        if child.tag == "li":
            number = _parse_int_attribute(child, "value", number)
            child_lines = _apply_hanging_indent(
                _format_list_marker(block, child, number), child_lines
            )
            number += step
        elif (
            child.tag in INDENTED_TAGS
            or child.tag in LIST_TAGS
            and block.tag in LIST_TAGS
        ):
            child_lines = _apply_hanging_indent(INDENT, child_lines)
        is_nested_list = child.tag in LIST_TAGS and (
            block.tag == "li" or block.tag in LIST_TAGS
        )
        lines += (
            [MARGIN, *child_lines, MARGIN]
            if child.tag in MARGIN_TAGS and not is_nested_list
            else child_lines
        )
    return lines


def _resolve_margins(lines: Lines) -> list[str]:
    """Collapse ``MARGIN`` sentinels into blank lines."""
    resolved, margin_pending = [], False
    for line in lines:
        if line is MARGIN:
            margin_pending = bool(resolved and resolved[-1])
        else:
            resolved += ["", line] if margin_pending and line else [line]
            margin_pending = False
    return resolved


def _apply_hanging_indent(marker: str, lines: Lines) -> Lines:
    return [
        (" " * len(marker) if i else marker) + line
        for i, line in enumerate(_resolve_margins(lines))
    ]


def _format_list_marker(parent: Block, item: Block, number: int) -> str:
    """A dash, or in an ordered list the number in the digits, letters or Roman numerals that ``type`` asks for."""
    if parent.tag != "ol":
        return "- "
    style = item.attributes.get("type", parent.attributes.get("type", "1"))
    numeral = ""
    remaining = number
    if style in ("a", "A"):
        while remaining > 0:
            remaining, letter_index = divmod(remaining - 1, len(ascii_lowercase))
            numeral = ascii_lowercase[letter_index] + numeral
    elif style in ("i", "I") and 0 < number <= MAX_ROMAN:
        for symbol, value in ROMAN_NUMERALS.items():
            numeral = numeral + symbol * (remaining // value)
            remaining = remaining % value
    return f"{(numeral.upper() if style.isupper() else numeral) or number}. "


def _display_width(text: str) -> int:
    """Return the text's width in monospace columns. Wide East Asian characters and emoji count as two."""
    if text.isascii():
        return len(text)
    spacing_chars = (
        char for char in text if unicodedata.category(char) not in ZERO_WIDTH_CATEGORIES
    )
    return sum(
        2 if unicodedata.east_asian_width(char) in ("W", "F") else 1
        for char in spacing_chars
    )


def _parse_int_attribute(block: Block, attribute: str, default: int) -> int:
    match = INTEGER_PATTERN.match(block.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _get_list_start_and_step(block: Block) -> tuple[int, int]:
    """Return a list's starting number and increment."""
    if "reversed" not in block.attributes:
        return _parse_int_attribute(block, "start", 1), 1
    return (
        _parse_int_attribute(
            block, "start", sum(_has_tag(child, {"li"}) for child in block.children)
        ),
        -1,
    )


def _has_tag(node: Block | str, tags: set[str]) -> bool:
    return not isinstance(node, str) and node.tag in tags


def _render_table(table: Block) -> Lines:
    """Render a table as rows of aligned cells, preceded by the caption and any other non-cell content."""
    non_cell_nodes, rows, span_ends = [], [], {}
    for child in table.children:
        if not _has_tag(child, {"tr"}):
            non_cell_nodes.append(child)
            continue
        non_cell_nodes += [
            node for node in child.children if not _has_tag(node, CELL_TAGS)
        ]
        row, column = [], 0
        for cell in (cell for cell in child.children if _has_tag(cell, CELL_TAGS)):
            # Skip columns occupied by a rowspan. ``span_ends`` maps a cell's start column to its end row and column.
            while span_ends.get(column, (0, 0))[0] > len(rows):
                column = span_ends[column][1]
            end = column + max(_parse_int_attribute(cell, "colspan", 1), 1)
            span_ends[column] = (
                len(rows) + _parse_int_attribute(cell, "rowspan", 1),
                end,
            )
            row.append((column, end, _resolve_margins(_render_children(cell))))
            column = end
        rows.append(row)

    offsets = _compute_column_offsets([cell for row in rows for cell in row])
    lines = _render_children(Block("div", {}, non_cell_nodes))
    for row in rows:
        for line_parts in zip_longest(
            *(cell_lines for _, _, cell_lines in row), fillvalue=""
        ):
            line, width = "", 0
            for (column, _, _), text in zip(row, line_parts):
                if text:
                    padding = max(offsets[column] - width, len(GUTTER) if line else 0)
                    line += " " * padding + text
                    width += padding + _display_width(text)
            lines.append(line)
    return lines


def _compute_column_offsets(cells: list[tuple[int, int, list[str]]]) -> dict[int, int]:
    """Compute each column's start offset from the widths of the cells that end before it."""
    cells_by_end = defaultdict(list)
    for start, end, cell_lines in cells:
        if width := max(map(_display_width, cell_lines), default=0):
            cells_by_end[end].append(
                (start, min(width, MAX_COLUMN_WIDTH) + len(GUTTER))
            )
    offsets, offset = {}, 0
    for column in sorted({start for start, _, _ in cells} | set(cells_by_end)):
        offset = max(
            [offset, *(offsets[start] + width for start, width in cells_by_end[column])]
        )
        offsets[column] = min(offset, MAX_TABLE_WIDTH)
    return offsets
