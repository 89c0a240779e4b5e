"""Extract the visible text of web pages within each partition, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame

from buyerlens.llm.frames import Columns, apply_batch_udf, decode_utf8, expand_struct
from buyerlens.llm.html_layout import render_lines
from buyerlens.llm.html_tree import parse


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with all visible text in ``html``, including navigation and footers.

    Blocks start new lines, and blank lines separate paragraphs, headings, lists and tables. List
    items are marked and indented, table cells are aligned, and preformatted whitespace is preserved.
    This applies at any nesting depth, except that indentation is capped at 128 columns.

    A table row's cells are stacked vertically, with blank lines around the row, if a multiline cell
    has a line over 60 characters. The most padded rows are also stacked if padding would make the
    table 16 times longer. All other rows stay aligned.

    The output excludes the head, scripts, comments, fallback content, closed details and dialogs,
    and content hidden by an attribute, an inline style, or a tag, class or id selector in an
    embedded stylesheet. Linked stylesheets are not fetched and scripts are not run.

    Malformed markup is repaired as in a browser, and null or empty HTML yields an empty string. The
    result is deterministic and depends only on each row's HTML, so other columns may be null. Pages
    are never truncated, an existing ``text`` column is replaced, and empty input returns no rows.
    """

    def extract(html: pa.Array) -> Columns:
        return {"text": [extract_visible_text(page) for page in decode_utf8(html)]}

    return expand_struct(pages, apply_batch_udf(extract, "text string", "html"))


def extract_visible_text(html: str) -> str:
    """Return the visible text of a single HTML page."""
    return "\n".join(render_lines(parse(html)))
