"""Page delimiters, and expressions that extract pages from dump text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions.text import SPACE_AND_CONTROL_CHARS, escape_char_class

# The lines that open and close a page. They must match exactly, indentation included.
PAGE_START = "  <page>"
PAGE_END = "  </page>"

START_TAG = PAGE_START.strip()
END_TAG = PAGE_END.strip()

_PAGE_PATTERN = rf"(?md)^{PAGE_START}\n(?:(?!{PAGE_END}$).*+\n)*+{PAGE_END}$"
_PADDING_CHARS = escape_char_class(SPACE_AND_CONTROL_CHARS.replace("\n", ""))
_PADDED_LINE_PATTERN = (
    rf"(?d)[{_PADDING_CHARS}]*+(.*[^{_PADDING_CHARS}\n])?+.*+\n[{_PADDING_CHARS}]*+"
)


def page_bodies(text: str) -> Column:
    """Extract all complete pages from dump text that starts outside a page and uses LF endings.

    A page spans from a start marker through the next end marker. A nested start marker is treated
    as content.
    """
    return F.regexp_extract_all(text, F.lit(_PAGE_PATTERN), 0)


def flatten_page(body: str) -> Column:
    """Flatten a page to one line by stripping its lines and joining them with single spaces."""
    return F.regexp_replace(body, _PADDED_LINE_PATTERN, "$1 ")
