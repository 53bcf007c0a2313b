"""General-purpose text expressions."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTROL_CHARS = "".join(map(chr, range(ord(" "))))
SPACE_AND_CONTROL_CHARS = " " + CONTROL_CHARS


def quote_sql_string(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def escape_char_class(characters: str) -> str:
    """Hex-escape ASCII characters individually for use in a regex character class.

    Java matches a class of individual characters with one lookup; ranges are much slower.
    """
    return "".join(rf"\x{ord(character):02x}" for character in characters)


def strip_controls(text: str) -> Column:
    """Strip characters up to U+0020 from both ends, including tabs but not no-break spaces.

    Trimming only spaces is several times faster, so it is used whenever that is sufficient.
    """
    first_byte, last_byte = (
        f"substr(binary(trim({text})), {pos}, 1)" for pos in (1, -1)
    )
    stripped = f"btrim({text}, {quote_sql_string(SPACE_AND_CONTROL_CHARS)})"
    return F.expr(
        f"if({first_byte} > x'20' AND {last_byte} > x'20', trim({text}), {stripped})"
    )


def split_lines(text: Column | str) -> Column:
    """Split on LF, CRLF and CR. A trailing newline adds no line, and empty text yields none."""
    return F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"), 1)


def ascii_upper(text: Column | str) -> Column:
    """Upper-case ASCII letters only."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def regexp_extract_long(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group of ``pattern`` as a 64-bit integer, or null.

    A failed cast incurs the cost of an exception, so empty matches are converted to null first.
    """
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).try_cast(
        "bigint"
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse it instead of recomputing it.

    Catalyst inlines projected expressions into downstream filters, but does not inline generators.
    """
    return F.explode(F.array(expr))
