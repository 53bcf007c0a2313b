"""Extract field values from single-line page XML.

Dump tools write nearly every page in a standard layout, which a single regex validates and parses
several times faster than an XML parser. Anything the regex does not match, valid or not, falls
back to a strict XML parser in Python. Spark's built-in parser is too lenient and case-insensitive.
"""

from collections.abc import Sequence
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import (
    CONTROL_CHARS,
    SPACE_AND_CONTROL_CHARS,
    prevent_inlining,
    escape_char_class,
    quote_sql_string,
)

# Path of each field relative to the page element; '@' marks an attribute.
FIELD_PATHS = {
    "page_id": "id",
    "title": "title",
    "ns": "ns",
    "redirect_to": "redirect@title",
    "revision_id": "revision/id",
    "revised_at": "revision/timestamp",
    "is_minor": "revision/minor",
    "user_id": "revision/contributor/id",
    "user_name": "revision/contributor/username",
    "user_ip": "revision/contributor/ip",
    "text": "revision/text",
}

# XML entities emitted by dump tools. The ampersand is last to avoid double decoding.
_ENTITIES = {"lt": "<", "gt": ">", "quot": '"', "amp": "&"}

_ENTITY_PATTERN = f"&(?:{'|'.join(_ENTITIES)});"
_CONTENT_PATTERN = f"(?:[^<>&{escape_char_class(CONTROL_CHARS)}]++|{_ENTITY_PATTERN})*+"
_ATTRIBUTE_PATTERN = (
    f'(?:[^"<&{escape_char_class(CONTROL_CHARS)}]++|{_ENTITY_PATTERN})*+'
)
_INVALID_XML_CHARS = ("\ufffe", "\uffff")
# Standard pages contain no control characters, so this is a safe field delimiter.
_SEPARATOR = "\x01"


def _group_name(field: str) -> str:
    return field.replace("_", "")


def _field_pattern(field: str, pattern: str = _CONTENT_PATTERN) -> str:
    return f"(?<{_group_name(field)}>{pattern})"


def _element_pattern(
    tag: str, *content: str, attributes: Sequence[str] = ("deleted",)
) -> str:
    """Build a regex for an optional element, empty or with ``content``. Attributes are optional."""
    attrs_pattern = "".join(
        f'(?: {name}="{_ATTRIBUTE_PATTERN}")?+' for name in attributes
    )
    return f"(?:<{tag}{attrs_pattern}(?:> *+{''.join(content) or _CONTENT_PATTERN}</{tag}>| *+/>) *+)?+"


_STANDARD_PAGE_PATTERN = _element_pattern(
    "page",
    _element_pattern("title", _field_pattern("title")),
    _element_pattern("ns", _field_pattern("ns")),
    _element_pattern("id", _field_pattern("page_id")),
    f'(?:<redirect title="{_field_pattern("redirect_to", _ATTRIBUTE_PATTERN)}" *+/> *+)?+',
    _element_pattern("restrictions"),
    _element_pattern(
        "revision",
        _element_pattern("id", _field_pattern("revision_id")),
        _element_pattern("parentid"),
        _element_pattern("timestamp", _field_pattern("revised_at")),
        _element_pattern(
            "contributor",
            _element_pattern("username", _field_pattern("user_name")),
            _element_pattern("id", _field_pattern("user_id")),
            _element_pattern("ip", _field_pattern("user_ip")),
        ),
        f"(?:<{_field_pattern('is_minor', 'minor')} *+/> *+)?+",
        *map(_element_pattern, ("comment", "origin", "model", "format")),
        _element_pattern(
            "text",
            _field_pattern("text"),
            attributes=("deleted", "bytes", "sha1", "xml:space"),
        ),
        _element_pattern("sha1"),
    ),
)


def _extract_fields_sql(page_col: str, fields: Sequence[str]) -> str:
    """Build SQL that extracts a standard page's ``fields`` as a delimited string.

    Non-matching lines pass through unchanged.
    """
    replacement = quote_sql_string(
        _SEPARATOR.join(f"${{{_group_name(field)}}}" for field in fields)
    )
    pattern = quote_sql_string(rf"\A{_STANDARD_PAGE_PATTERN}\z")
    return f"regexp_replace({page_col}, {pattern}, {replacement})"


def _decode_fields_sql(captured_col: str) -> str:
    decoded_sql = "value"
    for entity, character in _ENTITIES.items():
        decoded_sql = f"replace({decoded_sql}, '&{entity};', '{character}')"
    values_sql = f"split({captured_col}, '{_SEPARATOR}')"
    return f"transform({values_sql}, value -> trim(if(contains(value, '&'), {decoded_sql}, value)))"


def _extract_first_value(page: Element, field: str) -> str | None:
    """Read ``field`` from the first matching element, using only the text before any child."""
    element, (path, _, attribute) = page, FIELD_PATHS[field].partition("@")
    for tag in path.split("/"):
        if (element := element.find(tag)) is None:
            return None
    if field == "is_minor":
        return element.tag
    return ((element.get(attribute) if attribute else element.text) or "").strip(
        SPACE_AND_CONTROL_CHARS
    )


def _parse(line: bytes, fields: Sequence[str]) -> list[str | None] | None:
    """Return the values of ``fields``, or None if the line is not a single well-formed page."""
    builder = TreeBuilder()
    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler, parser.buffer_text = builder.data, True
    try:
        parser.Parse(line, True)
    except expat.ExpatError:
        return None
    page = builder.close()
    return (
        [_extract_first_value(page, field) for field in fields]
        if page.tag == "page"
        else None
    )


def with_field_values(
    lines_df: DataFrame, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Parse ``fields`` from ``page`` into ``output_col``, an array of decoded, stripped values.

    Missing values are null or empty. The array is null if the line is not a well-formed page.
    Only the text of non-standard lines is sent to the Python UDF.
    """

    @F.arrow_udf("array<string>")
    def parse_pages(pages: pa.Array) -> pa.Array:
        values = [_parse(line, fields) if line else None for line in pages.to_pylist()]
        return pa.array(values, pa.list_(pa.string()))

    has_invalid_chars = " OR ".join(
        f"contains(page, '{char}')" for char in _INVALID_XML_CHARS
    )
    needs_fallback = F.expr(f"_captured = page OR {has_invalid_chars}")
    values = F.when(
        needs_fallback,
        parse_pages(F.when(needs_fallback, F.col("page").cast("binary"))),
    )
    return (
        lines_df.withColumn(
            "_captured", prevent_inlining(F.expr(_extract_fields_sql("page", fields)))
        )
        .withColumn(
            output_col, values.otherwise(F.expr(_decode_fields_sql("_captured")))
        )
        .withColumn(output_col, prevent_inlining(F.col(output_col)))
        .drop("_captured")
    )
