"""Parse template calls in pages, such as ``{{Infobox|born=1900}}``, into one row per field."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagemill.functions.text import SPACE_AND_CONTROL_CHARS
from pagemill.operators.page_table import get_latest_revisions, parse_valid_pages
from pagemill.sources.tasks import flat_map_rows

FIELD_SCHEMA = """
    page_id bigint, call_no bigint, field_no bigint, template string, name string, value string"""

_DELIMITER_PATTERN = re.compile(r"\{\{|\}\}|\[\[|\]\]|[|=]")
_OPENER_BY_CLOSER = {"}}": "{{", "]]": "[["}


def _match_brackets(tokens: list[tuple[int, str]]) -> dict[int, int]:
    """Map opening to closing bracket offsets. Calls and links are matched independently."""
    stacks, close_offsets = {"{{": [], "[[": []}, {}
    for offset, token in tokens:
        if token in stacks:
            stacks[token].append(offset)
        elif stack := stacks.get(_OPENER_BY_CLOSER.get(token)):
            close_offsets[stack.pop()] = offset
    return close_offsets


def _iter_template_calls(text: str) -> Iterator[list[tuple[int, int | None, int]]]:
    """Yield each outermost call as a list of segment offsets: (start, first top-level '=', end)."""
    tokens = [(match.start(), match[0]) for match in _DELIMITER_PATTERN.finditer(text)]
    close_offsets = _match_brackets(tokens)
    token_iter = iter(tokens)
    for call_start, token in token_iter:
        if token != "{{" or call_start not in close_offsets:
            continue
        segments = []
        start = call_start + 2
        equals = None
        nested_end = call_start
        end = close_offsets[call_start]
        for offset, inner_token in token_iter:
            if close_offsets.get(offset, end) < end:
                nested_end = max(nested_end, close_offsets[offset])
            elif offset == end or (inner_token == "|" and offset > nested_end):
                segments.append((start, equals, offset))
                start, equals = offset + 1, None
            elif inner_token == "=" and offset > nested_end and equals is None:
                equals = offset
            if offset == end:
                break
        yield segments


def page_fields(page: dict) -> Iterator[dict]:
    """Yield ``FIELD_SCHEMA`` rows for one page, given its ``page_id`` and ``text``."""

    def slice_text(start: int, stop: int) -> str:
        return page["text"][start:stop].strip(SPACE_AND_CONTROL_CHARS)

    for call_no, ((start, _, stop), *fields) in enumerate(
        _iter_template_calls(page["text"])
    ):
        call = {
            "page_id": page["page_id"],
            "call_no": call_no,
            "template": slice_text(start, stop),
        }
        if not fields:
            yield call | {"field_no": 0}
        for field_no, (start, equals, stop) in enumerate(fields, 1):
            name = None if equals is None else slice_text(start, equals)
            value = slice_text(start if equals is None else equals + 1, stop)
            yield call | {"field_no": field_no, "name": name, "value": value}


def extract_template_fields(lines: DataFrame) -> DataFrame:
    """Return one row per field of every outermost template call in each page's latest revision.

    A call with no fields produces a single row. Calls are split on top-level '|' and '=', leaving
    nested calls and links intact. Unmatched brackets are treated as plain text. Nesting depth is
    unbounded, so a regex cannot do the parsing; to limit the cost, only texts that contain a call
    are shuffled and passed to Python.
    """
    text_with_calls = F.expr("if(contains(text, '{{'), text, NULL)")
    pages = get_latest_revisions(
        parse_valid_pages(lines, "text").withColumn("text", text_with_calls), ["text"]
    )
    return flat_map_rows(pages.filter("text IS NOT NULL"), page_fields, FIELD_SCHEMA)
