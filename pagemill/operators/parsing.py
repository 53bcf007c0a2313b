"""Read one-line pages into typed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pagemill.functions.page_xml import FIELD_PATHS, with_field_values
from pagemill.functions.text import quote_sql_string
from pagemill.sources.tasks import repartition_if_small

PAGE_FIELDS = tuple(FIELD_PATHS)

_TASK_BYTES = 512 << 10

# The form that a typed field's value must have, and its type.
_INTEGER = "-?[0-9]+"
_TYPED_FIELDS = {
    "page_id": ("[0-9]{1,18}", "bigint"),
    "ns": (_INTEGER, "int"),
    "revision_id": (_INTEGER, "bigint"),
    "revised_at": (
        "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z",
        "timestamp",
    ),
    "user_id": (_INTEGER, "bigint"),
}


def _try_cast_field(field: str, value: str) -> str:
    if field == "is_minor":
        return f"coalesce({value}, '') != ''"
    if field not in _TYPED_FIELDS:
        return f"nullif({value}, '')"
    form, data_type = _TYPED_FIELDS[field]
    whole = quote_sql_string(rf"\A{form}\z")
    return f"try_cast(if({value} RLIKE {whole}, {value}, NULL) AS {data_type})"


def parse_pages(lines: DataFrame, fields: Sequence[str] = PAGE_FIELDS) -> DataFrame:
    """Add ``valid`` and the typed ``fields`` to rows that have a one-line ``page``.

    A line is valid if it is well-formed XML whose root is a page with a title and a numeric id.
    Invalid lines have null in every field. In valid ones, a value that is absent, empty, malformed
    or out of range is null.
    """
    needed = list(dict.fromkeys(["page_id", "title", *fields]))
    typed = {
        field: _try_cast_field(field, f"_values[{place}]")
        for place, field in enumerate(needed)
    }
    valid = f"{typed['page_id']} IS NOT NULL AND {typed['title']} IS NOT NULL"
    results = (f"if(valid, {typed[field]}, NULL) AS {field}" for field in fields)
    return (
        with_field_values(repartition_if_small(lines, _TASK_BYTES), needed, "_values")
        .selectExpr("*", f"{valid} AS valid")
        .selectExpr(*lines.columns, "valid", *results)
    )
