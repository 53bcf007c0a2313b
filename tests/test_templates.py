"""Tests for template call parsing, using synthetic wikitext."""

import pytest

from pagemill.operators.templates import page_fields
from pagemill.plans import pages
from tests.plain import dumps
from tests.support import assert_rows

COLUMNS = ["page_id", "call_no", "field_no", "template", "name", "value"]


def fields(page_id, text):
    return [
        tuple(map(row.get, COLUMNS))
        for row in page_fields({"page_id": page_id, "text": text})
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("no {{ call | here ]] }", []),
        ("{{ a=b }}{{}}", [(0, 0, "a=b", None, None), (1, 0, "", None, None)]),
        (
            "{{t|\tk = v=w ||=}}",
            [(0, 1, "t", "k", "v=w"), (0, 2, "t", None, ""), (0, 3, "t", "", "")],
        ),
        ("{{t|{{u|a=b}}=[[c|d]]}}", [(0, 1, "t", "{{u|a=b}}", "[[c|d]]")]),
        (
            "{{ open {{t|x}} [[a|{{u}}]]",
            [(0, 1, "t", None, "x"), (1, 0, "u", None, None)],
        ),
        ("{{t|[[a|b}}]]", [(0, 1, "t", None, "[[a"), (0, 2, "t", None, "b")]),
        ("{{t|[[{{]]|}}|x}}", [(0, 1, "t", None, "[[{{]]|}}"), (0, 2, "t", None, "x")]),
        ("{{{1|d}}}", [(0, 1, "{1", None, "d")]),
    ],
)
def test_calls_are_split_only_on_top_level_delimiters(text, expected):
    assert fields(7, text) == [(7, *row) for row in expected]


def test_job_reads_latest_revision_of_each_page(spark, data_dir):
    latest_pages = dumps.page_table(data_dir).values()
    expected = [
        row for page in latest_pages for row in fields(page.page_id, page.text or "")
    ]
    assert_rows(pages.template_fields(spark, data_dir), expected)
