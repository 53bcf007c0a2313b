"""Check page parsing against a reference XML parser, using synthetic valid and malformed pages."""

import random
import re

from pagemill.operators.parsing import parse_pages
from tests.plain import dumps
from tests.support import assert_rows, frame

FULL_PAGE = (
    '<page> <title>A &amp;lt; b</title> <ns>14</ns> <id>12</id> <redirect title=" C &quot;>" /> '
    "<restrictions>move=sysop</restrictions> <revision> <id>3000000000</id> <parentid>1</parentid> "
    "<timestamp>2023-01-31T09:15:00Z</timestamp> <contributor> <username>Ö $1 \\</username> "
    "<id>7</id> <ip>192.0.2.1</ip> </contributor> <minor /> <comment>c</comment> "
    "<origin>3</origin> <model>wikitext</model> <format>text/x-wiki</format> "
    '<text bytes="9" xml:space="preserve"> [[x]] &gt; 😀 </text> <sha1>f00</sha1> '
    "</revision> </page>"
)
FUZZ_INSERTIONS = [
    *"<>&\"' \t\r\x01\x85\u2028\uffff9-",
    *(
        "]]>",
        "&apos;",
        "&#65;",
        "&#9;",
        "&#0;",
        "&amp",
        "<!-- c -->",
        "<![CDATA[<&]]>",
        "<?x y?>",
    ),
    ' deleted="deleted"',
    ' deleted="a" deleted="b"',
]
XML_ELEMENTS = [
    "<id>5</id>",
    "<id/>",
    "<title>Other</title>",
    "<minor></minor>",
    '<text deleted="deleted" />',
    '<contributor deleted="deleted" />',
    "<revision/>",
    "<redirect/>",
    "<unknown><id>6</id></unknown>",
]


def assert_matches_xml_parser(spark, lines):
    lines_df = frame(
        spark, enumerate(lines), "line_no bigint, page string"
    ).repartition(4)
    expected = []
    for line_no, line in enumerate(lines):
        page = dumps.parse(line)
        fields = [getattr(page, name, None) for name in dumps.PAGE_FIELDS]
        expected.append((line_no, line, page is not None, *fields))
    assert_rows(parse_pages(lines_df), expected)


def test_page_with_truncation_or_deleted_character(spark):
    offsets = range(len(FULL_PAGE) + 1)
    truncated = [FULL_PAGE[:offset] for offset in offsets]
    with_char_deleted = [
        FULL_PAGE[:offset] + FULL_PAGE[offset + 1 :] for offset in offsets
    ]
    assert_matches_xml_parser(spark, truncated + with_char_deleted)


def test_page_with_random_insertion(spark):
    rng = random.Random(4)
    lines = [
        FULL_PAGE[:offset] + insertion + FULL_PAGE[offset:]
        for offset in range(len(FULL_PAGE) + 1)
        for insertion in rng.sample(FUZZ_INSERTIONS, 8)
    ]
    assert_matches_xml_parser(spark, lines)


def test_page_with_extra_or_missing_element(spark):
    tag_offsets = [match.end() for match in re.finditer("> (?=<)", FULL_PAGE)]
    with_extra = [
        FULL_PAGE[:offset] + extra + FULL_PAGE[offset:]
        for offset in tag_offsets
        for extra in XML_ELEMENTS
    ]
    elements = re.findall(r"(?=(<(\w+)[^<]*?(?: />|>.*?</\2>)))", FULL_PAGE)
    assert_matches_xml_parser(
        spark, with_extra + [FULL_PAGE.replace(element, "") for element, _ in elements]
    )


def test_names_are_case_sensitive_and_unknown_elements_are_ignored(spark):
    contents = [
        "<title>T</title><revision><text>a <B>c</B>d</text></revision>",
        "<title><x/></title>",
        '<title>T</title><redirect Title="X"/>',
        "<title>T</title><redirect><_title>X</_title></redirect>",
    ]
    lines = [
        f"<page><id>{page_id}</id>{content}</page>"
        for page_id, content in enumerate(contents)
    ]
    assert_matches_xml_parser(spark, lines)
    parsed_df = parse_pages(frame(spark, [(line,) for line in lines], "page string"))
    expected = [(0, None, "a"), (None, None, None), (2, None, None), (3, None, None)]
    assert_rows(parsed_df.select("page_id", "redirect_to", "text"), expected)
