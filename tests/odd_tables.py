"""Small input tables covering edge cases. All content, including corrupt data, is synthetic."""

import bz2
import random
from datetime import UTC, datetime, timedelta
from itertools import cycle

START, END = "  <page>", "  </page>"
VALID_CONTENT_TYPE = "application/octet-stream"


def at(seconds):
    return datetime(2024, 2, 12, tzinfo=UTC) + timedelta(seconds=seconds)


def archive(number, first_id, last_id):
    return f"enwiki-latest-pages-articles{number}.xml-p{first_id}p{last_id}.bz2"


def make_index_link(name, size, modified_at="06-Feb-2024 09:15"):
    return f'<a href="{name}">{name[:20]}..&gt;</a> {modified_at}   {size}'


def make_page_lines(
    page_id, title, text="words", ns=0, redirect=None, revision=1, extra=""
):
    return [
        START,
        f"    <title>{title}</title>",
        f"\t<ns>{ns}</ns> ",
        f"    <id>{page_id}</id>",
        f'    <redirect title="{redirect}" />' if redirect else "",
        f"    <revision><id>{revision}</id>{extra}",
        f'      <text xml:space="preserve">{text}</text></revision>',
        END,
    ]


def page(*args, **kwargs):
    return " ".join(line.strip() for line in make_page_lines(*args, **kwargs))


def make_dump(page_ids, line_end="\n"):
    page_lines = [
        line for i in page_ids for line in make_page_lines(i, f"Page {i}", f"Größe {i}")
    ]
    return line_end.join(["<mediawiki>", *page_lines, "</mediawiki>"]).encode()


def make_revision_metadata(contributor, timestamp):
    return f"<timestamp>{timestamp}</timestamp><contributor>{contributor}</contributor>"


A = archive(1, 1, 10)
B = archive(2, 11, 20)
C = archive(3, 15, 40)
D = archive(4, 15, 40)
NESTED = archive(5, 15, 16)
SINGLE = archive(6, 0, 0)
REVERSED = archive(7, 90, 80)
WIDE_RANGE_ARCHIVE = archive(8, 100, 10**18 - 1)
NO_RANGE_ARCHIVE = "enwiki-latest-pages-articles9.xml-p5.bz2"


def _build_index_pages():
    north, south, east = (
        f"https://{m}.example.org/wiki/" for m in ("north", "south", "east")
    )
    edge_case_links = [
        make_index_link(A, "44K"),
        make_index_link(B, "-"),
        " " + make_index_link(C, 7),
        make_index_link(C, 7) + " ",
        make_index_link(C, 7).upper(),
        make_index_link(A + "-rss.xml", 7),
        make_index_link(D, 10**22),
        make_index_link(NESTED, 5, "31-Feb-2024 09:15"),
        make_index_link(SINGLE, 5, "").replace("..", " \x85"),
        make_index_link(REVERSED, 3 << 20),
        make_index_link(WIDE_RANGE_ARCHIVE, 2**62),
        make_index_link(NO_RANGE_ARCHIVE, 1),
        make_index_link(NO_RANGE_ARCHIVE, 2),
        "",
    ]
    responses = [
        (north, 10, None, [make_index_link(A, 100), make_index_link(B, 200)], "utf-8"),
        (
            north,
            20,
            "text/html",
            [make_index_link(A, 100), make_index_link(B, 10**22)],
            "utf-8",
        ),
        (
            north,
            20,
            "text/html; charset=",
            [
                make_index_link(A, 100),
                make_index_link(B, 10**23),
                make_index_link(C, 5),
            ],
            "utf-8",
        ),
        (
            south,
            15,
            "a; CharSet=' gbk ' ; charset=utf-8",
            ["目录", make_index_link(A, 101)],
            "gbk",
        ),
        (
            north,
            40,
            "text/html;charset=UTF-16BE",
            ["﻿", make_index_link(A, 100), make_index_link(C, 5)],
            "utf-16be",
        ),
        (
            east,
            41,
            'text/html; charset="windows-1252"',
            ["€", make_index_link(B, 9), make_index_link(C, 5)],
            "cp1252",
        ),
        (north, 50, None, ["<html>Busy</html>"], "utf-8"),
        (
            north,
            51,
            "text/html; charset=us-ascii",
            ["é", make_index_link(A, 1)],
            "utf-8",
        ),
        (north, 52, None, ["é", make_index_link(A, 1)], "latin-1"),
        (north, 53, "text/html; charset=utf8", [make_index_link(A, 1)], "utf-8"),
        (north, 54, None, [], "utf-8"),
        ("other/", 60, "text/html; charset=utf-16le", edge_case_links, "utf-16le"),
        (north, 30, None, [make_index_link(B, 200), make_index_link(C, 5)], "utf-8"),
        (north, 5, None, [make_index_link(A, 100)], "utf-8"),
    ]
    rows = [(99, "north", north, at(55), None, None)]
    for listing_id, (url, offset_seconds, content_type, lines, codec) in enumerate(
        responses
    ):
        body = ["\n", "\r\n", "\r"][listing_id % 3].join(lines).encode(codec)
        rows.append(
            (listing_id, url[8:12], url, at(offset_seconds), content_type, body)
        )
    return rows


def _build_archive_files():
    valid_bz2 = bz2.compress(make_dump([1, 2, 3]))
    xml_bytes = make_dump([11, 13, 12, 13, "x", 21], "\r\n")
    mid_char_offset = xml_bytes.index("ö".encode()) + 1
    contents = {
        A: valid_bz2,
        B: b"".join(
            map(
                bz2.compress,
                [xml_bytes[:mid_char_offset], b"", xml_bytes[mid_char_offset:]],
            )
        ),
        C: valid_bz2[:-3],
        D: bz2.compress(
            make_dump([15, 16], "\r").replace(b"Page", b"\xff\xed\xa0\x80\xe2\x82")
            + b"\r"
        ),
        NESTED: b"",
        SINGLE: bz2.compress(b""),
        REVERSED: bz2.compress(
            make_dump([85]).replace(b"<ns>0</ns>", b"") + b"\n  <page>\ncut"
        ),
        WIDE_RANGE_ARCHIVE: b"<html>Not found</html>",
        NO_RANGE_ARCHIVE: valid_bz2 + b"\0",
        "_hidden 50% [é]:1": valid_bz2,
        "shown %20 [é]{*}:2": valid_bz2,
    }
    day_offsets = [-60, 0, -43, -42]
    return [
        (name, at(86400 * day_offsets[i % 4]), contents[name])
        for i, name in enumerate(contents)
    ]


def _build_server_replies():
    successful_replies = [
        (name, 1, VALID_CONTENT_TYPE, False)
        for name in (C, NESTED, SINGLE, REVERSED, "unknown")
    ]
    return successful_replies + [
        (A, 1, "text/html", False),
        (A, 2, VALID_CONTENT_TYPE, False),
        (B, 1, VALID_CONTENT_TYPE, True),
        (B, 3, VALID_CONTENT_TYPE, False),
        (D, 1, None, False),
        (D, 2, VALID_CONTENT_TYPE.upper(), False),
        (D, 3, f"{VALID_CONTENT_TYPE}; x=1", False),
        (D, 4, VALID_CONTENT_TYPE, False),
        ("_hidden 50% [é]:1", 1, VALID_CONTENT_TYPE, False),
    ]


def _build_dump_lines():
    rng = random.Random(7)
    noise_lines = [
        START,
        END,
        START,
        END,
        "",
        "\t a  b\xa0 ",
        "<page>",
        " </page> ",
        "\x01x \x85",
    ]
    newer_pages = [
        make_page_lines(1, "One moved", revision=9),
        make_page_lines(2, "Two", "edited", revision=""),
        make_page_lines(3, "Three", "[[One]]", revision=2),
        make_page_lines(4, "Four", "", revision=0),
        make_page_lines(5, "Five", "[[Six]] 😀 VELMORAvelmora"),
        make_page_lines(77, "New", revision=5),
        make_page_lines(77, "New again", revision=5),
        make_page_lines(78, "Bare & broken"),
    ]
    archives = {
        "noise.bz2": rng.choices(noise_lines, k=900),
        "newer.bz2": [line for lines in newer_pages for line in lines],
        "exact.bz2": [START, END] * 90,
        "just one file": [START, END] * 45 + [START, "cut"],
        "old.bz2": ["<mediawiki>", END, "</mediawiki>"],
    }
    rows = [
        (name, line_no, line)
        for name, lines in archives.items()
        for line_no, line in enumerate(lines)
    ]
    rows = [row for row in rows if row[0] != "noise.bz2" or rng.random() > 0.03]
    rows += [("far.bz2", 5, START), ("far.bz2", 70_000, "a"), ("far.bz2", 10**12, END)]
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows


def _build_stored_pages():
    registered_user = "<username>Ada</username><id>7</id>"
    anonymous_user = "<ip>192.0.2.1</ip>"
    links = "[[two|2]] [[ Two#x]] [[one]] [[a_ _b]] [[File:x|[[Three]]]] [[]] [[#top]] [[élan]]"
    articles = [
        page(
            1,
            "One",
            links,
            extra=make_revision_metadata(registered_user, "2023-12-31T23:59:59Z")
            + "<minor/>",
        ),
        page(1, "One before", revision=""),
        page(
            2,
            "Two",
            "[[Hop 3]] [[Loop]] [[A b]]",
            extra=make_revision_metadata(anonymous_user, "2023-01-31T09:15:00Z"),
        ),
        page(
            3,
            "Three",
            "[[One]]",
            extra=make_revision_metadata("", "2024-01-01T00:00:00Z"),
        ),
        page(
            4,
            "Four",
            "",
            revision=2**63,
            extra=make_revision_metadata(registered_user, "2023-02-30T00:00:00Z"),
        ),
        page(5, "Five", "[[Six]] 😀 VELMORAvelmora"),
        page(16, "Six", "ΟΔΟΣ İstanbul don't_stop ²x tusKel Tuskel [[Category:A]]"),
        page(
            17,
            "Twin",
            ns="",
            extra=make_revision_metadata(registered_user, "2023-01-01T24:00:00Z"),
        ),
        page(
            18,
            "Twin",
            "[[Twin]]",
            ns=-1,
            extra=make_revision_metadata(registered_user, "2023-01-01T10:00:00Z"),
        ),
        page(
            10**18 - 1,
            " &#32;Last &amp;amp; ",
            "<![CDATA[<B>&]]><!-- c -->&#x4E2D;",
            ns=2**31,
        ),
    ]
    redirects = [
        page(20 + i, f"Hop {i}", redirect=f"Hop {i - 1}") for i in range(1, 10)
    ] + [
        page(20, "Hop 0", redirect="Three"),
        page(40, "Loop", redirect="Loop"),
        page(41, "Into loop", redirect="Loop"),
        page(42, "Broken", redirect="three"),
        page(43, "Into broken", redirect="Broken"),
    ]
    parents_by_category = {
        "Root": "D",
        "A": "Root",
        "B": "Root",
        "C": "B A C",
        "D": "C",
        "X": "Y",
        "Y": "X",
    }
    categories = [
        page(
            50 + i,
            f"Category:{name}",
            "".join(f"[[Category:{p}]]" for p in parents.split()),
            ns=14,
        )
        for i, (name, parents) in enumerate(parents_by_category.items())
    ]
    edge_case_pages = [
        "",
        page(60, "Cut")[:-9],
        page(61, "Bare & broken"),
        page("6x", "Bad id"),
        page(10**18, "Long id"),
        page(62, " "),
        page(63, "Control \x01"),
        page(64, "First") + " " + page(65, "Second"),
        page(66, "Junk") + " junk",
        page(66, "Sibling") + "<other/>",
        "<other/>" + page(66, "Sibling"),
        "<other><title>Root</title><id>67</id></other>",
        "<Page><title>Root</title><id>67</id></Page>",
        "<page><Title>Case</Title><id>68</id></page>",
        "<page><title/><title>Second</title><id>69</id></page>",
        "<page><x><id>1</id></x><ID>2</ID><id>70</id><id>3</id><title>A</title><title/></page>",
        '<?xml version="1.0"?> <page a="b"><title>B</title><id>071</id></page > <!-- c -->',
        "<page><title>C</title><id>72</id><revision/><revision><id>1</id></revision></page>",
        "<page><title>&nbsp;</title><id>73</id></page>",
    ]
    files = {
        "old-part-00000": articles,
        "old-part-000000000001": articles[:1] * 2,
        "newer": redirects,
        "newer-part-0001": categories,
        ".odd é%": edge_case_pages,
    }
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines)
    ]


def _build_transfers():
    rng, rows = random.Random(11), []
    for transfer_id in range(400):
        start_seconds = (
            rng.choice([0, 86_000, 86400 * 3, 86400 * 9]) + 20 * rng.randrange(4) ** 4
        )
        start_seconds += rng.choice([0, 0, 600, 600.000001, 0.0007])
        duration_seconds = rng.choice([None, -5, 0, 0.0004, 20, 20, 300, 90_000])
        outcome = rng.choice(
            [(VALID_CONTENT_TYPE, None)] * 3
            + [(VALID_CONTENT_TYPE, "reset"), (None, None)]
        )
        rows.append(
            (
                transfer_id,
                rng.randrange(12),
                rng.randrange(4),
                rng.choice([None, "w1", "w2", f"w{transfer_id}"]),
                rng.choice(["north", "north", "North", "south "]),
                "https://north.example.org/wiki/",
                rng.choice([A, B, C, "unknown"]),
                rng.randint(1, 4),
                at(start_seconds),
                (
                    None
                    if duration_seconds is None
                    else at(start_seconds + duration_seconds)
                ),
                outcome[0],
                rng.choice([None, 0, 5, 100, 200, 2**40]),
                outcome[1],
                at(start_seconds),
            )
        )
    unfinished_row = (
        400,
        99,
        0,
        None,
        "west",
        "u",
        D,
        1,
        at(0),
        None,
        None,
        None,
        None,
        at(0),
    )
    error_text = "HTTP 503 for https://north.example.org/a\n  at made.up.Frame"
    http_error_row = (
        401,
        99,
        0,
        None,
        "west",
        "u",
        D,
        2,
        at(9),
        at(9),
        None,
        None,
        error_text,
        at(9),
    )
    return [*rows, unfinished_row, http_error_row, *rng.sample(rows, 60)]


def _build_store_files():
    folders = [
        "/",
        "/store",
        "/store_old",
        "/empty",
        f"/store/{B[:-4]}",
        f"/staging/{B}",
    ]
    file_sizes = {
        f"/store/{A[:-4]}": 0,
        f"/store/{A[:-4]}-part-00000": 5,
        f"/store/{B[:-4]}/{B[:-4]}": 5,
        f"/store/{C}": 5,
        f"/store/{C[:-4]}-part-00001": 2**40,
        f"/store/{C[:-4]}-part-000001": None,
        f"/store/{D[:-4]}-part-00000": 1 << 20,
        f"/store/{NESTED[:-4]}-part-00000": 0,
        f"/store/{NESTED[:-4]}-part-00001": 1,
        "/store/enwiki-part-00000": 1,
        "/store/newer": None,
        "/store/old-part-00000": 1,
        f"/store_old/{D[:-4]}": 7,
        f"/staging/{A}": 0,
        f"/staging/{C}.tmp": 9,
        "/a//b/é c/_d": 3,
        "/notes.txt": 4,
    }
    modified_times = [at(-86400 * 30), None, at(0)]
    return [(path, True, 4096, at(99)) for path in folders] + [
        (path, False, size, modified_times[i % 3])
        for i, (path, size) in enumerate(file_sizes.items())
    ]


def _build_range_replies():
    rng = random.Random(12)
    column_choices = [
        [VALID_CONTENT_TYPE] * 5 + [None],
        [True, True, False],
        [None, -1, 0, 20, 60, 2**40],
    ]
    attempt_keys = [
        (row[0], attempt) for row in _build_archive_files() for attempt in range(1, 5)
    ]
    return [
        (*key, *map(rng.choice, column_choices))
        for key in attempt_keys
        if rng.random() < 0.9
    ]


def _build_partial_files():
    variants = cycle(
        [
            lambda mtime, content: (mtime, content[:40]),
            lambda mtime, content: (None, content[:40]),
            lambda mtime, content: (at(1), b"older"),
            lambda mtime, content: (mtime, content),
            lambda mtime, content: (mtime, content + b"more"),
            lambda mtime, content: (mtime, b"\0" * 9),
        ]
    )
    return [
        (name, *next(variants)(mtime, content))
        for name, mtime, content in _build_archive_files()[1:]
    ]


TABLES = {
    "index_pages": _build_index_pages(),
    "archive_files": _build_archive_files(),
    "server_replies": _build_server_replies(),
    "range_replies": _build_range_replies(),
    "partial_files": [*_build_partial_files(), ("not on the server", None, b"x")],
    "work_list": list(
        zip(
            [30, -1, 2, 3, 10**15, 5, 6, 7, 8, 9, 11],
            [
                A,
                B,
                None,
                B,
                C,
                D,
                SINGLE,
                f"{A} ",
                "../outside",
                "",
                "_hidden 50% [é]:1",
            ],
        )
    ),
    "dump_lines": _build_dump_lines(),
    "stored_pages": _build_stored_pages(),
    "transfers": _build_transfers(),
    "store_files": _build_store_files(),
    "local_files": [
        ("/a/same", b"loses"),
        ("/b/c/same", b"wins"),
        ("/a/_empty", b""),
        ("/a/.50% [é].bz2", bytes(range(256))),
    ],
}
