"""Test report jobs on small synthetic datasets against hand-computed results."""

import pytest

from pagemill.plans import lines, store, transfers
from tests.odd_tables import END, VALID_CONTENT_TYPE, START, at
from tests.support import assert_rows, md5_hex, write_table

SAMPLE_LINES = [
    "header",
    START,
    " x ",
    START,
    END,
    END,
    "<page>",
    START,
    END,
    None,
    START,
    "cut",
]
DUMP_LINES = [
    ("a.bz2", line_no, line) for line_no, line in enumerate(SAMPLE_LINES) if line
] + [("a.bz2", 2, " x ")]
STORE_FILES = [
    ("/store", True, 0, at(0)),
    ("/store/enwiki-a", False, 5, at(1)),
    ("/store/enwiki-b-part-00000", False, 0, at(2)),
    ("/store/enwiki-b-part-00002", False, 2**32, None),
    ("/store_old/x", False, None, at(3)),
]
STORED_PAGES = [("a", 0, "one"), ("a", 1, "two"), ("b", 0, "é"), ("c", 0, "")]


def attempt(transfer_id, archive, slot, start, finish, n_bytes, error=None):
    leading_fields = (
        transfer_id,
        1,
        slot,
        "worker",
        "m",
        "http://m.example/",
        archive,
        1,
    )
    return (
        *leading_fields,
        at(start),
        finish and at(finish),
        VALID_CONTENT_TYPE,
        n_bytes,
        error,
        at(99),
    )


TRANSFERS = [
    attempt(1, "a", 0, 0, 10, 100),
    attempt(1, "a", 0, 0, 10, 100),
    *(
        attempt(n, "b", 1, n, n + 1, 3, f"Reset http://m.example/{n}\nat x")
        for n in range(2, 6)
    ),
    attempt(6, "c", 1, 6, None, None),
    attempt(7, "b", 1, 22, 32, 300),
]
SAMPLE_DATE = at(0).date()

EXPECTED_ROWS_BY_JOB = {
    lines.frame_page_lines: [
        *(
            ("a.bz2", line_no, 0, SAMPLE_LINES[line_no], True)
            for line_no in (1, 2, 3, 4)
        ),
        *(("a.bz2", line_no, 1, SAMPLE_LINES[line_no], True) for line_no in (7, 8)),
        *(("a.bz2", line_no, 2, SAMPLE_LINES[line_no], False) for line_no in (10, 11)),
    ],
    lines.framing_audit: [("a.bz2", 11, 1, 1, 2, 3, 1, 1, 1, True)],
    lines.assign_page_parts: [
        (max_bytes, "a.bz2", page_no, 0, "a", page_no, offset, n_bytes)
        for max_bytes in (45, 1_000_000)
        for page_no, offset, n_bytes in [(0, 0, 24), (1, 24, 15)]
    ],
    lines.largest_pages: [("a.bz2", 1, 0, 23, 23 / 37), ("a.bz2", 2, 1, 14, 14 / 37)],
    store.store_summary: [
        ("/", 4, 1, 2**32 + 5),
        ("/store", 3, 1, 2**32 + 5),
        ("/staging", 0, 0, 0),
    ],
    store.store_tree_usage: [
        ("/", 0, 4, 2**32 + 5, 2, at(3)),
        ("/store", 1, 3, 2**32 + 5, 2, at(2)),
        ("/store_old", 1, 1, 0, 0, at(3)),
    ],
    store.store_part_audit: [
        ("enwiki-a", True, 0, 0, 0, "ok"),
        ("enwiki-b", False, 2, 1, 1, "gap"),
    ],
    transfers.run_report: [(1, 3, 1, 400, 32_000, 1, 30_000, 1.5)],
    transfers.mirror_daily_health: [("m", SAMPLE_DATE, 7, 5, 20.0, 5 / 7)],
    transfers.peak_connections: [("m", SAMPLE_DATE, 2, at(2))],
    transfers.mirror_outages: [("m", 2, at(2), at(6), 5, 1, at(22))],
    transfers.failure_causes: [
        ("m", "Reset URL", 4, 4, 12, at(5)),
        ("m", "worker died", 1, 0, 0, at(6)),
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    table_names = "dump_lines", "store_files", "stored_pages", "transfers"
    for name, rows in zip(
        table_names, (DUMP_LINES, STORE_FILES, STORED_PAGES, TRANSFERS)
    ):
        write_table(rows, name, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", EXPECTED_ROWS_BY_JOB)
def test_job_matches_hand_computed_rows(spark, example_dir, job):
    assert_rows(job(spark, example_dir), EXPECTED_ROWS_BY_JOB[job])


def test_compaction_assigns_files_to_bundles_by_start_offset(spark, example_dir):
    index_df = store.compact_store(spark, example_dir, target_bytes=10)
    first_bundle = [
        ("a", 0, 0, 8, md5_hex("one\ntwo\n")),
        ("b", 0, 8, 3, md5_hex("é\n")),
    ]
    assert_rows(index_df, [*first_bundle, ("c", 1, 0, 1, md5_hex("\n"))])
