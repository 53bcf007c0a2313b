"""Tests for reading archives in byte ranges. All corrupt archives used here are synthetic."""

import bz2
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagemill.sources import archives, bzip2
from pagemill.sources.archives import check_archives, scan_lines, scan_pages
from pagemill.sources.files import list_files
from tests.plain import dumps
from tests.support import assert_rows

PAGE_MARKERS = [b"  <page>", b"  </page>", b"<page>", b"x  </page>"]
LINE_FRAGMENTS = [*PAGE_MARKERS, b"", b"\t a ", "ö€😀".encode(), b"\xe2"]


def generate_random_lines(seed, n_lines):
    rng = random.Random(seed)
    lines = [
        rng.choice([*LINE_FRAGMENTS, rng.randbytes(20).hex().encode()])
        for _ in range(n_lines)
    ]
    return b"".join(line + rng.choice([b"\n", b"\n", b"\r\n", b"\r"]) for line in lines)


def compress_multistream(data, chunk_size):
    return b"".join(
        bz2.compress(data[i : i + chunk_size], 1)
        for i in range(0, len(data), chunk_size)
    )


def flip_bit(content, bit_offset):
    corrupted = bytearray(content)
    corrupted[bit_offset // 8] ^= 0x80 >> bit_offset % 8
    return bytes(corrupted)


def stage_files(spark, directory, contents):
    for name, content in contents.items():
        (directory / name).write_bytes(content)
    return list_files(spark, str(directory))


@pytest.mark.parametrize("range_bytes", [37, 1_000, 30_000])
def test_scanned_lines_and_pages_are_independent_of_range_size(
    spark, tmp_path, range_bytes
):
    long_page = b"  <page>\n" + b"line\n" * 500 + b"x" * 3_000 + b"\n  </page>"
    contents = {
        "many blocks": bz2.compress(generate_random_lines(1, 30_000), 1),
        "cut anywhere": compress_multistream(generate_random_lines(2, 300), 3),
        "long page": compress_multistream(b"no page\n" * 400 + long_page, 100),
        "blank lines": compress_multistream(b"\r\n\r\r\n\n" * 20, 1),
    }
    files_df = stage_files(spark, tmp_path, contents)
    texts = {
        name: bz2.decompress(data).decode(errors="replace")
        for name, data in contents.items()
    }
    lines = {name: dumps.split_lines(text) for name, text in texts.items()}
    pages = {
        name: dumps.flatten(archive_lines) for name, archive_lines in lines.items()
    }

    assert_rows(
        scan_lines(files_df, range_bytes).records.drop("n_lines"), dumps.numbered(lines)
    )
    expected = [
        (name, page_no, len(pages[name]), page)
        for name, page_no, page in dumps.numbered(pages)
    ]
    assert_rows(scan_pages(files_df, range_bytes).records, expected)


@pytest.mark.parametrize("range_bytes", [23, None])
def test_validation_matches_full_decompression_for_all_truncations_and_bit_flips(
    spark, tmp_path, range_bytes
):
    original = (
        bz2.compress(b"  <page>\n") + bz2.compress(b"") + bz2.compress(b"  </page>\n")
    )
    variants = [original[:length] for length in range(len(original) + 1)]
    variants += [flip_bit(original, bit) for bit in range(8 * len(original))]
    variants += [
        original + suffix for suffix in (b"\0", b"BZh9", b"junk" + original, original)
    ]
    files_df = stage_files(
        spark, tmp_path, {str(i): content for i, content in enumerate(variants)}
    )

    validation_df = check_archives(files_df, range_bytes).selectExpr(
        "int(archive)", "fault IS NULL"
    )
    expected = [
        (i, dumps.decompress(content) is not None) for i, content in enumerate(variants)
    ]
    assert_rows(validation_df, expected)


def test_corruption_in_any_range_rejects_entire_archive(spark, tmp_path):
    original = bz2.compress(generate_random_lines(3, 40_000), 1)
    first, second, *_ = bzip2.iter_segments(pa.BufferReader(original), 0, len(original))
    bits = f"{int.from_bytes(original):0{8 * len(original)}b}"
    swapped_bits = (
        bits[: first.start_bit]
        + bits[second.start_bit : second.stop_bit]
        + bits[first.start_bit : first.stop_bit]
        + bits[second.stop_bit :]
    )
    contents = {
        "late block": flip_bit(original, 8 * len(original) - 2_000),
        "stream checksum": flip_bit(original, 8 * len(original) - 20),
        "blocks swapped": int(swapped_bits, 2).to_bytes(len(original)),
        "cut at a block": original[: second.stop_bit // 8 + 1],
        "error page": b"<html>Busy</html>",
        "nothing": b"",
    }
    scan = scan_pages(stage_files(spark, tmp_path, contents), range_bytes=10_000)

    assert scan.records.count() == 0
    faults = dict.fromkeys(contents, "corrupt") | {
        "error page": "not_bzip2",
        "nothing": "empty",
    }
    assert_rows(
        scan.unsound, [(name, len(contents[name]), faults[name]) for name in contents]
    )


def test_magic_number_inside_block_is_not_treated_as_boundary(spark, tmp_path):
    # A block header has a bitmap of the byte values in use. These values make the bitmap match the magic number.
    byte_values = bytes(
        i for i, bit in enumerate(f"{bzip2.BLOCK_MAGIC:048b}") if bit == "1"
    )
    content = bz2.compress(byte_values * 3)
    assert f"{int.from_bytes(content):b}".count(f"{bzip2.BLOCK_MAGIC:048b}") == 2

    scan = scan_lines(stage_files(spark, tmp_path, {"a": content}), range_bytes=8)
    assert_rows(scan.records, [("a", 0, 1, (byte_values * 3).decode())])


def test_unclosed_page_is_not_read_to_eof(spark, tmp_path, monkeypatch):
    unclosed_page = (
        b"  <page>\n" + random.Random(4).randbytes(20_000).hex("\n", 20).encode()
    )
    files_df = stage_files(
        spark,
        tmp_path,
        {"a": compress_multistream(b"  <page>\n  </page>\n" + unclosed_page, 500)},
    )
    captured_dfs = []
    original_read_ranges = archives._read_ranges

    def spy_read_ranges(ranges, delimiters, to_the_end):
        captured_dfs.append(original_read_ranges(ranges, delimiters, to_the_end))
        return captured_dfs[-1]

    monkeypatch.setattr(archives, "_read_ranges", spy_read_ranges)
    assert_rows(
        scan_pages(files_df, range_bytes=400).records, [("a", 0, 1, "<page> </page>")]
    )
    (captured_df,) = captured_dfs
    assert_rows(captured_df.filter("summary.gave_up").select("start"), [(0,)])


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=200), min_size=1, max_size=5), st.integers(1, 120))
def test_segments_cover_file_without_gaps_or_overlaps(streams, range_bytes):
    content = b"".join(map(bz2.compress, streams))
    segments = [
        segment
        for start in range(0, len(content), range_bytes)
        for segment in bzip2.iter_segments(
            pa.BufferReader(content), start, start + range_bytes
        )
        if segment.start_bit < 8 * (start + range_bytes)
    ]
    assert b"".join(segment.data or b"" for segment in segments) == b"".join(streams)
    starts, stops = (
        [getattr(s, attr) for s in segments] for attr in ("start_bit", "stop_bit")
    )
    assert [*starts, 8 * len(content)] == [bzip2.HEADER_BITS, *stops]
