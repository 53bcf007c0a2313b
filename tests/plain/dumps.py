"""Line-by-line reference implementations of archive decompression and page parsing."""

import bz2
import re
import zlib
from collections import defaultdict
from datetime import UTC, datetime
from functools import cache
from types import SimpleNamespace
from xml.etree import ElementTree
from xml.parsers import expat

from tests.support import group_by, table_rows

PAGE_FIELDS = (
    "page_id title ns redirect_to revision_id revised_at is_minor user_id user_name user_ip text"
).split()
TRIM_CHARS = "".join(map(chr, range(33)))


def decompress(content):
    """Decompress all bzip2 streams. Return None for corrupt, truncated or trailing data."""
    streams = []
    while content or not streams:
        decompressor = bz2.BZ2Decompressor()
        try:
            streams.append(decompressor.decompress(content))
        except OSError:
            return None
        if not decompressor.eof:
            return None
        content = decompressor.unused_data
    return b"".join(streams)


def split_lines(text):
    lines = re.split("\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def flatten(lines):
    lines, pages, end = list(lines), [], 0
    try:
        while True:
            start = lines.index("  <page>", end)
            end = lines.index("  </page>", start) + 1
            pages.append(" ".join(line.strip(TRIM_CHARS) for line in lines[start:end]))
    except ValueError:
        return pages


def crc_sum(lines):
    return sum(zlib.crc32(line.encode()) for line in lines)


@cache
def archive_lines(data_dir):
    """Return the lines of each valid archive, keyed by archive name."""
    decompressed = {
        row.archive: decompress(row.content)
        for row in table_rows(data_dir, "archive_files")
    }
    valid_archives = {
        archive: raw for archive, raw in decompressed.items() if raw is not None
    }
    return {
        archive: split_lines(raw.decode(errors="replace"))
        for archive, raw in valid_archives.items()
    }


def get_pages_by_archive(data_dir):
    return {
        archive: flatten(lines) for archive, lines in archive_lines(data_dir).items()
    }


@cache
def dump_pages(data_dir):
    lines_by_archive = defaultdict(dict)
    for row in table_rows(data_dir, "dump_lines"):
        lines_by_archive[row.archive][row.line_no] = row.line
    return {
        name: flatten(map(lines.get, sorted(lines)))
        for name, lines in lines_by_archive.items()
    }


def numbered(records_by_name):
    """Flatten a mapping of name to records into (name, index, record) rows."""
    return [
        (name, i, item)
        for name, items in records_by_name.items()
        for i, item in enumerate(items)
    ]


def _find_element(root, path):
    for tag in path.split("/"):
        root = None if root is None else root.find(tag)
    return root


def _number(text, bits):
    is_integer = re.fullmatch("-?[0-9]+", text or "")
    return (
        int(text)
        if is_integer and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
        else None
    )


def _parse_timestamp(text):
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%dT%H:%M:%SZ").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None
    return timestamp if len(text) == 20 else None


def parse(line):
    """Parse a page's fields, or return None if invalid. Uses XML 1.0 names without namespaces."""
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(line, True)
    except expat.ExpatError:
        return None
    root = builder.close()

    def get_text(path, attribute=None):
        element = _find_element(root, path)
        if element is None:
            return None
        return ((element.get(attribute) if attribute else element.text) or "").strip(
            TRIM_CHARS
        ) or None

    if (
        root.tag != "page"
        or not get_text("title")
        or not re.fullmatch("[0-9]{1,18}", get_text("id") or "")
    ):
        return None
    return SimpleNamespace(
        page_id=int(get_text("id")),
        title=get_text("title"),
        ns=_number(get_text("ns"), 32),
        redirect_to=get_text("redirect", "title"),
        revision_id=_number(get_text("revision/id"), 64),
        revised_at=_parse_timestamp(get_text("revision/timestamp")),
        is_minor=_find_element(root, "revision/minor") is not None,
        user_id=_number(get_text("revision/contributor/id"), 64),
        user_name=get_text("revision/contributor/username"),
        user_ip=get_text("revision/contributor/ip"),
        text=get_text("revision/text"),
    )


def parse_valid_pages(lines):
    parsed = [(file_name, line_no, parse(line)) for file_name, line_no, line in lines]
    return [
        SimpleNamespace(**vars(page), file_name=file_name, line_no=line_no)
        for file_name, line_no, page in parsed
        if page
    ]


def revision_sort_key(page):
    return (page.revision_id is not None, page.revision_id or 0)


def get_latest_revisions(valid_pages):
    latest_by_id = {}
    for page_id, versions in group_by(valid_pages, lambda page: page.page_id).items():
        latest = max(
            versions,
            key=lambda page: (revision_sort_key(page), page.file_name, page.line_no),
        )
        latest_by_id[page_id] = SimpleNamespace(**vars(latest), n_copies=len(versions))
    return latest_by_id


def read_stored_lines(data_dir):
    return [
        (row.file_name, row.line_no, row.page)
        for row in table_rows(data_dir, "stored_pages")
    ]


@cache
def page_table(data_dir):
    return get_latest_revisions(parse_valid_pages(read_stored_lines(data_dir)))


def build_newer_page_table(data_dir):
    return get_latest_revisions(parse_valid_pages(numbered(dump_pages(data_dir))))
