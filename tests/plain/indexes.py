"""Reference implementations of index decoding, link extraction and manifest building."""

import re
from functools import cache
from types import SimpleNamespace

from tests.plain.dumps import split_lines
from tests.support import group_by, table_rows

SUPPORTED_CHARSETS = {
    "UTF-8",
    "US-ASCII",
    "ISO-8859-1",
    "WINDOWS-1252",
    "UTF-16BE",
    "UTF-16LE",
    "GBK",
}
# Matches an index line that links to a numbered article archive, capturing its name and size.
ARCHIVE_LINK_PATTERN = re.compile(
    r'<a href="(enwiki-latest-pages-articles[0-9]+\.xml-[0-9p]+\.bz2)".*</a>.* ([0-9]+)',
    re.DOTALL,
)


def get_charset(response):
    charset_param = (response.content_type or "").upper().partition("CHARSET=")[2]
    return charset_param.partition(";")[0].strip(" '\"") or "UTF-8"


def decode_response_lines(response):
    if response.body is None or get_charset(response) not in SUPPORTED_CHARSETS:
        return []
    try:
        return split_lines(response.body.decode(get_charset(response)))
    except UnicodeDecodeError:
        return []


@cache
def links(data_dir, match=ARCHIVE_LINK_PATTERN.fullmatch):
    """Return all matching links, ordered by fetch time, listing ID and position."""
    parsed_links = []
    for response in table_rows(data_dir, "index_pages"):
        for pos, line in enumerate(decode_response_lines(response)):
            if link := match(line):
                size = int(link[2]) if int(link[2]) < 2**63 else None
                link_fields = {
                    "pos": pos,
                    "line": line,
                    "archive": link[1],
                    "size_bytes": size,
                }
                parsed_links.append(SimpleNamespace(**vars(response), **link_fields))
    return sorted(
        parsed_links, key=lambda link: (link.fetched_at, link.listing_id, link.pos)
    )


def get_listing_history(data_dir):
    """Return each base URL's listings in fetch order, with the ``sizes`` of their archives."""
    listings = [
        SimpleNamespace(
            **vars(listing_links[0]),
            sizes={link.archive: link.size_bytes for link in listing_links},
        )
        for listing_links in group_by(
            links(data_dir), lambda link: link.listing_id
        ).values()
    ]
    return group_by(listings, lambda listing: listing.base_url)


def build_manifest(data_dir):
    """Return the latest link per archive, using only the latest listing of each base URL."""
    latest_listing_ids = {
        history[-1].listing_id for history in get_listing_history(data_dir).values()
    }
    latest_links = {
        link.archive: link
        for link in links(data_dir)
        if link.listing_id in latest_listing_ids
    }
    return [
        SimpleNamespace(**vars(link), url=link.base_url + archive, stem=archive[:-4])
        for archive, link in latest_links.items()
    ]


def parse_id_range(archive):
    match = re.search(r"\.xml-p([0-9]{1,18})p([0-9]{1,18})\.bz2\Z", archive)
    return match and (int(match[1]), int(match[2]))


def list_store_files(data_dir, folder):
    """Return the inventory files directly under ``folder``, keyed by file name."""
    files = [row for row in table_rows(data_dir, "store_files") if not row.is_dir]
    return {
        f.path.rpartition("/")[2]: f
        for f in files
        if f.path.rpartition("/")[0] == folder
    }
