"""Expressions that parse and build archive names, output file names and paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions.text import regexp_extract_long

# Archives are named <stem>.bz2, where the stem usually ends in a page id range.
# Their part files are named <stem>-part-00000 and so on.
ARCHIVE_SUFFIX_PATTERN = r"\.bz2\z"
ID_RANGE_PATTERN = r"\.xml-p([0-9]{1,18})p([0-9]{1,18})\.bz2\z"
PART_FORMAT = "%s-part-%05d"
PART_SUFFIX_PATTERN = r"-part-([0-9]{5,9})\z"
ANY_PART_SUFFIX_PATTERN = r"-part-[0-9]{5,}\z"


def archive_stem(archive: Column | str) -> Column:
    """Return the archive name without its '.bz2' suffix."""
    return F.regexp_replace(archive, ARCHIVE_SUFFIX_PATTERN, "")


def first_page_id(archive: Column | str) -> Column:
    """Return the start of the page id range in the archive name, or null if it has none."""
    return regexp_extract_long(archive, ID_RANGE_PATTERN, 1)


def last_page_id(archive: Column | str) -> Column:
    """Return the end of the page id range in the archive name, or null if it has none."""
    return regexp_extract_long(archive, ID_RANGE_PATTERN, 2)


def part_name(prefix: Column | str, part_no: Column | str) -> Column:
    """Build a part file name from a prefix and a part number."""
    return F.format_string(PART_FORMAT, prefix, part_no)


def file_stem(file_name: Column | str) -> Column:
    """Return the stem of a published file's source archive."""
    return F.regexp_replace(file_name, PART_SUFFIX_PATTERN, "")


def part_number(file_name: Column | str) -> Column:
    """Return the part number of a published file, or null if it has none."""
    return regexp_extract_long(file_name, PART_SUFFIX_PATTERN, 1)


def base_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return F.substring_index(path, "/", -1)


def path_components(path: Column | str) -> Column:
    """Split a path on slashes, dropping empty components."""
    return F.array_remove(F.split(path, "/"), "")
