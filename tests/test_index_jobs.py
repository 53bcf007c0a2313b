import re
from datetime import UTC, datetime
from itertools import combinations, groupby, pairwise

from pagemill.plans import indexes as jobs
from pagemill.plans import store as store_jobs
from tests.plain import dumps, indexes
from tests.support import assert_rows, group_by, select_fields, records, table_rows


def get_manifest_ranges(data_dir):
    parsed = [
        (entry, indexes.parse_id_range(entry.archive))
        for entry in indexes.build_manifest(data_dir)
    ]
    return [
        (entry, *bounds)
        for entry, bounds in parsed
        if bounds and bounds[0] <= bounds[1]
    ]


def group_published_files_by_stem(data_dir):
    files = indexes.list_store_files(data_dir, "/store").values()
    return group_by(
        files, lambda file: re.sub(r"^/store/|-part-[0-9]{5,9}\Z", "", file.path)
    )


def test_read_index_lines(spark, data_dir):
    expected = [
        (response.listing_id, pos, indexes.get_charset(response), line)
        for response in table_rows(data_dir, "index_pages")
        for pos, line in enumerate(indexes.decode_response_lines(response))
    ]
    assert_rows(jobs.read_index_lines(spark, data_dir), expected)


def test_extract_archive_links_matches_whole_lines(spark, data_dir):
    expected = select_fields(
        indexes.links(data_dir), "listing_id pos base_url archive size_bytes"
    )
    assert_rows(jobs.extract_archive_links(spark, data_dir), expected)


def test_search_archive_links_matches_anywhere_in_line(spark, data_dir):
    all_links = indexes.links(data_dir, indexes.ARCHIVE_LINK_PATTERN.search)
    expected = []
    for key, links in group_by(
        all_links, lambda link: (link.listing_id, link.archive)
    ).items():
        size = links[-1].size_bytes
        expected.append((*key, links[-1].pos, size, size and size // 2**20, len(links)))
    assert_rows(jobs.search_archive_links(spark, data_dir), expected)


def test_current_manifest(spark, data_dir):
    expected = select_fields(
        indexes.build_manifest(data_dir), "archive listing_id pos size_bytes url stem"
    )
    assert_rows(jobs.current_manifest(spark, data_dir), expected)


def test_changes_between_listings(spark, data_dir):
    expected = []
    for url, history in indexes.get_listing_history(data_dir).items():
        for old, new in pairwise(history):
            for name in dict(old.sizes.items() ^ new.sizes.items()):
                change = {(1, 1): "resized", (1, 0): "removed", (0, 1): "added"}[
                    name in old.sizes, name in new.sizes
                ]
                sizes = old.sizes.get(name), new.sizes.get(name)
                expected.append(
                    (new.listing_id, name, url, old.listing_id, change, *sizes)
                )
    assert_rows(jobs.index_changes(spark, data_dir), expected)


def test_merge_manifest_history(spark, data_dir):
    expected = []
    for url, history in indexes.get_listing_history(data_dir).items():
        next_fetched_at = {
            old.listing_id: new.fetched_at for old, new in pairwise(history)
        }
        for name in {name for listing in history for name in listing.sizes}:
            for size, group in groupby(
                history, lambda listing: listing.sizes.get(name, "absent")
            ):
                group = list(group)
                valid_interval = group[0].fetched_at, next_fetched_at.get(
                    group[-1].listing_id
                )
                if size != "absent":
                    expected.append(
                        (
                            group[0].listing_id,
                            name,
                            url,
                            size,
                            *valid_interval,
                            len(group),
                        )
                    )
    assert_rows(jobs.merge_manifest_history(spark, data_dir), expected)


def test_mirror_disagreements(spark, data_dir):
    latest_listings = [
        history[-1] for history in indexes.get_listing_history(data_dir).values()
    ]
    expected = []
    by_directory = group_by(
        latest_listings, lambda listing: re.sub("^[^/]*//[^/]*", "", listing.base_url)
    )
    for directory, listings in by_directory.items():
        for name in {name for listing in listings for name in listing.sizes}:
            missing = sorted(
                listing.base_url for listing in listings if name not in listing.sizes
            )
            sizes = {listing.sizes.get(name) for listing in listings} - {None}
            if missing or len(sizes) > 1:
                counts = len(listings), len(listings) - len(missing)
                size_range = min(sizes, default=None), max(sizes, default=None)
                expected.append((directory, name, *counts, *size_range, missing))
    assert_rows(jobs.mirror_disagreements(spark, data_dir), expected)


def test_plan_ingest(spark, data_dir):
    stored = indexes.list_store_files(data_dir, "/store")
    missing = [
        entry for entry in indexes.build_manifest(data_dir) if entry.stem not in stored
    ]
    expected = []
    for i, entry in enumerate(
        sorted(missing, key=lambda entry: (entry.listing_id, entry.pos))
    ):
        slot = ((i + 1) * 4 - 1) // len(missing)
        size_mib = entry.size_bytes and entry.size_bytes // 2**20
        expected.append((entry.archive, i, slot, f"{slot} {entry.archive}", size_mib))
    assert_rows(jobs.plan_ingest(spark, data_dir), expected)


def test_pending_downloads(spark, data_dir):
    staged = indexes.list_store_files(data_dir, "/staging")
    pending = [
        entry
        for entry in indexes.build_manifest(data_dir)
        if entry.archive not in staged
    ]
    assert_rows(
        jobs.pending_downloads(spark, data_dir),
        select_fields(pending, "archive url size_bytes"),
    )


def test_slot_members(spark, data_dir):
    work_list = sorted(table_rows(data_dir, "work_list"), key=lambda row: row.pos)
    names = [row.archive for row in work_list if row.archive is not None]
    slices = [
        names[slot * len(names) // 4 : (slot + 1) * len(names) // 4]
        for slot in range(4)
    ]
    expected = [(slot, len(members), members) for slot, members in enumerate(slices)]
    assert_rows(jobs.slot_members(spark, data_dir), expected)


def test_balanced_slot_loads_differ_by_at_most_largest_archive_size(spark, data_dir):
    weights = {
        entry.archive: entry.size_bytes or 0
        for entry in indexes.build_manifest(data_dir)
    }
    assignments = records(jobs.balanced_slots(spark, data_dir))
    loads = [
        sum(row.weight for row in assignments if row.slot == slot) for slot in range(4)
    ]
    assert sorted(select_fields(assignments, "archive weight")) == sorted(
        weights.items()
    )
    assert {row.slot for row in assignments} <= {0, 1, 2, 3}
    assert max(loads) - min(loads) <= max(weights.values(), default=0)


def test_overlapping_id_ranges(spark, data_dir):
    ranges = sorted(
        (entry.archive, *bounds) for entry, *bounds in get_manifest_ranges(data_dir)
    )
    expected = []
    for (name_a, *a), (name_b, *b) in combinations(ranges, 2):
        overlap = [max(a[0], b[0]), min(a[1], b[1])]
        if overlap[0] <= overlap[1]:
            relation = (
                "equal" if a == b else "nested" if overlap in (a, b) else "partial"
            )
            expected.append((name_a, name_b, *overlap, relation))
    assert_rows(jobs.id_range_overlaps(spark, data_dir), expected)


def test_gaps_between_id_ranges(spark, data_dir):
    ranges = get_manifest_ranges(data_dir)
    expected = []
    for start in {last + 1 for _, _, last in ranges}:
        stop = min((first for _, first, last in ranges if last >= start), default=start)
        if stop > start:
            expected.append((start, stop - 1, stop - start))
    assert_rows(jobs.id_range_gaps(spark, data_dir), expected)


def test_locate_pages(spark, data_dir):
    ranges = get_manifest_ranges(data_dir)
    expected = []
    for page_id in dumps.page_table(data_dir):
        candidates = [
            entry for entry, first, last in ranges if first <= page_id <= last
        ]
        candidates.sort(
            key=lambda entry: (
                entry.size_bytes is None,
                entry.size_bytes,
                entry.archive,
            )
        )
        smallest = (
            (candidates[0].archive, candidates[0].url) if candidates else (None, None)
        )
        expected.append((page_id, len(candidates), *smallest))
    assert_rows(jobs.locate_pages(spark, data_dir), expected)


def test_reconcile_store_with_manifest(spark, data_dir):
    listed_sizes = {
        entry.stem: entry.size_bytes for entry in indexes.build_manifest(data_dir)
    }
    published = group_published_files_by_stem(data_dir)
    expected = []
    for stem in listed_sizes.keys() | published.keys():
        files = published.get(stem, [])
        state = (
            "unlisted" if stem not in listed_sizes else "loaded" if files else "pending"
        )
        stored_bytes = sum(file.length or 0 for file in files)
        expected.append((stem, state, listed_sizes.get(stem), len(files), stored_bytes))
    assert_rows(store_jobs.reconcile_store(spark, data_dir), expected)


def test_stale_archives(spark, data_dir):
    published = group_published_files_by_stem(data_dir)
    expected = []
    for entry in indexes.build_manifest(data_dir):
        mtimes = [
            file.modified_at
            for file in published.get(entry.stem, [])
            if file.modified_at
        ]
        timestamp_text = entry.line.rpartition("</a>")[2].lstrip(" ")[:17]
        try:
            listed_at = datetime.strptime(timestamp_text, "%d-%b-%Y %H:%M").replace(
                tzinfo=UTC
            )
        except ValueError:
            continue
        if mtimes and listed_at > min(mtimes):
            expected.append((entry.archive, entry.url, listed_at, min(mtimes)))
    assert_rows(store_jobs.stale_archives(spark, data_dir), expected)
