"""Expected results of the streaming jobs once all input rows have been processed."""

from datetime import timedelta

from tests.plain import dumps, indexes
from tests.plain.transfers import attempts, to_epoch_ms
from tests.support import group_by, table_rows


def hourly_figures(data_dir):
    def get_mirror_hour_key(row):
        return row.mirror, row.started_at.replace(minute=0, second=0, microsecond=0)

    for key, rows in group_by(attempts(data_dir), get_mirror_hour_key).items():
        n_failed = sum(not r.accepted for r in rows)
        n_retries = sum(r.attempt > 1 for r in rows)
        yield *key, len(rows), n_failed, n_retries, sum(
            r.n_bytes or 0 for r in rows if r.accepted
        )


def find_exhausted_downloads(data_dir):
    for key, rows in group_by(
        attempts(data_dir), lambda row: (row.run_id, row.archive)
    ).items():
        failed = [row for row in rows if not row.accepted]
        if {1, 2, 3} <= {row.attempt for row in failed}:
            start_times = [row.started_at for row in failed]
            yield *key, len(failed), min(start_times), max(start_times), len(
                failed
            ) < len(rows)


def failure_bursts(data_dir):
    failed = [row for row in attempts(data_dir) if not row.accepted]
    for mirror, rows in group_by(failed, lambda row: row.mirror).items():
        bursts = []
        for row in sorted(rows, key=lambda row: row.started_at):
            if not bursts or row.started_at - bursts[-1][-1].started_at > timedelta(
                minutes=10
            ):
                bursts.append([])
            bursts[-1].append(row)
        for burst in (burst for burst in bursts if len(burst) >= 3):
            n_archives = len({row.archive for row in burst})
            yield mirror, burst[0].started_at, burst[-1].started_at, len(
                burst
            ), n_archives


def archive_register(data_dir):
    for archive, links in group_by(
        indexes.links(data_dir), lambda link: link.archive
    ).items():
        first = links[0]
        last = links[-1]
        n_listings = len({link.listing_id for link in links})
        first_last_seen = first.fetched_at, first.base_url, last.fetched_at
        yield archive, *first_last_seen, last.size_bytes, n_listings


def download_lags(data_dir):
    downloads = group_by(
        (row for row in attempts(data_dir) if row.accepted), lambda r: r.archive
    )
    for archive, first_seen_at, *_ in archive_register(data_dir):
        finish_times = [
            row.finished_at
            for row in downloads.get(archive, [])
            if row.started_at >= first_seen_at
        ]
        downloaded_at = min(finish_times, default=None)
        yield archive, first_seen_at, downloaded_at, downloaded_at and to_epoch_ms(
            downloaded_at
        ) - to_epoch_ms(first_seen_at)


def get_contiguous_pages(data_dir):
    for archive, rows in group_by(
        table_rows(data_dir, "dump_lines"), lambda r: r.archive
    ).items():
        lines, previous_end, page_start = (
            {row.line_no: row.line for row in rows},
            0,
            None,
        )
        for line_no, line in sorted(lines.items()):
            if line == "  <page>" and page_start is None:
                page_start = line_no
            if line == "  </page>":
                if page_start is not None and all(
                    n in lines for n in range(previous_end, line_no)
                ):
                    (page,) = dumps.flatten(
                        lines[n] for n in range(page_start, line_no + 1)
                    )
                    yield archive, page_start, line_no, page
                previous_end, page_start = line_no, None


def get_archive_load_results(data_dir):
    pages_by_archive = dumps.get_pages_by_archive(data_dir)
    for row in table_rows(data_dir, "archive_files"):
        pages = pages_by_archive.get(row.archive, [])
        status = "loaded" if row.archive in pages_by_archive else "quarantined"
        yield row.archive, status, len(pages), dumps.crc_sum(pages)
