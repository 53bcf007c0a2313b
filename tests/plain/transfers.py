"""Reference implementation of transfer log deduplication."""

from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

from tests.support import table_rows


def to_epoch_ms(timestamp):
    return (timestamp - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(milliseconds=1)


def attempts(data_dir):
    """Return attempts deduplicated by transfer ID, with ``accepted`` and ``duration_ms`` added."""
    attempts_by_id = {}
    for row in table_rows(data_dir, "transfers"):
        is_valid_response = (
            row.error_text is None and row.content_type == "application/octet-stream"
        )
        attempts_by_id[row.transfer_id] = SimpleNamespace(
            **vars(row),
            accepted=is_valid_response and row.finished_at is not None,
            duration_ms=row.finished_at
            and to_epoch_ms(row.finished_at) - to_epoch_ms(row.started_at),
        )
    return list(attempts_by_id.values())
