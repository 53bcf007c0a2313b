"""Versioned Parquet tables with atomic commits.

Each write creates a new data directory (a part), then a small commit file listing the table's
parts. Readers use the latest commit, so a failed job leaves the table unchanged, and a job can
read the table it is overwriting. Earlier versions are retained. Concurrent writers are not
supported.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagemill.operators.skew import get_max_row_per_key, skew_join
from pagemill.session import estimate_size_bytes
from pagemill.sources.filesystem import (
    resolve_filesystem,
    open_file,
    outbox,
    qualify_path,
)

MAX_PARTS = 16


class _Commit(NamedTuple):
    version: int
    parts: list[str]
    schema: str | None


def _read_latest_commit(
    spark: SparkSession, folder: str, before: int | None = None
) -> _Commit:
    commits_dir = qualify_path(spark, f"{folder}/commits")
    filesystem, path = resolve_filesystem(commits_dir)
    entries = filesystem.get_file_info(FileSelector(path, allow_not_found=True))
    versions = [int(entry.base_name) for entry in entries if entry.base_name.isdigit()]
    visible_versions = [
        version for version in versions if before is None or version < before
    ]
    if not visible_versions:
        return _Commit(-1, [], None)
    with open_file(f"{commits_dir}/{max(visible_versions)}") as file:
        return _Commit(**json.load(file))


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table stored in ``folder``. Reads as empty before the first write."""

    spark: SparkSession
    folder: str
    schema: str
    batch_id: int | None = None

    def for_batch(self, batch_id: int) -> Self:
        """Return a view that reads the snapshot before ``batch_id`` and commits under that ID.

        This makes writes idempotent: a retried micro-batch replaces its earlier commit.
        """
        return replace(self, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self._scan(self._current().parts)

    def overwrite(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with ``rows``. Partitioned tables do not support later appends."""
        self._commit(self._current(), [self._write(rows, partition_by)])

    def append(
        self,
        rows: DataFrame,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Append ``rows`` and return a DataFrame that reads back only the appended rows.

        If the table exceeds ``MAX_PARTS``, the newest parts are compacted into one, with
        ``condense`` applied to their rows.
        """
        current_commit = self._current()
        new_part = self._write(rows)
        parts = [*current_commit.parts, new_part]
        if len(parts) > MAX_PARTS:
            merge_start = self._first_to_merge(parts)
            parts[merge_start:] = [
                self._write(condense(self._scan(parts[merge_start:])))
            ]
        self._commit(current_commit, parts)
        return self._scan([new_part])

    def version(self) -> int:
        """Return the current zero-based version number, or -1 before the first write."""
        return self._current().version

    def n_parts(self) -> int:
        """Return the number of parts in the current version."""
        return len(self._current().parts)

    def _first_to_merge(self, parts: list[str]) -> int:
        """Return the index of the first part to compact.

        The search runs backwards and stops at a part larger than all later parts combined, so
        large parts are rarely rewritten.
        """
        sizes = [estimate_size_bytes(self._scan([part])) for part in parts]
        merge_start = len(parts) - 2
        while merge_start > 0 and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
            merge_start -= 1
        return merge_start

    def _current(self) -> _Commit:
        return _read_latest_commit(self.spark, self.folder, before=self.batch_id)

    def _commit(self, previous: _Commit, parts: list[str]) -> None:
        version = previous.version + 1 if self.batch_id is None else self.batch_id
        commit_json = json.dumps(_Commit(version, parts, self.schema)._asdict())
        with outbox(self.spark, f"{self.folder}/commits") as writer:
            with writer.create(str(version)) as file:
                file.write(commit_json.encode())

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        part = f"data/{uuid.uuid4().hex}"
        fields = StructType.fromDDL(self.schema)
        casts = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
        ]
        rows.selectExpr(*casts).write.partitionBy(*partition_by).parquet(
            f"{self.folder}/{part}"
        )
        return part

    def _scan(self, parts: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.folder}/{p}" for p in parts)
        )


def save_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and read it back."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes)
    table = StoredTable(rows.sparkSession, folder, schema)
    table.overwrite(rows)
    return table.read()


def load_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table in ``folder`` using the schema from its latest commit."""
    commit = _read_latest_commit(spark, folder)
    if commit.schema is None:
        raise FileNotFoundError(f"No table has been written to {folder}")
    return StoredTable(spark, folder, commit.schema).read()


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per ``key``, designed for frequent small upserts.

    An upsert appends only the changed rows to a change log. Reads select the highest-ranked row
    per key by ``precedence``, breaking ties by the latest write. The log is compacted
    periodically to keep reads cheap.
    """

    changes: StoredTable
    key: Sequence[str]
    precedence: Sequence[str] = ()

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> Self:
        """Open the keyed table in ``folder``."""
        return cls(
            StoredTable(spark, folder, f"{schema}, _change_no bigint"), key, precedence
        )

    def for_batch(self, batch_id: int) -> Self:
        """Return a view that reads the snapshot before ``batch_id`` and commits under that ID."""
        return replace(self, changes=self.changes.for_batch(batch_id))

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the keys in ``keys``."""
        changes = self.changes.read()
        if keys is not None:
            changes = skew_join(
                changes, keys.select(*self.key).distinct(), self.key, "left_semi"
            )
        return self._winners(changes).drop("_change_no")

    def upsert(self, rows: DataFrame) -> None:
        """Insert or update ``rows``, which must be unique by key."""
        change_no = F.lit(self.changes.version() + 1)
        self.changes.append(
            rows.withColumn("_change_no", change_no), condense=self._winners
        )

    def _winners(self, changes: DataFrame) -> DataFrame:
        return get_max_row_per_key(changes, self.key, [*self.precedence, "_change_no"])
