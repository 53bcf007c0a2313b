"""Distributed file operations: list, copy, sync, move and checksum.

Files are represented as rows of ``name``, ``path`` and ``n_bytes``. Functions that modify files run
eagerly and return a materialized report, so that later actions do not repeat the side effects.
"""

import hashlib
import shutil
from collections.abc import Iterator, Sequence
from functools import partial

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagemill.functions.names import base_name
from pagemill.scratch import materialize, materialize_and_measure
from pagemill.sources.filesystem import (
    BUFFER_BYTES,
    AtomicFileWriter,
    join_path,
    resolve_filesystem,
    make_folder,
    move_into,
    open_file,
    outbox,
    qualify_path,
)
from pagemill.sources.tasks import flat_map_rows, repartition_across_cores

ENTRY_SCHEMA = (
    "name string, path string, is_dir boolean, n_bytes bigint, modified_at timestamp"
)


def _list_entries(folder: dict) -> Iterator[dict]:
    filesystem, path = resolve_filesystem(folder["path"])
    for entry in filesystem.get_file_info(FileSelector(path)):
        yield {
            "name": entry.base_name,
            "path": join_path(folder["path"], entry.base_name),
            "is_dir": not entry.is_file,
            "n_bytes": entry.size or 0,
            "modified_at": entry.mtime,
        }


def _create_folders_df(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    paths = [qualify_path(spark, folder) for folder in folders]
    for path in paths:
        make_folder(path)
    indexes_df = spark.range(len(paths), numPartitions=len(paths))
    return indexes_df.select(F.get(F.lit(paths), F.col("id").cast("int")).alias("path"))


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Return a snapshot of the files directly in ``folders``, including empty and hidden ones.

    A missing folder is created and treated as empty.
    """
    entries_df = flat_map_rows(
        _create_folders_df(spark, folders), _list_entries, ENTRY_SCHEMA
    )
    return materialize(entries_df.filter("NOT is_dir").drop("is_dir"), "listing")


def walk(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list all files and folders under ``root``, scanning each level in parallel."""
    folders = _create_folders_df(spark, [root])
    entries_df = None
    while True:
        level_df, metrics = materialize_and_measure(
            flat_map_rows(folders, _list_entries, ENTRY_SCHEMA),
            "walk",
            folders=F.count_if("is_dir"),
        )
        entries_df = (
            level_df if entries_df is None else entries_df.unionByName(level_df)
        )
        if not metrics["folders"]:
            return entries_df
        folders = repartition_across_cores(level_df.filter("is_dir").select("path"))


def _copy_file(target: AtomicFileWriter, source: dict) -> Iterator[dict]:
    with open_file(source["source_path"]) as reader, target.create(
        source["name"]
    ) as writer:
        shutil.copyfileobj(reader, writer, BUFFER_BYTES)
        n_bytes = writer.tell()
    yield source | {
        "path": join_path(target.folder, source["name"]),
        "n_bytes": n_bytes,
    }


def copy_files(files: DataFrame, folder: str) -> DataFrame:
    """Copy the files at ``path`` into one flat folder, overwriting files of the same name.

    Sources are deduplicated by file name, keeping the path that sorts last, which gives the same
    result as copying all of them in order. Returns one row per copied file.
    """
    sources_df = files.groupBy(base_name("path").alias("name")).agg(
        F.max("path").alias("source_path"), F.count("*").alias("n_sources")
    )
    schema = (
        "name string, source_path string, n_sources bigint, path string, n_bytes bigint"
    )
    with outbox(files.sparkSession, folder) as target:
        return materialize(
            flat_map_rows(
                repartition_across_cores(sources_df),
                partial(_copy_file, target),
                schema,
            ),
            "copies",
        )


def _has_same_bytes(left_path: str, right_path: str) -> bool:
    with open_file(left_path) as left, open_file(right_path) as right:
        return left.size() == right.size() and all(
            left.read_at(BUFFER_BYTES, offset) == right.read_at(BUFFER_BYTES, offset)
            for offset in range(0, left.size(), BUFFER_BYTES)
        )


def _compare_with_target(file: dict) -> Iterator[dict]:
    if file["copy"] is None:
        yield file | {"action": "created"}
    else:
        is_same = _has_same_bytes(file["path"], file["copy"])
        yield file | {"action": "unchanged" if is_same else "replaced"}


def sync_folder(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy new and changed files from ``source`` to ``target``, which can be on any file system.

    Files are compared by content, not modification time. Extra files in the target are kept.
    Returns each source file's ``name`` and ``action``: 'created', 'replaced' or 'unchanged'.
    """
    target_df = list_files(spark, target).selectExpr("name", "path AS copy")
    pairs_df = repartition_across_cores(
        list_files(spark, source).select("name", "path").join(target_df, "name", "left")
    )
    compared_df = flat_map_rows(
        pairs_df, _compare_with_target, "name string, path string, action string"
    )
    compared_df = materialize(compared_df, "compared")
    copy_files(compared_df.filter("action != 'unchanged'"), target)
    return compared_df.drop("path")


def _move(folder: str, file: dict) -> Iterator[dict]:
    move_into(file["path"], folder)
    yield {"name": file["name"], "path": join_path(folder, file["name"])}


def move_files(files: DataFrame, folder: str) -> DataFrame:
    """Move files into ``folder`` on the same file system and return their new paths."""
    move = partial(_move, qualify_path(files.sparkSession, folder))
    moved_df = flat_map_rows(
        repartition_across_cores(files.select("name", "path")),
        move,
        "name string, path string",
    )
    return materialize(moved_df, "moved")


def _compute_md5(path: str | None, offset: int, n_bytes: int) -> str | None:
    if path is None:
        return None
    digest = hashlib.md5(usedforsecurity=False)
    if n_bytes:
        with open_file(path) as file:
            for bytes_read in range(0, n_bytes, BUFFER_BYTES):
                digest.update(
                    file.read_at(
                        min(BUFFER_BYTES, n_bytes - bytes_read), offset + bytes_read
                    )
                )
    return digest.hexdigest()


def with_md5(files: DataFrame) -> DataFrame:
    """Add the ``md5`` of ``n_bytes`` bytes of ``path``, starting at ``byte_offset`` if present."""
    offset = F.col("byte_offset") if "byte_offset" in files.columns else F.lit(0)
    md5_udf = F.udf(_compute_md5, "string", useArrow=True)
    return repartition_across_cores(files).withColumn(
        "md5", md5_udf("path", offset, "n_bytes")
    )
