"""Access individual files on shared storage from both the executors and the driver.

Spark's file sources skip empty and hidden files, and its writers generate their own file names.
A store needs exact file names, so tasks access it through Arrow's file systems instead.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

BUFFER_BYTES = 1 << 20

_URI = re.compile(r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_connections: dict[str, tuple[FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` as the session would, so it refers to the same location in every task.

    Tasks do not have the session's mount tables, so a 'viewfs:' path is resolved to its target.
    """
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    filesystem = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    hadoop_path = filesystem.makeQualified(hadoop_path)
    missing_suffix = ""
    if hadoop_path.toUri().getScheme() == "viewfs":
        while not filesystem.exists(hadoop_path):
            hadoop_path, missing_suffix = (
                hadoop_path.getParent(),
                f"/{hadoop_path.getName()}{missing_suffix}",
            )
        return (
            filesystem.resolvePath(hadoop_path).toString().rstrip("/") + missing_suffix
        )
    return hadoop_path.toString()


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Split a qualified URI into its file system and path, without percent-decoding."""
    scheme, authority, path = _URI.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), path
    root = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if root not in _connections:
        _connections[root] = FileSystem.from_uri(root)
    filesystem, base_path = _connections[root]
    return filesystem, base_path.rstrip("/") + path


def is_file_name(name: str) -> bool:
    """Return whether ``name`` is a plain file name that can only refer to a direct child."""
    return name not in ("", ".", "..") and "/" not in name and "\0" not in name


def join_path(folder: str, name: str) -> str:
    """Join a folder and a file name, rejecting names that would allow path traversal."""
    if not is_file_name(name):
        raise ValueError(f"Not a plain file name: {name!r}")
    return f"{folder}/{name}"


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at ``uri``."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != FileType.NotFound


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)


def open_file(uri: str) -> NativeFile:
    """Open a file for random access to its raw bytes."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def get_file_size(uri: str) -> int:
    """Return the size in bytes of the file at ``uri``, or 0 if it does not exist."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).size or 0


def move_into(source: str, folder: str, name: str | None = None) -> None:
    """Move a file into ``folder``. A missing source is skipped, so task retries are idempotent."""
    name = source.rpartition("/")[2] if name is None else name
    if exists(source):
        make_folder(folder)
        filesystem, path = resolve_filesystem(source)
        filesystem.move(path, resolve_filesystem(join_path(folder, name))[1])


def new_superseded_path(
    spark: SparkSession, folder: str, superseded: str | None
) -> str:
    """Return a unique folder path under ``superseded`` for outdated files from ``folder``.

    Outdated files are never deleted. By default they go to a sibling of ``folder``, so that they
    are not listed as part of its contents.
    """
    root = superseded or f"{qualify_path(spark, folder)}-superseded"
    return qualify_path(spark, f"{root}/{uuid.uuid4().hex}")


@dataclass(frozen=True)
class AtomicFileWriter:
    """Writes files to ``folder`` atomically, so that partial files are never visible there."""

    folder: str
    drafts: str

    @contextmanager
    def create(self, name: str) -> Iterator[NativeFile]:
        """Open a temporary file that is renamed to ``name`` on success and deleted on failure."""
        filesystem, final_path = resolve_filesystem(join_path(self.folder, name))
        temp_path = resolve_filesystem(f"{self.drafts}/{uuid.uuid4().hex}")[1]
        stream = filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=BUFFER_BYTES
        )
        try:
            with stream:
                yield stream
        except BaseException:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, final_path)


@contextmanager
def outbox(spark: SparkSession, folder: str) -> Iterator[AtomicFileWriter]:
    """Create ``folder`` if needed and yield an ``AtomicFileWriter`` for one job.

    Temporary files go in a job-specific subfolder. It is deleted on exit, along with any files
    left behind by lost executors.
    """
    folder = qualify_path(spark, folder)
    temp_folder = f"{folder}/_drafts-{uuid.uuid4().hex}"
    make_folder(temp_folder)
    try:
        yield AtomicFileWriter(folder, temp_folder)
    finally:
        filesystem, path = resolve_filesystem(temp_folder)
        filesystem.delete_dir(path)
