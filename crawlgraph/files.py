"""File system operations that Spark's readers and writers do not cover.

The driver inspects and renames folders through the session's Hadoop file systems. Tasks have no session
and open files through Arrow, so paths are converted to absolute URIs before they are passed to tasks.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager, suppress

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_READ_BYTES, _WRITE_BYTES = 4 << 20, 1 << 20
_URI = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)


def _hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _hadoop(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as the absolute URI that Spark would read it from."""
    fs, hadoop_path = _hadoop(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _hadoop(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` has committed."""
    return exists(spark, f"{folder}/_SUCCESS")


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _hadoop(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted names in ``folder`` that start with ``prefix``, or an empty list if the folder is missing."""
    fs, hadoop_path = _hadoop(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name.startswith(prefix))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the URIs that match a Hadoop glob pattern."""
    fs, hadoop_path = _hadoop(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, because Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def count_consecutive(item_exists: Callable[[int], bool], known: int = 0) -> int:
    """Count items numbered consecutively from 1 by exponential search, with O(log n) probes and no listing."""
    step = 1
    while item_exists(known + step):
        known, step = known + step, 2 * step
    while step := step // 2:
        known += step * item_exists(known + step)
    return known


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _hadoop(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _hadoop(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which must not exist yet."""
    fs, hadoop_path = _hadoop(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _hadoop(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


class ScratchFolder:
    """A folder created under ``parent`` with a unique random name, so removing it never deletes unrelated files."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._system, self._made = _hadoop(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._system.mkdirs(self._made)
        self.uri = self._made.toString()

    def remove(self) -> None:
        self._system.delete(self._made, True)


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, prefix: str = "run"
) -> Iterator[str]:
    """Create a :class:`ScratchFolder`, yield its URI, and remove it on exit."""
    folder = ScratchFolder(spark, parent, prefix)
    try:
        yield folder.uri
    finally:
        folder.remove()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist yet."""
    fs, target_path = _hadoop(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _hadoop_path(spark, source), target_path
    ):
        raise (FileExistsError if fs.exists(target_path) else OSError)(
            f"cannot rename {source} to {target}"
        )


def claim_folder(
    spark: SparkSession, folder: str, write_contents: Callable[[str], object]
) -> bool:
    """Populate a staging folder with ``write_contents`` and rename it to ``folder``.

    Returns True for exactly one of any concurrent writers. A rename that loses the race can still succeed by
    moving its folder inside the target, hidden from readers, so a token file identifies the winner.
    """
    staging = ScratchFolder(spark, folder.rpartition("/")[0], "_draft")
    token = f"_claim-{uuid.uuid4().hex}"
    try:
        write_contents(staging.uri)
        touch(spark, f"{staging.uri}/{token}")
        with suppress(FileExistsError):
            rename(spark, staging.uri, folder)
        return exists(spark, f"{folder}/{token}")
    finally:
        staging.remove()


def prepare_overwrite(spark: SparkSession, table: str, name: str) -> str:
    """Prepare the subfolder ``name`` of a table for a new write, and return its path.

    Existing output is kept for rollback by moving it under ``_replaced``, which Spark's readers ignore.
    """
    folder = f"{table}/{name}"
    if exists(spark, folder):
        rename(spark, folder, f"{table}/_replaced/{uuid.uuid4().hex}/{name}")
    return folder


def open_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI, whose path is not percent-encoded, to an Arrow file system and a path within it."""
    scheme, authority, path = _URI.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return arrow_fs.LocalFileSystem(), path
    fs, root = arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return fs, root.rstrip("/") + path


def tasks_can_open(spark: SparkSession, path: str) -> bool:
    """Return whether Arrow has a file system for ``path``. If not, only Spark's readers and writers can access it."""
    try:
        open_system(qualify_path(spark, path))
    except (OSError, pa.ArrowException):
        return False
    return True


@contextmanager
def open_stream(
    uri: str, start: int = 0, end: int | None = None
) -> Iterator[io.BufferedReader]:
    """Open a file or byte range for reading, with a buffer sized for remote storage."""
    fs, path = open_system(uri)
    with fs.open_input_file(path) as file:
        yield io.BufferedReader(
            file.get_stream(start, (file.size() if end is None else end) - start),
            _READ_BYTES,
        )


def read_file_bytes(uri: str) -> bytes:
    with open_stream(uri) as stream:
        return stream.read()


@contextmanager
def open_output(uri: str) -> Iterator[pa.NativeFile]:
    """Open a new file for writing. It is moved into place only once complete, so task retries are safe."""
    fs, path = open_system(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    fs.create_dir(folder)
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def write_if_absent(uri: str, content: bytes) -> None:
    """Write a file unless it already exists."""
    fs, path = open_system(uri)
    if not fs.get_file_info(path).is_file:
        with open_output(uri) as stream:
            stream.write(content)
