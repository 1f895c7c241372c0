"""Write rows atomically as WARC archives through ``df.write`` and ``df.writeStream``.

Each task attempt writes to its own subdirectory of a hidden staging directory. The commit deletes attempts that Spark
did not accept and renames the staging directory, so readers see no partial writes or duplicates, even on executor loss.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import datasource as ds
from pyspark.sql.types import BinaryType, StringType, StructType

from crawlgraph import files
from crawlgraph.sources.reading import HEADER_COLUMNS
from crawlgraph.sources.writing import archive_writer

# Archive size recommended by ISO 28500.
TARGET_FILE_BYTES = 10**9

_COLUMN_TYPES = dict.fromkeys(HEADER_COLUMNS, StringType()) | {"content": BinaryType()}
# Words that are uppercased in header names.
_ACRONYMS = (b"id", b"ip", b"uri", b"warc")


def record_bytes(row: Mapping) -> bytes:
    """Serialize a row as a WARC record, from the version line through the payload.

    Header columns override the ``headers`` map, and null headers are omitted. Line feeds are stripped from values to
    prevent header injection. The content length is always recomputed, and a record ID is generated if missing.
    """
    headers = {name.encode().lower(): value for name, value in row.get("headers") or ()}
    headers |= {
        name.encode(): row[column]
        for column, name in HEADER_COLUMNS.items()
        if column in row
    }
    payload = row["content"] or b""
    headers[b"warc-record-id"] = (
        headers.get(b"warc-record-id") or f"<{uuid.uuid4().urn}>"
    )
    headers[b"content-length"] = str(len(payload))
    lines = (
        _format_header_line(name, value)
        for name, value in headers.items()
        if value is not None
    )
    return b"".join((b"WARC/1.0\r\n", *lines, b"\r\n", payload))


@dataclass
class _TaskCommitMessage(ds.WriterCommitMessage):
    draft: str
    name: str


class _StagingWriter:
    """Staging and commit logic shared by the batch and streaming writers."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        if not options.get("path", "").startswith("/") and ":/" not in options.get(
            "path", ""
        ):
            raise ValueError(
                "the warc format needs an absolute path, as tasks have working folders of their own"
            )
        actual_types = {
            field.name: field.dataType
            for field in schema
            if field.name in _COLUMN_TYPES
        }
        if (
            "content" not in actual_types
            or not actual_types.items() <= _COLUMN_TYPES.items()
        ):
            raise TypeError(
                "the warc format needs the binary column content, and its header columns must be strings"
            )
        self.root = options["path"].rstrip("/")
        self.file_bytes = int(options.get("file_bytes", TARGET_FILE_BYTES))
        self.draft = f"_draft-{uuid.uuid4().hex}"

    def write(self, batches: Iterator[pa.RecordBatch]) -> _TaskCommitMessage:
        attempt = _TaskCommitMessage(
            self.draft, f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        )
        records = (record_bytes(row) for batch in batches for row in batch.to_pylist())
        for file_index, first_record in enumerate(records):
            bytes_written = 0
            file_name = f"{attempt.name}-{file_index:04d}.warc.gz"
            with archive_writer(
                f"{self.root}/{self.draft}/{attempt.name}/{file_name}"
            ) as append:
                for record in chain([first_record], records):
                    if (
                        bytes_written := bytes_written + append(record)
                    ) >= self.file_bytes:
                        break
        return attempt

    def publish(self, messages: list[_TaskCommitMessage], dir_name: str) -> None:
        """Commit the accepted task attempts to ``dir_name``, unless they wrote no records or it already exists."""
        fs, root = files.open_system(self.root)
        if not messages or not _exists(
            fs, staging_dir := f"{root}/{messages[0].draft}"
        ):
            return
        if _exists(fs, f"{root}/{dir_name}"):
            fs.delete_dir(staging_dir)
            return
        # Rename first: an attempt that Spark abandoned may still be running and must not add files after cleanup.
        sealed_dir = f"{staging_dir}-sealed"
        accepted_names = {attempt.name for attempt in messages}
        fs.move(staging_dir, sealed_dir)
        for attempt in fs.get_file_info(arrow_fs.FileSelector(sealed_dir)):
            if attempt.base_name not in accepted_names:
                fs.delete_dir(attempt.path)
        fs.move(sealed_dir, f"{root}/{dir_name}")


class BatchWriter(_StagingWriter, ds.DataSourceArrowWriter):
    """Commits each write to its own ``write-<id>`` directory, so jobs can append to the same path concurrently."""

    def commit(self, messages: list[_TaskCommitMessage]) -> None:
        self.publish(messages, f"write-{uuid.uuid4().hex}")


class StreamWriter(_StagingWriter, ds.DataSourceStreamArrowWriter):
    """Commits each micro-batch to a directory keyed by checkpoint and batch ID, so replays are idempotent."""

    def __init__(self, options: Mapping[str, str], schema: StructType) -> None:
        super().__init__(options, schema)
        if "checkpointLocation" not in options:
            raise ValueError(
                "a stream to the warc format needs the option checkpointLocation"
            )
        self.stream = hashlib.sha256(
            options["checkpointLocation"].encode()
        ).hexdigest()[:16]

    def commit(self, messages: list[_TaskCommitMessage], batch_id: int) -> None:
        self.publish(messages, f"stream-{self.stream}-{batch_id:08d}")


def _format_header_line(name: bytes, value: str) -> bytes:
    if b":" in name or b"\n" in name:
        raise ValueError(f"{name!r} cannot be the name of a header")
    canonical_name = b"-".join(
        word.upper() if word in _ACRONYMS else word.capitalize()
        for word in name.split(b"-")
    )
    return b"%s: %s\r\n" % (canonical_name, value.replace("\n", "").encode())


def _exists(fs: arrow_fs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != arrow_fs.FileType.NotFound
