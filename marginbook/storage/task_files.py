"""Direct file I/O from Spark tasks, using the same storage and configuration as Spark.

Spark's writers cannot set output file names, and its readers cannot read byte ranges. Tasks that
need either use PyArrow, which this module configures from the cluster's Hadoop settings.

Writes follow a commit protocol. Each job has a staging directory where task attempts write
temporary files. An attempt commits by moving them to their final paths and aborts by deleting them.
Files left by a killed attempt are deleted with the staging directory when the job ends.
"""

from __future__ import annotations

import io
import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import chain, count
from pathlib import Path
from typing import Self

import pyarrow as pa
from pyarrow import fs

from marginbook.storage.folder import Folder

# Maps Hadoop S3A settings to the equivalent PyArrow S3FileSystem arguments.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}
_OBJECT_STORES = ("S3FileSystem", "GcsFileSystem", "AzureFileSystem")
_BUFFER_BYTES = 8 * 2**20


@dataclass(frozen=True)
class TaskFolder:
    """A serializable directory reference for tasks: a PyArrow file system, its options and a path.

    Temporary files go in the ``staging`` subdirectory if set, or are hidden files under ``root``.
    """

    kind: str
    root: str
    options: Mapping[str, object] = field(default_factory=dict, repr=False)
    staging: str = ""

    @classmethod
    def of(cls, folder: Folder) -> TaskFolder:
        """Build from a ``Folder``. Fail fast with ``ValueError`` if its scheme is unsupported."""
        return cls.at(
            folder.unmounted(), folder.settings("fs.s3a.", "fs.azure.account.", "dfs.")
        )

    @classmethod
    def at(cls, uri: str, settings: Mapping[str, str]) -> TaskFolder:
        scheme, authority, path = re.fullmatch(
            r"(?s)([^:]+):(?://([^/]*))?(.*)", uri
        ).groups("")
        match scheme:
            case "file":
                return cls("LocalFileSystem", path)
            case "hdfs":
                hdfs_conf = {
                    name: value
                    for name, value in settings.items()
                    if name.startswith("dfs.")
                }
                options = {
                    "host": f"hdfs://{authority}",
                    "port": 0,
                    "extra_conf": hdfs_conf,
                }
                return cls("HadoopFileSystem", path, options)
            case "s3" | "s3a":
                return cls(
                    "S3FileSystem",
                    authority + path,
                    _get_s3_options(authority, settings),
                )
            case "gs":
                return cls("GcsFileSystem", authority + path)
            case "abfs" | "abfss":
                container, _, host = authority.partition("@")
                key = settings.get(f"fs.azure.account.key.{host}")
                options = {"account_name": host.partition(".")[0], "account_key": key}
                return cls("AzureFileSystem", container + path, options)
        raise ValueError(
            f"tasks cannot open files under {uri}: use file, hdfs, s3a, gs or abfs"
        )

    @cached_property
    def files(self) -> fs.FileSystem:
        return getattr(fs, self.kind)(**self.options)

    @property
    def is_mounted(self) -> bool:
        """Whether this is a local or mounted file system, which supports random-access writes."""
        return self.kind == "LocalFileSystem"

    def open(self, path: str) -> pa.NativeFile:
        return self.files.open_input_file(f"{self.root}/{path}")

    def reader(
        self, path: str, buffer_size: int = io.DEFAULT_BUFFER_SIZE
    ) -> io.BufferedReader:
        """Open a file for reading with a buffer of ``buffer_size`` bytes."""
        raw = io.FileIO(f"{self.root}/{path}") if self.is_mounted else self.open(path)
        return io.BufferedReader(raw, buffer_size)

    def writer(self, path: str) -> io.BufferedWriter | pa.NativeFile:
        """Open a new file for writing. On mounted storage, a small file takes one write call."""
        if self.is_mounted:
            return io.BufferedWriter(io.FileIO(f"{self.root}/{path}", "w"))
        return self.files.open_output_stream(f"{self.root}/{path}", compression=None)

    def announce(self, path: str, start: int, end: int) -> None:
        """Ask mounted storage to prefetch a byte range without blocking."""
        if self.is_mounted and hasattr(os, "posix_fadvise") and start < end:
            with suppress(OSError), io.FileIO(f"{self.root}/{path}") as file:
                os.posix_fadvise(
                    file.fileno(), start, end - start, os.POSIX_FADV_WILLNEED
                )

    def children(self, path: str) -> list[fs.FileInfo]:
        """List the direct children of a subdirectory, or of the root if ``path`` is empty."""
        return self.files.get_file_info(
            fs.FileSelector(f"{self.root}/{path}".rstrip("/"))
        )

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        return self.files.get_file_info(f"{self.root}/{path}").size

    def write(self, path: str, chunks: Iterable[bytes]) -> None:
        """Stream chunks to a file atomically, even with concurrent attempts of the same task."""
        with TaskAttempt(self) as attempt:
            attempt.write(chunks, path)

    def publish(self, temp_path: str, path: str) -> None:
        """Move a temporary file to its final path, tolerating an earlier attempt's copy there."""
        source = f"{self.root}/{temp_path}"
        target = f"{self.root}/{path}"
        if self.is_mounted:
            _move_mounted(source, target)
            return
        if self.kind not in _OBJECT_STORES:
            self.files.create_dir(posixpath.dirname(target))
        try:
            self.files.move(source, target)
        except OSError:
            # An HDFS rename does not overwrite an existing file.
            if self.size(path) is None or self.size(path) != self.size(temp_path):
                raise
            self.files.delete_file(source)


class TaskAttempt:
    """Context manager for a task attempt's output files. Commits on success and aborts on error."""

    def __init__(self, folder: TaskFolder):
        self._folder = folder
        self._places: dict[str, str | None] = {}
        # A directory per attempt avoids contention with other attempts' directory updates.
        self._own = folder.staging and f"{folder.staging}/attempt-{uuid.uuid4().hex}"
        self._stem = posixpath.join(self._own, f".draft-{uuid.uuid4().hex}")
        self._numbers = count()
        if folder.kind not in _OBJECT_STORES:
            folder.files.create_dir(f"{folder.root}/{self._own}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        try:
            if exc_type is None:
                self.commit()
        finally:
            self.abort()

    def write(self, chunks: Iterable[bytes], path: str | None = None) -> str:
        """Stage a file and return its temporary path. Commit moves it only if ``path`` is given."""
        temp_path = self._new_draft(path)
        with self._folder.writer(temp_path) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return temp_path

    def share_or_write(
        self, chunks: Iterable[bytes], path: str, link_source: str
    ) -> str:
        """Like ``write``, but hard-link the mounted file ``link_source`` if its contents match.

        Only files up to a few megabytes are compared, because the comparison is done in memory.
        """
        chunks, content = iter(chunks), bytearray()
        for chunk in chunks:
            content += chunk
            if len(content) > _BUFFER_BYTES:
                return self.write(chain([content], chunks), path)
        # The link source may be missing or on a different device.
        with suppress(OSError):
            if (
                os.path.getsize(link_source) == len(content)
                and Path(link_source).read_bytes() == content
            ):
                temp_path = self._draft_name()
                os.link(link_source, f"{self._folder.root}/{temp_path}")
                self._places[temp_path] = path
                return temp_path
        return self.write([content], path)

    def take_over(self, source: TaskFolder, path: str) -> None:
        """Stage a file from the same storage, trying a hard link, a copy, then a streamed copy."""
        filesystem = self._folder.files
        temp_path = f"{self._folder.root}/{self._new_draft(path)}"
        # Some mounts do not support hard links, and some object stores limit the size of a copy.
        for copy_fn in [os.link] * self._folder.is_mounted + [filesystem.copy_file]:
            with suppress(OSError):
                copy_fn(f"{source.root}/{path}", temp_path)
                return
        with (
            source.open(path) as file,
            filesystem.open_output_stream(temp_path, compression=None) as stream,
        ):
            while chunk := file.read(_BUFFER_BYTES):
                stream.write(chunk)

    def commit(self) -> None:
        """Publish the files staged so far. The attempt can stage more files afterwards."""
        for temp_path, path in self._places.items():
            if path is not None:
                self._folder.publish(temp_path, path)
        self._places.clear()

    def abort(self) -> None:
        """Delete the files this attempt has staged since its last commit."""
        for temp_path in self._places:
            with suppress(OSError):
                self._folder.files.delete_file(f"{self._folder.root}/{temp_path}")
        self._places.clear()

    def _new_draft(self, path: str | None) -> str:
        temp_path = self._draft_name()
        self._places[temp_path] = path
        return temp_path

    def _draft_name(self) -> str:
        return f"{self._stem}-{next(self._numbers)}"


@contextmanager
def staged(folder: Folder) -> Iterator[TaskFolder]:
    """Yield a ``TaskFolder`` for one job, with a staging directory that is removed on exit.

    The staging directory is on the same storage as the output, so a commit is only a rename.
    """
    target = TaskFolder.of(folder)
    with folder.borrow("_staging") as staging:
        yield replace(target, staging=staging.name)


def _move_mounted(source: str, target: str) -> None:
    """Move a file, creating the parent directory only on failure since it usually exists."""
    try:
        os.replace(source, target)
    except FileNotFoundError:
        Path(target).parent.mkdir(parents=True, exist_ok=True)
        os.replace(source, target)


def _get_s3_options(bucket: str, settings: Mapping[str, str]) -> dict[str, str]:
    """Return PyArrow S3 options. Per-bucket settings override global ones, as in Hadoop."""
    return {
        option: settings[prefix + name]
        for prefix in ("fs.s3a.", f"fs.s3a.bucket.{bucket}.")
        for name, option in _S3_SETTINGS.items()
        if settings.get(prefix + name)
    }
