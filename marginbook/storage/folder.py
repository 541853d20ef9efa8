"""Folder operations on any file system available through the cluster's Hadoop configuration."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder that stores small JSON metadata records alongside the data that Spark writes."""

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Folder:
        """Return the folder with a fully qualified URI, which resolves the same on every node."""
        file_system, hadoop_path = cls(spark, str(path))._locate()
        return cls(spark, file_system.makeQualified(hadoop_path).toString())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rsplit("/", 1)[0])

    def fresh(self, prefix: str) -> Folder:
        """Return a child path whose name is unique across earlier and concurrent runs."""
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}"

    def exists(self) -> bool:
        file_system, hadoop_path = self._locate()
        return file_system.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden children; empty if the folder does not exist."""
        file_system, hadoop_path = self._locate()
        if not file_system.exists(hadoop_path):
            return []
        names = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def size(self) -> int:
        file_system, hadoop_path = self._locate()
        return file_system.getContentSummary(hadoop_path).getLength()

    def create(self) -> Folder:
        file_system, hadoop_path = self._locate()
        file_system.mkdirs(hadoop_path)
        return self

    def temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when this Spark application exits."""
        child = self.fresh(prefix).create()
        file_system, hadoop_path = child._locate()
        file_system.deleteOnExit(hadoop_path)
        return child

    @contextmanager
    def borrow(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary child path that is deleted when the context exits."""
        child = self.fresh(prefix)
        try:
            yield child
        finally:
            file_system, hadoop_path = child._locate()
            file_system.delete(hadoop_path, True)

    @contextmanager
    def drafting(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging path, renamed on success to ``name``, which must not exist."""
        with self.borrow(".draft") as staging:
            yield staging
            file_system, target = (self / name)._locate()
            if file_system.exists(target) or not file_system.rename(
                staging._locate()[1], target
            ):
                raise FileExistsError(
                    f"another run has already published {self.path}/{name}"
                )

    def publish(self, name: str, record: dict[str, Any]) -> None:
        """Write a JSON record atomically. A published record is never overwritten."""
        with self.drafting(name) as staging:
            self.write_text(staging.name, json.dumps(record))

    def write_text(self, name: str, text: str) -> None:
        file_system, hadoop_path = (self / name)._locate()
        stream = file_system.create(hadoop_path, True)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def record(self, name: str) -> dict[str, Any]:
        file_system, hadoop_path = (self / name)._locate()
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def can_concatenate(self) -> bool:
        file_system, hadoop_path = Folder(self.spark, self.unmounted())._locate()
        return file_system.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def concatenate(self, target_name: str, *source_names: str) -> None:
        """Natively append files in this folder to the target file. The sources may be deleted."""
        resolved = Folder(self.spark, self.unmounted())
        file_system, target = (resolved / target_name)._locate()
        sources = self.spark.sparkContext._gateway.new_array(
            self._path_class, len(source_names)
        )
        for index, name in enumerate(source_names):
            sources[index] = (resolved / name)._locate()[1]
        file_system.concat(target, sources)

    def unmounted(self) -> str:
        """Return the folder's URI on the underlying file system, resolving any ViewFS mount."""
        if not self.path.startswith("viewfs:"):
            return self.path
        file_system, hadoop_path = self._locate()
        if file_system.exists(hadoop_path):
            return file_system.resolvePath(hadoop_path).toString()
        return f"{self.parent.unmounted()}/{self.name}"

    def settings(self, *prefixes: str) -> dict[str, str]:
        """Return the Hadoop settings with the given prefixes; a local folder needs none."""
        if self.path.startswith("file:"):
            return {}
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        return {
            prefix + name: value
            for prefix in prefixes
            for name, value in hadoop_conf.getPropsWithPrefix(prefix).items()
        }

    @property
    def _path_class(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self) -> tuple[Any, Any]:
        hadoop_path = self._path_class(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )
